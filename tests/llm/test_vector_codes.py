import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyweir.llm import queries
from tallyweir.llm.orchard import OrchardIndex
from tallyweir.llm.tables import EMBEDDINGS
from tallyweir.llm.vector_codes import (
    QuantizationConfig,
    decode_vector,
    encode_vectors,
    train_codebooks,
)
from tests.llm.corpus import collect_as_dict
from tests.support import get_physical_plan, write_rows


def pairwise_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def brute_force_codes(rows: list[tuple]) -> dict[int, tuple]:
    def is_finite(vector) -> bool:
        return vector is not None and all(
            x is not None and math.isfinite(x) for x in vector
        )

    keys, vectors, labels = zip(
        *sorted(tuple(row) for row in rows if is_finite(row[1]))
    )
    fixed_point = np.floor(np.array(vectors, np.float32).astype(float) * 1024).astype(
        np.int64
    )
    codebooks, codes, errors = [], [], 0
    for points in np.split(fixed_point, 4, axis=1):
        centroids = points[:256].copy()
        for _ in range(4):
            nearest = pairwise_squared_distances(points, centroids).argmin(axis=1)
            for cluster in set(nearest):
                centroids[cluster] = (
                    points[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
                )
        codebooks += centroids.ravel().tolist()
        codes.append(
            pairwise_squared_distances(points, centroids).argmin(axis=1).tolist()
        )
        errors += pairwise_squared_distances(points, centroids).min(axis=1)
    error_by_label = Counter()
    digest = hashlib.sha256(",".join(map(str, codebooks)).encode()).hexdigest()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    return {
        key: (bytes(code).hex(), error, error_by_label[label], digest)
        for key, code, error, label in zip(keys, zip(*codes), errors, labels)
    }


def collect_report(spark, data_dir: str) -> dict[int, tuple]:
    result_df = queries.vector_codes(spark, data_dir)
    return collect_as_dict(
        result_df, "vec_id", "code", "error", "label_error", "codebooks_sha256"
    )


@pytest.mark.parametrize("spread", [1, 3, 600, 10**5, 10**8])
@pytest.mark.parametrize(("size", "width"), [(1, 3), (16, 1), (37, 2), (256, 16)])
def test_nearest_neighbor_search_is_exact_with_ties_and_large_values(
    spread, size, width
):
    rng = np.random.default_rng(size)
    centroids, points = (
        rng.integers(-spread, spread + 1, (n, width)) for n in (size, 2500)
    )
    actual = OrchardIndex(centroids).nearest(points)
    distances = pairwise_squared_distances(points, centroids)
    assert (actual.entry == distances.argmin(axis=1)).all()
    assert (actual.distance == distances.min(axis=1)).all()


def test_ties_resolve_to_first_centroid():
    for centroids in ([[0], [2]], [[2], [0]]):
        assert OrchardIndex(np.array(centroids)).nearest(np.array([[1]])).entry == [0]


def test_search_prunes_most_candidates_for_points_near_a_centroid():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (256, 4))
    points = centroids[rng.integers(0, 256, 2000)] + rng.integers(-20, 20, (2000, 4))
    assert OrchardIndex(centroids).nearest(points).measured.mean() < 256 / 5


def test_query_matches_brute_force(spark, sample_dir):
    rows = EMBEDDINGS.load(spark, sample_dir).collect()
    assert collect_report(spark, sample_dir) == brute_force_codes(rows)


@pytest.mark.parametrize("count", [3, 700])
def test_handles_invalid_vectors_ties_and_null_labels(spark, tmp_path, count):
    vectors = np.random.default_rng(1).integers(-9, 9, (count, 8)) / 700
    vectors[::3] = vectors[0]
    rows = [
        (-key, vector, key % 4 or None) for key, vector in enumerate(vectors.tolist())
    ]
    invalid_values = [None, math.nan, math.inf, -math.inf]
    rows += [
        (-(10**6) - n, [0.1] * 7 + [value], 1) for n, value in enumerate(invalid_values)
    ]
    rows += [(1, None, 1), (2, [None, math.nan] * 4, 1)]
    write_rows(EMBEDDINGS.path_in(str(tmp_path)), EMBEDDINGS.schema, rows)
    assert collect_report(spark, str(tmp_path)) == brute_force_codes(rows)


def test_training_reduces_error_and_is_independent_of_partitioning(spark, sample_dir):
    vectors_df = EMBEDDINGS.load(spark, sample_dir)
    config = QuantizationConfig(parts=8, entries=16, rounds=2)
    trained = train_codebooks(vectors_df, config)
    assert (
        trained.sha256() == train_codebooks(vectors_df.repartition(5), config).sha256()
    )
    untrained = train_codebooks(
        vectors_df, QuantizationConfig(parts=8, entries=16, rounds=0)
    )
    after_df, before_df = (
        encode_vectors(vectors_df, codebooks).agg(F.sum("error"))
        for codebooks in (trained, untrained)
    )
    assert after_df.first()[0] < 0.9 * before_df.first()[0]


def test_reconstruction_error_matches_reported_error(spark, sample_dir):
    vectors_df = EMBEDDINGS.load(spark, sample_dir)
    codebooks = train_codebooks(vectors_df, QuantizationConfig(rounds=1))
    encoded_df = encode_vectors(vectors_df, codebooks).where("error > 0")
    assert get_physical_plan(encoded_df).count("ArrowEvalPython") == 1
    rows = encoded_df.select(
        "embedding", decode_vector("code", codebooks), "error"
    ).collect()
    original, decoded = (
        np.floor(np.array([row[n] for row in rows]) * 1024) for n in (0, 1)
    )
    assert ((original - decoded) ** 2).sum(axis=1).tolist() == [
        row.error for row in rows
    ]


def test_handles_edge_case_rows(spark, table, tmp_path):
    vectors = [[0.5] * 5, [0.5] * 5, [-3e38] * 5, [0.25] * 5, [], [1.0] * 100_000, None]
    rows = [
        (key, vector, "mine", "mine", "mine")
        for key, vector in zip([1, 1, 2, None, 0, 4, 5], vectors)
    ]
    edge_case_df = table(
        "vec_id int, embedding array<float>, code string, key string, vector string",
        rows,
    )
    codebooks = train_codebooks(edge_case_df)
    encoded_df = encode_vectors(edge_case_df, codebooks)
    assert (
        encoded_df.columns == [*edge_case_df.columns, "error"]
        and encoded_df.count() == 7
    )
    assert collect_as_dict(encoded_df, "vec_id", "error") == {
        1: 0,
        2: 0,
        None: 0,
        0: None,
        4: None,
        5: None,
    }
    sizes_df = encoded_df.select(
        "vec_id", F.array_size(decode_vector("code", codebooks))
    )
    assert dict(sizes_df.collect()) == {1: 5, 2: 5, None: 5, 0: None, 4: None, 5: None}

    write_rows(EMBEDDINGS.path_in(str(tmp_path)), EMBEDDINGS.schema, [])
    assert collect_report(spark, str(tmp_path)) == {}
