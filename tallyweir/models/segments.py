"""K-means clustering of users by event count, event size and time of day.

K-means is sensitive to initialization, and multiple restarts over all users would take hundreds of
passes. Restarts therefore run on a histogram of bounded size, and only the best centroids are
refined on the full data. Neither step depends on row order or partitioning.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.time import utc_hour
from tallyweir.workspace import materialize

NUM_SEGMENTS = 4
# Daytime hours, inclusive: 08:00 to 20:00 UTC.
DAY_HOURS = (8, 19)

_FEATURES = ("log1p(events)", "log1p(mean_size)", "night_share")
_SCALED_FEATURE_COLUMNS = ("x", "y", "z")
# The histogram has at most (bins + 1) ** 3 cells, regardless of the number of users.
_NUM_BINS = 24
_NUM_INITS = 24
_MAX_ITERATIONS = 100
# Refinement has converged once every centroid moves less than this, in standard deviations.
_TOLERANCE = 0.005
# Round aggregates to this many digits so they do not depend on summation order.
_ROUNDING_DIGITS = 9


def build_user_profiles(events: DataFrame) -> DataFrame:
    """Return each user's event count, mean absolute counter and share of events sent at night."""
    is_night = ~utc_hour("arrived_ts").between(*DAY_HOURS)
    return events.groupBy("user_name").agg(
        F.count("*").alias("events"),
        F.expr("sum(abs(bigint(counter))) / count(*) AS mean_size"),
        (F.count_if(is_night) / F.count("*")).alias("night_share"),
    )


def segment_users(profiles: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add each profile's ``segment``. Segments are numbered from least to most active."""
    profiles = materialize(profiles, "profiles")
    scaled_df, histogram_cell = _standardize_features(profiles)
    weights, cell_means = _collect_group_means(scaled_df, histogram_cell)
    if not len(cell_means):
        return profiles.withColumn("segment", F.lit(0))

    centroids = _init_centroids(weights, cell_means, min(num_segments, len(cell_means)))
    for _ in range(_MAX_ITERATIONS):
        previous, (_, centroids) = centroids, _collect_group_means(
            scaled_df, _nearest_centroid(centroids)
        )
        if (
            centroids.shape == previous.shape
            and np.abs(centroids - previous).max() < _TOLERANCE
        ):
            break
    return scaled_df.select(
        *profiles.columns,
        _nearest_centroid(np.unique(centroids, axis=0)).alias("segment"),
    )


def _standardize_features(profiles: DataFrame) -> tuple[DataFrame, Column]:
    """Add features scaled to zero mean and unit variance; also return the histogram cell expression."""
    stats_exprs = [
        f"struct(avg({f}), stddev_pop({f}), min({f}), max({f}))" for f in _FEATURES
    ]
    scaled_exprs, bin_exprs = [], []
    for col_name, feature, (mean, stddev, low, high) in zip(
        _SCALED_FEATURE_COLUMNS, _FEATURES, profiles.selectExpr(*stats_exprs).first()
    ):
        if low == high:
            scaled_exprs.append(f"0D AS {col_name}")
        else:
            z_score = f"({feature} - {mean:.{_ROUNDING_DIGITS}e}) / {stddev:.{_ROUNDING_DIGITS}e}"
            scaled_exprs.append(f"{z_score} AS {col_name}")
            bin_exprs.append(
                f"floor(({feature} - {low!r}D) / {high - low!r}D * {_NUM_BINS})"
            )
    return profiles.selectExpr("*", *scaled_exprs), F.expr(
        f"struct(0, {', '.join(bin_exprs or ['0'])})"
    )


def _collect_group_means(
    scaled_df: DataFrame, group_key: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Collect each group's size and mean, sorted by key. The number of groups must be bounded."""
    means = [
        F.round(F.avg(col_name), _ROUNDING_DIGITS)
        for col_name in _SCALED_FEATURE_COLUMNS
    ]
    rows = sorted(
        scaled_df.groupBy(group_key.alias("group")).agg(F.count("*"), *means).collect()
    )
    stats = np.array([row[1:] for row in rows], dtype=float).reshape(
        -1, 1 + len(_SCALED_FEATURE_COLUMNS)
    )
    return stats[:, 0], stats[:, 1:]


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(_SCALED_FEATURE_COLUMNS, centroid)
        )
        for centroid in centroids.tolist()
    ]
    candidates = ", ".join(
        f"struct({d} AS distance, {i} AS no)" for i, d in enumerate(distance_exprs)
    )
    return F.expr(f"array_min(array({candidates})).no")


def _init_centroids(
    weights: np.ndarray, cell_means: np.ndarray, num_segments: int
) -> np.ndarray:
    """Return the centroids from the best of several weighted k-means++ runs on the histogram."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, len(_SCALED_FEATURE_COLUMNS)))
        sampling_weights = weights
        while len(centroids) < num_segments and sampling_weights.sum() > 0:
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cell_means, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_MAX_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            cluster_masks = [labels == label for label in np.unique(labels)]
            previous = centroids
            centroids = np.array(
                [
                    np.average(cell_means[m], axis=0, weights=weights[m])
                    for m in cluster_masks
                ]
            )
            if np.array_equal(centroids, previous):
                break
        return centroids

    candidates = [run_kmeans() for _ in range(_NUM_INITS)]
    return min(
        candidates,
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
