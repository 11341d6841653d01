"""Check each named query against its SQL specification on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallyweir.plans import catalog
from tallyweir.plans.specifications import has_specification, load_specification
from tests.support import assert_same_rows, run_sql

QUERIES = catalog()
DATASETS = ("sample_dir", "awkward_dir", "empty_dir")
CASES = [(dataset, name) for dataset in DATASETS for name in QUERIES]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since a single query leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if _is_specification_case(item)
    ]

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["dataset"], case["name"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["dataset"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def _is_specification_case(item: pytest.Item) -> bool:
    return "results" in item.fixturenames and item.module.__name__ == __name__


@pytest.mark.parametrize(("dataset", "name"), CASES)
def test_query_matches_specification(request, results, dataset, name):
    """Queries with no SQL equivalent get only an emptiness check; other modules test their values."""
    result = results[dataset, name].result()
    if has_specification(name):
        assert_same_rows(
            result, run_sql(load_specification(name), request.getfixturevalue(dataset))
        )
    assert (result.num_rows == 0) == (dataset == "empty_dir")


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)` \|", guide, re.MULTILINE)) == sorted(QUERIES)
    assert all(query.__doc__ for query in QUERIES.values())
