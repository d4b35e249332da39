"""Run each registered query on realistic, edge-case and empty data, against its SQL if any."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cartilha.registry import QUERIES, get_equivalent_sql
from tests.comparison import assert_matches_sql

DATA_SETS = ("small_data", "awkward_data", "empty_data")


def check(spark, name: str, data_dir: str) -> None:
    query = QUERIES[name]
    df = query(spark, data_dir)
    if sql := get_equivalent_sql(query):
        assert_matches_sql(df, sql, data_dir)
    else:
        df.collect()


@pytest.fixture(scope="module")
def checks(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected checks concurrently, since each uses only one core on tables this small."""
    selected = [item for item in request.session.items if "checks" in item.fixturenames]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, dataset): pool.submit(
            check, spark, name, request.getfixturevalue(dataset)
        )
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", DATA_SETS)
@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name, data):
    checks[name, data].result()
