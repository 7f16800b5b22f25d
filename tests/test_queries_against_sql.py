"""Every query with reference SQL must match its column names, types and rows exactly."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from airstats.catalog import QUERIES
from tests.support import assert_matches_sql, require_sample_data

STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for package in ("plans", "warehouse", "quality", "reports", "streaming")
    for name, statement in vars(import_module(f"airstats.{package}.sql")).items()
    if name.endswith("_SQL")
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_snapshot):
    """Yield a future per selected test case. Cases run concurrently because small queries leave most cores idle."""

    def compare(name, snapshot):
        snapshot_dir = (
            awkward_snapshot
            if snapshot == "awkward"
            else f"{require_sample_data()}/sf0.001"
        )
        assert_matches_sql(
            QUERIES[name](spark.newSession(), snapshot_dir),
            STATEMENTS[name],
            snapshot_dir,
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["snapshot"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["sample", "awkward"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, snapshot):
    comparisons[name, snapshot].result()
