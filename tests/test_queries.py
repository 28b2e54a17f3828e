"""Tests that compare every built-in query with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallymart.queries import sql
from tallymart.queries.catalog import all_queries
from tallymart.runtime import materialize
from tests.builders import assert_matches_sql, write_dataset

QUERIES = all_queries()

# Column types that consumers of each query rely on. DuckDB widens sums, so its types cannot be the reference.
RESULT_TYPES = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_types.txt").read_text().splitlines()
)

# These queries return one row per column or per run date, even on empty input.
EMPTY_INPUT_ROW_COUNTS = {"staging_column_profile": 14, "load_volume_alerts": 31}

# Run the edge-case dataset with non-default session settings as well. This time zone has a 30-minute
# DST gap on 2 October 2022.
SESSION_SETTINGS = {
    "awkward_dir": {
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.shuffle.partitions": "3",
    }
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected tests' queries concurrently in separate sessions, as one query leaves most cores idle."""

    def run_query(name: str, data: str, folder: str):
        session = spark.newSession()
        for key, value in SESSION_SETTINGS.get(data, {}).items():
            session.conf.set(key, value)
        return materialize(QUERIES[name](session, folder))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query, **case, folder=request.getfixturevalue(case["data"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", sql.names())
def test_matches_sql(request, results, name, data):
    result_df = results[name, data].result()
    assert [data_type for _, data_type in result_df.dtypes] == RESULT_TYPES[
        name
    ].split()
    assert_matches_sql(result_df, name, request.getfixturevalue(data))


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
