"""Check that every query with a reference SQL statement matches DuckDB's result for that statement."""

import sys
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    executed_plans,
    collect_rows,
)
from tillhouse.cli import get_snapshot_queries

QUERIES = get_snapshot_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}
# The adversarial snapshot also runs with many input splits, broadcasts disabled and a half-hour UTC offset.
SNAPSHOT_CONFS = {
    "small_snapshot": {},
    "empty_snapshot": {},
    "hostile_snapshot": {
        **LARGE_DATA_CONF,
        "spark.sql.files.maxPartitionBytes": "100k",
        "spark.sql.session.timeZone": "America/St_Johns",
    },
}
QUERY_REQUIRING_INPUT = "daily_warehouse_run"
CASES = [
    pytest.param(
        name,
        snapshot_name,
        marks=() if snapshot_name == "small_snapshot" else pytest.mark.slow,
    )
    for snapshot_name in SNAPSHOT_CONFS
    for name in SQL_STATEMENTS
    if (name, snapshot_name) != (QUERY_REQUIRING_INPUT, "empty_snapshot")
]


def create_snapshot_session(spark, snapshot_name):
    session = spark.newSession()
    for key, value in SNAPSHOT_CONFS[snapshot_name].items():
        session.conf.set(key, value)
    return session


def compare(session, name, snapshot):
    with executed_plans(session) as plans:
        assert_matches_sql(
            QUERIES[name](session, snapshot), SQL_STATEMENTS[name], snapshot
        )
    plan = "".join(plans)
    assert plans
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if operator in plan
    ]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently in separate sessions, since each spends most of its time waiting."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_matches_sql
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for case in selected_cases:
        name, snapshot_name = case["name"], case["tables"]
        futures[name, snapshot_name] = pool.submit(
            compare,
            create_snapshot_session(spark, snapshot_name),
            name,
            request.getfixturevalue(snapshot_name),
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_matches_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.slow
@pytest.mark.parametrize(
    "name", ["ingest_csv_files", "pending_sales", "resent_sale_changes"]
)
def test_order_dependent_queries_tolerate_shuffle_file_loss(
    spark, hostile_snapshot, name
):
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    executor_id = spark.conf.get("spark.executor.id")
    with ThreadPoolExecutor(1) as pool:
        future, timeout = (
            pool.submit(
                compare,
                create_snapshot_session(spark, "hostile_snapshot"),
                name,
                hostile_snapshot,
            ),
            0.2,
        )
        while wait([future], timeout=timeout).not_done:
            map_output_tracker.removeOutputsOnExecutor(executor_id)
            timeout *= 1.1
    future.result()


@pytest.mark.slow
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL_STATEMENTS]
)
def test_queries_without_reference_sql_handle_empty_tables(spark, empty_snapshot, name):
    result = QUERIES[name](spark, empty_snapshot)
    if name == "approx_column_cardinality":
        assert collect_rows(result, "non_null_rows", "approx_distinct") == [(0, 0)] * 12
    else:
        assert collect_rows(result) == []


def test_daily_warehouse_job_rejects_snapshot_without_files(spark, empty_snapshot):
    with pytest.raises(FileNotFoundError):
        QUERIES[QUERY_REQUIRING_INPUT](spark, empty_snapshot)
