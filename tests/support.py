"""Helpers for building small inputs and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.schemas import FACT_SALES, FIELDS, RAW_SALES
from tillhouse.sources.snapshots import TABLES

HEADER = "SaleID,ProductID,ProductName,Brand,Category,RetailerID,RetailerName,Channel,Location,Quantity,Price,Date"
MONDAY = datetime(2025, 3, 3, tzinfo=UTC)
TUESDAY = MONDAY + timedelta(days=1)

# Disable automatic broadcast joins and partition coalescing so small inputs exercise the large-data code paths.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_VALID_FIELDS = dict(
    zip(
        FIELDS,
        "1,101,Kettle,Acme,Kitchen,1,North,Online,Berlin,2,100,2024-01-06".split(","),
    )
)
_VALID_FACT = dict(
    zip(
        FACT_SALES,
        (1, 101, 1, 1, 1, date(2024, 1, 6), 1, Decimal(50), Decimal(50), MONDAY),
    )
)
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def make_arrow_table(columns, rows):
    """Build an Arrow table from rows given as tuples or dicts."""
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows],
        schema,
    )


def make_df(spark, columns, rows):
    return spark.createDataFrame(make_arrow_table(columns, rows))


def line(**changes):
    """Build a CSV line from valid defaults and the given field overrides."""
    return ",".join(str(value) for value in (_VALID_FIELDS | changes).values())


def raw_rows(spark, *changes):
    """Build one raw row per dict of overrides to valid defaults. Sale IDs and positions count from 1 by default."""
    rows = [
        {
            **_VALID_FIELDS,
            "src_pos": row_no,
            "saleid": str(row_no),
            "inserted_at": MONDAY,
            **overrides,
        }
        for row_no, overrides in enumerate(changes, 1)
    ]
    return make_df(spark, RAW_SALES, rows)


def generate_raw_rows(spark, num_rows, **field_exprs):
    """Generate valid raw rows with positions and sale IDs from 1. Override fields with SQL expressions over `id`."""
    exprs = {name: f"'{value}'" for name, value in _VALID_FIELDS.items()}
    exprs |= {
        "src_pos": "id",
        "saleid": "id",
        "inserted_at": f"'{MONDAY}'",
        **field_exprs,
    }
    columns = (
        f"CAST({exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in RAW_SALES.items()
    )
    return spark.range(1, num_rows + 1, numPartitions=1).selectExpr(*columns)


def feed_rows(spark, *changes):
    """Build one feed row per dict of overrides to valid defaults, as consecutive lines of one source file."""
    rows = [
        {
            **_VALID_FIELDS,
            "source_file": "a.csv",
            "line_no": row_no + 1,
            "saleid": str(row_no),
            **overrides,
        }
        for row_no, overrides in enumerate(changes, 1)
    ]
    return make_df(spark, TABLES["feed_rows"], rows)


def fact_rows(spark, *changes):
    """Build one fact table row per dict of overrides to valid defaults."""
    return make_df(
        spark,
        FACT_SALES,
        [
            {**_VALID_FACT, "sale_id": n, **overrides}
            for n, overrides in enumerate(changes, 1)
        ],
    )


def write_snapshot(folder, **tables):
    """Write a Parquet snapshot and return its path. Unspecified tables are written empty."""
    for name, columns in TABLES.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])),
            folder / f"{name}.parquet",
            row_group_size=500,
        )
    return str(folder)


def connect_duckdb(snapshot_path):
    """Open a DuckDB connection with the snapshot's tables registered as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{snapshot_path}/{name}.parquet'"
        )
    return connection


def sort_rows(rows):
    """Sort rows with nulls last, ignoring float values because they may differ by rounding error."""
    return sorted(
        rows,
        key=lambda row: [
            (v is None, 0 if v is None or isinstance(v, float) else v) for v in row
        ],
    )


def collect_rows(df, *columns):
    """Collect the given columns (all by default) as sorted tuples."""
    table = df.select(*columns or "*").toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def collect_values(df, column):
    return [value for (value,) in collect_rows(df, column)]


def assert_matches_sql(df, sql, snapshot_path):
    """Assert that the DataFrame matches the DuckDB query result, comparing only the query's columns."""
    with connect_duckdb(snapshot_path) as connection:
        relation = connection.sql(sql)
        actual = collect_rows(df, *relation.columns)
        expected = sort_rows(relation.fetchall())
    for row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual) == len(expected)


def _values_match(value, expected):
    if isinstance(value, float) and expected is not None:
        return math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-12)
    return value == expected


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark):
    """Yield a list, populated on exit with the physical plan of every query and write this thread ran in the block."""
    plans = []
    job_description = uuid4().hex
    sc = spark.sparkContext
    sc.setJobDescription(job_description)
    try:
        yield plans
    finally:
        sc.setJobDescription(None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    for i in range(executions.size()):
        if (execution := executions.apply(i)).description() == job_description:
            plans.append(execution.physicalPlanDescription())


def measure_shuffled_rows(spark, job):
    """Run the job, and return its result and the number of rows that it shuffled."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        result = job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty(120_000)
    job_infos = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for info in job_infos for stage_id in info.stageIds},
    )
    return result, sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def fail(*_, **__):
    """Raise an error to simulate a job failure at the patched step."""
    raise RuntimeError("stopped for the test")
