"""Data tests on staging, the mart and the warehouse."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillhouse.operators.checks import run_tests
from tillhouse.plans.marts import build_marts
from tillhouse.plans.models import SALE_COLUMNS, TEST_SUITE, build_models_for_tests
from tillhouse.plans.staging import stage_sales
from tillhouse.quality import failing_rows
from tillhouse.quality.loads import check_raw_freshness
from tillhouse.queries import RUN_TIME
from tillhouse.queries.sql_parts import RUN_TIME_SQL, mart
from tillhouse.sources.scratch import materialize
from tillhouse.sources.snapshots import load, load_star, create_scratch_lake

_NOT_NULL_COLUMNS = {
    "stg_sales": "sale_id product_id retailer_id quantity price sale_date",
    "fact_sales": "sale_id product_id retailer_id location_id channel_id date_id quantity unit_price total_amount",
}
_POSITIVE_COLUMNS = {
    "stg_sales": "quantity price",
    "fact_sales": "quantity unit_price total_amount",
}
_UNIQUE_COLUMNS = {"stg_sales": "sale_id", "fact_sales": "sale_id"}
_MODEL_CTES = f"{mart()}, stg_sales AS (FROM staged), fact_sales AS (FROM mart_fact), members AS (FROM staged)"


def _union_per_column(columns_by_model: dict[str, str], sql_template: str) -> str:
    """Build a UNION ALL of `SELECT model, column_name, <sql_template>` over each model's tested columns."""
    return " UNION ALL ".join(
        f"SELECT '{model}' AS model, '{column}' AS column_name, {sql_template.format(model=model, column=column)}"
        for model, columns in columns_by_model.items()
        for column in columns.split()
    )


_DUPLICATES_SQL = "SELECT {column} FROM {model} GROUP BY {column} HAVING count(*) > 1"
_TEST_RESULTS_SQL = f"""(
    SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM (
        {_union_per_column(_NOT_NULL_COLUMNS, "'not_null' AS test_name, count(*) - count({column}) AS failures FROM {model}")}
        UNION ALL {_union_per_column(_POSITIVE_COLUMNS, "'positive_values', count(*) FROM {model} WHERE {column} <= 0")}
        UNION ALL {_union_per_column(_UNIQUE_COLUMNS, f"'unique', count(*) FROM ({_DUPLICATES_SQL})")}
        UNION ALL SELECT 'fact_sales', 'product_id', 'relationships', count(*) FROM fact_sales
            WHERE product_id NOT IN (SELECT product_id FROM members)
        UNION ALL SELECT 'fact_sales', 'location_id', 'relationships', count(*) FROM fact_sales
            WHERE location_id NOT IN (SELECT md5(location) FROM members)))"""


def check_suite(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the 24 declared tests on staging and the mart fact table, and count the failures of each."""
    staged_df = materialize(
        stage_sales(load(spark, snapshot, "raw_sales")).select(*SALE_COLUMNS)
    )
    return run_tests(build_models_for_tests(staged_df), TEST_SUITE)


CHECK_SUITE_SQL = f"WITH {_MODEL_CTES} SELECT * FROM {_TEST_RESULTS_SQL}"


def mart_selected_run(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rebuild and test only the fact table of a mart last built in mid-July 2025, leaving its dimensions stale."""
    raw_df = load(spark, snapshot, "raw_sales")
    lake = create_scratch_lake(spark)
    last_build_time = datetime(2025, 7, 15, tzinfo=UTC)
    historical_df = raw_df.filter(col("inserted_at") < last_build_time)
    build_marts(
        lake,
        historical_df,
        models=["dim_product", "dim_location", "fact_sales"],
        now=last_build_time,
    )
    results_df = build_marts(
        lake, raw_df, models=["fact_sales"], test=True, now=RUN_TIME
    )
    return results_df.drop("tested_at").withColumn(
        "model_rows", lake.mart_fact.read().agg(count("*")).scalar()
    )


MART_SELECTED_RUN_SQL = f"""
    WITH {mart()}, stg_sales AS (FROM staged),
    members AS (FROM staged WHERE inserted_at < TIMESTAMPTZ '2025-07-15 00:00:00+00'),
    fact_sales AS (FROM mart_fact SEMI JOIN members USING (location))
    SELECT *, (SELECT count(*) FROM fact_sales) AS model_rows FROM {_TEST_RESULTS_SQL} WHERE model = 'fact_sales'"""


def check_unique(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the duplicate sale ids in staging or the mart fact table."""
    return failing_rows.find_duplicate_sales(
        build_models_for_tests(stage_sales(load(spark, snapshot, "raw_sales")))
    )


CHECK_UNIQUE_SQL = f"""
    WITH {_MODEL_CTES}
    SELECT model, sale_id, count(*) AS n_records FROM ({_union_per_column(_UNIQUE_COLUMNS, "sale_id FROM {model}")})
    GROUP BY ALL HAVING count(*) > 1"""


def check_not_null(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the rows in staging or the mart fact table that have a null in a required column."""
    return failing_rows.find_incomplete_sales(
        build_models_for_tests(stage_sales(load(spark, snapshot, "raw_sales")))
    )


CHECK_NOT_NULL_SQL = f"WITH {_MODEL_CTES} " + _union_per_column(
    _NOT_NULL_COLUMNS, "src_pos, sale_id, batch_id FROM {model} WHERE {column} IS NULL"
)


def check_positive(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the non-positive quantities and amounts in staging and in the mart and warehouse fact tables."""
    models = build_models_for_tests(stage_sales(load(spark, snapshot, "raw_sales")))
    models["wh_fact"] = load(spark, snapshot, "wh_fact")
    return failing_rows.find_non_positive_sales(
        models, {**TEST_SUITE, "wh_fact": TEST_SUITE["fact_sales"]}
    )


CHECK_POSITIVE_SQL = f"WITH {_MODEL_CTES} " + _union_per_column(
    {**_POSITIVE_COLUMNS, "wh_fact": _POSITIVE_COLUMNS["fact_sales"]},
    "sale_id, {column}::DECIMAL(25,13) AS column_value FROM {model} WHERE {column} <= 0",
)


def check_relationships(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the staged sales whose product, retailer, location or channel is missing from the stored warehouse."""
    return failing_rows.find_missing_dimension_members(
        stage_sales(load(spark, snapshot, "raw_sales")), load_star(spark, snapshot)
    )


CHECK_RELATIONSHIPS_SQL = f"""
    WITH {mart()}
    SELECT 'product_id' AS column_name, src_pos, sale_id, product_id::VARCHAR AS missing_key
    FROM staged ANTI JOIN wh_product USING (product_id)
    UNION ALL SELECT 'retailer_id', src_pos, sale_id, retailer_id::VARCHAR
    FROM staged ANTI JOIN wh_retailer USING (retailer_id)
    UNION ALL SELECT 'location', src_pos, sale_id, location
    FROM staged ANTI JOIN wh_location ON location = location_name
    UNION ALL SELECT 'channel', src_pos, sale_id, channel FROM staged ANTI JOIN wh_channel ON channel = channel_name
    WHERE channel IS NOT NULL"""


def check_freshness(spark: SparkSession, snapshot: str) -> DataFrame:
    """Check the freshness of the latest load at 06:00 and 07:00 UTC on the run date and the following day."""
    check_times = [
        RUN_TIME + timedelta(days=day, hours=hour) for day in (0, 1) for hour in (6, 7)
    ]
    return check_raw_freshness(load(spark, snapshot, "raw_sales"), check_times)


CHECK_FRESHNESS_SQL = f"""
    SELECT *, CASE WHEN age_seconds <= 86400 THEN 'pass' WHEN age_seconds <= 172800 THEN 'warn'
        ELSE 'error' END AS status
    FROM (SELECT {RUN_TIME_SQL} + to_hours(hours) AS checked_at, newest_at,
            (epoch_us(checked_at) - epoch_us(newest_at)) // 1000000 AS age_seconds
        FROM (SELECT unnest([6, 7, 30, 31]) AS hours, (SELECT max(inserted_at) FROM raw_sales) AS newest_at))"""
