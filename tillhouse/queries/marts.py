"""Queries that build the data mart from the raw table."""

from datetime import UTC, datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators.joins import lookup_join
from tillhouse.plans import catalog, history, marts
from tillhouse.plans.daily import run_daily_marts
from tillhouse.plans.models import build_channel_members
from tillhouse.plans.staging import VIEW_NAME, publish_staging_view, stage_sales
from tillhouse.queries import RUN_TIME
from tillhouse.queries.sql_parts import (
    RUN_TIME_SQL,
    CSV_SCAN_CTES,
    mart,
    build_ingest_ctes,
    typed,
    as_utc_date,
)
from tillhouse.schemas import MART_SALE, PRODUCT_ATTRIBUTES
from tillhouse.sources.scratch import materialize
from tillhouse.sources.snapshots import (
    load,
    build_raw_query,
    restore_inbox,
    create_scratch_lake,
)

# To exercise incremental models, run them first on the rows loaded before this cutoff, then on all rows.
EARLIER_RUN_TIME = datetime(2025, 10, 1, tzinfo=UTC)
_LOADED_EARLIER_SQL = "inserted_at < TIMESTAMPTZ '2025-10-01 00:00:00+00'"
_SALE_COLUMNS_SQL = "sale_id, product_id, retailer_id, location_id, channel_id, date_id, quantity, unit_price, total_amount"
# All sessions in a Spark application share one catalog.
_CATALOG_LOCK = Lock()


def stg_sales(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish the typed and filtered staging view of the raw table, and return its rows."""
    publish_staging_view(spark, build_raw_query(snapshot))
    return spark.table(VIEW_NAME)


# Excludes transformed_at, which is evaluated at query time.
STG_SALES_SQL = f"WITH {mart()} SELECT * FROM staged"


def mart_channels(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the mart's channels with their hashed surrogate keys, including the null channel."""
    return build_channel_members(stage_sales(load(spark, snapshot, "raw_sales")))


MART_CHANNELS_SQL = f"""
    WITH {mart()}
    SELECT channel, md5(coalesce(channel, '_dbt_utils_surrogate_key_null_')) AS channel_id, count(*) AS staged_rows
    FROM staged GROUP BY channel"""


def mart_dim_product(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rebuild the mart's product dimension from each product's latest staged row."""
    lake = create_scratch_lake(spark)
    marts.build_marts(
        lake, load(spark, snapshot, "raw_sales"), models=["dim_product"], now=RUN_TIME
    )
    return lake.mart_product.read()


_LATEST_PRODUCTS_SQL = """
    SELECT product_id, product_name, brand, category FROM staged
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY inserted_at DESC, src_pos DESC) = 1"""
MART_DIM_PRODUCT_SQL = f"WITH {mart()} SELECT *, {RUN_TIME_SQL} AS updated_at FROM ({_LATEST_PRODUCTS_SQL})"


def mart_dim_location(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the mart's location dimension after an initial load and an incremental merge of new members."""
    raw_df = load(spark, snapshot, "raw_sales")
    lake = create_scratch_lake(spark)
    initial_df = raw_df.filter(col("inserted_at") < EARLIER_RUN_TIME)
    marts.build_marts(lake, initial_df, models=["dim_location"], now=EARLIER_RUN_TIME)
    marts.build_marts(lake, raw_df, models=["dim_location"], now=RUN_TIME)
    return lake.mart_location.read()


MART_DIM_LOCATION_SQL = f"""
    WITH {mart()}
    SELECT md5(location) AS location_id, location, min(if({_LOADED_EARLIER_SQL}, 1, 2)) AS first_run,
        {RUN_TIME_SQL} AS updated_at
    FROM staged GROUP BY location"""


def mart_fact(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rebuild the mart's location and channel dimensions, then its sales fact table."""
    raw_df = load(spark, snapshot, "raw_sales")
    lake = create_scratch_lake(spark)
    marts.build_marts(
        lake, raw_df, models=["dim_location", "dim_channel", "fact_sales"], now=RUN_TIME
    )
    return lake.mart_fact.read()


MART_FACT_SQL = f"WITH {mart()} SELECT {_SALE_COLUMNS_SQL}, {RUN_TIME_SQL} AS transformed_at FROM mart_fact"


def mart_fact_incremental(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the incremental fact table after three runs: rows before the cutoff, all rows, then all rows again."""
    raw_df = load(spark, snapshot, "raw_sales")
    lake = create_scratch_lake(spark)
    for run_no, source_df in enumerate(
        (raw_df.filter(col("inserted_at") < EARLIER_RUN_TIME), raw_df, raw_df), 1
    ):
        marts.append_incremental_fact(lake, source_df, run_no)
    return lake.incremental_fact.read()


MART_FACT_INCREMENTAL_SQL = f"""
    WITH {mart()} SELECT src_pos, {_SALE_COLUMNS_SQL}, inserted_at, if({_LOADED_EARLIER_SQL}, 1, 2) AS run_no FROM mart_fact"""


def mart_fact_certified(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build a deduplicated fact table that accepts decimal prices, and publish it only if its data tests pass."""
    lake = create_scratch_lake(spark)
    marts.publish_certified_fact(lake, load(spark, snapshot, "raw_sales"))
    return lake.certified_fact.read()


MART_FACT_CERTIFIED_SQL = f"""
    WITH {mart(price_pattern="[0-9]+([.][0-9][0-9]?)?(USD)?")}
    SELECT {_SALE_COLUMNS_SQL}, src_pos FROM mart_fact WHERE quantity IS NOT NULL AND price <> 0
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY inserted_at DESC, src_pos DESC) = 1"""


def daily_mart_run(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the daily job to load the inbox into an empty lake; return mart facts joined to product and location."""
    lake = create_scratch_lake(spark)
    run_daily_marts(lake, restore_inbox(spark, snapshot), now=RUN_TIME)
    # Include lineage so that even identical fact rows for a skewed product key can be spread across partitions.
    facts_df = lookup_join(
        lake.mart_fact.read_located(),
        lake.mart_product.read().drop("updated_at"),
        "product_id",
    )
    facts_df = lookup_join(
        facts_df,
        lake.mart_location.read().select("location_id", "location"),
        "location_id",
    )
    return facts_df.select(*MART_SALE, *PRODUCT_ATTRIBUTES, "location")


DAILY_MART_RUN_SQL = f"""
    WITH {CSV_SCAN_CTES}, {build_ingest_ctes("well_formed")}, {mart("ingested")}
    SELECT {_SALE_COLUMNS_SQL}, p.product_name, p.brand, p.category, location
    FROM mart_fact JOIN ({_LATEST_PRODUCTS_SQL}) p USING (product_id)"""


def publish_catalog(spark: SparkSession, snapshot: str) -> DataFrame:
    """Register raw, staging and mart relations, append more raw rows, and describe the catalog from a new session.

    With a persistent metastore, schema names are prefixed to avoid overwriting those of a real lake.
    """
    raw_df = load(spark, snapshot, "raw_sales")
    lake = create_scratch_lake(spark)
    prefix = (
        ""
        if spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        else "rehearsal_"
    )
    lake.raw.append(raw_df.filter(col("inserted_at") < EARLIER_RUN_TIME))
    marts.build_marts(lake, models=["marts"], now=RUN_TIME)
    with _CATALOG_LOCK:
        catalog.publish_catalog(lake, prefix)
        lake.raw.append(raw_df.filter(col("inserted_at") >= EARLIER_RUN_TIME))
        catalog_df = materialize(
            catalog.describe_catalog(
                spark.newSession(), prefix, leave_out=["first_run"]
            )
        )
    return spark.read.parquet(*catalog_df.inputFiles())


_PUBLISHED_RELATIONS = {
    "raw.sales": "FROM raw_sales",
    "staging.stg_sales": f"SELECT *, {RUN_TIME_SQL} AS transformed_at FROM staged",
    "analytics.dim_product": f"""SELECT *, {RUN_TIME_SQL} AS updated_at
        FROM ({_LATEST_PRODUCTS_SQL.replace("FROM staged", f"FROM staged WHERE {_LOADED_EARLIER_SQL}")})""",
    "analytics.dim_location": f"""SELECT DISTINCT md5(location) AS location_id, location, {RUN_TIME_SQL} AS updated_at
        FROM staged WHERE {_LOADED_EARLIER_SQL}""",
    "analytics.fact_sales": f"SELECT {_SALE_COLUMNS_SQL}, {RUN_TIME_SQL} AS transformed_at FROM mart_fact WHERE {_LOADED_EARLIER_SQL}",
}
# Excludes data_type, because DuckDB and Spark use different type names.
PUBLISH_CATALOG_SQL = f"WITH {mart()} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS relation_name, column_name, if('{name}' LIKE 'staging%', 'view', 'table') AS relation_kind,
        row_count, row_count - filled AS null_count
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ({query}))
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))"""
    for name, query in _PUBLISHED_RELATIONS.items()
)


def product_history(spark: SparkSession, snapshot: str) -> DataFrame:
    """Store every version of each product with its validity period (SCD Type 2)."""
    lake = create_scratch_lake(spark)
    history.store_product_history(lake, load(spark, snapshot, "raw_sales"))
    return lake.product_history.read()


_PRODUCT_VERSION_CTES = f"""{typed()},
    loads AS (
        SELECT product_id, inserted_at, (productname, brand, category) AS described, productname, brand, category
        FROM typed WHERE product_id IS NOT NULL AND productname IS NOT NULL
        QUALIFY src_pos = max(src_pos) OVER (PARTITION BY product_id, inserted_at)),
    starts AS (
        SELECT * FROM loads
        QUALIFY described IS DISTINCT FROM lag(described) OVER (PARTITION BY product_id ORDER BY inserted_at)),
    versions AS (
        SELECT product_id, (row_number() OVER w)::INT AS version_no, productname AS product_name, brand, category,
            inserted_at AS valid_from, lead(inserted_at) OVER w AS valid_to, valid_to IS NULL AS is_current
        FROM starts WINDOW w AS (PARTITION BY product_id ORDER BY inserted_at))"""
PRODUCT_HISTORY_SQL = f"WITH {_PRODUCT_VERSION_CTES} SELECT * FROM versions"


def sales_as_of_version(spark: SparkSession, snapshot: str) -> DataFrame:
    """Join each staged sale to its product version as of the end of the sale date."""
    raw_df = load(spark, snapshot, "raw_sales")
    sales_df = stage_sales(raw_df).select(
        "src_pos", "sale_id", "product_id", "sale_date", "price"
    )
    return history.with_product_version(
        sales_df, history.build_product_versions(raw_df)
    )


SALES_AS_OF_VERSION_SQL = f"""
    WITH {mart()}, {_PRODUCT_VERSION_CTES}
    SELECT src_pos, sale_id, s.product_id, sale_date, price, version_no, v.product_name, v.brand, v.category
    FROM staged s LEFT JOIN versions v ON s.product_id = v.product_id AND {as_utc_date("valid_from")} <= sale_date
        AND (is_current OR {as_utc_date("valid_to")} > sale_date)"""
