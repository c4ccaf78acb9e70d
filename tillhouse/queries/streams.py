"""Streaming queries. Each replays a snapshot in batches, stopping and restarting the job after every batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tillhouse.lake import Lake
from tillhouse.queries import RUN_TIME
from tillhouse.queries.sql_parts import (
    FIELD_LIST,
    CSV_SCAN_CTES,
    validate_rows_sql,
    mart,
    build_ingest_ctes,
    typed,
    as_utc_date,
    warehouse,
)
from tillhouse.schemas import FIELDS
from tillhouse.session import settings
from tillhouse.sources.archive import get_archive_stats
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.snapshots import (
    write_out_of_order_batches,
    write_inbox_in_two_batches,
    load,
    restore_lake,
    create_scratch_lake,
)
from tillhouse.star import DIMENSION_NAME_COLUMNS, SALE_FACT_COLUMNS, Star
from tillhouse.streaming import live
from tillhouse.streaming.inbox import watch_inbox

_INGEST_CTES = f"{CSV_SCAN_CTES}, {build_ingest_ctes('well_formed', always_clean=True)}"


def _replay_files(spark: SparkSession, snapshot: str, **options) -> Lake:
    lake = create_scratch_lake(spark)
    inbox = create_scratch_folder(spark, "inbox")
    for _ in write_inbox_in_two_batches(load(spark, snapshot, "inbox_lines"), inbox):
        # All files in a batch land at the same time, so ingest them together.
        watch_inbox(lake, inbox, portion_bytes=None, **options).awaitTermination()
    return lake


def _replay_rows(
    lake: Lake, snapshot: str, start_query: Callable[[Lake, DataFrame], StreamingQuery]
) -> Lake:
    spark = lake.spark
    source_folder = create_scratch_folder(lake.spark, "arrivals")
    # Use one partition per core: Spark never coalesces state partitions, and each writes files every micro-batch.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    for _ in write_out_of_order_batches(
        load(spark, snapshot, "raw_sales"), source_folder
    ):
        with settings(spark, shuffle_conf):
            query = start_query(lake, live.read_raw_stream(spark, source_folder))
        query.awaitTermination()
    return lake


def stream_ingest(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest each file exactly once as it arrives and return the raw table."""
    return (
        _replay_files(spark, snapshot)
        .raw.read()
        .select("source_file", *FIELDS, "batch_id", "inserted_at")
    )


# Excludes batch_id and inserted_at, which depend on when files arrive.
STREAM_INGEST_SQL = (
    f"WITH {_INGEST_CTES} SELECT source_file, {FIELD_LIST} FROM ingested"
)


def stream_warehouse_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the warehouse incrementally as files arrive and return the facts with their dimension names."""
    return (
        Star.of(_replay_files(spark, snapshot, warehouse=True))
        .named_facts()
        .select(*SALE_FACT_COLUMNS, *DIMENSION_NAME_COLUMNS)
    )


# Excludes location_id and channel_id, which depend on arrival order.
STREAM_WAREHOUSE_LOAD_SQL = f"""
    WITH {_INGEST_CTES},
    {warehouse("ingested", from_empty=True, sales_filter="productname IS NOT NULL AND retailername IS NOT NULL")}
    SELECT f.* EXCLUDE (location_id, channel_id), product_name, retailer_name, location_name, channel_name
    FROM new_facts f JOIN dim_product USING (product_id) JOIN dim_retailer USING (retailer_id)
    JOIN dim_location USING (location_id) JOIN dim_channel USING (channel_id)"""


def stream_archive(spark: SparkSession, snapshot: str) -> DataFrame:
    """Archive each incoming file after loading it and return its archive stats and raw table row count."""
    archive = create_scratch_folder(spark, "archive")
    lake = _replay_files(spark, snapshot, archive=archive, run_date=RUN_TIME.date())
    row_counts = (
        lake.raw.read().groupBy("source_file").agg(count("*").alias("rows_loaded"))
    )
    return (
        get_archive_stats(spark, archive, RUN_TIME.date())
        .join(row_counts, "source_file", "left")
        .fillna(0)
    )


# Excludes archive_path, which depends on the archive location.
STREAM_ARCHIVE_SQL = f"""
    WITH {_INGEST_CTES}
    SELECT source_file, count(*) AS line_count, sum(strlen(line_text) + 1)::BIGINT AS byte_count,
        (SELECT count(*) FROM ingested r WHERE r.source_file = f.source_file) AS rows_loaded
    FROM inbox_lines f GROUP BY source_file"""


def stream_dedupe_sales(spark: SparkSession, snapshot: str) -> DataFrame:
    """Deduplicate the raw stream by sale ID, keeping each sale's first occurrence and its occurrence count."""
    return live.sale_copies(
        _replay_rows(create_scratch_lake(spark), snapshot, live.track_sale_copies)
    )


STREAM_DEDUPE_SALES_SQL = f"""
    WITH {typed()}
    SELECT sale_id, src_pos AS first_src_pos, batch_id AS first_batch_id, inserted_at AS first_seen,
        max(inserted_at) OVER w AS last_seen, count(*) OVER w AS copies
    FROM typed WHERE sale_id IS NOT NULL WINDOW w AS (PARTITION BY sale_id)
    QUALIFY row_number() OVER (w ORDER BY inserted_at, src_pos) = 1"""


def stream_product_upsert(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert the product dimension from the stream, handling out-of-order rows."""
    return _replay_rows(
        restore_lake(spark, snapshot, "wh_product"), snapshot, live.maintain_products
    ).live_products.read()


STREAM_PRODUCT_UPSERT_SQL = f"""
    WITH {typed()},
    changed AS (
        SELECT product_id, productname AS product_name, brand, category, inserted_at AS last_inserted_at,
            src_pos AS last_src_pos
        FROM typed WHERE product_id IS NOT NULL AND productname IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY inserted_at DESC, src_pos DESC) = 1)
    SELECT * FROM changed
    UNION ALL SELECT product_id, product_name, brand, category, NULL, NULL
    FROM wh_product ANTI JOIN changed USING (product_id)"""


def stream_daily_revenue(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate revenue by sale date and channel from the stream, updating past dates when late data arrives."""
    return _replay_rows(
        create_scratch_lake(spark), snapshot, live.maintain_daily_revenue
    ).live_daily_revenue.read()


STREAM_DAILY_REVENUE_SQL = f"""
    WITH {mart()}
    SELECT sale_date, channel, count(*) AS sale_count, coalesce(sum(quantity), 0)::BIGINT AS units,
        sum(price)::DECIMAL(22,2) AS revenue
    FROM mart_fact GROUP BY 1, 2"""


def stream_quality_monitor(spark: SparkSession, snapshot: str) -> DataFrame:
    """Monitor the rate of invalid raw rows over 48-hour sliding windows and flag windows above 2%."""
    return _replay_rows(
        create_scratch_lake(spark), snapshot, live.monitor_quality
    ).live_quality.read()


STREAM_QUALITY_MONITOR_SQL = f"""
    SELECT timezone('UTC', ({as_utc_date("inserted_at")} - days_back)::TIMESTAMP) AS window_start, count(*) AS row_count,
        count(*) FILTER (NOT date_ok) AS bad_dates, count(*) FILTER (NOT quantity_ok) AS bad_quantities,
        count(*) FILTER (NOT price_ok) AS bad_prices, count(*) FILTER (NOT row_ok) AS invalid_rows,
        invalid_rows * 50 > row_count AS alert
    FROM (SELECT *, unnest([0, 1]) AS days_back FROM {validate_rows_sql("raw_sales")}) GROUP BY 1"""


def stream_retailer_freshness(spark: SparkSession, snapshot: str) -> DataFrame:
    """Sessionize each retailer's loads from the stream, starting a new period after a gap of over 48 hours."""
    return live.delivery_periods(
        _replay_rows(create_scratch_lake(spark), snapshot, live.track_retailer_loads)
    )


STREAM_RETAILER_FRESHNESS_SQL = f"""
    WITH {typed()},
    gaps AS (
        SELECT retailer_id, inserted_at, epoch_us(inserted_at)
            - epoch_us(lag(inserted_at) OVER (PARTITION BY retailer_id ORDER BY inserted_at)) > 172800000000 AS broken
        FROM typed WHERE retailer_id IS NOT NULL)
    SELECT retailer_id, min(inserted_at) AS first_load, max(inserted_at) AS last_load, count(*) AS row_count
    FROM (SELECT *, count(*) FILTER (broken) OVER (PARTITION BY retailer_id ORDER BY inserted_at) AS period FROM gaps)
    GROUP BY retailer_id, period"""
