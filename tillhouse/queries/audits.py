"""Audits of the raw table: load history, duplicates, and rows that are not loaded downstream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tillhouse.operators import profiling
from tillhouse.plans.repairs import undo_reloads
from tillhouse.quality import loads, losses
from tillhouse.queries.sql_parts import FIELD_LIST, mart, typed, as_utc_date, warehouse
from tillhouse.schemas import FIELDS
from tillhouse.sources.snapshots import load, load_star, restore_lake


def pending_sales(spark: SparkSession, snapshot: str) -> DataFrame:
    """List and count the raw rows whose sale is not yet in the warehouse, in sale id string order."""
    return losses.find_pending_rows(
        load(spark, snapshot, "raw_sales"), load(spark, snapshot, "wh_fact")
    )


PENDING_SALES_SQL = f"""
    WITH {typed()}
    SELECT src_pos, saleid, row_number() OVER (ORDER BY saleid NULLS LAST, src_pos) AS sort_no,
        count(*) OVER () AS pending_total
    FROM typed ANTI JOIN wh_fact USING (sale_id)"""


def skipped_sales(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the pending raw rows that the warehouse load skips, each with the first applicable reason."""
    star = load_star(spark, snapshot)
    return losses.find_skipped_rows(
        load(spark, snapshot, "raw_sales"), star.facts, star.products, star.retailers
    )


SKIPPED_SALES_SQL = f"""
    WITH {warehouse()}
    SELECT src_pos, saleid, batch_id, coalesce(fault, 'duplicate') AS reason FROM faulted
    QUALIFY fault IS NOT NULL OR row_number() OVER (PARTITION BY sale_id, fault ORDER BY inserted_at, src_pos) > 1"""


def staging_drop_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the raw row counts and amounts kept in or dropped from the mart, by batch and drop reason."""
    return losses.summarise_staging_drops(load(spark, snapshot, "raw_sales"))


STAGING_DROP_REPORT_SQL = f"""
    WITH {mart()}, {typed()}
    SELECT c.batch_id, CASE WHEN c.sale_id IS NULL THEN 'sale_id' WHEN c.product_id IS NULL THEN 'product_id'
            WHEN c.retailer_id IS NULL THEN 'retailer_id' WHEN sale_date IS NULL THEN 'date'
            WHEN c.quantity IS NULL THEN 'quantity' WHEN c.price IS NULL AND amount IS NOT NULL THEN 'price_format'
            WHEN c.price IS NULL THEN 'price' WHEN c.channel IS NULL THEN 'channel' ELSE 'kept' END AS outcome,
        count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(22,2) AS amount
    FROM converted c JOIN typed USING (src_pos) GROUP BY 1, 2"""


def reconcile_warehouse_mart(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the sales that differ between the warehouse and the mart when both are built from the same raw rows."""
    return losses.find_warehouse_mart_mismatches(load(spark, snapshot, "raw_sales"))


RECONCILE_WAREHOUSE_MART_SQL = f"""
    WITH {mart()}, {warehouse(from_empty=True)}
    SELECT * FROM (
        SELECT coalesce(w.sale_id, m.sale_id) AS sale_id,
            CASE WHEN count(m.sale_id) = 0 THEN 'warehouse_only' WHEN count(w.sale_id) = 0 THEN 'mart_only'
                WHEN count(*) > 1 THEN 'mart_repeated'
                WHEN bool_or((w.product_id, w.retailer_id, w.date_id, w.quantity, w.total_amount)
                    IS DISTINCT FROM (m.product_id, m.retailer_id, m.date_id, m.quantity, m.total_amount))
                THEN 'values_differ' END AS status,
            max(w.total_amount) AS warehouse_amount, count(m.sale_id) AS mart_rows,
            sum(m.total_amount)::DECIMAL(22,2) AS mart_amount
        FROM new_facts w FULL JOIN mart_fact m ON w.sale_id = m.sale_id GROUP BY 1)
    WHERE status IS NOT NULL"""


def raw_batch_ledger(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarise each batch in the raw table: file, load time, row count, date range and number of new sales."""
    return loads.summarise_batches(load(spark, snapshot, "raw_sales"))


RAW_BATCH_LEDGER_SQL = f"""
    WITH {typed()}
    SELECT batch_id, min(source_file) AS source_file, max(inserted_at) AS loaded_at, count(*) AS row_count,
        count(DISTINCT sale_id) AS sale_ids, count(sale_id) FILTER (copy_no = 1) AS new_sale_ids,
        min(date_id) AS first_date, max(date_id) AS last_date
    FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY inserted_at, src_pos) AS copy_no FROM typed)
    GROUP BY batch_id"""


def replayed_batches(spark: SparkSession, snapshot: str) -> DataFrame:
    """Detect files whose content was ingested more than once, even under a different file name."""
    return loads.find_replayed_batches(load(spark, snapshot, "raw_sales"))


REPLAYED_BATCHES_SQL = f"""
    SELECT batch_id, first(batch_id) OVER (PARTITION BY content ORDER BY since, batch_id) AS original_batch_id,
        row_count
    FROM (SELECT batch_id, list_sort(list([{FIELD_LIST}])) AS content, min(inserted_at) AS since, count(*) AS row_count
        FROM raw_sales WHERE batch_id IS NOT NULL GROUP BY batch_id)
    QUALIFY batch_id <> original_batch_id"""


def raw_undo_reloads(spark: SparkSession, snapshot: str) -> DataFrame:
    """Delete all but the first load of each file from the raw table, and count rows per load before and after."""
    lake = restore_lake(spark, snapshot, "raw_sales")
    before_df = lake.raw.read().withColumn("is_after", lit(False))
    undo_reloads(lake)
    combined_df = before_df.unionByName(
        lake.raw.read().withColumn("is_after", lit(True))
    )
    return combined_df.groupBy("source_file", "batch_id").agg(
        count_if(~col("is_after")).alias("rows_before"),
        count_if("is_after").alias("rows_after"),
    )


RAW_UNDO_RELOADS_SQL = """
    WITH firsts AS (
        SELECT source_file, first(batch_id ORDER BY inserted_at, src_pos) AS first_batch FROM raw_sales
        WHERE batch_id IS NOT NULL GROUP BY source_file)
    SELECT source_file, batch_id, count(*) AS rows_before,
        count(*) FILTER (coalesce(batch_id = first_batch, true)) AS rows_after
    FROM raw_sales LEFT JOIN firsts USING (source_file) GROUP BY ALL"""


def resent_sale_changes(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the field-level changes between consecutive records of each resent sale."""
    return loads.find_resent_sale_changes(load(spark, snapshot, "raw_sales"))


RESENT_SALE_CHANGES_SQL = f"""
    WITH {typed()},
    cells AS (
        SELECT sale_id, inserted_at, src_pos,
            unnest(['productid', 'retailerid', 'channel', 'location', 'quantity', 'price', 'saledate']) AS column_name,
            unnest([productid, retailerid, channel, location, quantity, price, saledate]) AS written,
            unnest([product_id::TEXT, retailer_id::TEXT, NULL, NULL, units::TEXT, amount::TEXT, date_id::TEXT]) AS meant
        FROM typed WHERE sale_id IS NOT NULL)
    SELECT sale_id, src_pos, lag(src_pos) OVER w AS previous_src_pos, column_name,
        lag(written) OVER w AS old_value, written AS new_value
    FROM cells WINDOW w AS (PARTITION BY sale_id, column_name ORDER BY inserted_at, src_pos)
    QUALIFY previous_src_pos IS NOT NULL AND coalesce(meant <> lag(meant) OVER w, written IS DISTINCT FROM old_value)"""


def late_arrival_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report raw row counts and amounts by the lag between sale date and load date."""
    return loads.summarise_late_arrivals(load(spark, snapshot, "raw_sales"))


LATE_ARRIVAL_REPORT_SQL = f"""
    WITH {typed()}
    SELECT date_trunc('month', {as_utc_date("inserted_at")})::DATE AS load_month,
        CASE WHEN days > 30 THEN 'older' WHEN days > 7 THEN 'month' WHEN days > 1 THEN 'week'
            WHEN days >= 0 THEN 'prompt' WHEN days < 0 THEN 'future' ELSE 'undated' END AS lag_band,
        count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(22,2) AS amount, max(days)::INT AS max_lag_days
    FROM (SELECT *, {as_utc_date("inserted_at")} - date_id AS days FROM typed) GROUP BY 1, 2"""


def approx_column_cardinality(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the cardinality of every raw column, to size dimensions and detect broken keys."""
    return profiling.count_distinct_values(load(spark, snapshot, "raw_sales"), FIELDS)


def approx_frequent_keys(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the products, retailers and locations that each account for at least 1% of raw rows."""
    return profiling.find_frequent_values(
        load(spark, snapshot, "raw_sales"), ["productid", "retailerid", "location"]
    )
