"""Queries that load the warehouse from the raw table and publish it to downstream consumers."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lag,
    lit,
    when,
)

from tillhouse.analytics.identity import canonicalize_location_spellings
from tillhouse.analytics.revenue import monthly_summary
from tillhouse.functions.money import total
from tillhouse.functions.rules import row_is_valid
from tillhouse.lake import Lake
from tillhouse.operators.columns import union_all
from tillhouse.operators.joins import lookup_join, lookup_join_all, split_by_ids
from tillhouse.plans import dimensions, exports
from tillhouse.plans.audited import run_audited_load
from tillhouse.plans.daily import run_daily_warehouse
from tillhouse.plans.repairs import (
    apply_corrections,
    merge_locations,
    roll_back_batches,
)
from tillhouse.plans.staging import stage_sales
from tillhouse.plans.warehouse import backfill_calendar, load_warehouse, table_sizes
from tillhouse.queries import RUN_TIME
from tillhouse.queries.sql_parts import (
    RUN_TIME_SQL,
    CSV_SCAN_CTES,
    SPLIT_LINES_CTE,
    cell_at,
    validate_rows_sql,
    mart,
    build_ingest_ctes,
    typed,
    warehouse,
)
from tillhouse.schemas import FACT_SALES, HEADER_NAMES, PRODUCT_ATTRIBUTES
from tillhouse.session import run_concurrently
from tillhouse.sources.database import embedded_database
from tillhouse.sources.scratch import freeze, materialize, create_scratch_folder
from tillhouse.sources.snapshots import (
    WAREHOUSE_TABLES,
    load,
    load_star,
    restore_lake,
    restore_inbox,
    create_scratch_lake,
)
from tillhouse.star import (
    KEY_COLUMNS,
    DIMENSION_NAME_COLUMNS,
    SALE_FACT_COLUMNS,
    Star,
    sales_of,
)


def dim_product_upsert(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert the product dimension from the raw table, overwriting attributes (SCD Type 1) with no deletes."""
    lake = restore_lake(spark, snapshot, "wh_product")
    dimensions.upsert_products(lake, load(spark, snapshot, "raw_sales"), RUN_TIME)
    return lake.dim_product.read()


DIM_PRODUCT_UPSERT_SQL = f"WITH {warehouse()} SELECT * FROM dim_product"


def dim_retailer_upsert(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert the retailer dimension from the raw table, overwriting names (SCD Type 1) with no deletes."""
    lake = restore_lake(spark, snapshot, "wh_retailer")
    dimensions.upsert_retailers(lake, load(spark, snapshot, "raw_sales"), RUN_TIME)
    return lake.dim_retailer.read()


DIM_RETAILER_UPSERT_SQL = f"WITH {warehouse()} SELECT * FROM dim_retailer"


def dim_location_serial(spark: SparkSession, snapshot: str) -> DataFrame:
    """Assign sequential surrogate keys to new locations in the raw table and return the location dimension."""
    lake = restore_lake(spark, snapshot, "wh_location")
    dimensions.add_locations(lake, load(spark, snapshot, "raw_sales"), RUN_TIME)
    return lake.dim_location.read()


DIM_LOCATION_SERIAL_SQL = f"WITH {warehouse()} SELECT * FROM dim_location"


def dim_channel_serial(spark: SparkSession, snapshot: str) -> DataFrame:
    """Assign sequential surrogate keys to new channels in the raw table and return the channel dimension."""
    lake = restore_lake(spark, snapshot, "wh_channel")
    dimensions.add_channels(lake, load(spark, snapshot, "raw_sales"), RUN_TIME)
    return lake.dim_channel.read()


DIM_CHANNEL_SERIAL_SQL = f"WITH {warehouse()} SELECT * FROM dim_channel"


def warehouse_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the fact table after an incremental load that refreshes all five dimensions, then inserts new sales."""
    lake = restore_lake(spark, snapshot, *WAREHOUSE_TABLES)
    load_warehouse(lake, load(spark, snapshot, "raw_sales"), now=RUN_TIME)
    return lake.fact_sales.read()


WAREHOUSE_LOAD_SQL = f"WITH {warehouse()} SELECT * FROM wh_fact UNION ALL SELECT *, {RUN_TIME_SQL} FROM new_facts"


def warehouse_restart(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return table sizes after each of three attempts: a load that stops before the facts, a retry and a rerun."""
    raw = load(spark, snapshot, "raw_sales")
    root = restore_lake(spark, snapshot, *WAREHOUSE_TABLES).root
    initial_sizes = table_sizes(Lake(spark, root))
    attempt_sizes = []
    attempts = [
        (dimensions.refresh_dimensions, dimensions.reduce_to_dimension_rows(raw)),
        (load_warehouse, raw),
        (load_warehouse, raw),
    ]
    for attempt, (job, input_df) in enumerate(attempts, 1):
        # Reopen the lake so each attempt sees only persisted state.
        lake = Lake(spark, root)
        job(lake, input_df, now=RUN_TIME)
        attempt_sizes.append(table_sizes(lake).withColumn("attempt", lit(attempt)))
    sizes = union_all([initial_sizes.withColumn("attempt", lit(0)), *attempt_sizes])
    rows_added = col("row_count") - lag("row_count").over(
        Window.partitionBy("table_name").orderBy("attempt")
    )
    history = sizes.select(
        "attempt",
        "table_name",
        "row_count",
        rows_added.alias("rows_added"),
        "total_amount",
    )
    return history.filter(col("attempt") > 0)


WAREHOUSE_RESTART_SQL = f"""
    WITH {warehouse()},
    sizes(table_name, stored, loaded, loaded_by) AS (VALUES
        ('dim_product', (SELECT count(*) FROM wh_product), (SELECT count(*) FROM dim_product), 1),
        ('dim_retailer', (SELECT count(*) FROM wh_retailer), (SELECT count(*) FROM dim_retailer), 1),
        ('dim_location', (SELECT count(*) FROM wh_location), (SELECT count(*) FROM dim_location), 1),
        ('dim_channel', (SELECT count(*) FROM wh_channel), (SELECT count(*) FROM dim_channel), 1),
        ('dim_date', 0, 731, 1),
        ('fact_sales', (SELECT count(*) FROM wh_fact),
            (SELECT count(*) FROM wh_fact) + (SELECT count(*) FROM new_facts), 2))
    SELECT attempt, table_name, if(attempt < loaded_by, stored, loaded) AS row_count,
        if(attempt = loaded_by, loaded - stored, 0) AS rows_added,
        CASE WHEN table_name = 'fact_sales' THEN (SELECT coalesce(sum(total_amount), 0) FROM wh_fact)
            + if(attempt > 1, (SELECT coalesce(sum(total_amount), 0) FROM new_facts), 0)
        END::DECIMAL(22,2) AS total_amount
    FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM sizes)"""


def calendar_backfill(spark: SparkSession, snapshot: str) -> DataFrame:
    """Extend the calendar to 2023-2026, then backfill and return sales skipped only for an out-of-range date."""
    raw = load(spark, snapshot, "raw_sales")
    lake = restore_lake(spark, snapshot, *WAREHOUSE_TABLES)
    load_warehouse(lake, raw, now=RUN_TIME)
    extended_calendar = dimensions.Calendar(date(2023, 1, 1), date(2026, 12, 31))
    return backfill_calendar(lake, raw, extended_calendar, RUN_TIME).select(
        *SALE_FACT_COLUMNS
    )


CALENDAR_BACKFILL_SQL = f"""
    WITH {warehouse()}
    SELECT * EXCLUDE (fault, inserted_at, src_pos) FROM keyed ANTI JOIN new_facts USING (sale_id)
    WHERE fault = 'date' AND year(date_id) BETWEEN 2023 AND 2026
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY inserted_at, src_pos) = 1"""


def daily_warehouse_run(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the daily load from the inbox into an empty lake and return the facts with their dimension names."""
    lake = create_scratch_lake(spark)
    run_daily_warehouse(
        lake,
        restore_inbox(spark, snapshot),
        create_scratch_folder(spark, "archive"),
        now=RUN_TIME,
    )
    enriched_facts = lookup_join(
        Star.of(lake).named_facts(),
        lake.dim_date.read().select("date_id", "day_name"),
        "date_id",
    )
    return enriched_facts.select(
        *SALE_FACT_COLUMNS, *DIMENSION_NAME_COLUMNS, "day_name"
    )


DAILY_WAREHOUSE_RUN_SQL = f"""
    WITH {CSV_SCAN_CTES}, {build_ingest_ctes("well_formed")}, {warehouse("ingested", from_empty=True)}
    SELECT f.*, product_name, retailer_name, location_name, channel_name, dayname(date_id) AS day_name
    FROM new_facts f JOIN dim_product USING (product_id) JOIN dim_retailer USING (retailer_id)
    JOIN dim_location USING (location_id) JOIN dim_channel USING (channel_id)"""


def daily_audited_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load inbox files into the warehouse, mapping columns by name, and reconcile row counts from file to fact."""
    return run_audited_load(
        restore_lake(spark, snapshot, *WAREHOUSE_TABLES),
        restore_inbox(spark, snapshot),
        now=RUN_TIME,
    )


_CELLS_BY_NAME_SQL = ", ".join(
    cell_at(f"list_position(names, '{header}')") + f" AS {name}"
    for name, header in HEADER_NAMES.items()
)
DAILY_AUDITED_LOAD_SQL = f"""
    WITH {SPLIT_LINES_CTE},
    headers AS (
        SELECT source_file, string_split(arg_min(line_text, line_no), ',') AS names,
            list_has_all(names, ['SaleID', 'Quantity', 'Price', 'Date']) AND list_unique(names) = len(names)
                AND list_has_all({list(HEADER_NAMES.values())}, names) AS accepted
        FROM inbox_lines GROUP BY 1),
    split AS (
        SELECT *, CASE WHEN len(written) = len(names) THEN written END AS cells
        FROM split_lines JOIN headers USING (source_file)),
    well_formed AS (SELECT source_file, line_no, {_CELLS_BY_NAME_SQL} FROM split WHERE accepted AND cells IS NOT NULL),
    {build_ingest_ctes("well_formed")}, {warehouse("ingested")},
    counted AS (
        SELECT source_file, 1 AS rows_read, (accepted AND cells IS NULL)::INT AS malformed FROM split
        UNION ALL BY NAME SELECT source_file, (NOT row_ok)::INT AS invalid_after, (NOT date_ok)::INT AS bad_dates,
            (NOT quantity_ok)::INT AS bad_quantities, (NOT price_ok)::INT AS bad_prices, row_ok::INT AS duplicates
        FROM screened
        UNION ALL BY NAME SELECT source_file, -1 AS duplicates, 1 AS loaded,
            (f.sale_id IS NOT NULL)::INT AS already_stored, (n.sale_id IS NOT NULL)::INT AS inserted,
            1 - already_stored - inserted AS skipped
        FROM typed t LEFT JOIN wh_fact f ON t.sale_id = f.sale_id LEFT JOIN traced_facts n USING (src_pos))
    SELECT source_file, if(accepted, 'accepted', 'refused') AS status,
        coalesce(sum(COLUMNS(c.* EXCLUDE source_file)), 0)::BIGINT
    FROM headers LEFT JOIN counted c USING (source_file) GROUP BY 1, 2"""


def warehouse_withdraw_batches(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run a load, roll back batches with over 2% invalid rows, and return deleted facts with any replacements."""
    lake = restore_lake(spark, snapshot, "raw_sales", *WAREHOUSE_TABLES)
    exceeds_threshold = 50 * count_if(~row_is_valid()) > count("*")
    bad_batches = (
        lake.raw.read()
        .groupBy("batch_id")
        .agg(exceeds_threshold.alias("is_bad"))
        .filter("is_bad")
    )
    _, bad_batches = run_concurrently(
        spark,
        partial(load_warehouse, lake, now=RUN_TIME),
        partial(materialize, bad_batches),
    )
    deleted = roll_back_batches(lake, bad_batches, RUN_TIME)
    deleted = deleted.selectExpr(
        "sale_id", "batch_id AS withdrawn_batch_id", "total_amount AS withdrawn_amount"
    )
    outcome = when(isnull("src_pos"), "removed").otherwise("replaced").alias("outcome")
    replacements, _ = split_by_ids(
        lake.fact_sales.read_located(), deleted.select("sale_id")
    )
    joined = deleted.join(replacements.hint("merge"), "sale_id", "left")
    return joined.select(
        *deleted.columns, outcome, "src_pos", "date_id", "quantity", "total_amount"
    )


WAREHOUSE_WITHDRAW_BATCHES_SQL = f"""
    WITH {warehouse()},
    withdrawn AS (
        SELECT src_pos, batch_id FROM {validate_rows_sql("raw_sales")} WHERE batch_id IS NOT NULL
        WINDOW w AS (PARTITION BY batch_id) QUALIFY 50 * count(*) FILTER (NOT row_ok) OVER w > count(*) OVER w),
    others AS (
        SELECT * FROM keyed ANTI JOIN withdrawn USING (src_pos) WHERE fault IS NULL
        QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY inserted_at, src_pos) = 1)
    SELECT sale_id, batch_id AS withdrawn_batch_id, f.total_amount AS withdrawn_amount,
        if(o.src_pos IS NULL, 'removed', 'replaced') AS outcome, o.src_pos, o.date_id, o.quantity, o.total_amount
    FROM traced_facts f JOIN withdrawn USING (src_pos) LEFT JOIN others o USING (sale_id)"""


def warehouse_merge_locations(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run a load, merge misspelled locations into canonical ones, and count facts per location before and after."""
    raw = load(spark, snapshot, "raw_sales")
    lake = restore_lake(spark, snapshot, *WAREHOUSE_TABLES)
    load_warehouse(lake, raw, now=RUN_TIME)
    locations = lake.dim_location.read()
    stats_before = (
        lake.fact_sales.read()
        .groupBy("location_id")
        .agg(count("*").alias("facts_before"))
    )
    merge_locations(lake, canonicalize_location_spellings(raw))
    measures = (
        count("*").alias("facts_after"),
        total("total_amount").alias("revenue_after"),
    )
    stats_after = lake.fact_sales.read().groupBy("location_id").agg(*measures)
    for lookup_df in (
        lake.merged_locations.read().drop("location_name"),
        stats_before,
        stats_after,
    ):
        locations = locations.join(lookup_df, "location_id", "left")
    locations = locations.withColumn(
        "surviving_id", coalesce("surviving_id", "location_id")
    )
    return locations.drop("created_at", "updated_at").fillna(0)


def fact_apply_corrections(spark: SparkSession, snapshot: str) -> DataFrame:
    """Merge corrected quantities, prices and dates from resubmitted sales and return the fact table."""
    lake = restore_lake(spark, snapshot, "wh_fact")
    corrected = apply_corrections(lake, load(spark, snapshot, "raw_sales")).withColumn(
        "corrected", lit(True)
    )
    flagged_facts = (
        lake.fact_sales.read()
        .join(corrected, "sale_id", "left")
        .fillna({"corrected": False})
    )
    return flagged_facts.select(*SALE_FACT_COLUMNS, "corrected")


FACT_APPLY_CORRECTIONS_SQL = f"""
    WITH {typed()},
    latest AS (
        SELECT * FROM typed WHERE units > 0 AND unit_price IS NOT NULL AND year(date_id) IN (2024, 2025)
        QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY inserted_at DESC, src_pos DESC) = 1)
    SELECT f.sale_id, f.product_id, f.retailer_id, location_id, channel_id,
        coalesce(c.date_id, f.date_id) AS date_id, coalesce(units, f.quantity) AS quantity,
        coalesce(c.unit_price, f.unit_price) AS unit_price, coalesce(amount, total_amount) AS total_amount,
        c.sale_id IS NOT NULL AS corrected
    FROM wh_fact f LEFT JOIN latest c
        ON c.sale_id = f.sale_id AND (units <> f.quantity OR amount <> total_amount OR c.date_id <> f.date_id)"""


def fact_layout(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write the facts partitioned by month and clustered by dimension keys, then summarize the output by month."""
    return monthly_summary(restore_lake(spark, snapshot, "wh_fact").fact_sales.read())


FACT_LAYOUT_SQL = """
    SELECT date_trunc('month', date_id)::DATE AS sale_month, count(*) AS row_count,
        count(DISTINCT product_id) AS products, count(DISTINCT retailer_id) AS retailers,
        count(*) - count(location_id) AS null_locations, sum(total_amount)::DECIMAL(22,2) AS revenue,
        min(date_id) AS first_date, max(date_id) AS last_date
    FROM wh_fact GROUP BY 1"""


def fact_drill_through(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write the facts, then look them up by each of the five dimension keys of the highest-ID sale with a location."""
    lake = restore_lake(spark, snapshot, "wh_fact")
    facts = lake.fact_sales.read()
    last_sale = (
        facts.filter(isnotnull("location_id"))
        .orderBy(desc("sale_id"))
        .select(*KEY_COLUMNS)
        .first()
    )
    matches = {
        column: (
            sales_of(lake, column, last_sale[column]) if last_sale else facts.limit(0)
        )
        for column in KEY_COLUMNS
    }
    return union_all(
        df.select(lit(column).alias("lookup_column"), "*")
        for column, df in matches.items()
    )


FACT_DRILL_THROUGH_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS lookup_column, * FROM wh_fact
    WHERE {column} = (SELECT arg_max({column}, sale_id) FROM wh_fact WHERE location_id IS NOT NULL)"""
    for column in KEY_COLUMNS
)


def sales_wide_export(spark: SparkSession, snapshot: str) -> DataFrame:
    """Export the star schema as a denormalized table for reporting tools and return the export."""
    return exports.export_wide_sales(
        load_star(spark, snapshot), create_scratch_folder(spark, "export")
    ).read()


SALES_WIDE_EXPORT_SQL = """
    SELECT sale_id, date_id, year(date_id)::INT AS year, quarter(date_id)::INT AS quarter,
        dayname(date_id) AS day_name, isodow(date_id) > 5 AS is_weekend, product_name, brand, category,
        retailer_name, location_name, channel_name, quantity, unit_price, total_amount
    FROM wh_fact LEFT JOIN wh_product USING (product_id) LEFT JOIN wh_retailer USING (retailer_id)
    LEFT JOIN wh_location USING (location_id) LEFT JOIN wh_channel USING (channel_id)"""


def export_sales_to_database(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish existing and newly staged sales to an embedded database and read them back.

    The database is only accessible from Spark's own process, so this requires local mode. On a cluster,
    pass `publish_sales` a database that the executors can reach.
    """
    facts = load(spark, snapshot, "wh_fact")
    staged = stage_sales(load(spark, snapshot, "raw_sales"))
    with embedded_database(spark) as database:
        return freeze(exports.publish_sales(facts, staged, database).read())


DATABASE_ROUNDTRIP_SQL = f"""
    WITH {mart()}
    SELECT sale_id, product_id, retailer_id, date_id, quantity, total_amount, created_at FROM wh_fact
    UNION ALL SELECT sale_id, product_id, retailer_id, sale_date, quantity, price, inserted_at
    FROM staged ANTI JOIN wh_fact USING (sale_id)
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY inserted_at, src_pos) = 1"""


def publish_star_database(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish the warehouse to an embedded database before and after a load, and return the denormalized facts.

    Like `export_sales_to_database`, this requires local mode. On a cluster, pass `publish_star` an external database.
    """
    lake = restore_lake(spark, snapshot, *WAREHOUSE_TABLES)
    dimensions.fill_calendar(lake, dimensions.DEFAULT_CALENDAR, RUN_TIME)
    with embedded_database(spark) as database:
        exports.publish_star(lake, database)
        load_warehouse(lake, load(spark, snapshot, "raw_sales"), now=RUN_TIME)
        exports.publish_star(lake, database)
        tables = {
            table.key: materialize(table.read())
            for table in exports.published_tables(lake, database).values()
        }
    enriched_facts = lookup_join_all(
        tables["sale_id"],
        {key: tables[key].drop("created_at", "updated_at") for key in KEY_COLUMNS},
    )
    return enriched_facts.select(
        *FACT_SALES, *PRODUCT_ATTRIBUTES, *DIMENSION_NAME_COLUMNS[1:], "day_name"
    )


PUBLISH_STAR_DATABASE_SQL = f"""
    WITH {warehouse()}
    SELECT f.*, product_name, brand, category, retailer_name, location_name, channel_name, dayname(date_id) AS day_name
    FROM (SELECT * FROM wh_fact UNION ALL SELECT *, {RUN_TIME_SQL} FROM new_facts) f
    JOIN dim_product USING (product_id) JOIN dim_retailer USING (retailer_id) JOIN dim_channel USING (channel_id)
    LEFT JOIN dim_location l ON f.location_id = l.location_id
    WHERE f.location_id IS NOT DISTINCT FROM l.location_id AND year(date_id) IN (2024, 2025)"""
