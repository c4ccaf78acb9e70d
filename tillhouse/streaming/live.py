"""Keep the lake's `live` tables up to date from a stream of raw rows.

Rows may arrive out of order, and late data is never dropped because sales are delivered months after the
sale date. That rules out watermarks. Instead, every job uses order-independent aggregations, so
micro-batch boundaries and restarts cannot change the results.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lag,
    lit,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import utc_date
from tillhouse.functions.money import total
from tillhouse.functions.parsing import readable_id
from tillhouse.functions.rules import valid_date, valid_price, valid_quantity
from tillhouse.lake import Lake
from tillhouse.operators.columns import evaluate_once
from tillhouse.operators.merging import merge_by_key, prune_by_keys
from tillhouse.operators.picking import first_per_key, last_per_key
from tillhouse.plans.dimensions import extract_product_changes
from tillhouse.plans.staging import stage_sales
from tillhouse.quality.loads import ERROR_AFTER
from tillhouse.schemas import LOAD_ORDER, PRODUCT_ATTRIBUTES, RAW_SALES, to_ddl
from tillhouse.sources import files
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Epoch, Table
from tillhouse.streaming.runner import create_file_stream_reader, start

_COMPACT_EVERY = 100


def read_raw_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw rows from a folder of Parquet files. The jobs accept any source with the same schema."""
    return create_file_stream_reader(spark).schema(to_ddl(RAW_SALES)).parquet(folder)


def refresh_live_tables(lake: Lake) -> None:
    """Run every streaming job in this module on the rows added to the raw table since the last call.

    Deletes are not propagated: rows later removed from the raw table remain counted in the live tables.
    """
    folder = _stage_new_rows(lake)
    for job in (
        maintain_daily_revenue,
        monitor_quality,
        maintain_products,
        track_sale_copies,
        track_retailer_loads,
    ):
        job(lake, read_raw_stream(lake.spark, folder)).awaitTermination()


def maintain_daily_revenue(
    lake: Lake, raw: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Keep `live.daily_revenue` consistent with the mart's totals by sale date and channel."""
    keys = ["sale_date", "channel"]
    totals = (
        stage_sales(raw)
        .filter(isnotnull("channel"))
        .groupBy(*keys)
        .agg(
            count("*").alias("sale_count"),
            coalesce(F.sum("quantity"), lit(0)).alias("units"),
            total("price").alias("revenue"),
        )
    )
    return start(
        totals,
        lake,
        "daily_revenue",
        _make_upsert_sink(lake.live_daily_revenue, keys),
        every=every,
    )


def monitor_quality(
    lake: Lake, raw: DataFrame, every: timedelta | None = None, alert_percent: int = 2
) -> StreamingQuery:
    """Count invalid rows in `live.quality` over 48-hour sliding windows of load time starting each UTC midnight."""
    error_flags = evaluate_once(
        bad_dates=~valid_date("saledate"),
        bad_quantities=~valid_quantity("quantity"),
        bad_prices=~valid_price("price"),
    )
    flagged = raw.select("inserted_at", error_flags)
    flag_columns = flagged.drop("inserted_at").columns
    window_counts = flagged.groupBy(window("inserted_at", "48 hours", "24 hours")).agg(
        count("*").alias("row_count"),
        *(count_if(column).alias(column) for column in flag_columns),
        count_if(greatest(*flag_columns)).alias("invalid_rows"),
    )
    alert = 100 * col("invalid_rows") > alert_percent * col("row_count")
    alerts = window_counts.withColumns(
        {"window_start": col("window.start"), "alert": alert}
    ).drop("window")
    return start(
        alerts,
        lake,
        "quality",
        _make_upsert_sink(lake.live_quality, ["window_start"]),
        every=every,
    )


def maintain_products(
    lake: Lake, raw: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert each product's latest attributes into `live.products`, seeded from the product dimension.

    Each row stores the load order of its source change, so a late-arriving older change cannot overwrite it.
    The table is the only state, and applying a change is idempotent. Only changed products are written.
    """
    order_aliases = {name: f"last_{name}" for name in LOAD_ORDER}
    if not lake.live_products.exists():
        initial = lake.dim_product.read().select("product_id", *PRODUCT_ATTRIBUTES)
        lake.live_products.replace(
            initial.withColumns(dict.fromkeys(order_aliases.values(), lit(None)))
        )

    def upsert_batch(batch: DataFrame, _: Epoch) -> None:
        latest = materialize(
            last_per_key(batch, ["product_id"], list(order_aliases.values()))
        )
        ids = latest.select("product_id")
        existing = prune_by_keys(lake.live_products.read(), ids).join(
            ids, "product_id", "left_semi"
        )
        lake.live_products.revise(
            last_per_key(
                latest.unionByName(existing),
                ["product_id"],
                list(order_aliases.values()),
            )
        )

    return start(
        extract_product_changes(raw).withColumnsRenamed(order_aliases),
        lake,
        "products",
        upsert_batch,
        every=every,
    )


def track_sale_copies(
    lake: Lake, raw: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Track each sale's first row in load order and its occurrence count. Read the results with `sale_copies`."""
    ids = evaluate_once(sale_id=readable_id("saleid"))
    sales = raw.select(ids, "batch_id", *LOAD_ORDER).filter(isnotnull("sale_id"))
    deduplicated = first_per_key(
        sales,
        ["sale_id"],
        LOAD_ORDER,
        last_seen=F.max("inserted_at"),
        copies=count("*"),
    )
    renamed = deduplicated.withColumnsRenamed(
        {
            "src_pos": "first_src_pos",
            "batch_id": "first_batch_id",
            "inserted_at": "first_seen",
        }
    )
    sink = _make_append_sink(lake.live_sale_copies, lambda: sale_copies(lake))
    return start(renamed, lake, "sale_copies", sink, every=every, large_state=True)


def sale_copies(lake: Lake) -> DataFrame:
    """Return the latest row per tracked sale. Every update increases `copies`, so the highest count is the latest."""
    return last_per_key(lake.live_sale_copies.read(), ["sale_id"], ["copies"])


def track_retailer_loads(
    lake: Lake, raw: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Record each retailer's first and last load time per day. Read the results with `delivery_periods`."""
    ids = evaluate_once(retailer_id=readable_id("retailerid"))
    loads = raw.select(ids, "inserted_at").filter(isnotnull("retailer_id"))
    daily_loads = loads.groupBy(
        "retailer_id", utc_date("inserted_at").alias("load_date")
    ).agg(
        F.min("inserted_at").alias("first_load"),
        F.max("inserted_at").alias("last_load"),
        count("*").alias("row_count"),
    )
    sink = _make_append_sink(
        lake.live_retailer_loads, lambda: _get_latest_retailer_loads(lake)
    )
    return start(
        daily_loads, lake, "retailer_loads", sink, every=every, large_state=True
    )


def delivery_periods(lake: Lake, max_gap: timedelta = ERROR_AFTER) -> DataFrame:
    """Sessionize each retailer's loads into periods with no gap above `max_gap`, including the open period.

    A gap that long cannot occur within a day, so periods are built from daily aggregates. The window
    functions therefore process at most one row per retailer and calendar day, regardless of input volume.
    """
    if max_gap < timedelta(days=1):
        raise ValueError("loads are recorded by day, so the gap must be at least a day")
    retailer_window = Window.partitionBy("retailer_id").orderBy("load_date")
    gap = unix_micros("first_load") - unix_micros(
        lag("last_load").over(retailer_window)
    )
    daily_loads = _get_latest_retailer_loads(lake).withColumn(
        "after_gap", gap > max_gap // timedelta(microseconds=1)
    )
    return (
        daily_loads.withColumn("period", count_if("after_gap").over(retailer_window))
        .groupBy("retailer_id", "period")
        .agg(
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("period")
    )


def _stage_new_rows(lake: Lake) -> str:
    """Copy new raw rows to an append-only staging folder, naming each batch after its last source position.

    Streaming directly from the table's folders would read failed writes and reprocess every row after a rewrite.
    """
    folder = lake.progress_folder("raw_rows")
    last_position = lake.raw.last_serial()
    staged_positions = [
        int(name) for name in files.list_names(lake.spark, folder) if name.isdigit()
    ]
    if last_position not in staged_positions:
        rows = lake.raw.read().filter(col("src_pos") <= last_position)
        temp_path = f"{folder}/_{uuid4().hex}"
        (
            rows.filter(col("src_pos") > max(staged_positions))
            if staged_positions
            else rows
        ).write.parquet(temp_path)
        files.move(lake.spark, temp_path, f"{folder}/{last_position}")
    return folder


def _get_latest_retailer_loads(lake: Lake) -> DataFrame:
    return last_per_key(
        lake.live_retailer_loads.read(), ["retailer_id", "load_date"], ["row_count"]
    )


def _make_upsert_sink(
    table: Table, keys: Sequence[str]
) -> Callable[[DataFrame, Epoch], None]:
    """Return a sink that upserts by rewriting the table, for results that grow only with the number of days."""

    def upsert_batch(batch: DataFrame, _: Epoch) -> None:
        table.replace(merge_by_key(table.read(), materialize(batch), keys))

    return upsert_batch


def _make_append_sink(
    table: Table, get_latest_rows: Callable[[], DataFrame]
) -> Callable[[DataFrame, Epoch], None]:
    """Return a sink that appends changes and compacts periodically, for results too large to rewrite per batch."""

    def append_batch(batch: DataFrame, epoch: Epoch) -> None:
        # A replayed micro-batch is appended again: Spark must execute it to rebuild its state, and
        # duplicate rows are harmless.
        table.append(batch)
        if epoch.number and epoch.number % _COMPACT_EVERY == 0:
            table.replace(get_latest_rows())

    return append_batch
