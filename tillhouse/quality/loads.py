"""Reports on raw table loads: freshness, batch summaries, replayed batches, resent sales and late arrivals."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.dates import month_start, utc_date
from tillhouse.functions.money import total
from tillhouse.functions.parsing import (
    FIELD_PARSERS,
    readable_date,
    readable_id,
    readable_price,
)
from tillhouse.functions.rules import holds
from tillhouse.operators.checks import freshness
from tillhouse.operators.columns import (
    evaluate_once,
    explode_matching_cases,
    named_struct,
)
from tillhouse.operators.joins import lookup_join, with_size_estimate
from tillhouse.operators.ordering import AdjacentValue, with_window_columns
from tillhouse.operators.picking import first_per_key
from tillhouse.schemas import FIELDS, LOAD_ORDER
from tillhouse.sources.scratch import freeze, materialize

WARN_AFTER = timedelta(hours=24)
ERROR_AFTER = timedelta(hours=48)

_SALE_FIELDS = (
    "productid",
    "retailerid",
    "channel",
    "location",
    "quantity",
    "price",
    "saledate",
)
# Inclusive upper bound, in days, of each sale-to-load lag bucket. Anything longer is "older".
_LAG_BUCKET_DAYS = {"future": -1, "prompt": 1, "week": 7, "month": 30}


def check_raw_freshness(
    raw_df: DataFrame,
    check_times: Iterable[datetime],
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return the freshness status of the latest load at each check time."""
    return freshness(raw_df, "inserted_at", check_times, warn_after, error_after)


def get_batch_source_files(raw_df: DataFrame) -> DataFrame:
    """Return the minimum `source_file` per `batch`, a struct that wraps the batch id."""
    # A string minimum makes Spark sort its whole input, so deduplicate first. With `min` instead of `min_by`,
    # the optimizer would remove the distinct.
    batch_files_df = raw_df.select(
        struct("batch_id").alias("batch"), "source_file"
    ).distinct()
    return batch_files_df.groupBy("batch").agg(
        min_by("source_file", "source_file").alias("source_file")
    )


def summarise_batches(raw_df: DataFrame) -> DataFrame:
    """Summarise each batch: file, load time, row count, sale date range, and distinct and new sale id counts."""
    # Wrap the batch id in a struct for null-safe joins, since manually inserted rows have a null batch id.
    raw_df = raw_df.withColumn("batch", struct("batch_id"))
    sale_dates_df = raw_df.select(
        "batch", "inserted_at", evaluate_once(day=readable_date("saledate"))
    )
    batch_stats_df = sale_dates_df.groupBy("batch").agg(
        F.max("inserted_at").alias("loaded_at"),
        count("*").alias("row_count"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
    sales_df = raw_df.select(
        "batch", *LOAD_ORDER, evaluate_once(sale_id=readable_id("saleid"))
    ).dropna(subset="sale_id")
    sale_counts_df = sales_df.groupBy("batch").agg(
        count_distinct("sale_id").alias("sale_ids")
    )
    new_sale_counts_df = (
        first_per_key(sales_df, ["sale_id"], LOAD_ORDER)
        .groupBy("batch")
        .agg(count("*").alias("new_sale_ids"))
    )
    summary_df = (
        batch_stats_df.join(get_batch_source_files(raw_df), "batch")
        .join(sale_counts_df, "batch", "left")
        .join(new_sale_counts_df, "batch", "left")
        .fillna(0)
    )
    return summary_df.select(
        "batch.batch_id",
        "source_file",
        "loaded_at",
        "row_count",
        "sale_ids",
        "new_sale_ids",
        "first_date",
        "last_date",
    )


def find_replayed_batches(raw_df: DataFrame) -> DataFrame:
    """Return the batches that exactly duplicate an earlier batch, regardless of row order or file name.

    Order-independent sums of row hashes identify candidate batches without shuffling the rows themselves.
    Only the candidates' rows are then compared, as strings.
    """
    batch_rows_df = raw_df.filter(isnotnull("batch_id"))
    # Hashing skips nulls, so add null flags to distinguish the same value in adjacent fields.
    hash_inputs = [*FIELDS, *map(isnull, FIELDS)]
    hash_sums = (
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(20,0)"))
        for seed in (1, 2)
    )
    fingerprints_df = freeze(
        batch_rows_df.groupBy("batch_id").agg(
            array(*hash_sums).alias("fingerprint"),
            count("*").alias("row_count"),
            F.min("inserted_at").alias("since"),
        )
    )
    originals_df = first_per_key(
        fingerprints_df,
        ["fingerprint", "row_count"],
        ["since", "batch_id"],
        alike=count("*"),
    )
    originals_df = originals_df.filter(col("alike") > 1).select(
        "fingerprint", "row_count", col("batch_id").alias("original_batch_id")
    )
    matched_df = lookup_join(
        fingerprints_df,
        with_size_estimate(originals_df),
        ["fingerprint", "row_count"],
        "inner",
    )
    candidates_df = materialize(
        matched_df.select("batch_id", "original_batch_id", "row_count")
    )

    is_original = col("batch_id") == col("original_batch_id")
    contents_df = batch_rows_df.select(
        "batch_id", "src_pos", struct(*FIELDS).alias("fields")
    )
    row_counts_df = (
        lookup_join(contents_df, candidates_df.drop("row_count"), "batch_id", "inner")
        .groupBy("original_batch_id", "fields", "batch_id")
        .count()
    )
    join_keys = ["original_batch_id", "fields", "count"]
    unmatched_df = lookup_join(
        row_counts_df.filter(~is_original),
        row_counts_df.filter(is_original).select(*join_keys),
        join_keys,
        "left_anti",
    )
    return candidates_df.filter(~is_original).join(
        unmatched_df.select("batch_id").distinct(), "batch_id", "left_anti"
    )


def find_resent_sale_changes(raw_df: DataFrame) -> DataFrame:
    """For each resent record, return the fields that differ from the previous record of the same sale.

    Numbers and dates are compared by value when both sides parse, so formatting differences are ignored.
    """
    sale_id_col = evaluate_once(sale_id=readable_id("saleid"))
    sales_df = raw_df.select(sale_id_col, *LOAD_ORDER, *_SALE_FIELDS).filter(
        isnotnull("sale_id")
    )
    with_previous_df = with_window_columns(
        sales_df,
        ["sale_id"],
        LOAD_ORDER,
        old=AdjacentValue(struct("src_pos", *_SALE_FIELDS)),
    )
    resent_df = with_previous_df.filter(isnotnull("old")).withColumn(
        "previous_src_pos", col("old.src_pos")
    )
    cases = [
        (
            _is_field_changed(name),
            named_struct(
                column_name=lit(name), old_value=f"old.{name}", new_value=name
            ),
        )
        for name in _SALE_FIELDS
    ]
    return explode_matching_cases(
        resent_df, ["sale_id", "src_pos", "previous_src_pos"], cases
    )


def summarise_late_arrivals(raw_df: DataFrame) -> DataFrame:
    """Aggregate row counts and amounts by load month and sale-to-load lag bucket."""
    lag_df = raw_df.select(
        evaluate_once(
            load_month=month_start(utc_date("inserted_at")),
            lag=datediff(utc_date("inserted_at"), readable_date("saledate")),
            amount=readable_price("price"),
        )
    )
    lag_bucket = when(isnull("lag"), "undated")
    for name, max_days in _LAG_BUCKET_DAYS.items():
        lag_bucket = lag_bucket.when(col("lag") <= max_days, name)
    return lag_df.groupBy(
        "load_month", lag_bucket.otherwise("older").alias("lag_band")
    ).agg(
        count("*").alias("row_count"),
        total("amount").alias("amount"),
        F.max("lag").alias("max_lag_days"),
    )


def _is_field_changed(field: str) -> Column:
    old, new = col(f"old.{field}"), col(field)
    text_differs = ~old.eqNullSafe(new)
    parser = FIELD_PARSERS.get(field)
    return text_differs & ~holds(parser(old) == parser(new)) if parser else text_differs
