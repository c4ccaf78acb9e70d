"""Checks on stored data: warehouse integrity, inactive dimension members, and gaps in the sale id sequence."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count,
    explode,
    expr,
    getbit,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    try_subtract,
    when,
)

from tillhouse.functions.money import unit_price
from tillhouse.functions.parsing import readable_id
from tillhouse.operators.checks import find_orphan_keys, find_duplicate_values
from tillhouse.operators.columns import evaluate_once, named_struct, union_all
from tillhouse.operators.ordering import AdjacentValue, with_window_columns
from tillhouse.sources.scratch import freeze
from tillhouse.star import Star


def find_integrity_violations(star: Star, dates_df: DataFrame) -> DataFrame:
    """Return the facts that violate a key constraint or whose unit price does not match their amount and quantity.

    The result has one row per `sale_id`, `column_name` and `rule_name` (primary_key, foreign_key or derived_value),
    with `stored_value` as a string. Parquet enforces no constraints, so facts written by other tools need this check.
    """
    parent_keys = {
        key: dim_df.select(key)
        for key, dim_df in {**star.dimensions, "date_id": dates_df}.items()
    }
    price_mismatches_df = star.facts.filter(
        ~col("unit_price").eqNullSafe(unit_price("total_amount", "quantity"))
    )
    violations_by_rule = {
        "primary_key": _select_violation_details(
            "sale_id", find_duplicate_values(star.facts, "sale_id")
        ),
        "foreign_key": find_orphan_keys(
            star.facts, parent_keys, ["sale_id"]
        ).withColumnRenamed("missing_key", "stored_value"),
        "derived_value": _select_violation_details("unit_price", price_mismatches_df),
    }
    violations_df = union_all(
        df.withColumn("rule_name", lit(rule)) for rule, df in violations_by_rule.items()
    )
    return violations_df.select("sale_id", "column_name", "rule_name", "stored_value")


def dormant_members(star: Star, since: date) -> DataFrame:
    """Return the dimension members with no sales on or after `since`. They accumulate, as loads never delete them.

    Each row has `key_name`, `member_id`, `member_name`, `sale_count` and `last_sale` (null if there are no sales).
    """
    foreign_keys = array(
        *(named_struct(key_name=lit(key), member_id=key) for key in star.dimensions)
    )
    activity_df = (
        star.facts.select("date_id", inline(foreign_keys))
        .groupBy("key_name", "member_id")
        .agg(count("*").alias("sale_count"), F.max("date_id").alias("last_sale"))
    )
    members_df = union_all(
        dim_df.select(lit(key), key, key.replace("_id", "_name")).toDF(
            "key_name", "member_id", "member_name"
        )
        for key, dim_df in star.dimensions.items()
    )
    member_activity_df = members_df.join(
        activity_df, ["key_name", "member_id"], "left"
    ).fillna(0, "sale_count")
    return member_activity_df.filter(
        isnull("last_sale") | (col("last_sale") < since.isoformat())
    )


def find_sale_number_gaps(raw_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Return the sale id ranges, `first_missing` to `last_missing`, absent from both the fact and raw tables.

    Sale ids are sequential, so a short gap indicates a lost or rejected line and a long one a lost file. A range
    whose `missing_count` exceeds the combined row count of both tables is treated as a jump to another id series
    rather than data loss. The `kind` column distinguishes the two: `gap` or `series_break`.
    """
    raw_ids_df = raw_df.select(evaluate_once(sale_id=readable_id("saleid"))).filter(
        isnotnull("sale_id")
    )
    boundaries_df = freeze(
        _find_run_boundaries(facts_df.select("sale_id").unionByName(raw_ids_df))
    )
    run_starts_df = with_window_columns(
        boundaries_df, [], ["sale_id"], previous=AdjacentValue(col("sale_id"))
    ).filter("starts_run")
    gaps_df = run_starts_df.select(
        (col("previous") + 1).alias("first_missing"),
        try_subtract("sale_id", lit(1)).alias("last_missing"),
    )
    gap_size = col("last_missing").cast("decimal(19,0)") - col("first_missing") + 1
    kind = when(gap_size > raw_df.count() + facts_df.count(), "series_break").otherwise(
        "gap"
    )
    return gaps_df.filter(gap_size > 0).withColumns(
        {"missing_count": gap_size.cast("decimal(20,0)"), "kind": kind}
    )


def _find_run_boundaries(sale_ids_df: DataFrame) -> DataFrame:
    """Return the sale ids that start or end a run of consecutive ids within their block of 64.

    Each block is shuffled as a single bitmask, and only the run boundaries need to be sorted.
    """
    blocks_df = sale_ids_df.groupBy(col("sale_id").bitwiseAND(-64).alias("block")).agg(
        expr("bit_or(shiftleft(1L, int(sale_id & 63)))").alias("held")
    )
    bitmask = col("held")
    start_bits, end_bits = (
        bitmask.bitwiseAND(bitwise_not(shift(bitmask, 1)))
        for shift in (shiftleft, shiftrightunsigned)
    )
    return (
        blocks_df.withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter(getbit(start_bits.bitwiseOR(end_bits), "bit") == 1)
        .select(
            (col("block") + col("bit")).alias("sale_id"),
            (getbit(start_bits, "bit") == 1).alias("starts_run"),
        )
    )


def _select_violation_details(column: str, facts_df: DataFrame) -> DataFrame:
    value = col(column).cast("string")
    return facts_df.select(
        "sale_id", lit(column).alias("column_name"), value.alias("stored_value")
    )
