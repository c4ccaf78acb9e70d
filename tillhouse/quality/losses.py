"""Reconciliation reports: raw rows missing from the warehouse or the mart, and mismatches between the two."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.money import total
from tillhouse.functions.parsing import readable_id, readable_price
from tillhouse.operators.columns import evaluate_once, union_all
from tillhouse.operators.joins import lookup_join, with_size_estimate
from tillhouse.operators.ordering import number_rows
from tillhouse.operators.picking import first_per_key
from tillhouse.plans.dimensions import (
    DEFAULT_CALENDAR,
    Calendar,
    extract_product_changes,
    extract_retailer_changes,
)
from tillhouse.plans.models import fact_rows
from tillhouse.plans.staging import cast_sales_columns, stage_sales
from tillhouse.plans.warehouse import judge_sales, loadable_sales, typed_sales
from tillhouse.schemas import LOAD_ORDER
from tillhouse.sources.scratch import materialize

_COMPARED_COLUMNS = ("product_id", "retailer_id", "date_id", "quantity", "total_amount")


def find_pending_rows(raw_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Return raw rows whose sale is not in the warehouse, numbered in sale id string order, with the total count."""
    sales_df = raw_df.select(
        "src_pos", "saleid", readable_id("saleid").alias("sale_id")
    )
    pending_df = lookup_join(
        sales_df, facts_df.select("sale_id"), "sale_id", "left_anti"
    ).select("src_pos", "saleid")
    numbered_df = number_rows(
        pending_df, [col("saleid").asc_nulls_last(), "src_pos"], "sort_no"
    )
    return numbered_df.withColumn("pending_total", numbered_df.agg(count("*")).scalar())


def find_skipped_rows(
    raw_df: DataFrame,
    facts_df: DataFrame,
    products_df: DataFrame,
    retailers_df: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return the pending raw rows that the next warehouse load will skip, each with the first applicable `reason`."""
    validated_df = judge_sales(
        typed_sales(raw_df),
        _get_refreshed_dimension_ids(
            "product_id", products_df, extract_product_changes(raw_df)
        ),
        _get_refreshed_dimension_ids(
            "retailer_id", retailers_df, extract_retailer_changes(raw_df)
        ),
        calendar.days(raw_df.sparkSession),
    )
    validated_df = materialize(
        validated_df.select("sale_id", *LOAD_ORDER, "saleid", "batch_id", "fault")
    )

    valid_df = validated_df.filter(isnull("fault")).select("sale_id", *LOAD_ORDER)
    duplicated_sales_df = first_per_key(
        valid_df, ["sale_id"], LOAD_ORDER, copies=count("*")
    ).filter(col("copies") > 1)
    first_positions_df = with_size_estimate(
        duplicated_sales_df.select("sale_id", col("src_pos").alias("loaded_pos"))
    )
    reason = coalesce("fault", when(col("src_pos") != col("loaded_pos"), "duplicate"))
    skipped_df = (
        lookup_join(validated_df, first_positions_df, "sale_id")
        .withColumn("reason", reason)
        .filter(isnotnull("reason"))
    )

    pending_df = lookup_join(
        skipped_df, facts_df.select("sale_id"), "sale_id", "left_anti"
    )
    return pending_df.select("src_pos", "saleid", "batch_id", "reason")


def summarise_staging_drops(raw_df: DataFrame) -> DataFrame:
    """Aggregate row counts and amounts by batch and `outcome`.

    The outcome is the first field that excludes a row from the mart, or `kept`.
    """
    typed_df = cast_sales_columns(raw_df).select(
        "*", evaluate_once(amount=readable_price("price_text"))
    )
    outcome = (
        when(isnull("sale_id"), "sale_id")
        .when(isnull("product_id"), "product_id")
        .when(isnull("retailer_id"), "retailer_id")
        .when(isnull("sale_date"), "date")
        .when(isnull("quantity"), "quantity")
        .when(isnull("amount"), "price")
        .when(isnull("price"), "price_format")
        .when(isnull("channel"), "channel")
        .otherwise("kept")
    )
    return typed_df.groupBy("batch_id", outcome.alias("outcome")).agg(
        count("*").alias("row_count"), total("amount").alias("amount")
    )


def find_warehouse_mart_mismatches(
    raw_df: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the sales that differ between the warehouse and the mart when both are built from `raw_df` alone."""
    product_ids_df = _get_refreshed_dimension_ids(
        "product_id", extract_product_changes(raw_df)
    )
    retailer_ids_df = _get_refreshed_dimension_ids(
        "retailer_id", extract_retailer_changes(raw_df)
    )
    loadable_df = loadable_sales(
        judge_sales(
            typed_sales(raw_df),
            product_ids_df,
            retailer_ids_df,
            calendar.days(raw_df.sparkSession),
        )
    )
    warehouse_df = loadable_df.select(
        "sale_id", struct(*_COMPARED_COLUMNS).alias("warehouse")
    )

    # Values are compared only for sales with a single mart row, where `max` returns that row's values.
    mart_df = (
        fact_rows(stage_sales(raw_df))
        .groupBy("sale_id")
        .agg(
            count("*").alias("mart_rows"),
            total("total_amount").alias("mart_amount"),
            struct(*(F.max(name).alias(name) for name in _COMPARED_COLUMNS)).alias(
                "mart"
            ),
        )
    )
    status = (
        when(isnull("mart"), "warehouse_only")
        .when(isnull("warehouse"), "mart_only")
        .when(col("mart_rows") > 1, "mart_repeated")
        .when(col("warehouse") != col("mart"), "values_differ")
    )
    comparison_df = warehouse_df.join(mart_df, "sale_id", "full").select(
        "sale_id",
        status.alias("status"),
        col("warehouse.total_amount").alias("warehouse_amount"),
        coalesce("mart_rows", lit(0)).alias("mart_rows"),
        "mart_amount",
    )
    return comparison_df.filter(isnotnull("status"))


def _get_refreshed_dimension_ids(key: str, *member_dfs: DataFrame) -> DataFrame:
    """Return the distinct ids that a dimension will contain after it is refreshed."""
    return with_size_estimate(union_all(df.select(key) for df in member_dfs).distinct())
