"""Transformations that build the mart models from staged rows, and their data tests."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull

from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.money import exact_unit_price
from tillhouse.operators.checks import ModelTests
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.picking import last_per_key
from tillhouse.schemas import LOAD_ORDER, MART_SALE, PRODUCT_ATTRIBUTES

TEST_SUITE: Mapping[str, ModelTests] = {
    "stg_sales": ModelTests(
        unique=("sale_id",),
        not_null=(
            "sale_id",
            "product_id",
            "retailer_id",
            "quantity",
            "price",
            "sale_date",
        ),
        positive_values=("quantity", "price"),
    ),
    "fact_sales": ModelTests(
        unique=("sale_id",),
        not_null=tuple(MART_SALE),
        positive_values=("quantity", "unit_price", "total_amount"),
        relationships={"product_id": "dim_product", "location_id": "dim_location"},
    ),
}

# Staging columns required by the fact table, its keys and the data tests.
SALE_COLUMNS = (
    "sale_id",
    "product_id",
    "retailer_id",
    "location",
    "channel",
    "sale_date",
    "quantity",
    "price",
)


def get_latest_products(staged: DataFrame) -> DataFrame:
    """Return the name, brand and category from each product's latest staged row, including nulls."""
    products = staged.select("product_id", *PRODUCT_ATTRIBUTES, *LOAD_ORDER)
    return last_per_key(products, ["product_id"], LOAD_ORDER).drop(*LOAD_ORDER)


def build_location_members(staged: DataFrame) -> DataFrame:
    return (
        staged.select("location")
        .distinct()
        .select(surrogate_key("location").alias("location_id"), "location")
    )


def build_channel_members(staged: DataFrame) -> DataFrame:
    """Return each channel with its surrogate key and `staged_rows` count. A null channel also gets a key."""
    channels = staged.groupBy("channel").agg(count("*").alias("staged_rows"))
    return channels.select(
        "channel", surrogate_key("channel").alias("channel_id"), "staged_rows"
    )


def fact_rows(staged: DataFrame, locations: DataFrame | None = None) -> DataFrame:
    """Return the staged rows with a non-null channel, with the fact table's keys and measures added.

    Surrogate keys are hashes of names, so no join is required. If `locations` is given, location keys are
    looked up in that dimension instead and unmatched rows are dropped.
    """
    sales = staged.filter(isnotnull("channel"))
    if locations is None:
        sales = sales.withColumn("location_id", surrogate_key("location"))
    else:
        sales = lookup_join(
            sales, locations.select("location", "location_id"), "location", "inner"
        )
    return sales.withColumns(
        {
            "channel_id": surrogate_key("channel"),
            "date_id": col("sale_date"),
            "unit_price": exact_unit_price("price", "quantity"),
            "total_amount": col("price"),
        }
    )


def build_models_for_tests(staged: DataFrame) -> dict[str, DataFrame]:
    """Build the minimal models that the data tests need, so raw rows can be tested without building the mart."""
    return {
        "stg_sales": staged,
        "dim_product": staged.select("product_id").distinct(),
        "dim_location": build_location_members(staged),
        "fact_sales": fact_rows(staged),
    }
