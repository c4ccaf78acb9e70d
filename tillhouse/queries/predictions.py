"""Machine learning models trained on the warehouse and the raw table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning.amounts import estimate_amounts
from tillhouse.learning.batches import score_batches
from tillhouse.learning.categories import evaluate_categories
from tillhouse.learning.forecast import forecast_sales
from tillhouse.learning.matching import match_products
from tillhouse.learning.segments import segment_retailers
from tillhouse.sources.snapshots import load, load_star

FORECAST_START = date(2025, 6, 3)


def learn_product_category(spark: SparkSession, snapshot: str) -> DataFrame:
    """Train a classifier on product names and brands to impute missing categories in the product dimension."""
    return evaluate_categories(load(spark, snapshot, "wh_product"))


def learn_missing_price(spark: SparkSession, snapshot: str) -> DataFrame:
    """Use warehouse sales to estimate amounts for pending raw rows, including those with a missing or invalid price."""
    star = load_star(spark, snapshot)
    return estimate_amounts(
        load(spark, snapshot, "raw_sales"), star.facts, star.products
    )


def forecast_daily_sales(spark: SparkSession, snapshot: str) -> DataFrame:
    """Forecast four weeks of daily sales per category from prior history, and return forecasts with actuals."""
    return forecast_sales(
        load(spark, snapshot, "wh_fact"),
        load(spark, snapshot, "wh_product"),
        FORECAST_START,
    )


def retailer_segments(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cluster retailers into five segments by the mix of categories they sell."""
    return segment_retailers(
        load(spark, snapshot, "wh_fact"), load(spark, snapshot, "wh_product")
    )


def detect_unusual_batches(spark: SparkSession, snapshot: str) -> DataFrame:
    """Flag batches with an anomalous size, arrival interval, missing-value rate, price level or category mix."""
    return score_batches(load(spark, snapshot, "raw_sales"))


def recover_product_ids(spark: SparkSession, snapshot: str) -> DataFrame:
    """Match raw product names to warehouse products to recover sales with an invalid product id."""
    return match_products(
        load(spark, snapshot, "raw_sales"), load(spark, snapshot, "wh_product")
    )
