"""Approximate aggregations using fixed-size sketches, where exact results would shuffle every fact row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
)

from tillhouse.functions.dates import month_start
from tillhouse.operators.columns import named_struct
from tillhouse.operators.profiling import SKETCH_BITS
from tillhouse.star import with_category

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000


def amount_quantiles(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return the sale count and approximate p50, p90 and p99 sale amounts per category and channel."""
    aggregated = (
        with_category(facts, products, "channel_id", "total_amount")
        .groupBy("category", "channel_id")
        .agg(
            count("*").alias("sale_count"),
            percentile_approx(
                "total_amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("found"),
        )
    )
    return aggregated.withColumns(
        {name: get("found", index) for index, name in enumerate(_QUANTILES)}
    ).drop("found")


def monthly_activity(facts: DataFrame) -> DataFrame:
    """Return the sale count and HyperLogLog sketches of product and retailer ids per channel and month."""
    return facts.groupBy("channel_id", month_start("date_id").alias("sale_month")).agg(
        count("*").alias("sale_count"),
        hll_sketch_agg("product_id", SKETCH_BITS).alias("products"),
        hll_sketch_agg("retailer_id", SKETCH_BITS).alias("retailers"),
    )


def estimate_active_members(activity: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct products and retailers per channel by month, quarter and year."""
    grains = ("month", "quarter", "year")
    periods = array(
        *(
            named_struct(grain=lit(grain), period_start=trunc("sale_month", grain))
            for grain in grains
        )
    )
    return (
        activity.select("*", inline(periods))
        .groupBy("channel_id", "grain", "period_start")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            hll_sketch_estimate(hll_union_agg("products")).alias("approx_products"),
            hll_sketch_estimate(hll_union_agg("retailers")).alias("approx_retailers"),
        )
    )
