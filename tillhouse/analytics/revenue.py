"""Revenue reports on the warehouse fact table.

Every report first aggregates facts to a daily or monthly grain. A window partitioned by product or retailer then
holds at most one row per calendar day, regardless of sales volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    grouping,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    months_between,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
    year,
)

from tillhouse.functions.dates import is_weekend, month_start
from tillhouse.functions.money import prorate, total
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import RunningTotal, with_window_columns
from tillhouse.operators.picking import top_per_key
from tillhouse.schemas import MONEY_TOTAL
from tillhouse.sources.scratch import freeze
from tillhouse.star import Star, with_category


def monthly_summary(facts: DataFrame) -> DataFrame:
    """Return row count, distinct products and retailers, null locations, revenue and date range per month."""
    return facts.groupBy(_sale_month()).agg(
        count("*").alias("row_count"),
        count_distinct("product_id").alias("products"),
        count_distinct("retailer_id").alias("retailers"),
        count_if(isnull("location_id")).alias("null_locations"),
        _revenue(),
        F.min("date_id").alias("first_date"),
        F.max("date_id").alias("last_date"),
    )


def year_on_year_bridge(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each category's year-on-year change in monthly revenue into five additive effects.

    Products with units sold in both months account for the `volume_effect` (change in units at last year's average
    price), the `mix_effect` (change in product mix, at last year's prices) and the `price_effect` (the remainder).
    Other products count towards `gained_effect` if they sold units in the current month, and `lost_effect` if not.
    """
    monthly = freeze(
        facts.groupBy("product_id", _sale_month()).agg(
            _revenue(), F.sum("quantity").alias("units")
        )
    )
    bounds = monthly.agg(
        struct(F.min("sale_month").alias("first"), F.max("sale_month").alias("last"))
    ).scalar()
    shifted = monthly.withColumn("sale_month", add_months("sale_month", 12))
    prior_year = shifted.withColumnsRenamed(
        {"revenue": "revenue_before", "units": "units_before"}
    )
    joined = monthly.join(prior_year, ["product_id", "sale_month"], "full").fillna(0)
    joined = joined.filter(
        col("sale_month").between(add_months(bounds["first"], 12), bounds["last"])
    )

    units = col("units")
    prior_units = col("units_before")
    prior_revenue = col("revenue_before")
    in_both = (units > 0) & (prior_units > 0)
    delta = col("revenue") - prior_revenue
    base = total(when(in_both, prior_revenue))
    at_prior_prices = total(when(in_both, prorate(prior_revenue, units, prior_units)))
    at_prior_avg = coalesce(
        prorate(base, F.sum(when(in_both, units)), F.sum(when(in_both, prior_units))),
        base,
    )
    effects = {
        "last_year_revenue": total(prior_revenue),
        "revenue": total("revenue"),
        "volume_effect": at_prior_avg - base,
        "mix_effect": at_prior_prices - at_prior_avg,
        "price_effect": total(when(in_both, col("revenue"))) - at_prior_prices,
        "gained_effect": total(when(~in_both & (units > 0), delta)),
        "lost_effect": total(when(units <= 0, delta)),
    }
    categorised = lookup_join(
        joined, products.select("product_id", "category"), "product_id"
    )
    return categorised.groupBy("sale_month", "category").agg(
        *(amount.cast(MONEY_TOTAL).alias(name) for name, amount in effects.items())
    )


def calendar_rollup(facts: DataFrame) -> DataFrame:
    """Roll up sale count, units, revenue and weekend revenue by day, month, quarter and year, with a grand total."""
    daily = facts.groupBy(col("date_id").alias("day")).agg(
        count("*").alias("sale_count"), F.sum("quantity").alias("units"), _revenue()
    )
    periods = daily.withColumns(
        {grain: trunc("day", grain) for grain in ("month", "quarter", "year")}
    )
    grains = ("day", "month", "quarter", "year")
    measures = {
        "sale_count": F.sum("sale_count"),
        "units": F.sum("units"),
        "revenue": total("revenue"),
        "weekend_revenue": total("weekend_revenue"),
    }
    rolled_up = (
        periods.withColumn("weekend_revenue", when(is_weekend("day"), col("revenue")))
        .rollup(*reversed(grains))
        .agg(*(value.alias(name) for name, value in measures.items()))
    )
    finest_grain = coalesce(
        *(when(isnotnull(grain), grain) for grain in grains), lit("total")
    )
    return rolled_up.select(
        finest_grain.alias("grain"), coalesce(*grains).alias("period_start"), *measures
    )


def build_sales_cube(star: Star) -> DataFrame:
    """Aggregate sale count, revenue and distinct retailers by category, channel and location, with all subtotals."""
    # Pre-aggregate to retailer grain so that the cube's 8x row expansion applies to aggregates rather than facts.
    keys = ("channel_id", "location_id", "retailer_id")
    facts = with_category(star.facts, star.products, *keys, "total_amount")
    aggregated = facts.groupBy("category", *keys).agg(
        count("*").alias("sale_count"), _revenue()
    )
    aggregated = lookup_join(
        aggregated, star.channels.select("channel_id", "channel_name"), "channel_id"
    )
    aggregated = lookup_join(
        aggregated, star.locations.select("location_id", "location_name"), "location_id"
    )

    flags = {
        "all_categories": "category",
        "all_channels": "channel_name",
        "all_locations": "location_name",
    }
    cube = aggregated.cube(*flags.values()).agg(
        *((grouping(attribute) == 1).alias(flag) for flag, attribute in flags.items()),
        F.sum("sale_count").alias("sale_count"),
        total("revenue").alias("revenue"),
        count_distinct("retailer_id").alias("retailers"),
    )
    return cube.select(*flags, *flags.values(), "sale_count", "revenue", "retailers")


def rank_top_products(
    facts: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top N products by revenue for each month and category, breaking ties by lowest product id."""
    monthly = facts.groupBy(_sale_month(), "product_id").agg(
        _revenue(), F.sum("quantity").alias("units")
    )
    enriched = monthly.join(
        products.select("product_id", "product_name", "category"), "product_id", "left"
    )
    ranked = top_per_key(
        enriched,
        ["sale_month", "category"],
        [desc("revenue"), "product_id"],
        top_n,
        "rank_no",
    )
    return ranked.select(
        "sale_month",
        "category",
        "rank_no",
        "product_id",
        "product_name",
        "revenue",
        "units",
    )


def retailer_growth(facts: DataFrame) -> DataFrame:
    """Compare each retailer's monthly revenue with the prior month and year. Gaps between months are filled with 0."""
    by_month = Window.partitionBy("retailer_id").orderBy("sale_month")
    monthly = facts.groupBy("retailer_id", _sale_month()).agg(_revenue())
    gap_end = coalesce(add_months(lead("sale_month").over(by_month), -1), "sale_month")
    with_gaps = monthly.withColumn(
        "idle_months", months_between(gap_end, "sale_month").cast("int")
    )
    gap_filled = with_gaps.withColumn(
        "step", explode(sequence(lit(0), "idle_months"))
    ).select(
        "retailer_id",
        add_months("sale_month", "step").alias("sale_month"),
        when(col("step") == 0, col("revenue"))
        .otherwise(0)
        .cast(MONEY_TOTAL)
        .alias("revenue"),
    )
    with_lags = gap_filled.withColumns(
        {
            "previous_revenue": lag("revenue").over(by_month),
            "last_year_revenue": lag("revenue", 12).over(by_month),
        }
    )
    previous = col("previous_revenue")
    return with_lags.withColumn(
        "growth", when(previous > 0, _ratio(col("revenue") - previous, previous))
    )


def rolling_revenue(facts: DataFrame) -> DataFrame:
    """Return revenue per product and sale date, with rolling 7- and 28-calendar-day and year-to-date totals."""
    by_day = Window.partitionBy("product_id").orderBy("day_no")
    windows = {
        "revenue_7d": by_day.rangeBetween(-6, 0),
        "revenue_28d": by_day.rangeBetween(-27, 0),
        "revenue_ytd": Window.partitionBy("product_id", year("date_id")).orderBy(
            "day_no"
        ),
    }
    daily = (
        facts.groupBy("product_id", "date_id")
        .agg(_revenue())
        .withColumn("day_no", unix_date("date_id"))
    )
    totals = {
        name: F.sum("revenue").over(window).cast(MONEY_TOTAL)
        for name, window in windows.items()
    }
    return daily.withColumns(totals).drop("day_no")


def abc_classes(
    facts: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the cumulative share of higher-ranked products."""
    product_revenue = freeze(
        facts.groupBy("product_id").agg(_revenue()).filter(col("revenue") > 0)
    )
    ranked = with_window_columns(
        product_revenue.withColumn("descending", -col("revenue")),
        [],
        ["descending", "product_id"],
        rank_no=RunningTotal(lit(1)),
        reached=RunningTotal(col("revenue")),
    ).withColumn("whole", product_revenue.agg(total("revenue")).scalar())
    preceding = 100 * (col("reached") - col("revenue")).cast(MONEY_TOTAL)
    abc_class = when(preceding < a_percent * col("whole"), "A").when(
        preceding < b_percent * col("whole"), "B"
    )
    return ranked.select(
        "product_id",
        "revenue",
        "rank_no",
        _ratio(col("reached"), col("whole")).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def find_inactive_periods(facts: DataFrame, min_days: int = 14) -> DataFrame:
    """Find sales gaps of at least `min_days` between each retailer's first sale and the table's latest date."""
    sale_dates = facts.select("retailer_id", "date_id").distinct()
    next_sale = lead("date_id").over(
        Window.partitionBy("retailer_id").orderBy("date_id")
    )
    gaps = sale_dates.withColumn("next_sale", next_sale).select(
        "retailer_id",
        date_add("date_id", 1).alias("first_day"),
        coalesce(date_sub("next_sale", 1), facts.agg(F.max("date_id")).scalar()).alias(
            "last_day"
        ),
        isnull("next_sale").alias("ongoing"),
    )
    with_duration = gaps.withColumn(
        "silent_days", datediff("last_day", "first_day") + 1
    )
    long_gaps = with_duration.filter(col("silent_days") >= min_days)
    return long_gaps.select(
        "retailer_id", "first_day", "last_day", "silent_days", "ongoing"
    )


def _sale_month() -> Column:
    return month_start("date_id").alias("sale_month")


def _revenue() -> Column:
    return total("total_amount").alias("revenue")


def _ratio(numerator: Column, denominator: Column) -> Column:
    return numerator.cast("double") / denominator.cast("double")
