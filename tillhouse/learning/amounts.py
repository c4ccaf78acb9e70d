"""Estimate the expected amount of a raw row from the prices of stored sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    exp,
    lit,
    log,
    unix_date,
    when,
)

from tillhouse.functions.dates import utc_date
from tillhouse.functions.parsing import (
    readable_date,
    readable_id,
    readable_price,
    readable_quantity,
)
from tillhouse.functions.text import normalize_text
from tillhouse.operators.columns import evaluate_once
from tillhouse.operators.joins import lookup_join, lookup_join_all, with_size_estimate
from tillhouse.operators.medians import compute_lower_medians
from tillhouse.sources.scratch import materialize

# Join keys for the baseline price lookup, most specific first, with the minimum number of products per group.
_PEER_GROUPS = {
    ("product_id",): 1,
    ("name",): 1,
    ("brand", "category"): 5,
    ("category",): 5,
}
# Pseudo-count of sales that shrinks each quantity's discount towards the global curve.
_DISCOUNT_PRIOR = 5
# Price drift is roughly linear within this many days of the mean sale date, and slows beyond that.
_DRIFT_DAYS = 730
# Log-price residual at which a sale gets a weight of 1/4; a tenfold price error gets almost no weight.
_OUTLIER_SCALE = 0.6
_LOG_PRICE = "decimal(9,6)"


def estimate_amounts(
    raw: DataFrame, facts: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the stated and estimated amount of each raw row that has a quantity and is not in the warehouse.

    The estimate is the quantity times the product's median price, or that of similar products, adjusted
    for the quantity discount and for price drift. Raw prices are not used in the estimate.
    """
    priced_sales = facts.select(
        "sale_id", "product_id", "date_id", "quantity", "unit_price"
    ).filter(col("unit_price") > 0)
    product_attrs = products.select(
        "product_id", normalize_text("product_name").alias("name"), "brand", "category"
    )
    medians = compute_lower_medians(
        priced_sales, ["product_id"], "unit_price", "median"
    )
    catalogue = materialize(
        medians.withColumn("usual", _log_price("median")).join(
            product_attrs, "product_id", "left"
        )
    )

    peer_prices = {}
    for keys, min_products in _PEER_GROUPS.items():
        peer_mean = when(F.count("*") >= min_products, avg("usual"))
        peer_prices[keys] = with_size_estimate(
            catalogue.groupBy(*keys).agg(peer_mean.alias(f"usual_by_{keys[0]}"))
        )
    baseline = coalesce(
        *(f"usual_by_{keys[0]}" for keys in _PEER_GROUPS),
        catalogue.agg(avg("usual")).scalar(),
    )
    mean_day = (
        priced_sales.agg(avg(unix_date("date_id").cast("decimal(7,0)"))).first()[0] or 0
    )
    sales = lookup_join(
        priced_sales, catalogue.select("product_id", "usual"), "product_id", "inner"
    )
    adjustment, discounts = _fit_price_adjustment(sales, float(mean_day))

    estimate = col("quantity") * exp(baseline + adjustment)
    rows = lookup_join_all(
        _find_unloaded_rows(raw, facts), peer_prices | {"quantity": discounts}
    )
    return rows.select(
        "src_pos", "quantity", "stated_amount", estimate.alias("estimated_amount")
    )


def _find_unloaded_rows(raw: DataFrame, facts: DataFrame) -> DataFrame:
    parsed_columns = evaluate_once(
        sale_id=readable_id("saleid"),
        product_id=readable_id("productid"),
        name=normalize_text("productname"),
        date_id=coalesce(readable_date("saledate"), utc_date("inserted_at")),
        quantity=readable_quantity("quantity"),
        stated_amount=readable_price("price"),
    )
    rows = raw.select("src_pos", "brand", "category", parsed_columns).filter(
        col("quantity") > 0
    )
    return lookup_join(rows, facts.select("sale_id"), "sale_id", "left_anti")


def _fit_price_adjustment(
    sales: DataFrame, mean_day: float
) -> tuple[Column, DataFrame]:
    """Regress the log ratio of price to baseline price (y) on time (x) and log quantity (q).

    Return the adjustment expression and a lookup table of each quantity's residual from the fitted curve.
    """
    x = asinh((unix_date("date_id") - mean_day) / _DRIFT_DAYS)
    y = _log_price("unit_price") - col("usual")
    q = log("quantity")
    sale_aggs = _weighted_sums(
        F.pow(1 + (y / _OUTLIER_SCALE) ** 2, -2), n=lit(1), x=x, y=y, xx=x * x, xy=x * y
    )
    quantity_stats = materialize(
        sales.filter(col("quantity") > 0)
        .groupBy("quantity")
        .agg(*sale_aggs)
        .filter("n > 0")
    )

    n = col("n")
    mean_x = col("x") / col("n")
    mean_y = col("y") / col("n")
    within = {"xx": col("xx") / n - mean_x**2, "xy": col("xy") / n - mean_x * mean_y}
    between = {
        "n": lit(1),
        "x": mean_x,
        "y": mean_y,
        "q": q,
        "qq": q * q,
        "qx": q * mean_x,
        "qy": q * mean_y,
    }
    sums = quantity_stats.agg(*_weighted_sums(n, **within, **between)).fillna(0).first()
    # The regularisation terms prevent steep slopes when there are few sales, days or quantities.
    time_slope = sums.xy / (sums.xx + 1)
    count = sums.n + _DISCOUNT_PRIOR
    residual_sum = sums.y - time_slope * sums.x
    q_slope = (sums.qy - time_slope * sums.qx - sums.q * residual_sum / count) / (
        sums.qq - sums.q**2 / count + 1
    )
    curve = (residual_sum - q_slope * sums.q) / count + q_slope * q

    residual = (col("y") - time_slope * col("x") - n * curve) / (n + _DISCOUNT_PRIOR)
    return time_slope * x + curve + coalesce(
        "discount", lit(0.0)
    ), quantity_stats.select("quantity", residual.alias("discount"))


def _weighted_sums(weight: Column, **terms: Column) -> list[Column]:
    """Build a weighted sum per term, using decimals so the result does not depend on summation order."""
    return [
        F.sum((weight * term).cast("decimal(28,9)")).cast("double").alias(name)
        for name, term in terms.items()
    ]


def _log_price(price_col: str) -> Column:
    return log(price_col).cast(_LOG_PRICE)
