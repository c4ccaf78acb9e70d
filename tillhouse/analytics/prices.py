"""Unit price analytics on the warehouse: outliers, price elasticity of demand, and inflation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    covar_pop,
    date_from_unix_date,
    isnotnull,
    log,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from tillhouse.functions.dates import month_start
from tillhouse.operators.joins import lookup_join, with_size_estimate
from tillhouse.operators.medians import compute_lower_medians
from tillhouse.sources.scratch import freeze


def find_price_outliers(
    facts: DataFrame, factor: int = 3, min_sales: int = 10
) -> DataFrame:
    """Return sales priced above their product's median times `factor`, or below the median divided by `factor`."""
    prices = facts.where(col("unit_price") > 0).select(
        "sale_id", "product_id", "unit_price"
    )
    medians = compute_lower_medians(
        prices, ["product_id"], "unit_price", "median_price"
    )
    baselines = with_size_estimate(
        medians.where(col("value_count") >= min_sales).drop("value_count")
    )
    price = col("unit_price")
    median = col("median_price")
    direction = when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    flagged_df = lookup_join(prices, baselines, "product_id", "inner").withColumn(
        "direction", direction
    )
    return flagged_df.where(isnotnull("direction")).select(
        *prices.columns, "median_price", "direction"
    )


def estimate_elasticities(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate elasticity per category by regressing log quantity on log price with product fixed effects.

    The demeaned values contribute only through each product's variance and covariance, so a single aggregation
    avoids joining the product means back to the facts.
    """
    log_price = log("unit_price")
    log_quantity = log("quantity")
    sale_count = count("*")
    price_varies = F.min("unit_price") < F.max("unit_price")
    moments = (
        facts.where((col("unit_price") > 0) & (col("quantity") > 0))
        .groupBy("product_id")
        .agg(
            sale_count.alias("sales"),
            when(price_varies, sale_count * covar_pop(log_price, log_quantity)).alias(
                "xy"
            ),
            when(price_varies, sale_count * var_pop(log_price)).alias("xx"),
        )
    )
    return (
        moments.join(products.select("product_id", "category"), "product_id", "left")
        .groupBy("category")
        .agg(
            F.sum("sales").alias("sale_count"),
            count("*").alias("product_count"),
            try_divide(F.sum("xy"), F.sum("xx")).alias("elasticity"),
        )
    )


def price_index(facts: DataFrame) -> DataFrame:
    """Compute a monthly price index (first month = 100) that controls for changes in product mix.

    Log price is fitted by least squares with product and month fixed effects. Product effects are
    eliminated on the cluster, leaving one equation per calendar month to solve on the driver. The index is
    null for months that are not connected to the first through a chain of shared products.
    """
    product_months = freeze(
        facts.where(col("unit_price") > 0)
        .groupBy("product_id", unix_date(month_start("date_id")).alias("month"))
        .agg(count("*").alias("sales"), F.sum(log("unit_price")).alias("log_sum"))
    )
    monthly_counts = product_months.groupBy("month").agg(
        F.sum("sales").alias("sale_count")
    )
    months = np.array(
        sorted(row.month for row in monthly_counts.collect()), dtype=np.int32
    )
    effects = _solve_month_effects(*_build_month_equations(product_months, months))

    index_table = pa.table(
        {
            "month": months,
            "price_index": pa.array(100 * np.exp(effects), from_pandas=True),
        }
    )
    index_df = monthly_counts.join(
        facts.sparkSession.createDataFrame(index_table), "month"
    )
    return index_df.select(
        date_from_unix_date("month").alias("sale_month"), "sale_count", "price_index"
    )


def _build_month_equations(
    product_months: DataFrame, months: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return month-to-month weights from shared products, and monthly sums of log prices demeaned by product."""

    def aggregate_partition(batches):
        weights = np.zeros((len(months), len(months)))
        residual_sums = np.zeros(len(months))
        for batch in batches:
            histories = batch.column("history")
            month, *measures = (
                field.to_numpy() for field in histories.flatten().flatten()
            )
            indices = histories.value_parent_indices().to_numpy(), np.searchsorted(
                months, month
            )
            sale_counts, log_sums = np.zeros((2, len(histories), len(months)))
            sale_counts[indices], log_sums[indices] = measures
            shares = sale_counts / sale_counts.sum(axis=1, keepdims=True)
            weights += shares.T @ sale_counts
            residual_sums += log_sums.sum(axis=0) - shares.T @ log_sums.sum(axis=1)
        system = np.column_stack([weights, residual_sums])
        row, column = np.nonzero(system)
        yield pa.record_batch(
            {"row": row, "column": column, "value": system[row, column]}
        )

    # The collected list is bounded: each product has at most one entry per calendar month.
    products = product_months.groupBy("product_id").agg(
        collect_list(struct("month", "sales", "log_sum")).alias("history")
    )
    partial_sums = products.select("history").mapInArrow(
        aggregate_partition, "row bigint, column bigint, value double"
    )
    entries = (
        partial_sums.groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    system = np.zeros((len(months), len(months) + 1))
    system[entries["row"].to_numpy(), entries["column"].to_numpy()] = entries[
        "value"
    ].to_numpy()
    return system[:, :-1], system[:, -1]


def _solve_month_effects(weights: np.ndarray, residual_sums: np.ndarray) -> np.ndarray:
    """Solve for the month effects with the first month fixed at 0, returning NaN for months not connected to it."""
    visited = frontier = np.arange(len(residual_sums)) == 0
    while frontier.any():
        frontier = weights[frontier].any(axis=0) & ~visited
        visited = visited | frontier
    effects = np.where(visited, 0.0, np.nan)
    free_indices = np.flatnonzero(visited)[1:]
    laplacian = np.diag(weights.sum(axis=1)) - weights
    effects[free_indices] = np.linalg.solve(
        laplacian[np.ix_(free_indices, free_indices)], residual_sums[free_indices]
    )
    return effects
