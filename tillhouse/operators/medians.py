"""Exact medians that, unlike Spark's `percentile`, never hold all of a group's values in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.operators.joins import lookup_join, with_size_estimate
from tillhouse.operators.ordering import RunningTotal, with_window_columns
from tillhouse.sources.scratch import freeze


def compute_lower_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return `value_count` and the median as `output_col` per non-null key. Even counts use the lower middle value."""
    histogram = freeze(
        df.select(*keys, value_col).dropna().groupBy(*keys, value_col).count()
    )
    group_sizes = with_size_estimate(
        histogram.groupBy(*keys).agg(F.sum("count").alias("value_count"))
    )
    cumulative_counts = with_window_columns(
        histogram, keys, [value_col], reached=RunningTotal(col("count"))
    )
    is_median = (2 * col("reached") >= col("value_count")) & (
        2 * (col("reached") - col("count")) < col("value_count")
    )
    medians = lookup_join(cumulative_counts, group_sizes, keys, "inner").filter(
        is_median
    )
    return medians.select(*keys, "value_count", col(value_col).alias(output_col))
