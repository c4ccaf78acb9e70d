"""Profile the string columns of any DataFrame. Each profile takes a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from tillhouse.functions.cleaners import SINGLE_SPACE
from tillhouse.functions.parsing import NUMBER_PATTERN, readable_id
from tillhouse.operators.columns import aggregate_columns

# The HyperLogLog sketch has 2 ** 14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def count_missing_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return row_count, null_count and blank_count (values equal to a single space) per group and column."""
    metrics = {
        name: {
            "row_count": count("*"),
            "null_count": count_if(isnull(name)),
            "blank_count": count_if(col(name) == SINGLE_SPACE),
        }
        for name in columns
    }
    return aggregate_columns(df, by, metrics)


def infer_column_types(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count integer, decimal and non-numeric values per group and column, and infer a data type from the counts."""
    value_types = df.select(
        *by, *(_infer_value_type(col(name)).alias(name) for name in columns)
    )
    metrics = {
        name: {
            f"{value_type}_values": count_if(col(name) == value_type)
            for value_type in ("integer", "decimal", "other")
        }
        for name in columns
    }
    only_integers = (col("integer_values") > 0) & (col("decimal_values") == 0)
    inferred_type = (
        when(col("other_values") > 0, "string")
        .when(only_integers, "bigint")
        .otherwise("double")
    )
    return aggregate_columns(value_types, by, metrics).withColumn(
        "inferred_type", inferred_type
    )


def count_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and the approximate distinct count for each column."""
    metrics = {}
    for name in columns:
        # Hash the values first: the sketch ignores empty strings, which should count here.
        sketch = hll_sketch_agg(when(isnotnull(name), xxhash64(name)), SKETCH_BITS)
        metrics[name] = {
            "non_null_rows": count(name),
            "approx_distinct": hll_sketch_estimate(sketch),
        }
    return aggregate_columns(df, (), metrics)


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the values that make up at least `min_share` of each column's non-null values.

    Frequencies come from a fixed-size sketch accurate to within 0.1 * `min_share`, so no qualifying value
    is missed and no value below 0.8 * `min_share` is reported.
    """
    threshold = 0.9 * min_share
    top_k = int(1 / threshold) + 1
    max_items_tracked = int(40 / min_share)
    metrics = {
        name: {
            "non_null_rows": count(name),
            "top": call_function(
                "approx_top_k", col(name), lit(top_k + 1), lit(max_items_tracked)
            ),
        }
        for name in columns
    }
    return (
        aggregate_columns(df, (), metrics)
        .select(
            "column_name",
            inline("top").alias("key_value", "approx_count"),
            "non_null_rows",
        )
        .filter(
            isnotnull("key_value")
            & (col("approx_count") >= threshold * col("non_null_rows"))
        )
    )


def _infer_value_type(text: Column) -> Column:
    return (
        when(readable_id(text).isNotNull(), "integer")
        .when(text.rlike(NUMBER_PATTERN), "decimal")
        .when(text.isNotNull(), "other")
    )
