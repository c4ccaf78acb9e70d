"""Select the first, last or top N rows per key. Rows are reduced map-side before the shuffle, so skew is harmless.

Null keys are grouped together. The ordering must be unique within each key, or ties are broken arbitrarily.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct

from tillhouse.functions.text import ColumnOrName


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **metrics: Column
) -> DataFrame:
    """Return the entire first row for each key, plus any `metrics` aggregated over all of that key's rows."""
    return _select_row_per_key(min_by, df, keys, order_by, metrics)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **metrics: Column
) -> DataFrame:
    """Return the entire last row for each key, plus any `metrics`. Nulls are not filled from earlier rows."""
    return _select_row_per_key(max_by, df, keys, order_by, metrics)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows for each key, numbered from 1 in `rank_col`.

    Spark plans this as a partial `WindowGroupLimit`, so a task shuffles at most `limit` rows per key.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= limit)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    metrics: dict[str, Column],
) -> DataFrame:
    non_key_struct = struct(*(name for name in df.columns if name not in keys))
    agg_df = df.groupBy(*keys).agg(
        agg_func(non_key_struct, struct(*order_by)).alias("_row"),
        *(expr.alias(name) for name, expr in metrics.items()),
    )
    return agg_df.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns), *metrics
    )
