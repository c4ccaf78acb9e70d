"""Cluster rows to improve file skipping for filters on any of several keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import sample_keys

_BITS_PER_KEY = 5


def cluster_by_gray_code(
    df: DataFrame,
    leading_cols: Sequence[str],
    keys: Sequence[str],
    tiebreaker_cols: Sequence[str],
) -> DataFrame:
    """Range-partition and sort by `leading_cols`, then by a Gray-code curve over `keys`, then by `tiebreaker_cols`.

    Each key, an integer or a hexadecimal hash, is split into 32 quantile buckets. The bits of the bucket numbers are
    interleaved as in Z-ordering, but reflected so that each step along the curve changes only one key. Regardless of
    how many files the output is split into, each covers only part of every key's range.
    `tiebreaker_cols` should uniquely identify a row, so that a skewed value can be split across partitions.
    """
    dtypes = dict(df.dtypes)
    numeric_exprs = [
        f"bigint(conv(left({key}, 8), 16, 10))" if dtypes[key] == "string" else key
        for key in keys
    ]
    probabilities = ", ".join(
        str(bucket / 2**_BITS_PER_KEY) for bucket in range(1, 2**_BITS_PER_KEY)
    )
    quantile_exprs = (
        f"percentile_approx({expr}, array({probabilities}), 200)"
        for expr in numeric_exprs
    )
    quantiles = sample_keys(df, keys).selectExpr(*quantile_exprs).first()

    def build_gray_code_sql(
        column: str, bounds: list[int], weight: int, reflected: bool = False
    ) -> str:
        """Build SQL that binary-searches the bucket bounds and sums the Gray code bits at their interleaved positions."""
        if not bounds:
            return "0"
        mid = len(bounds) // 2
        next_weight = weight >> len(keys)
        upper_sql = build_gray_code_sql(column, bounds[mid + 1 :], next_weight, True)
        lower_sql = build_gray_code_sql(column, bounds[:mid], next_weight)
        return f"if({column} > {bounds[mid]}, {weight * (not reflected)} + {upper_sql}, {weight * reflected} + {lower_sql})"

    max_weight = 1 << len(keys) * _BITS_PER_KEY - 1
    numeric_cols = [f"_number_{i}" for i in range(len(keys))]
    curve_sql = " + ".join(
        build_gray_code_sql(name, bounds or [], max_weight >> i)
        for i, (name, bounds) in enumerate(zip(numeric_cols, quantiles))
    )
    indexed_df = (
        df.withColumns(dict(zip(numeric_cols, map(F.expr, numeric_exprs))))
        .withColumn("_curve", F.expr(curve_sql))
        .drop(*numeric_cols)
    )
    for shift in (1, 2, 4, 8, 16):
        indexed_df = indexed_df.withColumn(
            "_curve", F.expr(f"_curve ^ shiftright(_curve, {shift})")
        )
    order_by = [*leading_cols, "_curve", *keys, *tiebreaker_cols]
    return (
        indexed_df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .drop("_curve")
    )
