"""Skew-aware joins that keep partitions balanced when one key holds a large share of the rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    last,
    lit,
    pmod,
    shiftright,
    struct,
)

from tillhouse.operators.skew import SALT_COL, HotKeys, sample_keys
from tillhouse.sources.scratch import freeze, materialize

Keys = str | Sequence[str]

_ROW_OVERHEAD = 8
_BITMAP_WORDS = 2**21


def fits_broadcast(df: DataFrame, row_count: int | None = None) -> bool:
    """Whether the table is within `spark.sql.autoBroadcastJoinThreshold`, by Spark's estimate and by its rows.

    The estimate comes from compressed files, and for a few narrow columns it can be as low as a byte a row. Unless
    the table would fit even so, its rows are counted, or taken from `rows` if the caller knows their number.
    """
    threshold = _get_broadcast_threshold(df)
    row_bytes = _ROW_OVERHEAD + df._jdf.schema().defaultSize()
    if row_count is not None:
        return row_count * row_bytes <= threshold
    estimated_bytes = _estimate_size_bytes(df)
    return estimated_bytes <= threshold and (
        estimated_bytes * row_bytes <= threshold or df.count() * row_bytes <= threshold
    )


def with_size_estimate(agg_df: DataFrame) -> DataFrame:
    """Return the aggregated DataFrame with a reliable size estimate.

    Spark assumes an aggregate is about as large as its input. If that prevents a broadcast, the aggregate
    is materialized so its file sizes are used instead, which usually avoids shuffling the other side of a join.
    Spark's estimates ignore `explode`, so use `materialize` directly for aggregates of exploded rows.
    """
    return (
        agg_df
        if _estimate_size_bytes(agg_df) <= _get_broadcast_threshold(agg_df)
        else materialize(agg_df)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    how: str = "left",
    sample_df: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with one or a few rows per key. `how` is left, inner, left_semi or left_anti.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled, with hot keys salted;
    `df` should then include an identifying column, since identical rows get the same salt. Detecting hot keys
    takes a pass over `df`, unless the caller supplies a `sample_df` from `sample_keys`.
    """
    return lookup_join_all(df, {_normalise_keys(on): lookup_df}, how, sample_df)


def lookup_join_all(
    df: DataFrame,
    lookups: Mapping[Keys, DataFrame],
    how: str = "left",
    sample_df: DataFrame | None = None,
) -> DataFrame:
    """Like `lookup_join`, for several tables with their own join keys. One pass over `df` detects all hot keys."""
    lookups = {_normalise_keys(on): lookup_df for on, lookup_df in lookups.items()}
    shuffle_keys = [
        keys for keys, lookup_df in lookups.items() if not fits_broadcast(lookup_df)
    ]
    if sample_df is None:
        sample_df = sample_keys(
            df, sorted({name for keys in shuffle_keys for name in keys})
        )
        sample_df = freeze(sample_df) if len(shuffle_keys) > 1 else sample_df
    for keys, lookup_df in lookups.items():
        if keys not in shuffle_keys:
            df = df.join(broadcast(lookup_df), list(keys), how)
            continue
        is_underestimated = _estimate_size_bytes(lookup_df) <= _get_broadcast_threshold(
            lookup_df
        )
        if hot_keys := HotKeys.find(sample_df, keys):
            df, lookup_df, keys = (
                hot_keys.deal(df),
                hot_keys.repeat(lookup_df),
                (*keys, SALT_COL),
            )
        df = df.join(
            lookup_df.hint("merge") if is_underestimated else lookup_df, list(keys), how
        ).drop(SALT_COL)
    return df


def split_by_ids(df: DataFrame, ids_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose integer id may be in the single-column `ids_df` and rows whose id definitely is not.

    This prefilters a join without shuffling `df`. The ids are broadcast as a bounded-size bitmap in which adjacent
    ids share a word. Ids that differ by a multiple of the bitmap size share a bit, so false positives are possible.
    """
    (key,) = ids_df.columns
    word_index = pmod(shiftright(key, 6), lit(_BITMAP_WORDS))
    bit_mask = expr(f"shiftleft(1L, int(pmod({key}, 64)))")
    bitmap = ids_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined_df = df.join(broadcast(bitmap), word_index == col("_word"), "left")
    is_set = coalesce("_bits", lit(0)).bitwiseAND(bit_mask).eqNullSafe(
        bit_mask
    ) & isnotnull(key)
    return joined_df.filter(is_set).select(*df.columns), joined_df.filter(
        ~is_set
    ).select(*df.columns)


def as_of_join(
    df: DataFrame, versions_df: DataFrame, keys: Sequence[str], at: str, since: str
) -> DataFrame:
    """Join each row to the attributes of its key's latest version where `since` <= `at`.

    The attributes are null if no version was in effect yet. Rows and versions are unioned and sorted by time, so the
    join takes one shuffle regardless of the number of versions per key. `since` must be unique within each key.
    """
    attributes = [name for name in versions_df.columns if name not in (*keys, since)]
    input_cols = df.columns
    partition_cols = list(keys)
    version_starts = versions_df.select(
        *keys, col(since).alias(at), struct(*attributes).alias("_start")
    )
    if hot_keys := HotKeys.find(sample_keys(df, keys), keys):
        df = hot_keys.deal(df)
        version_starts = hot_keys.repeat(version_starts)
        partition_cols = [*keys, SALT_COL]
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(at, isnull("_start"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(version_starts, allowMissingColumns=True)
        .withColumn("_version", last("_start", ignorenulls=True).over(window))
        .filter(isnull("_start"))
        .select(*input_cols, "_version.*")
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _normalise_keys(keys: Keys) -> tuple[str, ...]:
    return (keys,) if isinstance(keys, str) else tuple(keys)
