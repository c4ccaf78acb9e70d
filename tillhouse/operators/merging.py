"""Strategies for merging source rows into a target table. `source_df` must have one row per key."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tillhouse.operators.joins import fits_broadcast
from tillhouse.operators.ordering import number_rows


def find_new_rows(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target, i.e. those an insert that ignores conflicts would add."""
    return source_df.join(target_df.select(*keys), list(keys), "left_anti")


def prune_by_keys(
    target_df: DataFrame, keys_df: DataFrame, key_stats: tuple | None = None
) -> DataFrame:
    """Prune the target to rows that may match a key in `keys_df`, without shuffling it.

    The key range is pushed down to the scan, and the keys themselves are broadcast if they fit. An anti join
    cannot broadcast its left side, so a small batch would otherwise shuffle every key of a large table.
    `key_stats` is an optional precomputed (count, min, max) of the keys.
    """
    (key,) = keys_df.columns
    key_count, min_key, max_key = (
        key_stats or keys_df.agg(count("*"), F.min(key), F.max(key)).first()
    )
    in_range_df = target_df.filter(col(key).between(min_key, max_key))
    if fits_broadcast(keys_df, key_count or 0) and not fits_broadcast(target_df):
        return in_range_df.join(broadcast(keys_df), key, "left_semi")
    return in_range_df


def merge_by_key(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target with the source rows upserted: matching keys are replaced and new keys are inserted."""
    return find_new_rows(source_df, target_df, keys).unionByName(source_df)


def upsert_dimension(
    target_df: DataFrame, source_df: DataFrame, key: str, now: datetime
) -> DataFrame:
    """Return the dimension after an SCD Type 1 upsert. Members are never deleted.

    A source row overwrites all attributes, even with nulls, and sets `updated_at` to `now`
    whether or not anything changed. Existing members keep their `created_at`.
    """
    attributes = [name for name in source_df.columns if name != key]
    joined_df = target_df.join(
        source_df.select(key, struct(*attributes).alias("_offer")), key, "full"
    )
    is_in_source = isnotnull("_offer")
    return joined_df.select(
        key,
        *(
            when(is_in_source, col(f"_offer.{name}")).otherwise(col(name)).alias(name)
            for name in attributes
        ),
        coalesce("created_at", lit(now)).alias("created_at"),
        when(is_in_source, lit(now)).otherwise(col("updated_at")).alias("updated_at"),
    )


def build_new_serial_members(
    target_df: DataFrame, names_df: DataFrame, id_col: str, now: datetime
) -> DataFrame:
    """Build dimension rows with sequential surrogate keys for the new names in the single-column `names_df`.

    Ids continue from the target's maximum and are assigned in name order, so reruns produce the same
    ids and gaps are never reused.
    """
    (name_col,) = names_df.columns
    numbered_df = number_rows(
        find_new_rows(target_df, names_df.distinct(), [name_col]), [name_col], "_place"
    )
    max_id = coalesce(target_df.agg(F.max(id_col)).scalar(), lit(0))
    return numbered_df.select(
        (max_id + col("_place")).alias(id_col),
        name_col,
        lit(now).alias("created_at"),
        lit(now).alias("updated_at"),
    )


def filter_after_high_water_mark(
    df: DataFrame, target_df: DataFrame, timestamp_col: str
) -> DataFrame:
    """Return the rows strictly after the target's maximum `timestamp_col`, or all rows if the target is empty.

    The high-water mark is collected first and used as a literal, so the filter is pushed down to the scan.
    """
    high_water_mark = target_df.agg(unix_micros(F.max(timestamp_col))).first()[0]
    return (
        df
        if high_water_mark is None
        else df.filter(col(timestamp_col) > timestamp_micros(lit(high_water_mark)))
    )
