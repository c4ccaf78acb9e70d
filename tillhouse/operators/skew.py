"""Handle data skew by detecting and salting keys that have too many rows for one task."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.sources.scratch import freeze

SALT_COL = "_salt"

SAMPLE_RATE = 0.01
_MIN_SAMPLED_ROWS = 10
_SLICES_PER_TASK = 4


def sample_keys(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Sample the key columns to estimate their distribution. The sample affects partitioning, never results."""
    return df.select(*columns).sample(SAMPLE_RATE, seed=1)


@dataclass(frozen=True)
class HotKeys:
    """Keys that would each fill more than half a shuffle partition, with the number of salt buckets each needs.

    By definition there are at most two per shuffle partition, regardless of data size, so the list
    is safe to broadcast.
    """

    keys: Sequence[str]
    slices: DataFrame

    @classmethod
    def find(cls, sample_df: DataFrame, keys: Sequence[str]) -> "HotKeys | None":
        """Detect hot keys in the output of `sample_keys`. Return None if there are none."""
        key_counts = sample_df.groupBy(struct(*keys).alias("_hot_key")).count()
        row_fraction = col("count") / key_counts.agg(F.sum("count")).scalar()
        partitions_per_key = key_counts.withColumn(
            "_filled", row_fraction * get_shuffle_partitions(sample_df.sparkSession)
        )
        hot_keys_df = partitions_per_key.filter(
            (col("_filled") > 0.5) & (col("count") >= _MIN_SAMPLED_ROWS)
        )
        bucket_counts = freeze(
            hot_keys_df.select(
                "_hot_key", ceil(col("_filled") * _SLICES_PER_TASK).alias("_slices")
            )
        )
        return None if bucket_counts.isEmpty() else cls(keys, bucket_counts)

    def deal(self, df: DataFrame) -> DataFrame:
        """Add a `SALT_COL` that distributes each hot key's rows across its salt buckets and is 0 for other keys.

        The salt is a row hash rather than a random number, so it is deterministic across task retries.
        """
        salt = when(isnull("_slices"), 0).otherwise(
            pmod(xxhash64(*df.columns), col("_slices"))
        )
        return self._join(df, "left").select(*df.columns, salt.alias(SALT_COL))

    def repeat(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once for every `SALT_COL` value that `deal` can assign to its key."""
        salts = explode(sequence(lit(0), coalesce("_slices", lit(1)) - 1))
        return self._join(lookup_df, "left").select(
            *lookup_df.columns, salts.alias(SALT_COL)
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows with hot keys and all other rows."""
        return self._join(df, "left_semi"), self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        # Comparing structs makes the join null-safe, so a null key can also be hot.
        return df.join(
            broadcast(self.slices), struct(*self.keys) == col("_hot_key"), how
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
