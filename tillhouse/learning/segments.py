"""Cluster retailers by the mix of categories they sell, with k-means over sparse profiles.

Several runs with different initialisations share one pass over the profiles per iteration. Sampling is hash-based
and sums use fixed-point integers, so the result does not depend on partitioning.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    lit,
    log,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import number_rows
from tillhouse.sources.scratch import freeze, materialize
from tillhouse.star import with_category

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUM_INITS = 8
_MAX_ITERATIONS = 100
# Stop once at most this fraction of retailers change segment in the best run.
_CONVERGENCE_TOLERANCE = 0.01
_FIXED_POINT_SCALE = 2**30


def segment_retailers(
    facts: DataFrame, products: DataFrame, num_segments: int = 5, min_sales: int = 10
) -> DataFrame:
    """Return the `segment` and `distance` to its centroid for each retailer with at least `min_sales` sales.

    A profile is the share of a retailer's sales in each category. Any number of categories is supported; only the
    centroids are dense. Identical profiles share a segment, so with few distinct profiles some segments stay empty.
    """
    # Wrap the category in a struct to make the join key null-safe.
    sales = with_category(facts, products, "retailer_id")
    counts = freeze(
        sales.groupBy("retailer_id", struct("category").alias("category")).count()
    )
    category_index = materialize(
        number_rows(counts.select("category").distinct(), ["category"], "axis")
    )
    mix = sort_array(collect_list(struct("axis", "count"))).alias("mix")
    profiles = (
        lookup_join(counts, category_index, "category")
        .groupBy("retailer_id")
        .agg(F.sum("count").alias("sale_count"), mix)
    )
    profiles = freeze(profiles.filter(col("sale_count") >= min_sales))
    if profiles.isEmpty():
        return _with_distances(counts, profiles.withColumn("segment", lit(0)))

    centroids = _fit_kmeans(
        profiles, _init_centroids(profiles, num_segments, category_index.count() + 1)
    )

    def assign_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = _SparseProfiles(batch).squared_distances(centroids).argmin(axis=0)
            yield batch.drop_columns("mix").append_column(
                "segment", pa.array(nearest, pa.int32())
            )

    return _with_distances(
        counts,
        profiles.mapInArrow(
            assign_segments, "retailer_id long, sale_count long, segment int"
        ),
    )


class _SparseProfiles:
    """A batch of profiles as a sparse COO matrix: row indices `owners`, column indices `axes` and values `shares`."""

    def __init__(self, batch: pa.RecordBatch):
        self.owners = batch["mix"].value_parent_indices().to_numpy()
        self.axes, counts = (
            field.to_numpy() for field in batch["mix"].flatten().flatten()
        )
        self.shares = counts / batch["sale_count"].to_numpy()[self.owners]

    def squared_distances(self, centroids: np.ndarray) -> np.ndarray:
        sparse_terms = [
            np.bincount(
                self.owners, self.shares * (self.shares - 2 * centroid[self.axes])
            )
            for centroid in centroids
        ]
        return np.round(
            np.stack(sparse_terms) + (centroids**2).sum(axis=1, keepdims=True), 12
        )


def _init_centroids(profiles: DataFrame, num_segments: int, width: int) -> np.ndarray:
    """Choose each run's initial centroids with k-means++.

    Profiles are sampled with probability proportional to their squared distance from the nearest chosen centroid.
    Each retailer's priority is that weight divided by a hash-derived exponential variate; the highest is selected.
    """
    centroids = np.zeros((_NUM_INITS, 0, width))

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, priorities = (
                _SparseProfiles(batch),
                1 / batch["waits"].flatten().to_numpy().reshape(-1, _NUM_INITS).T,
            )
            if centroids.shape[1]:
                priorities = priorities * [
                    points.squared_distances(run_centroids).min(axis=0)
                    for run_centroids in centroids
                ]
            top_rows = batch.drop_columns("waits").take(priorities.argmax(axis=1))
            columns = [*top_rows.columns, np.arange(_NUM_INITS), priorities.max(axis=1)]
            yield pa.record_batch(columns, [*top_rows.column_names, "start", "speed"])

    for draw in range(num_segments):
        hashes = (
            F.abs(xxhash64("retailer_id", lit(draw), lit(run)) / 2.0**63)
            for run in range(_NUM_INITS)
        )
        with_variates = profiles.withColumn(
            "waits", array(*(-log(uniform) for uniform in hashes))
        )
        candidates = with_variates.mapInArrow(
            sample_candidates, f"{profiles.schema.toDDL()}, start long, speed double"
        )
        new_centroids = np.zeros((_NUM_INITS, 1, width))
        for run, selected in (
            candidates.groupBy("start")
            .agg(F.max(struct("speed", "mix", "sale_count")))
            .collect()
        ):
            for axis, count in selected.mix:
                new_centroids[run, 0, axis] = count / selected.sale_count
        centroids = np.concatenate([centroids, new_centroids], axis=1)
    return centroids


def _fit_kmeans(profiles: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Iterate Lloyd's algorithm on all runs until the lowest-cost run converges, and return its centroids."""
    prev_centroids, (_, num_segments, width) = centroids, centroids.shape
    size_idx = width
    cost_idx = width + 1
    moved_idx = width + 2

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_NUM_INITS, num_segments, moved_idx + 1), np.int64)
        for points in map(_SparseProfiles, batches):
            for run_sums, current, previous in zip(sums, centroids, prev_centroids):
                distances = points.squared_distances(current)
                nearest = distances.argmin(axis=0)
                has_moved = nearest != points.squared_distances(previous).argmin(axis=0)
                np.add.at(
                    run_sums,
                    (nearest[points.owners], points.axes),
                    np.int64(points.shares * _FIXED_POINT_SCALE),
                )
                for column, amount in (
                    (size_idx, 1),
                    (cost_idx, distances.min(axis=0)),
                    (moved_idx, has_moved),
                ):
                    np.add.at(
                        run_sums,
                        (nearest, column),
                        np.int64(amount * _FIXED_POINT_SCALE),
                    )
        yield pa.record_batch(
            {"place": np.flatnonzero(sums), "amount": sums[sums != 0]}
        )

    for iteration in range(_MAX_ITERATIONS):
        entries = (
            profiles.mapInArrow(aggregate_partition, "place long, amount long")
            .groupBy("place")
            .sum("amount")
            .toArrow()
        )
        sums = np.zeros((_NUM_INITS, num_segments, moved_idx + 1))
        sums.flat[entries[0].to_numpy()] = entries[1].to_numpy()
        best_run = sums[:, :, cost_idx].sum(axis=1).argmin()
        sizes = sums[:, :, size_idx, None]
        prev_centroids, centroids = centroids, np.where(
            sizes > 0, sums[:, :, :width] / sizes.clip(1), centroids
        )
        if (
            iteration
            and sums[best_run, :, moved_idx].sum()
            <= _CONVERGENCE_TOLERANCE * sizes[best_run].sum()
        ):
            break
    return centroids[best_run]


def _with_distances(counts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each retailer's exact distance to its segment centroid, joining only the categories it sells."""
    members = materialize(assignments.select("retailer_id", "sale_count", "segment"))
    shares = lookup_join(counts, members, "retailer_id", "inner").withColumn(
        "share", col("count") / col("sale_count")
    )
    # Both broadcasts have one row per segment.
    sizes = members.groupBy("segment").agg(F.count("*").alias("size"))
    centroids = materialize(
        shares.groupBy("segment", "category")
        .agg(F.sum(_to_decimal(col("share"))).cast("double").alias("summed"))
        .join(broadcast(sizes), "segment")
        .select("segment", "category", (col("summed") / col("size")).alias("centre"))
    )
    squared_centroid = _to_decimal(col("centre") ** 2)
    squared_diff = _to_decimal((col("share") - col("centre")) ** 2)
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(squared_centroid).alias("all_unsold")
    )
    return (
        lookup_join(shares, centroids, ["segment", "category"])
        .groupBy(*members.columns)
        .agg(F.sum(squared_diff - squared_centroid).alias("change"))
        .join(broadcast(squared_norms), "segment")
        .select(
            *members.columns, sqrt(col("all_unsold") + col("change")).alias("distance")
        )
    )


def _to_decimal(fraction: Column) -> Column:
    return fraction.cast("decimal(26,24)")
