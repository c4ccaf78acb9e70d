"""Find the connected components of nodes linked, directly or transitively, by shared values.

This follows the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations is logarithmic in the length of the longest path.
Every edge points from a `child` to a smaller `parent`. The algorithm converges when the edges form a star forest.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
)

from tillhouse.operators.columns import named_struct
from tillhouse.operators.joins import lookup_join, with_size_estimate
from tillhouse.sources.scratch import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 1_000_000


def assign_connected_components(
    nodes: DataFrame, tags: DataFrame, node_col: str, tag_col: str, component_col: str
) -> DataFrame:
    """Add `component_col` to `nodes`, holding the minimum node id in each node's connected component.

    Two nodes are linked if they share a non-null `tag_col` value in `tags`. Each node is linked to its tag's
    minimum node rather than pairwise, so there are never more edges than rows in `tags`.
    """
    tags = tags.select(node_col, tag_col).dropna().distinct()
    tag_stats = tags.groupBy(tag_col).agg(
        F.min(node_col).alias("parent"), count("*").alias("_nodes")
    )
    shared_tags = materialize(
        tag_stats.filter(col("_nodes") > 1).select(tag_col, "parent")
    )
    roots = find_component_roots(
        lookup_join(tags, shared_tags, tag_col, "inner").select(node_col, "parent")
    ).toDF(node_col, component_col)
    return nodes.join(roots, node_col, "left").withColumn(
        component_col, coalesce(component_col, node_col)
    )


def find_component_roots(
    node_pairs: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given a two-column edge list, return each `child` with its component's root (minimum node) as `parent`.

    Roots have no row of their own. `edges_per_task` bounds task memory and does not affect the result.
    """
    endpoint_cols = node_pairs.columns
    edges = materialize(
        node_pairs.select(
            greatest(*endpoint_cols).alias("child"),
            least(*endpoint_cols).alias("parent"),
        )
    )
    while True:
        edges = materialize(_contract_edges_locally(edges, edges_per_task))
        if _is_star_forest(edges):
            return edges
        edges = materialize(_small_star(with_size_estimate(_large_star(edges))))


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each node's updated root (its component's minimum node) after adding edges from `left` to `right`."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_edges_locally(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Contract each chunk of about `chunk_size` edges into a star forest, saving iterations without a shuffle."""

    def contract_chunk(chunk):
        batch = pa.concat_batches(chunk)
        nodes, endpoints = np.unique(
            pa.concat_arrays(batch.columns), return_inverse=True
        )
        roots = merge_roots(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        children = np.flatnonzero(roots != np.arange(len(nodes)))
        return pa.record_batch(
            [nodes[children], nodes[roots[children]]], schema=batch.schema
        )

    def contract_partition(batches):
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield contract_chunk(chunk)
                chunk = []
        if chunk:
            yield contract_chunk(chunk)

    return edges.coalesce(edges.count() // chunk_size + 1).mapInArrow(
        contract_partition, edges.schema
    )


def _drop_self_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    return edges.filter(col("child") != col("parent")).distinct()


def _get_min_parents(edges: DataFrame, key: str) -> DataFrame:
    return (
        edges.groupBy("child").agg(F.min("parent").alias("_least")).toDF(key, "_least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    joined_df = lookup_join(edges, _get_min_parents(edges, "parent"), "parent")
    return joined_df.select("child", coalesce("_least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each child and all of its parents to its minimum parent."""
    endpoints = explode(array("child", "parent")).alias("child")
    joined_df = lookup_join(edges, _get_min_parents(edges, "child"), "child", "inner")
    return _drop_self_loops_and_duplicates(
        joined_df.select(endpoints, col("_least").alias("parent"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no child appears in another edge, as either child or parent."""
    endpoints = array(
        named_struct(end="child", is_child=lit(True)),
        named_struct(end="parent", is_child=lit(False)),
    )
    is_unresolved = bool_or("is_child") & (count("*") > 1)
    return (
        edges.select(inline(endpoints))
        .groupBy("end")
        .agg(is_unresolved.alias("_open"))
        .filter("_open")
        .isEmpty()
    )
