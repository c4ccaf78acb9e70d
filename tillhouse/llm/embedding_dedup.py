"""Group near-duplicate embeddings using a sharded HNSW index.

Vectors are deduplicated and hash-partitioned into shards, with one graph per shard. Every vector then queries every
shard: one task per shard pair searches in both directions, doubling the beam width until an audit against brute
force reaches the target recall. Matches are verified in double precision and reduced within the task to a link count
and a root per vector, so the pairs are never materialized. The roots are then merged into connected components.

The number of searches is vectors times shards, so set `shard_size` as large as task memory allows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import lengths_to_offsets, list_array, to_padded_matrix
from tillhouse.llm.corpus import label_components, store
from tillhouse.llm.hnsw import DEGREE, SmallWorld
from tillhouse.operators.components import merge_roots
from tillhouse.operators.joins import lookup_join

_BEAM_WIDTHS = (16, 32, 64, 128, 256, 512)
_MIN_SHARDS = 3
_AUDIT_STEP = 50
_AUDIT_PROBES = 256
# Beam search may miss neighbours of a vector with this many matches, so fall back to a brute-force scan.
_DENSE_LINK_THRESHOLD = 8
_SCAN_BATCH_SIZE = 2_000_000
_FLOAT32_TOLERANCE = 1e-4


def is_finite_vector(vector: Column) -> Column:
    """Check that the array is not null and contains only finite numbers."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def group_similar_vectors(
    df: DataFrame,
    threshold: float = 0.9,
    target_recall: float = 0.95,
    shard_size: int = 50_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each row's id, `n_links` to other rows, the minimum id in its component (`component_id`), and `kept`.

    Rows are linked when the search finds a cosine similarity of at least `threshold`; there are no false positives.
    `audited_recall` is the lowest recall measured for any single search direction. Actual recall is usually much
    higher, because every pair is searched in both directions and the audit includes probes exactly at the threshold.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Shorter vectors
    are zero-padded. Ids need not be unique: duplicate rows link to each other and share the same `kept` value, and a
    row with a null id is kept only if every id in its component is null. Other columns are ignored.
    """
    vector = col(vector_col).cast("array<double>")
    is_valid = is_finite_vector(vector) & exists(vector, lambda x: x != 0)
    embeddings = df.select(
        col(id_col).alias("id"), when(is_valid, vector).alias("vector")
    )
    distinct = embeddings.groupBy("vector").agg(
        F.min("id").alias("first_id"), count("*").alias("copies")
    )
    nodes = store(
        distinct.dropna(subset="vector").withColumn(
            "node", monotonically_increasing_id()
        )
    )

    num_shards = max(-(-nodes.count() // shard_size), _MIN_SHARDS)
    link_summaries = store(
        _search_every_shard(
            _build_graphs(nodes, num_shards), num_shards, threshold, target_recall
        )
    )
    recall = link_summaries.agg(coalesce(F.min("recall"), lit(1.0))).first()[0]
    groups = label_components(nodes, link_summaries.dropna(subset="node")).filter(
        "n_links > 0"
    )
    labelled = lookup_join(
        embeddings, store(groups.select("vector", "n_links", "group_id")), "vector"
    )
    component_id = coalesce("group_id", "id")
    return labelled.select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
        lit(recall).alias("audited_recall"),
    )


def _build_graphs(nodes: DataFrame, num_shards: int) -> DataFrame:
    """Materialize the index: each node's `shard`, position in it (`slot`), and `neighbours` concatenated by layer."""

    def build_shard_index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("hash")
        layers = SmallWorld.build(_Vectors(shard["vector"]).unit()).layers
        slots = np.concatenate([np.arange(len(layer)) for layer in layers])
        adjacency = np.vstack(layers)[np.argsort(slots, kind="stable")].ravel()
        shard = shard.append_column("slot", pa.array(np.arange(len(shard))))
        return shard.append_column(
            "neighbours",
            list_array(adjacency, lengths_to_offsets(np.bincount(slots) * DEGREE)),
        )

    sharded = nodes.select("node", "copies", "vector", xxhash64("vector").alias("hash"))
    sharded = sharded.withColumn(
        "shard", pmod("hash", lit(num_shards)).cast("int")
    ).repartitionById(num_shards, "shard")
    schema = f"{sharded.schema.toDDL()}, slot long, neighbours array<int>"
    return store(sharded.groupBy("shard").applyInArrow(build_shard_index, schema))


def _search_every_shard(
    index: DataFrame, num_shards: int, threshold: float, target_recall: float
) -> DataFrame:
    """Return link summaries for `label_components`, plus one audited-recall row (null `node`) per shard pair."""
    paired = index.withColumn("other", explode(sequence(lit(0), lit(num_shards - 1))))
    low = least("shard", "other")
    high = greatest("shard", "other").cast("long")
    paired = paired.withColumn("pair", (high * (high + 1) / 2 + low).cast("int"))
    search = partial(
        _search_shard_pair, threshold=threshold, target_recall=target_recall
    )
    return (
        paired.repartitionById(num_shards * (num_shards + 1) // 2, "pair")
        .groupBy("pair")
        .applyInArrow(
            lambda pair: search(pair), "node long, root long, links long, recall double"
        )
    )


class _Vectors:
    """Double-precision vectors, each scaled by a power of two to avoid overflow when squaring."""

    def __init__(self, vectors: pa.ChunkedArray):
        values = to_padded_matrix(vectors)
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1], out=values
        )
        self._squares = np.einsum("ij,ij->i", values, values)

    def unit(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        return (self.values[rows] / np.sqrt(self._squares[rows, None])).astype(
            np.float32
        )

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        dot_products = np.einsum("ij,ij->i", self.values[left], self.values[right])
        return dot_products / np.sqrt(self._squares[left] * self._squares[right])

    def scan(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all pairs that meet the threshold, excluding self-pairs, by brute force in bounded-size batches."""
        batch_size = _SCAN_BATCH_SIZE // len(right) + 1
        right_matrix = self.values[right].T
        for rows in (
            left[start : start + batch_size]
            for start in range(0, len(left), batch_size)
        ):
            cosines = (
                self.values[rows]
                @ right_matrix
                / np.sqrt(np.outer(self._squares[rows], self._squares[right]))
            )
            row, column = np.nonzero((cosines >= threshold) & (rows[:, None] != right))
            yield rows[row], right[column]


def _search_shard_pair(
    pair: pa.Table, threshold: float, target_recall: float
) -> pa.Table:
    is_same_shard = pair["shard"][0] == pair["other"][0]
    pair = pair.sort_by([("shard", "ascending"), ("slot", "ascending")])
    shard_ids = pair["shard"].to_numpy()
    vectors = _Vectors(pair["vector"])
    num_rows = len(pair)
    shard_rows = [
        np.flatnonzero(shard_ids == shard_id) for shard_id in np.unique(shard_ids)
    ]
    directions = (
        list(zip(shard_rows, reversed(shard_rows)))
        if is_same_shard or len(shard_rows) == 2
        else []
    )

    pair_keys, needs_scan, min_recall = (
        [np.zeros(0, np.int64)],
        np.zeros(num_rows, bool),
        1.0,
    )
    for query_rows, indexed_rows in directions:
        graph = SmallWorld(
            vectors.unit(indexed_rows),
            _unpack_layers(pair["neighbours"].take(indexed_rows)),
        )
        beam_width, recall = _tune_beam_width(
            graph, vectors, query_rows, indexed_rows, threshold, target_recall
        )
        min_recall = min(min_recall, recall)
        if beam_width is None:
            needs_scan[query_rows] = True
            continue
        left, right = _find_verified_pairs(
            graph, vectors, query_rows, indexed_rows, beam_width, threshold
        )
        needs_scan |= np.bincount(left, minlength=num_rows) >= _DENSE_LINK_THRESHOLD
        pair_keys.append(np.minimum(left, right) * num_rows + np.maximum(left, right))

    def iter_unique_links() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        left, right = np.divmod(np.unique(np.concatenate(pair_keys)), num_rows)
        is_sparse = ~(needs_scan[left] | needs_scan[right])
        yield left[is_sparse], right[is_sparse]
        for query_rows, indexed_rows in directions:
            for left, right in vectors.scan(
                query_rows[needs_scan[query_rows]], indexed_rows, threshold
            ):
                is_canonical = ~needs_scan[right] | (left < right)
                yield left[is_canonical], right[is_canonical]

    copies = pair["copies"].to_numpy()
    link_counts = np.zeros(num_rows, np.int64)
    roots = np.arange(num_rows)
    for left, right in iter_unique_links():
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = merge_roots(roots, left, right)
    link_summaries = pa.table(
        {"node": pair["node"], "root": pair["node"].take(roots), "links": link_counts}
    ).filter(link_counts > 0)
    return pa.concat_tables(
        [link_summaries, pa.table({"recall": [min_recall]})], promote_options="default"
    )


def _unpack_layers(neighbours: pa.ChunkedArray) -> list[np.ndarray]:
    layer_counts = pc.list_value_length(neighbours).to_numpy() // DEGREE
    adjacency = pc.list_flatten(neighbours).to_numpy().reshape(-1, DEGREE)
    offsets = lengths_to_offsets(layer_counts)[:-1]
    return [
        adjacency[offsets[layer_counts > level] + level]
        for level in range(layer_counts.max())
    ]


def _find_candidate_pairs(
    graph: SmallWorld, queries: np.ndarray, beam_width: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Search the graph for (query, node) pairs that meet the threshold, allowing for float32 rounding error."""
    candidates = []
    for start in range(0, len(queries), graph.searches_at_once):
        nodes, similarities = graph.search(
            queries[start : start + graph.searches_at_once], beam_width
        )
        is_candidate = similarities >= threshold - _FLOAT32_TOLERANCE
        candidates.append([start + np.nonzero(is_candidate)[0], nodes[is_candidate]])
    return tuple(np.hstack(candidates))


def _find_verified_pairs(
    graph: SmallWorld,
    vectors: _Vectors,
    query_rows: np.ndarray,
    indexed_rows: np.ndarray,
    beam_width: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    query_ids, nodes = _find_candidate_pairs(
        graph, vectors.unit(query_rows), beam_width, threshold
    )
    left = query_rows[query_ids]
    right = indexed_rows[nodes]
    batches = np.array_split(
        np.arange(len(left)),
        len(left) * vectors.values.shape[1] // _SCAN_BATCH_SIZE + 1,
    )
    is_match = (left != right) & np.concatenate(
        [vectors.cosines(left[batch], right[batch]) >= threshold for batch in batches]
    )
    return left[is_match], right[is_match]


def _tune_beam_width(
    graph: SmallWorld,
    vectors: _Vectors,
    query_rows: np.ndarray,
    indexed_rows: np.ndarray,
    threshold: float,
    target_recall: float,
) -> tuple[int | None, float]:
    """Return the smallest beam width that meets the target (None if brute force is required) and its recall.

    Recall is the lower of two measurements: one on the true links of every 50th query, and one on synthetic probes
    whose similarity to an indexed vector equals the threshold. The probes are the worst case, and keep the audit
    meaningful when links are rare.
    """
    sample = query_rows[::_AUDIT_STEP]
    num_rows = len(vectors.values)
    expected = sum(
        np.bincount(left, minlength=num_rows)
        for left, _ in vectors.scan(sample, indexed_rows, threshold)
    )
    expected = np.minimum(expected, _DENSE_LINK_THRESHOLD).sum()

    rng = np.random.default_rng(0)
    target_nodes = rng.integers(len(indexed_rows), size=_AUDIT_PROBES)
    target_vectors = graph.vectors[target_nodes]
    orthogonal = rng.standard_normal((_AUDIT_PROBES, graph.vectors.shape[1]))
    orthogonal -= target_vectors * (orthogonal * target_vectors).sum(
        axis=1, keepdims=True
    )
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(1e-9)
    probes = (
        threshold * target_vectors + np.sqrt(1 - threshold**2) * orthogonal
    ).astype(np.float32)

    for beam_width in _BEAM_WIDTHS:
        probe_ids, nodes = _find_candidate_pairs(graph, probes, beam_width, threshold)
        found = np.minimum(
            np.bincount(
                _find_verified_pairs(
                    graph, vectors, sample, indexed_rows, beam_width, threshold
                )[0]
            ),
            _DENSE_LINK_THRESHOLD,
        )
        recall = min(
            (target_nodes[probe_ids] == nodes).sum() / _AUDIT_PROBES,
            found.sum() / expected if expected else 1.0,
        )
        if recall >= target_recall:
            return beam_width, float(recall)
    return None, 1.0
