"""Exact top-k inner product search over a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

The index stores blocks of quantised vectors with one bitmap, or *slice*, per dimension and bit position. A query is
scored against a whole block using adders built from bitwise AND, OR and XOR, processing 64 rows per machine word.
The top rows are then selected starting from the sum's most significant slice, and only their scores are decoded.
Query groups and index shards are paired in a grid of tasks, so neither side is broadcast or has to fit in memory.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from tillhouse.llm.arrays import to_padded_matrix, run_offsets
from tillhouse.llm.corpus import store
from tillhouse.llm.embedding_dedup import is_finite_vector

_INDEX_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "ids": pa.list_(pa.int64()),
        "lows": pa.list_(pa.int64()),
        "slices": pa.binary(),
    }
)
_RESULT_COLUMNS = ("query_id", "variant", "id", "score")
_BLOCKS_PER_TASK = 16
_QUERIES_PER_TASK = 4_096
_WORDS_PER_CHUNK = 2_048


def quantise(
    df: DataFrame,
    scale: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the `id` and integer `vector`, computed as floor(scale * x), of each valid row.

    Drops rows with a null id, a null vector, or a null or non-finite element. Vectors with a scaled L2 norm of 2^31
    or more are also dropped, since their scores could overflow 64 bits. Other columns are ignored.
    """
    scaled = transform(col(vector_col).cast("array<double>"), lambda x: x * scale)
    df = df.select(col(id_col).cast("long").alias("id"), scaled.alias("vector"))
    norm_in_range = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x) < 2.0**62
    valid_rows = df.filter(
        isnotnull("id") & is_finite_vector(col("vector")) & norm_in_range
    )
    return valid_rows.withColumn("vector", transform("vector", lambda x: floor(x)))


def build_index(vectors: DataFrame, block_rows: int = 16_384) -> DataFrame:
    """Build and materialise an index from the output of `quantise`, one row per block of about `block_rows` vectors.

    Each block has sorted `ids`, per-dimension minimums (`lows`), and the bit `slices` of the values minus `lows`.
    """

    def encode_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        values = to_padded_matrix(rows["vector"])
        mins = values.min(axis=0)
        deltas = (values - mins).T
        slices = np.stack(
            [
                _pack_bitmaps(deltas >> bit & 1)
                for bit in range(int(deltas.max()).bit_length() or 1)
            ]
        )
        return pa.table(
            [rows["block"][:1], [rows["id"].to_numpy()], [mins], [slices.tobytes()]],
            schema=_INDEX_SCHEMA,
        )

    # Materialise row ids first, so that duplicate rows are distributed evenly and retries assign the same blocks.
    numbered = store(vectors.withColumn("number", monotonically_increasing_id()))
    n_blocks = numbered.count() // block_rows + 1
    partitioned = numbered.withColumn(
        "block", pmod(F.hash("number"), lit(n_blocks))
    ).repartitionById(n_blocks, "block")
    schema = "block int, ids array<long>, lows array<long>, slices binary"
    return store(partitioned.groupBy("block").applyInArrow(encode_block, schema))


def search_top_k(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return up to `k` top-scoring rows for each quantised query, as `query_id`, `rank`, `id` and `score`.

    Ties are broken by ascending id, and rows with the query's own id are excluded. Shorter vectors are zero-padded.
    Duplicate index rows are ranked individually. Duplicate queries are deduplicated, but different vectors with the
    same query id get separate rankings. Returns no rows if the index or the query set is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = store(queries.distinct().withColumn("variant", xxhash64("vector")))
    n_shards = index.count() // _BLOCKS_PER_TASK + 1
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_query_groups = max(
        queries.count() // _QUERIES_PER_TASK + 1, math.ceil(parallelism / n_shards)
    )

    def replicate_to_tiles(df: DataFrame, first_tile, step: int, count: int):
        tile_ids = sequence(first_tile, first_tile + step * (count - 1), lit(step))
        return (
            df.withColumn("tile", explode(tile_ids))
            .repartitionById(n_shards * n_query_groups, "tile")
            .groupBy("tile")
        )

    query_tiles = replicate_to_tiles(
        queries,
        pmod(F.hash("id", "variant"), lit(n_query_groups)),
        n_query_groups,
        n_shards,
    )
    index_tiles = replicate_to_tiles(
        index, col("block") % n_shards * n_query_groups, 1, n_query_groups
    )
    schema = ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
    candidates = query_tiles.cogroup(index_tiles).applyInArrow(
        lambda query_group, blocks: _search_tile(query_group, blocks, k), schema
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "variant").orderBy(desc("score"), "id")
    )
    return candidates.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def _search_tile(queries: pa.Table, blocks: pa.Table, k: int) -> pa.Table:
    """Return the top `k` per query across a tile's blocks, accumulated as (query index, negated score, id)."""
    top_k = np.zeros((3, 0), np.int64)
    for block_idx in range(len(blocks) if len(queries) else 0):
        ids, mins, slices = (
            blocks[name][block_idx] for name in ("ids", "lows", "slices")
        )
        top_k = np.hstack([top_k, *_search_block(queries, ids, mins, slices, k)])
        top_k = top_k[:, np.lexsort(top_k[::-1])]
        offsets = run_offsets(top_k[0])
        top_k = top_k[
            :, np.arange(top_k.shape[1]) - np.repeat(offsets[:-1], np.diff(offsets)) < k
        ]
    return pa.table(
        [
            *queries.select(["id", "variant"]).take(top_k[0]).columns,
            top_k[2],
            -top_k[1],
        ],
        list(_RESULT_COLUMNS),
    )


def _search_block(
    queries: pa.Table,
    ids: pa.ListScalar,
    mins: pa.ListScalar,
    slice_bytes: pa.BinaryScalar,
    k: int,
) -> Iterator[np.ndarray]:
    ids = ids.values.to_numpy()
    mins = mins.values.to_numpy()
    slices = np.frombuffer(slice_bytes.as_py(), np.uint64).reshape(
        -1, len(mins), math.ceil(len(ids) / 64)
    )
    # Negative weights use the bitwise complement of their dimension, and an all-zero bitmap pads shorter term lists.
    terms = np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)
    weights = to_padded_matrix(queries["vector"], len(mins))[:, : len(mins)]
    query_ids = queries["id"].to_numpy()
    score_offsets = weights @ mins + np.minimum(weights, 0).sum(axis=1) * (
        2 ** len(slices) - 1
    )

    chunk_size = _WORDS_PER_CHUNK // slices.shape[2] + 1
    for start in range(0, len(weights), chunk_size):
        sum_slices = _weighted_sum(terms, weights[start : start + chunk_size])
        query_idx, row_idx = _select_top_k_rows(
            sum_slices,
            _pack_bitmaps(ids != query_ids[start : start + chunk_size, None]),
            k,
        )
        bits = (
            sum_slices[:, query_idx, row_idx // 64] >> (row_idx % 64).astype(np.uint64)
            & 1
        ).astype(np.int64)
        scores = (bits << np.arange(len(sum_slices))[:, None]).sum(
            axis=0
        ) + score_offsets[start + query_idx]
        yield np.stack([start + query_idx, -scores, ids[row_idx]])


def _weighted_sum(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute each query's weighted sum of dimensions by shift-and-add, as slices of shape (bit, query, word)."""
    magnitudes = np.abs(weights)
    n_dims = weights.shape[1]
    term_idx = np.arange(n_dims) + n_dims * (weights < 0)
    indices_by_shift = []
    for shift in range(int(magnitudes.max()).bit_length()):
        is_set = magnitudes >> shift & 1 == 1
        indices_by_shift.append(
            np.sort(np.where(is_set, term_idx, 2 * n_dims))[
                :, : is_set.sum(axis=1).max()
            ].T
        )

    zeros = np.zeros((1, len(weights), terms.shape[2]), np.uint64)
    sum_slices, carries = [], []
    while carries or len(sum_slices) < len(terms) + len(indices_by_shift):
        bit = len(sum_slices)
        addends = [
            terms[bit - shift][idx]
            for shift, idx in enumerate(indices_by_shift)
            if 0 <= bit - shift < len(terms)
        ]
        bitmap, carries = _add_bitmaps(
            np.concatenate([*addends, *carries] or [zeros]), zeros[0]
        )
        sum_slices.append(bitmap)
    return np.stack(sum_slices)


def _add_bitmaps(
    bitmaps: np.ndarray, zeros: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps for the same bit position with a tree of full adders. Return the sum bitmap and the carries."""
    carries = []
    while len(bitmaps) > 2:
        n_adders = len(bitmaps) // 3
        a = bitmaps[:n_adders]
        b = bitmaps[n_adders : 2 * n_adders]
        c = bitmaps[2 * n_adders : 3 * n_adders]
        carry = a & b
        a ^= b
        carry |= np.bitwise_and(a, c, out=b)
        c ^= a
        carries.append(carry)
        bitmaps = bitmaps[2 * n_adders :]
    if len(bitmaps) == 2:
        return bitmaps[0] ^ bitmaps[1], [*carries, bitmaps[:1] & bitmaps[1:]]
    return bitmaps[0] if len(bitmaps) else zeros, carries


def _select_top_k_rows(
    sum_slices: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices of the `k` largest sums per query, breaking ties by lowest row index."""
    selected = np.zeros_like(candidates)
    tied = candidates
    for bitmap in sum_slices[::-1]:
        tentative = selected | (tied & bitmap)
        within_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, tentative, selected)
        tied = tied & np.where(within_k, ~bitmap, bitmap)
    while len(
        underfilled := np.flatnonzero(
            (np.bitwise_count(selected).sum(axis=1) < k) & tied.any(axis=1)
        )
    ):
        word_idx = (tied[underfilled] != 0).argmax(axis=1)
        lowest_bit = tied[underfilled, word_idx] & -tied[underfilled, word_idx]
        selected[underfilled, word_idx] |= lowest_bit
        tied[underfilled, word_idx] ^= lowest_bit
    query_idx, word_idx = np.nonzero(selected)
    hit_idx, bit = np.nonzero(
        selected[query_idx, word_idx, None] >> np.arange(64, dtype=np.uint64) & 1
    )
    return query_idx[hit_idx], 64 * word_idx[hit_idx] + bit


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack each row of flags into 64-bit words, least significant bit first."""
    padded = np.zeros((len(flags), math.ceil(flags.shape[1] / 64) * 64), bool)
    padded[:, : flags.shape[1]] = flags
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")
