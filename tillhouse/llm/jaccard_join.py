"""Self-join a corpus on the Jaccard similarity of word n-grams, using the Chosen Path algorithm (CPSJoin).

This follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set of n-grams
is represented by a MinHash signature of 128 tokens. Two sets agree on each token with a probability equal to their
similarity. A run buckets the sets by one token, recursively splits large buckets by further tokens, and compares the
signatures in small buckets by brute force. Runs are repeated until the target recall is reached.

Candidate pairs are never materialized. They only connect documents into candidate groups, within which exact
similarities are computed tile by tile and reduced to a link count and a root per document. Identical texts are
deduplicated first and need no comparisons. In a large group, the texts near its centroid (the core) are linked to
each other by the triangle inequality, at one comparison each. Only the remaining texts are compared with the whole
group, and that work is distributed across the cluster.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sign,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    from_byte_buffer,
    iter_chunks,
    list_array,
    offsets_to_segment_ids,
    portions,
    concat_ranges,
    run_offsets,
    mix64,
    struct_array,
    rebatch_by_key,
)
from tillhouse.llm.corpus import (
    join_annotations,
    sha256_digest,
    with_small_arrow_batches,
    label_components,
    document_position,
    to_valid_utf8,
    split_by_bitmap_filter,
    store,
)
from tillhouse.llm.words import TokenizedTexts
from tillhouse.operators.columns import union_all
from tillhouse.operators.components import find_component_roots, merge_roots
from tillhouse.operators.joins import fits_broadcast, lookup_join
from tillhouse.operators.skew import get_shuffle_partitions

_TOKENS = 128
_SMALL_BUCKET = 64
_PROBED_TOKENS = 16
_BLOCK_DOCS = (128, 1_024)
_BLOCK_SHINGLES = 500_000
_CENTRE_TEXTS = 7
_CELLS_AT_ONCE = 4_000_000


class _PathParams:
    """Chosen Path parameters derived from the similarity threshold and the target recall."""

    def __init__(self, threshold: float, target_recall: float):
        if not (0 < threshold <= 1 and 0 < target_recall < 1):
            raise ValueError(
                "the threshold must be above 0 and up to 1, and the target recall between 0 and 1"
            )
        # With this many tokens per split, a pair at the threshold has more than one surviving path on average.
        self.fanout = math.ceil(1.5 / threshold)
        # Above this mean similarity, splitting a bucket would barely reduce the number of pairs.
        self.dense = 0.8 / self.fanout
        extinction_prob = 0.0
        for _ in range(100):
            extinction_prob = (1 - threshold * (1 - extinction_prob)) ** self.fanout
        self.runs, miss_prob = 0, 1.0
        while miss_prob > 0.9 * (1 - target_recall):
            self.runs = self.runs + 1
            miss_prob = miss_prob * (1 - threshold * (1 - extinction_prob))
        # The remaining 10% of the false-negative budget covers pairs that share too few tokens by chance.
        binomial_pmf = [
            math.comb(_TOKENS, n) * threshold**n * (1 - threshold) ** (_TOKENS - n)
            for n in range(_TOKENS)
        ]
        self.min_shared = int(
            (np.cumsum(binomial_pmf) <= 0.1 * (1 - target_recall)).sum()
        )


def group_similar_documents(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    target_recall: float = 0.9999,
    bucket_limit: int = 500,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, the minimum id in its connected component (`class_id`), and its `n_links`.

    Two rows are linked if their sets of `n`-grams of lower-cased, space-separated words have a Jaccard similarity
    of at least `threshold`. There are no false positives, and a pair exactly at the threshold is found with
    probability `target_recall`. `bucket_limit` is the maximum bucket size split within one task; larger buckets are
    split by shuffling.

    A text of fewer than `n` words is a single n-gram, so null and blank texts are all duplicates of each other. Ids
    need not be unique: duplicate rows link to each other, and a component with only null ids has a null `class_id`.
    When ids are ambiguous, use the text's `digest` and `class_key`, an arbitrary number per component. Other input
    columns are ignored.
    """
    paths = _PathParams(threshold, target_recall)
    texts = with_small_arrow_batches(docs).select(
        col(id_col).alias("id"), to_valid_utf8(text_col).alias("text")
    )
    sketch = _make_sketch_function(n, paths.runs)("text").alias("sketch")
    sketched = texts.select("id", sha256_digest(col("text")).alias("digest"), sketch)
    sketched = store(sketched.withColumn("node", monotonically_increasing_id()))
    aggregations = {
        "node": F.min("node"),
        "first_id": F.min("id"),
        "copies": F.count("*"),
        "sketch": first("sketch"),
    }
    deduplicated = store(
        sketched.groupBy("digest").agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
    )
    nodes = deduplicated.select("node", "digest", "first_id", "copies", "sketch.size")

    candidate_roots = find_component_roots(
        _find_candidate_edges(
            deduplicated.select("node", "sketch.*"), paths, bucket_limit
        )
    )
    members = candidate_roots.select(
        explode(array("child", "parent")).alias("node"), col("parent").alias("group")
    )
    members = store(members.distinct().join(nodes.hint("merge"), "node"))
    link_summaries = store(_compare_within_groups(texts, members, n, threshold))
    candidate_nodes = (
        members.drop("group").union(nodes.filter("copies > 1")).dropDuplicates(["node"])
    )
    components = store(
        label_components(candidate_nodes, link_summaries).select(
            "digest", "root", "group_id", "n_links"
        )
    )
    return lookup_join(
        sketched.select("id", "node", "digest"), components, "digest"
    ).select(
        col("id").alias(id_col),
        coalesce("group_id", "id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        "digest",
        coalesce("root", "node").alias("class_key"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep exactly one row, unchanged, per component of `group_similar_documents`: the one with the minimum id.

    Ties are broken by the smallest text digest, then by the smallest hash of the whole row.
    """
    linked = group_similar_documents(
        docs, id_col=id_col, text_col=text_col, **options
    ).filter("n_links > 0")
    key_counts = store(
        linked.groupBy(
            "class_key", document_position(id_col).alias("place"), "digest"
        ).agg(F.count("*").alias("rows"))
    )
    sort_key = struct("place", "digest")
    duplicate_keys = lookup_join(
        key_counts,
        key_counts.groupBy("class_key").agg(F.min(sort_key).alias("keeper")),
        "class_key",
    )
    duplicate_keys = store(
        duplicate_keys.withColumn("stays", sort_key == col("keeper")).filter(
            "NOT stays OR rows > 1"
        )
    )

    join_keys = {
        "place": document_position(id_col),
        "digest": sha256_digest(to_valid_utf8(text_col)),
    }
    unique_docs = join_annotations(
        docs, join_keys, duplicate_keys.select(*join_keys), "left_anti"
    )
    tied_keys = duplicate_keys.filter("stays").select(*join_keys)
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = join_annotations(docs, join_keys, tied_keys, "left_semi").select(
        struct(*join_keys.values()), struct("*")
    )
    deduplicated = (
        tied_docs.toDF("key", "row")
        .groupBy("key")
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _hash_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of the texts' n-grams, including duplicates, and each text's offsets into them."""
    words = TokenizedTexts(texts, lambda character: not character.isspace())
    word_counts = np.diff(words.bounds)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, n))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()[0] | 1
    multipliers = mix64(np.arange(1, n + 1, dtype=np.uint64)) | 1
    shingles = sum(
        padded[i : len(padded) - n + 1 + i] * multiplier
        for i, multiplier in enumerate(multipliers)
    )
    shingle_counts = np.diff(padded_offsets) - n + 1
    return mix64(
        shingles[concat_ranges(padded_offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def _make_sketch_function(n: int, num_runs: int):
    """Build a UDF returning a text's n-gram count, a 64-bit MinHash to start each run, and its 16-bit tokens."""
    multipliers = mix64(np.arange(100, 100 + num_runs + _TOKENS, dtype=np.uint64)) | 1

    @arrow_udf("size long, roots array<long>, tokens binary")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_chunks(batches):
            shingles, offsets = _hash_shingles(texts, n)
            low_bits, row_offsets = shingles.astype(np.uint32), np.arange(
                len(texts) + 1
            )
            roots = [
                np.minimum.reduceat(shingles * multiplier, offsets[:-1])
                for multiplier in multipliers[:num_runs]
            ]
            tokens = [
                np.minimum.reduceat(low_bits * multiplier, offsets[:-1])
                for multiplier in multipliers[num_runs:].astype(np.uint32)
            ]
            packed = np.stack(tokens, axis=1).astype(np.uint16).ravel().view(np.uint8)
            yield struct_array(
                size=np.diff(offsets),
                roots=list_array(
                    np.stack(roots, axis=1).ravel().view(np.int64),
                    row_offsets * num_runs,
                ),
                tokens=from_byte_buffer(packed, row_offsets * 2 * _TOKENS, pa.binary()),
            )

    return sketch


def _token(number: Column) -> Column:
    return substring("tokens", 2 * number + 1, lit(2))


def _find_candidate_edges(
    sketches: DataFrame, paths: _PathParams, bucket_limit: int
) -> DataFrame:
    """Return edges (`node`, `root`) that connect every candidate pair.

    Buckets larger than `bucket_limit` are split here by shuffling, except dense ones, which become candidate groups.
    """
    initial_buckets = _drop_singleton_buckets(
        sketches.select("node", explode("roots").alias("bucket")), store
    )
    buckets = store(
        initial_buckets.join(sketches.select("node", "tokens").hint("merge"), "node")
    )
    small_buckets, dense_edges = [], []
    while True:
        small_buckets.append(buckets.filter(col("count") <= bucket_limit))
        large_buckets = buckets.filter(col("count") > bucket_limit)
        if large_buckets.isEmpty():
            break
        large_buckets = store(
            lookup_join(
                large_buckets,
                _store_summary(
                    large_buckets, _find_dense_buckets(large_buckets, paths.dense)
                ),
                "bucket",
            )
        )
        dense_edges.append(large_buckets.dropna(subset="root").select("node", "root"))
        token_indices = [
            pmod(F.hash("bucket", lit(branch)), lit(_TOKENS))
            for branch in range(paths.fanout)
        ]
        child_buckets = array_distinct(
            array(
                *(xxhash64("bucket", index, _token(index)) for index in token_indices)
            )
        )
        rebucketed = large_buckets.filter(isnull("root")).select(
            "node", "tokens", explode(child_buckets).alias("bucket")
        )
        buckets = store(
            _drop_singleton_buckets(rebucketed, partial(_store_summary, large_buckets))
        )
    sorted_buckets = (
        union_all(small_buckets)
        .select("bucket", "node", "tokens")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return union_all(
        [
            sorted_buckets.mapInArrow(
                partial(_link_candidates, paths=paths), "node long, root long"
            ),
            *dense_edges,
        ]
    )


def _store_summary(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Materialize a narrow aggregate of wide, materialized `rows`, using no more tasks or files than their scan."""
    return store(summary.coalesce(max(rows.rdd.getNumPartitions(), 1)))


def _drop_singleton_buckets(
    rows: DataFrame, store_counts: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Drop single-row buckets and add each bucket's `count`. Most rows are singletons, so they are filtered early."""
    bucket_counts = store_counts(rows.groupBy("bucket").count().filter("count > 1"))
    candidates = (
        rows
        if fits_broadcast(bucket_counts)
        else split_by_bitmap_filter(
            rows, col("bucket"), bucket_counts.select("bucket")
        )[0]
    )
    return lookup_join(candidates, bucket_counts, "bucket", "inner")


def _find_dense_buckets(rows: DataFrame, min_density: float) -> DataFrame:
    """Return buckets whose token collision probability is at least `min_density`, with their minimum node as `root`."""
    probe_index = explode(sequence(lit(0), lit(_PROBED_TOKENS - 1))).alias("number")
    token = _token((pmod("bucket", lit(_TOKENS)) + col("number")) % _TOKENS)
    by_token = rows.select("bucket", "node", "tokens", probe_index).groupBy(
        "bucket", "number", token
    )
    token_counts = by_token.agg(
        F.count("*").cast("double").alias("sets"), F.min("node").alias("root")
    )
    bucket_size = F.sum("sets") / _PROBED_TOKENS
    collision_prob = F.sum(col("sets") * (col("sets") - 1)) / (
        _PROBED_TOKENS * bucket_size * (bucket_size - 1)
    )
    bucket_stats = token_counts.groupBy("bucket").agg(
        F.min("root").alias("root"), collision_prob.alias("chance")
    )
    return bucket_stats.filter(col("chance") >= min_density).drop("chance")


def _link_candidates(
    batches: Iterator[pa.RecordBatch], paths: _PathParams
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket"):
        nodes, first_indices, members = np.unique(
            batch["node"].to_numpy(), return_index=True, return_inverse=True
        )
        tokens = (
            to_byte_buffer(batch["tokens"].take(first_indices))[0]
            .view(np.uint16)
            .reshape(-1, _TOKENS)
        )
        roots = np.arange(len(nodes))
        for left, right in _generate_candidate_pairs(
            tokens, members, batch["bucket"].to_numpy().view(np.uint64), paths
        ):
            roots = merge_roots(roots, left, right)
        yield pa.record_batch({"node": nodes, "root": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def _generate_candidate_pairs(
    tokens: np.ndarray, members: np.ndarray, buckets: np.ndarray, paths: _PathParams
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs that share enough tokens (the recursive step of CPSJoin). `members` must be sorted by bucket."""
    offsets = run_offsets(buckets)
    sizes = np.diff(offsets)
    bucket_indices = offsets_to_segment_ids(offsets)
    rows = np.flatnonzero(sizes[bucket_indices] <= _SMALL_BUCKET)
    for distance in range(1, _SMALL_BUCKET):
        if not len(rows := rows[rows + distance < offsets[bucket_indices[rows] + 1]]):
            break
        left = members[rows]
        right = members[rows + distance]
        is_candidate = (tokens[left] == tokens[right]).sum(axis=1) >= paths.min_shared
        yield left[is_candidate], right[is_candidate]

    for i in np.flatnonzero(sizes > _SMALL_BUCKET):
        bucket_members = members[offsets[i] : offsets[i + 1]]
        path_hash = buckets[offsets[i : i + 1]]
        bucket_tokens = tokens[bucket_members]
        indexed_tokens = bucket_tokens | np.arange(_TOKENS, dtype=np.uint32) << 16
        _, token_ids, counts = np.unique(
            indexed_tokens, return_inverse=True, return_counts=True
        )
        is_dense = counts[token_ids].reshape(bucket_tokens.shape).mean(
            axis=1
        ) - 1 >= paths.dense * (len(bucket_members) - 1)
        for dense_batch in np.array_split(
            bucket_members[is_dense],
            is_dense.sum() * bucket_tokens.size // _CELLS_AT_ONCE + 1,
        ):
            shared_counts = np.bitwise_count(
                (tokens[dense_batch, None] == bucket_tokens).view(np.uint64)
            ).sum(axis=2, dtype=np.uint8)
            left, right = np.nonzero(shared_counts >= paths.min_shared)
            yield dense_batch[left], bucket_members[right]
        if len(remaining := bucket_members[~is_dense]) > 1:
            for branch_hash in mix64(
                path_hash + np.arange(1, paths.fanout + 1, dtype=np.uint64)
            ):
                child_buckets = mix64(
                    tokens[remaining, branch_hash % _TOKENS] + branch_hash
                )
                order = np.argsort(child_buckets)
                yield from _generate_candidate_pairs(
                    tokens, remaining[order], child_buckets[order], paths
                )


def _compare_within_groups(
    texts: DataFrame, members: DataFrame, n: int, threshold: float
) -> DataFrame:
    """Compare texts within each candidate group and return link summaries for `label_components`.

    A small group is a single tile. In a large group, links within the core are inferred and the rest are tiled.
    """
    partitions = get_shuffle_partitions(texts.sparkSession)
    in_core = col("in_core")
    sampled_nodes = array(
        *(min_by("node", xxhash64("node", lit(seed))) for seed in range(_CENTRE_TEXTS))
    )
    group_blocks = members.groupBy("group").agg(
        _block_count(lit(True), partitions).alias("blocks"),
        sampled_nodes.alias("drawn"),
    )
    group_blocks = store(group_blocks.filter("blocks > 1"))

    join_keys = {"place": document_position("id"), "digest": sha256_digest(col("text"))}
    member_texts = join_annotations(
        texts,
        join_keys,
        members.withColumn("place", document_position("first_id")),
        "inner",
    )
    member_texts = store(
        member_texts.select("node", "group", "copies", "size", "text").dropDuplicates(
            ["node"]
        )
    )
    small_groups = lookup_join(
        member_texts, group_blocks.select("group"), "group", "left_anti"
    )
    small_groups = small_groups.withColumns(
        {"tile": xxhash64("group"), "side": lit(0.0)}
    )
    large_groups = store(
        _with_core_flag(
            lookup_join(member_texts, group_blocks, "group", "inner"), n, threshold
        )
    )
    group_stats = large_groups.groupBy("group").agg(
        _block_count(~in_core, partitions).alias("outer_blocks"),
        _block_count(in_core, partitions).alias("core_blocks"),
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
        F.min(when(in_core, col("node"))).alias("root"),
    )
    large_groups = lookup_join(
        large_groups, _store_summary(large_groups, group_stats), "group", "inner"
    )

    tiled = union_all(
        rows.select("tile", "side", "node", "copies", "text")
        for rows in (small_groups, _replicate_to_tiles(large_groups))
    )
    compare = partial(_compare_tiles, n=n, threshold=threshold)
    core_links = large_groups.filter(in_core).select(
        "node", "root", (col("core_copies") - col("copies")).alias("links")
    )
    return (
        _partition_by_tile(tiled)
        .mapInArrow(compare, "node long, root long, links long")
        .union(core_links.filter("links > 0"))
    )


def _block_count(condition: Column, partitions: int) -> Column:
    """Return the number of blocks for the group members matching `condition`, so any two blocks fit in one task."""
    count, (min_docs, max_docs) = count_if(condition), _BLOCK_DOCS
    blocks_for_parallelism = least(count / min_docs, lit(math.sqrt(2 * partitions)))
    blocks_for_memory = F.sum(when(condition, col("size"))) / _BLOCK_SHINGLES
    return least(
        ceil(greatest(count / max_docs, blocks_for_memory, blocks_for_parallelism)),
        count,
    ).cast("int")


def _with_core_flag(rows: DataFrame, n: int, threshold: float) -> DataFrame:
    """Add `in_core`: whether a text is within half the maximum Jaccard distance of its group's centroid.

    Jaccard distance is a metric, so any two such texts are linked by the triangle inequality. The centroid is the
    set of n-grams found in a majority of the sampled (`drawn`) members. It affects performance only, never results.
    """
    output_cols = ["node", "group", "copies", "size", "text"]
    members = rows.select(
        *output_cols,
        pmod(F.hash("node"), col("blocks")).alias("block"),
        lit(1).alias("side"),
    )
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    samples = rows.filter(array_contains("drawn", col("node"))).select(
        *output_cols, all_blocks, lit(-1)
    )
    # The epsilon prevents rounding errors from linking a pair just below the threshold.
    core_threshold = min((1 + threshold) / 2 + 1e-9, 1)

    def flag_core_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingle_sets, tiles in _read_tiles(batches, n):
            in_core = np.zeros(len(batch), bool)
            for left, right in tiles:
                shingles, doc_freqs = np.unique(
                    np.concatenate([shingle_sets[row] for row in left]),
                    return_counts=True,
                )
                centroid = shingles[2 * doc_freqs > len(left)]
                in_core[right] = (
                    _jaccard([centroid], [shingle_sets[row] for row in right])[0]
                    >= core_threshold
                )
            yield batch.select(output_cols).append_column(
                "in_core", pa.array(in_core)
            ).filter(batch["side"].to_numpy() > 0)

    tiled = _partition_by_tile(
        members.union(samples).withColumn("tile", xxhash64("group", "block"))
    )
    return tiled.mapInArrow(
        flag_core_rows,
        "node long, group long, copies long, size long, text string, in_core boolean",
    )


def _replicate_to_tiles(rows: DataFrame) -> DataFrame:
    """Replicate each row to every `tile` (a pair of its group's blocks) that contains it, skipping core-core pairs."""
    in_core, outer_blocks, core_blocks, other_block = map(
        col, ("in_core", "outer_blocks", "core_blocks", "other")
    )
    block = when(in_core, outer_blocks).otherwise(0) + pmod(
        F.hash("node"), when(in_core, core_blocks).otherwise(outer_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(in_core, outer_blocks).otherwise(outer_blocks + core_blocks) - 1
    )
    tile = xxhash64("group", least(block, other_block), greatest(block, other_block))
    replicated = rows.filter(outer_blocks > 0).withColumn(
        "other", explode(paired_blocks)
    )
    return replicated.withColumns({"tile": tile, "side": sign(block - other_block)})


def _partition_by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition("tile").sortWithinPartitions("tile", "side")


def _read_tiles(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[tuple[pa.RecordBatch, list, list]]:
    """Yield batches of complete tiles, with their shingle sets and each tile's (left, right) row indices.

    A row's `side` is -1 for left, 1 for right and 0 for both. Indices are omitted for tiles with an empty side.
    """
    for batch in rebatch_by_key(
        (batch[chunk] for batch in batches for chunk in portions(batch["text"])), "tile"
    ):
        hashed_chunks = (
            _hash_shingles(texts, n) for texts in iter_chunks([batch["text"]])
        )
        shingle_sets = (
            shingles
            for all_shingles, offsets in hashed_chunks
            for shingles in np.split(all_shingles, offsets[1:-1])
        )
        shingle_sets = [
            sorted_shingles[run_offsets(sorted_shingles)[:-1]]
            for sorted_shingles in map(np.sort, shingle_sets)
        ]
        side, offsets = batch["side"].to_numpy(), run_offsets(batch["tile"].to_numpy())
        tiles = (
            (rows[side[rows] <= 0], rows[side[rows] >= 0])
            for rows in map(np.arange, offsets[:-1], offsets[1:])
        )
        yield batch, shingle_sets, [
            (left, right) for left, right in tiles if len(left) and len(right)
        ]


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], n: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Compare the left and right sides of each tile, yielding a root and link count for each linked row."""
    for batch, shingle_sets, tiles in _read_tiles(batches, n):
        copies = batch["copies"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for left, right in tiles:
            is_match = (
                _jaccard(
                    [shingle_sets[row] for row in left],
                    [shingle_sets[row] for row in right],
                )
                >= threshold
            )
            is_match &= left[:, None] < right
            link_counts[left] += is_match @ copies[right]
            link_counts[right] += copies[left] @ is_match
            row, column = np.nonzero(is_match)
            roots = merge_roots(roots, left[row], right[column])
        link_summaries = pa.record_batch(
            {
                "node": batch["node"],
                "root": batch["node"].take(roots),
                "links": link_counts,
            }
        )
        yield link_summaries.filter(link_counts > 0)


def _jaccard(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities of two lists of sets by multiplying incidence matrices in chunks.

    Elements that occur in only one set are skipped, so a set's similarity to itself is not meaningful.
    """
    is_self_join = left[0] is right[0]
    sets = left if is_self_join else left + right
    sizes = np.array([len(shingles) for shingles in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    doc_freqs = np.diff(run_offsets(elements[order]))
    offsets = lengths_to_offsets(doc_freqs[doc_freqs > 1])
    row = offsets_to_segment_ids(lengths_to_offsets(sizes))[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    column = offsets_to_segment_ids(offsets)

    intersection_sizes = np.zeros((len(left), len(right)))
    chunk_size = _CELLS_AT_ONCE // len(sets) + 1
    for start in range(0, len(offsets) - 1, chunk_size):
        end = min(start + chunk_size, len(offsets) - 1)
        incidence = np.zeros((len(sets), end - start), np.float32)
        entries = slice(offsets[start], offsets[end])
        incidence[row[entries], column[entries] - start] = 1
        intersection_sizes += incidence[: len(left)] @ incidence[-len(right) :].T
    return intersection_sizes / (
        sizes[: len(left), None] + sizes[-len(right) :] - intersection_sizes
    )
