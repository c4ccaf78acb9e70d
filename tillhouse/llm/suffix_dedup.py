"""Exact substring deduplication, using suffix sorting with bucket-pointer refinement.

A *window* is the first `min_bytes` bytes of a suffix. Suffixes are bucketed by their first q-gram, and each bucket is
refined by sorting on the bucket pointers of later offsets (Schürmann and Stoye, "An incomplex algorithm for fast
suffix array construction", 2007) until it contains only identical windows. All but the earliest are duplicates.

To distribute this without shuffling one row per byte:

1. Each window uses its minimum-hash substring (minimizer) as its *anchor*, so identical windows have identical
   anchors. Adjacent windows usually share an anchor, and each such run forms a *fragment* of text.
2. Only the anchor hashes are shuffled at first. If an anchor occurs once, all of its windows are unique.
3. The remaining fragments are extracted, partitioned by anchor and suffix-sorted within each task. Skewed buckets
   are deduplicated and then split using longer anchors until each one fits in a task.

Exact duplicate documents are filtered out beforehand by SHA-256. All other hashes only determine where bytes are
compared, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    offsets_to_segment_ids,
    portions,
    concat_ranges,
    run_offsets,
    mix64,
    segment_sums,
    rebatch_by_key,
)
from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    join_annotations,
    sha256_digest,
    document_key,
    with_small_arrow_batches,
    let,
    store,
    text_or_empty,
)
from tillhouse.operators.columns import named_struct, union_all
from tillhouse.operators.joins import lookup_join

_Q = 8
# Number of candidate anchor positions per window at each splitting level. A smaller reach means a longer anchor.
_REACHES = (64, 8, 1)
_SCAN_BYTES = 1 << 15
_CHUNK_FREQUENCY_THRESHOLD = 16
_NO_LEAD = -1


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    bucket_limit: int = 1_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also starts earlier in the corpus.

    Corpus order is by document id, then byte offset. Matches may overlap but never cross document boundaries. Adds
    or replaces the columns `removed_spans` (maximal zero-based byte ranges [`start`, `end`)) and `kept_bytes`. A span
    may end inside a multi-byte character, so decode the bytes with `make_valid_utf8`.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are ordered by hash. Rows
    with the same id and text count as one document and all get the same result. `bucket_limit` is the maximum number
    of fragments a task processes per anchor; it does not affect the result.
    """
    if min_bytes < _Q or bucket_limit < 1:
        raise ValueError(
            f"min_bytes must be at least {_Q}, and bucket_limit at least 1"
        )
    key = document_key(id_col, text_col)
    data = text_or_empty(text_col).cast("binary")
    texts = with_small_arrow_batches(docs).select(
        *(value.alias(name) for name, value in key.items()), data.alias("data")
    )
    reaches = [
        reach
        for reach in _REACHES
        if reach <= min(2 * min_bytes / 3, min_bytes - _Q + 1)
    ]

    duplicate_docs = store(_find_duplicate_documents(texts, min_bytes))
    unique_docs = _join_on_document_key(
        texts, duplicate_docs.select(*DOCUMENT_KEY), "left_anti"
    )
    candidates = store(
        _find_candidate_windows(unique_docs, min_bytes, reaches[0], bucket_limit)
    )
    fragments = _split_oversized_buckets(
        store(_extract_fragments(texts, candidates, min_bytes)),
        min_bytes,
        reaches,
        bucket_limit,
    )
    first_occurrences = (
        fragments.repartition("bucket")
        .sortWithinPartitions("bucket", *DOCUMENT_KEY, "start")
        .mapInArrow(
            partial(_find_first_occurrences, width=min_bytes),
            "place long, variant long, start long, end long",
        )
    )
    spans = store(
        _compute_removed_spans(
            candidates.select(*DOCUMENT_KEY, inline("runs")),
            first_occurrences,
            min_bytes,
        ).union(duplicate_docs)
    )

    annotated = join_annotations(docs, key, spans).withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )
    return annotated.withColumn(
        "kept_bytes", let(data, partial(_remove_spans, spans=col("removed_spans")))
    )


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start index of each suffix's bucket in a suffix array sorted on the first `depth` bytes.

    Two suffixes share a pointer if and only if their first `depth` bytes match, with zero padding past the end. Each
    pass sorts the unresolved buckets by the pointers from the previous pass, doubling the sorted prefix length.
    """
    padded = np.concatenate([data, np.zeros(depth + _Q, np.uint8)])
    keys = np.ndarray(len(data) + depth, ">u8", padded, strides=1).astype(np.uint64)
    suffixes = np.argsort(keys)
    keys, positions, pointers, sorted_depth = (
        keys[suffixes],
        np.arange(len(keys)),
        np.empty(len(keys), np.int64),
        _Q,
    )
    while True:
        bucket_offsets = run_offsets(keys)
        sizes = np.diff(bucket_offsets)
        bucket_starts = np.repeat(positions[bucket_offsets[:-1]], sizes)
        pointers[suffixes] = bucket_starts
        if sorted_depth == depth:
            return pointers[: len(data)]
        unresolved = np.repeat(sizes > 1, sizes)
        suffixes = suffixes[unresolved]
        positions = positions[unresolved]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = bucket_starts[unresolved] << 32 | pointers.take(
            suffixes + offset, mode="clip"
        )
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes[order]
        keys = keys[order]
        sorted_depth = sorted_depth + offset


def _join_on_document_key(
    texts: DataFrame, annotations: DataFrame, how: str
) -> DataFrame:
    return join_annotations(
        texts, {name: col(name) for name in DOCUMENT_KEY}, annotations, how
    )


def _find_duplicate_documents(texts: DataFrame, width: int) -> DataFrame:
    """Return exact duplicates of earlier documents, with `removed_spans` covering the entire text."""
    digests = texts.select(
        *DOCUMENT_KEY,
        sha256_digest(col("data")).alias("digest"),
        F.length("data").alias("end"),
    )
    digests = store(digests.filter(col("end") >= width))
    digest_counts = digests.groupBy("digest").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    duplicates = lookup_join(
        digests, store(digest_counts.filter("n > 1")), "digest", "inner"
    ).filter("place > first")
    return duplicates.select(
        *DOCUMENT_KEY,
        array(named_struct(start=lit(0), end="end")).alias("removed_spans"),
    )


def _find_candidate_windows(
    texts: DataFrame, width: int, reach: int, bucket_limit: int
) -> DataFrame:
    """Return each document's `runs` of windows (`start` to `end`) whose `anchor` occurs more than once."""
    anchors = texts.mapInArrow(
        partial(_generate_anchor_rows, width=width, reach=reach),
        "bucket long, salt long, crowded boolean, place long, variant long, anchor int, lead int, windows int",
    )
    by_bucket = Window.partitionBy("bucket", "salt")
    count = F.count("*").over(by_bucket)
    anchors = anchors.withColumns(
        {
            "count": count,
            "crowded": F.max("crowded").over(by_bucket) | (count > bucket_limit),
        }
    )
    start = col("anchor") - col("lead")
    run = named_struct(
        start=start,
        end=start + col("windows"),
        anchor="anchor",
        bucket="bucket",
        crowded="crowded",
    )
    return (
        anchors.filter("crowded OR count > 1")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(run).alias("runs"))
    )


def _generate_anchor_rows(
    batches: Iterator[pa.RecordBatch], width: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per fragment, salting anchors that are frequent within a chunk to avoid skew.

    One row per frequent anchor stays unsalted, so that the task for that anchor still sees the `crowded` flag.

    Periodic text produces one fragment per period, up to one per byte. Fragments identical to their predecessor are
    known duplicates, so they are merged into a single row with no anchor.
    """
    for docs in (
        batch[chunk] for batch in batches for chunk in portions(batch["data"], 4 << 20)
    ):
        data, doc_offsets = to_byte_buffer(docs["data"])
        if len(data) < width:
            continue
        starts, anchors, hashes = _find_anchor_runs(data, doc_offsets, width, reach)
        doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
        n_windows = (
            np.minimum(
                np.append(starts[1:], len(data)), doc_offsets[doc_idx + 1] - width + 1
            )
            - starts
        )
        in_bounds = n_windows > 0
        starts, anchors, hashes, doc_idx, n_windows = (
            arr[in_bounds] for arr in (starts, anchors, hashes, doc_idx, n_windows)
        )

        is_duplicate = _flag_consecutive_duplicates(
            data, starts, n_windows, hashes, width
        )
        group_starts = np.flatnonzero(~(is_duplicate & np.roll(is_duplicate, 1)))
        n_windows = segment_sums(n_windows, np.append(group_starts, len(n_windows)))
        starts, anchors, hashes, doc_idx, is_duplicate = (
            arr[group_starts]
            for arr in (starts, anchors, hashes, doc_idx, is_duplicate)
        )
        anchors[is_duplicate] = starts[is_duplicate] + _NO_LEAD

        _, first_idx, inverse, counts = np.unique(
            hashes, return_index=True, return_inverse=True, return_counts=True
        )
        is_hot_key = counts[inverse] >= _CHUNK_FREQUENCY_THRESHOLD
        doc_position = docs["place"].to_numpy()[doc_idx]
        salt = np.where(is_hot_key, (doc_position ^ starts) | 1, 0)
        salt[first_idx] = 0
        yield pa.record_batch(
            {
                "bucket": hashes.view(np.int64),
                "salt": salt,
                "crowded": is_hot_key,
                "place": doc_position,
                "variant": docs["variant"].to_numpy()[doc_idx],
                "anchor": (anchors - doc_offsets[doc_idx]).astype(np.int32),
                "lead": (anchors - starts).astype(np.int32),
                "windows": n_windows.astype(np.int32),
            }
        )


def _flag_consecutive_duplicates(
    data: np.ndarray,
    starts: np.ndarray,
    n_windows: np.ndarray,
    hashes: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return a mask of the fragments that are byte-identical to the immediately preceding fragment."""
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[1:] = (
        (hashes[1:] == hashes[:-1])
        & (n_windows[1:] == n_windows[:-1])
        & (np.diff(starts) == n_windows[1:])
    )
    for period in np.unique(n_windows[is_duplicate]):
        rows = np.flatnonzero(is_duplicate & (n_windows == period))
        start = starts[rows[0]]
        end = starts[rows[-1]] + period + width - 1
        length = period + width - 1
        mismatch_cumsum = lengths_to_offsets(
            data[start:end] != data[start - period : end - period]
        )
        is_duplicate[rows] = (
            mismatch_cumsum[starts[rows] - start]
            == mismatch_cumsum[starts[rows] - start + length]
        )
    return is_duplicate


def _find_anchor_runs(
    data: np.ndarray, doc_offsets: np.ndarray, width: int, reach: int
) -> list[np.ndarray]:
    """Return the start, anchor position and anchor hash of each run of windows sharing a document and an anchor."""
    anchor_length = width - reach + 1
    runs = []
    prev_anchor = -1
    qgram_offsets = [*range(0, anchor_length - _Q, _Q), anchor_length - _Q]
    factors = mix64(np.arange(1, len(qgram_offsets) + 1, dtype=np.uint64)) | 1
    for chunk_start in range(0, len(data) - width + 1, _SCAN_BYTES):
        chunk = data[chunk_start : chunk_start + _SCAN_BYTES + width - 1]
        qgrams = np.ndarray(len(chunk) - _Q + 1, "<u8", chunk, strides=1).copy()
        qgrams ^= qgrams >> 29
        n_hashes = len(chunk) - anchor_length + 1
        hashes = sum(
            qgrams[offset : offset + n_hashes] * factor
            for offset, factor in zip(qgram_offsets, factors)
        )
        minimizers = hashes >> 32 << 32 | np.arange(n_hashes, dtype=np.uint64)
        covered = 1
        while covered < reach:
            minimizers = np.minimum(minimizers[:-covered], minimizers[covered:])
            covered = 2 * covered
        anchors = minimizers.astype(np.uint32).astype(np.int64) + chunk_start
        is_start = np.diff(anchors, prepend=prev_anchor) != 0
        is_start[
            doc_offsets[
                slice(
                    *np.searchsorted(
                        doc_offsets, [chunk_start, chunk_start + len(is_start)]
                    )
                )
            ]
            - chunk_start
        ] = True
        starts = np.flatnonzero(is_start)
        prev_anchor = anchors[-1]
        runs.append(
            (
                starts + chunk_start,
                anchors[starts],
                hashes[anchors[starts] - chunk_start],
            )
        )
    return [np.concatenate(values) for values in zip(*runs)]


def _extract_fragments(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    def build_fragment(run: Column, data: Column) -> Column:
        text = substring(data, run.start + 1, run.end - run.start + width - 1)
        return named_struct(
            bucket=run.bucket,
            crowded=run.crowded,
            start=run.start,
            lead=run.anchor - run.start,
            data=text,
        )

    # Sort by offset so that overlapping fragments are adjacent and compress well.
    runs = sort_array(F.filter("runs", lambda run: run.anchor - run.start != _NO_LEAD))
    fragments = let(
        col("data"), lambda data: transform(runs, lambda run: build_fragment(run, data))
    )
    return _join_on_document_key(texts, candidates, "inner").select(
        *DOCUMENT_KEY, inline(fragments)
    )


def _split_oversized_buckets(
    fragments: DataFrame, width: int, reaches: list[int], bucket_limit: int
) -> DataFrame:
    """Split buckets down to at most `bucket_limit` fragments, preserving the first occurrence of every window.

    At a reach of 1 the anchor is the whole window, so no bucket can be oversized after deduplication.
    """
    parts = [fragments.filter("NOT crowded")]
    for reach in reaches[1:] or reaches:
        skewed = fragments.filter("crowded")
        if skewed.isEmpty():
            break
        rebucketed = store(
            _deduplicate_fragments(
                _split_fragments(_deduplicate_fragments(skewed), width, reach)
            )
        )
        oversized_buckets = (
            rebucketed.groupBy("bucket")
            .count()
            .filter((col("count") > bucket_limit) & lit(reach > 1))
        )
        annotated = lookup_join(rebucketed, store(oversized_buckets), "bucket")
        fragments = annotated.withColumn("crowded", isnotnull("count"))
        parts.append(fragments.filter("NOT crowded"))
    return union_all(
        part.select("bucket", *DOCUMENT_KEY, "start", "data") for part in parts
    )


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    earliest = F.min(struct(*DOCUMENT_KEY, "start")).alias("earliest")
    return (
        fragments.groupBy("bucket", "lead", "data")
        .agg(earliest)
        .select("bucket", "lead", "data", "earliest.*")
    )


def _split_fragments(fragments: DataFrame, width: int, reach: int) -> DataFrame:
    """Split each fragment into bands of `reach` windows by `lead`, the distance from window start to anchor.

    The possible windows in a band share all but `reach` - 1 of their bytes. The new bucket key hashes the shared bytes.
    """
    lead, band = col("lead"), col("band")
    last_lead = lead - (F.length("data") - width)
    bands = fragments.withColumn(
        "band", explode(sequence(last_lead - last_lead % reach, lead, lit(reach)))
    )
    max_lead = least(lead, band + reach - 1)
    min_lead = greatest(last_lead, band)
    return bands.select(
        xxhash64(
            band, substring("data", lead - band + 1, lit(width - reach + 1))
        ).alias("bucket"),
        *DOCUMENT_KEY,
        (col("start") + lead - max_lead).alias("start"),
        max_lead.alias("lead"),
        substring("data", lead - max_lead + 1, max_lead - min_lead + width).alias(
            "data"
        ),
    )


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of first-occurrence windows. Fragments must be sorted by bucket, then in corpus order."""
    for batch in rebatch_by_key(batches, "bucket"):
        dictionary_indices = batch["data"].dictionary_encode().indices.to_numpy()
        batch = batch.take(np.unique(dictionary_indices, return_index=True)[1])
        n_windows = np.diff(to_byte_buffer(batch["data"])[1]) - width + 1
        window_offsets = lengths_to_offsets(n_windows)
        bucket_sizes = np.diff(run_offsets(batch["bucket"].to_numpy()))
        fragment_idx = offsets_to_segment_ids(window_offsets)
        shares_bucket = np.repeat(bucket_sizes > 1, bucket_sizes)

        data, data_offsets = to_byte_buffer(batch["data"].filter(shares_bucket))
        pointers = compute_bucket_pointers(data, width)[
            concat_ranges(data_offsets[:-1], n_windows[shares_bucket])
        ]
        first_idx = np.full(len(data) + width, len(pointers))
        np.minimum.at(first_idx, pointers, np.arange(len(pointers)))
        is_first = ~shares_bucket[fragment_idx]
        is_first[shares_bucket[fragment_idx]] = first_idx[pointers] == np.arange(
            len(pointers)
        )

        runs = run_offsets(2 * fragment_idx + is_first)
        starts = runs[:-1][is_first[runs[:-1]]]
        lengths = np.diff(runs)[is_first[runs[:-1]]]
        rows = batch.select([*DOCUMENT_KEY, "start"]).take(fragment_idx[starts])
        start = rows["start"].to_numpy() + starts - window_offsets[fragment_idx[starts]]
        yield pa.record_batch(
            {name: rows[name] for name in DOCUMENT_KEY}
            | {"start": start, "end": start + lengths}
        )


def _compute_removed_spans(
    candidates: DataFrame, first_occurrences: DataFrame, width: int
) -> DataFrame:
    """Return each document's maximal byte spans covered by candidate windows that are not first occurrences.

    First occurrences are a subset of the candidates, so duplicate runs start and end at the offsets that have an odd
    number of run endpoints.
    """
    runs = union_all(
        part.select(*DOCUMENT_KEY, "start", "end")
        for part in (candidates, first_occurrences)
    )
    endpoints = runs.select(*DOCUMENT_KEY, explode(array("start", "end")).alias("at"))
    odd_endpoints = (
        endpoints.groupBy(*DOCUMENT_KEY, "at").count().filter("count % 2 = 1")
    )
    boundaries = col("turns")

    def is_span_boundary(offset: Column, index: Column) -> Column:
        gap = when(index % 2 == 0, offset - get(boundaries, index - 1)).otherwise(
            get(boundaries, index + 1) - offset
        )
        return coalesce(gap >= width, lit(True))

    spans = transform(
        sequence(lit(0), size(boundaries) - 1, lit(2)),
        lambda index: named_struct(
            start=get(boundaries, index), end=get(boundaries, index + 1) + width - 1
        ),
    )
    return (
        odd_endpoints.groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list("at")).alias("turns"))
        .withColumn("turns", F.filter(boundaries, is_span_boundary))
        .select(*DOCUMENT_KEY, spans.alias("removed_spans"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside `spans`. They are concatenated as strings, which Spark does without decoding UTF-8."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(F.length(data)))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(segments, "").cast("binary")
