"""Count tokens with a cache keyed by text digest, so that each text is encoded only once per tokenizer.

The cache is a Parquet directory of (tokenizer, digest, n_tokens), partitioned by the tokenizer's digest. Only digests
are joined against it. For each cache miss, one text with that digest is fetched and encoded, and its count is appended.
"""

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    octet_length,
)

from tillhouse.llm.arrays import to_byte_buffer, iter_chunks, segment_sums
from tillhouse.llm.corpus import (
    join_annotations,
    sha256_digest,
    with_small_arrow_batches,
    document_position,
    to_valid_utf8,
    store,
)
from tillhouse.llm.words import WordMemo
from tillhouse.operators.joins import lookup_join
from tillhouse.sources import files

# Lookup table of the bytes that never start a whitespace character in UTF-8.
_IS_VISIBLE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3], invert=True
)
_CHUNK_BYTES = 8 << 20


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, the `n_bytes` and `n_tokens` of its normalised text, and whether the count was `cached`.

    `tokenizer_file` is a `tokenizers` JSON file or a SentencePiece `.model`, read on the driver. Counts match the
    library's, without added special tokens, truncation or padding. Changing the file or the library version starts
    a new partition in `cache_dir`, which does not need to exist yet.

    Nulls are normalised to empty strings and invalid UTF-8 to U+FFFD. `normalise` can apply further steps, such as
    unifying line endings; its output is both hashed and counted. Every row gets a result, even if its id is null or
    duplicated, and other columns are ignored. Interrupted or concurrent runs leave the cache consistent, because
    each entry is valid independently and duplicates are dropped on read.
    """
    spark = docs.sparkSession
    counter = _TokenCounter(tokenizer_file)
    text = normalise(to_valid_utf8(text_col)) if normalise else to_valid_utf8(text_col)
    texts = with_small_arrow_batches(docs).select(
        col(id_col).alias("id"), coalesce(text, lit("")).alias("text")
    )
    join_key = {"digest": sha256_digest(col("text")), "place": document_position("id")}
    doc_digests = store(
        texts.select(
            "id",
            join_key["digest"].alias("digest"),
            octet_length("text").alias("n_bytes"),
        )
    )

    partition_path = f"{cache_dir}/tokenizer={counter.version}"
    unique_digests = doc_digests.groupBy("digest").agg(
        F.min(join_key["place"]).alias("place")
    )
    unique_digests = store(
        unique_digests.join(
            _read_cached_counts(spark, partition_path), "digest", "left"
        )
    )
    counts = unique_digests.filter(isnotnull("n_tokens")).select(
        "digest", "n_tokens", lit(True).alias("cached")
    )

    misses = store(unique_digests.filter(isnull("n_tokens")).select(*join_key))
    if not misses.isEmpty():
        uncached_texts = _select_uncached_texts(
            texts, join_key, doc_digests, misses
        ).withColumns(join_key)
        new_counts = store(
            uncached_texts.select(
                "digest", counter.column("text").alias("n_tokens")
            ).distinct()
        )
        new_counts.write.mode("append").parquet(partition_path)
        counts = counts.unionByName(new_counts.withColumn("cached", lit(False)))
    doc_counts = lookup_join(doc_digests, counts, "digest")
    return doc_counts.select(
        col("id").alias(id_col), col("n_bytes").cast("long"), "n_tokens", "cached"
    )


def _select_uncached_texts(
    texts: DataFrame,
    join_key: dict[str, Column],
    doc_digests: DataFrame,
    misses: DataFrame,
) -> DataFrame:
    """Return the texts for the cache misses.

    The join only shuffles matching texts, so if most rows are misses, anti-join against the remaining rows instead.
    """
    if 2 * misses.count() <= doc_digests.count():
        return join_annotations(texts, join_key, misses, "left_semi")
    return join_annotations(
        texts,
        join_key,
        store(
            doc_digests.select("digest", join_key["place"].alias("place")).subtract(
                misses
            )
        ),
        "left_anti",
    )


def _read_cached_counts(spark: SparkSession, partition_path: str) -> DataFrame:
    paths = [partition_path] if files.is_folder(spark, partition_path) else []
    return spark.read.schema("digest binary, n_tokens long").parquet(*paths).distinct()


class _TokenCounter:
    """Ships the contents of a tokenizer file to the executors and counts tokens with it in an Arrow UDF."""

    def __init__(self, tokenizer_file: str):
        self._content = Path(tokenizer_file).read_bytes()
        self._is_piece_model = tokenizer_file.endswith(".model")
        self._adds_up_by_word = not self._is_piece_model and _adds_up_by_word(
            json.loads(self._content)
        )
        library = sentencepiece if self._is_piece_model else tokenizers
        library_version = f"{library.__name__} {library.__version__}\n"
        self.version = hashlib.sha256(
            library_version.encode() + self._content
        ).hexdigest()

    def column(self, text_col: str) -> Column:
        @arrow_udf("long")
        def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            count_batch = self._load()
            if not self._adds_up_by_word:
                yield from (
                    count_batch(texts.to_pylist()) for texts in iter_chunks(batches)
                )
                return
            word_cache = WordMemo(count_batch)
            for texts in iter_chunks(batches, _CHUNK_BYTES):
                data, offsets = to_byte_buffer(texts)
                counts, text_offsets = word_cache.look_up(
                    data,
                    offsets,
                    (data == 0x20) & np.roll(_IS_VISIBLE_LEAD_BYTE[data], -1),
                )
                yield pa.array(segment_sums(counts.to_numpy(), text_offsets))

        return count(text_col)

    def _load(self) -> Callable[[list[str]], pa.Array]:
        if self._is_piece_model:
            model = sentencepiece.SentencePieceProcessor(model_proto=self._content)
            return lambda texts: pa.array(
                [len(model.encode(text)) for text in texts], pa.int64()
            )
        os.environ.setdefault("RAYON_NUM_THREADS", "1")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        return lambda texts: pa.array(
            [len(encoding) for encoding in encode(texts)], pa.int64()
        )


def _adds_up_by_word(config: dict) -> bool:
    """Return whether a space followed by a visible character always starts a new token, regardless of context.

    This holds for the byte-level pre-tokenizer regex. A text's token count is then the sum of its per-word counts,
    and since most words repeat, caching them avoids most of the encoding work.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    matches_whitespace = (
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in config["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
            or any(matches_whitespace)
        )
    )
