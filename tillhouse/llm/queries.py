"""Queries that run each corpus operator with production settings on a full table from a folder of Parquet datasets.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic) and `embeddings`
(vec_id, embedding). Tokenizer files are loaded from the directory set in the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from tillhouse.llm.embedding_dedup import group_similar_vectors
from tillhouse.llm.jaccard_join import group_similar_documents
from tillhouse.llm.language_id import identify_languages, train_language_model
from tillhouse.llm.line_dedup import dedupe_lines
from tillhouse.llm.mixing import Margin, keyword_topic, mix_documents
from tillhouse.llm.piece_codec import encode_pieces
from tillhouse.llm.suffix_dedup import remove_duplicate_substrings
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.top_k import build_index, quantise, search_top_k
from tillhouse.llm.toxicity import (
    DEFAULT_THRESHOLD,
    judge_toxicity,
    build_labelled_examples,
    train_toxicity_model,
)
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.snapshots import get_table_path

CONTEXT_TOKENS = 1_024
MIX_BUDGET = 0.5
# Documents have no topic column, so topics are assigned by keyword. Unmatched documents default to `general`.
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright"),
    "technical": ("=", "://"),
    "correspondence": ("@",),
}


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(get_table_path(folder, table))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def balanced_sample(docs: DataFrame) -> DataFrame:
    """Sample half of the tokens, downweighting large sources most, large languages less and large topics least."""
    topic = keyword_topic(TOPIC_KEYWORDS)
    margins = [
        Margin(topic, exponent=0.9),
        Margin("lang", exponent=0.7),
        Margin("source", exponent=0.5),
    ]
    return mix_documents(docs, margins, MIX_BUDGET)


def classify_toxicity(docs: DataFrame, folder: str, keep_text: bool) -> DataFrame:
    """Classify `docs` with a toxicity model trained on the folder's labelled documents, holding out a quarter."""
    corpus, labels = (
        read_table(docs.sparkSession, folder, table)
        for table in ("documents", "labels")
    )
    examples = build_labelled_examples(corpus, labels.filter(~_in_fold(4, 2)))
    return judge_toxicity(
        docs, train_toxicity_model(corpus, examples), examples, keep_text
    )


def piece_ids(docs: DataFrame) -> DataFrame:
    encoded = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        "parity",
        "round_trip",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents in a `balanced_sample` with their margin levels, token count and sampling probability."""
    sample = balanced_sample(read_table(spark, folder, "documents")).withColumn(
        "topic", keyword_topic(TOPIC_KEYWORDS)
    )
    return sample.select("doc_id", "source", "lang", "topic", "n_tokens", "probability")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9, its connected component and whether to keep it."""
    return group_similar_vectors(read_table(spark, folder, "embeddings"), threshold=0.9)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens with a cold cache, and flag any over the context limit."""
    docs = read_table(spark, folder, "documents")
    cache_dir = create_scratch_folder(spark, "token-cache")
    counts = count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), cache_dir)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def language_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and language spans, holding out a fifth of the documents from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(5, 0)
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and apply the default (`predicted`) and per-language (`rejected`) thresholds."""
    scored = classify_toxicity(
        read_table(spark, folder, "documents").select("doc_id", "text", "lang"),
        folder,
        False,
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _in_fold(4, 2).alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document deduplication stats, keeping only the first occurrence of each 100-byte substring."""
    deduped = remove_duplicate_substrings(
        read_table(spark, folder, "documents"), min_bytes=100
    )
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return deduped.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed_spans",
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document deduplication stats, keeping lines of 10+ characters only in their earliest document."""
    deduped = dedupe_lines(read_table(spark, folder, "documents"), min_chars=10)
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(coalesce("text", lit("")), 256).alias("kept_sha256"),
    )


REPEATED_LINES_SQL = r"""
WITH texts AS (SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts
               FROM documents),
lines AS (SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM texts),
keyed AS (SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
judged AS (SELECT *, length(key) >= 10 AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY key) AS dropped
           FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids with the `sentencepiece` parity and round-trip check results."""
    return piece_ids(read_table(spark, folder, "documents"))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for every 20th vector, after quantising to steps of 1/64."""
    vectors = quantise(read_table(spark, folder, "embeddings"), scale=64)
    return search_top_k(
        build_index(vectors), vectors.filter("id % 20 = 0"), k=20
    ).withColumnRenamed("id", "vec_id")


BEST_MATCHES_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS steps FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.steps, c.steps)::BIGINT AS score
           FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count at a word 5-gram Jaccard similarity >= 0.8."""
    clusters = group_similar_documents(
        read_table(spark, folder, "documents"), n=5, threshold=0.8
    )
    return clusters.select(
        "doc_id",
        "class_id",
        "n_links",
        col("doc_id").eqNullSafe(col("class_id")).alias("kept"),
    )


# Omits class_id and kept, which require a graph traversal of the links.
SIMILAR_TEXT_LINKS_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '\S+') AS words FROM documents),
grams AS (SELECT DISTINCT doc_id, unnest([words[n:n + 4] FOR n IN range(1, greatest(len(words) - 3, 2))]) AS gram
          FROM texts),
sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM grams),
links AS (SELECT a.doc_id FROM sets a JOIN sets b USING (gram) GROUP BY a.doc_id, b.doc_id, a.size, b.size
          HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*)))
SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id
"""


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns the document to `fold`. False if the id is null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
