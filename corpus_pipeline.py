"""Corpus preprocessing pipeline: toxicity filtering, line dedup, near-duplicate removal, source mixing, tokenization.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the table directory described in
`tillhouse.llm.queries`. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tillhouse.llm.corpus import store
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.line_dedup import dedupe_lines
from tillhouse.llm.queries import (
    balanced_sample,
    piece_ids,
    read_table,
    classify_toxicity,
)

_CORE_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below their language's toxicity threshold. All are kept if there are no labels."""
    return _restore_column_names(
        classify_toxicity(_alias_extra_columns(docs), sf_dir, keep_text=True).filter(
            "NOT rejected"
        ),
        docs,
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines seen in an earlier document and update `n_chars`. Drop documents that become blank as a result."""
    deduped_df = dedupe_lines(_alias_extra_columns(docs))
    is_changed = col("n_dropped") > 0
    n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
    return _restore_column_names(
        deduped_df.filter(~is_changed | col("text").rlike(r"\S")).withColumn(
            "n_chars", n_chars
        ),
        docs,
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group. All blank texts form a single group."""
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that token counts are balanced across sources, languages and topics."""
    return _restore_column_names(balanced_sample(_alias_extra_columns(docs)), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's id, SentencePiece token ids, token count and validation results."""
    return piece_ids(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_per_group),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def _safe_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in _CORE_COLUMNS else f"extra_{index}"
        for index, name in enumerate(docs.columns)
    ]


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Give non-core columns temporary names so that operator output columns cannot overwrite them."""
    return docs.toDF(*_safe_column_names(docs))


def _restore_column_names(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(*_safe_column_names(docs)).toDF(*docs.columns)
