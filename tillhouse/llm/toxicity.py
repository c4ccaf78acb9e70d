"""Score documents for toxicity with a convolutional classifier, and reject them using per-language thresholds.

The model is trained on a bounded sample of the labelled documents. Scoring is a single pass over the full texts with
no shuffle, and the thresholds are calibrated from a histogram of the scores of all labelled documents.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    max_by,
    octet_length,
    sequence,
    struct,
    try_divide,
)

from tillhouse.llm.arrays import iter_chunks
from tillhouse.llm.convnet import ConvNet, embedding_rows, fit_convnet
from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    with_small_arrow_batches,
    to_valid_utf8,
    store,
)
from tillhouse.operators.columns import union_all
from tillhouse.operators.joins import lookup_join

DEFAULT_THRESHOLD = 0.3
_THRESHOLD_STEPS = 50


def build_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Materialise the `DOCUMENT_KEY`, `n_bytes` and `label` of each document whose id is labelled 0 or 1.

    Null ids and other labels are ignored, duplicate rows are dropped, and ids with conflicting labels count as toxic.
    """
    doc_labels = labels.select(
        col(id_col).cast("long").alias("place"),
        col(label_col).cast("int").alias("label"),
    )
    doc_labels = (
        doc_labels.filter(col("label").isin(0, 1))
        .groupBy("place")
        .agg(F.max("label").alias("label"))
    )
    doc_sizes = docs.select(
        *document_key(id_col, text_col).values(),
        coalesce(octet_length(text_col), lit(0)),
    )
    return store(
        doc_sizes.toDF(*DOCUMENT_KEY, "n_bytes").join(doc_labels, "place").distinct()
    )


def train_toxicity_model(
    docs: DataFrame,
    examples: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 24 << 20,
    steps: int = 600,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ConvNet:
    """Train the model on full texts sampled from the output of `build_labelled_examples`.

    The sample is capped at `max_rows` and `max_bytes`, split evenly between the labels. Sampling by text hash makes
    it deterministic and counts duplicates once. The bias is then corrected to match the true class prior. If either
    class is missing, the model predicts the smoothed positive rate for every text.
    """
    deduped = examples.groupBy("variant", "n_bytes").agg(
        F.min("place").alias("place"), F.max("label").alias("label")
    )
    deduped = store(deduped.filter(col("n_bytes") <= max_bytes // 2))
    sample_keys = union_all(
        deduped.filter(f"label = {label}").orderBy("variant").limit(max_rows // 2)
        for label in (0, 1)
    )
    cumulative_bytes = F.sum("n_bytes").over(
        Window.partitionBy("label").orderBy("variant")
    )
    sample_keys = (
        sample_keys.withColumn("so_far", cumulative_bytes)
        .filter(col("so_far") <= max_bytes // 2)
        .select(*DOCUMENT_KEY, "label")
    )

    texts = docs.select(
        *document_key(id_col, text_col).values(), to_valid_utf8(text_col)
    ).toDF(*DOCUMENT_KEY, "text")
    sample = (
        texts.join(broadcast(sample_keys), list(DOCUMENT_KEY))
        .distinct()
        .toArrow()
        .sort_by("variant")
    )
    labels = sample["label"].to_numpy()
    encoded_chunks = (
        embedding_rows(chunk) for chunk in iter_chunks(sample["text"].chunks)
    )
    features = [
        doc_rows
        for chunk_rows, offsets in encoded_chunks
        for doc_rows in np.split(chunk_rows, offsets[1:-1])
    ]

    n_toxic, n_clean = deduped.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    log_odds = math.log((n_toxic + 0.1) / (n_clean + 0.9))
    if len(set(labels)) == 2:
        model = fit_convnet(features, labels, steps)
        model.bias += log_odds - math.log(labels.mean() / (1 - labels.mean()))
    else:
        model = fit_convnet([], labels[:0], steps=0)
        model.bias += log_odds
    return model


def score_toxicity(
    docs: DataFrame, model: ConvNet, text_col: str = "text"
) -> DataFrame:
    """Add or replace a `score` column, from 0 to 1, that depends only on each row's full text.

    Null text is scored as empty. The model is shipped to the executors and is 16 MB regardless of the training data.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(model.probabilities(*embedding_rows(texts)))
            for texts in iter_chunks(batches, 1 << 18)
        )

    return with_small_arrow_batches(docs).withColumn(
        "score", score(to_valid_utf8(text_col))
    )


def calibrate_thresholds(
    scored: DataFrame, examples: DataFrame, min_toxic: int = 20, lang_col: str = "lang"
) -> DataFrame:
    """Return the `threshold` for each `language` that maximises F1 over all labelled examples in `scored`.

    `scored` must contain the `DOCUMENT_KEY` and `score`. Ties go to the threshold closest to the default. Languages
    with fewer than `min_toxic` toxic examples are omitted, and a null language maps to the empty string.
    """
    score_bin = floor(col("score") * _THRESHOLD_STEPS).alias("step")
    labelled = scored.select(
        *DOCUMENT_KEY, _language_key(lang_col).alias("language"), score_bin
    ).join(examples, list(DOCUMENT_KEY))
    histogram = labelled.groupBy("language", "step").agg(
        F.sum("label").alias("toxic"), count("*").alias("rows")
    )

    candidates = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    predicted_toxic = (col("step") >= col("cut")).cast("int")
    f1 = try_divide(
        2 * F.sum(predicted_toxic * col("toxic")),
        F.sum(predicted_toxic * col("rows")) + F.sum("toxic"),
    )
    candidates = candidates.groupBy("language", "cut").agg(
        f1.alias("f1"), F.sum("toxic").alias("toxic")
    )
    threshold = col("cut") / _THRESHOLD_STEPS
    best_threshold = max_by(
        threshold, struct("f1", -F.abs(threshold - DEFAULT_THRESHOLD), "cut")
    )
    return store(
        candidates.filter(col("toxic") >= min_toxic)
        .groupBy("language")
        .agg(best_threshold.alias("threshold"))
    )


def apply_thresholds(
    scored: DataFrame, thresholds: DataFrame, lang_col: str = "lang"
) -> DataFrame:
    """Add each row's per-language `threshold` (or the default) and a `rejected` flag for `score` >= `threshold`."""
    packed = scored.select(
        struct("*").alias("row"), _language_key(lang_col).alias("language")
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    row = (
        col("row")
        .withField("threshold", threshold)
        .withField("rejected", col("row.score") >= threshold)
    )
    return (
        lookup_join(packed, thresholds, "language")
        .select(row.alias("row"))
        .select("row.*")
    )


def judge_toxicity(
    docs: DataFrame,
    model: ConvNet,
    examples: DataFrame,
    keep_text: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Score the texts in a single pass, then calibrate and apply thresholds, adding `score`, `threshold` and `rejected`.

    The scored rows are materialised before calibration, which is much cheaper with `keep_text=False`.
    """
    scored = score_toxicity(docs, model, text_col)
    row = struct("*") if keep_text else struct("*").dropFields(text_col)
    scored = store(
        scored.select(*document_key(id_col, text_col).values(), row).toDF(
            *DOCUMENT_KEY, "row"
        )
    )
    doc_scores = scored.select(
        *DOCUMENT_KEY, "row.score", col("row")[lang_col].alias("lang")
    )
    return apply_thresholds(
        scored.select("row.*"), calibrate_thresholds(doc_scores, examples), lang_col
    )


def _language_key(lang_col: str) -> Column:
    return coalesce(col(lang_col).cast("string"), lit(""))
