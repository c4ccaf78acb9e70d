"""Identify the language of each span in mixed-language text.

Each word's script determines its candidate languages. The candidates are scored with naive Bayes over the word's
character n-grams, and the Viterbi algorithm finds the best language sequence given a penalty for each switch.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    iter_chunks,
    list_array,
    offsets_to_segment_ids,
    run_offsets,
    struct_array,
)
from tillhouse.llm.corpus import with_small_arrow_batches, to_valid_utf8, with_fields
from tillhouse.llm.words import TokenizedTexts

UNDETERMINED = "und"

# First code point of each script range. A range ends where the next one starts.
_SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "Other",
    0x1780: "Khmer",
    0x1800: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "Other",
    0x3040: "Kana",
    0x3100: "Other",
    0x3400: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xF900: "Han",
    0xFB00: "Latin",
    0xFB13: "Other",
    0xFB50: "Arabic",
    0xFF00: "Latin",
    0xFF66: "Kana",
    0xFFA0: "Other",
    0x20000: "Han",
}
_RANGE_STARTS = list(_SCRIPT_RANGES)
_SCRIPTS = [None, *dict.fromkeys(_SCRIPT_RANGES.values())]
_MIN_SCRIPT_SHARE = 0.02

_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BITS = 16
_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
_SMOOTHING = 0.01
# Maximum log-likelihood penalty (in nats) from a single word, for candidate and non-candidate languages respectively.
_MAX_EVIDENCE = 10.0
_EXCLUSION_PENALTY = 1_000.0
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log-probabilities and script usage for each language, ordered by descending frequency."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray


def train_language_model(
    docs: DataFrame,
    max_languages: int = 256,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Train a model on the n-gram and script counts of rows with a language label and at least one letter.

    Duplicate rows are counted each time. Each language takes 256 KB regardless of corpus size. Raises ValueError if
    there are more than `max_languages` languages.
    """
    labelled = docs.select(
        col(lang_col).cast("string").alias("lang"),
        to_valid_utf8(text_col).alias("text"),
    )
    labelled = labelled.dropna(subset="lang")
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"the column {lang_col} holds more than {max_languages} languages"
        )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals_by_lang = defaultdict(
            lambda: np.zeros(_NGRAM_BUCKETS + len(_SCRIPTS), np.int64)
        )
        for batch in batches:
            for lang in batch["lang"].unique():
                for texts in iter_chunks(
                    [batch["text"].filter(pc.equal(batch["lang"], lang))]
                ):
                    words, totals = (
                        TokenizedTexts(texts, _script_index),
                        totals_by_lang[languages.index(lang.as_py())],
                    )
                    totals[:_NGRAM_BUCKETS] += sum(
                        np.bincount(ngrams, minlength=_NGRAM_BUCKETS)
                        for ngrams in _hash_ngrams(words)
                    )
                    totals[_NGRAM_BUCKETS:] += np.bincount(
                        words.kinds, minlength=len(_SCRIPTS)
                    )
        for lang_id, totals in totals_by_lang.items():
            seen = np.flatnonzero(totals)
            yield pa.record_batch(
                {
                    "number": np.full(len(seen), lang_id),
                    "feature": seen,
                    "count": totals[seen],
                }
            )

    partial_counts = with_small_arrow_batches(labelled).mapInArrow(
        count_features, "number long, feature long, count long"
    )
    total_counts = partial_counts.groupBy("number", "feature").sum("count")
    lang_ids, feature_ids, totals = (
        column.to_numpy() for column in total_counts.toArrow().columns
    )
    counts = np.zeros((len(languages), _NGRAM_BUCKETS + len(_SCRIPTS)))
    counts[lang_ids, feature_ids] = totals
    word_counts = counts[:, _NGRAM_BUCKETS:].sum(axis=1)
    order = np.argsort(-word_counts, kind="stable")[: np.count_nonzero(word_counts)]
    ngram_counts = counts[order, 1:_NGRAM_BUCKETS]
    script_counts = counts[order, _NGRAM_BUCKETS:]
    log_probs = np.log(
        ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
        + _SMOOTHING / _NGRAM_BUCKETS
    ).astype(np.float32)
    return LanguageModel(
        [languages[lang_id] for lang_id in order],
        np.pad(log_probs, [(0, 0), (1, 0)]),
        script_counts >= _MIN_SCRIPT_SHARE * word_counts[order, None],
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 20.0,
    text_col: str = "text",
) -> DataFrame:
    """Add `spans`, `lang_pred` and `score` columns, replacing any existing columns with those names.

    Each span has a `lang` and runs from its first letter to its last (`start` and `end` are zero-based character
    offsets, end exclusive). `lang_pred` is the language whose spans contain the most letters, and `score` is its
    fraction of all letters. Ties go to the language that was more frequent in training. If no language uses a word's
    script, all languages are candidates. Null texts and texts without letters get `und`, a score of 0 and no spans,
    as do all texts if the model has no languages. Each row is classified independently, regardless of text length.
    """

    @arrow_udf(
        "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"
    )
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _identify_batch(texts, model, switch_penalty)
            for texts in iter_chunks(batches, _CHUNK_BYTES)
        )

    return with_fields(
        with_small_arrow_batches(docs),
        identify(to_valid_utf8(text_col) if model.languages else lit("")),
    )


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return each word's label on the highest-scoring path through its text, given a (word, label) score matrix.

    Decoding is vectorised across texts. They are sorted longest first, so the active texts at each step form a prefix.
    """
    lengths = np.diff(offsets)
    text_ids = offsets_to_segment_ids(offsets)
    steps = np.arange(len(scores)) - offsets[text_ids]
    step_offsets = lengths_to_offsets(np.bincount(steps))
    packed_indices = (
        step_offsets[steps] + np.argsort(np.argsort(-lengths, kind="stable"))[text_ids]
    )
    path_scores = np.empty_like(scores)
    path_scores[packed_indices] = scores
    step_ranges = list(zip(step_offsets[:-1].tolist(), step_offsets[1:].tolist()))

    # Scores are normalised so that the best label has 0, which makes switching from it score exactly -switch_penalty.
    prev_scores = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for start, end in step_ranges:
        step_scores = path_scores[start:end]
        step_scores += prev_scores[: end - start]
        step_scores -= step_scores.max(axis=1, keepdims=True)
        prev_scores = np.maximum(step_scores, -switch_penalty)

    labels = path_scores.argmax(axis=1)
    keeps_label = path_scores >= -switch_penalty
    rows = np.arange(len(path_scores))
    next_labels = labels[:0]
    for start, end in reversed(step_ranges):
        active = slice(start, start + len(next_labels))
        np.copyto(
            labels[active], next_labels, where=keeps_label[rows[active], next_labels]
        )
        next_labels = labels[start:end]
    return labels[packed_indices]


def _script_index(character: str) -> int:
    if not character.isalpha():
        return 0
    return _SCRIPTS.index(
        _SCRIPT_RANGES[_RANGE_STARTS[bisect_right(_RANGE_STARTS, ord(character)) - 1]]
    )


def _hash_ngrams(words: TokenizedTexts) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash ending at each position within or just after a word, and 0 elsewhere."""
    in_word = words.points > 0
    is_ngram_end = in_word | np.roll(in_word, 1)
    rolling_hash = np.zeros(len(in_word), np.uint32)
    for n in range(1, _MAX_NGRAM_LENGTH + 1):
        rolling_hash = (
            np.roll(rolling_hash * in_word, 1) + words.points + np.uint32(n << 24)
        ) * np.uint32(0x9E3779B1)
        yield ((rolling_hash >> 32 - _NGRAM_HASH_BITS) * is_ngram_end).astype(np.intp)


def _score_words(
    words: TokenizedTexts, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's candidate languages and each word's scores for them, normalised so that the best is 0."""
    allows_script = model.uses_script | ~model.uses_script.any(axis=0)
    candidates = np.flatnonzero(
        allows_script[:, np.flatnonzero(np.bincount(words.kinds))].any(axis=1)
    )
    ngram_hashes = list(_hash_ngrams(words))
    scores = np.empty((len(candidates), len(words.starts)), np.float32)
    for lang_scores, log_probs in zip(scores, model.log_probabilities[candidates]):
        np.add.reduceat(
            sum(log_probs.take(hashes) for hashes in ngram_hashes),
            words.starts,
            out=lang_scores,
        )
    is_allowed = allows_script[candidates][:, words.kinds]
    scores -= np.where(is_allowed, scores, -np.inf).max(axis=0)
    return (
        candidates,
        np.where(
            is_allowed, np.maximum(scores, -_MAX_EVIDENCE), -_EXCLUSION_PENALTY
        ).T.copy(),
    )


def _identify_batch(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.StructArray:
    words = TokenizedTexts(texts, _script_index)
    languages = pa.array([*model.languages, UNDETERMINED])
    text_ids = offsets_to_segment_ids(words.bounds)
    labels = np.zeros(0, np.int64)
    if len(text_ids):
        candidates, scores = _score_words(words, model)
        labels = candidates[viterbi(scores, words.bounds, switch_penalty)]

    group_ids = text_ids * len(languages) + labels
    letter_counts = np.bincount(
        group_ids, words.ends - words.starts, len(texts) * len(languages)
    ).reshape(len(texts), -1)
    span_offsets = run_offsets(group_ids)
    first_words = span_offsets[:-1]
    last_words = span_offsets[1:] - 1
    text_starts = words.text_starts[text_ids[first_words]]
    span_langs = languages.take(labels[first_words])
    spans = struct_array(
        start=words.starts[first_words] - text_starts,
        end=words.ends[last_words] - text_starts,
        lang=span_langs,
    )
    return struct_array(
        lang_pred=languages.take(
            np.where(
                letter_counts.any(axis=1),
                letter_counts.argmax(axis=1),
                len(model.languages),
            )
        ),
        score=letter_counts.max(axis=1) / letter_counts.sum(axis=1).clip(1),
        spans=list_array(spans, np.searchsorted(first_words, words.bounds)),
    )
