from itertools import product

import numpy as np
import pytest

from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_rows, collect_values
from tillhouse.llm.language_id import identify_languages, train_language_model, viterbi

# Synthetic languages: two share the Latin script and some syllables, and the other two each use a distinct script.
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha".split(),
    "bb": "sch er un an ge ei in ch te ü".split(),
    "cc": "ко на ст ра ни ов по ли".split(),
    "dd": "कि ता मे रा सु".split(),
}


def generate_language_text(lang, seed, n_words):
    return generate_text(seed, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(lang, n, 60), lang)
        for n in range(20)
        for lang in SYLLABLES
    ]
    return train_language_model(
        documents(
            spark, [*rows, (None, None, "aa"), (1, "text", None), (2, "123", "ee")]
        )
    )


def test_viterbi_finds_optimal_path_for_each_text():
    rng = np.random.default_rng(1)
    offsets = np.concatenate([[0], np.cumsum(rng.integers(0, 7, 60))])
    scores = rng.normal(size=(offsets[-1], 3))
    labels = viterbi(scores, offsets, 0.8)
    for start, end in zip(offsets, offsets[1:]):
        paths = [list(path) for path in product(range(3), repeat=end - start)]
        path_scores = [
            scores[range(start, end), path].sum()
            - 0.8 * np.count_nonzero(np.diff(path))
            for path in paths
        ]
        assert labels[start:end].tolist() == paths[np.argmax(path_scores)]


def test_predicts_language_of_held_out_texts(spark, model):
    rows = [
        (n, generate_language_text(lang, n, 8).upper(), lang)
        for n in range(100, 150)
        for lang in SYLLABLES
    ]
    assert (
        identify_languages(documents(spark, rows), model)
        .filter("lang_pred <> lang")
        .count()
        == 0
    )
    assert sorted(model.languages) == list(SYLLABLES)


def test_splits_mixed_language_text_into_spans_ignoring_isolated_word(spark, model):
    aa_text = f"{generate_language_text('aa', 1, 15)} schüge theha hand thed"
    bb_text = "schge üch " * 4 + "tesch"
    cc_text = "кони"
    result = identify_languages(
        documents(spark, [(1, f"😀 {aa_text}. {bb_text}, 12 {cc_text}!")]), model
    ).first()
    assert [
        (span.lang, result.text[span.start : span.end]) for span in result.spans
    ] == list(zip(SYLLABLES, (aa_text, bb_text, cc_text)))
    letter_counts = [
        len(segment.replace(" ", "")) for segment in (aa_text, bb_text, cc_text)
    ]
    assert (result.lang_pred, result.score) == (
        "aa",
        letter_counts[0] / sum(letter_counts),
    )


def test_scores_long_text_without_truncation(spark, model):
    docs = documents(
        spark,
        [
            (
                1,
                f"{generate_language_text('aa', 1, 40_000)} {generate_language_text('bb', 1, 60_000)}",
            )
        ],
    )
    assert collect_rows(identify_languages(docs, model), "lang_pred", "spans.lang") == [
        ("bb", ["aa", "bb"])
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ́ ½"),
        (None, "кони"),
        (None, "кони"),
        (4, "שלום"),
    ]
    result = identify_languages(
        with_clashing_columns(documents(spark, rows), "score", "spans"), model
    )
    actual = collect_rows(result, "doc_id", "lang_pred", "score")
    assert (
        actual[:3] == [(n, "und", 0) for n in (1, 2, 3)]
        and actual[4:] == [(None, "cc", 1)] * 2
    )
    assert actual[3][1] in model.languages
    assert_columns_preserved(result)


def test_handles_empty_input_and_rejects_too_many_languages(spark, model):
    empty_df = documents(spark, [])
    two_languages_df = documents(spark, [(1, "a", "aa"), (2, "b", "bb")])
    assert identify_languages(empty_df, model).collect() == []
    assert collect_values(
        identify_languages(two_languages_df, train_language_model(empty_df)),
        "lang_pred",
    ) == ["und", "und"]
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(two_languages_df, max_languages=1)
