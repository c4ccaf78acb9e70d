import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_rows, collect_values
from tillhouse.llm.convnet import embedding_rows, fit_convnet
from tillhouse.llm.toxicity import (
    apply_thresholds,
    calibrate_thresholds,
    judge_toxicity,
    build_labelled_examples,
    score_toxicity,
    train_toxicity_model,
)

# Made-up words that stand in for insults.
INSULTS = ["grumph", "zarghul", "snarfle", "blightwit"]


def generate_text_with_phrases(seed, *phrases):
    rng = random.Random(seed)
    words = generate_text(seed, 20 + seed % 150).split()
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def make_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark,
        [
            (n, generate_text_with_phrases(n, *[INSULTS[n % 4]] * (n % 5 == 0)), "aa")
            for n in range(1_500)
        ],
    )


@pytest.fixture(scope="module")
def examples(spark, corpus):
    return build_labelled_examples(
        corpus, make_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(1_000)])
    )


@pytest.fixture(scope="module")
def net(corpus, examples):
    return train_toxicity_model(corpus, examples)


def test_gradients_match_finite_differences():
    row_indices, offsets = embedding_rows(
        pa.array([generate_text(n, 5 * n) for n in range(4)])
    )
    labels = np.array([0, 1, 1, 0])
    net = fit_convnet(np.split(row_indices, offsets[1:-1]), labels, steps=2)
    net.table = net.table.astype(np.float64)
    dense_grads, (sparse_indices, sparse_grads) = net.gradients(
        row_indices, offsets, labels
    )
    dense_grads["table"] = np.zeros_like(net.table)
    np.add.at(dense_grads["table"], sparse_indices, sparse_grads)

    def compute_loss():
        return -np.log(
            np.abs(1 - labels - net.probabilities(row_indices, offsets))
        ).mean()

    for name, gradient in dense_grads.items():
        loss_before = compute_loss()
        max_index = np.abs(gradient).argmax()
        getattr(net, name).flat[max_index] += 1e-7
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            gradient.flat[max_index], rel=1e-3
        )


def test_classifies_held_out_documents_correctly(corpus, net, examples):
    classified_df = judge_toxicity(corpus, net, examples, keep_text=False).filter(
        "doc_id >= 1000"
    )
    assert collect_values(classified_df.filter("rejected"), "doc_id") == list(
        range(1_000, 1_500, 5)
    )
    assert "text" not in classified_df.columns


def test_wide_conv_filters_learn_toxic_phrase_of_benign_words(spark):
    texts = [
        generate_text_with_phrases(
            n % 10 * 150 + n % 7, "get lost" if n % 3 else "lost get"
        )
        for n in range(210)
    ]
    docs_df = documents(spark, enumerate(texts))
    examples_df = build_labelled_examples(
        docs_df, make_labels_df(spark, [(n, int(n % 3 > 0)) for n in range(150)])
    )
    scored_df = score_toxicity(docs_df, train_toxicity_model(docs_df, examples_df))
    assert scored_df.filter("(score >= 0.5) <> (doc_id % 3 > 0)").count() == 0


def test_score_uses_full_text_and_is_independent_of_other_rows(spark, net):
    long_text = " ".join([generate_text(1, 100)] * 2_000)
    rows = [
        (1, f"{long_text} “GRUMPH!”"),
        (2, long_text),
        (3, None),
        (4, ""),
        (None, "zarghul"),
        (None, "zarghul"),
    ]
    scored_df = score_toxicity(
        with_clashing_columns(documents(spark, rows, partitions=1), "score"), net
    )
    scores = [score for _, score in collect_rows(scored_df, "doc_id", "score")]
    assert [score >= 0.3 for score in scores] == [True, False, False, False, True, True]
    unbatched_scores = [
        net.probabilities(*embedding_rows(pa.array([text or ""])))[0]
        for _, text in rows
    ]
    assert scores == pytest.approx(unbatched_scores, rel=1e-4)
    assert_columns_preserved(scored_df)


def test_calibrates_thresholds_per_language(spark):
    cases = [
        ("low", 0.05, 0),
        ("low", 0.11, 1),
        (None, 0.61, 0),
        (None, 0.9, 1),
        ("wide", 0.0, 0),
        ("wide", 1.0, 1),
    ]
    rows = [(n, 0, *case) for n, case in enumerate([*cases * 20, ("rare", 0.2, 1)])]
    scored_df = spark.createDataFrame(
        rows, "place long, variant long, lang string, score double, label int"
    )
    thresholds = calibrate_thresholds(
        scored_df.drop("label"), scored_df.select("place", "variant", "label")
    )
    classified_df = apply_thresholds(scored_df, thresholds)
    assert dict(collect_rows(classified_df, "lang", "threshold")) == {
        "low": 0.1,
        "rare": 0.3,
        "wide": 0.3,
        None: 0.62,
    }
    assert collect_values(classified_df.filter("rejected <> (label = 1)"), "lang") == [
        "rare"
    ]


def test_handles_duplicate_invalid_and_unmatched_labels(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = make_labels_df(
        spark, [(1, 0), (1, 1), (2, 0), (2, 0), (3, None), (4, 7), (None, 1), (9, 1)]
    )
    assert collect_rows(
        build_labelled_examples(docs_df, labels_df), "place", "n_bytes", "label"
    ) == [(1, 1, 1), (2, 0, 0)]


def test_rejects_nothing_without_toxic_examples(spark, corpus):
    empty_df = documents(spark, [])
    examples_df = build_labelled_examples(empty_df, make_labels_df(spark, []))
    net = train_toxicity_model(empty_df, examples_df)
    classified_df = judge_toxicity(
        with_clashing_columns(corpus, "threshold", "rejected", "language"),
        net,
        examples_df,
    )
    assert set(collect_values(classified_df, "rejected")) == {False}
    assert_columns_preserved(classified_df)
    assert judge_toxicity(empty_df, net, examples_df).count() == 0
