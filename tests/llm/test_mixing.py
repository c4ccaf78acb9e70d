import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, size, split, trim

from tests.llm.support import assert_columns_preserved, documents, with_clashing_columns
from tests.support import (
    LARGE_DATA_CONF,
    get_executed_plan,
    collect_rows,
    collect_values,
)
from tillhouse.llm.mixing import Margin, keyword_topic, mix_documents, rake
from tillhouse.session import settings


def probabilities(spark, tokens_by_cell, margins, budget):
    cells = spark.createDataFrame(
        [(list(cell), n) for cell, n in tokens_by_cell.items()],
        "cell array<string>, tokens long",
    )
    return dict(
        collect_rows(
            rake(cells, margins, budget), array_join("cell", ""), "probability"
        )
    )


def test_raking_matches_both_margins_and_preserves_odds_ratio(spark):
    uniform_margins = [Margin("source", exponent=0), Margin("lang", {"x": 1, "y": 1})]
    actual = probabilities(
        spark, {"ax": 800, "ay": 100, "bx": 200, "by": 100}, uniform_margins, 0.1
    )
    assert actual == pytest.approx(
        {"ax": 40 / 800, "ay": 20 / 100, "bx": 20 / 200, "by": 40 / 100}, rel=1e-3
    )


def test_raking_fully_samples_undersized_level_and_excludes_unweighted_level(spark):
    margin = Margin("source", {"a": 1, "b": 1, "c": 2, "absent": 5})
    actual = probabilities(
        spark, {"a": 20, "b": 400, "c": 400, "d": 180}, [margin], 0.5
    )
    assert actual == pytest.approx({"a": 1, "b": 160 / 400, "c": 320 / 400})


def test_raking_redistributes_budget_from_exhausted_cell(spark):
    uniform_margins = [Margin("source", exponent=0), Margin("lang", exponent=0)]
    actual = probabilities(
        spark, {"ax": 790, "ay": 100, "bx": 100, "by": 10}, uniform_margins, 0.2
    )
    assert actual["by"] == 1
    assert actual == pytest.approx(
        {"ax": 10 / 790, "ay": 0.9, "bx": 0.9, "by": 1}, rel=0.02
    )


def test_sample_matches_target_shares_regardless_of_partitioning(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id",
        "concat(if(id % 7 < 2 OR id % 30 = 0, 'The Match ', ''), repeat('word ', int(5 + id % 3 * 10))) AS text",
        "if(id % 5 = 0 OR id % 6 = 0, NULL, 'en') AS lang",
        "if(id % 3 = 0, concat('site', id % 2), 'hot') AS source",
    )
    topic = keyword_topic({"sport": ["goal", "match"]})
    margins = [
        Margin("source", exponent=0),
        Margin("lang", {"en": 3, None: 2}),
        Margin(topic, exponent=0),
    ]
    sample = mix_documents(docs, margins, 0.08)
    total_tokens = docs.agg(F.sum(size(split(trim("text"), " ")))).first()[0]
    sampled_tokens = sum(collect_values(sample, "n_tokens"))
    assert sampled_tokens / total_tokens == pytest.approx(0.08, rel=0.05)
    for group_col, expected_shares in [
        ("source", [1 / 3] * 3),
        ("lang", [0.6, 0.4]),
        (topic, [0.5, 0.5]),
    ]:
        actual_shares = [
            row[1] / sampled_tokens
            for row in collect_rows(sample.groupBy(group_col).sum("n_tokens"))
        ]
        assert actual_shares == pytest.approx(expected_shares, abs=0.02)
    assert "Python" not in get_executed_plan(
        sample
    ) and "SortMergeJoin" not in get_executed_plan(sample)
    with settings(spark, LARGE_DATA_CONF):
        assert collect_values(
            mix_documents(docs.repartition(5), margins, 0.08), "doc_id"
        ) == collect_values(sample, "doc_id")


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, "a b"),
        (1, "a " * 300_000),
        (2, None),
        (3, "a\nb\tc"),
        (3, "a\nb\tc"),
        (4, "", None, "no tokens"),
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "probability", "cell", "tokens"
    )
    sample = mix_documents(docs, [Margin("source"), Margin("lang")], 1.0)
    actual = collect_rows(sample, "doc_id", "n_tokens", "probability")
    assert actual == [(1, 300_000, 1), (2, 0, 1), (3, 3, 1), (3, 3, 1), (None, 2, 1)]
    assert_columns_preserved(sample)


def test_handles_empty_input(spark):
    assert mix_documents(documents(spark, []), [Margin("source")], 0.5).count() == 0
