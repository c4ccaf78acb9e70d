import pytest

from tests.llm.support import (
    assert_columns_preserved,
    documents,
    replace_random_words,
    groups_by_brute_force,
    generate_text,
    with_clashing_columns,
)
from tests.support import LARGE_DATA_CONF, sort_rows, collect_rows
from tillhouse.llm import jaccard_join
from tillhouse.llm.jaccard_join import drop_near_duplicates, group_similar_documents
from tillhouse.session import settings


def brute_force_jaccard_groups(rows, n=5, threshold=0.8):
    tokenized_docs = [(text or "").lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))}
        for words in tokenized_docs
    ]

    def is_linked(i, j):
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        return (
            intersection_size
            / (len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size)
            >= threshold
        )

    return sort_rows(groups_by_brute_force([doc_id for doc_id, _ in rows], is_linked))


def outcome(docs, **options):
    return collect_rows(
        group_similar_documents(docs, **options), "doc_id", "class_id", "n_links"
    )


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    rows = [
        (1, make_numbered_words(0, 104)),
        (2, make_numbered_words(0, 84).upper()),
        (3, make_numbered_words(0, 68)),
        (4, make_numbered_words(21, 104)),
    ]
    assert outcome(documents(spark, rows)) == [
        (1, 1, 1),
        (2, 1, 2),
        (3, 1, 1),
        (4, 4, 0),
    ]


@pytest.mark.parametrize("bucket_limit", [20_000, 40])
def test_matches_brute_force_with_skewed_groups_and_shared_passage(spark, bucket_limit):
    base_text = generate_text(1, 150)
    passage = generate_text(2, 40)
    long_text = generate_text(3, 60_000)
    rows = [(n, replace_random_words(base_text, n, n % 5)) for n in range(400)]
    rows += [
        (
            1_000 + n,
            replace_random_words(
                f"{passage} {generate_text(n // 2 + 10, 90)}", n, n % 3
            ),
        )
        for n in range(400)
    ]
    rows += [
        (2_000, long_text),
        (2_001, replace_random_words(long_text, 1, 300)),
        (2_002, replace_random_words(long_text, 2, 3_000)),
    ]
    with settings(spark, LARGE_DATA_CONF):
        assert outcome(
            documents(spark, rows), bucket_limit=bucket_limit
        ) == brute_force_jaccard_groups(rows)


def test_counts_near_identical_documents_without_pairwise_comparison(
    spark, monkeypatch
):
    compared_rows = spark.sparkContext.accumulator(0)
    compare_tiles = jaccard_join._compare_tiles

    def compare_tiles_spy(batches, **options):
        batches = list(batches)
        compared_rows.add(sum(map(len, batches)))
        return compare_tiles(batches, **options)

    monkeypatch.setattr(jaccard_join, "_compare_tiles", compare_tiles_spy)
    near_identical_rows = [
        (n, f"{make_numbered_words(0, 104)} end{n % 6_000}") for n in range(6_500)
    ]
    borderline_rows = [
        (7_000, make_numbered_words(0, 85)),
        (7_001, make_numbered_words(0, 84)),
    ]
    expected = [
        *((n, 0, 6_500) for n, _ in near_identical_rows),
        (7_000, 0, 6_501),
        (7_001, 0, 1),
    ]
    assert outcome(documents(spark, near_identical_rows + borderline_rows)) == expected
    assert 6_000 < compared_rows.value < 6_100


def test_supports_custom_shingle_size_and_threshold(spark):
    rows = [
        (n, replace_random_words(generate_text(n % 20, 40), n, n % 9))
        for n in range(200)
    ]
    assert outcome(
        documents(spark, rows), n=2, threshold=0.55
    ) == brute_force_jaccard_groups(rows, 2, 0.55)


def test_repeats_runs_until_target_recall_is_reached(spark):
    rows = [
        (2 * n + offset // 20, make_numbered_words(200 * n + offset, 200 * n + 104))
        for n in range(500)
        for offset in (0, 20)
    ]
    low_recall, high_recall = (
        sum(row[2] for row in outcome(documents(spark, rows), target_recall=r)) / 1_000
        for r in (0.4, 0.99)
    )
    assert 0.4 <= low_recall < 0.9 and high_recall >= 0.99


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    rows = [
        (1, None),
        (2, " \n"),
        (3, "two words"),
        (4, "Two  words"),
        (5, "two"),
        (6, text),
        (6, text),
        (None, text),
    ]
    rows += [
        (None, other_text),
        (None, other_text),
        (7, generate_text(3, 50)),
        (7, generate_text(4, 50)),
    ]
    docs = with_clashing_columns(documents(spark, rows), "class_id", "n_links")
    assert outcome(docs) == brute_force_jaccard_groups(rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_rows(deduped_df, "doc_id") == [
        (1,),
        (3,),
        (5,),
        (6,),
        (7,),
        (7,),
        (None,),
    ]
    assert_columns_preserved(deduped_df)


def test_keeps_one_row_per_group_when_groups_share_an_id(spark):
    rows = [
        (doc_id, replace_random_words(generate_text(n, 200), doc_id or n, 1))
        for n in (1, 2)
        for doc_id in (1, 2)
    ]
    rows += [(None, replace_random_words(generate_text(3, 200), n, 1)) for n in (1, 2)]
    assert collect_rows(drop_near_duplicates(documents(spark, rows)), "doc_id") == [
        (1,),
        (1,),
        (None,),
    ]


def test_handles_empty_input(spark):
    assert outcome(documents(spark, [])) == []
