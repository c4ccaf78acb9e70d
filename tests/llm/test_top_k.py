import numpy as np
import pytest

from tests.llm.support import embeddings, with_clashing_columns
from tests.support import get_executed_plan, collect_rows
from tillhouse.llm.top_k import build_index, quantise, search_top_k


@pytest.mark.parametrize("spread, block_rows", [(0.02, 40), (0.3, 1_000), (1e5, 130)])
def test_matches_brute_force(spark, spread, block_rows):
    vectors = np.random.default_rng(1).normal(0, spread, (900, 12))
    vectors[300:600] = vectors[0]
    vectors[20] = 0
    quantised = np.floor(64 * vectors).astype(np.int64)
    scores = (quantised @ quantised.T).tolist()
    expected = [
        (query_id, rank, row_id, scores[query_id][row_id])
        for query_id in range(0, 900, 20)
        for rank, row_id in enumerate(
            sorted(
                set(range(900)) - {query_id}, key=lambda r: (-scores[query_id][r], r)
            )[:20],
            1,
        )
    ]
    vectors_df = quantise(embeddings(spark, list(enumerate(vectors))))
    result_df = search_top_k(
        build_index(vectors_df, block_rows), vectors_df.filter("id % 20 = 0"), 20
    )
    assert collect_rows(result_df) == expected
    assert "Broadcast" not in get_executed_plan(
        result_df
    ) and "Cartesian" not in get_executed_plan(result_df)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    invalid_rows = [
        (1, None),
        (2, [1, None]),
        (3, [np.nan, 1]),
        (4, [np.inf, 1]),
        (5, [1e30, 1]),
        (None, [9, 9]),
    ]
    rows = [
        *invalid_rows,
        (0, [2, -1]),
        (0, [2, -1]),
        (6, []),
        (7, [3]),
        (7, [3]),
        (8, [-0.5, 1.5, 100]),
    ]
    vectors_df = quantise(
        with_clashing_columns(embeddings(spark, rows), "vector", "score"), scale=1
    )
    result_df = search_top_k(build_index(vectors_df), vectors_df.filter("id = 0"), 20)
    assert collect_rows(result_df) == [
        (0, 1, 7, 6),
        (0, 2, 7, 6),
        (0, 3, 6, 0),
        (0, 4, 8, -3),
    ]


def test_empty_index_queries_or_candidates_return_no_rows(spark):
    single_row_df = quantise(embeddings(spark, [(0, [1])]))
    empty_df = quantise(embeddings(spark, []))
    for vectors_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert search_top_k(build_index(vectors_df), queries_df, 3).count() == 0
