import numpy as np

from tests.llm.support import embeddings, groups_by_brute_force, with_clashing_columns
from tests.support import LARGE_DATA_CONF, sort_rows, collect_rows, collect_values
from tillhouse.llm.embedding_dedup import group_similar_vectors
from tillhouse.llm.hnsw import SmallWorld
from tillhouse.session import settings


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def outcome(result):
    return collect_rows(result, "vec_id", "component_id", "n_links")


def test_hnsw_recall_increases_with_beam_width():
    rng = np.random.default_rng(1)
    vectors, queries = (
        unit(rng.standard_normal((n, 32))).astype(np.float32) for n in (5_000, 200)
    )
    graph = SmallWorld.build(vectors)
    exact_neighbours = np.argsort(-queries @ vectors.T)[:, :10]
    search_results = (graph.search(queries, beam_width)[0] for beam_width in (10, 100))
    narrow_recall, wide_recall = (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(exact_neighbours, nodes)
            ]
        )
        for nodes in search_results
    )
    assert (
        len(graph.layers) == 3 and narrow_recall < wide_recall and wide_recall >= 0.97
    )


def test_approximates_brute_force_on_pairs_dense_clusters_and_duplicates(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.standard_normal((3_000, 48))
    near_duplicates = base_vectors[:600] + rng.standard_normal((600, 48)) * rng.uniform(
        0.3, 0.55, (600, 1)
    )
    dense_cluster = base_vectors[700] + rng.standard_normal((900, 48)) * rng.uniform(
        0.05, 0.4, (900, 1)
    )
    vectors = np.vstack(
        [
            base_vectors,
            near_duplicates,
            dense_cluster,
            np.tile(base_vectors[1], (500, 1)),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = unit(vectors) @ unit(vectors).T >= 0.9
    expected = sort_rows(
        groups_by_brute_force(ids, lambda i, j, matrix=adjacency.tolist(): matrix[i][j])
    )
    with settings(spark, LARGE_DATA_CONF):
        result = group_similar_vectors(
            embeddings(spark, list(zip(ids, vectors))), shard_size=1_000
        )
        actual = outcome(result)
    assert all(
        row[2] <= expected_row[2] and row[1] >= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row != expected_row for row, expected_row in zip(actual, expected)) <= 5
    assert min(collect_values(result, "audited_recall")) >= 0.95


def test_grouping_is_transitive_and_respects_threshold_boundary(spark):
    just_inside = np.arccos(0.9) - 1e-9
    just_outside = np.arccos(0.9) + 1e-9
    angles = {
        5: 0,
        3: just_inside,
        9: 2 * just_inside,
        1: 2 * just_inside + just_outside,
    }
    result = group_similar_vectors(
        embeddings(
            spark, [(n, [n * np.cos(a), n * np.sin(a)]) for n, a in angles.items()]
        )
    )
    assert outcome(result) == [(1, 1, 0), (3, 3, 2), (5, 3, 1), (9, 3, 1)]
    assert collect_values(result.filter("kept"), "vec_id") == [1, 3]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, np.nan], [1, np.inf]] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 0]),
        (21, [1e-300]),
        (21, [1e-300]),
        (None, [2, 0, 0]),
        (None, [0, 1]),
    ]
    result = group_similar_vectors(
        with_clashing_columns(embeddings(spark, rows), "n_links", "vector")
    )
    assert outcome(result) == [(n, n, 0) for n in range(12)] + [
        (20, 20, 3),
        (21, 20, 3),
        (21, 20, 3),
        (None, 20, 3),
        (None, None, 0),
    ]


def test_handles_empty_input(spark):
    assert outcome(group_similar_vectors(embeddings(spark, []))) == []
