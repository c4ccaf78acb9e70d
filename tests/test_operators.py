"""Test the generic operators against naive implementations on skewed data: one third hot key, one third null keys."""

import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, lit, spark_partition_id

from tests.support import (
    LARGE_DATA_CONF,
    make_df,
    get_executed_plan,
    collect_rows,
    collect_values,
)
from tillhouse.operators.components import assign_connected_components
from tillhouse.operators.joins import (
    as_of_join,
    lookup_join,
    lookup_join_all,
    with_size_estimate,
    split_by_ids,
)
from tillhouse.operators.medians import compute_lower_medians
from tillhouse.operators.merging import merge_by_key, find_new_rows, prune_by_keys
from tillhouse.operators.ordering import (
    AdjacentValue,
    RunningTotal,
    with_window_columns,
    number_rows,
)
from tillhouse.operators.picking import first_per_key, last_per_key, top_per_key
from tillhouse.session import settings
from tillhouse.sources.scratch import materialize

ROW_COUNT = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([1, None, rng.randrange(200)]),
            row_id,
            rng.choice([None, *range(50)]),
        )
        for row_id in rng.sample(range(ROW_COUNT), ROW_COUNT)
    ]
    return materialize(
        make_df(spark, {"key": "bigint", "id": "bigint", "value": "bigint"}, rows)
    )


@pytest.fixture
def large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def names(spark, key="key"):
    return spark.range(150).select(
        col("id").alias(key), col("id").cast("string").alias(f"{key}_name")
    )


def max_partition_size(df):
    return (
        materialize(df.withColumn("task", spark_partition_id()))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join_and_mitigates_skew(
    spark, skewed, large, how
):
    actual = lookup_join(skewed, names(spark), "key", how)
    assert collect_rows(actual) == collect_rows(skewed.join(names(spark), "key", how))
    assert max_partition_size(actual).first()[0] < ROW_COUNT / 4


def test_lookup_join_all_matches_plain_joins(spark, skewed, large):
    actual = lookup_join_all(
        skewed, {"key": names(spark), "value": names(spark, "value")}
    )
    expected = skewed.join(names(spark), "key", "left").join(
        names(spark, "value"), "value", "left"
    )
    assert collect_rows(actual) == collect_rows(expected, *actual.columns)


def test_lookup_join_respects_broadcast_threshold(spark, skewed):
    df = skewed.select(col("id").alias("key"))
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(df, names(spark), "key")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_executed_plan(
            lookup_join(df, names(spark), "key")
        )


def test_lookup_join_does_not_broadcast_table_with_underestimated_size(spark, tmp_path):
    wide_df = spark.range(200_000).withColumns(
        {f"empty_{i}": lit("") for i in range(20)}
    )
    wide_df.write.parquet(str(tmp_path / "wide"))
    ids = spark.read.parquet(str(tmp_path / "wide")).select("id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        assert "Broadcast" in get_executed_plan(
            spark.range(10**6).join(ids, "id", "left_anti")
        )
        assert "Broadcast" not in get_executed_plan(
            lookup_join(spark.range(10**6), ids, "id", "left_anti")
        )


def test_size_estimate_enables_broadcast_of_small_aggregate(spark, skewed):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        plan = get_executed_plan(
            lookup_join(
                skewed, with_size_estimate(skewed.groupBy("key").count()), "key"
            )
        )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_pruning_target_by_small_source_preserves_new_rows(spark, skewed):
    source = spark.range(ROW_COUNT - 2, ROW_COUNT + 2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        target = prune_by_keys(skewed, source)
        assert target.count() == 2
        assert collect_rows(find_new_rows(target, source, ["id"])) == [
            (ROW_COUNT,),
            (ROW_COUNT + 1,),
        ]


def test_merge_by_key_upserts_rows(spark):
    schema = {"key": "int", "name": "string"}
    target = make_df(spark, schema, [(1, "a"), (2, "b")])
    source = make_df(spark, schema, [(2, None), (3, "c")])
    assert collect_rows(merge_by_key(target, source, ["key"])) == [
        (1, "a"),
        (2, None),
        (3, "c"),
    ]


def test_per_key_selection_returns_whole_rows_and_groups_null_keys(skewed):
    groups = [
        list(rows) for _, rows in groupby(collect_rows(skewed), key=lambda row: row[0])
    ]
    assert collect_rows(first_per_key(skewed, ["key"], ["id"], n=count("*"))) == [
        (*rows[0], len(rows)) for rows in groups
    ]
    assert collect_rows(last_per_key(skewed, ["key"], ["id"])) == [
        rows[-1] for rows in groups
    ]
    top_df = top_per_key(skewed, ["key"], ["id"], 2, "rank")
    assert collect_rows(top_df) == [
        (*row, rank) for rows in groups for rank, row in enumerate(rows[:2], 1)
    ]
    assert "2, Partial" in get_executed_plan(top_df)


def test_rows_are_numbered_across_partitions(skewed, large):
    numbered = number_rows(skewed, [col("key").asc_nulls_last(), "id"], "place")
    assert collect_rows(numbered) == [
        (*row, row_number) for row_number, row in enumerate(collect_rows(skewed), 1)
    ]
    assert max_partition_size(numbered).first()[0] < ROW_COUNT / 4


@pytest.mark.parametrize("keys", [["key"], [], ["id"]])
def test_with_window_columns_matches_native_window_and_mitigates_skew(
    skewed, large, keys
):
    value = col("value")
    window = Window.partitionBy(*keys).orderBy("id")
    specs = {
        "sum": RunningTotal(col("id")),
        "before": AdjacentValue(value),
        "after": AdjacentValue(value, following=True),
    }
    actual = with_window_columns(skewed, keys, ["id"], **specs)
    expected = skewed.select(
        "*", F.sum("id").over(window), lag(value).over(window), lead(value).over(window)
    )
    assert collect_rows(actual) == collect_rows(expected)
    assert max_partition_size(actual).first()[0] < ROW_COUNT / 4


def test_as_of_join_selects_latest_effective_version(spark, skewed, large):
    versions = [
        (key, since, None if since == 20 else f"{key}@{since}")
        for key in range(100)
        for since in (10, 20, 21)
    ]
    schema = {"key": "bigint", "since": "bigint", "label": "string"}
    df = skewed.dropna(subset="value")
    actual = as_of_join(
        df, make_df(spark, schema, versions), ["key"], at="value", since="since"
    )

    def get_label(key, at):
        return next(
            (
                label
                for version_key, since, label in reversed(versions)
                if version_key == key and since <= at
            ),
            None,
        )

    assert collect_rows(actual) == [
        (key, row_id, at, get_label(key, at)) for key, row_id, at in collect_rows(df)
    ]
    assert max_partition_size(actual).first()[0] < ROW_COUNT / 4


@pytest.mark.parametrize("value", ["value", "id"])
def test_lower_medians_are_exact(skewed, large, value):
    pairs = collect_rows(skewed.select("key", value).dropna())
    groups = {
        key: [row[1] for row in rows]
        for key, rows in groupby(pairs, key=lambda row: row[0])
    }
    expected = [
        (key, len(values), statistics.median_low(values))
        for key, values in groups.items()
    ]
    assert (
        collect_rows(compute_lower_medians(skewed, ["key"], value, "median"))
        == expected
    )


@pytest.mark.parametrize("edges_per_batch", ["10", "10000"])
def test_connected_components_handle_long_chains_and_large_hubs(spark, edges_per_batch):
    rng = random.Random(5)
    ids = rng.sample(range(-10_000, 10_000), 9000)
    chain_ids = ids[:3000]
    hub_ids = ids[3000:6000]
    random_ids = ids[6000:]
    tags = [
        (node, index + offset)
        for index, node in enumerate(chain_ids)
        for offset in (0, 1)
    ]
    tags += [(node, -1) for node in hub_ids] * 2
    tags += [
        (rng.choice(random_ids), rng.choice([None, rng.randrange(5000, 6000)]))
        for _ in range(4000)
    ]

    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    first_node_by_tag = {}
    for node, tag in tags:
        if tag is not None:
            low, high = sorted(
                [find_root(node), find_root(first_node_by_tag.setdefault(tag, node))]
            )
            parent[high] = low

    nodes_df = make_df(spark, {"node": "bigint"}, [(node,) for node in ids])
    tags_df = make_df(spark, {"node": "bigint", "tag": "bigint"}, tags)
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    ):
        actual = assign_connected_components(nodes_df, tags_df, "node", "tag", "group")
    assert collect_rows(actual) == [(node, find_root(node)) for node in sorted(ids)]


def test_split_by_ids_preserves_all_rows_without_false_negatives(spark):
    matched = [-(2**63), -65, -1, 63, 64, 2**63 - 1]
    unmatched = [-2, 1, 62, 65, 128, None]
    df, ids = (
        make_df(spark, {"id": "bigint"}, zip(values))
        for values in (matched + unmatched, [*matched, 63, None])
    )
    assert [collect_values(split_df, "id") for split_df in split_by_ids(df, ids)] == [
        matched,
        unmatched,
    ]
    assert [split_df.count() for split_df in split_by_ids(df, ids.limit(0))] == [0, 12]
