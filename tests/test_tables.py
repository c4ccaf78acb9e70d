from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, pmod, xxhash64

from tests.support import (
    LARGE_DATA_CONF,
    fact_rows,
    fail,
    get_executed_plan,
    raw_rows,
    collect_rows,
    collect_values,
)
from tillhouse.session import settings, run_concurrently
from tillhouse.sources import keyed
from tillhouse.sources.files import is_folder
from tillhouse.sources.scratch import (
    CHECKPOINT_SETTING,
    create_scratch_folder,
    scratch_scope,
)
from tillhouse.sources.snapshots import load
from tillhouse.sources.tables import FILE_COLUMN, Epoch, Table


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), {"id": "bigint"})


def make_failing_df(spark):
    """Return a DataFrame whose write fails only in the last task."""
    return spark.range(0, 100, 1, 4).selectExpr(
        "if(id < 99, id, raise_error('broken for the test')) AS id"
    )


def test_missing_table_reads_as_empty_and_create_preserves_existing_rows(spark, table):
    assert (
        not table.exists()
        and table.read().dtypes == [("id", "bigint")]
        and table.read().isEmpty()
    )
    table.create()
    assert table.exists() and table.read().isEmpty()
    table.append(spark.range(2))
    table.create()
    assert collect_values(table.read(), "id") == [0, 1]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(spark.range(2))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        write(table, make_failing_df(spark))
    assert collect_values(table.read(), "id") == [0, 1]
    assert collect_values(spark.sql(table.live_query()), "id") == [0, 1]


def test_task_retry_does_not_duplicate_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    table.append(spark.range(0, 100, 1, 2).mapInArrow(fail_first_attempt, "id bigint"))
    assert collect_values(table.read(), "id") == list(range(100))


def test_self_overwrite_preserves_snapshot_isolation(spark, table):
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((col("id") + 10).alias("id")))
    assert collect_values(table.read(), "id") == [10, 11]
    assert collect_values(snapshot_df, "id") == [0, 1]


def test_failed_audit_preserves_existing_rows(spark, table):
    table.append(spark.range(2))
    with pytest.raises(RuntimeError):
        table.replace(spark.range(5), audit=fail)
    assert collect_values(table.read(), "id") == [0, 1]


def test_conflicting_commit_fails_without_overwriting_concurrent_write(spark, table):
    with pytest.raises(FileExistsError):
        table.replace(spark.range(5), audit=lambda _: table.append(spark.range(2)))
    assert collect_values(table.read(), "id") == [0, 1]


def test_epoch_append_is_idempotent_after_compaction(spark, table):
    table.append(spark.range(2), Epoch("one", 0))
    table.append(spark.range(2, 3), Epoch("other", 0))
    table.compact()
    assert collect_values(table.append(spark.range(7, 9), Epoch("one", 0)), "id") == [
        0,
        1,
    ]
    table.append(spark.range(3, 4), Epoch("one", 1))
    assert collect_values(table.read(), "id") == [0, 1, 2, 3]


def test_superseded_folders_returns_only_unreferenced_folders(spark, table):
    replaced = table.append(spark.range(2))
    table.append(spark.range(2, 4), Epoch("may be repeated", 0))
    table.compact()
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        Path(replaced.inputFiles()[0]).parent.name
    ]


def test_view_reflects_subsequent_writes(spark, lake):
    lake.create_layers("raw")
    assert lake.register_views() == ["raw_sales", "raw_quarantine"]
    assert spark.table("raw_sales").count() == 0
    lake.raw.append(raw_rows(spark, {}, {}))
    assert spark.table("raw_sales").count() == 2
    lake.raw.replace(raw_rows(spark, {}))
    assert collect_rows(spark.table("raw_sales")) == collect_rows(raw_rows(spark, {}))
    plan = get_executed_plan(spark.table("raw_sales"))
    assert (
        "PartitionFilters: [array_contains" in plan
        and "Filter array_contains" not in plan
    )


def test_serial_high_water_mark_is_preserved_after_overwrite(spark, lake):
    lake.raw.append(raw_rows(spark, {"src_pos": 40}))
    lake.raw.replace(raw_rows(spark, {"src_pos": 7}))
    assert lake.raw.last_serial() == 40


def test_rewrite_leaves_other_partitions_untouched(spark, lake):
    facts = lake.fact_sales
    facts.append(
        fact_rows(
            spark, {"date_id": date(2024, 1, 5)}, *[{"date_id": date(2024, 2, 5)}] * 2
        )
    )
    january_files = facts.read_between(date(2024, 1, 1), date(2024, 1, 31)).inputFiles()
    facts.rewrite(
        facts.read_located().filter("sale_id = 2").select(FILE_COLUMN),
        lambda df: df.filter("sale_id > 2"),
    )
    assert collect_values(facts.read(), "sale_id") == [1, 3]
    assert set(january_files) < set(facts.read().inputFiles())


def test_facts_are_partitioned_by_month(spark, lake, snapshot):
    facts = load(spark, snapshot, "wh_fact").filter("date_id < '2024-03-01'")
    with settings(spark, LARGE_DATA_CONF):
        lake.fact_sales.replace(facts)
        lake.fact_sales.replace(facts)
    assert collect_rows(lake.fact_sales.read()) == collect_rows(facts)

    february_df = lake.fact_sales.read_between(date(2024, 2, 10), date(2024, 2, 29))
    assert collect_rows(february_df) == collect_rows(
        facts.filter("date_id >= '2024-02-10'")
    )
    assert all("/month=2024-02-01/" in path for path in february_df.inputFiles())


@pytest.mark.parametrize("name", ["warehouse.fact_sales", "mart.fact_sales"])
def test_min_max_statistics_allow_skipping_most_files_for_any_key(spark, lake, name):
    def make_key(cardinality):
        return pmod(xxhash64("id", lit(cardinality)), cardinality)

    keys = {
        "product_id": make_key(5_000) ** 3,
        "retailer_id": make_key(900),
        "location_id": make_key(400),
        "channel_id": make_key(3),
    }
    if name.startswith("mart"):
        keys |= {
            column: md5(keys[column].cast("string"))
            for column in ("location_id", "channel_id")
        }
    table = lake.tables[name]
    defaults = dict.fromkeys(table.columns, lit(None)) | {
        "sale_id": col("id"),
        "date_id": lit(date(2024, 1, 5)),
    }
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "192"}):
        table.replace(spark.range(100_000).withColumns(defaults | keys))
    for column in keys:
        file_stats = collect_rows(
            table.read_located().groupBy(FILE_COLUMN).agg(F.min(column), F.max(column))
        )
        values = collect_values(table.read().select(column).distinct(), column)
        assert sum(
            low <= value <= high for _, low, high in file_stats for value in values
        ) < 0.5 * len(file_stats) * len(values)


def test_date_filter_on_view_prunes_month_partitions(spark, lake):
    lake.fact_sales.append(
        fact_rows(
            spark, *({"date_id": date(2024, month, 29)} for month in range(1, 13))
        )
    )
    lake.register_views()
    actual = spark.sql(
        "SELECT sale_id FROM warehouse_fact_sales WHERE date_id BETWEEN '2024-02-29' AND '2024-03-30'"
    )
    assert sorted(actual.collect()) == [(2,), (3,)]
    for path in Path(lake.fact_sales.path).glob("data/*/month=2024-1*/*.parquet"):
        # Corrupt the file so the query fails unless its partition is pruned.
        path.write_bytes(b"not Parquet")
    assert actual.filter("sale_id > 2").collect() == [(3,)]


def test_upserted_rows_replace_old_versions_in_dataframe_and_sql_reads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_REVISIONS", 3)
    table = keyed.KeyedTable(
        spark, str(tmp_path), {"id": "bigint", "value": "int"}, key="id"
    )
    table.replace(spark.range(3).withColumn("value", lit(0)))
    for value, expected, folder_count in [
        (1, [0, 1, 1], 2),
        (2, [0, 1, 2, 2], 3),
        (3, [0, 1, 2, 3, 3], 1),
    ]:
        table.revise(spark.range(value, value + 2).withColumn("value", lit(value)))
        assert (
            collect_rows(table.read())
            == collect_rows(spark.sql(table.live_query()))
            == list(enumerate(expected))
        )
        assert len(table.folders()) == folder_count


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    before = create_scratch_folder(spark, "test")
    with scratch_scope():
        scoped = [
            create_scratch_folder(spark, "test"),
            *run_concurrently(spark, lambda: create_scratch_folder(spark, "test")),
        ]
    after = create_scratch_folder(spark, "test")
    assert [is_folder(spark, folder) for folder in (before, *scoped, after)] == [
        True,
        False,
        False,
        True,
    ]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(checkpoint_dir)
