from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.batches import DIRTY_BATCH, SECOND_BATCH
from tests.support import (
    LARGE_DATA_CONF,
    MONDAY,
    TUESDAY,
    get_executed_plan,
    raw_rows,
    collect_rows,
    collect_values,
)
from tillhouse import build_marts, check_marts, ingest_files, run_daily_marts
from tillhouse.operators.checks import DataTestError, describe_failures, run_tests
from tillhouse.plans import marts
from tillhouse.plans.models import (
    TEST_SUITE,
    build_channel_members,
    fact_rows,
    build_models_for_tests,
)
from tillhouse.plans.staging import publish_staging_view, stage_sales
from tillhouse.quality.loads import check_raw_freshness
from tillhouse.session import settings
from tillhouse.sources.snapshots import load
from tillhouse.sources.tables import FILE_COLUMN


def test_daily_job_publishes_before_reporting_failed_tests(spark, lake, deliver):
    path = deliver("dirty.csv", DIRTY_BATCH)
    first_run = run_daily_marts(lake, path, now=MONDAY)
    assert (first_run.ingest.rows_loaded, first_run.failed_tests) == (11, [])
    assert spark.table("stg_sales").count() == 9
    assert collect_values(lake.mart_fact.read(), "sale_id") == [
        1,
        2,
        3,
        5,
        10,
        11,
        12,
        15,
    ]
    assert sum(collect_values(lake.mart_fact.read(), "total_amount")) == 631
    assert collect_values(lake.mart_product.read(), "product_name") == [
        "Kettle Pro",
        "Lamp",
    ]
    assert collect_values(lake.mart_channel.read(), "channel") == [
        "Offline",
        "Online",
        None,
    ]

    ingest_files(lake, deliver("second.csv", SECOND_BATCH), now=TUESDAY)
    assert spark.table("stg_sales").count() == 11
    second_run = run_daily_marts(lake, path, now=TUESDAY)
    assert second_run.ingest.rows_loaded == 0
    assert second_run.failed_tests == [
        "unique(fact_sales.sale_id): 1",
        "unique(stg_sales.sale_id): 1",
    ]
    assert (lake.mart_fact.read().count(), lake.test_results.read().count()) == (10, 48)


def test_view_over_parquet_directory_includes_appended_files(spark, tmp_path):
    raw_rows(spark, {}).write.parquet(str(tmp_path / "raw"))
    publish_staging_view(
        spark, f"SELECT * FROM parquet.`{tmp_path}/raw`", name="staged_folder"
    )
    raw_rows(spark, {}).write.mode("append").parquet(str(tmp_path / "raw"))
    assert spark.table("staged_folder").count() == 2


def test_staging_drops_invalid_rows_but_nulls_non_positive_quantities(spark):
    valid_rows = [
        {"quantity": "0"},
        {"quantity": "-1"},
        {"price": "0"},
        {"saleid": " 004", "price": "7USD"},
    ]
    invalid_rows = [
        {"quantity": " 1"},
        {"price": "-5"},
        {"price": "7 USD"},
        {"saledate": "2024/1/5"},
        {"retailerid": "x"},
    ]
    raw_df = raw_rows(spark, *valid_rows, *invalid_rows, {"price": "19.9USD"})
    staged_rows = collect_rows(stage_sales(raw_df), "sale_id", "quantity", "price")
    assert staged_rows == [(1, None, 100), (2, None, 100), (3, 2, 0), (4, 2, 7)]
    rows_with_cents = collect_rows(
        stage_sales(raw_df, allow_cents=True), "sale_id", "quantity", "price"
    )
    assert rows_with_cents == [*staged_rows, (10, 2, Decimal("19.9"))]


def test_staging_prunes_columns_pushes_down_filters_and_parses_once(spark, snapshot):
    staged_df = stage_sales(load(spark, snapshot, "raw_sales")).filter(
        col("inserted_at") < MONDAY
    )
    plan = get_executed_plan(build_channel_members(staged_df))
    assert plan.count("RLIKE") == 6
    assert "productname" not in plan and "LessThan(inserted_at" in plan


def test_selected_model_is_rebuilt_against_stale_dimensions(spark, lake):
    lake.raw.append(raw_rows(spark, {}))
    build_marts(lake)
    lake.raw.append(
        raw_rows(
            spark,
            {"saleid": "2", "productid": "102"},
            {"saleid": "3", "location": "Athens"},
        )
    )
    versions = {name: table.version() for name, table in lake.layer("mart").items()}

    result_df = build_marts(lake, models=["fact_sales"], test=True)
    assert result_df.count() == 15 and describe_failures(result_df) == [
        "relationships(fact_sales.product_id): 1"
    ]
    assert collect_values(lake.mart_fact.read(), "sale_id") == [1, 2]
    changed_tables = {
        name
        for name, table in lake.layer("mart").items()
        if table.version() != versions[name]
    }
    assert changed_tables == {"fact_sales", "test_results"}
    assert check_marts(lake, models=["staging"]).count() == 9
    assert check_marts(lake, models=["dim_product"]).isEmpty()


def test_duplicate_sale_ids_do_not_skew_write_tasks(spark, lake):
    with settings(spark, LARGE_DATA_CONF):
        build_marts(
            lake,
            raw_rows(spark, *[{"saleid": "1"}] * 800),
            models=["dim_location", "fact_sales"],
        )
    rows_per_file = collect_values(
        lake.mart_fact.read_located().groupBy(FILE_COLUMN).count(), "count"
    )
    assert sum(rows_per_file) == 800 and max(rows_per_file) < 200


def test_rejects_unknown_models(lake):
    with pytest.raises(ValueError, match="dim_colour"):
        build_marts(lake, models=["dim_colour"])


def test_fact_build_and_checks_raise_on_missing_tables(spark, lake):
    with pytest.raises(LookupError, match="dim_location"):
        build_marts(lake, raw_rows(spark, {}), models=["fact_sales"])
    with pytest.raises(LookupError, match="fact_sales"):
        check_marts(lake)


def test_every_declared_data_test_can_fail(spark):
    models = build_models_for_tests(stage_sales(raw_rows(spark, {})))
    for name, tests in TEST_SUITE.items():
        df = models[name]
        checked_columns = (*tests.positive_values, *tests.relationships)
        invalid_values = {
            column: lit(-1).cast(df.schema[column].dataType)
            for column in checked_columns
        }
        models[name] = df.union(df.withColumns(invalid_values)).union(
            df.select(*(lit(None) for _ in df.columns))
        )
    assert (
        collect_rows(run_tests(models, TEST_SUITE), "failures", "status")
        == [(1, "fail")] * 24
    )


def test_locations_are_retained_after_source_rows_are_removed(spark, lake):
    build_marts(
        lake, raw_rows(spark, {"location": ""}), models=["dim_location"], now=MONDAY
    )
    build_marts(lake, raw_rows(spark, {}), models=["dim_location"], now=TUESDAY)
    members = collect_rows(
        lake.mart_location.read(), "first_run", "location", "updated_at"
    )
    assert members == [(1, "Unknown", TUESDAY), (2, "Berlin", TUESDAY)]


def test_incremental_fact_appends_only_rows_after_watermark(spark, lake):
    assert marts.append_incremental_fact(lake, raw_rows(spark, {}), 1) == 1
    initial_files = set(lake.incremental_fact.read().inputFiles())
    raw_df = raw_rows(
        spark, {}, {}, {"inserted_at": MONDAY + timedelta(microseconds=1)}
    )
    assert [
        marts.append_incremental_fact(lake, raw_df, run_no) for run_no in (2, 3)
    ] == [1, 0]
    assert collect_rows(lake.incremental_fact.read(), "sale_id", "run_no") == [
        (1, 1),
        (3, 2),
    ]
    assert initial_files < set(lake.incremental_fact.read().inputFiles())


def test_certified_fact_is_not_published_when_data_test_fails(spark, lake, monkeypatch):
    raw_df = raw_rows(
        spark, {}, {"saleid": "1", "price": "19.99"}, {"saleid": "1", "price": "0"}
    )
    marts.publish_certified_fact(lake, raw_df)
    monkeypatch.setattr(
        marts, "fact_rows", lambda staged_df: fact_rows(staged_df.union(staged_df))
    )
    with pytest.raises(DataTestError, match="unique"):
        marts.publish_certified_fact(lake, raw_df)
    assert collect_rows(
        lake.certified_fact.read(), "sale_id", "total_amount", "src_pos"
    ) == [(1, Decimal("19.99"), 2)]


def test_freshness_status_uses_whole_seconds(spark):
    ages = [
        timedelta(seconds=-1.5),
        *(
            timedelta(hours=hours, seconds=secs)
            for hours in (24, 48)
            for secs in (0.9, 1)
        ),
    ]
    freshness_df = check_raw_freshness(
        raw_rows(spark, {}), [MONDAY + age for age in ages]
    )
    assert collect_rows(freshness_df, "age_seconds", "status") == [
        (-1, "pass"),
        (86_400, "pass"),
        (86_401, "warn"),
        (172_800, "warn"),
        (172_801, "error"),
    ]
    assert collect_values(
        check_raw_freshness(
            raw_rows(spark, {}), [TUESDAY], warn_after=timedelta(hours=1)
        ),
        "status",
    ) == ["warn"]
    assert collect_rows(check_raw_freshness(raw_rows(spark), [MONDAY])) == [
        (MONDAY, None, None, "error")
    ]
