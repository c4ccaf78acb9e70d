"""Test streaming recovery from micro-batch failures and handling of late-arriving data."""

import os
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.batches import DIRTY_BATCH, SECOND_BATCH, VALID_BATCH
from tests.support import (
    MONDAY,
    TUESDAY,
    fail,
    line,
    raw_rows,
    collect_rows,
    collect_values,
)
from tillhouse import Lake, Star, ingest_files, watch_inbox
from tillhouse.quality.upkeep import find_integrity_violations
from tillhouse.sources import files
from tillhouse.streaming import live

MIDDLE = MONDAY + timedelta(hours=48)
LATER = MONDAY + timedelta(hours=96)


@pytest.mark.parametrize("step", ["refresh_dimensions", "archive_files"])
def test_failed_micro_batch_resumes_without_duplicates(
    lake, inbox, deliver, tmp_path, monkeypatch, step
):
    archive = tmp_path / "archive"

    def run_stream():
        watch_inbox(
            lake, str(inbox), warehouse=True, quarantine=True, archive=str(archive)
        ).awaitTermination()

    deliver("1.csv", DIRTY_BATCH)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(f"tillhouse.streaming.inbox.{step}", fail)
        run_stream()
    assert lake.raw.read().count() == 11 and not archive.exists()

    deliver("2.csv", SECOND_BATCH)
    deliver("3.csv", [])
    run_stream()
    assert (lake.raw.read().count(), lake.quarantine.read().count()) == (13, 7)
    assert collect_values(lake.fact_sales.read(), "sale_id") == [
        1,
        2,
        3,
        5,
        9,
        12,
        15,
        31,
    ]
    assert find_integrity_violations(Star.of(lake), lake.dim_date.read()).isEmpty()
    assert sorted(path.name for path in archive.glob("*/*")) == [
        "1.csv",
        "2.csv",
        "3.csv",
    ]


def test_polling_stream_ingests_file_with_old_mtime_and_always_cleans(
    lake, inbox, deliver
):
    deliver("new.csv", SECOND_BATCH)
    query = watch_inbox(lake, str(inbox), every=timedelta(seconds=0.2))
    try:
        query.processAllAvailable()
        staged_path = deliver("_old.csv", VALID_BATCH)
        os.utime(staged_path, (10**9, 10**9))
        os.rename(staged_path, inbox / "old.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_values(lake.raw.read(), "price") == ["100", "30", "400", "700"]


def test_backlog_is_processed_in_batches_of_whole_files(lake, inbox, deliver):
    for i in range(3):
        deliver(
            f"{i}.csv", [line(saleid=sale_id) for sale_id in range(10 * i, 10 * i + 10)]
        )
    query = watch_inbox(lake, str(inbox), portion_bytes=100)
    query.awaitTermination()
    assert collect_values(lake.raw.read().groupBy("inserted_at").count(), "count") == [
        10,
        10,
        10,
    ]
    assert sorted(map(int, collect_values(lake.raw.read(), "saleid"))) == list(
        range(30)
    )


def test_rejects_part_files_and_quarantines_first_line_of_headerless_file(
    lake, inbox, deliver, caplog
):
    (inbox / "source_file=big.csv").mkdir()
    deliver("source_file=big.csv/part-0.txt", [line(saleid=1), line(saleid=2)])
    watch_inbox(lake, str(inbox)).awaitTermination()
    assert "not loaded" in caplog.text and "part-0.txt" in caplog.text

    for name in ("source_file=big.csv/part-1.txt", "bare.csv"):
        (inbox / name).write_text(f"{line(saleid=3)}\n{line(saleid=4)}\n")
    watch_inbox(lake, str(inbox), quarantine=True).awaitTermination()
    assert (
        "part-1.txt" in caplog.text
        and "such as bare.csv, have an unusual header" in caplog.text
    )
    assert collect_rows(lake.raw.read(), "source_file", "saleid") == [("bare.csv", "4")]
    assert collect_rows(lake.quarantine.read(), "line_no", "outcome", "bad_line") == [
        (1, "header", line(saleid=3))
    ]


def test_small_batch_writes_only_affected_dimension_rows(
    spark, lake, inbox, deliver, tmp_path
):
    products = spark.range(5_000).selectExpr(
        "id AS product_id", "'Old' AS product_name"
    )
    lake.dim_product.replace(
        products.unionByName(lake.dim_product.read(), allowMissingColumns=True)
    )
    raw_rows(spark, {}).write.parquet(str(tmp_path / "raw"))
    live.maintain_products(
        lake, live.read_raw_stream(spark, str(tmp_path / "raw"))
    ).awaitTermination()
    deliver("one.csv", [line()])
    watch_inbox(lake, str(inbox), warehouse=True).awaitTermination()
    for table in (lake.dim_product, lake.live_products):
        assert [spark.read.parquet(folder).count() for folder in table.folders()] == [
            5_000,
            1,
        ]
        assert collect_rows(table.read().groupBy("product_name").count()) == [
            ("Kettle", 1),
            ("Old", 4_999),
        ]


def test_live_tables_stay_consistent_after_raw_table_compaction(lake, deliver):
    ingest_files(lake, deliver("1.csv", DIRTY_BATCH))
    live.refresh_live_tables(lake)
    ingest_files(lake, deliver("2.csv", SECOND_BATCH))
    lake.raw.compact()
    live.refresh_live_tables(lake)
    assert (
        sum(collect_values(lake.live_daily_revenue.read(), "revenue"))
        == 631 + 700 + 400
    )
    assert collect_rows(
        live.sale_copies(lake).filter("copies > 1"), "sale_id", "copies"
    ) == [(1, 2)]


def test_periodic_compaction_drops_superseded_rows(spark, lake, inbox, monkeypatch):
    monkeypatch.setattr(live, "_COMPACT_EVERY", 1)
    for _ in range(2):
        raw_rows(spark, {}).write.mode("append").parquet(str(inbox))
        live.track_sale_copies(
            lake, live.read_raw_stream(spark, str(inbox))
        ).awaitTermination()
    assert collect_rows(lake.live_sale_copies.read(), "sale_id", "copies") == [(1, 2)]


@pytest.mark.parametrize(
    ("job", "result", "expected"),
    [
        (
            live.maintain_daily_revenue,
            lambda lake: lake.live_daily_revenue.read(),
            [(date(2024, 1, 6), "Online", 3, 4, 300)],
        ),
        (
            live.maintain_products,
            lambda lake: lake.live_products.read(),
            [(101, "Newest", "Acme", "Kitchen", LATER, 1)],
        ),
        (
            live.track_sale_copies,
            live.sale_copies,
            [(1, 1, "late", MIDDLE, LATER, 2), (2, 2, None, MONDAY, MONDAY, 1)],
        ),
        (live.track_retailer_loads, live.delivery_periods, [(1, MONDAY, LATER, 3)]),
        (
            live.monitor_quality,
            lambda lake: lake.live_quality.read().filter("alert"),
            [(start, 1, 0, 1, 0, 1, True) for start in (TUESDAY, MIDDLE)],
        ),
    ],
)
def test_late_row_is_counted_once_when_batch_is_replayed(
    spark, lake, inbox, monkeypatch, job, result, expected
):
    def append_raw_rows(*overrides):
        raw_rows(spark, *overrides).write.mode("append").parquet(str(inbox))

    def run_stream():
        job(
            Lake(spark, lake.root), live.read_raw_stream(spark, str(inbox))
        ).awaitTermination()

    append_raw_rows({"inserted_at": LATER, "productname": "Newest"}, {})
    run_stream()
    append_raw_rows({"inserted_at": MIDDLE, "batch_id": "late", "quantity": "0"})
    original_create_text = files.create_text
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            files, "create_text", lambda *args: fail(original_create_text(*args))
        )
        run_stream()
    run_stream()
    assert collect_rows(result(lake)) == expected
