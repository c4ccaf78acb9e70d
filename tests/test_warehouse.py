from datetime import date
from decimal import Decimal

import pytest

from tests.batches import SECOND_BATCH
from tests.support import (
    MONDAY,
    TUESDAY,
    fact_rows,
    fail,
    raw_rows,
    collect_rows,
    collect_values,
)
from tillhouse import Calendar, ingest_files, run_daily_warehouse
from tillhouse.plans import dimensions
from tillhouse.plans.repairs import apply_corrections, undo_reloads
from tillhouse.quality.losses import find_skipped_rows
from tillhouse.quality.upkeep import find_integrity_violations
from tillhouse.sources.snapshots import load


def collect_warehouse_tables(lake):
    return {
        name: collect_rows(table.read())
        for name, table in lake.layer("warehouse").items()
    }


def test_upsert_overwrites_with_nulls_and_preserves_unmatched_rows(spark, lake):
    dimensions.upsert_products(lake, raw_rows(spark, {}, {"productid": "102"}), MONDAY)
    latest_record = {"productid": "+101", "brand": None, "inserted_at": TUESDAY}
    dimensions.upsert_products(
        lake, raw_rows(spark, latest_record, {"brand": "Earlier"}), TUESDAY
    )
    assert collect_rows(lake.dim_product.read()) == [
        (101, "Kettle", None, "Kitchen", MONDAY, TUESDAY),
        (102, "Kettle", "Acme", "Kitchen", MONDAY, MONDAY),
    ]


def test_fill_calendar_inserts_only_missing_dates(lake):
    dimensions.fill_calendar(
        lake, Calendar(date(2023, 12, 31), date(2024, 1, 1)), MONDAY
    )
    dimensions.fill_calendar(lake, Calendar(), TUESDAY)
    version = lake.dim_date.version()
    days = collect_rows(lake.dim_date.read())
    assert days[:3] == [
        (date(2023, 12, 31), 31, 12, 2023, 4, 6, "Sunday", "December", True, MONDAY),
        (date(2024, 1, 1), 1, 1, 2024, 1, 0, "Monday", "January", False, MONDAY),
        (date(2024, 1, 2), 2, 1, 2024, 1, 1, "Tuesday", "January", False, TUESDAY),
    ]
    assert (len(days), sum(day[8] for day in days)) == (732, 209)
    dimensions.fill_calendar(lake, Calendar(), TUESDAY)
    assert lake.dim_date.version() == version


def test_calendar_rejects_end_before_start():
    with pytest.raises(ValueError):
        Calendar(date(2025, 1, 2), date(2025, 1, 1))


def test_latest_valid_correction_moves_fact_across_partitions_and_is_idempotent(
    spark, lake
):
    lake.fact_sales.append(fact_rows(spark, {}, {}))
    corrections = [
        {"price": "1"},
        {"quantity": "3", "saledate": "2025/2/1", "productid": "7"},
        {"price": "free"},
    ]
    raw = raw_rows(
        spark,
        *({"saleid": "1", **correction} for correction in corrections),
        {"saleid": "9"}
    )

    assert collect_rows(apply_corrections(lake, raw)) == [(1,)]
    corrected_df = lake.fact_sales.read_between(date(2025, 2, 1))
    assert collect_rows(corrected_df) == [
        (1, 101, 1, 1, 1, date(2025, 2, 1), 3, Decimal("33.33"), 100, MONDAY)
    ]
    assert collect_values(lake.fact_sales.read(), "sale_id") == [1, 2]
    version = lake.fact_sales.version()
    assert (
        apply_corrections(lake, raw).isEmpty() and lake.fact_sales.version() == version
    )


def test_undo_reloads_keeps_first_loads_and_recovers_from_failure(
    spark, lake, deliver, monkeypatch
):
    path = deliver("second.csv", SECOND_BATCH)
    lake.raw.append(raw_rows(spark, {"source_file": "second.csv"}))
    ingest_files(lake, path, now=MONDAY)
    rows_before_reload = collect_rows(lake.raw.read())
    ingest_files(lake, path, now=TUESDAY)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr("tillhouse.sources.files.create_text", fail)
        undo_reloads(lake)
    assert lake.raw.read().count() == 5

    assert collect_rows(undo_reloads(lake), "source_file", "rows_deleted") == [
        ("second.csv", 2)
    ]
    assert collect_rows(lake.raw.read()) == rows_before_reload
    assert undo_reloads(lake).isEmpty()


def test_rejects_archive_path_inside_inbox(lake, inbox):
    with pytest.raises(ValueError):
        run_daily_warehouse(lake, str(inbox), str(inbox / "done"))
