import uuid

import pytest

from tests.batches import DIRTY_BATCH, SECOND_BATCH, VALID_BATCH
from tests.support import (
    HEADER,
    MONDAY,
    TUESDAY,
    executed_plans,
    fact_rows,
    feed_rows,
    line,
    collect_rows,
    collect_values,
)
from tillhouse import (
    Cleaning,
    ingest_files,
    ingest_if_empty,
    ingest_with_account,
    run_daily_marts,
)
from tillhouse.plans.constraints import ConstraintError, validate_and_append
from tillhouse.plans.ingest import LoadStats, IngestReport
from tillhouse.plans.screening import deduplicate_within_files
from tillhouse.sources.snapshots import TABLES
from tillhouse.sources.tables import Table


def test_every_row_of_dirty_file_is_loaded_or_quarantined(lake, deliver):
    assert (
        ingest_files(
            lake, deliver("dirty.csv", [*DIRTY_BATCH, "cut,short"]), quarantine=True
        )
        == 11
    )

    rows = collect_rows(
        lake.raw.read(), "saleid", "location", "quantity", "price", "saledate"
    )
    rows_by_id = {row[0]: row[1:] for row in rows}
    assert sorted(map(int, rows_by_id)) == [1, 2, 3, 4, 5, 9, 10, 11, 12, 14, 15]
    assert rows_by_id["1"] == ("Berlin", "2", "100", "2024-01-06")
    assert rows_by_id["3"] == ("Unknown", "1", "50", "2024-03-01")
    assert rows_by_id["5"] == ("Berlin", "4", "200", "2024-03-03")
    assert rows_by_id["10"] == (None, "1", "50", "2024-03-08")
    assert rows_by_id["12"] == ("Paris", "8", "1", "2024-03-09")
    assert collect_rows(
        lake.quarantine.read(),
        "line_no",
        "outcome",
        "failed_rules",
        "kept_line_no",
        "bad_line",
    ) == [
        (6, "invalid", "quantity", None, None),
        (8, "duplicate", None, 2, None),
        (9, "invalid", "quantity", None, None),
        (10, "invalid", "price", None, None),
        (11, "invalid", "date", None, None),
        (16, "invalid", "price", None, None),
        (19, "invalid", "date,quantity,price", None, None),
        (20, "malformed", None, None, "cut,short"),
    ]


@pytest.mark.parametrize(
    ("cleaning", "expected"),
    [
        (Cleaning.IF_INVALID, (None, "100USD", "2024/01/05")),
        (Cleaning.ALWAYS, ("Unknown", "100", "2024-01-05")),
    ],
)
def test_valid_file_is_cleaned_only_on_request_regardless_of_other_files(
    lake, inbox, deliver, cleaning, expected
):
    deliver("valid.csv", [*VALID_BATCH, "a malformed line causes no cleaning"])
    deliver("dirty.csv", DIRTY_BATCH)
    ingest_files(lake, str(inbox), cleaning=cleaning)
    assert collect_rows(
        lake.raw.read().filter("saleid = '21'"), "location", "price", "saledate"
    ) == [expected]


def test_each_file_load_gets_new_batch_id_and_increasing_positions(
    lake, inbox, deliver
):
    deliver("b.csv", VALID_BATCH)
    reload_path = deliver("a.csv", SECOND_BATCH)
    ingest_files(lake, str(inbox), now=MONDAY)
    ingest_files(lake, reload_path, now=TUESDAY)

    rows = collect_rows(
        lake.raw.read(), "src_pos", "inserted_at", "source_file", "saleid"
    )
    assert [row[1:] for row in rows] == [
        (MONDAY, "a.csv", "1"),
        (MONDAY, "a.csv", "31"),
        (MONDAY, "b.csv", "21"),
        (MONDAY, "b.csv", "22"),
        (TUESDAY, "a.csv", "1"),
        (TUESDAY, "a.csv", "31"),
    ]
    batch_ids = collect_values(
        lake.raw.read().select("inserted_at", "source_file", "batch_id").distinct(),
        "batch_id",
    )
    assert len(batch_ids) == len({uuid.UUID(batch_id) for batch_id in batch_ids}) == 3


@pytest.mark.parametrize("by_header", [False, True])
def test_ingest_reports_drop_counts_and_writes_rows_once(
    spark, lake, deliver, by_header
):
    path = deliver("dirty.csv", [*DIRTY_BATCH, "cut,short", "cut,too"])
    with executed_plans(spark) as plans:
        stats = ingest_with_account(lake, path, by_header=by_header)
    assert stats == LoadStats(11, 2, 6, 1, {"date": 2, "quantity": 3, "price": 3})
    writes = [
        plan.rpartition("Execute InsertInto")[2]
        for plan in plans
        if "Execute InsertInto" in plan
    ]
    assert (
        len(
            [
                write
                for write in writes
                if "productname" in write or "line_text" in write
            ]
        )
        == 1
    )


@pytest.mark.parametrize(
    ("by_header", "expected"), [(False, ("100", "2")), (True, ("2", "100"))]
)
def test_swapped_columns_are_read_by_name_or_log_warning(
    lake, inbox, caplog, by_header, expected
):
    header = HEADER.replace("Quantity,Price", "Price,Quantity")
    (inbox / "swapped.csv").write_text(
        f"{header}\n{line(quantity=100, price=2)}\ncut\n"
    )
    run = run_daily_marts(lake, str(inbox), by_header=by_header, quarantine=True)
    assert collect_rows(lake.raw.read(), "quantity", "price") == [expected]
    assert ("such as swapped.csv, have an unusual header" in caplog.text) != by_header
    assert run.ingest.account == LoadStats(loaded=1, malformed=1)
    assert (
        collect_values(lake.quarantine.read(), "outcome")
        == ["header", "malformed"][by_header:]
    )


def test_file_without_valid_rows_appends_nothing(lake, deliver):
    path = deliver("bad.csv", [line(quantity=0)])
    assert ingest_files(lake, path) == 0 and lake.raw.exists()
    version = lake.raw.version()
    assert ingest_files(lake, path) == 0 and lake.raw.version() == version


def test_ingest_if_empty_skips_populated_table(lake, deliver):
    empty_path = deliver("empty.csv", [])
    valid_path = deliver("valid.csv", VALID_BATCH)
    reports = [
        ingest_if_empty(lake, path) for path in (empty_path, valid_path, valid_path)
    ]
    assert reports == [
        IngestReport(0, 0, 0),
        IngestReport(0, 2, 2),
        IngestReport(2, 0, 2),
    ]
    assert [report.status for report in reports] == [
        "nothing_loaded",
        "loaded",
        "already_present",
    ]


def test_ingest_if_empty_logs_and_reraises_errors(lake, inbox, caplog):
    with pytest.raises(FileNotFoundError):
        ingest_if_empty(lake, str(inbox / "absent.csv"))
    assert "could not ingest" in caplog.text and not lake.raw.exists()


def test_strict_ingest_rejects_entire_load_on_constraint_violation(
    spark, lake, deliver
):
    lake.fact_sales.append(fact_rows(spark, {"sale_id": 3}))
    assert ingest_files(lake, deliver("good.csv", [line()]), strict=True) == 1
    with pytest.raises(ConstraintError) as exc_info:
        ingest_files(
            lake,
            deliver("bad.csv", [line(saleid=2), line(saleid="03", brand="b" * 101)]),
            strict=True,
        )
    violations = collect_rows(exc_info.value.violations.drop("source_file"))
    assert violations == [(3, "brand", "max_length"), (3, "saleid", "primary_key")]
    assert lake.raw.read().count() == 1


def test_validate_and_append_writes_only_valid_batches(spark, tmp_path):
    table = Table(spark, str(tmp_path), TABLES["feed_rows"])
    facts_df = fact_rows(spark)
    validate_and_append(table, feed_rows(spark, {"brand": None}), facts_df)
    with pytest.raises(ConstraintError):
        validate_and_append(table, feed_rows(spark, {}, {"channel": None}), facts_df)
    assert table.read().count() == 1


def test_deduplicates_by_custom_keys(spark):
    df = feed_rows(spark, {}, {}, {"productid": "102"})
    assert collect_rows(
        deduplicate_within_files(df, ["productid"]), "saleid", "duplicates_removed"
    ) == [("1", 1), ("3", 0)]
