"""Test audited loads, batch rollbacks and location merges, including recovery from partial failures."""

import pytest

from tests.batches import DIRTY_BATCH
from tests.support import (
    HEADER,
    fact_rows,
    fail,
    line,
    collect_rows,
    collect_values,
)
from tillhouse import run_audited_load
from tillhouse.plans import audited
from tillhouse.plans.repairs import merge_locations, roll_back_batches
from tillhouse.quality.upkeep import find_integrity_violations
from tillhouse.sources import files


def inject_publish_failure(patch, table):
    original_create_text = files.create_text

    def create_text_or_fail(spark, path, text):
        return (
            fail()
            if path.startswith(table.path)
            else original_create_text(spark, path, text)
        )

    patch.setattr(files, "create_text", create_text_or_fail)


def test_audited_load_counts_every_line_exactly_once(
    spark, lake, inbox, deliver, monkeypatch, caplog
):
    lake.fact_sales.append(fact_rows(spark, {"sale_id": 2}))
    deliver("a.csv", [*DIRTY_BATCH, "cut,short"])
    reordered_csv = [
        HEADER.replace("Quantity,Price", "Price,Quantity"),
        line(saleid=40, quantity=100, price=2),
        line(),
    ]
    (inbox / "b.csv").write_text("\n".join(reordered_csv))
    (inbox / "c.csv").write_text(f"{HEADER},Note\n{line(saleid=41)},x\n")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(audited, "_arrivals", fail)
        run_audited_load(lake, str(inbox))

    assert collect_rows(run_audited_load(lake, str(inbox))) == [
        ("a.csv", "accepted", 19, 1, 6, 2, 3, 3, 1, 11, 1, 6, 4),
        ("b.csv", "accepted", 2, 0, 0, 0, 0, 0, 0, 2, 0, 1, 1),
        ("c.csv", "refused", 1, *[0] * 10),
    ]
    assert "c.csv is refused" in caplog.text
    assert collect_rows(
        lake.fact_sales.read().filter("sale_id = 40"), "quantity", "total_amount"
    ) == [(2, 100)]

    deliver("c.csv", [line(saleid=41)])
    assert collect_values(run_audited_load(lake, str(inbox)), "inserted") == [1, 1, 6]
    assert [
        table.read().count() for table in (lake.raw, lake.quarantine, lake.fact_sales)
    ] == [14, 8, 9]
