"""End-to-end query tests on small synthetic edge cases, with manually calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    HEADER,
    MONDAY,
    TUESDAY,
    fact_rows,
    feed_rows,
    raw_rows,
    collect_rows,
    write_snapshot,
)
from tillhouse.cli import get_snapshot_queries

WEDNESDAY = TUESDAY + timedelta(days=1)
JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))
KITCHEN_PRODUCTS = [(101, "Kettle", "Acme", "Kitchen")]
DIMENSION_ROWS = {
    "wh_retailer": [(1, "North")],
    "wh_location": [(1, "Berlin")],
    "wh_channel": [(1, "Online")],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs and collects a snapshot query. Fact, raw and feed rows override valid defaults."""

    def run_query(name, *columns, facts=(), raw=(), feed=(), **tables):
        table_specs = {
            "wh_fact": (fact_rows, facts),
            "raw_sales": (raw_rows, raw),
            "feed_rows": (feed_rows, feed),
        }
        tables |= {
            table: build_df(spark, *rows).toArrow().to_pylist()
            for table, (build_df, rows) in table_specs.items()
            if rows
        }
        return collect_rows(
            get_snapshot_queries()[name](spark, write_snapshot(tmp_path, **tables)),
            *columns,
        )

    return run_query


def make_sale(amount, sale_date=JANUARY, **overrides):
    return {"total_amount": Decimal(amount), "date_id": sale_date, **overrides}


def test_revenue_calendar_rollup(run):
    sunday = date(2024, 3, 31)
    assert run(
        "revenue_calendar_rollup",
        facts=[make_sale(10, sunday, quantity=2), make_sale(-3, APRIL)],
    ) == [
        ("day", sunday, 1, 2, 10, 10),
        ("day", APRIL, 1, 1, -3, 0),
        ("month", MARCH, 1, 2, 10, 10),
        ("month", APRIL, 1, 1, -3, 0),
        ("quarter", JANUARY, 1, 2, 10, 10),
        ("quarter", APRIL, 1, 1, -3, 0),
        ("total", None, 2, 3, 7, 10),
        ("year", JANUARY, 2, 3, 7, 10),
    ]


def test_revenue_cube_distinguishes_null_category_from_subtotal(run):
    actual = run(
        "revenue_cube",
        facts=[make_sale(10), make_sale(5, product_id=9)],
        wh_product=KITCHEN_PRODUCTS,
        **DIMENSION_ROWS,
    )
    categories = [(False, "Kitchen", 1, 10), (False, None, 1, 5), (True, None, 2, 15)]
    assert len(actual) == 12 and set(actual) == {
        (
            is_subtotal,
            channel is None,
            location is None,
            category,
            channel,
            location,
            count,
            revenue,
            1,
        )
        for is_subtotal, category, count, revenue in categories
        for channel in ("Online", None)
        for location in ("Berlin", None)
    }


def test_revenue_bridge(run):
    prior_sales = [
        make_sale(10, product_id=1, quantity=3),
        make_sale(100, product_id=2),
        make_sale(7, product_id=3),
    ]
    current_sales = [(12, 1, 2), (330, 2, 3), (5, 4, 1)]
    current_sales = [
        make_sale(amount, date(2025, 1, 9), product_id=product, quantity=units)
        for amount, product, units in current_sales
    ]
    effects = (Decimal("27.50"), Decimal("169.17"), Decimal("35.33"), 5, -7)
    assert run("revenue_bridge", facts=prior_sales + current_sales) == [
        (date(2025, 1, 1), None, 117, 347, *effects)
    ]


def test_top_products_by_category_breaks_fifth_place_tie_by_id(run):
    facts = [
        make_sale(amount, product_id=product)
        for product, amount in enumerate([1, 9, 1, 8, 7, 6], 1)
    ] + [make_sale(-1)]
    actual = run(
        "top_products_by_category",
        "category",
        "rank_no",
        "product_id",
        facts=facts,
        wh_product=KITCHEN_PRODUCTS,
    )
    assert actual == [
        ("Kitchen", 1, 101),
        *((None, rank, product) for rank, product in enumerate([2, 4, 5, 6, 1], 1)),
    ]


def test_retailer_monthly_growth_includes_months_without_sales(run):
    actual = run(
        "retailer_monthly_growth",
        facts=[make_sale(10), make_sale(15, FEBRUARY), make_sale(4, date(2025, 1, 31))],
    )
    assert [row[2:] for row in actual] == [
        (10, None, None, None),
        (15, 10, None, 0.5),
        (0, 15, None, -1),
        *[(0, 0, None, None)] * 9,
        (4, 0, 10, None),
    ]


def test_product_rolling_revenue_uses_calendar_day_windows(run):
    facts = [
        make_sale(2**n, date(2024, 12, 25) + timedelta(days))
        for n, days in enumerate([0, 6, 7, 27, 28])
    ]
    actual = [row[2:] for row in run("product_rolling_revenue", facts=facts)]
    assert actual == [
        (1, 1, 1, 1),
        (2, 3, 3, 3),
        (4, 6, 7, 4),
        (8, 8, 15, 12),
        (16, 24, 30, 28),
    ]


def test_product_abc_classes_change_at_exactly_80_and_95_percent(run):
    facts = [
        make_sale(amount, product_id=product)
        for product, amount in enumerate([15, 80, 5, 0, -4])
    ]
    assert run("product_abc_classes", facts=facts) == [
        (0, 15, 2, 0.95, "B"),
        (1, 80, 1, 0.8, "A"),
        (2, 5, 3, 1, "C"),
    ]


def test_retailer_silent_spells_requires_14_inactive_days(run):
    facts = [make_sale(1, date(2024, 1, day)) for day in (1, 15, 30)] + [
        make_sale(0, date(2024, 1, 16), retailer_id=2)
    ]
    assert run("retailer_silent_spells", facts=facts) == [
        (1, date(2024, 1, 16), date(2024, 1, 29), 14, False),
        (2, date(2024, 1, 17), date(2024, 1, 30), 14, True),
    ]


def test_unit_price_outliers_differ_from_median_by_more_than_3x(run):
    prices = ["0.99", 1, 3, 3, 3, 4, 4, 4, 9, "9.01", 0]
    facts = [{"unit_price": Decimal(price)} for price in prices]
    facts += [{**fact, "product_id": 7} for fact in facts[1:]]
    actual = run("unit_price_outliers", facts=facts)
    assert actual == [
        (1, 101, Decimal("0.99"), 3, "low"),
        (10, 101, Decimal("9.01"), 3, "high"),
    ]


def test_price_elasticity(run):
    facts = [
        {"unit_price": Decimal(1), "quantity": 4},
        {"unit_price": Decimal(2)},
        {"quantity": 0},
        {"product_id": 7},
    ]
    actual = run("price_elasticity", facts=facts, wh_product=KITCHEN_PRODUCTS)
    assert actual == [("Kitchen", 2, 1, pytest.approx(-2)), (None, 1, 1, None)]


def test_pending_sales_sorts_ids_lexicographically(run):
    raw = [{"saleid": sale_id} for sale_id in ("2", None, "007", "10", "2")]
    actual = run("pending_sales", raw=raw, facts=[{"sale_id": 7}])
    assert actual == [(1, "2", 2, 4), (2, None, 4, 4), (4, "10", 1, 4), (5, "2", 3, 4)]


def test_staging_drop_report_uses_first_drop_reason(run):
    raw = [
        {},
        {"quantity": "0"},
        {"saleid": "x", "price": "1.5"},
        {"price": "-5"},
        {"price": "x"},
        {"channel": None},
    ]
    actual = run(
        "staging_drop_report",
        "outcome",
        "row_count",
        "amount",
        raw=[*raw, {"saledate": "2024/1/5"}],
    )
    assert actual == [
        ("channel", 1, 100),
        ("date", 1, 100),
        ("kept", 2, 200),
        ("price", 1, 0),
        ("price_format", 1, -5),
        ("sale_id", 1, Decimal("1.5")),
    ]


def test_reconcile_warehouse_mart(run):
    raw = [
        {},
        {"price": "1.5"},
        {"location": None},
        {},
        {"saleid": "4"},
        {"price": "7.0"},
        {"saleid": "6"},
    ]
    assert run("reconcile_warehouse_mart", raw=raw) == [
        (2, "warehouse_only", Decimal("1.5"), 0, None),
        (3, "mart_only", None, 1, 100),
        (4, "mart_repeated", 100, 2, 200),
        (6, "values_differ", 7, 1, 100),
    ]


def test_raw_batch_ledger_attributes_sale_to_first_load(run):
    later_batch = {"batch_id": "b", "source_file": "b.csv", "inserted_at": TUESDAY}
    raw = [
        later_batch,
        {**later_batch, "saledate": "2024/3/1"},
        {**later_batch, "saleid": "02"},
        {"saleid": "1", "saledate": "x"},
    ]
    assert run("raw_batch_ledger", raw=raw) == [
        ("b", "b.csv", TUESDAY, 3, 2, 1, date(2024, 1, 6), MARCH),
        (None, None, MONDAY, 1, 1, 1, None, None),
    ]


def test_replayed_batches_compares_rows_as_multisets(run):
    batches = {"a": "121", "b": "112", "c": "122", "d": "211", None: "112"}
    raw = [
        {
            "batch_id": batch_id,
            "saleid": sale_id,
            "inserted_at": TUESDAY if batch_id == "a" else MONDAY,
        }
        for batch_id, sale_ids in batches.items()
        for sale_id in sale_ids
    ]
    assert run("replayed_batches", raw=raw) == [("a", "b", 3), ("d", "b", 3)]


def test_resent_sale_changes_ignores_formatting_differences(run):
    reformatted = {"saleid": "01", "price": "100USD", "saledate": "2024/1/6"}
    raw = [{}, reformatted, {"saleid": "1", "price": "90", "channel": None}]
    actual = run("resent_sale_changes", raw=raw)
    assert actual == [
        (1, 3, 2, "channel", "Online", None),
        (1, 3, 2, "price", "100USD", "90"),
    ]


def test_late_arrival_report_buckets_by_lag(run):
    raw = [
        {"saledate": str(MONDAY.date() - timedelta(lag))}
        for lag in (-1, 0, 1, 2, 7, 8, 30, 31)
    ]
    assert [
        row[1:]
        for row in run(
            "late_arrival_report", raw=[*raw, {"saledate": None, "price": None}]
        )
    ] == [
        ("future", 1, 100, -1),
        ("month", 2, 200, 30),
        ("older", 1, 100, 31),
        ("prompt", 2, 200, 1),
        ("undated", 1, 0, None),
        ("week", 2, 200, 7),
    ]


def test_csv_header_check(run):
    invalid_header = HEADER.replace("Price", "price").replace("Brand,", "") + ",x,x"
    lines = [
        ("a", 1, HEADER),
        ("a", 2, " "),
        ("a", 3, "1"),
        ("b", 5, invalid_header),
        ("c", 1, f"Date,{HEADER[:-5]}"),
    ]
    actual = run("csv_header_check", inbox_lines=lines)
    assert actual == [
        ("a", True, "", "", 1),
        ("b", False, "Brand,Price", "price,x,x", 0),
        ("c", False, "", "", 0),
    ]


def test_violation_report_limits_examples_to_ten_and_counts_all(run):
    actual = run(
        "violation_report",
        feed=[{"price": None, "quantity": "0"}, {}, *[{"quantity": "+5"}] * 11],
    )
    assert [row[1:] for row in actual] == [
        ("price", 1, 2, None, 1),
        ("quantity", 1, 2, "0", 12),
        *(("quantity", n, n + 2, "+5", 12) for n in range(2, 11)),
    ]


def test_feed_preview(run):
    feed = [*({"line_no": 50 - n} for n in range(11)), {"source_file": "b.csv"}]
    actual = run(
        "feed_preview", "source_file", "row_no", "line_no", "saleid", feed=feed
    )
    assert actual == [
        *(("a.csv", n, 39 + n, str(12 - n)) for n in range(1, 11)),
        ("b.csv", 1, 13, "12"),
    ]


def test_profile_missing(run):
    actual = run(
        "profile_missing",
        feed=[{"brand": brand} for brand in (None, " ", " ", "", "  ")],
    )
    assert len(actual) == 12 and [
        row[1:] for row in actual if row[2:] != (5, 0, 0)
    ] == [("brand", 5, 1, 2)]


def test_profile_types(run):
    feed = [
        {"brand": None, "quantity": " +5"},
        {"brand": None, "price": "nan", "saleid": "9" * 19},
    ]
    actual = {row[1]: row[2:] for row in run("profile_types", feed=feed)}
    assert [actual[name] for name in ("quantity", "saleid", "price", "brand")] == [
        (2, 0, 0, "bigint"),
        (1, 1, 0, "double"),
        (1, 0, 1, "string"),
        (0, 0, 0, "double"),
    ]


def test_profile_suspect_rows(run):
    feed = [
        {"productid": " ", "price": " 7"},
        {"productid": "  ", "price": None},
        {"price": ""},
    ]
    actual = run("profile_suspect_rows", "finding", "line_no", feed=feed)
    assert actual == [
        ("blank_product", 2),
        ("non_numeric_price", 2),
        ("non_numeric_price", 4),
    ]


def test_retailer_quality_scorecard(run):
    feed = [
        {},
        {"price": "USD 5"},
        {"retailerid": "+1", "quantity": "0", "source_file": "b"},
        {},
        {"retailerid": "R1"},
    ]
    assert run("retailer_quality_scorecard", feed=feed) == [
        (1, 4, 2, 2, 1, 1, 0.25),
        (None, 1, 1, 0, 0, 0, 0),
    ]


def test_check_unique(run):
    raw = [
        {"saleid": "7"},
        {"saleid": "007"},
        {"saleid": "7", "channel": None},
        {},
        {"saleid": "4", "price": "1.5"},
    ]
    assert run("check_unique", raw=raw) == [("fact_sales", 7, 2), ("stg_sales", 7, 3)]


def test_check_not_null(run):
    raw = [
        {},
        {"quantity": "0"},
        {"quantity": "-1", "channel": None},
        {"quantity": None},
    ]
    assert run("check_not_null", "model", "column_name", "src_pos", raw=raw) == [
        ("fact_sales", "quantity", 2),
        ("fact_sales", "unit_price", 2),
        ("stg_sales", "quantity", 2),
        ("stg_sales", "quantity", 3),
    ]


def test_check_positive_allows_nulls(run):
    assert run(
        "check_positive",
        raw=[{"quantity": "0"}, {"price": "0"}],
        facts=[make_sale("-0.01"), make_sale("0.01")],
    ) == [
        ("fact_sales", "total_amount", 2, 0),
        ("fact_sales", "unit_price", 2, 0),
        ("stg_sales", "price", 2, 0),
        ("wh_fact", "total_amount", 1, Decimal("-0.01")),
    ]


def test_check_relationships(run):
    raw = [
        {"channel": None},
        {"productid": "007", "location": None},
        {"retailerid": "2", "channel": "online"},
    ]
    assert run(
        "check_relationships", raw=raw, wh_product=KITCHEN_PRODUCTS, **DIMENSION_ROWS
    ) == [
        ("channel", 3, 3, "online"),
        ("location", 2, 2, "Unknown"),
        ("product_id", 2, 2, "7"),
        ("retailer_id", 3, 3, "2"),
    ]


def test_calendar_backfill_adds_only_sales_skipped_by_initial_load(run):
    sale_dates = [
        (1, "2023-01-01"),
        (1, "2023-01-02"),
        (2, "2023-05-05"),
        (2, "2024-05-05"),
        (3, "2027-01-01"),
    ]
    raw = [
        {"saleid": str(sale_id), "saledate": sale_date}
        for sale_id, sale_date in [*sale_dates, (4, "2026-12-31")]
    ]
    assert run("calendar_backfill", "sale_id", "date_id", raw=raw) == [
        (1, date(2023, 1, 1)),
        (4, date(2026, 12, 31)),
    ]


def test_warehouse_merge_locations(run):
    raw = [
        {"saleid": str(10 + n), "location": name}
        for n, name in enumerate(["Berlin", "Berlim", "Berlim", "Paris"])
    ]
    assert run(
        "warehouse_merge_locations",
        raw=raw,
        facts=[make_sale(-5), make_sale(1, location_id=None)],
        **DIMENSION_ROWS,
    ) == [
        (1, "Berlin", 2, 2, 0, 0),
        (2, "Berlim", 2, 2, 4, 295),
        (3, "Paris", 3, 1, 1, 100),
    ]


def test_product_history_creates_version_on_each_change(run):
    changes = [
        (MONDAY, "Lost"),
        (MONDAY, "Acme"),
        (MONDAY + timedelta(hours=1), "Acme"),
        (TUESDAY, None),
    ]
    raw = [
        {"inserted_at": inserted_at, "brand": brand}
        for inserted_at, brand in [*changes, (WEDNESDAY, "Acme")]
    ]
    assert run(
        "product_history",
        "version_no",
        "brand",
        "valid_from",
        "valid_to",
        "is_current",
        raw=raw,
    ) == [
        (1, "Acme", MONDAY, TUESDAY, False),
        (2, None, TUESDAY, WEDNESDAY, False),
        (3, "Acme", WEDNESDAY, None, True),
    ]


def test_sales_as_of_version_excludes_version_starting_at_next_midnight(run):
    first_load = {"inserted_at": TUESDAY - timedelta(microseconds=1)}
    second_load = {"inserted_at": TUESDAY, "brand": "New"}
    raw = [
        {**load, "saledate": f"2025-03-0{day}"}
        for load, day in [(first_load, 2), (second_load, 3), (first_load, 4)]
    ]
    actual = run("sales_as_of_version", "sale_id", "version_no", "brand", raw=raw)
    assert actual == [(1, None, None), (2, 1, "Acme"), (3, 2, "New")]


def test_product_attribute_conflicts(run):
    raw = [
        {},
        {"productid": "0101", "inserted_at": TUESDAY},
        {"brand": None},
        {"productid": "7"},
    ]
    assert run("product_attribute_conflicts", raw=raw) == [
        (101, "Kettle", "Acme", "Kitchen", 2, MONDAY, TUESDAY, 2),
        (101, "Kettle", None, "Kitchen", 1, MONDAY, MONDAY, 2),
    ]


def test_product_identity_groups_matches_transitively_and_ignores_blank_brands(run):
    listings = [
        ("3", "A", "x"),
        ("2", "A", "x"),
        ("2", "B", "x"),
        ("1", "B", "x"),
        ("4", "A", " "),
        ("5", "A", " "),
    ]
    raw = [
        dict(zip(("productid", "productname", "brand"), listing))
        for listing in listings
    ]
    assert run("product_identity_groups", raw=raw) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
    ]


def test_retailer_group_revenue(run):
    retailers = [("2", " NORTH"), ("2", "Hub"), ("3", "hub"), ("4", ""), ("5", "")]
    raw = [
        {"retailerid": retailer_id, "retailername": name}
        for retailer_id, name in retailers
    ]
    facts = [make_sale(10), make_sale(5, retailer_id=3), make_sale(99, retailer_id=9)]
    assert run("retailer_group_revenue", raw=raw, facts=facts, **DIMENSION_ROWS) == [
        (1, 3, 2, 15),
        (4, 1, 0, 0),
        (5, 1, 0, 0),
    ]


def test_dormant_members(run):
    facts = [
        make_sale(1, date(2025, 3, 31)),
        make_sale(1, date(2025, 4, 1), product_id=102),
    ]
    actual = run(
        "dormant_members",
        facts=facts,
        wh_product=[*KITCHEN_PRODUCTS, (102, "Lamp"), (103, "Desk")],
        **DIMENSION_ROWS,
    )
    assert actual == [
        ("product_id", 101, "Kettle", 1, date(2025, 3, 31)),
        ("product_id", 103, "Desk", 0, None),
    ]


def test_sale_number_gaps_distinguishes_gaps_from_series_breaks(run):
    raw = [{"saleid": sale_id} for sale_id in ("66", "x", "068", "5000000")]
    actual = run("sale_number_gaps", raw=raw, facts=[{"sale_id": 61}, {"sale_id": 62}])
    assert actual == [
        (63, 65, 3, "gap"),
        (67, 67, 1, "gap"),
        (69, 4_999_999, 4_999_931, "series_break"),
    ]


def test_outstanding_rejects_includes_rows_with_unparseable_ids(run):
    invalid_rows = [
        {"saleid": sale_id, "quantity": "0"}
        for sale_id in ("1", "01", "2", "3", "S-4", "S-4", None)
    ]
    feed = [*invalid_rows, {"saleid": "2"}, {"saleid": None}]
    actual = run(
        "outstanding_rejects",
        "line_no",
        "sale_id",
        "saleid",
        "attempts",
        feed=feed,
        facts=[{"sale_id": 3}],
    )
    assert actual == [
        (3, 1, "01", 2),
        (6, None, "S-4", 1),
        (7, None, "S-4", 1),
        (8, None, None, 1),
    ]
