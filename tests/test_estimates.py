"""Check reports that have no exact SQL equivalent against exact or brute-force results."""

import random
import string
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from tests.support import (
    LARGE_DATA_CONF,
    connect_duckdb,
    fact_rows,
    raw_rows,
    collect_rows,
)
from tillhouse.analytics.identity import canonicalize_location_spellings
from tillhouse.analytics.prices import price_index
from tillhouse.operators.profiling import count_distinct_values, find_frequent_values
from tillhouse.queries import audits, identity, reports
from tillhouse.schemas import FIELDS
from tillhouse.session import settings


@pytest.fixture(params=["snapshot", "hostile_snapshot"])
def tables(request):
    return request.getfixturevalue(request.param)


def exact(tables, sql):
    return connect_duckdb(tables).sql(sql).fetchall()


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_counts_are_within_tolerance(spark, tables):
    counts = {
        name: exact(
            tables, f"SELECT count({name}), count(DISTINCT {name}) FROM raw_sales"
        )[0]
        for name in FIELDS
    }
    expected = [
        (name, row_count, approx_count(distinct))
        for name, (row_count, distinct) in sorted(counts.items())
    ]
    assert collect_rows(audits.approx_column_cardinality(spark, tables)) == expected


def test_sketches_count_empty_strings_but_not_nulls(spark):
    raw_df = raw_rows(spark, {"brand": None, "category": ""})
    assert collect_rows(count_distinct_values(raw_df, ["brand", "category"])) == [
        ("brand", 0, 0),
        ("category", 1, 1),
    ]
    assert collect_rows(find_frequent_values(raw_df, ["brand", "category"])) == [
        ("category", "", 1, 1)
    ]


def test_finds_all_frequent_keys(spark, tables):
    actual = collect_rows(audits.approx_frequent_keys(spark, tables))
    for column in ("productid", "retailerid", "location"):
        counts = dict(
            exact(
                tables,
                f"SELECT {column}, count(*) FROM raw_sales WHERE {column} IS NOT NULL GROUP BY 1",
            )
        )
        total = sum(counts.values())
        reported = {
            value: (count, row_count)
            for name, value, count, row_count in actual
            if name == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * total
        } <= reported.keys()
        for value, estimate in reported.items():
            assert counts[value] >= 0.008 * total
            assert estimate == (pytest.approx(counts[value], abs=0.002 * total), total)


def test_finds_frequent_keys_when_sketch_capacity_is_exceeded(spark):
    key_expr = "CASE WHEN id < 10000 THEN 'frequent' WHEN id < 17900 THEN 'rare' ELSE string(id) END AS key"
    actual = collect_rows(
        find_frequent_values(spark.range(1_000_000).selectExpr(key_expr), ["key"])
    )
    assert actual == [("key", "frequent", pytest.approx(10_000, abs=1000), 1_000_000)]


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, tables):
    amounts_sql = """SELECT category, channel_id, list_sort(list(total_amount))
        FROM wh_fact LEFT JOIN wh_product USING (product_id) GROUP BY ALL"""
    groups = {tuple(key): amounts for *key, amounts in exact(tables, amounts_sql)}
    actual = collect_rows(reports.approx_amount_quantiles(spark, tables))
    assert len(actual) == len(groups)
    for category, channel, count, *quantiles in actual:
        amounts, tolerance = groups[category, channel], 0.005 * count + 1
        assert count == len(amounts)
        for q, amount in zip((0.5, 0.9, 0.99), quantiles):
            assert amount in amounts
            assert (
                bisect_left(amounts, amount) + 1 - tolerance
                <= q * count
                <= bisect_right(amounts, amount) + tolerance
            )


def test_active_member_counts_are_within_tolerance_at_every_grain(spark, tables):
    counts = exact(
        tables,
        """SELECT channel_id, grain, date_trunc(grain, date_id)::DATE, count(*), count(DISTINCT product_id),
            count(DISTINCT retailer_id)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM wh_fact) GROUP BY ALL ORDER BY ALL""",
    )
    expected = [
        (*fields, approx_count(products), approx_count(retailers))
        for *fields, products, retailers in counts
    ]
    assert collect_rows(reports.approx_active_members(spark, tables)) == expected


def test_price_index_matches_full_least_squares_fit(spark, tables):
    sql = "SELECT product_id, date_trunc('month', date_id)::DATE, ln(unit_price) FROM wh_fact WHERE unit_price > 0"
    products, months, log_prices = map(np.array, zip(*exact(tables, sql)))
    unique_months, counts = np.unique(months, return_counts=True)
    design = np.hstack(
        [months[:, None] == unique_months[1:], products[:, None] == np.unique(products)]
    ).astype(float)
    effects = [0, *np.linalg.lstsq(design, log_prices)[0]]
    expected = list(
        zip(
            unique_months,
            counts,
            (pytest.approx(100 * np.exp(effect), rel=1e-9) for effect in effects),
        )
    )
    with settings(spark, LARGE_DATA_CONF):
        assert collect_rows(reports.monthly_price_index(spark, tables)) == expected


def test_price_index_covers_only_months_connected_by_shared_products(spark):
    sales = [
        (1, 1, 10),
        (1, 4, 20),
        (2, 4, 500),
        (2, 3, 750),
        (3, 2, 7),
        (3, 5, 9),
        (1, 2, 0),
        (1, 6, -1),
    ]
    facts = (
        {
            "product_id": product,
            "date_id": date(2024, month, 9),
            "unit_price": Decimal(price),
        }
        for product, month, price in sales
    )
    actual = [
        index for *_, index in collect_rows(price_index(fact_rows(spark, *facts)))
    ]
    assert actual == [100, None, pytest.approx(300), pytest.approx(200), None]


def brute_force_spelling_groups(locations):
    def normalize(location):
        return "".join(
            char.lower() if char.isascii() else char
            for char in location.strip(string.whitespace)
        )

    def is_fuzzy_match(a, b):
        if min(len(a), len(b)) < 5:
            return a == b
        prefix_len = next(
            (i for i, pair in enumerate(zip(a, b)) if pair[0] != pair[1]),
            min(len(a), len(b)),
        )
        a, b = a[prefix_len:], b[prefix_len:]
        return a[1:] in (b, b[1:]) or a == b[1:]

    counts = Counter(
        location for location in locations if location and normalize(location)
    )
    normalized = {name: normalize(name) for name in counts}
    groups = {name: {name} for name in counts}
    for a, b in combinations(counts, 2):
        if is_fuzzy_match(normalized[a], normalized[b]):
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    return sorted(
        (
            location,
            counts[location],
            min(group, key=lambda member: (-counts[member], member)),
            len(group),
        )
        for location, group in groups.items()
    )


def test_spelling_groups_match_brute_force(spark, tables):
    expected = brute_force_spelling_groups(
        location for (location,) in exact(tables, "SELECT location FROM raw_sales")
    )
    assert collect_rows(identity.location_spelling_groups(spark, tables)) == expected


def test_spelling_groups_handle_many_similar_and_very_long_names(spark):
    rng = random.Random(2)
    locations = [
        "".join(rng.choices("aAb😀:1\0", k=rng.randint(3, 7))) for _ in range(400)
    ]
    locations += ["x" * 2000 + suffix for suffix in ("ab", "ba", "abc")]
    result_df = canonicalize_location_spellings(
        raw_rows(spark, *({"location": location} for location in locations))
    )
    assert collect_rows(result_df) == brute_force_spelling_groups(locations)
