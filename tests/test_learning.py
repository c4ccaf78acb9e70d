"""Test model accuracy on held-out data and invariance to inputs that must not affect predictions."""

import math
import random
import statistics
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.support import (
    LARGE_DATA_CONF,
    MONDAY,
    connect_duckdb,
    fact_rows,
    make_df,
    raw_rows,
    collect_rows,
)
from tillhouse.learning import segments
from tillhouse.learning.amounts import estimate_amounts
from tillhouse.learning.batches import score_batches
from tillhouse.learning.categories import evaluate_categories
from tillhouse.learning.forecast import forecast_sales
from tillhouse.learning.matching import match_products
from tillhouse.queries import predictions
from tillhouse.queries.predictions import FORECAST_START
from tillhouse.schemas import DIM_PRODUCT
from tillhouse.session import settings
from tillhouse.sources.snapshots import load, load_star

FACT_PRODUCT_JOIN = "wh_fact LEFT JOIN wh_product USING (product_id)"


def products(spark, *rows):
    return make_df(spark, DIM_PRODUCT, rows)


def test_category_model_beats_majority_baseline_without_label_leakage(spark, snapshot):
    actual = collect_rows(predictions.learn_product_category(spark, snapshot))
    majority_class = statistics.mode(
        label for _, split, label, _ in actual if split == "train"
    )
    test_pairs = [
        (label, predicted) for _, split, label, predicted in actual if split == "test"
    ]
    gain = statistics.mean(
        (label == predicted) - (label == majority_class)
        for label, predicted in test_pairs
    )
    assert len(test_pairs) >= 50 and gain >= 0.25

    relabelled = when(col("product_id") % 5 == 0, "Decoy").otherwise(col("category"))
    rerun_df = evaluate_categories(
        load(spark, snapshot, "wh_product")
        .withColumn("category", relabelled)
        .repartition(5)
    )
    assert [row[-1] for row in collect_rows(rerun_df)] == [row[-1] for row in actual]


def test_product_without_features_falls_back_to_majority_class(spark):
    train_rows = [
        (1, "Pan", None, "Kitchen"),
        (2, "Pot", "Acme", "Kitchen"),
        (3, "Lamp", "Lumo", "Home"),
    ]
    result_df = evaluate_categories(
        products(
            spark, *train_rows, (4, "", None, None), (5, "LAMP XY-1", " lumo", "Garden")
        )
    )
    assert collect_rows(result_df)[3:] == [
        (4, "unlabelled", None, "Kitchen"),
        (5, "test", "Garden", "Home"),
    ]
    assert collect_rows(
        evaluate_categories(products(spark, (5, "Pan", None, "Kitchen")))
    ) == [(5, "test", "Kitchen", None)]


def test_amount_estimates_beat_median_baseline_and_ignore_raw_prices(spark, snapshot):
    actual = collect_rows(predictions.learn_missing_price(spark, snapshot))
    [(median_price,)] = (
        connect_duckdb(snapshot)
        .sql("SELECT median(unit_price) FROM wh_fact WHERE unit_price > 0")
        .fetchall()
    )
    priced = [row for row in actual if row[2] and row[2] > 0]
    error = statistics.median(
        abs(estimate / float(stated) - 1) for _, _, stated, estimate in priced
    )
    assert (
        error
        <= statistics.median(
            abs(quantity * median_price / stated - 1)
            for _, quantity, stated, _ in priced
        )
        / 2
    )

    star = load_star(spark, snapshot)
    raw_df = load(spark, snapshot, "raw_sales").withColumn("price", lit("1"))
    rerun_df = estimate_amounts(raw_df, star.facts.repartition(5), star.products)
    assert [row[-1] for row in collect_rows(rerun_df)] == [row[-1] for row in actual]


def test_amount_estimates_fall_back_from_id_to_name_to_global_price(spark):
    kettle = {"sale_id": 90, "unit_price": Decimal(10)}
    desk = {"product_id": 102, "unit_price": Decimal(1000)}
    facts_df = fact_rows(spark, kettle, desk)
    products_df = products(spark, (101, "Kettle"), (102, "Desk"))
    unknown = {"productid": None, "productname": None, "saledate": "9999-12-31"}
    raw_df = raw_rows(
        spark,
        {},
        {},
        {"productid": "x", "productname": " DESK", "price": None},
        unknown,
        {"quantity": "0"},
    )
    actual = collect_rows(
        estimate_amounts(raw_df, facts_df, products_df), "src_pos", "estimated_amount"
    )
    assert actual == [
        (1, pytest.approx(20)),
        (3, pytest.approx(2000)),
        (4, pytest.approx(200)),
    ]
    assert (
        estimate_amounts(raw_df, fact_rows(spark), products_df)
        .agg(F.count("estimated_amount"))
        .first()[0]
        == 0
    )


def test_volume_discounts_keep_growing_at_large_quantities(spark):
    def get_price(quantity):
        return round(Decimal(100 * quantity**-0.1), 2)

    sales = [
        {"quantity": quantity, "unit_price": get_price(quantity)}
        for quantity in (1, 1, 1, 4, 12, 40, 130) * 50
    ]
    facts_df = fact_rows(
        spark, *sales, *[{"quantity": 40, "unit_price": Decimal(700)}] * 5
    )
    raw_df = raw_rows(
        spark,
        *(
            {"saleid": None, "quantity": str(quantity)}
            for quantity in (12, 40, 75, 130)
        ),
    )
    actual = collect_rows(
        estimate_amounts(raw_df, facts_df, products(spark)),
        "quantity",
        "estimated_amount",
    )
    assert actual == [
        (quantity, pytest.approx(quantity * float(get_price(quantity)), rel=0.01))
        for quantity, _ in actual
    ]


def test_forecast_learns_yearly_seasonality(spark):
    def get_sales_count(day):
        return round(
            20 + 12 * math.sin(2 * math.pi * (day - FORECAST_START).days / 365)
        )

    days = [FORECAST_START - timedelta(days=lag) for lag in range(1, 3 * 365)]
    facts_df = fact_rows(
        spark, *({"date_id": day} for day in days for _ in range(get_sales_count(day)))
    )
    actual = collect_rows(
        forecast_sales(facts_df, products(spark), FORECAST_START),
        "date_id",
        "forecast_sales",
    )
    assert actual == [
        (day, pytest.approx(get_sales_count(day), rel=0.07)) for day, _ in actual
    ]


def test_forecast_beats_naive_baselines_without_future_leakage(spark, snapshot):
    sales_counts = Counter(
        connect_duckdb(snapshot)
        .sql(f"SELECT category, date_id FROM {FACT_PRODUCT_JOIN}")
        .fetchall()
    )
    forecast_rows = collect_rows(predictions.forecast_daily_sales(spark, snapshot))
    squared_errors = Counter()
    for category, day, actual, forecast in forecast_rows:
        assert actual == sales_counts[category, day]
        history = [
            sales_counts[category, FORECAST_START - timedelta(days=lag)]
            for lag in range(28, 0, -1)
        ]
        estimates = {
            "model": forecast,
            "week": history[(day - FORECAST_START).days % 7 - 7],
            "mean": statistics.mean(history),
        }
        squared_errors.update(
            {name: (estimate - actual) ** 2 for name, estimate in estimates.items()}
        )
    assert squared_errors["model"] <= 0.9 * min(
        squared_errors["week"], squared_errors["mean"]
    )

    star = load_star(spark, snapshot)
    rerun_df = forecast_sales(
        star.facts.filter(f"date_id < '{FORECAST_START}'"),
        star.products,
        FORECAST_START,
    )
    assert [row[-1] for row in collect_rows(rerun_df)] == [
        row[-1] for row in forecast_rows
    ]


def test_forecast_ignores_days_before_history_starts(spark):
    facts_df = fact_rows(
        spark, *({"date_id": date(2025, 1, 1 + i % 7)} for i in range(21))
    )
    actual = collect_rows(
        forecast_sales(facts_df, products(spark), date(2025, 1, 8), days=2)
    )
    assert actual == [(None, date(2025, 1, day), 0, pytest.approx(3)) for day in (8, 9)]


def test_forecast_is_robust_to_single_day_spike(spark):
    days = [
        FORECAST_START - timedelta(days=lag) for lag in (*range(1, 201), *[30] * 500)
    ]
    result_df = forecast_sales(
        fact_rows(spark, *({"date_id": day} for day in days)),
        products(spark),
        FORECAST_START,
    )
    assert [forecast for *_, forecast in collect_rows(result_df)] == pytest.approx(
        [1] * 28, abs=0.15
    )


def check_distances(segment_rows, snapshot):
    """Verify reported sales counts and distances; return profiles, reported distances and distances to all centroids."""
    sales_counts = Counter(
        connect_duckdb(snapshot)
        .sql(f"SELECT retailer_id, category FROM {FACT_PRODUCT_JOIN}")
        .fetchall()
    )
    categories = list({category for _, category in sales_counts})
    retailers, totals, labels, distances = map(np.array, zip(*segment_rows))
    counts = np.array(
        [
            [sales_counts[retailer, category] for category in categories]
            for retailer in retailers
        ]
    )
    profiles = counts / totals[:, None]
    centroids = {label: profiles[labels == label].mean(axis=0) for label in set(labels)}
    centroid_distances = {
        label: np.linalg.norm(profiles - centroid, axis=1)
        for label, centroid in centroids.items()
    }
    assert profiles.sum(axis=1) == pytest.approx(1) and totals.min() >= 10
    assert distances == pytest.approx(
        [centroid_distances[label][i] for i, label in enumerate(labels)], abs=1e-9
    )
    return profiles, distances, np.array(list(centroid_distances.values()))


def test_segments_are_compact_and_independent_of_partitioning(spark, snapshot):
    actual = collect_rows(predictions.retailer_segments(spark, snapshot))
    profiles, distances, centroid_distances = check_distances(actual, snapshot)
    assert (distances**2).sum() <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert np.mean(distances <= centroid_distances.min(axis=0) + 1e-9) >= 0.95
    with settings(spark, LARGE_DATA_CONF):
        assert collect_rows(predictions.retailer_segments(spark, snapshot)) == actual


def test_distances_are_exact_on_edge_case_data(spark, hostile_snapshot):
    check_distances(
        collect_rows(predictions.retailer_segments(spark, hostile_snapshot)),
        hostile_snapshot,
    )


def make_products_with_unique_categories(spark, count):
    return products(
        spark,
        *(
            (product_id, "Thing", None, f"category {product_id:05}")
            for product_id in range(count)
        ),
    )


def test_segmentation_distinguishes_thousands_of_categories(spark):
    sales = [
        (retailer, retailer % 5 * 1_024) for retailer in range(600) for _ in range(10)
    ]
    sales += [(product % 600, product) for product in range(4_200)]
    facts_df = fact_rows(
        spark,
        *(
            {"retailer_id": retailer, "product_id": product}
            for retailer, product in sales
        ),
    )
    actual = collect_rows(
        segments.segment_retailers(
            facts_df, make_products_with_unique_categories(spark, 4_200)
        )
    )
    profiles = np.zeros((600, 4_200))
    np.add.at(profiles, tuple(np.array(sales).T), 1 / 17)
    assert (
        len({(retailer % 5, segment) for retailer, _, segment, _ in actual})
        == len({row[2] for row in actual})
        == 5
    )
    assert (
        sum(row[3] ** 2 for row in actual)
        <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_three_profiles_over_many_categories_get_three_segments(spark):
    sales = (
        {"retailer_id": r, "product_id": p}
        for r in range(9)
        for p in range(50)
        if p % 3 == r % 3
    )
    actual = collect_rows(
        segments.segment_retailers(
            fact_rows(spark, *sales), make_products_with_unique_categories(spark, 50)
        )
    )
    assert (
        len({(retailer % 3, segment) for retailer, _, segment, _ in actual})
        == len({row[2] for row in actual})
        == 3
    )
    assert [row[3] for row in actual] == pytest.approx([0] * 9, abs=1e-9)


def test_identical_profiles_share_segment_with_fewer_than_five_retailers(spark):
    facts_df = fact_rows(
        spark, *({"retailer_id": i % 2} for i in range(20)), {"retailer_id": 9}
    )
    assert collect_rows(segments.segment_retailers(facts_df, products(spark))) == [
        (0, 10, 0, 0),
        (1, 10, 0, 0),
    ]


def test_flags_only_injected_anomalies_with_matching_reasons(spark):
    rng = random.Random(4)

    def make_batch(batch_id, day, size=None, **overrides):
        return [
            {
                "batch_id": batch_id,
                "inserted_at": MONDAY + timedelta(days=day),
                "category": rng.choice(["Kitchen", "Home", "Office", None]),
                "price": str(rng.randint(20, 200)),
                **overrides,
            }
            for _ in range(size or rng.randint(100, 200))
        ]

    rows = [
        row
        for day in range(40)
        for row in make_batch(f"normal {day}" if day else None, day)
    ]
    rows += (
        make_batch("size", 40, size=3)
        + make_batch("gaps_in_brand", 41, brand=None)
        + make_batch("price_level", 42, price="9000")
    )
    rows += (
        make_batch("category_mix", 43, category="Toys")
        + make_batch("invalid_rows", 44, saledate="x")
        + make_batch("pause", 70)
    )
    flagged = collect_rows(
        score_batches(raw_rows(spark, *rows)).filter("is_unusual"),
        "batch_id",
        "reasons",
    )
    anomalies = (
        "category_mix",
        "gaps_in_brand",
        "invalid_rows",
        "pause",
        "price_level",
        "size",
    )
    assert flagged == [(name, name) for name in anomalies]


@pytest.mark.parametrize("bad", [5, 12])
def test_flags_anomaly_repeated_across_many_batches(spark, bad):
    rng = random.Random(5)
    rows = [
        {
            "batch_id": f"{day:02}",
            "inserted_at": MONDAY + timedelta(day),
            "price": f"{rng.randint(20, 200)}{zeros}",
        }
        for day, zeros in enumerate(["00"] * bad + [""] * (40 - bad))
        for _ in range(rng.randint(100, 200))
    ]
    flagged = collect_rows(
        score_batches(raw_rows(spark, *rows)).filter("is_unusual"),
        "batch_id",
        "reasons",
    )
    assert flagged == [(f"{day:02}", "price_level") for day in range(bad)]


def test_flags_batch_with_highest_invalid_share(spark, snapshot):
    scored_df = predictions.detect_unusual_batches(spark, snapshot).filter(
        "row_count >= 100"
    )
    assert "invalid_rows" in collect_rows(scored_df, "invalid_share", "reasons")[-1][1]


def test_single_batch_is_not_flagged(spark):
    scored_df = score_batches(raw_rows(spark, {"price": None}))
    assert collect_rows(scored_df, "score", "is_unusual", "reasons") == [(0, False, "")]


@pytest.mark.parametrize("tables", ["small_snapshot", "snapshot"])
def test_matches_existing_products_but_not_new_ones(spark, request, tables):
    snapshot = request.getfixturevalue(tables)
    existing_ids = {
        product
        for (product,) in connect_duckdb(snapshot)
        .sql("SELECT product_id FROM wh_product")
        .fetchall()
    }
    actual = collect_rows(
        predictions.recover_product_ids(spark, snapshot).dropna(
            subset="stated_product_id"
        )
    )
    assert (
        statistics.mean(
            matched == stated for _, stated, matched in actual if stated in existing_ids
        )
        >= 0.93
    )
    assert (
        statistics.mean(
            matched is None
            for _, stated, matched in actual
            if stated not in existing_ids
        )
        >= 0.5
    )


def test_product_matching_uses_only_text_fields(spark):
    kettle = ("Slim Kettle AB-100", "Acme", "Kitchen")
    lamp = ("Slim Lamp CD-200", "Acme", None)
    products_df = products(
        spark,
        (1, *kettle),
        (2, *lamp),
        (3, *lamp),
        (4, "Oak Bread Box", "Acme", "Kitchen"),
    )
    expected = {
        " SLIM KETTLE ab-100": 1,
        "Slim Lamp CD-200, 4 pack": 2,
        "Night Light CD-200": 2,
        "Oak Bread Box Plus": 4,
        "Slim Kettle EF-300": None,
        "Grand Lamp GH-400": None,
        "": None,
    }
    raw_df = raw_rows(
        spark, *({"productname": name, "productid": "2"} for name in (*expected, None))
    )
    assert [
        matched for *_, matched in collect_rows(match_products(raw_df, products_df))
    ] == list(expected.values())


def test_product_matching_prefers_exact_description_match(spark):
    descriptions = [
        ("Glass Cleaner", "Acme", "Kitchen"),
        ("Glass Cleaner", "Acme", "Auto"),
        ("Oak Box", None, None),
    ]
    descriptions.append(("OAK BOX", None, None))
    queries = [*descriptions, ("glass cleaner ", "ACME", "Auto")]
    raw_df = raw_rows(
        spark,
        *(
            dict(zip(("productname", "brand", "category"), fields))
            for fields in queries
        ),
    )
    result_df = match_products(
        raw_df,
        products(spark, *((i, *fields) for i, fields in enumerate(descriptions, 1))),
    )
    assert [matched for *_, matched in collect_rows(result_df)] == [1, 2, 3, 4, 2]


@pytest.mark.slow
@pytest.mark.parametrize(
    "query",
    [
        predictions.learn_product_category,
        predictions.learn_missing_price,
        predictions.forecast_daily_sales,
        predictions.detect_unusual_batches,
        predictions.recover_product_ids,
    ],
)
def test_edge_case_results_are_finite_and_independent_of_query_plan(
    spark, hostile_snapshot, query
):
    actual = collect_rows(query(spark, hostile_snapshot))
    assert actual and all(
        0 <= value < math.inf
        for row in actual
        for value in row
        if isinstance(value, float)
    )
    with settings(spark, LARGE_DATA_CONF):
        assert collect_rows(query(spark, hostile_snapshot)) == actual
