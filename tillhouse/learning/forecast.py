"""Forecast the number of sales per category and day."""

from collections.abc import Callable
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import freeze
from tillhouse.star import with_category

# Exponential decay half-lives, in days, for the level and for the weekly and yearly seasonality.
_LEVEL_HALF_LIFE = 28
_PATTERN_HALF_LIFE = 730
# Number of sales above which a category's own weekly seasonality outweighs the global one.
_PATTERN_PRIOR_STRENGTH = 20_000
_DAYS_PER_YEAR = 365.2425
_HARMONICS = np.arange(1, 4)
# The residual, in standard deviations, at which a day gets a weight of 1/4, and the daily overdispersion.
_OUTLIER_SCALE = 5
_DAILY_VARIATION = 0.15
# Prior standard deviations, in log sales, of the weekday effects, the annual trend and the first harmonic.
_PRIOR_SCALES = {"weekday": 0.3, "trend": 0.3, "season": 0.1}
_FIT_STEPS = 50
_WEEKDAYS = range(7)


def forecast_sales(
    facts: DataFrame, products: DataFrame, start_date: date, days: int = 28
) -> DataFrame:
    """Return `forecast_sales` and `actual_sales` per category and day from `start_date`, training on earlier days.

    A forecast is the category's level times the global weekly and yearly seasonality, corrected for the category's
    own weekday distribution. The full history is used, with weights that decay with age and downweight outliers,
    such as a backlog booked on one date. Days without sales count as 0 without needing rows, because the level is
    weighted sales divided by the weighted seasonal factors of all days.
    """
    daily = freeze(
        with_category(facts, products, "date_id").groupBy("category", "date_id").count()
    )
    start = lit(start_date.isoformat()).cast("date")
    history = daily.withColumn("day", datediff("date_id", start).cast("long")).filter(
        "day < 0"
    )
    # Safe to collect: one row per calendar day.
    totals = history.groupBy("day").sum("count").toArrow().sort_by("day")
    past_days, counts = _build_daily_series(
        *(column.to_numpy() for column in totals.columns)
    )
    seasonality, robust_weights = _fit_pattern(past_days, counts)

    level_weight, pattern_weight = (
        robust_weights * 0.5 ** (-past_days / half_life)
        for half_life in (_LEVEL_HALF_LIFE, _PATTERN_HALF_LIFE)
    )
    weights = pa.table(
        {"day": past_days, "level": level_weight, "week": pattern_weight}
    )
    # Use decimals so the result does not depend on summation order.
    level_term, week_term = (
        expr(f"{name}::decimal(19,18) * count::decimal(15,0)")
        for name in ("level", "week")
    )
    by_weekday = (
        F.sum(when(pmod("day", lit(7)) == weekday, week_term).otherwise(0))
        for weekday in _WEEKDAYS
    )
    sums = (
        F.sum(level_term).cast("double").alias("recent"),
        array(*by_weekday).cast("array<double>").alias("own"),
    )
    category_stats = (
        lookup_join(
            history, facts.sparkSession.createDataFrame(weights), "day", "inner"
        )
        .groupBy("category")
        .agg(*sums)
    )

    horizon = category_stats.withColumn("day", explode(sequence(lit(0), lit(days - 1))))
    weekday_totals = np.bincount(past_days % 7, pattern_weight * counts, 7) + 1e-9
    prior_share = get(lit(weekday_totals / weekday_totals.sum()), col("day") % 7)
    smoothed_count = get("own", col("day") % 7) + _PATTERN_PRIOR_STRENGTH * prior_share
    correction = (
        smoothed_count
        / (sum(get("own", weekday) for weekday in _WEEKDAYS) + _PATTERN_PRIOR_STRENGTH)
        / prior_share
    )
    seasonal_factor = get(
        lit(seasonality(np.arange(days)) / (level_weight @ seasonality(past_days))),
        col("day"),
    )
    forecasts = horizon.select(
        struct("category", date_add(start, "day").alias("date_id")).alias("cell"),
        (col("recent") * seasonal_factor * correction).alias("forecast_sales"),
    )
    actuals = daily.select(
        struct("category", "date_id").alias("cell"), col("count").alias("actual_sales")
    )
    joined = forecasts.join(actuals, "cell", "left").fillna(0, "actual_sales")
    return joined.select("cell.*", "actual_sales", "forecast_sales")


def _build_daily_series(
    days: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return day offsets and zero-filled sales counts from the first sale to -1, the day before the forecast."""
    all_days = np.arange(days.min(initial=-1), 0)
    return all_days, np.bincount(days - all_days[0], counts, len(all_days))


def _fit_pattern(
    days: np.ndarray, counts: np.ndarray
) -> tuple[Callable[[np.ndarray], np.ndarray], np.ndarray]:
    """Fit a robust Poisson regression on weekday, trend and yearly seasonality.

    Return the seasonality function and each day's robustness weight. The trend only prevents growth from being
    mistaken for seasonality and is not extrapolated.
    """

    def build_seasonal_features(day_offsets: np.ndarray) -> np.ndarray:
        angles = 2 * np.pi * day_offsets[:, None] * _HARMONICS / _DAYS_PER_YEAR
        return np.hstack(
            [day_offsets[:, None] % 7 == _WEEKDAYS, np.sin(angles), np.cos(angles)]
        )

    design_matrix = np.column_stack(
        [
            np.ones(len(days)),
            np.arcsinh(days / _DAYS_PER_YEAR / 3) * 3,
            build_seasonal_features(days),
        ]
    )
    harmonic_scales = np.tile(_PRIOR_SCALES["season"] / _HARMONICS, 2)
    penalty = (
        np.array(
            [
                1e4,
                _PRIOR_SCALES["trend"],
                *[_PRIOR_SCALES["weekday"]] * 7,
                *harmonic_scales,
            ]
        )
        ** -2.0
    )
    coefficients, recency_weights = np.zeros(design_matrix.shape[1]), 0.5 ** (
        -days / _PATTERN_HALF_LIFE
    )
    coefficients[0] = np.average(np.log(counts + 0.5), weights=recency_weights)
    for _ in range(_FIT_STEPS):
        expected = np.exp(design_matrix @ coefficients)
        dispersion = 1 + _DAILY_VARIATION**2 * expected
        robust_weights = (
            1
            + 4
            * (np.sqrt(counts) - np.sqrt(expected)) ** 2
            / dispersion
            / _OUTLIER_SCALE**2
        ) ** -2.0
        weighted_design = design_matrix.T * (
            recency_weights * robust_weights / dispersion
        )
        hessian = weighted_design * expected @ design_matrix + np.diag(penalty)
        step = np.linalg.solve(
            hessian, weighted_design @ (counts - expected) - penalty * coefficients
        )
        coefficients += step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    return (
        lambda day_offsets: np.exp(
            build_seasonal_features(day_offsets) @ coefficients[2:]
        ),
        robust_weights,
    )
