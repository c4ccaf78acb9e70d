"""Data quality tests for any DataFrame: return the rows that fail a test, or count failures across a suite."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    unix_micros,
    when,
)

from tillhouse.functions.dates import MICROS_PER_SECOND, truncating_divide
from tillhouse.operators.columns import explode_matching_cases, named_struct, union_all
from tillhouse.operators.joins import lookup_join_all

# Row-level tests, each defined by its failure condition. Nulls do not fail `positive_values`.
ROW_TESTS: Mapping[str, Callable[[Column], Column]] = {
    "not_null": lambda value: value.isNull(),
    "positive_values": lambda value: value <= 0,
}


@dataclass(frozen=True)
class ModelTests:
    """The columns to test in one model. `relationships` maps each foreign key column to its parent model."""

    unique: Sequence[str] = ()
    not_null: Sequence[str] = ()
    positive_values: Sequence[str] = ()
    relationships: Mapping[str, str] = field(default_factory=dict)


class DataTestError(Exception):
    """Raised when failed data tests prevent rows from being published."""


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once, with their count as `n_records`."""
    counts = (
        df.filter(isnotnull(column)).groupBy(column).agg(count("*").alias("n_records"))
    )
    return counts.filter(col("n_records") > 1)


def find_null_values(
    df: DataFrame, columns: Iterable[str], keep_cols: Iterable[str]
) -> DataFrame:
    """Return `keep_cols` and `column_name` for every null in the given columns."""
    is_invalid = ROW_TESTS["not_null"]
    return explode_matching_cases(
        df,
        keep_cols,
        [
            (is_invalid(col(name)), named_struct(column_name=lit(name)))
            for name in columns
        ],
    )


def find_non_positive_values(
    df: DataFrame, columns: Iterable[str], keep_cols: Iterable[str], value_type: str
) -> DataFrame:
    """Return `keep_cols`, `column_name` and `column_value` for every zero or negative value."""
    is_invalid = ROW_TESTS["positive_values"]
    cases = [
        (
            is_invalid(col(name)),
            named_struct(
                column_name=lit(name), column_value=col(name).cast(value_type)
            ),
        )
        for name in columns
    ]
    return explode_matching_cases(df, keep_cols, cases)


def find_orphan_keys(
    df: DataFrame, parents: Mapping[str, DataFrame], keep_cols: Iterable[str]
) -> DataFrame:
    """Return `keep_cols`, `column_name` and `missing_key` for every non-null foreign key without a parent row.

    `parents` maps each foreign key column to a single-column DataFrame of valid keys.
    """
    keep_cols = list(keep_cols)
    lookups, cases = {}, []
    for name, keys_df in parents.items():
        lookups[name] = (
            keys_df.toDF(name).distinct().withColumn(f"_has_{name}", lit(True))
        )
        is_orphan = isnotnull(name) & isnull(f"_has_{name}")
        cases.append(
            (
                is_orphan,
                named_struct(
                    column_name=lit(name), missing_key=col(name).cast("string")
                ),
            )
        )
    return explode_matching_cases(
        lookup_join_all(df.select(*keep_cols, *parents), lookups), keep_cols, cases
    )


def run_tests(
    models: Mapping[str, DataFrame], suite: Mapping[str, ModelTests]
) -> DataFrame:
    """Return one row per declared test: model, column_name, test_name, failures and status.

    The suite is a single query, so every test runs even if others fail. A model's row-level tests
    share one scan.
    """
    results = union_all(
        counts.select(lit(model).alias("model"), "column_name", "test_name", "failures")
        for model, tests in suite.items()
        for counts in _count_failures(models, model, tests)
    )
    return results.withColumn(
        "status", when(col("failures") == 0, "pass").otherwise("fail")
    )


def describe_failures(results: DataFrame) -> list[str]:
    """Return a one-line message for each failed test in the output of `run_tests`."""
    failed_tests = results.filter(col("failures") > 0).collect()
    return sorted(
        f"{row.test_name}({row.model}.{row.column_name}): {row.failures}"
        for row in failed_tests
    )


def freshness(
    df: DataFrame,
    loaded_at_col: str,
    check_times: Iterable[datetime],
    warn_after: timedelta,
    error_after: timedelta,
) -> DataFrame:
    """Return the latest row's age and status (pass, warn or error) at each check time. Empty input gets error status."""
    age = truncating_divide(
        unix_micros("checked_at") - unix_micros("newest_at"), MICROS_PER_SECOND
    )
    status = (
        when(
            isnull("age_seconds") | (col("age_seconds") > error_after.total_seconds()),
            "error",
        )
        .when(col("age_seconds") > warn_after.total_seconds(), "warn")
        .otherwise("pass")
    )
    return (
        df.agg(F.max(loaded_at_col).alias("newest_at"))
        .select(explode(array(*map(lit, check_times))).alias("checked_at"), "newest_at")
        .withColumn("age_seconds", age)
        .withColumn("status", status)
    )


def _count_failures(
    models: Mapping[str, DataFrame], model: str, tests: ModelTests
) -> Iterable[DataFrame]:
    df = models[model]
    row_results = [
        _build_result_struct(name, test_name, count_if(is_invalid(col(name))))
        for test_name, is_invalid in ROW_TESTS.items()
        for name in getattr(tests, test_name)
    ]
    if row_results:
        yield _aggregate_results(df, *row_results)
    for name in tests.unique:
        yield _aggregate_results(
            find_duplicate_values(df, name),
            _build_result_struct(name, "unique", count("*")),
        )
    for name, parent in tests.relationships.items():
        key_counts = df.filter(isnotnull(name)).groupBy(name).count()
        orphans = key_counts.join(models[parent].select(name), name, "left_anti")
        yield _aggregate_results(
            orphans,
            _build_result_struct(
                name, "relationships", coalesce(F.sum("count"), lit(0))
            ),
        )


def _build_result_struct(column: str, test_name: str, failures: Column) -> Column:
    return named_struct(
        column_name=lit(column), test_name=lit(test_name), failures=failures
    )


def _aggregate_results(df: DataFrame, *results: Column) -> DataFrame:
    return df.agg(array(*results).alias("_results")).select(inline("_results"))
