"""Row-wise reshaping helpers. Only `aggregate_columns` requires a shuffle."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, isnotnull, lit, struct, when

from tillhouse.functions.text import ColumnOrName, as_column


def create_empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {null_exprs} LIMIT 0")


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select the columns in `schema`, in order, and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    )


def named_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return struct(*(as_column(value).alias(name) for name, value in fields.items()))


def evaluate_once(**columns: ColumnOrName) -> Column:
    """Wrap columns in a generator so each is evaluated once per row, however often it is used downstream.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which would
    evaluate every regex and cast two or three times. Predicates on a generator's output are not pushed down.
    """
    return inline(array(named_struct(**columns)))


def explode_matching_cases(
    df: DataFrame, keep_cols: Iterable[str], cases: Iterable[tuple[Column, Column]]
) -> DataFrame:
    """Emit `keep_cols` and the struct's fields for each (condition, struct) case that a row matches.

    This takes a single pass, whereas a union of filters would scan the input once per case.
    """
    keep_cols = list(keep_cols)
    matches = explode(array(*(when(condition, fields) for condition, fields in cases)))
    return (
        df.select(*keep_cols, matches.alias("_found"))
        .filter(isnotnull("_found"))
        .select(*keep_cols, "_found.*")
    )


def aggregate_columns(
    df: DataFrame, by: Iterable[str], metrics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Aggregate multiple columns in one pass, returning one row of metrics per group and `column_name`."""
    by = list(by)
    column_metrics = array(
        *(
            named_struct(column_name=lit(name), **agg_exprs)
            for name, agg_exprs in metrics.items()
        )
    )
    return (
        df.groupBy(*by)
        .agg(column_metrics.alias("_measures"))
        .select(*by, inline("_measures"))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
