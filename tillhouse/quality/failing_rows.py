"""Row-level failures of the mart's data tests. `models` maps model names to their DataFrames."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.operators.checks import (
    ModelTests,
    find_non_positive_values,
    find_null_values,
    find_orphan_keys,
    find_duplicate_values,
)
from tillhouse.operators.columns import union_all
from tillhouse.plans.models import TEST_SUITE
from tillhouse.schemas import EXACT_UNIT_PRICE
from tillhouse.star import Star

Models = Mapping[str, DataFrame]


def find_duplicate_sales(
    models: Models, suite: Mapping[str, ModelTests] = TEST_SUITE
) -> DataFrame:
    """Return the duplicate sale ids in each model that has a uniqueness test on `sale_id`."""
    model_names = (name for name, tests in suite.items() if "sale_id" in tests.unique)
    return _union_by_model(
        (name, find_duplicate_values(models[name], "sale_id")) for name in model_names
    )


def find_incomplete_sales(
    models: Models, suite: Mapping[str, ModelTests] = TEST_SUITE
) -> DataFrame:
    """Return one row per null in a required column, with its source row position and batch."""
    id_columns = ("src_pos", "sale_id", "batch_id")
    failures_df = _union_by_model(
        (name, find_null_values(models[name], tests.not_null, id_columns))
        for name, tests in suite.items()
    )
    return failures_df.select("model", "column_name", *id_columns)


def find_non_positive_sales(
    models: Models, suite: Mapping[str, ModelTests] = TEST_SUITE
) -> DataFrame:
    """Return the quantities and amounts that are zero or negative."""
    failures_df = _union_by_model(
        (
            name,
            find_non_positive_values(
                models[name], tests.positive_values, ["sale_id"], EXACT_UNIT_PRICE
            ),
        )
        for name, tests in suite.items()
    )
    return failures_df.select("model", "column_name", "sale_id", "column_value")


def find_missing_dimension_members(staged_df: DataFrame, star: Star) -> DataFrame:
    """Return the staged products, retailers, locations and channels missing from the warehouse dimensions."""
    parent_keys = {
        "product_id": star.products.select("product_id"),
        "retailer_id": star.retailers.select("retailer_id"),
        "location": star.locations.select("location_name"),
        "channel": star.channels.select("channel_name"),
    }
    orphans_df = find_orphan_keys(staged_df, parent_keys, ["src_pos", "sale_id"])
    return orphans_df.select("column_name", "src_pos", "sale_id", "missing_key")


def _union_by_model(model_failures: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    return union_all(
        df.select(lit(name).alias("model"), "*") for name, df in model_failures
    )
