"""SCD Type 2 history of the product versions that the warehouse upsert overwrites, with point-in-time lookups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct

from tillhouse.functions.dates import utc_date
from tillhouse.lake import Lake
from tillhouse.operators.joins import as_of_join
from tillhouse.operators.ordering import (
    AdjacentValue,
    RunningTotal,
    with_window_columns,
)
from tillhouse.operators.picking import last_per_key
from tillhouse.plans.dimensions import extract_product_changes
from tillhouse.schemas import PRODUCT_ATTRIBUTES
from tillhouse.sources.scratch import freeze


def build_product_versions(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 versions of each product, with contiguous, non-overlapping validity intervals.

    Only a product's last row per load timestamp is used. Reverting to earlier values creates a new version.
    """
    changes = extract_product_changes(raw).select(
        "product_id",
        col("inserted_at").alias("valid_from"),
        "src_pos",
        struct(*PRODUCT_ATTRIBUTES).alias("now"),
    )
    latest_per_load = freeze(
        last_per_key(changes, ["product_id", "valid_from"], ["src_pos"]).drop("src_pos")
    )
    lagged = with_window_columns(
        latest_per_load,
        ["product_id"],
        ["valid_from"],
        before=AdjacentValue(col("now")),
    )
    version_starts = freeze(
        lagged.filter(~col("now").eqNullSafe(col("before"))).drop("before")
    )
    versions = with_window_columns(
        version_starts,
        ["product_id"],
        ["valid_from"],
        version_no=RunningTotal(lit(1)),
        valid_to=AdjacentValue(col("valid_from"), following=True),
    )
    return versions.select(
        "product_id",
        col("version_no").cast("int"),
        "now.*",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def store_product_history(lake: Lake, raw: DataFrame) -> None:
    lake.product_history.replace(build_product_versions(raw))


def with_product_version(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each sale to its product version as of the end of its `sale_date`, in UTC."""
    # Only the last version of a day can match, so deduplicate to one version per product and calendar day.
    dated = versions.select(
        "product_id",
        utc_date("valid_from").alias("since"),
        "version_no",
        *PRODUCT_ATTRIBUTES
    )
    daily_versions = last_per_key(dated, ["product_id", "since"], ["version_no"])
    return as_of_join(
        sales, daily_versions, ["product_id"], at="sale_date", since="since"
    )
