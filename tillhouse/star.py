"""The warehouse star schema as DataFrames, for read-only jobs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.lake import Lake
from tillhouse.operators.joins import lookup_join, lookup_join_all
from tillhouse.schemas import FACT_SALES

SALE_FACT_COLUMNS = tuple(name for name in FACT_SALES if name != "created_at")
KEY_COLUMNS = ("product_id", "retailer_id", "location_id", "channel_id", "date_id")
DIMENSION_NAME_COLUMNS = (
    "product_name",
    "retailer_name",
    "location_name",
    "channel_name",
)


@dataclass(frozen=True)
class Star:
    """The sales fact table and its four dimension tables."""

    facts: DataFrame
    products: DataFrame
    retailers: DataFrame
    locations: DataFrame
    channels: DataFrame

    @classmethod
    def of(cls, lake: Lake) -> "Star":
        tables = (
            lake.fact_sales,
            lake.dim_product,
            lake.dim_retailer,
            lake.dim_location,
            lake.dim_channel,
        )
        return cls(*(table.read() for table in tables))

    @property
    def dimensions(self) -> dict[str, DataFrame]:
        """The dimension DataFrames, indexed by join key name."""
        return {
            "product_id": self.products,
            "retailer_id": self.retailers,
            "location_id": self.locations,
            "channel_id": self.channels,
        }

    def named_facts(self) -> DataFrame:
        """Left join the facts to their dimension attributes. Sales with unmatched keys are kept, with nulls."""
        attributes = {
            key: dim_df.drop("created_at", "updated_at")
            for key, dim_df in self.dimensions.items()
        }
        return lookup_join_all(self.facts.select(*SALE_FACT_COLUMNS), attributes)


def sales_of(lake: Lake, column: str, value: int | date) -> DataFrame:
    """Read the facts where one of the `KEY_COLUMNS` equals `value`. The table's clustering lets most files be skipped."""
    if column not in KEY_COLUMNS:
        raise ValueError(
            f"unknown key column {column}; choose from {', '.join(KEY_COLUMNS)}"
        )
    if column == "date_id":
        return lake.fact_sales.read_between(value, value)
    return lake.fact_sales.read().filter(col(column) == value)


def with_category(
    facts_df: DataFrame, products_df: DataFrame, *columns: str
) -> DataFrame:
    """Select the given fact columns plus the product category, which is null for uncategorized or unknown products."""
    # Keep sale_id through the lookup join, which may need it to salt identical rows of a skewed product key.
    projected_df = facts_df.select("sale_id", "product_id", *columns)
    return lookup_join(
        projected_df, products_df.select("product_id", "category"), "product_id"
    ).select("category", *columns)
