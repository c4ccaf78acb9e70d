"""Staging layer: the typed and filtered view of the raw table that all mart models are built on.

The rules are written in SQL because they are also used as a view definition. They are stricter than the
warehouse's: only ids may be padded, prices must be unsigned integers, and months and days must have two digits.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.cleaners import UNKNOWN_LOCATION
from tillhouse.functions.parsing import CURRENCY, INTEGER_PATTERN
from tillhouse.schemas import MONEY

VIEW_NAME = "stg_sales"

# A row is staged only if all of these columns are cast successfully.
REQUIRED_COLUMNS = (
    "sale_id",
    "product_id",
    "retailer_id",
    "sale_date",
    "quantity",
    "price",
)

_QUANTITY_PATTERN = r"^-?\d+\z"
_WHOLE_PRICE_PATTERN = rf"^\d+(?:{CURRENCY})?\z"
_CENTS_PRICE_PATTERN = rf"^\d+(?:\.\d\d?)?(?:{CURRENCY})?\z"
_DATE_PATTERN = r"^(?!0000)\d{4}([-/])\d\d\1\d\d\z"

_PASSTHROUGH_COLUMNS = (
    "src_pos",
    "productname AS product_name",
    "brand",
    "category",
    "retailername AS retailer_name",
    "channel",
    f"coalesce(nullif(location, ''), '{UNKNOWN_LOCATION}') AS location",
    "price AS price_text",
    "batch_id",
    "source_file",
    "inserted_at",
)
_REQUIRED_NOT_NULL_SQL = " AND ".join(
    f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS
)
_STAGED_COLUMNS = (
    "src_pos",
    "sale_id",
    "product_id",
    "product_name",
    "brand",
    "category",
    "retailer_id",
    "retailer_name",
    "channel",
    "location",
    "CASE WHEN quantity > 0 THEN quantity END AS quantity",
    "price",
    "sale_date",
    "batch_id",
    "source_file",
    "inserted_at",
    "current_timestamp() AS transformed_at",
)


def cast_sales_columns(raw_df: DataFrame, allow_cents: bool = False) -> DataFrame:
    """Return every raw row with the `REQUIRED_COLUMNS` cast to their types, or null where the cast fails."""
    return raw_df.selectExpr(*_PASSTHROUGH_COLUMNS, _build_cast_sql(allow_cents))


def stage_sales(raw_df: DataFrame, allow_cents: bool = False) -> DataFrame:
    """Return the staged rows of a raw batch or stream, without deduplicating sale ids.

    A quantity of 0 or less is set to null and its row is kept, so the data tests report it. Rows whose price
    has cents are dropped unless `allow_cents` is set.
    """
    return (
        cast_sales_columns(raw_df, allow_cents)
        .filter(_REQUIRED_NOT_NULL_SQL)
        .selectExpr(*_STAGED_COLUMNS)
    )


def build_staging_query(raw_query: str) -> str:
    """Build the staging SQL query on top of a query that selects the raw rows."""
    typed_query = f"SELECT {', '.join(_PASSTHROUGH_COLUMNS)}, {_build_cast_sql(allow_cents=False)} FROM ({raw_query})"
    return f"SELECT {', '.join(_STAGED_COLUMNS)} FROM ({typed_query}) WHERE {_REQUIRED_NOT_NULL_SQL}"


def publish_staging_view(
    spark: SparkSession, raw_query: str, name: str = VIEW_NAME
) -> None:
    """Register staging as a temporary view, re-evaluated on every read. See `plans.catalog` for a permanent view."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {build_staging_query(raw_query)}"
    )


def _build_cast_sql(allow_cents: bool) -> str:
    def cast_if_matches(
        field: str, pattern: str, data_type: str, value_sql: str | None = None
    ) -> str:
        return f"CASE WHEN {field} RLIKE r'{pattern}' THEN try_cast({value_sql or field} AS {data_type}) END"

    price_pattern = _CENTS_PRICE_PATTERN if allow_cents else _WHOLE_PRICE_PATTERN
    columns = {
        "sale_id": cast_if_matches("saleid", INTEGER_PATTERN, "bigint"),
        "product_id": cast_if_matches("productid", INTEGER_PATTERN, "bigint"),
        "retailer_id": cast_if_matches("retailerid", INTEGER_PATTERN, "bigint"),
        "sale_date": cast_if_matches(
            "saledate", _DATE_PATTERN, "date", "replace(saledate, '/', '-')"
        ),
        "quantity": cast_if_matches("quantity", _QUANTITY_PATTERN, "int"),
        "price": cast_if_matches(
            "price", price_pattern, MONEY, f"replace(price, '{CURRENCY}')"
        ),
    }
    # The `inline` generator prevents the downstream filter from evaluating every cast a second time.
    return f"inline(array(struct({', '.join(f'{sql} AS {name}' for name, sql in columns.items())})))"
