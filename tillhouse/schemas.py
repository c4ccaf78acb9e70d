"""Schemas for source files and all persisted tables."""

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

# Maps the twelve source fields, in file order, to their CSV header names.
HEADER_NAMES = {
    "saleid": "SaleID",
    "productid": "ProductID",
    "productname": "ProductName",
    "brand": "Brand",
    "category": "Category",
    "retailerid": "RetailerID",
    "retailername": "RetailerName",
    "channel": "Channel",
    "location": "Location",
    "quantity": "Quantity",
    "price": "Price",
    "saledate": "Date",
}
FIELDS = tuple(HEADER_NAMES)

# Sorting raw or staged rows by these columns gives the order in which they were loaded.
LOAD_ORDER = ("inserted_at", "src_pos")

MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(22,2)"
UNIT_PRICE = "decimal(10,2)"
EXACT_UNIT_PRICE = "decimal(25,13)"

_TEXT_FIELDS = dict.fromkeys(FIELDS, "string")
_AUDIT_TIMESTAMPS = {"created_at": "timestamp", "updated_at": "timestamp"}
_PRODUCT = {
    "product_id": "bigint",
    "product_name": "string",
    "brand": "string",
    "category": "string",
}
PRODUCT_ATTRIBUTES = ("product_name", "brand", "category")

RAW_SALES = {
    "src_pos": "bigint",
    **_TEXT_FIELDS,
    "inserted_at": "timestamp",
    "batch_id": "string",
    "source_file": "string",
}
QUARANTINE = {
    "source_file": "string",
    "line_no": "bigint",
    "outcome": "string",
    "failed_rules": "string",
    "kept_line_no": "bigint",
    **_TEXT_FIELDS,
    "bad_line": "string",
    "refused_at": "timestamp",
}

DIM_PRODUCT = {**_PRODUCT, **_AUDIT_TIMESTAMPS}
DIM_RETAILER = {"retailer_id": "bigint", "retailer_name": "string", **_AUDIT_TIMESTAMPS}
DIM_LOCATION = {"location_id": "bigint", "location_name": "string", **_AUDIT_TIMESTAMPS}
DIM_CHANNEL = {"channel_id": "bigint", "channel_name": "string", **_AUDIT_TIMESTAMPS}
DIM_DATE = {
    "date_id": "date",
    "day": "int",
    "month": "int",
    "year": "int",
    "quarter": "int",
    "day_of_week": "int",
    "day_name": "string",
    "month_name": "string",
    "is_weekend": "boolean",
    "created_at": "timestamp",
}
FACT_SALES = {
    "sale_id": "bigint",
    "product_id": "bigint",
    "retailer_id": "bigint",
    "location_id": "bigint",
    "channel_id": "bigint",
    "date_id": "date",
    "quantity": "int",
    "unit_price": UNIT_PRICE,
    "total_amount": MONEY,
    "created_at": "timestamp",
}
WIDE_SALES = {
    "sale_id": "bigint",
    "date_id": "date",
    "year": "int",
    "quarter": "int",
    "day_name": "string",
    "is_weekend": "boolean",
    **dict.fromkeys(
        (*PRODUCT_ATTRIBUTES, "retailer_name", "location_name", "channel_name"),
        "string",
    ),
    "quantity": "int",
    "unit_price": UNIT_PRICE,
    "total_amount": MONEY,
}
PRODUCT_HISTORY = {
    "product_id": "bigint",
    "version_no": "int",
    **dict.fromkeys(PRODUCT_ATTRIBUTES, "string"),
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "is_current": "boolean",
}

MART_PRODUCT = {**_PRODUCT, "updated_at": "timestamp"}
MART_LOCATION = {
    "location_id": "string",
    "location": "string",
    "first_run": "int",
    "updated_at": "timestamp",
}
MART_CHANNEL = {"channel_id": "string", "channel": "string", "updated_at": "timestamp"}
MART_SALE = {
    "sale_id": "bigint",
    "product_id": "bigint",
    "retailer_id": "bigint",
    "location_id": "string",
    "channel_id": "string",
    "date_id": "date",
    "quantity": "int",
    "unit_price": EXACT_UNIT_PRICE,
    "total_amount": MONEY,
}
MART_FACT = {**MART_SALE, "transformed_at": "timestamp"}
MART_FACT_INCREMENTAL = {
    "src_pos": "bigint",
    **MART_SALE,
    "inserted_at": "timestamp",
    "run_no": "int",
}
MART_FACT_CERTIFIED = {**MART_SALE, "src_pos": "bigint"}
MONTHLY_ACTIVITY = {
    "channel_id": "bigint",
    "sale_month": "date",
    "sale_count": "bigint",
    "products": "binary",
    "retailers": "binary",
}
TEST_RESULTS = {
    "model": "string",
    "column_name": "string",
    "test_name": "string",
    "failures": "bigint",
    "status": "string",
    "tested_at": "timestamp",
}

MERGED_LOCATIONS = {
    "location_id": "bigint",
    "location_name": "string",
    "surviving_id": "bigint",
}
FILE_COUNTS = (
    "rows_read",
    "malformed",
    "invalid_after",
    "bad_dates",
    "bad_quantities",
    "bad_prices",
    "duplicates",
    "loaded",
    "already_stored",
    "inserted",
    "skipped",
)
FILE_LOAD_STATS = {
    "source_file": "string",
    "status": "string",
    **dict.fromkeys(FILE_COUNTS, "bigint"),
}

LIVE_PRODUCTS = {**_PRODUCT, "last_inserted_at": "timestamp", "last_src_pos": "bigint"}
LIVE_SALE_OCCURRENCES = {
    "sale_id": "bigint",
    "first_src_pos": "bigint",
    "first_batch_id": "string",
    "first_seen": "timestamp",
    "last_seen": "timestamp",
    "copies": "bigint",
}
LIVE_DAILY_REVENUE = {
    "sale_date": "date",
    "channel": "string",
    "sale_count": "bigint",
    "units": "bigint",
    "revenue": MONEY_TOTAL,
}
LIVE_QUALITY = {
    "window_start": "timestamp",
    "row_count": "bigint",
    "bad_dates": "bigint",
    "bad_quantities": "bigint",
    "bad_prices": "bigint",
    "invalid_rows": "bigint",
    "alert": "boolean",
}
LIVE_RETAILER_LOADS = {
    "retailer_id": "bigint",
    "load_date": "date",
    "first_load": "timestamp",
    "last_load": "timestamp",
    "row_count": "bigint",
}


def to_ddl(columns: ColumnTypes) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
