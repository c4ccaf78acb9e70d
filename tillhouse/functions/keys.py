"""Deterministic hash keys. They depend only on input values, so they are stable across runs and clusters."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5, regexp_replace

from tillhouse.functions.text import ColumnOrName, as_column

# Placeholder hashed in place of null. It matches dbt_utils, so keys stay joinable with those generated by dbt.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Return the MD5 hex digest of the columns, cast to strings and joined with dashes."""
    string_cols = (
        coalesce(as_column(col).cast("string"), lit(NULL_MARKER)) for col in cols
    )
    return md5(concat_ws("-", *string_cols))


def derived_uuid(*cols: ColumnOrName) -> Column:
    """Return the surrogate key of the columns, formatted as a UUID."""
    return regexp_replace(
        surrogate_key(*cols), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )
