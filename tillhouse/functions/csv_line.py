"""Strict parsing of a single physical CSV line into fields.

Spark's CSV parser silently tolerates malformed quoting: it accepts an unclosed quote and text after a
closing one. Such lines were usually truncated or corrupted in transit, so they must be detected.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from tillhouse.functions.text import ColumnOrName, as_column

# Tokens that source systems use for a missing value.
MISSING_TOKENS = ["", "NA", "N/A", "NULL", "null", "NaN", "nan"]

# A quoted field (quotes escaped by doubling) or an unquoted field (must not start with a quote).
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'


def split_cells(line: ColumnOrName) -> Column:
    """Split a line into an array of unquoted fields, or return null if its quoting is malformed."""
    line = as_column(line)
    is_well_formed = line.rlike(rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z")
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, transform(raw_fields, _unquote)
    )


def missing_token_to_null(cell: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~cell.isin(MISSING_TOKENS), cell)


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"'), unquoted).otherwise(cell)
