"""Trimming and case folding, limited to ASCII so that results are locale-independent."""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, translate

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim(text: ColumnOrName) -> Column:
    """Remove leading and trailing ASCII whitespace. Spark's built-in `trim` removes only spaces."""
    return btrim(text, lit(whitespace))


def has_content(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character. Null input returns null."""
    return as_column(text).rlike(r"\S")


def normalize_text(text: ColumnOrName) -> Column:
    """Trim the text and lowercase its ASCII letters."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)
