"""Validate, clean, reject and deduplicate source rows.

The functions expect `source_file`, `line_no` and the twelve source fields. Files are processed independently, and
a malformed line (one with a non-null `bad_line`) never affects the rest of its file.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, isnotnull, isnull, least, struct, when

from tillhouse.functions.cleaners import (
    blank_to_null,
    fill_location,
    normalize_date,
    strip_currency,
)
from tillhouse.functions.rules import RULES, failed_rules, row_is_valid
from tillhouse.operators.columns import evaluate_once
from tillhouse.operators.joins import lookup_join, with_size_estimate
from tillhouse.operators.picking import first_per_key
from tillhouse.schemas import FIELDS


class Cleaning(StrEnum):
    """Controls which files are cleaned. With IF_INVALID, a fully valid file is stored with its original values."""

    IF_INVALID = "if_invalid"
    ALWAYS = "always"


def build_cleaning_expressions(blank_pattern: str | None = None) -> dict[str, Column]:
    """Return an expression for the cleaned string value of each of the twelve fields.

    Locations are filled before single-space values are converted to null, so a blank location is null, not Unknown.
    """
    string_cols = {name: F.col(name).cast("string") for name in FIELDS}
    string_cols["location"] = fill_location(string_cols["location"])
    fields = {
        name: blank_to_null(col, blank_pattern) for name, col in string_cols.items()
    }
    return fields | {
        "price": strip_currency(fields["price"]),
        "saledate": normalize_date(fields["saledate"]),
    }


def clean_rows(df: DataFrame, blank_pattern: str | None = None) -> DataFrame:
    """Clean every row and add a `changed` flag that is true if any field differs from its source value."""
    cleaned = df.withColumn("_delivered", struct(*FIELDS)).withColumns(
        build_cleaning_expressions(blank_pattern)
    )
    return cleaned.withColumn("changed", struct(*FIELDS) != F.col("_delivered")).drop(
        "_delivered"
    )


def validate_rows(df: DataFrame) -> DataFrame:
    """Return each row's validity flags: one per rule, `row_ok` for all rules and `file_ok` for its whole file."""
    flags = {f"{rule.name}_ok": rule.passes(rule.field) for rule in RULES}
    validated = _with_file_validity(df).withColumns(flags)
    return validated.select(
        "source_file", "line_no", *flags, least(*flags).alias("row_ok"), "file_ok"
    )


def deduplicate_within_files(
    df: DataFrame, keys: Sequence[str] = ("saleid",)
) -> DataFrame:
    """Keep the first row per file and key (exact string match), with a `duplicates_removed` count."""
    # Put the highest-cardinality column first, because Spark's sort compares cached prefixes of the first sort key.
    return first_per_key(
        df, [*keys, "source_file"], ["line_no"], duplicates_removed=F.count("*") - 1
    )


def clean_and_validate(df: DataFrame, cleaning: Cleaning) -> DataFrame:
    """Apply the cleaning mode, adding the remaining `failed_rules` and the original fields as `delivered`.

    If the input already has the file-level validity flag `file_ok`, it is reused to avoid an extra pass.
    """
    fields = build_cleaning_expressions()
    if cleaning == Cleaning.IF_INVALID:
        df = df if "file_ok" in df.columns else _with_file_validity(df)
        fields = {
            name: when(F.col("file_ok"), F.col(name)).otherwise(value)
            for name, value in fields.items()
        }
    cleaned = (
        df.withColumn("delivered", struct(*FIELDS)).withColumns(fields).drop("file_ok")
    )
    return cleaned.select("*", evaluate_once(failed_rules=failed_rules()))


def get_accepted_rows(validated: DataFrame, observation: Observation) -> DataFrame:
    """Return the valid, deduplicated rows to ingest. An invalid row never displaces a later valid duplicate.

    Rows with a `bad_line` are also dropped. When the result is written, `observation` collects row counts by outcome.
    Dropped rows pass through the shuffle, aggregated to one per file and reason, so retries do not double-count them.
    """
    reject_reason = F.col("fate")
    row_count = F.col("duplicates_removed") + 1
    bad_line_reason = when(F.col("line_no") == 1, "header").otherwise("malformed")
    classified = validated.withColumn(
        "fate",
        when(isnull("bad_line"), F.col("failed_rules")).otherwise(bad_line_reason),
    )
    classified = classified.withColumn(
        "saleid", when(reject_reason == "", F.col("saleid"))
    )
    deduped = deduplicate_within_files(
        classified.drop("failed_rules", "delivered", "bad_line"), ["saleid", "fate"]
    )
    counts = {
        "loaded": when(reject_reason == "", 1),
        "malformed": when(reject_reason == "malformed", row_count),
        "invalid": when(~reject_reason.isin("", "malformed", "header"), row_count),
        "duplicates": when(reject_reason == "", row_count - 1),
        **{
            rule.name: when(reject_reason.contains(rule.name), row_count)
            for rule in RULES
        },
    }
    observed = deduped.observe(
        observation, *(F.sum(count).alias(name) for name, count in counts.items())
    )
    return observed.filter(reject_reason == "").drop("fate", "duplicates_removed")


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return rejected rows with their source values: `invalid` with `failed_rules`, `duplicate` with `kept_line_no`."""
    # Wrap the sale id in a struct to make the join key null-safe.
    keyed = validated.select(
        "source_file",
        "line_no",
        "failed_rules",
        "delivered",
        struct("saleid").alias("_sale"),
    )
    is_valid = F.col("failed_rules") == ""
    first_occurrences = (
        keyed.filter(is_valid)
        .groupBy("source_file", "_sale")
        .agg(F.min("line_no").alias("kept_line_no"), F.count("*").alias("_copies"))
        .filter(F.col("_copies") > 1)
        .drop("_copies")
    )
    joined = lookup_join(
        keyed, with_size_estimate(first_occurrences), ["source_file", "_sale"]
    )
    return joined.filter(~is_valid | (F.col("line_no") > F.col("kept_line_no"))).select(
        "source_file",
        "line_no",
        when(is_valid, "duplicate").otherwise("invalid").alias("outcome"),
        when(~is_valid, F.col("failed_rules")).alias("failed_rules"),
        when(is_valid, F.col("kept_line_no")).alias("kept_line_no"),
        "delivered.*",
    )


def _with_file_validity(df: DataFrame) -> DataFrame:
    row_passes = (
        isnotnull("bad_line") | row_is_valid()
        if "bad_line" in df.columns
        else row_is_valid()
    )
    file_validity = df.groupBy("source_file").agg(bool_and(row_passes).alias("file_ok"))
    return lookup_join(df, with_size_estimate(file_validity), "source_file", "inner")
