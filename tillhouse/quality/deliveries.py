"""Data quality reports on delivered files, intended for data providers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    min_by,
    split,
    struct,
    when,
)

from tillhouse.functions.cleaners import SINGLE_SPACE
from tillhouse.functions.parsing import readable_id, readable_price
from tillhouse.functions.rules import RULES, row_is_valid
from tillhouse.functions.text import has_content
from tillhouse.operators.columns import (
    evaluate_once,
    explode_matching_cases,
    named_struct,
)
from tillhouse.operators.merging import find_new_rows
from tillhouse.operators.picking import last_per_key, top_per_key
from tillhouse.plans.screening import (
    Cleaning,
    build_cleaning_expressions,
    clean_and_validate,
)
from tillhouse.schemas import FIELDS, HEADER_NAMES
from tillhouse.sources.deliveries import parse_stored_lines
from tillhouse.sources.scratch import materialize


def check_headers(lines_df: DataFrame) -> DataFrame:
    """Report per file whether the header matches exactly, any missing or extra columns, and the data line count."""
    file_stats_df = lines_df.groupBy("source_file").agg(
        min_by("line_text", "line_no").alias("header"),
        count_if(has_content("line_text")).alias("filled"),
    )
    actual = split("header", ",")
    expected = lit(list(HEADER_NAMES.values()))
    return file_stats_df.select(
        "source_file",
        (actual == expected).alias("header_ok"),
        array_join(array_except(expected, actual), ",").alias("missing_columns"),
        array_join(
            F.filter(actual, lambda name: ~array_contains(expected, name)), ","
        ).alias("extra_columns"),
        (col("filled") - has_content("header").cast("int")).alias("data_lines"),
    )


def audit_ingest(lines_df: DataFrame) -> DataFrame:
    """Count each file's rows by ingest outcome: rows_read = malformed + invalid_after + duplicates + loaded."""
    parsed_df = materialize(parse_stored_lines(lines_df))
    is_well_formed = isnull("bad_line")
    input_counts_df = parsed_df.groupBy("source_file").agg(
        count("*").alias("rows_read"),
        count("bad_line").alias("malformed"),
        count_if(is_well_formed & ~row_is_valid()).alias("invalid_before"),
    )
    valid_df = clean_and_validate(
        parsed_df.filter(is_well_formed), Cleaning.IF_INVALID
    ).filter(col("failed_rules") == "")
    valid_counts_df = valid_df.groupBy("source_file").agg(
        count("*").alias("valid"), count_distinct(struct("saleid")).alias("loaded")
    )
    files_df = lines_df.select("source_file").distinct()
    counts_df = (
        files_df.join(input_counts_df, "source_file", "left")
        .join(valid_counts_df, "source_file", "left")
        .fillna(0)
    )
    return counts_df.select(
        "source_file",
        "rows_read",
        "malformed",
        "invalid_before",
        (col("invalid_before") > 0).alias("cleaned"),
        (col("rows_read") - col("malformed") - col("valid")).alias("invalid_after"),
        (col("valid") - col("loaded")).alias("duplicates"),
        "loaded",
    )


def sample_rule_violations(df: DataFrame, max_samples: int = 10) -> DataFrame:
    """Return the first `max_samples` invalid values per file and rule, with the total count in `failures`."""
    cases = [
        (
            ~rule.passes(rule.field),
            named_struct(rule_name=lit(rule.name), bad_value=rule.field),
        )
        for rule in RULES
    ]
    violations_df = explode_matching_cases(df, ["source_file", "line_no"], cases)
    group_keys = ["source_file", "rule_name"]
    counts_df = violations_df.groupBy(*group_keys).agg(count("*").alias("failures"))
    samples_df = top_per_key(
        violations_df, group_keys, ["line_no"], max_samples, "sample_no"
    )
    return samples_df.join(counts_df, group_keys).select(
        *group_keys, "sample_no", "line_no", "bad_value", "failures"
    )


def preview(df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first `num_rows` rows of each file, without cleaning."""
    preview_df = top_per_key(df, ["source_file"], ["line_no"], num_rows, "row_no")
    return preview_df.select("source_file", "row_no", "line_no", *FIELDS)


def find_suspect_rows(df: DataFrame) -> DataFrame:
    """Flag rows for manual review, once per `finding`: a blank product id, or a price that is not all digits."""
    conditions = {
        "blank_product": col("productid") == SINGLE_SPACE,
        "non_numeric_price": ~col("price").rlike(r"^\d+\z"),
    }
    columns = ["source_file", "line_no", *FIELDS]
    cases = [
        (condition, named_struct(finding=lit(name)))
        for name, condition in conditions.items()
    ]
    return explode_matching_cases(df, columns, cases).select("finding", *columns)


def find_outstanding_rejects(df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Return the latest record and `attempts` count of each unloaded sale whose records all fail validation.

    Rows without a parseable sale id cannot be deduplicated, so each such reject is listed separately.
    """
    validated_df = clean_and_validate(df, Cleaning.ALWAYS).select(
        evaluate_once(
            sale_id=readable_id("saleid"), retailer_id=readable_id("retailerid")
        ),
        "saleid",
        "source_file",
        "line_no",
        "failed_rules",
        readable_price("price").alias("amount"),
    )
    latest_df = last_per_key(
        validated_df.withColumn(
            "own_line", when(isnull("sale_id"), struct("source_file", "line_no"))
        ),
        ["sale_id", "own_line"],
        ["source_file", "line_no"],
        attempts=count("*"),
        repaired=bool_or(col("failed_rules") == ""),
    )
    return find_new_rows(
        facts_df,
        latest_df.filter(~col("repaired")).drop("repaired", "own_line"),
        ["sale_id"],
    )


def build_retailer_scorecard(df: DataFrame) -> DataFrame:
    """Count each retailer's rows that are invalid as delivered, repaired by cleaning, and rejected after cleaning."""
    before_cleaning_df = df.select(
        "*",
        evaluate_once(retailer_id=readable_id("retailerid"), was_valid=row_is_valid()),
    )
    after_cleaning_df = before_cleaning_df.withColumns(
        build_cleaning_expressions()
    ).select(
        "source_file",
        "retailer_id",
        "was_valid",
        evaluate_once(is_valid=col("was_valid") | row_is_valid()),
    )
    scorecard_df = after_cleaning_df.groupBy("retailer_id").agg(
        count("*").alias("row_count"),
        count_distinct("source_file").alias("file_count"),
        count_if(~col("was_valid")).alias("invalid_rows"),
        count_if(~col("was_valid") & col("is_valid")).alias("repaired_rows"),
        count_if(~col("is_valid")).alias("rejected_rows"),
    )
    return scorecard_df.withColumn(
        "reject_rate", col("rejected_rows") / col("row_count")
    )
