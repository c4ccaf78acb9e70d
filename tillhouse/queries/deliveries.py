"""Pre-load validation and profiling queries for input files."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import profiling
from tillhouse.plans.constraints import (
    ConstraintError,
    validate_and_append,
    find_constraint_violations,
)
from tillhouse.quality import deliveries
from tillhouse.queries.sql_parts import (
    NUMBER_PATTERN,
    CSV_SCAN_CTES,
    as_date,
    as_integer,
    as_price,
    cleaned,
    format_per_field,
    validate_rows_sql,
    build_ingest_ctes,
    trim_sql,
)
from tillhouse.schemas import FIELDS
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.snapshots import TABLES, load
from tillhouse.sources.tables import Table

_CELLS_SQL = format_per_field(
    "SELECT source_file, line_no, '{name}' AS column_name, {name} AS cell FROM feed_rows",
    " UNION ALL ",
)


def csv_header_check(spark: SparkSession, snapshot: str) -> DataFrame:
    """Check each inbox file's header against the expected columns."""
    return deliveries.check_headers(load(spark, snapshot, "inbox_lines"))


CSV_HEADER_CHECK_SQL = f"""
    WITH marked AS (SELECT *, line_no = min(line_no) OVER (PARTITION BY source_file) AS is_header FROM inbox_lines),
    per_file AS (
        SELECT source_file, string_split(max(line_text) FILTER (is_header), ',') AS given,
            ['SaleID', 'ProductID', 'ProductName', 'Brand', 'Category', 'RetailerID', 'RetailerName', 'Channel',
                'Location', 'Quantity', 'Price', 'Date'] AS expected,
            count(*) FILTER (NOT is_header AND {trim_sql("line_text")} <> '') AS data_lines
        FROM marked GROUP BY source_file)
    SELECT source_file, given = expected AS header_ok,
        coalesce(array_to_string([n FOR n IN expected IF NOT list_contains(given, n)], ','), '') AS missing_columns,
        coalesce(array_to_string([n FOR n IN given IF NOT list_contains(expected, n)], ','), '') AS extra_columns,
        data_lines
    FROM per_file"""


def ingest_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the malformed, invalid, duplicate and loaded rows in each inbox file."""
    return deliveries.audit_ingest(load(spark, snapshot, "inbox_lines"))


INGEST_AUDIT_SQL = f"""
    WITH {CSV_SCAN_CTES}, {build_ingest_ctes("well_formed")},
    counts AS (
        SELECT source_file,
            (SELECT count(*) FROM scanned r WHERE r.source_file = f.source_file) AS rows_read,
            (SELECT count(bad_line) FROM scanned r WHERE r.source_file = f.source_file) AS malformed,
            (SELECT count(*) FROM {validate_rows_sql("well_formed")} r WHERE r.source_file = f.source_file AND NOT row_ok)
                AS invalid_before,
            (SELECT count(*) FROM screened r WHERE r.source_file = f.source_file AND NOT row_ok) AS invalid_after,
            (SELECT count(*) FROM screened r WHERE r.source_file = f.source_file AND row_ok) AS valid_after,
            (SELECT count(*) FROM ingested r WHERE r.source_file = f.source_file) AS loaded
        FROM (SELECT DISTINCT source_file FROM inbox_lines) f)
    SELECT source_file, rows_read, malformed, invalid_before, invalid_before > 0 AS cleaned, invalid_after,
        valid_after - loaded AS duplicates, loaded
    FROM counts"""


def violation_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the failure count and the first ten invalid values for each file and validation rule."""
    return deliveries.sample_rule_violations(load(spark, snapshot, "feed_rows"))


VIOLATION_REPORT_SQL = f"""
    WITH judged AS {validate_rows_sql("feed_rows")},
    violations AS (
        SELECT source_file, 'date' AS rule_name, line_no, saledate AS bad_value FROM judged WHERE NOT date_ok
        UNION ALL SELECT source_file, 'quantity', line_no, quantity FROM judged WHERE NOT quantity_ok
        UNION ALL SELECT source_file, 'price', line_no, price FROM judged WHERE NOT price_ok)
    SELECT source_file, rule_name,
        row_number() OVER (PARTITION BY source_file, rule_name ORDER BY line_no)::INT AS sample_no,
        line_no, bad_value, count(*) OVER (PARTITION BY source_file, rule_name) AS failures
    FROM violations QUALIFY sample_no <= 10"""


def check_constraints(spark: SparkSession, snapshot: str) -> DataFrame:
    """Try to append the feed rows under length, not-null, type and primary key constraints; return the violations."""
    feed_df = load(spark, snapshot, "feed_rows")
    facts_df = load(spark, snapshot, "wh_fact")
    try:
        validate_and_append(
            Table(spark, create_scratch_folder(spark, "guarded"), TABLES["feed_rows"]),
            feed_df,
            facts_df,
        )
    except ConstraintError as error:
        return error.violations
    return find_constraint_violations(feed_df, facts_df)


CHECK_CONSTRAINTS_SQL = f"""
    WITH cells AS ({_CELLS_SQL}),
    claims AS (SELECT source_file, line_no, {as_integer("saleid")} AS sale_id FROM feed_rows)
    SELECT source_file, line_no, column_name, 'max_length' AS rule_name FROM cells
    WHERE length(cell) > CASE WHEN column_name IN ('productname', 'retailername', 'location') THEN 255
        WHEN column_name IN ('brand', 'category', 'price') THEN 100 ELSE 50 END
    UNION ALL SELECT source_file, line_no, column_name, 'not_null' FROM cells
    WHERE cell IS NULL AND column_name NOT IN ('brand', 'category', 'location')
    UNION ALL SELECT source_file, line_no, column_name, 'data_type' FROM cells
    WHERE cell IS NOT NULL AND CASE WHEN column_name LIKE '%id' THEN {as_integer("cell")} IS NULL
        WHEN column_name = 'quantity' THEN {as_integer("cell", "INT")} IS NULL
        WHEN column_name = 'price' THEN {as_price("cell")} IS NULL
        WHEN column_name = 'saledate' THEN {as_date("cell")} IS NULL END
    UNION ALL SELECT source_file, line_no, 'saleid', 'primary_key' FROM (
        SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY source_file, line_no) AS copy_no
        FROM claims WHERE sale_id IS NOT NULL)
    WHERE copy_no > 1 OR sale_id IN (SELECT sale_id FROM wh_fact)"""


def profile_missing(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count null and single-space values per column in each input file."""
    return profiling.count_missing_values(
        load(spark, snapshot, "feed_rows"), FIELDS, by=["source_file"]
    )


PROFILE_MISSING_SQL = f"""
    SELECT source_file, column_name, count(*) AS row_count, count(*) FILTER (cell IS NULL) AS null_count,
        count(*) FILTER (cell = ' ') AS blank_count
    FROM ({_CELLS_SQL}) GROUP BY ALL"""


def profile_types(spark: SparkSession, snapshot: str) -> DataFrame:
    """Infer column types for each input file, with counts of integer, decimal and non-numeric values."""
    return profiling.infer_column_types(
        load(spark, snapshot, "feed_rows"), FIELDS, by=["source_file"]
    )


PROFILE_TYPES_SQL = f"""
    SELECT source_file, column_name, count({as_integer("cell")}) AS integer_values,
        count(*) FILTER (regexp_full_match({trim_sql("cell")}, '{NUMBER_PATTERN}')) - integer_values AS decimal_values,
        count(cell) - integer_values - decimal_values AS other_values,
        CASE WHEN other_values > 0 THEN 'string' WHEN integer_values > 0 AND decimal_values = 0 THEN 'bigint'
            ELSE 'double' END AS inferred_type
    FROM ({_CELLS_SQL}) GROUP BY source_file, column_name"""


def profile_suspect_rows(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the feed rows with a blank product id or a price that is not all digits."""
    return deliveries.find_suspect_rows(load(spark, snapshot, "feed_rows"))


PROFILE_SUSPECT_ROWS_SQL = """
    SELECT 'blank_product' AS finding, * FROM feed_rows WHERE productid = ' '
    UNION ALL SELECT 'non_numeric_price', * FROM feed_rows WHERE NOT regexp_full_match(price, '[0-9]+')"""


def feed_preview(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the first ten rows of each input file."""
    return deliveries.preview(load(spark, snapshot, "feed_rows"))


FEED_PREVIEW_SQL = """
    SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY line_no)::INT AS row_no,
        * EXCLUDE (source_file)
    FROM feed_rows QUALIFY row_no <= 10"""


def retailer_quality_scorecard(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report data quality per retailer: invalid rows, rows repaired by cleaning and rejected rows."""
    return deliveries.build_retailer_scorecard(load(spark, snapshot, "feed_rows"))


RETAILER_QUALITY_SCORECARD_SQL = f"""
    SELECT {as_integer("w.retailerid")} AS retailer_id, count(*) AS row_count,
        count(DISTINCT source_file) AS file_count, count(*) FILTER (NOT w.row_ok) AS invalid_rows,
        count(*) FILTER (NOT w.row_ok AND c.row_ok) AS repaired_rows, count(*) FILTER (NOT c.row_ok) AS rejected_rows,
        rejected_rows / row_count AS reject_rate
    FROM {validate_rows_sql("feed_rows")} w JOIN {validate_rows_sql(cleaned("feed_rows"))} c USING (source_file, line_no) GROUP BY 1"""
