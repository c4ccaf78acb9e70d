"""Queries for ingesting input files into the raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.plans import screening
from tillhouse.plans.ingest import ingest_files
from tillhouse.queries import RUN_TIME
from tillhouse.queries.sql_parts import (
    FIELD_LIST,
    CSV_SCAN_CTES,
    SPLIT_LINES_CTE,
    cell_at,
    cleaned,
    validate_rows_sql,
    build_ingest_ctes,
)
from tillhouse.schemas import FIELDS, HEADER_NAMES
from tillhouse.sources.deliveries import read_deliveries
from tillhouse.sources.snapshots import load, restore_inbox, create_scratch_lake


def csv_scan(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the inbox files as twelve string columns, preserving malformed lines in `bad_line`."""
    return read_deliveries(spark, restore_inbox(spark, snapshot)).select(
        "source_file", *FIELDS, "bad_line"
    )


CSV_SCAN_SQL = f"WITH {CSV_SCAN_CTES} SELECT * EXCLUDE (line_no) FROM scanned"


def csv_scan_by_header(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the inbox files by header name to tolerate extra, missing or reordered columns."""
    feed_df = read_deliveries(spark, restore_inbox(spark, snapshot), by_header=True)
    return feed_df.select("source_file", *FIELDS, "bad_line")


_NAMED_CELLS_SQL = ", ".join(
    cell_at(
        f"""least(list_position(header, '{header_name}'), list_position(header, '"{header_name}"'))"""
    )
    + f" AS {name}"
    for name, header_name in HEADER_NAMES.items()
)
CSV_SCAN_BY_HEADER_SQL = f"""
    WITH {SPLIT_LINES_CTE}
    SELECT source_file, {_NAMED_CELLS_SQL}, CASE WHEN cells IS NULL THEN line_text END AS bad_line
    FROM (SELECT *, CASE WHEN len(written) = len(header) THEN written END AS cells FROM split_lines)"""


def validate_feed(spark: SparkSession, snapshot: str) -> DataFrame:
    """Validate each feed row's date, quantity and price. A file is valid only if all its rows pass."""
    return screening.validate_rows(load(spark, snapshot, "feed_rows"))


VALIDATE_FEED_SQL = f"""
    SELECT source_file, line_no, date_ok, quantity_ok, price_ok, row_ok,
        bool_and(row_ok) OVER (PARTITION BY source_file) AS file_ok
    FROM {validate_rows_sql("feed_rows")}"""


def clean_feed(spark: SparkSession, snapshot: str) -> DataFrame:
    """Fill missing locations, null out single-space values, strip the currency and normalise slash-separated dates."""
    return screening.clean_rows(load(spark, snapshot, "feed_rows"))


CLEAN_FEED_SQL = f"""
    SELECT c.*, c IS DISTINCT FROM f AS changed
    FROM {cleaned("feed_rows")} c JOIN feed_rows f ON c.source_file = f.source_file AND c.line_no = f.line_no"""


def dedupe_keep_first(spark: SparkSession, snapshot: str) -> DataFrame:
    """Keep the first row per sale id within each file, and count the duplicates removed."""
    return screening.deduplicate_within_files(load(spark, snapshot, "feed_rows"))


DEDUPE_KEEP_FIRST_SQL = """
    SELECT *, count(*) OVER (PARTITION BY source_file, saleid) - 1 AS duplicates_removed FROM feed_rows
    QUALIFY line_no = min(line_no) OVER (PARTITION BY source_file, saleid)"""


def ingest_quarantine(spark: SparkSession, snapshot: str) -> DataFrame:
    """Quarantine rejected rows with their original values and rejection reason, so that senders can fix them."""
    lake = create_scratch_lake(spark)
    validated_df = screening.clean_and_validate(
        load(spark, snapshot, "feed_rows"), screening.Cleaning.IF_INVALID
    )
    rejected_df = screening.get_rejected_rows(validated_df)
    lake.quarantine.append(
        rejected_df.withColumns({"bad_line": lit(None), "refused_at": lit(RUN_TIME)})
    )
    return lake.quarantine.read().select(*rejected_df.columns)


INGEST_QUARANTINE_SQL = f"""
    WITH {build_ingest_ctes("feed_rows")},
    fates AS (
        SELECT source_file, line_no, if(row_ok, 'duplicate', 'invalid') AS outcome,
            nullif(concat_ws(',', if(date_ok, NULL, 'date'), if(quantity_ok, NULL, 'quantity'),
                if(price_ok, NULL, 'price')), '') AS failed_rules,
            if(row_ok, min(line_no) OVER (PARTITION BY source_file, saleid, row_ok), NULL) AS kept_line_no
        FROM screened)
    SELECT * FROM fates JOIN feed_rows USING (source_file, line_no) WHERE kept_line_no IS DISTINCT FROM line_no"""


def ingest_csv_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest the inbox files into an empty raw table, one batch per file, and return that table."""
    lake = create_scratch_lake(spark)
    ingest_files(lake, restore_inbox(spark, snapshot), now=RUN_TIME)
    return lake.raw.read().select("source_file", *FIELDS, "batch_id", "inserted_at")


# Excludes batch_id and inserted_at, which vary between loads.
INGEST_CSV_FILES_SQL = f"WITH {CSV_SCAN_CTES}, {build_ingest_ctes('well_formed')} SELECT source_file, {FIELD_LIST} FROM ingested"
