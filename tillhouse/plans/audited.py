"""The daily audited load, which reconciles every line from the source file to the warehouse fact table."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    count,
    count_if,
    isnull,
    lit,
    size,
    split,
    struct,
    when,
)

from tillhouse.functions.parsing import readable_id
from tillhouse.functions.text import has_content
from tillhouse.lake import Lake
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.merging import merge_by_key, find_new_rows, prune_by_keys
from tillhouse.plans.dimensions import DEFAULT_CALENDAR, Calendar
from tillhouse.plans.ingest import ingest_rows, build_quarantine_rows
from tillhouse.plans.screening import Cleaning, clean_and_validate
from tillhouse.plans.warehouse import load_warehouse
from tillhouse.schemas import HEADER_NAMES
from tillhouse.session import resolve_run_timestamp
from tillhouse.sources.deliveries import (
    number_lines,
    report_ignored_paths,
    parse_lines_by_header,
    scan_lines,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table

log = logging.getLogger(__name__)

_NEEDED_COLUMNS = [
    HEADER_NAMES[name] for name in ("saleid", "quantity", "price", "saledate")
]
_FAILURE_COUNTS = {
    "date": "bad_dates",
    "quantity": "bad_quantities",
    "price": "bad_prices",
}


def run_audited_load(
    lake: Lake,
    inbox: str,
    *,
    calendar: Calendar = DEFAULT_CALENDAR,
    now: datetime | None = None
) -> DataFrame:
    """Load new files into the warehouse, mapping columns by header, and return the audit records for all files.

    A whole file is rejected if its header lacks the sale id, quantity, price or date, or has an unknown or duplicate
    column. Rejected files are rechecked on every run, so they can be resent. Malformed, invalid and duplicate lines
    are quarantined. Files are tracked by name and never loaded into a table twice, so runs are idempotent.
    """
    now = resolve_run_timestamp(now)
    report_ignored_paths(lake.spark, inbox)
    lines = number_lines(scan_lines(lake.spark.read, inbox), inbox)
    processed_files = lake.file_accounts.read().filter("status = 'accepted'")
    pending_files = materialize(
        find_new_rows(processed_files, _validate_headers(lines), ["source_file"])
    )
    for rejected_file in pending_files.filter("status = 'refused'").toLocalIterator():
        log.warning(
            "%s is refused for its header: %s",
            rejected_file.source_file,
            ",".join(rejected_file.names),
        )

    accepted_files = pending_files.filter("status = 'accepted'").select(
        "source_file", "names"
    )
    parsed_df = materialize(parse_lines_by_header(lines, accepted_files))
    lake.quarantine.append(
        build_quarantine_rows(
            clean_and_validate(
                _exclude_loaded_files(lake.quarantine, parsed_df), Cleaning.IF_INVALID
            ),
            now,
        )
    )
    ingest_rows(lake, _exclude_loaded_files(lake.raw, parsed_df), now=now)
    load_warehouse(lake, calendar=calendar, now=now)

    audit_df = pending_files.drop("names")
    for counts in (
        _count_rejected_rows(lake, accepted_files),
        _arrivals(lake, accepted_files),
    ):
        audit_df = audit_df.join(counts, "source_file", "left")
    lake.file_accounts.replace(
        merge_by_key(lake.file_accounts.read(), audit_df.fillna(0), ["source_file"])
    )
    return lake.file_accounts.read()


def _validate_headers(lines: DataFrame) -> DataFrame:
    is_header = col("line_no") == 1
    file_summaries = lines.groupBy("source_file").agg(
        split(F.max(when(is_header, col("line_text"))), ",").alias("names"),
        count_if(~is_header & has_content("line_text")).alias("rows_read"),
    )
    known_cols = array_intersect("names", lit(list(HEADER_NAMES.values())))
    is_valid = (size(known_cols) == size("names")) & (
        size(array_except(lit(_NEEDED_COLUMNS), "names")) == 0
    )
    return file_summaries.withColumn(
        "status", when(is_valid, "accepted").otherwise("refused")
    )


def _exclude_loaded_files(table: Table, df: DataFrame) -> DataFrame:
    return lookup_join(
        df,
        materialize(table.read().select("source_file").distinct()),
        "source_file",
        "left_anti",
    )


def _count_rejected_rows(lake: Lake, accepted_files: DataFrame) -> DataFrame:
    quarantined_df = lookup_join(
        lake.quarantine.read(), accepted_files, "source_file", "left_semi"
    )
    outcome = col("outcome")
    return quarantined_df.groupBy("source_file").agg(
        count_if(outcome == "malformed").alias("malformed"),
        count_if(outcome == "invalid").alias("invalid_after"),
        count_if(outcome == "duplicate").alias("duplicates"),
        *(
            count_if(col("failed_rules").contains(rule)).alias(name)
            for rule, name in _FAILURE_COUNTS.items()
        ),
    )


def _arrivals(lake: Lake, accepted_files: DataFrame) -> DataFrame:
    """Count each file's raw rows by load outcome. A fact is pre-existing unless its lineage points to one of these rows."""
    raw_df = lookup_join(lake.raw.read(), accepted_files, "source_file", "left_semi")
    sales = materialize(
        raw_df.select("source_file", "src_pos", readable_id("saleid").alias("sale_id"))
    )
    facts = lake.fact_sales.read_located().select(
        "sale_id", struct("src_pos").alias("fact")
    )
    is_new = col("fact.src_pos") >= sales.agg(F.min("src_pos")).first()[0]
    outcome = (
        when(col("fact.src_pos") == col("src_pos"), "inserted")
        .when(isnull("fact") | is_new, "skipped")
        .otherwise("already_stored")
    )
    outcome_counts = (
        count_if(outcome == name).alias(name)
        for name in ("already_stored", "inserted", "skipped")
    )
    joined_df = lookup_join(
        sales, prune_by_keys(facts, sales.select("sale_id")), "sale_id"
    )
    return joined_df.groupBy("source_file").agg(
        count("*").alias("loaded"), *outcome_counts
    )
