"""Ingest CSV files as they arrive in a folder, with exactly-once semantics."""

from datetime import date, timedelta
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.lake import Lake
from tillhouse.plans.dimensions import (
    DEFAULT_CALENDAR,
    Calendar,
    reduce_to_dimension_rows,
    refresh_dimensions,
)
from tillhouse.plans.ingest import ingest_rows
from tillhouse.plans.screening import Cleaning
from tillhouse.plans.warehouse import insert_facts, unstored_sales
from tillhouse.session import resolve_run_timestamp
from tillhouse.sources.archive import archive_files, validate_archive_outside_inbox
from tillhouse.sources.deliveries import (
    report_ignored_paths,
    parse_scanned_files,
    scan_lines,
)
from tillhouse.sources.files import get_qualified_uri
from tillhouse.sources.tables import Epoch
from tillhouse.streaming.runner import (
    MAX_BYTES_PER_BATCH,
    create_file_stream_reader,
    start,
)


def watch_inbox(
    lake: Lake,
    inbox: str,
    *,
    by_header: bool = False,
    warehouse: bool = False,
    calendar: Calendar = DEFAULT_CALENDAR,
    quarantine: bool = False,
    archive: str | None = None,
    run_date: date | None = None,
    every: timedelta | None = None,
    portion_bytes: int | None = MAX_BYTES_PER_BATCH,
) -> StreamingQuery:
    """Start a stream that ingests new files and optionally loads them into the warehouse and archives them.

    Files must land atomically and are always cleaned. On restart Spark replays the unfinished micro-batch: the raw
    table detects the replay, and downstream steps are idempotent. See `create_file_stream_reader` for backlog handling.

    Each micro-batch is loaded independently and skipped rows are never retried, so a sale must include its own
    product and retailer names. Otherwise, whether it loads would depend on which other files were in the same batch.
    """
    if archive:
        validate_archive_outside_inbox(lake.spark, archive, inbox)

    def process_batch(lines_df: DataFrame, epoch: Epoch) -> None:
        now = resolve_run_timestamp()
        if every:
            report_ignored_paths(lake.spark, inbox)
        parsed_df = parse_scanned_files(
            lines_df, inbox, by_header, odd_headers=quarantine
        )
        raw_df, _ = ingest_rows(
            lake,
            parsed_df,
            cleaning=Cleaning.ALWAYS,
            quarantine=quarantine,
            now=now,
            epoch=epoch,
        )
        if warehouse:
            refresh_dimensions(
                lake, reduce_to_dimension_rows(raw_df), now, calendar, in_place=True
            )
            insert_facts(
                lake,
                unstored_sales(
                    lake, raw_df.dropna(subset=["productname", "retailername"])
                ),
                now,
            )
        if archive:
            archive_files(lines_df, inbox, archive, run_date or now.date())

    query_name = f"inbox-{uuid5(NAMESPACE_URL, get_qualified_uri(lake.spark, inbox))}"
    report_ignored_paths(lake.spark, inbox)
    return start(
        scan_lines(create_file_stream_reader(lake.spark, portion_bytes), inbox),
        lake,
        query_name,
        process_batch,
        every=every,
    )
