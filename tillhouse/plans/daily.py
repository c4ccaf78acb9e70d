"""Daily warehouse and mart jobs. Each runs its steps in order and stops at the first error; both are safe to rerun."""

import logging
from dataclasses import dataclass
from datetime import datetime

from tillhouse.lake import Lake
from tillhouse.operators.checks import describe_failures
from tillhouse.plans.dimensions import DEFAULT_CALENDAR, Calendar
from tillhouse.plans.ingest import IngestReport, ingest_if_empty
from tillhouse.plans.marts import build_marts
from tillhouse.plans.warehouse import load_warehouse
from tillhouse.session import resolve_run_timestamp
from tillhouse.sources.archive import archive_files, validate_archive_outside_inbox
from tillhouse.sources.deliveries import scan_pending_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WarehouseRun:
    ingest: IngestReport
    facts_inserted: int
    files_archived: int


@dataclass(frozen=True)
class MartRun:
    ingest: IngestReport
    failed_tests: list[str]


def run_daily_warehouse(
    lake: Lake,
    inbox: str,
    archive: str,
    *,
    by_header: bool = False,
    quarantine: bool = False,
    calendar: Calendar = DEFAULT_CALENDAR,
    now: datetime | None = None,
) -> WarehouseRun:
    """Check for input files, ingest them if the raw table is empty, load the warehouse and archive the files.

    Raises FileNotFoundError before writing anything if there are no input files. Once the raw table has
    rows, new files are archived but not ingested: load them with `ingest_files` or `watch_inbox`.
    """
    now = resolve_run_timestamp(now)
    validate_archive_outside_inbox(lake.spark, archive, inbox)
    pending_lines = scan_pending_lines(lake.spark, inbox)
    lake.raw.create()
    ingest_report = ingest_if_empty(
        lake, inbox, by_header=by_header, quarantine=quarantine, now=now
    )
    if ingest_report.rows_before:
        log.warning(
            "the files in %s are archived without being ingested, as the raw table has rows",
            inbox,
        )
    facts_inserted = load_warehouse(lake, calendar=calendar, now=now)
    return WarehouseRun(
        ingest_report,
        facts_inserted,
        archive_files(pending_lines, inbox, archive, now.date()),
    )


def run_daily_marts(
    lake: Lake,
    inbox: str,
    *,
    by_header: bool = False,
    quarantine: bool = False,
    now: datetime | None = None,
) -> MartRun:
    """Ingest input files if the raw table is empty, then build all mart models and run their data tests."""
    now = resolve_run_timestamp(now)
    ingest_report = ingest_if_empty(
        lake, inbox, by_header=by_header, quarantine=quarantine, now=now
    )
    failed_tests = describe_failures(build_marts(lake, test=True, now=now))
    for failure in failed_tests:
        log.warning("failed test %s", failure)
    return MartRun(ingest_report, failed_tests)
