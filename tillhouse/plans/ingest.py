"""Load source CSV files into the raw table."""

import logging
from dataclasses import dataclass, field
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tillhouse.functions.keys import derived_uuid
from tillhouse.functions.rules import RULES, row_is_valid
from tillhouse.lake import Lake
from tillhouse.plans.constraints import enforce_constraints
from tillhouse.plans.screening import (
    Cleaning,
    get_accepted_rows,
    get_rejected_rows,
    clean_and_validate,
)
from tillhouse.session import resolve_run_timestamp, get_observed_metrics
from tillhouse.sources.deliveries import read_deliveries
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Epoch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadStats:
    """Data row counts by outcome for one load. `failures` counts an invalid row once for each rule it fails."""

    loaded: int = 0
    malformed: int = 0
    invalid: int = 0
    duplicates: int = 0
    failures: dict[str, int] = field(default_factory=dict)

    def __str__(self) -> str:
        rule_counts = ", ".join(
            f"{rule}: {count}" for rule, count in self.failures.items()
        )
        invalid = (
            f"{self.invalid} invalid ({rule_counts})" if rule_counts else "0 invalid"
        )
        return f"loaded {self.loaded} rows; dropped {self.malformed} malformed, {invalid}, {self.duplicates} repeated"


@dataclass(frozen=True)
class IngestReport:
    """Row counts and load statistics returned by `ingest_if_empty`."""

    rows_before: int
    rows_loaded: int
    rows_after: int
    account: LoadStats = field(default_factory=LoadStats, compare=False)

    @property
    def status(self) -> str:
        if self.rows_before:
            return "already_present"
        return "loaded" if self.rows_loaded else "nothing_loaded"


def with_lineage(df: DataFrame, now: datetime, position_offset: int) -> DataFrame:
    """Add lineage columns: a shared load timestamp, a batch id per file, and positions following the stored ones."""
    return df.withColumns(
        {
            "src_pos": col("load_pos") + position_offset,
            "inserted_at": lit(now),
            "batch_id": derived_uuid(lit(uuid4().hex), "source_file"),
        }
    )


def ingest_rows(
    lake: Lake,
    df: DataFrame,
    *,
    cleaning: Cleaning = Cleaning.IF_INVALID,
    quarantine: bool = False,
    strict: bool = False,
    now: datetime | None = None,
    epoch: Epoch | None = None,
) -> tuple[DataFrame, LoadStats]:
    """Clean, validate and deduplicate source rows, and append the accepted ones to the raw table.

    Returns the rows as stored and the load statistics, which are empty if `epoch` was already loaded.

    All file batches are committed atomically. With `quarantine`, rejected rows are written to the quarantine
    table first, so a failure between the two writes can duplicate them but never lose them. With `strict`,
    nothing is written and ConstraintError is raised if an accepted row violates a length, null, type or key constraint.
    """
    now = resolve_run_timestamp(now)
    observation = Observation()
    if (already_loaded := lake.raw.appended_in(epoch)) is not None:
        return already_loaded, LoadStats()
    validated = clean_and_validate(df, cleaning)
    accepted = get_accepted_rows(validated, observation)
    if strict:
        accepted = materialize(accepted)
        enforce_constraints(accepted, lake.fact_sales.read())
    if quarantine:
        lake.quarantine.append(build_quarantine_rows(validated, now), epoch)
    appended = lake.raw.append(
        with_lineage(accepted, now, lake.raw.last_serial()), epoch
    )

    counts = get_observed_metrics(observation)
    failures = {
        rule.name: counts.pop(rule.name) for rule in RULES if rule.name in counts
    }
    stats = LoadStats(**counts, failures=failures)
    log.info("%s", stats)
    return appended, stats


def build_quarantine_rows(validated: DataFrame, now: datetime) -> DataFrame:
    """Build quarantine records for malformed, invalid and duplicate rows and for unexpected headers."""
    malformed = validated.filter(isnotnull("bad_line")).select(
        "source_file", "line_no", "bad_line"
    )
    outcome = when(col("line_no") == 1, "header").otherwise("malformed")
    rejected = get_rejected_rows(validated.filter(isnull("bad_line")))
    quarantined = rejected.unionByName(
        malformed.withColumn("outcome", outcome), allowMissingColumns=True
    )
    return quarantined.withColumn("refused_at", lit(now))


def ingest_with_account(
    lake: Lake,
    inbox: str,
    *,
    by_header: bool = False,
    cleaning: Cleaning = Cleaning.IF_INVALID,
    quarantine: bool = False,
    strict: bool = False,
    now: datetime | None = None,
) -> LoadStats:
    """Ingest a file, directory or glob as one batch per file, and return the counts of loaded and dropped rows.

    Processed files are not tracked: ingesting one twice loads it twice. `streaming.inbox` loads each file once.
    """
    validity_check = row_is_valid() if cleaning == Cleaning.IF_INVALID else None
    df = read_deliveries(
        lake.spark, inbox, by_header, row_test=validity_check, odd_headers=quarantine
    )
    return ingest_rows(
        lake, df, cleaning=cleaning, quarantine=quarantine, strict=strict, now=now
    )[1]


def ingest_files(lake: Lake, inbox: str, **options) -> int:
    """Run `ingest_with_account` and return only the number of rows loaded. The full statistics are logged."""
    return ingest_with_account(lake, inbox, **options).loaded


def ingest_if_empty(lake: Lake, inbox: str, **options) -> IngestReport:
    """Ingest only if the raw table is missing or empty, so that a job can bootstrap a new installation.

    `options` are passed to `ingest_with_account`.
    """
    rows_before = lake.raw.read().count()
    if rows_before:
        log.info("the raw table already holds %d rows", rows_before)
        return IngestReport(rows_before, rows_loaded=0, rows_after=rows_before)
    try:
        stats = ingest_with_account(lake, inbox, **options)
    except Exception:
        log.exception("could not ingest %s into the empty raw table", inbox)
        raise
    return IngestReport(rows_before, stats.loaded, lake.raw.read().count(), stats)
