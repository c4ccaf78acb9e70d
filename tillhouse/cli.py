"""Command-line interface. Commands exit with 1 if a data test or the freshness check fails, and raise on errors."""

import argparse
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillhouse import queries
from tillhouse.analytics.identity import canonicalize_location_spellings
from tillhouse.lake import Lake
from tillhouse.operators.checks import DataTestError, describe_failures
from tillhouse.plans import (
    audited,
    catalog,
    daily,
    exports,
    history,
    ingest,
    marts,
    repairs,
    staging,
    warehouse,
)
from tillhouse.plans.dimensions import DEFAULT_CALENDAR, Calendar
from tillhouse.plans.screening import Cleaning
from tillhouse.quality.loads import ERROR_AFTER, WARN_AFTER, check_raw_freshness
from tillhouse.session import build_session, resolve_run_timestamp
from tillhouse.sources.database import Database
from tillhouse.sources.snapshots import Present, take_snapshot
from tillhouse.star import KEY_COLUMNS, Star, sales_of
from tillhouse.streaming.inbox import watch_inbox
from tillhouse.streaming.live import refresh_live_tables


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = spark or build_session()
    failures = (
        options.run(Lake(spark, options.lake) if "lake" in options else spark, options)
        or []
    )
    for failure in failures:
        print(f"FAILED {failure}")
    return 1 if failures else 0


def _create(lake: Lake, options: argparse.Namespace) -> None:
    """Create the raw and warehouse tables if they do not exist."""
    lake.create_layers("raw", "warehouse")


def _ingest(lake: Lake, options: argparse.Namespace) -> None:
    """Validate, clean and deduplicate CSV files, and append them to the raw table."""
    kwargs = _select_options(
        options, "by_header", "cleaning", "quarantine", "strict", "now"
    )
    print(ingest.ingest_with_account(lake, options.inbox, **kwargs))


def _load_warehouse(lake: Lake, options: argparse.Namespace) -> None:
    """Refresh the warehouse dimensions from the raw table and insert new sales."""
    raw = lake.raw.read_between(options.since) if options.since else lake.raw.read()
    print(
        f"inserted {warehouse.load_warehouse(lake, raw, calendar=options.calendar, now=options.now)} facts"
    )


def _build_marts(lake: Lake, options: argparse.Namespace) -> list[str]:
    """Build all or selected mart models. The staging view is published to the catalog."""
    results = marts.build_marts(
        lake, models=options.models, test=options.test, now=options.now
    )
    if {"staging", "stg_sales"} & set(options.models):
        catalog.publish_catalog(lake, options.schema_prefix)
    return describe_failures(results) if options.test else []


def _test(lake: Lake, options: argparse.Namespace) -> list[str]:
    """Run the data tests against the stored mart tables."""
    return describe_failures(
        marts.check_marts(lake, models=options.models, now=options.now)
    )


def _freshness(lake: Lake, options: argparse.Namespace) -> list[str]:
    """Check the age of the latest load against the freshness thresholds."""
    result = check_raw_freshness(
        lake.raw.read(),
        [resolve_run_timestamp(options.now)],
        options.warn_after,
        options.error_after,
    ).first()
    print(f"{result.status}: the newest load is {result.age_seconds} seconds old")
    return ["freshness"] if result.status == "error" else []


def _daily_warehouse(lake: Lake, options: argparse.Namespace) -> None:
    """Ingest if the raw table is empty, load the warehouse and archive the files."""
    kwargs = _select_options(options, "by_header", "quarantine", "calendar", "now")
    print(daily.run_daily_warehouse(lake, options.inbox, options.archive, **kwargs))


def _daily_marts(lake: Lake, options: argparse.Namespace) -> list[str]:
    """Ingest if the raw table is empty, build the mart and test it."""
    return daily.run_daily_marts(
        lake,
        options.inbox,
        **_select_options(options, "by_header", "quarantine", "now"),
    ).failed_tests


def _audited_load(lake: Lake, options: argparse.Namespace) -> None:
    """Load each new file into the warehouse, matching columns by header, and reconcile line counts."""
    _write_or_show(
        audited.run_audited_load(
            lake, options.inbox, calendar=options.calendar, now=options.now
        ),
        options,
    )


def _watch(lake: Lake, options: argparse.Namespace) -> None:
    """Load each new inbox file exactly once, resuming from the checkpoint."""
    kwargs = _select_options(
        options, "by_header", "warehouse", "calendar", "quarantine", "archive", "every"
    )
    watch_inbox(lake, options.inbox, **kwargs).awaitTermination()


def _live(lake: Lake, options: argparse.Namespace) -> None:
    """Incrementally refresh the live tables from new raw rows."""
    refresh_live_tables(lake)


def _extend_fact(lake: Lake, options: argparse.Namespace) -> None:
    """Append the newly loaded rows to the incremental mart fact table."""
    print(
        f"appended {marts.append_incremental_fact(lake, lake.raw.read(), options.run_no)} facts"
    )


def _certify(lake: Lake, options: argparse.Namespace) -> list[str]:
    """Publish the certified mart fact table, unless it fails a data test."""
    try:
        marts.publish_certified_fact(lake, lake.raw.read())
    except DataTestError as error:
        return [str(error)]
    return []


def _product_history(lake: Lake, options: argparse.Namespace) -> None:
    """Store each product's versions with their validity periods (SCD Type 2)."""
    history.store_product_history(lake, lake.raw.read())


def _apply_corrections(lake: Lake, options: argparse.Namespace) -> None:
    """Merge the corrected values of re-sent sales into the warehouse."""
    print(
        f"corrected {repairs.apply_corrections(lake, lake.raw.read(), options.calendar).count()} facts"
    )


def _undo_reloads(lake: Lake, options: argparse.Namespace) -> None:
    """Remove duplicate loads from the raw table, keeping the first load of each file."""
    print(f"undid {repairs.undo_reloads(lake).count()} loads")


def _withdraw(lake: Lake, options: argparse.Namespace) -> None:
    """Roll back batches from the raw table and the warehouse, restoring their sales from other batches if possible."""
    print(
        f"withdrew {repairs.roll_back_batches(lake, options.batch_ids, options.now).count()} facts"
    )


def _merge_locations(lake: Lake, options: argparse.Namespace) -> None:
    """Merge misspelled locations into the most frequent spelling, for stored facts and future loads."""
    repairs.merge_locations(lake, canonicalize_location_spellings(lake.raw.read()))
    print(f"{lake.merged_locations.read().count()} spellings are merged")


def _sales_of(lake: Lake, options: argparse.Namespace) -> None:
    """Look up the stored sales for one product, retailer, location, channel or date."""
    value = (
        date.fromisoformat(options.value)
        if options.column == "date_id"
        else int(options.value)
    )
    _write_or_show(sales_of(lake, options.column, value), options)


def _publish(lake: Lake, options: argparse.Namespace) -> None:
    """Sync the warehouse to a database over JDBC, authenticating with DATABASE_USER and DATABASE_PASSWORD."""
    credentials = {
        name: os.environ.get(f"DATABASE_{name.upper()}")
        for name in ("user", "password")
    }
    database = Database(
        options.url,
        {name: value for name, value in credentials.items() if value},
        options.connections,
    )
    result = exports.publish_star(lake, database)
    print(f"inserted {result.facts_inserted} facts; held back {result.facts_held_back}")


def _export(lake: Lake, options: argparse.Namespace) -> None:
    """Export the warehouse as one denormalized table and print its Parquet directories."""
    print(*exports.export_wide_sales(Star.of(lake), options.folder).folders())


def _compact(lake: Lake, options: argparse.Namespace) -> None:
    """Compact a table's small files and list the superseded directories."""
    if options.table not in lake.tables:
        raise ValueError(
            f"unknown table {options.table}; choose from {', '.join(lake.tables)}"
        )
    table = lake.tables[options.table]
    table.compact()
    print(*table.superseded_folders(), sep="\n")


def _sql(lake: Lake, options: argparse.Namespace) -> None:
    """Run a SQL query on the lake's tables, named like warehouse_fact_sales, on stg_sales, or on the catalog."""
    catalog.attach_catalog(lake)
    if "raw_sales" in lake.register_views():
        staging.publish_staging_view(lake.spark, "SELECT * FROM raw_sales")
    _write_or_show(lake.spark.sql(options.statement), options)


def _snapshot(lake: Lake, options: argparse.Namespace) -> None:
    """Snapshot the raw table, the warehouse and pending inbox files, for reports and dry runs."""
    take_snapshot(lake, options.inbox, options.snapshot)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job or report against a snapshot without modifying it."""
    _write_or_show(
        get_snapshot_queries()[options.name](spark, options.snapshot), options
    )


def _report(lake: Lake, options: argparse.Namespace) -> None:
    """Run a job or report directly against the lake, without modifying it or taking a snapshot."""
    _write_or_show(
        get_snapshot_queries()[options.name](lake.spark, Present(lake, options.inbox)),
        options,
    )


def get_snapshot_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in `tillhouse.queries` that take `(spark, snapshot)`, keyed by name."""
    modules = (
        import_module(info.name)
        for info in pkgutil.iter_modules(queries.__path__, "tillhouse.queries.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "snapshot"]
    }


def _select_options(options: argparse.Namespace, *names: str) -> dict:
    return {name: getattr(options, name) for name in names}


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _calendar(text: str) -> Calendar:
    start, end = text.split("..")
    return Calendar(date.fromisoformat(start), date.fromisoformat(end))


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "lake": {"help": "the folder that holds the tables"},
        "inbox": {"help": "a CSV file, or a folder or glob of them"},
        "archive": {"help": "where to keep copies of the files"},
        "folder": {"help": "where to write the export"},
        "run_no": {"type": int, "help": "the number to record with the appended rows"},
        "table": {"help": "a table of the lake, such as raw.sales"},
        "statement": {"help": "the SQL to run"},
        "name": {
            "choices": sorted(get_snapshot_queries()),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "snapshot": {"help": "a folder with one Parquet dataset per table"},
        "batch_ids": {"nargs": "+", "help": "the loads to withdraw"},
        "column": {"choices": KEY_COLUMNS},
        "value": {"help": "an id, or a day"},
        "url": {"help": "the database's JDBC address"},
        "--connections": {"type": int, "default": Database.connections},
        "--schema-prefix": {
            "default": "",
            "help": "goes before the schemas raw, staging and analytics",
        },
        "--inbox": {"help": "the waiting files, for reports that read them"},
        "--now": {
            "type": datetime.fromisoformat,
            "help": "the run's clock; UTC unless it names a zone",
        },
        "--by-header": {
            "action": "store_true",
            "help": "find the fields by name instead of by position",
        },
        "--cleaning": {
            "type": Cleaning,
            "choices": list(Cleaning),
            "default": Cleaning.IF_INVALID,
        },
        "--quarantine": {
            "action": "store_true",
            "help": "keep refused rows in the quarantine table",
        },
        "--strict": {
            "action": "store_true",
            "help": "refuse the load if a row breaks a storage rule",
        },
        "--since": {
            "type": date.fromisoformat,
            "help": "look only at raw rows loaded on or after this day",
        },
        "--calendar": {
            "type": _calendar,
            "default": DEFAULT_CALENDAR,
            "metavar": "FIRST..LAST",
        },
        "--models": {
            "nargs": "+",
            "choices": [*marts.MODELS, *marts.MODEL_GROUPS],
            "default": marts.MODELS,
        },
        "--test": {"action": "store_true", "help": "test the models afterwards"},
        "--warn-after": {"type": _hours, "default": WARN_AFTER, "metavar": "HOURS"},
        "--error-after": {"type": _hours, "default": ERROR_AFTER, "metavar": "HOURS"},
        "--warehouse": {
            "action": "store_true",
            "help": "also load each arrival into the warehouse",
        },
        "--archive": {"help": "also copy loaded files to this folder"},
        "--every": {
            "type": _seconds,
            "metavar": "SECONDS",
            "help": "keep polling instead of ending",
        },
        "--output": {
            "help": "a new folder for the whole result, as Parquet; otherwise its first rows are shown"
        },
    }
    commands = {
        "create": (_create, "lake"),
        "ingest": (
            _ingest,
            "lake inbox --by-header --cleaning --quarantine --strict --now",
        ),
        "load-warehouse": (_load_warehouse, "lake --calendar --since --now"),
        "build-marts": (_build_marts, "lake --models --test --schema-prefix --now"),
        "test": (_test, "lake --models --now"),
        "freshness": (_freshness, "lake --warn-after --error-after --now"),
        "daily-warehouse": (
            _daily_warehouse,
            "lake inbox archive --by-header --quarantine --calendar --now",
        ),
        "daily-marts": (_daily_marts, "lake inbox --by-header --quarantine --now"),
        "audited-load": (_audited_load, "lake inbox --calendar --now --output"),
        "watch": (
            _watch,
            "lake inbox --by-header --warehouse --calendar --quarantine --archive --every",
        ),
        "live": (_live, "lake"),
        "extend-fact": (_extend_fact, "lake run_no"),
        "certify": (_certify, "lake"),
        "product-history": (_product_history, "lake"),
        "apply-corrections": (_apply_corrections, "lake --calendar"),
        "undo-reloads": (_undo_reloads, "lake"),
        "withdraw": (_withdraw, "lake batch_ids --now"),
        "merge-locations": (_merge_locations, "lake"),
        "sales-of": (_sales_of, "lake column value --output"),
        "publish": (_publish, "lake url --connections"),
        "export": (_export, "lake folder"),
        "compact": (_compact, "lake table"),
        "sql": (_sql, "lake statement --output"),
        "report": (_report, "lake name --inbox --output"),
        "snapshot": (_snapshot, "lake inbox snapshot"),
        "query": (_query, "name snapshot --output"),
    }
    parser = argparse.ArgumentParser(
        "tillhouse", description="Turn messy sales files into tested star schemas."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser
