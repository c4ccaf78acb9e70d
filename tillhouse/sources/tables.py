"""Versioned Parquet tables with atomic writes.

Spark's overwrite mode deletes the old rows before writing the new ones, and its append mode exposes files
one at a time. Here every write goes to a new folder and is committed by creating a small manifest that lists
the folders in the new table version:

    <table>/data/write=<id>/[month=<first day>/]part-*.parquet
    <table>/versions/0000000007.json

A failed write leaves an orphaned folder that no version references. Nothing is deleted, so a running query
keeps reading the version it started with. Concurrent writers to the same table are not supported.
"""

import json
import re
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import month_start, utc_date
from tillhouse.operators.columns import conform_to_schema, create_empty_df
from tillhouse.schemas import ColumnTypes, to_ddl
from tillhouse.session import get_observed_metrics, clone_session, settings
from tillhouse.sources import files

FILE_COLUMN = "_file"
# Lets a task write to several month partitions concurrently instead of first sorting all its rows by month.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
_MONTH_PARTITION_COLUMN = "month"
_PARTITION_PATH_PATTERN = re.compile(
    rf"(write=\w+(?:/{_MONTH_PARTITION_COLUMN}=[^/]+)?)/[^/]+\Z"
)
_PER_FILE_TASK_SETTINGS = {
    **UNSORTED_WRITE_SETTINGS,
    "spark.sql.files.openCostInBytes": "1t",
}
_UNCOMPRESSED_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
_cache_settings_lock = Lock()

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Epoch:
    """Identifies a micro-batch of a streaming query. Spark replays the last one after a restart."""

    query_id: str
    number: int


@dataclass
class _VersionMetadata:
    """The contents of a version manifest."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    last_serial: int = 0
    last_epochs: dict[str, dict] = field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table.

    by_month_of: a date or timestamp column used to partition the table by month, enabling partition pruning.
    layout: clusters each write, sorting by the given columns first, so that Parquet statistics enable data skipping.
    hidden: internal columns that are stored if present in the input, and exposed only by `read_located` and `rewrite`.
    serial: a monotonically increasing column whose high-water mark is recorded, which saves the next writer a scan.
    varied: high-cardinality columns that are faster to write without Parquet dictionary encoding.
    """

    spark: SparkSession
    path: str
    columns: ColumnTypes
    by_month_of: str | None = None
    layout: Callable[[DataFrame, list[str]], DataFrame] | None = None
    hidden: ColumnTypes = field(default_factory=dict)
    serial: str | None = None
    varied: tuple[str, ...] = ()

    def version(self) -> int:
        """Return the latest committed version number, or 0 if the table does not exist."""
        names = files.list_names(self.spark, f"{self.path}/versions")
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def exists(self) -> bool:
        return self.version() > 0

    def last_serial(self) -> int:
        return self._current().last_serial

    def read(self) -> DataFrame:
        """Read the current version. Returns an empty DataFrame if the table does not exist."""
        return self._read(self._current().folders)

    def folders(self) -> list[str]:
        """Return the Parquet folders of the current version, for tools that read them directly."""
        return [f"{self.path}/data/{folder}" for folder in self._current().folders]

    def read_between(self, start_date: date, end_date: date = date.max) -> DataFrame:
        """Read rows whose `by_month_of` date is in an inclusive range, scanning only the matching month partitions."""
        start = start_date.replace(day=1).isoformat()
        end = end_date.isoformat()
        folders = [
            folder
            for folder in self._current().folders
            if start <= folder.rpartition("=")[2] <= end
        ]
        return self._read(folders).filter(
            self._day().between(start_date.isoformat(), end)
        )

    def read_located(self) -> DataFrame:
        """Read the table with each row's data file path in `FILE_COLUMN`, for use with `rewrite`."""
        folders = self._current().folders
        return self._read_all(folders).withColumn(
            FILE_COLUMN, col("_metadata.file_path") if folders else lit("")
        )

    def live_query(self, *hidden_cols: str) -> str:
        """Build the SQL for a view that resolves the latest version at query time.

        A table partitioned by the month of a date column is semi-joined to the days in its months, so that dynamic
        partition pruning can turn a filter on that date into a partition filter.
        """
        folder_expr = "concat('write=', `write`)"
        days_join = ""
        folders_query = (
            f"SELECT max_by(folders, number) FROM json.`{self.path}/versions`"
        )
        if self.by_month_of:
            folder_expr = f"concat({folder_expr}, '/{_MONTH_PARTITION_COLUMN}=', {_MONTH_PARTITION_COLUMN})"
        if self.columns.get(self.by_month_of) == "date":
            months_query = f"SELECT DISTINCT date(right(col, 10)) AS {_MONTH_PARTITION_COLUMN} FROM (SELECT explode(({folders_query})))"
            days_expr = f"explode(sequence({_MONTH_PARTITION_COLUMN}, last_day({_MONTH_PARTITION_COLUMN}))) AS {self.by_month_of}"
            days_join = f"SEMI JOIN (SELECT {_MONTH_PARTITION_COLUMN}, {days_expr} FROM ({months_query})) days USING ({_MONTH_PARTITION_COLUMN}, {self.by_month_of})"
        return (
            f"SELECT {days_join and '/*+ BROADCAST(days) */'} {', '.join([*self.columns, *hidden_cols])} "
            f"FROM parquet.`{self.path}/data` {days_join} WHERE array_contains(({folders_query}), {folder_expr})"
        )

    def create(self) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            # Write a zero-row file so that views can infer the schema while the table is empty.
            partition_suffix = (
                f"/{_MONTH_PARTITION_COLUMN}=1970-01-01" if self.by_month_of else ""
            )
            self._read_all([]).write.parquet(
                f"{self.path}/data/{_generate_write_folder_name()}{partition_suffix}"
            )
            self._publish(_VersionMetadata(), kept=[], written=[])

    def append(self, df: DataFrame, epoch: Epoch | None = None) -> DataFrame:
        """Append the rows and return them as stored. Replaying an `epoch` is idempotent."""
        if (committed_df := self.appended_in(epoch)) is not None:
            return committed_df
        base = self._current()
        written = self._write(base, df)
        if epoch:
            base.last_epochs[epoch.query_id] = {
                "number": epoch.number,
                "folders": written,
            }
        if written:
            self._publish(base, kept=base.folders, written=written)
        else:
            self.create()
        return self._read(written)

    def appended_in(self, epoch: Epoch | None) -> DataFrame | None:
        """Return the rows already committed by a replayed micro-batch, or None if it has not appended any yet."""
        last_epoch = self._current().last_epochs.get(epoch.query_id) if epoch else None
        return (
            self._read(last_epoch["folders"])
            if last_epoch and last_epoch["number"] == epoch.number
            else None
        )

    def replace(
        self, df: DataFrame, audit: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Atomically overwrite the table with `df`, which may be derived from the table itself.

        `audit` runs on the written rows before the commit. If it raises, the table is left unchanged.
        """
        base = self._current()
        written = self._write(base, df)
        if audit:
            audit(self._read(written))
        if written or base.number:
            self._publish(base, kept=[], written=written)
        else:
            self.create()

    def rewrite(
        self,
        affected_df: DataFrame,
        transform: Transform,
        keep: Transform | None = None,
    ) -> None:
        """Rewrite the folders containing any row of `affected_df` using `transform`, leaving the others unchanged.

        `affected_df` must derive from `read_located`. `keep` selects rows to retain from those folders that
        `transform` does not return. They are copied file by file, which preserves their layout without a shuffle.
        """
        self.draft_rewrite(affected_df, transform, keep)()

    def draft_rewrite(
        self,
        affected_df: DataFrame,
        transform: Transform,
        keep: Transform | None = None,
    ) -> Callable[[], None]:
        """Stage a `rewrite` and return a callback that commits it. Readers see no change until the commit."""
        base = self._current()
        affected_folders = {
            _PARTITION_PATH_PATTERN.search(path)[1]
            for (path,) in affected_df.select(FILE_COLUMN).distinct().collect()
        }
        if not affected_folders:
            return lambda: None
        session = (
            self.spark
            if self.layout
            else clone_session(self.spark, UNSORTED_WRITE_SETTINGS)
        )
        written = self._write(
            base, transform(self._read_all(sorted(affected_folders), session))
        )
        if keep:
            unchanged_df = keep(
                self._read_all(
                    sorted(affected_folders),
                    clone_session(self.spark, _PER_FILE_TASK_SETTINGS),
                )
            )
            written += self._write(base, unchanged_df, laid_out=True)
        return partial(
            self._publish,
            base,
            [name for name in base.folders if name not in affected_folders],
            written,
        )

    def compact(self) -> None:
        """Compact many small appends into a single write, applying the table's layout."""
        df = self._read_all(self._current().folders)
        if self.serial:
            # Preserve load order so that incremental reads can still skip older files.
            df = df.repartitionByRange(self.serial).sortWithinPartitions(self.serial)
        elif not self.layout:
            df = df.hint("rebalance")
        self.replace(df)

    def superseded_folders(self) -> list[str]:
        """List the folders left by superseded or failed writes. They are safe to delete while no job uses the table."""
        current = self._current()
        epoch_folders = (
            folder
            for epoch in current.last_epochs.values()
            for folder in epoch["folders"]
        )
        referenced = {
            folder.partition("/")[0] for folder in (*current.folders, *epoch_folders)
        }
        # While the table is empty, views need an old file for schema inference.
        unreferenced = (
            set(files.list_names(self.spark, f"{self.path}/data")) - referenced
            if current.folders
            else ()
        )
        return sorted(f"{self.path}/data/{name}" for name in unreferenced)

    def _current(self) -> _VersionMetadata:
        version = self.version()
        if not version:
            return _VersionMetadata()
        return _VersionMetadata(
            **json.loads(files.read_text(self.spark, self._version_file(version)))
        )

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    def _read(self, folders: list[str]) -> DataFrame:
        return self._read_all(folders).drop(*self.hidden)

    def _read_all(
        self, folders: list[str], session: SparkSession | None = None
    ) -> DataFrame:
        spark = session or self.spark
        columns = {**self.columns, **self.hidden}
        paths = [f"{self.path}/data/{folder}" for folder in folders]
        return (
            spark.read.schema(to_ddl(columns)).parquet(*paths)
            if paths
            else create_empty_df(spark, columns)
        )

    def _day(self) -> Column:
        return (
            col(self.by_month_of)
            if self.columns[self.by_month_of] == "date"
            else utc_date(self.by_month_of)
        )

    def _write(
        self, base: _VersionMetadata, df: DataFrame, laid_out: bool = False
    ) -> list[str]:
        """Write the rows to new folders and return their names. Updates the serial high-water mark in `base`."""
        partition_cols = {_MONTH_PARTITION_COLUMN: "date"} if self.by_month_of else {}
        if partition_cols:
            df = df.withColumn(_MONTH_PARTITION_COLUMN, month_start(self._day()))
        df = df.withColumns(dict.fromkeys(self.hidden.keys() - df.columns, lit(None)))
        df = conform_to_schema(df, {**self.columns, **self.hidden, **partition_cols})
        folder = _generate_write_folder_name()
        with ExitStack() as cleanup:
            if self.layout and not laid_out:
                # The layout scans the rows before sorting them, so cache them to avoid recomputation.
                with _cache_settings_lock, settings(
                    df.sparkSession, _UNCOMPRESSED_CACHE_SETTINGS
                ):
                    cleanup.callback(df.persist().unpersist)
                df = self.layout(df, list(partition_cols))
            if self.serial:
                df = df.observe(
                    observation := Observation(), F.max(self.serial).alias("serial")
                )
            encoding_options = {
                f"parquet.enable.dictionary#{name}": "false" for name in self.varied
            }
            df.write.options(**encoding_options).partitionBy(*partition_cols).parquet(
                f"{self.path}/data/{folder}"
            )
        if self.serial:
            base.last_serial = max(
                base.last_serial, get_observed_metrics(observation).get("serial", 0)
            )
        if not partition_cols:
            return [folder]
        names = files.list_names(self.spark, f"{self.path}/data/{folder}")
        return sorted(
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{_MONTH_PARTITION_COLUMN}=")
        )

    def _publish(
        self, base: _VersionMetadata, kept: list[str], written: list[str]
    ) -> None:
        version = _VersionMetadata(
            base.number + 1, kept + written, base.last_serial, base.last_epochs
        )
        files.create_text(
            self.spark, self._version_file(version.number), json.dumps(asdict(version))
        )


def _generate_write_folder_name() -> str:
    return f"write=w{uuid4().hex}"
