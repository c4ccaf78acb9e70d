"""Archive byte-for-byte copies of ingested files, in one folder per run date."""

import hashlib
import posixpath
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from tillhouse.operators.columns import create_empty_df
from tillhouse.sources import files
from tillhouse.sources.copies import concatenate_files, locate
from tillhouse.sources.deliveries import decode_file_name, get_relative_path, scan_lines

_ARCHIVE_STATS_SCHEMA = {
    "source_file": "string",
    "archive_path": "string",
    "line_count": "bigint",
    "byte_count": "bigint",
}


def get_dated_folder(archive: str, run_date: date) -> str:
    return f"{archive.rstrip('/')}/{run_date:%Y%m%d}"


def validate_archive_outside_inbox(
    spark: SparkSession, archive: str, inbox: str
) -> None:
    """Raise ValueError if the archive is inside the inbox, where archived files would be re-ingested."""
    archive_uri, inbox_uri = (
        files.get_qualified_uri(spark, path).rstrip("/") + "/"
        for path in (archive, inbox)
    )
    if archive_uri.startswith(inbox_uri):
        raise ValueError(f"the archive {archive} must lie outside the inbox {inbox}")


def archive_files(lines_df: DataFrame, inbox: str, archive: str, run_date: date) -> int:
    """Archive the files in a `scan_lines` batch in parallel and return the number of newly archived files.

    Each copy is moved into place only when complete, and existing copies are skipped, so this is safe to retry.
    If a different file with the same name was already archived that day, the new copy gets a checksum prefix.
    """
    spark = lines_df.sparkSession
    folder_uri = files.get_qualified_uri(spark, get_dated_folder(archive, run_date))

    # These functions are nested so they are serialized with the task and executors don't need this package installed.
    def compute_checksum(fs, path):
        with fs.open_input_stream(path, compression=None) as stream:
            return hashlib.file_digest(stream, "sha256").hexdigest()

    def copy_if_absent(uri, name):
        (source_fs, source), (target_fs, folder) = locate(uri), locate(folder_uri)
        parent, base_name = posixpath.split(f"{folder}/{name}")
        target = f"{parent}/{base_name}"
        if target_fs.get_file_info(target).is_file:
            checksum = compute_checksum(source_fs, source)
            if checksum != compute_checksum(target_fs, target):
                target = f"{parent}/{checksum[:12]}-{base_name}"
            if target_fs.get_file_info(target).is_file:
                return False
        concatenate_files([uri], target_fs, target)
        return True

    def archive_partition(batches):
        for batch in batches:
            yield pa.record_batch(
                {"copied": [copy_if_absent(**row) for row in batch.to_pylist()]}
            )

    paths = (
        lines_df.select("file_path")
        .distinct()
        .select("file_path", get_relative_path(spark, inbox))
    )
    repartitioned = paths.toDF("uri", "name").repartition(
        spark.sparkContext.defaultParallelism, "uri"
    )
    return (
        repartitioned.mapInArrow(archive_partition, "copied boolean")
        .filter("copied")
        .count()
    )


def get_archive_stats(spark: SparkSession, archive: str, run_date: date) -> DataFrame:
    """Return source_file, archive_path, line_count and byte_count for each file archived on `run_date`."""
    folder = get_dated_folder(archive, run_date)
    if not files.is_folder(spark, folder):
        return create_empty_df(spark, _ARCHIVE_STATS_SCHEMA)
    file_stats = (
        scan_lines(spark.read, folder).groupBy("file_path", "file_size").count()
    )
    relative_path = get_relative_path(spark, folder)
    archive_path = concat(lit(f"{folder}/"), relative_path)
    return file_stats.select(
        decode_file_name(relative_path), archive_path, "count", "file_size"
    ).toDF(*_ARCHIVE_STATS_SCHEMA)
