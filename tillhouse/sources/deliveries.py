"""Read delivered CSV files, preserving line order.

A delivery is a single UTF-8 file of any size with a header line, identified by its path relative to the inbox.
Spark ignores empty files and names that start with a dot or an underscore, so senders can upload under such a
name and then rename the file; `report_ignored_paths` lists the paths ignored by name. It also lists part files
in `source_file=<name>` folders, as written by Spark's `partitionBy`. These are rejected because only one part
has the header. File names that Spark would ignore or misinterpret can be escaped with `encode_file_name`.
"""

import logging
import re
from posixpath import dirname
from urllib.parse import urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    bool_and,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    try_url_decode,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillhouse.functions.csv_line import missing_token_to_null, split_cells
from tillhouse.functions.text import has_content
from tillhouse.operators.columns import evaluate_once, named_struct
from tillhouse.operators.joins import lookup_join, with_size_estimate
from tillhouse.operators.ordering import number_rows, sum_preceding
from tillhouse.schemas import FIELDS, HEADER_NAMES
from tillhouse.sources import files
from tillhouse.sources.scratch import freeze, materialize

log = logging.getLogger(__name__)

_PART_FILE_PATTERN = "/source_file=[^/]+/[^/]+$"
_IGNORED_PATH_PATTERN = re.compile(
    rf"/(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)$|{_PART_FILE_PATTERN}"
)
_SPLIT_KEY = ["file_path", "split_start"]
_ESCAPED_PREFIX = "source_file="
_ESCAPED_SUFFIX = ".txt"
_NEEDS_ESCAPING = rf"^[_.]|^{_ESCAPED_PREFIX}|[:\\\p{{Cntrl}}]|\.(?i:gz|gzip|bz2|deflate|lz4|snappy|zstd?|_COPYING_)\z"


def scan_lines(reader: DataFrameReader | DataStreamReader, inbox: str) -> DataFrame:
    """Read text lines and their file split metadata from a file, folder or glob, in batch or streaming mode."""
    try:
        lines_df = reader.option("recursiveFileLookup", True).text(inbox)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no input at {inbox}") from None
    return lines_df.filter(
        ~col("_metadata.file_path").rlike(_PART_FILE_PATTERN)
    ).select(
        "_metadata.file_path",
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def scan_pending_lines(spark: SparkSession, inbox: str) -> DataFrame:
    """Run `scan_lines` on the files currently in the inbox. Raises FileNotFoundError if there are none."""
    scanned_df = scan_lines(spark.read, inbox)
    if scanned_df.isEmpty():
        raise FileNotFoundError(f"no input file in {inbox}")
    return scanned_df


def get_relative_path(spark: SparkSession, inbox: str) -> Column:
    """Return the scanned `file_path` relative to the inbox folder."""
    folder = inbox
    while folder and not files.is_folder(spark, folder):
        folder = dirname(folder)
    depth = (
        urlsplit(files.get_qualified_uri(spark, folder or "."))
        .path.rstrip("/")
        .count("/")
    )
    return percent_decode(
        regexp_replace("file_path", rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/", "")
    )


def report_ignored_paths(spark: SparkSession, inbox: str) -> list[str]:
    """Return the inbox paths that are ignored because of their names, logging a warning if there are any."""
    ignored, pattern = [], inbox.rstrip("/")
    if files.is_folder(spark, pattern):
        pattern += "/*"
    while matches := files.glob_paths(spark, pattern):
        ignored += [path for path in matches if _IGNORED_PATH_PATTERN.search(path)]
        pattern += "/*"
    if ignored:
        log.warning(
            "%d paths are passed over for their names and not loaded: %s",
            len(ignored),
            ", ".join(ignored),
        )
    return ignored


def encode_file_name(source_file: Column) -> Column:
    """Return a delivery's output file name, escaped only if Spark would ignore or misinterpret the original."""
    escaped = concat(
        lit(_ESCAPED_PREFIX), url_encode(source_file), lit(_ESCAPED_SUFFIX)
    )
    return when(source_file.rlike(_NEEDS_ESCAPING), escaped).otherwise(source_file)


def decode_file_name(relative_path: Column) -> Column:
    """Recover the original file name. The inverse of `encode_file_name`."""
    escaped = regexp_extract(
        relative_path, rf"^{_ESCAPED_PREFIX}([^/]+)\{_ESCAPED_SUFFIX}\z", 1
    )
    return coalesce(try_url_decode(nullif(escaped, lit(""))), relative_path)


def split_fields(lines_df: DataFrame, layout_col: str | None = None) -> DataFrame:
    """Replace `line_text` with the twelve parsed string fields and `bad_line`.

    Fields are mapped by position unless `layout_col` provides the expected field count (`width`) and each field's
    index. A line with invalid quoting or the wrong field count is malformed: its text goes to `bad_line` and its
    fields are null. Values are never trimmed or cast, so `007` stays `007`.
    """
    field_count = col(layout_col)["width"] if layout_col else len(FIELDS)
    indices = {
        name: col(layout_col)[name] if layout_col else index
        for index, name in enumerate(FIELDS)
    }
    is_well_formed = (array_size("_cells") == field_count).eqNullSafe(True)
    parsed_df = lines_df.select(
        "*", evaluate_once(_cells=split_cells("line_text"))
    ).withColumns(
        {
            "_cells": when(is_well_formed, col("_cells")),
            "bad_line": when(~is_well_formed, col("line_text")),
        }
    )
    fields = (
        missing_token_to_null(get("_cells", index)).alias(name)
        for name, index in indices.items()
    )
    return parsed_df.select(
        *(name for name in lines_df.columns if name not in ("line_text", layout_col)),
        *fields,
        "bad_line",
    )


def number_lines(scanned_df: DataFrame, inbox: str) -> DataFrame:
    """Replace the file metadata columns of an unshuffled, unfiltered scan with source_file, line_no and load_pos.

    `load_pos` increases monotonically, with gaps, across all files in name order. Spark's text source has no line
    numbers, so each task numbers its own lines, and a first pass counts the lines per file split. No lines are copied.
    """
    lines_df = _with_sequence_id(scanned_df)
    return _assign_line_positions(lines_df, _summarize_splits(lines_df, inbox))


def parse_scanned_files(
    scanned_df: DataFrame,
    inbox: str,
    by_header: bool = False,
    row_test: Column | None = None,
    odd_headers: bool = False,
) -> DataFrame:
    """Parse a `scan_lines` batch into data rows with source_file, line_no, load_pos, the fields and bad_line.

    With `by_header`, fields are mapped using each file's header. Columns may appear in any order, unknown
    columns are ignored and missing columns are null.

    Otherwise fields are mapped by position, and unexpected headers log a warning. In this mode the line-counting
    pass can also evaluate a `row_test` predicate and add `file_ok`: whether all well-formed rows in the file pass.
    An unexpected header may be a sale in a headerless file, so `odd_headers` keeps it as the `bad_line` of line 1.
    """
    if by_header:
        lines_df = number_lines(scanned_df, inbox)
        return parse_lines_by_header(
            lines_df,
            lines_df.filter("line_no = 1").select(
                "source_file", split_cells("line_text")
            ),
        )

    lines_df = _with_sequence_id(scanned_df).withColumn("_line", col("line_text"))
    df = split_fields(lines_df)
    header_names = list(HEADER_NAMES.values())
    is_expected_header = col("_line").contains(header_names[0]) & split_cells(
        "_line"
    ).eqNullSafe(lit(header_names))
    aggregations = {"header": F.min(when(is_expected_header, col("_tick")))}
    if row_test is not None:
        aggregations["last_failure"] = F.max(
            when(isnull("bad_line") & ~row_test, col("_tick"))
        )
    splits_df = _summarize_splits(
        lines_df if row_test is None else df, inbox, **aggregations
    )

    header_seq_id = when(col("split_start") == 0, col("_zero") + 1)
    unexpected_headers_df = splits_df.filter(
        isnotnull(header_seq_id) & ~header_seq_id.eqNullSafe(col("header"))
    )
    count, example = unexpected_headers_df.agg(
        F.count("*"), F.min("source_file")
    ).first()
    if count:
        log.warning(
            "%d files, such as %s, have an unusual header; their fields are taken by position",
            count,
            example,
        )

    if row_test is not None:
        is_split_valid = isnull("last_failure") | header_seq_id.eqNullSafe(
            col("last_failure")
        )
        splits_df = splits_df.withColumn(
            "file_ok", bool_and(is_split_valid).over(Window.partitionBy("source_file"))
        )
    df = _assign_line_positions(df, splits_df.drop(*aggregations))
    is_header = col("line_no") == 1
    df = df.filter(~is_header | ~is_expected_header if odd_headers else ~is_header)
    df = df.withColumn(
        "bad_line", when(is_header, col("_line")).otherwise(col("bad_line"))
    ).drop("_line")
    return df.filter(isnull("bad_line") | has_content("bad_line"))


def parse_lines_by_header(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse numbered lines into data rows for the files in `headers_df`, using each file's array of column names."""
    indices = {
        name: array_position("names", header).cast("int") - 1
        for name, header in HEADER_NAMES.items()
    }
    layout = named_struct(width=array_size("names"), **indices).alias("layout")
    layouts_df = materialize(
        headers_df.toDF("source_file", "names").select("source_file", layout)
    )
    data_lines_df = lines_df.filter((col("line_no") > 1) & has_content("line_text"))
    return split_fields(
        lookup_join(data_lines_df, layouts_df, "source_file", "inner"), "layout"
    )


def read_deliveries(
    spark: SparkSession, inbox: str, by_header: bool = False, **options
) -> DataFrame:
    """Read the data rows of all deliveries from a file, folder or glob. See `parse_scanned_files`."""
    report_ignored_paths(spark, inbox)
    return parse_scanned_files(
        scan_lines(spark.read, inbox), inbox, by_header, **options
    )


def parse_stored_lines(lines_df: DataFrame) -> DataFrame:
    """Parse data rows from deliveries stored as a table of source_file, line_no and line_text."""
    headers_df = with_size_estimate(
        lines_df.groupBy("source_file").agg(F.min("line_no").alias("line_no"))
    )
    data_lines_df = lines_df.join(headers_df, ["source_file", "line_no"], "left_anti")
    return split_fields(data_lines_df.filter(has_content("line_text")))


def _with_sequence_id(scanned_df: DataFrame) -> DataFrame:
    """Add a sequence ID, `_tick`, that increments within each task and is stable across passes.

    Spark sizes file splits by the cores available at planning time, so the plan's splits are pinned here.
    """
    spark = scanned_df.sparkSession
    jdf = scanned_df._jdf
    pinned_jdf = spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema())
    return (
        DataFrame(pinned_jdf, spark)
        .drop("file_size")
        .withColumn("_tick", monotonically_increasing_id())
    )


def _summarize_splits(
    lines_df: DataFrame, inbox: str, **aggregations: Column
) -> DataFrame:
    """Return one row per file split: source file, line count, first sequence ID minus one, and `aggregations`."""
    aggregations = {"_lines": F.count("*"), "_zero": F.min("_tick") - 1, **aggregations}
    splits_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return freeze(
        splits_df.withColumn(
            "source_file",
            decode_file_name(get_relative_path(lines_df.sparkSession, inbox)),
        )
    )


def _assign_line_positions(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Convert sequence IDs to line numbers and load positions, and join any extra split columns onto the lines."""
    # The window runs over one row per file split.
    line_offset = sum_preceding(
        "_lines", Window.partitionBy("source_file").orderBy(*_SPLIT_KEY)
    )
    load_offset = (col("_place") - 1) * splits_df.agg(F.max("_lines")).scalar()
    offsets = {
        "line_no": line_offset - col("_zero"),
        "load_pos": load_offset - col("_zero"),
    }
    offsets_df = number_rows(
        splits_df, ["source_file", *_SPLIT_KEY], "_place"
    ).withColumns(offsets)
    joined_df = lines_df.join(
        materialize(offsets_df.drop("_lines", "_zero", "_place")), _SPLIT_KEY
    )
    return joined_df.withColumns(
        {name: col("_tick") + col(name) for name in offsets}
    ).drop(*_SPLIT_KEY, "_tick")


def percent_decode(text: Column) -> Column:
    # Escape plus signs first, because `url_decode` follows form encoding and would decode them as spaces.
    return url_decode(replace(text, lit("+"), lit("%2B")))
