"""Create, read and restore snapshots: read-only folders with one Parquet dataset per table, named `<table>.parquet`.

A snapshot is a point-in-time copy of the pending deliveries, the raw table and the warehouse. To dry-run a job
that writes, the snapshot is restored into a scratch lake and its deliveries are replayed as files. An
`Present` can be used wherever a snapshot is expected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnull,
    length,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse import schemas
from tillhouse.lake import Lake
from tillhouse.operators.columns import conform_to_schema
from tillhouse.operators.ordering import number_rows
from tillhouse.session import clone_session, run_concurrently
from tillhouse.sources import files
from tillhouse.sources.copies import concatenate_files, locate
from tillhouse.sources.deliveries import (
    encode_file_name,
    number_lines,
    get_relative_path,
    percent_decode,
    parse_stored_lines,
    scan_lines,
)
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import UNSORTED_WRITE_SETTINGS
from tillhouse.star import Star

_LINE_KEY = {"source_file": "string", "line_no": "bigint"}
TABLES = {
    "inbox_lines": {**_LINE_KEY, "line_text": "string"},
    "feed_rows": {**_LINE_KEY, **dict.fromkeys(schemas.FIELDS, "string")},
    "raw_sales": schemas.RAW_SALES,
    "wh_fact": schemas.FACT_SALES,
    "wh_product": schemas.DIM_PRODUCT,
    "wh_retailer": schemas.DIM_RETAILER,
    "wh_location": schemas.DIM_LOCATION,
    "wh_channel": schemas.DIM_CHANNEL,
}
_LAKE_TABLE_NAMES = {
    "raw_sales": "raw.sales",
    "wh_fact": "warehouse.fact_sales",
    "wh_product": "warehouse.dim_product",
    "wh_retailer": "warehouse.dim_retailer",
    "wh_location": "warehouse.dim_location",
    "wh_channel": "warehouse.dim_channel",
}
WAREHOUSE_TABLES = ("wh_fact", "wh_product", "wh_retailer", "wh_location", "wh_channel")


@dataclass(frozen=True)
class Present:
    """Exposes a live lake, and optionally an inbox, as a snapshot without copying any data."""

    lake: Lake
    inbox: str | None = None

    def read(self, table: str) -> DataFrame:
        if table in _LAKE_TABLE_NAMES:
            return self.lake.tables[_LAKE_TABLE_NAMES[table]].read()
        df = (
            self._lines
            if table == "inbox_lines"
            else parse_stored_lines(self._lines).filter(isnull("bad_line"))
        )
        return conform_to_schema(df, TABLES[table])

    @cached_property
    def _lines(self) -> DataFrame:
        if self.inbox is None:
            raise ValueError(
                "this report reads the waiting files, so it needs an inbox"
            )
        return number_lines(scan_lines(self.lake.spark.read, self.inbox), self.inbox)


def get_table_path(snapshot: str, table: str) -> str:
    return f"{snapshot}/{table}.parquet"


def take_snapshot(lake: Lake, inbox: str, snapshot: str) -> None:
    """Write a snapshot of the raw table, the warehouse and the pending inbox files to a new folder."""
    source = Present(lake, inbox)
    for table in TABLES:
        source.read(table).write.parquet(get_table_path(snapshot, table))


def load(spark: SparkSession, snapshot: str | Present, table: str) -> DataFrame:
    if isinstance(snapshot, Present):
        return snapshot.read(table)
    return spark.read.schema(schemas.to_ddl(TABLES[table])).parquet(
        get_table_path(snapshot, table)
    )


def build_raw_query(snapshot: str | Present) -> str:
    """Build a SQL query that selects all rows of the raw table."""
    if isinstance(snapshot, Present):
        return snapshot.lake.raw.live_query()
    return f"SELECT * FROM parquet.`{get_table_path(snapshot, 'raw_sales')}`"


def load_star(spark: SparkSession, snapshot: str) -> Star:
    return Star(*(load(spark, snapshot, table) for table in WAREHOUSE_TABLES))


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty, temporary lake that is deleted on application exit."""
    return Lake(spark, create_scratch_folder(spark, "lake"))


def restore_lake(spark: SparkSession, snapshot: str, *tables: str) -> Lake:
    """Restore the given snapshot tables into a new scratch lake."""
    lake = create_scratch_lake(spark)
    unsorted_session = clone_session(spark, UNSORTED_WRITE_SETTINGS)

    def restore_table(name: str) -> None:
        table = lake.tables[_LAKE_TABLE_NAMES[name]]
        table.replace(load(spark if table.layout else unsorted_session, snapshot, name))

    run_concurrently(spark, *(partial(restore_table, name) for name in tables))
    return lake


def write_inbox_files(lines_df: DataFrame, inbox: str) -> None:
    """Write stored lines to an inbox, as one file per delivery.

    Lines are sorted and written in parallel regardless of delivery size. The part files are then concatenated bytewise.
    """
    spark = lines_df.sparkSession
    parts_folder = f"{create_scratch_folder(spark, 'parts')}/data"
    inbox_uri = files.get_qualified_uri(spark, inbox)
    encoded_df = lines_df.select(
        encode_file_name(col("source_file")).alias("name"), "line_no", "line_text"
    )
    sorted_df = encoded_df.repartitionByRange("name", "line_no").sortWithinPartitions(
        "name", "line_no"
    )
    sorted_df.drop("line_no").write.partitionBy("name").text(
        parts_folder, compression="none"
    )

    def concatenate_parts(batches):
        fs, folder = locate(inbox_uri)
        for batch in batches:
            for delivery in batch.to_pylist():
                concatenate_files(delivery["parts"], fs, f"{folder}/{delivery['name']}")
            yield pa.record_batch({"name": batch["name"]})

    parts_df = (
        spark.read.format("binaryFile")
        .load(parts_folder, recursiveFileLookup=True)
        .select("_metadata.file_path")
    )
    name = percent_decode(
        regexp_extract(get_relative_path(spark, parts_folder), "^name=([^/]+)/", 1)
    )
    # Sort by path length first so that part 100000 follows part 99999.
    sorted_paths = sort_array(collect_list(struct(length("file_path"), "file_path")))[
        "file_path"
    ]
    parts_df.groupBy(name.alias("name")).agg(sorted_paths.alias("parts")).mapInArrow(
        concatenate_parts, "name string"
    ).count()


def restore_inbox(spark: SparkSession, snapshot: str) -> str:
    """Restore the snapshot's pending deliveries into a scratch folder and return its path."""
    inbox = create_scratch_folder(spark, "inbox")
    write_inbox_files(load(spark, snapshot, "inbox_lines"), inbox)
    return inbox


def write_inbox_in_two_batches(lines_df: DataFrame, inbox: str) -> Iterator[None]:
    """Write the deliveries to the inbox in two halves, in file name order, yielding after each."""
    file_names_df = number_rows(
        lines_df.select("source_file").distinct(), ["source_file"], "place"
    )
    first_half_df = file_names_df.filter(
        2 * col("place") - 1 <= file_names_df.agg(count("*")).scalar()
    )
    is_first_half = (
        col("source_file") <= first_half_df.agg(F.max("source_file")).first()[0]
    )
    for batch_filter in (is_first_half, ~is_first_half):
        write_inbox_files(lines_df.filter(batch_filter), inbox)
        yield


def write_out_of_order_batches(
    df: DataFrame, folder: str, num_batches: int = 3
) -> Iterator[None]:
    """Write all rows to a folder as out-of-order Parquet batches, yielding after each."""
    spark = df.sparkSession
    staging_folder = f"{create_scratch_folder(spark, 'portions')}/data"
    batch_id = pmod(xxhash64(*df.columns), num_batches)
    df.withColumn("portion", batch_id).write.partitionBy("portion").parquet(
        staging_folder
    )
    for name in sorted(files.list_names(spark, staging_folder)):
        if name.startswith("portion="):
            files.move(spark, f"{staging_folder}/{name}", f"{folder}/{name}")
            yield
