"""Start streaming queries that write their micro-batches through `foreachBatch`."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillhouse.lake import Lake
from tillhouse.session import settings
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.tables import Epoch

MAX_BYTES_PER_BATCH = 64 << 30

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def create_file_stream_reader(
    spark: SparkSession, max_bytes: int | None = MAX_BYTES_PER_BATCH
) -> DataStreamReader:
    """Create a reader for new files of any age. By default, Spark ignores files a week older than the newest.

    A backlog is processed oldest first, in micro-batches of whole files totaling at most `max_bytes`, unless
    a single file exceeds the limit. If `max_bytes` is None, the backlog is processed in one micro-batch.
    """
    reader = spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


def start(
    stream: DataFrame,
    lake: Lake,
    name: str,
    sink: Callable[[DataFrame, Epoch], None],
    *,
    every: timedelta | None = None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that calls `sink` with the new or updated rows of each micro-batch.

    `sink` must be safe to retry, since the last micro-batch may be replayed. `every` sets the trigger interval;
    if omitted, the query processes the available data and stops. With `large_state`, state is kept in RocksDB
    rather than on the heap, unless the session already configures a state store provider.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, epoch_id: int) -> None:
        with scratch_scope():
            sink(
                batch,
                Epoch(
                    spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    epoch_id,
                ),
            )

    trigger = (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", lake.progress_folder(name))
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    use_rocksdb = large_state and not spark.conf.get(_STATE_STORE_SETTING, None)
    with settings(
        spark, {_STATE_STORE_SETTING: _ROCKSDB_PROVIDER} if use_rocksdb else {}
    ):
        return writer.start()
