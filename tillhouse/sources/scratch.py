"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(
        files.TemporaryFolder(spark, tempfile.gettempdir(), "tillhouse").path
    )
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted when the enclosing `scratch_scope` or the application exits."""
    folder = files.TemporaryFolder(spark, _get_checkpoint_dir(spark), prefix)
    if scope := _scope.get():
        scope.callback(folder.discard)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this block on exit. Intended for long-running applications."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def freeze(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows so that downstream steps see consistent results without recomputing them."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like `freeze`, but uses Parquet: costlier to write, but enables column pruning and accurate size estimates."""
    path = f"{create_scratch_folder(rows.sparkSession, 'rows')}/data"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
