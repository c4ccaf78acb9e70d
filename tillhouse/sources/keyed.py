"""Merge-on-read tables with one row per key, where an upsert writes only the changed rows."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.operators.merging import merge_by_key
from tillhouse.operators.picking import last_per_key
from tillhouse.schemas import ColumnTypes
from tillhouse.sources.tables import Table

MAX_REVISIONS = 30


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A table stored as a full base write plus later revisions, which are merged by key at read time."""

    key: str
    hidden: ColumnTypes = field(default_factory=lambda: {"revision": "bigint"})

    def read(self) -> DataFrame:
        folders = self._current().folders
        if len(folders) < 2:
            return self._read(folders)
        updates_df = last_per_key(
            self._read_all(folders[1:]), [self.key], ["revision"]
        ).drop("revision")
        return merge_by_key(self._read(folders[:1]), updates_df, [self.key])

    def live_query(self) -> str:
        rank_expr = (
            f"row_number() OVER (PARTITION BY {self.key} ORDER BY revision DESC) AS age"
        )
        revisions_query = super().live_query("revision")
        return f"SELECT {', '.join(self.columns)} FROM (SELECT *, {rank_expr} FROM ({revisions_query})) WHERE age = 1"

    def revise(self, df: DataFrame) -> None:
        """Upsert rows, which must be unique by key. Compacts the table once it exceeds `MAX_REVISIONS` folders."""
        self.append(df.withColumn("revision", lit(self.version())))
        if len(self._current().folders) > MAX_REVISIONS:
            self.compact()

    def compact(self) -> None:
        self.replace(self.read().hint("rebalance"))
