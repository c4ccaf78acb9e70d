"""Shared DataFrame helpers for the corpus operators: document keys, and joining results back to documents."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    getbit,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    transform,
    unhex,
    xxhash64,
)

from tillhouse.operators.components import find_component_roots
from tillhouse.operators.joins import lookup_join
from tillhouse.session import settings
from tillhouse.sources.scratch import materialize

DOCUMENT_KEY = ("place", "variant")

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_LAST_POSITION = 2**63 - 1
_MAX_BITMAP_WORDS = 1 << 21


def text_or_empty(text_col: str) -> Column:
    return coalesce(col(text_col).cast("string"), lit(""))


def to_valid_utf8(text_col: str) -> Column:
    """Return text that Python can decode: null becomes an empty string, and invalid UTF-8 bytes become U+FFFD."""
    return make_valid_utf8(text_or_empty(text_col))


def document_position(id_col: str) -> Column:
    """Return a document's position in the corpus: its integer id. Documents with a null id share the last position."""
    return coalesce(col(id_col).cast("long"), lit(_LAST_POSITION))


def document_key(id_col: str, text_col: str) -> dict[str, Column]:
    """Return the `DOCUMENT_KEY` columns. `variant` distinguishes and orders different texts with the same id."""
    return {
        "place": document_position(id_col),
        "variant": xxhash64(text_or_empty(text_col)),
    }


def sha256_digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row even if it is used repeatedly or inside a loop."""
    return transform(array(value), lambda x: func(x))[0]


def store(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared scratch directory and clean up its upstream shuffle files."""
    with settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(rows)


def with_small_arrow_batches(docs: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to 8 MB unless a size is already configured, and return `docs` unchanged.

    Spark's default 64 MB batches are held in off-heap memory several times over. The setting cannot be restored
    afterwards, because it is only read when an action runs.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")
    return docs


def unused_column_name(rows: DataFrame, name: str) -> str:
    """Return a column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while (name := f"_{name}") in existing_names:
        pass
    return name


def with_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the struct's fields as columns, replacing those of the same name."""
    temp_col = unused_column_name(rows, "fields")
    rows = rows.withColumn(temp_col, struct)
    return rows.withColumns(
        {field: col(temp_col)[field] for field in rows.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_annotations(
    docs: DataFrame,
    join_keys: Mapping[str, Column],
    annotations: DataFrame,
    how: str = "left",
) -> DataFrame:
    """Join documents to materialized annotations for a subset of them, regardless of the documents' column names.

    `join_keys` maps each key column of `annotations`, which must include `place`, to an expression over `docs`.
    The other annotation columns replace document columns of the same name. `how` is left, inner, left_semi or
    left_anti. The annotations grow with the corpus, so they are never broadcast. A bounded-size bitmap filter is
    broadcast instead, and the documents it rules out skip the shuffle.
    """
    key_aliases = {name: unused_column_name(docs, name) for name in join_keys}
    value_cols = [name for name in annotations.columns if name not in join_keys]
    candidates, unmatched = split_by_bitmap_filter(
        docs, join_keys["place"], annotations.select("place")
    )
    keyed = candidates.withColumns(
        {key_aliases[name]: expr for name, expr in join_keys.items()}
    ).drop(*value_cols)
    joined = keyed.join(
        annotations.withColumnsRenamed(key_aliases).hint("merge"),
        list(key_aliases.values()),
        how,
    ).drop(*key_aliases.values())
    if how in ("inner", "left_semi"):
        return joined
    return joined.union(
        unmatched.drop(*value_cols).withColumns(dict.fromkeys(value_cols, lit(None)))
    )


def split_by_bitmap_filter(
    rows: DataFrame, key: Column, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches and definite non-matches for `lookup_keys`.

    `lookup_keys` is a materialized, single-column DataFrame that is broadcast as a bounded-size bitmap. If it would
    saturate the bitmap, every row is returned as a possible match.
    """
    num_keys = lookup_keys.count()
    if num_keys > 16 * _MAX_BITMAP_WORDS:
        return rows, rows.limit(0)
    num_words = min(num_keys // 4 + 1, _MAX_BITMAP_WORDS)
    word_col = unused_column_name(rows, "word")
    bits_col = unused_column_name(rows, "bits")
    bitmap = lookup_keys.toDF("key").groupBy(
        pmod(xxhash64("key"), lit(num_words)).alias(word_col)
    )
    bitmap = bitmap.agg(
        F.expr("bit_or(shiftleft(1L, pmod(hash(key), 64)))").alias(bits_col)
    )
    joined = rows.join(
        broadcast(bitmap), pmod(xxhash64(key), lit(num_words)) == col(word_col), "left"
    )
    is_set = getbit(bits_col, pmod(F.hash(key), lit(64))).eqNullSafe(1)
    return joined.filter(is_set).drop(word_col, bits_col), joined.filter(~is_set).drop(
        word_col, bits_col
    )


def label_components(nodes: DataFrame, link_summaries: DataFrame) -> DataFrame:
    """Label each node with `n_links` and the minimum node (`root`) and id (`group_id`) of its connected component.

    A `node` represents `copies` identical rows whose minimum id is `first_id`. Each row of `link_summaries` holds
    a `node`, its number of `links` to rows of other nodes, and a `root` node it is connected to. A link must not
    be counted twice for the same node.
    """
    roots = find_component_roots(link_summaries.select("node", "root")).toDF(
        "node", "root"
    )
    link_counts = link_summaries.groupBy("node").agg(F.sum("links").alias("links"))
    linked = link_counts.join(roots, "node", "left").join(
        nodes.select("node", "first_id"), "node"
    )
    linked = store(linked.withColumn("root", coalesce("root", "node")))
    labelled = lookup_join(
        linked, linked.groupBy("root").agg(F.min("first_id").alias("group_id")), "root"
    )
    return nodes.join(labelled.drop("first_id"), "node", "left").select(
        *nodes.columns,
        coalesce("root", "node").alias("root"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("group_id", "first_id").alias("group_id"),
    )
