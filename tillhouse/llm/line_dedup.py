"""Drop lines that an earlier document already has, with built-in functions only.

Only line hashes are sorted, never text. They are range-partitioned, with a secondary sort by document and position,
so that each hash's first document streams by first. The decisions come back as one compressed bitmap per document,
which can be stored and applied to the corpus later.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    get,
    getbit,
    length,
    lit,
    lower,
    map_from_entries,
    map_values,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    join_annotations,
    document_key,
    let,
    unused_column_name,
    store,
    text_or_empty,
)
from tillhouse.operators.skew import HotKeys, sample_keys

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_WORD_BITS = 64


def dedupe_lines(
    docs: DataFrame, min_chars: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without their repeated lines: `keep_bitmaps` followed by `apply_keep_bitmaps`."""
    return apply_keep_bitmaps(
        docs,
        store(build_keep_bitmaps(docs, min_chars, id_col, text_col)),
        id_col,
        text_col,
    )


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The `DOCUMENT_KEY` and `keep_bitmap` of each document that loses a line.

    Texts are split at line feeds, and a null text is one empty line. Lines are equal if they are once ASCII white
    space is stripped and A to Z are lower-cased, as told by a 128-bit hash. A line of at least `min_chars`
    characters stays only in the document with the least id that has it, however often it occurs there. Rows that
    share an id are one document and take no lines from each other; rows without an id are one document, the last.

    The bitmap maps the number of a 64-line word to its bits, a set bit meaning that the line stays. Words in which
    all lines stay are left out.
    """
    key = document_key(id_col, text_col)
    lines = docs.select(
        *(value.alias(name) for name, value in key.items()),
        _lines(text_col).alias("lines"),
    )
    lines = lines.select(*DOCUMENT_KEY, posexplode("lines").alias("position", "line"))
    stripped = btrim("line", lit(_WHITE_SPACE))
    lines = lines.filter(length(stripped) >= min_chars)
    # Stored, because range partitioning reads its input twice.
    hashes = store(
        lines.select(
            unhex(md5(_ascii_lower(stripped))).alias("hash"), *DOCUMENT_KEY, "position"
        )
    )

    bits = bitwise_not(bit_or(expr(f"shiftleft(1L, position % {_WORD_BITS})"))).alias(
        "bits"
    )
    words = (
        _find_later_occurrences(hashes)
        .groupBy(*DOCUMENT_KEY, _word(col("position")).alias("word"))
        .agg(bits)
    )
    bitmap = map_from_entries(sort_array(collect_list(struct("word", "bits"))))
    return words.groupBy(*DOCUMENT_KEY).agg(bitmap.alias("keep_bitmap"))


def apply_keep_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row with the lines that stay as its text, and with `n_lines` (before), `n_dropped` and `keep_bitmap`.

    These replace columns of the same names. A text that loses nothing is unchanged, even if null, and has a null
    bitmap; one that loses every line is empty.
    """
    name = unused_column_name(docs, "lines")
    lines, bitmap = col(name), col("keep_bitmap")

    def staying(words: Column) -> Column:
        return F.filter(
            lines,
            lambda _, position: getbit(
                get(words, _word(position)), position % _WORD_BITS
            )
            == 1,
        )

    numbers = sequence(lit(0), _word(size(lines) - 1))
    expanded = transform(
        numbers, lambda word: coalesce(try_element_at(bitmap, word), lit(-1))
    )
    kept_text = array_join(let(expanded, staying), "\n")
    dropped = aggregate(
        map_values(bitmap),
        lit(0),
        lambda total, bits: total + bit_count(bitwise_not(bits)),
    )
    results = {
        text_col: when(bitmap.isNull(), col(text_col)).otherwise(kept_text),
        "n_lines": size(lines).cast("long"),
        "n_dropped": coalesce(dropped, lit(0)).cast("long"),
    }
    joined = join_annotations(docs, document_key(id_col, text_col), bitmaps)
    return joined.withColumn(name, _lines(text_col)).withColumns(results).drop(name)


def _lines(text_col: str) -> Column:
    return split(text_or_empty(text_col), "\n")


def _word(position: Column) -> Column:
    return (position / _WORD_BITS).cast("int")


def _ascii_lower(text: Column) -> Column:
    """Lower-case A to Z alone. `lower` does just that to ASCII text, many times faster than `translate`."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def _find_later_occurrences(hashes: DataFrame) -> DataFrame:
    """The rows that lie in a later document than the first with their hash.

    A hash that would fill a range alone bypasses the sort. There are at most two such per partition, so their
    first documents can be broadcast.
    """
    hot = HotKeys.find(sample_keys(hashes, ["hash"]), ["hash"])
    frequent, ordinary = hot.split(hashes) if hot else (None, hashes)
    so_far = (
        Window.partitionBy("hash")
        .orderBy("place", "position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    marked = ordinary.repartitionByRange("hash").withColumn(
        "first", first("place").over(so_far)
    )
    if hot:
        firsts = frequent.groupBy("hash").agg(F.min("place").alias("first"))
        marked = marked.unionByName(frequent.join(broadcast(firsts), "hash"))
    return marked.filter(col("place") > col("first"))
