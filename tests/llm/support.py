"""Helpers for building small test corpora. All texts are generated from random syllables."""

import os
import random

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)
SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ni no ré ta te ti to ü".split()


def generate_text(seed, n_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_replacements):
    """Return the text with randomly chosen words replaced by random tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_replacements):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame from rows of (doc_id, text), optionally followed by language and source."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def embeddings(spark, rows):
    vectors = [
        None if vector is None else [None if x is None else float(x) for x in vector]
        for _, vector in rows
    ]
    return spark.createDataFrame(
        pa.table([[row[0] for row in rows], vectors], schema=EMBEDDINGS_SCHEMA)
    ).repartition(3)


def with_clashing_columns(df, *extra_names):
    """Add columns whose names collide with the operators' internal columns. Each holds its own name as its value."""
    names = [
        "place",
        "_place",
        "variant",
        "digest",
        "row",
        "count",
        "_salt",
        "_fields",
        "_lines",
        "id",
        "a.b",
        *extra_names,
    ]
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def assert_columns_preserved(result):
    for name in ("place", "_place", "variant", "row", "_fields", "_lines", "a.b"):
        assert {value for (value,) in result.select(f"`{name}`").collect()} == {name}


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def groups_by_brute_force(ids, is_linked):
    """Return (id, lowest id in its connected component, degree) per row, given an edge predicate on row indices."""
    neighbours = [
        [j for j in range(len(ids)) if i != j and is_linked(i, j)]
        for i in range(len(ids))
    ]
    component_ids = {}
    for start in range(len(ids)):
        if start not in component_ids:
            visited, stack = {start}, [start]
            while stack:
                unvisited = set(neighbours[stack.pop()]) - visited
                visited, stack = visited | unvisited, stack + list(unvisited)
            component_ids |= dict.fromkeys(
                visited,
                min((ids[i] for i in visited if ids[i] is not None), default=None),
            )
    return [(ids[i], component_ids[i], len(neighbours[i])) for i in range(len(ids))]
