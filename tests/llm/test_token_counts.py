import random

import pytest
import sentencepiece
from pyspark.sql.functions import lower
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    generate_text,
    tokenizer_path,
    with_clashing_columns,
)
from tests.support import LARGE_DATA_CONF, collect_rows
from tillhouse.llm.token_counts import count_tokens
from tillhouse.session import settings

BYTE_BPE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "'s",
    "it",
    "é",
    "42",
    "!",
    "日",
    "😀",
]


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_match_tokenizer_library(spark, tmp_path, name):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices([*TEXT_FRAGMENTS, "<|endoftext|>"], k=n % 25))
        for n in range(3_000)
    ] + [generate_text(1, 200_000)]
    if name.endswith(".model"):
        encoded = sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode(texts)
    else:
        encoded = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
            texts, add_special_tokens=False
        )
    with settings(spark, LARGE_DATA_CONF):
        counts_df = count_tokens(
            documents(spark, enumerate(texts)), tokenizer_path(name), str(tmp_path)
        )
        actual = collect_rows(counts_df, "doc_id", "n_bytes", "n_tokens")
    assert actual == [
        (n, len(text.encode()), len(ids))
        for n, (text, ids) in enumerate(zip(texts, encoded))
    ]


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def count_with_cache(texts, name=BYTE_BPE):
        counts_df = count_tokens(
            documents(spark, enumerate(texts)), tokenizer_path(name), str(tmp_path)
        )
        actual = [
            row[1:] for row in collect_rows(counts_df, "doc_id", "n_tokens", "cached")
        ]
        return actual, spark.read.parquet(str(tmp_path)).count()

    assert count_with_cache(["one", "one two", "one"]) == (
        [(1, False), (2, False), (1, False)],
        2,
    )
    assert count_with_cache(["one two", "three"]) == ([(2, True), (1, False)], 3)
    assert count_with_cache(["three", "one"]) == ([(1, True), (1, True)], 3)
    assert count_with_cache(["one"], "word_bpe_49k.json") == ([(1, False)], 4)


def test_text_is_normalised_before_hashing_and_counting(spark, tmp_path):
    docs_df = documents(spark, [(1, "one two"), (2, "ONE TWO")])
    counts_df = count_tokens(
        docs_df, tokenizer_path(BYTE_BPE), str(tmp_path), normalise=lower
    )
    assert (
        collect_rows(counts_df, "n_tokens") == [(2,), (2,)]
        and spark.read.parquet(str(tmp_path)).count() == 1
    )


def test_handles_edge_case_rows_column_name_collisions_and_empty_input(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "one"), (3, "one"), (3, "one two"), (None, "four")]
    docs_df = with_clashing_columns(documents(spark, rows), "n_tokens", "cached")
    actual = collect_rows(
        count_tokens(docs_df, tokenizer_path(BYTE_BPE), str(tmp_path)),
        "doc_id",
        "n_bytes",
        "n_tokens",
    )
    assert actual == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 3, 1),
        (3, 3, 1),
        (3, 7, 2),
        (None, 4, 1),
    ]
    assert (
        count_tokens(
            documents(spark, []), tokenizer_path(BYTE_BPE), str(tmp_path / "new")
        ).count()
        == 0
    )
