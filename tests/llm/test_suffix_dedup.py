import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    assert_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import LARGE_DATA_CONF, sort_rows, collect_rows
from tillhouse.llm.suffix_dedup import (
    compute_bucket_pointers,
    remove_duplicate_substrings,
)
from tillhouse.session import settings


def brute_force_dedup(rows, width):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            removed[start : start + width] |= data[start : start + width] in seen
            seen.add(data[start : start + width])
        span_bounds = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                doc_id,
                span_bounds[::2],
                span_bounds[1::2],
                np.frombuffer(data, np.uint8)[~removed].tobytes(),
            )
        )
    return sort_rows(results)


def outcome(result_df):
    return collect_rows(
        result_df, "doc_id", "removed_spans.start", "removed_spans.end", "kept_bytes"
    )


@given(st.text("ab\0", max_size=150), st.integers(8, 40))
def test_bucket_pointers_order_suffixes_by_prefix(text, depth):
    data = text.encode()
    pointers = compute_bucket_pointers(np.frombuffer(data, np.uint8), depth).tolist()
    prefixes = [
        data[start : start + depth].ljust(depth, b"\0") for start in range(len(data))
    ]
    assert [sorted(set(pointers)).index(p) for p in pointers] == [
        sorted(set(prefixes)).index(p) for p in prefixes
    ]


def test_matches_require_min_length_and_do_not_span_documents(spark):
    first = generate_text(1, 60).encode()[:100].hex()[:100]
    second = generate_text(2, 60).encode()[:100].hex()[:100]
    rows = [
        (1, first),
        (2, f"<{first[:99]}>"),
        (3, f"<<{first}>>"),
        (4, second[:50]),
        (5, second[50:]),
        (6, second),
    ]
    spans = collect_rows(
        remove_duplicate_substrings(documents(spark, rows)),
        "doc_id",
        "removed_spans.start",
        "removed_spans.end",
    )
    assert spans == [
        (1, [], []),
        (2, [], []),
        (3, [1], [102]),
        (4, [], []),
        (5, [], []),
        (6, [], []),
    ]


@pytest.mark.parametrize(
    "width, bucket_limit", [(100, 1_000), (100, 2), (20, 3), (8, 5)]
)
def test_matches_brute_force(spark, width, bucket_limit):
    passage = generate_text(1, 70)
    line = generate_text(2, 13)
    base = generate_text(3, 400)
    rows = [
        (
            n,
            f"{generate_text(100 + n, n % 30)}\n{line}\n{generate_text(200 + n, 25)} {passage * (n % 3)}",
        )
        for n in range(120)
    ]
    rows += [(200 + n, replace_random_words(base, n, n % 5)) for n in range(40)]
    rows += [
        (300, None),
        (301, ""),
        (302, "a" * 5_000),
        (303, "ab" * 49 + "é" * 120),
        (-1, base[700:1500]),
    ]
    rows += [(304, f"{generate_text(4, 20_000)} {base} {generate_text(4, 500)}")]
    rows += [(305, base[:100] + base[400:500] + "!" + base[800:900])]
    with settings(spark, LARGE_DATA_CONF):
        assert outcome(
            remove_duplicate_substrings(documents(spark, rows), width, bucket_limit)
        ) == brute_force_dedup(rows, width)


def test_periodic_texts_match_brute_force(spark):
    rows = [
        (
            n,
            generate_text(n, 20)[: n % 70 + 1] * (n % 11 + 300 // (n % 70 + 1))
            + generate_text(n, n % 9),
        )
        for n in range(300)
    ]
    rows += [(300, "z" * 400_000 + "!" + "z" * 150), (301, "z" * 100)]
    rows += [(302, ("q" * 60 + "r") * 3 + ("q" * 60 + "s") * 4)]
    assert outcome(
        remove_duplicate_substrings(documents(spark, rows))
    ) == brute_force_dedup(rows, 100)


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    text = generate_text(1, 50)
    shared = generate_text(2, 50)
    rows = [(None, text), (7, text), (7, text), (8, f"{shared}!"), (8, f"{shared}?")]
    result_df = remove_duplicate_substrings(
        with_clashing_columns(documents(spark, rows), "kept_bytes", "removed_spans")
    )
    sizes = sort_rows(
        (doc_id, len(kept_bytes))
        for doc_id, kept_bytes in collect_rows(result_df, "doc_id", "kept_bytes")
    )
    assert sizes == [(7, len(text.encode()))] * 2 + [
        (8, 1),
        (8, len(shared.encode()) + 1),
        (None, 0),
    ]
    assert_columns_preserved(result_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
