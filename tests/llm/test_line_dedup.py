import duckdb
from pyspark.sql.functions import sha2

from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import LARGE_DATA_CONF, sort_rows, get_executed_plan, collect_rows
from tillhouse.llm.line_dedup import dedupe_lines, build_keep_bitmaps
from tillhouse.llm.queries import REPEATED_LINES_SQL
from tillhouse.session import settings


def test_keeps_duplicate_lines_only_in_first_document(spark):
    rows = [
        (1, "ten chars!\nnine char\nten chars!\nÉcole du soir"),
        (2, " \tTEN Chars!\r\nnine char\nécole du soir\nÉCOLE DU SOIR\n"),
        (3, "ten chars!"),
        (4, None),
        (5, ""),
    ]
    assert collect_rows(
        dedupe_lines(documents(spark, rows)), "doc_id", "text", "n_lines", "n_dropped"
    ) == [
        (1, rows[0][1], 4, 0),
        (2, "nine char\nécole du soir\n", 5, 2),
        (3, "", 1, 1),
        (4, None, 1, 0),
        (5, "", 1, 0),
    ]


def test_bitmaps_store_only_64_bit_words_with_dropped_lines(spark):
    lines = [f"this is line {n}" for n in range(200)]
    docs = documents(
        spark, [(1, f"{lines[0]}\n{lines[63]}\n{lines[130]}"), (2, "\n".join(lines))]
    )
    bitmaps = build_keep_bitmaps(docs)
    assert collect_rows(bitmaps, "place", "keep_bitmap") == [
        (2, [(0, 2**63 - 2), (2, ~4)])
    ]
    assert "rangepartitioning(hash" in get_executed_plan(
        bitmaps
    ) and "hashpartitioning(hash" not in get_executed_plan(bitmaps)
    assert "Python" not in get_executed_plan(bitmaps) + get_executed_plan(
        dedupe_lines(docs)
    )


def test_matches_reference_sql_with_skewed_line_and_long_text(spark):
    rows = [
        (
            n,
            f"{generate_text(n % 700, 4)}\nA line in every text\n{generate_text(n, n % 5)}",
        )
        for n in range(4_000)
    ]
    rows += [
        (5_000, "\n".join(generate_text(n, 4) for n in range(30_000))),
        (None, generate_text(3, 4)),
        (None, "only without id"),
    ]
    rows += [rows[5], (6, generate_text(6, 4))]
    docs = documents(spark, rows)
    with settings(spark, LARGE_DATA_CONF), duckdb.connect() as connection:
        assert "BroadcastHashJoin" in get_executed_plan(build_keep_bitmaps(docs))
        connection.register("documents", docs.toArrow())
        actual = collect_rows(
            dedupe_lines(docs), "doc_id", "n_lines", "n_dropped", sha2("text", 256)
        )
        assert actual == sort_rows(connection.sql(REPEATED_LINES_SQL).fetchall())


def test_handles_column_name_collisions_and_empty_input(spark):
    docs = documents(spark, [(1, "a shared line"), (2, "a shared line")])
    result = dedupe_lines(with_clashing_columns(docs, "n_lines", "keep_bitmap"))
    assert collect_rows(result, "doc_id", "n_lines", "n_dropped") == [
        (1, 1, 0),
        (2, 1, 1),
    ]
    assert_columns_preserved(result)
    assert dedupe_lines(documents(spark, [])).count() == 0
