"""Test the queries and the corpus pipeline against snapshot tables, edge-case rows and empty tables."""

import zlib
from concurrent.futures import ThreadPoolExecutor, wait

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    tokenizer_path,
    with_clashing_columns,
)
from tests.support import executed_plans, sort_rows, collect_rows, collect_values
from tillhouse.llm import queries
from tillhouse.llm.corpus import store

TABLES = ("documents", "embeddings", "labels")


def run_reference_sql(sql, sf_dir):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.sql(f"CREATE VIEW {table} AS FROM '{sf_dir}/{table}.parquet'")
        return sort_rows(connection.sql(sql).fetchall())


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_lines, queries.REPEATED_LINES_SQL),
        (queries.best_matches, queries.BEST_MATCHES_SQL),
    ],
    ids=["repeated_lines", "best_matches"],
)
def test_matches_reference_sql(spark, snapshot, query, sql):
    assert collect_rows(query(spark, snapshot)) == run_reference_sql(sql, snapshot)


def test_similar_text_link_counts_match_reference_sql(spark, snapshot):
    actual = collect_rows(queries.similar_texts(spark, snapshot), "doc_id", "n_links")
    assert actual == run_reference_sql(queries.SIMILAR_TEXT_LINKS_SQL, snapshot)


@pytest.mark.parametrize("query", [queries.source_mix, queries.repeated_lines])
def test_mixing_and_line_dedup_use_no_python_udfs(spark, small_snapshot, query):
    with executed_plans(spark) as plans:
        assert collect_rows(query(spark, small_snapshot))
    assert not [
        operator
        for operator in ("Python", "InArrow", "InPandas")
        if operator in "".join(plans)
    ]


@pytest.mark.slow
@pytest.mark.parametrize(
    "query", [queries.repeated_lines, queries.repeated_passages, queries.similar_texts]
)
def test_deduplication_recovers_from_shuffle_file_loss(spark, small_snapshot, query):
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    with ThreadPoolExecutor(1) as pool:
        future, interval_seconds = (
            pool.submit(lambda: collect_rows(query(spark, small_snapshot))),
            0.2,
        )
        while wait([future], timeout=interval_seconds).not_done:
            map_output_tracker.removeOutputsOnExecutor(
                spark.conf.get("spark.executor.id")
            )
            interval_seconds *= 1.1
    assert future.result() == collect_rows(query(spark, small_snapshot))


def test_language_id_is_accurate_on_held_out_documents(spark, snapshot):
    expected_langs = dict(
        run_reference_sql("SELECT doc_id, lang FROM documents", snapshot)
    )
    predictions = collect_rows(
        queries.language_labels(spark, snapshot).where("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert [doc_id for doc_id, _ in predictions] == [
        doc_id for doc_id in expected_langs if zlib.crc32(b"%d" % doc_id) % 5 == 0
    ]
    assert sum(
        expected_langs[doc_id] == lang for doc_id, lang in predictions
    ) >= 0.98 * len(predictions)


def test_held_out_labels_do_not_affect_toxicity_scores(spark, snapshot, tmp_path):
    labels = pq.read_table(f"{snapshot}/labels.parquet").to_pylist()
    held_out_labels = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    }
    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if row["doc_id"] in held_out_labels else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{snapshot}/documents.parquet")
    predictions = collect_rows(queries.toxicity_scores(spark, snapshot))
    assert collect_rows(queries.toxicity_scores(spark, str(tmp_path))) == predictions
    assert sum(
        held_out_labels[row[0]] == row[3]
        for row in predictions
        if row[0] in held_out_labels
    ) >= 0.88 * len(held_out_labels)


def test_pipeline_applies_each_stage_and_handles_edge_case_rows(spark, tmp_path):
    # Use a nonsense word as a placeholder for toxic language.
    training_df = documents(
        spark,
        [
            (n, generate_text(1_000 + n, 60) + " grumph" * (n % 5 == 0))
            for n in range(500)
        ],
    )
    training_df.write.parquet(f"{tmp_path}/documents.parquet")
    training_df.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    text = generate_text(1, 300)
    shared_line = generate_text(2, 8)
    toxic_text = f"{generate_text(3, 30)} grumph {generate_text(7, 30)}"
    rows = [
        (1, f"{text}\n{shared_line}"),
        (2, f"{shared_line}\n{generate_text(4, 30)}"),
        (3, text),
        (4, replace_random_words(text, 1, 1)),
        (5, toxic_text),
    ]
    rows += [
        (6, None),
        (7, ""),
        (None, generate_text(5, 30)),
        *[(8, generate_text(6, 30))] * 2,
    ]
    rows += [(n, generate_text(n, 30), "en", f"site{n % 2}") for n in range(100, 300)]
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs = with_clashing_columns(
        docs, "score", "rejected", "n_dropped", "n_tokens", "probability", "extra_6"
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], str(tmp_path))))

    non_toxic_df, line_deduped_df, deduped_df, mixed_df, encoded_df = results[1:]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert_columns_preserved(mixed_df)
    assert set(collect_rows(mixed_df, "score", "n_tokens")) == {("score", "n_tokens")}
    retained_ids = [
        collect_values(result.where("source IS NULL"), "doc_id")
        for result in (non_toxic_df, line_deduped_df, deduped_df)
    ]
    assert retained_ids == [
        [1, 2, 3, 4, 6, 7, 8, 8, None],
        [1, 2, 4, 6, 7, 8, 8, None],
        [1, 2, 6, 8, None],
    ]
    assert collect_rows(deduped_df.where("doc_id = 2"), "text", "n_chars") == [
        (generate_text(4, 30), len(generate_text(4, 30)))
    ]
    assert 70 < mixed_df.count() < 130
    reference = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path("piece_bpe_32k.model")
    )
    expected = [
        (doc_id, reference.encode(text or ""))
        for doc_id, text in collect_rows(mixed_df, "doc_id", "text")
    ]
    assert collect_rows(encoded_df, "doc_id", "ids") == expected


def test_pipeline_handles_empty_tables(spark, small_snapshot, tmp_path):
    for table in TABLES:
        pq.write_table(
            pq.read_table(f"{small_snapshot}/{table}.parquet")[:0],
            tmp_path / f"{table}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
