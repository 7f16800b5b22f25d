"""Tests for the corpus queries and pipeline, using the sample tables and a small synthetic corpus."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from airstats.llm import queries, sql
from airstats.llm.corpus import materialise
from tests.llm.support import EDGE_CASE_TEXTS, frame, generate_text
from tests.support import assert_rows

DOCUMENT_TYPES = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.line_dedup, sql.LINE_DEDUP_SQL),
        (queries.exact_dedup, sql.EXACT_DEDUP_SQL),
        (queries.near_dedup, sql.NEAR_DEDUP_SQL),
        (queries.warc_round_trip, sql.WARC_ROUND_TRIP_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    corpus_dir = f"{data_dir}/sf0.01"
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    result_df = query(spark, corpus_dir)
    expected = connection.sql(statement)
    assert result_df.columns == expected.columns
    assert [dtype.replace("string", "varchar") for _, dtype in result_df.dtypes] == [
        str(t).lower() for t in expected.types
    ]
    assert_rows(result_df, expected.fetchall())


def write_corpus(spark, corpus_dir, documents, labels):
    frame(spark, documents, **DOCUMENT_TYPES).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    frame(spark, labels, doc_id=pa.int64(), toxic=pa.int32()).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, plain_ids):
    # The insults are synthetic test data.
    clean = {n: generate_text(n, 100) for n in range(100)} | {
        100: generate_text(100, 5000)
    }
    toxic = {n: f"{generate_text(n, 50)} you pathetic idiot" for n in range(200, 220)}
    exact_duplicates = {300: clean[1], 301: clean[2].replace(" ", "\n")}
    near_duplicates = {400: f"{clean[3]} more", 401: f"more {clean[100]}"}
    texts = (
        clean
        | toxic
        | exact_duplicates
        | near_duplicates
        | dict(enumerate(EDGE_CASE_TEXTS, start=500))
    )
    rows = [(n, text, ["a", "b", None][n % 3]) for n, text in texts.items()]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*rows, rows[0], (None, "x", "a")],
        [(n, int(n in toxic)) for n in texts],
    )

    documents_df = queries.read_corpus_table(spark, corpus_dir)
    stage_outputs = []
    schema = documents_df.schema
    for _, stage in corpus_pipeline.STAGES:
        assert documents_df.schema == schema
        documents_df = materialise(stage(spark, documents_df, corpus_dir)).frame
        stage_outputs.append(documents_df.collect())
    non_toxic, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in output) for output in stage_outputs[:4]
    )
    assert non_toxic == Counter(texts.keys() - toxic.keys())
    assert exact_deduped == non_toxic - Counter([*exact_duplicates, 500, 501, 502, 503])
    assert near_deduped == exact_deduped - Counter(near_duplicates.keys())
    assert mixed.keys() <= near_deduped.keys() and set(mixed.values()) == {1, 2}

    assert Counter(row.doc_id for row in stage_outputs[4] if row.piece == 0) == mixed
    assert sum(row.length for row in stage_outputs[4]) == sum(
        len(plain_ids(texts[n])) + 1 for n in mixed.elements()
    )
    for row in stage_outputs[4]:
        token_ids = [*plain_ids(texts[row.doc_id]), 0][
            row.start : row.start + row.length
        ]
        assert row.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4").tobytes())


def test_pipeline_returns_no_rows_for_empty_corpus(spark, tmp_path, tokenizer_dir):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert_rows(packed_df, [])
