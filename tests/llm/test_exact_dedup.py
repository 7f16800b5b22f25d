from collections import defaultdict

from pyspark.sql import functions as F

from airstats.llm import exact_dedup
from airstats.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    assign_doc_ids,
    generate_text,
    split_words,
)
from tests.support import assert_rows

# Edge cases for 4-byte blocks: prefixes, swapped and repeated blocks, and multi-byte characters spanning a block boundary.
SHORT_TEXTS = [
    "abcd",
    "abcdefgh",
    "efghabcd",
    "abcdabcd",
    "abcdabcdabcd",
    "abcdefghi",
    "abcdefghijklm",
    "abcé",
    "abcè",
]
WHITESPACE_TEXTS = [
    "ab cd",
    "a\tbcd",
    "abcd\r\n",
    "abcd efgh i",
    "abcdefghijkl m",
    "ABCD",
    "ab\xa0cd",
    "abc é",
]


def brute_force_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    return [
        (n, min(group)[1], len(group), n == min(group)[1])
        for group in groups.values()
        for _, n in group
    ]


def test_groups_duplicate_texts_and_keeps_longest(spark, join_strategy):
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *SHORT_TEXTS, *SHORT_TEXTS, *WHITESPACE_TEXTS]
    )
    assert_rows(
        find_exact_duplicates(make_corpus(spark, texts), block_bytes=4),
        brute_force_exact_dedup(texts),
    )


def test_dedup_is_exact_with_hash_collisions_and_skewed_blocks(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_route", lambda value: F.xxhash64(value) % 1)
    monkeypatch.setattr(exact_dedup, "_SLICE_ROWS", 20)
    texts = assign_doc_ids([*SHORT_TEXTS, *WHITESPACE_TEXTS, *["abcdabcd"] * 100])
    assert_rows(
        find_exact_duplicates(make_corpus(spark, texts, untidy=False), block_bytes=8),
        brute_force_exact_dedup(texts),
    )


def test_distinguishes_long_texts_by_last_character_and_preserves_schema(spark):
    long_text = generate_text(1, 5000)
    documents_df = make_corpus(
        spark,
        {
            1: f"{long_text}a",
            2: f"{long_text}b",
            3: f"{long_text}a",
            4: f"{long_text} a",
        },
    )
    deduped_df = drop_exact_duplicates(documents_df, ignore_white_space=False)
    assert deduped_df.schema == documents_df.schema
    assert_rows(deduped_df.select("doc_id"), [(1,), (2,), (4,)])


def test_empty_corpus_returns_no_rows(spark):
    assert_rows(find_exact_duplicates(make_corpus(spark, {})), [])
