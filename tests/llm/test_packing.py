from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airstats.llm.packing import (
    assemble_sequences,
    find_best_gap,
    pack_chunks,
    pack_by_sum_of_squares,
    tokenize_into_chunks,
)
from airstats.llm.tokens import CachingEncoder, TokenFormat
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    frame,
    make_invalid_utf8_corpus,
    assign_doc_ids,
    generate_text,
)
from tests.support import assert_rows

FRAGMENTS = [
    *"aZ1 .,!?'\n\t\r\x0b\x1c\x85\xa0\u3000é×÷ßяˆ٣漢😀́",
    "  ",
    "'s",
    "'ll",
    " the",
    "...",
    "<|endoftext|>",
]


def as_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("match_special", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(
    tokenizer_dir, name, match_special
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    encoder = CachingEncoder(
        tokenizer.to_str(), TokenFormat(name, end_id=7, match_special=match_special)
    )
    tokenizer.encode_special_tokens = not match_special

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_token_ids_match(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert (
            list(map(as_ids, encoder.encode(pa.array(texts)).to_pylist())) == expected
        )

    assert_token_ids_match()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 4), min_size=11, max_size=11), st.integers(1, 12))
def test_best_gap_minimizes_sum_of_squares(gap_counts, length):
    gap_counts = [0, *gap_counts]

    def compute_sum_of_squares(gap):
        return sum(
            (count - (g == gap) + (g == gap - length)) ** 2
            for g, count in enumerate(gap_counts)
            if g
        )

    candidate_gaps = [gap for gap in range(length, 12) if gap_counts[gap]]
    assert find_best_gap(np.array(gap_counts, np.int32), length) == min(
        candidate_gaps, key=compute_sum_of_squares, default=None
    )


def test_packing_is_near_optimal_for_realistic_document_lengths():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 5000).astype(int) % 2048 + 1
    sequence_ids, _ = pack_by_sum_of_squares(lengths, 2048)
    assert np.bincount(sequence_ids, lengths).max() == 2048
    assert sequence_ids.max() + 1 <= 1.002 * lengths.sum() / 2048


def test_sequences_contain_every_token_exactly_once(spark, tokenizer_path, plain_ids):
    text_at_limit = " a" * 63
    text_over_limit = " a" * 64
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            text_at_limit,
            text_over_limit,
            generate_text(0, 20_000),
            *(generate_text(n, n % 17) for n in range(200)),
        ]
    )
    rows = [*texts.items(), *[(1234567, "taken again")] * 50, (None, "nameless")]
    documents_df = frame(spark, rows, doc_id=pa.int64(), text=pa.string())
    packed_df = pack_chunks(
        tokenize_into_chunks(documents_df, TokenFormat(tokenizer_path, end_id=0), 64),
        64,
        group_pieces=500,
    )

    expected = []
    for doc_id, text in rows:
        token_ids = [*plain_ids(text), 0]
        for chunk_index, end in enumerate(
            range((len(token_ids) - 1) % 64 + 1, len(token_ids) + 1, 64)
        ):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    max(0, end - 64),
                    tuple(token_ids[max(0, end - 64) : end]),
                )
            )
    chunks = packed_df.orderBy("offset").collect()
    assert Counter(
        (row.doc_id, row.piece, row.start, tuple(as_ids(row.ids))) for row in chunks
    ) == Counter(expected)

    sequences = defaultdict(list)
    for row in chunks:
        assert (row.offset, row.length) == (
            len(sequences[row.sequence_id]),
            len(row.ids) // 4,
        )
        sequences[row.sequence_id] += as_ids(row.ids)
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) <= sum(row.length for row in chunks) / 64 + 5
    assert len({row.sequence_id >> 32 for row in chunks if row.doc_id == 1234567}) > 1
    assert {
        row.sequence_id: as_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_invalid_utf8_becomes_replacement_character(spark, tokenizer_path, plain_ids):
    (chunk,) = tokenize_into_chunks(
        make_invalid_utf8_corpus(spark), TokenFormat(tokenizer_path, end_id=0)
    ).collect()
    assert as_ids(chunk.ids) == [*plain_ids("bad \ufffd byte"), 0]


def test_rejects_oversized_chunks_and_token_id_overflow(spark, tokenizer_path):
    with pytest.raises(ValueError, match="between 1 and 4"):
        pack_chunks(
            spark.createDataFrame([(1, 0, 5)], "doc_id long, piece int, length long"), 4
        )
    with pytest.raises(ValueError, match="do not fit"):
        tokenize_into_chunks(
            make_corpus(spark, {}), TokenFormat(tokenizer_path, end_id=0, id_bytes=1)
        )


def test_empty_corpus_returns_no_rows(spark, tokenizer_path):
    assert_rows(
        pack_chunks(
            tokenize_into_chunks(
                make_corpus(spark, {}), TokenFormat(tokenizer_path, end_id=0)
            )
        ),
        [],
    )
