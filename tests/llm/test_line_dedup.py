from collections import defaultdict

from airstats.llm import line_dedup
from airstats.llm.corpus import get_document_texts
from airstats.llm.line_dedup import remove_repeated_lines, find_candidate_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_corpus,
    assign_doc_ids,
    generate_text,
)
from tests.support import assert_rows

FORTY_CHAR_LINE = "É😀" + "Subscribe to our newsletter for more!!"
TEXTS = assign_doc_ids(
    [
        *EDGE_CASE_TEXTS,
        FORTY_CHAR_LINE,
        f"{FORTY_CHAR_LINE}\n{FORTY_CHAR_LINE}\n",
        f"before\n \t{FORTY_CHAR_LINE.upper()}\r\nafter",
        f"\n{FORTY_CHAR_LINE}\x0b",
        f"{FORTY_CHAR_LINE}\nmiddle\n{FORTY_CHAR_LINE}",
        f"\xa0{FORTY_CHAR_LINE}",
        FORTY_CHAR_LINE.lower(),
        *[FORTY_CHAR_LINE[1:]] * 6,
        *[f"{generate_text('four', 10)}\n" * 3] * 4,
        *(f"{generate_text(n, 12)}\n{generate_text('footer', 12)}" for n in range(30)),
        "\n".join(generate_text(n % 3000 or "footer", 12) for n in range(3000, 12_000)),
    ]
)


def brute_force_line_dedup(texts, select_canonical_id):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: select_canonical_id(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        dropped_indices = [
            n
            for n, line in enumerate(lines)
            if canonical_ids.get(normalize(line), doc_id) != doc_id
        ]
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in dropped_indices
        )
        yield doc_id, deduped_text, len(lines), len(dropped_indices), dropped_indices


def test_removes_lines_at_length_and_document_count_thresholds(spark, join_strategy):
    assert len(FORTY_CHAR_LINE) == 40
    assert_rows(
        remove_repeated_lines(make_corpus(spark, TEXTS), newest_first=True),
        brute_force_line_dedup(TEXTS, max),
    )


def test_keeps_line_in_first_document_with_multi_segment_filters(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BITS_PER_LINE", 2000)
    assert_rows(
        remove_repeated_lines(make_corpus(spark, TEXTS)),
        brute_force_line_dedup(TEXTS, min),
    )


def test_candidates_include_all_duplicates_and_few_false_positives(spark):
    texts = {
        n: "\n".join([*(f"line {n} {k}" for k in range(600)), f"pair {n // 2}"])
        for n in range(100)
    }
    candidates = [
        row.key
        for row in find_candidate_duplicates(
            get_document_texts(make_corpus(spark, texts, untidy=False)), 1
        ).frame.collect()
    ]
    assert sum(key.startswith("pair") for key in candidates) == 100
    assert 100 < len(candidates) < 100 + 600


def test_empty_corpus_returns_no_rows(spark):
    assert_rows(remove_repeated_lines(make_corpus(spark, {})), [])
