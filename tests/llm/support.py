"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "hash",
        "line",
        "lines",
        "name",
        "value",
        "level",
        "size",
        "copies",
        "row",
        "_row",
        "_rows",
        "col",
    ),
    *(
        "score",
        "target",
        "weight",
        "label",
        "toxic",
        "kept",
        "bucket",
        "_bucket",
        "component",
        "ids",
        "piece",
    ),
    *(
        "length",
        "start",
        "offset",
        "record",
        "digest",
        "payload",
        "vector",
        "block",
        "a.b",
        "c d",
    ),
)

# Null, empty, whitespace-only, control-character, non-ASCII and very short texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\x0b\x0c\r\n",
    "\xa0",
    "\x00",
    "É ß İ 😀 漢字",
    "one",
    "two words",
]


def generate_text(seed, num_words):
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def frame(spark, rows, **types):
    """Create a three-partition DataFrame with the given columns plus all ``CONFLICTING_COLUMN_NAMES``."""
    table = pa.table(
        {
            name: pa.array([row[i] for row in rows], dtype)
            for i, (name, dtype) in enumerate(types.items())
        }
    )
    for name in CONFLICTING_COLUMN_NAMES:
        if name not in types:
            table = table.append_column(
                name, pa.array(["clash"] * len(rows), pa.string())
            )
    return spark.createDataFrame(table).repartition(3)


def make_corpus(spark, texts, untidy=True):
    """Create documents from a mapping of ``doc_id`` to text. ``untidy`` adds a duplicate row and a null-ID row."""
    rows = list(texts.items())
    if rows and untidy:
        rows += [rows[0], (None, rows[0][1])]
    return frame(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_invalid_utf8_corpus(spark):
    """Create a single-document corpus whose text is invalid UTF-8."""
    return spark.sql(
        "SELECT 1L AS doc_id, concat('bad ', string(x'FF'), ' byte') AS text"
    )


def assign_doc_ids(texts):
    """Return the texts keyed by random IDs, which are unordered and may be negative."""
    ids = random.Random(0).sample(range(-50, 10 * len(texts) + 50), len(texts))
    return dict(zip(ids, texts))
