"""End-to-end tests for the corpus CLI commands, from arguments to output files. The insult is synthetic test data."""

import shlex

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airstats import cli
from airstats.llm.cli import build_parser
from airstats.llm.training_order import read_manifest
from tests.llm.support import generate_text

TEXTS = [
    generate_text(0, 50),
    generate_text(0, 50),
    f"{generate_text(0, 50)}\nmore",
    "you pathetic idiot",
]
TOKENIZER_ARGS = "--tokenizer {tokenizer} --end-id 50256 --length 4096"


@pytest.fixture
def command(spark, tmp_path, tokenizer_path):
    """Write a table with document, page and embedding columns, and provide a command runner that returns the output path."""
    ids = list(range(4))
    vectors = [[1.0, float(n)] for n in range(4)]
    columns = {
        "doc_id": ids,
        "text": TEXTS,
        "source": list("aaab"),
        "page_id": ids,
        "url": list("wxyz"),
        "html": TEXTS,
    }
    pq.write_table(
        pa.table({**columns, "vec_id": ids, "embedding": vectors}), tmp_path / "input"
    )

    def run(line, source="input", output="output"):
        path_args = [
            "--input",
            f"{tmp_path}/{source}",
            "--output",
            f"{tmp_path}/{output}",
        ]
        args = shlex.split(line.format(tokenizer=tokenizer_path))
        assert cli.run(spark, build_parser().parse_args(args + path_args)) == 0
        return tmp_path / output

    return run


@pytest.mark.parametrize(
    ("line", "column", "values"),
    [
        ("drop-lines --min-documents 3", "text", [TEXTS[0], "", "more", TEXTS[3]]),
        ("drop-copies", "doc_id", [0, 2, 3]),
        ("drop-near-copies", "doc_id", [0, 3]),
        ("mix --weight a=0 --max-copies 2", "doc_id", [3, 3]),
        (f"pack {TOKENIZER_ARGS}", "sequence_id", [0]),
        ("shard --shards 1", "slot", [0, 1, 2, 3]),
        ("search --where 'vec_id = 1' --count 2", "vec_id", [2, 3]),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_command_writes_expected_table(command, line, column, values):
    assert sorted(pq.read_table(command(line))[column].to_pylist()) == sorted(values)


def test_drop_toxic_filters_with_saved_classifier(command):
    model_path = command("train-toxicity", output="model.json")
    assert sorted(
        pq.read_table(command(f"drop-toxic --model {model_path}"))["doc_id"].to_pylist()
    ) == [0, 1, 2]


def test_salvage_recovers_archived_pages(command):
    command("archive", output="archives")
    output_dir = command("salvage", source="archives")
    assert [
        pq.read_table(output_dir / name).num_rows for name in ("records", "gaps")
    ] == [4, 0]


def test_training_shards_contain_all_tokens(command, plain_ids):
    assert read_manifest(command(f"order {TOKENIZER_ARGS}").as_uri()).tokens == sum(
        len(plain_ids(text)) + 1 for text in TEXTS
    )
