import numpy as np
import pytest
from pyspark import TaskContext

from airstats.llm import training_order
from airstats.llm.feistel import FeistelPermutation
from airstats.llm.tokens import TokenFormat
from airstats.llm.training_order import (
    iterate_sequences,
    read_training_shards,
    write_training_shards,
)
from airstats.session import using_settings
from airstats.workspace import BROADCAST_BYTES_SETTING
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    assign_doc_ids,
    generate_text,
)
from tests.support import assert_rows

END = 50256
TEXTS = assign_doc_ids(
    [
        *EDGE_CASE_TEXTS,
        generate_text(0, 3000),
        *(generate_text(n, n) for n in range(40)),
        "equal",
        "equal",
    ]
)
LAYOUT = {"sequence_length": 32, "sequences_per_shard": 70, "seed": 5}


def read_shard_files(shard_dir):
    return {path.name: path.read_bytes() for path in shard_dir.glob("*.bin")}


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, key=-9)
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert list(permutation.inverse(permutation.forward(indices))) == list(indices)


def test_permutation_depends_on_key_and_decorrelates_adjacent_indices():
    indices = np.arange(5000)
    permuted_a, permuted_b = (
        FeistelPermutation(10**15, key).forward(indices) for key in (1, 2)
    )
    assert permuted_a.max() < 10**15 and not (permuted_a == permuted_b).any()
    assert (
        abs(np.corrcoef(permuted_a[1:], permuted_a[:-1])[0, 1]) < 0.05
        and abs(np.corrcoef(permuted_a, indices)[0, 1]) < 0.05
    )
    with pytest.raises(ValueError, match="0 to 9"):
        FeistelPermutation(10).forward(np.array([10]))


@pytest.fixture(scope="module")
def form(tokenizer_path):
    return TokenFormat(tokenizer_path, END, id_bytes=2)


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory, form):
    shard_dir = tmp_path_factory.mktemp("shards")
    manifest = write_training_shards(
        make_corpus(spark, TEXTS), str(shard_dir), form, **LAYOUT, waves=2
    )
    token_ids = np.concatenate(
        [np.fromfile(path, "<u2") for path in sorted(shard_dir.glob("*.bin"))]
    )
    return shard_dir, manifest, token_ids.reshape(-1, 32)


def test_unshuffling_sequences_recovers_every_document(spark, written, plain_ids):
    shard_dir, manifest, sequences = written
    assert {path.stat().st_size for path in sorted(shard_dir.glob("*.bin"))[:-1]} == {
        70 * 32 * 2
    }
    token_stream = (
        sequences[manifest.order.forward(np.arange(len(sequences)))].ravel().tolist()
    )
    document_spans = (
        spark.read.parquet(f"{shard_dir}/documents").orderBy("start").collect()
    )
    tokens_by_doc = {
        row.doc_id: token_stream[row.start : row.start + row.length]
        for row in document_spans
    }
    assert tokens_by_doc == {
        doc_id: [*plain_ids(text), END] for doc_id, text in TEXTS.items()
    }
    assert token_stream == sum(tokens_by_doc.values(), []) + [END] * (
        -manifest.tokens % 32
    )


@pytest.mark.parametrize("first_slot", [0, 69, 70, 141, 10**6])
def test_reading_resumes_at_any_slot(written, first_slot):
    shard_dir, _, sequences = written
    actual = [
        row
        for batch in iterate_sequences(shard_dir.as_uri(), first_slot)
        for row in batch.tolist()
    ]
    assert actual == sequences[first_slot:].tolist()


def test_spark_reader_returns_every_slot_with_its_sequence_index(spark, written):
    shard_dir, manifest, sequences = written
    rows = read_training_shards(spark, str(shard_dir)).orderBy("slot").collect()
    assert [(row.slot, row.shard, row.ids) for row in rows] == [
        (n, n // 70, s.tobytes()) for n, s in enumerate(sequences)
    ]
    assert sorted(row.sequence for row in rows) == list(range(len(sequences)))
    assert sum(row.tokens for row in rows) == manifest.tokens


def test_shard_files_are_independent_of_partitioning_waves_and_broadcasts(
    spark, written, form, tmp_path
):
    with using_settings(spark, {BROADCAST_BYTES_SETTING: "-1"}):
        write_training_shards(
            make_corpus(spark, TEXTS, untidy=False).repartition(2),
            str(tmp_path),
            form,
            **LAYOUT,
            waves=1,
        )
    assert read_shard_files(tmp_path) == read_shard_files(written[0])


def test_shard_writes_are_idempotent_on_task_retry(
    spark, written, form, tmp_path, monkeypatch
):
    write_shard = training_order._write_shard
    shard_dir = tmp_path / "shards"

    def fail_first_attempt(batches, **kwargs):
        def iterate_batches():
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                (tmp_path / "died").touch()
                raise ConnectionError("the executor is gone")

        return write_shard(iterate_batches(), **kwargs)

    monkeypatch.setattr(training_order, "_write_shard", fail_first_attempt)
    write_training_shards(
        make_corpus(spark, TEXTS, untidy=False), str(shard_dir), form, **LAYOUT, waves=1
    )
    assert (tmp_path / "died").exists() and read_shard_files(
        shard_dir
    ) == read_shard_files(written[0])


def test_empty_corpus_writes_no_shards(spark, form, tmp_path):
    assert (
        write_training_shards(make_corpus(spark, {}), str(tmp_path), form).shards == 0
    )
    assert_rows(read_training_shards(spark, str(tmp_path)), [])
