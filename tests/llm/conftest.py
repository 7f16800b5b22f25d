import os

import pytest
from tokenizers import Tokenizer

from airstats.llm.queries import TOKENIZER
from airstats.session import using_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions: the operators run many small stages, so task overhead dominates on test data."""
    with using_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def tokenizer_dir():
    """Return the folder containing the tokenizer files."""
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def tokenizer_path(tokenizer_dir):
    return f"{tokenizer_dir}/{TOKENIZER}"


@pytest.fixture(scope="session")
def plain_ids(tokenizer_path):
    """Return a function that encodes text to token IDs with a single direct tokenizer call."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
