"""Tests for scratch storage and temporary Spark config overrides."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from airstats.session import using_settings
from airstats.workspace import (
    BROADCAST_BYTES_SETTING,
    SHARED_FOLDER_SETTING,
    scratch_scope,
    get_shared_folder,
    materialize,
)
from tests.support import Stop, assert_rows


def exists_on_disk(materialized):
    return Path(materialized.folder.path.removeprefix("file:")).exists()


def test_materialize_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with materialize(spark.range(3), top=F.max("id")) as materialized:
        assert materialized.folder.path.startswith(get_shared_folder(spark))
        assert (materialized.rows, materialized.metrics) == (3, {"top": 2})
        assert_rows(materialized.frame, [(0,), (1,), (2,)])
    assert not exists_on_disk(materialized)


def test_scratch_scope_deletes_only_results_materialized_within_it(spark):
    before_scope = materialize(spark.range(1))
    with pytest.raises(Stop), scratch_scope():
        in_scope = materialize(spark.range(1))
        raise Stop
    assert [
        exists_on_disk(materialized)
        for materialized in (before_scope, in_scope, materialize(spark.range(1)))
    ] == [True, False, True]


def test_broadcast_threshold_uses_uncompressed_size(spark):
    text_col = F.repeat(F.lit("é"), 1000)
    with using_settings(spark, {BROADCAST_BYTES_SETTING: "100000"}):
        assert materialize(spark.range(100)).small
        assert not materialize(spark.range(100).select(text_col.alias("text"))).small
        assert not materialize(
            spark.range(100).select(F.array(text_col).alias("texts"))
        ).small


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(spark)


def test_using_settings_restores_config_after_exception(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(Stop), using_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.airstats.new": "x"}
    ):
        raise Stop
    assert spark.conf.getAll == original_conf
