"""Tests for the shared checkpoint directory and the size limits on broadcasts and collects."""

import threading
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from newsloom import small_tables
from newsloom.session import (
    CHECKPOINT_SETTING,
    run_concurrently,
    get_shared_dir,
    stage_as_parquet,
)
from newsloom.small_tables import (
    BROADCAST_ROWS_SETTING,
    collect_bounded,
    collect_if_small,
    fits_broadcast,
)
from tests.support import settings


def make_stub_session(master, configured_dir=None):
    """Return a minimal SparkSession stub and a list that records the checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return (
        SimpleNamespace(
            conf={CHECKPOINT_SETTING: configured_dir}, sparkContext=context
        ),
        checkpoint_dirs,
    )


def test_cluster_session_requires_configured_shared_dir():
    session, checkpoint_dirs = make_stub_session("yarn", "hdfs:///scratch")
    assert [get_shared_dir(session)] == checkpoint_dirs == ["hdfs:///scratch"]
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
            get_shared_dir(make_stub_session(master)[0])


def test_local_session_defaults_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session, checkpoint_dirs = make_stub_session("local[2]")
    assert (
        [get_shared_dir(session)]
        == checkpoint_dirs
        == list(map(str, tmp_path.iterdir()))
    )


def test_concurrent_staging_restores_session_config(spark, monkeypatch):
    first_started, second_started, first_finished = (
        threading.Event() for _ in range(3)
    )
    event_pairs = iter(
        [(first_started, second_started), (second_started, first_finished)]
    )
    original_write = DataFrameWriter.parquet

    def synchronized_write(writer, path, **options):
        started_event, resume_event = next(event_pairs)
        started_event.set()
        assert resume_event.wait(60)
        original_write(writer, path, **options)

    def stage_first():
        stage_as_parquet(spark.range(1), "first")
        first_finished.set()

    def stage_second():
        assert first_started.wait(60)
        stage_as_parquet(spark.range(1), "second")

    monkeypatch.setattr(DataFrameWriter, "parquet", synchronized_write)
    run_concurrently(spark, stage_first, stage_second)
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


@pytest.mark.parametrize(
    ("n_rows", "length", "fits"), [(10, 50, True), (11, 1, False), (2, 600, False)]
)
def test_broadcast_respects_row_and_byte_limits(
    spark, monkeypatch, n_rows, length, fits
):
    monkeypatch.setattr(small_tables, "BROADCAST_BYTES", 1000)
    df = spark.range(n_rows).withColumn("text", lit("x" * length))
    with settings(spark, {BROADCAST_ROWS_SETTING: "10"}):
        assert fits_broadcast(df) == (collect_if_small(df) is not None) == fits


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert collect_bounded(spark.range(3), 3, "numbers").num_rows == 3
    with pytest.raises(ValueError, match="at most 3 numbers"):
        collect_bounded(spark.range(4), 3, "numbers")
