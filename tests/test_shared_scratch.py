"""Tests that a local scratch directory is accepted on a cluster only if executors can read it."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from civicmill.sources import scratch


@pytest.fixture
def cluster_root(spark, monkeypatch) -> Path:
    """Simulate a cluster session with an empty probe cache and return its scratch directory."""
    root = scratch.checkpoint_root(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(scratch, "_probed_roots", set())
    return Path(root.removeprefix("file:"))


def test_shared_directory_is_probed_once_and_accepted(spark, cluster_root):
    existing_probes = set(cluster_root.glob("probe-*"))
    assert [scratch.materialize(spark.range(3)).count() for _ in range(2)] == [3, 3]
    assert len(set(cluster_root.glob("probe-*")) - existing_probes) == 1


def test_directory_unreadable_by_executors_is_rejected_on_every_call(
    spark, cluster_root, monkeypatch
):
    original_text = DataFrameReader.text

    def plan_scan_then_delete_file(reader, path):
        df = original_text(reader, path)
        Path(path.removeprefix("file:")).unlink()
        return df

    monkeypatch.setattr(DataFrameReader, "text", plan_scan_then_delete_file)
    for _ in range(2):
        with pytest.raises(RuntimeError, match="executors cannot read"):
            scratch.materialize(spark.range(3))
