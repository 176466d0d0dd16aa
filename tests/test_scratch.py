"""Tests for the storage location and cleanup of intermediate tables."""

from pathlib import Path

import pytest

from ratemill.sources import scratch
from ratemill.sources.scratch import Scratch


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with Scratch(spark) as outer:
        outer_df = outer.hold(spark.range(3))
        paths_before = set(checkpoint_dir.glob("*/*"))
        with Scratch(spark) as inner:
            assert str(checkpoint_dir) in inner.hold(spark.range(2)).inputFiles()[0]
        assert set(checkpoint_dir.glob("*/*")) == paths_before and outer_df.count() == 3


def test_delete_scratch_folders_preserves_unrelated_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_run_folders", {})
    monkeypatch.setattr(scratch, "_shared_root", lambda _: str(tmp_path))
    (tmp_path / "someone else's").mkdir()
    assert scratch.materialize(spark.range(3), "numbers").count() == 3
    scratch.delete_scratch_folders(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]


def test_scratch_raises_on_cluster_without_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        Scratch(spark)
