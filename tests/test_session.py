"""Tests for Spark session configuration and the shared storage directory."""

import pytest

from tallyline.session import temporary_defaults, get_shared_folder, temporary_settings
from tallyline.storage import materialise


def test_materialise_writes_to_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    settings = {"spark.checkpoint.dir": f"{tmp_path}/"}
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, key, default: settings.get(key, default)
    )
    df = materialise(spark.range(3), "numbers")
    assert df.count() == 3
    assert all(f"{tmp_path}/numbers-" in path for path in df.inputFiles())


def test_cluster_never_falls_back_to_local_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda _, key, default: default)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)


def test_session_settings_override_defaults_and_are_restored(spark):
    key = "spark.tallyline.example"
    with temporary_settings(spark, {key: "chosen"}):
        with temporary_defaults(spark, {key: "default"}):
            assert spark.conf.get(key) == "chosen"
        with temporary_settings(spark, {key: "needed"}):
            assert spark.conf.get(key) == "needed"
        assert spark.conf.get(key) == "chosen"
    assert spark.conf.get(key, None) is None
