"""Shared fixtures for the Spark session and the sample tables."""

import os
from pathlib import Path

import pytest

from tallyline.operators.hot_keys import MIN_ROWS_SETTING, MIN_SHARE_SETTING
from tallyline.session import build_session, temporary_defaults


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tallyline-tests",
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            # On a local filesystem, the default manager spawns a process for every file rename.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing"
                ".FileSystemBasedCheckpointFileManager"
            ),
            # A zone with DST and a half-hour offset exposes any time zone dependence.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        message = (
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
        pytest.fail(message, pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture
def split_hot_keys(spark):
    """Lower the hot-key thresholds so that operators take their blockwise code paths."""
    with temporary_defaults(spark, {MIN_ROWS_SETTING: "2", MIN_SHARE_SETTING: "0.005"}):
        yield


@pytest.fixture(params=["whole_keys", "split_hot_keys"])
def either_path(request):
    """Run a test both with and without hot-key splitting."""
    if request.param == "split_hot_keys":
        request.getfixturevalue("split_hot_keys")
