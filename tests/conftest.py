import os

import pytest

from txrisk.operators.skew import SLICE_ROWS_CONF_KEY
from txrisk.session import build_session
from txrisk.sources.storage import Location
from txrisk.streaming.runner import StreamOptions


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        # Tests run many short jobs on small local files, so full JIT optimization and checksums aren't worth the cost.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        # Use an unusual UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("txrisk-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def options(tmp_path):
    return StreamOptions(str(tmp_path / "checkpoint"), partitions=3)


@pytest.fixture
def tiny_slices(spark):
    """Lower the slice size so that keys with a few dozen rows are treated as skewed."""
    spark.conf.set(SLICE_ROWS_CONF_KEY, "16")
    yield
    spark.conf.unset(SLICE_ROWS_CONF_KEY)


@pytest.fixture(params=["whole keys", "sliced keys"])
def any_slicing(request):
    if request.param == "sliced keys":
        request.getfixturevalue("tiny_slices")


@pytest.fixture
def stop_after_moves(monkeypatch):
    """Simulate a crash by failing a write once, after it has moved a given number of data files."""

    def inject_failure(moves):
        original_move_to = Location.move_to
        countdown = iter(range(moves, -1, -1))

        def move_or_fail(source, target):
            if str(source).endswith(".parquet") and next(countdown, None) == 0:
                raise InterruptedError("stopped by the test")
            original_move_to(source, target)

        monkeypatch.setattr(Location, "move_to", move_or_fail)

    return inject_failure
