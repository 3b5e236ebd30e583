"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tests import builders
from tripclock.models import levels, mllib
from tripclock.session import build_session
from tripclock.streaming import runtime


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session that retries failed tasks once and intentionally uses a time zone with DST."""
    conf = {
        "spark.driver.memory": "6g",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a complete data directory with skew, missing data, duplicates and boundary values."""
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"), **builders.make_dirty_tables()
    )


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes rows as input tables in a new directory and returns its path."""
    return lambda **rows_by_table: builders.write_tables(
        tmp_path_factory.mktemp("data"), **rows_by_table
    )


@pytest.fixture
def out_dir(tmp_path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def large_tables(monkeypatch) -> None:
    """Force the large-table code path for tree training. Any call to ``mllib.lay_out`` then fails."""
    monkeypatch.setattr(levels, "MIN_ROWS", 1)
    monkeypatch.delattr(mllib, "lay_out")


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a job runner that fails the stream after its first micro-batch is written but before it commits."""
    original_run_stream = runtime.run_stream

    def run_failing_stream(stream, handle_batch, *args):
        original_run_stream(
            stream, lambda *batch_args: (handle_batch(*batch_args), 1 / 0), *args
        )

    def run_job(job, *args, **kwargs):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="ZeroDivision"
        ):
            patch.setattr(runtime, "run_stream", run_failing_stream)
            job(*args, **kwargs)

    return run_job
