"""Tests that results and persisted tables are unchanged when tasks fail midway and are retried."""

import pytest
from pyspark import TaskContext

from tests.comparing import assert_matches_sql
from tests.test_against_sql import STATEMENTS
from tripclock.jobs import JOBS
from tripclock.sources import schemas


@pytest.fixture
def dying_scans(monkeypatch):
    """Make every task that reads trips fail on its first attempt, after emitting its rows."""
    original_conform = schemas.conform

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this task is lost on purpose")

    def conform_with_failure(df, *args, **kwargs):
        return original_conform(
            df.mapInArrow(fail_first_attempt, df.schema), *args, **kwargs
        )

    monkeypatch.setattr(schemas, "conform", conform_with_failure)


@pytest.mark.parametrize(
    "name",
    [
        "ingest_raw_trips",
        "hour_weekday_medians",
        "target_correlations",
        "merge_live_into_history",
        "ingest_trip_file_stream",
    ],
)
def test_job_recovers_from_task_failures(spark, awkward_dir, dying_scans, name):
    assert_matches_sql(JOBS[name](spark, awkward_dir), STATEMENTS[name], awkward_dir)
