"""Fixtures for the corpus tests."""

import pytest

from tripclock.session import default_conf


@pytest.fixture
def many_small_tasks(spark):
    """Simulate large inputs by keeping small tables split across multiple partitions and Arrow batches."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with default_conf(spark, conf):
        yield
