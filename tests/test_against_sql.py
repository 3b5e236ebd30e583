"""Check that every job with an equivalent SQL query returns the same rows as DuckDB."""

import pytest

from tests.comparing import assert_matches_sql
from tripclock.jobs import JOBS
from tripclock.plans import (
    audit_sql,
    evaluate_sql,
    explain_sql,
    monitor_sql,
    prepare_sql,
    profile_sql,
    promote_sql,
    score_sql,
    train_sql,
)
from tripclock.session import map_concurrently
from tripclock.streaming import results_sql

MODULES = (
    prepare_sql,
    audit_sql,
    profile_sql,
    train_sql,
    promote_sql,
    evaluate_sql,
    score_sql,
    explain_sql,
    monitor_sql,
    results_sql,
)
STATEMENTS = {
    name: sql
    for module in MODULES
    for name in JOBS
    if (sql := vars(module).get(name.upper()))
}

pytestmark = pytest.mark.filterwarnings("ignore:no zone lookup")


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_sample_and_edge_case_tables(
    spark, data_root, awkward_dir, name
):
    def check_dataset(data_dir: str) -> None:
        assert_matches_sql(JOBS[name](spark, data_dir), STATEMENTS[name], data_dir)

    map_concurrently(spark, check_dataset, [str(data_root / "sf0.001"), awkward_dir])
