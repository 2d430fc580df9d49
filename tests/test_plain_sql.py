"""Check that every job with a reference SQL query returns the same result as that query."""

import pytest

from closepass.jobs import JOBS
from closepass.operators import ordered
from closepass.plain_sql import plain_sql
from tests.compare import assert_same_table, run_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if plain_sql(job)]

# These jobs do not read from a data directory and are tested separately.
JOBS_WITH_OTHER_INPUT = (
    "live_feed_fetch",
    "daily_fetch_and_publish",
    "load_landing_folder",
    "append_to_existing_table",
    "merge_small_files",
)


def assert_matches_sql(spark, job_name, data_dir):
    job = JOBS[job_name]
    assert_same_table(job(spark, data_dir).toArrow(), run_sql(plain_sql(job), data_dir))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_skewed_groups_sliced(
    spark, awkward_dir, name, monkeypatch
):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 4)
    monkeypatch.setattr(ordered, "SLICES_PER_PARTITION", 100)
    assert_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITH_OTHER_INPUT]
)
def test_handles_empty_tables(spark, empty_dir, name):
    if name in JOBS_WITH_SQL:
        assert_matches_sql(spark, name, empty_dir)
    else:
        assert JOBS[name](spark, empty_dir).count() == (
            28 if name == "daily_volume_forecast" else 0
        )
