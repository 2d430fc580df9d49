"""Streaming results must be unaffected by batch boundaries, restarts and crashes."""

from functools import partial

import pytest

from closepass.jobs import JOBS
from closepass.plain_sql import plain_sql
from closepass.sources.tables import Table
from closepass.streaming.job import StreamSettings
from tests.builders import read_rows
from tests.compare import assert_same_table, run_sql

STREAMING_JOBS = [
    name
    for name, job in JOBS.items()
    if ".streaming." in job.__module__ and plain_sql(job)
]


def split_into_increments(data_dir):
    """Split the streaming inputs into three increments. The last also redelivers some messages from the first."""
    tables = {
        name: read_rows(data_dir, name)
        for name in ("topic_messages", "feed_responses", "feed_runs")
    }
    increments = [
        {
            name: rows[len(rows) * index // 3 : len(rows) * (index + 1) // 3]
            for name, rows in tables.items()
        }
        for index in range(3)
    ]
    increments[2]["topic_messages"] += increments[0]["topic_messages"][::4]
    return increments


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_recovers_from_stop_and_crash_between_write_and_commit(
    spark, awkward_dir, data, output, crash, name
):
    static_tables = ("stored_approaches", "alert_rules", "offset_commits")
    data_dir = data(**{table: read_rows(awkward_dir, table) for table in static_tables})
    job = partial(JOBS[name], spark, data_dir, StreamSettings(output))
    first, second, third = split_into_increments(awkward_dir)

    data(**first)
    job()
    data(**second)
    crash(job)
    data(**third)
    result_df = job()
    if name == "resume_from_commits":
        # This job returns only the rows written by its latest run, so read the full table.
        result_df = Table(spark, f"{output}/resumed").read()
    assert_same_table(result_df.toArrow(), run_sql(plain_sql(JOBS[name]), data_dir))
