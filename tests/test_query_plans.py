"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from closepass.formats.feed import (
    RAW_LISTING_SCHEMA,
    parse_valid_documents,
    extract_listing_records,
    parse_responses,
)
from closepass.formats.messages import parse_delivery_records
from closepass.jobs import JOBS, JOBS_BY_AREA
from closepass.operators.approaches import current_approaches, filter_valid_keys
from closepass.plans.ingest.producer import build_outgoing_messages
from closepass.sources.dataset import read_table, table_path
from tests.compare import get_plan_operators, get_query_plan


@pytest.mark.parametrize(
    "job",
    JOBS_BY_AREA["Analysis"] + JOBS_BY_AREA["Monitoring"],
    ids=lambda job: job.__name__,
)
def test_reports_avoid_cartesian_joins_and_row_wise_python_udfs(
    spark, awkward_dir, job
):
    slow_operators = {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"}
    assert not slow_operators.intersection(get_plan_operators(job(spark, awkward_dir)))


def test_parsing_flattening_and_encoding_need_no_shuffle(spark, sample_dir):
    responses_df = spark.read.parquet(table_path(sample_dir, "feed_responses"))
    deliveries_df = spark.read.parquet(table_path(sample_dir, "topic_messages"))
    for df in (
        filter_valid_keys(extract_listing_records(parse_valid_documents(responses_df))),
        build_outgoing_messages(parse_responses(responses_df, RAW_LISTING_SCHEMA)),
        filter_valid_keys(parse_delivery_records(deliveries_df)),
    ):
        assert set(get_plan_operators(df)) <= {
            "Scan",
            "ColumnarToRow",
            "Filter",
            "Generate",
            "Project",
        }


def test_filter_on_parsed_fields_does_not_reparse_message(spark, sample_dir):
    records_df = parse_delivery_records(read_table(spark, sample_dir, "topic_messages"))
    assert (
        get_query_plan(filter_valid_keys(records_df).where("miss_distance > 0")).count(
            "from_json(StructField(id,"
        )
        == 1
    )


def test_http_status_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert "LessThan(http_status,400)" in get_query_plan(
        JOBS["feed_date_counts"](spark, sample_dir)
    )


def test_deduplication_uses_partial_aggregation_and_column_pruning(spark, sample_dir):
    approaches_df = current_approaches(
        read_table(spark, sample_dir, "stored_approaches"), "miss_distance"
    )
    operators = [
        op
        for op in get_plan_operators(approaches_df)
        if op.endswith(("Aggregate", "Exchange"))
    ]
    assert operators == ["SortAggregate", "Exchange", "SortAggregate"]
    assert "relative_velocity" not in get_query_plan(approaches_df)


@pytest.mark.parametrize(
    "name", ["closest_approaches_per_day", "stratified_review_sample"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(JOBS[name](spark, sample_dir))
    )
