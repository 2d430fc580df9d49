"""Tests for streaming ingestion. The corrupt messages and documents are synthetic."""

import math
import re
from collections import Counter
from datetime import date
from functools import partial
from itertools import pairwise
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from closepass.sources.tables import Table
from closepass.sources.topics import KafkaTopic
from closepass.streaming import drain
from closepass.streaming.archive import replay_safe_raw_archive
from closepass.streaming.drain import rate_limited_deliveries, rate_limited_drain
from closepass.streaming.job import StreamJob, StreamSettings
from closepass.streaming.landing import load_landing_folder
from closepass.streaming.responses import rolling_daily_ingest
from closepass.streaming.resume import resume_from_commits
from closepass.streaming.validation import validated_topic_load
from tests.builders import (
    START,
    time_at,
    feed_document,
    feed_from_records,
    message,
    read_rows,
    record,
)
from tests.compare import (
    assert_same_rows,
    get_query_plan,
    to_tuples,
    list_files_by_write,
)


def commit(commit_id, next_offset, partition=0):
    return {
        "commit_id": commit_id,
        "partition_id": partition,
        "next_offset": next_offset,
        "committed_at": START,
    }


def test_rejects_are_quarantined_with_reason_and_raw_value(spark, data, output):
    values = [
        record(),
        b"\x80cut",
        record(" "),
        record(day="2024-02-30"),
        record(low=0.5),
    ]
    deliveries = [message(offset, value) for offset, value in enumerate(values)]
    validated_topic_load(spark, data(topic_messages=deliveries), StreamSettings(output))

    assert_same_rows(
        Table(spark, f"{output}/accepted").read(), [(0, 0, *record().values())]
    )
    quarantine_df = (
        Table(spark, f"{output}/quarantine").read().select("reject_reason", "value")
    )
    reasons = ["unreadable", "missing_field", "bad_date", "bad_measure"]
    assert_same_rows(
        quarantine_df, zip(reasons, (delivery["value"] for delivery in deliveries[1:]))
    )


def test_archive_stores_raw_bytes_in_daily_partitions(spark, data, output):
    deliveries = [message(0, b"\x80\xff"), message(1, b"", sent_at=time_at(days=1))]
    replay_safe_raw_archive(
        spark, data(topic_messages=deliveries), StreamSettings(output)
    )
    archive = Table(spark, f"{output}/archive", partition_by="sent_day")
    assert archive.partitions() == ["2024-02-10", "2024-02-11"]
    assert archive.read(["2024-02-10"]).first().value == b"\x80\xff"


def test_response_export_is_ingested_once_in_multiple_batches(
    spark, sample_dir, output
):
    for _ in range(2):
        rolling_daily_ingest(spark, sample_dir, StreamSettings(output))
        assert len(list_files_by_write(f"{output}/current_listings")) == 3


def test_resumed_ingest_of_extended_export_matches_full_load(
    spark, awkward_dir, output, tmp_path
):
    responses = pq.read_table(f"{awkward_dir}/feed_responses.parquet")
    for export in (responses[: len(responses) // 2], responses):
        pq.write_table(export, tmp_path / "feed_responses.parquet")
        resumed_df = rolling_daily_ingest(spark, str(tmp_path), StreamSettings(output))
    assert_same_rows(resumed_df, to_tuples(rolling_daily_ingest(spark, awkward_dir)))


def test_offsets_are_committed_only_after_rows_are_written(spark, data, output, crash):
    deliveries = [message(offset, record()) for offset in range(5)] + [
        message(9, None, partition=1)
    ]
    data_dir = data(
        topic_messages=deliveries, offset_commits=[commit(1, 4), commit(2, 3)]
    )
    restart = partial(resume_from_commits, spark, data_dir, StreamSettings(output))
    resumed_table = Table(spark, f"{output}/resumed")
    offsets_table = Table(spark, f"{output}/positions")

    crash(restart)
    assert resumed_table.read().count() == 3 and not offsets_table.was_written()
    assert restart().count() == 0 and resumed_table.read().count() == 3
    assert_same_rows(offsets_table.read(), [(0, 5), (1, 10)])


def test_saved_offsets_alone_prevent_reprocessing_by_new_consumer(
    spark, data, output, tmp_path
):
    data_dir = data(topic_messages=[message(0, record()), message(1, record())])
    assert resume_from_commits(spark, data_dir, StreamSettings(output)).count() == 2

    new_output = str(tmp_path / "successor")
    Table(spark, f"{new_output}/positions").replace(
        Table(spark, f"{output}/positions").read()
    )
    data(topic_messages=[message(2, record())])
    assert [
        row.msg_offset
        for row in resume_from_commits(
            spark, data_dir, StreamSettings(new_output)
        ).collect()
    ] == [2]


def assert_drained_in_order(drained_df, deliveries, limit):
    sizes = [None if row["value"] is None else len(row["value"]) for row in deliveries]
    expected = [
        (row["partition_id"], row["msg_offset"], size)
        for row, size in zip(deliveries, sizes)
    ]
    assert_same_rows(drained_df.drop("batch_no"), expected)

    rows = drained_df.orderBy("partition_id", "msg_offset", "batch_no").collect()
    batch_sizes = Counter(row.batch_no for row in rows)
    assert (
        sorted(batch_sizes) == list(range(1, len(batch_sizes) + 1))
        and max(batch_sizes.values()) <= limit
    )
    assert all(
        prev.batch_no <= curr.batch_no
        for prev, curr in pairwise(rows)
        if prev[0] == curr[0]
    )


def test_default_rate_limit_is_quarter_of_backlog(spark, any_dir):
    deliveries = read_rows(any_dir, "topic_messages")
    assert_drained_in_order(
        rate_limited_drain(spark, any_dir), deliveries, math.ceil(len(deliveries) / 4)
    )


def test_drain_applies_limit_to_duplicates_and_pauses_between_batches(
    spark, data, monkeypatch
):
    mock_time = Mock()
    monkeypatch.setattr(drain, "time", mock_time)
    deliveries = [message(7, b"again")] * 7
    drained_df = rate_limited_drain(
        spark, data(topic_messages=deliveries), limit=3, pause_seconds=2.5
    )
    assert_drained_in_order(drained_df, deliveries, 3)
    assert [call.args for call in mock_time.sleep.call_args_list] == [(2.5,), (2.5,)]


def test_drain_resumes_after_crash_with_different_limit(spark, data, output, crash):
    deliveries = [
        message(offset // 2, b"x", partition=offset % 3) for offset in range(20)
    ]
    job = partial(
        rate_limited_drain,
        spark,
        data(topic_messages=deliveries),
        StreamSettings(output),
    )
    crash(partial(job, limit=6), after_writes=2)
    assert_drained_in_order(job(limit=5), deliveries, 6)


def test_unordered_files_are_drained_in_offset_order(spark, data):
    deliveries = [
        message(offset, b"x", partition=offset % 2) for offset in reversed(range(12))
    ]
    for start in range(3):
        data_dir = data(topic_messages=deliveries[start::3])
    assert_drained_in_order(
        rate_limited_drain(spark, data_dir, StreamSettings(batch_size=1)), deliveries, 3
    )


def test_limit_sets_kafka_max_offsets_per_trigger(spark, empty_dir, monkeypatch):
    monkeypatch.setattr(KafkaTopic, "stream", KafkaTopic.read_options)
    job = StreamJob(
        spark,
        empty_dir,
        StreamSettings(topic="kafka://broker:9092/approaches"),
        "drain",
    )
    assert rate_limited_deliveries(job, 70)["maxOffsetsPerTrigger"] == "70"


def test_limit_below_one_is_rejected(spark, empty_dir):
    with pytest.raises(ValueError, match="at least 1"):
        rate_limited_drain(spark, empty_dir, limit=0)


def test_landing_files_are_loaded_once_and_corrupt_lines_are_quarantined(
    spark, tmp_path, output, crash
):
    landing_dir = tmp_path / "landing"

    def write_landing_file(name, *lines):
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text("\n".join(lines), encoding="utf-8")

    valid_document = feed_from_records(record("a", flag=True), record("b"))
    corrupt_lines = [valid_document[:-9], f"[{valid_document}]", "<html>"]
    load = partial(load_landing_folder, spark, str(landing_dir), StreamSettings(output))
    write_landing_file(
        "end_date=2024-02-10/one.json",
        valid_document,
        valid_document,
        "{}",
        *corrupt_lines,
    )
    crash(load, after_writes=2)
    write_landing_file(
        "end_date=2024-02-11/two.json", feed_document({"2024-02-11": [{"name": "c"}]})
    )

    assert_same_rows(
        load(), [(date(2024, 2, 10), 6, 3, 4, 2), (date(2024, 2, 11), 1, 0, 1, 0)]
    )
    listings_df = Table(spark, f"{output}/landed_listings").read()
    assert sorted(row.name for row in listings_df.collect()) == [
        "a",
        "a",
        "b",
        "b",
        "c",
    ]
    quarantine_df = Table(spark, f"{output}/corrupt_documents").read()
    assert sorted(row.raw_text for row in quarantine_df.collect()) == sorted(
        corrupt_lines
    )


def test_landing_load_avoids_count_action_and_scans_listings_once(
    spark, tmp_path, monkeypatch
):
    (partition_dir := tmp_path / "end_date=2024-02-10").mkdir()
    (partition_dir / "one.json").write_text(
        feed_from_records(record(flag=True), record())
    )
    original_append, columns_read = Table.append, []

    def spy_append(table, df, batch):
        columns_read.extend(
            re.findall(r"InMemoryTableScan.*\nOutput (.*)", get_query_plan(df))
        )
        original_append(table, df, batch)

    monkeypatch.setattr(Table, "append", spy_append)
    monkeypatch.setattr(
        type(spark.range(0)), "count", mock_count := Mock(return_value=1)
    )
    assert_same_rows(
        load_landing_folder(spark, str(tmp_path)), [(date(2024, 2, 10), 1, 0, 2, 1)]
    )
    assert ["by_date" in columns for columns in columns_read] == [True, False, False]
    mock_count.assert_not_called()


def test_empty_files_add_no_rows_and_edge_case_documents_are_counted(
    spark, tmp_path, output
):
    (partition_dir := tmp_path / "landing" / "end_date=2024-02-10").mkdir(parents=True)
    load = partial(
        load_landing_folder, spark, str(partition_dir.parent), StreamSettings(output)
    )
    (partition_dir / "empty.json").touch()
    assert_same_rows(load(), [])

    edge_cases = [
        feed_document(None),
        feed_document({"a": None, "b": []}),
        feed_document({"a": [None, {}]}),
        "",
        "null",
    ]
    (partition_dir / "odd.json").write_text("\n".join(edge_cases * 2))
    assert_same_rows(load(), [(date(2024, 2, 10), 10, 4, 4, 0)])
    assert Table(spark, f"{output}/landed_listings").read().count() == 4
    assert_same_rows(
        Table(spark, f"{output}/corrupt_documents").read().select("raw_text"),
        [("",), ("null",)] * 2,
    )
