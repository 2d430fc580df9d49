import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from closepass.schemas import RECORD_SCHEMA
from closepass.sources.stores import CassandraStore, ParquetStore
from closepass.streaming import consumer
from closepass.streaming.consumer import (
    append_to_existing_table,
    run_with_restarts,
    live_broker_to_store,
    records_to_table,
    topic_to_table,
)
from closepass.streaming.job import StreamSettings
from tests import by_hand
from tests.builders import labelled_record, message, read_rows, record
from tests.compare import assert_same_rows, to_tuples, without_random_ids


@pytest.mark.parametrize(
    ("job", "read"),
    [(topic_to_table, by_hand.flat_record), (records_to_table, by_hand.either_record)],
)
def test_every_delivery_is_stored_with_unique_id(spark, any_dir, job, read):
    expected = [read(row["value"]) for row in read_rows(any_dir, "topic_messages")]
    assert_same_rows(
        without_random_ids(job(spark, any_dir).drop("written_at")), expected
    )


def test_batch_replay_after_crash_adds_no_duplicates(spark, data, tmp_path, output):
    input_dir = data(topic_messages=[message(0, record("a"))])
    topic_to_table(spark, input_dir, StreamSettings(output), "replayed.approaches")
    # Delete the checkpoint's commit files to simulate a crash immediately after the write.
    for commit_file in (
        tmp_path / "output/checkpoints/flat_consumer_replayed_approaches/query/commits"
    ).iterdir():
        commit_file.unlink()

    data(topic_messages=[message(1, record("b"))])
    topic_to_table(spark, input_dir, StreamSettings(output), "replayed.approaches")
    assert sorted(
        row[1] for row in without_random_ids(spark.table("replayed.approaches"))
    ) == ["a", "b"]


def test_new_stream_rejects_table_populated_by_another_stream(spark, data, output):
    input_dir = data(topic_messages=[message(0, record())])
    topic_to_table(spark, input_dir, StreamSettings(output), "taken.approaches")
    with pytest.raises(ValueError, match="holds rows from another stream"):
        topic_to_table(
            spark, input_dir, StreamSettings(f"{output}_other"), "taken.approaches"
        )


def test_consumer_in_follow_mode_runs_until_stopped(spark, data, output):
    input_dir = data(topic_messages=[message(0, record("early"))])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            topic_to_table,
            spark,
            input_dir,
            StreamSettings(output, follow=True, poll_seconds=0.1),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            data(topic_messages=[message(1, record("late"))])
            query.processAllAvailable()
        finally:
            query.stop()
    assert sorted(row.name for row in future.result().collect()) == ["early", "late"]


def test_service_recovers_from_outage_and_stores_messages_exactly_once(
    spark, awkward_dir, monkeypatch
):
    baseline_rows = to_tuples(
        live_broker_to_store(spark, awkward_dir).drop("written_at")
    )
    original_append = ParquetStore.append
    pending_errors = [ConnectionError("the store is down")]

    def flaky_append(store, df, batch):
        if pending_errors:
            raise pending_errors.pop()
        original_append(store, df, batch)

    monkeypatch.setattr(ParquetStore, "append", flaky_append)
    assert_same_rows(
        live_broker_to_store(spark, awkward_dir, restart_delay_seconds=0).drop(
            "written_at"
        ),
        baseline_rows,
    )
    assert not pending_errors and len({row[0] for row in baseline_rows}) == len(
        baseline_rows
    )
    expected = map(by_hand.either_record, by_hand.messages(awkward_dir).values())
    assert_same_rows([row[1:] for row in baseline_rows], expected)


@pytest.fixture
def keyed_store(spark, monkeypatch):
    """Replace Cassandra with an in-memory dict that fails once, immediately after writing its first batch."""
    rows_by_id = {}
    schemas = []
    pending_errors = [ConnectionError("the store is down")]

    def fake_append(_, df, batch):
        rows_by_id.update((row.id, row) for row in df.collect())
        if pending_errors:
            raise pending_errors.pop()

    monkeypatch.setattr(
        CassandraStore,
        "create",
        lambda _, columns: schemas.append(", ".join(map(" ".join, columns))),
    )
    monkeypatch.setattr(CassandraStore, "append", fake_append)
    monkeypatch.setattr(
        CassandraStore,
        "read",
        lambda _: spark.createDataFrame(list(rows_by_id.values()), schemas[0]),
    )
    return "cassandra://database/sky.approaches"


def test_batch_replay_into_keyed_store_reuses_ids(spark, data, output, keyed_store):
    job = partial(
        topic_to_table,
        spark,
        data(topic_messages=[message(0, record())] * 2),
        StreamSettings(output),
        keyed_store,
    )
    with pytest.raises(StreamingQueryException, match="the store is down"):
        job()
    assert len(without_random_ids(job())) == 2


def test_service_keeps_no_deduplication_state_for_keyed_store(
    spark, data, output, tmp_path, keyed_store
):
    input_dir = data(
        topic_messages=[
            message(0, record()),
            message(0, record()),
            message(1, record()),
        ]
    )
    assert (
        live_broker_to_store(
            spark, input_dir, StreamSettings(output), keyed_store, 0
        ).count()
        == 2
    )
    assert not {"state", "seen"}.intersection(
        path.name for path in tmp_path.glob("output/**/*")
    )


def test_append_to_existing_table_preserves_schema_and_rows(spark, data, output, crash):
    existing_row = ("old id", *record("old").values())
    spark.sql("CREATE NAMESPACE deployed")
    spark.createDataFrame(
        [existing_row], f"id string, {RECORD_SCHEMA}"
    ).write.saveAsTable("deployed.approaches")
    input_dir = data(
        topic_messages=[
            message(0, labelled_record(record("labelled"))),
            message(1, record("old")),
            message(2, b"{"),
        ]
    )
    job = partial(
        append_to_existing_table,
        spark,
        input_dir,
        "deployed.approaches",
        StreamSettings(output),
    )

    crash(job)
    result_df = job()
    assert to_tuples(result_df.where("id = 'old id'")) == [existing_row]
    assert_same_rows(
        without_random_ids(result_df.where("id != 'old id'")),
        [tuple(record("labelled").values()), existing_row[1:], (None,) * 8],
    )
    with pytest.raises(ValueError, match="has the columns"):
        records_to_table(
            spark, input_dir, StreamSettings(output), "deployed.approaches"
        )


def test_named_store_requires_output_dir(spark, empty_dir):
    with pytest.raises(ValueError, match="Name an output folder"):
        topic_to_table(spark, empty_dir, store="sky.approaches")


def test_restarts_back_off_and_raise_after_max_restarts(monkeypatch):
    mock_time = Mock(monotonic=time.monotonic)
    monkeypatch.setattr(consumer, "time", mock_time)
    with pytest.raises(StreamingQueryException):
        run_with_restarts(
            Mock(side_effect=StreamingQueryException("down")),
            first_delay=100,
            max_restarts=4,
        )
    assert [call.args[0] for call in mock_time.sleep.call_args_list] == [
        100,
        200,
        300,
        300,
    ]


def test_configuration_error_is_not_retried(spark, empty_dir, output):
    with pytest.raises(ValueError, match="Expected namespace"):
        live_broker_to_store(
            spark, empty_dir, StreamSettings(output, follow=True), store="no namespace"
        )
