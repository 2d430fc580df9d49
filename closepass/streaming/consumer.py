"""Consumer jobs that parse topic messages and write them to the sink table."""

import logging
import re
import time
from collections.abc import Callable
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from closepass.formats.messages import (
    coalesce_record_fields,
    extract_flat_record,
    parse_messages,
)
from closepass.functions.text import stable_id
from closepass.plans.ingest.producer import runs_to_topic
from closepass.schemas import MESSAGE_ORDER, POSITION_KEY
from closepass.sources.stores import Store, default_address, open_store
from closepass.sources.tables import Output, Table
from closepass.streaming.job import DRAIN_ONCE, StreamJob, StreamSettings

logger = logging.getLogger(__name__)

_MAX_RESTART_DELAY_SECONDS = 300.0
_MAX_DRAIN_RESTARTS = 3


def topic_to_table(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = DRAIN_ONCE,
    store: str | None = None,
) -> DataFrame:
    """Stream the topic into the sink table, writing one row with a new id per delivery.

    Only flat keys are parsed, without validation: unparseable values are stored as nulls. ``store`` is
    ``namespace.table`` or ``cassandra://host/keyspace.table``; either is created if it does not exist.
    """
    job = _consumer_job(spark, data_dir, settings, "flat_consumer", store)
    df = parse_messages(job.deliveries()).select(_new_id(), *extract_flat_record())
    return _consume(
        job,
        df,
        _initialize_exclusive_store(
            job, df, store or default_address(job.output.folder, "approaches")
        ),
    )


def records_to_table(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = DRAIN_ONCE,
    store: str | None = None,
) -> DataFrame:
    """Stream the topic into the sink table, parsing both the producer's labelled messages and flat ones.

    ``written_at`` is the message timestamp, which preserves the order of revisions even within a single batch.
    The default sink is stored_approaches.parquet in the output folder, where all reports can read it.
    """
    job = _consumer_job(spark, data_dir, settings, "consumer", store)
    df = parse_messages(job.deliveries()).select(
        _new_id(), *coalesce_record_fields(), _written_at()
    )
    return _consume(job, df, _initialize_exclusive_store(job, df, store))


def append_to_existing_table(
    spark: SparkSession,
    data_dir: str,
    store: str,
    settings: StreamSettings = DRAIN_ONCE,
) -> DataFrame:
    """Stream labelled and flat messages into an already populated nine-column table.

    Each delivery is appended as a row with a new id. The schema and existing rows are preserved, and the table is
    created only if it does not exist.
    """
    job = _consumer_job(spark, data_dir, settings, "takeover", store)
    df = parse_messages(job.deliveries()).select(_new_id(), *coalesce_record_fields())
    return _consume(job, df, _initialize_store(job, df, store))


def feed_to_table(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = DRAIN_ONCE,
    store: str | None = None,
) -> DataFrame:
    """Run the pipeline end to end, from scheduled runs and their responses through the topic to the sink table.

    The producer and consumer can also run separately, as ``runs_to_topic`` and ``records_to_table``.
    """
    folder = Output(spark, settings.output, settings.topic or store).folder
    runs_to_topic(spark, data_dir, folder, settings.topic)
    return records_to_table(
        spark, folder, replace(settings, output=folder), store
    ).drop("written_at")


def live_broker_to_store(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = DRAIN_ONCE,
    store: str | None = None,
    restart_delay_seconds: float = 5.0,
) -> DataFrame:
    """Run the consumer as a service that recovers from broker and store outages.

    Each message is stored once, with a deterministic id derived from its position. Redeliveries and replayed batches
    produce the same ids, so a keyed store such as Cassandra upserts them and the job needs no deduplication state.
    """
    job = _consumer_job(spark, data_dir, settings, "service", store)

    def run_consumer():
        row_id = stable_id(*MESSAGE_ORDER).alias("id")
        records = parse_messages(job.deliveries()).select(
            *POSITION_KEY, row_id, *coalesce_record_fields(), _written_at()
        )
        sink = _initialize_exclusive_store(job, records.drop(*POSITION_KEY), store)
        for_each_batch = (
            job.for_each_uncached_batch if sink.is_keyed else job.for_each_message_batch
        )
        for_each_batch(
            records, lambda df, batch: sink.append(df.drop(*POSITION_KEY), batch)
        )
        return sink.read()

    return run_with_restarts(
        run_consumer,
        restart_delay_seconds,
        None if settings.follow else _MAX_DRAIN_RESTARTS,
    )


def run_with_restarts(
    run_fn: Callable[[], DataFrame], first_delay: float, max_restarts: int | None
) -> DataFrame:
    """Call ``run_fn``, retrying with exponential backoff up to ``max_restarts`` times (unlimited if ``None``).

    Query plan and configuration errors, such as a missing connector, are not transient and are raised immediately.
    """
    restarts, delay = 0, first_delay
    while True:
        start_time = time.monotonic()
        try:
            return run_fn()
        except (StreamingQueryException, Py4JJavaError) as exc:
            if restarts == max_restarts:
                raise
            if time.monotonic() - start_time > _MAX_RESTART_DELAY_SECONDS:
                delay = first_delay
            logger.warning("The consumer failed and restarts in %.0f s: %s", delay, exc)
        time.sleep(delay)
        restarts = restarts + 1
        delay = min(2 * delay, _MAX_RESTART_DELAY_SECONDS)


def _new_id() -> Column:
    return expr("uuid()").alias("id")


def _written_at() -> Column:
    return col("sent_at").alias("written_at")


def _consumer_job(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings,
    role: str,
    store: str | None,
) -> StreamJob:
    """Create a job with a per-store checkpoint, so a new store is backfilled from the start of the topic."""
    return StreamJob(
        spark,
        data_dir,
        settings,
        re.sub(r"\W+", "_", f"{role} {store}") if store else role,
        store,
    )


def _initialize_store(job: StreamJob, df: DataFrame, address: str | None) -> Store:
    store = open_store(
        job.spark,
        job.output.folder,
        address or default_address(job.output.folder, "stored_approaches"),
    )
    store.create(df.dtypes)
    actual_types = dict(store.read().dtypes)
    expected_types = dict(df.dtypes)
    # A database coerces values on write, but Parquet files must match the table's types exactly.
    if actual_types.keys() != expected_types.keys() or (
        actual_types != expected_types and not store.is_keyed
    ):
        raise ValueError(
            f"{store.name} has the columns {actual_types}, not {expected_types}"
        )
    return store


def _initialize_exclusive_store(
    job: StreamJob, df: DataFrame, address: str | None
) -> Store:
    """Initialize the store, rejecting a populated Parquet table on the job's first run.

    A new checkpoint starts at the beginning of the topic and would duplicate the existing rows.
    """
    store = _initialize_store(job, df, address)
    if not job.has_run_before() and store.read().inputFiles():
        raise ValueError(
            f"{store.name} holds rows from another stream; resume that one or name a new table"
        )
    return store


def _consume(job: StreamJob, df: DataFrame, store: Store) -> DataFrame:
    """Append each batch exactly once. Batches for a keyed store are staged first, so replays reuse the same ids."""
    staging_table = Table(job.spark, f"{job.checkpoint}/last_batch", df.schema)

    def stage_then_append(batch_df, batch):
        staging_table.open().replace(batch_df, batch)
        store.append(staging_table.read(), batch)

    job.for_each_uncached_batch(
        df, stage_then_append if store.is_keyed else store.append
    )
    return store.read()
