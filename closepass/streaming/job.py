"""Shared infrastructure for streaming jobs: sources, checkpointing and idempotent sinks.

No job sets a watermark. Messages can arrive days late and backfills contain old dates, so a watermark would
silently drop both. State is therefore stored on disk in RocksDB instead of on the executor heap.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from closepass.formats.messages import deduplicate_messages
from closepass.operators.joins import push_down_filter
from closepass.schemas import POSITION_KEY, POSITION_SCHEMA, TABLE_SCHEMAS
from closepass.session import using_settings
from closepass.sources import files
from closepass.sources.dataset import stream_parquet, table_path
from closepass.sources.scratch import cached, scratch_scope
from closepass.sources.tables import Output, Table
from closepass.sources.topics import Topic, open_topic
from closepass.streaming.backlog import Backlog
from closepass.streaming.partials import PartialAggregates

# Processed offsets are bucketed into ranges of this size for lookup.
_OFFSETS_PER_RANGE = 2**20

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the exact number of state rows costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Takes a micro-batch and its key, which stays the same when the batch is replayed after a failure.
BatchHandler = Callable[[DataFrame, str], None]

# Reduces existing and incoming rows to one row per key.
Reducer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a streaming job.

    output: directory for the job's tables and checkpoint. Reuse the same directory to resume.
    topic: a ``kafka://`` address or a directory to read instead of ``topic_messages`` in the data directory.
    batch_size: maximum number of files (file source) or messages (Kafka source) per micro-batch.
    follow: poll for new input every ``poll_seconds`` instead of stopping once the available input is processed.
    """

    output: str | None = None
    topic: str | None = None
    batch_size: int | None = None
    follow: bool = False
    poll_seconds: float = 10.0


DRAIN_ONCE = StreamSettings()


class StreamJob:
    """A single run of a streaming job. ``name`` namespaces its checkpoint within the output directory."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: StreamSettings,
        name: str,
        target: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self.name = name
        self.output = Output(spark, settings.output, target)
        self.checkpoint = self.output.path(f"checkpoints/{name}")

    def helper(self, name: str) -> "StreamJob":
        """Create an auxiliary streaming job whose checkpoint is nested under this job's checkpoint."""
        return StreamJob(
            self.spark,
            self.data_dir,
            replace(self.settings, output=self.output.folder),
            f"{self.name}/{name}",
        )

    def topic(self) -> Topic:
        return open_topic(
            self.spark,
            self.settings.topic or table_path(self.data_dir, "topic_messages"),
        )

    def deliveries(self) -> DataFrame:
        return self.topic().stream(self.settings.batch_size)

    def stream(self, table_name: str) -> DataFrame:
        return stream_parquet(
            self.spark,
            table_path(self.data_dir, table_name),
            TABLE_SCHEMAS[table_name],
            self.settings.batch_size,
        )

    def backlog(self, table_name: str) -> Backlog:
        return Backlog(
            self.spark, f"{self.checkpoint}/{table_name}", TABLE_SCHEMAS[table_name]
        )

    def partials(
        self,
        table_name: str,
        schema: StructType | str,
        reducer: Reducer,
        sort_by: Sequence[str] = (),
    ) -> PartialAggregates:
        return PartialAggregates(
            self.output.table(table_name, schema, sort_by=sort_by), reducer
        )

    def has_run_before(self) -> bool:
        return files.exists(self.spark, f"{self.checkpoint}/query/metadata")

    def pinned(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> Table:
        """Return a snapshot of ``df`` taken when the checkpoint was created. Restarts reuse the same snapshot."""
        table = Table(
            self.spark, f"{self.checkpoint}/{name}", df.schema, partition_by, sort_by
        ).open()
        table.append(df, "pinned")
        return table

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        mode: str = "append",
        count_first: bool = True,
    ) -> None:
        """Call ``handler`` on each micro-batch, caching the batch for reuse.

        ``count_first`` skips empty batches and commits streaming state even if ``handler`` ignores a replayed batch.
        Stateless streams can skip this extra pass and let the first write populate the cache.
        """

        def process_cached_batch(batch_df, batch_key):
            with cached(batch_df):
                if not count_first or batch_df.count():
                    handler(batch_df, batch_key)

        self.for_each_uncached_batch(stream, process_cached_batch, mode)

    def for_each_message_batch(
        self, deliveries: DataFrame, handler: BatchHandler
    ) -> None:
        """Call ``handler`` on each micro-batch, deduplicating messages within and across batches.

        Redeliveries are dropped however late they arrive, without streaming state: processed offsets are stored
        in a sorted table, and each batch reads only the offset ranges that it overlaps.
        """
        schema = f"stretch bigint, {POSITION_SCHEMA}"
        offsets_table = Table(
            self.spark,
            f"{self.checkpoint}/seen",
            schema,
            sort_by=["stretch", *POSITION_KEY],
        ).open()
        offset_store = PartialAggregates(offsets_table, lambda df: df)
        offset_range = expr(f"msg_offset div {_OFFSETS_PER_RANGE}").alias("stretch")

        def process_new_messages(batch_df, batch_key):
            with cached(deduplicate_messages(batch_df)) as messages:
                if offsets_table.was_written():
                    seen_offsets = push_down_filter(
                        offsets_table.read(), messages.select(offset_range), "stretch"
                    )
                    messages = messages.join(
                        seen_offsets, list(POSITION_KEY), "left_anti"
                    )
                handler(messages, batch_key)
                offset_store.add(
                    messages.select(offset_range, *POSITION_KEY), batch_key
                )

        self.for_each_uncached_batch(deliveries, process_new_messages)

    def append(
        self, stream: DataFrame, table_name: str, mode: str = "append"
    ) -> DataFrame:
        """Append each micro-batch to a table and return the table's contents once the stream stops."""
        target = self.output.table(table_name, stream.schema)

        def append_batch(batch_df, batch_key):
            if target.was_written(batch_key):
                # The rows are already written, but the batch must still execute to commit its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                target.append(batch_df, batch_key)

        self.for_each_uncached_batch(stream, append_batch, mode)
        return target.read()

    def merge(
        self, stream: DataFrame, table: Table, reducer: Reducer, mode: str = "append"
    ) -> None:
        """Upsert each micro-batch into the affected partitions of the table."""

        def upsert_batch(batch_df, batch_key):
            table.merge(
                batch_df,
                lambda existing, incoming: reducer(existing.unionByName(incoming)),
                batch_key,
            )

        self.for_each_batch(stream, upsert_batch, mode)

    def for_each_uncached_batch(
        self, stream: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> None:
        """Call ``handler`` on each micro-batch until the input is exhausted or the query is stopped.

        For stateful streams, ``handler`` must evaluate the batch exactly once.
        """

        def process_batch(batch_df, batch_id):
            # Batch IDs restart at 0 with a new checkpoint, so the query ID is needed to keep batch keys unique.
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            # Spark disables adaptive query execution (AQE) for stateful streams. The handler's own joins and
            # writes are stateless and rely on AQE to balance their tasks.
            aqe_config = {
                "spark.sql.adaptive.enabled": self.spark.conf.get(
                    "spark.sql.adaptive.enabled"
                )
            }
            with using_settings(batch_df.sparkSession, aqe_config), scratch_scope(
                self.spark
            ):
                handler(batch_df, f"{query_id[:8]}-{batch_id}")

        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", f"{self.checkpoint}/query"
        )
        if self.settings.follow:
            writer = writer.trigger(
                processingTime=f"{self.settings.poll_seconds} seconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        defaults = {
            key: value
            for key, value in _ROCKSDB_STATE_CONFIG.items()
            if not self.spark.conf.get(key, None)
        }
        with using_settings(self.spark, defaults):
            query = writer.foreachBatch(process_batch).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
