"""Outbox pattern for publishing and logging messages as a single crash-safe operation."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from closepass.sources import files
from closepass.sources.topics import Topic


@dataclass(frozen=True)
class Outbox:
    """Stages messages in ``folder``, publishes them, and calls ``record`` to log them under a batch id.

    Delivery is exactly-once for a file-based topic. Kafka has no equivalent commit, so delivery is at-least-once:
    after a crash mid-send, the staged messages are resent with the same ids, which consumers can use to deduplicate.
    """

    spark: SparkSession
    folder: str
    topic: Topic
    record: Callable[[DataFrame, str], None]

    def send(self, df: DataFrame) -> None:
        """Publish the rows with a non-null ``value``, and log all rows."""
        batch_id = uuid4().hex
        df.write.parquet(f"{self.folder}/_{batch_id}")
        files.rename(
            self.spark, f"{self.folder}/_{batch_id}", f"{self.folder}/{batch_id}"
        )
        self._deliver(
            self.spark.read.schema(df.schema).parquet(f"{self.folder}/{batch_id}"),
            batch_id,
        )
        files.rename(
            self.spark, f"{self.folder}/{batch_id}", f"{self.folder}/_{batch_id}"
        )
        files.remove_temp_path(self.spark, f"{self.folder}/_{batch_id}")

    def resume(self) -> "Outbox":
        """Deliver batches left pending by an earlier run. Call this before using the log to find unsent messages."""
        for batch_id in files.list_names(self.spark, self.folder):
            self._deliver(
                self.spark.read.parquet(f"{self.folder}/{batch_id}"), batch_id
            )
            files.rename(
                self.spark, f"{self.folder}/{batch_id}", f"{self.folder}/_{batch_id}"
            )
        return self

    def _deliver(self, df: DataFrame, batch_id: str) -> None:
        marker_path = f"{self.folder}/{batch_id}/_published"
        if not files.exists(self.spark, marker_path):
            self.topic.publish(df.where("value IS NOT NULL"), batch_id)
            files.write_text(self.spark, marker_path, "")
        self.record(df, batch_id)
