"""Stage input as files to control the order and batch size in which a stream reads it."""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from closepass.sources import files
from closepass.sources.tables import Table


@dataclass(frozen=True)
class Backlog:
    """A file queue with one ``lot-*`` folder per added segment. A file stream reads only whole files, oldest first."""

    spark: SparkSession
    folder: str
    schema: str

    def add(self, df: DataFrame, name: str, max_rows_per_file: int = 0) -> None:
        """Enqueue ``df``, preserving row order. An existing segment with the same name is not overwritten."""
        segment = Table(self.spark, f"{self.folder}/lot-{name}", self.schema).open()
        segment.write(df, [], name, max_rows_per_file)
        # Spark numbers files by task and then within the task, padded to at least five and three digits.
        sorted_files = sorted(
            segment.files(), key=lambda file: (int(file.split("-")[1]), len(file), file)
        )
        now_ms = int(time.time() * 1000)
        for mtime_ms, file in enumerate(sorted_files, start=now_ms - len(sorted_files)):
            files.set_modification_time(self.spark, f"{segment.path}/{file}", mtime_ms)
        files.write_text(self.spark, f"{segment.path}/_queued", "")

    def has(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/lot-{name}/_queued")

    def read(self) -> DataFrame:
        """Read all rows that have ever been enqueued."""
        segment_paths = [
            Table(self.spark, path).open().path
            for path in files.glob(self.spark, f"{self.folder}/lot-*")
        ]
        return self.spark.read.schema(self.schema).parquet(*segment_paths)

    def stream(self, files_per_batch: int) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(f"{self.folder}/lot-*")
