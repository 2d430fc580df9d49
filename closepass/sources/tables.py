"""Output tables stored as plain Parquet folders that contain only their current rows.

Spark first writes new rows to a staging folder next to the table. A single rename marks the write as *pending*;
its files are then moved in and the files they replace are moved out. As a result, a failed write leaves the table
unchanged, a job can read the data it is overwriting, and an interrupted commit is completed on the next open::

    approaches/month=2024-01/part-....parquet
    _approaches/done/<batch>/                   commit marker, used to skip replayed batches
    _approaches/replaced/month=2024-01/...      obsolete files from earlier runs
"""

import json
import logging
import posixpath
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closepass.sources import files
from closepass.sources.scratch import create_scratch_folder

logger = logging.getLogger(__name__)


@dataclass
class Table:
    """A Parquet table at ``path``, optionally partitioned by one column. Concurrent writers are not supported.

    If ``schema`` is given, an empty table reads as an empty DataFrame; otherwise the schema is inferred from the
    files. Each file is sorted by ``sort_by``, so filters on those columns can skip most of its data.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    # Files written by this instance. Only these are ever deleted; others are moved to replaced/ for their owner.
    _own_files: set[str] = field(default_factory=set, init=False, repr=False)

    @property
    def work_folder(self) -> str:
        parent, name = posixpath.split(self.path.rstrip("/"))
        return posixpath.join(parent, f"_{name}")

    def open(self) -> "Table":
        """Prepare the table for writing: create it if it does not exist, and commit any pending write."""
        files.make_folder(self.spark, self.path)
        if files.exists(self.spark, f"{self.work_folder}/pending"):
            self._complete(
                **json.loads(
                    files.read_text(
                        self.spark, f"{self.work_folder}/pending/_write.json"
                    )
                )
            )
        return self

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        if partitions is None:
            if not files.exists(self.spark, self.path):
                raise FileNotFoundError(f"There is no table at {self.path}")
            return self.spark.read.load(self.path, "parquet", self.schema)
        return self.read_files(
            [
                self._folder_of(value)
                for value in self.partitions()
                if value in partitions
            ]
        )

    def read_files(self, names: Collection[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.load(
            [f"{self.path}/{name}" for name in names],
            "parquet",
            self.schema,
            basePath=self.path,
        )

    def append(self, df: DataFrame, batch: str = "") -> None:
        """Append ``df``. Like all writes, this is a no-op if ``batch`` has already been committed."""
        self.write(self.arranged(df), [], batch)

    def replace(self, df: DataFrame, batch: str = "") -> None:
        """Overwrite the whole table with ``df``."""
        self.write(self.arranged(df), self.files(), batch)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], batch: str = ""
    ) -> None:
        """Clear the given partitions and append ``df``."""
        self.write(self.arranged(df), self.files(partitions), batch)

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: str = "",
    ) -> None:
        """Overwrite only the partitions affected by ``updates`` with ``merge_fn(existing rows, updates)``.

        ``updates`` is evaluated twice, so callers should cache it.
        """
        affected_partitions = self.partitions_of(updates)
        self.replace_partitions(
            merge_fn(self.read(affected_partitions), updates),
            affected_partitions,
            batch,
        )

    def partitions(self) -> list[str]:
        return [
            name.partition("=")[2]
            for name in files.list_names(self.spark, self.path)
            if "=" in name
        ]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the partition values in ``df``. As days, weeks, months or buckets, their cardinality is bounded."""
        return sorted(
            str(row[0]) for row in df.select(self.partition_by).distinct().collect()
        )

    def files(self, partitions: Collection[str] | None = None) -> dict[str, int]:
        """Return data file sizes keyed by relative path, for the given partitions or the whole table."""
        folders = map(
            self._folder_of, self.partitions() if partitions is None else partitions
        )
        return {
            folder + entry.name: entry.size
            for folder in (folders if self.partition_by else [""])
            for entry in files.list_entries(self.spark, f"{self.path}/{folder}")
            if entry.name.endswith(".parquet")
        }

    def was_written(self, batch: str = "") -> bool:
        """Return whether ``batch`` has been committed, or whether any write has if no batch is given."""
        return files.exists(self.spark, f"{self.work_folder}/done/{batch}")

    def arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files and skew, and sort rows within each file."""
        partition_columns = [self.partition_by] if self.partition_by else []
        df = df.hint("rebalance", *partition_columns) if partition_columns else df
        return (
            df.sortWithinPartitions(*partition_columns, *self.sort_by)
            if self.sort_by
            else df
        )

    def write(
        self,
        df: DataFrame,
        replaced: Collection[str],
        batch: str = "",
        max_rows_per_file: int = 0,
    ) -> None:
        """Stage and commit ``df`` without repartitioning it, replacing the files listed in ``replaced``."""
        if batch and self.was_written(batch):
            logger.info("%s already has batch %s", self.path, batch)
            return
        staging_path = f"{self.work_folder}/staged-{uuid4().hex}"
        try:
            df.write.option("maxRecordsPerFile", max_rows_per_file).parquet(
                staging_path, partitionBy=self.partition_by
            )
            added = list(
                Table(self.spark, staging_path, partition_by=self.partition_by).files()
            )
            manifest = {
                "added": added,
                "replaced": list(replaced),
                "batch": batch or uuid4().hex,
            }
            files.write_text(
                self.spark, f"{staging_path}/_write.json", json.dumps(manifest)
            )
            if files.exists(self.spark, f"{self.work_folder}/pending"):
                raise OSError(
                    f"Another write to {self.path} is pending; open the table again"
                )
        except BaseException:
            files.remove_temp_path(self.spark, staging_path)
            raise
        files.rename(self.spark, staging_path, f"{self.work_folder}/pending")
        self._own_files.update(added)
        self._complete(**manifest)

    def _complete(self, added: list[str], replaced: list[str], batch: str) -> None:
        """Commit the pending write. Each step is idempotent, and new files are added before old ones are removed."""
        self._move(added, f"{self.work_folder}/pending", self.path)
        for name in self._own_files.intersection(replaced):
            files.remove_temp_path(self.spark, f"{self.path}/{name}")
        if unowned_files := set(replaced) - self._own_files:
            self._move(unowned_files, self.path, f"{self.work_folder}/replaced")
            logger.info(
                "The files in %s/replaced are no longer needed", self.work_folder
            )
        self._own_files.difference_update(replaced)
        files.make_folder(self.spark, f"{self.work_folder}/done")
        files.rename(
            self.spark,
            f"{self.work_folder}/pending",
            f"{self.work_folder}/done/{batch}",
        )

    def _move(self, names: Collection[str], source: str, target: str) -> None:
        for folder in set(map(posixpath.dirname, names)):
            files.make_folder(self.spark, f"{target}/{folder}")
        for name in names:
            if files.exists(self.spark, f"{source}/{name}"):
                files.rename(self.spark, f"{source}/{name}", f"{target}/{name}")

    def _folder_of(self, partition: str) -> str:
        return f"{self.partition_by}={partition}/"


class Output:
    """The output folder for a job's tables. Defaults to a scratch folder if ``folder`` is not given.

    A job that writes to a durable ``target``, such as a topic, must specify a folder. With scratch storage it would
    lose its progress and write everything again on restart.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, target: str | None = None
    ):
        if target and not folder:
            raise ValueError(
                f"Name an output folder, in which the job remembers what it has written to {target}"
            )
        self.spark = spark
        self.folder = files.qualify_path(
            spark, str(folder) if folder else create_scratch_folder(spark)
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> Table:
        """Open a table, creating it if it does not exist."""
        return Table(self.spark, self.path(name), schema, partition_by, sort_by).open()

    def store(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the named table with ``df`` and read it back."""
        table = self.table(name, df.schema, partition_by)
        table.replace(df)
        return table.read().select(*df.columns)
