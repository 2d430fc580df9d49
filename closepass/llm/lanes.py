"""Bucketed tables that iterative jobs can read repeatedly without a shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from closepass.functions.columns import ColumnOrName
from closepass.llm.corpus import SHUFFLE_CLEANUP_CONF
from closepass.session import shuffle_partitions, using_settings

# With this many candidate labels per partition, at least one almost certainly hashes to each bucket.
_CANDIDATES_PER_PARTITION = 20

_WRITE_CONF = {
    # Lets a task that writes a single bucket skip sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    # Discover partitions from the file system, so they remain readable after the table is dropped from the catalog.
    "spark.sql.hive.manageFilesourcePartitions": "false",
}


@dataclass(frozen=True)
class Lanes:
    """Assigns integer keys round-robin to *lanes*. Each lane maps to one task per pass and one table bucket.

    There are few keys with a lot of data each, so hash partitioning would cause skew. Spark only supports hash
    bucketing, so each lane is given a label that hashes to a distinct bucket.
    """

    labels: Sequence[int]

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Lanes":
        """Create one lane per shuffle partition."""
        num_partitions = shuffle_partitions(spark)
        by_bucket = spark.range(
            num_partitions * _CANDIDATES_PER_PARTITION, numPartitions=1
        ).groupBy(pmod(F.hash("id"), lit(num_partitions)))
        return cls([label for _, label in sorted(by_bucket.agg(F.min("id")).collect())])

    def column(self, key: str) -> str:
        """Return the name of the bucket column added when saving by ``key``. The name depends on the lane count."""
        return f"{key}_lane_of_{len(self.labels)}"

    def save(
        self, df: DataFrame, key: str, path: str, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` to an empty directory, bucketed by the lane of ``key``, and read it back."""
        spark = df.sparkSession
        table_name = f"closepass_{uuid4().hex}"
        writer = self._labelled(df, key).write.bucketBy(
            len(self.labels), self.column(key)
        )
        # Bucketed scans need catalog metadata. The DataFrame retains it, and dropping the table keeps the files.
        with using_settings(spark, SHUFFLE_CLEANUP_CONF | _WRITE_CONF):
            try:
                writer.saveAsTable(
                    table_name, "parquet", partitionBy=partition_by, path=path
                )
                return spark.table(table_name)
            finally:
                spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def together(
        self, left: DataFrame, right: DataFrame, key: str, *sort_cols: ColumnOrName
    ) -> GroupedData:
        """Union both inputs and group by lane, sorting each group by ``key`` and ``sort_cols``.

        Spark skips the shuffle for an input already bucketed by this key, and for a union of co-partitioned inputs.
        """

        def repartition_by_lane(df: DataFrame) -> DataFrame:
            return df.withColumnRenamed(self.column(key), "lane").repartition(
                len(self.labels), "lane"
            )

        left, right = (
            repartition_by_lane(self._labelled(side, key)) for side in (left, right)
        )
        combined = repartition_by_lane(
            left.unionByName(right, allowMissingColumns=True)
        )
        return combined.sortWithinPartitions("lane", key, *sort_cols).groupBy("lane")

    def _labelled(self, df: DataFrame, key: str) -> DataFrame:
        if self.column(key) in df.columns:
            return df
        label = expr(
            f"array({', '.join(map(str, self.labels))})[int(pmod({key}, {len(self.labels)}))]"
        )
        return df.withColumn(self.column(key), label.cast("long"))
