"""Shared DataFrame helpers for reading a corpus, splitting words and lines, and materializing intermediate results."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
)

from closepass.session import shuffle_partitions, using_settings
from closepass.sources.dataset import table_path
from closepass.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Results materialized to shared storage are never recomputed, so their shuffle files can be deleted immediately.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

PACKED_SHUFFLE_CONF = {
    # Buffers of this size are reused instead of requiring a new memory mapping.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1000k",
    # Salting depends on row order. If a retried task receives its rows in a different order, all downstream tasks
    # must be rerun.
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def split_lines(text: Column) -> Column:
    return split(text, "\n")


def join_lines_excluding(lines: Column, excluded_indices: Column) -> Column:
    """Join ``lines`` with newlines, skipping the given zero-based indices. Bind ``lines`` with :func:`let`."""
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), excluded_indices)
    return array_join(transform(retained_indices, lambda index: lines[index]), "\n")


def let(value: Column, body) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join narrow results with at most one row per ``doc_id``, replacing columns of the same name.

    Uses a shuffle hash join with ``results`` as the build side to avoid sorting the texts.
    """
    return docs.drop(*set(results.columns) - {"doc_id"}).join(
        results.hint("shuffle_hash"), "doc_id", "left"
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the longest text per ``doc_id``. Needs no extra shuffle after a join on ``doc_id``."""
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(octet_length("text").desc(), "text")
    )
    return (
        docs.select(struct("*").alias("row"), row_number.alias("number"))
        .where("number = 1")
        .select("row.*")
    )


def bucket_count(spark: SparkSession, num_records: int, per_bucket: int) -> int:
    """Return a bucket count that limits records per bucket and is at least the number of shuffle partitions."""
    return max(shuffle_partitions(spark), num_records // per_bucket + 1)


def group_by_bucket(packed_df: DataFrame) -> GroupedData:
    """Group by bucket, assigning buckets to tasks round-robin. Hashing a few large buckets would cause skew."""
    return packed_df.repartitionById(
        shuffle_partitions(packed_df.sparkSession), "bucket"
    ).groupBy("bucket")


def save_step(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result to shared storage so that it survives executor loss."""
    with using_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df)
