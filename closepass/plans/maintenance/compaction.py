"""Deduplication and retention for the stored table, where overlapping windows and restarts create duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, make_dt_interval

from closepass.functions.columns import all_not_null, any_not_null
from closepass.functions.text import stable_id
from closepass.operators.approaches import has_approach_key, filter_valid_keys
from closepass.operators.selection import latest_per_key
from closepass.plans.maintenance.working_copy import sync_working_copy
from closepass.schemas import APPROACH_KEY, RECORD_FIELDS, STORED_ORDER
from closepass.sources.dataset import read_table
from closepass.sources.tables import Output


def compact_with_stable_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate approaches, keeping the latest row per key and assigning it a deterministic id.

    Writes the ``compacted`` table. Rows missing a name or a valid date are quarantined in ``unkeyed_rows``.
    """
    stored = read_table(spark, data_dir, "stored_approaches")
    compacted = latest_per_key(
        filter_valid_keys(stored),
        APPROACH_KEY,
        STORED_ORDER,
        count("*").alias("copies"),
    ).select(
        stable_id("date", "name").alias("stable_id"),
        *RECORD_FIELDS,
        "written_at",
        "copies"
    )
    tables = Output(spark, output)
    tables.store("unkeyed_rows", stored.where(~has_approach_key()))
    return tables.store("compacted", compacted)


def expire_superseded_rows(
    spark: SparkSession, data_dir: str, output: str | None = None, keep_days: int = 30
) -> DataFrame:
    """Delete empty rows and superseded rows older than ``keep_days``, keeping the latest row per name and date.

    Retention is measured from the table's latest write. Only month partitions with rows to delete are rewritten.
    """
    table = sync_working_copy(spark, data_dir, output)
    cutoff = (
        table.read()
        .agg(F.max("written_at") - make_dt_interval(lit(keep_days)))
        .scalar()
    )
    is_old = col("written_at") < cutoff
    is_empty = ~any_not_null(RECORD_FIELDS)
    has_key = all_not_null(APPROACH_KEY)

    key_stats = (
        table.read()
        .groupBy("month", *APPROACH_KEY)
        .agg(
            count("*").alias("copies"),
            F.min("written_at").alias("written_at"),
            F.max(is_empty).alias("empty"),
        )
    )
    months = table.partitions_of(
        key_stats.where(col("empty") | (has_key & is_old & (col("copies") > 1)))
    )

    # An old row is retained only if it is the latest for its key. Aggregating finds it without a self-join.
    rows = table.read(months)
    retained_old_rows = latest_per_key(
        rows.where(has_key), APPROACH_KEY, STORED_ORDER
    ).where(is_old)
    table.replace_partitions(
        rows.where(~is_empty & ~(has_key & is_old)).unionByName(retained_old_rows),
        months,
    )
    return table.read().select("id", *APPROACH_KEY, "written_at")
