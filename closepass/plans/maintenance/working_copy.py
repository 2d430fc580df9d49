"""A working copy of the stored table for correction jobs, which never modify the source export."""

from pyspark.sql import SparkSession

from closepass.operators.approaches import with_month
from closepass.operators.joins import exclude_known_ids
from closepass.schemas import TABLE_SCHEMAS
from closepass.sources.dataset import read_table, table_version
from closepass.sources.tables import Output, Table

# reloaded_from and repaired_from hold the id of the response that supplied a corrected row's values.
_SCHEMA = f"{TABLE_SCHEMAS['stored_approaches']}, reloaded_from bigint, repaired_from bigint, month string"


def sync_working_copy(spark: SparkSession, data_dir: str, output: str | None) -> Table:
    """Append new source rows to the month-partitioned ``stored_approaches`` output table and return it.

    ``copied_ids`` tracks the rows already ingested, so rows deleted by a job are not reinserted.
    """
    tables = Output(spark, output)
    table = tables.table("stored_approaches", _SCHEMA, "month")
    copied_ids = tables.table("copied_ids", "id string")
    source_version = table_version(spark, data_dir, "stored_approaches")
    if not copied_ids.was_written(source_version):
        new_rows = exclude_known_ids(
            read_table(spark, data_dir, "stored_approaches"), copied_ids.read(), "id"
        )
        table.append(
            with_month(exclude_known_ids(new_rows, table.read(), "id")), source_version
        )
        copied_ids.append(new_rows.select("id"), source_version)
    return table
