from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from closepass.sources import files
from closepass.sources.tables import Output, Table
from closepass.streaming import partials
from tests.compare import assert_same_rows

SCHEMA = "value int, month string"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


@pytest.fixture
def table(spark, output, rows):
    table = Output(spark, output).table("numbers", SCHEMA, "month")
    table.replace(rows((1, "2024-01"), (2, "2024-02")))
    return table


def test_new_table_is_empty_and_open_is_idempotent(spark, output, table):
    assert Output(spark, output).table("other", SCHEMA).read().collect() == []
    assert table.open().read().count() == 2


def test_reads_table_without_explicit_schema(spark, table):
    assert_same_rows(Table(spark, table.path).read(), [(1, "2024-01"), (2, "2024-02")])
    with pytest.raises(FileNotFoundError):
        Table(spark, f"{table.path}_misspelt").read()


def test_replace_drops_partitions_missing_from_new_data(table, rows):
    table.replace(rows((3, "2024-02")))
    assert_same_rows(table.read(), [(3, "2024-02")])
    table.replace(rows())
    assert table.read().collect() == []


def test_replace_partitions_does_not_rewrite_other_partitions(table, rows):
    january_files = table.files(["2024-01"])
    table.append(rows((5, "2024-02"), (6, "2024-03")))
    table.replace_partitions(rows((7, "2024-02")), ["2024-02", "2024-03"])
    assert_same_rows(table.read(), [(1, "2024-01"), (7, "2024-02")])
    assert table.files(["2024-01"]) == january_files
    assert_same_rows(
        table.spark.read.parquet(table.path), [(1, "2024-01"), (7, "2024-02")]
    )


def test_merge_reads_only_affected_partitions(table, rows):
    def sum_values(existing_df, new_df):
        return existing_df.union(new_df).agg(
            F.sum("value").cast("int").alias("value"), F.max("month").alias("month")
        )

    table.merge(rows((10, "2024-02")), sum_values)
    assert_same_rows(table.read(), [(1, "2024-01"), (12, "2024-02")])


def test_append_is_idempotent_per_batch_id(table, rows):
    for batch_id in ("query_a-0", "query_a-0", "query_a-1"):
        table.append(rows((9, "2024-01")), batch_id)
    assert table.read().where("value = 9").count() == 2


def test_failed_write_leaves_table_unchanged(table, rows):
    failing_df = rows((3, "2024-01")).withColumn(
        "value", raise_error(lit("disk full")).cast("int")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace_partitions(failing_df, ["2024-01"], "batch-0")
    assert_same_rows(table.read(), [(1, "2024-01"), (2, "2024-02")])
    assert not table.was_written("batch-0")


@pytest.mark.parametrize("renames", range(5))
def test_interrupted_write_is_rolled_back_or_completed(
    spark, table, rows, monkeypatch, renames
):
    original_rename = files.rename
    completed_renames = []

    def rename_or_fail(*args):
        if len(completed_renames) == renames:
            raise OSError("the job died")
        completed_renames.append(original_rename(*args))

    def reopen_table():
        return Table(spark, table.path, SCHEMA, "month").open()

    with monkeypatch.context() as patch, pytest.raises(OSError, match="the job died"):
        patch.setattr(files, "rename", rename_or_fail)
        reopen_table().replace(rows((3, "2024-01")), "batch-0")
    assert_same_rows(
        reopen_table().read(),
        [(3, "2024-01")] if renames else [(1, "2024-01"), (2, "2024-02")],
    )
    assert table.was_written("batch-0") == bool(renames)


def test_replace_deletes_own_files_and_archives_files_from_other_writers(
    spark, output, table, rows
):
    original_files = set(table.files())
    new_writer = Table(spark, table.path, SCHEMA, "month")
    for value in (2, 3, 4):
        new_writer.replace(rows((value, "2024-03")))
    files_on_disk = {
        str(path.relative_to(output)) for path in Path(output).rglob("*.parquet")
    }
    archived_files = {f"_numbers/replaced/{name}" for name in original_files}
    assert files_on_disk == archived_files | {
        f"numbers/{name}" for name in new_writer.files()
    }
    assert_same_rows(spark.read.parquet(table.path), [(4, "2024-03")])


def test_partial_aggregates_are_compacted_without_rewriting_large_batch(
    spark, output, monkeypatch
):
    monkeypatch.setattr(partials, "MAX_WRITES", 4)
    table = Output(spark, output).table("sums", "id long, total long")
    sums = partials.PartialAggregates(
        table, lambda rows: rows.groupBy("id").agg(F.sum("total").alias("total"))
    )
    sums.add(
        spark.range(5000, numPartitions=1).selectExpr("id", "id AS total"), "large"
    )
    large_batch_files = set(table.files())
    for batch_id in range(7):
        sums.add(spark.range(1).selectExpr("id", "1L AS total"), str(batch_id))
    assert large_batch_files <= set(table.files()) and len(table.files()) <= 4
    assert sums.current().where("id = 0").collect() == [(0, 7)]
