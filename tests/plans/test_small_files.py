import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from closepass.plans.maintenance.small_files import merge_small_files
from tests.compare import assert_same_rows, to_tuples


def add_files(directory, *row_counts):
    directory.mkdir(parents=True, exist_ok=True)
    for row_count in row_counts:
        pq.write_table(
            pa.table({"value": range(row_count)}),
            directory / f"{len(list(directory.iterdir()))}-{row_count}.parquet",
        )


def test_rewrites_only_partitions_with_too_many_or_oversized_files(spark, tmp_path):
    table_dir = tmp_path / "table"
    add_files(table_dir / "month=2024-01", 4, 4, 4, 4)
    add_files(table_dir / "month=2024-02", 20, 1)
    add_files(table_dir / "month=unknown", 21)
    (table_dir / "month=2024-01/_notes.txt").write_text("not the table's own")
    original_rows = to_tuples(spark.read.parquet(str(table_dir)))
    february_files = set(table_dir.glob("month=2024-02/*"))

    report_df = merge_small_files(spark, str(table_dir), rows_per_file=10)
    assert_same_rows(
        report_df, [("2024-01", 16, 4, 2), ("2024-02", 21, 2, 2), ("unknown", 21, 1, 3)]
    )
    assert_same_rows(spark.read.parquet(str(table_dir)), original_rows)
    assert (
        set(table_dir.glob("month=2024-02/*")) == february_files
        and (table_dir / "month=2024-01/_notes.txt").exists()
    )

    compacted_paths = set(table_dir.rglob("*"))
    merge_small_files(spark, str(table_dir), rows_per_file=10)
    assert set(table_dir.rglob("*")) == compacted_paths
    add_files(table_dir / "month=2024-01", 1)
    assert ("2024-01", 17, 3, 2) in to_tuples(
        merge_small_files(spark, str(table_dir), rows_per_file=10)
    )


def test_compacting_unpartitioned_table_merges_schemas(spark, tmp_path):
    add_files(tmp_path / "table", 1)
    pq.write_table(
        pa.table({"value": [7], "note": ["new"]}), tmp_path / "table/newer.parquet"
    )
    assert to_tuples(merge_small_files(spark, str(tmp_path / "table"))) == [
        ("", 2, 2, 1)
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "table")), [(0, None), (7, "new")]
    )


def test_missing_table_raises_file_not_found(spark, output):
    with pytest.raises(FileNotFoundError):
        merge_small_files(spark, output)
