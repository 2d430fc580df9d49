"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from functools import cache
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or directory. ``name`` is relative to the listed directory."""

    name: str
    size: int
    modified: int


def glob(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List names in ``folder``, excluding hidden entries that Parquet readers skip. Empty if ``folder`` is missing."""
    return sorted(_list_visible_statuses(spark, folder))


def list_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """Like :func:`list_names`, with sizes and modification times. If ``path`` is a file, list only that file."""
    return sorted(
        FileEntry(name, status.getLen(), status.getModificationTime())
        for name, status in _list_visible_statuses(spark, path).items()
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def set_modification_time(spark: SparkSession, path: str, milliseconds: int) -> None:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.setTimes(hadoop_path, milliseconds, -1)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.rename(hadoop_path, _hadoop_path_class(spark._jvm)(new_path)):
        raise OSError(f"Could not rename {path} to {new_path}")


def remove_temp_path(spark: SparkSession, path: str, at_exit: bool = False) -> None:
    """Delete a file or directory, now or at process exit. Use only on randomly named paths created by this run."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if at_exit:
        file_system.deleteOnExit(hadoop_path)
    else:
        file_system.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _list_visible_statuses(spark: SparkSession, path: str) -> dict:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return {
        name: status
        for status in statuses
        if not (name := status.getPath().getName()).startswith(("_", "."))
    }


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _hadoop_path_class(spark._jvm)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@cache
def _hadoop_path_class(jvm):
    return jvm.org.apache.hadoop.fs.Path
