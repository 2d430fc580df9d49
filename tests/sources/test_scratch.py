from pathlib import Path
from unittest.mock import Mock

import pytest

from closepass.session import using_settings
from closepass.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_root,
)


def session_without_shared_folder(master):
    return Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext": Mock(master=master, getCheckpointDir=lambda: None),
        }
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_removes_only_its_own_directories(spark):
    outer_dir = create_scratch_folder(spark)
    with scratch_scope(spark):
        scoped_dir = create_scratch_folder(spark)
        assert Path(scoped_dir).is_dir()
    assert Path(outer_dir).is_dir() and not Path(scoped_dir).exists()


@pytest.mark.parametrize(
    "master",
    ["yarn", "spark://cluster.example.invalid:7077", "local-cluster[2,1,1024]"],
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        get_shared_root(session_without_shared_folder(master))


def test_local_mode_does_not_require_checkpoint_dir():
    assert Path(get_shared_root(session_without_shared_folder("local[2]"))).is_dir()


def test_settings_are_restored_on_context_exit(spark):
    with using_settings(
        spark, {"spark.sql.shuffle.partitions": "9", "closepass.example": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "9"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    assert spark.conf.get("closepass.example", None) is None
