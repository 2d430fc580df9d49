import os
from pathlib import Path

import pytest

from closepass.session import build_session
from tests import awkward, builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "closepass tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(spark_dir / "shared"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.crossJoin.enabled": "false",
            # This zone's DST transition on 2024-03-10 exposes any job that depends on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic dataset of about 13,000 stored rows."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir():
    """Return the path to a dataset ten times the size of `sample_dir`, for testing models and estimates."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return the path to a small edge-case dataset with many ties, nulls and malformed values."""
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return builders.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def large_or_awkward_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def data(tmp_path):
    """Provide a function that appends rows to temporary tables, one file per call, and returns the data directory."""
    return lambda **tables: builders.write_tables(tmp_path / "data", **tables)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
