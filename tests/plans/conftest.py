import pytest

from closepass.jobs import JOBS
from tests.compare import assert_same_rows


@pytest.fixture
def expect(spark, data):
    """Return a helper that runs a job on the given tables and asserts that it produces exactly the given rows."""
    return lambda job, rows, **tables: assert_same_rows(
        JOBS[job](spark, data(**tables)), rows
    )
