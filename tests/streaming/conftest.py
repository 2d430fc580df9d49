import pytest
from pyspark.errors import StreamingQueryException

from closepass.sources.tables import Table


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that fails a streaming job after its nth output table write, before the checkpoint commit."""

    def run_until_crash(job, after_writes=1):
        original_write, written_batches = Table.write, []

        def write_then_fail(table, rows, replaced, batch="", *args):
            original_write(table, rows, replaced, batch, *args)
            written_batches.extend(
                [batch] if "/checkpoints/" not in table.path and batch else []
            )
            if len(written_batches) == after_writes:
                raise RuntimeError("the job died")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="the job died"
        ):
            patch.setattr(Table, "write", write_then_fail)
            job()

    return run_until_crash
