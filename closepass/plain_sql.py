"""Reference implementations of the jobs as plain DuckDB queries.

A job's ``NAME.sql`` is stored next to its code and defines the expected result as simply as possible, without
regard for scale. It shares no logic with the job, and the tests compare the two.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_DEFINITIONS = (
    "operators/current_approaches.sql",
    "formats/feed_listings.sql",
    "formats/message_records.sql",
)


def plain_sql(job: Callable) -> str | None:
    """Return a job's reference query over views named after the input tables, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not path.exists():
        return None
    shared_ctes = ",\n".join(
        (_PACKAGE / name).read_text(encoding="utf-8").strip()
        for name in _SHARED_DEFINITIONS
    )
    return f"WITH\n{shared_ctes}\nSELECT * FROM (\n{path.read_text(encoding='utf-8')})"
