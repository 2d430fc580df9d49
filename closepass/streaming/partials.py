"""Tables of partial aggregates that each micro-batch appends to."""

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from closepass.sources.tables import Table

# Once a table holds this many writes, the next write compacts the small ones.
MAX_WRITES = 16


@dataclass(frozen=True)
class PartialAggregates:
    """A ``table`` that may hold several rows per key. ``collapse`` reduces any set of rows to one per key.

    A write is compacted only once the smaller writes add up to at least its size. The cost of a batch is therefore
    roughly proportional to its size, and each row is rewritten a logarithmic number of times.
    """

    table: Table
    collapse: Callable[[DataFrame], DataFrame]

    def add(self, df: DataFrame, batch: str) -> None:
        if files_to_compact := self._small_writes():
            df = df.unionByName(self.table.read_files(files_to_compact))
        self.table.write(
            self.table.arranged(self.collapse(df)), files_to_compact, batch
        )

    def current(self) -> DataFrame:
        return self.collapse(self.table.read())

    def _small_writes(self) -> list[str]:
        file_sizes_by_write = defaultdict(dict)
        for name, size in self.table.files().items():
            # Spark file names contain the task number followed by the UUID of the write.
            file_sizes_by_write[re.search(r"part-\d+-(.{36})", name)[1]][name] = size
        if len(file_sizes_by_write) < MAX_WRITES:
            return []
        writes = sorted(
            file_sizes_by_write.values(),
            key=lambda file_sizes: sum(file_sizes.values()),
        )
        write_sizes = [sum(file_sizes.values()) for file_sizes in writes]
        while write_sizes and write_sizes[-1] > sum(write_sizes[:-1]):
            write_sizes.pop()
        return [
            name for file_sizes in writes[: len(write_sizes)] for name in file_sizes
        ]
