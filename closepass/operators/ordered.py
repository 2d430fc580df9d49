"""Running aggregates over ordered groups that may be too large for one task.

A plain window sorts each group in a single task. Here a large group is range-partitioned into slices. Each
slice is aggregated, the partial aggregates are accumulated, and the result is prepended to the next slice
as a seed row, so that an ordinary window over the slice continues from the preceding slices::

    by_feed = OrderedGroups.sampled(responses, keys=["feed_id"], order=["fetched_at", "response_id"])
    by_feed.before(responses, previous_status=(nearest, "http_status"), earlier=(F.sum, F.lit(1)))
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    coalesce,
    col,
    desc,
    expr,
    floor,
    from_json,
    last,
    lit,
    log2,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from closepass.functions.columns import ColumnOrName, as_column, evaluate_once
from closepass.session import shuffle_partitions
from closepass.sources.scratch import materialize

MIN_SLICE_ROWS = 10_000
SLICES_PER_PARTITION = 4

# Together these bound the sample collected to choose slice boundaries, regardless of table size.
_MAX_SLICES = 10_000
_SAMPLES_PER_SLICE = 20

# An aggregate function that can merge its own partial results, and its input column.
AggregateSpec = tuple[Callable[[str], Column], ColumnOrName]


def nearest(column: str) -> Column:
    """Return a window aggregate that selects the non-null value nearest to the current row."""
    return last(column, ignorenulls=True)


@dataclass(frozen=True, eq=False)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``. Neither may be null, and the order must have no ties."""

    keys: Sequence[str]
    order: Sequence[str]
    # A row's slice index, non-decreasing in the sort order. None if no group needs to be split.
    slice: Column | None = None
    # Whether a row's group has more than one slice. None if any group may be split.
    in_cut_group: Column | None = None

    @classmethod
    def by_offset(
        cls, keys: Sequence[str], order: Sequence[str], width: int = 2**16
    ) -> "OrderedGroups":
        """Slice by ranges of ``width`` consecutive values of the first sort column, which must be an integer."""
        return cls(keys, order, expr(f"{order[0]} div {width}"))

    @classmethod
    def by_measure(cls, keys: Sequence[str], measure: str) -> "OrderedGroups":
        """Slice distinct positive 32-bit floats into 16 ranges per power of two, each under a million values."""
        return cls(keys, [measure], floor(log2(measure) * 16))

    @classmethod
    def sampled(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Split only the groups that a bounded sample of ``df`` shows to be large.

        The boundaries become literals in the plan, so a retried task slices its rows exactly as before.
        They only affect load balancing, never the results.
        """
        sort_keys_df = df.select(*keys, *order)
        total = sort_keys_df.count()
        target_slices = SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
        num_slices = min(target_slices, total // MIN_SLICE_ROWS, _MAX_SLICES)
        boundary_rows = (
            _sample_slice_boundaries(sort_keys_df, keys, total, num_slices)
            if num_slices > 1
            else []
        )
        if not boundary_rows:
            return cls(keys, order)

        schema = f"array<{sort_keys_df.schema.simpleString()}>"
        boundaries = sort_array(
            from_json(
                lit(f"[{','.join(row['json'] for row in boundary_rows)}]"), schema
            )
        )
        slice_index = _slice_index(
            boundaries, len(boundary_rows), struct(*keys, *order)
        )
        in_split_group = _group_hash(keys).isin(
            {row["group_hash"] for row in boundary_rows}
        )
        return cls(
            keys, order, when(in_split_group, slice_index).otherwise(0), in_split_group
        )

    def before(self, df: DataFrame, **aggregates: AggregateSpec) -> DataFrame:
        """Add each aggregate over the preceding rows of the group; null for its first row."""
        return self._scan(df, aggregates, asc)

    def after(self, df: DataFrame, **aggregates: AggregateSpec) -> DataFrame:
        """Add each aggregate over the following rows of the group; null for its last row."""
        return self._scan(df, aggregates, desc)

    def mark_changes(self, df: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Add ``changed``: whether a row is first in its group or differs from the previous row in ``fields``.

        Null equals null and NaN equals NaN.
        """
        values = struct(*fields)
        with_previous = self.before(df, _previous=(nearest, values))
        return with_previous.withColumn(
            "changed", ~values.eqNullSafe(col("_previous"))
        ).drop("_previous")

    def number_runs(self, df: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Add ``changed`` and ``run``, which numbers each group's consecutive runs of equal ``fields`` from 1."""
        if self.in_cut_group is not None:
            # Unsplit groups need only one shuffle for both scans, so only split groups take the sliced path.
            unsplit = OrderedGroups(self.keys, self.order)
            split = OrderedGroups(self.keys, self.order, self.slice)
            numbered = unsplit.number_runs(df.where(~self.in_cut_group), fields)
            return numbered.unionByName(
                split.number_runs(df.where(self.in_cut_group), fields)
            )
        marked = self.mark_changes(df, fields)
        if self.slice is not None:
            marked = materialize(marked)
        increment = col("changed").cast("bigint")
        counted = self.before(marked, run=(F.sum, increment))
        return counted.withColumn("run", coalesce("run", lit(0)) + increment)

    def _scan(
        self,
        df: DataFrame,
        aggregates: dict[str, AggregateSpec],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        def accumulate(source, partition_cols, order):
            window = (
                Window.partitionBy(*partition_cols)
                .orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return source.withColumns(
                {
                    name: agg_fn(name).over(window)
                    for name, (agg_fn, _) in aggregates.items()
                }
            )

        order = [direction(column) for column in self.order]
        df = df.withColumns(
            {name: as_column(value) for name, (_, value) in aggregates.items()}
        )
        if self.slice is None:
            return accumulate(df, self.keys, order)

        df = df.withColumn("_slice", evaluate_once(self.slice))
        partial_aggs = (
            (df if self.in_cut_group is None else df.where(self.in_cut_group))
            .groupBy(*self.keys, "_slice")
            .agg(
                *(
                    self._summary(name, agg_fn, direction).alias(name)
                    for name, (agg_fn, _) in aggregates.items()
                )
            )
        )
        # One row per slice, so this window is small even if there are no keys.
        seeds = accumulate(partial_aggs, self.keys, [direction("_slice")]).withColumn(
            "_seed", lit(True)
        )
        seeded = df.withColumn("_seed", lit(False)).unionByName(
            seeds, allowMissingColumns=True
        )
        scanned = accumulate(seeded, [*self.keys, "_slice"], [desc("_seed"), *order])
        return scanned.where(~col("_seed")).drop("_slice", "_seed")

    def _summary(
        self,
        name: str,
        agg_fn: Callable[[str], Column],
        direction: Callable[[str], Column],
    ) -> Column:
        """Return the partial aggregate for a whole slice, independent of input row order."""
        if agg_fn is not nearest:
            return agg_fn(name)
        last_by = max_by if direction is asc else min_by
        return last_by(name, when(col(name).isNotNull(), struct(*self.order)))


def _sample_slice_boundaries(
    sort_keys_df: DataFrame, keys: Sequence[str], total: int, num_slices: int
) -> list[Row]:
    """Return evenly spaced boundary rows for each group that is larger than one slice."""
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / total)
    stride = max(1, round(total * fraction / num_slices))
    sample = sort_keys_df.sample(fraction, seed=0).select(
        "*", _group_hash(keys).alias("group_hash"), to_json(struct("*")).alias("json")
    )
    groups = groupby(sorted(sample.collect()), key=lambda row: row[: len(keys)])
    return [row for _, group in groups for row in list(group)[stride::stride]]


def _group_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


def _slice_index(boundaries: Column, count: int, sort_key: Column) -> Column:
    """Return how many of the ``count`` sorted boundaries are at or before ``sort_key``, using binary search."""

    def advance(index, step):
        return when(
            try_element_at(boundaries, index + step) <= sort_key, index + step
        ).otherwise(index)

    return aggregate(
        lit([2**power for power in reversed(range(count.bit_length()))]),
        lit(0),
        advance,
    )
