"""Joins that handle skewed keys and inputs of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from closepass.sources.dataset import create_local_dataframe

MAX_BROADCAST_ROWS = 500_000
MAX_PUSHED_VALUES = 500

# Only the most frequent keys are salted. Any key past this limit holds under 1/10,000 of the rows.
_MAX_SALTED_KEYS = 10_000
_MAX_SALTS = 10_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count ``df`` and hint a broadcast join if it is small, otherwise a sort-merge join. Assumes narrow rows."""
    return broadcast(df) if df.count() <= max_rows else df.hint("merge")


def prefilter(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key is not in ``lookup`` ahead of a shuffle, when it is cheap to do so.

    Uses a broadcast semi join on the key hashes. If there are too many to broadcast, ``df`` is returned unfiltered.
    """
    hashes = lookup.select(xxhash64(*keys).alias("_wanted")).distinct()
    if hashes.count() > MAX_BROADCAST_ROWS:
        return df
    return df.join(broadcast(hashes), xxhash64(*keys) == col("_wanted"), "left_semi")


def push_down_filter(df: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    """Return the rows that may match ``lookup`` on ``column``.

    If ``lookup`` has few distinct values, predicate pushdown lets the scan skip files and row groups.
    """
    values = [
        row[0] for row in lookup.select(column).distinct().take(MAX_PUSHED_VALUES + 1)
    ]
    return (
        df.where(col(column).isin(values)) if len(values) <= MAX_PUSHED_VALUES else df
    )


def exclude_known_ids(df: DataFrame, existing: DataFrame, column: str) -> DataFrame:
    """Return the rows whose unique id is not in ``existing``. If there are few new rows, only ids are shuffled."""
    if existing.isEmpty():
        return df
    return df.join(
        broadcast_if_small(df.select(column).join(existing, column, "left_anti")),
        column,
        "left_semi",
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int = 100_000,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, salting the skewed keys of ``left`` to spread them over tasks.

    Only the rows of ``right`` that have a skewed key are replicated; with no skewed keys this is a plain join. The
    keys of ``left`` are counted eagerly, so it should be materialized or cheap to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat the replicated rows of the right side"
        )
    key_hash = xxhash64(*keys)
    skewed_keys = (
        left.groupBy(key_hash.alias("_key"))
        .count()
        .where(col("count") > rows_per_task)
        .orderBy(desc("count"), "_key")
        .take(_MAX_SALTED_KEYS)
    )
    if not skewed_keys:
        return left.join(right, list(keys), how)
    salt_counts = [
        min(-(-count // rows_per_task), _MAX_SALTS) for _, count in skewed_keys
    ]
    salt_lookup = broadcast(
        create_local_dataframe(
            left.sparkSession, _key=[key for key, _ in skewed_keys], _salts=salt_counts
        )
    )
    num_salts = coalesce("_salts", lit(1))

    def with_salt(df, salt):
        joined = df.join(salt_lookup, key_hash == col("_key"), "left")
        return joined.select(*df.columns, salt.alias("_salt"))

    salted_left = with_salt(left, pmod(xxhash64(*left.columns), num_salts))
    replicated_right = with_salt(right, explode(sequence(lit(0), num_salts - 1)))
    return salted_left.join(replicated_right, [*keys, "_salt"], how).drop("_salt")
