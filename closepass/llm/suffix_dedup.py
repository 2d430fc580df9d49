"""Remove byte strings that also occur in a document with a smaller id, using a partitioned suffix array.

A *window* is the first ``min_bytes`` bytes of a suffix. Its *anchor* is its minimizer: the substring of about half
its length with the smallest hash. Equal windows have the same anchor at the same offset, and adjacent windows usually
share an anchor, so one small record represents a *run* of about a dozen suffixes.

1. Shuffle the runs by anchor. A run with a unique anchor contains no duplicates and is dropped.
2. Attach the bytes to the remaining runs and shuffle again. Suffixes with the same anchor at the same offset are
   sorted by :mod:`suffix_sort`. Among those that tie, all but the ones in the earliest document are duplicates.
3. Merge each document's duplicates into spans and remove them.

Three measures limit bucket skew. Each task resolves duplicates among its own documents before the shuffle, and each
bucket resolves duplicates across tasks as they arrive. In self-repeating text, a run becomes a *back-reference* that
reuses the result of an identical earlier run. A phrase that is very common in varying contexts is partitioned by
window instead of by anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    length,
    sort_array,
    struct,
    when,
)

from closepass.llm import parcels
from closepass.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
    flatten_bytes,
    sizes_to_offsets,
    slice_by_size,
    find_runs,
    mix64,
    expand_counts,
    stable_argsort,
)
from closepass.llm.corpus import (
    PACKED_SHUFFLE_CONF,
    join_doc_results,
    bucket_count,
    group_by_bucket,
    let,
    save_step,
    select_texts,
)
from closepass.llm.suffix_sort import HASH_BASES, powers, sort_suffixes
from closepass.session import using_settings

_BYTES_AT_ONCE = 4 * 2**20
_WINDOWS_PER_BATCH = 2**16
_SNIPPETS_PER_SENDING = 2**16
_SNIPPETS_PER_BUCKET = 2**17
_SNIPPETS_HELD = 2 * _SNIPPETS_PER_BUCKET
_SNIPPETS_PER_SORT = 2**11
_RUNS_PER_BUCKET = 2**19
_MAX_COMMON_ANCHORS = 100_000
_MAX_BACKREF_DISTANCE = 2**24 - 1

_ROW_KEY = ("doc_id", "version")

# A run is ``windows`` consecutive windows beginning at ``start``; ``lead`` is the anchor's offset in the first one.
_RUN_FIELDS = [("doc_id", "i8"), ("start", "i4"), ("windows", "u1"), ("lead", "u1")]
_RUN_DTYPE = np.dtype([*parcels.KEY_FIELDS, *_RUN_FIELDS])


@dataclass(frozen=True)
class _WindowLayout:
    window: int

    @property
    def anchor(self) -> int:
        return max(self.window // 2, self.window - 254)

    @property
    def max_lead(self) -> int:
        return self.window - self.anchor

    @property
    def context(self) -> int:
        return self.max_lead + self.window

    @property
    def snippet(self) -> np.dtype:
        """The dtype of a snippet: a run with its bytes, aligned on the anchor.

        A resolved (``settled``) snippet needs no bytes: either all its windows are duplicates, or it is a
        back-reference to the run that starts ``echo`` bytes earlier.
        """
        state_fields = [("version", "i4"), ("settled", "?"), ("echo", "i4")]
        return np.dtype([*_RUN_FIELDS, *state_fields, ("bytes", "u1", self.context)])


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 50, common_anchor_runs: int = 20_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for every row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` bytes that also occurs in a document
    with a smaller id. Substrings are matched against the original input and never cross document boundaries. Spans
    are maximal and sorted, with a ``start`` and an exclusive ``end``; they may split a multibyte character.

    Null text is treated as empty. Rows with the same id are not matched against each other, and each is deduplicated
    independently. Rows with a null id are excluded from matching. An anchor with more than ``common_anchor_runs``
    runs is treated as common; this threshold affects performance, not the result.
    """
    if min_bytes < 2:
        raise ValueError("A repeated string must have at least 2 bytes")
    spark = docs.sparkSession
    layout = _WindowLayout(min_bytes)
    texts = select_texts(docs).withColumn("text", col("text").cast("binary"))
    texts_with_id = texts.where("doc_id IS NOT NULL")
    with using_settings(spark, PACKED_SHUFFLE_CONF):
        shared_runs = save_step(_find_shared_runs(texts_with_id, layout))
    common_tags = _find_common_anchors(shared_runs, common_anchor_runs)
    buckets = bucket_count(spark, shared_runs.count(), _SNIPPETS_PER_BUCKET)

    def pack_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _BYTES_AT_ONCE):
            for snippets in _extract_snippets(batch, layout):
                yield _resolve_and_pack(snippets, layout, common_tags, buckets)

    def find_duplicates(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        incoming = (
            parcels.unpack(batch, layout.snippet)
            for batch in split_batches_by_bytes(bucket, _BYTES_AT_ONCE, "parcel")
        )
        for snippets in _iter_snippet_batches(incoming, layout, common_tags):
            yield from _compute_match_results(
                snippets, layout, common_tags
            ).to_batches()

    packed = _with_runs(texts_with_id, shared_runs).mapInArrow(
        pack_snippets, parcels.PACKED_SCHEMA
    )
    matches = save_step(
        group_by_bucket(packed).applyInArrow(
            find_duplicates, "doc_id long, version int, verdict long"
        )
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary"
    return _with_match_results(texts, matches).mapInArrow(
        partial(_remove_spans, min_bytes), schema
    )


def _row_version() -> Column:
    """Return a text hash that distinguishes rows with the same id. It is never 0."""
    return F.hash("text").bitwiseOR(1)


def _with_runs(texts: DataFrame, shared_runs: DataFrame) -> DataFrame:
    """Inner-join texts to their shared ``runs``, in a deterministic order so that a retried task emits the same output.

    A row with a unique id gets ``version`` 0, which adds nothing to the packed size.
    """
    runs_by_doc = shared_runs.groupBy("doc_id").agg(
        sort_array(collect_list("run")).alias("runs")
    )
    n_neighbours = (
        F.count("*").over(
            Window.partitionBy("doc_id").orderBy("version").rowsBetween(-1, 1)
        )
        - 1
    )
    return (
        texts.join(runs_by_doc.hint("shuffle_hash"), "doc_id")
        .withColumn("version", _row_version())
        .withColumn("version", when(n_neighbours > 0, col("version")).otherwise(0))
    )


def _with_match_results(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """Return every text with the match results for its row version in a ``verdicts`` column."""
    has_unique_id = col("version") == 0
    matches_by_doc = matches.groupBy("doc_id").agg(
        collect_list(when(has_unique_id, col("verdict"))).alias("sole"),
        collect_list(when(~has_unique_id, struct("version", "verdict"))).alias(
            "versioned"
        ),
    )
    version_matches = let(
        _row_version(),
        lambda version: F.filter("versioned", lambda x: x.version == version)[
            "verdict"
        ],
    )
    row_matches = when(F.size("versioned") > 0, version_matches).otherwise(col("sole"))
    return join_doc_results(texts, matches_by_doc).select(
        "doc_id", "text", row_matches.alias("verdicts")
    )


def _find_shared_runs(texts: DataFrame, layout: _WindowLayout) -> DataFrame:
    """Return the runs whose anchor may also occur in another document. ``tag`` is set only if the anchor is a hot key.

    Each ``run`` is bit-packed into one long: its start, then one byte each for its window count and its lead.
    """
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    buckets = bucket_count(
        texts.sparkSession, 2 * total_bytes // (layout.max_lead + 2), _RUNS_PER_BUCKET
    )

    def pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return parcels.pack_by_key(
            (chunk for batch in batches for chunk in _anchored_runs(batch, layout)),
            buckets,
        )

    def filter_shared_runs(bucket: pa.Table) -> pa.Table:
        runs = parcels.filter_duplicate_keys(parcels.unpack(bucket, _RUN_DTYPE))
        starts, sizes = find_runs(runs["tag"])
        in_multiple_docs = np.minimum.reduceat(
            runs["doc_id"], starts
        ) < np.maximum.reduceat(runs["doc_id"], starts)
        is_hot = parcels.has_hot_key(runs)
        doc_id, start, windows, lead = (
            runs[name].astype(np.int64) for name, _ in _RUN_FIELDS
        )
        tags = pa.array(runs["tag"].astype(np.int64), mask=~is_hot)
        table = pa.table(
            {"doc_id": doc_id, "run": start << 16 | windows << 8 | lead, "tag": tags}
        )
        return table.filter(is_hot | np.repeat(in_multiple_docs, sizes)).sort_by(
            "doc_id"
        )

    packed = texts.mapInArrow(pack_runs, parcels.PACKED_SCHEMA)
    return group_by_bucket(packed).applyInArrow(
        filter_shared_runs, "doc_id long, run long, tag long"
    )


def _find_common_anchors(shared_runs: DataFrame, min_runs: int) -> np.ndarray:
    """Return the tags of the most common anchors. Any anchor cut off by the limit has under 1/100,000 of all runs."""
    counts = (
        shared_runs.where("tag IS NOT NULL")
        .groupBy("tag")
        .count()
        .where(col("count") > min_runs)
    )
    return np.array(
        [row.tag for row in counts.orderBy(desc("count")).take(_MAX_COMMON_ANCHORS)],
        np.uint32,
    )


def _anchored_runs(
    batch: pa.RecordBatch, layout: _WindowLayout
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield anchor hashes and their runs, which cover every window of the batch's texts exactly once."""
    data, bounds = flatten_bytes(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    chunk_size = _WINDOWS_PER_BATCH + layout.window - 1
    base_powers = powers(HASH_BASES[0], chunk_size)
    inv_powers = powers(pow(HASH_BASES[0], -1, 2**64), chunk_size) * np.uint64(
        HASH_BASES[1]
    )
    positions = np.arange(chunk_size, dtype=np.uint64)
    for offset in range(0, len(data) - layout.window + 1, _WINDOWS_PER_BATCH):
        chunk = data[offset : offset + chunk_size]
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * base_powers[: len(chunk)], out=sums[1:])
        hashes = (sums[layout.anchor :] - sums[: -layout.anchor]) * inv_powers[
            : len(sums) - layout.anchor
        ]
        minimizers = _sliding_minimum(
            hashes & np.uint64(2**64 - 2**32) | positions[: len(hashes)],
            layout.max_lead + 1,
        )
        run_starts, counts = find_runs(minimizers)
        anchors = (minimizers[run_starts] & 0xFFFFFFFF).view(np.int64)

        rows = bounds.searchsorted(offset + anchors, side="right") - 1
        starts = np.maximum(offset + run_starts, bounds[rows])
        counts = (
            np.minimum(
                offset + run_starts + counts, bounds[rows + 1] - layout.window + 1
            )
            - starts
        )
        runs = np.zeros(len(rows), _RUN_DTYPE)
        runs["doc_id"], runs["start"] = doc_ids[rows], starts - bounds[rows]
        runs["windows"], runs["lead"] = counts, offset + anchors - starts
        in_bounds = np.flatnonzero(counts > 0)
        yield mix64(hashes[anchors[in_bounds]]), runs.take(in_bounds)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_snippets(
    batch: pa.RecordBatch, layout: _WindowLayout
) -> Iterator[np.ndarray]:
    """Yield the batch's ``runs`` with their window bytes. The zero padding adds nothing to the packed size."""
    data, bounds = flatten_bytes(batch["text"])
    contexts = sliding_window_view(
        np.pad(data, (layout.max_lead, layout.context)), layout.context
    )
    all_rows = batch["runs"].value_parent_indices().to_numpy()
    all_runs = batch["runs"].flatten().to_numpy()
    leads, counts, columns = np.ogrid[
        : layout.max_lead + 1, : layout.max_lead + 2, -layout.max_lead : layout.window
    ]
    window_masks = (
        (columns >= -leads) & (columns < counts - leads + layout.window - 1)
    ).view(np.uint8)
    for offset in range(0, len(all_rows), _SNIPPETS_PER_SENDING):
        rows = all_rows[offset : offset + _SNIPPETS_PER_SENDING]
        packed = all_runs[offset : offset + len(rows)]
        start = packed >> 16
        windows = packed >> 8 & 0xFF
        lead = packed & 0xFF
        # Rows that share an id receive each other's runs. Those in bounds are evaluated against this row's bytes.
        in_bounds = np.flatnonzero(
            bounds[rows] + start + windows - 1 + layout.window <= bounds[rows + 1]
        )
        snippets = np.zeros(len(in_bounds), layout.snippet)
        for name in _ROW_KEY:
            snippets[name] = batch[name].to_numpy()[rows[in_bounds]]
        snippets["start"], snippets["windows"], snippets["lead"] = (
            start[in_bounds],
            windows[in_bounds],
            lead[in_bounds],
        )
        snippets["bytes"] = contexts[(bounds[rows] + start + lead)[in_bounds]]
        snippets["bytes"] *= window_masks[lead[in_bounds], windows[in_bounds]]
        yield snippets


def _resolve_and_pack(
    snippets: np.ndarray, layout: _WindowLayout, common_tags: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Resolve local duplicates, then pack snippets into buckets by anchor, or by window for common anchors.

    Snippets resolved here can go to any bucket.
    """
    anchor_keys = _anchor_keys(snippets, layout)
    _mark_backrefs(snippets, _hot_key_indexes(anchor_keys))
    should_split = (
        np.isin(anchor_keys.astype(np.uint32), common_tags) & ~snippets["settled"]
    )
    if should_split.any():
        parents, offsets = expand_counts(np.where(should_split, snippets["windows"], 1))
        snippets = snippets.take(parents)
        snippets["start"] += offsets
        snippets["lead"] -= offsets.astype(np.uint8)
        snippets["windows"][should_split[parents]] = 1

    keys = _group_keys(snippets, layout, common_tags)
    _resolve_hot_keys(snippets, keys, layout)
    resolved = np.flatnonzero(snippets["settled"])
    bucket_ids = parcels.assign_buckets(keys, buckets)
    snippets["bytes"][resolved] = 0
    bucket_ids[resolved] = (bucket_ids[resolved] + resolved) % buckets
    return parcels.pack(snippets, bucket_ids)


def _iter_snippet_batches(
    incoming: Iterator[np.ndarray], layout: _WindowLayout, common_tags: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a bucket's snippets in independent batches, flushing the resolved ones whenever the buffer fills.

    The earliest document's window is never resolved, so it is still buffered when a later duplicate arrives.
    """
    buffer, count, limit = [], 0, _SNIPPETS_HELD
    for snippets in incoming:
        buffer.append(snippets.view(np.uint8))
        count += len(snippets)
        if count > limit:
            pending = np.concatenate(buffer).view(layout.snippet)
            _resolve_hot_keys(
                pending, _group_keys(pending, layout, common_tags), layout
            )
            yield pending[pending["settled"]]
            pending = pending[~pending["settled"]]
            buffer = [pending.view(np.uint8)]
            count = len(pending)
            limit = max(limit, 2 * len(pending))
    yield np.concatenate(buffer).view(layout.snippet)


def _resolve_hot_keys(
    snippets: np.ndarray, keys: np.ndarray, layout: _WindowLayout
) -> None:
    """Mark a hot-key snippet as resolved if each of its windows also occurs in a snippet with a smaller ``doc_id``."""
    hot_indexes = _hot_key_indexes(keys)
    hot_indexes = hot_indexes[~snippets["settled"][hot_indexes]]
    parents, _, counts = _find_repeated_ranges(
        snippets.take(hot_indexes), keys[hot_indexes], layout
    )
    snippets["settled"][
        hot_indexes[parents[counts == snippets["windows"][hot_indexes[parents]]]]
    ] = True


def _hot_key_indexes(keys: np.ndarray) -> np.ndarray:
    order = keys.argsort()
    _, sizes = find_runs(keys[order])
    return np.sort(order[np.repeat(sizes > parcels.HOT_KEY_THRESHOLD, sizes)])


def _mark_backrefs(snippets: np.ndarray, indexes: np.ndarray) -> None:
    """Mark snippets at ``indexes`` as back-references if they equal an earlier one in their document, ignoring start."""
    candidates = snippets.take(indexes)
    starts = snippets["start"][indexes]
    candidates["start"] = 0
    _, first_indexes, group_ids = np.unique(
        candidates.view(f"V{candidates.itemsize}"),
        return_index=True,
        return_inverse=True,
    )
    distances = starts - starts[first_indexes[group_ids]]
    is_backref = (distances > 0) & (distances <= _MAX_BACKREF_DISTANCE)
    snippets["settled"][indexes[is_backref]], snippets["echo"][indexes[is_backref]] = (
        True,
        distances[is_backref],
    )


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each row of bytes the same way :func:`_anchored_runs` hashes an anchor."""
    return mix64(
        np.einsum(
            "ij,j->i",
            rows,
            powers(HASH_BASES[0], rows.shape[1]) * np.uint64(HASH_BASES[1]),
        )
    )


def _anchor_keys(snippets: np.ndarray, layout: _WindowLayout) -> np.ndarray:
    return _hash_rows(snippets["bytes"][:, layout.max_lead : layout.window])


def _group_keys(
    snippets: np.ndarray, layout: _WindowLayout, common_tags: np.ndarray
) -> np.ndarray:
    """Return each snippet's grouping key: the hash of its anchor or, for a common anchor, of its single window."""
    keys = _anchor_keys(snippets, layout)
    common_indexes = np.flatnonzero(np.isin(keys.astype(np.uint32), common_tags))
    windows = sliding_window_view(snippets["bytes"], layout.window, axis=1)
    keys[common_indexes] = _hash_rows(
        windows[common_indexes, layout.max_lead - snippets["lead"][common_indexes]]
    )
    return keys


def _find_repeated_ranges(
    snippets: np.ndarray, keys: np.ndarray, layout: _WindowLayout
) -> np.ndarray:
    """Return the snippet index, start and window count of each range of windows duplicated from a smaller ``doc_id``.

    Only a few groups are sorted at a time, so that their hashes stay in the CPU cache.
    """
    order = keys.argsort()
    group_starts, sizes = find_runs(keys[order])
    ranges = [np.empty((3, 0), np.int64)]
    for group_slice in slice_by_size(sizes, _SNIPPETS_PER_SORT):
        members = order[group_starts[group_slice.start] :][: sizes[group_slice].sum()]
        duplicates = _find_repeated_suffixes(
            snippets.take(members), sizes[group_slice], layout
        )
        range_starts, counts = find_runs(
            duplicates - np.arange(len(duplicates)) + duplicates // layout.context
        )
        parents, columns = np.divmod(duplicates[range_starts], layout.context)
        parents = members[parents]
        starts = (
            columns
            - layout.max_lead
            + snippets["lead"][parents]
            + snippets["start"][parents]
        )
        ranges.append(np.stack([parents, starts, counts]))
    return np.concatenate(ranges, axis=1)


def _find_repeated_suffixes(
    snippets: np.ndarray, group_sizes: np.ndarray, layout: _WindowLayout
) -> np.ndarray:
    """Return the offsets, in the flattened snippet bytes, of suffixes that tie with one from a smaller ``doc_id``.

    ``snippets`` must be arranged in consecutive groups of ``group_sizes``.
    """
    parents, offsets = expand_counts(snippets["windows"])
    columns = (layout.max_lead - snippets["lead"].astype(np.int64))[parents] + offsets
    group_ids = (expand_counts(group_sizes)[0] * (layout.max_lead + 1))[
        parents
    ] + columns
    order = stable_argsort(group_ids)
    _, sizes = find_runs(group_ids[order])
    starts = (parents * layout.context + columns)[order[np.repeat(sizes > 1, sizes)]]
    suffixes, ties = sort_suffixes(
        snippets["bytes"].ravel(), starts, sizes[sizes > 1], layout.window
    )

    doc_ids = snippets["doc_id"].copy()[suffixes // layout.context]
    tie_groups = np.cumsum(~ties)
    min_doc_ids = np.full(len(suffixes) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, tie_groups, doc_ids)
    return np.sort(suffixes[doc_ids > min_doc_ids[tie_groups]])


def _compute_match_results(
    snippets: np.ndarray, layout: _WindowLayout, common_tags: np.ndarray
) -> pa.Table:
    """Return a bucket's duplicate ranges and back-references.

    Each ``verdict`` is bit-packed into one long: the start, three bytes of back-reference distance and one byte of
    window count.
    """
    resolved, unresolved = (
        snippets.take(np.flatnonzero(snippets["settled"] == state))
        for state in (True, False)
    )
    parents, starts, counts = _find_repeated_ranges(
        unresolved, _group_keys(unresolved, layout, common_tags), layout
    )
    start, distance, windows = (
        resolved[name].astype(np.int64) for name in ("start", "echo", "windows")
    )
    row_keys = {
        name: np.concatenate([resolved[name], unresolved[name][parents]])
        for name in _ROW_KEY
    }
    matches = np.concatenate(
        [start << 32 | distance << 8 | windows, starts << 32 | counts]
    )
    return pa.table(row_keys | {"verdict": matches}).sort_by("doc_id")


def _remove_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _BYTES_AT_ONCE):
        data, bounds = flatten_bytes(batch["text"])
        first_starts, last_starts = _find_repeated_windows(
            batch["verdicts"], bounds, window
        )
        # Leave a one-byte gap between texts so that spans from adjacent rows do not merge.
        rows = bounds.searchsorted(first_starts, side="right") - 1
        starts, ends = _merge_ranges(first_starts + rows, last_starts + window + rows)
        rows = (bounds + np.arange(len(bounds))).searchsorted(starts, side="right") - 1
        starts, ends = starts - rows, ends - rows

        span_bounds = rows.searchsorted(np.arange(len(bounds)))
        relative_offsets = [
            (offsets - bounds[rows]).astype(np.int32) for offsets in (starts, ends)
        ]
        spans = pa.StructArray.from_arrays(relative_offsets, ["start", "end"])
        kept_bytes = data[~_coverage_mask(starts, ends, len(data))]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(bounds),
                "removed": pa.ListArray.from_arrays(
                    span_bounds.astype(np.int32), spans
                ),
                "kept": to_binary_array(
                    kept_bytes, bounds - sizes_to_offsets(ends - starts)[span_bounds]
                ),
            }
        )


def _find_repeated_windows(
    matches: pa.ListArray, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets, in the concatenated texts, of the first and last window of each duplicate range."""
    rows = matches.value_parent_indices().to_numpy()
    packed = matches.flatten().to_numpy()
    match_starts = bounds[rows] + (packed >> 32)
    distances = packed >> 8 & _MAX_BACKREF_DISTANCE
    counts = packed & 0xFF
    in_bounds = match_starts + counts - 1 + window <= bounds[rows + 1]
    direct = np.flatnonzero(in_bounds & (distances == 0))
    backrefs = np.flatnonzero(in_bounds & (distances > 0))
    starts, ends = _merge_ranges(
        match_starts[direct], match_starts[direct] + counts[direct]
    )

    parents, offsets = expand_counts(counts[backrefs])
    positions = match_starts[backrefs[parents]] + offsets
    backref_matches = positions[
        _coverage_mask(starts, ends, bounds[-1])[
            positions - distances[backrefs[parents]]
        ]
    ]
    return np.concatenate([starts, backref_matches]), np.concatenate(
        [ends - 1, backref_matches]
    )


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))
