"""Mix corpus sources to target weights by sampling blocks.

Each source's words are concatenated and packed into fixed-length blocks. Every output shard samples its per-source
block counts from a multinomial distribution. A source's n-th slot overall is mapped to a block through a per-epoch
pseudorandom permutation of its block numbers, and slots are joined to blocks on that number. The plan holds only
numeric metadata; the texts are read again only to extract the sampled spans.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from closepass.llm.arrays import (
    split_batches_by_bytes,
    mix64,
    expand_counts,
    word_bounds,
)
from closepass.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_doc_id,
    save_step,
    text_or_empty,
)
from closepass.operators.ordered import OrderedGroups
from closepass.session import shuffle_partitions

Weights = Mapping[str | None, float]

# Per-source totals are collected to the driver and broadcast, so the number of sources is limited.
MAX_SOURCES = 100_000

# Number of shards that share one quota per source and are sampled by a single task.
_SHARDS_PER_DRAW = 16
_FEISTEL_ROUNDS = 4
_BYTES_AT_ONCE = 4 * 2**20


@dataclass(frozen=True)
class Mixture:
    """A mixture plan. Sources are identified by ``source_no``, and word offsets are 0-based within each document."""

    # source, source_no, source_size, target
    sources: DataFrame
    # doc_id, source_no, size
    documents: DataFrame
    # shard, slot, epoch, source_no, block, doc_id, first_word, n_words, block_offset
    pieces: DataFrame


def cyclic_weights(
    sources: Sequence[str | None], weights: Sequence[float] = (1, 2, 3)
) -> Weights:
    return dict(zip(sources, cycle(weights)))


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights] = cyclic_weights,
    total_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 128,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``total_share`` of all words, allocated across ``source`` values by weight.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the sources in code point
    order. Null is a separate source and sorts last; sources without a weight are excluded. Each source is capped at
    ``max_epochs`` epochs, and any shortfall is redistributed among the others. Each source's word count in the
    mixture is within half a block of its target. The result is deterministic regardless of input partitioning.

    Null or empty texts have size 0 and are never sampled. Rows with the same id are treated as one document, with
    their maximum size and minimum source. Rows with a null id are ignored.
    """
    spark = docs.sparkSession
    doc_sizes = save_step(
        docs.where("doc_id IS NOT NULL")
        .select(
            "doc_id",
            "source",
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
        )
        .groupBy("doc_id")
        .agg(F.min("source").alias("source"), F.max("size").alias("size"))
    )
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("size"), count("*").alias("documents")
    )
    source_rows = sorted(
        source_totals.take(MAX_SOURCES + 1),
        key=lambda row: (row.source is None, row.source),
    )
    if len(source_rows) > MAX_SOURCES:
        raise ValueError(f"There are more than {MAX_SOURCES} sources to weigh")

    names = [row.source for row in source_rows]
    sizes = [row.size for row in source_rows]
    weight_map = weights(names) if callable(weights) else weights
    targets = allocate_capped_shares(
        Fraction(total_share) * sum(sizes),
        [weight_map.get(name, 0) for name in names],
        [max_epochs * n for n in sizes],
    )
    # For a source with n documents, use about sqrt(n) slices of about sqrt(n) documents each.
    slice_counts = [math.isqrt(row.documents) for row in source_rows]
    columns = [
        pa.array(names, pa.string()),
        range(len(source_rows)),
        sizes,
        list(map(float, targets)),
        slice_counts,
    ]
    schema = (
        "source string, source_no int, source_size long, target double, slices long"
    )
    sources = spark.createDataFrame(
        pa.table(columns, ["source", "source_no", "source_size", "target", "slices"]),
        schema,
    )

    doc_metadata = doc_sizes.join(
        broadcast(sources), doc_sizes["source"].eqNullSafe(sources["source"])
    )
    quotas = [
        _block_quota(target, size, block_words) for target, size in zip(targets, sizes)
    ]
    plan = _ShardAllocation(
        np.array(quotas, np.int64),
        np.array(sizes, np.int64),
        block_words,
        shard_blocks,
        seed,
    )
    spans = _assign_slots(spark, plan).join(
        _pack_blocks(doc_metadata, block_words), ["source_no", "block"]
    )
    return Mixture(
        sources.drop("slices"),
        doc_metadata.select("doc_id", "source_no", "size"),
        spans,
    )


def allocate_capped_shares(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each share and redistributing the excess among the others."""
    shares = [Fraction(0)] * len(caps)
    remaining_weight = sum(map(Fraction, weights))
    cap_ratios = [
        (Fraction(cap) / Fraction(weight), i)
        for i, (cap, weight) in enumerate(zip(caps, weights))
        if weight
    ]
    for _, i in sorted(cap_ratios):
        shares[i] = min(
            total * Fraction(weights[i]) / remaining_weight, Fraction(caps[i])
        )
        total = total - shares[i]
        remaining_weight = remaining_weight - Fraction(weights[i])
    return shares


def build_mixed_blocks(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per training block, with ``shard``, ``slot``, ``source_no``, ``doc_ids`` and ``texts``."""
    spans = _with_sampled_texts(docs.select("doc_id", "text"), mixture.pieces).select(
        "doc_id", inline("pieces")
    )
    sorted_spans = sort_array(collect_list(struct("block_offset", "doc_id", "text")))
    return spans.groupBy("shard", "slot", "source_no").agg(
        sorted_spans["doc_id"].alias("doc_ids"), sorted_spans["text"].alias("texts")
    )


def build_mixed_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the mixture with the columns of ``docs``, one row per document and epoch in which it is sampled.

    ``text`` contains exactly the sampled words. Non-adjacent spans are separated by a newline.
    """
    packed_docs = docs.select(
        "doc_id", "text", struct(*docs.drop("text").columns).alias("others")
    )
    sampled = _with_sampled_texts(packed_docs, _merge_adjacent_spans(mixture.pieces))

    def build_epoch_text(epoch):
        return array_join(
            F.filter("pieces", lambda span: span.epoch == epoch)["text"], "\n"
        )

    texts = transform(array_distinct("pieces.epoch"), build_epoch_text)
    return (
        sampled.select("others", explode(texts).alias("text"))
        .select("others.*", "text")
        .select(*docs.columns)
    )


def permute_indexes(
    indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)`` without materialising the permutation.

    A Feistel network permutes the integers below a power of four, and is reapplied until the result is in range
    (cycle walking).
    """
    values = indexes.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes.astype(np.float64))[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left ^ mix64(right ^ mix64(keys[pending] + round_idx)) & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.view(np.int64)


@dataclass(frozen=True)
class _ShardAllocation:
    """Distributes each source's block quota across the shards."""

    quotas: np.ndarray
    source_words: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    def shards(self, draw: int) -> Iterator[pa.RecordBatch]:
        """Yield one batch per shard. Counts are multinomial over the remaining quotas, so all quotas are met."""
        rng = np.random.default_rng([self.seed, draw])
        offsets, end_offsets = (
            self._used_before(draw_idx) for draw_idx in (draw, draw + 1)
        )
        for shards_left in range(_SHARDS_PER_DRAW, 0, -1):
            counts = np.zeros_like(offsets)
            available = end_offsets - offsets
            shard_size = (
                available.sum()
                if shards_left == 1
                else min(self.shard_blocks, available.sum())
            )
            while shortfall := shard_size - counts.sum():
                remaining = available - counts
                counts += np.minimum(
                    rng.multinomial(shortfall, remaining / remaining.sum()), remaining
                )
            sources, ranks = expand_counts(counts)
            epochs, blocks = self._blocks(sources, offsets[sources] + ranks)
            shard_ids = np.full(
                len(sources), (draw + 1) * _SHARDS_PER_DRAW - shards_left
            )
            columns = [
                shard_ids,
                rng.permutation(len(sources)),
                epochs,
                sources.astype(np.int32),
                blocks,
            ]
            yield pa.record_batch(
                columns, ["shard", "slot", "epoch", "source_no", "block"]
            )
            offsets = offsets + counts

    def _used_before(self, draw: int) -> np.ndarray:
        total = int(self.quotas.sum())
        used_slots = min(total, draw * self.shard_blocks * _SHARDS_PER_DRAW)
        return np.array(
            [quota * used_slots // total for quota in self.quotas.tolist()], np.int64
        )

    def _blocks(
        self, sources: np.ndarray, slot_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the epoch and block for a source's n-th slot. A trailing partial block stays last in every epoch."""
        word_counts = self.source_words[sources]
        epochs, blocks = np.divmod(slot_idx, -(-word_counts // self.block_words))
        full_blocks = word_counts // self.block_words
        keys = mix64(
            mix64(sources.view(np.uint64) << 32 | epochs.view(np.uint64))
            + np.uint64(self.seed)
        )
        is_full = blocks < full_blocks
        blocks[is_full] = permute_indexes(
            blocks[is_full], full_blocks[is_full], keys[is_full]
        )
        return epochs, blocks


def _assign_slots(spark: SparkSession, plan: _ShardAllocation) -> DataFrame:
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            shard
            for batch in batches
            for draw in batch["id"].to_pylist()
            for shard in plan.shards(draw)
        )

    num_draws = -(-int(plan.quotas.sum()) // (plan.shard_blocks * _SHARDS_PER_DRAW))
    draw_ids = spark.range(
        num_draws, numPartitions=max(1, min(num_draws, shuffle_partitions(spark)))
    )
    # Hint a sort-merge join: Spark would otherwise estimate the size from the small input range and broadcast the slots.
    return draw_ids.mapInArrow(
        sample, "shard long, slot long, epoch long, source_no int, block long"
    ).hint("merge")


def _block_quota(target: Fraction, size: int, block_words: int) -> int:
    """Return the block count closest to ``target`` words, including the partial block at the end of each epoch."""
    if not size:
        return 0
    epochs, remaining_words = divmod(target, size)
    blocks, remainder = divmod(remaining_words, block_words)
    next_block_size = min(block_words, size - blocks * block_words)
    return (
        epochs * -(-size // block_words) + blocks + (2 * remainder >= next_block_size)
    )


def _pack_blocks(doc_metadata: DataFrame, block_words: int) -> DataFrame:
    """Concatenate each source's documents in pseudorandom order and split them into spans at block boundaries."""
    docs = doc_metadata.where("size > 0").select(
        "doc_id",
        "source_no",
        "size",
        pmod(xxhash64("doc_id"), col("slices")).alias("part"),
    )
    by_source = OrderedGroups(["source_no"], ["part", "doc_id"], slice=col("part"))
    start = coalesce("before", lit(0))
    offsets = by_source.before(docs, before=(F.sum, "size")).withColumns(
        {"start": start, "end": start + col("size")}
    )
    blocks = expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")
    block_start = col("block") * block_words
    span_start = greatest("start", block_start)
    return offsets.withColumn("block", explode(blocks)).select(
        "source_no",
        "block",
        "doc_id",
        (span_start - col("start")).alias("first_word"),
        (least("end", block_start + block_words) - span_start).alias("n_words"),
        (span_start - block_start).alias("block_offset"),
    )


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent spans within each document and epoch."""
    starts, ends = (
        collect_list(bound)
        for bound in ("first_word", col("first_word") + col("n_words"))
    )
    return (
        spans.groupBy("doc_id", "epoch")
        .agg(
            sort_array(array_except(starts, ends)).alias("first_word"),
            sort_array(array_except(ends, starts)).alias("end"),
        )
        .select("doc_id", "epoch", inline(arrays_zip("first_word", "end")))
        .selectExpr("doc_id", "epoch", "first_word", "end - first_word AS n_words")
    )


def _with_sampled_texts(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the sampled documents, replacing the full text with sorted ``pieces`` that each have a ``text`` field."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _BYTES_AT_ONCE):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            extracted = [
                _extract_word_ranges(text or b"", arr.values)
                for text, arr in zip(texts, batch["pieces"])
            ]
            yield batch.drop_columns("text").append_column(
                "taken", pa.array(extracted, pa.list_(pa.binary()))
            )

    span_col = struct(*spans.drop("doc_id").columns)
    joined = docs.join(
        spans.groupBy("doc_id").agg(sort_array(collect_list(span_col)).alias("pieces")),
        "doc_id",
    )
    deduplicated = deduplicate_by_doc_id(joined)
    schema = (
        deduplicated.drop("text")
        .withColumn("taken", lit(None).cast("array<binary>"))
        .schema
    )
    spans_with_text = zip_with(
        "pieces",
        "taken",
        lambda span, text: span.withField("text", text.cast("string")),
    )
    return (
        deduplicated.mapInArrow(extract_spans, schema)
        .withColumn("pieces", spans_with_text)
        .drop("taken")
    )


def _extract_word_ranges(text: bytes, spans: pa.StructArray) -> list[bytes]:
    """Extract each span's text, preserving inner whitespace. A span covering every word yields the whole text."""
    starts, ends = word_bounds(np.frombuffer(text, np.uint8))
    starts = np.concatenate([[0], starts[1:], [len(text)]])
    ends = np.append(ends[:-1], len(text))
    offsets, counts = (
        spans.field(name).to_numpy() for name in ("first_word", "n_words")
    )
    bounds = zip(
        starts.take(offsets, mode="clip").tolist(),
        ends.take(offsets + counts - 1, mode="clip").tolist(),
    )
    return [text[start:end] for start, end in bounds]
