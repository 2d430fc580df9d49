"""Score texts with a hidden Markov language model trained on the corpus itself.

Tokens are ASCII-lowercased words plus an end-of-text token. The most frequent tokens each get their own symbol.
All others share one rare-token symbol, within which each has its own probability per state, so the model learns the
full vocabulary. Only the frequent tokens are broadcast; rare-token weights stay in a distributed table that grows
with the corpus. In each Baum-Welch iteration, every block of texts fetches its rare-token weights from that table
once and computes partial expected counts, which are then aggregated across blocks.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, isnotnull
from pyspark.sql.pandas.types import from_arrow_schema

from closepass.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
    flatten_bytes,
    sizes_to_offsets,
    slice_by_size,
)
from closepass.llm.corpus import (
    SHUFFLE_CLEANUP_CONF,
    bucket_count,
    save_step,
    select_texts,
)
from closepass.llm.hidden_markov import PRIOR_TOKENS_PER_SYMBOL, HiddenMarkovModel
from closepass.llm.lanes import Lanes
from closepass.llm.token_shards import (
    COUNT,
    NUMBER,
    VALUE,
    add_up,
    fetch,
    lookup_tokens,
    group_tokens_by_shard,
    streaming_cogroup,
    unpack_column,
)
from closepass.session import using_settings
from closepass.sources import files
from closepass.sources.scratch import create_scratch_folder, scratch_scope

SMOOTHING = 0.1

# Words are never empty, so the empty token is a safe end-of-text marker.
END_TOKEN = b""

_BYTES_AT_ONCE = 8 * 2**20
_TOKENS_PER_BATCH = 2**18
_MAX_WAITING_COUNTS = 2**19
_BYTES_PER_BLOCK = 32 * 2**20
_TOKENS_PER_SHARD = 2**17
_SPLITS_PER_AGGREGATION = 8
_SYMBOL_DTYPE = np.dtype("<u2")

# Stride between a task's block IDs: larger than any partition ID, and prime so the blocks spread across tasks.
_BLOCK_STRIDE = 2**31 - 1

# A row of vectors can be several megabytes, so batches, pages and row groups must be limited by byte size.
_WIDE_ROW_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 * 2**20),
}

_TEXT_FIELDS = {"doc_id": pa.int64(), "symbols": pa.binary(), "rare": pa.binary()}
_TOKEN_LIST_FIELDS = {
    "shard": pa.int64(),
    "size": pa.int64(),
    "tokens": pa.list_(pa.binary()),
}


@dataclass(frozen=True)
class Vocabulary:
    # ``token`` and ``count`` for all training tokens, followed by the total and distinct token counts.
    counts: DataFrame
    tokens: int
    distinct: int
    # Tokens with their own symbol, ordered by symbol ID, and their counts.
    frequent: pa.Array
    frequent_counts: np.ndarray
    # Number of shards the tokens are hashed into.
    shards: int

    @property
    def smoothed_total(self) -> float:
        """The sum of all smoothed counts, including an entry for the unknown token."""
        return self.tokens + SMOOTHING * (self.distinct + 1)

    @property
    def smoothed_symbol_counts(self) -> np.ndarray:
        """Smoothed counts per symbol. The last symbol covers all rare and unknown tokens."""
        rare_total = (
            self.tokens
            - self.frequent_counts.sum()
            + SMOOTHING * (self.distinct - len(self.frequent) + 1)
        )
        return np.append(self.frequent_counts + SMOOTHING, rare_total)


@dataclass(frozen=True)
class EncodedTexts:
    # Each row's ``block``, ``doc_id``, ``symbols`` and ``rare`` (indices into the block's rare-token list).
    texts: DataFrame
    # Maps the tokens in those lists to their positions in the vocabulary.
    routes: DataFrame
    # Bucketing used to save the texts by block and the routes by shard.
    lanes: Lanes

    def where(self, condition: Column | str) -> "EncodedTexts":
        """Filter the texts by a condition on ``doc_id``."""
        return replace(self, texts=self.texts.where(condition))


@dataclass(frozen=True)
class LanguageModel(HiddenMarkovModel):
    """A hidden Markov model with individual weights for the rare tokens that share its last symbol.

    A token's weight in a state is its share of that symbol in the state, divided by its share by smoothed counts.
    """

    # Per-state token weight ``vectors`` for each ``shard``, and the default weights for unknown tokens.
    rare_weights: DataFrame
    unknown_weights: np.ndarray


def build_vocabulary(docs: DataFrame, max_symbols: int = 50_000) -> Vocabulary:
    """Count all tokens and select the most frequent as symbols, breaking ties by byte order."""
    if not 0 < max_symbols <= np.iinfo(_SYMBOL_DTYPE).max:
        raise ValueError("There can be from 1 to 65,535 symbols")
    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(_count_tokens, "token binary, count long")
    )
    counts = save_step(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    num_tokens, num_distinct = counts.agg(F.sum("count"), count("*")).first()
    top_tokens = counts.orderBy(desc("count"), "token").limit(max_symbols).toArrow()
    num_shards = bucket_count(docs.sparkSession, num_distinct, _TOKENS_PER_SHARD)
    return Vocabulary(
        counts,
        num_tokens or 0,
        num_distinct,
        top_tokens["token"].combine_chunks(),
        top_tokens["count"].to_numpy(),
        num_shards,
    )


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> EncodedTexts:
    """Encode texts as symbol IDs and save them in size-limited blocks for repeated passes with this vocabulary."""
    spark = docs.sparkSession
    num_shards = vocabulary.shards
    frequent_broadcast = spark.sparkContext.broadcast(vocabulary.frequent)
    schema = pa.schema({"block": pa.int64(), **_TEXT_FIELDS, **_TOKEN_LIST_FIELDS})

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            _encode_symbols(batch, frequent_broadcast.value)
            for batch in split_batches_by_bytes(batches, _BYTES_AT_ONCE)
        )
        for block_index, texts in enumerate(_blocks(encoded)):
            block = TaskContext.get().partitionId() + block_index * _BLOCK_STRIDE
            rare_indices, token_lists = group_tokens_by_shard(
                texts["rare"].flatten(), num_shards
            )
            packed_indices = to_binary_array(
                rare_indices, sizes_to_offsets(texts["rare"].value_lengths().to_numpy())
            )
            yield _build_block_rows(
                block,
                schema,
                doc_id=texts["doc_id"],
                symbols=texts["symbols"],
                rare=packed_indices,
            )
            yield _build_block_rows(
                block,
                schema,
                **{name: token_lists[name] for name in _TOKEN_LIST_FIELDS},
            )

    encoded_df = (
        select_texts(docs)
        .mapInArrow(encode_partition, from_arrow_schema(schema))
        .withColumn("is_list", isnotnull("shard"))
    )
    path = create_scratch_folder(spark)
    lanes = Lanes.of_session(spark)
    with using_settings(spark, _WIDE_ROW_CONF):
        bucketed_df = lanes.save(encoded_df, "block", path, partition_by="is_list")
        token_lists_df = bucketed_df.where("is_list").select(
            "block", *_TOKEN_LIST_FIELDS
        )
        routes = lanes.save(
            lookup_tokens(token_lists_df, vocabulary.counts, num_shards, lanes),
            "shard",
            create_scratch_folder(spark),
        )
    files.remove_temp_path(spark, f"{path}/is_list=true")
    return EncodedTexts(
        bucketed_df.where("not is_list").drop("is_list", *_TOKEN_LIST_FIELDS),
        routes,
        lanes,
    )


def train(
    encoded: EncodedTexts,
    vocabulary: Vocabulary,
    states: int = 8,
    iterations: int = 4,
    tokens_per_batch: int = _TOKENS_PER_BATCH,
    seed: int = 0,
) -> HiddenMarkovModel:
    """Train on all encoded tokens with Baum-Welch. On empty input, the model yields the smoothed frequencies.

    Each text is one sequence. A task holds one block in memory, along with the posteriors for ``tokens_per_batch``
    tokens plus at most one extra text. Out-of-vocabulary tokens remain unknown.
    """
    frequencies = vocabulary.smoothed_symbol_counts / vocabulary.smoothed_total
    model = HiddenMarkovModel.perturbed(frequencies, states, seed)
    spark = encoded.texts.sparkSession
    weights_path = None
    for _ in range(iterations):
        # The weights table is as large as the vocabulary, so only the latest iteration's is kept.
        previous_path = weights_path
        weights_path = create_scratch_folder(spark)
        with scratch_scope(spark), using_settings(
            spark, SHUFFLE_CLEANUP_CONF | _WIDE_ROW_CONF
        ):
            partial_counts = save_step(
                _expected_counts_by_block(encoded, model, tokens_per_batch)
            )
            # Nearly every block has counts for every symbol, so a task shuffles no more for several splits than for one.
            num_partitions = (
                partial_counts.rdd.getNumPartitions() // _SPLITS_PER_AGGREGATION + 1
            )
            counts = _collected(partial_counts.coalesce(num_partitions), model)
            compute_weights = _make_weight_function(
                counts[len(vocabulary.frequent)], vocabulary
            )
            weights = add_up(
                encoded.routes,
                partial_counts.where(isnotnull("shard")),
                states,
                compute_weights,
                encoded.lanes,
            )
            weights = encoded.lanes.save(weights, "shard", weights_path)
        if previous_path:
            files.remove_temp_path(spark, previous_path)
        fitted = HiddenMarkovModel.from_counts(counts, frequencies)
        model = LanguageModel(
            fitted.initial,
            fitted.transitions,
            fitted.emissions,
            weights,
            compute_weights(np.zeros(states)),
        )
    return model


def expected_counts(
    encoded: EncodedTexts, model: HiddenMarkovModel, tokens_per_batch: int
) -> np.ndarray:
    """Return the expected emission, transition and initial-state counts, summed over all partitions."""
    return _collected(
        _expected_counts_by_block(encoded, model, tokens_per_batch), model
    )


def score(
    encoded: EncodedTexts, vocabulary: Vocabulary, model: HiddenMarkovModel
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every encoded row.

    Both scores are log10 probabilities of the whole text: ``base_score`` under the smoothed unigram frequencies, and
    ``score`` under the model. A null or empty text consists of only the end token. Out-of-vocabulary tokens are
    excluded from ``n_known`` and get the smoothed probability of a zero count.
    """
    unigram_log_probs = np.log10(
        vocabulary.smoothed_symbol_counts / vocabulary.smoothed_total
    )
    rare_total = vocabulary.smoothed_symbol_counts[-1]
    task_model = _to_task_model(model)

    def score_block(
        routes: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        routes = routes.sort_by("shard")
        weights = _block_token_weights(routes, task_model)
        counts = unpack_column(routes["counts"], COUNT)
        for batch in _batch_by_length(batches, _TOKENS_PER_BATCH):
            symbols, lengths = _unpack_sequences(batch)
            rare_counts = counts[unpack_column(batch["rare"], NUMBER)]
            row_indices = np.repeat(
                np.arange(len(batch)),
                pc.binary_length(batch["rare"]).to_numpy() // NUMBER.itemsize,
            )
            rare_log_probs = np.bincount(
                row_indices,
                np.log10((rare_counts + SMOOTHING) / rare_total),
                len(batch),
            )
            num_known = lengths - np.bincount(
                row_indices[rare_counts == 0], minlength=len(batch)
            )
            base_scores = np.add.reduceat(
                unigram_log_probs[symbols], sizes_to_offsets(lengths)[:-1]
            )
            extended_model, symbols, _ = _add_rare_token_symbols(
                task_model, symbols, batch, weights
            )
            scores = [
                base_scores + rare_log_probs,
                extended_model.log10_likelihoods(symbols, lengths) + rare_log_probs,
            ]
            column_names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
            yield pa.record_batch(
                [batch["doc_id"], lengths, num_known, *scores], column_names
            )

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    with using_settings(encoded.texts.sparkSession, _WIDE_ROW_CONF):
        return save_step(_map_blocks(encoded, model, score_block, schema))


def _expected_counts_by_block(
    encoded: EncodedTexts, model: HiddenMarkovModel, tokens_per_batch: int
) -> DataFrame:
    """Compute expected counts per block: state columns per model ``row``, and rare-token ``vectors`` per ``shard``."""
    task_model = _to_task_model(model)
    state_cols = _state_columns(model)
    num_symbols = len(task_model.emissions)
    key_fields = dict.fromkeys(["block", "shard", "row"], pa.int64())
    schema = pa.schema(
        {
            **key_fields,
            "vectors": pa.binary(),
            **dict.fromkeys(state_cols, pa.float32()),
        }
    )

    def compute_block_counts(
        routes: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        routes = routes.sort_by("shard")
        weights = _block_token_weights(routes, task_model)
        counts = np.zeros((num_symbols + len(state_cols) + 1, len(state_cols)))
        rare_counts = np.zeros(weights.shape)
        for batch in _batch_by_length(batches, tokens_per_batch):
            symbols, lengths = _unpack_sequences(batch)
            extended_model, symbols, rare_indices = _add_rare_token_symbols(
                task_model, symbols, batch, weights
            )
            emission_counts, batch_rare_counts, transition_counts = np.split(
                extended_model.expected_counts(symbols, lengths),
                [num_symbols, num_symbols + len(rare_indices)],
            )
            emission_counts[-1] = batch_rare_counts.sum(axis=0)
            counts += np.vstack([emission_counts, transition_counts])
            rare_counts[rare_indices] += batch_rare_counts
        block = batch["block"][0].as_py()
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        vectors = to_binary_array(
            rare_counts.astype(VALUE).ravel(),
            sizes_to_offsets(routes["size"].to_numpy()) * len(state_cols),
        )
        yield _build_block_rows(
            block, schema, shard=routes["shard"].to_numpy(), vectors=vectors
        )
        yield _build_block_rows(
            block,
            schema,
            row=nonzero_rows,
            **dict(zip(state_cols, counts[nonzero_rows].T.astype("f4", "C"))),
        )

    without_counts = replace(encoded, routes=encoded.routes.drop("counts"))
    return _map_blocks(
        without_counts, model, compute_block_counts, from_arrow_schema(schema).toDDL()
    )


def _map_blocks(
    encoded: EncodedTexts, model: HiddenMarkovModel, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to each block's routes and texts, adding the model's rare-token weights, if any, to the routes."""
    routes = encoded.routes
    if isinstance(model, LanguageModel):
        routes = fetch(routes, model.rare_weights, model.unknown_weights, encoded.lanes)
    return streaming_cogroup(
        routes.drop("numbers"), encoded.texts, "block", func, schema, encoded.lanes
    )


def _block_token_weights(routes: pa.Table, model: HiddenMarkovModel) -> np.ndarray:
    """Return the per-state weights of a block's rare tokens, defaulting to 1."""
    shape = (routes["size"].to_numpy().sum(), len(model.initial))
    if "vectors" in routes.schema.names:
        return unpack_column(routes["vectors"], VALUE).reshape(shape)
    return np.ones(shape, VALUE)


def _collected(parts: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    """Sum and collect partial counts, excluding individual rare tokens. The result is the size of the model's arrays."""
    row_indices, *state_sums = (
        parts.where(isnotnull("row"))
        .groupBy("row")
        .sum(*_state_columns(model))
        .toArrow()
        .columns
    )
    counts = np.zeros((len(model.emissions) + len(state_sums) + 1, len(state_sums)))
    counts[row_indices.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in state_sums]
    )
    return counts


def _state_columns(model: HiddenMarkovModel) -> list[str]:
    return [f"state_{n}" for n in range(len(model.initial))]


def _make_weight_function(
    state_totals: np.ndarray, vocabulary: Vocabulary
) -> Callable[[np.ndarray], np.ndarray]:
    """Given per-state rare-token totals, build a function from counts to weights, smoothed like symbol emissions."""
    prior = PRIOR_TOKENS_PER_SYMBOL * (
        vocabulary.distinct - len(vocabulary.frequent) + 1
    )
    rare_total = vocabulary.smoothed_symbol_counts[-1]

    def compute_weights(counts: np.ndarray) -> np.ndarray:
        share = (counts.sum(axis=-1, keepdims=True) + SMOOTHING) / rare_total
        return (counts / share + prior) / (state_totals + prior)

    return compute_weights


def _to_task_model(model: HiddenMarkovModel) -> HiddenMarkovModel:
    """Return a model with only the parameters that are serialized to tasks."""
    return HiddenMarkovModel(model.initial, model.transitions, model.emissions)


def _add_rare_token_symbols(
    model: HiddenMarkovModel,
    symbols: np.ndarray,
    batch: pa.RecordBatch,
    weights: np.ndarray,
) -> tuple[HiddenMarkovModel, np.ndarray, np.ndarray]:
    """Add a symbol per rare token in the batch. Return the extended model, remapped symbols and rare-token indices."""
    rare_encoded = pa.array(unpack_column(batch["rare"], NUMBER)).dictionary_encode()
    num_symbols = len(model.emissions)
    rare_indices = rare_encoded.dictionary.to_numpy()
    symbols = symbols.astype(np.intp)
    symbols[symbols == num_symbols - 1] = num_symbols + rare_encoded.indices.to_numpy()
    emissions = np.vstack(
        [model.emissions, model.emissions[-1] * weights.take(rare_indices, axis=0)]
    )
    return replace(model, emissions=emissions), symbols, rare_indices


def _batch_by_length(
    batches: Iterator[pa.RecordBatch], tokens: int
) -> Iterator[pa.RecordBatch]:
    """Batch whole texts by length, about ``tokens`` tokens per batch, since the longest text sets the step count."""
    texts = _concat_batches(list(batches))
    lengths = _unpack_sequences(texts)[1]
    order = np.argsort(-lengths, kind="stable")
    return (
        texts.take(order[batch_slice])
        for batch_slice in slice_by_size(lengths[order], tokens)
    )


def _encode_symbols(batch: pa.RecordBatch, frequent_tokens: pa.Array) -> pa.RecordBatch:
    """Return each row's ``doc_id``, its ``symbols`` as 16-bit integers, and its ``rare`` tokens."""
    tokens, offsets = _tokenize(batch["text"])
    symbols = (
        pc.index_in(tokens, frequent_tokens)
        .fill_null(len(frequent_tokens))
        .to_numpy()
        .astype(_SYMBOL_DTYPE)
    )
    rare_positions = np.flatnonzero(symbols == len(frequent_tokens))
    rare_tokens = pa.ListArray.from_arrays(
        rare_positions.searchsorted(offsets).astype(np.int32),
        tokens.take(rare_positions),
    )
    # Copy the IDs, since they share a memory buffer with the texts.
    doc_ids = pa.concat_arrays([batch["doc_id"]])
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "symbols": to_binary_array(symbols, offsets),
            "rare": rare_tokens,
        }
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BYTES_PER_BLOCK:
            yield _concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _concat_batches(buffer)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    columns = zip(*(batch.columns for batch in batches))
    return pa.record_batch(
        list(map(pa.concat_arrays, columns)), schema=batches[0].schema
    )


def _build_block_rows(
    block: int, schema: pa.Schema, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Build a record batch for a block, filling missing columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    columns["block"] = np.full(num_rows, block)
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema=schema,
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of tokens and each text's offsets into it."""
    # Leading and trailing whitespace each produce an empty string. The trailing one serves as the end token.
    token_lists = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    )
    tokens = token_lists.values.view(pa.binary())
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    starts_empty = pc.binary_length(tokens.take(offsets[:-1])).to_numpy() == len(
        END_TOKEN
    )
    if starts_empty.any():
        is_token = np.ones(len(tokens), bool)
        is_token[offsets[:-1][starts_empty]] = False
        tokens = tokens.filter(is_token)
    return tokens, offsets - sizes_to_offsets(starts_empty)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables):
        sums = (
            pa.concat_tables(tables)
            .group_by("token", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.rename_columns(["token", "count"]).to_batches()

    buffer = []
    for batch in split_batches_by_bytes(batches, _BYTES_AT_ONCE):
        buffer.append(
            pa.table(
                pc.value_counts(_tokenize(batch["text"])[0]).flatten(),
                ["token", "count"],
            )
        )
        if sum(map(len, buffer)) > _MAX_WAITING_COUNTS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _unpack_sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(batch["symbols"])
    return data.view(_SYMBOL_DTYPE), np.diff(offsets) // _SYMBOL_DTYPE.itemsize
