"""Byte-level BPE tokenization of Arrow batches with the ``tokenizers`` library, without a shuffle.

Most words in a batch occur many times, so texts are split at guaranteed token boundaries, the library
encodes each distinct fragment once, and Arrow gathers the results. The vocabulary maps every byte to a printable
character; decoding inverts that mapping and concatenates the bytes *before* interpreting them as UTF-8, since a
character may span several tokens.
"""

import os
from base64 import b64decode
from collections.abc import Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from closepass.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
    flatten_bytes,
    sizes_to_offsets,
    slice_by_size,
)
from closepass.llm.corpus import select_texts

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

_BYTES_AT_ONCE = 16 * 2**20
_ITEMS_AT_ONCE = 2**18
_FRAGMENTS_PER_CALL = 512

# UTF-8 lead bytes of non-ASCII whitespace characters, such as U+00A0 and U+2003.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def encode(
    docs_df: DataFrame,
    vocabulary: str | None = None,
    offsets: bool = True,
    packed: bool = False,
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens`` and ``token_ids``. Null or empty text has no tokens.

    ``vocabulary`` is a path for :func:`load_tokenizer`, defaulting to the file in ``$TOKENIZER_DIR``. Special token
    strings are encoded as ordinary text. With ``offsets``, ``token_starts`` and ``token_ends`` give each token's span
    in code points; if a character is split across tokens, each of their spans includes it. With ``packed``, ids and
    offsets are binary values of little-endian uint32 instead of arrays, matching the training shard format.
    """
    encoder = partial(
        _encode_batches, _broadcast_tokenizer(docs_df, vocabulary), offsets, packed
    )
    return _sanitize_texts(docs_df).mapInArrow(
        encoder, _encoded_schema(offsets, packed)
    )


def decode(encoded_df: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Decode ``token_ids``, packed or not, adding ``bytes`` and ``text`` columns.

    Null and out-of-vocabulary ids are skipped. An incomplete character, such as one truncated at
    a training window boundary, becomes U+FFFD in the text.
    """
    decoder = partial(_decode_batches, _broadcast_tokenizer(encoded_df, vocabulary))
    encoded_df = encoded_df.drop("bytes", "text")
    decoded_df = encoded_df.mapInArrow(
        decoder, encoded_df.withColumn("bytes", lit(None).cast("binary")).schema
    )
    return decoded_df.withColumn("text", make_valid_utf8(col("bytes").cast("string")))


def encode_and_decode(docs_df: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return packed ids and offsets plus the decoded ``bytes``, using one Python worker per task instead of two."""
    tokenizer_broadcast = _broadcast_tokenizer(docs_df, vocabulary)

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decode_batches(
            tokenizer_broadcast,
            _encode_batches(tokenizer_broadcast, True, True, batches),
        )

    return _sanitize_texts(docs_df).mapInArrow(
        round_trip, f"{_encoded_schema(offsets=True, packed=True)}, bytes binary"
    )


def load_tokenizer(vocabulary: str | None = None) -> Tokenizer:
    """Load a tokenizer from a ``.json`` file, or from a tiktoken file with one base64 token and its rank per line."""
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    tokenizer = (
        Tokenizer.from_file(str(path))
        if path.suffix == ".json"
        else _tokenizer_from_ranks(path.read_bytes())
    )
    pre_tokenizer = tokenizer.pre_tokenizer
    is_supported = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if not is_supported or tokenizer.normalizer is not None:
        raise ValueError(f"{path} is not a byte-level BPE that takes texts as they are")
    return tokenizer


def bytes_to_unicode() -> dict[int, str]:
    """Map bytes to characters: printable Latin-1 bytes to themselves, and the rest to U+0100 onwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)).difference(printable))
    return {byte: chr(byte) for byte in printable} | {
        byte: chr(0x100 + i) for i, byte in enumerate(non_printable)
    }


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return the bytes of every token, indexed by token id."""
    byte_decoder = {
        ord(character): byte for byte, character in bytes_to_unicode().items()
    }
    bytes_by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in tokenizer.get_vocab(False).items()
    }
    bytes_by_id |= {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


def _encoded_schema(offsets: bool, packed: bool) -> str:
    names = ["token_ids", *["token_starts", "token_ends"] * offsets]
    data_type = "binary" if packed else "array<int>"
    return ", ".join(
        ["doc_id long, n_tokens long", *(f"{name} {data_type}" for name in names)]
    )


def _sanitize_texts(docs_df: DataFrame) -> DataFrame:
    return select_texts(docs_df).withColumn("text", make_valid_utf8("text"))


def _broadcast_tokenizer(df: DataFrame, vocabulary: str | None) -> Broadcast:
    """Broadcast the tokenizer and its token bytes. Workers load them once and need no access to the vocabulary file."""
    tokenizer = load_tokenizer(vocabulary)
    return df.sparkSession.sparkContext.broadcast((tokenizer, token_bytes(tokenizer)))


def _encode_batches(
    shared: Broadcast, offsets: bool, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer, bytes_by_id = shared.value
    tokenizer.encode_special_tokens = True
    # Disable the BPE cache: fragments are already deduplicated, and it would outlive the task in a reused worker.
    tokenizer.model._resize_cache(0)
    char_tables = _character_tables(bytes_by_id) if offsets else None
    to_array = _to_packed_array if packed else _to_list_array
    for batch in split_batches_by_bytes(batches, _BYTES_AT_ONCE):
        for row_slice, ids, bounds in _encode_texts(tokenizer, batch["text"]):
            columns = {
                "doc_id": batch["doc_id"][row_slice],
                "n_tokens": np.diff(bounds),
            }
            columns["token_ids"] = to_array(ids, bounds)
            if offsets:
                starts, ends = _character_offsets(ids, bounds, *char_tables)
                columns["token_starts"], columns["token_ends"] = to_array(
                    starts, bounds
                ), to_array(ends, bounds)
            yield pa.record_batch(columns)


def _decode_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bytes_by_id = pa.array([*shared.value[1], b""], pa.binary())
    for batch in batches:
        ids, bounds = _flatten_ids(batch["token_ids"])
        for row_slice in slice_by_size(np.diff(bounds), _ITEMS_AT_ONCE):
            chunk_bounds = bounds[row_slice.start : row_slice.stop + 1]
            data, byte_offsets = flatten_bytes(
                bytes_by_id.take(
                    np.minimum(
                        ids[chunk_bounds[0] : chunk_bounds[-1]], len(bytes_by_id) - 1
                    )
                )
            )
            yield batch[row_slice].append_column(
                "bytes",
                to_binary_array(data, byte_offsets[chunk_bounds - chunk_bounds[0]]),
            )


def _tokenizer_from_ranks(contents: bytes) -> Tokenizer:
    """Build a BPE tokenizer from ranks. Two tokens merge if their concatenation is a token, lowest rank first."""
    byte_encoder, ranks = bytes_to_unicode(), {}
    for token, rank in map(bytes.split, contents.splitlines()):
        ranks[b64decode(token).decode("latin-1").translate(byte_encoder)] = int(rank)
    splits = (
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
    )
    merges = [
        (left, right) for left, right in splits if left in ranks and right in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Encode texts and yield chunks of (row slice, flattened token ids, offsets of each text's ids)."""
    data, text_bounds = flatten_bytes(texts)
    fragment_bounds = _fragment_bounds(data, text_bounds)
    fragments = to_binary_array(data, fragment_bounds).dictionary_encode()
    encoded_fragments = _encode_fragments(
        tokenizer, fragments.dictionary.cast(pa.string()).to_pylist()
    )
    first_fragment_indices = fragment_bounds.searchsorted(text_bounds)
    for row_slice in slice_by_size(np.diff(first_fragment_indices), _ITEMS_AT_ONCE):
        chunk_bounds = first_fragment_indices[row_slice.start : row_slice.stop + 1]
        chunk_ids = encoded_fragments.take(
            fragments.indices[chunk_bounds[0] : chunk_bounds[-1]]
        )
        yield row_slice, chunk_ids.values.to_numpy(), chunk_ids.offsets.to_numpy()[
            chunk_bounds - chunk_bounds[0]
        ].astype(np.int64)


def _fragment_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return split offsets between texts and before each space followed by a visible character.

    The pre-tokenizer regex also splits at these offsets.
    """
    is_visible = np.arange(256) > 0x20
    is_visible[list(_WHITESPACE_LEAD_BYTES)] = False
    space_indices = np.flatnonzero(data[:-1] == 0x20)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices] = is_visible[data[1:][space_indices]]
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


def _encode_fragments(tokenizer: Tokenizer, fragments: list[str]) -> pa.ListArray:
    ids = [np.empty(0, np.int32)]
    counts = [np.empty(0, np.int64)]
    for batch in batched(fragments, _FRAGMENTS_PER_CALL):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.int32))
        counts.append(np.bincount(encoding.word_ids, minlength=len(batch)))
    return _to_list_array(np.concatenate(ids), sizes_to_offsets(np.concatenate(counts)))


def _character_tables(bytes_by_id: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of how many characters start in each token and whether it starts mid-character."""
    data, bounds = flatten_bytes(pa.array(bytes_by_id, pa.binary()))
    is_continuation = (data & 0xC0) == 0x80
    return np.diff(sizes_to_offsets(~is_continuation)[bounds]), is_continuation.take(
        bounds[:-1], mode="clip"
    )


def _character_offsets(
    ids: np.ndarray,
    bounds: np.ndarray,
    char_counts: np.ndarray,
    starts_mid_char: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    char_offsets = sizes_to_offsets(char_counts[ids])
    text_starts = np.repeat(char_offsets[bounds[:-1]], np.diff(bounds))
    return (
        char_offsets[:-1] - starts_mid_char[ids] - text_starts,
        char_offsets[1:] - text_starts,
    )


def _flatten_ids(token_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened ids and row offsets. Ids are unsigned so that null and negative ones are out of vocabulary."""
    if pa.types.is_list(token_ids.type):
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        return ids.view(f"u{ids.itemsize}"), sizes_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
    data, bounds = flatten_bytes(
        token_ids.fill_null(b"") if token_ids.null_count else token_ids
    )
    return data.view("<u4"), bounds // 4


def _to_packed_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return to_binary_array(values.astype("<u4"), bounds)


def _to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        bounds.astype(np.int32), values.astype(np.int32, copy=False)
    )
