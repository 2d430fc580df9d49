"""Task-local filters for the exact set-similarity join on lines (Xiao et al., WWW 2008).

A line can have only a bounded number of unmatched words in a match. With words sorted by ascending frequency, two
matching lines therefore share a word within their *prefixes*. In a large corpus even a rare word occurs in many
lines, so the prefix is extended until two words *of the same class* must be shared (Wang et al., SIGMOD 2016).
Words are hashed into classes, and the *signatures* of a line are the same-class word pairs within its prefix.

A word whose class has already occurred in the line is a *miss* unless it completes a shared pair. The number of
misses before a signature is its position, which bounds the overlap of two lines that share no earlier signature.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
from xxhash import xxh64_intdigest

from closepass.llm.arrays import (
    sizes_to_offsets,
    run_starts,
    find_runs,
    mix64,
    expand_counts,
    stable_argsort,
    word_bounds,
)
from closepass.llm.parcels import KEY_FIELDS

# ``line`` is the line's XXH64 hash as Spark computes it, and ``size`` is its distinct word count.
POSTING_DTYPE = np.dtype(
    [*KEY_FIELDS, ("line", "i8"), ("size", "i4"), ("misses", "i4")]
)

# Each word's sort key packs its line index, frequency level and hash into one integer.
_LEVEL_BITS, _HASH_BITS = 8, 45
MAX_LINES_PER_BATCH = 2 ** (64 - _LEVEL_BITS - _HASH_BITS)

_SPARK_SEED = 42


def may_match(threshold: Fraction, size, misses, other_size, other_misses):
    """Apply the length and positional filters. Accepts either 64-bit NumPy arrays or Spark columns."""
    numer, denom = threshold.as_integer_ratio()
    required = numer * (size + other_size)
    weight = numer + denom
    passes_length = (size * denom >= other_size * numer) & (
        other_size * denom >= size * numer
    )
    passes_position = ((size - misses) * weight >= required) & (
        (other_size - other_misses) * weight >= required
    )
    return passes_length & passes_position


def line_hashes(lines: Sequence[bytes]) -> np.ndarray:
    return np.array(
        [xxh64_intdigest(line, _SPARK_SEED) for line in lines], np.uint64
    ).view(np.int64)


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of each word. Words are read in 8-byte chunks."""
    padded = np.frombuffer(text + b" " * 8, np.uint8)
    chunks = np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))
    masks = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)

    def hash_chunks(starts, remaining):
        return mix64(
            (chunks[starts] & masks.take(remaining, mode="clip"))
            ^ mix64(remaining.view(np.uint64))
        )

    starts, ends = word_bounds(padded)
    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    long_word_idx, chunk_idx = expand_counts((lengths[long_words] - 1) // 8)
    word_idx = long_words[long_word_idx]
    offsets = 8 * (chunk_idx + 1)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(starts[word_idx] + offsets, lengths[word_idx] - offsets),
    )
    return starts, hashes >> (64 - _HASH_BITS)


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Quantise word counts to one byte each, on a log scale with four levels per doubling."""
    return (4 * np.log2(counts + 1.0)).astype(np.uint8)


def generate_postings(
    lines: Sequence[bytes], levels: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield signatures and their postings for at most ``MAX_LINES_PER_BATCH`` lines.

    Both lines of a match must use the same classes. The class count depends on the *scale* of the shorter line,
    which is its size rounded down to a power of two. Each line therefore emits signatures at its own scale, and
    also at the next lower scale if it could match a line of that scale.
    """
    words, sizes = _words_by_rarity(lines, levels)
    line_ids = line_hashes(lines)
    line_offsets = sizes_to_offsets(sizes)[:-1]

    def build_postings(signatures, line_idx, misses):
        records = np.zeros(len(line_idx), POSTING_DTYPE)
        records["line"], records["size"], records["misses"] = (
            line_ids[line_idx],
            sizes[line_idx],
            misses,
        )
        return mix64(signatures), records

    single_word_lines = np.flatnonzero(sizes == 1)
    yield build_postings(words[line_offsets[single_word_lines]], single_word_lines, 0)

    numer, denom = threshold.as_integer_ratio()
    min_match_size = -(-sizes * numer // denom)
    base_scale = 1 << np.log2(np.maximum(sizes, 1)).astype(np.int64)
    base = np.flatnonzero(sizes > 1)
    lower = np.flatnonzero((sizes > 1) & (min_match_size < base_scale))
    line_idx = np.concatenate([base, lower])
    scales = np.concatenate([base_scale[base], base_scale[lower] // 2])
    min_overlap = -(
        -(sizes[line_idx] + np.maximum(min_match_size[line_idx], scales))
        * numer
        // (numer + denom)
    )
    signatures, prefix_idx, misses = _prefix_pairs(
        words,
        line_offsets[line_idx],
        sizes[line_idx] - min_overlap,
        np.maximum(scales // 2, 1),
    )
    yield build_postings(
        signatures + scales[prefix_idx].view(np.uint64), line_idx[prefix_idx], misses
    )


def _words_by_rarity(
    lines: Sequence[bytes], levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each line's distinct word hashes, rarest first, and the count per line."""
    starts, hashes = word_hashes(b"\n".join(lines))
    line_starts = sizes_to_offsets(
        np.fromiter(map(len, lines), np.int64, len(lines)) + 1
    )
    line_keys = np.arange(len(lines), dtype=np.uint64) << (_LEVEL_BITS + _HASH_BITS)
    sort_keys = np.repeat(line_keys, np.diff(starts.searchsorted(line_starts))) | hashes
    sort_keys |= (
        levels[hashes.view(np.int64) & (len(levels) - 1)].astype(np.uint64)
        << _HASH_BITS
    )
    sort_keys.sort()
    sort_keys = sort_keys[run_starts(sort_keys)]
    return sort_keys & (2**_HASH_BITS - 1), np.diff(
        sort_keys.searchsorted(line_keys), append=len(sort_keys)
    )


def _prefix_pairs(
    words: np.ndarray,
    starts: np.ndarray,
    max_misses: np.ndarray,
    num_classes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, prefix index and miss count of each same-class word pair in the prefixes at ``starts``."""
    lengths = max_misses + num_classes + 1
    prefix_idx, ranks = expand_counts(lengths)
    prefix = words[starts[prefix_idx] + ranks]
    class_ids = sizes_to_offsets(num_classes)[prefix_idx] + (
        prefix.view(np.int64) & (num_classes - 1)[prefix_idx]
    )
    order = stable_argsort(class_ids)
    _, rank_in_class = expand_counts(find_runs(class_ids[order])[1])
    repeats = np.flatnonzero(rank_in_class)

    is_class_repeat = np.zeros(len(prefix), bool)
    is_class_repeat[order[repeats]] = True
    repeats_before = sizes_to_offsets(is_class_repeat)
    misses = (
        repeats_before[order[repeats]]
        - repeats_before[sizes_to_offsets(lengths)][prefix_idx[repeats]]
    )
    in_prefix = misses <= max_misses[prefix_idx[repeats]]
    repeats = repeats[in_prefix]
    misses = misses[in_prefix]

    repeat_idx, lags = expand_counts(rank_in_class[repeats])
    second = repeats[repeat_idx]
    return (
        mix64(prefix[order[second - lags - 1]]) + prefix[order[second]],
        prefix_idx[second],
        misses[repeat_idx],
    )
