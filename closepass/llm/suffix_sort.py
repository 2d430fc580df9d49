"""Hash-based suffix sorting within a single task.

Polynomial prefix hashes give the hash of any substring in constant time. A binary search over them finds the longest
common prefix (LCP) of two suffixes, and the next byte determines their order. Merge sort uses this comparison to sort
all groups of suffixes at once. The result is verified against the raw bytes, and the sort is retried with another
base if a hash collision has corrupted it.
"""

from collections.abc import Sequence

import numpy as np

from closepass.llm.arrays import sizes_to_offsets, expand_counts

# Odd bases for the hashes modulo 2**64, in the order in which they are tried.
HASH_BASES = (
    0x9E3779B97F4A7C15,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x27D4EB2F165667C5,
)


def powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, out=factors)


class HashedText:
    """Compares suffixes, given as arrays of start offsets, by their first ``depth`` bytes."""

    def __init__(self, text: np.ndarray, depth: int, base: int):
        self.text = text
        self.depth = depth
        self.shifts = powers(base, depth + 1)
        # prefixes[n + 1] = prefixes[n] * base + text[n], computed as a cumulative sum.
        self.prefixes = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(powers(pow(base, -1, 2**64), len(text)) * text, out=self.prefixes[1:])
        self.prefixes[1:] *= powers(base, len(text))
        self.windows = (
            self.prefixes[depth:] - self.prefixes[:-depth] * self.shifts[depth]
        )

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix of each pair of suffixes, capped at ``depth`` bytes."""
        lcp = np.full(len(left), self.depth)
        unequal = np.flatnonzero(self.windows[left] != self.windows[right])
        left = left[unequal]
        right = right[unequal]
        match_len = np.zeros(len(unequal), np.int64)
        hash_diff = self.prefixes[left] - self.prefixes[right]
        for bit in reversed(range(self.depth.bit_length())):
            probe = np.minimum(match_len + 2**bit, self.depth)
            is_match = (
                self.prefixes[left + probe] - self.prefixes[right + probe]
                == hash_diff * self.shifts[probe]
            )
            match_len = np.where(is_match, probe, match_len)
        lcp[unequal] = match_len
        return lcp

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        compare_offset = np.minimum(self.common_extension(left, right), self.depth - 1)
        return self.text[left + compare_offset] < self.text[right + compare_offset]


def sort_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    group_sizes: np.ndarray,
    depth: int,
    bases: Sequence[int] = HASH_BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix arrays of consecutive groups of ``starts``, and whether each suffix ties with its predecessor.

    Suffixes are ordered by their first ``depth`` bytes, which must all lie within the text. The sort is stable.
    """
    group_ids, ranks = expand_counts(group_sizes)
    successors = np.flatnonzero(ranks)
    strings = np.ndarray(max(len(text) - depth + 1, 0), f"S{depth}", text, strides=(1,))
    for base in bases:
        hashed = HashedText(text, depth, base)
        suffixes = _mergesort(
            hashed, starts, ranks, sizes_to_offsets(group_sizes)[1:][group_ids]
        )
        previous = suffixes[successors - 1]
        current = suffixes[successors]
        ties = np.zeros(len(suffixes), bool)
        ties[successors] = hashed.windows[previous] == hashed.windows[current]
        if _is_correctly_sorted(strings, previous, current, ties[successors]):
            return suffixes, ties
    raise RuntimeError("The hashes collided for every base")


def _mergesort(
    hashed: HashedText, starts: np.ndarray, ranks: np.ndarray, group_ends: np.ndarray
) -> np.ndarray:
    suffixes, width = starts.copy(), 1
    run_starts = np.flatnonzero(ranks)
    while len(run_starts):
        is_right = (ranks[run_starts] & width) > 0
        midpoints = run_starts[is_right]
        midpoints = midpoints[
            hashed.precedes(suffixes[midpoints], suffixes[midpoints - 1])
        ]
        _merge(
            hashed,
            suffixes,
            midpoints,
            width,
            np.minimum(width, group_ends[midpoints] - midpoints),
        )
        run_starts = run_starts[~is_right]
        width = 2 * width
    return suffixes


def _merge(
    hashed: HashedText,
    suffixes: np.ndarray,
    midpoints: np.ndarray,
    width: int,
    right_sizes: np.ndarray,
) -> None:
    """Merge the sorted runs around each midpoint in place, binary-searching the left run for each right-run suffix."""
    merge_ids, right_offsets = expand_counts(right_sizes)
    low = midpoints[merge_ids] - width
    high = midpoints[merge_ids]
    right = suffixes[high + right_offsets]
    while len(active := np.flatnonzero(low < high)):
        probes = (low[active] + high[active]) // 2
        is_before = hashed.precedes(right[active], suffixes[probes])
        high[active[is_before]] = probes[is_before]
        low[active[~is_before]] = probes[~is_before] + 1

    left = suffixes[(midpoints[:, None] + np.arange(-width, 0)).ravel()]
    # Keep the output positions unique even if a hash collision has produced incorrect comparisons.
    right_positions = np.maximum.accumulate(low) + right_offsets
    parents, offsets = expand_counts(width + right_sizes)
    positions = midpoints[parents] - width + offsets
    suffixes[positions] = -1
    suffixes[right_positions] = right
    suffixes[positions[suffixes[positions] < 0]] = left


def _is_correctly_sorted(
    strings: np.ndarray, previous: np.ndarray, current: np.ndarray, ties: np.ndarray
) -> bool:
    """Check that adjacent suffixes have equal bytes where their hashes tie, and are strictly ascending elsewhere."""
    for start in range(0, len(ties), 2**16):
        left, right, is_tie = (
            values[start : start + 2**16] for values in (previous, current, ties)
        )
        if strings[left[is_tie]].tobytes() != strings[right[is_tie]].tobytes():
            return False
        if not (strings[left[~is_tie]] < strings[right[~is_tie]]).all():
            return False
    return True
