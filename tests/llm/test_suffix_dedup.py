import random
import re
from hashlib import sha256
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closepass.llm import suffix_dedup
from closepass.llm.queries import repeated_substrings
from closepass.llm.suffix_dedup import remove_repeated_substrings
from closepass.llm.suffix_sort import HASH_BASES, sort_suffixes
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, apply_random_edits, generate_text


def brute_force(texts, width):
    """Yield the byte length, removed spans and remaining bytes of each text."""
    seen = set()
    for data in ((text or "").encode() for text in texts):
        windows = [
            data[start : start + width] for start in range(len(data) - width + 1)
        ]
        keep_mask = bytearray(b"\1" * len(data))
        for start in (start for start, window in enumerate(windows) if window in seen):
            keep_mask[start : start + width] = bytes(width)
        seen.update(windows)
        yield len(data), [
            match.span() for match in re.finditer(b"\0+", keep_mask)
        ], bytes(compress(data, keep_mask))


def outcome(df):
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    ]


def test_removed_bytes_match_brute_force(spark, corpus_dir, corpus_texts):
    expected = [
        (n, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for n, (size, spans, remaining) in enumerate(brute_force(corpus_texts, 50))
    ]
    assert_same_rows(repeated_substrings(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("width", "common_anchor_runs"), [(50, 20), (50, 10**6), (9, 40)]
)
def test_handles_duplicates_common_phrases_and_periodic_texts(
    spark, width, common_anchor_runs
):
    rng = random.Random(7)
    passage = generate_text(rng, 60)
    phrase = generate_text(rng, 8)
    texts = (
        [passage] * 120
        + [apply_random_edits(rng, passage, 3) for _ in range(120)]
        + ["ab" * 300, "ba" * 40, "a" * 70] * 2
    )
    texts += [
        f"{generate_text(rng, 9)} {phrase} {generate_text(rng, 9)}" for _ in range(200)
    ]
    texts += ["".join(rng.choices("\0é", k=rng.randrange(80))) for _ in range(60)]
    rng.shuffle(texts)
    result = remove_repeated_substrings(
        documents(spark, texts), width, common_anchor_runs
    )
    assert sorted(outcome(result)) == [
        (n, *expected) for n, expected in enumerate(brute_force(texts, width))
    ]


def test_incremental_bucket_deduplication_finds_all_repeats(spark, monkeypatch):
    # Make batches too small to deduplicate before the shuffle, and make buckets read parcels almost one at a time.
    monkeypatch.setattr(suffix_dedup, "_BYTES_AT_ONCE", 500)
    monkeypatch.setattr(suffix_dedup, "_SNIPPETS_HELD", 150)
    rng = random.Random(14)
    passage = generate_text(rng, 50)
    texts = [apply_random_edits(rng, passage, rng.randrange(2)) for _ in range(300)] + [
        f"{passage} " * 30
    ]
    result = remove_repeated_substrings(documents(spark, texts))
    assert sorted(outcome(result)) == [
        (n, *expected) for n, expected in enumerate(brute_force(texts, 50))
    ]


def test_long_repetitive_texts_match_brute_force(spark):
    rng = random.Random(11)
    seen_text = generate_text(rng, 12)
    phrase = generate_text(rng, 20)
    texts = [
        seen_text,
        "word " * 100_000,
        f"{phrase} {seen_text} " * 2000,
        "a" * 200_000,
        f"{'word ' * 30}{'a' * 100_000}b",
    ]
    result = remove_repeated_substrings(documents(spark, texts))
    assert sorted(outcome(result)) == [
        (n, *expected) for n, expected in enumerate(brute_force(texts, 50))
    ]


def test_match_requires_full_width_in_one_earlier_document(spark):
    a = "".join(map(chr, range(65, 115)))
    rows = [
        (-5, a[:25]),
        (-4, a[25:]),
        (3, a + a),
        (3, a + a),
        (4, a[:49]),
        (2**40, f"<{a}>"),
        (None, a),
        (9, None),
    ]
    ids, texts = zip(*rows)
    unchanged = [
        (n, len(text or ""), [], (text or "").encode())
        for n, text in rows
        if n != 2**40
    ]
    result = remove_repeated_substrings(
        documents(spark, texts, ids=ids).coalesce(1).sortWithinPartitions("doc_id")
    )
    assert_same_rows(outcome(result), [*unchanged, (2**40, 52, [(1, 51)], b"<>")])


def test_rows_with_same_id_are_deduplicated_independently(spark):
    rng = random.Random(13)
    seen_text = generate_text(rng, 30)
    versions = [
        f"{seen_text} {generate_text(rng, 40)}",
        f"{generate_text(rng, 40)} {seen_text}",
        generate_text(rng, 90),
        f"{seen_text} " * 40,
        None,
    ]
    expected = [(2, *list(brute_force([seen_text, text], 50))[1]) for text in versions]
    result = remove_repeated_substrings(
        documents(spark, [seen_text, *versions], ids=[1] + [2] * len(versions))
    )
    assert_same_rows(outcome(result.where("doc_id = 2")), expected)


def test_empty_input_produces_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=8, max_size=120),
    st.integers(1, 8),
    st.integers(0, 100),
)
def test_suffixes_are_sorted_even_if_the_first_hash_collides(
    values, depth, split_index
):
    text = np.array(values, np.uint8)
    starts = list(range(len(values) - depth + 1))
    groups = [starts[:split_index], starts[split_index:]]
    # Base 1 reduces the hash to the sum of the bytes, which makes collisions likely.
    suffixes, ties = sort_suffixes(
        text,
        np.array(starts),
        np.array(list(map(len, groups))),
        depth,
        (1, *HASH_BASES),
    )
    expected = sorted(
        (n, values[start : start + depth], start)
        for n, group in enumerate(groups)
        for start in group
    )
    assert suffixes.tolist() == [start for *_, start in expected]
    assert ties.tolist() == [False] + [
        prev[:2] == curr[:2] for prev, curr in zip(expected, expected[1:])
    ]


def test_unresolved_hash_collision_raises():
    with pytest.raises(RuntimeError, match="collided"):
        sort_suffixes(
            np.frombuffer(b"aba", np.uint8),
            np.array([0, 1]),
            np.array([2]),
            2,
            bases=[1],
        )
