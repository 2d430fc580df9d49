import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from closepass.llm.line_dedup import remove_repeated_lines
from closepass.llm.line_signatures import may_match, generate_postings
from closepass.llm.queries import deduplicated_lines
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, apply_random_edits, generate_text, words


def is_similar(left, right, threshold):
    overlap = len(left & right)
    return (
        overlap * threshold.denominator
        >= (len(left) + len(right) - overlap) * threshold.numerator
    )


def brute_force(texts, threshold=Fraction(4, 5)):
    """Deduplicate lines by comparing each with every earlier line whose size could meet the Jaccard threshold."""
    seen_by_size = defaultdict(set)
    for doc_id, text in enumerate(texts):
        lines, removed = (text or "").split("\n"), []
        for line_index, line in enumerate(lines):
            word_set = frozenset(words(line))
            sizes = range(
                int(len(word_set) * threshold), int(len(word_set) / threshold) + 1
            )
            if word_set and any(
                is_similar(word_set, seen, threshold)
                for size in sizes
                for seen in seen_by_size[size]
            ):
                removed.append(line_index)
            seen_by_size[len(word_set)].add(word_set)
        yield doc_id, text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), removed


def generate_near_threshold_lines(seed, num_lines):
    rng, lines = random.Random(seed), []
    while len(lines) < num_lines:
        size = rng.choice([1, 2, 3, 4, 5, 8, 9, 17, 20, 36, 75])
        original = generate_text(rng, size, vocabulary=300)
        lines += [
            apply_random_edits(rng, original, rng.randint(0, 2 + size // 4))
            for _ in range(rng.choice([2, 4, 6, 60]))
        ]
    rng.shuffle(lines)
    return lines[:num_lines]


def test_corpus_deduplication_matches_brute_force(spark, corpus_dir, corpus_texts):
    assert_same_rows(
        deduplicated_lines(spark, corpus_dir).drop("n_removed"),
        brute_force(corpus_texts),
    )


def test_near_duplicate_clusters_around_threshold_match_brute_force(spark):
    lines = generate_near_threshold_lines(3, 1500)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    result = remove_repeated_lines(documents(spark, texts), counter_bits=8)
    assert_same_rows(
        result.select("doc_id", "text", "removed_lines"), brute_force(texts)
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(51, 100), Fraction(2, 3), Fraction(4, 5), Fraction(1)]
)
def test_candidate_filters_have_no_false_negatives_and_few_false_positives(threshold):
    lines = sorted(set(generate_near_threshold_lines(4, 500)))
    levels = np.random.default_rng(0).integers(0, 9, 64).astype(np.uint8)
    inverted_index = defaultdict(list)
    for line_index, line in enumerate(lines):
        for signatures, records in generate_postings(
            [line.encode()], levels, threshold
        ):
            for signature, record in zip(signatures, records):
                inverted_index[signature].append(
                    (line_index, int(record["size"]), int(record["misses"]))
                )
    candidates = {
        (left[0], right[0])
        for postings in inverted_index.values()
        for left, right in combinations(postings, 2)
        if may_match(threshold, *left[1:], *right[1:])
    }
    sets = [set(words(line)) for line in lines]
    matches = {
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if sets[a] and is_similar(sets[a], sets[b], threshold)
    }
    assert matches and matches <= candidates and len(candidates) < len(lines) ** 2 / 10


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    cases = {
        -7: ("a b c d\n\n \nsolo", "a b c d\n\n \nsolo"),
        2: ("e d c b a a\n\nsolo\nsolo!", "\nsolo!"),
        3: ("a b c d e f", ""),
        2**62: ("a b c\nA b c d\na b c", "a b c\nA b c d"),
        5: (None, None),
        None: ("solo", "solo"),
    }
    docs = documents(spark, [before for before, _ in cases.values()], ids=list(cases))
    result = remove_repeated_lines(docs.union(docs))
    assert set(result.columns) == set(docs.columns)
    assert_same_rows(
        result.select("doc_id", "text", "line"),
        [(doc_id, after, "extra") for doc_id, (_, after) in cases.items()] * 2,
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        remove_repeated_lines(documents(spark, []), threshold=0.5)


def test_rows_sharing_doc_id_drop_only_their_own_duplicate_lines(spark):
    cases = [
        (1, "a b c d e\nf g", "a b c d e\nf g", []),
        (2, "f g\nnew words\na b c d", "new words", [0, 2]),
        (2, "first\nf g\nthird", "first\nthird", [1]),
        (2, "only", "only", []),
        (2, None, None, []),
    ]
    ids, texts, expected_texts, expected_removed = zip(*cases)
    result = remove_repeated_lines(documents(spark, texts, ids=ids))
    assert_same_rows(
        result.select("doc_id", "text", "removed_lines"),
        zip(ids, expected_texts, expected_removed),
    )
