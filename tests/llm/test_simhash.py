import random

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from closepass.llm.queries import simhash_components
from closepass.llm.simhash import (
    drop_near_duplicates,
    simhash_groups,
    candidate_tile_pairs,
)
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpora import (
    ascii_lower,
    documents,
    apply_random_edits,
    generate_text,
    words,
)


def fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = [
        " ".join(tokens[n : n + 3]) for n in range(max(len(tokens) - 2, bool(tokens)))
    ]
    bits = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def reference_components(hashes, radius):
    labels = {}
    for root in range(len(hashes)):
        queue = [] if root in labels else [root]
        labels.setdefault(root, root)
        for node in queue:
            neighbours = [
                n
                for n, other in enumerate(hashes)
                if n not in labels and (hashes[node] ^ other).bit_count() <= radius
            ]
            labels |= dict.fromkeys(neighbours, root)
            queue += neighbours
    return [labels[node] for node in range(len(hashes))]


def test_fingerprints_and_components_match_brute_force(spark, corpus_dir, corpus_texts):
    hashes = list(map(fingerprint, corpus_texts))
    expected = zip(
        range(len(hashes)),
        (f"{value:016x}" for value in hashes),
        reference_components(hashes, 2),
    )
    assert_same_rows(simhash_components(spark, corpus_dir), expected)


def test_small_tiles_and_cells_preserve_chained_and_dense_components(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, 500)]
    for _ in range(150):
        texts += [
            apply_random_edits(rng, texts[0], 2),
            apply_random_edits(rng, texts[-1], 2),
        ]
    expected = reference_components(list(map(fingerprint, texts)), 3)
    assert 1 < len(set(expected)) < len(texts) / 2
    groups = simhash_groups(documents(spark, texts), radius=3, tile_rows=4, cell_rows=8)
    assert_same_rows(groups.drop("fingerprint"), enumerate(expected))


def test_tile_pairs_are_bounded_in_size_and_pruned_by_popcount(spark):
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 2000)
    pairs = to_tuples(
        candidate_tile_pairs(
            spark.createDataFrame(pa.table({"fingerprint": values})), 2, 16, 64
        )
    )
    for left, right in pairs:
        popcounts = [(value % 2**64).bit_count() for value in left + right]
        assert max(popcounts) - min(popcounts) <= 2 and max(len(left), len(right)) <= 32
    assert sum(len(left) * len(right) for left, right in pairs) < len(values) ** 2 / 20


def test_keeps_one_row_per_group_with_all_columns(spark):
    texts = ["a b c d", "A  b c\nD", "a b c d", None, "", "other words", "no id"]
    docs = documents(spark, texts, ids=[5, 3, 5, 9, 8, -1, None])
    deduplicated = drop_near_duplicates(docs.union(docs))
    assert deduplicated.columns == docs.columns
    assert sorted(row[:2] for row in deduplicated.collect()) == [
        (-1, "other words"),
        (3, "A  b c\nD"),
        (8, ""),
    ]


def test_empty_input_produces_no_groups(spark):
    assert simhash_groups(documents(spark, [])).count() == 0
