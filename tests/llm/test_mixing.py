import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from closepass.llm.mixing import (
    allocate_capped_shares,
    mix_sources,
    build_mixed_blocks,
    build_mixed_documents,
    permute_indexes,
)
from closepass.llm.queries import source_mix
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpora import documents, words


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: n % 3 + 1 for n, name in enumerate(names)}, {}
    while True:
        per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[n] for n in names if n not in capped
        )
        targets = {name: capped.get(name, per_weight * weights[name]) for name in names}
        if not (
            over_cap := {
                name: 3 * sizes[name]
                for name in names
                if targets[name] > 3 * sizes[name]
            }
        ):
            return targets
        capped |= over_cap


@pytest.fixture(scope="module")
def numbered(spark):
    """Return a source-skewed DataFrame and its texts, where each word encodes its document ID and position."""
    rng = random.Random(5)
    texts = [
        " ".join(f"{n}.{position}" for position in range(rng.randrange(60)))
        for n in range(300)
    ]
    return (
        documents(
            spark,
            texts,
            ["tiny"] * 4 + [None] * 56 + ["large"] * 230 + ["unwanted"] * 10,
        ),
        texts,
    )


WEIGHTS = {"tiny": 1, None: 2, "large": 1}


def test_source_word_counts_are_within_half_a_block_of_target(
    spark, corpus, corpus_dir
):
    sizes, sampled_words = Counter(), Counter()
    for row in corpus.to_pylist():
        sizes[row["source"]] += len(words(row["text"]))
    targets = reference_targets(sizes)
    for row, doc in zip(
        sorted(source_mix(spark, corpus_dir).collect()), corpus.to_pylist(), strict=True
    ):
        assert (row.size, row.source_size) == (
            len(words(doc["text"])),
            sizes[doc["source"]],
        )
        assert (
            row.target == pytest.approx(targets[doc["source"]])
            and 0 <= row.taken <= 3 * row.size
        )
        sampled_words[doc["source"]] += row.taken
    assert all(abs(sampled_words[name] - targets[name]) <= 64 for name in targets)


def test_blocks_contain_planned_words_and_shards_mix_sources(numbered):
    docs, texts = numbered
    mixture = mix_sources(docs, WEIGHTS, block_words=8, shard_blocks=32)
    blocks = build_mixed_blocks(docs, mixture).collect()
    sources = {row.source: row for row in mixture.sources.collect()}
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    assert sum(len(words(" ".join(block.texts))) != 8 for block in blocks) <= 3 * len(
        WEIGHTS
    )

    word_counts = Counter(
        word for block in blocks for text in block.texts for word in words(text)
    )
    for rows, expected in (
        (texts[:4], {3}),
        (texts[4:60], {3}),
        (texts[60:290], {0, 1}),
        (texts[290:], {0}),
    ):
        assert {word_counts[word] for text in rows for word in words(text)} == expected
    per_shard = Counter(
        block.shard for block in blocks if block.source_no == sources["large"].source_no
    )
    assert len(per_shard) >= len(blocks) // 32 and len(set(per_shard.values())) > 3

    rows = build_mixed_documents(docs.union(docs), mixture)
    assert rows.columns == docs.columns
    assert (
        Counter(word for row in rows.collect() for word in words(row.text))
        == word_counts
    )


def test_mix_depends_on_seed_but_not_on_partitioning_or_duplicates(numbered):
    docs, _ = numbered
    baseline = to_tuples(mix_sources(docs, block_words=8).pieces)
    assert_same_rows(
        mix_sources(docs.union(docs).repartition(5), block_words=8).pieces, baseline
    )
    assert set(to_tuples(mix_sources(docs, block_words=8, seed=1).pieces)) != set(
        baseline
    )


def test_full_epoch_preserves_texts(spark):
    texts = [" a  b\nc ", None, "", "é " * 50, "no id"]
    docs = documents(spark, texts, ids=[1, 2, 3, 4, None])
    mixed = build_mixed_documents(docs, mix_sources(docs, total_share=2, block_words=2))
    assert_same_rows(mixed.select("doc_id", "text"), [(1, texts[0]), (4, texts[3])] * 2)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    mixture = mix_sources(documents(spark, texts))
    assert (mixture.documents.count(), mixture.pieces.count()) == (len(texts), 0)


def test_redistributed_excess_respects_source_caps():
    assert allocate_capped_shares(Fraction(90), [1, 1, 1, 0], [10, 35, 1000, 1000]) == [
        10,
        35,
        45,
        0,
    ]
    assert allocate_capped_shares(Fraction(90), [1, 2], [10, 0]) == [10, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_each_key_selects_a_permutation(size):
    first, second = (
        permute_indexes(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        )
        for key in (1, 99)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or (first != second).mean() > 0.6
