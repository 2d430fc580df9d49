import math
import random
import re
from collections import Counter
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest

from closepass.llm import language_model
from closepass.llm.corpus import save_step
from closepass.llm.hidden_markov import HiddenMarkovModel
from closepass.llm.queries import language_model_scores
from closepass.llm.token_shards import add_up
from closepass.session import using_settings
from tests.compare import assert_same_rows, get_query_plan, to_tuples
from tests.llm.corpora import (
    ascii_lower,
    write_data_folder,
    documents,
    generate_text,
    table,
    words,
)


def tokens(text):
    return [*words(ascii_lower(text)), ""]


def random_model(num_symbols, num_states=3):
    dirichlet = np.random.default_rng(3).dirichlet
    return HiddenMarkovModel(
        dirichlet([1] * num_states),
        dirichlet([1] * num_states, num_states),
        dirichlet([1] * num_symbols, num_states).T,
    )


def test_baseline_scores_are_exact_and_model_outperforms_them_on_held_out_texts(
    spark, corpus_dir, corpus_texts
):
    held_out = [
        crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(len(corpus_texts))
    ]
    counts = Counter(
        token
        for text, excluded in zip(corpus_texts, held_out)
        if not excluded
        for token in tokens(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            held_out[doc_id],
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
        )
        + (
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in doc_tokens
            ),
        )
        for doc_id, doc_tokens in enumerate(map(tokens, corpus_texts))
    ]
    rows = language_model_scores(spark, corpus_dir).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(-math.inf < row.score < 0 for row in rows)
    gains = [
        (row.score - row.base_score) / row.n_tokens for row in rows if row.held_out
    ]
    assert np.mean(np.array(gains) > 0) > 0.9 and np.mean(gains) > 0.2


def test_forward_backward_matches_sum_over_all_paths():
    model = random_model(4)
    sequences = [[2], [0, 3, 3, 1, 2], [1, 1], [3, 0]]
    log_likelihoods = []
    counts = np.zeros((4 + 3 + 1, 3))
    for seq in sequences:
        paths = list(product(range(3), repeat=len(seq)))
        trans_probs = [
            math.prod(model.transitions[transition] for transition in pairwise(path))
            for path in paths
        ]
        probs = (
            np.array(
                [
                    model.initial[path[0]] * model.emissions[seq, path].prod()
                    for path in paths
                ]
            )
            * trans_probs
        )
        log_likelihoods.append(math.log10(sum(probs)))
        for path, prob in zip(paths, probs):
            for cell in [
                *zip(seq, path),
                *((4 + src, dst) for src, dst in pairwise(path)),
                (-1, path[0]),
            ]:
                counts[cell] += prob / sum(probs)
    symbols = np.concatenate(sequences)
    lengths = np.array(list(map(len, sequences)))
    assert model.log10_likelihoods(symbols, lengths) == pytest.approx(log_likelihoods)
    assert model.expected_counts(symbols, lengths) == pytest.approx(counts)


def test_distributed_counts_and_scores_match_single_process(spark):
    rng = random.Random(8)
    texts = [generate_text(rng, rng.randrange(40), 50) for _ in range(40)] + [
        None,
        generate_text(rng, 5000, 50),
    ]
    docs = documents(spark, texts * 2, ids=[None, *range(1, len(texts))] * 2)
    vocabulary = language_model.build_vocabulary(docs, max_symbols=10)
    encoded = language_model.encode_texts(docs, vocabulary)
    model = random_model(11)

    token_to_id = {
        token.decode(): n for n, token in enumerate(vocabulary.frequent.to_pylist())
    }
    symbols = np.array(
        [token_to_id.get(token, 10) for text in texts for token in tokens(text)]
    )
    lengths = np.array([len(tokens(text)) for text in texts])
    local_counts = 2 * model.expected_counts(symbols, lengths)
    assert language_model.expected_counts(encoded, model, 10**6) == pytest.approx(
        local_counts
    )

    rare = Counter(
        token
        for text in texts * 2
        for token in tokens(text)
        if token not in token_to_id
    )
    log_probs = {
        token: math.log10((count + 0.1) / (rare.total() + 0.1 * (len(rare) + 1)))
        for token, count in rare.items()
    }
    scores = model.log10_likelihoods(symbols, lengths) + [
        sum(log_probs.get(t, 0) for t in tokens(text)) for text in texts
    ]
    expected = [
        (doc_id or None, int(lengths[doc_id]), float(scores[doc_id]))
        for doc_id in range(len(texts))
    ]
    assert_same_rows(
        language_model.score(encoded, vocabulary, model).select(
            "doc_id", "n_known", "score"
        ),
        expected * 2,
    )


def test_chunked_text_counts_one_initial_state_and_all_transitions(spark):
    docs = documents(spark, [generate_text(random.Random(4), 2000, 50), "short"])
    encoded = language_model.encode_texts(
        docs, language_model.build_vocabulary(docs, max_symbols=10)
    )
    counts = language_model.expected_counts(encoded, random_model(11), 512)
    assert (counts[-1].sum(), counts[11:-1].sum()) == pytest.approx((2, 2001))
    assert counts == pytest.approx(
        language_model.expected_counts(encoded, random_model(11), 10**6)
    )


def test_rare_token_scores_higher_in_its_training_context(spark):
    rng = random.Random(5)
    texts = [
        " ".join([*rng.choices(topic, k=30), f"rare-{topic}"])
        for topic in ("abc", "xyz")
        for _ in range(30)
    ]
    docs = documents(spark, texts)
    vocabulary = language_model.build_vocabulary(docs, max_symbols=7)
    assert not [
        token for token in vocabulary.frequent.to_pylist() if token.startswith(b"rare")
    ]
    model = language_model.train(
        language_model.encode_texts(docs, vocabulary), vocabulary
    )
    eval_docs = language_model.encode_texts(
        documents(spark, ["a b c a rare-abc", "a b c a rare-xyz"]), vocabulary
    )
    in_context, out_of_context = sorted(
        language_model.score(eval_docs, vocabulary, model).collect()
    )
    assert in_context.base_score == pytest.approx(out_of_context.base_score)
    assert in_context.score > out_of_context.score + 0.5


def test_training_with_rare_token_table_matches_in_memory_training(spark):
    rng = random.Random(7)
    texts = [generate_text(rng, rng.randrange(60), 80) for _ in range(30)] + [None]
    docs = documents(spark, texts * 2, ids=[None, *range(1, len(texts))] * 2)
    vocabulary = language_model.build_vocabulary(docs, max_symbols=10)
    trained = language_model.train(
        language_model.encode_texts(docs, vocabulary),
        vocabulary,
        states=3,
        iterations=3,
    )

    counts = Counter(token for text in texts * 2 for token in tokens(text))
    all_tokens = dict.fromkeys(
        [
            *(token.decode() for token in vocabulary.frequent.to_pylist()),
            *counts,
            "unseen",
        ]
    )
    token_to_id = {token: n for n, token in enumerate(all_tokens)}
    smoothed = np.array([counts[token] + 0.1 for token in all_tokens])
    frequencies = np.append(smoothed[:10], smoothed[10:].sum()) / smoothed.sum()
    rare_probs = smoothed[10:, None] / smoothed[10:].sum()

    def encode_sequences(batch):
        sequences = [[token_to_id[token] for token in tokens(text)] for text in batch]
        return np.concatenate(sequences), np.array(list(map(len, sequences)))

    def expand_rare_emissions(model, rare_weights):
        emissions = np.vstack(
            [
                model.emissions[:10],
                model.emissions[10] * rare_weights / rare_weights.sum(axis=0),
            ]
        )
        return HiddenMarkovModel(model.initial, model.transitions, emissions)

    reference = expand_rare_emissions(
        HiddenMarkovModel.perturbed(frequencies, 3, 0), rare_probs
    )
    for _ in range(3):
        frequent, rare, transitions = np.split(
            reference.expected_counts(*encode_sequences(texts * 2)),
            [10, len(all_tokens)],
        )
        pooled = HiddenMarkovModel.from_counts(
            np.vstack([frequent, rare.sum(axis=0), transitions]), frequencies
        )
        reference = expand_rare_emissions(pooled, rare + 0.25 * len(rare) * rare_probs)
    eval_texts = [*texts, f"unseen {texts[0]} unseen"]
    encoded = language_model.encode_texts(documents(spark, eval_texts), vocabulary)
    scores = language_model.score(encoded, vocabulary, trained)
    expected = reference.log10_likelihoods(*encode_sequences(eval_texts))
    assert [row.score for row in sorted(scores.collect())] == pytest.approx(expected)


def test_training_checkpoint_size_does_not_grow_with_rare_token_repeats(
    spark, monkeypatch
):
    def measure_saved_bytes(repeats):
        docs = documents(
            spark,
            [
                " ".join([generate_text(random.Random(seed), 100)] * repeats)
                for seed in range(6)
            ],
        ).coalesce(1)
        vocabulary = language_model.build_vocabulary(docs, max_symbols=2)
        encoded = language_model.encode_texts(docs, vocabulary)
        sizes = []

        def save_and_measure(df):
            sizes.append((saved_df := save_step(df)).toArrow().nbytes)
            return saved_df

        with monkeypatch.context() as patch:
            patch.setattr(language_model, "save_step", save_and_measure)
            language_model.train(encoded, vocabulary, iterations=2)
        return sum(sizes)

    assert 0 < measure_saved_bytes(50) < 1.1 * measure_saved_bytes(1)


def test_scores_are_independent_of_block_and_shard_sizes(spark, monkeypatch):
    rng = random.Random(9)
    docs = documents(
        spark,
        [generate_text(rng, rng.randrange(80), 300) for _ in range(30)]
        + [None, "never seen"],
    )

    def train_and_score():
        vocabulary = language_model.build_vocabulary(
            docs.where("doc_id < 25"), max_symbols=10
        )
        encoded = language_model.encode_texts(docs, vocabulary)
        model = language_model.train(
            encoded.where("doc_id < 20"), vocabulary, states=3, iterations=2
        )
        scores = np.array(
            sorted(language_model.score(encoded, vocabulary, model).collect())
        )
        return (
            scores,
            encoded.texts.select("block").distinct().count(),
            vocabulary.shards,
        )

    coarse_scores, *coarse_split_counts = train_and_score()
    for name, size in {
        "_BYTES_AT_ONCE": 1,
        "_BYTES_PER_BLOCK": 1,
        "_TOKENS_PER_SHARD": 1,
    }.items():
        monkeypatch.setattr(language_model, name, size)
    fine_scores, *fine_split_counts = train_and_score()
    assert max(coarse_split_counts) <= 4 and min(fine_split_counts) >= 30
    assert fine_scores == pytest.approx(coarse_scores)


def test_iteration_shuffles_vectors_once_each_way_and_never_texts_or_routing_data(
    spark, monkeypatch
):
    docs = documents(
        spark, [generate_text(random.Random(seed), 100) for seed in range(6)]
    )
    vocabulary = language_model.build_vocabulary(docs, max_symbols=2)
    encoded = language_model.encode_texts(docs, vocabulary)
    shuffles_by_step = []

    def record_shuffles(df):
        exchange_inputs = re.findall(
            r"^\(\d+\) Exchange\nInput .*", get_query_plan(df), re.MULTILINE
        )
        shuffles_by_step.append(
            [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]
        )
        return df

    monkeypatch.setattr(
        language_model, "save_step", lambda df: save_step(record_shuffles(df))
    )
    monkeypatch.setattr(
        language_model, "add_up", lambda *args: record_shuffles(add_up(*args))
    )
    model = language_model.train(encoded.where("doc_id > 0"), vocabulary, iterations=2)
    language_model.score(encoded, vocabulary, model)
    assert [len(shuffles) for shuffles in shuffles_by_step] == [1] * 5
    assert not any(
        columns & {"symbols", "rare", "numbers"} for (columns,) in shuffles_by_step
    )


def test_symbol_counts_are_aggregated_across_blocks_before_shuffle(spark, monkeypatch):
    docs = documents(spark, ["the same few words", None] * 8).repartition(4)
    vocabulary = language_model.build_vocabulary(docs)
    original_collect = language_model._collected
    blocks_per_task = []

    def record_and_collect(partials_df, model):
        per_task_df = (
            partials_df.selectExpr("block", "spark_partition_id() AS task")
            .distinct()
            .groupBy("task")
            .count()
        )
        blocks_per_task.extend(num_blocks for _, num_blocks in per_task_df.collect())
        return original_collect(partials_df, model)

    monkeypatch.setattr(language_model, "_collected", record_and_collect)
    language_model.train(
        language_model.encode_texts(docs, vocabulary), vocabulary, iterations=1
    )
    assert blocks_per_task == [4]


def test_edge_case_scores_are_unchanged_when_saved_rows_are_reshuffled(spark):
    rng = random.Random(6)
    texts = [*(generate_text(rng, 40, 60) for _ in range(12)), None, "", " \n"]
    docs = documents(spark, texts * 2, ids=[None, 1, *range(1, len(texts) - 1)] * 2)
    vocabulary = language_model.build_vocabulary(docs, max_symbols=5)
    encoded = language_model.encode_texts(docs, vocabulary)
    model = language_model.train(encoded, vocabulary, states=3, iterations=1)
    expected = to_tuples(language_model.score(encoded, vocabulary, model))
    assert len(expected) == 2 * len(texts)

    with using_settings(spark, {"spark.sql.sources.bucketing.enabled": "false"}):
        assert_same_rows(language_model.score(encoded, vocabulary, model), expected)
    with using_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        reencoded = language_model.encode_texts(docs, vocabulary)
        assert_same_rows(language_model.score(reencoded, vocabulary, model), expected)


@pytest.mark.parametrize("texts", [[], ["never seen"]])
def test_empty_training_set_makes_every_token_unknown_with_probability_one(
    spark, tmp_path, texts
):
    held_out_id = next(
        doc_id for doc_id in range(100) if crc32(str(doc_id).encode()) % 10 == 0
    )
    data_dir = write_data_folder(
        tmp_path, documents=table(texts, ids=[held_out_id] * len(texts))
    )
    assert_same_rows(
        language_model_scores(spark, data_dir),
        [(held_out_id, True, 3, 0, 0, 0.0, 0.0)] * len(texts),
    )
