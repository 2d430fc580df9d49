import random
from collections import Counter

import corpus_pipeline
from closepass.llm.byte_bpe import decode
from closepass.llm.corpus import read_corpus, save_step
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    generate_text,
    table,
    words,
)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(10)
    clean = ["\n".join(generate_text(rng, 40) for _ in range(5)) for _ in range(60)]
    unique_text = generate_text(rng, 80)
    rewrapped = clean[2].replace("\n", " ")
    texts = [f"{text}\nAll rights reserved" for text in clean]
    texts += [
        clean[0],
        clean[5],
        f"{clean[1].splitlines()[0]} more\n{unique_text}",
        rewrapped,
        *EDGE_CASE_TEXTS,
    ]
    data_dir = write_data_folder(
        tmp_path,
        documents=table(texts, ["a" if n % 4 else "b" for n in range(len(texts))]),
    )

    docs, outputs = read_corpus(spark, data_dir), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = save_step(stage(spark, docs, data_dir))
        outputs[name] = sorted(docs.collect(), key=lambda row: row.doc_id)
        assert docs.columns == COLUMNS and all(
            row.n_chars == len(row.text) for row in outputs[name]
        )
    assert [row.text for row in outputs["quality_rules"]] == clean + texts[60:64]
    assert [row.text for row in outputs["line_dedup"]] == [
        *clean,
        "",
        "",
        unique_text,
        rewrapped,
    ]
    assert [row.text for row in outputs["near_dedup"]] == [*clean, "", unique_text]

    sampled_words, total = Counter(), 60 * 200 + 80
    for row in outputs["source_mixing"]:
        sampled_words[row.source] += len(words(row.text))
    assert (
        abs(sampled_words["a"] - total / 3) <= 64
        and abs(sampled_words["b"] - 2 * total / 3) <= 64
    )
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert_same_rows(
        decode(encoded).select("doc_id", "text"),
        [row[:2] for row in outputs["source_mixing"]],
    )


def test_fully_filtered_corpus_produces_no_tokens(spark, tmp_path):
    result = corpus_pipeline.run(
        spark,
        write_data_folder(
            tmp_path, documents=table(EDGE_CASE_TEXTS, [None] * len(EDGE_CASE_TEXTS))
        ),
    )
    assert (result.columns, result.count()) == (["doc_id", "n_tokens", "token_ids"], 0)
