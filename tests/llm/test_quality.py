import random
import re
from collections import Counter

import pytest

from closepass.llm.quality import apply_quality_rules
from closepass.llm.queries import quality_verdicts
from tests.compare import assert_same_rows, get_plan_operators
from tests.llm.corpora import (
    write_data_folder,
    documents,
    apply_random_edits,
    generate_text,
    table,
    words,
)


def reference_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = len(
        {
            n + offset
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * repeated > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_metrics_match_python_reference(spark, corpus_texts, tmp_path):
    def make_distinct_words(count, prefix):
        return " ".join(f"{prefix}{n}" for n in range(count))

    boundary_texts = [
        make_distinct_words(49, "a"),
        make_distinct_words(50, "b"),
        "a a a",
        "a a a a",
        "a\n \na\n \na\r\n",
    ]
    boundary_texts += [
        f"{make_distinct_words(15, 'c')} {make_distinct_words(gap, 'd')} {make_distinct_words(15, 'c')}"
        for gap in (29, 30)
    ]
    texts = corpus_texts + boundary_texts
    rows = quality_verdicts(
        spark, write_data_folder(tmp_path, documents=table(texts))
    ).collect()
    assert_same_rows(
        [row[:7] for row in rows],
        [(n, *reference_metrics(text)) for n, text in enumerate(texts)],
    )
    assert not any(row.kept for row in rows if row.base_failed)
    assert sum(row.kept for row in rows) >= 0.99 * sum(
        not row.base_failed for row in rows
    )


def test_removes_boilerplate_per_host_and_rejects_depleted_documents(spark):
    rng = random.Random(6)
    bodies = [generate_text(rng, 80) for _ in range(12)]
    banner = generate_text(rng, 60)
    duplicate = generate_text(rng, 90)
    rows = [
        (None, f"Page {n}, of MANY!\n\n{bodies[n]}\n{banner}", f"\n{bodies[n]}", True)
        for n in range(5)
    ]
    rows += [(None, f"page 99 of many\n{banner}\nfew words", "few words", False)]
    rows += [
        ("other", f"{bodies[n]}\n{banner}", f"{bodies[n]}\n{banner}", True)
        for n in range(5, 10)
    ]
    rows += [("other", duplicate, duplicate, True)] * 20 + [
        ("other", None, None, False),
        ("other", "", "", False),
    ]
    sources, texts, cleaned, expected_kept = zip(*rows)
    docs = documents(spark, texts, sources)
    result = apply_quality_rules(docs.union(docs)).select(
        "doc_id", "text", "kept", "line"
    )
    assert_same_rows(
        result,
        [(n, cleaned[n], expected_kept[n], "extra") for n in range(len(rows))] * 2,
    )


@pytest.mark.parametrize("copies", [30, 300])
def test_removes_large_host_boilerplate_but_keeps_original_of_near_duplicates(
    spark, copies
):
    rng = random.Random(3)
    bodies = [generate_text(rng, 60) for _ in range(4000)]
    footers = (
        ["\nAll rights reserved."] * 28
        + ["\nAccept cookies"] * 6
        + ["\nWith thanks"] * 5
    )
    texts = [body + footer for body, footer in zip(bodies, footers)] + bodies[
        len(footers) :
    ]
    original = "\n".join(generate_text(rng, 40) for _ in range(5))
    group = [original, *(apply_random_edits(rng, original, 6) for _ in range(copies))]
    docs = documents(
        spark, texts + [text + footers[0] for text in group[:3]] + group[3:]
    )
    rows = sorted(apply_quality_rules(docs).select("doc_id", "text", "kept").collect())
    expected = bodies[:34] + texts[34:] + (group if copies == 30 else [original])
    assert [row[1:] for row in rows[: len(expected)]] == [
        (text, True) for text in expected
    ]


def test_removes_template_above_count_limit_regardless_of_host_share(spark):
    rng = random.Random(4)
    banner = generate_text(rng, 90)
    stubs = [f"{banner}\n{generate_text(rng, 5)}" for _ in range(101)]
    result = apply_quality_rules(
        documents(spark, stubs + [generate_text(rng, 8) for _ in range(12_000)])
    )
    assert_same_rows(
        result.where("depleted").select("doc_id"), [(n,) for n in range(1, 101)]
    )


def test_uses_no_python_udfs_and_handles_empty_input(spark):
    result = apply_quality_rules(documents(spark, ["some text"], ids=[None]))
    assert not [
        operator
        for operator in get_plan_operators(result)
        if re.search("Python|Pandas|Arrow", operator)
    ]
    assert [row.kept for row in result.collect()] == [False]
    assert apply_quality_rules(documents(spark, [])).count() == 0


def test_rows_with_same_id_are_cleaned_independently(spark):
    rng = random.Random(12)
    bodies = [generate_text(rng, 80) for _ in range(8)]
    rows = [(n, "web", f"Accept cookies\n{bodies[n]}", bodies[n], 14) for n in range(6)]
    rows += [(0, "web", f"A title\n{bodies[6]}", f"A title\n{bodies[6]}", 0)]
    rows += [
        (1, "web", f"{bodies[7]}\nACCEPT COOKIES!", bodies[7], 15),
        (2, "books", rows[2][2], rows[2][2], 0),
    ]
    ids, sources, texts, cleaned, removed_chars = zip(*rows)
    result = apply_quality_rules(documents(spark, texts, sources, ids))
    assert_same_rows(
        result.select("doc_id", "text", "removed_chars"),
        zip(ids, cleaned, removed_chars),
    )
