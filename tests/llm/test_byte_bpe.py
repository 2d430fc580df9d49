import os
import random
import struct
from base64 import b64decode
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from closepass.llm.byte_bpe import decode, encode
from closepass.llm.queries import bpe_round_trip
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, write_data_folder, documents, table

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def vocabulary_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def generate_edge_case_texts():
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        " ",
        " ",
        "　",
        "\x85",
        "\x1c",
        "\0",
        "'s",
        "'",
        "a",
        "É",
        "7",
        "²",
        "!",
    ]
    rng = random.Random(9)
    return [
        "".join(
            rng.choices([*fragments, "🙂", "漢", "<|endoftext|>"], k=rng.randrange(25))
        )
        for _ in range(3000)
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_decode_to_original_text(
    spark, corpus_texts, tmp_path, name
):
    lines = map(bytes.split, vocabulary_file(name).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = corpus_texts + generate_edge_case_texts()
    expected = []
    for doc_id, text in enumerate(text or "" for text in texts):
        ids = encoding.encode_ordinary(text)
        digests = (
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    data_dir = write_data_folder(tmp_path, documents=table(texts))
    assert_same_rows(
        bpe_round_trip(spark, data_dir, str(vocabulary_file(name))).drop(
            "offsets_sha256"
        ),
        expected,
    )


def test_token_ids_and_offsets_match_full_text_encoding(spark):
    tokenizer = Tokenizer.from_file(str(vocabulary_file("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    texts = EDGE_CASE_TEXTS + generate_edge_case_texts()
    for text, row in zip(
        texts, sorted(decode(encode(documents(spark, texts))).collect()), strict=True
    ):
        expected = tokenizer.encode(text or "", add_special_tokens=False)
        assert (row.token_ids, list(zip(row.token_starts, row.token_ends))) == (
            expected.ids,
            expected.offsets,
        )
        assert (row.n_tokens, row.text) == (len(expected.ids), text or "")


def test_round_trip_offsets_hash_matches_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(str(vocabulary_file("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    texts = EDGE_CASE_TEXTS + generate_edge_case_texts()
    expected = []
    for doc_id, text in enumerate(texts):
        offsets = tokenizer.encode(text or "", add_special_tokens=False).offsets
        flat_offsets = [start for start, _ in offsets] + [end for _, end in offsets]
        expected.append(
            (
                doc_id,
                sha256(
                    struct.pack(f"<{len(flat_offsets)}I", *flat_offsets)
                ).hexdigest(),
            )
        )
    result = bpe_round_trip(spark, write_data_folder(tmp_path, documents=table(texts)))
    assert_same_rows(result.select("doc_id", "offsets_sha256"), expected)


def test_decode_reassembles_multi_token_character_or_replaces_it_if_truncated(spark):
    first, second = encode(documents(spark, ["🙂", "🙂"], ids=[None, None])).collect()
    ids = first.token_ids
    assert len(ids) > 1 and first == second
    rows = [(0, ids), (1, ids[:-1]), (2, None), (3, [-1, None, 10**6]), (4, [50256])]
    encoded = spark.createDataFrame(rows, "n int, token_ids array<int>").selectExpr(
        "*", "1 AS text"
    )
    decoded = decode(encoded, str(vocabulary_file("byte_bpe_50k.json")))
    assert_same_rows(
        decoded.select("n", "text"), enumerate(["🙂", "�", "", "", "<|endoftext|>"])
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_tokens(spark, texts):
    assert [
        row.text
        for row in decode(encode(documents(spark, texts), packed=True)).collect()
    ] == [""] * len(texts)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode(documents(spark, []), str(vocabulary_file("word_bpe_49k.json")))
