"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "line number place size words spans kept measures removed_lines fingerprint content row pieces count".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two WORDS",
    "  spaces   around\tand\r\nwithin  \n",
    "ÉCOLE İstanbul ß 漢字 🙂 a b c\x85d\x1ce\x00f",
    "ha " * 400,
    "x" * 3000,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random text heavily skewed towards the first few words of the vocabulary."""
    return " ".join(
        _number_to_word(int(vocabulary ** rng.random())) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randrange(2)] = [
            _number_to_word(rng.randrange(10**6))
        ] * rng.randrange(2)
    return " ".join(tokens)


def table(
    texts: Sequence[str | None],
    sources: Iterable | None = None,
    ids: Iterable | None = None,
) -> pa.Table:
    return pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.nulls(len(texts), pa.string()),
            "source": pa.array(
                ["web"] * len(texts) if sources is None else sources, pa.string()
            ),
            "n_chars": pa.array(
                [None if text is None else len(text) for text in texts], pa.int64()
            ),
        }
    )


def documents(
    spark: SparkSession, texts: Sequence[str | None], sources=None, ids=None
) -> DataFrame:
    """Build a multi-partition DataFrame of the texts, with extra columns that collide with the operators' own."""
    df = spark.createDataFrame(table(texts, sources, ids)).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def write_data_folder(data_dir: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_sample_table(sample_dir: str, name: str = "documents") -> pa.Table:
    return pq.read_table(Path(sample_dir, f"{name}.parquet"))


def _number_to_word(number: int) -> str:
    return "".join(
        "ba de fi go ku lé mo nu pa sü".split()[int(digit)] for digit in str(number)
    )
