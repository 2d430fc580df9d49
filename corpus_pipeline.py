"""Pipeline from raw documents to token IDs: quality rules, line dedup, near-dedup, source mixing and encoding.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output. All but the last
return the ``documents`` schema, with ``n_chars`` recomputed. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from closepass.llm.byte_bpe import encode
from closepass.llm.corpus import read_corpus, save_step
from closepass.llm.line_dedup import remove_repeated_lines
from closepass.llm.mixing import mix_sources, build_mixed_documents
from closepass.llm.quality import apply_quality_rules
from closepass.llm.simhash import drop_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop documents that are null, short, repetitive or lose too much content."""
    return _as_documents(apply_quality_rules(docs).where("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line. Every document is kept, even if all its lines are removed."""
    return _as_documents(remove_repeated_lines(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Documents with no words form a single cluster."""
    return _as_documents(drop_near_duplicates(docs, shingle_words=3, radius=2))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document gets one row per epoch that uses any of its words."""
    return _as_documents(build_mixed_documents(docs, mix_sources(docs)))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as ``doc_id``, ``n_tokens`` and ``token_ids``. Null text produces no tokens."""
    return encode(docs, offsets=False)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, passing results as Parquet through the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = save_step(stage(spark, docs, sf_dir))
    return docs


def _as_documents(df: DataFrame) -> DataFrame:
    return df.select(
        "doc_id", "text", "lang", "source", length("text").cast("long").alias("n_chars")
    )
