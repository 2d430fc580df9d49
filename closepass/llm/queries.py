"""Report queries that each run one operator over a full table in a data directory and summarize its output per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from closepass.llm import byte_bpe, language_model, vector_search
from closepass.llm.corpus import read_corpus, save_step
from closepass.llm.line_dedup import remove_repeated_lines
from closepass.llm.mixing import mix_sources
from closepass.llm.quality import apply_quality_rules
from closepass.llm.secret_scan import find_secrets
from closepass.llm.simhash import simhash_groups
from closepass.llm.suffix_dedup import remove_repeated_substrings
from closepass.llm.warc import read_warc, write_warc
from closepass.operators.joins import salted_join
from closepass.sources.scratch import create_scratch_folder


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets and list them as ``kind:start:end``, with a digest of the pattern-matched spans."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(
            format_spans(F.filter("spans", lambda span: span.kind != "novel")), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans("novel"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component of near duplicates."""
    groups = simhash_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return remove_repeated_lines(read_corpus(spark, data_dir)).select(
        "doc_id",
        "text",
        size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with weights cycling through 1, 2 and 3, and report the words sampled from each document."""
    mixture = mix_sources(read_corpus(spark, data_dir))
    sampled_words = mixture.pieces.groupBy("doc_id").agg(
        F.sum("n_words").alias("taken")
    )
    return (
        mixture.documents.join(broadcast(mixture.sources), "source_no")
        .join(sampled_words, "doc_id", "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )
    )


def top_inner_products(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Find the top 10 other vectors by inner product for each vector whose id is a multiple of ``query_every``."""
    vectors = save_step(
        vector_search.quantize(read_corpus(spark, data_dir, "embeddings"))
    )
    return vector_search.search(
        vector_search.build_index(vectors),
        vectors.where(col("vec_id") % query_every == 0),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it is kept after its source's boilerplate is removed."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_quality_rules(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(f"measures.{name}" for name in metric_names),
        "base_failed",
        "kept",
        size("removed_lines").cast("long").alias("n_removed_lines"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50 or more bytes of an earlier one, with a digest of the rest."""
    return remove_repeated_substrings(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on a 90% split of the documents, then score every document."""
    docs = read_corpus(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 10).eqNullSafe(0)
    vocabulary = language_model.build_vocabulary(docs.where(~held_out))
    encoded = language_model.encode_texts(docs, vocabulary)
    model = language_model.train(encoded.where(~held_out), vocabulary)
    return language_model.score(encoded, vocabulary, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each document, with digests of its token ids, decoded bytes and offsets (starts, then ends)."""
    return byte_bpe.encode_and_decode(read_corpus(spark, data_dir), vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("bytes", 256).alias("decoded_sha256"),
        sha2(concat("token_starts", "token_ends"), 256).alias("offsets_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and summarize each page's record."""
    archive_dir = f"{create_scratch_folder(spark)}/archives"
    write_warc(read_corpus(spark, data_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir).select(
        "page_id",
        "record_type",
        "problem",
        "payload_digest",
        length("payload").cast("long").alias("payload_bytes"),
        coalesce("refers_to", "record_id").alias("response_id"),
    )
    records = save_step(records)
    responses = (
        records.where("record_type = 'response'")
        .groupBy("response_id")
        .agg(
            F.min("page_id").alias("original"),
            F.min("payload_bytes").alias("payload_bytes"),
        )
    )
    return salted_join(
        records.drop("payload_bytes"), responses, ["response_id"], "left"
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original")).alias("refers_to"),
        "problem",
    )
