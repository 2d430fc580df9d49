"""Remove duplicate and near-duplicate lines from a corpus using an exact set-similarity join on their words.

1. Count word frequencies to order each line's words by rarity, and reduce exact duplicates to their first occurrence.
2. Prune candidate pairs with the prefix, length and positional filters in :mod:`line_signatures`.
3. Verify each candidate pair by computing the Jaccard similarity of its word sets.

Lines that share a hot signature, such as thousands of near-duplicates, skip the initial all-pairs comparison.
Each is first compared with its best candidate, and only those still unmatched are compared with all earlier ones.
"""

import operator
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    bit_count,
    call_function,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    inline,
    lit,
    min_by,
    pmod,
    row_number,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from closepass.functions.columns import evaluate_once
from closepass.llm import parcels
from closepass.llm.arrays import run_starts, find_runs, expand_counts
from closepass.llm.corpus import (
    PACKED_SHUFFLE_CONF,
    join_doc_results,
    bucket_count,
    group_by_bucket,
    join_lines_excluding,
    let,
    split_lines,
    save_step,
    select_texts,
    split_words,
)
from closepass.llm.line_census import distinct_lines, compute_corpus_stats
from closepass.llm.line_signatures import POSTING_DTYPE, may_match, generate_postings
from closepass.operators.joins import salted_join
from closepass.session import using_settings

_POSITION_COLUMNS = ["doc_id", "number"]
_LINE_POSITION_COLUMNS = [*_POSITION_COLUMNS, "line"]
_BITMAP_COLUMNS = [f"bits_{n}" for n in range(4)]


def remove_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, counter_bits: int = 20
) -> DataFrame:
    """Remove duplicate lines from each row's ``text`` and list their zero-based line numbers in ``removed_lines``.

    Lines are split on line feeds and ordered by ``doc_id`` and line number. A line is removed if its word set has a
    Jaccard similarity of at least ``threshold`` with any earlier line, even one that is itself removed. Blank lines
    are kept, null text stays null, and a text with all lines removed becomes empty. Lines with the same ID and line
    number, as in duplicate rows, are evaluated independently and never match each other. Null IDs pass through.

    Words are counted in ``2 ** counter_bits`` hashed counters, broadcast as one byte each. The number of counters
    affects the number of candidates but not the result.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError("The threshold must be above 0.5 and at most 1")
    texts = select_texts(docs).where("doc_id IS NOT NULL")
    with using_settings(docs.sparkSession, PACKED_SHUFFLE_CONF):
        duplicates = _find_repeated_lines(
            texts, Fraction(threshold).limit_denominator(10_000), counter_bits
        )
    duplicates_by_doc = duplicates.groupBy("doc_id").agg(
        collect_set(struct("number", "line")).alias("removed_lines")
    )
    return (
        join_doc_results(docs, duplicates_by_doc)
        .withColumn(
            "removed_lines",
            evaluate_once(_remove_lines(col("text"), col("removed_lines"))),
        )
        .withColumns(
            {
                "text": col("removed_lines.rest"),
                "removed_lines": col("removed_lines.numbers"),
            }
        )
    )


def _remove_lines(text: Column, duplicates: Column) -> Column:
    """Return the removed line ``numbers`` and remaining text (``rest``). Checks hashes, as texts can share an ID."""

    def build_result(line_numbers: Column, remaining_text: Column) -> Column:
        return struct(line_numbers.alias("numbers"), remaining_text.alias("rest"))

    def remove_duplicates(lines: Column) -> Column:
        matches = F.filter(
            duplicates,
            lambda duplicate: xxhash64(get(lines, duplicate.number)) == duplicate.line,
        )
        return let(
            sort_array(matches["number"]),
            lambda line_numbers: build_result(
                line_numbers, join_lines_excluding(lines, line_numbers)
            ),
        )

    return when(
        duplicates.isNull() | text.isNull(), build_result(array(), text)
    ).otherwise(let(split_lines(text), remove_duplicates))


def _find_repeated_lines(
    texts: DataFrame, threshold: Fraction, counter_bits: int
) -> DataFrame:
    """Return the position and hash of every exact or near-duplicate of an earlier line."""
    stats = compute_corpus_stats(texts, counter_bits)
    candidates = save_step(
        _generate_candidates(texts, stats.word_levels, stats.words, threshold)
    )
    candidate_hashes = candidates.select(
        explode(array_compact(array("line", "other"))).alias("line")
    ).distinct()
    first_occurrences = stats.lines.where("NOT is_copy").join(
        candidate_hashes.hint("shuffle_hash"), "line", "left_semi"
    )
    lines = save_step(_with_text(first_occurrences, texts))

    hot_lines = save_step(
        _lines_with_hot_signatures(candidates.where("other IS NULL"), lines)
    )
    hot_postings = hot_lines.select(
        "line", *_POSITION_COLUMNS, *_BITMAP_COLUMNS, inline("postings")
    )
    position_rank = row_number().over(
        Window.partitionBy("signature", "size").orderBy(*_POSITION_COLUMNS)
    )
    earliest_by_size = (
        hot_postings.withColumn("rank", position_rank).where("rank = 1").drop("rank")
    )
    initial_pairs = _filter_candidate_pairs(hot_postings, earliest_by_size, threshold)
    best_pairs = initial_pairs.groupBy("line").agg(
        min_by("other", "distance").alias("other")
    )
    initial_matches = save_step(
        _verify_pairs(
            candidates.select("line", "other").dropna().union(best_pairs),
            lines,
            threshold,
        )
    )

    unmatched = hot_postings.join(initial_matches, _LINE_POSITION_COLUMNS, "left_anti")
    fallback_pairs = (
        _filter_candidate_pairs(unmatched, hot_postings, threshold)
        .drop("distance")
        .distinct()
    )
    fallback_matches = save_step(_verify_pairs(fallback_pairs, hot_lines, threshold))
    return (
        stats.lines.where("is_copy")
        .select(*_LINE_POSITION_COLUMNS)
        .union(initial_matches)
        .union(fallback_matches)
    )


def _generate_candidates(
    texts: DataFrame, word_levels: np.ndarray, num_words: int, threshold: Fraction
) -> DataFrame:
    """Return ``(line, other)`` pairs that pass all filters, plus hot-signature postings with a null ``other``."""
    num_buckets = bucket_count(texts.sparkSession, num_words, per_bucket=2**20)
    levels_broadcast = texts.sparkSession.sparkContext.broadcast(word_levels)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = (
            chunk
            for lines in distinct_lines(batches)
            for chunk in generate_postings(lines, levels_broadcast.value, threshold)
        )
        return parcels.pack_by_key(postings, num_buckets)

    def generate_bucket_candidates(bucket: pa.Table) -> pa.Table:
        return _pairs_and_hot_postings(
            parcels.filter_duplicate_keys(parcels.unpack(bucket, POSTING_DTYPE)),
            threshold,
        )

    packed_df = texts.select("text").mapInArrow(emit_postings, parcels.PACKED_SCHEMA)
    schema = "line long, other long, signature long, size long, misses long"
    return (
        group_by_bucket(packed_df)
        .applyInArrow(generate_bucket_candidates, schema)
        .distinct()
    )


def _pairs_and_hot_postings(postings: np.ndarray, threshold: Fraction) -> pa.Table:
    # Several tasks may emit postings for the same line. Deduplicate them, preferring a salted posting.
    postings = postings.take(
        np.lexsort((~postings["crowded"], postings["line"], postings["tag"]))
    )
    postings = postings.take(
        np.union1d(run_starts(postings["tag"]), run_starts(postings["line"]))
    )
    is_hot = parcels.has_hot_key(postings)
    hot_postings = postings[is_hot]
    regular_postings = postings[~is_hot]

    left, offsets = expand_counts(
        expand_counts(find_runs(regular_postings["tag"])[1])[1]
    )
    right = left - offsets - 1
    lines, sizes, misses = (
        regular_postings[name].astype(np.int64) for name in ("line", "size", "misses")
    )
    is_candidate = may_match(
        threshold, sizes[left], misses[left], sizes[right], misses[right]
    )
    pairs = pa.table(
        {"line": lines[left[is_candidate]], "other": lines[right[is_candidate]]}
    )
    columns = [
        hot_postings[name].astype(np.int64)
        for name in ("line", "tag", "size", "misses")
    ]
    hot_table = pa.table(columns, ["line", "signature", "size", "misses"])
    return pa.concat_tables([pairs, hot_table], promote_options="default")


def _with_text(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up each line in its document and return ``doc_id``, ``line``, ``number`` and ``text``."""
    lines_by_doc = lines.groupBy("doc_id").agg(
        collect_list(struct("line", "number")).alias("wanted")
    )
    with_text = let(
        split_lines(col("text")),
        lambda doc_lines: transform(
            "wanted", lambda line: line.withField("text", get(doc_lines, line.number))
        ),
    )
    return (
        texts.join(lines_by_doc.hint("shuffle_hash"), "doc_id")
        .select("doc_id", inline(with_text))
        .where(xxhash64("text") == col("line"))
    )


def _lines_with_hot_signatures(hot_postings: DataFrame, lines: DataFrame) -> DataFrame:
    """Return lines with their hot ``postings`` and a bitmap in which each distinct word toggles one bit."""

    def build_bitmap(hashes: Column) -> Column:
        def build_segment(index):
            segment_hashes = F.filter(
                hashes,
                lambda word_hash: pmod(
                    shiftright(word_hash, 6), lit(len(_BITMAP_COLUMNS))
                )
                == index,
            )
            zero = lit(0).cast("long")
            return aggregate(
                segment_hashes,
                zero,
                lambda acc, word_hash: acc.bitwiseXOR(
                    call_function("shiftleft", zero + 1, word_hash)
                ),
            )

        return array(
            struct(
                *(
                    build_segment(index).alias(name)
                    for index, name in enumerate(_BITMAP_COLUMNS)
                )
            )
        )

    word_hashes = transform(
        array_distinct(split_words(col("text"))), lambda word: F.hash(word)
    )
    return (
        hot_postings.groupBy("line")
        .agg(collect_list(struct("signature", "size", "misses")).alias("postings"))
        .join(lines, "line")
        .select("*", inline(let(word_hashes, build_bitmap)))
    )


def _filter_candidate_pairs(
    later_postings: DataFrame, earlier_postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``(line, other, distance)`` for postings that share a signature and pass the length and positional filters.

    The Hamming distance of their bitmaps is a lower bound on the word sets' symmetric difference and prunes more pairs.
    """
    numerator, denominator = threshold.as_integer_ratio()
    other_postings = earlier_postings.select("signature", struct("*").alias("other"))
    distance = reduce(
        operator.add,
        (
            bit_count(col(name).bitwiseXOR(col("other")[name]))
            for name in _BITMAP_COLUMNS
        ),
    )
    return (
        salted_join(later_postings, other_postings, ["signature"])
        .where(struct(*_POSITION_COLUMNS) > struct("other.doc_id", "other.number"))
        .where(
            may_match(
                threshold, *map(col, ("size", "misses", "other.size", "other.misses"))
            )
        )
        .where(
            distance * (denominator + numerator)
            <= (col("size") + col("other.size")) * (denominator - numerator)
        )
        .select("line", col("other.line").alias("other"), distance.alias("distance"))
    )


def _verify_pairs(pairs: DataFrame, lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the position and hash of the later line in each pair that meets the Jaccard similarity threshold."""
    numerator, denominator = threshold.as_integer_ratio()

    def is_similar(left: bytes, right: bytes) -> bool:
        left_words = set(left.split())
        right_words = set(right.split())
        return (
            len(left_words & right_words) * (numerator + denominator)
            >= (len(left_words) + len(right_words)) * numerator
        )

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = map(
                is_similar, batch["one"].to_pylist(), batch["other"].to_pylist()
            )
            yield batch.select(["place"]).filter(pa.array(is_match, pa.bool_()))

    line_lookup = lines.select(
        "line",
        struct(*_LINE_POSITION_COLUMNS).alias("place"),
        col("text").cast("binary"),
    )
    joined = pairs.join(line_lookup, "line").join(
        line_lookup.toDF("other", "other_place", "other_text"), "other"
    )
    text_pairs = joined.where(
        "place.doc_id != other_place.doc_id OR place.number != other_place.number"
    ).selectExpr(
        "greatest(place, other_place) AS place", "text AS one", "other_text AS other"
    )
    return text_pairs.mapInArrow(
        filter_similar_pairs, text_pairs.select("place").schema
    ).select("place.*")
