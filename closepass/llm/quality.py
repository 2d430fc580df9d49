"""Quality rules: measures of each text, and boilerplate found by how many documents of a host share a line.

Only built-in functions are used. The line counts shuffle hashes, never text, and are keyed by host *and* line,
so a large host spreads over all tasks. The texts are shuffled once, and only if the caller reads the cleaned text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    flatten,
    isnotnull,
    least,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    right,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from closepass.functions.columns import evaluate_once
from closepass.llm.corpus import (
    WORD_PATTERN,
    join_doc_results,
    join_lines_excluding,
    let,
    split_lines,
    save_step,
    text_or_empty,
    split_words,
)
from closepass.operators.joins import salted_join

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
# An edited line is still recognised by this many characters at its start or at its end.
_AFFIX_CHARS = 24


@dataclass(frozen=True)
class QualityLimits:
    # A text fails on its own if it has fewer words, or if a larger percentage lies in repeated 3-word windows.
    min_words: int = 50
    max_repeat_percent: int = 50
    # A line is boilerplate if it is in more documents of a host of any size. Near copies count as one document.
    max_line_documents: int = 5
    # Near copies count one by one if the line is in a larger share of the host's documents, or above the ceiling.
    max_line_share: float = 0.01
    # A document is depleted if boilerplate makes up a larger share of its characters.
    max_removed_share: float = 0.5
    # The most documents that ``max_line_share`` can amount to.
    line_documents_ceiling: int = 100
    # A document is a near copy if a larger share of it is lines that start or end alike in too many documents.
    max_borrowed_share: float = 0.8


def apply_quality_rules(
    docs: DataFrame, host: str = "source", limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Every row with its boilerplate lines taken out of ``text``, and with these columns added:

    - ``measures``: see :func:`text_measures`; they describe the text as it came;
    - ``removed_lines`` (their numbers from 0) and ``removed_chars``;
    - ``base_failed`` (too short or too repetitive), ``depleted``, and ``kept`` if it is neither.

    Null is a host like any other. A null or empty text stays as it is and fails for being short. Documents with
    the same or nearly the same text count as one, so that being copied does not turn a good document into
    boilerplate. Near copies so many that they are a template do lose their shared lines, except for the one with the
    smallest id. Rows that share an id each lose their own boilerplate. A row without an id counts for its host but
    loses no lines.
    """
    versioned = docs.withColumn("_row_version", _row_version(host))
    measured = versioned.withColumn(
        "measures", evaluate_once(compute_text_metrics(text_or_empty()))
    )
    n_words = col("measures.n_words")
    n_repeat_words = col("measures.n_repeat_words")
    own = F.filter("removed_lines", lambda line: line.version == col("_row_version"))
    marked = join_doc_results(
        measured, find_boilerplate_lines(docs, host, limits)
    ).withColumn(
        "removed_lines", when(isnotnull("removed_lines"), own).otherwise(array())
    )
    numbers = col("removed_lines.number")
    removed_chars = aggregate(
        "removed_lines.chars", lit(0), lambda total, chars: total + chars
    )
    cleaned = let(
        split_lines(col("text")), lambda lines: join_lines_excluding(lines, numbers)
    )
    base_failed = (n_words < limits.min_words) | (
        100 * n_repeat_words > limits.max_repeat_percent * n_words
    )
    depleted = removed_chars > limits.max_removed_share * col("measures.n_chars")
    return marked.drop("_row_version").withColumns(
        {
            "text": when(size(numbers) > 0, cleaned).otherwise(col("text")),
            "removed_lines": numbers,
            "removed_chars": removed_chars,
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }
    )


def find_boilerplate_lines(
    docs: DataFrame, host: str, limits: QualityLimits
) -> DataFrame:
    """The ``removed_lines`` of each ``doc_id`` that has boilerplate: their ``number``, ``chars`` and ``version``."""
    hashed = docs.select(
        "doc_id",
        xxhash64(host).alias("host"),
        xxhash64("text").alias("content"),
        "text",
    )
    numbered = posexplode(split_lines(col("text"))).alias("number", "text")
    ends = array(
        *(xxhash64(side("plain", lit(_AFFIX_CHARS))) for side in (left, right))
    )
    lines = save_step(
        hashed.withColumn("text_chars", length("text"))
        .select("doc_id", "host", "content", "text_chars", numbered)
        .where(col("text").rlike(WORD_PATTERN))
        .withColumn("plain", normalise_line(col("text")))
        .withColumns(
            {
                "line": xxhash64("plain"),
                "ends": array_distinct(ends),
                "chars": length("text"),
            }
        )
        .drop("text", "plain")
    )
    hosts = lines.groupBy("host").agg(count_distinct("content").alias("host_documents"))
    borrowed = save_step(_find_frequent_lines(lines, limits))
    common = save_step(
        borrowed.groupBy("host", "line", "content", "is_copy")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("host", "line")
        .agg(
            F.count("*").alias("documents"),
            (count_if(~col("is_copy")) + F.max("is_copy").cast("int")).alias(
                "unrelated"
            ),
            F.min(struct("doc_id", "content"))["content"].alias("first"),
        )
        .where(col("documents") > limits.max_line_documents)
    )
    widespread = col("unrelated") > limits.max_line_documents
    most_copies = least(
        limits.max_line_share * col("host_documents"),
        lit(limits.line_documents_ceiling),
    )
    boilerplate = save_step(
        salted_join(common, hosts, ["host"])
        .where(widespread | (col("documents") > most_copies))
        .select("host", "line", when(~widespread, col("first")).alias("original"))
    )
    place = struct("number", "chars", F.hash("host", "content").alias("version"))
    return (
        salted_join(borrowed, boilerplate, ["host", "line"])
        .where(~col("content").eqNullSafe(col("original")))
        .groupBy("doc_id")
        .agg(sort_array(collect_set(place)).alias("removed_lines"))
    )


def _find_frequent_lines(lines: DataFrame, limits: QualityLimits) -> DataFrame:
    """The lines that start or end alike in too many documents, and whether their document ``is_copy`` by them.

    Equal lines have equal ends, so every occurrence of a line that may be boilerplate is among these.
    """
    by_end = lines.withColumn("end", explode("ends")).drop("ends")
    shared = save_step(
        by_end.groupBy("host", "end")
        .agg(count_distinct("content").alias("documents"))
        .where(col("documents") > limits.max_line_documents)
        .drop("documents")
    )
    borrowed = (
        salted_join(by_end, shared, ["host", "end"], "left_semi").drop("end").distinct()
    )
    chars_with_breaks = F.sum(col("chars") + 1).over(
        Window.partitionBy("doc_id", "host", "content")
    )
    return borrowed.withColumn(
        "is_copy", chars_with_breaks > limits.max_borrowed_share * col("text_chars")
    )


def _row_version(host: str) -> Column:
    """What tells rows with one id apart, as :func:`boilerplate_lines` derives it from its hashes."""
    return F.hash(xxhash64(host), xxhash64("text"))


def normalise_line(line: Column) -> Column:
    """A line in lower case, with every number as 0 and without white space and punctuation."""
    return regexp_replace(
        regexp_replace(lower(line), r"[\s\p{Z}\p{P}]+", ""), "[0-9]+", "0"
    )


def compute_text_metrics(text: Column) -> Column:
    """A struct of counts.

    ``n_chars`` and ``word_chars`` are the code points of the text and of its ``n_words`` words. ``n_symbols``
    counts ``#*$%&|<>``. ``n_dup_lines`` are the lines with a word that equal an earlier line. ``n_repeat_words``
    are the words in 3-word windows that occur more than once.
    """

    def measures(words):
        lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_chars": length(text),
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda worded: size(worded) - size(array_distinct(worded))
            ),
            "n_repeat_words": when(
                size(words) > _WINDOW_WORDS, _repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(split_words(text), measures)


def _repeated_words(words: Column) -> Column:
    """Windows are sorted as one number each, a hash and a start. Only those whose hashes tie are compared as text."""
    shifts = range(_WINDOW_WORDS)

    def hashed(start):
        return (
            shiftleft(F.hash(*(words[start + n] for n in shifts)).cast("long"), 32)
            + start
        )

    def spelled(start):
        return struct(
            concat_ws(" ", *(words[start + n] for n in shifts)).alias("words"),
            start.alias("at"),
        )

    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    alike = _filter_duplicate_keys(
        transform(starts, hashed), lambda number: shiftright(number, 32)
    )
    suspects = array_distinct(
        transform(alike, lambda number: number.bitwiseAND(2**31 - 1).cast("int"))
    )
    repeats = _filter_duplicate_keys(
        transform(suspects, spelled), lambda window: window["words"]
    )
    places = transform(
        repeats, lambda window: array(*(window["at"] + n for n in shifts))
    )
    return size(array_distinct(flatten(places)))


def _filter_duplicate_keys(items: Column, key) -> Column:
    """The items whose leading ``key`` another has too, each once or twice. Sorting keeps a long text at n log n."""

    def neighbours(ordered):
        later = F.filter(
            sequence(lit(1), size(ordered) - 1),
            lambda n: key(ordered[n]) == key(ordered[n - 1]),
        )
        pairs = transform(later, lambda n: array(ordered[n - 1], ordered[n]))
        return when(size(ordered) > 1, flatten(pairs)).otherwise(array())

    return let(sort_array(items), neighbours)
