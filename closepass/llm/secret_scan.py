"""Detect credentials in text using regex patterns and a compression-based novelty score.

Known secret formats are matched by regex. In addition, every long token is a candidate if its line contains a
sensitive keyword, or if it is in the value or block that such a line opens. Zstandard, primed with a dictionary of
identifiers, compresses the surrounding code with and without the candidate. A name or placeholder consists of
substrings already in the dictionary or the code, so it adds few bytes; a generated key adds nearly one byte per
character. The scan is a single pass with no shuffle.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from closepass.llm.corpus import select_texts

SECRET_KINDS = ("assign", "access", "hex", "novel")

# Known secret formats, as (regex, capture group holding the secret, minimum length of that group).
_SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}

# A line is sensitive if it contains a credential-related keyword or a URL with a username.
_SENSITIVE_KEYWORD_PATTERN = r"(?i)pass(?:w|phrase)|pwd|secret|token|key|auth|bearer|credential|signature|cookie|://[^ /:@]{1,64}:"
_CANDIDATE_PATTERN = re.compile(r"[A-Za-z0-9+/_.-]{16,}={0,2}")

# Line endings that continue a value on the next line: an operator, a bracket, or the start of a multiline string.
_CONTINUATION_PATTERN = re.compile(
    r"""(?:[:=,(\[{\\+`]|[|>][+-]?|"{3}|'{3}|<<[-~]?["']?\w+["']?)(?:$|\s+(?:#|//))"""
)

# Words commonly used in identifiers and placeholders.
IDENTIFIERS = tuple(
    """access account address admin api application argument authentication authorization bearer bucket cache
    callback certificate change client cloud config configuration connection context cookie create credential
    current database default description development directory dummy encryption endpoint environment example
    expiration factory file generate get handler header here host identifier insert instance internal key length
    load local login manager message name options parameter password path placeholder please private production
    project property provider public read redacted refresh replace repository request required resource response
    sample secret security server service session settings signature storage string system temporary test timeout
    token update user validate value variable version your""".split()
)

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "novelty": pa.float64(),
        }
    )
)


def find_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = IDENTIFIERS,
    min_novelty: float = 0.7,
    context_chars: int = 1024,
) -> DataFrame:
    """Return ``doc_id`` and the detected secret ``spans`` for every row. Null or empty text has no spans.

    Each span has a ``kind`` from ``SECRET_KINDS``, a ``start`` and an exclusive ``end`` in code points. Spans are
    sorted by start, then by kind, and spans of different kinds may overlap. A 'novel' span also has a ``novelty``
    score: the compressed bytes per character it adds to a context of ``context_chars`` characters on each side.
    An 'assign' span covers the whole assignment, from the sensitive keyword to the end of the value.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = build_primed_compressor(identifiers)
        for batch in batches:
            row_spans = [[] for _ in range(len(batch))]
            for kind, (pattern, _, _) in _SECRET_PATTERNS.items():
                for row, text in _iter_matching_texts(pattern, batch["text"]):
                    row_spans[row] += _find_pattern_spans(kind, text)
            for row, text in _iter_matching_texts(
                _SENSITIVE_KEYWORD_PATTERN, batch["text"]
            ):
                for start, end in _find_candidate_spans(text):
                    if (
                        novelty := novelty_score(
                            compressor, text, start, end, context_chars
                        )
                    ) >= min_novelty:
                        row_spans[row].append(("novel", start, end, novelty))
            sorted_spans = [
                sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))
                for spans in row_spans
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(sorted_spans, _SPANS_TYPE),
                }
            )

    schema = "doc_id long, spans array<struct<kind: string, start: int, end: int, novelty: double>>"
    return select_texts(docs).mapInArrow(scan_batches, schema)


def build_primed_compressor(identifiers: Sequence[str]) -> zstandard.ZstdCompressor:
    """Build a compressor whose dictionary holds the identifiers in snake, kebab, constant and camel case."""
    case_variants = [
        "_".join(identifiers),
        "-".join(identifiers),
        "_".join(identifiers).upper(),
    ]
    content = " ".join(
        [*case_variants, "".join(map(str.capitalize, identifiers))]
    ).encode()
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        level=16, dict_data=dictionary, write_content_size=False
    )


def novelty_score(
    compressor: zstandard.ZstdCompressor,
    text: str,
    start: int,
    end: int,
    context_chars: int,
) -> float:
    """Return the bytes per character that ``text[start:end]`` adds to the compressed size of its context.

    Other occurrences of the candidate are removed from the context, so that repeating a key does not lower its score.
    """
    candidate = text[start:end]
    before = text[max(0, start - context_chars) : start].replace(candidate, "")
    after = text[end : end + context_chars].replace(candidate, "")
    full_size, context_size = (
        len(compressor.compress(f"{before}{middle}{after}".encode()))
        for middle in (candidate, "")
    )
    return (full_size - context_size) / len(candidate)


def _iter_matching_texts(pattern: str, texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield ``(row, text)`` for matching texts. Arrow's linear-time regex filters first, so Python reads only those."""
    matches = pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    return (
        (row, texts[row].as_buffer().to_pybytes().decode(errors="replace"))
        for row in np.flatnonzero(matches)
    )


def _find_pattern_spans(kind: str, text: str) -> list[tuple]:
    pattern, group, min_length = _SECRET_PATTERNS[kind]
    matches = re.finditer(pattern, text, re.ASCII)
    return [
        (kind, *match.span(), None)
        for match in matches
        if len(match[group]) >= min_length
    ]


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    for start, end in _find_sensitive_lines(text):
        yield from (
            match.span() for match in _CANDIDATE_PATTERN.finditer(text, start, end)
        )


def _find_sensitive_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield the span of each line that contains a sensitive keyword or belongs to the value or block after one.

    This covers lines indented or listed under the sensitive line, a PEM block up to its END marker, and a
    continuation line along with any token-only lines that follow it. Blank lines do not terminate any of these.
    """
    end = -1
    block_depth = None
    in_pem = False
    has_continuation = False
    in_value = False
    for line in text.split("\n"):
        start, end = end + 1, end + 1 + len(line)
        if not (content := line.strip()):
            continue
        depth = (len(line) - len(line.lstrip()), content.startswith("- "))
        if block_depth is None or depth <= block_depth:
            block_depth = (
                depth if re.search(_SENSITIVE_KEYWORD_PATTERN, line, re.ASCII) else None
            )
        in_value = has_continuation or (
            in_value and bool(_CANDIDATE_PATTERN.fullmatch(content.strip("\"'`,;)]}")))
        )
        if block_depth is not None or in_pem or in_value:
            yield start, end
            has_continuation = bool(_CONTINUATION_PATTERN.search(content))
            if pem_markers := re.findall("-----(BEGIN|END) ", content):
                in_pem = pem_markers[-1] == "BEGIN"
