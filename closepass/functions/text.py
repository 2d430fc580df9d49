"""String helpers for object names, identifiers and error messages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    concat_ws,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    when,
)

from closepass.functions.columns import ColumnOrName, as_column


def normalize_nfkc(text: ColumnOrName) -> Column:
    """Apply Unicode NFKC normalization using the ICU library bundled with Spark.

    ASCII text is already normalized, so nearly all rows skip the reflection call.
    """
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(True)
    )
    return when(_has_non_ascii(text), normalized).otherwise(as_column(text))


def clean_name(name: ColumnOrName) -> Column:
    """Normalize a name to NFKC, collapse whitespace to single spaces and trim it."""
    return trim(regexp_replace(normalize_nfkc(name), r"\s+", " "))


def name_match_key(name: ColumnOrName) -> Column:
    """Build a key for matching name variants: NFKC-normalized, lowercased, without whitespace or parentheses."""
    # The UNICODE collation lowercases using the root locale, regardless of the executor's locale.
    root_locale_lower = (
        lower(collate(normalize_nfkc(name), "UNICODE")).cast("binary").cast("string")
    )
    lowercased = when(_has_non_ascii(name), root_locale_lower).otherwise(lower(name))
    return regexp_replace(lowercased, r"[\s()]", "")


def stable_id(*parts: ColumnOrName) -> Column:
    """Hash ``parts`` into a deterministic id in UUID format. Only the last part may contain a '|'."""
    digest = sha2(
        concat_ws("|", *(as_column(part).cast("string") for part in parts)), 256
    )
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )


def mask_api_key(text: ColumnOrName) -> Column:
    """Mask the API key in every request URL in the text."""
    return regexp_replace(text, r"api_key=[^&\s]*", "api_key=***")


def _has_non_ascii(text: ColumnOrName) -> Column:
    return octet_length(text) > length(text)
