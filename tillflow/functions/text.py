"""Text helpers for search tokenization, label formatting and empty strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    left,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    substr,
    transform,
    upper,
    when,
)

# A search term is a sequence of at least three letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{Nd}_]{3,}"

# A `+` or `-` prefix is part of a term only at the start of the query or after a space.
SIGNED_TERM_PATTERN = r"(?:(?<![^ ])[+-])?" + TERM_PATTERN


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into lowercase search terms, preserving order, duplicates and accents."""
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)


def extract_signed_terms(text: Column | str) -> Column:
    """Tokenize like `extract_terms`, keeping the `+` or `-` prefix that marks a term as required or excluded."""
    return regexp_extract_all(lower(text), lit(SIGNED_TERM_PATTERN), 0)


def non_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def title_case(text: Column) -> Column:
    """Convert text to title case. Unlike `initcap`, this also treats digits and punctuation as word boundaries."""

    def capitalise(token: Column) -> Column:
        word = concat(upper(left(token, lit(1))), lower(substr(token, lit(2))))
        return when(token.rlike(r"\p{L}"), word).otherwise(token)

    return array_join(
        transform(regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0), capitalise), ""
    )
