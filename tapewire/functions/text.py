"""Column expressions for tokenizing and normalizing headlines and extracting ticker symbols."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    trim,
    unhex,
)


def ascii_words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of ASCII letters, keeping duplicates."""
    # Strip other characters first, because a few of them become ASCII when lowercased.
    cleaned_text = trim(regexp_replace(text, "[^A-Za-z]+", " "))
    return array_remove(split(lower(cleaned_text), " "), "")


def mentioned_symbols(text: Column | str) -> Column:
    """Extract distinct ticker symbols from cashtags (``$`` followed by uppercase ASCII letters)."""
    return array_distinct(regexp_extract_all(text, lit(r"\$([A-Z]+)"), 1))


def folded(text: Column | str) -> Column:
    """Lowercase and trim text, collapsing each run of ASCII whitespace to a single space."""
    return lower(trim(regexp_replace(text, r"\s+", " ")))


def digest(value: Column | str) -> Column:
    """Return the 32-byte SHA-256 hash, for values that are only compared for equality."""
    return unhex(sha2(value, 256))
