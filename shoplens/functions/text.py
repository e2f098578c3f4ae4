"""Unicode-aware string functions for seller-entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's trim and a plain \s miss non-breaking and full-width spaces; (?U) enables Unicode character classes.
WHITESPACE_PATTERN = r"(?U)\s+"
WORD_PATTERN = r"(?U)\S+"
PARENTHESIZED_PATTERN = r"\([^)\n]*+\)"


def nfc(text: Column) -> Column:
    """Normalize to Unicode NFC. Spark has no built-in function for this, so call its bundled ICU library."""
    composed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(F.octet_length(text) > F.length(text), composed).otherwise(text)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def normalize_text(text: Column) -> Column:
    """Normalize text for equality comparison.

    Applies NFC, removes ellipses and parenthesized text, collapses whitespace and converts to
    lowercase. Accents are preserved. Null becomes an empty string.
    """
    without_ellipses = F.replace(
        nfc(F.coalesce(text, F.lit(""))), F.lit("..."), F.lit(" ")
    )
    without_parentheticals = F.regexp_replace(
        without_ellipses, PARENTHESIZED_PATTERN, ""
    )
    return F.lower(
        F.trim(F.regexp_replace(without_parentheticals, WHITESPACE_PATTERN, " "))
    )


def split_list(text: Column, separators: str) -> Column:
    """Split on any punctuation character in `separators`, trimming spaces and dropping empty elements."""
    escaped_separators = "".join("\\" + separator for separator in separators)
    return F.array_remove(F.split(F.trim(text), f" *[{escaped_separators}] *"), "")


def capitalise_first(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest, unlike `initcap`, which capitalizes every word."""
    return F.concat(F.upper(F.left(text, F.lit(1))), F.lower(F.substr(text, F.lit(2))))


def word_count(text: Column) -> Column:
    """Count tokens separated by Unicode whitespace. Return 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0))


def offer_id(url: Column) -> Column:
    """Extract `spid`, which identifies a seller's offer, from a product URL. Return null if missing or empty."""
    return empty_to_null(F.regexp_extract(url, "spid=([^&]*)", 1))
