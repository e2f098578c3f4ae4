"""Strictly typed extraction from JSON with an inconsistent schema.

Bodies are parsed as variants, so a type mismatch affects only that field and the string "12" can be
distinguished from the number 12. Every extractor returns null for a missing or wrongly typed value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.numbers import finite

# String representations of the JSON values treated as empty (falsy).
EMPTY_VALUES = ("false", "0", "0.0", "-0.0", "", "[]", "{}")


def parse_json_object(body: Column) -> Column:
    """Parse `body` as a variant if it is a single well-formed, non-empty JSON object, otherwise return null.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the body is
    wrapped in an array with its own hash as a sentinel: the hash is parsed as the second element only if
    nothing follows the object.
    """
    sentinel = F.xxhash64(body)
    wrapped = F.concat(
        F.lit("["), body, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    validated = F.filter(
        F.array(F.try_parse_json(wrapped)),
        lambda pair: F.try_variant_get(pair, "$[1]", "bigint") == sentinel,
    )
    return F.when(
        body.rlike(r'^\s*+\{\s*+"'),
        F.try_variant_get(F.get(validated, 0), "$[0]", "variant"),
    )


def json_text(value: Column) -> Column:
    """Extract a JSON string unchanged."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """Extract a JSON number written as an integer."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Extract a finite JSON number as a double."""
    is_number = F.substring_index(F.schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )
    return finite(F.when(is_number, value.try_cast("double")))


def json_list_length(value: Column) -> Column:
    """Return the length of a JSON array."""
    return F.array_size(value.try_cast("array<variant>"))


def is_not_null(value: Column) -> Column:
    """Return whether the value is neither missing nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def is_filled(value: Column) -> Column:
    """Return whether the value is truthy, that is, not missing, null, false, 0, "", [] or {}."""
    is_non_empty = ~value.cast("string").isin(*EMPTY_VALUES)
    return F.coalesce(is_non_empty | (json_text(value) != ""), F.lit(False))


def json_flag(value: Column) -> Column:
    """Return a nullable flag: null if the value is missing or null, 0 if it is falsy, otherwise 1."""
    return F.when(is_not_null(value), is_filled(value).cast("int"))
