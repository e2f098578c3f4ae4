"""Helpers for embedding fitted values in a query plan as literals."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert a list or dict to a single literal, which Catalyst constant-folds once regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def sql_double(value: float) -> str:
    """Return a SQL expression for this exact double; a bare `0.1` would be parsed as a decimal."""
    return f"double('{float(value)!r}')"
