"""Binning expressions. Nulls and values outside the bin edges map to null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def right_closed_bin(
    value: Column, edges: Sequence[float], include_lowest: bool = False
) -> Column:
    """Return the index of the (lower, upper] bin containing `value`. `include_lowest` also includes the first edge."""
    is_below_range = value < edges[0] if include_lowest else value <= edges[0]
    bin_index = F.when(is_below_range, F.lit(None).cast("int"))
    for index, edge in enumerate(edges[1:]):
        bin_index = bin_index.when(value <= edge, index)
    return bin_index


def left_closed_bin(value: Column, edges: Sequence[float]) -> Column:
    """Return the index of the [lower, upper) bin containing `value`."""
    bin_index = F.when(value < edges[0], F.lit(None).cast("int"))
    for index, edge in enumerate(edges[1:]):
        bin_index = bin_index.when(value < edge, index)
    return bin_index


def equal_width_bin(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the bin index among `num_bins` equal-width bins from `low` to `high`, or 0 if the bounds are equal."""
    bin_index = F.least(
        F.floor(num_bins * (value - low) / (high - low)), F.lit(num_bins - 1)
    )
    return F.when(
        value.between(low, high), F.when(low < high, bin_index).otherwise(0)
    ).cast("int")


def format_bin_edge(edge: Column) -> Column:
    """Format a bin edge with three decimal places, omitting them if the rounded value is an integer."""
    return F.regexp_replace(
        F.format_string("%.3f", F.round(edge, 3) + 0.0), r"\.000$", ""
    )


def get_bin_edge(edges: Sequence[float], index: Column) -> Column:
    """Return the edge at `index`, or null if it is infinite (unbounded)."""
    edge_literals = [
        F.lit(edge if abs(edge) < float("inf") else None) for edge in edges
    ]
    return F.get(F.array(*edge_literals), index)
