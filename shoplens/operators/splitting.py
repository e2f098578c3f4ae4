"""Assign rows to splits of exact sizes without sorting or shuffling the data.

A unique 64-bit key defines the row order, and only the keys at the split boundaries are computed. Each row
is assigned by comparing its key to those boundaries, so the result is independent of input order and partitioning.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.columns import ROW_ID
from shoplens.operators.quantiles import compute_order_statistics

SEED = 42
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


def random_sort_key(seed: int) -> Column:
    """Return a pseudorandom sort key. The hash is one-to-one on a single 64-bit value, so unique row IDs never collide."""
    return F.xxhash64(F.lit(seed), F.col(ROW_ID).cast("bigint"))


def assign_splits_by_size(
    df: DataFrame, sort_key: Column, get_sizes: Callable[[int], Sequence[int]]
) -> Column:
    """Return each row's zero-based split index, dividing the n rows in `sort_key` order into `get_sizes(n)` plus a remainder."""

    def get_offsets(n: int) -> list[int]:
        return [offset for offset in accumulate(get_sizes(n)) if offset < n]

    order_stats = compute_order_statistics(
        df.select(sort_key.alias("value"), F.lit(1).alias("n")), [], get_offsets
    ).get(())
    boundaries = (
        [order_stats.at[offset] for offset in get_offsets(order_stats.n)]
        if order_stats
        else []
    )
    return sum(
        ((sort_key >= boundary).cast("int") for boundary in boundaries), F.lit(0)
    )


def assign_equal_splits(df: DataFrame, sort_key: Column, num_splits: int) -> Column:
    """Return each row's index among equal-sized splits in `sort_key` order. The first n mod `num_splits` get one extra row."""
    return assign_splits_by_size(
        df,
        sort_key,
        lambda n: [
            n // num_splits + (i < n % num_splits) for i in range(num_splits - 1)
        ],
    )


def with_split(
    df: DataFrame,
    test_share: float = 0.2,
    validation_share: float = 0.0,
    seed: int = SEED,
) -> DataFrame:
    """Add a `split` column: 'test' for a random fraction of rows, 'validation' for a fraction of the rest, otherwise 'train'.

    The test and validation row counts are exact, rounded up.
    """

    def get_sizes(n: int) -> list[int]:
        test_size = math.ceil(n * Fraction(str(test_share)))
        return [test_size, math.ceil((n - test_size) * Fraction(str(validation_share)))]

    split_index = assign_splits_by_size(df, random_sort_key(seed), get_sizes)
    return df.withColumn("split", F.get(F.lit([TEST, VALIDATION, TRAIN]), split_index))
