"""Aggregate fixed-shape NumPy arrays over a DataFrame, for statistics computed as matrix products."""

import operator
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.columns import quoted

DIRECT_MERGE_BYTES = 128 * 2**20


def sum_over_rows(
    df: DataFrame,
    columns: Sequence[str],
    shape: tuple[int, ...],
    term: Callable[[np.ndarray], np.ndarray],
    add: Callable[[np.ndarray, np.ndarray], np.ndarray] = operator.add,
) -> np.ndarray:
    """Sum `term(block)` over all row batches, where `block` holds `columns` as doubles with nulls as NaN.

    Each partition produces one array of `shape`. If the partial sums are too large to collect to the driver, they are
    merged on the executors with `treeAggregate`. `add` can be any associative operation whose identity is the zero array.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total = add(
                total,
                term(
                    np.array(
                        [
                            column.to_numpy(zero_copy_only=False)
                            for column in batch.columns
                        ]
                    ).T
                ),
            )
        yield pa.record_batch({"total": [total.tobytes()]})

    def deserialize(buffer: bytes) -> np.ndarray:
        return np.frombuffer(buffer).reshape(shape)

    partial_sums_df = df.selectExpr(
        *[f"double({quoted(name)})" for name in columns]
    ).mapInArrow(sum_partition, "total binary")
    zero = np.zeros(shape)
    if df.rdd.getNumPartitions() * zero.nbytes <= DIRECT_MERGE_BYTES:
        return reduce(
            add, map(deserialize, partial_sums_df.toArrow()["total"].to_pylist()), zero
        )
    return partial_sums_df.rdd.map(lambda row: deserialize(row.total)).treeAggregate(
        zero, add, add, depth=3
    )


def centred_moments(block: np.ndarray) -> np.ndarray:
    """Return a matrix with the row count at [0, 0], column means at [0, 1:] and centred cross-product sums at [1:, 1:]."""
    moments = np.zeros((block.shape[1] + 1,) * 2)
    if len(block):
        # Shift by the first row so that a constant column has an exact mean and a variance of exactly 0.
        means = block[0] + (block - block[0]).mean(axis=0)
        centred = block - means
        moments[0], moments[1:, 1:] = [len(block), *means], centred.T @ centred
    return moments


def pooled(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the `centred_moments` of two sets of rows, avoiding catastrophic cancellation (Chan et al. 1979).

    Stacked moment matrices are merged pairwise along the leading axes.
    """
    merged = left + right
    right_fraction = right[..., :1, :1] / np.maximum(merged[..., :1, :1], 1)
    mean_delta = right[..., :1, 1:] - left[..., :1, 1:]
    merged[..., :1, 1:] = left[..., :1, 1:] + right_fraction * mean_delta
    merged[..., 1:, 1:] += (
        left[..., :1, :1] * right_fraction * mean_delta * mean_delta.swapaxes(-1, -2)
    )
    return merged
