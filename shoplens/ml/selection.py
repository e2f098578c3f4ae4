"""Helpers for hyperparameter search and feature selection."""

import random
from collections.abc import Callable, Sequence
from itertools import product, zip_longest
from typing import TypeVar

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shoplens.execution import create_local_df

Setting = TypeVar("Setting")


def build_param_grid(
    params_cls: Callable[..., Setting], **options: Sequence
) -> tuple[Setting, ...]:
    """Return a `params_cls` instance for every combination of the option values."""
    return tuple(
        params_cls(**dict(zip(options, values, strict=True)))
        for values in product(*options.values())
    )


def random_settings(
    param_grid: Sequence[Setting], count: int, seed: int, varying: str
) -> tuple[Setting, ...]:
    """Return a reproducible random sample of the grid, drawn round-robin across the values of the `varying` field."""
    params_by_value: dict[object, list[Setting]] = {}
    for params in random.Random(seed).sample(param_grid, len(param_grid)):
        params_by_value.setdefault(getattr(params, varying), []).append(params)
    return tuple(
        params
        for batch in zip_longest(*params_by_value.values())
        for params in batch
        if params
    )[:count]


def rank_features(importances: dict[str, float]) -> list[str]:
    """Sort features by descending absolute importance, breaking ties by name in code-point order."""
    return sorted(importances, key=lambda name: (-abs(importances[name]), name))


def select_top_features(
    importances: dict[str, float], quantile: float, at_least: int, else_best: int
) -> list[str]:
    """Return features at or above the importance `quantile`, or the top `else_best` if fewer than `at_least` qualify."""
    ranked_features = rank_features(importances)
    threshold = np.quantile(np.abs(list(importances.values())), quantile)
    selected_features = [
        name for name in ranked_features if abs(importances[name]) >= threshold
    ]
    return (
        selected_features
        if len(selected_features) >= at_least
        else ranked_features[:else_best]
    )


def build_importance_table(
    spark: SparkSession, importances: dict[str, float]
) -> DataFrame:
    """Return a DataFrame of `feature`, `importance` and 1-based rank (`place`), in `rank_features` order."""
    rows = [
        (name, importances[name], rank)
        for rank, name in enumerate(rank_features(importances), 1)
    ]
    return create_local_df(
        spark, rows, "feature string, importance double, place int"
    ).coalesce(1)
