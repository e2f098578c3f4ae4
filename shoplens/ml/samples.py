"""Input and output types shared by all trainers."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.columns import ROW_ID, TARGET, quoted
from shoplens.operators.features import LEAKING_FEATURES
from shoplens.operators.splitting import SEED, assign_equal_splits, random_sort_key

LABEL = "label"
PREDICTION = "prediction"
# Fifteen random buckets divide evenly into three folds, five folds, or a 20% holdout spread across the three folds.
NUM_SPLIT_BUCKETS = 15
HELD_OUT_FOLDS = 5
MAX_ROWS_PER_TASK = 500_000


class Model(Protocol):
    """Any model that adds a `prediction` column to a DataFrame containing its features, such as a PipelineModel."""

    def transform(self, df: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class TrainingSet:
    """Training data with `row_id`, `label`, a random split bucket (`part`), and one finite double column per feature.

    `seed` is the seed used to assign the buckets. Trainers reuse it for their own random sampling.
    """

    rows: DataFrame
    features: list[str]
    size: int
    seed: int = SEED

    @classmethod
    def of(
        cls,
        df: DataFrame,
        target: str = TARGET,
        part: Column | None = None,
        leaking: Sequence[str] = LEAKING_FEATURES,
        seed: int = SEED,
    ) -> TrainingSet:
        """Build a training set that predicts `target` from the other columns except `leaking`. Nulls are filled with 0.

        Trainers scan `df` several times, so it should be a materialized table or a projection of one.
        """
        features = [
            name for name in df.columns if name not in (ROW_ID, target, *leaking)
        ]
        part = (
            assign_equal_splits(df, random_sort_key(seed), NUM_SPLIT_BUCKETS)
            if part is None
            else part
        )
        numeric_exprs = [
            f"coalesce(double({quoted(name)}), 0D)" for name in (target, *features)
        ]
        train_df = (
            df.withColumn("_part", part)
            .selectExpr(ROW_ID, "_part", *numeric_exprs)
            .toDF(ROW_ID, "part", LABEL, *features)
        )
        return cls(train_df, features, train_df.count(), seed)

    def using(self, features: Sequence[str]) -> TrainingSet:
        """Return a copy that uses only the given features."""
        return replace(self, features=list(features))

    def mapped(self, transform: Callable[[DataFrame], DataFrame]) -> TrainingSet:
        """Return a copy with `transform` applied. It should only change values, not add or remove rows."""
        return replace(self, rows=transform(self.rows))

    def laid_out(self, rows_per_task: int) -> DataFrame:
        """Repartition and sort the rows for an iterative fit, balancing parallelism against task overhead.

        Launching a task costs about as much as processing `rows_per_task` rows, so a pass is fastest with
        sqrt(size / rows_per_task) partitions, subject to `MAX_ROWS_PER_TASK`. Spark seeds sampling per partition, so
        partitioning and row order depend only on the data, and a seed gives the same model on any number of cores.
        """
        num_partitions = math.ceil(
            max(math.sqrt(self.size / rows_per_task), self.size / MAX_ROWS_PER_TASK, 1)
        )
        return self.rows.repartition(num_partitions, ROW_ID).sortWithinPartitions(
            ROW_ID
        )


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, its tuning summary (`choices`), and its feature importances if available."""

    model: Model
    choices: dict
    importances: dict[str, float] = field(default_factory=dict)


# A trainer takes a training set and the hyperparameter candidates to search.
Trainer = Callable[[TrainingSet, Sequence], TrainingResult]


def fold_index(num_folds: int) -> Column:
    """Return each sample's fold index for three-fold or five-fold cross-validation."""
    if NUM_SPLIT_BUCKETS % num_folds:
        raise ValueError(f"The number of folds must divide {NUM_SPLIT_BUCKETS}.")
    return F.col("part") % num_folds


def is_held_out() -> Column:
    """Return whether a sample is in the 20% holdout used for early stopping."""
    return fold_index(HELD_OUT_FOLDS) == 0


def feature_array(features: Sequence[str]) -> Column:
    """Combine the feature columns into an array of doubles, filling nulls with 0."""
    return F.expr(
        f"CAST(array({', '.join(f'coalesce({quoted(name)}, 0)' for name in features)}) AS array<double>)"
    )
