"""Elastic-net regression with a full cross-validated grid search in one pass over the data.

The objective is  SSE / 2n + alpha * l1_ratio * sum|w| + alpha * (1 - l1_ratio) * sum(w^2) / 2  on
standardised features. Both the objective and a fold's error depend on the data only through its Gram
matrix. Spark therefore computes one Gram matrix per fold, and every grid point is solved exactly from
those, whereas a CrossValidator would scan the table once per grid point and fold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.columns import quoted
from shoplens.functions.literals import sql_double
from shoplens.ml.samples import (
    LABEL,
    PREDICTION,
    TrainingSet,
    TrainingResult,
    fold_index,
)
from shoplens.ml.selection import build_param_grid, select_top_features
from shoplens.operators.array_sums import centred_moments, pooled, sum_over_rows
from shoplens.operators.scaling import Standardizer
from shoplens.sources.outputs import OutputFolder

FOLDS = 5
NEGLIGIBLE_COEFFICIENT = 1e-8
# Keeps the linear system non-singular for a pure lasso on collinear features.
SMALLEST_RIDGE = 1e-10


@dataclass(frozen=True)
class Penalty:
    """The overall regularisation strength, and the fraction of it applied as an L1 penalty."""

    alpha: float
    l1_ratio: float


FULL_GRID = build_param_grid(
    Penalty,
    alpha=(0.0001, 0.001, 0.01, 0.1, 0.5, 1.0, 5.0, 10.0),
    l1_ratio=(0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99),
)
SEGMENT_GRID = build_param_grid(
    Penalty,
    alpha=(0.0001, 0.001, 0.01, 0.1, 1.0, 10.0),
    l1_ratio=(0.1, 0.3, 0.5, 0.7, 0.9, 0.95, 0.99),
)


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per column, on the columns' original scale."""

    intercept: float
    weights: dict[str, float]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `prediction` column, treating null features as 0."""
        terms = [
            f"{sql_double(weight)} * coalesce({quoted(name)}, 0)"
            for name, weight in self.weights.items()
        ]
        return df.withColumn(
            PREDICTION, F.expr(" + ".join([sql_double(self.intercept), *terms]))
        )

    def save(self, folder: OutputFolder) -> None:
        """Save the model to `folder`."""
        folder.report("weights", asdict(self))

    @classmethod
    def load(cls, folder: OutputFolder) -> LinearModel:
        """Load the model from `folder`."""
        return cls(**folder.read_report("weights"))


@dataclass(frozen=True)
class ElasticNetFit:
    """A fitted elastic net: its standardised coefficients and the equivalent model on the unscaled columns."""

    intercept: float
    coefficients: dict[str, float]
    model: LinearModel


@dataclass(frozen=True)
class FoldMoments:
    """Per-fold Gram matrices over a constant 1, the standardised features and the label."""

    features: list[str]
    scaler: Standardizer
    sums: np.ndarray

    @classmethod
    def of(cls, samples: TrainingSet) -> FoldMoments:
        """Compute the Gram matrices in one pass. Features are standardised afterwards, using only their moments."""

        def compute_fold_moments(block: np.ndarray) -> np.ndarray:
            return np.array(
                [
                    centred_moments(block[block[:, 0] == fold, 1:])
                    for fold in range(FOLDS)
                ]
            )

        df = samples.rows.withColumn("_fold", fold_index(FOLDS))
        columns = ["_fold", *samples.features, LABEL]
        fold_moments = sum_over_rows(
            df,
            columns,
            (FOLDS, len(columns), len(columns)),
            compute_fold_moments,
            pooled,
        )
        overall = reduce(pooled, fold_moments)
        means = overall[0, 1:-1]
        stddevs = np.sqrt(overall.diagonal()[1:-1] / max(overall[0, 0], 1))
        scaler = Standardizer(
            dict(
                zip(
                    samples.features,
                    np.column_stack([means, stddevs]).tolist(),
                    strict=True,
                )
            )
        )
        return cls(
            samples.features,
            scaler,
            np.array(
                [
                    _compute_standardised_gram(moments, means, stddevs)
                    for moments in fold_moments
                ]
            ),
        )

    def cross_validate(self, penalties: Sequence[Penalty]) -> dict[Penalty, float]:
        """Return each penalty's cross-validated MSE, as an unweighted mean over the folds."""
        cv_mse = dict.fromkeys(penalties, 0.0)
        for validation_gram in self.sums:
            train_gram = self.sums.sum(axis=0) - validation_gram
            weights = np.zeros(len(self.features))
            for penalty in sorted(
                cv_mse, key=lambda penalty: -penalty.alpha * penalty.l1_ratio
            ):
                intercept, weights = _solve_active_set(train_gram, penalty, weights)
                residual_coefs = np.array([intercept, *weights, -1.0])
                cv_mse[penalty] += (
                    max(
                        float(
                            residual_coefs
                            @ validation_gram
                            @ residual_coefs
                            / validation_gram[0, 0]
                        ),
                        0.0,
                    )
                    / FOLDS
                )
        return cv_mse

    def fit(
        self, penalty: Penalty, features: Sequence[str] | None = None
    ) -> ElasticNetFit:
        """Fit on all rows using the given `features`, or all features by default."""
        features = self.features if features is None else list(features)
        indices = [0, *(self.features.index(name) + 1 for name in features), -1]
        intercept, weights = _solve_active_set(
            self.sums.sum(axis=0)[np.ix_(indices, indices)],
            penalty,
            np.zeros(len(features)),
        )
        coefficients = dict(zip(features, weights.tolist(), strict=True))
        unscaled_weights = {
            name: weight / self.scaler.moments[name][1]
            for name, weight in coefficients.items()
            if weight
        }
        intercept_shift = sum(
            weight * self.scaler.moments[name][0]
            for name, weight in unscaled_weights.items()
        )
        return ElasticNetFit(
            intercept,
            coefficients,
            LinearModel(intercept - intercept_shift, unscaled_weights),
        )


def train_elastic_net(
    samples: TrainingSet,
    settings: Sequence[Penalty] = FULL_GRID,
    drop_weakest: bool = False,
) -> TrainingResult:
    """Select the penalty by five-fold cross-validated MSE, then refit on the features with non-zero coefficients.

    With `drop_weakest`, also drop the weakest 25% of those features.
    """
    moments = FoldMoments.of(samples)
    cv_mse = moments.cross_validate(settings)
    best_penalty = min(cv_mse, key=cv_mse.get)
    nonzero_coefs = {
        name: coef
        for name, coef in moments.fit(best_penalty).coefficients.items()
        if abs(coef) > NEGLIGIBLE_COEFFICIENT
    }
    features = (
        select_top_features(nonzero_coefs, 0.25, at_least=10, else_best=15)
        if drop_weakest and nonzero_coefs
        else list(nonzero_coefs)
    )
    final_fit = moments.fit(best_penalty, features)
    cv_results = [asdict(penalty) | {"cv_mse": mse} for penalty, mse in cv_mse.items()]
    tuning_summary = {
        "chosen": asdict(best_penalty),
        "cv_mse": cv_mse[best_penalty],
        "tried": cv_results,
        "features": features,
    }
    return TrainingResult(final_fit.model, tuning_summary, final_fit.coefficients)


def _compute_standardised_gram(
    moments: np.ndarray, means: np.ndarray, stddevs: np.ndarray
) -> np.ndarray:
    """Convert a fold's centred moments to its Gram matrix over a constant 1, the standardised features and the label."""
    scales = np.array([*np.where(stddevs > 0, stddevs, np.inf), 1.0])
    scaled_means = np.array([1.0, *(moments[0, 1:] - [*means, 0.0]) / scales])
    return moments[0, 0] * np.outer(scaled_means, scaled_means) + np.pad(
        moments[1:, 1:] / np.outer(scales, scales), (1, 0)
    )


def _solve_active_set(
    gram: np.ndarray, penalty: Penalty, initial_weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the objective, using an active-set method (Osborne et al. 2000).

    With the signs of the weights fixed, the optimum is the solution of a linear system. The method steps towards it,
    dropping any weight that would change sign, then activates the zero weight with the largest absolute gradient.
    """
    raw_moments = gram / max(gram[0, 0], 1)
    means = raw_moments[0, 1:]
    covariance = raw_moments[1:, 1:] - np.outer(means, means)
    l1_penalty = penalty.alpha * penalty.l1_ratio
    l2_penalty = max(penalty.alpha * (1 - penalty.l1_ratio), SMALLEST_RIDGE)
    hessian = covariance[:-1, :-1] + l2_penalty * np.eye(len(initial_weights))
    label_covariance = covariance[:-1, -1]
    weights = initial_weights
    signs = np.sign(initial_weights)
    for _ in range(100 * len(initial_weights)):
        active = signs != 0
        target_weights = np.zeros(len(initial_weights))
        target_weights[active] = np.linalg.solve(
            hessian[np.ix_(active, active)],
            (label_covariance - l1_penalty * signs)[active],
        )
        if len(sign_changes := np.flatnonzero(target_weights * signs < 0)):
            step_sizes = (
                weights[sign_changes] / (weights - target_weights)[sign_changes]
            )
            weights = weights + step_sizes.min() * (target_weights - weights)
            weights[sign_changes[step_sizes.argmin()]] = signs[
                sign_changes[step_sizes.argmin()]
            ] = 0
            continue
        weights = target_weights
        neg_gradient = np.where(active, 0, label_covariance - hessian @ weights)
        entering_idx = np.abs(neg_gradient).argmax()
        if abs(neg_gradient[entering_idx]) <= l1_penalty + 1e-12 * (
            1 + np.abs(label_covariance).max()
        ):
            break
        signs[entering_idx] = np.sign(neg_gradient[entering_idx])
    return float(means[-1] - means[:-1] @ weights), weights
