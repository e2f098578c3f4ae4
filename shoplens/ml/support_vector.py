"""Support vector regression (SVR) that scales with the number of rows.

Minimises the standard objective |w|² / 2 + C sum(max(0, |error| - epsilon)). A full kernel matrix is quadratic
in the row count, so kernels use a Nystroem approximation with a fixed number of landmark rows (Williams and
Seeger 2001). The loss is minimised by iteratively reweighted least squares (IRLS; Pérez-Cruz et al. 2000).
Each iteration is a single pass over the data, shared by all folds of every parameter set that has not yet converged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.columns import quoted
from shoplens.execution import materialize
from shoplens.ml.permutation import compute_permutation_importances
from shoplens.ml.samples import (
    LABEL,
    PREDICTION,
    TrainingSet,
    TrainingResult,
    feature_array,
    fold_index,
)
from shoplens.ml.selection import build_param_grid
from shoplens.operators.array_sums import sum_over_rows
from shoplens.operators.scaling import Standardizer
from shoplens.operators.splitting import random_sort_key
from shoplens.sources.outputs import OutputFolder

NUM_FOLDS = 3
NUM_LANDMARKS = 150
# A fit has converged once the relative decrease in its objective per iteration falls below this value.
TOLERANCE = 2e-4
# Lower bound on a residual's distance from the epsilon-tube boundary when computing IRLS weights.
EDGE_SMOOTHING = 0.02
ROWS_PER_TASK = 1_500
MIN_REFINED_FEATURES = 10


@dataclass(frozen=True)
class SVRParams:
    """SVR hyperparameters: error penalty `c`, tube half-width `epsilon` and `kernel` ('linear', 'radial' or 'cubic')."""

    c: float
    epsilon: float
    kernel: str


KERNELS = ("linear", "radial", "cubic")
FULL_SVR_GRID = build_param_grid(
    SVRParams, c=(0.1, 1.0, 10.0, 100.0), epsilon=(0.01, 0.1, 0.2), kernel=KERNELS
)
DEFAULT_SVR_GRID = build_param_grid(
    SVRParams, c=(0.1, 1.0, 10.0, 100.0), epsilon=(0.1,), kernel=KERNELS
)


@dataclass(frozen=True)
class KernelFeatureMap:
    """Nystroem feature map: dot products of the mapped features approximate the kernel on standardised rows."""

    kernel: str
    mean: np.ndarray
    deviation: np.ndarray
    landmarks: np.ndarray
    whitening: np.ndarray

    @classmethod
    def fit(
        cls, kernel: str, scaler: Standardizer, landmarks: np.ndarray
    ) -> KernelFeatureMap:
        """Fit a feature map that reproduces the kernel exactly on `landmarks`."""
        mean, std = np.array(list(scaler.moments.values())).T
        std = np.where(std > 0, std, np.inf)
        unwhitened = cls(kernel, mean, std, (landmarks - mean) / std, np.eye(len(mean)))
        if kernel == "linear":
            return unwhitened
        eigenvalues, eigenvectors = np.linalg.eigh(unwhitened.similarities(landmarks))
        nonzero = eigenvalues > 1e-9 * max(eigenvalues.max(), 1)
        return cls(
            kernel,
            mean,
            std,
            unwhitened.landmarks,
            eigenvectors[:, nonzero] / np.sqrt(eigenvalues[nonzero]),
        )

    @property
    def width(self) -> int:
        """Number of output dimensions, including the intercept."""
        return self.whitening.shape[1] + 1

    def similarities(self, rows: np.ndarray) -> np.ndarray:
        """Return the kernel matrix between `rows` and the landmarks, or the standardised rows for the linear kernel."""
        scaled = (rows - self.mean) / self.deviation
        if self.kernel == "linear":
            return scaled
        gamma = 1 / scaled.shape[1]
        if self.kernel == "cubic":
            products = gamma * scaled @ self.landmarks.T
            return products * products * products
        # Augment each side with two columns so that one matrix product yields all pairwise squared distances.
        ones = np.ones(len(self.landmarks))
        squared_norms = (self.landmarks**2).sum(axis=1)
        augmented = np.column_stack(
            [scaled, (scaled**2).sum(axis=1), np.ones(len(scaled))]
        )
        exponents = (
            augmented
            @ (gamma * np.column_stack([2 * self.landmarks, -ones, -squared_norms])).T
        )
        return np.exp(exponents, out=exponents)

    def coordinates(self, rows: np.ndarray) -> np.ndarray:
        """Return the design matrix: an intercept column followed by the kernel features."""
        return np.column_stack(
            [np.ones(len(rows)), self.similarities(rows) @ self.whitening]
        )


@dataclass(frozen=True)
class KernelModel:
    """Linear model over approximate kernel features."""

    features: list[str]
    kernel_map: KernelFeatureMap
    weights: np.ndarray

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `prediction` column."""
        kernel_map = self.kernel_map
        intercept = self.weights[0]
        # Fix the memory layout: it affects rounding in the matrix product and is not preserved by save/load.
        weights = np.asfortranarray(kernel_map.whitening) @ self.weights[1:]

        @F.arrow_udf("double")
        def predict(vectors: pa.Array) -> pa.Array:
            rows = vectors.flatten().to_numpy().reshape(-1, len(kernel_map.mean))
            return pa.array(intercept + kernel_map.similarities(rows) @ weights)

        return df.withColumn(PREDICTION, predict(feature_array(self.features)))

    def save(self, folder: OutputFolder) -> None:
        """Save the model to `folder`."""
        arrays = {
            name: array.tolist()
            for name, array in vars(self.kernel_map).items()
            if name != "kernel"
        }
        payload = {
            "features": self.features,
            "kernel": self.kernel_map.kernel,
            "weights": self.weights.tolist(),
        }
        folder.report("kernel_model", payload | {"map": arrays})

    @classmethod
    def load(cls, folder: OutputFolder) -> KernelModel:
        """Load a saved model from `folder`."""
        payload = folder.read_report("kernel_model")
        kernel_map = KernelFeatureMap(
            payload["kernel"],
            **{name: np.array(array) for name, array in payload["map"].items()},
        )
        return cls(payload["features"], kernel_map, np.array(payload["weights"]))


def tune_support_vector(
    samples: TrainingSet,
    settings: Sequence[SVRParams] = DEFAULT_SVR_GRID,
    landmarks: int = NUM_LANDMARKS,
    tolerance: float = TOLERANCE,
) -> TrainingResult:
    """Select hyperparameters by three-fold cross-validated MSE and return the model fitted to convergence on all samples."""
    columns = ["_fold", LABEL, *samples.features]
    train_df = materialize(
        samples.laid_out(ROWS_PER_TASK)
        .withColumn("_fold", fold_index(NUM_FOLDS))
        .select(*map(quoted, columns))
    )
    scaler = Standardizer.fit(train_df, samples.features)
    landmark_df = samples.rows.orderBy(random_sort_key(samples.seed + 1)).limit(
        landmarks
    )
    landmark_rows = np.array(
        [
            row[0]
            for row in landmark_df.select(feature_array(samples.features)).collect()
        ]
    )
    kernel_maps = {
        kernel: KernelFeatureMap.fit(kernel, scaler, landmark_rows)
        for kernel in {params.kernel for params in settings}
    }
    weights, iterations = _fit_until_converged(
        train_df, columns, kernel_maps, settings, tolerance
    )
    cv_mse = _validation_errors(train_df, columns, kernel_maps, weights)
    best_params = min(cv_mse, key=cv_mse.get)
    choices = {
        "chosen": asdict(best_params),
        "cv_mse": cv_mse[best_params],
        "tried": [
            asdict(params) | {"cv_mse": cv_mse[params], "passes": iterations[params]}
            for params in cv_mse
        ],
        "landmarks": len(landmark_rows),
        "tolerance": tolerance,
        "features": samples.features,
    }
    return TrainingResult(
        KernelModel(
            samples.features,
            kernel_maps[best_params.kernel],
            weights[best_params][NUM_FOLDS],
        ),
        choices,
    )


def train_support_vector(
    samples: TrainingSet, settings: Sequence[SVRParams] = DEFAULT_SVR_GRID, **precision
) -> TrainingResult:
    """Tune on all features, retune on those selected by permutation importance, and return the better model.

    `precision` forwards the optional `landmarks` and `tolerance` arguments to `tune_support_vector`.
    """
    baseline = refined = tune_support_vector(samples, settings, **precision)
    importances_df = compute_permutation_importances(
        baseline.model, samples, seed=samples.seed
    )
    selected_features = [
        row.feature for row in importances_df.where("is_kept").collect()
    ]
    if MIN_REFINED_FEATURES <= len(selected_features) < len(samples.features):
        refined = tune_support_vector(
            samples.using(selected_features), settings, **precision
        )
    mse_before = baseline.choices["cv_mse"]
    mse_after = refined.choices["cv_mse"]
    best = refined if mse_after < mse_before else baseline
    return TrainingResult(
        best.model,
        best.choices
        | {
            "cv_mse_before_refinement": mse_before,
            "cv_mse_after_refinement": mse_after,
        },
    )


WeightsByParams = dict[SVRParams, np.ndarray]


def _iter_residuals(
    block: np.ndarray,
    kernel_maps: dict[str, KernelFeatureMap],
    weights: WeightsByParams,
) -> Iterator[tuple]:
    """Yield (params, design matrix, residuals) per parameter set, with one row of residuals per weight vector."""
    design_matrices = {
        kernel: kernel_map.coordinates(block[:, 2:])
        for kernel, kernel_map in kernel_maps.items()
    }
    for params, fold_weights in weights.items():
        yield params, design_matrices[params.kernel], block[
            :, 1
        ] - fold_weights @ design_matrices[params.kernel].T


def _fit_until_converged(
    rows: DataFrame,
    columns: list[str],
    kernel_maps: dict[str, KernelFeatureMap],
    settings: Sequence[SVRParams],
    tolerance: float,
) -> tuple[WeightsByParams, dict[SVRParams, int]]:
    """Run IRLS to convergence and return the weights and iteration count for each parameter set.

    Each weight matrix has one row per held-out fold, plus a final row fitted on all the data.
    """
    weights = {
        params: np.zeros((NUM_FOLDS + 1, kernel_maps[params.kernel].width))
        for params in settings
    }
    weights, _ = _irls_step(rows, columns, kernel_maps, weights, is_first=True)
    iterations, active_objectives = dict.fromkeys(settings, 1), dict.fromkeys(
        settings, np.inf
    )
    while active_objectives:
        new_weights, objectives = _irls_step(
            rows,
            columns,
            kernel_maps,
            {params: weights[params] for params in active_objectives},
            is_first=False,
        )
        weights |= new_weights
        iterations |= {params: iterations[params] + 1 for params in new_weights}
        active_objectives = {
            params: fold_objectives
            for params, fold_objectives in objectives.items()
            if (
                active_objectives[params] - fold_objectives
                > tolerance * np.maximum(fold_objectives, 1)
            ).any()
        }
    return weights, iterations


def _irls_step(
    rows: DataFrame,
    columns: list[str],
    kernel_maps: dict[str, KernelFeatureMap],
    weights: WeightsByParams,
    is_first: bool,
) -> tuple[WeightsByParams, dict[SVRParams, np.ndarray]]:
    """Run one IRLS iteration and return the updated weights and the objectives (divided by C) at the input weights.

    The update minimises a quadratic upper bound on the loss that is tight at the current residuals.
    Up to a constant, the loss is the residual's mean distance from the two epsilon-tube boundaries, and each
    distance d is bounded above by (d² / current + current) / 2. The first iteration is plain ridge regression.
    """
    # Per parameter set and fold, each task returns the loss, the right-hand side and the Gram matrix's upper triangle.
    dims = [kernel_maps[params.kernel].width for params in weights]
    triu_indices = {dim: np.triu_indices(dim) for dim in set(dims)}
    end_offsets = np.cumsum([1 + dim + len(triu_indices[dim][0]) for dim in dims])
    shape = (NUM_FOLDS + 1, end_offsets[-1])

    def build_normal_equations(block: np.ndarray) -> np.ndarray:
        equations = np.zeros(shape)
        stats_by_params = np.split(equations, end_offsets[:-1], axis=1)
        for fold in range(NUM_FOLDS):
            fold_rows = block[block[:, 0] == fold]
            for stats, (params, design_matrix, residuals) in zip(
                stats_by_params,
                _iter_residuals(fold_rows, kernel_maps, weights),
                strict=True,
            ):
                upper_weights, lower_weights = (
                    (
                        np.ones_like(residuals)
                        if is_first
                        else 1
                        / np.maximum(np.abs(residuals - boundary), EDGE_SMOOTHING)
                    )
                    for boundary in (params.epsilon, -params.epsilon)
                )
                targets = fold_rows[:, 1] - params.epsilon * (
                    upper_weights - lower_weights
                ) / (upper_weights + lower_weights)
                sqrt_weights = np.sqrt((upper_weights + lower_weights) / 2)
                dim = design_matrix.shape[1]
                for held_out in {*range(NUM_FOLDS + 1)} - {fold}:
                    weighted = design_matrix * sqrt_weights[held_out, :, None]
                    stats[held_out, 0] += np.maximum(
                        np.abs(residuals[held_out]) - params.epsilon, 0
                    ).sum()
                    stats[held_out, 1 : 1 + dim] += (
                        sqrt_weights[held_out] * targets[held_out]
                    ) @ weighted
                    stats[held_out, 1 + dim :] += (weighted.T @ weighted)[
                        triu_indices[dim]
                    ]
        return equations

    new_weights, objectives = {}, {}
    totals = np.split(
        sum_over_rows(rows, columns, shape, build_normal_equations),
        end_offsets[:-1],
        axis=1,
    )
    for params, dim, stats in zip(weights, dims, totals, strict=True):
        gram, (row_idx, col_idx) = (
            np.empty((NUM_FOLDS + 1, dim, dim)),
            triu_indices[dim],
        )
        gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = stats[:, 1 + dim :]
        ridge = np.diag([0.0] + [1 / params.c] * (dim - 1))
        new_weights[params] = np.linalg.solve(
            gram + ridge, stats[:, 1 : 1 + dim, None]
        )[:, :, 0]
        objectives[params] = stats[:, 0] + weights[params] ** 2 @ ridge.diagonal() / 2
    return new_weights, objectives


def _validation_errors(
    rows: DataFrame,
    columns: list[str],
    kernel_maps: dict[str, KernelFeatureMap],
    weights: WeightsByParams,
) -> dict[SVRParams, float]:
    def compute_fold_counts_and_sse(block: np.ndarray) -> np.ndarray:
        folds = block[:, 0].astype(int)
        held_out_residuals = [
            residuals[folds, np.arange(len(block))]
            for _, _, residuals in _iter_residuals(block, kernel_maps, weights)
        ]
        return np.array(
            [
                np.bincount(folds, None, NUM_FOLDS),
                *(
                    np.bincount(folds, residual**2, NUM_FOLDS)
                    for residual in held_out_residuals
                ),
            ]
        )

    fold_counts, *sse_by_params = sum_over_rows(
        rows, columns, (len(weights) + 1, NUM_FOLDS), compute_fold_counts_and_sse
    )
    return {
        params: float((sse / fold_counts).mean())
        for params, sse in zip(weights, sse_by_params, strict=True)
    }
