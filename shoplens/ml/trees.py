"""Random forests and gradient-boosted trees, tuned by three-fold cross-validation.

Models are fitted with Spark ML, except for the lower levels of deep forests (see `branches`) and
boosting on datasets that span several tasks (see `binned_boosting`).

Each tree level of each boosting round is a separate Spark job, so the default grids are narrower than the full
grids also defined here. The reported `choices` list the hyperparameters tried and the effective values passed to Spark.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, replace
from functools import partial
from statistics import fmean

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame

from shoplens.execution import MAX_CONCURRENT_ACTIONS, run_concurrently, materialize
from shoplens.ml.binned_boosting import (
    BoostingConfig,
    fit_binned_boosting,
    should_use_binned_boosting,
)
from shoplens.ml.branches import ShardedForest, ForestTop, crown_depth
from shoplens.ml.heap_budget import reserve_cache, reserve_heap
from shoplens.ml.samples import (
    LABEL,
    PREDICTION,
    TrainingSet,
    TrainingResult,
    feature_array,
    fold_index,
    is_held_out,
)
from shoplens.ml.selection import build_param_grid, select_top_features
from shoplens.ml.splits import SplitParams
from shoplens.sources.outputs import OutputFolder

NUM_FOLDS = 3
# Spark's maximum supported tree depth, used to represent unlimited depth.
UNLIMITED_DEPTH = 30
ROWS_PER_HISTOGRAM_MB = 400
MIN_HISTOGRAM_MB, MAX_HISTOGRAM_MB = 24, 256
# Heap usage of one tree during training: a cost per row, capped by a cost per possible leaf.
HEAP_BYTES_PER_ROW = 140
HEAP_BYTES_PER_LEAF = 900
# Cache usage of a boosting fit: a cost per row, plus a cost per feature value.
CACHED_BYTES_PER_ROW = 200
CACHED_BYTES_PER_VALUE = 4


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters."""

    trees: int = 200
    depth: int = UNLIMITED_DEPTH
    min_split_rows: int = 2
    min_leaf_rows: int = 1
    features_per_split: str = "sqrt"

    # Limit concurrency because each fit caches a count per row and tree.
    fits_at_once = NUM_FOLDS

    @property
    def rows_per_task(self) -> int:
        """Target rows per task. Every row traverses every tree at each level, so even small tasks are worthwhile."""
        return max(1_000_000 // self.trees, 1)

    @property
    def fitted_leaf_rows(self) -> int:
        """Effective minimum leaf size. Spark has no minimum split size, so leaves also need ceil(min_split_rows / 2) rows."""
        return max(self.min_leaf_rows, math.ceil(self.min_split_rows / 2))

    def described(self) -> dict:
        """Return the hyperparameters as a dict, with the effective depth and leaf size under `fitted`."""
        return asdict(self) | {
            "fitted": {"depth": self.depth, "min_leaf_rows": self.fitted_leaf_rows}
        }

    def turn(self, samples: TrainingSet) -> AbstractContextManager:
        """Return a context manager that blocks until enough heap is available for this fit. Does not affect results."""
        bytes_per_tree = min(
            HEAP_BYTES_PER_ROW * samples.size,
            HEAP_BYTES_PER_LEAF * 2 ** self.crown_depth(samples),
        )
        return reserve_heap(
            samples.rows.sparkSession,
            self.trees * bytes_per_tree + _histogram_memory_mb(samples) * 2**20,
        )

    def crown_depth(self, samples: TrainingSet) -> int:
        """Return the number of levels trained by Spark ML. Deeper levels are trained by `ShardedForest`."""
        return min(self.depth, crown_depth(samples.size))

    def tried_features(self, num_features: int) -> int:
        """Return the number of candidate features per split, interpreting `features_per_split` as Spark ML does."""
        subset_sizes = {
            "sqrt": math.sqrt(num_features),
            "log2": math.log2(num_features),
            "onethird": num_features / 3,
            "all": num_features,
        }
        subset_sizes["auto"], strategy = (
            subset_sizes["all" if self.trees == 1 else "onethird"],
            self.features_per_split.lower(),
        )
        count = (
            subset_sizes[strategy]
            if strategy in subset_sizes
            else int(strategy) if strategy.isdigit() else float(strategy) * num_features
        )
        return min(max(math.ceil(count), 1), num_features)

    def estimator(self, samples: TrainingSet) -> RandomForestRegressor:
        """Build the Spark ML estimator for the top levels of the forest."""
        return RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.crown_depth(samples),
            minInstancesPerNode=self.fitted_leaf_rows,
            featureSubsetStrategy=self.features_per_split,
            maxMemoryInMB=_histogram_memory_mb(samples),
            seed=samples.seed,
        )

    def fit(
        self, samples: TrainingSet, vector_df: DataFrame, keep_nodes: bool = True
    ) -> TreeModel:
        """Fit a full-depth forest on `vector_df`. With `keep_nodes=False`, use the model only for feature importances."""
        with self.turn(samples):
            top_model = self.estimator(samples).fit(vector_df)
        if not (remaining_depth := self.depth - self.crown_depth(samples)):
            return TreeModel(top_model, samples.features)
        split_params = SplitParams(
            remaining_depth,
            self.tried_features(top_model.numFeatures),
            self.fitted_leaf_rows,
        )
        return TreeModel(
            top_model,
            samples.features,
            ShardedForest.grow(
                top_model, vector_df, split_params, samples.seed, keep_nodes
            ),
        )


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient-boosted trees with squared-error loss."""

    rounds: int = 100
    rate: float = 0.1
    depth: int = 3
    row_share: float = 1.0
    feature_share: float = 1.0
    max_leaves: int | None = None

    rows_per_task = 10_000
    fits_at_once = MAX_CONCURRENT_ACTIONS

    @property
    def fitted_depth(self) -> int:
        """Effective maximum depth. Spark grows trees level-wise, so `max_leaves` maps to the largest depth that satisfies it."""
        return (
            min(self.depth, int(math.log2(self.max_leaves)))
            if self.max_leaves
            else self.depth
        )

    def described(self) -> dict:
        """Return the hyperparameters as a dict, with the effective values under `fitted`.

        Spark gives the first tree a weight of 1 regardless of the learning rate.
        """
        return asdict(self) | {
            "fitted": {"depth": self.fitted_depth, "first_tree_weight": 1.0}
        }

    def rule(self) -> BoostingConfig:
        """Build the binned boosting config that reproduces the trees and importances of `estimator`.

        Spark fits every tree after the first to twice the residual, so their gains carry four times the weight.
        """
        config_kwargs = {
            "row_share": self.row_share,
            "feature_share": self.feature_share,
            "first_gain_weight": 1 / 4,
        }
        return BoostingConfig(
            self.rounds, self.rate, self.fitted_depth, first_weight=1.0, **config_kwargs
        )

    def turn(self, samples: TrainingSet, num_rows: int) -> AbstractContextManager:
        """Return a context manager that blocks until `num_rows` rows can be cached in memory. Does not affect results.

        Each fit caches its own binned rows, and any that spill are re-read from disk for every level of every tree.
        """
        bytes_per_row = CACHED_BYTES_PER_ROW + CACHED_BYTES_PER_VALUE * len(
            samples.features
        )
        return reserve_cache(samples.rows.sparkSession, num_rows * bytes_per_row)

    def estimator(self, samples: TrainingSet) -> GBTRegressor:
        """Build the Spark ML estimator. The step size is halved because Spark's gradient is twice the residual."""
        return GBTRegressor(
            maxIter=self.rounds,
            stepSize=self.rate / 2,
            maxDepth=self.fitted_depth,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            seed=samples.seed,
        )

    def fit(self, samples: TrainingSet, vector_df: DataFrame) -> TreeModel:
        """Fit gradient-boosted trees on `vector_df`."""
        with self.turn(samples, vector_df.count()):
            return TreeModel(self.estimator(samples).fit(vector_df), samples.features)


TreeParamGrid = Sequence[ForestParams] | Sequence[BoostingParams]

FOREST_GRID = build_param_grid(
    ForestParams,
    trees=(200, 500),
    depth=(10, 20, UNLIMITED_DEPTH),
    min_split_rows=(2, 5),
    min_leaf_rows=(1, 2),
    features_per_split=("sqrt", "log2"),
)
PRUNED_FOREST_GRID = tuple(
    params for params in FOREST_GRID if params.min_leaf_rows == 1
)
BOOSTING_GRID = build_param_grid(
    BoostingParams,
    rounds=(100, 500, 1000, 5000, 10000),
    rate=(0.01, 0.05, 0.1, 0.2),
    depth=(3, 5, 7, 9),
    row_share=(0.6, 0.8, 1.0),
    feature_share=(0.6, 0.8, 1.0),
)
PRUNED_BOOSTING_GRID = tuple(
    params for params in BOOSTING_GRID if params.rounds <= 5000
)
LEAF_LIMITED_GRID = build_param_grid(
    BoostingParams,
    rounds=(100, 500, 1000),
    rate=(0.05, 0.1, 0.2),
    max_leaves=(31, 50, 100),
    depth=(5, 7, 9, UNLIMITED_DEPTH),
    row_share=(0.8, 1.0),
    feature_share=(0.8, 1.0),
)

NARROW_FOREST_GRID = (ForestParams(depth=10), ForestParams(depth=20, min_split_rows=5))
NARROW_BOOSTING_GRID = build_param_grid(
    BoostingParams,
    rate=(0.1, 0.2),
    depth=(3, 5),
    row_share=(0.8, 1.0),
    feature_share=(0.8, 1.0),
)
# Restricted to the depth and leaf limits in the full grid that Spark can fit exactly.
NARROW_LEAF_LIMITED_GRID = build_param_grid(
    BoostingParams,
    rate=(0.05, 0.1),
    depth=(5,),
    max_leaves=(50,),
    row_share=(0.8, 1.0),
    feature_share=(0.8, 1.0),
)

RANKING_FOREST_PARAMS = ForestParams(trees=400)


@dataclass(frozen=True)
class TreeModel:
    """A fitted Spark ML tree ensemble with its feature names and, for deep forests, the lower levels in `branches`."""

    fitted: Transformer
    features: list[str]
    branches: ShardedForest | None = None

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `prediction` column."""
        if self.branches:
            return self.branches.transform(df, feature_array(self.features))
        return self.fitted.transform(
            df.withColumn("features", feature_vector(self.features))
        ).drop("features")

    def predictions(self, vector_df: DataFrame) -> DataFrame:
        """Return `label` and `prediction` for a DataFrame produced by `assemble_vectors`."""
        if self.branches:
            return self.branches.predictions(vector_df)
        return self.fitted.transform(vector_df).select(LABEL, PREDICTION)

    def importances(self) -> dict[str, float]:
        """Return normalised impurity-based feature importances, all 0 if the model has no splits."""
        scores = (
            self.branches.importances()
            if self.branches
            else self.fitted.featureImportances.toArray()
        )
        return dict(zip(self.features, scores.tolist(), strict=True))

    def save(self, folder: OutputFolder) -> None:
        """Save the model to `folder`."""
        self.fitted.write().overwrite().save(folder.path("trees"))
        metadata = {
            "is_boosted": isinstance(self.fitted, GBTRegressionModel),
            "features": self.features,
        }
        if self.branches:
            folder.write("branches", self.branches.table)
            metadata["edges"] = self.branches.crown.edges
        folder.report("ensemble", metadata)

    @classmethod
    def load(cls, folder: OutputFolder) -> TreeModel:
        """Load a saved model from `folder`."""
        metadata = folder.read_report("ensemble")
        sharded_forest = None
        model_cls = (
            GBTRegressionModel
            if metadata["is_boosted"]
            else RandomForestRegressionModel
        )
        if "edges" in metadata:
            forest_top = ForestTop.read(
                folder.spark, folder.path("trees"), metadata["edges"]
            )
            sharded_forest = ShardedForest(forest_top, folder.read("branches"))
        return cls(
            model_cls.load(folder.path("trees")), metadata["features"], sharded_forest
        )


def feature_vector(features: Sequence[str]) -> Column:
    """Combine the feature columns into a Spark ML vector column."""
    return array_to_vector(feature_array(features))


def assemble_vectors(samples: TrainingSet, rows_per_task: int) -> DataFrame:
    """Materialize `part`, `label` and the `features` vector for reuse across fits."""
    features_col = feature_vector(samples.features).alias("features")
    return materialize(
        samples.laid_out(rows_per_task).select("part", LABEL, features_col)
    )


def fit_trees(
    samples: TrainingSet,
    params: ForestParams | BoostingParams,
    vector_df: DataFrame | None = None,
) -> TrainingResult:
    """Fit a single model on all samples, reusing the precomputed `vector_df` if given."""
    if vector_df is None and _can_use_binned_boosting(samples, [params]):
        model = fit_binned_boosting(samples, [params.rule()])[0].model
    else:
        model = params.fit(
            samples,
            (
                assemble_vectors(samples, params.rows_per_task)
                if vector_df is None
                else vector_df
            ),
        )
    return TrainingResult(
        model,
        {"chosen": params.described(), "features": samples.features},
        model.importances(),
    )


def tune_trees(
    samples: TrainingSet,
    settings: TreeParamGrid,
    metric: str,
    among: Column | None = None,
) -> TrainingResult:
    """Select hyperparameters by cross-validated 'mse' or 'r2', then refit on all samples.

    `among` optionally filters the rows used for the search. Folds are fitted concurrently,
    whereas Spark's CrossValidator processes them sequentially.
    """
    if metric == "mse" and _can_use_binned_boosting(samples, settings):
        search_samples = (
            samples if among is None else samples.mapped(lambda df: df.where(among))
        )
        vector_df, fold_scores = None, _binned_fold_errors(search_samples, settings)
    else:
        vector_df = assemble_vectors(
            samples, min(params.rows_per_task for params in settings)
        )
        fold_scores = _fold_scores(
            samples,
            settings,
            metric,
            vector_df if among is None else vector_df.where(among),
        )
    cv_scores = [
        fmean(fold_scores[start : start + NUM_FOLDS])
        for start in range(0, len(fold_scores), NUM_FOLDS)
    ]
    best_idx = cv_scores.index(min(cv_scores) if metric == "mse" else max(cv_scores))
    result = fit_trees(samples, settings[best_idx], vector_df)
    cv_results = [
        params.described() | {f"cv_{metric}": score}
        for params, score in zip(settings, cv_scores, strict=True)
    ]
    return replace(
        result,
        choices=result.choices
        | {f"cv_{metric}": cv_scores[best_idx], "tried": cv_results},
    )


def train_forest(
    samples: TrainingSet, settings: Sequence[ForestParams]
) -> TrainingResult:
    """Train a random forest, selecting hyperparameters by cross-validated R²."""
    return tune_trees(samples, settings, "r2")


def train_pruned_forest(
    samples: TrainingSet, settings: Sequence[ForestParams]
) -> TrainingResult:
    """Tune a forest, retune without the least important 20% of features, and use that model unless it is over 2% worse."""
    full = train_forest(samples, settings)
    top_features = select_top_features(full.importances, 0.2, at_least=15, else_best=30)
    pruned = (
        train_forest(samples.using(top_features), settings)
        if len(top_features) < len(samples.features)
        else full
    )
    return select_pruned_or_full(full, pruned)


def select_pruned_or_full(
    full: TrainingResult, pruned: TrainingResult
) -> TrainingResult:
    """Return the pruned forest unless its R² drops by over 2% of the full forest's absolute R². Report both scores."""
    full_score = full.choices["cv_r2"]
    pruned_score = pruned.choices["cv_r2"]
    use_pruned = pruned_score >= full_score - 0.02 * abs(full_score)
    selected = pruned if use_pruned else full
    comparison = {
        "full_cv_r2": full_score,
        "pruned_cv_r2": pruned_score,
        "used": "pruned" if use_pruned else "full",
    }
    return replace(selected, choices=selected.choices | comparison)


def train_leaf_limited_boosting(
    samples: TrainingSet, settings: Sequence[BoostingParams]
) -> TrainingResult:
    """Train boosted trees with a leaf limit, selecting hyperparameters by cross-validated MSE."""
    return tune_trees(samples, settings, "mse")


def train_boosting(
    samples: TrainingSet, settings: Sequence[BoostingParams]
) -> TrainingResult:
    """Tune boosted trees on the 80% of rows outside the early-stopping holdout, then refit on all rows."""
    return tune_trees(samples, settings, "mse", among=~is_held_out())


def train_pruned_boosting(
    samples: TrainingSet, settings: Sequence[BoostingParams]
) -> TrainingResult:
    """Tune boosted trees, then refit without the least important 20% of features."""
    tuned = train_boosting(samples, settings)
    best_params = next(
        params for params in settings if params.described() == tuned.choices["chosen"]
    )
    top_features = select_top_features(
        tuned.importances, 0.2, at_least=15, else_best=25
    )
    pruned = (
        fit_trees(samples.using(top_features), best_params)
        if len(top_features) < len(samples.features)
        else tuned
    )
    return replace(pruned, choices=tuned.choices | pruned.choices)


def compute_forest_importances(
    samples: TrainingSet, params: ForestParams = RANKING_FOREST_PARAMS
) -> dict[str, float]:
    """Compute feature importances from a large random forest, for feature selection in other models."""
    if not samples.size:
        return dict.fromkeys(samples.features, 0.0)
    return params.fit(
        samples, assemble_vectors(samples, params.rows_per_task), keep_nodes=False
    ).importances()


def _can_use_binned_boosting(samples: TrainingSet, settings: TreeParamGrid) -> bool:
    return all(
        isinstance(params, BoostingParams)
        and should_use_binned_boosting(samples, params.fitted_depth)
        for params in settings
    )


def _fold_scores(
    samples: TrainingSet, settings: TreeParamGrid, metric: str, vector_df: DataFrame
) -> list[float]:
    """Score each parameter set on each fold, running one Spark ML fit per combination."""

    def score_fold(params: ForestParams | BoostingParams, fold: int) -> float:
        model = params.fit(samples, vector_df.where(fold_index(NUM_FOLDS) != fold))
        predictions_df = model.predictions(
            vector_df.where(fold_index(NUM_FOLDS) == fold)
        )
        mse, variance = predictions_df.selectExpr(
            f"avg(pow({PREDICTION} - {LABEL}, 2))", f"var_pop({LABEL})"
        ).first()
        return mse if metric == "mse" else 1 - mse / variance if variance else 0.0

    trials = [
        partial(score_fold, params, fold)
        for params in settings
        for fold in range(NUM_FOLDS)
    ]
    return run_concurrently(samples.rows.sparkSession, trials, settings[0].fits_at_once)


def _binned_fold_errors(
    samples: TrainingSet, settings: Sequence[BoostingParams]
) -> list[float]:
    """Return the MSE of each parameter set on each fold, batching fits so that they share passes over the data."""
    configs = [
        replace(params.rule(), folds=NUM_FOLDS, held_out=fold)
        for params in settings
        for fold in range(NUM_FOLDS)
    ]
    batches = [
        configs[start : start + BoostingParams.fits_at_once]
        for start in range(0, len(configs), BoostingParams.fits_at_once)
    ]
    return [
        fit.validation_mse[-1]
        for batch in batches
        for fit in fit_binned_boosting(samples, batch)
    ]


def _histogram_memory_mb(samples: TrainingSet) -> int:
    """Return a forest's histogram memory budget in MB. Extra memory only saves passes over the data, so small datasets get less."""
    return min(
        MIN_HISTOGRAM_MB + samples.size // ROWS_PER_HISTOGRAM_MB, MAX_HISTOGRAM_MB
    )
