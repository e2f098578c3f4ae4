"""Gradient boosting with early stopping once the validation error has not improved for a number of rounds.

Tables that span several tasks are trained with `binned_boosting`. Smaller ones use Spark ML.

Spark's GBTRegressor stops at the first tree that doesn't help and has no warm start. It is therefore run in stages,
each fitted on the previous stage's residuals for as many rounds as the remaining patience allows. Each stage bins and
caches its rows once.

Spark also gives the first tree of a fit full weight, regardless of the learning rate. To neutralise that tree, *dummy
rows* are added: one per tree level, with near-zero weight and a label so extreme that each level splits one off. The
real rows end up in a single leaf that holds their mean, so every tree that splits them uses the same learning rate.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.execution import run_concurrently, create_local_df, materialize
from shoplens.ml.binned_boosting import (
    BinnedTrees,
    BoostingConfig,
    fit_binned_boosting,
    should_use_binned_boosting,
)
from shoplens.ml.samples import (
    HELD_OUT_FOLDS,
    LABEL,
    PREDICTION,
    TrainingSet,
    feature_array,
    is_held_out,
)
from shoplens.ml.trees import BoostingParams
from shoplens.sources.outputs import OutputFolder

EARLY_STOPPING_PARAMS = BoostingParams(rounds=10_000, rate=0.1, depth=6)
EARLY_STOPPING_ROUNDS = 50
DUMMY_ROW_WEIGHT = 2.0**-10
# Ratio between successive dummy labels, chosen so that splitting off one dummy row gains more than splitting off two.
DUMMY_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class BoostedTrees:
    """A base prediction (`start`) plus the first `rounds` trees of the stages (`stretches`), scaled by `weight`."""

    features: list[str]
    start: float
    weight: float
    stretches: list[GBTRegressionModel]
    rounds: int

    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        """The tree of each round. Each stage's first tree only isolates the dummy rows and is included in `start`."""
        return [tree for stage in self.stretches for tree in stage.trees[1:]][
            : self.rounds
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `prediction` column."""
        scored_df = df.withColumn("features", _real_row_vector(self.features))
        tree_columns = [f"_step_{i}" for i in range(self.rounds)]
        for tree, column in zip(self.trees, tree_columns, strict=True):
            scored_df = tree.transform(scored_df, {tree.predictionCol: column})
        total = F.aggregate(F.array(*tree_columns), F.lit(0.0), lambda acc, x: acc + x)
        return scored_df.withColumn(PREDICTION, self.start + self.weight * total).drop(
            "features", *tree_columns
        )

    def save(self, folder: OutputFolder) -> None:
        """Save the model to `folder`, with one write per stage rather than per tree."""
        writers = {
            folder.path(f"stretch_{i}"): stage.write().overwrite()
            for i, stage in enumerate(self.stretches)
        }
        run_concurrently(
            folder.spark,
            [partial(writer.save, path) for path, writer in writers.items()],
        )
        folder.report("ensemble", vars(self) | {"stretches": len(self.stretches)})

    @classmethod
    def load(cls, folder: OutputFolder) -> BoostedTrees | BinnedTrees:
        """Load a learning curve's model from `folder`, whichever of the two types was saved."""
        metadata = folder.read_report("ensemble")
        if "stretches" not in metadata:
            return BinnedTrees.load(folder)
        loaders = [
            partial(GBTRegressionModel.load, folder.path(f"stretch_{i}"))
            for i in range(metadata["stretches"])
        ]
        return cls(**metadata | {"stretches": run_concurrently(folder.spark, loaders)})


@dataclass(frozen=True)
class LearningCurve:
    """Training and validation RMSE per round, with the model and its feature importances at the `best` round."""

    train_rmse: list[float]
    validation_rmse: list[float]
    best: int
    model: BoostedTrees | BinnedTrees
    importances: dict[str, float]


def boost_with_early_stopping(
    samples: TrainingSet,
    params: BoostingParams = EARLY_STOPPING_PARAMS,
    patience: int = EARLY_STOPPING_ROUNDS,
) -> LearningCurve:
    """Add trees until the error on the 20% holdout hasn't improved for `patience` rounds. Requires at least two rows."""
    if not should_use_binned_boosting(samples, params.depth):
        return _boost_in_stages(samples, params, patience)
    config = BoostingConfig(
        params.rounds,
        params.rate,
        params.depth,
        first_weight=params.rate,
        folds=HELD_OUT_FOLDS,
        patience=patience,
    )
    (result,) = fit_binned_boosting(samples, [config])
    model = result.model.as_of(result.best)
    rmse_curves = np.sqrt([result.train_mse, result.validation_mse]).tolist()
    return LearningCurve(*rmse_curves, result.best, model, model.importances())


def _boost_in_stages(
    samples: TrainingSet, params: BoostingParams, patience: int
) -> LearningCurve:
    columns = {
        "held_out": is_held_out(),
        "features": _real_row_vector(samples.features),
        "weight": F.lit(1.0),
    }
    residuals_df = (
        samples.laid_out(params.rows_per_task)
        .withColumns(columns)
        .select(*columns, LABEL)
    )
    trees, base_predictions, train_mse, validation_mse, mse_reductions, best_round = (
        [],
        [0.0],
        [],
        [],
        [],
        1,
    )
    stages = {}

    while (rounds := min(best_round + patience, params.rounds) - len(trees)) > 0:
        residuals_df = materialize(residuals_df)
        train_df = residuals_df.where("NOT held_out")
        validation_df = residuals_df.where("held_out")
        stage = _boost_from_mean(
            train_df, samples, BoostingParams(rounds, params.rate, params.depth)
        )
        stages[len(trees)] = stage
        mean_tree, *new_trees = stage.trees
        trees += new_trees
        base_predictions += [
            base_predictions[-1] + mean_tree.predict(Vectors.zeros(stage.numFeatures))
        ] * rounds
        stage_mse = stage.evaluateEachIteration(train_df, "squared")
        train_mse += stage_mse[1:]
        mse_reductions += np.maximum(-np.diff(stage_mse), 0).tolist()
        validation_mse += stage.evaluateEachIteration(validation_df, "squared")[1:]
        best_round = 1 + int(np.argmin(validation_mse))
        residuals_df = (
            stage.transform(residuals_df)
            .withColumn(LABEL, F.col(LABEL) - F.col(PREDICTION))
            .drop(PREDICTION)
        )

    # A tree's importances are normalised by its own gain, which is proportional to its reduction in training error.
    gains = mse_reductions[:best_round] @ np.array(
        [tree.featureImportances.toArray()[:-1] for tree in trees[:best_round]]
    )
    importances = dict(
        zip(samples.features, (gains / (gains.sum() or 1)).tolist(), strict=True)
    )
    used_stages = [
        stage_model
        for start_round, stage_model in stages.items()
        if start_round < best_round
    ]
    model = BoostedTrees(
        samples.features,
        base_predictions[best_round],
        stage.treeWeights[-1],
        used_stages,
        best_round,
    )
    train_rmse, validation_rmse = np.sqrt([train_mse, validation_mse]).tolist()
    return LearningCurve(train_rmse, validation_rmse, best_round, model, importances)


def _real_row_vector(features: list[str]) -> Column:
    """Build the feature vector with an extra dummy-ID feature, which is 0 for every real row."""
    return array_to_vector(F.array_append(feature_array(features), 0.0))


def _boost_from_mean(
    train_df: DataFrame, samples: TrainingSet, params: BoostingParams
) -> GBTRegressionModel:
    """Fit a GBT model whose first tree predicts the mean label of `train_df`, followed by `params.rounds` trees."""
    num_features = len(samples.features)
    dummy_ids = range(1, params.depth + 1)
    # No split of the real rows gains more than their sum of squared labels. Dummy rows copy a real row except for the ID.
    num_rows, sum_squares, template_vector = train_df.agg(
        F.count("*"), F.sum(F.col(LABEL) ** 2), F.min(vector_to_array("features"))
    ).first()
    label_scale = 1 + (sum_squares / DUMMY_ROW_WEIGHT) ** 0.5
    dummy_rows = [
        (
            [*template_vector[:-1], float(dummy_id)],
            DUMMY_ROW_WEIGHT,
            label_scale * DUMMY_GROWTH_FACTOR**dummy_id,
        )
        for dummy_id in dummy_ids
    ]
    dummy_df = create_local_df(
        train_df.sparkSession,
        dummy_rows,
        f"features array<double>, weight double, {LABEL} double",
    )
    combined_df = train_df.select(*dummy_df.columns).union(
        dummy_df.withColumn("features", array_to_vector("features")).coalesce(1)
    )
    # Mark the ID as categorical: Spark tries every category, but samples for continuous thresholds and would miss the dummies.
    ml_attrs = {
        "num_attrs": num_features + 1,
        "attrs": {"nominal": [{"idx": num_features, "num_vals": params.depth + 1}]},
    }
    estimator = (
        params.estimator(samples).setMaxIter(1 + params.rounds).setWeightCol("weight")
    )
    with params.turn(samples, num_rows):
        return estimator.fit(
            combined_df.coalesce(train_df.rdd.getNumPartitions()).withMetadata(
                "features", {"ml_attr": ml_attrs}
            )
        )
