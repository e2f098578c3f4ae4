"""Train models on a single train/test split, persist them with their results, and compare them."""

import logging
import threading
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.columns import ROW_ID, quoted
from shoplens.execution import run_concurrently, create_local_df, shared
from shoplens.ml import metrics, nearest, support_vector, trees
from shoplens.ml.early_stopping import (
    EARLY_STOPPING_PARAMS,
    LearningCurve,
    boost_with_early_stopping,
)
from shoplens.ml.elastic_net import (
    FULL_GRID,
    SEGMENT_GRID,
    LinearModel,
    train_elastic_net,
)
from shoplens.ml.metrics import ALL, HIGH, LOW, PREDICTED_COL, GROUND_TRUTH_COL
from shoplens.ml.samples import LABEL, PREDICTION, TrainingSet, TrainingResult, Trainer
from shoplens.ml.segments import assign_segment
from shoplens.ml.selection import build_importance_table, random_settings, rank_features
from shoplens.ml.storage import load_model, save_model
from shoplens.operators.encoding import add_missing_columns
from shoplens.operators.splitting import TEST, TRAIN
from shoplens.plans.options import DEFAULT_OPTIONS, JobOptions
from shoplens.sources.outputs import OutputFolder
from shoplens.sources.schemas import TABLE_SCHEMAS

log = logging.getLogger(__name__)

FULL_SEARCH_KEY = "spark.shoplens.fullSearch"
FULL_DRAWS, NARROW_DRAWS = 10, 2
# Five-fold cross-validation needs at least one row per fold.
MIN_TRAIN_ROWS = 5
MAX_CONCURRENT_LOADS = 3
NUM_SELECTED_FEATURES = 20


@dataclass(frozen=True)
class TrainingSpec:
    """A trainer, its full hyperparameter grid, and an optional reduced grid used unless a full search is requested.

    `is_random` selects random search instead of grid search. `without` lists features to exclude, and `best` limits
    training to the top N features by random forest importance. `first_fit` also runs boosting with early stopping
    concurrently to rank the segment's features.
    """

    trainer: Trainer
    settings: Sequence
    narrowed: Sequence | None = None
    is_random: bool = False
    without: tuple[str, ...] = ()
    best: int | None = None
    first_fit: bool = False


TRAINING_SPECS = {
    (ALL, "elastic_net"): TrainingSpec(train_elastic_net, FULL_GRID),
    (ALL, "random_forest"): TrainingSpec(
        trees.train_forest, trees.FOREST_GRID, trees.NARROW_FOREST_GRID
    ),
    (ALL, "gradient_boosting"): TrainingSpec(
        trees.train_boosting,
        trees.BOOSTING_GRID,
        trees.NARROW_BOOSTING_GRID,
        is_random=True,
        # These are redundant with reputation_score and video_count and would only dilute the feature importances.
        without=("review_count", "has_video"),
        first_fit=True,
    ),
    (LOW, "boosting"): TrainingSpec(
        trees.train_leaf_limited_boosting,
        trees.LEAF_LIMITED_GRID,
        trees.NARROW_LEAF_LIMITED_GRID,
        is_random=True,
    ),
    (LOW, "support_vector"): TrainingSpec(
        support_vector.train_support_vector,
        support_vector.FULL_SVR_GRID,
        support_vector.DEFAULT_SVR_GRID,
        best=NUM_SELECTED_FEATURES,
    ),
    (LOW, "neighbours"): TrainingSpec(
        nearest.train_neighbours, nearest.PARAM_GRID, best=40
    ),
    (HIGH, "elastic_net"): TrainingSpec(
        partial(train_elastic_net, drop_weakest=True), SEGMENT_GRID
    ),
    (HIGH, "forest"): TrainingSpec(
        trees.train_pruned_forest, trees.PRUNED_FOREST_GRID, trees.NARROW_FOREST_GRID
    ),
    (HIGH, "boosting"): TrainingSpec(
        trees.train_pruned_boosting,
        trees.PRUNED_BOOSTING_GRID,
        trees.NARROW_BOOSTING_GRID,
        is_random=True,
        first_fit=True,
    ),
}
# Hyperparameters for the models used only to rank a segment's features.
FEATURE_RANKERS = {
    "forest": trees.RANKING_FOREST_PARAMS,
    "first_fit": EARLY_STOPPING_PARAMS,
}


class Experiment:
    """Models keyed by segment and model name, each saved with its predictions and reports in `<out>/<segment>_<model>`.

    Features that leak the target are dropped from both DataFrames, and `train` columns missing from `test` are added.
    `samples`, the random forest `importances` and `first_fit` are computed once per segment and shared by its models.
    """

    def __init__(
        self,
        train: DataFrame,
        test: DataFrame,
        out: OutputFolder,
        options: JobOptions = DEFAULT_OPTIONS,
        recipes: Mapping[tuple[str, str], TrainingSpec] = TRAINING_SPECS,
    ):
        self.train = train.drop(*options.leaking)
        self.test = add_missing_columns(test.drop(*options.leaking), self.train)
        self.out = out
        self.options = options
        self.recipes = recipes
        self.actual = F.col(quoted(options.target))
        self.samples = shared(self._samples)
        self.importances = shared(
            lambda segment: trees.compute_forest_importances(
                self.samples(segment), FEATURE_RANKERS["forest"]
            )
        )
        self.first_fit = shared(self._first_fit)

    def folder(self, segment: str, model: str) -> OutputFolder:
        """Return the output folder for a model and its artifacts."""
        return self.out.child(f"{segment}_{model}")

    def segment(self, actual: Column) -> Column:
        """Label each row 'low' or 'high' using the configured threshold."""
        return assign_segment(actual, self.options.high_from)

    def fit(self, segment: str, spec: TrainingSpec) -> TrainingResult:
        """Train a model on a segment. If it has too few rows for tuning, predict the training mean (0 if empty)."""
        training_set = self.samples(segment)
        if training_set.size < MIN_TRAIN_ROWS:
            log.warning(
                "Segment '%s' has only %d train rows; predicting their mean",
                segment,
                training_set.size,
            )
            mean = training_set.rows.agg(F.avg(LABEL)).first()[0]
            return TrainingResult(
                LinearModel(mean or 0.0, {}),
                {"chosen": "mean", "train_rows": training_set.size},
            )
        features, param_grid = training_set.features, self._settings(spec)
        if spec.best:
            features = rank_features(self.importances(segment))[
                : self.options.selected_features or spec.best
            ]
        selected_set = training_set.using(
            [name for name in features if name not in spec.without]
        )
        fit_ranker = (
            partial(self.first_fit, segment) if spec.first_fit else lambda: None
        )
        curve, result = run_concurrently(
            self.out.spark,
            [fit_ranker, partial(spec.trainer, selected_set, param_grid)],
        )
        search_summary = {
            "settings_tried": len(param_grid),
            "settings_in_full_grid": len(spec.settings),
        }
        if curve:
            search_summary["first_fit"] = {
                "rounds": len(curve.validation_rmse),
                "best_round": curve.best,
                "validation_rmse": min(curve.validation_rmse),
                "ranking": rank_features(curve.importances),
            }
        return replace(result, choices=search_summary | result.choices)

    def run(self, segment: str, model: str) -> DataFrame:
        """Train and save a model, and return its test set predictions.

        Training is skipped if a previous run completed with the same options and hyperparameter candidates.
        """
        folder = self.folder(segment, model)
        spec = self.recipes[segment, model]
        run_config = {
            "options": asdict(self.options),
            "settings": [asdict(params) for params in self._settings(spec)],
        }
        if folder.is_complete("predictions") and folder.has_finished(
            "request", run_config
        ):
            return folder.read("predictions")
        with folder.working_on("request", run_config):
            result = self.fit(segment, spec)
            save_model(result.model, folder.child("model"))
            folder.report("choices", result.choices)
            self._keep_importances(folder, result.importances)
            scored_df = result.model.transform(self._rows_of(self.test, segment))
            predictions_df = folder.write(
                "predictions", self.as_predictions(scored_df, segment, model)
            )
            test_metrics = (
                metrics.compare_on_both_scales(predictions_df, keys=()).first().asDict()
            )
            folder.report(
                "test_metrics",
                test_metrics
                | {"mse": test_metrics["rmse"] and test_metrics["rmse"] ** 2},
            )
        return predictions_df

    def run_all(self, models: Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
        """Concurrently run the `models` whose segment has enough training rows, and return their keys."""
        trainable = self._usable(models)
        run_concurrently(
            self.out.spark, [partial(self.run, *model) for model in trainable]
        )
        return trainable

    def saved_predictions(self, models: Sequence[tuple[str, str]]) -> DataFrame:
        """Read the saved predictions for `models`, logging and skipping any that are missing or incomplete."""
        folders = {model: self.folder(*model) for model in models}
        missing = [
            model
            for model, folder in folders.items()
            if not folder.is_complete("predictions")
        ]
        if missing:
            log.warning("No saved predictions for %s", missing)
        paths = [
            folder.path("predictions")
            for model, folder in folders.items()
            if model not in missing
        ]
        return self.out.spark.read.schema(TABLE_SCHEMAS["saved_predictions"]).parquet(
            *paths
        )

    def saved_importances(self, segment: str, model: str) -> dict[str, float]:
        """Return the saved feature importances for a model or 'first_fit', or an empty dict if it wasn't fitted."""
        folder = self.folder(segment, model)
        return (
            dict(folder.read("importances").drop("place").collect())
            if folder.is_complete("importances")
            else {}
        )

    def score(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Score each row with the all-product models and its segment's models.

        Returns `keys`, `segment`, `model`, `actual` and `predicted` per row and model. Unsaved models are trained
        first. Each model is loaded as soon as it is saved, so scoring uses the cores left idle by slower fits.
        Predictions are null for segments too small to train on.
        """
        trainable = self._usable(list(self.recipes))
        load_semaphore = threading.Semaphore(MAX_CONCURRENT_LOADS)

        def score_model(segment: str, model: str) -> DataFrame:
            segment_df = self._rows_of(df, segment)
            if (segment, model) in trainable:
                segment_df = load_model(
                    self.folder(segment, model).child("model")
                ).transform(segment_df)
            else:
                segment_df = segment_df.withColumn(
                    PREDICTION, F.lit(None).cast("double")
                )
            selected_df = segment_df.select(
                *keys, F.lit(segment), F.lit(model), self.actual, PREDICTION
            )
            # Write each model's scores separately so its trees can be garbage collected.
            scores_df = selected_df.toDF(
                *keys, "segment", "model", "actual", "predicted"
            )
            return self.out.child("scores").write(f"{segment}_{model}", scores_df)

        def train_and_score(segment: str, model: str) -> DataFrame:
            if (segment, model) in trainable:
                self.run(segment, model)
            with load_semaphore:
                return score_model(segment, model)

        tasks = [partial(train_and_score, *model) for model in self.recipes]
        return reduce(DataFrame.union, run_concurrently(self.out.spark, tasks))

    def all_rows(self) -> DataFrame:
        """Run all models and return `row_id`, `split`, `actual` and nullable `predicted` per model and row in its segment."""
        saved_df = self.saved_predictions(self.run_all(list(self.recipes)))
        predictions_df = saved_df.selectExpr(
            f"sample_id AS {ROW_ID}",
            "segment",
            "model",
            f"{PREDICTED_COL} AS predicted",
        )
        actuals_df = self.with_train_rows(
            self.test.select(ROW_ID, self.actual.alias("actual"))
        )
        segmented_df = actuals_df.withColumn(
            "segment", F.explode(F.array(F.lit(ALL), self.segment(F.col("actual"))))
        )
        models_df = create_local_df(
            self.out.spark, self.recipes, "segment string, model string"
        )
        return segmented_df.join(F.broadcast(models_df), "segment").join(
            predictions_df, [ROW_ID, "segment", "model"], "left"
        )

    def compare_full_models(self) -> DataFrame:
        """Run the all-product models and compare them on both scales. Metrics are null if there are too few training rows."""
        models = [model for model in self.recipes if model[0] == ALL]
        metrics_df = metrics.compare_on_both_scales(
            self.saved_predictions(self.run_all(models))
        )
        models_df = create_local_df(
            self.out.spark, models, "segment string, model string"
        )
        comparison_df = models_df.join(
            metrics_df.withColumnRenamed("n", "test_rows"), "model", "left"
        )
        return self.out.write(
            "comparison",
            comparison_df.fillna(self.test.count(), "test_rows").drop(
                "segment", "skipped"
            ),
        )

    def compare_segment_models(self) -> DataFrame:
        """Run and compare the low-seller and high-seller models. Metrics are null for segments too small to train on."""
        sizes = {
            segment: size
            for segment, size in self.segment_sizes().items()
            if segment != ALL
        }
        self.out.report("segment_sizes", sizes)
        models = [model for model in self.recipes if model[0] in sizes]
        metrics_df = metrics.compare_within_segments(
            self.saved_predictions(self.run_all(models))
        )
        models_df = create_local_df(
            self.out.spark,
            [
                (segment, model, sum(sizes[segment].values()), *sizes[segment].values())
                for segment, model in models
            ],
            "segment string, model string, segment_rows bigint, train_rows bigint, test_rows bigint",
        )
        comparison_df = models_df.join(metrics_df, ["segment", "model"], "left").select(
            *models_df.columns, "mae", "rmse", "r2"
        )
        return self.out.write("segment_comparison", comparison_df)

    def segment_sizes(self) -> dict[str, dict[str, int]]:
        """Return train and test row counts for low sellers, high sellers and all products."""
        actuals_df = self.with_train_rows(
            self.test.select(ROW_ID, self.actual.alias("actual"))
        )
        sizes = {segment: {TRAIN: 0, TEST: 0} for segment in (LOW, HIGH, ALL)}
        for segment, split, count in (
            actuals_df.groupBy(self.segment(F.col("actual")), "split").count().collect()
        ):
            for segment_key in {segment or ALL, ALL}:
                sizes[segment_key][split] += count
        return sizes

    def with_train_rows(self, scored_df: DataFrame, segment: str = ALL) -> DataFrame:
        """Union scored test rows (`row_id`, `actual`, ...) with the segment's unscored training rows, adding a `split` column."""
        train_df = self._rows_of(self.train, segment).select(
            ROW_ID, F.lit(TRAIN), self.actual
        )
        test_df = scored_df.withColumn("split", F.lit(TEST))
        return train_df.toDF(ROW_ID, "split", "actual").unionByName(
            test_df, allowMissingColumns=True
        )

    def as_predictions(
        self, scored_df: DataFrame, segment: str, model: str, *extra_columns: str
    ) -> DataFrame:
        """Project scored rows to the predictions table schema."""
        selected_df = scored_df.select(
            ROW_ID,
            F.lit(segment),
            F.lit(model),
            self.actual.cast("double"),
            PREDICTION,
            *extra_columns,
        )
        return selected_df.toDF(
            "sample_id",
            "segment",
            "model",
            GROUND_TRUTH_COL,
            PREDICTED_COL,
            *extra_columns,
        )

    def _usable(self, models: Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
        sizes = self.segment_sizes()
        trainable = [
            model for model in models if sizes[model[0]][TRAIN] >= MIN_TRAIN_ROWS
        ]
        if skipped := [model for model in models if model not in trainable]:
            log.warning("Too few train rows for %s", skipped)
        return trainable

    def _rows_of(self, df: DataFrame, segment: str) -> DataFrame:
        return df if segment == ALL else df.where(self.segment(self.actual) == segment)

    def _samples(self, segment: str) -> TrainingSet:
        segment_df = self._rows_of(self.train, segment)
        options = self.options
        return TrainingSet.of(
            segment_df, options.target, leaking=options.leaking, seed=options.seed
        )

    def _first_fit(self, segment: str) -> LearningCurve | None:
        """Fit boosting with early stopping and save its importances. Requires at least one training and one holdout row."""
        if self.samples(segment).size < 2:
            return None
        curve = boost_with_early_stopping(
            self.samples(segment), FEATURE_RANKERS["first_fit"]
        )
        self._keep_importances(self.folder(segment, "first_fit"), curve.importances)
        return curve

    def _settings(self, spec: TrainingSpec) -> Sequence:
        """Return the hyperparameter candidates. The Spark config `spark.shoplens.fullSearch` enables the full search space."""
        is_full_search = (
            self.out.spark.conf.get(FULL_SEARCH_KEY, "false").lower() == "true"
        )
        search_space = (
            spec.settings if is_full_search or not spec.narrowed else spec.narrowed
        )
        num_draws = self.options.random_settings or (
            FULL_DRAWS if is_full_search else NARROW_DRAWS
        )
        return (
            random_settings(search_space, num_draws, self.options.seed, varying="depth")
            if spec.is_random
            else search_space
        )

    def _keep_importances(
        self, folder: OutputFolder, importances: dict[str, float]
    ) -> None:
        folder.write("importances", build_importance_table(self.out.spark, importances))
        top_features = rank_features(importances)[: self.options.top_features]
        folder.report(
            "top_features", {name: importances[name] for name in top_features}
        )
