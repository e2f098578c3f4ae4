"""K-nearest-neighbour (KNN) regression backed by the clustered search index."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.columns import ROW_ID
from shoplens.execution import run_concurrently, materialize
from shoplens.functions.literals import typed_literal
from shoplens.ml.samples import (
    LABEL,
    PREDICTION,
    TrainingSet,
    TrainingResult,
    feature_array,
    fold_index,
)
from shoplens.ml.selection import build_param_grid
from shoplens.operators.clustered_search import ClusteredIndex, ProbeStats
from shoplens.operators.dedupe import limit_duplicates
from shoplens.operators.joins import join_dimension
from shoplens.operators.neighbours import inverse_distance_mean
from shoplens.operators.scaling import Standardizer
from shoplens.sources.outputs import OutputFolder

FOLDS = 3


@dataclass(frozen=True)
class KnnParams:
    """KNN hyperparameters: `k` neighbours, uniform or inverse-distance weights, and Manhattan (1) or Euclidean (2) distance."""

    k: int
    weighted: bool
    power: int


PARAM_GRID = build_param_grid(
    KnnParams, k=(3, 5, 7, 11, 15, 21), weighted=(False, True), power=(1, 2)
)


@dataclass(frozen=True)
class KnnModel:
    """A KNN regressor over indexed training rows. Index spaces 0 to 2 each exclude one fold; the last has all rows."""

    index: ClusteredIndex
    scaler: Standardizer
    setting: KnnParams
    probes: int

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column. Feature vectors are deduplicated so that each is searched only once."""
        vectors_df = df.withColumn("vector", _standardise_features(self.scaler))
        distinct_df = vectors_df.select(
            F.lit(FOLDS).alias("space"), "vector"
        ).distinct()
        queries_df = materialize(
            distinct_df.withColumn("query_id", F.monotonically_increasing_id())
        )
        neighbours_df = self.index.search(
            queries_df, self.setting.k, self.setting.power, self.probes
        )
        predictions_df = neighbours_df.groupBy("query_id").agg(
            _average_neighbour_labels(self.setting.weighted).alias(PREDICTION)
        )
        return join_dimension(
            vectors_df,
            predictions_df.join(queries_df, "query_id").select("vector", PREDICTION),
            ["vector"],
        ).drop("vector")

    def save(self, folder: OutputFolder) -> None:
        """Save the model, including its training rows, to `folder`."""
        self.index.save(folder)
        folder.report(
            "search",
            {
                "scaler": asdict(self.scaler),
                "setting": asdict(self.setting),
                "probes": self.probes,
            },
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> KnnModel:
        """Load the model saved in `folder`."""
        metadata = folder.read_report("search")
        scaler = Standardizer(**metadata["scaler"])
        params = KnnParams(**metadata["setting"])
        return cls(ClusteredIndex.load(folder), scaler, params, metadata["probes"])


def train_neighbours(
    samples: TrainingSet, settings: Sequence[KnnParams] = PARAM_GRID
) -> TrainingResult:
    """Fit the KNN model with the lowest three-fold cross-validation MSE and report its measured search recall.

    One search per distance metric, using the largest k and covering all folds, scores the whole parameter grid.
    """
    scaler = Standardizer.fit(samples.rows, samples.features)
    train_df = samples.rows.select(
        ROW_ID,
        LABEL,
        fold_index(FOLDS).alias("fold"),
        _standardise_features(scaler).alias("vector"),
    )
    train_df, k_values = materialize(train_df), sorted(
        {params.k for params in settings}
    )
    replicated_df = train_df.withColumn(
        "space", F.explode(F.sequence(F.lit(0), F.lit(FOLDS)))
    ).where("space != fold")
    points_df = limit_duplicates(replicated_df, ["space", "vector"], k_values[-1])
    points_df = points_df.selectExpr("space", f"{ROW_ID} AS point_id", "vector", LABEL)
    index = ClusteredIndex.build(
        points_df, len(samples.features), spaces=FOLDS + 1, seed=samples.seed
    )
    queries_df = train_df.select(
        F.col("fold").alias("space"), F.col(ROW_ID).alias("query_id"), "vector", LABEL
    )

    def cross_validate(power: int) -> dict[KnnParams, tuple[float, ProbeStats]]:
        probe_stats = index.measure(queries_df, k_values[-1], power)
        neighbours_df = index.search(
            queries_df, k_values[-1], power, probe_stats.probes
        ).withColumn("k", F.explode(F.lit(k_values)))
        weightings = {"equal": False, "weighted": True}
        prediction_cols = [
            _average_neighbour_labels(weighted).alias(name)
            for name, weighted in weightings.items()
        ]
        predictions_df = (
            neighbours_df.where("place <= k")
            .groupBy("query_id", "k")
            .agg(*prediction_cols)
            .join(queries_df, "query_id")
        )
        mse_cols = [
            F.expr(f"avg(pow({name} - {LABEL}, 2)) AS {name}") for name in weightings
        ]
        fold_mse_df = predictions_df.groupBy("k", "space").agg(*mse_cols)
        mse_rows = (
            fold_mse_df.groupBy("k")
            .agg(*[F.avg(name).alias(name) for name in weightings])
            .collect()
        )
        return {
            KnnParams(row.k, weightings[name], power): (row[name], probe_stats)
            for row in mse_rows
            for name in weightings
        }

    cv_tasks = [
        partial(cross_validate, power)
        for power in {params.power for params in settings}
    ]
    cv_results = {
        params: result
        for results in run_concurrently(train_df.sparkSession, cv_tasks)
        for params, result in results.items()
    }
    best_params = min(settings, key=lambda params: cv_results[params][0])
    best_mse, probe_stats = cv_results[best_params]
    trials = [asdict(params) | {"cv_mse": cv_results[params][0]} for params in settings]
    tuning_summary = {
        "chosen": asdict(best_params),
        "cv_mse": best_mse,
        "tried": trials,
        "features": samples.features,
    }
    return TrainingResult(
        KnnModel(index, scaler, best_params, probe_stats.probes),
        tuning_summary | {"search": asdict(probe_stats)},
    )


def _standardise_features(scaler: Standardizer) -> Column:
    moments = typed_literal(list(scaler.moments.values()), "array<array<double>>")
    return F.zip_with(
        feature_array(list(scaler.moments)),
        moments,
        lambda value, mean_std: F.when(
            mean_std[1] > 0, (value - mean_std[0]) / mean_std[1]
        ).otherwise(0.0),
    )


def _average_neighbour_labels(weighted: bool) -> Column:
    return inverse_distance_mean(F.col(LABEL)) if weighted else F.avg(LABEL)
