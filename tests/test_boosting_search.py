"""Test hyperparameter search and refitting of boosted trees on tables that span multiple tasks."""

import pytest
from pyspark.sql import functions as F

from shoplens.ml import binned_boosting, trees
from shoplens.ml.samples import NUM_SPLIT_BUCKETS, TrainingSet
from shoplens.ml.storage import load_model, save_model
from shoplens.ml.trees import BoostingParams, TreeModel
from tests.support import create_indexed_df
from tests.test_binned_boosting import NUM_ROWS, FEATURE_CARDINALITIES, X, Y


@pytest.fixture(scope="module")
def samples(spark) -> TrainingSet:
    df = create_indexed_df(
        spark, **dict(zip(FEATURE_CARDINALITIES, X.T, strict=True)), quantity_sold=Y
    ).localCheckpoint()
    return TrainingSet.of(df, part=F.col("row_id") % NUM_SPLIT_BUCKETS)


def predictions(model, samples: TrainingSet) -> list[float]:
    return (
        model.transform(samples.rows)
        .toArrow()
        .sort_by("row_id")["prediction"]
        .to_pylist()
    )


def test_search_on_large_table_matches_spark_ml(samples, monkeypatch, out):
    param_grid = [
        BoostingParams(rounds=2, rate=0.2, depth=1),
        BoostingParams(rounds=4, rate=0.5, depth=9, max_leaves=8),
    ]
    actual = trees.train_boosting(samples, param_grid)
    save_model(actual.model, out)
    monkeypatch.setattr(binned_boosting, "ROWS_PER_TASK", NUM_ROWS)
    expected = trees.train_boosting(samples, param_grid)
    assert [isinstance(result.model, TreeModel) for result in (actual, expected)] == [
        False,
        True,
    ]
    assert actual.choices["chosen"] == expected.choices["chosen"]
    actual_mse, expected_mse = (
        [trial["cv_mse"] for trial in result.choices["tried"]]
        for result in (actual, expected)
    )
    assert actual_mse == pytest.approx(expected_mse, rel=1e-9)
    assert predictions(load_model(out), samples) == pytest.approx(
        predictions(expected.model, samples), rel=1e-9
    )
    assert actual.importances == pytest.approx(expected.importances)
    assert actual.model.transform(samples.rows.limit(0)).collect() == []


def test_search_shares_spark_jobs_across_folds_and_params(spark, samples):
    sc = spark.sparkContext
    param_grid = [
        BoostingParams(rounds=4, rate=rate, depth=3) for rate in (0.1, 0.2, 0.5)
    ]
    sc.setLocalProperty("spark.jobGroup.id", "boosting search")
    try:
        result = trees.train_boosting(samples, param_grid)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert result.choices["chosen"]["rate"] == 0.5
    # Run separately, the nine cross-validation fits and the final refit would take 120 passes over the data.
    assert 24 <= len(sc.statusTracker().getJobIdsForGroup("boosting search")) <= 40
