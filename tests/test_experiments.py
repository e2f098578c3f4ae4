"""Tests for model persistence, resumed training, model comparison and accuracy on the test datasets."""

import time
from collections.abc import Iterator
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from shoplens.catalog import JOBS
from shoplens.ml.elastic_net import FULL_GRID, train_elastic_net
from shoplens.ml.trees import BoostingParams, ForestParams
from shoplens.plans.modelling.experiment import (
    FULL_SEARCH_KEY,
    FEATURE_RANKERS,
    TRAINING_SPECS,
    Experiment,
    TrainingSpec,
)
from shoplens.sources.outputs import OutputFolder
from tests.support import (
    simulate_partial_write,
    create_indexed_df,
    running_ahead,
    collect_sorted,
    get_file_mtimes,
)

LINEAR_RECIPE = TrainingSpec(train_elastic_net, FULL_GRID, narrowed=FULL_GRID[:2])
LINEAR_RECIPES = {
    (segment, "linear"): LINEAR_RECIPE for segment in ("all", "low", "high")
}
MIN_R_SQUARED = {
    "low_segment_support_vector": 0.2,
    "low_segment_neighbours": 0.2,
    "low_segment_boosting": 0.25,
    "high_segment_elastic_net": 0.7,
    "high_segment_forest": 0.7,
    "high_segment_boosting": 0.7,
    "train_elastic_net": 0.75,
    "train_random_forest": 0.75,
    "train_gradient_boosting": 0.75,
    "gated_sales_predictions": 0.75,
    "follow_sales_scores": 0.75,
}


@pytest.fixture
def experiment(spark, out) -> Experiment:
    """Return an experiment with 40 low-segment and 3 high-segment training rows; the test set lacks `flag`."""
    x = np.append(np.linspace(0, 1.9, 40), [3, 4, 5])
    train_df = create_indexed_df(
        spark, x=x, flag=x * 0, review_to_sold_ratio=x, quantity_sold=x
    )
    test_df = create_indexed_df(
        spark, x=[-1, 1, 4], review_to_sold_ratio=[9, 9, 9], quantity_sold=[0, 1, 4]
    )
    return Experiment(train_df, test_df, out, recipes=LINEAR_RECIPES)


def test_segment_models_clip_predictions_and_skip_undersized_segments(
    experiment, caplog
):
    high_metrics, low_metrics = collect_sorted(experiment.compare_segment_models())
    assert high_metrics == ("high", "linear", 4, 3, 1, None, None, None)
    assert low_metrics == pytest.approx(("low", "linear", 42, 40, 2, 0, 0, 1), abs=1e-3)
    assert "Too few train rows for [('high', 'linear')]" in caplog.text
    segment_sizes = experiment.out.read_report("segment_sizes")
    assert segment_sizes == {
        "low": {"train": 40, "test": 2},
        "high": {"train": 3, "test": 1},
    }
    assert experiment.saved_predictions(list(LINEAR_RECIPES)[1:]).count() == 2
    assert "No saved predictions for [('high', 'linear')]" in caplog.text


def test_insufficient_training_rows_produce_null_metrics(experiment, out):
    tiny_experiment = Experiment(
        experiment.train.where("row_id < 3"),
        experiment.test,
        out,
        recipes=LINEAR_RECIPES,
    )
    assert collect_sorted(tiny_experiment.compare_full_models()) == [
        ("linear", 3, *[None] * 6)
    ]


def test_new_rows_are_scored_by_saved_models_for_their_segment(spark, experiment, out):
    new_df = create_indexed_df(spark, x=[1.5, 3], flag=[0, 0], quantity_sold=[1, 2])
    scored = [
        row[1:]
        for row in collect_sorted(experiment.score(new_df, ["row_id"]).drop("model"))
    ]
    expected = [("all", 1, 1.5), ("low", 1, 1.5), ("all", 2, 3), ("high", 2, None)]
    assert scored == [pytest.approx(row, abs=1e-3) for row in expected]
    model_mtimes = get_file_mtimes(out.path("all_linear"))
    assert (
        experiment.score(new_df, ["row_id"]).count() == 4
        and get_file_mtimes(out.path("all_linear")) == model_mtimes
    )


def test_saved_model_scores_while_slower_model_is_still_training(
    spark, experiment, out
):
    scored_during_training = []

    def train_slowly(samples, param_grid):
        deadline = time.monotonic() + 60
        while not out.is_complete("scores/all_linear") and time.monotonic() < deadline:
            time.sleep(0.1)
        scored_during_training.append(out.is_complete("scores/all_linear"))
        return train_elastic_net(samples, param_grid)

    experiment.recipes = LINEAR_RECIPES | {
        ("low", "linear"): replace(LINEAR_RECIPE, trainer=train_slowly)
    }
    scored_df = experiment.score(
        create_indexed_df(spark, x=[1.5], flag=[0], quantity_sold=[1]), ["row_id"]
    )
    assert scored_during_training == [True]
    assert dict(
        collect_sorted(scored_df.select("segment", "predicted"))
    ) == pytest.approx({"all": 1.5, "low": 1.5}, abs=1e-3)


def test_rerun_retrains_only_if_output_is_incomplete_or_param_grid_changed(
    experiment, out, session_setting
):
    experiment.run("all", "linear")
    initial_mtimes = get_file_mtimes(out.root)
    experiment.run("all", "linear")
    assert get_file_mtimes(out.root) == initial_mtimes
    assert out.read_report("all_linear/choices")["settings_tried"] == 2

    simulate_partial_write(out.path("all_linear/predictions"))
    assert experiment.run("all", "linear").count() == 3
    metrics = out.read_report("all_linear/test_metrics")
    assert (metrics["n"], metrics["mse"], metrics["mae"]) == pytest.approx(
        (3, 1 / 3, 1 / 3), abs=1e-3
    )

    session_setting(FULL_SEARCH_KEY, "true")
    assert experiment.run("all", "linear").count() == 3
    assert out.read_report("all_linear/choices")["settings_tried"] == 88
    assert list(out.read_report("all_linear/top_features")) == ["x"]


@pytest.fixture
def few_trees() -> Iterator[None]:
    """Shrink the ensembles so they fit in seconds, for tests that don't check accuracy."""
    small_grids = {
        ForestParams: [ForestParams(trees=12, depth=7, features_per_split="onethird")],
        BoostingParams: [BoostingParams(rounds=5, rate=0.5, depth=4)],
    }
    with pytest.MonkeyPatch.context() as patch:
        for key, spec in TRAINING_SPECS.items():
            patch.setitem(
                TRAINING_SPECS,
                key,
                replace(
                    spec,
                    narrowed=small_grids.get(type(spec.settings[0]), spec.narrowed),
                ),
            )
        patch.setitem(
            FEATURE_RANKERS, "forest", replace(FEATURE_RANKERS["forest"], trees=10)
        )
        patch.setitem(
            FEATURE_RANKERS,
            "first_fit",
            replace(FEATURE_RANKERS["first_fit"], rounds=4),
        )
        yield


@pytest.fixture(scope="module")
def kept_models(spark, medium_dir, tmp_path_factory) -> OutputFolder:
    """Train all nine models once, in parallel, with their default parameter grids and return the output folder."""
    folder = OutputFolder(spark, str(tmp_path_factory.mktemp("models")))
    JOBS["prepare_train_test"](spark, medium_dir, folder.root)
    Experiment(folder.read("train"), folder.read("test"), folder).run_all(
        list(TRAINING_SPECS)
    )
    return folder


@pytest.fixture(scope="module")
def model_results(request, spark, medium_dir, kept_models):
    def run_job(name: str) -> pd.DataFrame:
        return JOBS[name](spark, medium_dir, kept_models.root).toArrow().to_pandas()

    with running_ahead(request, run_job) as results:
        yield results


@pytest.mark.parametrize("name", MIN_R_SQUARED)
def test_accuracy_on_unseen_products(model_results, name):
    result_pdf = model_results(name=name)
    assert (
        result_pdf["row_id"].is_unique
        and (
            result_pdf["predicted"].notna() == (result_pdf.get("split") != "train")
        ).all()
    )
    scored_pdf = result_pdf.dropna(subset="predicted")
    assert (
        1
        - ((scored_pdf.predicted - scored_pdf.actual) ** 2).mean()
        / scored_pdf.actual.var(ddof=0)
        >= MIN_R_SQUARED[name]
    )


@pytest.mark.parametrize("name", ["segment_gate"])
def test_segment_classifier_accuracy_on_unseen_products(model_results, name):
    scored_pdf = model_results(name=name).query("split == 'test'")
    assert (
        (scored_pdf["p_high"] > 0.5) == (scored_pdf["predicted_segment"] == "high")
    ).all()
    assert (
        scored_pdf["predicted_segment"] == scored_pdf["actual_segment"]
    ).mean() >= 0.82


@pytest.mark.parametrize("name", ["forest_feature_selection"])
def test_review_feature_ranks_first_for_low_segment(model_results, name):
    ranking = model_results(name=name).sort_values("place")
    assert ranking["feature"].iloc[0] in (
        "review_count",
        "reputation_score",
        "rating_average",
    )
    assert ranking["importance"].is_monotonic_decreasing and ranking[
        "importance"
    ].sum() == pytest.approx(1)
    assert ranking["selected"].sum() == 20


@pytest.mark.parametrize("name", ["train_and_compare_models"])
def test_unsegmented_models_are_compared_on_same_split(model_results, name):
    metrics = model_results(name=name)
    assert sorted(metrics["model"]) == [
        "elastic_net",
        "gradient_boosting",
        "random_forest",
    ]
    assert metrics.eval("test_rows == 1200 and r2 >= 0.75 and mae <= rmse").all()


@pytest.mark.parametrize("name", ["train_segmented_models"])
def test_segment_models_are_compared_within_their_segments(model_results, name):
    metrics = model_results(name=name)
    assert (
        len(metrics) == 6
        and metrics.eval("segment_rows == train_rows + test_rows").all()
    )
    assert (metrics["r2"] >= metrics["segment"].map({"low": 0.25, "high": 0.7})).all()


@pytest.mark.parametrize("model", ["all_gradient_boosting", "high_boosting"])
def test_first_fit_stops_fifty_rounds_after_best_round_and_ranks_most_features(
    kept_models, model
):
    first_fit = kept_models.read_report(f"{model}/choices")["first_fit"]
    ranking = (
        kept_models.read(f"{model.partition('_')[0]}_first_fit/importances")
        .orderBy("place")
        .collect()
    )
    assert first_fit["rounds"] == first_fit["best_round"] + 50
    assert (
        first_fit["validation_rmse"]
        < kept_models.read("full").selectExpr("std(quantity_sold)").first()[0] / 2
    )
    assert [row.feature for row in ranking] == first_fit["ranking"] and ranking[
        len(ranking) * 3 // 4
    ].importance > 0


def test_learning_curve_flags_best_round(spark, small_dir, few_trees):
    curve = (
        JOBS["boosting_early_stopping"](spark, small_dir)
        .toArrow()
        .to_pandas()
        .set_index("boost_round")
    )
    assert (
        list(curve.index) == [1, 2, 3, 4]
        and curve["train_rmse"].is_monotonic_decreasing
    )
    assert list(curve.index[curve["is_best"]]) == [curve["validation_rmse"].idxmin()]


@pytest.mark.parametrize("name", ["compare_feature_importances"])
def test_all_four_models_rank_every_feature(model_results, name):
    rankings = model_results(name=name)
    top_review_features = rankings.query(
        "place <= 3 and feature in ('review_count', 'reputation_score', 'rating_average')"
    )
    assert top_review_features["model"].nunique() == 4
    by_model = rankings.pivot(index="feature", columns="model", values="importance")
    assert list(by_model) == [
        "elastic_net",
        "first_fit",
        "gradient_boosting",
        "random_forest",
    ]
    assert (by_model >= 0).all(axis=None) and list(by_model.sum()[1:]) == pytest.approx(
        [1, 1, 1]
    )
    assert (
        by_model["gradient_boosting"]["review_count"]
        == 0
        < by_model["first_fit"]["review_count"]
    )
