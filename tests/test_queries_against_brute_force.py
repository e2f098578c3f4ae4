"""Test queries that have no SQL equivalent against NumPy and pandas on the edge-case tables."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from shoplens.catalog import JOBS
from shoplens.columns import MEASURE_COLUMNS, TARGET
from shoplens.sql_specs import load_spec
from tests.support import run_duckdb_sql, collect_sorted

FEATURES = [name for name in MEASURE_COLUMNS if name != TARGET]


@pytest.fixture(scope="module")
def measures(odd_dir) -> pd.DataFrame:
    raw_pdf = (
        pd.read_parquet(f"{odd_dir}/raw_products.parquet")
        .set_index("row_id")
        .sort_index()
    )
    return raw_pdf[list(MEASURE_COLUMNS)].replace([np.inf, -np.inf], np.nan)


@pytest.fixture(scope="module")
def tamed(odd_dir, measures) -> pd.DataFrame:
    """Return the winsorized, log-transformed measures, with all but the sales target also standardised."""
    pdf = (
        run_duckdb_sql(load_spec("winsorize_and_log"), odd_dir)
        .to_pandas()
        .set_index("row_id")
        .sort_index()
    )
    pdf = pdf.assign(rating_average=measures["rating_average"]).fillna(0)
    pdf[FEATURES] = (pdf[FEATURES] - pdf[FEATURES].mean()) / pdf[FEATURES].std(ddof=0)
    return pdf


def proximal_gradient_descent(
    pdf: pd.DataFrame, alpha: float, l1_ratio: float
) -> tuple[float, np.ndarray]:
    covariance = pdf[[*FEATURES, TARGET]].cov(ddof=0).to_numpy()
    weights, step_size = np.zeros(len(FEATURES)), 0.3
    for _ in range(300):
        updated = weights - step_size * (
            covariance[:-1, :-1] @ weights - covariance[:-1, -1]
        )
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * alpha * l1_ratio, 0
        )
        weights = thresholded / (1 + step_size * alpha * (1 - l1_ratio))
    return pdf[TARGET].mean() - pdf[FEATURES].mean() @ weights, weights


def test_elastic_net_coefficients(spark, odd_dir, tamed):
    intercept, weights = proximal_gradient_descent(tamed, 0.01, 0.5)
    expected = dict(zip(FEATURES, weights, strict=True), intercept=intercept)
    assert dict(
        collect_sorted(JOBS["elastic_net_coefficients"](spark, odd_dir))
    ) == pytest.approx(expected)


def test_elastic_net_grid_search(spark, odd_dir, tamed):
    def compute_fold_mse(
        held_out: pd.DataFrame, alpha: float, l1_ratio: float
    ) -> float:
        intercept, weights = proximal_gradient_descent(
            tamed.drop(held_out.index), alpha, l1_ratio
        )
        return (
            (intercept + held_out[FEATURES] @ weights - held_out[TARGET]) ** 2
        ).mean()

    scores = collect_sorted(JOBS["elastic_net_grid_search"](spark, odd_dir))
    folds = [
        tamed.loc[row_ids] for row_ids in np.array_split(tamed.index.to_numpy(), 5)
    ]
    assert len(scores) == 88
    assert [mse for *_, mse, is_best in scores if is_best] == [
        min(row[2] for row in scores)
    ]
    for alpha, l1_ratio, mse, _ in scores:
        assert mse == pytest.approx(
            np.mean([compute_fold_mse(fold, alpha, l1_ratio) for fold in folds])
        )


def test_permutation_importance_approximates_mean_over_all_permutations(
    spark, odd_dir, tamed
):
    intercept, weights = proximal_gradient_descent(tamed, 0.01, 0.5)
    errors = (intercept + tamed[FEATURES] @ weights - tamed[TARGET]).to_numpy()
    actual = {
        row.feature: row
        for row in JOBS["permutation_importance"](spark, odd_dir).collect()
    }
    for name, weight in zip(FEATURES, weights, strict=True):
        values = tamed[name].to_numpy()
        expected = np.mean(
            (errors + weight * (values[:, None] - values)) ** 2 - errors**2
        )
        assert actual[name].importance == pytest.approx(
            expected, abs=1e-12 + 4 * actual[name].importance_std / 10**0.5
        )


def test_nearest_products(spark, odd_dir, tamed):
    points = tamed[FEATURES].to_numpy()
    distance_matrix = np.linalg.norm(points[:, None] - points, axis=2) + np.diag(
        np.full(len(points), np.inf)
    )
    row_ids, _, neighbour_ids, distances = np.array(
        collect_sorted(JOBS["approx_nearest_products"](spark, odd_dir))
    ).T
    np.testing.assert_allclose(
        distances, np.sort(distance_matrix, axis=1)[:, :5].ravel()
    )
    np.testing.assert_allclose(
        distances,
        distance_matrix[
            tamed.index.get_indexer(row_ids), tamed.index.get_indexer(neighbour_ids)
        ],
    )


def test_approximate_measure_profile(spark, odd_dir, measures):
    profiles = {
        row.column_name: row
        for row in JOBS["approx_measure_profile"](spark, odd_dir).collect()
    }
    for name, values in measures.items():
        row = profiles[name]
        assert (row.n, row.minimum, row.maximum) == (
            values.count(),
            values.min(),
            values.max(),
        )
        assert abs(row.distinct_values - values.nunique()) <= 2
        assert (values < row.p50).sum() <= row.n / 2 <= (values <= row.p50).sum() + 1


def test_train_validation_test_splits_are_written_with_all_columns(
    spark, odd_dir, measures, out
):
    split_by_row_id = dict(
        collect_sorted(JOBS["split_train_test"](spark, odd_dir, out.root))
    )
    assert list(split_by_row_id) == list(measures.index)
    assert Counter(split_by_row_id.values()) == {
        "test": 52,
        "validation": 42,
        "train": 166,
    }
    assert pd.read_parquet(out.path("splits/split=test")).shape == (52, 31)
