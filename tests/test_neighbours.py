"""Test the nearest-neighbour join and KNN imputation against brute-force pairwise comparison."""

import numpy as np
import pytest

from shoplens.operators import clustered_search
from shoplens.operators.clustered_search import (
    ClusteredIndex,
    find_approximate_neighbours,
)
from shoplens.operators.imputation import DonorPool, impute_from_neighbours
from shoplens.operators.neighbours import PartitionLayout, NeighbourIndex
from tests.support import create_df, create_indexed_df, collect_sorted

# Small enough that the test data spans many cells and some cells exceed their query or point limits.
SMALL_CELL_LAYOUT = PartitionLayout(cell_points=16, lane_queries=25, shard_points=12)


def create_vector_df(spark, points: np.ndarray, id_column: str):
    rows = [(0, i, vector) for i, vector in enumerate(points.tolist())]
    return create_df(
        spark, f"space int, {id_column} bigint, vector array<double>", *rows
    ).coalesce(2)


def pairwise_distances(
    queries: np.ndarray, points: np.ndarray, power: int = 2
) -> np.ndarray:
    return np.linalg.norm(queries[:, None] - points, ord=power, axis=2)


@pytest.mark.parametrize(
    ("power", "layout", "top_sample"),
    [
        (1, SMALL_CELL_LAYOUT, 60),
        (2, SMALL_CELL_LAYOUT, 900),
        (1, PartitionLayout(), 60),
        (2, PartitionLayout(), 60),
    ],
)
def test_search_is_exact_and_breaks_ties_by_id(spark, power, layout, top_sample):
    rng = np.random.default_rng(4)
    points = rng.integers(0, 12, (900, 3)) * 1.0
    queries = rng.integers(-3, 15, (400, 3)) * 1.0
    queries[:130] = queries[0]
    index = NeighbourIndex.build(
        create_vector_df(spark, points, "point_id"),
        3,
        layout=layout,
        top_sample=top_sample,
    )
    assert (
        max(
            row["count"]
            for row in index.placed.points.groupBy("cell").count().collect()
        )
        <= layout.cell_points
    )
    neighbours_df = index.search(create_vector_df(spark, queries, "query_id"), 4, power)
    expected = np.argsort(
        pairwise_distances(queries, points, power), axis=1, kind="stable"
    )[:, :4]
    assert [
        row[2]
        for row in collect_sorted(neighbours_df.select("query_id", "place", "point_id"))
    ] == expected.ravel().tolist()


def test_approximate_neighbours_handle_duplicate_vectors(spark):
    points = np.random.default_rng(5).normal(size=(300, 4))
    points[::3] = points[0]
    actual = np.array(
        collect_sorted(
            find_approximate_neighbours(
                create_vector_df(spark, points, "row_id"), 4, 5, 1.0, SMALL_CELL_LAYOUT
            )[0]
        )
    )
    distances = pairwise_distances(points, points) + np.diag(np.full(300, np.inf))
    row_ids = actual[:, 0].astype(int)
    neighbour_ids = actual[:, 2].astype(int)
    np.testing.assert_allclose(actual[:, 3], np.sort(distances, axis=1)[:, :5].ravel())
    np.testing.assert_allclose(actual[:, 3], distances[row_ids, neighbour_ids])
    assert len(set(zip(row_ids, neighbour_ids, strict=True))) == 1500


def test_approximate_neighbours_handle_fewer_rows_than_k(spark):
    df = create_vector_df(spark, np.array([[0.0], [3.0]]), "row_id")
    assert collect_sorted(find_approximate_neighbours(df, 1, 5)[0]) == [
        (0, 1, 1, 3.0),
        (1, 1, 0, 3.0),
    ]


def test_probe_count_for_target_recall_stays_low_as_index_grows(spark):
    rng, probe_stats = np.random.default_rng(6), []
    mixing_matrix = rng.normal(size=(4, 20))
    for num_points in (2_000, 20_000):
        vectors = rng.random((num_points + 400, 4)) @ mixing_matrix + rng.normal(
            0, 0.02, (num_points + 400, 20)
        )
        points, queries = np.split(vectors, [num_points])
        index = ClusteredIndex.build(
            create_vector_df(spark, points, "point_id"),
            20,
            layout=PartitionLayout(cell_points=100),
        )
        probe_stats.append(
            index.measure(
                create_vector_df(spark, queries[200:], "query_id"), 5, power=1
            )
        )
        neighbours_df = index.search(
            create_vector_df(spark, queries[:200], "query_id"),
            5,
            1,
            probe_stats[-1].probes,
        )
        distances = np.array(
            collect_sorted(neighbours_df.select("query_id", "distance"))
        )[:, 1].reshape(200, 5)
        kth_distances = np.array(
            [
                np.sort(pairwise_distances(query[None], points, 1)[0])[4]
                for query in queries[:200]
            ]
        )
        assert 0.9 <= (distances <= kth_distances[:, None] + 1e-9).mean() < 1
    assert [stats.cells for stats in probe_stats] == [20, 200]
    assert probe_stats[1].probes <= probe_stats[0].probes + 3 <= 8


def test_probing_every_cell_is_exact_and_shuffles_few_candidates(spark, monkeypatch):
    points, queries = np.split(np.random.default_rng(8).random((2_100, 2)), [2_000])
    index = ClusteredIndex.build(
        create_vector_df(spark, points, "point_id"),
        2,
        layout=PartitionLayout(cell_points=50),
    )
    original_nearest_matches = clustered_search.nearest_matches
    candidate_dfs = []
    monkeypatch.setattr(
        clustered_search,
        "nearest_matches",
        lambda df, k: candidate_dfs.append(df) or original_nearest_matches(df, k),
    )
    neighbours_df = index.search(
        create_vector_df(spark, queries, "query_id"), 3, 2, probes=40
    )
    expected = np.argsort(pairwise_distances(queries, points), axis=1)[:, :3]
    assert [
        row[2]
        for row in collect_sorted(neighbours_df.select("query_id", "place", "point_id"))
    ] == expected.ravel().tolist()
    assert candidate_dfs[0].count() < 2 * expected.size


@pytest.mark.parametrize("count", [1, 4, 30, 31])
def test_smallest_k_indices_match_stable_sort_with_ties(count):
    distances = np.random.default_rng(9).integers(0, 9, (50, 30)) * 1.0
    assert (
        clustered_search._smallest_k_indices(distances, count)
        == np.argsort(distances, axis=1, kind="stable")[:, :count]
    ).all()


def brute_force_impute(values: np.ndarray) -> np.ndarray:
    imputed = values.copy()
    for row, column in np.argwhere(np.isnan(values)):
        squared_diffs = (values - values[row]) ** 2
        shared_counts = (~np.isnan(squared_diffs)).sum(axis=1)
        donors = np.flatnonzero((shared_counts > 0) & ~np.isnan(values[:, column]))
        distances = np.sqrt(
            values.shape[1]
            / shared_counts[donors]
            * np.nansum(squared_diffs[donors], axis=1)
        )
        nearest = np.argsort(distances, kind="stable")[:5]
        if len(nearest):
            weights = (
                distances[nearest] == 0
                if distances.min() == 0
                else 1 / distances[nearest]
            )
            imputed[row, column] = np.average(
                values[donors[nearest], column], weights=weights
            )
        else:
            imputed[row, column] = np.nanmean(values[:, column])
    return imputed


@pytest.mark.parametrize("layout", [SMALL_CELL_LAYOUT, PartitionLayout()])
def test_imputation_matches_brute_force_with_ties_and_skew(spark, layout):
    rng = np.random.default_rng(7)
    values = rng.integers(0, [6, 40, 1000], (600, 3)) * 1.0
    values[::3] = [2, 20, 500]
    values[rng.random(values.shape) < 0.3] = np.nan
    df = create_indexed_df(spark, a=values[:, 0], b=values[:, 1], c=values[:, 2])
    imputed_df = impute_from_neighbours(df, ["a", "b", "c"], layout=layout)
    np.testing.assert_allclose(
        np.array(collect_sorted(imputed_df))[:, 1:], brute_force_impute(values)
    )


def test_saved_donor_pool_imputes_new_rows_without_using_them_as_donors(spark, out):
    DonorPool.of(
        create_indexed_df(spark, a=[0, 10, 10], b=[0, 100, np.nan]), ["a", "b"]
    ).save(out)
    new_df = create_indexed_df(
        spark, a=[2, 2, np.nan, np.nan], b=[np.nan, 7, 100, np.nan]
    )
    imputed = np.array(
        collect_sorted(new_df.transform(DonorPool.load(out).imputer(new_df)))
    )
    np.testing.assert_allclose(
        imputed[:, 1:], [[2, 20], [2, 7], [10, 100], [20 / 3, 50]]
    )


def test_all_null_column_stays_null_and_logs_warning(spark, caplog):
    imputed_df = impute_from_neighbours(
        create_indexed_df(spark, a=[1, 3, np.nan], b=[np.nan] * 3), ["a", "b"]
    )
    assert collect_sorted(imputed_df) == [(0, 1, None), (1, 3, None), (2, 2, None)]
    assert "Column b has fewer than two values" in caplog.text
