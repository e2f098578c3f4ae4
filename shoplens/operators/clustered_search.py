"""Approximate nearest neighbour search for high-dimensional data, where bounding-box pruning is ineffective.

Points are partitioned into cells by their nearest k-means centroid, and each query probes the few nearest cells.
The probe count is calibrated against the exact neighbours of a sample of the queries. The same algorithm is used
at every scale, and the number of probes per query barely grows with the table size.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.columns import ROW_ID
from shoplens.execution import (
    broadcast_model,
    collect_bounded,
    create_local_df,
    materialize,
)
from shoplens.operators.dedupe import limit_duplicates, top_n_per_key
from shoplens.operators.joins import join_dimension
from shoplens.operators.neighbours import (
    QUERY_KEY,
    SAMPLE_PER_CELL,
    PartitionLayout,
    PartitionedPoints,
    as_matrix,
    hash_sample_predicate,
    nearest_matches,
)
from shoplens.operators.splitting import SEED
from shoplens.sources.outputs import OutputFolder

TARGET_RECALL = 0.95
CALIBRATION_QUERIES = 1_000
CLUSTERED_LAYOUT = PartitionLayout(cell_points=1_024)
# Capped because the centroids are broadcast. Past the cap, cells grow and are searched in multiple shards.
MAX_CENTROIDS = 2**16
KMEANS_ITERATIONS = 10
KMEANS_ROWS_PER_TASK = 20_000
# Sized so that a batch of centroid distances fits in the CPU cache.
DISTANCES_PER_BATCH = 2**17


@dataclass(frozen=True)
class ProbeStats:
    """Calibration result: the total number of `cells`, the `probes` per query, and the recall achieved."""

    cells: int
    probes: int
    measured_recall: float


@dataclass(frozen=True)
class ClusteredIndex:
    """Points partitioned by nearest centroid (`centres`), with cell `sizes` indexed by space and centroid."""

    placed: PartitionedPoints
    centres: np.ndarray
    sizes: np.ndarray

    @classmethod
    def build(
        cls,
        points: DataFrame,
        dimensions: int,
        spaces: int = 1,
        layout: PartitionLayout = CLUSTERED_LAYOUT,
        seed: int = SEED,
    ) -> ClusteredIndex:
        """Build an index over `points`.

        Expects `space`, a `point_id` unique within that space, a finite `vector`, and any pass-through columns.
        Spaces are numbered from 0 and searched independently, but share the same centroids. The centroids are
        fitted on a sample of the last space; all points are indexed.
        """
        points = materialize(points)
        centroids = _fit_centroids(
            points.where(F.col("space") == spaces - 1), dimensions, layout, seed
        )
        nearest_cell = _nearest_cells(
            centroids, np.ones((spaces, len(centroids))), probes=1, k=1
        )[0]
        return cls._of(
            materialize(points.withColumn("cell", nearest_cell).drop("space")),
            centroids,
            spaces,
            layout,
        )

    def measure(
        self, queries: DataFrame, k: int, power: int = 2, recall: float = TARGET_RECALL
    ) -> ProbeStats:
        """Find the minimum probe count that achieves `recall` on a sample of about `CALIBRATION_QUERIES` queries."""
        num_cells = len(self.centres)
        sample_df = queries.where(
            hash_sample_predicate(
                CALIBRATION_QUERIES / max(queries.count(), 1), "query_id", "space"
            )
        )
        routes_df = sample_df.select(
            "query_id",
            "space",
            _nearest_cells(self.centres, self.sizes, num_cells, k).alias("route"),
        )
        exact_df = self.search(sample_df, k, power, probes=num_cells).join(
            routes_df, ["query_id", "space"]
        )
        hits_by_probe = dict(
            exact_df.groupBy(F.array_position("route", F.col("cell"))).count().collect()
        )
        if not hits_by_probe:
            return ProbeStats(num_cells, 1, 1.0)
        recalls = np.cumsum(
            [hits_by_probe.get(probe + 1, 0) for probe in range(num_cells)]
        ) / sum(hits_by_probe.values())
        cutoff_index = int(np.searchsorted(recalls, recall))
        return ProbeStats(num_cells, cutoff_index + 1, float(recalls[cutoff_index]))

    def search(self, queries: DataFrame, k: int, power: int, probes: int) -> DataFrame:
        """Return the `k` nearest points for each query from its `probes` nearest cells.

        More cells are probed if those contain fewer than `k` points. Query and result schemas match
        `NeighbourIndex.search`. The nearest cell is probed first, and the distance to its k-th match bounds the
        search radius in the remaining cells.
        """
        queries = queries.select(F.col("space").cast("int"), "query_id", "vector")
        routed_df = materialize(
            queries.withColumn(
                "route", _nearest_cells(self.centres, self.sizes, probes, k)
            )
        )
        num_queries = routed_df.count()
        first_probes = routed_df.withColumns(
            {"cell": F.col("route")[0], "radius": F.lit(np.inf)}
        ).drop("route")
        first_matches = self.placed.visit(first_probes, num_queries, k, power).drop(
            "vector", "radius", "next_cells"
        )
        if len(self.centres) == 1:
            return nearest_matches(first_matches, k)
        first_matches = materialize(first_matches, release_shuffles=True)
        radii_df = first_matches.groupBy(*QUERY_KEY).agg(
            F.when(F.count("*") >= k, F.max("distance")).alias("radius")
        )
        bounded_df = routed_df.join(
            radii_df.hint("merge"), list(QUERY_KEY), "left"
        ).fillna(np.inf, "radius")
        other_probes = bounded_df.withColumn(
            "cell", F.explode(F.slice("route", 2, len(self.centres)))
        ).select(*first_probes.columns)
        other_matches = self.placed.visit(other_probes, num_queries, k, power)
        return nearest_matches(
            first_matches.union(other_matches.select(*first_matches.columns)), k
        )

    def save(self, folder: OutputFolder) -> None:
        """Save the index to `folder`."""
        folder.write("points", self.placed.points)
        centroids_df = create_local_df(
            folder.spark,
            enumerate(self.centres.tolist()),
            "number int, centre array<double>",
        )
        folder.write("centres", centroids_df.coalesce(1))
        folder.report(
            "index", {"spaces": len(self.sizes), "layout": asdict(self.placed.layout)}
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> ClusteredIndex:
        """Load a saved index from `folder`."""
        metadata = folder.read_report("index")
        centroids = collect_bounded(
            folder.read("centres"), MAX_CENTROIDS, "centres"
        ).sort_by("number")["centre"]
        layout = PartitionLayout(**metadata["layout"])
        return cls._of(
            folder.read("points"),
            np.array(centroids.to_pylist()),
            metadata["spaces"],
            layout,
        )

    @classmethod
    def _of(
        cls,
        assigned_df: DataFrame,
        centroids: np.ndarray,
        spaces: int,
        layout: PartitionLayout,
    ) -> ClusteredIndex:
        cell_sizes = np.zeros(spaces * len(centroids), np.int64)
        cell_counts = collect_bounded(
            assigned_df.groupBy("cell").count(), len(cell_sizes), "cells"
        )
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        points = PartitionedPoints.of(
            assigned_df, cell_sizes.max(), centroids.shape[1], [1.0] * spaces, layout
        )
        return cls(points, centroids, cell_sizes.reshape(spaces, -1))


def find_approximate_neighbours(
    rows: DataFrame,
    dimensions: int,
    k: int,
    recall: float = TARGET_RECALL,
    layout: PartitionLayout = CLUSTERED_LAYOUT,
) -> tuple[DataFrame, ProbeStats]:
    """Find the `k` nearest other rows by `vector` for each `row_id` (`place`, `neighbour_id`, `distance`).

    Only the first k + 1 occurrences of a vector are searched. Later duplicates get the first k occurrences
    as their neighbours. The measured recall includes the self-match, which is always found.
    """
    rows = materialize(rows.select(ROW_ID, "vector"))
    search_df = materialize(
        limit_duplicates(rows, ["vector"], k + 1).withColumn("space", F.lit(0))
    )
    points = search_df.selectExpr("space", f"{ROW_ID} AS point_id", "vector")
    index = ClusteredIndex.build(points, dimensions, layout=layout)
    queries = search_df.withColumnRenamed(ROW_ID, "query_id")
    probe_stats = index.measure(queries, k + 1, recall=(recall * k + 1) / (k + 1))
    matches_df = index.search(queries, k + 1, 2, probe_stats.probes)
    neighbours_df = top_n_per_key(
        matches_df.where("point_id != query_id"),
        ["query_id"],
        ["distance", "point_id"],
        k,
    )

    duplicates_df = search_df.join(
        search_df.where(F.col("place") > k), "vector", "left_semi"
    )
    first_ids_df = duplicates_df.groupBy("vector").agg(
        F.sort_array(F.collect_list(ROW_ID)).alias("first_copies")
    )
    duplicate_neighbours_df = (
        join_dimension(rows, first_ids_df, ["vector"])
        .where(F.col(ROW_ID) > F.array_max("first_copies"))
        .select(
            ROW_ID,
            F.posexplode(F.slice("first_copies", 1, k)).alias(
                "position", "neighbour_id"
            ),
        )
        .selectExpr(ROW_ID, "position + 1 AS place", "neighbour_id", "0D AS distance")
    )
    return (
        duplicate_neighbours_df.union(
            neighbours_df.select("query_id", "place", "point_id", "distance")
        ),
        probe_stats,
    )


def _fit_centroids(
    points: DataFrame, dimensions: int, layout: PartitionLayout, seed: int
) -> np.ndarray:
    """Fit one k-means centroid per `cell_points` points.

    The sample is drawn, partitioned and sorted by id, so the fit is independent of the input partitioning.
    """
    num_points = points.count()
    num_cells = min(math.ceil(num_points / layout.cell_points), MAX_CENTROIDS)
    if num_cells < 2:
        return np.zeros((1, dimensions))
    sample_size = num_cells * SAMPLE_PER_CELL
    sample_df = points.where(
        hash_sample_predicate(sample_size / num_points, "point_id")
    )
    sorted_df = sample_df.repartition(
        math.ceil(sample_size / KMEANS_ROWS_PER_TASK), "point_id"
    ).sortWithinPartitions("point_id")
    features_df = materialize(
        sorted_df.select(array_to_vector("vector").alias("features"))
    )
    return np.array(
        KMeans(k=num_cells, initMode="random", maxIter=KMEANS_ITERATIONS, seed=seed)
        .fit(features_df)
        .clusterCenters()
    )


def _nearest_cells(
    centroids: np.ndarray, cell_sizes: np.ndarray, probes: int, k: int
) -> Column:
    """Return the `probes` nearest cells in each row's `space`, or more if needed to cover `k` points.

    Cells are ordered by centroid distance.
    """
    get_model = broadcast_model((centroids, cell_sizes))

    @F.arrow_udf("array<int>")
    def route_to_cells(spaces: pa.Array, vectors: pa.Array) -> pa.Array:
        centroid_matrix, point_counts = get_model()
        space_ids = spaces.to_numpy()[:, None]
        matrix = as_matrix(vectors, centroid_matrix.shape[1])
        squared_norms = (centroid_matrix**2).sum(axis=1)
        scaled_centroids = np.ascontiguousarray(-2 * centroid_matrix.T)
        routes = []
        batch_size = max(DISTANCES_PER_BATCH // len(centroid_matrix), 16)
        for start in range(0, len(matrix), batch_size):
            batch_spaces = space_ids[start : start + batch_size]
            distances = matrix[start : start + batch_size] @ scaled_centroids
            distances += squared_norms
            nearest = _smallest_k_indices(distances, probes)
            cells = list(
                (batch_spaces * len(centroid_matrix) + nearest).astype(np.int32)
            )
            for row in np.flatnonzero(
                point_counts[batch_spaces, nearest].sum(axis=1) < k
            ):
                order = np.argsort(distances[row], kind="stable")
                required_probes = (
                    point_counts[batch_spaces[row], order].cumsum() < k
                ).sum() + 1
                cells[row] = (
                    batch_spaces[row] * len(centroid_matrix) + order[:required_probes]
                ).astype(np.int32)
            routes += cells
        return pa.array(routes, pa.list_(pa.int32()))

    return route_to_cells("space", "vector")


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's `k` smallest values, in ascending order of value.

    Uses a partial sort. Ties go to the lower index.
    """
    if k == 1:
        return values.argmin(axis=1)[:, None]
    if k >= values.shape[1]:
        return np.argsort(values, axis=1, kind="stable")
    kth_smallest = np.partition(values, k - 1, axis=1)[:, k - 1 : k]
    row_indices, column_indices = np.divmod(
        np.flatnonzero(values <= kth_smallest), values.shape[1]
    )
    sorted_indices = column_indices[
        np.lexsort((values[row_indices, column_indices], row_indices))
    ]
    return sorted_indices[
        np.searchsorted(row_indices, np.arange(len(values)))[:, None] + np.arange(k)
    ]
