"""Exact k-nearest-neighbour imputation for a small number of numeric columns.

Two rows are compared on the columns that are non-null in both, so there is no single search space. However,
there are few missingness patterns, and for a given donor pattern and set of shared columns the distance is
an ordinary scaled Euclidean distance. Each such combination becomes a search space in the k-NN join, and a
row's matches from all of its spaces are merged afterwards.

Rows with identical values are deduplicated into one query. They still count as separate donors, but only the
first k can ever be selected, so skew (such as one store holding a third of all rows) adds no search cost.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.columns import ROW_ID, quoted
from shoplens.execution import (
    run_concurrently,
    create_local_df,
    materialize,
    repartition_if_needed,
)
from shoplens.operators.dedupe import limit_duplicates, top_n_per_key
from shoplens.operators.joins import Dimension
from shoplens.operators.neighbours import (
    PartitionLayout,
    NeighbourIndex,
    inverse_distance_mean,
)
from shoplens.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

# The number of search spaces grows as 3^n for n columns.
MAX_COLUMNS = 8
# Low-dimensional cells are fast to search, and larger cells mean fewer cross-cell lookups.
IMPUTATION_LAYOUT = PartitionLayout(cell_points=32_768)


def impute_from_neighbours(
    df: DataFrame,
    columns: Sequence[str],
    targets: Sequence[str] | None = None,
    k: int = 5,
    layout: PartitionLayout = IMPUTATION_LAYOUT,
) -> DataFrame:
    """Impute nulls in `targets` (default: all `columns`) from the `k` nearest rows, measured on `columns`.

    A donor must have a value for the missing column and share at least one other non-null column. Its distance
    is sqrt(columns / shared columns x sum of squared differences), with ties broken by the smaller `row_id`.
    Donors are weighted by inverse distance; if there are exact matches, only those are used. Rows without
    donors fall back to the column mean. Imputed values are never used as input.
    """
    return df.transform(
        DonorPool.of(df, columns, k).imputer(targets=targets, layout=layout)
    )


@dataclass(frozen=True)
class DonorPool:
    """The fitted imputation state: donor rows, missingness patterns and column means.

    `rows` holds the first `k` rows for each combination of values in `columns`. A pattern is a bitmask with one bit
    set per non-null column.
    """

    rows: DataFrame
    columns: list[str]
    k: int
    patterns: list[int]
    means: dict[str, float | None]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str], k: int = 5) -> DonorPool:
        """Build a donor pool from the rows of `df`."""
        if len(columns) > MAX_COLUMNS:
            raise ValueError(
                f"Neighbour imputation takes at most {MAX_COLUMNS} columns."
            )
        pattern_df = df.select(
            ROW_ID, *columns, _presence_mask(columns).alias("pattern")
        )
        capped_df = limit_duplicates(pattern_df, ["pattern", *columns], k)
        jobs = [
            lambda: _collect_patterns_and_means(pattern_df, _column_bitmasks(columns)),
            lambda: materialize(capped_df),
        ]
        (patterns, means), donors_df = run_concurrently(df.sparkSession, jobs)
        return cls(donors_df, list(columns), k, patterns, means)

    def save(self, output_folder: OutputFolder) -> None:
        """Write the donor rows and metadata to `output_folder`."""
        output_folder.write("donors", self.rows)
        output_folder.report(
            "imputation",
            {name: value for name, value in vars(self).items() if name != "rows"},
        )

    @classmethod
    def load(cls, output_folder: OutputFolder) -> DonorPool:
        """Load a donor pool saved in `output_folder`."""
        return cls(
            output_folder.read("donors"), **output_folder.read_report("imputation")
        )

    def imputer(
        self,
        others: DataFrame | None = None,
        targets: Sequence[str] | None = None,
        layout: PartitionLayout = IMPUTATION_LAYOUT,
    ) -> Callable[..., DataFrame]:
        """Find neighbours for `others` (default: the pool's source table) and return a transform that imputes nulls.

        The transform takes the DataFrame to impute and, optionally, the `demand` argument of `Dimension.attach`.
        """
        targets, bitmasks, pattern = (
            list(targets or self.columns),
            _column_bitmasks(self.columns),
            _presence_mask(self.columns),
        )
        queries_df, query_patterns = self.rows.where("place = 1"), self.patterns
        if others is not None:
            distinct_df = others.select(
                *self.columns, pattern.alias("pattern")
            ).distinct()
            queries_df = materialize(
                distinct_df.withColumn(ROW_ID, F.monotonically_increasing_id())
            )
            query_patterns, _ = _collect_patterns_and_means(queries_df, {})

        # Pair each query pattern with the donor patterns that share a column with it and can supply a missing target.
        target_mask = sum(bitmasks[name] for name in targets)
        means = {name: F.lit(self.means[name]) for name in targets}
        pattern_pairs = [
            (query, donor)
            for query in query_patterns
            for donor in self.patterns
            if query & donor and donor & ~query & target_mask
        ]
        if not pattern_pairs:
            return lambda df, demand=None: df.withColumns(
                {name: F.coalesce(name, means[name]) for name in means}
            )

        estimates_df = _estimates(
            _find_nearest_donors(
                self.rows, queries_df, bitmasks, targets, pattern_pairs, self.k, layout
            ),
            self.k,
        )
        lookup_df = estimates_df.join(
            queries_df, F.col("query_id") == F.col(ROW_ID)
        ).select(*self.columns, "_estimates")
        estimates_dim = Dimension.of(lookup_df, self.columns)
        has_donors = pattern.isin(sorted({query for query, _ in pattern_pairs}))
        imputed_cols = {
            name: F.coalesce(name, F.col("_estimates")[i], means[name])
            for i, name in enumerate(targets)
        }

        def impute(df: DataFrame, demand: DataFrame | None = None) -> DataFrame:
            return (
                estimates_dim.attach(df, has_donors, demand)
                .withColumns(imputed_cols)
                .drop("_estimates")
            )

        return impute


def _column_bitmasks(columns: Sequence[str]) -> dict[str, int]:
    return {name: 1 << position for position, name in enumerate(columns)}


def _presence_mask(columns: Sequence[str]) -> Column:
    terms = [
        f"nvl2({quoted(name)}, {bit}, 0)"
        for name, bit in _column_bitmasks(columns).items()
    ]
    return F.expr(" + ".join(["0", *terms]))


def _collect_patterns_and_means(
    df: DataFrame, bitmasks: dict[str, int]
) -> tuple[list[int], dict[str, float | None]]:
    """Collect the distinct missingness patterns and the mean of each column in `bitmasks` in a single pass."""
    sums = [F.sum(name).alias(name) for name in bitmasks]
    groups = df.groupBy("pattern").agg(F.count("*").alias("n"), *sums).collect()
    means = {}
    for name, bit in bitmasks.items():
        non_null_groups = [group for group in groups if group.pattern & bit]
        count = sum(group.n for group in non_null_groups)
        means[name] = (
            sum(group[name] for group in non_null_groups) / count if count else None
        )
        if count < 2:
            log.warning("Column %s has fewer than two values to impute from", name)
    return sorted(group.pattern for group in groups), means


def _find_nearest_donors(
    donors_df: DataFrame,
    queries_df: DataFrame,
    bitmasks: dict[str, int],
    targets: list[str],
    pattern_pairs: list[tuple[int, int]],
    k: int,
    layout: PartitionLayout,
) -> DataFrame:
    """Return the nearest points and their `donors` for each query row in each of its search spaces."""
    spark = donors_df.sparkSession
    spaces = sorted({(donor, query & donor) for query, donor in pattern_pairs})
    space_ids = {space: space_id for space_id, space in enumerate(spaces)}
    donor_mapping = [(*space, space_id) for space, space_id in space_ids.items()]
    query_mapping = [
        (query, query & donor, space_ids[donor, query & donor])
        for query, donor in pattern_pairs
    ]
    axis_exprs = [
        f"if(shared & {bit} > 0, {quoted(name)}, 0D) AS axis_{bit}"
        for name, bit in bitmasks.items()
    ]
    target_exprs = [
        f"if(shared & {bitmasks[name]} = 0, {quoted(name)}, NULL) AS offer_{bitmasks[name]}"
        for name in targets
    ]
    axis_cols = [f"axis_{bit}" for bit in bitmasks.values()]
    vector = F.array(*axis_cols).alias("vector")
    target_values = F.array(*[f"offer_{bitmasks[name]}" for name in targets])

    def project_to_spaces(
        df: DataFrame, mapping: list[tuple[int, int, int]]
    ) -> DataFrame:
        joined_df = df.join(
            F.broadcast(
                create_local_df(spark, mapping, "pattern int, shared int, space int")
            ),
            "pattern",
        )
        return joined_df.selectExpr("space", ROW_ID, *axis_exprs, *target_exprs)

    # A point's ID is its smallest donor row ID. With ties broken on that ID, the k nearest points contain the
    # k nearest donors.
    points_df = (
        limit_duplicates(
            project_to_spaces(repartition_if_needed(donors_df), donor_mapping),
            ["space", *axis_cols],
            k,
        )
        .groupBy("fingerprint", "space", *axis_cols)
        .agg(
            F.min(ROW_ID).alias("point_id"),
            F.collect_list(F.struct(ROW_ID, target_values.alias("offers"))).alias(
                "donors"
            ),
        )
        .select("space", "point_id", vector, "donors")
    )
    projected_queries_df = project_to_spaces(queries_df, query_mapping)
    scales = [len(bitmasks) / shared_mask.bit_count() for _, shared_mask in spaces]
    index = NeighbourIndex.build(points_df, len(bitmasks), scales, layout)
    return index.search(
        projected_queries_df.select("space", F.col(ROW_ID).alias("query_id"), vector), k
    )


def _estimates(matches_df: DataFrame, k: int) -> DataFrame:
    """Compute `_estimates`, a map from target index to imputed value, for each `query_id`."""
    donor_values_df = (
        matches_df.select("query_id", "distance", F.inline("donors"))
        .select(
            "query_id",
            "distance",
            ROW_ID,
            F.posexplode("offers").alias("target", "value"),
        )
        .where("value IS NOT NULL")
    )
    return (
        top_n_per_key(donor_values_df, ["query_id", "target"], ["distance", ROW_ID], k)
        .groupBy("query_id", "target")
        .agg(inverse_distance_mean(F.col("value")).alias("estimate"))
        .groupBy("query_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(target, estimate))) AS _estimates"
            )
        )
    )
