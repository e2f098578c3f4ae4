"""Join a large fact table to a dimension of unknown size, using a broadcast join or a salted join."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.columns import ROW_ID, get_existing_columns, quoted
from shoplens.execution import materialize

BROADCAST_THRESHOLD_KEY = "spark.shoplens.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 200_000
SAMPLES_PER_SALT = 100
# Any key outside the top 10,000 accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class Dimension:
    """A materialised table with one row per join key, and a flag for whether it is small enough to broadcast."""

    rows: DataFrame
    keys: Sequence[str]
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Dimension:
        """Materialise `df` and compare its size to the broadcast threshold, set by `spark.shoplens.broadcastBytes`."""
        # Collect the size as an observed metric during materialisation to avoid a second scan.
        observed_df = df.observe("dimension", _size_in_bytes(df))
        materialized_df = materialize(observed_df)
        size_bytes = (
            observed_df._jdf.queryExecution()
            .observedMetrics()
            .apply("dimension")
            .getLong(0)
        )
        return cls(
            materialized_df,
            keys,
            size_bytes
            <= int(
                df.sparkSession.conf.get(
                    BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES)
                )
            ),
        )

    def attach(
        self,
        fact_df: DataFrame,
        only: Column | None = None,
        demand: DataFrame | None = None,
        rows_per_lane: int = ROWS_PER_SALT,
    ) -> DataFrame:
        """Left join the dimension onto `fact_df` using null-safe key equality.

        If `only` is given, fact rows that don't satisfy it get nulls. A large dimension uses a shuffle join, with
        each hot key salted into buckets of about `rows_per_lane` rows. Hot keys are detected by sampling `fact_df`;
        if that is expensive to compute, pass a stored table with the same keys as `demand` to sample instead.
        """
        flagged_df = fact_df.withColumn(
            "_wanted", F.lit(True) if only is None else F.coalesce(only, F.lit(False))
        )
        if self.is_small:
            return _left_join(
                flagged_df, F.broadcast(self.rows), self.keys, F.col("_wanted")
            ).drop("_wanted")
        hot_keys_df = _find_hot_keys(
            flagged_df.where("_wanted") if demand is None else demand,
            self.keys,
            rows_per_lane,
        )
        return _salted_join(flagged_df, self.rows, self.keys, hot_keys_df).drop(
            "_wanted"
        )


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    only: Column | None = None,
    demand: DataFrame | None = None,
) -> DataFrame:
    """Build a single-use `Dimension` from `dimension_df` and left join it onto `fact_df`."""
    return Dimension.of(dimension_df, keys).attach(fact_df, only, demand)


def _size_in_bytes(df: DataFrame) -> Column:
    size_exprs = [f"{16 * len(df.columns)}L"]
    for name, data_type in df.dtypes:
        if data_type.startswith(("string", "binary", "array", "map", "struct")):
            size_exprs.append(f"coalesce(octet_length(string({quoted(name)})), 0)")
    return F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def _left_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], *conditions: Column
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_keys),
        reduce(operator.and_, [*key_conditions, *conditions]),
        "left",
    )
    return joined_df.drop(*right_keys.values())


def _find_hot_keys(
    demand: DataFrame, keys: Sequence[str], rows_per_lane: int
) -> DataFrame:
    # The sample only determines the number of salts per key, so sampling error doesn't affect the join result.
    fraction = min(SAMPLES_PER_SALT / rows_per_lane, 1.0)
    sample_df = demand.select(*keys).sample(fraction, seed=0)
    salt_counts_df = sample_df.groupBy(*keys).agg(
        F.ceil(F.count("*") / (fraction * rows_per_lane)).alias("_lanes")
    )
    return F.broadcast(
        materialize(
            salt_counts_df.where("_lanes > 1")
            .orderBy(F.desc("_lanes"))
            .limit(MAX_HOT_KEYS)
        )
    )


def _salted_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    hot_keys_df: DataFrame,
) -> DataFrame:
    num_salts = F.coalesce("_lanes", F.lit(1))
    # Derive the salt from a row hash so that partitioning is deterministic across task retries.
    row_hash = F.xxhash64(
        *map(quoted, get_existing_columns(fact_df, [ROW_ID]) or fact_df.columns)
    )
    # Excluded rows get negative salts, which never match and spread them across partitions regardless of key.
    salt = F.when(F.col("_wanted"), F.pmod(row_hash, num_salts)).otherwise(
        F.bitwise_not(F.shiftrightunsigned(row_hash, 1))
    )
    salted_df = (
        _left_join(fact_df, hot_keys_df, keys).withColumn("_lane", salt).drop("_lanes")
    )
    replicated_df = _left_join(dimension_df, hot_keys_df, keys).withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _left_join(
        salted_df, replicated_df.drop("_lanes").hint("merge"), [*keys, "_lane"]
    ).drop("_lane")
