"""Permutation importance: the increase in a fitted model's error when one feature is permuted across rows."""

import math
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.columns import ROW_ID, quoted
from shoplens.execution import create_local_df, get_shuffle_partitions
from shoplens.ml.samples import LABEL, PREDICTION, Model, TrainingSet
from shoplens.operators.splitting import SEED, random_sort_key

ROWS_PER_PERMUTATION_GROUP = 200
MIN_RELATIVE_IMPORTANCE = 0.1
SCHEMA = "feature string, importance double, importance_std double, is_kept boolean"


def compute_permutation_importances(
    model: Model, samples: TrainingSet, num_repeats: int = 10, seed: int = SEED
) -> DataFrame:
    """Return each feature's mean increase in MSE, its standard deviation across repeats, and an `is_kept` flag.

    `model` is any fitted regressor whose `transform` computes `prediction` from the samples' feature columns.
    All features and repeats are scored in one job. A feature is kept if its importance exceeds a tenth
    of the mean importance.
    """
    permuted_exprs = [
        f"if(shuffled = {feature_index}, partner.{quoted(name)}, {quoted(name)}) AS {quoted(name)}"
        for feature_index, name in enumerate(samples.features)
    ]
    squared_error = f"({PREDICTION} - {LABEL}) * ({PREDICTION} - {LABEL})"
    scored_df = model.transform(samples.rows)
    baseline_df = scored_df.selectExpr(
        ROW_ID, LABEL, f"{squared_error} AS base", *map(quoted, samples.features)
    )
    permuted_df = (
        _with_permutation_partners(baseline_df, samples, num_repeats, seed)
        .withColumn(
            "shuffled",
            F.explode(F.sequence(F.lit(0), F.lit(len(samples.features) - 1))),
        )
        .selectExpr("repeat", "shuffled", "base", LABEL, *permuted_exprs)
    )
    mse_increase_df = (
        model.transform(permuted_df)
        .groupBy("shuffled", "repeat")
        .agg(F.expr(f"avg({squared_error} - base) AS rise"))
    )
    feature_stats = (
        mse_increase_df.groupBy("shuffled")
        .agg(F.avg("rise"), F.stddev_pop("rise"))
        .collect()
    )
    importances = dict.fromkeys(samples.features, (0.0, 0.0))
    importances |= {
        samples.features[feature_index]: (mean, stddev)
        for feature_index, mean, stddev in feature_stats
    }
    threshold = MIN_RELATIVE_IMPORTANCE * fmean(
        mean for mean, _ in importances.values()
    )
    rows = [
        (name, mean, stddev, mean > threshold)
        for name, (mean, stddev) in importances.items()
    ]
    return create_local_df(samples.rows.sparkSession, rows, SCHEMA)


def _with_permutation_partners(
    df: DataFrame, samples: TrainingSet, num_repeats: int, seed: int
) -> DataFrame:
    """Return each row once per `repeat`, with a `partner` struct holding the row that supplies its permuted value.

    Rows are randomly assigned to groups of bounded size, and repeat r pairs them by a cyclic shift of r within
    each group. Each repeat is therefore a permutation in which any other row is equally likely to be a row's
    partner, and all repeats share a single shuffle, with no global sort.
    """
    sort_key = random_sort_key(seed)
    group_id = F.pmod(
        sort_key, F.lit(max(math.ceil(samples.size / ROWS_PER_PERMUTATION_GROUP), 1))
    )
    groups_df = (
        df.select(
            group_id.alias("ring"),
            F.struct(sort_key.alias("_draw"), "*").alias("member"),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "ring")
        .groupBy("ring")
        .agg(F.sort_array(F.collect_list("member")).alias("own"))
    )
    cyclic_shift_expr = (
        "slice(concat(own, own), repeat % size(own) + 1, size(own)) AS partner"
    )
    return (
        groups_df.withColumn(
            "repeat", F.explode(F.sequence(F.lit(1), F.lit(num_repeats)))
        )
        .selectExpr("repeat", "own", cyclic_shift_expr)
        .select("repeat", F.inline(F.arrays_zip("own", "partner")))
        .select("repeat", "own.*", "partner")
    )
