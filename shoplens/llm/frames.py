"""DataFrame helpers shared by the corpus operators. They avoid shuffling document text where possible."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.columns import quoted
from shoplens.execution import collect_bounded, create_local_df
from shoplens.llm.words import iter_chunk_slices
from shoplens.operators.joins import Dimension


def quoted_col(name: str) -> Column:
    """Return the column `name`, quoted so the name may contain dots or backticks."""
    return F.col(quoted(name))


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def sanitize_text(text_col: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(quoted_col(text_col).cast("string"), F.lit("")))


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, text_col: str, *extra_cols: Column
) -> Column:
    """Apply `func(texts, *extra_cols)` as an Arrow UDF, calling it on small chunks of complete, non-null texts."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in iter_chunk_slices(columns[0])
            ]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(
        sanitize_text(text_col), *extra_cols
    )


def uniform(*keys: Column | str) -> Column:
    """Hash `keys` to a uniform value in (0, 1). The result is deterministic, so it is stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(2**52)


def materialize_and_broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize `df` and add a broadcast hint only if the result is small."""
    dimension = Dimension.of(df, keys=())
    return F.broadcast(dimension.rows) if dimension.is_small else dimension.rows


def attach(
    docs: DataFrame, key: Column, lookup_df: DataFrame, output: str
) -> DataFrame:
    """Left join `lookup_df`, a two-column table of unique keys and values, on `key` and add its value as `output`.

    A small lookup table is broadcast. Otherwise both join inputs come directly from a shuffle, which lets adaptive
    query execution (AQE) split skewed keys across tasks. The join key is added as a column first: joining directly on
    a hash of the text would shuffle the text even if unused, and recompute the hash for every sort comparison.
    """
    key_col = get_unique_column_name(docs, "_attached_key")
    value_col = get_unique_column_name(docs, "_attached_value")
    joined_df = docs.withColumn(key_col, key).join(
        materialize_and_broadcast_if_small(lookup_df.toDF(key_col, value_col)),
        key_col,
        "left",
    )
    return joined_df.withColumn(output, F.col(value_col)).drop(key_col, value_col)


def with_group_aggregates(
    df: DataFrame, key: str, *agg_exprs: Column, having: str = "true"
) -> DataFrame:
    """Add `agg_exprs`, grouped by the long column `key`, to each row, keeping only groups that satisfy `having`.

    Unlike a window function, this doesn't force all rows for a key into one task. Joining on the key's bitwise
    complement gives the aggregates their own shuffle, which AQE needs in order to split skewed keys.
    """
    aggregated_df = df.groupBy(key).agg(*agg_exprs).where(having)
    aggregated_df = aggregated_df.withColumn("_complement", F.bitwise_not(key)).drop(
        key
    )
    return df.join(aggregated_df, F.bitwise_not(key) == F.col("_complement")).drop(
        "_complement"
    )


def sample_by_label(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str,
    text_col: str,
    rows_per_label: int,
) -> DataFrame:
    """Return a stratified sample (`id`, `text`, `label`, `weight`) of up to `rows_per_label` documents per 0/1 label.

    Ids are sampled by hash and weighted by the inverse of their label's sampling fraction. Null ids, other labels and
    ids with conflicting labels are excluded. If an id has several texts, the lexicographically smallest is used.
    """
    labels_df = labels.select(
        quoted_col(id_col).alias("id"),
        quoted_col(label_col).try_cast("int").alias("label"),
    )
    valid_labels_df = (
        labels_df.where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .select("id", "label", uniform("id").alias("draw"))
    )
    label_counts = valid_labels_df.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    candidates_df = valid_labels_df.where(
        F.col("draw") * F.lit(list(label_counts))[F.col("label")] < rows_per_label
    )
    candidates = (
        collect_bounded(candidates_df, 4 * rows_per_label + 100, "drawn labels")
        .sort_by("draw")
        .to_pylist()
    )
    sampled_rows = []
    for label, count in enumerate(label_counts):
        ids = [row["id"] for row in candidates if row["label"] == label][
            :rows_per_label
        ]
        sampled_rows += [(doc_id, label, count / len(ids)) for doc_id in ids]
    sample_df = create_local_df(
        docs.sparkSession,
        sampled_rows,
        valid_labels_df.withColumnRenamed("draw", "weight").schema,
    )
    texts_df = docs.select(
        quoted_col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    return (
        texts_df.join(F.broadcast(sample_df), "id")
        .groupBy("id", "label", "weight")
        .agg(F.min("text").alias("text"))
    )
