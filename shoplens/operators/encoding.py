"""One-hot encoding of categories, multi-hot encoding of label arrays, and decoding back to labels.

The encoders produce a single array of flags to keep query plans narrow; `unpack_flags` expands it into named
columns for human-readable tables. To persist an encoder, write `dataclasses.asdict(encoder)` as a report.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.columns import UNKNOWN, quoted
from shoplens.execution import collect_bounded
from shoplens.functions.literals import typed_literal

log = logging.getLogger(__name__)

# Every level becomes a column, so a higher cardinality means the wrong column is being encoded.
MAX_LEVELS = 10_000


@dataclass(frozen=True)
class OneHotEncoder:
    """One-hot encoder for `column`. Levels are in code-point order; the first is the baseline and has no flag."""

    column: str
    levels: list[str]

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> OneHotEncoder:
        """Fit the encoder on the distinct non-null values of `column`."""
        levels = collect_bounded(
            df.select(column).dropna().distinct(), MAX_LEVELS, f"levels of {column}"
        )
        return cls(column, sorted(levels[column].to_pylist()))

    @property
    def flag_names(self) -> list[str]:
        """Flag column names, formatted as `<column>_<level>`."""
        return [f"{self.column}_{level}" for level in self.levels[1:]]

    def flags(self) -> Column:
        """Return the one-hot array. The baseline, nulls and unseen levels are encoded as all zeros."""
        encoded_levels = self.levels[1:]
        position = F.array_position(
            typed_literal(encoded_levels, "array<string>"), F.col(self.column)
        ).cast("int")
        one_hot = F.array_insert(
            F.array_repeat(F.lit(0), len(encoded_levels) - 1), position, 1
        )
        return F.when(position > 0, one_hot).otherwise(
            F.array_repeat(F.lit(0), len(encoded_levels))
        )

    def flag_name(self) -> Column:
        """Return the name of the flag that is set, or null if none is."""
        level_to_flag = dict(zip(self.levels[1:], self.flag_names, strict=True))
        return F.try_element_at(
            typed_literal(level_to_flag, "map<string, string>"), F.col(self.column)
        )


@dataclass(frozen=True)
class MultiLabelEncoder:
    """Multi-hot encoder for an array column.

    `frequent` lists the encoded labels in code-point order; `shares` maps every label to its fraction of rows.
    """

    column: str
    frequent: list[str]
    shares: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str,
        rare_threshold: float = 0.02,
        pooled: Sequence[str] = (),
    ) -> MultiLabelEncoder:
        """Fit the encoder on labels whose fraction of rows exceeds `rare_threshold`, excluding those in `pooled`."""
        # Add a null label to every row to get the total row count in the same pass.
        labels_df = df.selectExpr(
            f"explode(array_union(coalesce({quoted(column)}, array()), array(NULL))) AS label"
        )
        collected = collect_bounded(
            labels_df.groupBy("label").count(), MAX_LEVELS, f"labels in {column}"
        ).to_pydict()
        counts = dict(zip(collected["label"], collected["count"], strict=True))
        total_rows = counts.pop(None, 0)
        count_threshold = Fraction(str(rare_threshold)) * total_rows
        frequent = sorted(
            label
            for label, count in counts.items()
            if count > count_threshold and label not in pooled
        )
        return cls(
            column,
            frequent,
            {label: counts[label] / total_rows for label in sorted(counts)},
        )

    def flags(self) -> Column:
        """Return the multi-hot array, with one 0/1 entry per frequent label."""
        has_label = [
            F.array_contains(self.column, label).eqNullSafe(True)
            for label in self.frequent
        ]
        return F.array(*has_label).cast("array<int>")

    def others(self) -> Column:
        """Count the labels in each row that have no flag."""
        other_labels = F.array_except(
            self.column, typed_literal(self.frequent, "array<string>")
        )
        return F.coalesce(F.array_size(other_labels), F.lit(0))


def deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Add a numeric suffix to any name that collides case-insensitively with an earlier one.

    Spark treats such names as the same column and would refuse to write both.
    """
    reserved = {name.lower() for name in names}
    seen = set()
    result = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen or (
            suffix > 1 and candidate.lower() in reserved
        ):
            suffix += 1
            candidate = f"{name} ({suffix})"
        seen.add(candidate.lower())
        result.append(candidate)
    return result


def unpack_flags(
    df: DataFrame, array_column: str, flag_names: Sequence[str]
) -> DataFrame:
    """Replace an array of flags with one column per element."""
    flags = [
        f"{array_column}[{position}] AS {quoted(name)}"
        for position, name in enumerate(flag_names)
    ]
    return df.selectExpr(f"* EXCEPT ({array_column})", *flags)


def pack_flags(
    df: DataFrame, array_column: str, flag_names: Sequence[str]
) -> DataFrame:
    """Replace the `flag_names` columns with a single array column."""
    flags = F.expr(f"CAST(array({', '.join(map(quoted, flag_names))}) AS array<int>)")
    return df.withColumn(array_column, flags).drop(*flag_names)


def decode_flags(
    df: DataFrame, prefix: str, output_column: str, baseline: str = UNKNOWN
) -> DataFrame:
    """Replace the flag columns starting with `prefix` with the decoded label and their sum, `flags_set`.

    The label is the name of the highest-valued column without the prefix; ties go to the first in code-point
    order. Rows whose flags sum to 0 get `baseline`.
    """
    columns = df.columns
    # Reference columns by position, since levels may differ only in case.
    positional_df = df.toDF(*[f"_{position}" for position in range(len(columns))])
    passthrough = [
        F.col(f"_{position}").alias(name)
        for position, name in enumerate(columns)
        if not name.startswith(prefix)
    ]
    levels = sorted(
        (name[len(prefix) :], position)
        for position, name in enumerate(columns)
        if name.startswith(prefix)
    )
    flags = F.expr(
        f"CAST(array({', '.join(f'coalesce(_{position}, 0)' for _, position in levels)}) AS array<int>)"
    )
    flag_sum = F.aggregate(flags, F.lit(0), lambda acc, flag: acc + flag)
    labels = typed_literal([level for level, _ in levels], "array<string>")
    argmax_label = F.get(
        labels, F.array_position(flags, F.array_max(flags)).cast("int") - 1
    )
    label = F.when(flag_sum == 0, baseline).otherwise(argmax_label)
    return positional_df.select(
        *passthrough, label.alias(output_column), flag_sum.alias("flags_set")
    )


def binary_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns that contain only 0 and 1, with no nulls."""
    if not columns:
        return []
    non_binary_flags = df.selectExpr(
        *[f"count_if({quoted(name)} IN (0, 1)) < count(*)" for name in columns]
    ).first()
    return [
        name
        for name, is_non_binary in zip(columns, non_binary_flags, strict=True)
        if not is_non_binary
    ]


def add_missing_columns(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Add any `reference_df` columns missing from `df` as zeros and log a warning. Existing data is unchanged."""
    existing_columns = set(df.columns)
    missing_fields = [
        field for field in reference_df.schema if field.name not in existing_columns
    ]
    if missing_fields:
        log.warning(
            "Added %d absent columns as zeros: %s",
            len(missing_fields),
            [field.name for field in missing_fields],
        )
    return df.select(
        "*",
        *[F.lit(0).cast(field.dataType).alias(field.name) for field in missing_fields],
    )
