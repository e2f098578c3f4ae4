"""Document quality filter combining two fixed rules with gradient-boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.llm.frames import sample_by_label, apply_text_udf
from shoplens.llm.monotone_trees import FlatTrees
from shoplens.llm.text_statistics import (
    FEATURES,
    compute_text_counts,
    build_feature_matrix,
    text_features,
)
from shoplens.llm.words import struct_array

# Regardless of labels, more symbols, capitals or repetition never raise a score, and lexical diversity never lowers it.
MONOTONE_CONSTRAINTS = {
    "symbol_share": -1,
    "mark_share": -1,
    "capital_share": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "top_word_share": -1,
    "distinct_share": 1,
}
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """A fitted tree ensemble that classifies documents as high or low quality."""

    trees: FlatTrees

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        id_col: str = "doc_id",
        text_col: str = "text",
        rows_per_label: int = 20_000,
        constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
        trees: int = 60,
        depth: int = 4,
        rate: float = 0.2,
    ) -> QualityRules:
        """Fit on up to `rows_per_label` documents per class (1 = high quality, 0 = low), joined to `labels` by id.

        Without usable labels, every document scores 0.5 and only the fixed rules take effect.
        """
        if unknown_features := set(constraints) - set(FEATURES):
            raise ValueError(
                f"There is no feature {min(unknown_features)}; there are: {', '.join(FEATURES)}."
            )
        sample_df = sample_by_label(
            docs, labels, label_col, id_col, text_col, rows_per_label
        )
        features_df = sample_df.withColumn("features", text_features("text")).select(
            "id", "label", "weight", "features.*"
        )
        table = features_df.toArrow().sort_by("id")
        features = np.column_stack([table[name].to_numpy() for name in FEATURES])
        signs = np.sign([constraints.get(name, 0) for name in FEATURES])
        targets = table["label"].to_numpy()
        weights = table["weight"].to_numpy()
        return cls(FlatTrees.fit(features, targets, weights, signs, trees, depth, rate))

    def judge(
        self,
        docs: DataFrame,
        text_col: str = "text",
        output: str = "rules",
        min_words: int = 50,
        max_repeat_percent: int = 50,
        min_score: float = 0.5,
    ) -> DataFrame:
        """Add a struct column of text statistics and filter results, without a shuffle:

        - `n_words` (split on ASCII whitespace), `word_chars` (characters in words) and `n_symbols` (`#*$%&|<>`);
        - `n_dup_lines`: lines that contain a word and duplicate an earlier line;
        - `n_repeat_words`: words covered by a word trigram that occurs more than once;
        - `base_failed`: true if there are too few words (including null or empty text) or too many repeated words;
        - `score` from the model, and `kept`: true if it is at least `min_score` and no fixed rule failed.
        """
        trees = self.trees

        def evaluate_batch(texts: pa.Array) -> pa.Array:
            counts = compute_text_counts(texts)
            word_counts = counts["n_words"]
            failed = (word_counts < min_words) | (
                100 * counts["n_repeat_words"] > max_repeat_percent * word_counts
            )
            score = trees.predict(build_feature_matrix(counts))
            reported_counts = {name: counts[name] for name in REPORTED_COUNTS}
            return struct_array(
                **reported_counts,
                base_failed=failed,
                kept=~failed & (score >= min_score),
                score=score,
            )

        fields = [
            *(f"{name} long" for name in REPORTED_COUNTS),
            "base_failed boolean, kept boolean, score double",
        ]
        return docs.withColumn(
            output, apply_text_udf(evaluate_batch, ", ".join(fields), text_col)
        )
