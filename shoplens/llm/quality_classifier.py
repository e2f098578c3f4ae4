"""Document quality classifier trained with positive-unlabelled (PU) learning, so it needs no negative examples.

If a fraction `prior` of the corpus is positive (high quality), the loss on the negatives is the corpus loss minus
`prior` times the loss on the trusted documents. This estimate is unbiased, but overfitting can make it negative, so
it is clipped at zero (Kiryo et al. 2017). With logistic loss, the clipped risk is the maximum of two convex functions,
which Newton's method minimises in a few passes. Each pass aggregates over all documents' features on the executors.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.execution import materialize
from shoplens.llm.frames import quoted_col, apply_text_udf, get_unique_column_name
from shoplens.llm.logistic import log_loss, sigmoid
from shoplens.llm.text_statistics import (
    FEATURES,
    compute_text_counts,
    build_feature_matrix,
    text_features,
)
from shoplens.operators.array_sums import sum_over_rows

log = logging.getLogger(__name__)

ROWS_PER_TASK = 50_000
MAX_PASSES = 40
TOLERANCE = 1e-4
# The ranking is insensitive to the class prior, so the initial fit used to estimate the true prior assumes this one.
RANKING_PRIOR = 0.5
RANKING_TOLERANCE = 2e-3
SCORE_BINS = 1000
# Standard errors in a cutoff's upper confidence bound, and the minimum relative penalty on the estimated prior.
CUTOFF_STANDARD_ERRORS = 6
MIN_CONFIDENCE_PENALTY = 0.02
# Knots of each feature's piecewise linear effect, in standard deviations from the corpus mean.
KNOTS = (-1.0, 1.0)


@dataclass(frozen=True)
class PiecewiseLinearBasis:
    """Expands document features into the design matrix of a piecewise linear model."""

    means: np.ndarray
    deviations: np.ndarray

    def terms(self, features: np.ndarray) -> np.ndarray:
        """Return an intercept, the standardised features, and a hinge term per feature for each of the `KNOTS`."""
        standardised = (features - self.means) / self.deviations
        hinge_terms = [
            np.maximum(np.sign(knot) * (standardised - knot), 0) for knot in KNOTS
        ]
        return np.column_stack([np.ones(len(features)), standardised, *hinge_terms])


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model and its class prior, the estimated fraction of high-quality documents in the corpus."""

    basis: PiecewiseLinearBasis
    weights: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        prior: float | None = None,
        ridge: float = 1.0,
    ) -> QualityClassifier:
        """Fit on all `docs` that contain words, treating those with an id in `trusted` as labelled positives.

        The trusted documents should be a representative sample of the positives. Null and duplicate ids in `trusted`
        are ignored. `prior` is estimated unless given, and the L2 penalty is `ridge / sqrt(labelled positives)`.
        If there are no trusted documents, training is skipped and every text with words scores 0.5.
        """
        features_df = docs.select(
            quoted_col(id_col).alias("id"), text_features(text_col).alias("features")
        )
        trusted_ids_df = (
            trusted.select(quoted_col(id_col).alias("id"))
            .distinct()
            .withColumn("trusted", F.lit(1.0))
        )
        joined_df = features_df.join(materialize(trusted_ids_df), "id", "left").select(
            "features.*", "trusted"
        )
        # Split on a hash of the features so that duplicate texts always land in the same half.
        train_df = (
            materialize(joined_df.fillna(0.0))
            .where("length > 0")
            .withColumn("half", F.xxhash64(*FEATURES) > 0)
        )
        moment_exprs = [
            F.array(*map(agg_func, FEATURES)) for agg_func in (F.avg, F.stddev_pop)
        ]
        count_exprs = [
            F.expr(
                f"array(count_if({condition}), count_if({condition} AND trusted > 0))"
            )
            for condition in ("half", "NOT half")
        ]
        means, stddevs, *split_counts = train_df.agg(
            *moment_exprs, *count_exprs
        ).first()
        (num_rows, num_positives), weights = np.sum(split_counts, axis=0), np.zeros(
            1 + len(FEATURES) * (1 + len(KNOTS))
        )
        if not num_positives:
            return cls(
                PiecewiseLinearBasis(np.zeros(len(FEATURES)), np.ones(len(FEATURES))),
                weights,
                prior or RANKING_PRIOR,
            )

        basis = PiecewiseLinearBasis(np.array(means), np.maximum(stddevs, 0.01))
        train_df = train_df.coalesce(int(num_rows) // ROWS_PER_TASK + 1)
        ranking_risk = holdout_risk = risk = _NonNegativeRisk(
            train_df, basis, num_rows, num_positives, ridge
        )
        if prior is None:
            # Scores are biased upwards on the positives used for training, so estimate the prior on the held-out half.
            if np.all(split_counts):
                ranking_risk = _NonNegativeRisk(
                    train_df.where("half"), basis, *split_counts[0], ridge
                )
                holdout_risk = _NonNegativeRisk(
                    train_df.where("NOT half"), basis, *split_counts[1], ridge
                )
            weights = ranking_risk.minimise(weights, RANKING_PRIOR, RANKING_TOLERANCE)
            prior = estimate_prior(*holdout_risk.score_histograms(weights))
        return cls(basis, risk.minimise(weights, prior, TOLERANCE), prior)

    def score(
        self, docs: DataFrame, text_col: str = "text", output: str = "quality"
    ) -> DataFrame:
        """Add the probability that each document is high quality, without a shuffle. Text with no words scores 0."""
        basis, weights = self.basis, self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            counts = compute_text_counts(texts)
            scores = sigmoid(basis.terms(build_feature_matrix(counts)) @ weights)
            return pa.array(np.where(counts["n_words"] > 0, scores.round(6), 0.0))

        return docs.withColumn(output, apply_text_udf(score_batch, "double", text_col))

    def keep_good(
        self, docs: DataFrame, text_col: str = "text", min_score: float = 0.5
    ) -> DataFrame:
        """Filter to rows that score at least `min_score`, leaving the columns unchanged."""
        score_col = get_unique_column_name(docs, "quality")
        return (
            self.score(docs, text_col, score_col)
            .where(F.col(score_col) >= min_score)
            .drop(score_col)
        )


def estimate_prior(
    trusted_histogram: np.ndarray, corpus_histogram: np.ndarray
) -> float:
    """Estimate the class prior from histograms of trusted and corpus scores, with bins in ascending order.

    Above a cutoff that no negatives reach, the prior is the corpus's tail fraction divided by the trusted documents'.
    The cutoff with the lowest upper confidence bound is used (Garg et al. 2021). Overestimating the prior forces false
    positives, while underestimating it only lowers all scores, so the estimate is reduced by one standard error.
    """
    trusted_above = np.cumsum(trusted_histogram[::-1])
    corpus_above = np.cumsum(corpus_histogram[::-1])
    has_trusted = trusted_above > 0
    trusted_fraction = trusted_above[has_trusted] / trusted_histogram.sum()
    corpus_fraction = corpus_above[has_trusted] / corpus_histogram.sum()
    ratios = corpus_fraction / trusted_fraction
    std_errors = 0.5 / np.sqrt(trusted_histogram.sum()) / trusted_fraction
    best = np.argmin(ratios + CUTOFF_STANDARD_ERRORS * std_errors)
    return float(ratios[best] / (1 + max(std_errors[best], MIN_CONFIDENCE_PENALTY)))


@dataclass(frozen=True)
class _NonNegativeRisk:
    """The non-negative PU risk over a DataFrame with the `FEATURES` and `trusted` columns.

    A function's value, gradient and Hessian are packed into one matrix, at [0, 0], [0, 1:] and [1:, 1:] respectively.
    """

    table: DataFrame
    basis: PiecewiseLinearBasis
    rows: int
    positives: int
    ridge: float

    def minimise(
        self, weights: np.ndarray, prior: float, tolerance: float
    ) -> np.ndarray:
        """Run Newton's method with backtracking from `weights` until the expected decrease is below `tolerance`."""
        branches = self._branches(weights, prior)
        step_size = 1.0
        for _ in range(MAX_PASSES):
            step, expected_decrease = _minimax_step(branches)
            if step_size * expected_decrease < tolerance:
                return weights
            trial_branches = self._branches(weights + step_size * step, prior)
            if trial_branches[:, 0, 0].max() < branches[:, 0, 0].max():
                weights = weights + step_size * step
                branches = trial_branches
                step_size = 1.0
            else:
                step_size /= 2
        log.warning(
            "The quality classifier's risk was still falling after %d passes.",
            MAX_PASSES,
        )
        return weights

    def score_histograms(self, weights: np.ndarray) -> np.ndarray:
        """Return score histograms for the trusted documents and for all documents, with `SCORE_BINS` bins each."""

        def compute_histograms(terms: np.ndarray, is_trusted: np.ndarray) -> np.ndarray:
            bins = (sigmoid(terms @ weights) * (SCORE_BINS - 1)).astype(int)
            return np.array(
                [
                    np.bincount(subset, minlength=SCORE_BINS)
                    for subset in (bins[is_trusted], bins)
                ]
            )

        return self._sum((2, SCORE_BINS), compute_histograms)

    def _branches(self, weights: np.ndarray, prior: float) -> np.ndarray:
        """Return the regularised risk without and with the negative-class term. The clipped risk is their maximum."""

        def compute_losses(terms: np.ndarray, is_trusted: np.ndarray) -> np.ndarray:
            return np.array(
                [
                    _compute_positive_loss(signed_terms, weights)
                    for signed_terms in (terms[is_trusted], -terms[is_trusted], -terms)
                ]
            )

        size = len(weights) + 1
        trusted_positive_loss, trusted_negative_loss, corpus_negative_loss = self._sum(
            (3, size, size), compute_losses
        )
        l2_strengths = (
            self.ridge
            / np.sqrt(self.positives)
            * np.append(1e-3, np.ones(len(weights) - 1))
        )
        penalty = _pack_derivatives(
            l2_strengths @ weights**2 / 2, l2_strengths * weights, np.diag(l2_strengths)
        )
        positive_risk = prior * trusted_positive_loss / self.positives + penalty
        negative_risk = (
            corpus_negative_loss / self.rows
            - prior * trusted_negative_loss / self.positives
        )
        return np.array([positive_risk, positive_risk + negative_risk])

    def _sum(
        self,
        shape: tuple[int, ...],
        batch_func: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        basis = self.basis
        columns = [*FEATURES, "trusted"]
        return sum_over_rows(
            self.table,
            columns,
            shape,
            lambda batch: batch_func(basis.terms(batch[:, :-1]), batch[:, -1] > 0),
        )


def _pack_derivatives(
    value: float, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    return np.block([[value, gradient], [gradient[:, None], hessian]])


def _compute_positive_loss(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the total logistic loss with all rows labelled positive, packed with its gradient and Hessian."""
    margins = terms @ weights
    residuals = sigmoid(-margins)
    return _pack_derivatives(
        log_loss(margins).sum(),
        -residuals @ terms,
        (terms.T * residuals * (1 - residuals)) @ terms,
    )


def _minimax_step(branches: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the step that minimises the maximum of two quadratic models, and the expected decrease.

    By duality, this is the Newton step for the convex combination of the two models with the highest minimum.
    """
    low, high = 0.0, 1.0
    diff = branches[1] - branches[0]
    for _ in range(30):
        alpha = (low + high) / 2
        combined = branches[0] + alpha * diff
        step = -np.linalg.solve(combined[1:, 1:], combined[0, 1:])
        second_is_larger = (
            diff[0, 0] + diff[0, 1:] @ step + step @ diff[1:, 1:] @ step / 2 > 0
        )
        low, high = (alpha, high) if second_is_larger else (low, alpha)
    return step, branches[:, 0, 0].max() - (combined[0, 0] + combined[0, 1:] @ step / 2)
