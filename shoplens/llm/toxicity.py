"""Detect toxic passages as maximal scoring segments of word log-odds, tested with extreme-value statistics.

A word's score is the log ratio of its probability in toxic versus clean documents, smoothed with Dirichlet priors.
In clean text the expected score is negative, and a text of n words has about `K n exp(-lambda s)` segments scoring
at least s by chance (Karlin and Altschul 1990). Statistically significant segments are reported as passages. A
single insult is therefore detected in a long document, where averaging would dilute it, and length alone does not
make a document toxic.

An inflected insult has many forms, each too rare to learn. An out-of-vocabulary word falls back to the score of its
longest stem in the lexicon, where a stem is simply a byte prefix of the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.execution import materialize
from shoplens.llm.frames import sample_by_label, apply_text_udf
from shoplens.llm.logistic import sigmoid
from shoplens.llm.segments import find_maximal_segments
from shoplens.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    iter_chunk_slices,
    struct_array,
    hash_windows,
)

FOLDS = 5
CONTEXT_WORDS = 3
# Dirichlet pseudocount per word, split between the labels in proportion to their sizes.
PRIOR_COUNT = 2.0
# A word enters the lexicon only if its likelihood ratio statistic and absolute log-odds both meet these thresholds.
MIN_EVIDENCE = 15.0
MIN_LOG_ODDS = 1.0
# Stems also apply to unseen words, so they need a stricter threshold.
MIN_STEM_LOG_ODDS = 3.0
STEM_BYTES = (8, 7, 6, 5, 4)

_STEM_SHIFTS = [64 - 8 * length for length in STEM_BYTES]
_PASSAGES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "log_odds": pa.float64(),
            "p": pa.float64(),
        }
    )
)
_SCORE_SCHEMA = "score double, passages array<struct<start: long, end: long, log_odds: double, p: double>>"


@dataclass(frozen=True)
class CandidateTerms:
    """Candidate words and stems, sorted by key.

    Level 0 holds whole words. Higher levels hold stems, longest first, derived from the word prefixes in `heads`.
    """

    keys: np.ndarray
    levels: np.ndarray
    heads: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of words and stems, sorted by key. An extra last entry in `log_odds` covers out-of-vocabulary words."""

    keys: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def of(
        cls, candidates: CandidateTerms, term_counts: np.ndarray, totals: np.ndarray
    ) -> Lexicon:
        """Build a lexicon from each candidate's clean and toxic `term_counts` and the `totals` over all words.

        A stem is scored only on occurrences not already covered by a word or longer stem in the lexicon, so one
        common insult does not inflate the scores of other words with the same prefix.
        """
        if not totals.all():
            return cls(candidates.keys[:0], np.zeros(1))
        label_shares, term_counts, is_selected = (
            totals / totals.sum(),
            term_counts.copy(),
            np.zeros(len(term_counts), bool),
        )

        def log_odds(counts: np.ndarray) -> np.ndarray:
            return np.diff(np.log((counts + PRIOR_COUNT * label_shares) / totals))[:, 0]

        def g_statistic(counts: np.ndarray) -> np.ndarray:
            expected = counts.sum(axis=1, keepdims=True) * label_shares
            return 2 * (
                counts * np.log(np.maximum(counts, 1) / np.maximum(expected, 1e-9))
            ).sum(axis=1)

        for level in range(1 + len(STEM_BYTES)):
            level_idx = np.flatnonzero(candidates.levels == level)
            threshold = MIN_STEM_LOG_ODDS if level else MIN_LOG_ODDS
            selected_idx = level_idx[
                (g_statistic(term_counts[level_idx]) >= MIN_EVIDENCE)
                & (np.abs(log_odds(term_counts[level_idx])) >= threshold)
            ]
            is_selected[selected_idx] = True
            for stem_idx in _lookup_indices(
                candidates.keys,
                _compute_stem_keys(candidates.heads[selected_idx])[level:],
            ):
                np.subtract.at(
                    term_counts,
                    stem_idx[stem_idx >= 0],
                    term_counts[selected_idx[stem_idx >= 0]],
                )
        return cls(
            candidates.keys[is_selected],
            log_odds(
                np.vstack(
                    [
                        term_counts[is_selected],
                        totals - term_counts[is_selected].sum(axis=0),
                    ]
                )
            ),
        )

    def segments(self, keys: np.ndarray) -> list[tuple[int, int, float]]:
        """Return the maximal scoring segments of one text, given `keys` with a row per level and a column per word.

        Each word is scored by the first of its keys found in the lexicon.
        """
        if not len(self.keys):
            return []
        indices = _lookup_indices(self.keys, keys)
        return find_maximal_segments(
            self.log_odds[
                indices[(indices >= 0).argmax(axis=0), np.arange(keys.shape[1])]
            ]
        )


@dataclass(frozen=True)
class SegmentNullModel:
    """Null model for clean text: segments occur at `rate` per word, and scores are exponential with rate `decay`."""

    rate: float
    decay: float

    def surprise(self, scores: np.ndarray, num_words: int) -> np.ndarray:
        """Return the negative log E-value of each score.

        The E-value is the expected number of segments scoring at least as high by chance. For a text's top segment,
        the result follows a Gumbel distribution.
        """
        return self.decay * scores - np.log(self.rate * max(num_words, 1))

    def evidence(self, scores: np.ndarray, num_words: int) -> float:
        """Return log1p of the summed `surprise` of the segments with an E-value below 1."""
        return float(np.log1p(np.maximum(self.surprise(scores, num_words), 0).sum()))


@dataclass(frozen=True)
class ToxicityScorer:
    """Toxicity model made of a lexicon, a null model, and the intercept and slope that map evidence to log-odds."""

    lexicon: Lexicon
    chance: SegmentNullModel
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        id_col: str = "doc_id",
        text_col: str = "text",
        rows_per_label: int = 10_000,
        max_terms: int = 100_000,
    ) -> ToxicityScorer:
        """Fit on up to `rows_per_label` documents per class, toxic (1) and clean (0), joined to `labels` by id.

        The model keeps at most `max_terms` of the most discriminative words and stems. It is calibrated on
        out-of-fold scores to reflect unseen documents. If either class is missing, the model finds no passages and
        gives every document the same score of at most 0.5.
        """
        sample_df = sample_by_label(
            docs, labels, label_col, id_col, text_col, rows_per_label
        )
        sample_df = materialize(
            sample_df.withColumn(
                "fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int")
            )
        )
        candidates, fold_counts, fold_totals = _count_term_occurrences(
            sample_df, max_terms
        )
        term_counts = fold_counts.sum(axis=1)
        totals = fold_totals.sum(axis=0)
        out_of_fold_lexicons = [
            Lexicon.of(
                candidates,
                term_counts - fold_counts[:, fold],
                totals - fold_totals[fold],
            )
            for fold in range(FOLDS)
        ]

        def score_out_of_fold(texts: pa.Array, folds: pa.Array) -> pa.Array:
            tokens = _tokenize(texts)
            folds_and_keys = zip(
                folds.to_pylist(), _compute_keys_per_text(tokens), strict=True
            )
            scores = [
                [score for _, _, score in out_of_fold_lexicons[fold].segments(keys)]
                for fold, keys in folds_and_keys
            ]
            return struct_array(
                words=tokens.counts(), scores=pa.array(scores, pa.list_(pa.float64()))
            )

        segment_scores = apply_text_udf(
            score_out_of_fold, "words long, scores array<double>", "text", F.col("fold")
        )
        scored_df = materialize(
            sample_df.withColumn("found", segment_scores).select(
                "id", "label", "weight", "found.*"
            )
        )
        null_model = _fit_null_model(scored_df.where("label = 0"))
        return cls(
            Lexicon.of(candidates, term_counts, totals),
            null_model,
            _calibrate(scored_df, null_model),
        )

    def score(
        self,
        docs: DataFrame,
        text_col: str = "text",
        output_col: str = "toxicity",
        significance: float = 0.05,
    ) -> DataFrame:
        """Add a struct column with `score` (the toxicity probability) and `passages`. Does not shuffle.

        Each passage has `start` and exclusive `end` offsets in code points, its summed `log_odds`, and a p-value
        `p`: the probability that a clean text of the same length has a segment scoring at least as high. Only
        passages with `p <= significance` are returned. Null or empty texts get no passages and the minimum score.
        """
        lexicon, null_model, (intercept, slope) = (
            self.lexicon,
            self.chance,
            self.calibration,
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            tokens = _tokenize(texts)
            evidence = np.zeros(len(texts))
            passages = [[] for _ in range(len(texts))]
            for row, keys in enumerate(_compute_keys_per_text(tokens)):
                if segments := lexicon.segments(keys):
                    starts, ends, scores = map(np.array, zip(*segments, strict=True))
                    evidence[row] = null_model.evidence(scores, keys.shape[1])
                    p_values = -np.expm1(
                        -np.exp(-null_model.surprise(scores, keys.shape[1]))
                    )
                    candidates = zip(
                        *_to_code_point_offsets(tokens, row, starts, ends),
                        scores,
                        p_values,
                        strict=True,
                    )
                    passages[row] = [
                        passage for passage in candidates if passage[3] <= significance
                    ]
            probabilities = sigmoid(intercept + slope * evidence).round(6)
            return struct_array(
                score=probabilities, passages=pa.array(passages, _PASSAGES_ARROW_TYPE)
            )

        return docs.withColumn(
            output_col, apply_text_udf(score_batch, _SCORE_SCHEMA, text_col)
        )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    # Arrow lowercases one code point at a time, so code point offsets stay valid for the original text.
    return TokenizedTexts.of(pc.utf8_lower(texts), ALPHANUMERIC_TABLE)


def _compute_stem_keys(prefixes: np.ndarray) -> np.ndarray:
    """Return one row of keys per length in `STEM_BYTES`. Rows never collide, as no word starts with a zero byte."""
    return prefixes << np.array(_STEM_SHIFTS)[:, None]


def _compute_keys_per_text(tokens: TokenizedTexts) -> list[np.ndarray]:
    """Return a key matrix per text: a row of word hashes, then the stem key rows, starting with the 8-byte prefixes."""
    keys = np.vstack(
        [
            tokens.hashes().view(np.int64),
            _compute_stem_keys(tokens.heads().view(np.int64)),
        ]
    )
    return [keys[:, start:stop] for start, stop in pairwise(tokens.bounds.tolist())]


def _lookup_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each of `keys` in `sorted_keys`, or -1 if it is missing."""
    indices = np.searchsorted(sorted_keys, keys)
    return np.where(sorted_keys.take(indices, mode="clip") == keys, indices, -1)


def _to_code_point_offsets(
    tokens: TokenizedTexts, row: int, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Convert word index ranges within one text to start and end offsets in code points."""
    text_start, text_end = tokens.text_offsets[row : row + 2]
    code_point_starts = text_start + np.flatnonzero(
        np.frombuffer(tokens.data, np.uint8)[text_start:text_end] >> 6 != 0b10
    )
    first_word = tokens.bounds[row]
    return np.searchsorted(
        code_point_starts,
        [tokens.starts[first_word + starts], tokens.ends[first_word + ends - 1]],
    )


def _count_term_occurrences(
    sample_df: DataFrame, max_terms: int
) -> tuple[CandidateTerms, np.ndarray, np.ndarray]:
    """Return the most discriminative words and stems, their counts by fold and label, and the totals over all words.

    Only a word's first occurrence in each document is counted, and occurrences with the same context and label are
    deduplicated. This keeps a single document's topic or a widely copied passage from being learned as toxic
    vocabulary.
    """

    def get_first_occurrences(keys: np.ndarray) -> np.ndarray:
        hashes, prefixes = keys[:2]
        contexts = hash_windows(
            np.pad(hashes.view(np.uint64), CONTEXT_WORDS // 2), CONTEXT_WORDS
        )
        unique_hashes, first_idx = np.unique(hashes, return_index=True)
        return np.array(
            [unique_hashes, prefixes[first_idx], contexts[first_idx].astype(np.int32)]
        )

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                per_text = [
                    get_first_occurrences(keys)
                    for keys in _compute_keys_per_text(_tokenize(batch["text"][chunk]))
                ]
                row_indices = np.repeat(
                    np.arange(len(per_text)),
                    [occurrences.shape[1] for occurrences in per_text],
                )
                metadata = {
                    name: batch[name][chunk].take(row_indices)
                    for name in ("label", "fold")
                }
                hashes, prefixes, contexts = np.concatenate(per_text, axis=1)
                yield pa.record_batch(
                    {
                        "word": hashes,
                        "head": prefixes,
                        "context": contexts.astype(np.int32),
                        **metadata,
                    }
                )

    schema = "word long, head long, context int, label int, fold int"
    occurrences_df = sample_df.select("text", "label", "fold").mapInArrow(
        extract_occurrences, schema
    )
    deduplicated_df = occurrences_df.groupBy("word", "head", "context", "label").agg(
        F.min("fold").alias("fold")
    )
    count_conditions = {
        f"uses_{fold}_{label}": f"fold = {fold} AND label = {label}"
        for fold in range(FOLDS)
        for label in (0, 1)
    }
    count_exprs = [
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in count_conditions.items()
    ]
    word_counts_df = materialize(
        deduplicated_df.groupBy("word", "head").agg(*count_exprs)
    )
    sum_exprs = [F.sum(name).alias(name) for name in count_conditions]
    totals = np.reshape(
        [total or 0 for total in word_counts_df.agg(*sum_exprs).first()], (FOLDS, 2)
    )
    exploded_keys = F.posexplode(
        F.array("word", *(F.shiftleft("head", shift) for shift in _STEM_SHIFTS))
    ).alias("level", "key")
    term_counts_df = (
        word_counts_df.select("*", exploded_keys)
        .groupBy("level", "key")
        .agg(F.min("head").alias("head"), *sum_exprs)
    )

    clean_count, toxic_count = (
        sum(F.col(f"uses_{fold}_{label}") for fold in range(FOLDS)) for label in (0, 1)
    )
    toxic_share = float(totals[:, 1].sum() / max(totals.sum(), 1))
    deviation = F.abs(toxic_count - toxic_share * (clean_count + toxic_count)) / F.sqrt(
        clean_count + toxic_count
    )
    candidates_df = term_counts_df.where(
        (clean_count + toxic_count > 1)
        & (deviation > 2 * (toxic_share * (1 - toxic_share)) ** 0.5)
    )
    table = (
        candidates_df.orderBy(deviation.desc(), "key")
        .limit(max_terms)
        .toArrow()
        .sort_by("key")
    )
    fold_counts = np.column_stack(
        [table[name].to_numpy() for name in count_conditions]
    ).reshape(-1, FOLDS, 2)
    return (
        CandidateTerms(*(table[name].to_numpy() for name in ("key", "level", "head"))),
        fold_counts,
        totals,
    )


def _fit_null_model(clean_df: DataFrame) -> SegmentNullModel:
    """Fit the null model by maximum likelihood.

    Smoothing adds one pseudo-segment of score 1, which matches the theoretical decay for true log-odds.
    """
    score_sum = F.aggregate("scores", F.lit(0.0), lambda acc, x: acc + x)
    totals = clean_df.agg(
        F.sum("words"), F.sum(F.size("scores")), F.sum(score_sum)
    ).first()
    num_words, num_segments, total_score = (1 + (value or 0) for value in totals)
    return SegmentNullModel(
        rate=num_segments / num_words, decay=num_segments / total_score
    )


def _calibrate(scored_df: DataFrame, null_model: SegmentNullModel) -> np.ndarray:
    """Return the intercept and slope of a logistic regression of label on evidence, using Platt's smoothed targets."""

    def compute_evidence(scores: pa.Array, word_counts: pa.Array) -> pa.Array:
        return pa.array(
            map(
                null_model.evidence,
                scores.to_numpy(zero_copy_only=False),
                word_counts.to_pylist(),
            ),
            pa.float64(),
        )

    evidence_df = scored_df.withColumn(
        "evidence", F.arrow_udf(compute_evidence, "double")("scores", "words")
    )
    table = (
        evidence_df.select("id", "label", "weight", "evidence").toArrow().sort_by("id")
    )
    labels, weights, evidence = (
        table[name].to_numpy() for name in ("label", "weight", "evidence")
    )
    toxic_weight = weights @ labels
    clean_weight = weights @ (1 - labels)
    fallback_coefs = np.array(
        [min(np.log((toxic_weight + 1) / (clean_weight + 1)), 0.0), 0.0]
    )
    if not (toxic_weight and clean_weight and evidence.any()):
        return fallback_coefs
    targets = np.where(
        labels == 1, (toxic_weight + 1) / (toxic_weight + 2), 1 / (clean_weight + 2)
    )
    design_matrix = np.column_stack([np.ones(len(labels)), evidence])
    coefs = np.zeros(2)
    for _ in range(50):
        predicted = sigmoid(design_matrix @ coefs)
        hessian = (
            design_matrix.T * weights * predicted * (1 - predicted)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefs += np.linalg.solve(
            hessian, design_matrix.T @ (weights * (targets - predicted))
        )
    return coefs if coefs[1] > 0 else fallback_coefs
