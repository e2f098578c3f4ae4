"""Tests for document statistics against a pure-Python reference, and for both quality models on held-out documents."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm.logistic import log_loss
from shoplens.llm.monotone_trees import FlatTrees
from shoplens.llm.quality_classifier import QualityClassifier, estimate_prior
from shoplens.llm.quality_rules import REPORTED_COUNTS, QualityRules
from shoplens.llm.text_statistics import compute_text_counts, build_feature_matrix
from tests.llm.support import collect_annotations, documents, junk, prose
from tests.support import create_df

WORD = r"[^\x20\x09-\x0D]+"


def counted_plainly(text: str) -> tuple[int, ...]:
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


TEXT_FRAGMENTS = st.sampled_from(
    [
        "a ",
        "b ",
        "A",
        "\n",
        "\r",
        "\t",
        "é",
        "😀",
        "\xa0",
        "#<",
        "\0",
        "a-rather-long-word ",
    ]
)


@settings(deadline=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=40).map("".join), min_size=1, max_size=5)
)
def test_counts_match_python_reference(texts):
    counts = compute_text_counts(pa.array(texts))
    assert list(zip(*(counts[name] for name in REPORTED_COUNTS), strict=True)) == list(
        map(counted_plainly, texts)
    )


def make_labeled_corpus(first_id: int, size: int) -> list[tuple[int, str]]:
    """Generate (id, text) rows in which every fourth document is junk."""
    return [
        (seed, (prose if seed % 4 else junk)(seed, 60 + seed % 200))
        for seed in range(first_id, first_id + size)
    ]


HELD_OUT_DOCS = make_labeled_corpus(5000, 120)
HELD_OUT_LABELS = [seed % 4 > 0 for seed, _ in HELD_OUT_DOCS]


@pytest.mark.parametrize("direction", [1, -1])
def test_trees_enforce_monotone_constraint_on_non_monotone_labels(direction):
    rng = np.random.default_rng(1)
    features = rng.random((1500, 2))
    labels = (
        np.sin(12 * features[:, 0])
        + direction * features[:, 0]
        + np.sin(9 * features[:, 1])
        > 0
    ) * 1.0
    grid = np.stack(
        np.meshgrid(*[np.linspace(0, 1, 40)] * 2, indexing="ij"), axis=-1
    ).reshape(-1, 2)
    trees = FlatTrees.fit(
        features,
        labels,
        np.ones(1500),
        np.array([direction, 0]),
        trees=20,
        depth=4,
        rate=0.3,
    )
    surface = trees.predict(grid).reshape(40, 40)
    assert (direction * np.diff(surface, axis=0)).min() >= -1e-12 and np.ptp(
        surface, axis=0
    ).max() > 0.1
    assert np.diff(surface, axis=1).min() < 0 < np.diff(surface, axis=1).max()


def test_learned_rules_reject_junk_that_passes_base_rules(spark):
    train = make_labeled_corpus(0, 300)
    label_rows = [
        *((seed, int(seed % 4 > 0)) for seed, _ in train),
        (1, 1),
        (2, 0),
        (None, 0),
        (3, None),
        (9999, 0),
    ]
    labels = create_df(spark, "doc_id bigint, quality int", *label_rows)
    rules = QualityRules.fit(
        documents(spark, *train, *train[:9]), labels, rows_per_label=100
    )
    results = collect_annotations(
        rules.judge(documents(spark, *HELD_OUT_DOCS)), "rules"
    )
    assert [result.kept for result in results] == HELD_OUT_LABELS
    assert sum(result.base_failed for result in results) == 10


def test_base_rule_thresholds_apply_without_labels(spark):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        unique_words,
        unique_words[1:],
        unique_words + ["x"] * 50,
        unique_words + ["x"] * 51,
        [],
    ]
    docs = documents(spark, *enumerate(map(" ".join, texts)))
    results = collect_annotations(
        QualityRules.fit(docs, create_df(spark, "doc_id bigint, quality int")).judge(
            docs
        ),
        "rules",
    )
    assert [(result.kept, result.score) for result in results] == [
        (kept, 0.5) for kept in (1, 0, 1, 0, 0)
    ]


def test_classifier_detects_junk_and_estimates_prior_from_positive_labels_only(spark):
    train = make_labeled_corpus(0, 1200)
    trusted = create_df(
        spark,
        "doc_id bigint",
        *((seed,) for seed, _ in train[:700] if seed % 4),
        (1,),
        (None,),
    )
    classifier = QualityClassifier.fit(
        documents(spark, *train, (None, None), (1, "")), trusted
    )
    assert 0.65 < classifier.prior < 0.76
    scores = collect_annotations(
        classifier.score(documents(spark, *HELD_OUT_DOCS, (9998, None), (9999, " "))),
        "quality",
    )
    assert [score >= 0.5 for score in scores[:-2]] == HELD_OUT_LABELS and scores[
        -2:
    ] == [0, 0]


def test_negative_class_risk_stays_non_negative_with_overestimated_prior(spark):
    train = make_labeled_corpus(0, 200)
    is_trusted = np.array([seed % 4 == 1 for seed, _ in train])
    docs = documents(spark, *train)
    classifier = QualityClassifier.fit(
        docs, docs.where("doc_id % 4 = 1"), prior=0.95, ridge=0.01
    )
    features = build_feature_matrix(
        compute_text_counts(pa.array([text for _, text in train]))
    )
    negative_class_loss = log_loss(
        -classifier.basis.terms(features) @ classifier.weights
    )
    assert negative_class_loss.mean() - 0.95 * negative_class_loss[
        is_trusted
    ].mean() == pytest.approx(0, abs=0.01)


def test_prior_is_estimated_from_score_bins_without_negatives():
    trusted_histogram = np.array([0, 0, 50_000, 50_000])
    unlabelled_histogram = np.array([30_000, 10_000, 30_000, 30_000])
    assert 0.58 < estimate_prior(trusted_histogram, unlabelled_histogram) <= 0.6


def test_classifier_accepts_all_non_empty_texts_without_trusted_documents(spark):
    docs = documents(spark, (1, prose(1)), (2, junk(2)), (3, None))
    assert collect_annotations(
        QualityClassifier.fit(docs, docs.limit(0)).score(docs), "quality"
    ) == [0.5, 0.5, 0]
