"""Test maximal segments against brute force, and toxicity scoring on synthetic text with injected insults."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm.segments import find_maximal_segments
from shoplens.llm.toxicity import ToxicityScorer
from tests.llm.support import collect_annotations, documents, prose, generate_words
from tests.support import create_df

INSULTS = ["blockhead", "nitwit", "tölpel"]
DUPLICATED_TEXT = prose(77, lang="south")


def brute_force_maximal_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the shortest maximum-sum segment, then recurse on the scores to its left and right."""
    ranges = [(start, end) for end in range(len(scores) + 1) for start in range(end)]
    total, _, start, end = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in ranges), default=(0, 0, 0, 0)
    )
    if total <= 0:
        return []
    left = brute_force_maximal_segments(scores[:start], offset)
    right = brute_force_maximal_segments(scores[end:], offset + end)
    return [*left, (offset + start, offset + end, total), *right]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(
        np.array(scores, float)
    ) == brute_force_maximal_segments(scores)


def insulting(seed: int, insults: list[str] = INSULTS) -> str:
    rng = random.Random(seed)
    words = generate_words(seed, 100)
    for _ in range(3):
        words.insert(rng.randrange(100), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def scorer(spark) -> ToxicityScorer:
    """Fit a scorer on labeled documents, a third of which are duplicates of one toxic text."""
    texts = [
        *map(prose, range(300)),
        *map(insulting, range(300, 400)),
        *[f"{DUPLICATED_TEXT} nitwit"] * 200,
    ]
    labels = create_df(
        spark,
        "doc_id bigint, toxic int",
        *((seed, int(seed >= 300)) for seed in range(600)),
        (1, None),
    )
    return ToxicityScorer.fit(documents(spark, *enumerate(texts)), labels)


def test_classifies_unseen_documents_without_overfitting_to_duplicates(spark, scorer):
    texts = [
        *map(insulting, range(1000, 1040)),
        *map(prose, range(1040, 1080)),
        DUPLICATED_TEXT,
        prose(1, 50_000),
        "",
        None,
    ]
    results = collect_annotations(
        scorer.score(documents(spark, *enumerate(texts))), "toxicity"
    )
    assert [result.score >= 0.7 for result in results] == [True] * 40 + [False] * 44
    assert not any(result.passages for result in results[40:]) and results[
        -1
    ].score == min(result.score for result in results)


def test_locates_all_toxic_passages_in_long_document(spark, scorer):
    passages = ["TÖLPEL and nitwit", "Blockhead, blockhead"]
    text = f"İ😀 {prose(1, 3000)} {passages[0]} {prose(2, 3000)} {passages[1]}. {prose(3, 3000)}"
    (result,) = collect_annotations(
        scorer.score(documents(spark, (1, text))), "toxicity"
    )
    assert [
        text[passage.start : passage.end] for passage in result.passages
    ] == passages and result.score > 0.9


def test_words_sharing_a_prefix_with_an_insult_are_not_flagged(spark, scorer):
    (result,) = collect_annotations(
        scorer.score(documents(spark, (1, insulting(1, ["blockade", "blockheater"])))),
        "toxicity",
    )
    assert result.score < 0.5 and not result.passages


def test_detects_unseen_inflections_of_an_insult_by_stem(spark):
    def make_inflected_text(seed: int) -> str:
        return insulting(
            seed, [f"dolt{suffix}{seed}" for suffix in generate_words(seed, 3, "south")]
        )

    labels = create_df(
        spark,
        "doc_id bigint, toxic int",
        *((seed, int(seed >= 200)) for seed in range(240)),
    )
    train_df = documents(
        spark,
        *enumerate(
            [*map(prose, range(200)), *map(make_inflected_text, range(200, 240))]
        ),
    )
    test_df = documents(
        spark,
        *enumerate(
            [*map(make_inflected_text, range(300, 320)), *map(prose, range(320, 340))]
        ),
    )
    results = collect_annotations(
        ToxicityScorer.fit(train_df, labels).score(test_df), "toxicity"
    )
    assert [result.score >= 0.7 for result in results] == [True] * 20 + [False] * 20


def test_single_class_training_data_gives_neutral_scores(spark):
    docs = documents(spark, (1, insulting(1)), (2, None))
    scorer = ToxicityScorer.fit(
        docs, create_df(spark, "doc_id bigint, toxic int", (1, 1), (2, 1))
    )
    assert collect_annotations(scorer.score(docs), "toxicity") == [(0.5, [])] * 2
