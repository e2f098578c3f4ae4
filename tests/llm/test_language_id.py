"""Tests for language identification on synthetic languages, one of which is written in two scripts."""

import pytest

from shoplens.llm.language_id import LanguageIdentifier
from tests.llm.support import collect_annotations, documents, prose

# The label 'two' covers two scripts. 'west' is held out of training.
LABELS = {"north": "one", "south": "two", "east": "two"}
STYLES = list(LABELS) * 100


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    rows = [
        (seed, prose(seed, 10 + seed, style), LABELS[style])
        for seed, style in enumerate(STYLES)
    ]
    invalid_rows = [
        (900, prose(1, lang="west"), None),
        (901, "123", "digits"),
        (902, None, "nothing"),
    ]
    return LanguageIdentifier.fit(
        documents(spark, *rows, *rows[:1] * 150, *invalid_rows), rows_per_language=150
    )


def test_identifies_unseen_texts_in_either_script(spark, identifier):
    texts = [
        prose(1000 + seed, 8 + 3 * seed, style).upper()
        for seed, style in enumerate(STYLES[:90])
    ]
    predictions = collect_annotations(
        identifier.identify(documents(spark, *enumerate(texts))), "language"
    )
    assert identifier.languages == ["one", "two"]
    assert [prediction.nearest for prediction in predictions] == [
        LABELS[style] for style in STYLES[:90]
    ]
    assert (
        sum(prediction.rejected for prediction in predictions) <= 2
        and min(prediction.score for prediction in predictions[30:]) > 0.9
    )


def test_unknown_language_is_rejected_and_text_without_letters_is_undetermined(
    spark, identifier
):
    docs = documents(spark, *enumerate([prose(5, lang="west"), None, "", "12 € — 😀"]))
    unknown, *non_alphabetic = collect_annotations(
        identifier.identify(docs), "language"
    )
    assert (unknown.rejected, unknown.lang) == (
        True,
        "und",
    ) and unknown.nearest in identifier.languages
    assert non_alphabetic == [("und", 0, True, "und")] * 3


def test_fits_on_single_document(spark):
    docs = documents(spark, (1, "a", "only"))
    assert collect_annotations(
        LanguageIdentifier.fit(docs).identify(docs), "language"
    ) == [("only", 1, False, "only")]
