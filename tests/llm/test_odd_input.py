"""Contract tests for all annotating operators: nulls, duplicates, very long texts, name conflicts and empty tables."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.decontamination import find_benchmark_overlap
from shoplens.llm.language_id import LanguageIdentifier
from shoplens.llm.personal_data import find_personal_data
from shoplens.llm.quality_classifier import QualityClassifier
from shoplens.llm.quality_rules import QualityRules
from shoplens.llm.secret_scan import SecretScanCache
from shoplens.llm.toxicity import ToxicityScorer
from shoplens.llm.url_filter import classify_urls
from tests.llm.support import documents, prose, with_conflicting_columns
from tests.support import running_ahead

ROWS = [(1, prose(1))] * 3 + [
    (None, None, None, None),
    (2, ""),
    (2, "\0\n"),
    (4, prose(2, 60_000)),
    (5, "x" * 400_000),
]


def make_labels(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("doc_id", "doc_id % 2 AS quality", "doc_id % 2 AS toxic")


OPERATORS = {
    "rules": lambda docs: QualityRules.fit(docs, make_labels(docs)).judge(docs),
    "quality": lambda docs: QualityClassifier.fit(docs, docs.where("doc_id = 1")).score(
        docs
    ),
    "toxicity": lambda docs: ToxicityScorer.fit(docs, make_labels(docs)).score(docs),
    "language": lambda docs: LanguageIdentifier.fit(docs).identify(docs),
    "personal_data": find_personal_data,
    "secrets": lambda docs: SecretScanCache.open(docs.sparkSession).scan(docs),
    "overlap": lambda docs: find_benchmark_overlap(docs, docs, item_id_col="doc_id"),
    "url_filter": lambda docs: classify_urls(
        docs, docs.withColumn("verdict", F.lit("block")), url_col="text"
    ),
}


@pytest.fixture(scope="module")
def annotated(request, spark):
    def run_operator(output: str, is_empty: bool):
        docs = with_conflicting_columns(
            documents(spark, *([] if is_empty else ROWS))
        ).withColumn(output, F.lit("stale"))
        return docs.toArrow(), OPERATORS[output](docs).toArrow()

    with running_ahead(request, run_operator) as results:
        yield results


@pytest.mark.parametrize("is_empty", [False, True])
@pytest.mark.parametrize("output", OPERATORS)
def test_preserves_and_annotates_every_row(annotated, output, is_empty):
    before, after = annotated(output=output, is_empty=is_empty)
    assert after.column_names == before.column_names
    assert after[output].null_count == 0 and after[output].type != before[output].type
    input_rows, output_rows = (
        sorted(map(str, table.drop_columns(output).to_pylist()))
        for table in (before, after)
    )
    assert input_rows == output_rows


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The malformed text and the email address in it are synthetic test data.
    docs = spark.range(1).select(F.lit(b"\xff a@b.c").cast("string").alias("text"))
    assert find_personal_data(docs).select("personal_data.start").first() == ([2],)
