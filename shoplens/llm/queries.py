"""Queries that run each corpus operator on a full table from the input directory.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text) and `pages` (page_id, url). Every query returns one row per input row. Queries that predict a label
exclude some documents from training and flag them as `held_out` so that accuracy can be evaluated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.execution import create_local_df
from shoplens.llm.decontamination import find_benchmark_overlap
from shoplens.llm.jaccard_join import find_near_duplicate_groups
from shoplens.llm.language_id import LanguageIdentifier
from shoplens.llm.mixing import DataMixture, round_robin_weights
from shoplens.llm.personal_data import find_personal_data
from shoplens.llm.quality_classifier import QualityClassifier
from shoplens.llm.quality_rules import QualityRules
from shoplens.llm.secret_scan import SecretScanCache
from shoplens.llm.spans import format_spans, filter_spans_by_kind
from shoplens.llm.toxicity import ToxicityScorer
from shoplens.llm.url_filter import ALLOW, BLOCK, classify_urls
from shoplens.sources.tables import read_with_inferred_schema

SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group at a Jaccard threshold of 0.75."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with round-robin source weights of 1, 2, 3 and at most three epochs."""
    return DataMixture.plan(
        _read_documents(spark, data_dir), round_robin_weights(SOURCE_WEIGHTS)
    ).usage()


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    docs = _read_documents(spark, data_dir)
    return (
        QualityRules.fit(docs, read_with_inferred_schema(spark, data_dir, "labels"))
        .judge(docs)
        .select("doc_id", "rules.*")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the email, IP, card and phone spans."""
    spans_df = find_personal_data(_read_documents(spark, data_dir))
    return spans_df.select(
        "doc_id",
        *_span_report_columns(F.col("personal_data"), ("email", "ip", "card", "phone")),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict. Pages that match no rule are allowed."""
    rules_df = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(
        read_with_inferred_schema(spark, data_dir, "pages"), rules_df
    ).select("page_id", "url_filter.*")


def secret_spans(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the assignment, access key and hex spans.

    Reusing `ledger_dir` makes the scan incremental: only what has changed is scanned.
    """
    spans_df = SecretScanCache.open(spark, ledger_dir).scan(
        _read_documents(spark, data_dir)
    )
    return spans_df.select(
        "doc_id", *_span_report_columns(F.col("secrets"), ("assign", "access", "hex"))
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's nearest language, its cosine similarity, and whether it was rejected as too distant."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", _is_held_out(folds=4, fold=2)
    )
    predictions_df = LanguageIdentifier.fit(docs.where("NOT held_out")).identify(docs)
    return predictions_df.selectExpr(
        "doc_id",
        "held_out",
        "language.nearest AS lang_pred",
        "language.score",
        "language.rejected",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its toxic passages as comma-separated `start:end` offsets."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(folds=3, fold=1)
    scored_df = ToxicityScorer.fit(
        docs, read_with_inferred_schema(spark, data_dir, "labels").where(~held_out)
    ).score(docs)
    passages = F.transform(
        "toxicity.passages",
        lambda passage: F.concat_ws(":", passage["start"], passage["end"]),
    )
    report_cols = _prediction_report_columns(
        held_out, F.col("toxicity.score"), TOXICITY_THRESHOLD
    )
    return scored_df.select(
        "doc_id", *report_cols, F.array_join(passages, ",").alias("passages")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in 13-grams shared with benchmark items, and a digest of those items."""
    overlap_df = find_benchmark_overlap(
        _read_documents(spark, data_dir),
        read_with_inferred_schema(spark, data_dir, "benchmark"),
    )
    return overlap_df.selectExpr(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        "bigint(size(overlap.items)) AS n_items",
        "sha2(array_join(overlap.items, ','), 256) AS items_sha256",
        "overlap.contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from a model trained without negative examples."""
    docs = _read_documents(spark, data_dir)
    scored_df = QualityClassifier.fit(
        docs, get_trusted_document_ids(spark, data_dir)
    ).score(docs)
    return scored_df.select(
        "doc_id",
        *_prediction_report_columns(
            _is_held_out(folds=3, fold=1), F.col("quality"), QUALITY_THRESHOLD
        ),
    )


def get_trusted_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents that are labelled high quality and not held out."""
    labels_df = read_with_inferred_schema(spark, data_dir, "labels")
    return labels_df.where(
        (F.col("quality") == 1) & ~_is_held_out(folds=3, fold=1)
    ).select("doc_id")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_inferred_schema(spark, data_dir, "documents")


def _is_held_out(folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `folds`, equals `fold`. Null ids are not held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def _prediction_report_columns(
    held_out: Column, score: Column, threshold: float
) -> list[Column]:
    return [
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
    ]


def _span_report_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    count_cols = [
        F.size(filter_spans_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    digest = F.sha2(format_spans(filter_spans_by_kind(spans, *base_kinds)), 256)
    return [
        *count_cols,
        digest.alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
