"""Build a training data mixture from crawled documents: `python corpus_pipeline.py --data DIR [--out DIR]`.

Each stage takes the session, the previous stage's output, and the input directory, which also contains `labels`
and `benchmark`. Every stage except the last preserves its input columns, including any extra ones.
Null ids, languages and sources are treated as ordinary values, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.decontamination import drop_contaminated
from shoplens.llm.frames import get_unique_column_name
from shoplens.llm.jaccard_join import drop_near_duplicates
from shoplens.llm.mixing import DataMixture, round_robin_weights
from shoplens.llm.quality_classifier import QualityClassifier
from shoplens.llm.queries import (
    QUALITY_THRESHOLD,
    SOURCE_WEIGHTS,
    get_trusted_document_ids,
)
from shoplens.llm.secret_scan import SecretScanCache
from shoplens.llm.spans import redact_spans
from shoplens.session import build_session
from shoplens.sources.outputs import OutputFolder
from shoplens.sources.tables import read_with_inferred_schema


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null text or no words."""
    return QualityClassifier.fit(
        docs, get_trusted_document_ids(spark, sf_dir)
    ).keep_good(docs, min_score=QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id from each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words match benchmark passages."""
    return drop_contaminated(
        docs, read_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update `n_chars`. Rows without secrets are unchanged."""
    spans_col = get_unique_column_name(docs, "secrets")
    scanned_df = SecretScanCache.open(spark).scan(docs, output=spans_col)
    redacted_df = scanned_df.withColumn("text", redact_spans("text", F.col(spans_col)))
    n_chars = F.when(F.size(spans_col) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(spans_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mixture, with `shard`, `position`, `epoch` and `n_words`."""
    mixture_df = DataMixture.plan(docs, round_robin_weights(SOURCE_WEIGHTS)).documents()
    return mixture_df.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_overlap),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply `STAGES` to the `documents` table and return the training mixture.

    Each stage's output is written as Parquet to `out_dir` (default: a new directory under `spark.checkpoint.dir`)
    and read back by the next stage, so losing an executor only recomputes part of one stage.
    """
    output_folder = OutputFolder.open(spark, out_dir)
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output_folder.write(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and show the mixture's word count per source."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, redact and mix documents."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents, labels and benchmark as Parquet",
    )
    parser.add_argument(
        "--out",
        help="folder for each stage's table (default: a new one in spark.checkpoint.dir)",
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.out).groupBy("source").sum("n_words").orderBy(
        "source"
    ).show()


if __name__ == "__main__":
    main()
