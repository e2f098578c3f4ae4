"""Test the corpus queries on the sample tables against SQL specs, Python references and held-out labels."""

import re
import zlib
from hashlib import sha256

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

from shoplens.llm import queries
from shoplens.llm.quality_rules import REPORTED_COUNTS
from shoplens.sql_specs import load_spec
from tests.llm.test_quality import counted_plainly
from tests.support import assert_same_rows, running_ahead


@pytest.fixture(scope="module")
def corpus_results(request, spark, medium_dir):
    with running_ahead(
        request, lambda name: getattr(queries, name)(spark, medium_dir).toArrow()
    ) as results:
        yield results


@pytest.fixture
def rows(corpus_results, medium_dir, name) -> pd.DataFrame:
    """Return the query result, one row per document, joined with the documents and their labels."""
    docs, labels = (
        pd.read_parquet(f"{medium_dir}/{table}.parquet")
        for table in ("documents", "labels")
    )
    result = corpus_results(name=name).to_pandas()
    assert sorted(result["doc_id"]) == sorted(docs["doc_id"])
    return result.merge(docs).merge(labels, how="left")


@pytest.mark.parametrize(
    "name", ["near_duplicates", "url_verdicts", "benchmark_overlap"]
)
def test_query_matches_sql_spec(corpus_results, medium_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{medium_dir}/{table}.parquet'"
            )
        assert_same_rows(
            corpus_results(name=name), pa.table(connection.sql(load_spec(name)))
        )


@pytest.mark.parametrize("name", ["source_mix"])
def test_source_mix_preserves_corpus_size_and_meets_targets(rows):
    sources = rows.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert (sources["size"] == sources["source_size"]).all() and (
        rows["taken"] <= 3 * rows["size"]
    ).all()
    assert sources["target"].sum() == pytest.approx(
        sum(len(text.split()) for text in rows["text"])
    )
    assert list(sources["target"][:4] / sources["target"].iloc[0]) == pytest.approx(
        [1, 2, 3, 1]
    )
    assert (sources["taken"] - sources["target"]).abs().max() <= 0.5


@pytest.mark.parametrize("name", ["quality_rule_verdicts"])
def test_quality_rules_match_reference_counts_and_labels(rows):
    assert list(rows[list(REPORTED_COUNTS)].itertuples(index=False)) == list(
        map(counted_plainly, rows["text"])
    )
    labeled = rows[~rows["base_failed"]].dropna(subset="quality")
    assert (labeled["kept"] == labeled["quality"]).mean() > 0.99 and not rows.eval(
        "base_failed and kept"
    ).any()


@pytest.mark.parametrize("name", ["personal_data_spans", "secret_spans"])
def test_counts_and_digest_match_reported_spans(rows, name):
    kinds = [
        column[2:] for column in rows if column.startswith("n_") and column != "n_chars"
    ]
    kind, pattern = (
        ("hex", "[0-9a-f]{32,}")
        if name == "secret_spans"
        else ("email", r"[\w.]+@\w+(?:\.\w+)+")
    )
    for row in rows.itertuples():
        base_spans = [
            span for span in row.spans.split(",") if span.partition(":")[0] in kinds
        ]
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert len(base_spans) == sum(
            getattr(row, f"n_{span_kind}") for span_kind in kinds
        )
        expected = [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, row.text, re.ASCII)
        ]
        assert [span for span in base_spans if span.startswith(kind)] == expected
    assert rows[f"n_{kind}"].sum() > 0


@pytest.mark.parametrize("name", ["languages", "toxicity_scores", "quality_scores"])
def test_accuracy_on_held_out_documents(rows, name):
    num_folds, fold, prediction_col, label_col, min_accuracy = {
        "languages": (4, 2, "lang_pred", "lang", 0.99),
        "toxicity_scores": (3, 1, "predicted", "toxic", 0.95),
        "quality_scores": (3, 1, "predicted", "quality", 0.97),
    }[name]
    assert list(rows["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % num_folds == fold
        for doc_id in rows["doc_id"]
    ]
    held_out = rows[rows["held_out"]].dropna(subset=label_col)
    assert (
        held_out[prediction_col] == held_out[label_col]
    ).mean() >= min_accuracy and rows["score"].between(0, 1).all()
