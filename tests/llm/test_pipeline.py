"""End-to-end pipeline tests: a corpus with one seeded case per stage, an empty corpus, and executor loss."""

import pytest

from corpus_pipeline import STAGES, run
from shoplens.execution import shared
from shoplens.sources.outputs import OutputFolder
from tests.llm.support import (
    documents,
    junk,
    losing_executors,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, running_ahead, collect_sorted

CLEAN_DOCS = [
    (seed, prose(seed, 60 + seed % 90), None, ("a", "b", None)[seed % 3])
    for seed in range(300)
]
JUNK_DOCS = [*((seed, junk(seed)) for seed in range(300, 360)), (360, None), (361, "")]
DUPLICATE_DOCS = [
    CLEAN_DOCS[1],
    (400, CLEAN_DOCS[2][1]),
    (401, f"{CLEAN_DOCS[80][1]} var tor"),
]
LEAKED_TEXT = prose(500, 24)
# The password is a dummy test value.
SEEDED_VIOLATION_DOCS = [
    (500, f"{prose(501)}\n{LEAKED_TEXT}"),
    (600, f"{prose(600, 140)} password=madeupword"),
    (None, prose(601)),
]


@pytest.fixture(scope="module")
def finished(request, spark, tmp_path_factory):
    folders = {
        is_empty: OutputFolder(spark, str(tmp_path_factory.mktemp("corpus")))
        for is_empty in (False, True)
    }

    @shared
    def run_pipeline(is_empty: bool) -> OutputFolder:
        tables = {
            "documents": with_conflicting_columns(
                documents(
                    spark,
                    *CLEAN_DOCS,
                    *JUNK_DOCS,
                    *DUPLICATE_DOCS,
                    *SEEDED_VIOLATION_DOCS,
                )
            ),
            "labels": create_df(
                spark,
                "doc_id bigint, quality int",
                *((seed, int(seed < 300)) for seed in range(360)),
            ),
            "benchmark": create_df(
                spark, "item_id bigint, text string", (1, LEAKED_TEXT)
            ),
        }
        folder = folders[is_empty]
        for name, table in tables.items():
            folder.write(f"{name}.parquet", table.limit(0) if is_empty else table)
        run(spark, folder.root, folder.root)
        return folder

    with running_ahead(request, lambda is_empty: run_pipeline(is_empty)) as results:
        yield results


@pytest.mark.parametrize("is_empty", [False])
def test_every_stage_takes_effect_and_preserves_clean_documents(finished, is_empty):
    folder = finished(is_empty=is_empty)
    quality_filtered, deduplicated, decontaminated, redacted, mixed = (
        folder.read(name) for name, _ in STAGES
    )
    assert [row[0] for row in collect_sorted(quality_filtered.select("doc_id"))] == [
        None,
        0,
        1,
        *range(1, 300),
        400,
        401,
        500,
        600,
    ]
    assert [row[0] for row in collect_sorted(deduplicated.select("doc_id"))] == [
        None,
        *range(300),
        500,
        600,
    ]
    assert [row[0] for row in collect_sorted(decontaminated.select("doc_id"))] == [
        None,
        *range(300),
        600,
    ]

    (changed_row,) = (
        redacted.drop("tags").exceptAll(decontaminated.drop("tags")).collect()
    )
    assert (
        changed_row.text == f"{prose(600, 140)} [REDACTED]"
        and changed_row.n_chars == len(changed_row.text)
    )
    word_count = sum(len(row.text.split()) for row in redacted.select("text").collect())
    assert sum(
        len(row.text.split()) for row in mixed.select("text").collect()
    ) == pytest.approx(word_count, abs=2)


@pytest.mark.parametrize("is_empty", [True])
def test_empty_corpus_produces_empty_output_and_preserves_schema(finished, is_empty):
    folder = finished(is_empty=is_empty)
    *filtered, mixed = (folder.read(name) for name, _ in STAGES)
    assert all(
        table.schema == folder.read("documents.parquet").schema for table in filtered
    )
    assert mixed.count() == 0 and mixed.columns[-4:] == [
        "shard",
        "position",
        "epoch",
        "n_words",
    ]


@pytest.mark.parametrize("is_empty", [False])
def test_mixture_is_deterministic_under_repeated_executor_loss(
    spark, finished, is_empty, tmp_path
):
    folder = finished(is_empty=is_empty)
    with losing_executors(spark, every_jobs=7) as losses:
        result = run(spark, folder.root, str(tmp_path))
    assert len(losses) >= 10
    assert collect_sorted(result.drop("tags")) == collect_sorted(
        folder.read("source_mixing").drop("tags")
    )
