"""Tests for benchmark decontamination, comparing the Wu-Manber search with a brute-force n-gram scan."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm.decontamination import (
    INDEX_BYTES,
    WindowIndex,
    drop_contaminated,
    find_benchmark_overlap,
)
from tests.llm.support import collect_annotations, documents
from tests.support import create_df, get_physical_plan

word_lists = st.lists(st.sampled_from(["a", "b", "é1"]), max_size=30)


@settings(deadline=None)
@given(
    st.lists(word_lists, max_size=5),
    st.lists(word_lists, min_size=1, max_size=12),
    st.integers(1, 13),
)
def test_search_matches_brute_force(items, texts, width):
    texts = [*texts, *(texts[0] * 4 + item for item in items)]
    ids, item_texts = (
        pa.array(values, pa.string())
        for values in (map(str, range(len(items))), map(" ".join, items))
    )
    results = (
        WindowIndex.of(ids, item_texts, width)
        .search(pa.array(map(", ".join, texts)))
        .to_pylist()
    )
    for words, result in zip(texts, results, strict=True):
        expected_positions = set()
        expected_item_ids = set()
        for item_id, item in enumerate(items):
            length = min(len(item), width)
            ngrams = [
                item[start : start + length]
                for start in range(len(item) - length + 1)
                if item
            ]
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngrams:
                    expected_positions.update(range(start, start + length))
                    expected_item_ids.add(str(item_id))
        assert {
            position
            for span in result["spans"]
            for position in range(span["start"], span["end"])
        } == expected_positions
        assert (result["n_words"], set(result["items"])) == (
            len(words),
            expected_item_ids,
        )


BENCHMARK_WORDS = [f"Word{i}" for i in range(20)]
BENCHMARK = [
    (10, " ".join(BENCHMARK_WORDS)),
    (9, " ".join(BENCHMARK_WORDS[3:18])),
    (9, " ".join(BENCHMARK_WORDS[3:18])),
    (2, "Ça va"),
    (None, "no id"),
]
EXPECTED = {
    "_".join(BENCHMARK_WORDS).upper(): (20, 20, [(0, 20)], ["10", "9"], True),
    "x " * 247 + " ".join(BENCHMARK_WORDS[:13]): (260, 13, [(247, 260)], ["10"], True),
    "x " * 248 + " ".join(BENCHMARK_WORDS[:13]): (261, 13, [(248, 261)], ["10"], False),
    " ".join(BENCHMARK_WORDS[:12]): (12, 0, [], [], False),
    "word12 ça va, Ça VA? No id": (7, 4, [(3, 7)], ["2"], True),
    "...": (0, 0, [], [], False),
    None: (0, 0, [], [], False),
}


@pytest.fixture
def benchmark(spark):
    return create_df(
        spark, "item_id bigint, text string", *BENCHMARK, (3, None), (4, "?!")
    )


@pytest.mark.parametrize("index_bytes", [INDEX_BYTES, 120])
def test_overlap_matches_expected_with_single_and_sharded_index(
    spark, benchmark, index_bytes
):
    result = find_benchmark_overlap(
        documents(spark, *enumerate(EXPECTED)), benchmark, index_bytes=index_bytes
    )
    assert collect_annotations(result, "overlap") == list(EXPECTED.values())


def test_drop_contaminated_evaluates_udf_once_without_shuffle(spark, benchmark):
    clean_docs = drop_contaminated(documents(spark, *enumerate(EXPECTED)), benchmark)
    assert collect_annotations(clean_docs, "text") == [
        text for text, overlap in EXPECTED.items() if not overlap[-1]
    ]
    assert get_physical_plan(clean_docs).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_docs)
