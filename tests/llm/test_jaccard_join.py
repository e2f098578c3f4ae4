"""Tests for the prefix-tree Jaccard join, checked against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import jaccard_join
from shoplens.llm.components import connected_components
from shoplens.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from shoplens.llm.prefix_tree import SetBlock, build_trie, find_similar_sets
from tests.llm.support import documents, prose, with_conflicting_columns, generate_words
from tests.support import create_df, collect_sorted


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_groups(
    texts: list[str | None], width: int = 5, threshold: Fraction = Fraction(3, 4)
) -> list[tuple]:
    shingle_sets = [shingles(text, width) for text in texts]
    neighbours = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if a and j != i and len(a & b) >= threshold * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    component_ids = list(range(len(texts)))
    for _ in texts:
        component_ids = [
            min(component_ids[j] for j in (i, *neighbours[i]))
            for i in range(len(texts))
        ]
    return [
        (i, len(shingle_sets[i]), component_ids[i], len(neighbours[i]))
        for i in range(len(texts))
    ]


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> list[str]:
    rng, edited = random.Random(seed), list(words)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.randrange(3)}"
    return edited


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return a near-duplicate cluster (a third of all rows), a transitive chain, boilerplate and threshold edge cases."""
    cluster = [
        apply_random_edits(generate_words(1, 90), seed % 4, seed) for seed in range(60)
    ]
    chain = [generate_words(2, 400)[start : start + 100] for start in range(0, 100, 10)]
    with_boilerplate = [
        generate_words(3, 40) + generate_words(seed, 2 + seed % 30)
        for seed in range(100, 160)
    ]
    unique_words = [f"w{i}" for i in range(44)]
    threshold_cases = [unique_words, unique_words[:34], unique_words[11:]]
    edge_cases = [
        None,
        "",
        " \t\n",
        "Two Words",
        "two\x0bWORDS",
        "É a",
        "é a",
        "a\xa0b",
        "x " * 50,
        "x x x x x",
        "x x x x",
    ]
    long_texts = [prose(4, 30_000), prose(4, 29_000)]
    return (
        [
            " ".join(words)
            for words in cluster + chain + with_boilerplate + threshold_cases
        ]
        + edge_cases
        + long_texts
    )


def test_groups_match_brute_force_when_cluster_spans_many_blocks(
    spark, texts, nothing_is_small
):
    result = find_near_duplicate_groups(
        documents(spark, *enumerate(texts)), block_load=3_000
    )
    assert collect_sorted(result) == [row[:3] for row in brute_force_groups(texts)]


@pytest.mark.parametrize(
    ("width", "threshold"), [(5, Fraction(3, 4)), (2, Fraction(2, 5))]
)
def test_every_link_is_counted_once(spark, texts, width, threshold):
    docs = documents(spark, *enumerate(texts))
    result = find_near_duplicate_groups(
        docs,
        "doc_id",
        "text",
        width,
        float(threshold),
        count_links=True,
        block_load=8_000,
    )
    assert collect_sorted(result) == brute_force_groups(texts, width, threshold)


def test_skips_most_comparisons_within_large_cluster(spark, monkeypatch):
    compared_fractions = []
    original_compare_blocks = jaccard_join._compare_blocks

    def spy_compare_blocks(members, *args):
        compared_fractions.append(
            members.where("is_open").select("meeting", "node").count() / members.count()
        )
        return original_compare_blocks(members, *args)

    monkeypatch.setattr(jaccard_join, "_compare_blocks", spy_compare_blocks)
    cluster = documents(
        spark, *((doc_id, f"{prose(5)} {doc_id}") for doc_id in range(600))
    )
    assert collect_sorted(
        find_near_duplicate_groups(cluster, block_load=20_000)
        .select("component_id")
        .distinct()
    ) == [(0,)]
    assert 0 < sum(compared_fractions) < 0.1


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    first = prose(1)
    second = prose(2)
    third = prose(3)
    rows = [
        (7, first),
        (7, first),
        (None, first),
        (9, f"{first} more"),
        (7, second),
        (None, third),
        (None, third),
    ]
    docs = with_conflicting_columns(
        documents(spark, *rows, (3, None), (3, None), (4, ""))
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        (None, third),
        (3, None),
        (3, None),
        (4, ""),
        *sorted([(7, first), (7, second)]),
    ]
    assert collect_sorted(deduplicated.select("doc_id", "text", "key")) == [
        (*row, "own key") for row in expected
    ]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_groups(documents(spark), threshold=0)


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(10, 50), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((99, leaf) for leaf in range(60, 70)),
        (5, 5),
        (99, 60),
    ]
    expected = [
        *((node, 10) for node in range(11, 50)),
        *((node, 60) for node in (*range(61, 70), 99)),
    ]
    assert (
        collect_sorted(
            connected_components(create_df(spark, "a bigint, b bigint", *edges))
        )
        == expected
    )


def make_block(sets: list[set[int]], num_unique_elements: int = 0) -> SetBlock:
    return SetBlock(
        [np.array(sorted(elements)) for elements in sets],
        np.array(list(map(len, sets))) + num_unique_elements,
    )


def test_sets_with_common_prefix_share_trie_path():
    root = build_trie(make_block([{1, 2, 3, 4}, {1, 2}, {1, 2, 5}]))
    assert (root.edge.tolist(), root.ending, root.smallest_size, root.longest_rest) == (
        [1, 2],
        [1],
        2,
        2,
    )
    assert sorted(child.edge.tolist() for child in root.children) == [[3, 4], [5]]


integer_range_sets = st.builds(
    lambda start, length: set(range(start, start + length)),
    st.integers(0, 60),
    st.integers(1, 150),
)
blocks = st.lists(
    st.one_of(st.sets(st.integers(0, 9), min_size=1), integer_range_sets),
    min_size=1,
    max_size=8,
)


@settings(deadline=None)
@given(
    blocks,
    blocks,
    st.integers(0, 2),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_trie_finds_exactly_the_similar_pairs_whose_first_shared_element_is_owned(
    indexed_sets, probe_sets, num_unique_elements, threshold
):
    owned_elements = {
        element for element in set().union(*indexed_sets, *probe_sets) if element % 3
    }
    matches = find_similar_sets(
        make_block(indexed_sets, num_unique_elements),
        make_block(probe_sets),
        np.array(list(owned_elements), int),
        threshold,
    )
    assert {
        (set_id, probe_id) for set_id, probe_ids in matches for probe_id in probe_ids
    } == {
        (set_id, probe_id)
        for set_id, a in enumerate(indexed_sets)
        for probe_id, b in enumerate(probe_sets)
        if len(a & b) >= threshold * (len(a | b) + num_unique_elements)
        and min(a & b) in owned_elements
    }
