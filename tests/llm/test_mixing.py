"""Tests for data mixing: per-source targets, hypergeometric shard allocation and consistency with the plan."""

from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm.hypergeometric import (
    allocate_blocks_to_shards,
    sample_hypergeometric,
    sample_multivariate_hypergeometric,
)
from shoplens.llm.mixing import DataMixture, fixed_weights, round_robin_weights
from tests.llm.support import documents, prose, with_conflicting_columns
from tests.support import create_df, get_physical_plan, collect_sorted

# In sort order, the sources B, a, é and null have 800, 150, 10 and 40 words, and weights 1, 2, 3 and 1.
ROWS = [
    *(
        (doc_id, prose(doc_id, 10 + 20 * (doc_id % 2)), None, "B")
        for doc_id in range(40)
    ),
    *[(50, prose(50, 50), None, "a")] * 3,
    (None, prose(51, 10), None, "é"),
    (52, prose(52, 40), None, None),
    (53, None, None, "a"),
    (54, " ", None, "B"),
]


@pytest.fixture(scope="module")
def mix(spark) -> DataMixture:
    docs = with_conflicting_columns(documents(spark, *ROWS))
    return DataMixture.plan(
        docs, round_robin_weights([1, 2, 3]), shards=3, block_words=25
    )


def test_targets_are_capped_redistributed_and_met_exactly(mix):
    usage = mix.usage().collect()
    assert len(usage) == len(ROWS) and all(row.taken <= 3 * row.size for row in usage)
    targets = {800: 400, 150: 450, 10: 30, 40: 120}
    assert {row.source_size: row.target for row in usage} == pytest.approx(targets)
    assert {
        size: sum(row.taken for row in usage if row.source_size == size)
        for size in targets
    } == targets
    assert sum(row.taken % row.size > 0 for row in usage if row.size) <= 1


def test_mixture_has_planned_word_count_in_shuffled_shards_without_python_udfs(mix):
    mixed = mix.documents()
    rows = mixed.collect()
    texts = {row[0]: row[1] for row in ROWS}
    assert all(
        texts[row.doc_id].startswith(row.text) and len(row.text.split()) == row.n_words
        for row in rows
    )
    assert sum(row.n_words for row in rows) == 1000 and {row.key for row in rows} == {
        "own key"
    }
    for shard in range(3):
        shard_rows = [row for row in rows if row.shard == shard]
        assert [row.position for row in shard_rows] == list(
            range(len(shard_rows))
        ) and len({row.source for row in shard_rows}) > 1
    assert not any(
        node in get_physical_plan(mixed)
        for node in ("Python", "Arrow", "Pandas", "NestedLoop")
    )


def test_mixture_is_independent_of_input_partitioning(mix):
    repartitioned_mix = DataMixture.plan(
        mix.docs.repartition(5, "text"),
        round_robin_weights([1, 2, 3]),
        shards=3,
        block_words=25,
    )
    columns = ("shard", "position", "doc_id", "n_words")
    assert collect_sorted(
        repartitioned_mix.documents().select(*columns)
    ) == collect_sorted(mix.documents().select(*columns))


def test_heavily_duplicated_row_is_salted_without_changing_mixture(spark):
    docs = with_conflicting_columns(
        documents(spark, *ROWS, *[(None, "one two three", None, "B")] * 300)
    )
    mixture = DataMixture.plan(docs, round_robin_weights([5, 1]), shards=2)
    columns = ("shard", "position", "doc_id", "text")
    salted = mixture.documents(repeats_per_lane=50)
    unsalted = mixture.documents()
    assert "_lane" in get_physical_plan(salted) and "_lane" not in get_physical_plan(
        unsalted
    )
    assert salted.dtypes == unsalted.dtypes and collect_sorted(
        salted.select(*columns)
    ) == collect_sorted(unsalted.select(*columns))


def test_text_is_not_aggregated_without_duplicate_rows(spark, mix):
    distinct = DataMixture.plan(
        documents(spark, *dict.fromkeys(ROWS)), round_robin_weights([1]), shards=1
    ).documents()
    assert "first(doc" in get_physical_plan(
        mix.documents()
    ) and "first(doc" not in get_physical_plan(distinct)
    assert sum(len(row.text.split()) for row in distinct.collect()) == 900


def test_unlisted_sources_are_excluded_even_when_others_are_exhausted(spark):
    mixture = DataMixture.plan(
        documents(spark, *ROWS),
        fixed_weights({"a": 1, None: 1}),
        max_epochs=1.5,
        shards=1,
    )
    sampled_words = mixture.usage().groupBy("source_size").sum("taken")
    assert collect_sorted(sampled_words) == [(10, 0), (40, 60), (150, 225), (800, 0)]


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    sample_col = sample_multivariate_hypergeometric(
        F.lit([3, 0, 5, 2]).cast("array<long>"), F.lit(4), F.col("id")
    )
    observed_counts = Counter(
        tuple(row[0]) for row in spark.range(6000).select(sample_col).collect()
    )
    probabilities = {
        outcome: np.prod(list(map(comb, (3, 0, 5, 2), outcome))) / comb(10, 4)
        for outcome in observed_counts
    }
    assert sum(probabilities.values()) == pytest.approx(1)
    assert {
        outcome: count / 6000 for outcome, count in observed_counts.items()
    } == pytest.approx(probabilities, abs=0.02)


def test_samples_from_large_population_have_expected_mean_and_std(spark):
    successes, population, draws = (
        F.lit(count).cast("long") for count in (4000, 10_000, 5000)
    )
    samples = np.array(
        spark.range(400)
        .select(sample_hypergeometric(successes, population, draws, F.col("id")))
        .collect()
    )
    assert (samples.mean(), samples.std()) == pytest.approx((2000, 24.5), abs=4)


def test_allocation_splits_quotas_into_contiguous_ranges_and_balanced_shards(spark):
    quotas = [5000, 0, 7, 1234]
    allocations = allocate_blocks_to_shards(
        create_df(spark, "source_index int, quota bigint", *enumerate(quotas)),
        300,
        seed=1,
    ).collect()
    for source, quota in enumerate(quotas):
        ranges = sorted(
            (row.shard, row.first_draw, row.blocks)
            for row in allocations
            if row.source_index == source
        )
        assert [
            draw for _, first, blocks in ranges for draw in range(first, first + blocks)
        ] == list(range(quota))
    assert set(
        np.bincount(
            [row.shard for row in allocations], [row.blocks for row in allocations]
        )
    ) == {20, 21}


def test_allocation_of_many_small_sources_has_one_row_per_block(spark):
    quotas = spark.range(30_000).selectExpr(
        "int(id) AS source_index", "id % 2 AS quota"
    )
    allocations = allocate_blocks_to_shards(quotas, 100, seed=2).collect()
    assert sorted(row.source_index for row in allocations) == list(range(1, 30_000, 2))
    assert Counter(row.shard for row in allocations) == dict.fromkeys(range(100), 150)
    assert (
        abs(
            np.corrcoef(
                [(row.shard, row.source_index) for row in allocations], rowvar=False
            )[0, 1]
        )
        < 0.05
    )
