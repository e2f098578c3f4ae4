"""Dealing blocks of several sources to shards by a tree of multivariate hypergeometric draws, in SQL functions.

The outcome is distributed as if all blocks had been shuffled and cut into equal shards, but no block is touched:
only counts are split.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.frames import uniform

# Outcomes further from the mean than this many times (1 + its root) are too rare for a 52-bit draw.
MAX_STD_DEVIATIONS = 12
# After this many levels the nodes are dealt out again, to more tasks the more shards there are.
LEVELS_PER_STAGE = 6

_HALF_WIDTHS = [2**power for power in reversed(range(30))]


def sample_hypergeometric(
    marked: Column, population: Column, draws: Column, key: Column
) -> Column:
    """How many of `marked` items are among `draws` taken from `population` without replacement; `key` seeds it.

    One walk over the possible outcomes updates their log-probability by the ratio of neighbours, and keeps the
    outcome that is highest after adding Gumbel noise, which picks each with its probability.
    """
    unmarked = population - marked
    mean = draws * (marked / F.greatest(population, F.lit(1)))
    reach = MAX_STD_DEVIATIONS * (1 + F.sqrt(mean))
    lowest = F.greatest(F.lit(0), draws - unmarked, F.floor(mean - reach))
    highest = F.least(marked, draws, F.ceil(mean + reach))

    def state(log_weight: Column, best: Column, outcome: Column) -> Column:
        return F.struct(
            log_weight.alias("log_weight"), best.alias("best"), outcome.alias("outcome")
        )

    def visit(walk: Column, outcome: Column) -> Column:
        noisy = walk["log_weight"] - F.log(-F.log(uniform(key, outcome)))
        ratio = (
            (marked - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (unmarked - draws + outcome + 1)
        )
        winner = F.when(noisy > walk["best"], outcome).otherwise(walk["outcome"])
        return state(
            walk["log_weight"] + F.log(ratio), F.greatest(noisy, walk["best"]), winner
        )

    start = state(F.lit(0.0), F.lit(float("-inf")), lowest)
    return F.aggregate(
        F.sequence(lowest, highest), start, visit, lambda walk: walk["outcome"]
    )


def sample_multivariate_hypergeometric(
    counts: Column, draws: Column, key: Column
) -> Column:
    """How many items of each kind are among `draws` taken from an urn with the array `counts` of them.

    The draws are shared between two halves of the kinds, then between the halves of these, and so on. Drawing for
    one kind after the other would copy the array of results each time, which is quadratic in the kinds.
    """

    def from_urn(urn: Column) -> Column:
        def held(first: Column, width: Column) -> Column:
            kinds = F.sequence(first, first + width - 1)
            return _array_sum(
                F.transform(kinds, lambda kind: F.coalesce(F.get(urn, kind), F.lit(0)))
            )

        def halve(wanted: Column, first: Column, width: Column) -> Column:
            seed = F.xxhash64(key, first, width)
            halves = F.array(held(first, width), held(first + width, width))
            drawn = _let(
                halves,
                lambda sizes: sample_hypergeometric(
                    sizes[0], sizes[0] + sizes[1], wanted, seed
                ),
            )
            return _let(drawn, lambda got: F.array(got, wanted - got))

        def refine(taken: Column, width: Column) -> Column:
            return F.flatten(
                F.transform(
                    taken, lambda wanted, part: halve(wanted, 2 * part * width, width)
                )
            )

        widths = F.filter(F.lit(_HALF_WIDTHS), lambda width: width < F.size(urn))
        return F.slice(
            F.aggregate(widths, F.array(draws.cast("long")), refine), 1, F.size(urn)
        )

    return _let(counts, from_urn)


def allocate_blocks_to_shards(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split each `source_index`'s `quota` of blocks among `shards`, whose sizes differ by one block at most.

    Returns, per `shard` and `source_index` of which it gets any, its number of `blocks` and the `first_draw` of its
    range; a source's ranges are disjoint and together cover its quota. A node of the tree lists only the sources
    that it has blocks of, so no level holds more entries than there are blocks.
    """
    shares = F.sort_array(
        F.collect_list(
            _allocation_struct(
                F.col("source_index"), F.col("quota"), F.lit(0).cast("long")
            )
        )
    )
    nodes = (
        quotas.where("quota > 0")
        .agg(shares.alias("shares"))
        .selectExpr("0L AS low", f"{shards}L AS high", "*")
    )
    low = F.col("low")
    middle = F.expr("(low + high) DIV 2")
    high = F.col("high")
    blocks = F.col("shares.blocks")
    room = F.call_function("div", _array_sum(blocks) * (middle - low), high - low)
    lower = sample_multivariate_hypergeometric(
        blocks, room, F.xxhash64(F.lit(seed), low, high)
    )

    def child(
        first: Column, end: Column, divide: Callable[[Column, Column], Column]
    ) -> Column:
        own = F.filter(
            F.zip_with("shares", "lower", divide), lambda share: share["blocks"] > 0
        )
        return F.struct(first.alias("low"), end.alias("high"), own.alias("shares"))

    halves = F.array(
        child(
            low,
            middle,
            lambda had, gone: _allocation_struct(
                had.source_index, gone, had.first_draw
            ),
        ),
        child(
            middle,
            high,
            lambda had, gone: _allocation_struct(
                had.source_index, had.blocks - gone, had.first_draw + gone
            ),
        ),
    )
    # A node holds the blocks of the shards `low` up to `high`. Each level replaces it by its two halves.
    for level in range((shards - 1).bit_length()):
        if level and level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                min(2**level, ceil(shards / 2**LEVELS_PER_STAGE)), "low"
            )
        nodes = (
            nodes.withColumn("lower", lower).select(F.inline(halves)).where(low < high)
        )
    return nodes.selectExpr("int(low) AS shard", "inline(shares)")


def _allocation_struct(source: Column, blocks: Column, first_draw: Column) -> Column:
    return F.struct(
        source.alias("source_index"),
        blocks.alias("blocks"),
        first_draw.alias("first_draw"),
    )


def _array_sum(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("long"), lambda total, count: total + count
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` evaluated once, however often and in whatever loop it is used."""
    return F.transform(F.array(value), use)[0]
