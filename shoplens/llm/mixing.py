"""Mix data sources to target weights using only DataFrame functions.

Each source's documents are sorted in a seeded random order, and the sequence is repeated until it reaches the
source's target word count. The sequence is then split into blocks; the block count is the source's quota. A
hypergeometric splitting tree determines how many blocks each shard gets from each source. The shard takes them from
a permutation of the source's blocks and shuffles its documents. A document belongs to the block it starts in, so
documents are never split across shards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.execution import ResultTooLarge, materialize
from shoplens.llm.frames import quoted_col
from shoplens.llm.hypergeometric import allocate_blocks_to_shards
from shoplens.operators.joins import Dimension
from shoplens.operators.ranks import with_cumulative_counts

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

BLOCK_WORDS = 2**12
SHARD_WORDS = 2**24
MIN_SHARDS = 64
REPEATS_PER_BUCKET = 10_000
# Bounded because the source table is broadcast and the root of the splitting tree holds one count per source.
MAX_SOURCES = 100_000
# A prime larger than any quota is coprime with it, so multiplying by it modulo the quota permutes the blocks.
_STRIDE = 2**61 - 1


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up weights by source name. Unlisted sources get weight 0 and are excluded from the mixture."""
    cases = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(0.0))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, sorted in code point order with nulls last."""
    return F.lit([float(weight) for weight in weights])[
        F.col("source_index") % len(weights)
    ]


@dataclass(frozen=True)
class DataMixture:
    """A data mixture plan. Planning scans the text once to count words and never shuffles it.

    `sources` holds each source's `source_size`, `weight`, `target` and `quota`. `placements` has one row per use
    of a document, with its zero-based `epoch`, the number of `words` used and the `shard`.
    """

    docs: DataFrame
    sources: DataFrame
    lined_up: DataFrame
    placements: DataFrame
    id_col: str
    text_col: str

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weight: Column,
        share: float = 1.0,
        max_epochs: float = 3.0,
        shards: int | None = None,
        block_words: int = BLOCK_WORDS,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
    ) -> DataMixture:
        """Plan a mixture of `share` times the corpus word count.

        `weight` is an expression over `source`, `source_index` and `source_size`. Each target is capped at
        `max_epochs` times the source's size, and the excess is redistributed by weight to sources below their cap.
        Each source meets its target word count exactly, which may require truncating one of its documents.

        Null is treated as a regular source. Duplicate rows are separate documents, ids may be null, and documents
        without words are never used. The plan depends on the rows and `seed`, not on partitioning or row order.
        """
        if (
            share < 0
            or max_epochs <= 0
            or block_words < 1
            or (shards is not None and shards < 1)
        ):
            raise ValueError(
                "The share must not be negative; epochs, block size and shards must be positive."
            )
        word_count = F.coalesce(
            F.regexp_count(quoted_col(text_col), F.lit(WORD_PATTERN)), F.lit(0)
        ).cast("long")
        columns = (
            _row_key(docs, id_col, text_col).alias("key"),
            quoted_col(source_col).alias("source"),
            word_count.alias("n"),
        )
        doc_sizes = materialize(
            docs.select(*columns, F.monotonically_increasing_id().alias("serial"))
        )
        sources = _with_targets(
            _build_source_table(doc_sizes, weight), share, max_epochs
        )
        sources = materialize(
            sources.withColumn(
                "quota", F.expr(f"(goal + {block_words - 1}) DIV {block_words}")
            )
        )
        if shards is None:
            shards = max(
                MIN_SHARDS,
                ceil((sources.agg(F.sum("goal")).first()[0] or 0) / SHARD_WORDS),
            )

        enriched = doc_sizes.join(
            F.broadcast(sources.withColumnRenamed("source", "name")),
            F.expr("source <=> name"),
        )
        # `serial` only breaks ties between interchangeable rows, which lets the sort spread them across tasks.
        sort_key = F.struct(F.xxhash64(F.lit(seed), "key").alias("lot"), "serial")
        with_sort_key = enriched.withColumn("value", sort_key).drop(
            "source", "name", "weight", "serial"
        )
        doc_offsets = materialize(
            with_cumulative_counts(with_sort_key, ["source_index"])
        )
        allocations = materialize(allocate_blocks_to_shards(sources, shards, seed))
        allocations = allocations.selectExpr(
            "shard",
            "source_index",
            "explode(sequence(first_draw, first_draw + blocks - 1)) draw",
        )
        placements = _explode_epochs(doc_offsets, block_words, seed).join(
            allocations.hint("merge"), ["source_index", "draw"]
        )
        return cls(docs, sources, doc_offsets, placements, id_col, text_col)

    def usage(self) -> DataFrame:
        """Return each input row's id, `size`, `source_size`, source `target` and number of words used (`taken`)."""
        join_keys = ["source_index", "below", "n"]
        words_used = self.placements.groupBy(*join_keys).agg(
            F.sum("words").alias("taken")
        )
        return self.lined_up.join(words_used, join_keys, "left").select(
            F.col("key.id").alias(self.id_col),
            F.col("n").alias("size"),
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def documents(self, repeats_per_lane: int = REPEATS_PER_BUCKET) -> DataFrame:
        """Return the mixture: the input columns plus `shard`, zero-based `position` in it, `epoch` and `n_words`.

        The four added columns replace input columns of the same name. Each shard is sorted within one partition.
        Rows that occur more than `repeats_per_lane` times in the input are salted across multiple tasks.
        """
        placed_docs = self._placed_documents(repeats_per_lane)
        shard_window = Window.partitionBy("shard").orderBy(
            F.xxhash64("lot", "start"), "source_index", "start"
        )
        text = F.col("doc")[self.text_col]
        truncated_text = F.array_join(
            F.slice(F.split(text, WORD_END_PATTERN), 1, F.col("words").cast("int")), ""
        )
        added_cols = {
            "shard": F.col("shard"),
            "position": F.row_number().over(shard_window) - 1,
            "epoch": F.col("epoch"),
            "n_words": F.col("words"),
        }
        input_cols = {
            name: F.col("doc")[name]
            for name in self.docs.columns
            if name.lower() not in added_cols
        }
        input_cols[self.text_col] = F.when(
            F.col("words") < F.col("n"), truncated_text
        ).otherwise(text)
        return placed_docs.select(
            *(value.alias(name) for name, value in (input_cols | added_cols).items())
        )

    def _placed_documents(self, repeats_per_lane: int) -> DataFrame:
        """Join each placement to its `doc`. Deduplication sorts all text, so it runs only if there are duplicates."""
        key_and_doc = F.struct(
            _row_key(self.docs, self.id_col, self.text_col).alias("key"),
            F.struct("*").alias("doc"),
        )
        # With a plain projection, Spark would infer a constraint on the key for every subset of the columns.
        keyed_docs = self.docs.select(F.inline(F.array(key_and_doc)))
        max_repeats = (
            self.lined_up.groupBy("key").count().agg(F.max("count")).first()[0] or 0
        )
        distinct_docs = (
            keyed_docs.dropDuplicates(["key"]) if max_repeats > 1 else keyed_docs
        )
        if max_repeats <= repeats_per_lane:
            return distinct_docs.join(self.placements, "key")
        doc_dimension = Dimension(distinct_docs, ["key"], is_small=False)
        return doc_dimension.attach(
            self.placements, demand=self.lined_up, rows_per_lane=repeats_per_lane
        )


def _row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Build a key from the id and a full-row hash. Serializing to JSON supports unhashable types such as maps."""
    other_cols_json = F.to_json(
        F.struct(*(quoted_col(name) for name in docs.columns if name != text_col))
    )
    return F.struct(
        quoted_col(id_col).alias("id"),
        F.xxhash64(quoted_col(text_col), other_cols_json).alias("row_hash"),
    )


def _build_source_table(doc_sizes: DataFrame, weight: Column) -> DataFrame:
    source_sizes = materialize(
        doc_sizes.groupBy("source").agg(F.sum("n").alias("source_size"))
    )
    if source_sizes.count() > MAX_SOURCES:
        raise ResultTooLarge(f"Expected at most {MAX_SOURCES:,} sources.")
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return source_sizes.withColumn("source_index", source_index).withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add `target`, computed by water-filling as min(cap, weight * level), and `goal`, the target in whole words.

    Sources reach their caps in order of cap / weight. Each source yields a candidate level by assuming that all
    preceding sources are capped, and the true level is the maximum of these candidates.
    """
    cap = F.col("source_size") * float(max_epochs)
    cap_window = Window.orderBy(
        F.try_divide(cap, F.col("weight")).asc_nulls_last(), "source_index"
    )
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = F.coalesce(
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    remaining_weight = F.sum("weight").over(
        cap_window.rowsBetween(0, Window.unboundedFollowing)
    )
    levels = sources.withColumn(
        "level",
        F.try_divide(
            share * F.sum("source_size").over(full_window) - capped_words,
            remaining_weight,
        ),
    )
    target = F.least(
        cap, F.coalesce(F.col("weight") * F.max("level").over(full_window), F.lit(0.0))
    )
    rounded_target = F.least(F.round("target").cast("long"), F.floor(cap))
    return (
        levels.withColumn("target", target)
        .withColumn("goal", rounded_target)
        .drop("level")
    )


def _explode_epochs(doc_offsets: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return a row per document and epoch starting before the source's `goal`, with the permuted block as `draw`."""
    epochs = F.expr("explode(sequence(0, int((goal - 1 - below) DIV source_size)))")
    doc_epochs = doc_offsets.where("n > 0 AND below < goal").withColumn("epoch", epochs)
    permutation_expr = f"CAST(start DIV {block_words} AS DECIMAL(15)) * ({_STRIDE} % quota) + xxhash64({seed}, source_index)"
    return doc_epochs.withColumn(
        "start", F.expr("epoch * source_size + below")
    ).selectExpr(
        "key",
        "source_index",
        "value.lot",
        "below",
        "n",
        "epoch",
        "start",
        "least(n, goal - start) AS words",
        f"bigint(pmod({permutation_expr}, quota)) AS draw",
    )
