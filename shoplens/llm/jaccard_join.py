"""Near-duplicate detection using an exact prefix-tree similarity join on word n-gram sets.

1. Collapse documents with identical sets into one node, so exact duplicates add no further cost.
2. Filter out nodes that have too many unique shingles to be similar to any other node.
3. Sort the shingles of the remaining sets in one global order, rarest first.
4. Assign each set to candidate buckets (the `meeting` column) by its prefix shingles, since similar sets must share
   one. Shingles with the same representative set share a bucket, so each set is shuffled a few times rather than
   once per shingle.
5. Split buckets into blocks of bounded size. A task indexes one block in a trie, probes it with another, and
   returns a spanning forest of the links instead of all matching pairs.
6. Compute the connected components of the forests to get the duplicate groups.

Shingles are compared by hash: 64 bits for counting and 57 bits for set comparison. Everything else is exact.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from hashlib import blake2b
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.execution import materialize, get_shuffle_partitions
from shoplens.llm.components import connected_components
from shoplens.llm.frames import (
    attach,
    materialize_and_broadcast_if_small,
    quoted_col,
    apply_text_udf,
    get_unique_column_name,
    with_group_aggregates,
)
from shoplens.llm.prefix_tree import SetBlock, find_similar_sets
from shoplens.llm.words import (
    CASE_FOLDED_TABLE,
    TokenizedTexts,
    list_array,
    find_run_starts,
    struct_array,
    hash_windows,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.75

# Fraction of the overlap required for a link that the candidate filter checks for.
SCREENING_OVERLAP = 1 / 8
# A set costs its shingle count plus BASE_SET_COST, which limits a block to about 1,000 sets or 500,000 shingles.
MAX_BLOCK_COST = 2**19
BASE_SET_COST = 2**9
# For buckets with up to this many blocks, comparing all block pairs is cheaper than a second pass.
MAX_SMALL_BUCKET_BLOCKS = 4

_TILE_KEYS = ("meeting", "stored_block", "probing_block")


def find_near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = False,
    block_load: int = MAX_BLOCK_COST,
) -> DataFrame:
    """Return each row's id, `n_shingles` and `component_id`, the smallest id in its connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct n-grams of
    `shingle_words` words, or a single shingle of all its words if it is shorter. Two documents are linked if the
    Jaccard similarity of their sets is at least `threshold`. Texts without words are never linked.

    Every row is treated as a separate document, even if its id is duplicated or null. `component_id` is null
    only if all ids in the group are null.

    `count_links` adds `n_links`, the number of other rows each row is linked to. This requires a comparison for
    every link, whereas grouping alone can skip sets that are already known to be connected.
    """
    rows = _assign_duplicate_groups(
        _select_keyed_texts(docs, id_col, text_col),
        shingle_words,
        threshold,
        count_links,
        block_load,
    )
    component_id = F.coalesce("group.first.id", "key.id").alias("component_id")
    link_cols = (
        [F.coalesce("group.links", F.lit(0)).alias("n_links")] if count_links else []
    )
    return rows.select(
        F.col("key.id").alias(id_col),
        F.col("size").alias("n_shingles"),
        component_id,
        *link_cols,
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group from `find_near_duplicate_groups`.

    Ties are broken by text hash, then arbitrarily. All columns are preserved, and texts without words are all kept.
    """
    rows = _assign_duplicate_groups(
        _select_keyed_texts(docs, id_col, text_col),
        shingle_words,
        threshold,
        False,
        MAX_BLOCK_COST,
    )
    tie_counts = (
        rows.where("group IS NOT NULL")
        .groupBy("key")
        .agg(F.count_if(F.col("key") == F.col("group.first")))
    )
    key_col = get_unique_column_name(docs, "key")
    tie_count_col = get_unique_column_name(docs, "tied_for_first")
    annotated = attach(docs, _row_key(id_col, text_col), tie_counts, tie_count_col)
    deduplicated_ties = (
        annotated.where(F.col(tie_count_col) > 1)
        .withColumn(key_col, _row_key(id_col, text_col))
        .dropDuplicates([key_col])
    )
    return (
        annotated.where(F.coalesce(tie_count_col, F.lit(1)) == 1)
        .union(deduplicated_ties.drop(key_col))
        .drop(tie_count_col)
    )


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a sortable row key from the id and text hash, to distinguish rows with duplicate or null ids."""
    fields = {
        "no_id": quoted_col(id_col).isNull(),
        "id": quoted_col(id_col),
        "text_hash": F.xxhash64(quoted_col(text_col)),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        _row_key(id_col, text_col).alias("key"), quoted_col(text_col).alias("text")
    )


def _assign_duplicate_groups(
    texts: DataFrame,
    shingle_words: int,
    min_similarity: float,
    count_links: bool,
    block_load: int,
) -> DataFrame:
    """Return each row's `key`, `size` and, if linked, a `group` with the group's `first` key and the row's `links`."""
    if not 0 < min_similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs at least one word."
        )
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    rows = materialize(
        _compute_shingles(texts, shingle_words, kept=lambda size: 0).drop("shingles")
    )
    nodes = materialize(
        rows.where("size > 0")
        .groupBy("digest", "size")
        .agg(F.count("*").alias("copies"), F.min("key").alias("first"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    candidates = materialize(
        _filter_candidate_nodes(texts, nodes, shingle_words, threshold),
        release_shuffles=True,
    )
    sets = materialize(
        _rank_shingles_by_frequency(texts, candidates, shingle_words, threshold),
        release_shuffles=True,
    )
    members = materialize(
        _assign_candidate_buckets(sets, threshold), release_shuffles=True
    )

    def compare_members(bucket_members: DataFrame) -> DataFrame:
        return _compare_blocks(bucket_members, sets, threshold, block_load)

    if count_links:
        forests = materialize(
            compare_members(members.withColumn("is_open", F.lit(True)))
        )
        roots = connected_components(forests.select("node", "root"))
        linked = (
            forests.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(roots, "node", "left")
        )
    else:
        roots = _find_components(members, compare_members, block_load)
        linked = roots.union(roots.select("root", "root").distinct()).withColumn(
            "links", F.lit(None).cast("long")
        )
    linked = linked.withColumn("root", F.coalesce("root", "node"))
    grouped = nodes.join(linked, "node", "left").where("copies > 1 OR root IS NOT NULL")
    grouped = with_group_aggregates(
        grouped.withColumn("root", F.coalesce("root", "node")),
        "root",
        F.min("first").alias("least"),
    )
    groups = grouped.selectExpr(
        "digest", "struct(least AS first, coalesce(links, 0) + copies - 1 AS links)"
    )
    return attach(rows, F.col("digest"), groups, "group")


def _compute_shingles(
    texts: DataFrame, shingle_words: int, kept: Callable[[int], int]
) -> DataFrame:
    """Return each row's `key`, set `size`, 128-bit set `digest` and the `kept(size)` smallest hashed `shingles`."""

    def shingle_chunk(chunk: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(chunk, CASE_FOLDED_TABLE)
        word_hashes = words.hashes()
        shingle_hashes = hash_windows(word_hashes, shingle_words)
        sets = []
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start >= shingle_words:
                sorted_hashes = np.sort(
                    shingle_hashes[start : stop - shingle_words + 1]
                )
                sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
            else:
                sets.append(hash_windows(word_hashes[start:stop], max(stop - start, 1)))
        prefixes = [shingles[: kept(len(shingles))] for shingles in sets]
        return struct_array(
            size=[len(shingles) for shingles in sets],
            digest=[
                blake2b(shingles.tobytes(), digest_size=16).digest()
                for shingles in sets
            ],
            shingles=list_array(
                [len(prefix) for prefix in prefixes],
                np.concatenate(prefixes).view(np.int64),
            ),
        )

    shingle_set = apply_text_udf(
        shingle_chunk,
        "struct<size: long, digest: binary, shingles: array<long>>",
        "text",
    )
    return texts.select("key", shingle_set.alias("set")).select("key", "set.*")


def _filter_candidate_nodes(
    texts: DataFrame, nodes: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return the nodes that could link to another node, using a prefix filter on each set in hash order.

    A linked set can have at most `size - ceil(threshold * size)` unmatched shingles. Each prefix exceeds this limit
    by a fixed fraction of the required overlap, so the prefixes of similar sets share at least that many shingles.
    A set therefore has no match if the number of shingles found only in its prefix exceeds the limit.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def prefix_length(size: int) -> int:
        max_unmatched = size * (denominator - numerator) // denominator
        return max_unmatched + ceil(SCREENING_OVERLAP * (size - max_unmatched))

    digest_hash = F.xxhash64("digest").alias("tag")
    prefixes = _compute_shingles(texts, shingle_words, prefix_length).select(
        digest_hash, "shingles"
    )
    # A plain explode would add a filter on the array, causing Spark to shingle every text twice.
    by_shingle = prefixes.select(
        "tag", F.explode_outer("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("tag").alias("tag"), F.max("tag").alias("last")
    ).where("tag = last")
    node_counts = nodes.select("*", digest_hash).join(
        unique_shingles.groupBy("tag").agg(F.count("shingle").alias("own")),
        "tag",
        "left",
    )
    # A hash collision on `tag` merges the counts of different sets, so they cannot be used to rule out a match.
    has_collision = F.count("*").over(Window.partitionBy("tag")) > 1
    may_link = F.coalesce("own", F.lit(0)) * denominator <= F.col("size") * (
        denominator - numerator
    )
    return (
        node_counts.withColumn("passes", has_collision | may_link)
        .where("passes")
        .select(*nodes.columns)
    )


def _rank_shingles_by_frequency(
    texts: DataFrame, nodes: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each node's `size`, `copies` and the ascending `ranks` of the shingles it shares with other nodes.

    A rank packs floor(log2) of the shingle's frequency into the high bits, followed by the leading bits of its hash.
    Nodes with too few shared shingles to form a link are dropped.
    """
    node_texts = texts.join(
        materialize_and_broadcast_if_small(nodes.selectExpr("first AS key", "node")),
        "key",
    ).selectExpr("node AS key", "text")
    # Both the aggregation and the join read the sets, but recomputing them is cheaper than materializing them.
    postings = _compute_shingles(
        node_texts, shingle_words, kept=lambda size: size
    ).select("key", F.explode_outer("shingles"))
    postings = postings.toDF("node", "shingle")
    shared_postings = with_group_aggregates(
        postings, "shingle", F.count("*").alias("holders"), having="holders > 1"
    )
    rank = F.expr(
        "shiftleft(floor(log2(holders)), 57) | shiftrightunsigned(shingle, 7)"
    )
    ranked = shared_postings.groupBy("node").agg(
        F.sort_array(F.collect_set(rank)).alias("ranks")
    )
    has_min_overlap = (
        F.size("ranks").cast("long") * threshold.denominator
        >= F.col("size") * threshold.numerator
    )
    return ranked.join(nodes.select("node", "size", "copies"), "node").where(
        has_min_overlap
    )


def _assign_candidate_buckets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return, per bucket (`meeting`) and `node`, the set's cost (`load`) and its ranks in that bucket (`owned`).

    Applies a positional filter: two sets cannot overlap by more than either suffix from their first common shingle.
    """
    numerator, denominator = threshold.as_integer_ratio()
    # The representative is the set with the lowest fraction of unique shingles, as it covers most of its cluster's.
    priority_expr = "shiftleft(1023 * (size - size(ranks)) DIV size, 52) | shiftrightunsigned(xxhash64(node), 12)"
    prefix_expr = f"slice(ranks, 1, int(greatest(size(ranks) - (size * {numerator} - 1) DIV {denominator}, 0)))"
    prefixes = sets.selectExpr(
        "node",
        "size",
        "size(ranks) AS shared",
        f"{priority_expr} AS lead",
        f"{prefix_expr} AS prefix",
    )
    postings = prefixes.selectExpr(
        "node", "size", "shared", "lead", "posexplode(prefix) AS (place, rank)"
    )
    aggregates = (
        F.min("lead").alias("meeting"),
        F.min("size").alias("smallest"),
        F.count("*").alias("holders"),
    )
    return (
        with_group_aggregates(postings, "rank", *aggregates, having="holders > 1")
        .where(
            f"{numerator + denominator} * bigint(shared - place) >= {numerator} * (size + smallest)"
        )
        .groupBy("meeting", "node", (F.col("shared") + BASE_SET_COST).alias("load"))
        .agg(F.collect_list("rank").alias("owned"))
    )


def _find_components(
    members: DataFrame, compare: Callable[[DataFrame], DataFrame], block_load: int
) -> DataFrame:
    """Find connected components while avoiding all-pairs comparison within large near-duplicate clusters.

    Small buckets are fully compared in one pass. In a large bucket, a one-block sample is first compared with all
    members. A second pass does the same for only the sets outside the largest component found so far.
    """
    members = materialize(
        with_group_aggregates(
            members, "meeting", F.ceil(F.sum("load") / block_load).alias("blocks")
        )
    )
    is_large_bucket = F.col("blocks") > MAX_SMALL_BUCKET_BLOCKS
    is_sampled = F.pmod(F.xxhash64("node", "meeting"), F.col("blocks")) == 0
    roots = connected_components(
        compare(members.withColumn("is_open", ~is_large_bucket | is_sampled)).select(
            "node", "root"
        )
    )
    large_buckets = members.where(is_large_bucket)
    if large_buckets.count() == 0:
        return roots
    labeled_members = materialize(
        large_buckets.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    component_sizes = labeled_members.groupBy("meeting", "root").count()
    largest_components = component_sizes.groupBy("meeting").agg(
        F.max(F.struct("count", "root"))["root"]
    )
    second_pass_members = attach(
        labeled_members, F.col("meeting"), largest_components, "largest"
    ).withColumn("is_open", F.expr("root != largest"))
    return connected_components(
        roots.union(compare(second_pass_members).select("node", "root"))
    )


def _compare_blocks(
    members: DataFrame, sets: DataFrame, threshold: Fraction, block_load: int
) -> DataFrame:
    """Compare each member flagged `is_open` with all other members of its bucket.

    Returns one row per block pair (tile) and linked `node`, with a `root` it is connected to and its `links` count.
    """
    cost_exprs = {
        "open_blocks": "if(is_open, load, 0)",
        "closed_blocks": "if(is_open, 0, load)",
    }
    block_counts = [
        F.expr(f"ceil(sum({cost}) / {block_load}) AS {name}")
        for name, cost in cost_exprs.items()
    ]
    block_expr = "if(is_open, pmod(xxhash64(node), open_blocks), open_blocks + pmod(xxhash64(node), closed_blocks))"
    paired_blocks_expr = "sequence(0L, open_blocks + if(is_open, closed_blocks, 0) - 1)"
    tiles = (
        with_group_aggregates(
            members, "meeting", *block_counts, having="open_blocks > 0"
        )
        .join(sets, "node")
        .selectExpr(
            *sets.columns,
            "meeting",
            "owned",
            f"{block_expr} AS block",
            f"explode({paired_blocks_expr}) AS partner",
        )
        .selectExpr(
            "*",
            "least(block, partner) AS stored_block",
            "greatest(block, partner) AS probing_block",
        )
    )

    def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest_rows: list[tuple[int, int, int]] = []
        for _, tile in groupby(_rows_of(batches), itemgetter(*_TILE_KEYS)):
            forest_rows += _build_spanning_forest(list(tile), threshold)
            if len(forest_rows) >= 10_000:
                yield _forest_to_record_batch(forest_rows)
                forest_rows = []
        yield _forest_to_record_batch(forest_rows)

    partitioned_tiles = tiles.repartition(
        get_shuffle_partitions(sets.sparkSession), *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS, "block")
    return partitioned_tiles.mapInArrow(join_tiles, "node long, root long, links long")


def _rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        names, columns = batch.schema.names, [
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        ]
        yield from (
            dict(zip(names, row, strict=True)) for row in zip(*columns, strict=True)
        )


def _forest_to_record_batch(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(rows, np.int64).reshape(-1, 3).T), names=["node", "root", "links"]
    )


def _build_spanning_forest(
    tile: list[dict], threshold: Fraction
) -> list[tuple[int, int, int]]:
    """Join a block pair into (node, root, links) rows. Build-side rows come first; self-join rows appear once."""
    nodes, sizes, copies = (
        np.array([row[name] for row in tile]) for name in ("node", "size", "copies")
    )
    sets = [row["ranks"] for row in tile]
    build_end = sum(row["block"] == row["stored_block"] for row in tile)
    probe_start = sum(row["block"] != row["probing_block"] for row in tile)
    if len(tile) < 2 or build_end == 0 or probe_start == len(tile):
        return []
    blocks = SetBlock(sets[:build_end], sizes[:build_end]), SetBlock(
        sets[probe_start:], sizes[probe_start:]
    )
    roots = nodes.copy()
    link_counts = np.zeros(len(tile), np.int64)
    for build_index, probe_indices in find_similar_sets(
        *blocks, np.concatenate([row["owned"] for row in tile]), threshold
    ):
        matches = probe_indices[probe_indices + probe_start > build_index] + probe_start
        link_counts[build_index] += copies[matches].sum()
        link_counts[matches] += copies[build_index]
        if (roots[matches] != roots[build_index]).any():
            merged_roots = np.append(roots[matches], roots[build_index])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return [row for row in zip(nodes, roots, link_counts, strict=True) if row[2]]
