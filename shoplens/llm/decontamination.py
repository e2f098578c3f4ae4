"""Detect benchmark contamination in training documents using Wu-Manber search for word n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.execution import broadcast_model, materialize
from shoplens.llm.frames import (
    attach,
    quoted_col,
    apply_text_udf,
    get_unique_column_name,
    sanitize_text,
)
from shoplens.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    list_array,
    ranges,
    struct_array,
)
from shoplens.llm.wu_manber import PatternIndex

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
# In each Python worker, an index uses about 15x the size of its items in memory.
INDEX_BYTES = 2**23
ITEM_OVERHEAD_BYTES = 32

_SEARCH_RESULT_SCHEMA = (
    "n_words long, spans array<struct<start: long, end: long>>, items array<string>"
)


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    output: str = "overlap",
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add a struct column describing each document's overlap with the items in `benchmark`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is an n-gram of
    `window_words` words from an item, or the entire item if it is shorter. The struct contains:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a matching window;
    - `spans`: the matched ranges, as word offsets from `start` (inclusive) to `end` (exclusive);
    - `items`: the distinct ids of the matched items, as sorted strings;
    - `contaminated`: true if there is a match and at least `min_hit_percent` percent of the words are matched.

    Texts that are null or have no words never match. Items with a null id still match but are omitted from `items`.

    The benchmark is broadcast in partitions of about `index_bytes`. A single partition needs no shuffle; each
    additional one requires another scan of the documents, from which only the hits are stored.
    """
    first_partition, *other_partitions = _partition_benchmark(
        benchmark, item_id_col, item_text_col, index_bytes
    )
    result_col = get_unique_column_name(docs, "_found")
    extra_hits_col = get_unique_column_name(docs, "_found_elsewhere")
    result = F.col(result_col)
    extra_hits = F.col(extra_hits_col)
    spans, items = result["spans"], result["items"]
    annotated_df = docs.withColumn(
        result_col, _search_benchmark_items(first_partition, window_words, text_col)
    )
    if other_partitions:
        digest = F.sha2(sanitize_text(text_col), 256)
        texts_df = docs.select(
            digest.alias("digest"), quoted_col(text_col).alias("text")
        )
        hits_df = reduce(
            DataFrame.union,
            [
                _find_hits(texts_df, partition, window_words)
                for partition in other_partitions
            ],
        )
        agg_exprs = [
            F.flatten(F.collect_set(name)).alias(name) for name in ("spans", "items")
        ]
        annotated_df = attach(
            annotated_df,
            digest,
            hits_df.groupBy("digest").agg(F.struct(*agg_exprs)),
            extra_hits_col,
        )
        spans = _merge_spans(
            F.concat(spans, F.coalesce(extra_hits["spans"], F.array()))
        )
        items = F.array_union(items, F.coalesce(extra_hits["items"], F.array()))

    n_hit = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    overlap = F.struct(
        result["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        F.sort_array(items).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * result["n_words"])).alias(
            "contaminated"
        ),
    )
    return annotated_df.withColumn(output, overlap).drop(result_col, extra_hits_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop contaminated rows and return the rest unchanged. `options` are passed to `find_benchmark_overlap`."""
    overlap_col = get_unique_column_name(docs, "overlap")
    annotated_df = find_benchmark_overlap(
        docs, benchmark, output=overlap_col, **options
    )
    return annotated_df.where(~F.col(overlap_col)["contaminated"]).drop(overlap_col)


@dataclass(frozen=True)
class WindowIndex:
    """Index of distinct benchmark windows, with one pattern index per length so short windows don't slow the rest.

    A window is identified by the word offset of its first occurrence. `windows` (sorted) and `holders` are parallel
    arrays forming an inverted index: each entry pairs a window with the position in `ids` of an item containing it.
    """

    patterns: list[PatternIndex]
    windows: np.ndarray
    holders: np.ndarray
    ids: pa.Array

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array, window_words: int) -> WindowIndex:
        """Build an index from benchmark item ids and texts."""
        words = TokenizedTexts.of(texts, ALPHANUMERIC_TABLE)
        hashes = words.hashes()
        word_counts = words.counts()
        window_lengths = np.minimum(word_counts, window_words)
        token_ids = (
            words.spelled(np.arange(len(hashes))).dictionary_encode().indices.to_numpy()
        )
        patterns, postings = [], [np.zeros(0, np.int64)]
        for length in np.unique(window_lengths[window_lengths > 0]).tolist():
            item_indices = np.flatnonzero(window_lengths == length)
            windows_per_item = word_counts[item_indices] - length + 1
            starts = _find_first_occurrences(
                token_ids, ranges(words.bounds[item_indices], windows_per_item), length
            )
            patterns.append(PatternIndex.of(words, hashes, np.unique(starts), length))
            postings.append(
                starts * len(ids) + np.repeat(item_indices, windows_per_item)
            )
        return cls(
            patterns,
            *np.divmod(np.unique(np.concatenate(postings)), max(len(ids), 1)),
            ids,
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched spans and matched item ids for each text."""
        words = TokenizedTexts.of(texts, ALPHANUMERIC_TABLE)
        hashes, rows = words.hashes(), words.rows()
        # Pad each text with one slot so matches in adjacent texts don't merge into a single span.
        hit_mask = np.zeros(len(hashes) + len(texts), bool)
        windows_by_row: dict[int, set[int]] = {}
        for pattern_index in self.patterns:
            positions, windows = pattern_index.search(words, hashes)
            hit_mask[
                (positions + rows[positions])[:, None] + np.arange(pattern_index.length)
            ] = True
            for row, window in zip(
                rows[positions].tolist(), windows.tolist(), strict=True
            ):
                windows_by_row.setdefault(row, set()).add(window)

        starts, ends = np.flatnonzero(np.diff(hit_mask, prepend=False)).reshape(-1, 2).T
        text_offsets = words.bounds + np.arange(len(words.bounds))
        spans_per_text = np.diff(np.searchsorted(starts, text_offsets))
        base_offsets = np.repeat(text_offsets[:-1], spans_per_text)
        item_ids = [
            self._ids_of(windows_by_row[row]) if row in windows_by_row else []
            for row in range(len(texts))
        ]
        return struct_array(
            n_words=words.counts(),
            spans=list_array(
                spans_per_text,
                struct_array(start=starts - base_offsets, end=ends - base_offsets),
            ),
            items=pa.array(item_ids, pa.list_(pa.string())),
        )

    def _ids_of(self, windows: set[int]) -> list[str]:
        starts, ends = (
            np.searchsorted(self.windows, list(windows), side)
            for side in ("left", "right")
        )
        return (
            pc.unique(
                self.ids.take(np.unique(self.holders[ranges(starts, ends - starts)]))
            )
            .drop_null()
            .to_pylist()
        )


def _find_first_occurrences(
    token_ids: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Map each window to the start offset of the first window with identical tokens."""
    windows = np.lib.stride_tricks.sliding_window_view(token_ids, length)[starts]
    window_bytes = windows.view(f"V{windows.itemsize * length}").ravel()
    _, first_indices, inverse = np.unique(
        window_bytes, return_index=True, return_inverse=True
    )
    return starts[first_indices[inverse]]


def _partition_benchmark(
    benchmark: DataFrame, id_col: str, text_col: str, index_bytes: int
) -> list[DataFrame]:
    """Deduplicate the benchmark items and hash-partition them into DataFrames of about `index_bytes` each."""
    items_df = benchmark.select(
        quoted_col(id_col).cast("string").alias("id"),
        sanitize_text(text_col).alias("text"),
    ).distinct()
    total_bytes = (
        items_df.agg(
            F.sum(F.octet_length(F.concat_ws("", "id", "text")) + ITEM_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    num_partitions = total_bytes // index_bytes + 1
    return [
        items_df.where(F.pmod(F.xxhash64("id", "text"), F.lit(num_partitions)) == i)
        for i in range(num_partitions)
    ]


def _search_benchmark_items(
    items_df: DataFrame, window_words: int, text_col: str
) -> Column:
    ids, texts = (column.combine_chunks() for column in items_df.toArrow().columns)
    load_index = broadcast_model(WindowIndex.of(ids, texts, window_words))
    return apply_text_udf(
        lambda chunk: load_index().search(chunk), _SEARCH_RESULT_SCHEMA, text_col
    )


def _find_hits(
    texts_df: DataFrame, items_df: DataFrame, window_words: int
) -> DataFrame:
    # Filter inside an array rather than with `where`, which would make Spark evaluate the search UDF twice.
    hits = F.filter(F.array("found"), lambda result: F.size(result["spans"]) > 0)
    annotated_df = texts_df.withColumn(
        "found", _search_benchmark_items(items_df, window_words, "text")
    )
    return materialize(annotated_df.select("digest", F.inline(hits)))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        extended_span = last_span.withField(
            "end", F.greatest(last_span["end"], span["end"])
        )
        merged = F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(extended_span))
        return F.when(span["start"] <= last_span["end"], merged).otherwise(
            F.concat(acc, F.array(span))
        )

    return F.aggregate(
        F.sort_array(spans),
        F.array().cast("array<struct<start: long, end: long>>"),
        merge_span,
    )
