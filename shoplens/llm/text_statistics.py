"""Language-agnostic document statistics and the ratio features used by the quality models."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from shoplens.llm.frames import apply_text_udf
from shoplens.llm.words import (
    CASE_SENSITIVE_TABLE,
    ROW_BITS,
    WHITESPACE,
    TokenizedTexts,
    hash_slices,
    concat_utf8,
    find_run_starts,
    struct_array,
    hash_windows,
)

REPEAT_WINDOW = 3
SHORT_WORD_BYTES = 3

# Order matters: each byte is assigned to the first class that contains it.
BYTE_CLASSES = {
    "n_spaces": WHITESPACE,
    "n_continuations": bytes(range(0x80, 0xC0)),
    "n_symbols": b"#*$%&|<>",
    "n_stops": b".,",
    "n_marks": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(BYTE_CLASSES.values())
            if byte in members
        ),
        len(BYTE_CLASSES),
    )
    for byte in range(256)
)

# Feature name -> (numerator, denominator). Unbounded ratios are log-scaled.
SHARE_FEATURES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "stop_share": ("n_stops", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word_repeats", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
}
LOG_RATIO_FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
}
FEATURES = ("length", *LOG_RATIO_FEATURES, *SHARE_FEATURES)


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute per-text counts for a chunk. Words are split on ASCII whitespace and compared case-sensitively."""
    tokens = TokenizedTexts.of(texts, CASE_SENSITIVE_TABLE)
    raw_bytes, offsets = concat_utf8(texts)
    rows = tokens.rows()
    hashes = tokens.hashes()
    num_texts = len(texts)
    class_ids = np.frombuffer(raw_bytes.translate(_CLASS_OF_BYTE), np.uint8)
    counts = {
        name: np.add.reduceat(
            class_ids == class_id, offsets[:-1], dtype=np.int32
        ).astype(np.int64)
        for class_id, name in enumerate(BYTE_CLASSES)
    }
    counts["word_chars"] = (
        np.diff(offsets) - counts.pop("n_spaces") - counts.pop("n_continuations")
    )
    counts["n_words"] = tokens.counts()
    counts["n_short_words"] = np.bincount(
        rows[tokens.ends - tokens.starts <= SHORT_WORD_BYTES], minlength=num_texts
    )
    counts["n_repeat_words"] = np.bincount(
        rows[_is_in_repeated_window(rows, hashes)], minlength=num_texts
    )

    word_rows, frequencies = _count_distinct_per_row(rows, hashes)
    counts["n_distinct_words"] = np.bincount(word_rows, minlength=num_texts)
    counts["n_top_word_repeats"] = np.zeros(num_texts, np.int64)
    np.maximum.at(counts["n_top_word_repeats"], word_rows, frequencies - 1)

    line_rows, line_hashes = _hash_nonblank_lines(raw_bytes, tokens)
    counts["n_lines"] = np.bincount(line_rows, minlength=num_texts)
    distinct_lines = np.bincount(
        _count_distinct_per_row(line_rows, line_hashes)[0], minlength=num_texts
    )
    counts["n_dup_lines"] = counts["n_lines"] - distinct_lines
    return counts


def build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry in `FEATURES`. Texts without words get zeros."""

    def ratio(numerator: str, denominator: str) -> np.ndarray:
        return counts[numerator] / np.maximum(counts[denominator], 1)

    unbounded = [
        counts["n_words"],
        *(ratio(*names) for names in LOG_RATIO_FEATURES.values()),
    ]
    return np.column_stack(
        [
            *map(np.log1p, unbounded),
            *(ratio(*names) for names in SHARE_FEATURES.values()),
        ]
    )


def text_features(text_col: str) -> Column:
    """Return a struct column with the `FEATURES` of a text column."""

    def compute_features(texts: pa.Array) -> pa.Array:
        return struct_array(
            **dict(
                zip(
                    FEATURES,
                    build_feature_matrix(compute_text_counts(texts)).T,
                    strict=True,
                )
            )
        )

    return apply_text_udf(
        compute_features, ", ".join(f"{name} double" for name in FEATURES), text_col
    )


def _build_sort_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack the row index into the high bits of each hash, so a single sort orders the chunk by row, then hash."""
    return rows.astype(np.uint64) << (64 - ROW_BITS) | hashes >> ROW_BITS


def _count_distinct_per_row(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and frequency of each distinct (row, hash) pair."""
    sorted_keys = np.sort(_build_sort_keys(rows, hashes))
    run_starts = find_run_starts(sorted_keys)
    return (sorted_keys[run_starts] >> (64 - ROW_BITS)).astype(np.int64), np.diff(
        run_starts, append=len(sorted_keys)
    )


def _is_in_repeated_window(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to an n-gram occurring more than once in the same text."""
    window_hashes = hash_windows(hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(rows[: len(window_hashes)] == rows[REPEAT_WINDOW - 1 :])
    keys = _build_sort_keys(rows[starts], window_hashes[starts])
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[order[np.concatenate([duplicate_idx, duplicate_idx + 1])]]
    mask = np.zeros(len(hashes), bool)
    mask[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask


def _hash_nonblank_lines(
    raw_bytes: bytes, tokens: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each line that contains at least one word."""
    ends = np.flatnonzero(np.frombuffer(raw_bytes, np.uint8) == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.diff(np.searchsorted(tokens.starts, ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    return np.searchsorted(tokens.text_offsets, starts, "right") - 1, hash_slices(
        raw_bytes, starts, ends
    )
