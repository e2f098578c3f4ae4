"""Splitting and hashing the words of many texts at once, inside a task."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A chunk's working arrays fit the processor's cache, and its row numbers fit ROW_BITS.
CHUNK_BYTES = 2**18
ROW_BITS = 8

SPACE = ord(" ")
WHITESPACE = b" \t\n\x0b\x0c\r"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def build_translation_table(separators: bytes, fold_case: bool) -> bytes:
    """A translation table that turns `separators` into spaces and, with `fold_case`, A-Z into a-z."""
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if fold_case else table


def _ascii_except(kept: str) -> bytes:
    return bytes(byte for byte in range(128) if chr(byte) not in kept)


CASE_SENSITIVE_TABLE = build_translation_table(WHITESPACE, fold_case=False)
CASE_FOLDED_TABLE = build_translation_table(WHITESPACE, fold_case=True)
# In these two, every character beyond ASCII counts as a letter.
ALPHANUMERIC_TABLE = build_translation_table(
    _ascii_except(string.ascii_letters + string.digits), fold_case=True
)
ALPHABETIC_TABLE = build_translation_table(
    _ascii_except(string.ascii_letters), fold_case=True
)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Consecutive ranges of rows with at most `CHUNK_BYTES` of text. A longer text is a chunk of its own."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        fitting = (
            int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1
        )
        stop = min(max(fitting, start + 1), start + 2**ROW_BITS)
        yield slice(start, stop)
        start = stop


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The texts as UTF-8, each followed by a line feed, and the offsets at which they begin and the last ends."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return b"\n".join([*encoded, b""]), lengths_to_offsets(
        pc.binary_length(texts).to_numpy() + 1
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Word `i` is `data[edges[2 * i]:edges[2 * i + 1]]`; text `t` has the words `bounds[t]` up to `bounds[t + 1]`."""

    data: bytes
    text_offsets: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes) -> TokenizedTexts:
        """Split texts without nulls by a `table` that `alphabet` made."""
        raw, text_offsets = concat_utf8(texts)
        data = raw.translate(table)
        edges = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
        )
        return cls(data, text_offsets, edges, np.searchsorted(edges, text_offsets) // 2)

    @property
    def starts(self) -> np.ndarray:
        """The offset of each word's first byte."""
        return self.edges[::2]

    @property
    def ends(self) -> np.ndarray:
        """The offset after each word's last byte."""
        return self.edges[1::2]

    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every process."""
        return hash_slices(self.data, self.starts, self.ends)

    def heads(self) -> np.ndarray:
        """Each word's first eight bytes as a little-endian number, with zeros after the end of a shorter word."""
        return (
            _sliding_uint64_view(self.data)[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, 8)]
        )

    def spelled(self, positions: np.ndarray) -> pa.Array:
        """The bytes of the words at `positions`."""
        buffers = [None, pa.py_buffer(self.edges), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), max(len(self.edges) - 1, 0), buffers
        )
        return words_and_gaps.take(2 * positions)


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each `data[start:end]`, read eight bytes at a time."""
    eight_bytes_at = _sliding_uint64_view(data)
    lengths = ends - starts
    hashes = mix64(
        eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long = np.flatnonzero(lengths > 8)
    if len(long):
        more = (lengths[long] - 1) // 8
        owner = np.repeat(long, more)
        skipped = 8 * ranges(np.ones_like(more), more)
        pieces = (
            eight_bytes_at[starts[owner] + skipped]
            & _LOW_BYTE_MASKS[np.minimum(lengths[owner] - skipped, 8)]
        )
        hashes[long] += np.add.reduceat(
            mix64(mix64(pieces) + skipped.astype(np.uint64)),
            lengths_to_offsets(more)[:-1],
        )
    return hashes


def _sliding_uint64_view(data: bytes) -> np.ndarray:
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive entries along the last axis, placed at the first of them."""
    count = max(hashes.shape[-1] - width + 1, 0)
    combined = hashes[..., :count]
    for step in range(1, width):
        combined = combined * _MULTIPLIER + hashes[..., step : step + count]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where pieces of these lengths begin when laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each `arange(start, start + length)`, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(ordered: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    is_new = np.ones(len(ordered), bool)
    is_new[1:] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(is_new)


def struct_array(**fields) -> pa.StructArray:
    """Equally long arrays as the fields of one struct array."""
    return pa.record_batch(fields).to_struct_array()


def list_array(lengths: np.ndarray | list[int], values) -> pa.ListArray:
    """`values` cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)
