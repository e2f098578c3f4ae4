"""Wu-Manber multi-pattern search (Wu and Manber 1994), applied to words instead of characters."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from shoplens.llm.words import TokenizedTexts, mix64, hash_windows

BLOCK_WORDS = 3
SLOTS_PER_BLOCK = 16
# The text is split into lanes of this many words so that all lane cursors advance in one vectorized operation.
LANE_WORDS = 96


@dataclass(frozen=True)
class PatternIndex:
    """Index of patterns of equal `length`. Pattern `i` starts at word `starts[i]` of `source`, in bucket `keys[i]`.

    `shifts` is the shift table: it maps the hash of a window's last block of words to how far the window can advance
    without missing a match. Bucket keys combine the hashes of a pattern's last and first blocks, and are sorted.
    """

    source: TokenizedTexts
    length: int
    shifts: np.ndarray
    keys: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(
        cls, source: TokenizedTexts, hashes: np.ndarray, starts: np.ndarray, length: int
    ) -> PatternIndex:
        """Index the patterns of `length` words beginning at `starts`. `hashes` has one entry per word in `source`."""
        block_size = _choose_block_size(length)
        block_hashes = hash_windows(hashes, block_size)
        max_blocks = min(len(block_hashes), len(starts) * length)
        num_slots = 2 ** (SLOTS_PER_BLOCK * max_blocks).bit_length()
        shifts = np.full(num_slots, length - block_size + 1, np.min_scalar_type(length))
        for offset in range(length - block_size + 1):
            shifts[block_hashes[starts + offset] % num_slots] = (
                length - block_size - offset
            )
        keys = _bucket_key(
            block_hashes[starts + length - block_size], block_hashes[starts]
        )
        order = np.argsort(keys, kind="stable")
        return cls(source, length, shifts, keys[order], starts[order])

    def search(
        self, tokens: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's start in `tokens` and its pattern's start in `source`. Matches never span two texts."""
        block_size = _choose_block_size(self.length)
        positions = self._unshifted_windows(hashes)
        positions = positions[
            positions + self.length
            <= tokens.bounds[np.searchsorted(tokens.bounds, positions, "right")]
        ]
        keys = _bucket_key(
            _hash_blocks_at(hashes, positions + self.length - block_size, block_size),
            _hash_blocks_at(hashes, positions, block_size),
        )
        pattern_idx = np.searchsorted(self.keys, keys, "left")
        bucket_ends = np.searchsorted(self.keys, keys, "right")

        matches = [np.zeros((2, 0), np.int64)]
        while (is_pending := pattern_idx < bucket_ends).any():
            positions = positions[is_pending]
            pattern_idx = pattern_idx[is_pending]
            bucket_ends = bucket_ends[is_pending]
            is_match = self._spelled_alike(tokens, positions, self.starts[pattern_idx])
            matches.append(
                np.array([positions[is_match], self.starts[pattern_idx[is_match]]])
            )
            pattern_idx = pattern_idx + 1
        return tuple(np.concatenate(matches, axis=1))

    def _unshifted_windows(self, hashes: np.ndarray) -> np.ndarray:
        """Scan each lane using the shift table and return the starts of the windows whose last block has shift 0."""
        block_size = _choose_block_size(self.length)
        num_windows = max(len(hashes) - self.length + 1, 0)
        cursors = np.arange(0, num_windows, LANE_WORDS)
        lane_ends = np.minimum(cursors + LANE_WORDS, num_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                _hash_blocks_at(hashes, cursors + self.length - block_size, block_size)
                % len(self.shifts)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )
        return np.concatenate(candidates)

    def _spelled_alike(
        self, tokens: TokenizedTexts, positions: np.ndarray, pattern_starts: np.ndarray
    ) -> np.ndarray:
        """Compare windows with patterns byte for byte to rule out false positives from hash collisions."""
        offsets = np.arange(self.length)
        text_words = tokens.spelled((positions[:, None] + offsets).ravel())
        pattern_words = self.source.spelled((pattern_starts[:, None] + offsets).ravel())
        return (
            pc.equal(text_words, pattern_words)
            .to_numpy(zero_copy_only=False)
            .reshape(-1, self.length)
            .all(axis=1)
        )


def _choose_block_size(pattern_length: int) -> int:
    """Return the block size in words. Short patterns use smaller blocks to leave room for shifting."""
    return min(BLOCK_WORDS, (pattern_length + 2) // 3)


def _hash_blocks_at(
    hashes: np.ndarray, positions: np.ndarray, block_size: int
) -> np.ndarray:
    return hash_windows(hashes[positions[:, None] + np.arange(block_size)], block_size)[
        :, 0
    ]


def _bucket_key(
    last_block_hash: np.ndarray, first_block_hash: np.ndarray
) -> np.ndarray:
    return last_block_hash >> 32 << 32 | mix64(first_block_hash) >> 32
