"""Normalise lines and compute a 128-bit SimHash of each line's character n-grams.

The projection is sparse: each n-gram contributes only to the bits of one block, selected by its
hash. Hamming distance still tracks the angular distance between two lines, but the few n-grams that
a typo changes are likely to leave some block unchanged, however short the line is. A block with too
few n-grams borrows the ones that follow it, as in densified hashing (Shrivastava and Li, ICML
2014). Otherwise one common n-gram could determine the block, and a fixed fraction of all short
lines would collide in that n-gram's bucket.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

from playledger.llm.arrays import (
    to_code_points,
    majority_bits,
    concat_ranges,
    splitmix64,
    from_code_points,
)
from playledger.llm.batches import join_lines

NGRAM_LENGTH = 5
MIN_NGRAMS_PER_BLOCK = 3

_NEWLINE = ord("\n")
_NGRAM_BITS = np.uint64(32)
_GRAMS_AT_HAND = 2**18


def is_content(char: str) -> bool:
    """Return whether normalisation keeps a character: a letter, mark, digit or any above U+FFFF."""
    return char > "\uffff" or unicodedata.category(char)[0] in "LMN"


def build_normalization_table() -> np.ndarray:
    """Build a lookup table from each code point to its normalised form, or zero if dropped."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[: 2**16] = [
        is_content(char) * ord(char.lower()[0]) for char in map(chr, range(2**16))
    ]
    table[_NEWLINE] = _NEWLINE
    return table


def build_block_masks(blocks: int) -> np.ndarray:
    """Build each block's bit mask within a 64-bit fingerprint half. Both halves share the masks."""
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    blocks_per_half = blocks // 2
    return np.array(
        [bits[block::blocks_per_half].sum() for block in range(blocks_per_half)]
    )


class NormalizedLines:
    """A batch of lines, lower-cased and stripped of non-content characters.

    Lines that end up empty are dropped. ``places`` holds the input index of each remaining line.
    """

    def __init__(self, lines: Sequence[str], normalization_table: np.ndarray) -> None:
        mapped_codes = normalization_table.take(
            to_code_points("\n".join([*lines, ""])), mode="clip"
        )
        self._codes = mapped_codes.take(np.flatnonzero(mapped_codes != 0), mode="clip")
        ends = np.flatnonzero(self._codes == _NEWLINE)
        starts = np.append(0, ends[:-1] + 1)
        self.places = np.flatnonzero(ends > starts)
        self._starts, self._ends = starts[self.places], ends[self.places]

    @classmethod
    def from_arrow(
        cls, lines: pa.Array, normalization_table: np.ndarray
    ) -> NormalizedLines:
        """Build a batch from an Arrow array without nulls, decoding it as a single string."""
        return cls(join_lines(lines, [0, len(lines)]).to_pylist(), normalization_table)

    def normalised(self) -> list[str]:
        """Return the normalised text of each line."""
        return [line for line in from_code_points(self._codes).split("\n") if line]

    def lengths(self) -> np.ndarray:
        """Return the number of characters in each normalised line."""
        return self._ends - self._starts

    def keys(self) -> np.ndarray:
        """Return a 64-bit hash of each normalised line."""
        buffer = memoryview(self._codes).cast("B")
        byte_ranges = zip((4 * self._starts).tolist(), (4 * self._ends).tolist())
        return np.array(
            [xxhash.xxh3_64_intdigest(buffer[start:end]) for start, end in byte_ranges],
            np.uint64,
        )

    def fingerprints(self, keys: np.ndarray, blocks: int) -> np.ndarray:
        """Return the two 64-bit halves of each line's SimHash as a two-row array.

        N-grams are deduplicated per line; otherwise a language's common n-grams would dominate and
        all long lines would look alike. A line too short for any n-gram falls back to its key.
        """
        ngrams, ngram_counts = self._distinct_grams()
        indices, counts = _select_block_ngrams(
            _find_block_offsets(ngrams, ngram_counts, blocks), blocks
        )
        masks = np.tile(build_block_masks(blocks), 2 * len(keys))
        majority = _compute_majority_bits(
            splitmix64(ngrams.take(indices, mode="clip")), counts, masks, blocks // 2
        )
        bits = np.where(counts, majority, np.repeat(keys, blocks)) & masks
        return bits.reshape(-1, 2, blocks // 2).sum(axis=2).T

    def _distinct_grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's distinct n-gram hashes in ascending order, and the count per line."""
        ngrams, keep_mask = map(np.concatenate, zip(*self._grams()))
        has_ngrams = self.lengths() >= NGRAM_LENGTH
        starts = self._starts[has_ngrams]
        ends = self._ends[has_ngrams] - NGRAM_LENGTH + 1
        # Many small 32-bit sorts are much cheaper than one global sort that includes the line index.
        for start, end in zip(starts.tolist(), ends.tolist()):
            ngrams[start:end].sort()
        keep_mask[1:] &= ngrams[1:] != ngrams[:-1]
        keep_mask[starts] = True
        distinct_indices = np.flatnonzero(keep_mask)
        ngram_counts = np.diff(np.searchsorted(distinct_indices, self._ends), prepend=0)
        return (
            ngrams.take(distinct_indices, mode="clip").astype(np.uint64),
            ngram_counts,
        )

    def _grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of n-gram hashes, with a mask of those that lie within a single line."""
        for start in range(0, len(self._codes), _GRAMS_AT_HAND):
            codes = self._codes[start : start + _GRAMS_AT_HAND + NGRAM_LENGTH - 1]
            count = max(len(codes) - NGRAM_LENGTH + 1, 0)
            not_newline = codes != _NEWLINE
            ngrams = np.zeros(count, np.uint32)
            is_valid = np.ones(count, bool)
            for offset in range(NGRAM_LENGTH):
                ngrams += codes[offset : offset + count]
                ngrams *= np.uint32(0x9E3779B1)
                is_valid &= not_newline[offset : offset + count]
            yield ngrams, is_valid


def _find_block_offsets(
    ngrams: np.ndarray, ngram_counts: np.ndarray, blocks: int
) -> np.ndarray:
    """Return the start offsets of each line's blocks in the sorted n-grams, plus the end offset."""
    line_prefixes = np.arange(len(ngram_counts), dtype=np.uint64) << _NGRAM_BITS
    lower_bounds = np.array(
        [-(-block * 2**32 // blocks) for block in range(blocks)], np.uint64
    )
    sort_keys = line_prefixes.repeat(ngram_counts)
    sort_keys |= ngrams
    return np.append(
        np.searchsorted(sort_keys, line_prefixes[:, None] | lower_bounds), len(ngrams)
    )


def _compute_majority_bits(
    hashes: np.ndarray, counts: np.ndarray, masks: np.ndarray, stride: int
) -> np.ndarray:
    """Compute the majority of the masked bits per run of ``counts`` hashes. Overwrites ``hashes``.

    A mask selects one bit in every ``stride``. Each is copied into the unused bits above it, so the
    same few bit positions per byte can be counted for all masks. The results are shifted back down.
    """
    fill_width = min(stride, 8)
    hashes &= masks.repeat(counts)
    hashes *= np.uint64(2**fill_width - 1)
    majority = majority_bits(hashes, counts, [*range(fill_width - 1, 7, fill_width), 7])
    return np.bitwise_or.reduce(
        majority >> np.arange(fill_width, dtype=np.uint64)[:, None]
    )


def _select_block_ngrams(
    block_offsets: np.ndarray, blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the n-grams that contribute to each block, and the count per block.

    ``block_offsets`` partitions the n-grams of all lines into blocks. A block with an even count
    drops its last n-gram: it could only cause ties, and always breaking ties the same way would
    also skew the buckets.
    """
    starts = block_offsets[:-1]
    line_offsets = block_offsets[::blocks]
    line_sizes, line_ends = np.repeat(
        [np.diff(line_offsets), line_offsets[1:]], blocks, axis=1
    )
    counts = np.minimum(
        np.maximum((np.diff(block_offsets) - 1) | 1, MIN_NGRAMS_PER_BLOCK), line_sizes
    )
    ends = np.cumsum(counts)
    indices = np.repeat(starts + counts - ends, counts)
    indices += np.arange(len(indices))
    # Borrowing wraps around from a line's last n-gram to its first.
    overflow = np.maximum(starts + counts - line_ends, 0)
    indices[
        np.repeat(ends - overflow, overflow) + concat_ranges(overflow)
    ] -= np.repeat(line_sizes, overflow)
    return indices, counts
