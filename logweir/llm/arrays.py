"""Vectorized NumPy operations on text batches, avoiding Python loops over characters or words.

Variable-length segments are concatenated into one flat array. An *offsets* array (the ``bounds``
field of the tuples below) holds the start index of each segment, followed by the total length.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIXER = np.uint64(0xD6E8FEB86659FD93)


class WordSpans(NamedTuple):
    """The character span and 64-bit hash of each word in a batch."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.bounds) - 1

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices and values of one row."""
        row_slice = slice(self.bounds[index], self.bounds[index + 1])
        return self.columns[row_slice], self.values[row_slice]

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Return a matrix containing the given rows."""
        lengths = np.diff(self.bounds)[rows]
        indices = concat_ranges(self.bounds[rows], lengths)
        return SparseRows(
            self.columns[indices], self.values[indices], lengths_to_offsets(lengths)
        )

    def normalized(self) -> "SparseRows":
        """Return the matrix with each row scaled to unit L2 norm."""
        norms = np.sqrt(reduce_segments(np.add, self.values**2, self.bounds))
        return self._replace(
            values=self.values / np.repeat(norms, np.diff(self.bounds))
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense vector or matrix."""
        product = np.zeros((self.n_rows, *weights.shape[1:]))
        for i in range(self.n_rows):
            columns, values = self.row(i)
            product[i] = values @ weights.take(columns, axis=0)
        return product

    def weighted_sum(self, weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the weighted sum of the rows as a dense vector."""
        return np.bincount(
            self.columns,
            self.values * np.repeat(weights, np.diff(self.bounds)),
            n_columns,
        )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_into_batches(lengths: np.ndarray, batch_size: int) -> list[slice]:
    """Return slices that group consecutive segments into batches of about ``batch_size`` elements."""
    offsets = lengths_to_offsets(lengths)
    ends = dict.fromkeys(
        [
            *np.searchsorted(offsets, np.arange(batch_size, offsets[-1], batch_size)),
            len(lengths),
        ]
    )
    return [slice(start, end) for start, end in pairwise([0, *ends])]


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Reduce each segment to one value, returning 0 for empty segments."""
    non_empty = np.flatnonzero(np.diff(offsets))
    reduced = np.zeros(len(offsets) - 1, dtype or values.dtype)
    reduced[non_empty] = ufunc.reduceat(values, offsets[non_empty], dtype=dtype)
    return reduced


def lag_within_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lag values by one within each segment, filling the first position with 0."""
    shifted = np.roll(values, 1)
    shifted[offsets[offsets < len(values)]] = 0
    return shifted


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given index pairs and return updated ``roots``, the smallest index in each element's component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
    return roots


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of the texts, with a newline appended to each."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
    return codes, lengths_to_offsets([len(text) + 1 for text in texts])


def translate(
    codes: np.ndarray, map_chars: Callable[[str], Iterable[int]], dtype: type
) -> np.ndarray:
    """Map code points to numbers, calling ``map_chars`` once for ASCII and any other characters present."""
    alphabet = np.concatenate(
        [np.arange(128), np.flatnonzero(np.bincount(codes[codes > 127]))]
    )
    lookup = np.zeros(alphabet[-1] + 1, dtype)
    lookup[alphabet] = list(map_chars("".join(map(chr, alphabet))))
    return lookup.take(codes)


def find_word_spans(
    codes: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> WordSpans:
    """Find and hash the maximal runs of characters in ``word_mask``, which must be false for newlines."""
    edges = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    # A polynomial hash: sum code * base ** position over a word, then divide by base ** start.
    powers = np.cumprod(np.full(len(codes), _HASH_BASE, np.uint64))
    prefix_sums = np.cumsum(powers * (codes * word_mask))[ends]
    inverse = np.uint64(pow(_HASH_BASE, -len(codes), 1 << 64))
    hashes = (
        np.diff(prefix_sums, prepend=np.uint64(0))
        * powers[len(codes) - 1 - starts]
        * inverse
    )
    return WordSpans(starts, ends, mixed(hashes), np.searchsorted(starts, offsets))


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply a 64-bit hash mixer so that the high output bits depend on all input bits."""
    values = (values ^ (values >> 32)) * _HASH_MIXER
    return (values ^ (values >> 32)) * _HASH_MIXER


def count_features(
    features: Sequence[np.ndarray], offsets: np.ndarray, n_bits: int
) -> SparseRows:
    """Count feature occurrences per segment across several arrays. Features must be below ``2 ** n_bits``."""
    row_keys = (np.arange(len(offsets)) << n_bits).astype(
        np.min_scalar_type(len(offsets) << n_bits)
    )
    rows = np.repeat(row_keys[:-1], np.diff(offsets))
    keys = np.concatenate(
        [rows | values.astype(rows.dtype, copy=False) for values in features]
    )
    keys.sort()
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    run_starts = np.flatnonzero(is_first)
    unique_keys = keys[run_starts]
    counts = np.diff(run_starts, append=len(keys))
    columns = (unique_keys & ((1 << n_bits) - 1)).astype(np.int64)
    return SparseRows(
        columns, counts.astype(np.float32), np.searchsorted(unique_keys, row_keys)
    )
