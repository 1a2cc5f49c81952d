"""Bit-sliced Hamming search over 64-bit fingerprints within a task, 64 comparisons per operation.

Fingerprints are transposed into bit planes: each word of plane ``b`` holds bit ``b`` of a *block*
of 64 fingerprints. Their 64 distances to a probe are accumulated in bit-sliced counters.
"""

from collections.abc import Iterator

import numpy as np

from logweir.llm.arrays import concat_ranges, merge_components

LANES = 64

_ALL_LANES = np.uint64(2**LANES - 1)
_PLANES_PER_CHECK = 8
_BLOCKS_PER_BATCH = 1 << 14


def find_hamming_components(
    fingerprints: np.ndarray, candidate_starts: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component, linking pairs within ``radius``.

    Fingerprint ``i`` is compared with the candidates in ``fingerprints[candidate_starts[i]:i]``.
    """
    roots = np.arange(len(fingerprints))
    for probes, matches in find_hamming_pairs(fingerprints, candidate_starts, radius):
        roots = merge_components(roots, probes, matches)
    return roots


def find_hamming_pairs(
    fingerprints: np.ndarray, candidate_starts: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (probe, candidate) index pairs within Hamming distance ``radius``."""
    planes = _to_bit_planes(fingerprints)
    indices = np.flatnonzero(candidate_starts < np.arange(len(fingerprints)))
    first_blocks = candidate_starts[indices] // LANES
    n_blocks = (indices - 1) // LANES - first_blocks + 1
    split_points = np.flatnonzero(np.diff(np.cumsum(n_blocks) // _BLOCKS_PER_BATCH)) + 1
    for batch in np.split(np.arange(len(indices)), split_points):
        probes = np.repeat(indices[batch], n_blocks[batch])
        blocks = concat_ranges(first_blocks[batch], n_blocks[batch])
        mask = _mask_lanes_below(probes - blocks * LANES) & ~_mask_lanes_below(
            candidate_starts[probes] - blocks * LANES
        )
        matched, match_masks = _scan_blocks(
            planes, fingerprints[probes], blocks, ~mask, radius
        )
        rows, lanes = np.nonzero(_unpack_bits(match_masks))
        yield probes[matched[rows]], blocks[matched[rows]] * LANES + lanes


def _scan_blocks(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    rejected_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block, and return the indices and lane masks of the matching comparisons."""
    # Initialize the counters so that they overflow as soon as the distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    initial_count = 2**width - 1 - radius
    counters = [
        np.full(len(blocks), _ALL_LANES * (initial_count >> digit & 1))
        for digit in range(width)
    ]
    active_indices = np.arange(len(blocks))
    for bit in range(0, len(planes), 2):
        diff_a, diff_b = (
            planes[plane][blocks] ^ (probes >> plane & 1) * _ALL_LANES
            for plane in (bit, bit + 1)
        )
        # A carry-save adder consumes two difference planes at once and propagates a single carry.
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for digit in range(1, width):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        rejected_lanes = rejected_lanes | carry
        if (bit + 2) % _PLANES_PER_CHECK == 0:
            remaining = np.flatnonzero(rejected_lanes != _ALL_LANES)
            active_indices, probes, blocks, rejected_lanes, *counters = (
                values[remaining]
                for values in (
                    active_indices,
                    probes,
                    blocks,
                    rejected_lanes,
                    *counters,
                )
            )
    return active_indices, ~rejected_lanes


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, LANES
    )


def _mask_lanes_below(limits: np.ndarray) -> np.ndarray:
    masks = (np.uint64(1) << limits.clip(0, LANES - 1).astype(np.uint64)) - np.uint64(1)
    return np.where(limits >= LANES, _ALL_LANES, masks)
