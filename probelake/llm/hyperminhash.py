"""HyperMinHash sketches of shingle sets (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

The top bits of a shingle's hash select one of 256 buckets, and the rest are read as a value from
0 to 1. Each bucket stores its minimum value in a 16-bit register: six bits for the leading-zero
count and ten for the mantissa bits after the leading one. A register of 0 marks an empty bucket.
"""

import math
from typing import NamedTuple

import numpy as np

from probelake.llm.arrays import mix64, multipliers, segment_ids
from probelake.llm.words import Shingles

BUCKET_BITS, MANTISSA_BITS = 8, 10
BUCKETS = 1 << BUCKET_BITS

# Probability that LSH banding misses a pair exactly at the threshold. It drops steeply for more similar pairs.
FALSE_NEGATIVE_RATE = 5e-6

_VALUE_BITS = 52
_STANDARD_ERRORS = 5.5

# The donor bucket to probe, indexed by densification attempt and empty bucket.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(BUCKETS**2)).reshape(BUCKETS, BUCKETS), axis=0
).astype(np.uint8)


class Sketches(NamedTuple):
    """The distinct shingle count and a row of registers for each text."""

    sizes: np.ndarray
    registers: np.ndarray


def sketch(shingles: Shingles) -> Sketches:
    """Compute the HyperMinHash sketch of each text's shingle set."""
    hashes = mix64(shingles.hashes())
    text_ids = segment_ids(shingles.counts)
    for start, end in zip(shingles.bounds, shingles.bounds[1:]):
        hashes[start:end].sort()
    register_indices = text_ids * BUCKETS + (
        hashes >> np.uint64(64 - BUCKET_BITS)
    ).view(np.int64)
    is_bucket_min = np.diff(register_indices, prepend=-1) != 0
    is_duplicate = (hashes[1:] == hashes[:-1]) & ~is_bucket_min[1:]
    sizes = shingles.counts - np.bincount(
        text_ids[1:][is_duplicate], minlength=len(shingles.counts)
    )

    min_values = hashes[is_bucket_min] << np.uint64(BUCKET_BITS) >> np.uint64(
        64 - _VALUE_BITS
    ) | np.uint64(1)
    significand, bit_length = np.frexp(min_values.astype(np.float64))
    mantissa = ((2 * significand - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(len(sizes) * BUCKETS, np.uint16)
    registers[register_indices[is_bucket_min]] = (
        _VALUE_BITS - bit_length + 1
    ) << MANTISSA_BITS | mantissa
    return Sketches(sizes, registers.reshape(-1, BUCKETS))


def band_width(threshold: float) -> int:
    """Return the largest band width, in registers, that meets `FALSE_NEGATIVE_RATE` at ``threshold``, or 1 if none does."""
    valid_widths = (
        width
        for width in range(1, BUCKETS + 1)
        if (1 - threshold**width) ** (BUCKETS // width) <= FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit LSH key for each band of ``width`` registers in each sketch.

    Sketches are densified first, because short texts would otherwise all collide on their empty
    bands. Each empty bucket copies another bucket's register, probing in its own random order,
    which is the same for all sketches
    (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing").
    """
    densified = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for donors in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        densified[rows, buckets] = donor_values = registers[rows, donors[buckets]]
        rows = rows[donor_values == 0]
        buckets = buckets[donor_values == 0]
    num_bands = BUCKETS // width
    weighted = densified[:, : num_bands * width] * multipliers(num_bands * width)
    return mix64(weighted.reshape(-1, num_bands, width).sum(axis=2)).view(np.int64)


def estimate_jaccard(
    sketches: Sketches, index: int, other_indices: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity between one sketch and each of the others.

    The estimate is the fraction of non-empty buckets that match, corrected for expected random collisions.
    """
    registers = sketches.registers[index]
    other_registers = sketches.registers[other_indices]
    num_nonempty = np.count_nonzero(registers | other_registers, axis=1)
    num_matches = num_nonempty - np.count_nonzero(registers != other_registers, axis=1)
    return (
        num_matches
        - expected_collisions(sketches.sizes[index], sketches.sizes[other_indices])
    ) / np.maximum(num_nonempty, 1)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    Registers collide when both minimum values fall into the same mantissa interval. For each
    leading-zero count, the sum over its equal-width intervals is approximated by a closed-form integral.
    """
    totals, inverse_indices = np.unique(
        np.maximum(size + other_sizes - 1, 1), return_inverse=True
    )
    lower_bounds = 0.5 ** np.arange(BUCKET_BITS + 1, _VALUE_BITS)
    range_probs = (1 - lower_bounds) ** totals[:, None] - (
        1 - 2 * lower_bounds
    ) ** totals[:, None]
    return (
        BUCKETS
        * size
        * other_sizes
        * (range_probs @ lower_bounds / totals)[inverse_indices]
        / (1 << MANTISSA_BITS)
    )


def min_jaccard_estimate(threshold: float) -> float:
    """Return the estimate below which the true Jaccard similarity is almost certainly less than ``threshold``."""
    return (
        threshold
        - _STANDARD_ERRORS * math.sqrt(threshold * (1 - threshold) / BUCKETS)
        - 1 / BUCKETS
    )
