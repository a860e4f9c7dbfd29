"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog Space", 2017).

A set's hashes are partitioned into buckets. Each bucket's minimum is stored in a 16-bit register
as its leading-zero count and the ten bits after its first set bit.
"""

import math

import numpy as np

from meterflow.llm.arrays import GOLDEN_RATIO_64, Ragged, mix64

NUM_BUCKETS = 256
MANTISSA_BITS = 10
REGISTER_DTYPE = np.dtype("<u2")
MAX_FALSE_NEGATIVE_RATE = 1e-5

_VALUE_BITS = 53
_EMPTY_BUCKET = np.uint64(2**64 - 1)
_LEVEL_UPPER_BOUNDS = 0.5 ** np.arange(32)


def _compute_bucket_minima(hash_sets: Ragged) -> np.ndarray:
    """Compute per-bucket minima, rehashing small sets with more salts until every bucket is filled.

    Earlier rounds take priority, so two sets still match in a bucket with probability equal to
    their Jaccard similarity.
    """
    minima = np.full((len(hash_sets.offsets) - 1, NUM_BUCKETS), _EMPTY_BUCKET)
    pending_rows = np.flatnonzero(hash_sets.lengths())
    round_idx = 0
    while len(pending_rows):
        pending_sets = hash_sets.take(pending_rows)
        salts = (
            np.arange(2**round_idx // 2, 2**round_idx, dtype=np.uint64)
            * GOLDEN_RATIO_64
        )
        hashes = mix64(salts[:, None] + pending_sets.values)
        bucket_indices = (hashes & np.uint64(NUM_BUCKETS - 1)).view(np.int64)
        bucket_indices += np.repeat(pending_rows * NUM_BUCKETS, pending_sets.lengths())
        sort_keys = hashes >> np.uint64(64 - _VALUE_BITS) | np.uint64(
            round_idx << _VALUE_BITS
        )
        np.minimum.at(minima.ravel(), bucket_indices.ravel(), sort_keys.ravel())
        pending_rows = pending_rows[(minima[pending_rows] == _EMPTY_BUCKET).any(axis=1)]
        round_idx = round_idx + 1
    return minima & np.uint64(2**_VALUE_BITS - 1)


def compute_sketches(hash_sets: Ragged) -> np.ndarray:
    """Return one row of registers for each set of 64-bit hashes."""
    fraction, exponent = np.frexp(
        (_compute_bucket_minima(hash_sets) | np.uint64(1)).astype(float)
    )
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(REGISTER_DTYPE)
    return (_VALUE_BITS - exponent).astype(REGISTER_DTYPE) << MANTISSA_BITS | mantissa


def collision_rate(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the rate of register collisions due to compression for disjoint sets of these sizes.

    A bucket's minimum is exponentially distributed, truncated at 1. Each leading-zero count adds
    the integral of the two densities' product over its range, times its mantissa step width.
    """
    load = max(size / NUM_BUCKETS, 1)
    other_loads = np.maximum(other_sizes / NUM_BUCKETS, 1)[:, None]
    total_load = load + other_loads
    scale = load * other_loads / (total_load * np.expm1(-load) * np.expm1(-other_loads))
    mass = np.exp(-total_load * _LEVEL_UPPER_BOUNDS / 2) - np.exp(
        -total_load * _LEVEL_UPPER_BOUNDS
    )
    return (scale * mass) @ (_LEVEL_UPPER_BOUNDS / 2 ** (MANTISSA_BITS + 1))


def estimate_jaccard(
    match_rate: np.ndarray, size: int, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity from the register match rate, corrected for random collisions."""
    collision_prob = collision_rate(size, other_sizes)
    return (match_rate - collision_prob) / (1 - collision_prob)


def choose_band_width(threshold: float) -> int:
    """Return the widest LSH band that meets ``MAX_FALSE_NEGATIVE_RATE`` at ``threshold``, or 1."""
    widths = range(1, NUM_BUCKETS + 1)
    return max(
        (
            w
            for w in widths
            if (1 - threshold**w) ** (NUM_BUCKETS // w) <= MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def estimate_lower_bound(threshold: float) -> float:
    """Return a 5.5-sigma lower bound on the Jaccard estimate for a pair at ``threshold``."""
    return (
        threshold
        - 5.5 * math.sqrt(threshold * (1 - threshold) / NUM_BUCKETS)
        - 1 / NUM_BUCKETS
    )
