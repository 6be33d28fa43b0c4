"""Improved consistent weighted sampling of weighted sets.

Two sets draw the same sample with a probability equal to their weighted Jaccard
similarity. The random numbers of an element depend on its hash and the sample's
number alone, and come from inverse distribution tables.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from settlestar.llm.shingles import mix

STEPS = 1 << 16
_ROWS = 1024


@cache
def _gamma() -> np.ndarray:
    """Quantiles of the gamma distribution with shape 2 at the middle of each step."""
    x = np.linspace(1e-7, 40, 4_000_001)
    return np.interp((np.arange(STEPS) + 0.5) / STEPS, 1 - np.exp(-x) * (1 + x), x).astype(np.float32)


@cache
def _log_gamma() -> np.ndarray:
    return np.log(_gamma())


def samples(hashes: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """``n`` samples of a set with the given element hashes and positive weights.

    Elements are taken in blocks, so memory doesn't grow with the set.
    """
    seeds = mix(np.arange(1, n + 1, dtype=np.uint64))[:, None]
    best, drawn = np.full(n, np.inf, np.float32), np.zeros(n, np.uint64)
    rows = np.arange(n)
    for at in range(0, len(hashes), _ROWS):
        h, w = hashes[at : at + _ROWS], weights[at : at + _ROWS]
        z = (h ^ seeds) * np.uint64(0xD6E8FEB86659FD93)
        draws = z.view(np.uint16).reshape(n, len(h), 4)
        r = _gamma().take(draws[:, :, 3])
        beta = draws[:, :, 1] * np.float32(1 / STEPS)
        level = np.zeros((n, 1), np.float32)
        if (w != 1).any():  # a weight of 1 is always at level 0
            level = np.floor(np.log(w).astype(np.float32) / r + beta)
        log_a = _log_gamma().take(draws[:, :, 2]) - r * (level - beta + 1)
        at_best = log_a.argmin(axis=1)
        lowest = log_a[rows, at_best]
        step = np.broadcast_to(level, log_a.shape)[rows, at_best].astype(np.int64).astype(np.uint64)
        better = lowest < best
        best = np.where(better, lowest, best)
        drawn = np.where(better, mix(h[at_best] ^ (step * np.uint64(0x9E3779B97F4A7C15))), drawn)
    return drawn
