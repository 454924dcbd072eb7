"""Monotone calibration of scores from bounded summaries."""

from __future__ import annotations

import numpy as np


def pool_adjacent(positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The non-decreasing rates that fit ``positives / totals`` best in weighted least squares.

    Both arrays are ordered by score. Entries without weight lie on the line between their
    neighbours' rates; without any weight all rates are 0.5.
    """
    seen = np.flatnonzero(totals)
    if not len(seen):
        return np.full(len(totals), 0.5)
    blocks: list[list[float]] = []
    for p, n in zip(positives[seen], totals[seen]):
        blocks.append([p, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            p, n, length = blocks.pop()
            blocks[-1] = [blocks[-1][0] + p, blocks[-1][1] + n, blocks[-1][2] + length]
    rates = np.repeat([p / n for p, n, _ in blocks], [length for *_, length in blocks])
    return np.interp(np.arange(len(totals)), seen, rates)
