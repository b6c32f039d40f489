"""Difference covers: few residues that let any two positions meet after a short common shift."""

from __future__ import annotations

from functools import cache

import numpy as np

#: Perfect difference sets by their modulus: every residue is the difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}


def period_up_to(most: int) -> int:
    """The largest modulus with a cover that isn't above ``most``."""
    return max(p for p in COVERS if p <= most)


@cache
def members(period: int) -> np.ndarray:
    """For every residue whether it belongs to the cover."""
    flags = np.zeros(period, bool)
    flags[list(COVERS[period])] = True
    return flags


@cache
def shifts(period: int) -> np.ndarray:
    """``shifts[a, b]``: the least shift that takes residues ``a`` and ``b`` both into the cover."""
    inside = members(period)
    both = np.array([[[inside[(a + s) % period] and inside[(b + s) % period] for s in range(period)]
                      for b in range(period)] for a in range(period)])
    return both.argmax(axis=2)
