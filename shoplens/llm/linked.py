"""Linked rows inside one block, for operators that compare rows block by block."""

from __future__ import annotations

import numpy as np


def block_roots(linked: np.ndarray) -> np.ndarray:
    """For a square matrix of links, the smallest index that each row reaches (itself included)."""
    n = len(linked)
    root = np.arange(n)
    done = np.zeros(n, bool)
    for first in range(n):
        if done[first]:
            continue
        done[first] = True
        front = np.array([first])
        while len(front):
            front = np.flatnonzero(linked[front].any(0) & ~done)
            done[front] = True
            root[front] = first
    return root


def pair_roots(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``block_roots`` for links between rows and columns; both sides share one numbering, in
    which row i is i and column j is len(rows) + j."""
    rows, columns = linked.shape
    root_r, root_c = np.arange(rows), np.arange(rows, rows + columns)
    done = np.zeros(rows, bool)
    for first in np.flatnonzero(linked.any(1)):
        if done[first]:
            continue
        done[first] = True
        front = np.array([first])
        while len(front):
            reached = linked[front].any(0)
            root_c[reached] = first
            front = np.flatnonzero(linked[:, reached].any(1) & ~done)
            done[front] = True
            root_r[front] = first
    return root_r, root_c
