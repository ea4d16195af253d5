"""Exact sliding products of integers by a number-theoretic transform.

The transform works modulo a prime, on doubles: up to 64 products of residues
sum below 2**53, so a matrix product gives every transform of up to 64 places
exactly, and longer ones are built from two shorter ones with a twist between.
"""

from __future__ import annotations

from functools import cache

import numpy as np

PRIME = 7 * 2**20 + 1  # has roots of unity of every order up to 2**20
GENERATOR = 3
RADIX = 64
LONGEST = 2**20


def reduced(x: np.ndarray) -> np.ndarray:
    """Residues, in place; the odd one may be off by one prime, which is harmless."""
    x -= np.floor(x * (1 / PRIME)) * PRIME
    return x


def _powers(root: int, n: int) -> np.ndarray:
    out = np.ones(1, np.int64)
    while len(out) < n:
        out = np.concatenate((out, out * pow(root, len(out), PRIME) % PRIME))
    return out[:n]


@cache
def _tables(n: int, inverse: bool) -> tuple[np.ndarray, np.ndarray]:
    """The matrix of a short transform, or that of the first part of a long one
    and the twist after it."""
    root = pow(GENERATOR, (PRIME - 1) // n, PRIME)
    powers = _powers(pow(root, -1, PRIME) if inverse else root, n)
    rows = n if n <= RADIX else min(RADIX, n // RADIX)
    places, columns = np.arange(rows), n // rows
    matrix = powers[np.outer(places, places) * columns % n].astype(float)
    return matrix, powers[np.outer(places, np.arange(columns)) % n].astype(float)


def forward(x: np.ndarray) -> np.ndarray:
    """Transform the last axis; the result's order suits ``backward`` only."""
    n = x.shape[-1]
    matrix, twist = _tables(n, False)
    if n <= RADIX:
        return reduced(x @ matrix)
    x = reduced(matrix @ x.reshape(*x.shape[:-1], len(matrix), -1))
    return forward(reduced(x * twist)).reshape(*x.shape[:-2], n)


def backward(x: np.ndarray) -> np.ndarray:
    """Undo ``forward``, but for the factor of the length."""
    n = x.shape[-1]
    matrix, twist = _tables(n, True)
    if n <= RADIX:
        return reduced(x @ matrix)
    x = backward(x.reshape(*x.shape[:-1], len(matrix), -1))
    return reduced(matrix @ reduced(x * twist)).reshape(*x.shape[:-2], n)


def sliding_products(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each row and shift ``d``: the sum of ``blocks[i] * windows[i + d]``
    modulo the prime, for every shift at which the block lies in its window.
    Entries are whole numbers from 0 to below 2**22."""
    size, width = blocks.shape[1], windows.shape[1]
    n = 1 << (width - 1).bit_length()
    if n > LONGEST:
        raise ValueError(f"windows are limited to {LONGEST} places")
    a, b = np.zeros((len(blocks), n)), np.zeros((len(blocks), n))
    a[:, :size], b[:, :width] = blocks[:, ::-1], windows
    product = reduced(forward(a) * forward(b))
    return reduced(backward(product)[:, size - 1 : width] * pow(n, -1, PRIME))
