"""Short codes of vectors that bound every inner product.

A vector is rotated and reduced to its signs, one bit a dimension. What the
signs leave over is rotated and reduced again, layer by layer. Beside each layer's
bits stands the vector's alignment with them, and at the end the length of
what no layer covers. An inner product is then estimated by counting common
bits. By the Cauchy-Schwarz inequality its error is never larger than the
length left over times the query's length.
"""

from __future__ import annotations

import numpy as np

LAYERS = 4
# Queries are rounded to whole numbers of so many bits; the rounding enters the bound.
QUERY_BITS = 6


def rotations(dims: int, layers: int = LAYERS) -> np.ndarray:
    """A random rotation for each layer, always the same for the same number of dimensions."""
    draw = np.random.default_rng(dims)
    return np.stack([np.linalg.qr(draw.standard_normal((dims, dims)))[0] for _ in range(layers)])


def packed(bits: np.ndarray) -> np.ndarray:
    """The last axis of ``bits`` in words of 64, filled up with zeros."""
    room = -bits.shape[-1] % 64
    bits = np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, room)])
    return np.packbits(bits, axis=-1).view(np.uint64)


def encode(vectors: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bits (rows, layers, words), alignments (rows, layers) and the length left over (rows)."""
    left, bits, aligned = vectors.astype(np.float64), [], []
    for turn in turns:
        turned = left @ turn
        signs = np.where(turned >= 0, 1.0, -1.0) / np.sqrt(vectors.shape[1])
        aligned.append((turned * signs).sum(axis=1))
        left = (turned - aligned[-1][:, None] * signs) @ turn.T
        bits.append(packed(turned >= 0))
    return np.stack(bits, axis=1), np.stack(aligned, axis=1), np.linalg.norm(left, axis=1)


def bounds(queries: np.ndarray, codes: tuple[np.ndarray, np.ndarray, np.ndarray], turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the largest inner product that each query can have with each encoded vector."""
    bits, aligned, left = codes
    queries = queries.astype(np.float64)
    lengths = np.linalg.norm(queries, axis=1)
    middle, error = np.zeros((len(queries), len(left))), lengths[:, None] * left
    for layer, turn in enumerate(turns):
        turned = queries @ turn
        low = turned.min(axis=1, keepdims=True)
        step = np.maximum(turned.max(axis=1, keepdims=True) - low, 1e-300) / (2**QUERY_BITS - 1)
        levels = np.rint((turned - low) / step).astype(np.uint8)
        code, ones, shared = bits[:, layer], 0, 0
        for word in range(code.shape[1]):
            ones = ones + np.bitwise_count(code[:, word]).astype(np.int32)
        for plane in range(QUERY_BITS):
            chosen = packed(levels >> plane & 1)
            for word in range(code.shape[1]):
                shared = shared + (np.bitwise_count(chosen[:, [word]] & code[:, word]).astype(np.int32) << plane)
        rounded = low + step * levels
        # Signs are twice the bits minus one.
        with_signs = (2 * (low * ones + step * shared) - rounded.sum(axis=1, keepdims=True)) / np.sqrt(queries.shape[1])
        middle += aligned[:, layer] * with_signs
        error += np.linalg.norm(turned - rounded, axis=1)[:, None] * np.abs(aligned[:, layer])
    # Room for floating-point error.
    error += 1e-9 * lengths[:, None] * (np.abs(aligned).sum(axis=1) + left) + 1e-9
    return middle - error, middle + error
