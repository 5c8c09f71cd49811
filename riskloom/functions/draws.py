"""Reproducible pseudo-random draws from a hash of a seed and a key.

Draws depend only on the key, never on row order or partitioning, so labels
and splits are identical across runs and cluster shapes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash32(seed: int | str, tag: str, key: Column) -> Column:
    """First 8 hex digits of md5("<seed>:<tag>:<key>") as an unsigned integer."""
    text = F.concat(F.lit(f"{seed}:{tag}:"), key)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def uniform_draw(seed: int | str, tag: str, key: Column) -> Column:
    """A draw in [0, 1): ``hash32`` divided by 2^32."""
    return hash32(seed, tag, key) / F.lit(float(2 ** 32))
