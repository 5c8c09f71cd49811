"""Array expressions whose work grows with the length of the array, not with its square."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 128


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also if a function within ``use`` reads it for every element."""
    return F.transform(F.array(value), use)[0]


def _running_block(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    def step(state: Column, value: Column) -> Column:
        now = F.coalesce(merge(F.get(state, F.size(state) - 1), value), value)
        return F.concat(state, F.array(now))

    return F.aggregate(values, F.array().cast("array<bigint>"), step)


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each of the whole numbers in ``values`` the merge (sum, maximum, ...) of all up to it.

    Appending to an array copies it, so it is done in short blocks, and then over the blocks' ends.
    """
    def in_blocks(v: Column) -> Column:
        last = F.floor((F.greatest(F.size(v), F.lit(1)) - 1) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda b: _running_block(F.slice(v, b * BLOCK + 1, F.lit(BLOCK)), merge))

    def joined(blocks: Column) -> Column:
        ends = _running_block(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1)), merge)
        return let(ends, lambda e: F.flatten(F.transform(
            blocks, lambda b, i: F.when(i == 0, b).otherwise(F.transform(b, lambda x: merge(F.get(e, i - 1), x))))))

    return let(let(values, in_blocks), joined)
