"""Sort and partition keys that let a range partitioner split runs of equal keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(df: DataFrame) -> Column:
    """A 64-bit hash of the whole row: equal only for equal rows (or by chance)."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])


def tie_breakers(df: DataFrame, seed: int = 7) -> list[Column]:
    """Two trailing sort keys for an order whose ties may be in any order.

    A range partitioner keeps equal sort keys in one partition, so a busy
    instant (or many copies of one row) would land in a single task. The row
    hash spreads distinct rows that tie; a seeded random number spreads exact
    copies, whose relative order cannot be observed. A recomputed task draws
    the same numbers only when its input arrives in the same order, as it
    does from a file scan and the narrow steps after it; use these keys on
    such inputs, and ``spread_key`` after a shuffle.
    """
    return [row_hash(df), F.rand(seed)]


def spread_key(df: DataFrame, *cols: str) -> list[Column]:
    """Range-partitioning keys for a write partitioned by ``cols``.

    The row hash after the partition columns lets one busy partition value
    be written by several tasks, while every task holds a contiguous range
    of values (few files each). Deterministic for any input.
    """
    return [F.col(c) for c in cols] + [row_hash(df)]
