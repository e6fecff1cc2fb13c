"""Joins to a dimension, broadcast only when the dimension's size has been checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension with at most this many rows is broadcast to every task; a larger
# one is joined with a shuffle on the key instead.
BROADCAST_MAX_ROWS = 500_000


def small_enough(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, counted where they are by partial sums."""
    return df.count() <= max_rows


def join_dimension(facts: DataFrame, dim: DataFrame, on: str | list[str] | Column,
                   how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``facts`` to ``dim``, broadcasting ``dim`` only if its row count is bounded."""
    side = F.broadcast(dim) if small_enough(dim, max_rows) else dim
    return facts.join(side, on, how)
