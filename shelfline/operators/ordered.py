"""Global positions, running sums and previous rows over a total order, spread over many tasks.

A window with ORDER BY but no PARTITION BY puts every row into one task. The
helpers here instead sort with a range-partitioned exchange (sampling splits
even one hot key over many partitions), tag each row with its partition and its
index inside the partition, and store the tagged rows in the shared checkpoint
folder so the tags never change on recomputation. A per-partition count or sum
is then at most one row per sort partition, so its prefix sum is a tiny table
that can be broadcast back with a known size bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import durable

PART = "_part"
IDX = "_idx"
_INDEX_BITS = 33
_INDEX_MASK = (1 << _INDEX_BITS) - 1


def tag_sorted(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort ``df`` and add the sort partition (``_part``) and index within it (``_idx``).

    ``order`` must be a total order (end it with a unique key) so positions
    are reproducible. The result is checkpointed.
    """
    mid = F.monotonically_increasing_id()
    tagged = (df.orderBy(*order)
              .withColumn("_mid", mid)
              .withColumn(PART, F.shiftright(F.col("_mid"), _INDEX_BITS))
              .withColumn(IDX, F.col("_mid").bitwiseAND(F.lit(_INDEX_MASK)))
              .drop("_mid"))
    return durable(tagged)


def _partition_offsets(tagged: DataFrame, weight: Column, name: str) -> DataFrame:
    """Per sort partition, the sum of ``weight`` over all earlier partitions.

    One row per non-empty sort partition: bounded by the number of shuffle
    partitions, never by the data, so it is always safe to broadcast.
    """
    per_part = tagged.groupBy(PART).agg(F.sum(weight).alias("_w"))
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select(PART, F.coalesce(F.sum("_w").over(earlier), F.lit(0)).cast("long")
                           .alias(name))


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "pos") -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order`` (no gaps, no repeats)."""
    tagged = tag_sorted(df, order)
    offsets = _partition_offsets(tagged, F.lit(1), "_off")
    return (tagged.join(F.broadcast(offsets), PART)
            .withColumn(name, (F.col("_off") + F.col(IDX) + F.lit(1)).cast("long"))
            .drop("_off", PART, IDX))


def with_running_sum(df: DataFrame, order: Sequence[Column | str], weight: str,
                     name: str = "cum_before") -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows strictly before each row."""
    tagged = tag_sorted(df, order)
    offsets = _partition_offsets(tagged, F.col(weight), "_off")
    inside = Window.partitionBy(PART).orderBy(IDX).rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.join(F.broadcast(offsets), PART)
            .withColumn(name, (F.col("_off") + F.coalesce(F.sum(weight).over(inside), F.lit(0)))
                        .cast("long"))
            .drop("_off", PART, IDX))


def with_previous(df: DataFrame, order: Sequence[Column | str], columns: Sequence[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each column: its value on the row just before, in ``order``.

    Inside a sort partition this is a lag over the partition; the first row of
    a partition takes the last row of the nearest earlier non-empty partition
    from a small broadcast table of partition tails.
    """
    tagged = tag_sorted(df, order)
    tail_struct = F.struct(*[F.col(c) for c in columns])
    tails = tagged.groupBy(PART).agg(F.max_by(tail_struct, F.col(IDX)).alias("_tail"))
    prev_part = Window.orderBy(PART)
    carried = tails.select(PART, F.lag("_tail").over(prev_part).alias("_carry"))
    inside = Window.partitionBy(PART).orderBy(IDX)
    out = tagged.join(F.broadcast(carried), PART)
    for c in columns:
        lagged = F.lag(F.col(c)).over(inside)
        out = out.withColumn(prefix + c, F.when(F.col(IDX) == 0, F.col("_carry")[c])
                             .otherwise(lagged))
    return out.drop("_carry", PART, IDX)


def with_running_max_before(df: DataFrame, order: Sequence[Column | str], column: str,
                            name: str) -> DataFrame:
    """Add ``name``: the greatest ``column`` over all rows strictly before each row."""
    tagged = tag_sorted(df, order)
    per_part = tagged.groupBy(PART).agg(F.max(column).alias("_m"))
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_part.select(PART, F.max("_m").over(earlier).alias("_carry"))
    inside = Window.partitionBy(PART).orderBy(IDX).rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.join(F.broadcast(carried), PART)
            .withColumn(name, F.greatest(F.col("_carry"), F.max(column).over(inside)))
            .drop("_carry", PART, IDX))
