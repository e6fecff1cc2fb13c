"""Walks along a successor function, all walks at once, in a logarithmic number of rounds.

A next link gives every page at most one successor, so the links form a
functional graph: a walk from a page either reaches a page without successor
or runs into a cycle, where it stops before repeating a page. This module
answers, for many starts at once, which pages each walk visits and at what
distance, without stepping one link per job:

1. Jump tables by pointer doubling: ``J[k](u) = f^(2^k)(u)``. Each table is
   one self-join of the previous one and is stored, so the plans stay small.
   Doubling stops early when a table is empty (no walk is that long).
2. Cycle pages: once ``2^K`` reaches the number of pages with a successor,
   any page still ``2^K`` steps from somewhere lies on a cycle, so the image
   of ``J[K]`` is exactly the set of cycle pages. A second doubling spreads
   the least URL round each cycle as its label; the label's count is the
   cycle length.
3. Walk length per start by binary descent over the tables: the last page
   before the cycle (or the end) is found with one join per level.
4. Expansion: every walk row either stays or also emits the row ``2^k``
   further on, level by level from the highest, so each distance below the
   walk's length is produced exactly once; this is one lazy plan whose
   output is the answer itself.

Every table here has at most one row per page (or per start), and a walk
that holds a large share of all pages is split over tasks like any other
rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import durable, durable_counted


@dataclass
class JumpTables:
    """``levels[k]`` holds pairs (u, v) with v = f^(2^k)(u); ``cycle`` the cycle pages."""
    levels: list[DataFrame]
    cycle: DataFrame | None


def _compose(first: DataFrame, second: DataFrame) -> DataFrame:
    b = second.select(F.col("u").alias("v"), F.col("v").alias("w"))
    return first.join(b, "v").select("u", F.col("w").alias("v"))


def jump_tables(succ: DataFrame) -> JumpTables:
    """Pointer-doubling tables of ``succ`` (columns u, v; one row per u)."""
    base, n = durable_counted(succ.select("u", "v"))
    if n == 0:
        return JumpTables(levels=[], cycle=None)
    # 2^top steps from any page land on a cycle once top covers every tail.
    top = max(1, math.ceil(math.log2(n + 1)))
    levels, sizes = [base], [n]
    while len(levels) <= top:
        nxt, size = durable_counted(_compose(levels[-1], levels[-1]))
        if size == 0:
            return JumpTables(levels=levels, cycle=None)
        if size == sizes[-1]:
            # No walk ended between 2^(k-1) and 2^k steps, so every page left
            # leads into a cycle and its tail is shorter than their number.
            top = min(top, max(len(levels), math.ceil(math.log2(size + 1))))
        levels.append(nxt)
        sizes.append(size)
    cycle = durable(levels[-1].select(F.col("v").alias("u")).distinct())
    return JumpTables(levels=levels[:-1], cycle=cycle)


def cycle_lengths(tables: JumpTables) -> DataFrame:
    """``u, cycle_len`` for every page on a cycle."""
    spark = tables.levels[0].sparkSession if tables.levels else None
    if tables.cycle is None:
        return spark.createDataFrame([], "u string, cycle_len int") if spark else None
    on_cycle = tables.levels[0].join(tables.cycle, "u", "left_semi")
    label, n_cycle = durable_counted(on_cycle.select("u", "v", F.col("u").alias("m")))
    # A cycle is no longer than the number of cycle pages.
    rounds = max(1, math.ceil(math.log2(n_cycle + 1)))
    for _ in range(rounds):
        ahead = label.select(F.col("u").alias("v"), F.col("v").alias("v2"), F.col("m").alias("m2"))
        label = durable(label.join(ahead, "v").select(
            "u", F.col("v2").alias("v"), F.least("m", "m2").alias("m")))
    sizes = label.groupBy("m").agg(F.count(F.lit(1)).cast("int").alias("cycle_len"))
    return label.join(sizes, "m").select("u", "cycle_len")


def walks(tables: JumpTables, starts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Visit every walk from the pages in ``starts`` (column s).

    Returns ``(visits, ends)``. ``visits`` has (s, node, dist) for every page
    the walk from s reaches, dist 0 for s itself. ``ends`` has one row per
    start: s, n_pages (pages visited), last (the final page when the walk
    ran out of successors, else null) and cycle (whether it stopped before
    repeating a page).
    """
    starts = starts.select("s").distinct()
    depth = len(tables.levels)
    spark = starts.sparkSession
    if tables.cycle is not None:
        in_cycle = tables.cycle.select("u", F.lit(True).alias("z"))
        lengths = cycle_lengths(tables)
    else:
        in_cycle = spark.createDataFrame([], "u string, z boolean")
        lengths = spark.createDataFrame([], "u string, cycle_len int")

    # Binary descent: the last page of each walk that is not on a cycle.
    rows = (starts.join(in_cycle.withColumnRenamed("u", "s"), "s", "left")
            .select("s", F.col("s").alias("x"), F.lit(0).cast("long").alias("d"),
                    F.coalesce("z", F.lit(False)).alias("s_cycle")))
    flags = in_cycle.select(F.col("u").alias("_y"), F.col("z").alias("_yz"))
    for k in reversed(range(depth)):
        hop = (tables.levels[k].select(F.col("u").alias("x"), F.col("v").alias("_y"))
               .join(flags, "_y", "left"))
        take = F.col("_y").isNotNull() & ~F.coalesce(F.col("_yz"), F.lit(False)) \
            & ~F.col("s_cycle")
        rows = (rows.join(hop, "x", "left")
                .select("s", F.when(take, F.col("_y")).otherwise(F.col("x")).alias("x"),
                        F.when(take, F.col("d") + F.lit(1 << k)).otherwise(F.col("d")).alias("d"),
                        "s_cycle"))
    first = tables.levels[0].select(F.col("u").alias("x"), F.col("v").alias("_next")) \
        if depth else spark.createDataFrame([], "x string, _next string")
    ends = (rows.join(first, "x", "left")
            .join(lengths.withColumnRenamed("u", "s").withColumnRenamed("cycle_len", "_sl"),
                  "s", "left")
            .join(lengths.withColumnRenamed("u", "_next").withColumnRenamed("cycle_len", "_nl"),
                  "_next", "left"))
    ends = durable(ends.select(
        "s",
        F.when(F.col("s_cycle"), F.col("_sl"))
        .when(F.col("_next").isNull(), F.col("d") + 1)
        .otherwise(F.col("d") + 1 + F.col("_nl")).cast("long").alias("n_pages"),
        F.when(~F.col("s_cycle") & F.col("_next").isNull(), F.col("x")).alias("last"),
        (F.col("s_cycle") | F.col("_next").isNotNull()).alias("cycle")))

    # Expansion: each row keeps itself and may emit the row 2^k further on.
    visits = ends.select("s", F.col("s").alias("x"), F.lit(0).cast("long").alias("d"),
                         "n_pages")
    for k in reversed(range(depth)):
        hop = tables.levels[k].select(F.col("u").alias("x"), F.col("v").alias("_y"))
        step = 1 << k
        further = F.when(F.col("_y").isNotNull() & (F.col("d") + step < F.col("n_pages")),
                         F.struct(F.col("_y").alias("x"), (F.col("d") + step).alias("d")))
        visits = (visits.join(hop, "x", "left")
                  .select("s", "n_pages", F.explode(F.array(
                      F.struct(F.col("x"), F.col("d")), further)).alias("p"))
                  .where(F.col("p").isNotNull())
                  .select("s", "p.x", "p.d", "n_pages"))
    visits = durable(visits.select("s", F.col("x").alias("node"), F.col("d").alias("dist")))
    return visits, ends
