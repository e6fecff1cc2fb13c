"""Mixing sources to target weights.

Each source gets a target in words from its weight. Its documents fall into
hashed blocks, of which as many are drawn as meet the target. A splitting
tree then deals the drawn blocks to output shards: every node hands a uniformly random
half of its blocks to each child, so that the sources of each shard follow the
multivariate hypergeometric distribution and all quotas stay exact. Shards draw
disjoint blocks, and are shuffled by themselves.

Defined cases: a null text has size 0; null sources form one source, last in
order; repeated rows and repeated ids fall into one block and are taken together;
an empty table gives an empty result; all columns are kept, but for those named like
one that is added. Names that start with an underscore are used inside. A caller
who cannot rule out such names packs the columns to keep into one struct.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.session import durable

WEIGHTS = (3, 1, 2)  # by source in code point order, repeating
TOTAL_SHARE = 1.5  # words of the mix by words of the input
MAX_COPIES = 2
BLOCKS = 1024  # per source
SHARD_WORDS = 10_000_000
BROADCAST_ROWS = 1_000_000
SEED = 20240501


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   total_share: float = TOTAL_SHARE) -> DataFrame:
    """Add number and target to one row per source (_source, source_size).

    Sources share the total by weight; what goes beyond MAX_COPIES times a source's
    size is shared again by the others. With sources ordered by that limit for each unit of
    weight, those held at it come first, which running sums find without repetition.
    """
    in_order = Window.orderBy(F.col("_source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), "number")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0)))
             / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0))))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    share = F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.col("_level"))).over(everything)
    return (sizes.withColumn("number", F.row_number().over(in_order) - 1)
            .withColumn("_weight", weight).withColumn("_limit", MAX_COPIES * F.col("source_size"))
            .withColumn("_level", level)
            .withColumn("target", F.coalesce(F.least(share * F.col("_weight"), F.col("_limit")),
                                             F.col("_limit")).cast("double"))
            .drop("_weight", "_limit", "_level"))


def drawn_blocks(blocks: DataFrame, targets: DataFrame) -> DataFrame:
    """The blocks each source gives: (number, turn, copy, _block), turn counting from 0.

    Blocks come in a random order, first all once, then all again if the target needs that.
    One that would exceed the target is skipped; the smallest one skipped is still taken
    in the end if that comes nearer to the target.
    """
    offered = (blocks.alias("b").join(targets.alias("t"), F.col("b._source").eqNullSafe(F.col("t._source")))
               .withColumn("copy", F.explode(F.when(F.col("target") > F.col("source_size"), F.array(F.lit(0), F.lit(1)))
                                             .otherwise(F.array(F.lit(0)))))
               .groupBy("number", "target").agg(F.sort_array(F.collect_list(F.struct(
                   "copy", F.xxhash64(F.lit(SEED), "copy", "number", "_block").alias("draw"), "_block", "words")))
                   .alias("offered")))
    taken = F.expr("""aggregate(offered, struct(target as open, filter(offered, b -> false) as taken),
        (state, b) -> if(b.words <= state.open,
                         struct(state.open - b.words as open, concat(state.taken, array(b)) as taken), state),
        state -> concat(state.taken, filter(
            slice(array_sort(array_except(offered, state.taken), (a, b) -> int(sign(a.words - b.words))), 1, 1),
            b -> b.words < 2 * state.open)))""")
    return (offered.select("number", F.posexplode(taken).alias("turn", "b"))
            .select("number", "turn", "b.copy", "b._block"))


def shard_quotas(drawn: DataFrame, levels: int) -> DataFrame:
    """Deal the sources' draws to 2 ** levels shards: (shard, number, turn)."""
    node = (drawn.agg(F.sort_array(F.collect_list("number")).alias("draws"))
            .select(F.lit(0).alias("shard"), "draws"))
    for level in range(levels):
        node = node.withColumn("draws", F.array_sort(F.transform("draws", lambda number, i: F.struct(
            F.xxhash64(F.lit(SEED + level), "shard", i).alias("draw"), number.alias("number")))))
        half = F.floor(F.size("draws") / 2).cast("int")
        node = node.select(F.posexplode(F.array(
            F.slice("draws", F.lit(1), half), F.slice("draws", half + 1, F.size("draws")))).alias("side", "half"),
            "shard").select((F.col("shard") * 2 + F.col("side")).alias("shard"),
                            F.transform("half", lambda x: x["number"]).alias("draws"))
    next_turn = Window.partitionBy("number").orderBy("shard", "place")
    return (node.select("shard", F.posexplode("draws").alias("place", "number"))
            .withColumn("turn", F.row_number().over(next_turn) - 1).drop("place"))


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
             source: str = "source") -> DataFrame:
    """``docs`` with size, source_size, target (in words) and draws, one (shard, copy) per time taken."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = (docs.withColumn("size", words)
             .withColumn("_block", F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), F.lit(BLOCKS)).cast("int")))
    blocks = durable(sized.groupBy(F.col(source).alias("_source"), "_block").agg(F.sum("size").alias("words")))
    targets = durable(source_targets(blocks.groupBy("_source").agg(F.sum("words").alias("source_size")),
                                     weights, total_share))
    total = targets.agg(F.sum("target")).first()[0] or 0
    drawn = durable(drawn_blocks(blocks, targets))
    quotas = shard_quotas(drawn, max(0, math.ceil(math.log2(max(1, total / SHARD_WORDS)))))
    draws = (drawn.join(quotas, ["number", "turn"]).groupBy("number", "_block")
             .agg(F.sort_array(F.collect_list(F.struct("shard", "copy"))).alias("draws")))
    plan = durable(blocks.alias("b").join(targets.alias("t"), F.col("b._source").eqNullSafe(F.col("t._source")))
                   .select("t._source", F.col("_block").alias("_planned"), "number", "source_size", "target")
                   .join(draws.withColumnRenamed("_block", "_planned"), ["number", "_planned"], "left")
                   .drop("number"))
    side = F.broadcast(plan) if plan.count() <= BROADCAST_ROWS else plan
    return (sized.join(side, F.col(source).eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_planned")))
            .withColumn("draws", F.coalesce("draws", F.array().cast("array<struct<shard: int, copy: int>>")))
            .drop("_source", "_block", "_planned"))


def mixed_documents(planned: DataFrame) -> DataFrame:
    """One row per document taken, with its shard and its random place there (``mix_order``)."""
    return (planned.withColumn("_draw", F.explode("draws")).withColumn("shard", F.col("_draw.shard"))
            .withColumn("mix_order", F.xxhash64(F.lit(SEED), "_draw.copy", "doc_id")).drop("_draw", "draws"))


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """The mix shard by shard, each in its random order, so that the copies of a document stand apart.

    Sorting by range splits large shards over several tasks.
    """
    return mixed.orderBy("shard", "mix_order")
