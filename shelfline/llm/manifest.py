"""A Merkle manifest of a dataset: one root digest for all rows, and for each row a proof that it is in it.

Rows are leaves, ordered by key within their group. Every ARITY consecutive nodes are
joined to one until a group has a single node, and the groups' nodes are joined in the same
way to the root. Whoever holds the root can check a row with its proof alone (:func:`fold`).

The tree is cut into superblocks of consecutive leaves. A first exchange
reduces each of them to its top node. The tree above is smaller by that factor and is built
level by level. Then the leaves are cogrouped with the outer nodes that their superblock
needs, and each group finishes its levels, joins the proofs and folds the leaves up to the root.

Defined cases: a null is a value of its own in any column; null groups and keys come first; equal
keys are ordered by leaf, so repeated rows always give the same tree; an empty table
gives an empty manifest; columns that are not named are ignored, whatever they are called.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.joins import join_dimension
from shelfline.operators.ordered import with_position
from shelfline.session import durable, durable_counted

ARITY = 8
BLOCK_LEVELS = 4  # a superblock holds the nodes of so many levels, and so 4,096 leaves
DIGEST = 64  # characters of a digest
BROADCAST_BYTES = 32_000_000
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: its values one after another, each led by its byte count, so no two rows read alike."""
    texts = [value.cast("string") for value in values]
    written = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts]
    return F.sha2(F.concat(*(F.coalesce(value, F.lit("-")) for value in written)), 256)


def join_nodes(nodes: Sequence[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def fold(leaf: str, proof: str, turns: str) -> str:
    """The root that a leaf and its proof lead to.

    ``proof`` holds the digests of the siblings, lowest level first; ``turns`` has two digits
    a level: how many siblings stand before the node, and how many after it.
    """
    at = 0
    for before, after in zip(turns[::2], turns[1::2]):
        middle = at + DIGEST * int(before)
        end = middle + DIGEST * int(after)
        leaf = sha256((proof[at:middle] + leaf + proof[middle:end]).encode()).hexdigest()
        at = end
    return leaf


def _height(n: int) -> int:
    """How many times ``n`` nodes are joined until one is left."""
    height = 0
    while n > 1:
        n, height = -(-n // ARITY), height + 1
    return height


def _block_levels(leaves: Sequence[str], in_group: int, most: int) -> list[list[str]]:
    """All nodes of a superblock, level by level, from its leaves to its top node."""
    levels = [list(leaves)]
    for _ in range(min(most, _height(in_group))):
        below = levels[-1]
        levels.append([join_nodes(below[i:i + ARITY]) for i in range(0, len(below), ARITY)])
    return levels


def _climb(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join the nodes (tree, place, last, digest) of each tree; places run from 0 to last without gaps.

    Returns (tree, digest) of the top nodes, and for each given node its proof as (tree, place, proof, turns).
    """
    level, runs = durable(nodes), []
    highest = level.agg(F.max("last")).first()[0] or 0
    for _ in range(_height(highest + 1)):
        run = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda node: node.digest)
        runs.append(durable(level.groupBy("tree", "last", F.floor(F.col("place") / ARITY).alias("place")).agg(run.alias("run"))))
        # A tree that is down to one node keeps it while higher trees go on.
        joined = F.when(F.col("last") == 0, F.col("run")[0]).otherwise(F.sha2(F.array_join("run", ""), 256))
        level = runs[-1].select("tree", "place", F.floor(F.col("last") / ARITY).alias("last"), joined.alias("digest"))
    paths = level.select("tree", "place", F.lit("").alias("proof"), F.lit("").alias("turns"))
    for run in reversed(runs):
        siblings = F.array_join(F.filter("run", lambda _, i: i != F.col("at")), "")
        turn = F.when(F.col("last") > 0, F.concat(F.col("at"), F.size("run") - 1 - F.col("at"))).otherwise("")
        paths = durable(run.join(paths, ["tree", "place"]).select("*", F.posexplode("run").alias("at", "node")).select(
            "tree", (F.col("place") * ARITY + F.col("at")).alias("place"),
            F.concat(siblings, "proof").alias("proof"), F.concat(turn, "turns").alias("turns")))
    return level.select("tree", "digest"), paths


def dataset_manifest(docs: DataFrame, received: Mapping[str, str] | None = None, key: str = "doc_id",
                     group: str = "lang", columns: Sequence[str] = COLUMNS,
                     block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """For each row of ``docs``: its key, leaf, subroot (its group's node), root, proof, turns, folded_root, verified.

    To check values that came back from elsewhere, name in ``received`` for each such column the one that holds them.
    The leaf made of them is folded with the manifest's siblings, and verified says whether that gives the root.
    """
    received, block_leaves = received or {}, ARITY ** block_levels
    leaves = durable(docs.select(
        F.col(key).alias("key"), F.col(group).alias("group"), leaf_digest([F.col(c) for c in columns]).alias("leaf"),
        leaf_digest([F.col(received.get(c, c)) for c in columns]).alias("received")))
    placed = with_position(leaves, ["group", "key", "leaf", "received"], "position")
    groups = durable(placed.groupBy(F.col("group").alias("own_group")).agg(
        F.min("position").alias("tree"), F.count(F.lit(1)).alias("in_group")))
    longest = groups.agg(F.max(F.octet_length(F.col("own_group").cast("string")))).first()[0] or 0
    at = F.col("position") - F.col("tree")
    # A tree is named by the position of its first leaf, and so is a superblock.
    placed = durable(join_dimension(placed, groups, F.col("group").eqNullSafe(F.col("own_group")), "inner",
                                    BROADCAST_BYTES // (longest + 16))
                     .select("key", "leaf", "received", "tree", "in_group", at.alias("at"),
                             (F.col("position") - at % block_leaves).alias("block")))

    def reduce_block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        first = rows.iloc[0]
        top = _block_levels(rows["leaf"], first["in_group"], block_levels)[-1]
        return pd.DataFrame({"tree": first["tree"], "place": first["at"] // block_leaves,
                             "last": (first["in_group"] - 1) // block_leaves, "digest": top})

    subroots, inside = _climb(placed.groupBy("block").applyInPandas(
        reduce_block, "tree long, place long, last long, digest string"))
    subroots, n_groups = durable_counted(with_position(subroots, ["tree"], "place"))
    roots, across = _climb(subroots.select(F.lit(0).alias("tree"), (F.col("place") - 1).alias("place"),
                                           F.lit(n_groups - 1).alias("last"), "digest"))
    root = (roots.first() or {"digest": ""})["digest"]
    above = subroots.join(across.select((F.col("place") + 1).alias("place"), F.col("proof").alias("upper_proof"),
                                        F.col("turns").alias("upper_turns")), "place").drop("place")
    proof_bytes = DIGEST * (ARITY - 1) * _height(n_groups) + 2 * DIGEST
    outer = join_dimension(inside, above, "tree", "inner", BROADCAST_BYTES // proof_bytes).select(
        (F.col("tree") + F.col("place") * block_leaves).alias("block"), F.col("digest").alias("subroot"),
        F.concat("proof", "upper_proof").alias("proof"), F.concat("turns", "upper_turns").alias("turns"))

    def finish_block(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows, outer = rows.sort_values("at", ignore_index=True), outer.iloc[0]
        levels = _block_levels(rows["leaf"], rows["in_group"][0], block_levels)
        proofs, turns = [], []
        for i in range(len(rows)):
            proof, turn = [], []
            for level in levels[:-1]:
                at = i % ARITY
                run = level[i - at:i - at + ARITY]
                turn.append(f"{at}{len(run) - 1 - at}")
                del run[at]
                proof += run
                i //= ARITY
            proofs.append("".join(proof) + outer["proof"])
            turns.append("".join(turn) + outer["turns"])
        folded = list(map(fold, rows["received"], proofs, turns))
        return pd.DataFrame({"key": rows["key"], "leaf": rows["leaf"], "subroot": outer["subroot"], "root": root,
                             "proof": proofs, "turns": turns, "folded_root": folded, "verified": [f == root for f in folded]})

    key_type = docs.schema[key].dataType.simpleString()
    return (placed.groupBy("block").cogroup(outer.groupBy("block")).applyInPandas(
        finish_block, f"key {key_type}, leaf string, subroot string, root string, proof string, turns string, "
                      "folded_root string, verified boolean").withColumnRenamed("key", key))
