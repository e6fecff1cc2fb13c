"""Shared steps of the exact Jaccard joins over token sets.

Equal sets are one node, named by its signature. Tokens are ordered by rarity: the
most frequent ones, counted over the whole input, come last. Two sets that are
similar enough then share one of their first tokens, so every first token forms a
region of the nodes that hold it. The node in which the token comes
earliest is the region's pivot, and all regions of one pivot form its cell. Similar
sets always meet in a cell, where an operator compares whole sets.

A cell above CELL_TOKENS is cut into blocks which meet pair by pair, so that no
task ever holds more than two blocks, however large a group of near copies is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.text_hash import SETS_AT_ONCE, TOKEN_BITS, TokenSets, blocks, mix
from shelfline.session import durable

SIMILAR_PERCENT = 80
FREQUENT_TOKENS = 500_000  # the order knows the counts of at most this many tokens, the most frequent
COUNTED_AT_ONCE = 2_000_000
REMEMBERED_NODES = 500_000  # sets a task recalls, to send equal ones on once
CELL_TOKENS = 1_000_000
BROADCAST_NODES = 1_000_000
SMALL_REGION = 4096
LARGE_REGION = 1_000_000  # rows; a region above this is not held in memory
NEXT_IN_SIZE = 16
MET_AT_ONCE = 200_000
SKETCHED_TOKENS = 300  # sketches of larger sets say nothing
FIRST_TOKEN = np.dtype([("token", np.int64), ("node", np.int64), ("low", np.int64), ("high", np.int64),
                        ("size", np.int32), ("place", np.int32)])
PACKED_AT_ONCE = 200_000
BLOCK_SHIFT = 49  # regions have 62-bit numbers, so this makes 8,192 blocks of them
OWN_BLOCK = 1 << 62  # regions numbered from here on are blocks of their own
OWN_BLOCKS = 4096  # as many of the most frequent tokens have one

SetsOf = Callable[[list[bytes]], TokenSets]


def similar(shared: np.ndarray, size: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the Jaccard similarity reaches SIMILAR_PERCENT, in whole numbers."""
    return 100 * shared >= SIMILAR_PERCENT * (size + other - shared)


def _sets(batches: Iterator[pa.RecordBatch], sets_of: SetsOf) -> Iterator[tuple[pa.Array, TokenSets]]:
    """The token sets of (doc_id, text) batches, block by block."""
    for batch in batches:
        for first, texts in blocks(batch.column(1).to_pylist()):
            yield batch.column(0).slice(first, len(texts)), sets_of(texts)


def scan_nodes(docs: DataFrame, sets_of: SetsOf) -> tuple[DataFrame, DataFrame]:
    """All sets as (doc_id, part, node, size), and token counts as (token, n).

    Tokens are counted over different sets, but only where a task sees them
    repeatedly; the rest are rare, and their order does not matter.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, waiting, held = set(), [], 0

        def counts() -> pa.RecordBatch:
            tokens, n = np.unique(np.concatenate(waiting), return_counts=True)
            often = n > 1
            total = int(often.sum())
            return pa.RecordBatch.from_arrays(
                [pa.nulls(total, ids.type), pa.nulls(total, pa.int32()),
                 pa.array(tokens[often].view(np.int64)), pa.array(n[often])], ["doc_id", "part", "node", "size"])

        ids = None
        for ids, sets in _sets(batches, sets_of):
            nodes, sizes = sets.signatures(), sets.sizes()
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(sets.owner)), pa.array(sets.part.astype(np.int32)), pa.array(nodes),
                 pa.array(sizes)], ["doc_id", "part", "node", "size"])
            new = np.fromiter((n not in seen and not seen.add(n) for n in nodes.tolist()), bool, len(nodes))
            waiting.append(sets.tokens[np.repeat(new, sizes)])
            held += len(waiting[-1])
            if held > COUNTED_AT_ONCE:
                yield counts()
                seen, waiting, held = set(), [], 0
        if held:
            yield counts()

    found = durable(docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, part int, node long, size long"))
    tokens = found.filter("part is null").groupBy(F.col("node").alias("token")).agg(F.sum("size").alias("n"))
    return found.filter("part is not null"), tokens


def frequent_tokens(tokens: DataFrame) -> np.ndarray:
    """The most frequent tokens, rarest of them first; at most FREQUENT_TOKENS."""
    tokens = durable(tokens)
    levels = {r["level"]: r["n"] for r in tokens.groupBy(F.floor(F.log2("n") * 8).alias("level"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    held, least = 0, None
    for level in sorted(levels, reverse=True):
        held += levels[level]
        if held > FREQUENT_TOKENS:
            break
        least = level
    if least is None:
        return np.zeros(0, np.uint64)
    table = tokens.filter(F.floor(F.log2("n") * 8) >= least).toArrow()
    token, n = (table.column(c).to_numpy() for c in ("token", "n"))
    return token[np.lexsort((token, n))].astype(np.uint64)


class RarityOrder:
    """Renames tokens so that their numeric order is their order of rarity."""

    def __init__(self, frequent: np.ndarray):
        self._frequent = frequent
        self._order = np.argsort(frequent)
        self._sorted = frequent[self._order]
        # The place of one frequent token for each value of the last bits, or -1.
        self._place = np.full(1 << 22, -1, np.int32)
        self._place[frequent & np.uint64((1 << 22) - 1)] = np.arange(len(frequent))

    def codes(self, sets: TokenSets) -> np.ndarray:
        """The sets' tokens renamed, each set sorted by them; sets keep their bounds."""
        codes = sets.tokens >> np.uint64(1)
        if len(self._frequent):
            place = self._place[sets.tokens & np.uint64((1 << 22) - 1)]
            maybe = np.flatnonzero(place >= 0)
            place, tokens = place[maybe], sets.tokens[maybe]
            other = np.flatnonzero(self._frequent[place] != tokens)  # not frequent, or another has its place
            at = np.minimum(np.searchsorted(self._sorted, tokens[other]), len(self._sorted) - 1)
            place[other] = np.where(self._sorted[at] == tokens[other], self._order[at], -1)
            found = place >= 0
            codes[maybe[found]] = np.uint64(1 << (TOKEN_BITS - 1)) + place[found].astype(np.uint64)
        for first in range(0, len(sets.owner), SETS_AT_ONCE):
            bounds = sets.bounds[first:first + SETS_AT_ONCE + 1]
            number = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
            run = codes[bounds[0]:bounds[-1]]
            run[:] = np.sort((number << np.uint64(TOKEN_BITS)) | run) & np.uint64((1 << TOKEN_BITS) - 1)
        return codes


def prefix_lengths(sizes: np.ndarray) -> np.ndarray:
    """How many first tokens of a set must be compared to miss no similar set."""
    return np.where(sizes > 0, sizes - (SIMILAR_PERCENT * sizes + 99) // 100 + 1, 0)


def _may_be_similar(rows: dict[str, np.ndarray], i: np.ndarray | int, j: np.ndarray) -> np.ndarray:
    """Those of ``j`` that can be similar to their row in ``i`` if the token that made them meet is the first they share."""
    size, other = rows["size"][i], rows["size"][j]
    total = size + other
    most_different = total - 2 * -(-SIMILAR_PERCENT * total // (100 + SIMILAR_PERCENT))
    different = np.bitwise_count(rows["low"][i] ^ rows["low"][j]) + np.bitwise_count(rows["high"][i] ^ rows["high"][j])
    near = (different <= most_different) | (np.maximum(size, other) > SKETCHED_TOKENS)
    shared = np.minimum(size - rows["place"][i], other - rows["place"][j])
    return near & similar(shared, size, other)


def _join_groups(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of each pair of rows; ``root`` holds the first row of every row's group."""
    while len(apart := np.flatnonzero(root[i] != root[j])):
        i, j = i[apart], j[apart]
        np.minimum.at(root, np.maximum(root[i], root[j]), np.minimum(root[i], root[j]))
        while (root[root] != root).any():
            root[:] = root[root]


def _gathered(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[dict[str, np.ndarray]]:
    """The columns of the batches, joined until they hold ``n_rows`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
        if held and (batch is None or sum(b.num_rows for b in held) >= n_rows):
            table, held = pa.Table.from_batches(held), []
            yield {c: table.column(c).to_numpy() for c in table.column_names}


def _region_numbers(codes: np.ndarray, n_frequent: int) -> np.ndarray:
    """A number for each token's region: spread evenly, but above OWN_BLOCK for the most frequent tokens."""
    own = codes >= np.uint64((1 << TOKEN_BITS - 1) + max(0, n_frequent - OWN_BLOCKS))
    return np.where(own, codes + np.uint64(OWN_BLOCK), mix(codes) >> np.uint64(2)).view(np.int64)


def _packed(rows: np.ndarray) -> pa.RecordBatch:
    """First tokens as (block, rows), one row for all that fall into a block, since single ones are slow to shuffle."""
    rows = rows[np.argsort(rows["token"])]
    block = np.where(rows["token"] < OWN_BLOCK, rows["token"] >> BLOCK_SHIFT, rows["token"])
    first = np.flatnonzero(np.diff(block, prepend=-1))
    offsets = (np.append(first, len(rows)) * FIRST_TOKEN.itemsize).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])
    return pa.RecordBatch.from_arrays([pa.array(block[first]), packed], ["block", "rows"])


def _in_token_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed first tokens, block after block, as single rows in order of their token.

    A block is held whole, unless it is that of a single frequent token.
    """
    block, held, size = None, [], 0

    def ordered() -> pa.RecordBatch:
        rows = np.frombuffer(b"".join(held), FIRST_TOKEN)
        rows = rows[np.argsort(rows["token"])]
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(rows[c])) for c in rows.dtype.names],
                                          list(rows.dtype.names))

    for batch in batches:
        for key, packed in zip(*(column.to_pylist() for column in batch.columns)):
            if held and (key != block or key >= OWN_BLOCK and size > PACKED_AT_ONCE * FIRST_TOKEN.itemsize):
                yield ordered()
                held, size = [], 0
            block = key
            held.append(packed)
            size += len(packed)
    if held:
        yield ordered()


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First tokens in order -> (pivot, node) of each group of nodes in a region that may be similar.

    A group's pivot is its least node, so that the regions where the same sets meet again mostly name the same pivot.
    Nodes are compared by length, position and sketch. In a region above SMALL_REGION nodes each first meets its
    NEXT_IN_SIZE neighbours in size, which settles groups of near copies; only the others meet all that have a fitting
    length, and all that may be similar to any form one group. Regions above LARGE_REGION nodes stay whole.
    """
    waiting, large, pivot = None, None, None

    def pairs(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        token, n = rows["token"], len(rows["token"])
        by_size = np.lexsort((rows["size"], token))
        own = {c: rows[c][by_size] for c in ("size", "place", "low", "high")}
        own |= {c: own[c].view(np.uint64) for c in ("low", "high")}
        first = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]])) if n else np.zeros(0, int)
        sizes = np.diff(np.append(first, n))
        most_steps, near = np.repeat(np.where(sizes > SMALL_REGION, NEXT_IN_SIZE, n), sizes), np.zeros(n, bool)
        root = np.arange(n)
        # Each set meets the next larger ones in turn, until they are too large for it.
        i, k = np.arange(n), 1
        while len(i := i[:np.searchsorted(i, n - k)]):
            i = i[(token[i + k] == token[i]) & (100 * own["size"][i] >= SIMILAR_PERCENT * own["size"][i + k])
                  & (k <= most_steps[i])]
            found = i[_may_be_similar(own, i, i + k)]
            near[found] = near[found + k] = True
            _join_groups(root, found, found + k)
            k += 1
        for start, end in zip(first[sizes > SMALL_REGION], (first + sizes)[sizes > SMALL_REGION]):
            size = own["size"][start:end]
            for i in start + np.flatnonzero(~near[start:end]):
                fitting = np.arange(*(start + np.searchsorted(size, [
                    -(-SIMILAR_PERCENT * own["size"][i] // 100), 100 * own["size"][i] // SIMILAR_PERCENT + 1])))
                found = fitting[_may_be_similar(own, i, fitting) & (fitting != i)]
                near[found] = True
                near[i] |= len(found) > 0
            together = start + np.flatnonzero(near[start:end])
            root[together] = together[:1]
        group, node = root[near], rows["node"][by_size[near]]
        order = np.lexsort((node, group))
        group, node = group[order], node[order]
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else group
        return np.repeat(node[first], np.diff(np.append(first, len(node)))), node

    def batch_of(pivots: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        other = pivots != nodes
        return pa.RecordBatch.from_arrays([pa.array(pivots[other]), pa.array(nodes[other])], ["pivot", "node"])

    for rows in _gathered(batches, MET_AT_ONCE):
        if large is not None:
            n = int(np.searchsorted(rows["token"], large, side="right"))
            yield batch_of(np.full(n, pivot), rows["node"][:n])
            rows = {c: v[n:] for c, v in rows.items()}
        if waiting is not None:
            rows = {c: np.concatenate([waiting[c], v]) for c, v in rows.items()}
        if not len(rows["token"]):
            continue
        last = int(np.searchsorted(rows["token"], rows["token"][-1]))
        yield batch_of(*pairs({c: v[:last] for c, v in rows.items()}))
        waiting, large = {c: v[last:] for c, v in rows.items()}, None
        if len(waiting["token"]) > LARGE_REGION:  # may go on for many batches, so it is not held
            large, pivot = waiting["token"][0], waiting["node"][0]
            yield batch_of(np.full(len(waiting["node"]), pivot), waiting["node"])
            waiting = None
    if waiting is not None:
        yield batch_of(*pairs(waiting))


def cells(docs: DataFrame, sets_of: SetsOf, frequent: np.ndarray) -> DataFrame:
    """(pivot, node) for all nodes that may have a similar one, the pivots among them."""
    order = docs.sparkSession.sparkContext.broadcast(frequent)

    def first_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, seen, waiting, held = RarityOrder(order.value), set(), [], 0
        for _, sets in _sets(batches, sets_of):
            if len(seen) > REMEMBERED_NODES:
                seen.clear()
            codes, nodes, sizes = rarity.codes(sets), sets.signatures(), sets.sizes()
            new = np.fromiter((n not in seen and not seen.add(n) for n in nodes.tolist()), bool, len(nodes))
            lengths = np.where(new, prefix_lengths(sizes), 0)
            rows = np.empty(int(lengths.sum()), FIRST_TOKEN)
            rows["place"] = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            rows["token"] = _region_numbers(codes[np.repeat(sets.bounds[:-1], lengths) + rows["place"]], len(order.value))
            low, high = (np.where(sizes <= SKETCHED_TOKENS, bits, 0) for bits in sets.sketches())
            for name, values in (("node", nodes), ("size", sizes), ("low", low), ("high", high)):
                rows[name] = np.repeat(values, lengths)
            waiting.append(rows)
            held += len(rows)
            if held > PACKED_AT_ONCE:
                yield _packed(np.concatenate(waiting))
                waiting, held = [], 0
        if held:
            yield _packed(np.concatenate(waiting))

    met = durable(docs.select("doc_id", "text").mapInArrow(first_tokens, "block long, rows binary")
                  .repartition("block").sortWithinPartitions("block")
                  .mapInArrow(lambda batches: _meet(_in_token_order(batches)), "pivot long, node long").distinct())
    return met.union(met.select("pivot", F.col("pivot").alias("node")).distinct())


def join_cells(docs: DataFrame, sets_of: SetsOf, frequent: np.ndarray, members: DataFrame,
               compare: Callable[[np.ndarray, np.ndarray, np.ndarray, int], list[tuple[int, int]]]) -> DataFrame:
    """Run ``compare`` on each cell; returns its pairs as (node, other).

    ``members`` has pivot, node, size and turn, the (doc_id, part) where the node stands first. A cell's nodes come
    in that order. ``compare`` gets all codes of the cell, the bounds of its sets, their nodes and the pivot's place.
    Texts travel to the cells instead of their sets, which are larger.
    """
    order = docs.sparkSession.sparkContext.broadcast(frequent)
    totals = members.groupBy("pivot").agg(F.ceil(F.sum("size") / CELL_TOKENS).cast("int").alias("n_blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")
    numbers = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    others = F.transform(numbers, lambda k: F.struct(F.least(k, own).alias("a"), F.greatest(k, own).alias("b")))
    every = F.flatten(F.transform(numbers, lambda a: F.transform(
        F.sequence(a, F.col("n_blocks") - 1), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    placed = durable(members.join(totals, "pivot")
                     .withColumn("blocks", F.explode(F.when(F.col("node") == F.col("pivot"), every).otherwise(others)))
                     .select(F.col("turn.doc_id").alias("doc_id"), "turn.part", "pivot", "blocks.a", "blocks.b", "node"))
    side = F.broadcast(placed) if placed.count() <= BROADCAST_NODES else placed
    by_line = F.when(F.col("part") < 0, F.col("text")).otherwise(F.get(F.split("text", "\n"), F.col("part")))
    filled = (docs.select("doc_id", "text").join(side, "doc_id")
              .select("node", by_line.alias("text"), "pivot", "a", "b", "doc_id", "part")
              .repartition("pivot", "a", "b").sortWithinPartitions("pivot", "a", "b", "doc_id", "part", "node")
              .select("node", "text", "pivot", "a", "b"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, key, nodes, held = RarityOrder(order.value), None, [], []

        def pairs() -> list[tuple[int, int]]:
            if len(nodes) < 2:
                return []
            bounds = np.concatenate([[0], np.cumsum([len(s) for s in held])])
            return compare(np.concatenate(held), bounds, np.array(nodes), nodes.index(key[0]))

        def batch_of(found: list[tuple[int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)],
                                              ["node", "other"])

        for batch in batches:
            keys, found, at = list(zip(*(batch.column(k).to_pylist() for k in (2, 3, 4)))), [], 0
            for ids, sets in _sets([batch], sets_of):
                codes = rarity.codes(sets)
                for i, node in enumerate(ids.to_pylist()):
                    if keys[at] != key:
                        found += pairs()
                        key, nodes, held = keys[at], [], []
                    nodes.append(node)
                    held.append(codes[sets.bounds[i]:sets.bounds[i + 1]])
                    at += 1
            yield batch_of(found)
        yield batch_of(pairs())

    return filled.mapInArrow(join, "node long, other long").filter("node <> other")


class Overlaps:
    """Counts the tokens that one set of a cell shares with others."""

    def __init__(self, codes: np.ndarray, bounds: np.ndarray):
        self._tokens = np.unique(codes, return_inverse=True)[1]
        self._marked = np.zeros(int(self._tokens.max(initial=0)) + 1, bool)
        self._bounds = bounds

    def with_all(self, i: int) -> np.ndarray:
        own = self._tokens[self._bounds[i]:self._bounds[i + 1]]
        self._marked[own] = True
        total = np.concatenate([[0], np.cumsum(self._marked[self._tokens])])
        self._marked[own] = False
        return total[self._bounds[1:]] - total[self._bounds[:-1]]
