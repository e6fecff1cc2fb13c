"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join over the word sets of all lines: tokens are ordered by
rarity, lines meet where they share a token of their prefixes, and a pair is
verified only if its lengths and the positions of its shared tokens still allow enough
overlap. Lines are ordered by document id and place. One is removed if
any line before it is similar enough, whether that one stays or not, so the result
does not depend on the order of work.

Defined cases: lines without a word always stay, and so do null texts; rows without an
id are left as they are; rows that repeat an id and its lines count as one document; an
empty table gives an empty result; all columns are kept.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm import similar_sets as S
from shelfline.llm.text_hash import line_sets
from shelfline.session import durable

MIN_WORDS = 1


def repeated_in_cell(codes: np.ndarray, bounds: np.ndarray, nodes: np.ndarray, pivot: int) -> list[tuple[int, int]]:
    """(node, earlier similar node) for each set of the cell that has one; sets come in corpus order."""
    overlaps, sizes = S.Overlaps(codes, bounds), np.diff(bounds)
    lengths = S.prefix_lengths(sizes)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    owner = np.repeat(np.arange(len(nodes)), lengths)
    tokens = codes[np.repeat(bounds[:-1], lengths) + place]
    earlier = np.full(len(nodes), -1)
    near = S.similar(overlaps.with_all(pivot), sizes, sizes[pivot])
    earlier[pivot + 1:][near[pivot + 1:]] = pivot
    for i in np.flatnonzero(earlier < 0)[1:].tolist():
        low, high = S.SIMILAR_PERCENT * sizes[i], 100 * sizes[i]
        fits = (100 * sizes[:i] >= low) & (S.SIMILAR_PERCENT * sizes[:i] <= high)
        own = codes[bounds[i]:bounds[i] + lengths[i]]
        upto = np.searchsorted(owner, i)
        at = np.minimum(np.searchsorted(own, tokens[:upto]), len(own) - 1)
        hit = np.flatnonzero((own[at] == tokens[:upto]) & fits[owner[:upto]])
        hit = hit[np.unique(owner[hit], return_index=True)[1]]  # the first token shared with each line
        left = 1 + np.minimum(sizes[i] - at[hit], sizes[owner[hit]] - place[hit]) - 1
        hit = hit[S.similar(left, sizes[i], sizes[owner[hit]])]
        if len(hit):
            found = owner[hit][S.similar(overlaps.with_all(i)[owner[hit]], sizes[i], sizes[owner[hit]])]
            if len(found):
                earlier[i] = found[0]
    return [(int(nodes[i]), int(nodes[earlier[i]])) for i in np.flatnonzero(earlier >= 0)]


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, removed): the numbers of the lines that repeat an earlier one, for documents that have any."""
    docs = docs.filter("doc_id is not null")
    sets_of = partial(line_sets, min_words=MIN_WORDS)
    found, tokens = S.scan_nodes(docs, sets_of)
    frequent = S.frequent_tokens(tokens)
    firsts = found.groupBy("node").agg(F.min(F.struct("doc_id", "part")).alias("turn"), F.first("size").alias("size"),
                                       F.count(F.lit(1)).alias("n_lines"))
    firsts = durable(firsts)
    members = durable(S.cells(docs, sets_of, frequent).join(firsts, "node").select("pivot", "node", "size", "turn"))
    later = S.join_cells(docs, sets_of, frequent, members, repeated_in_cell).select("node").distinct()
    # Only sets that stand in several lines or resemble an earlier one can take a line out.
    marked = (firsts.join(later.withColumn("repeats", F.lit(True)), "node", "left")
              .filter("repeats or n_lines > 1").select("node", "turn", "repeats"))
    return (found.join(durable(marked), "node")
            .filter(F.col("repeats") | (F.struct("doc_id", "part") != F.col("turn")))
            .groupBy("doc_id").agg(F.array_sort(F.collect_set("part")).alias("removed")))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of text, and their count as n_removed_lines.

    A column of that name is replaced. All others are carried in one struct, so they may have any names.
    """
    removed = durable(repeated_lines(docs)).hint("shuffle_hash")  # spares sorting the texts
    left = F.filter(F.split("doc.text", "\n"), lambda line, i: ~F.array_contains("removed", i))
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(F.array_join(left, "\n"))
    return (docs.select(F.struct(*docs.columns).alias("doc")).join(removed, F.col("doc.doc_id") == F.col("doc_id"), "left")
            .select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "n_removed_lines"),
                    F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed_lines")))
