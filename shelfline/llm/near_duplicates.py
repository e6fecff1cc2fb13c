"""Groups of near-duplicate documents: an exact Jaccard join in metric space.

One minus the Jaccard similarity of two shingle sets is a distance that obeys the
triangle inequality. Pivot documents divide the documents into cells
(see :mod:`similar_sets`, which also replicates those on a border to each cell where a
neighbour may be). In a cell, all distances to the pivot are measured first; a document can only
be linked with those whose distance to the pivot differs by at most the allowed distance.
Documents not yet grouped with the pivot serve as the next pivots, until the cell is done.

Defined cases: null and blank texts have no shingles and are linked with nothing;
repeated rows and ids are ordinary documents; a row without an id is only linked with equal texts,
and never names a group while another can; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm import similar_sets as S
from shelfline.llm.components import connected_components
from shelfline.llm.text_hash import shingle_sets
from shelfline.session import durable

FURTHEST = 1 - S.SIMILAR_PERCENT / 100


def link_cell(codes: np.ndarray, bounds: np.ndarray, nodes: np.ndarray, pivot: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a cell, no more than it has sets.

    Two sets that are linked but not yet connected cannot both be connected with the first pivot,
    so comparing each set that is not with all others inside its distance window finds every group.
    """
    overlaps, sizes = S.Overlaps(codes, bounds), np.diff(bounds)
    group = np.arange(len(nodes))
    links: list[tuple[int, int]] = []

    def connect(i: int, near: np.ndarray) -> None:
        for other in np.unique(group[near][group[near] != group[i]]):
            j = near[group[near] == other][0]
            links.append((int(nodes[i]), int(nodes[j])))
            group[group == other] = group[i]

    shared = overlaps.with_all(pivot)
    connect(pivot, np.flatnonzero(S.similar(shared, sizes, sizes[pivot])))
    distance = 1 - shared / (sizes + sizes[pivot] - shared)
    for i in np.argsort(distance, kind="stable"):
        if group[i] != group[pivot]:
            window = np.abs(distance - distance[i]) <= FURTHEST + 1e-9
            if (group[window] != group[i]).any():
                connect(i, np.flatnonzero(window & S.similar(overlaps.with_all(i), sizes, sizes[i])))
    return links


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): component_id is the smallest id in the document's group."""
    found, tokens = S.scan_nodes(docs, shingle_sets)
    frequent = S.frequent_tokens(tokens)
    sized = found.filter("size > 0").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first("size").alias("size"))
    members = S.cells(docs, shingle_sets, frequent).join(sized, "node").select(
        "pivot", "node", "size", F.struct(F.col("first_id").alias("doc_id"), F.lit(-1).alias("part")).alias("turn"))
    links = durable(S.join_cells(docs, shingle_sets, frequent, durable(members), link_cell))
    joined = connected_components(links)
    grouped = sized.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # One row per different text, so even a group of a third of all documents stays spread.
    named = durable(grouped.join(names, "component").select("node", "component_id"))
    return (found.join(named, "node", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
