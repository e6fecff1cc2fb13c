"""Removal of every byte that lies in a long string which also starts elsewhere in the corpus.

Suffixes are compared only where they can match. The least hash among the short grams of a window
is the same wherever the window stands, so cutting texts relative to those anchors cuts equal windows equally.
A piece covers up to PIECE_STARTS windows, which have its core of bytes in common, so equal windows
have equal cores, and only pieces with equal cores are suffix-sorted together: suffixes
smaller than their successors directly, the others induced from them by scanning the buckets of first
bytes. Neighbours with a common prefix of the full length are repeats. Equal pieces are sorted once.
Where one core stands in very many different pieces, these are cut further, into single windows.

Defined cases: null texts count as empty; rows without an id stay whole; rows that repeat an id must
repeat its text, and count as copies of each other; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.llm.text_hash import blocks, mix, prefix_sums
from shelfline.session import durable

LENGTH = 400
GRAM = 32
PIECE_STARTS = 64
BROADCAST_PIECES = 1_000_000
SORTED_VARIANTS = 1000  # most different pieces around one core whose suffixes one task sorts


def _window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring keys."""
    n = len(keys) - width + 1
    padded = np.full(-(-len(keys) // width) * width, np.uint64(2**64 - 1))
    padded[:len(keys)] = keys
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def cut_pieces(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Pieces of a block of texts: text number, first window start, count of starts, core hash, whole hash."""
    data = b"".join(texts)
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    empty = tuple(np.zeros(0, np.int64) for _ in range(5))
    if len(data) < length:
        return empty
    hash_of = prefix_sums(data)
    place_bits = np.uint64(28)  # the same in every block, so that equal windows choose equally
    grams = hash_of(np.arange(len(data) - GRAM + 1), GRAM)
    keys = (grams >> place_bits << place_bits) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_window_minima(keys, length - GRAM + 1) & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)[:len(anchor)]
    start = np.arange(len(anchor))
    inside = start + length <= (begins + sizes)[text]
    start, anchor, text = start[inside], anchor[inside], text[inside]
    if not len(start):
        return empty
    # Windows of one anchor are cut where their distance to it is a multiple of PIECE_STARTS.
    group = (anchor - start) // PIECE_STARTS
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (group[1:] != group[:-1])
                                           | (text[1:] != text[:-1])]))
    count = np.diff(np.concatenate([first, [len(start)]]))
    begin, distance = start[first], (anchor - start)[first]
    # The core lies between the last start and the first end that such a piece can have.
    core = anchor[first] - group[first] * PIECE_STARTS
    core_hash = mix(hash_of(core, length - PIECE_STARTS + 1) + group[first].astype(np.uint64))
    whole = mix(hash_of(begin, count + length - 1) + (distance * 1000 + count).astype(np.uint64))
    return text[first], begin - begins[text[first]], count, core_hash.view(np.int64), whole.view(np.int64)


def repeated_starts(pieces: list[bytes], counts: list[int], length: int = LENGTH) -> list[np.ndarray]:
    """Per piece, which of its first ``counts`` windows stand in another place of the pieces too.

    Sorts the suffixes of all pieces joined together, as far as windows start there. What follows
    a window does not matter: equal windows are neighbours in any order of the rest.
    """
    text = b"".join(pieces)
    points = np.frombuffer(text, np.uint8).astype(np.int16)
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes) - sizes
    # A suffix is smaller than its successor if the next different byte is greater.
    changes = np.flatnonzero(np.diff(points))
    after = np.searchsorted(changes, np.arange(len(text)))
    rises = np.append(np.diff(points)[changes] > 0, False)[after]
    rising = np.append(np.flatnonzero(rises), len(text) - 1)
    needed = np.zeros(len(text) + 1, np.int32)
    np.add.at(needed, begins, 1)
    np.add.at(needed, rising[np.searchsorted(rising[:-1], begins + counts - 1)] + 1, -1)
    needed = np.cumsum(needed)[:-1] > 0
    direct = sorted(np.flatnonzero(needed & rises).tolist(), key=lambda i: text[i:i + length])
    buckets: dict[int, tuple[list[int], list[int]]] = {b: ([], []) for b in np.unique(points[needed]).tolist()}
    for i in direct:
        buckets[text[i]][1].append(i)
    if needed[-1]:
        buckets[text[-1]][0].append(len(text) - 1)  # its successor is the empty suffix, the smallest
    induce = (needed & ~rises).tobytes()
    order = []
    for byte in sorted(buckets):
        for bucket in buckets[byte]:
            for i in bucket:  # the first of the two grows while it is scanned
                order.append(i)
                if i and induce[i - 1]:
                    buckets[text[i - 1]][0].append(i - 1)
    number = np.repeat(np.arange(len(pieces)), sizes)
    windows = [i for i in order if i - begins[number[i]] < counts[number[i]]]
    same = np.array([text[i:i + length] == text[j:j + length] for i, j in zip(windows, windows[1:])] + [False])
    found = np.unique(np.array(windows)[same | np.roll(same, 1)])
    return [found[np.searchsorted(found, b):np.searchsorted(found, b + n)] - b for b, n in zip(begins, counts)]


def _runs(starts: np.ndarray) -> list[dict]:
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > 1)
    first, last = starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)]
    return [{"first": int(a), "last": int(b)} for a, b in zip(first, last)]


_RUNS = "array<struct<first: int, last: int>>"


def _sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(core, whole, n, bytes) in order of core -> (core, whole, runs of repeated starts)."""
    key, group = None, []
    kind = pa.schema([("core", pa.int64()), ("whole", pa.int64()),
                      ("runs", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))])

    def done() -> list[dict]:
        found = repeated_starts([g[2] for g in group], [g[1] for g in group]) if group else []
        return [{"core": key, "whole": g[0], "runs": _runs(f)} for g, f in zip(group, found) if len(f)]

    for batch in batches:
        rows = []
        for core, *piece in zip(*(c.to_pylist() for c in batch.columns)):
            if core != key:
                rows += done()
                key, group = core, []
            group.append(piece)
        yield pa.RecordBatch.from_pylist(rows, kind)
    yield pa.RecordBatch.from_pylist(done(), kind)


def _single_windows(pieces: DataFrame) -> DataFrame:
    """(core, whole, n, bytes) -> (core, whole, runs), by cutting the pieces into single windows.

    Single windows are equal as a whole or not at all, so counting them leaves nothing to sort, and
    a core that stands in very many different pieces is spread over all tasks.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch.column(3).to_pylist(), batch.column(2).to_numpy()
            sizes = np.array([len(t) for t in texts], np.int64)
            piece = np.repeat(np.arange(len(texts)), counts)
            at = np.arange(len(piece)) - (np.cumsum(counts) - counts)[piece]
            windows = prefix_sums(b"".join(texts))((np.cumsum(sizes) - sizes)[piece] + at, LENGTH)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(piece)), batch.column(1).take(pa.array(piece)),
                 pa.array(at.astype(np.int32)), pa.array(windows.view(np.int64))], ["core", "whole", "at", "window"])

    windows = durable(pieces.dropDuplicates(["core", "whole"])
                      .mapInArrow(cut, "core long, whole long, at int, window long"))
    often = windows.groupBy("core", "window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    places = windows.join(often, ["core", "window"]).groupBy("core", "whole").agg(F.collect_set("at").alias("at"))
    return (places.withColumn("first", F.array_sort(F.filter("at", lambda i: ~F.array_contains("at", i - 1))))
            .withColumn("last", F.array_sort(F.filter("at", lambda i: ~F.array_contains("at", i + 1))))
            .select("core", "whole", F.arrays_zip("first", "last").cast(_RUNS).alias("runs")))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(doc_id, ranges): the byte ranges [first, last) covered by strings that also start elsewhere."""
    docs = docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column(1).to_pylist()):
                text, *rest = cut_pieces(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + text)), *map(pa.array, rest)],
                    ["doc_id", "start", "n", "core", "whole"])

    pieces = durable(docs.mapInArrow(cut, f"doc_id {id_type}, start long, n long, core long, whole long"))
    variants = pieces.groupBy("core", "whole").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "start")).alias("at"), F.first("n").alias("n"))
    cores = variants.groupBy("core").agg(F.count(F.lit(1)).alias("n_variants"), F.sum("copies").alias("n_pieces"))
    shared = durable(variants.join(cores.filter("n_pieces > 1"), "core"))
    # Pieces that differ around an equal core are compared as bytes, one of each kind.
    wanted = shared.filter("n_variants > 1").select(
        F.col("at.doc_id").alias("doc_id"), "at.start", "n", "core", "whole", "n_variants")
    n_wanted, most = wanted.agg(F.count(F.lit(1)), F.max("n_variants")).first()

    def bytes_of(pieces: DataFrame) -> DataFrame:
        return (docs.join(F.broadcast(pieces) if n_wanted <= BROADCAST_PIECES else pieces, "doc_id")
                .select("core", "whole", "n", F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1,
                                                          F.col("n").cast("int") + LENGTH - 1).alias("bytes")))

    sorted_ones = (bytes_of(wanted.filter(F.col("n_variants") <= SORTED_VARIANTS))
                   .repartition("core").sortWithinPartitions("core", "whole")
                   .dropDuplicates(["core", "whole"]).sortWithinPartitions("core", "whole")
                   .mapInArrow(_sort_suffixes, f"core long, whole long, runs {_RUNS}"))
    if (most or 0) > SORTED_VARIANTS:
        sorted_ones = sorted_ones.union(_single_windows(bytes_of(wanted.filter(F.col("n_variants") > SORTED_VARIANTS))))
    whole = F.array(F.struct(F.lit(0).alias("first"), (F.col("n") - 1).cast("int").alias("last")))
    marks = (shared.filter("copies > 1").select("core", "whole", whole.alias("runs"))
             .union(sorted_ones.join(shared.filter("copies = 1").select("core", "whole"), ["core", "whole"])))
    return (pieces.join(durable(marks), ["core", "whole"]).select("doc_id", "start", F.explode("runs").alias("run"))
            .groupBy("doc_id").agg(F.collect_set(F.struct(
                (F.col("start") + F.col("run.first")).alias("first"),
                (F.col("start") + F.col("run.last") + LENGTH).alias("last"))).alias("ranges")))


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): kept holds the remaining bytes of the text."""
    @F.pandas_udf(StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary"))
    def remove(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, last in zip(texts, firsts, lasts):
            data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
            kept, at, spans = [], 0, 0
            if first is not None:
                for begin, end in sorted(zip(first.tolist(), last.tolist())):
                    if begin > at or not spans:
                        kept.append(data[at:begin])
                        spans += 1
                    at = max(at, end)
            kept = b"".join([*kept, data[at:]])
            rows.append((len(data), len(data) - len(kept), spans, kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    ranges = repeated_ranges(docs)
    found = docs.select("doc_id", "text").join(ranges, "doc_id", "left").select(
        "doc_id", remove("text", "ranges.first", "ranges.last").alias("found"))
    return found.select("doc_id", "found.*")
