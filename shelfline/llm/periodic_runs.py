"""Periodic runs: stretches of a text that say the same words over and over, and texts without the repeats.

A run is a longest possible stretch in which every word equals the one q words on, for
the smallest such q, its period. It holds at least two periods and MIN_WORDS words.

Periods are searched by octave. For periods from P to 2P - 1 a document is cut into overlapping
tiles, one around every P-th word: every run of such a period holds a boundary whose word
recurs one period on. Each tile is solved by itself where its text was read: two Z-functions at its
boundary, one in each direction, say how far each period goes on inside the tile. That gives
fragments of runs. Only they are shuffled, by document and period, and stitched where they touch.

Defined cases: a null text has no words and no runs; rows are told apart by where they were
read, so repeated and null ids do no harm; tiles of long texts are solved in stretches of
bounded size; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.text_hash import BLOCK_BYTES, blocks, hash_words
from shelfline.session import durable

MIN_WORDS = 12
STRETCH_WORDS = 1 << 20  # tiles around so many words are solved together
COMPARED_AT_ONCE = 1 << 21
SURE_MATCHES = 8  # matches in a row that make a period worth following to its end

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
RUNS = "array<struct<start: long, length: long, period: long>>"


def _words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and where each text's words begin; a long text is hashed piece by piece."""
    if len(texts) > 1 or len(texts[0]) <= BLOCK_BYTES:
        return hash_words(texts, lower=False)
    pieces, at = [], 0
    while at < len(texts[0]):
        space = _SPACE.search(texts[0], at + BLOCK_BYTES)
        end = space.start() if space else len(texts[0])
        pieces.append(hash_words([texts[0][at:end]], lower=False)[0])
        at = end
    words = np.concatenate(pieces)
    return words, np.array([0, len(words)])


def _reach(words: np.ndarray, at: np.ndarray, period: np.ndarray, way: int, limit: int) -> np.ndarray:
    """Z-values: how many words from ``at`` on (way 1) or before it (way -1) equal those one period on."""
    length, going, done, width = np.zeros(len(at), np.int64), np.arange(len(at)), 0, 1
    while len(going) and done < limit:
        width = min(2 * width, limit - done, max(1, COMPARED_AT_ONCE // len(going)))
        steps = done + np.arange(width)
        i = at[going, None] + (steps if way > 0 else -1 - steps)
        same = words.take(i, mode="clip") == words.take(i + period[going, None], mode="clip")
        whole = same.all(axis=1)
        length[going] += np.where(whole, width, same.argmin(axis=1))
        going, done = going[whole], done + width
    return length


def _joined(period: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """Fragments of one period that touch, as one; later ones never end before earlier ones."""
    order = np.lexsort((start, period))
    period, start, stop = period[order], start[order], stop[order]
    new = np.ones(len(order), bool)
    new[1:] = (period[1:] != period[:-1]) | (start[1:] > stop[:-1])
    last = np.append(np.flatnonzero(new)[1:], len(order)) - 1 if len(order) else order
    return period[new], start[new], stop[last]


def fragments(words: np.ndarray, longest: int, at_once: int = STRETCH_WORDS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(period, start, stop) of all stretches whose words equal those one period on, in texts of up to ``longest`` words.

    Texts stand one after another, each between two values that occur nowhere else. Stretches too short for
    a run are left out unless they may go on in the next tiles. ``at_once`` is a power of two.
    """
    covered_to, covered_by = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    octave = 1
    while 2 * octave <= longest:
        found = []
        for low in range(0, len(words) - octave, max(octave, at_once)):
            high = min(low + max(octave, at_once), len(words) - octave)
            boundary = np.repeat(words[low:high:octave], octave)[:high - low]
            hit = np.flatnonzero(boundary == words[low + octave:high + octave])
            at, period = low + hit // octave * octave, octave + hit % octave
            # A known run that holds a whole period, and whose own period divides it, explains the match.
            other = (covered_to[at] < at + period) | (period % covered_by[at] > 0)
            at, period = at[other], period[other]
            sure = min(SURE_MATCHES, max(octave, MIN_WORDS // 2) // 2)
            near = (_reach(words, at, period, 1, sure + 1) > sure) | (_reach(words, at, period, -1, sure) == sure)
            at, period = at[near], period[near]
            period, start, stop = _joined(period, at - _reach(words, at, period, -1, octave),
                                          at + _reach(words, at, period, 1, octave))
            long = stop - start + period >= np.maximum(MIN_WORDS, 2 * period)
            kept = long | (start <= low) | (stop >= high)
            yield period[kept], start[kept], stop[kept]
            found.append((period[kept], start[kept], stop[kept]))
        known = np.stack(_joined(*map(np.concatenate, zip(*found))))
        known = known[:, known[2] - known[1] + known[0] >= np.maximum(MIN_WORDS, 2 * known[0])]
        for period, start, end in zip(known[0].tolist(), known[1].tolist(), (known[2] + known[0]).tolist()):
            further = covered_to[start:end] < end
            covered_to[start:end][further] = end
            covered_by[start:end][further] = period
        octave *= 2


def _found_in(docs: DataFrame, at_once: int) -> DataFrame:
    """One row per document (row, doc_id, text, repeats), and one per fragment (row, period, start, stop).

    The words of texts without any fragment are already joined by single spaces.
    """
    names = ["row", "doc_id", "text", "repeats", "period", "start", "stop"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, texts in blocks(batch.column(1).to_pylist()):
                words, bounds = _words(texts)
                starts = bounds[:-1] + np.arange(1, len(bounds))
                edges = np.arange(len(bounds), dtype=np.uint64)
                parts = list(fragments(np.insert(words, bounds, edges), int(np.diff(bounds).max()), at_once))
                period, start, stop = (np.concatenate([np.zeros(0, np.int64), *column]) for column in zip(*parts)) \
                    if parts else np.zeros((3, 0), np.int64)
                owner = np.searchsorted(starts, start, side="right") - 1
                repeats = np.zeros(len(texts), bool)
                repeats[owner] = True
                out = [text if again else b" ".join(text.split()) for text, again in zip(texts, repeats)]
                ids, n = batch.column(0).slice(first, len(texts)), len(owner)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(len(texts))), ids, pa.array(out, pa.binary()).cast(pa.string()),
                     pa.array(repeats), *[pa.nulls(len(texts), pa.int64())] * 3], names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + owner), pa.nulls(n, ids.type), pa.nulls(n, pa.string()), pa.nulls(n, pa.bool_()),
                     pa.array(period), pa.array(start - starts[owner]), pa.array(stop - starts[owner])], names)
                row += len(texts)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return durable(docs.select("doc_id", "text").mapInArrow(
        search, f"row long, doc_id {id_type}, text string, repeats boolean, period long, start long, stop long"))


def _own_runs(stretches: Sequence[dict]) -> list[dict]:
    """The stretches that are runs of their own: not those inside a run whose period divides theirs."""
    known: dict[int, list[tuple[int, int]]] = {}
    for s in sorted(stretches, key=lambda s: (s["period"], s["start"])):
        start, end, period = s["start"], s["start"] + s["length"], s["period"]
        for shorter, runs in known.items():
            if shorter < period and period % shorter == 0:
                before = bisect_right(runs, (start, float("inf"))) - 1
                if before >= 0 and runs[before][1] >= end:
                    break
        else:
            known.setdefault(period, []).append((start, end))
    return [{"start": start, "length": end - start, "period": period} for start, period, end in sorted(
        (start, period, end) for period, runs in known.items() for start, end in runs)]


def collapse(text: str, runs: Sequence[dict]) -> str:
    """The words of a text without those that only repeat the first period of a run, joined by single spaces."""
    words = text.encode().split()
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
    return b" ".join(word for word, keep in zip(words, kept.tolist()) if keep).decode()


def collapse_runs(docs: DataFrame, at_once: int = STRETCH_WORDS) -> DataFrame:
    """(doc_id, runs, text) for each document: its runs by start and period, and its words without their repeats."""
    found = _found_in(docs, at_once)
    of_period = Window.partitionBy("row", "period").orderBy("start", "stop")
    earlier = F.max("stop").over(of_period.rowsBetween(Window.unboundedPreceding, -1))
    part = F.sum(F.when(F.col("start") <= F.col("earlier"), 0).otherwise(1)).over(of_period)
    length = F.col("stop") - F.col("start") + F.col("period")
    stretches = (found.filter("period is not null").select("row", "period", "start", "stop").distinct()
                 .withColumn("earlier", earlier).withColumn("part", part)
                 .groupBy("row", "period", "part").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
                 .withColumn("length", length)
                 .filter(F.col("length") >= F.greatest(F.lit(MIN_WORDS), 2 * F.col("period")))
                 .groupBy("row").agg(F.collect_list(F.struct("start", "length", "period")).alias("runs")))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            runs = [_own_runs(stretches or []) for stretches in batch.column(2).to_pylist()]
            texts = list(map(collapse, batch.column(1).to_pylist(), runs))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, runs_type), pa.array(texts, pa.string())],
                                             ["doc_id", "runs", "text"])

    repeating = found.filter("repeats").join(stretches, "row", "left").select("doc_id", "text", "runs")
    return (found.filter("not repeats").select("doc_id", F.expr(f"CAST(array() AS {RUNS})").alias("runs"), "text")
            .union(repeating.mapInArrow(finish, f"doc_id {id_type}, runs {RUNS}, text string")))
