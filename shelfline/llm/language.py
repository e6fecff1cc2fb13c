"""Language identification of whole texts and of their parts.

Every word is scored in each language by its character trigrams. The script of a
word (Latin, Cyrillic, ...) first narrows the languages to those seen with that
script. A Viterbi pass over the word scores, which charges a penalty for each
switch, then labels spans of words, so that text in several languages comes out as
several spans.

Defined cases: a null text and a text without a letter get ``und``, score 0 and no
spans; rows keep all their columns, and repeated rows get equal answers; with no
labelled row to learn from, every text gets ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

UNKNOWN = "und"
BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0  # in nats; a span must beat the language around it by more than this
TRAINING_DOCS = 2000  # most labelled documents per language that the scores are learned from
BLOCK_CHARS = 500_000
_ALPHABET = 1 << 18  # code points from here on hold no letters

# First and last code point of the scripts told apart; other letters count as script 0.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x3134F)],
}


@dataclass(frozen=True)
class LanguageModel:
    """languages; weights[bucket, language]: log-probabilities; scripts[script, language]: seen together."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By code point: whether it is a letter, its lower-case form and its script."""
    is_letter, lower = np.zeros(_ALPHABET, bool), np.arange(_ALPHABET, dtype=np.uint32)
    for point in range(_ALPHABET):
        if not 0xD800 <= point < 0xE000 and chr(point).isalpha():
            is_letter[point] = True
            small = chr(point).lower()
            lower[point] = ord(small) if len(small) == 1 else point
    script = np.zeros(_ALPHABET, np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            script[first:last + 1] = number
    return is_letter, lower, script


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    first, size, block = 0, 0, []
    for i, text in enumerate(texts):
        text = text or ""
        if block and size + len(text) > BLOCK_CHARS:
            yield first, block
            first, size, block = i, 0, []
        block.append(text)
        size += len(text)
    if block:
        yield first, block


@dataclass(frozen=True)
class _Words:
    trigrams: np.ndarray  # bucket of the trigram around each letter
    first_letter: np.ndarray  # per word, its first entry in trigrams
    start: np.ndarray  # per word, position in the block
    end: np.ndarray
    script: np.ndarray
    bounds: np.ndarray  # per text, its first word; one entry more than texts
    text_start: np.ndarray


def _words(texts: list[str]) -> _Words:
    is_letter, lower, scripts = _letters()
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    points = np.where(points < _ALPHABET, points, 0)
    letter = is_letter[points]
    edge = np.diff(letter.view(np.int8), prepend=np.int8(0), append=np.int8(0))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    small = np.where(letter, lower[points], np.uint32(0))
    around = (np.concatenate([[np.uint32(0)], small[:-1]]) * np.uint32(0x9E3779B1)
              + small * np.uint32(0x85EBCA77) + np.concatenate([small[1:], [np.uint32(0)]]) * np.uint32(0xC2B2AE3D))
    trigrams = ((around ^ (around >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16))[letter]
    text_end = np.cumsum([len(t) + 1 for t in texts])
    lengths = end - start
    return _Words(trigrams, np.cumsum(lengths) - lengths, start, end, scripts[points[start]],
                  np.concatenate([[0], np.searchsorted(start, text_end)]),
                  np.concatenate([[0], text_end[:-1]]))


def _viterbi(scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The best language of each word, by text; texts advance side by side."""
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    counts, firsts = counts[order], bounds[:-1][order]
    labels = np.zeros(len(scores), np.int16)
    if not len(scores):
        return labels
    came_from = np.zeros(scores.shape, np.int16)
    here = np.arange(scores.shape[1], dtype=np.int16)
    active = np.searchsorted(-counts, -np.arange(counts[0]), side="left")  # texts longer than step
    best = scores[firsts[:active[0]]].astype(np.float64)
    finals = np.zeros(len(counts), np.int16)
    for step in range(1, counts[0]):
        n = active[step]
        finals[n:len(best)] = best[n:].argmax(1)
        best = best[:n]
        top = best.argmax(1)
        switched = best[np.arange(n), top] - SWITCH_PENALTY
        stay = best >= switched[:, None]
        came_from[firsts[:n] + step] = np.where(stay, here, top[:, None])
        best = np.where(stay, best, switched[:, None]) + scores[firsts[:n] + step]
    finals[:len(best)] = best.argmax(1)
    now = finals.copy()
    for step in range(counts[0] - 1, -1, -1):
        n = active[step]
        at = firsts[:n] + step
        labels[at] = now[:n]
        now[:n] = came_from[at, now[:n]] if step else now[:n]
    return labels


def _one_language(scores: np.ndarray, bounds: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Texts whose best path stays in one language: no run of words gains more than the penalty elsewhere."""
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    gain = scores.astype(np.float64) - scores[np.arange(len(scores)), best[text]][:, None]
    sure = np.ones(len(counts), bool)
    shift = 1e9 * text  # puts earlier texts out of reach of the running minimum
    for k in range(scores.shape[1]):
        total = np.cumsum(np.clip(gain[:, k], -1e4, 1e4))
        before = total - np.clip(gain[:, k], -1e4, 1e4)
        lowest = np.minimum.accumulate(before - shift) + shift
        np.logical_and.at(sure, text[total - lowest > SWITCH_PENALTY], False)
    return sure


def label_texts(texts: list[str | None], model: LanguageModel) -> list[dict]:
    """Per text: lang (that of most letters), score (its share of the letters) and spans."""
    out = []
    for _, block in _blocks(texts):
        words = _words(block)
        if not len(words.start) or not model.languages:
            out += [{"lang": UNKNOWN, "score": 0.0, "spans": []}] * len(block)
            continue
        scores = np.stack([np.add.reduceat(weights[words.trigrams], words.first_letter)
                           for weights in model.weights.T], 1)
        allowed = model.scripts[words.script]
        scores[~allowed & allowed.any(1)[:, None]] = -1e4
        counts = np.diff(words.bounds)
        text = np.repeat(np.arange(len(block)), counts)
        sums = np.stack([np.bincount(text, s, len(block)) for s in scores.T], 1)
        best = sums.argmax(1)
        labels = best[text].astype(np.int16)
        mixed = np.flatnonzero(~_one_language(scores, words.bounds, best))
        if len(mixed):
            own = np.concatenate([np.arange(words.bounds[i], words.bounds[i + 1]) for i in mixed])
            labels[own] = _viterbi(scores[own], np.concatenate([[0], np.cumsum(counts[mixed])]))
        lengths = words.end - words.start
        letters = np.bincount(text * len(model.languages) + labels, lengths,
                              len(block) * len(model.languages)).reshape(len(block), -1)
        first = np.flatnonzero(np.concatenate([[True], (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])]))
        last = np.concatenate([first[1:], [len(labels)]]) - 1
        spans: list[list[dict]] = [[] for _ in block]
        for i, start, end, label in zip(
                text[first].tolist(), (words.start[first] - words.text_start[text[first]]).tolist(),
                (words.end[last] - words.text_start[text[last]]).tolist(), labels[first].tolist()):
            spans[i].append({"start": start, "end": end, "lang": model.languages[label]})
        top, total = letters.argmax(1), letters.sum(1)
        for i, own in enumerate(spans):
            out.append({"lang": model.languages[top[i]] if own else UNKNOWN,
                        "score": float(letters[i, top[i]] / total[i]) if own else 0.0, "spans": own})
    return out


def learn_languages(labelled: DataFrame, max_docs: int = TRAINING_DOCS) -> LanguageModel:
    """Learn trigram weights from rows of (text, lang); rows without a language are left out.

    At most about ``max_docs`` documents of each language are read, chosen by a hash of their text;
    the model needs no more, so its size and the time to learn it stay the same for any input.
    """
    labelled = labelled.select("text", "lang").filter("lang is not null and text is not null")
    totals = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not totals:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPTS) + 1, 0), bool))
    share = F.create_map(*(F.lit(x) for lang, n in totals.items() for x in (lang, min(1.0, max_docs / n))))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            texts = batch.column(0).to_pylist()
            for lang in set(langs):
                for _, block in _blocks([t for t, own in zip(texts, langs) if own == lang]):
                    words = _words(block)
                    found[lang] = found.get(lang, 0) + np.bincount(words.trigrams, minlength=BUCKETS)
                    seen[lang] = seen.get(lang, 0) + np.bincount(words.script, minlength=len(SCRIPTS) + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()),
             pa.array([x.astype("<i4").tobytes() for x in found.values()], pa.binary()),
             pa.array([x.astype("<i4").tobytes() for x in seen.values()], pa.binary())],
            ["lang", "trigrams", "scripts"])

    # The sample is bounded, so a fixed few tasks read it; each returns one row per language.
    rows = (labelled.filter(chosen).repartition(4)
            .mapInArrow(count, "lang string, trigrams binary, scripts binary").collect())
    languages = sorted({r["lang"] for r in rows})
    counts = np.zeros((len(languages), BUCKETS))
    scripts = np.zeros((len(languages), len(SCRIPTS) + 1))
    for r in rows:
        counts[languages.index(r["lang"])] += np.frombuffer(r["trigrams"], "<i4")
        scripts[languages.index(r["lang"])] += np.frombuffer(r["scripts"], "<i4")
    weights = np.log(counts + 0.5) - np.log((counts + 0.5).sum(1, keepdims=True))
    often = scripts > 0.001 * scripts.sum(1, keepdims=True)
    return LanguageModel(languages, np.ascontiguousarray(weights.T.astype(np.float32)), often.T)


def language_of(text: Column, model: LanguageModel) -> Column:
    """Column with lang, score and spans (character positions) of ``text``."""
    @F.pandas_udf(StructType.fromDDL("lang string, score double, "
                                     "spans array<struct<start: int, end: int, lang: string>>"))
    def label(texts: pd.Series) -> pd.DataFrame:
        found = label_texts([t if isinstance(t, str) else None for t in texts], model)
        return pd.DataFrame(found, columns=["lang", "score", "spans"])

    return label(text)


def fold_of(doc_id: Column, folds: int = 3) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
