"""Dataset manifests, periodic runs and token counts against brute force, on rows made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfline.llm import manifest, periodic_runs, token_counts
from shelfline.llm.encoding import tokenizer_file

# Extra columns bear names that the operators use themselves.
DDL = ("doc_id long, text string, lang string, source string, n_chars long, came string, key int, leaf int, root int, "
       "row int, runs int, at int, tree int, period int")


def _frame(spark, rows):
    return spark.createDataFrame([(*row, *[7] * 8) for row in rows], DDL).repartition(3)


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


@pytest.mark.parametrize("block_levels", [1, 4])
def test_manifest_equals_a_tree_built_in_memory(spark, block_levels):
    rng, langs = random.Random(4), [None, "", "é", "en", *map(str, range(9))]
    rows = [(i, rng.choice(["Text A", "", None, "中文"]), "en" if i % 3 else langs[i % 13], None if i % 5 else "s", i % 7 or None,
             "Changed") for i in range(700)]
    rows += [rows[5], rows[5], (None, None, None, None, None, None), (None, "x", "only", None, 1, "x")]
    got = manifest.dataset_manifest(_frame(spark, rows).withColumn("came", F.when(F.col("doc_id") % 10 == 0, "Changed").otherwise(F.col("text"))),
                                    received={"text": "came"}, block_levels=block_levels).collect()

    def leaf(row):
        doc_id, text, lang, source, n_chars, _ = row
        return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))

    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(row[2], []).append(leaf(row))
    subroots = {lang: _levels(groups[lang])[-1][0] for lang in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))}
    root = _levels(list(subroots.values()))[-1][0]
    assert sorted(r["leaf"] for r in got) == sorted(map(leaf, rows))
    assert {r["root"] for r in got} == {root} and {r["subroot"] for r in got} == set(subroots.values())
    for r in got:
        assert manifest.fold(r["leaf"], r["proof"], r["turns"]) == root
        assert r["verified"] == (r["folded_root"] == root) == (r["doc_id"] is None or r["doc_id"] % 10 > 0)


def test_manifest_of_no_rows_and_of_one(spark):
    one = _frame(spark, [(1, "a", "en", None, 1, "a")])
    row = manifest.dataset_manifest(one).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] and row["proof"] == ""
    assert manifest.dataset_manifest(one.filter("doc_id > 1")).isEmpty()


def _runs(words):
    """All runs by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            stop = start
            while stop < len(words) - period and words[stop] == words[stop + period]:
                stop += 1
            if stop - start + period >= max(12, 2 * period):
                found.setdefault((start, stop + period), period)
            start = stop + 1
    return sorted((start, period, end - start) for (start, end), period in found.items())


def _repetitive_texts():
    rng = random.Random(8)
    texts = [None, "", " \n\t", "a", "ha " * 500, "a b " * 60 + "c" + " a b" * 30, "x\xa0y " * 12, "\v".join("ab" * 9)]
    texts.append(" ".join("ab"[bin(i).count("1") % 2] for i in range(600)))  # holds squares but no cube
    for _ in range(300):
        words = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = words[at:at + rng.randint(1, 25)] * rng.randint(1, 4)
        texts.append(rng.choice([" ", "\n", "  \t"]).join(words))
    return texts + texts[4:6]


@pytest.mark.parametrize("at_once", [1 << 20, 64])
def test_runs_equal_all_periods_tried(spark, at_once):
    texts = _repetitive_texts()
    rows = [(i, text, None, None, None, None) for i, text in enumerate(texts)] + [(None, "na " * 20, None, None, None, None)] * 2
    got = periodic_runs.collapse_runs(_frame(spark, rows), at_once).collect()
    assert [(len(r["runs"]), r["text"]) for r in got if r["doc_id"] is None] == [(1, "na")] * 2
    got = {r["doc_id"]: r for r in got if r["doc_id"] is not None}
    for i, text in enumerate(texts):
        words = [word.decode() for word in (text or "").encode().split()]
        runs, kept = _runs(words), [True] * len(words)
        for start, period, length in runs:
            kept[start + period:start + length] = [False] * (length - period)
        assert [(r["start"], r["period"], r["length"]) for r in got[i]["runs"]] == runs
        assert got[i]["text"] == " ".join(word for word, keep in zip(words, kept) if keep)
    assert periodic_runs.collapse_runs(_frame(spark, rows).filter("doc_id < 0")).isEmpty()


def test_long_texts_are_hashed_in_pieces():
    texts = [b"one two three " * 1_000_000]
    words, bounds = periodic_runs._words(texts)
    assert len(words) == bounds[-1] == 3_000_000 and len(set(words.tolist())) == 3


def test_token_counts_equal_the_model(spark, monkeypatch):
    rng = random.Random(6)
    parts = [" ", "  ", "\n", "a", "B", "é", ".", "'s", "23", "\t", "<s>", "</s>", "中文", "\r\n", "the", "ing", "▁", "\0", "😀", "<0x0A>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(20000)] + ["ab" * 100_000]
    file = tokenizer_file("piece_bpe_32k.model")
    counter = token_counts.TokenCounter(file)
    expected = [len(ids) for ids in counter._model.encode(texts)]
    assert counter.count(texts) == expected
    monkeypatch.setattr(token_counts, "PART_CHARS", 3)
    monkeypatch.setattr(token_counts, "REMEMBERED_BYTES", 5000)
    assert counter.count(texts[:3000]) == expected[:3000]
    rows = [(i, text, None, None, None, None) for i, text in enumerate([None, "", *texts[:50]])]
    counted = _frame(spark, rows).select("doc_id", token_counts.token_count(F.col("text"), file).alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in counted} == dict(enumerate([0, 0, *expected[:50]]))
