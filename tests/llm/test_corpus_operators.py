"""The corpus operators against brute force, round trips and held-out accuracy, on made-up rows."""

from __future__ import annotations

import random
import re
import string
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfline.llm import (code_search, language, line_dedup, mixing, near_duplicates, packing, quality_rules,
                           repeated_bytes, surrogates, token_files)
from shelfline.llm.encoding import encoder, tokenizer_file

DDL = "doc_id long, text string, lang string, source string, n_chars long, node long, _size int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _words(rng, n, letters="abcdefgh"):
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, 6))) for _ in range(n)]


def _texts():
    """Made-up texts: near copies with changed words, shared passages, repeated rows, odd and long ones."""
    rng = random.Random(3)
    base, shared = _words(rng, 120), " ".join(_words(rng, 130))
    texts = []
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(120)] = rng.choice(["x", "Y", "é"])
        texts.append("\n".join(" ".join(copy[i:i + 20]) for i in range(0, 120, 20)))
    texts += [" ".join(_words(rng, 60)) + "\n" + shared + "\n" + " ".join(_words(rng, 60)) for _ in range(8)]
    texts += [None, "", " \n\t", "a", "A", "a b", "of the\nof the", "中文字 текст 123", "ab" * 900, " ".join(_words(rng, 9000))]
    return texts + texts[:3] + texts[-3:]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, None if i % 9 == 0 else f"s{i % 3}", None, 1, 2) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DDL).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DDL)


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_encoder_equals_the_tokenizer():
    rng, parts = random.Random(5), [" ", "\n", "a", "B", "é", ".", ",", "'s", "1", "\t", "<|endoftext|>", "中", "\r\n", "the"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(5000)]
    own = encoder(tokenizer_file())
    expected = [e.ids for e in own._tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in own.encode(texts)] == expected


def _ids(text, end):
    return np.append(encoder(tokenizer_file()).encode([text])[0], end).astype("<u4")


def test_token_files_round_trip(docs, empty):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = _by_id(token_files.token_digests(token_files.write_token_files(docs, out, tokenizer_file(), 2), out))
    start = 0
    for i, text in enumerate(_texts()):
        ids = _ids(text, 2)
        assert tuple(got[i])[1:] == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert token_files.token_digests(token_files.write_token_files(empty, out, tokenizer_file(), 2), out).isEmpty()


def test_packing_places_every_token_once(docs, empty):
    rows = packing.pack_documents(docs, tokenizer_file(), 0, capacity=512).collect()
    whole, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        whole[r["doc_id"]] = whole.get(r["doc_id"], b"") + bytes(r["ids"])
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert whole == {i: _ids(t, 0).tobytes() for i, t in enumerate(_texts())}
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 512
    # No packing needs fewer sequences than the tokens fill, or than there are pieces above half the capacity.
    least = max(sum(r["length"] for r in rows) / 512, sum(r["length"] > 256 for r in rows))
    assert len(sequences) <= 1.05 * least + 1
    assert packing.pack_documents(empty, tokenizer_file(), 0).isEmpty()


def test_near_duplicates_equal_all_pairs(docs, empty):
    sets = []
    for text in _texts():
        w = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = _by_id(near_duplicates.near_duplicate_groups(docs))
    assert {i: tuple(r)[1:] for i, r in got.items()} == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert near_duplicates.near_duplicate_groups(empty).isEmpty()


def test_repeated_rows_leave_one_document(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "a b c"), (None, "d e"), (None, "d e"), (None, "f g"), (3, None), (3, None)]
    docs = spark.createDataFrame([(i, t, None, "s", None, 1, 1) for i, t in rows], DDL).repartition(3)
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert Counter(kept) == Counter([(1, "a b c"), (None, "d e"), (None, "f g"), (3, None)])


def test_line_removal_equals_all_pairs(docs, empty):
    got, seen = _by_id(line_dedup.remove_repeated_lines(docs)), []
    for i, text in enumerate(_texts()):
        kept = []
        for line in (text or "").split("\n"):
            words = set(WORD.findall(line.translate(LOWER)))
            if not (words and any(100 * len(words & s) >= 80 * len(words | s) for s in seen)):
                kept.append(line)
            if words:
                seen.append(words)
        assert got[i]["text"] == (None if text is None else "\n".join(kept))
    assert line_dedup.remove_repeated_lines(empty).isEmpty()


def test_line_removal_neither_sorts_nor_broadcasts_texts_and_lines(docs):
    plan = line_dedup.remove_repeated_lines(docs)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan and "Broadcast" not in plan


def test_quality_counts_and_shared_lines(spark, docs, empty):
    got = _by_id(quality_rules.quality_verdicts(docs))
    for i, text in enumerate(_texts()):
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert tuple(got[i])[1:6] == (len(words), sum(map(len, words)), 0 if not text else sum(c in "#*$%&|<>" for c in text),
                                      len(lines) - len(set(lines)), len(repeated))
    rng = random.Random(1)
    menu = " ".join(_words(rng, 80))
    rows = [(i, f"{menu}\n{' '.join(_words(rng, 60 if i else 5))}", None, "host", None, 1, 1) for i in range(30)]
    kept = _by_id(quality_rules.quality_verdicts(spark.createDataFrame(rows, DDL)))
    assert not kept[0]["kept"] and not kept[0]["base_failed"]
    assert {i: r["text"] for i, r in kept.items()} == {i: text.split("\n")[1] for i, text, *_ in rows}
    assert quality_rules.quality_verdicts(empty).isEmpty()


def test_verdicts_equal_counted_lines(spark):
    rng = random.Random(9)
    shared = [" ".join(_words(rng, 12)) for _ in range(6)]
    rows = []
    for i in range(120):
        lines = [line.upper() if rng.random() < 0.3 else line for line in shared if rng.random() < 0.6]
        lines += [" ".join(_words(rng, rng.choice([2, 30, 60])))]
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines), None, None if i % 4 == 0 else f"h{i % 4}", None, 1, 1))
    got = _by_id(quality_rules.quality_verdicts(spark.createDataFrame(rows, DDL).repartition(4)))
    stands_in = Counter((host, line) for _, text, _, host, *_ in rows for line in {x.lower() for x in text.split("\n")})
    n_docs = Counter(row[3] for row in rows)
    for i, text, _, host, *_ in rows:
        left = [x for x in text.split("\n") if stands_in[host, x.lower()] < max(10, 0.05 * n_docs[host])]
        removed = sum(map(len, text.split("\n"))) - sum(map(len, left))
        assert got[i]["text"] == "\n".join(left)
        assert got[i]["kept"] == (not got[i]["base_failed"] and removed <= 0.5 * len(text))
    assert {r["kept"] for r in got.values() if not r["base_failed"]} == {True, False}


def test_windows_are_compared_by_their_words(spark):
    text = " ".join(map(str, range(40_000))) + " 7 8 9"
    counts = quality_rules.text_counts(spark.createDataFrame([(text,)], "text string").withColumn(
        "text", F.concat_ws(" ", F.lit("x y z"), "text", F.lit("x y z")))).first()
    assert counts["n_repeat_words"] == 12


def test_mix_meets_targets_and_repeats(docs, empty):
    planned = mixing.plan_mix(docs)
    rows = planned.collect()
    total = sum(r["size"] for r in rows)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    for source, (target, size) in targets.items():
        own = [r["size"] for r in rows if r["source"] == source]
        taken = sum(r["size"] * len(r["draws"]) for r in rows if r["source"] == source)
        assert sum(own) == size and abs(taken - target) <= max(own) / 2 + 1 and target <= 2 * size
    assert max(len(r["draws"]) for r in rows) <= 2
    assert {r["doc_id"]: r["draws"] for r in rows} == {r["doc_id"]: r["draws"] for r in mixing.plan_mix(docs).collect()}
    assert mixing.mixed_documents(planned).count() == sum(len(r["draws"]) for r in rows)
    assert mixing.plan_mix(empty).isEmpty()


def test_copies_in_the_mix_stand_apart(spark):
    rows = [(i, f"text {i}", None, "s", None, 1, 1) for i in range(400)]
    mixed = [r["doc_id"] for r in corpus_pipeline.mixed_sources(spark, spark.createDataFrame(rows, DDL), "").collect()]
    assert len(mixed) - len(set(mixed)) > 150
    assert sum(a == b for a, b in zip(mixed, mixed[1:])) < 5


def test_every_shard_gets_its_share_of_blocks(spark):
    drawn = spark.createDataFrame([(s, t) for s, n in ((0, 300), (1, 100)) for t in range(n)], "number int, turn int")
    shards = mixing.shard_quotas(drawn, 2).collect()
    assert sorted((r["number"], r["turn"]) for r in shards) == sorted((r["number"], r["turn"]) for r in drawn.collect())
    assert set(Counter(r["shard"] for r in shards).values()) == {100}


def test_repeated_bytes_equal_all_windows(docs, empty, monkeypatch):
    data = [(t or "").encode() for t in _texts()]
    often = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    got = _by_id(repeated_bytes.remove_repeated_bytes(docs))
    for i, d in enumerate(data):
        mark = bytearray(len(d))
        for k in range(len(d) - 399):
            if often[d[k:k + 400]] > 1:
                mark[k:k + 400] = b"\1" * 400
        spans = bytes(mark).replace(b"\0", b" ").split()
        assert tuple(got[i])[1:] == (len(d), sum(mark), len(spans), bytes(b for b, m in zip(d, mark) if not m))
    assert repeated_bytes.remove_repeated_bytes(empty).isEmpty()
    monkeypatch.setattr(repeated_bytes, "SORTED_VARIANTS", 1)  # every group counts as too large to sort
    assert _by_id(repeated_bytes.remove_repeated_bytes(docs)) == got


def test_code_search_equals_full_scan(spark):
    rng = np.random.default_rng(1)
    codes = np.concatenate([rng.integers(-2**62, 2**62, 150), np.full(60, 7), 7 ^ (1 << np.arange(20))])
    vectors = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes)] + [(999, None)], "vec_id long, code long")
    got = {}
    for r in code_search.nearest_vectors(vectors.filter("vec_id % 50 = 0"), vectors, 10).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["distance"], r["vec_id"])
    for q in range(0, len(codes), 50):
        near = sorted((int(a ^ codes[q]).bit_count() if a ^ codes[q] >= 0 else 64 - (~int(a ^ codes[q])).bit_count(), i)
                      for i, a in enumerate(codes) if i != q)[:10]
        assert [got[q][k] for k in range(1, 11)] == near
    assert code_search.nearest_vectors(vectors.limit(0), vectors.limit(0)).isEmpty()


def test_code_search_never_broadcasts_what_it_looks_up(spark, monkeypatch):
    plans, keep = [], code_search.durable

    def kept(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df)

    monkeypatch.setattr(code_search, "durable", kept)
    vectors = spark.range(40).selectExpr("id AS vec_id", "id AS code")
    assert code_search.nearest_vectors(vectors.filter("vec_id < 3"), vectors, 2).count() == 6
    lookups = [p for p in plans if re.search(r"Join \[segment", p)]
    assert lookups and not any(re.search(r"BroadcastHashJoin \[segment", p) for p in lookups)


def test_languages_spans_and_odd_texts(spark, docs, empty):
    rng = random.Random(2)
    make = {"aa": "abcdé", "bb": "stuvw", "ru": "абвгд"}
    rows = [(i, " ".join(_words(rng, 30, make[lang])), lang) for i, lang in enumerate(list(make) * 40)]
    model = language.learn_languages(spark.createDataFrame(rows[:60], "doc_id long, text string, lang string"))
    held_out = language.label_texts([t for _, t, _ in rows[60:]], model)
    assert [x["lang"] for x in held_out] == [lang for *_, lang in rows[60:]]
    a, b = " ".join(_words(rng, 30, make["aa"])), " ".join(_words(rng, 20, make["bb"]))
    mixed = language.label_texts([f"{a} {b}", None, "12 !", ""], model)
    assert [(s["start"], s["end"], s["lang"]) for s in mixed[0]["spans"]] == [
        (0, len(a), "aa"), (len(a) + 1, len(a) + 1 + len(b), "bb")]
    assert [x["lang"] for x in mixed[1:]] == ["und"] * 3
    nothing = language.learn_languages(empty)
    assert docs.select(language.language_of(F.col("text"), nothing)["lang"]).distinct().collect()[0][0] == "und"


def test_surrogates_are_consistent_and_distinct(spark, empty, monkeypatch):
    # Made-up personal data.
    texts = ["Mail ann.b@mail.test or Ann.B@mail.test, +1 (212) 555-0100", "ann.b@mail.test from 10.1.2.3",
             'card 4111111111111111 token = "0123456789abcdef0123"', "Frau Schmidt and Mr John Miller", None, "no data 12"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = _by_id(surrogates.replace_entities(docs, b"key"))
    first, second = (re.findall(r"\S+@[\w.]+\w", got[i]["text"]) for i in (0, 1))
    assert len(set(first + second)) == 1 and "ann" not in first[0]
    card = re.search(r"card (\d{16}) ", got[2]["text"])[1]
    assert card != "4111111111111111" and surrogates._luhn(card) == 0
    assert re.fullmatch(r'card \d+ token = "[0-9a-f]{20}"', got[2]["text"])
    assert got[3]["text"].startswith("Frau ") and "Miller" not in got[3]["text"]
    assert re.search(r"Mr (\w+) ", got[3]["text"])[1] in surrogates.FIRST_NAMES["m"]
    assert (got[4]["text"], got[5]["text"]) == (None, "no data 12")
    # So many short addresses that some first draws meet.
    many = spark.createDataFrame([(i, f"to {chr(97 + i % 26)}@mail{i // 26}.test") for i in range(3000)] + [(3000, None)],
                                 "doc_id long, text string")
    assert surrogates.redrawn_entities(many, b"key").count() > 0
    replaced = _by_id(surrogates.replace_entities(many, b"key"))
    assert len({r["text"] for r in replaced.values()}) == 3001
    monkeypatch.setattr(surrogates, "BROADCAST_REDRAWS", 0)  # second draws are joined to their texts
    assert _by_id(surrogates.replace_entities(many, b"key")) == replaced
    assert surrogates.replace_entities(empty, b"key").isEmpty()


def test_one_entity_has_one_surrogate_in_all_writings(spark, monkeypatch):
    # Made-up names and numbers.
    texts = ["Dr Anna Smith met Mrs Smith. Anna Smith left, Smith too.", "Mrs Anna Smith", "+1 (073) 555-8658 or +10735558658",
             *(f"Ms {name} Smith" for name in ("Amy", "Bea", "Cleo", "Dora", "Edna", "Fay", "Gina", "Hana", "Ines", "Jane",
                                               "Kate", "Lisa", "Mona", "Nina", "Olga"))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    replaced = _by_id(surrogates.replace_entities(docs, b"key"))
    got = [replaced[i]["text"] for i in range(len(texts))]
    first, last = got[1].removeprefix("Mrs ").split(" ")
    assert first != "Anna" and last != "Smith"
    assert got[0] == f"Dr {first} {last} met Mrs {last}. {first} {last} left, {last} too."
    spaced, plain = got[2].split(" or ")
    assert spaced.startswith("+1 (") and surrogates.normal_form("phone", spaced) == plain != "+10735558658"
    assert surrogates.surrogate("phone", "+10735558658", b"key") == plain
    assert len(set(got[3:] + [f"Ms {first} {last}"])) == 16
    monkeypatch.setattr(surrogates, "BROADCAST_REDRAWS", 0)
    assert _by_id(surrogates.replace_entities(docs, b"key")) == replaced
