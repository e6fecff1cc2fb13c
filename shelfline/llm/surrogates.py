"""Replacement of personal data by surrogates that keep its type, form, script and gender.

Every detected entity gets a surrogate drawn from a keyed hash of its type and normal
form, so the same entity has the same surrogate in all documents, and nobody without the key
can tell which. Surrogates are then checked over the whole corpus: where two entities
got the same one, or one that is itself a real entity, the later draws again, so
different entities stay different.

First and last names are entities of their own, so a person keeps one name under all titles.
Names found with a title are replaced wherever they stand in that text.

Defined cases: a null text stays null; rows without an entity stay as they are; repeated
rows get equal answers; an empty table gives an empty result; all columns are kept.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.session import durable, durable_counted

BROADCAST_REDRAWS = 1_000_000
MAX_DRAWS = 50

# What is detected, in order of precedence.
PATTERNS = {
    "email": r"[A-Za-z0-9][\w.+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"(?i:\b(?:token|secret|password|passwd|api[_-]?key)\b[ \t]*[=:][ \t]*[\"']?)(?P<value>[A-Za-z0-9_/+=-]{8,})",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ssn": r"\b\d{3}-\d{2}-\d{4}\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]\d{2,4}){2,4}(?!\w)|(?<!\w)\+\d{8,14}(?!\w)",
    "name": (r"\b(?P<title>Mrs|Ms|Miss|Mr|Herr|Frau|Señora|Señor|Sra|Sr|Madame|Monsieur|Mme|Dr)\b\.? "
             r"(?P<person>[^\W\d_a-z]\w+(?: [^\W\d_a-z]\w+)?)"),
}
_FIND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
_MARKS = re.compile(r"[@=:\d]")
_NAME = re.compile(r"(?<!\w)[^\W\d_a-z]\w+")
_SEPARATOR = re.compile(r"[\s.()-]")
_COUNTRY_CODE = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|")

FIRST_NAMES = {
    "f": ["Alice", "Anna", "Clara", "Elena", "Emma", "Eva", "Ida", "Julia", "Laura", "Lena", "Maria", "Nora", "Sara"],
    "m": ["Adam", "Bruno", "Daniel", "David", "Emil", "Felix", "Hugo", "Jonas", "Leo", "Lucas", "Martin", "Oscar", "Paul"],
}
FIRST_NAMES["u"] = ["Alex", "Andrea", "Charlie", "Dominique", "Kim", "Luca", "Noa", "Robin", "Sascha"]
TITLE_GENDER = {"Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Señora": "f", "Sra": "f", "Madame": "f", "Mme": "f",
                "Mr": "m", "Herr": "m", "Señor": "m", "Sr": "m", "Monsieur": "m"}
# First letter and count of the letters drawn from for scripts other than Latin.
SCRIPT_LETTERS = {"greek": (0x3B1, 17), "cyrillic": (0x430, 32), "hebrew": (0x5D0, 27), "arabic": (0x628, 19),
                  "devanagari": (0x915, 37), "kana": (0x30A2, 80), "hangul": (0xAC00, 11172), "han": (0x4E00, 20000)}


class _Draws:
    """An endless row of keyed pseudo-random numbers."""

    def __init__(self, key: bytes, seed: str):
        self._key, self._seed, self._pool, self._round = key, seed.encode(), 0, 0

    def below(self, n: int) -> int:
        if self._pool < n << 32:
            block = hmac.new(self._key, b"%d:" % self._round + self._seed, hashlib.sha256).digest()
            self._pool, self._round = int.from_bytes(block, "big"), self._round + 1
        self._pool, value = divmod(self._pool, n)
        return value


def _letter(old: str, draw: _Draws) -> str:
    """A letter or digit of the same kind, case and script; anything else stays."""
    if old.isdigit():
        return str(draw.below(10))
    if not old.isalpha():
        return old
    point = ord(old.lower()) if len(old.lower()) == 1 else ord(old)
    for first, count in SCRIPT_LETTERS.values():
        if first <= point < first + count:
            new = chr(first + draw.below(count))
            return new.upper() if old.isupper() and new.upper() != new else new
    new = "abcdefghijklmnopqrstuvwxyz"[draw.below(26)]
    return new.upper() if old.isupper() else new


def _luhn(digits: str) -> int:
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10


def normal_form(kind: str, value: str) -> str:
    """Writings of one entity that differ only in separators or case are the same entity."""
    if kind == "email":
        return value.lower()
    return _SEPARATOR.sub("", value) if kind in ("card", "phone", "iban", "ssn") else value


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The replacement of ``value``: same type and form. A first name's kind ends in its gender (first-f, first-m, first-u)."""
    draw = _Draws(key, f"{kind}:{attempt}:{normal_form(kind, value)}")
    if kind == "email":
        local, _, domain = value.rpartition("@")
        # Drawn in lower case, so that all writings of an address agree; the domain is one kept for examples.
        new = "".join(_letter(c, draw) for c in local.lower())
        return f"{new}@{'abcdefghijklmnopqrstuvwxyz'[draw.below(26)]}{draw.below(1000)}.example.org"
    if kind == "ip":
        return ".".join(str(1 + draw.below(254)) for _ in range(4))
    if kind == "secret":
        hexadecimal = re.fullmatch(r"[0-9a-f]+", value)
        return "".join("0123456789abcdef"[draw.below(16)] if hexadecimal else _letter(c, draw) for c in value)
    if kind.startswith("first-") and all(ord(c) < 0x250 for c in value):
        # There are few names, so later draws join several.
        names = FIRST_NAMES[kind[-1]]
        return "-".join(names[draw.below(len(names))] for _ in range(1 + (attempt + 3) // 4))
    if kind == "last" or kind.startswith("first-"):
        # Later draws are longer, since short names may all be taken.
        return "".join(_letter(c, draw) for c in value + value[-1] * (attempt // 10))
    plain = normal_form(kind, value)
    kept = {"card": 1, "phone": len(_COUNTRY_CODE.match(plain)[0]), "iban": 4}.get(kind, 0)
    new = plain[:kept] + "".join(_letter(c, draw) for c in plain[kept:])
    if kind == "card" and not _luhn(plain):
        new = new[:-1] + str(-_luhn(new[:-1] + "0") % 10)
    drawn = iter(new)
    return "".join(c if _SEPARATOR.match(c) else next(drawn) for c in value)


def entities(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each entity in ``text``, in order."""
    found = list(_marked_entities(text))
    names: dict[str, str] = {}
    for kind, start, end in found:
        if kind == "last" or kind.startswith("first-"):
            names.setdefault(text[start:end], kind)
    if not names:
        return found
    ends = [end for _, _, end in found]
    mentions = []
    for match in _NAME.finditer(text):
        if match[0] in names:
            after = bisect_right(ends, match.start())
            if after == len(found) or found[after][1] >= match.end():
                mentions.append((names[match[0]], *match.span()))
    return sorted(found + mentions, key=lambda entity: entity[1])


def _marked_entities(text: str) -> Iterator[tuple[str, int, int]]:
    """The entities that show by their form or by a title.

    None of them spans lines, and most lines lack the characters and titles that any of them has.
    """
    if not (_MARKS.search(text) or any(title in text for title in TITLE_GENDER) or "Dr" in text):
        return
    start = 0
    for line in text.split("\n"):
        end = start + len(line)
        if _MARKS.search(line) or any(title in line for title in TITLE_GENDER) or "Dr" in line:
            yield from _entities(text, start, end)
        start = end + 1


def _entities(text: str, start: int, end: int) -> Iterator[tuple[str, int, int]]:
    for match in _FIND.finditer(text, start, end):
        kind = next(k for k in PATTERNS if match[k] is not None)
        if kind == "secret":
            yield kind, *match.span("value")
        elif kind == "name":
            start, end = match.span("person")
            first, space, _ = match["person"].rpartition(" ")
            if space:
                yield f"first-{TITLE_GENDER.get(match['title'], 'u')}", start, start + len(first)
            yield "last", start + len(first + space), end
        else:
            yield kind, *match.span(kind)


def _draw(found: DataFrame, key: bytes) -> DataFrame:
    @F.pandas_udf("string")
    def replacement(kinds: pd.Series, values: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([normal_form(k, surrogate(k, v, key, a)) for k, v, a in zip(kinds, values, attempts)], dtype=object)

    return found.withColumn("new", replacement("kind", "value", "attempt"))


def redrawn_entities(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """(kind, value, drawn_as, attempt) of the entities that do not have the first surrogate of their kind.

    Value is in normal form. A first name under a title without gender is drawn as the same name under one with it.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {(kind, normal_form(kind, t[a:b])): t[a:b] for t in batch.column(0).to_pylist() if t
                    for kind, a, b in entities(t)}
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], pa.string())], ["kind", "value"])

    real = durable(docs.select(text).mapInArrow(find, "kind string, value string").distinct())
    gendered = real.filter("kind in ('first-f', 'first-m')").groupBy("value").agg(F.min("kind").alias("drawn_as"))
    same = durable(real.filter("kind = 'first-u'").join(gendered, "value").select("kind", "value", "drawn_as"))
    drawn = durable(_draw(real.join(same, ["kind", "value"], "left_anti").withColumn("attempt", F.lit(0)), key))
    # A first name may become another real one, since the last name never does.
    clashes = ~F.col("kind").startswith("first-") | (F.col("value") == F.col("new"))
    for _ in range(MAX_DRAWS):
        first = drawn.groupBy("kind", "new").agg(F.min(F.struct("attempt", "value")).alias("owner"), F.count(F.lit(1)).alias("n"))
        shared = first.filter("n > 1")
        taken = (drawn.join(shared, ["kind", "new"]).filter(F.struct("attempt", "value") != F.col("owner"))
                 .select("kind", "value")
                 .union(drawn.join(real.select("kind", F.col("value").alias("new")), ["kind", "new"])
                        .filter(clashes).select("kind", "value"))
                 .distinct())
        taken, n = durable_counted(taken)
        if not n:
            again = drawn.filter("attempt > 0").select("kind", "value", F.col("kind").alias("drawn_as"), "attempt")
            return again.union(same.join(drawn.select(F.col("kind").alias("drawn_as"), "value", "attempt"),
                                         ["drawn_as", "value"]).select("kind", "value", "drawn_as", "attempt"))
        again = drawn.join(taken, ["kind", "value"]).select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        drawn = durable(drawn.join(taken, ["kind", "value"], "left_anti").select("kind", "value", "attempt", "new")
                        .union(_draw(again, key)))
    raise ValueError(f"{n} entities still share a surrogate after {MAX_DRAWS} draws")


def _replaced(old: str | None, key: bytes, redraws: dict[tuple[str, str], tuple[str, int]]) -> tuple[str | None, list[dict]]:
    """The text with surrogates, and where they stand in it."""
    parts, spans, at, size = [], [], 0, 0
    for kind, start, end in entities(old) if isinstance(old, str) else ():
        value = old[start:end]
        drawn_as, attempt = redraws.get((kind, normal_form(kind, value)), (kind, 0))
        new = surrogate(drawn_as, value, key, attempt)
        parts += [old[at:start], new]
        size += start - at
        spans.append({"kind": kind, "start": size, "end": size + len(new)})
        at, size = end, size + len(new)
    return "".join([*parts, old[at:]]) if parts else old, spans


def _redraws_by_text(docs: DataFrame, redrawn: DataFrame, text: str) -> DataFrame:
    """(_text, _redraws): the redrawn entities of each text that has any; _text is the text's hash."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list({(number, kind, normal_form(kind, t[a:b])) for number, t in zip(*(c.to_pylist() for c in batch.columns))
                         if t for kind, a, b in entities(t)})
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.string()))],
                ["_text", "kind", "value"])

    held = docs.select(F.xxhash64(text), text).mapInArrow(find, "_text long, kind string, value string")
    return (held.join(redrawn, ["kind", "value"]).groupBy("_text")
            .agg(F.collect_set(F.struct("kind", "value", "drawn_as", "attempt")).alias("_redraws")))


def replace_entities(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and the replaced spans as ``replaced``.

    A column named ``replaced`` gives way. All others are carried in one struct, so they may have any names.
    Up to BROADCAST_REDRAWS second draws are sent to every task; more of them are joined to their texts.
    """
    carried = docs.select(F.struct(*docs.columns).alias("doc"), F.col(text).alias("old"))
    redrawn = durable(redrawn_entities(docs, key, text))
    result = StructType.fromDDL("text string, replaced array<struct<kind: string, start: int, end: int>>")
    if redrawn.count() <= BROADCAST_REDRAWS:
        redraws = {(r["kind"], r["value"]): (r["drawn_as"], r["attempt"]) for r in redrawn.collect()}

        @F.pandas_udf(result)
        def replace(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([_replaced(old, key, redraws) for old in texts], columns=["text", "replaced"])

        found = carried.withColumn("found", replace("old"))
    else:
        @F.pandas_udf(result)
        def replace_joined(texts: pd.Series, kinds: pd.Series, values: pd.Series, drawn_as: pd.Series,
                           attempts: pd.Series) -> pd.DataFrame:
            rows = [_replaced(old, key, {} if kind is None else dict(zip(zip(kind, value), zip(drawn, attempt))))
                    for old, kind, value, drawn, attempt in zip(texts, kinds, values, drawn_as, attempts)]
            return pd.DataFrame(rows, columns=["text", "replaced"])

        found = (carried.withColumn("_text", F.xxhash64("old")).join(_redraws_by_text(docs, redrawn, text), "_text", "left")
                 .withColumn("found", replace_joined("old", "_redraws.kind", "_redraws.value", "_redraws.drawn_as",
                                                     "_redraws.attempt")))
    return found.select(*(F.col("found.text").alias(c) if c == text else F.col("doc")[c].alias(c)
                          for c in docs.columns if c != "replaced"), "found.replaced")
