"""Token counts of whole texts for a SentencePiece BPE model, without encoding whole texts.

No vocabulary string holds a space after another character, and none holds a new
line, so no merge ever crosses such a place: a text has as many tokens as its
pre-tokens have, cut before spaces and at new lines. Many pre-tokens are themselves a
vocabulary string. Which of those strings the model really encodes as one token is
proven beforehand, by encoding the vocabulary once per worker; they count as one
without a merge. Only the rest are merged, each different one once.

Defined cases: a null or empty text has 0 tokens; strings that spell a control token are
ordinary text, as the library treats them; a model whose vocabulary breaks the
rule above is refused. Texts and pre-tokens may have any length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"  # how the library writes a space
PRE_TOKENS = re.compile(r" *[^ \n]+| +|\n")
PART_END = re.compile(r"(?<! ) |\n")
PART_CHARS = 1_000_000  # texts are counted in parts of about this size, to bound memory
REMEMBERED_BYTES = 150_000_000  # what a worker may hold of merged pre-tokens before it starts anew
ENTRY_BYTES = 120


def _parts(texts: Iterable[str | None]) -> Iterator[list[tuple[int, str]]]:
    """(text number, part of the text) in groups of about PART_CHARS; parts end between pre-tokens."""
    group, held = [], 0
    for i, text in enumerate(texts):
        text, at = " " + text.replace(SPACE, " ") if text else "", 0  # the model begins each text with a space
        while at < len(text):
            cut = PART_END.search(text, at + PART_CHARS)
            end = cut.start() if cut else len(text)
            group.append((i, text[at:end]))
            held, at = held + end - at, end
            if held >= PART_CHARS:
                yield group
                group, held = [], 0
    yield group


class TokenCounter:
    """Counts the tokens of texts; knows the pre-tokens that are one token, and learns others as they come."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=model_file)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any("\n" in piece or SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError(f"{model_file}: vocabulary strings reach across spaces or new lines")
        words = [piece.replace(SPACE, " ") for piece in pieces if piece[:1] == SPACE]
        self.single = {word: 1 for word, n in zip(words, self._merged(words)) if n == 1}
        self._start_anew()

    def _start_anew(self) -> None:
        self._counts, self._held = dict(self.single), 0

    def _merged(self, pre_tokens: list[str]) -> list[int]:
        """Token counts by the model itself, which puts a space before whatever it is given."""
        spaced = [p[0] == " " and p != " " for p in pre_tokens]
        # Behind a new line the model's own space stays apart: these are two tokens more.
        texts = [p[1:] if own else "\n" + p for own, p in zip(spaced, pre_tokens)]
        return [len(ids) - (0 if own else 2) for own, ids in zip(spaced, self._model.encode(texts, num_threads=1))]

    def count(self, texts: Iterable[str | None]) -> list[int]:
        texts = list(texts)
        totals = [0] * len(texts)
        for group in _parts(texts):
            found = [(i, PRE_TOKENS.findall(part)) for i, part in group]
            if self._held > REMEMBERED_BYTES:
                self._start_anew()
            new = list(set().union(*(own for _, own in found)).difference(self._counts))
            if new:
                self._counts.update(zip(new, self._merged(new)))
                self._held += sum(map(len, new)) + ENTRY_BYTES * len(new)
            for i, own in found:
                totals[i] += sum(map(self._counts.__getitem__, own))
        return totals


@lru_cache(maxsize=2)
def token_counter(model_file: str) -> TokenCounter:
    """One counter per worker process and model file."""
    return TokenCounter(model_file)


def token_count(text: Column, model_file: str) -> Column:
    """The number of tokens of a text column, without begin and end tokens. Executors read ``model_file``."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(token_counter(model_file).count(texts), dtype="int64")

    return count(text)
