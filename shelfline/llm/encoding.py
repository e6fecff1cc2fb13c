"""Fast exact encoding of texts with a byte-level BPE tokenizer file.

Byte-level BPE never merges across the boundary between a character and the
white space that follows it, so a text's ids are the ids of its pieces in order,
cut before each space and new line. Each distinct piece goes through the tokenizer once and is then looked
up; a word of letters skips the tokenizer's own splitting and goes to its merge
model at once. A text in which white space stands next to white space is
encoded whole.
"""

from __future__ import annotations

import gc
import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np

MEMO_CHARS = 8_000_000  # characters of remembered pieces, after which the memory starts anew


def _byte_letters() -> list[str]:
    """The printable character that byte-level BPE writes for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class _Pieces(dict):
    """Piece -> number; an unseen piece gets the next number and waits to be encoded.

    A piece is written without the space before it, but with the new line before
    it; a text's first piece has a space behind it instead.
    """

    def __init__(self):
        super().__init__()
        self.waiting: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.waiting.append(piece)
        return number


class Encoder:
    """Encodes batches of texts; equal to the tokenizer's own output without special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._merge = self._tokenizer.model.tokenize
        self._letters = dict(enumerate(_byte_letters()))
        self._newline = self._encode(["\n"])[0]
        self._marks = {"": [], **{mark: self._encode([mark])[0] for mark in ".,"}}
        self.id_type = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 65536 else "<u4")
        self.forget()

    def forget(self) -> None:
        """Free the remembered pieces; workers outlive their tasks and would hold on to them."""
        self._pieces, self._chars = _Pieces(), 0
        self._ids = np.zeros(0, self.id_type)
        self._starts = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)
        self._whole = np.zeros(0, bool)

    def _encode(self, texts: Sequence[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self) -> None:
        new, self._pieces.waiting = self._pieces.waiting, []
        if not new:
            return
        words, around, rest = [], [], []
        for i, piece in enumerate(new):
            newline = piece[:1] == "\n"
            bare = newline or piece[-1:] == " "
            word = piece.strip(" \n") if bare else piece
            stem = word[:-1] if word[-1:] in (".", ",") else word
            if stem.isalpha():
                words.append(stem if bare else " " + stem)
                around.append((self._newline if newline else [], self._marks[word[len(stem):]]))
            else:
                words.append("")
                around.append(([], []))
                rest.append(i)
        spelled = "\n".join(words).encode().decode("latin-1").translate(self._letters)
        ids = [[*before, *(t.id for t in self._merge(word)), *after] for word, (before, after)
               in zip(spelled.split(self._letters[10]), around)]
        texts = [new[i] if new[i][:1] == "\n" else new[i][:-1] if new[i].endswith(" ")
                 else " " + new[i] for i in rest]
        for i, own in zip(rest, self._encode(texts)):
            ids[i] = own
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._ids = np.concatenate([self._ids, np.fromiter(
            chain.from_iterable(ids), self.id_type, int(lengths.sum()))])
        self._whole = np.concatenate([self._whole, np.fromiter(
            (not p.endswith(" ") and (not p or p[0].isspace() and (p[0] != "\n" or p[1:2].strip() == ""))
             for p in new), bool, len(new))])
        self._chars += sum(map(len, new))

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        if self._chars > MEMO_CHARS:
            self.forget()
        gc.disable()  # many small lists live for a moment; scanning them for cycles is wasted
        try:
            return self._encode_pieces(texts)
        finally:
            gc.enable()

    def _encode_pieces(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        number, numbered = self._pieces.__getitem__, []
        for text in texts:
            pieces = (text or "").replace("\n", " \n").split(" ")
            pieces[0] += " "
            numbered.append(np.fromiter(map(number, pieces), np.int64, len(pieces)))
        self._learn()
        out = []
        for text, pieces in zip(texts, numbered):
            if self._whole[pieces].any():
                out.append(np.array(self._encode([text])[0], self.id_type))
                continue
            lengths = self._lengths[pieces]
            ends = np.cumsum(lengths)
            out.append(self._ids[np.repeat(self._starts[pieces] - (ends - lengths), lengths)
                                 + np.arange(ends[-1])])
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and tokenizer file."""
    return Encoder(path)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
