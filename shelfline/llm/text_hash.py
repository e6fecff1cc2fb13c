"""Vectorised word and shingle hashing over batches of texts.

A word is a run of bytes other than ASCII white space (0x20, 0x09 to 0x0D),
which in UTF-8 equals a run of such characters. Each word gets a 64-bit hash
of its bytes, taken eight at a time over the whole batch, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

SHINGLE_WORDS = 5
TOKEN_BITS = 46  # the other 18 bits number the sets that are sorted together
SETS_AT_ONCE = (1 << 64 - TOKEN_BITS) - 1
BLOCK_BYTES = 1_000_000  # texts are hashed in blocks of about this size, to bound memory
BLOCK_TEXTS = 100_000

_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(
    1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)  # masks for up to eight bytes
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: spreads every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def blocks(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Split texts into runs of about BLOCK_BYTES; null counts as empty."""
    first, size, block = 0, 0, []
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if block and (size + len(data) > BLOCK_BYTES or len(block) == BLOCK_TEXTS):
            yield first, block
            first, size, block = i, 0, []
        block.append(data)
        size += len(data)
    if block:
        yield first, block


def prefix_sums(data: bytes) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """A function that gives the hashes of the substrings at given starts and lengths."""
    buf = np.frombuffer(data, np.uint8)
    up, down = _power_table(len(buf) + 1)
    sums = np.zeros(len(buf) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[buf] * up[:len(buf)], out=sums[1:])
    return lambda start, length: mix((sums[start + length] - sums[start]) * down[start])


def hash_words(texts: Sequence[bytes], lower: bool = True,
               ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more entry than texts)."""
    data = b" ".join([b"", *texts, b" " * 8])
    data = data.lower() if lower else data
    buf = np.frombuffer(data, dtype=np.uint8)
    space = (buf == 0x20) | (buf - np.uint8(0x09) < 5)
    # Between the spaces around all texts, words begin and end in turn.
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    eight_from = np.ndarray(len(buf) - 7, "<u8", data, strides=(1,))  # the eight bytes from each place on
    words = mix(eight_from[starts] & _FIRST_BYTES[np.minimum(sizes, 8)]) + sizes.astype(np.uint64) * _STEP
    long = np.flatnonzero(sizes > 8)
    if len(long):
        more = (sizes[long] - 1) // 8
        first = np.cumsum(more) - more
        passed = 8 * (np.arange(more.sum()) - np.repeat(first, more) + 1)
        left = np.repeat(sizes[long], more) - passed
        rest = eight_from[np.repeat(starts[long], more) + passed] & _FIRST_BYTES[np.minimum(left, 8)]
        words[long] += np.add.reduceat(mix(rest + passed.astype(np.uint64) * _STEP), first)
    return words, np.concatenate([[0], np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))])


@dataclass(frozen=True)
class TokenSets:
    """Sets of TOKEN_BITS-wide token hashes, one after another, each sorted.

    owner is the text a set comes from and part its place there; bounds has one entry more.
    """

    tokens: np.ndarray
    bounds: np.ndarray
    owner: np.ndarray
    part: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def signatures(self) -> np.ndarray:
        """A 64-bit value per set, equal for equal sets."""
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(self.tokens + _STEP))])
        return mix(sums[self.bounds[1:]] - sums[self.bounds[:-1]] + self.sizes().astype(np.uint64)).view(np.int64)

    def sketches(self) -> tuple[np.ndarray, np.ndarray]:
        """Twice 64 parity bits per set; two sets differ in at least as many tokens as their sketches in bits."""
        bits, high = np.uint64(1) << (self.tokens & np.uint64(63)), (self.tokens & np.uint64(64)) > 0
        halves = []
        for half in (np.where(high, np.uint64(0), bits), np.where(high, bits, np.uint64(0))):
            running = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(half)])
            halves.append((running[self.bounds[1:]] ^ running[self.bounds[:-1]]).view(np.int64))
        return halves[0], halves[1]


def sort_sets(tokens: np.ndarray, number: np.ndarray, n_sets: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort and de-duplicate tokens within each numbered set by one sort of plain numbers."""
    keys = np.sort((number.astype(np.uint64) << np.uint64(TOKEN_BITS)) | tokens)
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    bounds = np.searchsorted(keys, np.arange(n_sets + 1, dtype=np.uint64) << np.uint64(TOKEN_BITS))
    return keys & np.uint64((1 << TOKEN_BITS) - 1), bounds


def shingle_sets(texts: Sequence[bytes], words_each: int = SHINGLE_WORDS) -> TokenSets:
    """Per text, the set of its word shingles, ASCII case ignored.

    A text with fewer words than a shingle has its whole word sequence as its
    only shingle; one without words has none.
    """
    words, bounds = hash_words(texts)
    n = max(0, len(words) - words_each + 1)
    rolled = np.zeros(n, dtype=np.uint64)
    for k in range(words_each):
        rolled = rolled * _STEP + words[k:k + n]
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts)), counts)
    inside = owner[:n] == owner[words_each - 1:]
    tokens, owners = [mix(rolled[inside])], [owner[:n][inside]]
    for i in np.flatnonzero((counts > 0) & (counts < words_each)).tolist():
        whole = np.array([counts[i]], dtype=np.uint64)
        for word in words[bounds[i]:bounds[i + 1]]:
            whole = mix(whole * _STEP + word)
        tokens.append(whole)
        owners.append(np.array([i]))
    sets, bounds = sort_sets(np.concatenate(tokens) >> np.uint64(64 - TOKEN_BITS), np.concatenate(owners), len(texts))
    return TokenSets(sets, bounds, np.arange(len(texts)), np.zeros(len(texts), np.int64))


def line_sets(texts: Sequence[bytes], min_words: int) -> TokenSets:
    """The word set of each line with at least ``min_words`` different words; part is the line's number."""
    lines = [line for text in texts for line in text.split(b"\n")]
    per_text = np.array([text.count(b"\n") + 1 for text in texts])
    owner = np.repeat(np.arange(len(texts)), per_text)
    part = np.arange(len(lines)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    runs = [_word_sets(lines[at:at + SETS_AT_ONCE], min_words) for at in range(0, len(lines), SETS_AT_ONCE)]
    tokens, sizes, line = (np.concatenate(column) for column in zip(*runs))
    line += np.repeat(np.arange(len(runs)) * SETS_AT_ONCE, [len(run[2]) for run in runs])
    return TokenSets(tokens, np.concatenate([[0], np.cumsum(sizes)]), owner[line], part[line])


def _word_sets(lines: Sequence[bytes], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, sizes and line numbers of the word sets of up to SETS_AT_ONCE lines."""
    words, bounds = hash_words(lines)
    counts = np.diff(bounds)
    long = np.flatnonzero(counts >= min_words)
    number = np.repeat(np.arange(len(long)), counts[long])
    if len(number) < len(words):
        words = words[np.repeat(counts >= min_words, counts)]
    sets, bounds = sort_sets(words >> np.uint64(64 - TOKEN_BITS), number, len(long))
    sizes = np.diff(bounds)
    enough = sizes >= min_words
    return sets[np.repeat(enough, sizes)], sizes[enough], long[enough]
