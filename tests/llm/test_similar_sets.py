"""Similar sets must meet in a region, whether regions are compared or passed on whole."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfline.llm import similar_sets as S
from shelfline.llm.text_hash import TOKEN_BITS, TokenSets, line_sets


@pytest.mark.parametrize("small_region, large_region, at_once", [
    (4096, 10**6, 200_000), (4096, 10**6, 7), (3, 10**6, 200_000), (1, 10**6, 5), (3, 3, 5), (1, 1, 1)])
def test_similar_sets_meet(monkeypatch, small_region, large_region, at_once):
    monkeypatch.setattr(S, "SMALL_REGION", small_region)
    monkeypatch.setattr(S, "LARGE_REGION", large_region)
    monkeypatch.setattr(S, "NEXT_IN_SIZE", 2)
    monkeypatch.setattr(S, "MET_AT_ONCE", at_once)
    random = np.random.default_rng(5)
    lines = []
    for _ in range(40):
        words = random.choice(60, random.integers(6, 30), replace=False).tolist()
        lines += [words, words[1:], words[:-1] + [99], words + [98]]
    sets = line_sets([" ".join(f"w{w}" for w in words).encode() for words in lines], 5)
    codes, sizes, nodes = S.RarityOrder(np.zeros(0, np.uint64)).codes(sets), sets.sizes(), sets.signatures()
    rows = sorted({(int(codes[sets.bounds[i] + place]), place, int(nodes[i]), int(sizes[i]), int(low), int(high))
                   for i, (low, high) in enumerate(zip(*sets.sketches())) for place in range(S.prefix_lengths(sizes)[i])})
    table = pa.table(dict(zip(("token", "place", "node", "size", "low", "high"), map(list, zip(*rows)))))

    cells: dict[int, set[int]] = {}
    for batch in S._meet(iter(table.to_batches(max_chunksize=4))):
        for pivot, node in zip(*(column.to_pylist() for column in batch.columns)):
            cells.setdefault(pivot, {pivot}).add(node)

    held = {int(node): set(codes[a:b].tolist()) for node, a, b in zip(nodes, sets.bounds, sets.bounds[1:])}
    similar = [(a, b) for a, b in combinations(held, 2)
               if 100 * len(held[a] & held[b]) >= S.SIMILAR_PERCENT * len(held[a] | held[b])]
    assert len(similar) > 40
    assert all(any(a in cell and b in cell for cell in cells.values()) for a, b in similar)


def test_one_text_with_more_lines_than_are_sorted_together():
    n = (1 << 18) + 10
    text = "\n".join(f"b{i} a{i} a{i}" if i % 2 else "" for i in range(n)).encode() + b"\n" + b"\n".join([b"x y"] * n)
    sets = line_sets([b"y x", text], 1)
    assert sets.owner.tolist() == [0] + [1] * (n // 2 + n)
    assert sets.part.tolist() == [0, *range(1, n, 2), *range(n, 2 * n)]
    assert set(sets.sizes().tolist()) == {2}
    nodes = sets.signatures()
    assert (nodes[n // 2 + 1:] == nodes[0]).all() and len(set(nodes.tolist())) == n // 2 + 1
    codes = S.RarityOrder(sets.tokens[:1]).codes(sets).reshape(-1, 2)
    assert (codes[:, 0] < codes[:, 1]).all() and (codes[n // 2 + 1:] == codes[0]).all()


def test_frequent_tokens_come_last_even_if_their_last_bits_are_equal():
    frequent = np.array([5, 5 + (1 << 22), 5 + (2 << 22), 9], np.uint64)  # rarest first
    rare = np.array([7, 5 + (3 << 22)], np.uint64)
    tokens = np.sort(np.concatenate([frequent, rare]))
    sets = TokenSets(tokens, np.array([0, len(tokens)]), np.zeros(1, int), np.zeros(1, int))
    codes = S.RarityOrder(frequent).codes(sets).tolist()
    assert codes == sorted((rare >> np.uint64(1)).tolist()) + [(1 << TOKEN_BITS - 1) + k for k in range(4)]


def test_first_tokens_may_come_in_any_order_within_a_token():
    sets = line_sets([" ".join(f"w{w}" for w in range(k, k + 20)).encode() for k in range(30)], 5)
    sizes, nodes, (low, high) = sets.sizes(), sets.signatures(), sets.sketches()
    rows = [(int(token), place, int(nodes[i]), int(sizes[i]), int(low[i]), int(high[i])) for i in range(len(sizes))
            for place, token in enumerate(sets.tokens[sets.bounds[i]:sets.bounds[i + 1]][:5])]

    def met(rows):
        table = pa.table(dict(zip(("token", "place", "node", "size", "low", "high"), map(list, zip(*rows)))))
        return {pair for batch in S._meet(iter(table.to_batches(max_chunksize=4)))
                for pair in zip(*(column.to_pylist() for column in batch.columns))}

    assert met(sorted(rows)) == met(sorted(rows[::-1], key=lambda row: row[0])) != set()


def test_packed_first_tokens_come_back_in_order(monkeypatch):
    monkeypatch.setattr(S, "PACKED_AT_ONCE", 50)
    monkeypatch.setattr(S, "OWN_BLOCKS", 2)
    random, n_frequent = np.random.default_rng(3), 10
    codes = np.concatenate([random.integers(0, 1 << TOKEN_BITS - 1, 300), (1 << TOKEN_BITS - 1) + random.integers(0, n_frequent, 700)])
    rows = np.zeros(len(codes), S.FIRST_TOKEN)
    rows["token"], rows["node"] = S._region_numbers(codes.astype(np.uint64), n_frequent), np.arange(len(codes))
    assert len(set(rows["token"].tolist())) == len(set(codes.tolist()))
    packed = pa.Table.from_batches([S._packed(part) for part in np.array_split(rows, 9)]).sort_by("block")
    assert packed.num_rows < len(rows) / 2

    batches = list(S._in_token_order(iter(packed.to_batches(max_chunksize=7))))
    assert max(batch.num_rows for batch in batches) < 200  # a frequent token's rows are never held whole
    back = pa.Table.from_batches(batches).to_pydict()
    assert back["token"] == sorted(rows["token"].tolist())
    assert sorted(zip(back["token"], back["node"])) == sorted(zip(rows["token"].tolist(), rows["node"].tolist()))
