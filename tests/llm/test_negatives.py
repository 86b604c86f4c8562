"""Hard negatives against a comparison of all pairs."""

import numpy as np
import pytest

from snaplake.llm import negatives


def brute_force(rows, every):
    """``rows`` are ``id, label, vector`` with finite vectors."""
    rows = [(i, label, np.floor(256 * np.array(v, float)).astype(int)) for i, label, v in rows]
    out = set()
    for a, label, v in rows:
        if a % every:
            continue
        scored = sorted((-int(v @ w), i, of) for i, of, w in rows if i != a and len(w) == len(v))
        for p, positive, _ in [x for x in scored if x[2] == label][:5]:
            window = [x for x in scored if x[2] != label and 30 * -p <= 100 * -x[0] <= 90 * -p]
            out |= {(a, positive, k + 1, i, -p, -n) for k, (n, i, _) in enumerate(window[:10])}
    return out


@pytest.mark.parametrize("spread", [0.0, 0.3, 2.0])
def test_equal_to_all_pairs(spark, monkeypatch, spread):
    """With copies, ties, vectors of other lengths, zero vectors and several blocks and tiles."""
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 300)
    monkeypatch.setattr(negatives, "TILE_ANCHORS", 40)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 8)) + 0.7
    rows = [(i, int(rng.integers(4)), (centres[i % 6] * rng.uniform(0.5, 2) + spread * rng.standard_normal(8)).tolist()) for i in range(700)]
    rows += [(i, i % 3, rows[10][2]) for i in range(700, 900)]
    rows += [(900, 1, [0.0] * 8), (901, 2, [0.0] * 8), (902, 1, [1.0, 2.0]), (910, 1, [1.0, 3.0]), (911, 2, [0.5, 1.5]), (-10, 1, rows[3][2])]
    odd = [(None, 1, rows[0][2]), (920, None, rows[0][2]), (930, 1, None), (940, 1, [None] * 8), (950, 1, [float("nan")] * 8), (960, 1, [float("inf")] * 8), (970, 1, [])]
    table = spark.createDataFrame(rows + odd + rows[:20], "vec_id long, label int, embedding array<double>")
    got = negatives.mine_negatives(table.selectExpr("*", "0 id", "1 score"), 10).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == brute_force(rows, 10)
    assert negatives.mine_negatives(table.where("false")).count() == 0


def test_search_skips_nodes():
    """Most leaves far from the window aren't opened."""
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.standard_normal((40, 16)) * 256, 100, axis=0) + rng.integers(-8, 9, (4000, 16))
    block = negatives.Block(np.arange(4000), np.zeros(4000, int), np.floor(vectors))
    opened = []
    block.ids = type("Ids", (), {"__getitem__": lambda _, at: opened.append(at) or np.arange(4000)[at]})()
    found = block.search(block.vectors[7])([0], 5)
    assert [x for _, x in found] == sorted(range(4000), key=lambda i: (-int(block.vectors[i] @ block.vectors[7]), i))[:5]
    assert sum(np.size(x) for x in opened) < 1000
