import numpy as np
import pytest

from reqlake.llm.neighbours import VantageTree, nearest_neighbours


def brute_force(ids, vectors, asked, k):
    v = np.array(vectors, float)
    out = []
    for i in asked:
        q = v[ids.index(i)]
        scores = [(-float(q @ w) / np.linalg.norm(q) / np.linalg.norm(w), j) for j, w in zip(ids, v) if j != i]
        out += [(i, r + 1, j, -s) for r, (s, j) in enumerate(sorted((round(s, 12), j) for s, j in scores)[:k])]
    return out


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string, shard string")


@pytest.mark.parametrize("shard_rows", [60, 10_000])
def test_exact_search_equals_brute_force(spark, shard_rows):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(500, 8)).astype(np.float32)
    vectors[100:260] = vectors[7]  # one vector holds a third of the rows
    ids = rng.permutation(500).tolist()
    rows = table(spark, [(i, v.tolist(), "x", "y") for i, v in zip(ids, vectors)])
    found = nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), shard_rows=shard_rows).collect()
    want = brute_force(ids, vectors, [i for i in range(0, 500, 20)], 5)
    assert [tuple(r)[:3] for r in sorted(found)] == [w[:3] for w in want]
    assert np.allclose([r.score for r in sorted(found)], [w[3] for w in want], atol=1e-9)


def test_a_higher_factor_skips_more_and_finds_most():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(20, 16))
    vectors = centres[rng.integers(0, 20, 4000)] + 0.3 * rng.normal(size=(4000, 16))
    tree = VantageTree(np.arange(4000), vectors, leaf_rows=32)
    exact, _ = tree.search(np.arange(100), vectors[:100], 5)
    quick, _ = tree.search(np.arange(100), vectors[:100], 5, factor=1.5)
    assert np.mean([len(set(a) & set(b)) / 5 for a, b in zip(exact, quick)]) >= 0.9


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0], [1.0, 2.0, 3.0]]
    rows = [(i, v, "x", "y") for i, v in enumerate(odd)] + [(10, [1.0, 0.0], "x", "y"), (11, [1.0, 1.0], "x", "y"), (None, [1.0, 1.0], "x", "y")]
    found = nearest_neighbours(table(spark, rows), table(spark, rows)).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == [(10, 1, 11), (11, 1, 10)]
    assert nearest_neighbours(table(spark, []), table(spark, [])).collect() == []


def test_a_repeated_query_asks_once(spark):
    rows = [(i, [1.0, float(i)], "x", "y") for i in range(5)]
    asked = [rows[0], rows[0], (0, [5.0, 1.0], "x", "y")]
    found = nearest_neighbours(table(spark, rows), table(spark, asked), k=3).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == [(1, 1), (2, 2), (3, 3)]
