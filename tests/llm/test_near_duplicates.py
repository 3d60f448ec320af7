import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from reqlake.llm import near_duplicates
from reqlake.llm.graph import connected_components
from reqlake.llm.near_duplicates import near_duplicate_components
from tests.llm.rows import ODD_TEXTS, documents, made_up_text

WHITE_SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_list(text):
    for c in WHITE_SPACE:
        text = text.replace(c, " ")
    return [w for w in text.translate(LOWER).split(" ") if w]


def shingle_set(text):
    words = word_list(text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(ids, texts):
    """Every pair compared; components by repeated relabelling."""
    sets = [shingle_set(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    first = {}
    for i, r in zip(ids, root):
        first[r] = min(first.get(r, i), i)
    return {(i, len(s), first[r]) for i, s, r in zip(ids, sets, root)}


def edited(rng, text, changes):
    words = text.split()
    for at in rng.integers(0, len(words), changes):
        words[at] = f"new{rng.integers(1e9)}"
    return " ".join(words)


def made_up_corpus(rng):
    boilerplate = made_up_text(rng, 40)
    texts = [*ODD_TEXTS, "Word", "two WORDS"]
    for _ in range(12):
        base = made_up_text(rng, int(rng.integers(5, 200)))
        texts += [base] * int(rng.integers(1, 4)) + [edited(rng, base, int(rng.integers(0, 8))) for _ in range(12)]
    texts += [f"{boilerplate} {made_up_text(rng, int(rng.integers(1, 60)))}" for _ in range(60)]
    return texts


@pytest.mark.parametrize("block_rows", [256, 5])
def test_components_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(block_rows)
    texts = made_up_corpus(rng)
    ids = rng.permutation(len(texts)).tolist()
    rows = near_duplicate_components(documents(spark, texts, ids).repartition(5)).collect()
    assert len(rows) == len(texts)
    assert {tuple(r) for r in rows} == brute_force(ids, texts)


def test_a_large_group_of_near_copies_is_compared_with_its_pivot_alone(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 5)
    copied = []
    pairs = near_duplicates.block_pairs

    def counted(members, linked):
        out = pairs(members, linked)
        copied.append(out.count())
        return out

    monkeypatch.setattr(near_duplicates, "block_pairs", counted)
    rng = np.random.default_rng(8)
    base = made_up_text(rng, 400)
    texts = [f"{base} end{i}" for i in range(200)]
    rows = near_duplicate_components(documents(spark, texts)).collect()
    assert {r.component_id for r in rows} == {0}
    assert copied == [0]


def test_a_very_common_shingle_is_passed_on_in_order(spark, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(near_duplicates, "SORTED_DF", 10)
    rows = [(5, s, 9) for s in range(35) for _ in range(2)] + [(6, 1, 9), (7, 1, 9), (7, 2, 9)]
    table = pa.table({c: [r[i] for r in rows] for i, c in enumerate(("shingle", "set_key", "n"))})
    for size in (1, 4, 1000):
        out = pa.Table.from_batches(near_duplicates.shared_shingles(table.to_batches(max_chunksize=size)))
        got = sorted(zip(*(out.column(c).to_pylist() for c in ("shingle", "set_key", "df"))))
        assert got == [(5, s, 10) for s in range(35)] + [(7, 1, 2), (7, 2, 2)]


def test_null_ids_and_an_empty_table(spark):
    rows = near_duplicate_components(documents(spark, ["a b c", "a b c", "a b c d"], [None, 4, None])).collect()
    assert sorted(map(str, rows)) == sorted(
        [
            "Row(doc_id=None, n_shingles=1, component_id=4)",
            "Row(doc_id=4, n_shingles=1, component_id=4)",
            "Row(doc_id=None, n_shingles=1, component_id=None)",
        ]
    )
    assert near_duplicate_components(documents(spark, [])).collect() == []


def test_components_of_long_chains(spark):
    rng = np.random.default_rng(0)
    names = rng.permutation(200).tolist()
    edges = [(names[i], names[i + 1]) for i in range(199) if i not in (50, 51, 120)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {}
    for chain in (names[:51], names[52:121], names[121:]):
        want |= {n: min(chain) for n in chain}
    assert found == want


def test_hashing_many_texts_takes_little_memory():
    text = made_up_text(np.random.default_rng(4), 2_000)
    texts = pa.array([text] * ((7 << 20) // len(text)))
    tracemalloc.start()
    try:
        ((_, sets),) = near_duplicates.shingle_sets([pa.RecordBatch.from_arrays([texts], ["text"])], 5)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(sets) == len(texts)
    assert peak < 100 << 20
