import zlib

import numpy as np
import pytest

from reqlake.llm.sharding import shard_documents, shuffled, unshuffled
from tests.llm.rows import ODD_TEXTS, documents


@pytest.mark.parametrize("n_rows", [1, 2, 3, 17, 256, 1000, 4097])
def test_shuffle_is_a_permutation_with_an_inverse(n_rows):
    rows = np.arange(n_rows)
    places = shuffled(rows, n_rows, seed=7)
    assert sorted(places) == list(rows)
    assert (unshuffled(places, n_rows, seed=7) == rows).all()


def test_seeds_differ():
    assert (shuffled(np.arange(1000), 1000, 1) != shuffled(np.arange(1000), 1000, 2)).mean() > 0.9


def test_shards_are_even_and_slots_gapless(spark):
    texts = [*ODD_TEXTS, *(f"text {i % 50}" for i in range(190))]
    ids = [None, None, 5, 5, *range(10, 10 + len(texts) - 4)]
    rows = shard_documents(documents(spark, texts, ids), n_shards=7).collect()
    assert len(rows) == len(texts)
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    size = {(r.doc_id, r.size, r.text_crc32) for r in rows}
    assert size == {(i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in zip(ids, texts)}


def test_row_numbers_follow_ids_whatever_the_partitions(spark):
    docs = documents(spark, [f"t{i}" for i in range(100)], list(range(200, 100, -1)))
    one = {(r.doc_id, r.shard, r.slot) for r in shard_documents(docs.repartition(1)).collect()}
    many = shard_documents(docs.repartition(9)).collect()
    assert one == {(r.doc_id, r.shard, r.slot) for r in many}
    assert [r.doc_id for r in sorted(many, key=lambda r: r.row_number)] == list(range(101, 201))


def test_empty_table(spark):
    assert shard_documents(documents(spark, [])).collect() == []
