import hashlib
import random
import re

import numpy as np

from reqlake.llm.fill_middle import WaveletMatrix, fill_in_middle, restored
from tests.llm.rows import ODD_TEXTS, documents

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id, text: str, seed: int, rate: int, suffix_first: int) -> tuple:
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    first, second = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_ranks_equal_plain_counts():
    numbers = np.random.default_rng(4).integers(0, 8, 1_000)
    matrix = WaveletMatrix(numbers, bits=3)
    places = np.arange(1_001)
    for number in range(8):
        assert matrix.rank(number, places).tolist() == [0, *np.cumsum(numbers == number)]


def test_outputs_equal_the_plain_version_and_can_be_undone(spark):
    rng = random.Random(2)
    texts = [*ODD_TEXTS, "\n\n", "x <M> y", "ends in < P", *("".join(rng.choices("ab<SPM> é\n😀", k=rng.randint(0, 90))) for _ in range(1_500))]
    ids = [None, 7, 7, *range(10, len(texts) + 7)]
    for rate, suffix_first in ((50, 80), (100, 0)):
        made = fill_in_middle(documents(spark, texts, ids).repartition(3), 42, rate, suffix_first)
        rows = made.withColumn("again", restored(made["output"], made["form"])).collect()
        want = [(i, *plain_version(i, t or "", 42, rate, suffix_first), t or "") for i, t in zip(ids, texts)]
        assert sorted(map(tuple, rows), key=repr) == sorted(want, key=repr)


def test_a_text_longer_than_a_slice(spark):
    text = "word é " * 1_500_000
    (row,) = fill_in_middle(documents(spark, [text]), rate=100).collect()
    assert tuple(row)[1:] == plain_version(0, text, 42, 100, 80)


def test_empty_table(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []
