import random
import re

import numpy as np

from reqlake.llm.repeats import find_repeats, periodic_runs
from tests.llm.rows import ODD_TEXTS, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every lag compared at every word."""
    runs = []
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            start = at - period
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            run = words[start:at]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(6, 4 * period) and not smaller:
                runs.append((start, len(run), period))
            at += 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repetitive_words(rng: random.Random) -> list[str]:
    words = []
    for _ in range(rng.randint(0, 6)):
        root = [rng.choice("abcde"[: rng.randint(1, 5)]) for _ in range(rng.randint(1, 9))]
        words += root * rng.randint(1, 7)
        words = words[: len(words) - rng.randint(0, 3)]
    return words


def collapsed(words: list, runs: list) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_of_many_texts_equal_the_plain_search(spark):
    rng = random.Random(1)
    texts = [*ODD_TEXTS, "a " * 5, "a " * 6, "a b " * 3 + "a", "a b " * 4, *(" ".join(repetitive_words(rng)) for _ in range(2_000))]
    rows = find_repeats(documents(spark, texts).repartition(3)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = WORD.findall(texts[row.doc_id] or "")
        runs = plain_runs(words)
        assert (row.n_words, [tuple(r) for r in row.runs], row.collapsed) == (len(words), runs, collapsed(words, runs))


def test_one_word_repeated_a_million_times():
    words = np.zeros(1_000_000, np.int64)
    words[500_000] = 1
    assert periodic_runs(words, np.zeros_like(words)) == [(0, 500_000, 1), (500_001, 499_999, 1)]


def test_a_text_longer_than_a_slice(spark):
    words = [f"w{i}" for i in range(900_000)] + ["again", "and"] * 300_000
    (row,) = find_repeats(documents(spark, [" ".join(words)])).collect()
    assert [tuple(r) for r in row.runs] == [(900_000, 600_000, 2)]
    assert row.collapsed == " ".join(words[:900_002])


def test_empty_table(spark):
    assert find_repeats(documents(spark, [])).collect() == []
