import collections

import numpy as np
import pytest

from reqlake.llm.quality_rules import RULES, good_probabilities, judge_texts, rule_accuracies
from tests.conftest import tables_dir
from tests.llm.rows import ODD_TEXTS, documents, made_up_text


def word_list(text):
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def plain_counts(text):
    words = word_list(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if word_list(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_counts_equal_a_plain_version(spark):
    rng = np.random.default_rng(3)
    phrase = made_up_text(rng, 7)
    texts = [
        *ODD_TEXTS,
        f"{phrase} and {phrase}",
        "a a a a a a a",
        "one line\n one line\none line\n\n \n|<x>|",
        *(made_up_text(rng, 300, 4) for _ in range(5)),
        *(made_up_text(rng, n) for n in range(3, 15)),
    ]
    for row in judge_texts(documents(spark, texts)).collect():
        counts = plain_counts(texts[row.doc_id] or "")
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (row.kept and row.base_failed)


def test_bad_texts_are_told_from_good(spark):
    rng = np.random.default_rng(4)
    good = ["the quick words of plain prose " + " ".join("abcdefgh"[i:] for i in rng.integers(0, 6, 60)) + str(k) for k in range(80)]
    bad = [" ".join(f"{w}$$$" for w in made_up_text(rng, 50).split()) for _ in range(10)]
    bad += [" ".join(f"{w.upper()}!!" for w in ["some", "loud", "words", "here"] * 9) + str(k) for k in range(10)]
    rows = judge_texts(documents(spark, good + bad)).collect()
    assert {r.doc_id for r in rows if r.good_probability >= 0.5} == set(range(80))


def test_a_rule_that_others_contradict_loses_weight():
    # made-up votes: the third rule is right only by chance
    votes = np.array([[1, 1, 1], [1, 1, -1], [-1, -1, 1], [-1, -1, -1]])
    good, accuracy = good_probabilities(votes, np.array([50.0, 50.0, 20.0, 20.0]))
    assert (good > 0.5).tolist() == [True, True, False, False]
    assert accuracy[2] == pytest.approx(0.5, abs=0.01) and accuracy[:2].min() > 0.97


@pytest.mark.parametrize("share", [0.01, 0.05, 0.1, 0.2])
def test_junk_is_found_whatever_its_share(spark, share):
    folder = tables_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").join(labels, "doc_id").orderBy("doc_id").toPandas()
    good, junk = rows[rows.quality == 1], rows[rows.quality == 0]
    junk = junk.sample(min(len(junk), round(share / (1 - share) * len(good))), random_state=1)
    good = good.sample(min(len(good), round((1 - share) / share * len(junk))), random_state=1)
    judged = judge_texts(documents(spark, [*good.text, *junk.text])).toPandas()
    believed = judged.good_probability >= 0.5
    assert believed[judged.doc_id < len(good)].mean() > 0.99
    assert believed[judged.doc_id >= len(good)].mean() < 0.06
    one_bad_vote = (judged[list(RULES)] < 0).any(axis=1)
    assert (one_bad_vote & judged.kept).any()


def test_accuracies_count_every_vote(spark):
    rng = np.random.default_rng(5)
    texts = [*ODD_TEXTS, *(made_up_text(rng, 30) for _ in range(20)), *("LOUD WORDS! " * n for n in range(20, 25))]
    found = {r.rule: r for r in rule_accuracies(documents(spark, texts)).collect()}
    judged = judge_texts(documents(spark, texts)).toPandas()
    assert list(found) == list(RULES)
    for rule, row in found.items():
        assert (row.votes_good, row.votes_bad, row.abstained) == tuple((judged[rule] == vote).sum() for vote in (1, -1, 0))
        assert (row.accuracy is None) == (row.votes_good + row.votes_bad == 0)
        assert row.accuracy is None or 0 <= row.accuracy <= 1


def test_empty_table(spark):
    assert judge_texts(documents(spark, [])).collect() == []
    assert {(r.abstained, r.accuracy) for r in rule_accuracies(documents(spark, [])).collect()} == {(0, None)}
