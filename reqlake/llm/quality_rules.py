"""Weak supervision: noisy quality rules vote, and their agreement tells how far to trust each.

Every rule calls a text good or bad, or abstains. Expectation-maximisation
estimates from the votes of the whole corpus how often each rule casts each vote on good and
on bad texts, with no labels. Several rules look at each kind of junk, so that every rule has others
to be checked against. A text is kept if its posterior probability of being good is at
least one half, so one misfiring rule does not decide alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlake.llm.tables import read, stored
from reqlake.llm.words import shingles, split_words, text_slices, word_hashes

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
WINDOW = 5
ITERATIONS = 200
UNSEEN = 0.1  # texts that each vote is taken to have besides those found

# Each rule votes good (1), bad (-1) or abstains (0).
RULES = {
    "small_letters": (
        "CASE WHEN n_small_letters >= 0.93 * word_chars THEN 1 WHEN n_small_letters < 0.9 * word_chars THEN -1 ELSE 0 END"
    ),
    "symbols": "CASE WHEN n_symbols >= 0.05 * word_chars THEN -1 ELSE 0 END",
    "word_ends": "CASE WHEN n_odd_ends >= 0.25 * n_words THEN -1 ELSE 0 END",
    "capitals": "CASE WHEN n_capitals >= 0.4 * word_chars THEN -1 ELSE 0 END",
    "shouting": "CASE WHEN n_exclamations >= 0.5 * n_words THEN -1 ELSE 0 END",
    "repeated_phrases": "CASE WHEN n_repeat_words >= 0.2 * n_words THEN -1 ELSE 0 END",
    "repeated_lines": "CASE WHEN n_dup_lines >= 0.5 * n_lines THEN -1 ELSE 0 END",
    "few_distinct_words": "CASE WHEN n_words >= 40 AND n_distinct_words <= 2.5 * sqrt(n_words) THEN -1 ELSE 0 END",
    "echoes": "CASE WHEN n_echoes >= 0.2 * n_words THEN -1 ELSE 0 END",
}
COUNTS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words n_small_letters n_capitals n_exclamations n_lines "
    "n_distinct_words n_odd_ends n_echoes"
).split()


def repeated_words(windows: np.ndarray, n_words: int) -> int:
    """Words that lie in a window found twice or more, given the windows' hashes."""
    in_order = np.sort(windows)
    twice = in_order[1:][in_order[1:] == in_order[:-1]]
    if n_words <= WINDOW or not len(twice):
        return 0
    covered = np.zeros(n_words, bool)
    hits = np.flatnonzero(np.isin(windows, twice))
    for k in range(WINDOW):
        covered[hits + k] = True
    return int(covered.sum())


def repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines that have a word, and how many of them equal an earlier one."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def last_bytes(words: pa.Array) -> np.ndarray:
    """The last byte of each word."""
    if not len(words):
        return np.zeros(0, np.uint8)
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset + 1 : words.offset + len(words) + 1]
    return np.frombuffer(words.buffers()[2], np.uint8)[ends - 1]


def text_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and the counts that rules look at, for every text."""
    space, symbols, odd = (np.frombuffer(s.encode(), np.uint8) for s in (WHITE_SPACE, SYMBOLS, SYMBOLS + "!"))
    for rows in text_slices(batches):
        words, offsets = split_words(rows.column("text"))
        hashes = word_hashes(words)
        windows, starts = shingles(hashes, offsets, WINDOW)
        odd_end = np.isin(last_bytes(words), odd)
        counts = np.zeros((rows.num_rows, len(COUNTS)), np.int64)
        for i, text in enumerate(rows.column("text").to_numpy(zero_copy_only=False)):
            if not text:
                continue
            text = text.encode()
            tally = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            a, b = offsets[i], offsets[i + 1]
            n_lines, n_dup_lines = repeated_lines(text)
            counts[i] = (
                b - a,
                tally.sum() - tally[0x80:0xC0].sum() - tally[space].sum(),
                tally[symbols].sum(),
                n_dup_lines,
                repeated_words(windows[starts[i] : starts[i + 1]], b - a),
                tally[ord("a") : ord("z") + 1].sum() + tally[0xC0:].sum(),
                tally[ord("A") : ord("Z") + 1].sum(),
                tally[ord("!")],
                n_lines,
                len(np.unique(hashes[a:b])),
                odd_end[a:b].sum(),
                (hashes[a:b][1:] == hashes[a:b][:-1]).sum(),
            )
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, counts.T)], names=["doc_id", *COUNTS])


def good_probabilities(votes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vote pattern's probability of being good, and each rule's share of right votes.

    ``votes`` has one row per pattern and ``weights`` how many texts have it. Rules
    are taken to vote independently on good texts, and on bad ones. Abstaining counts as a vote,
    so a rule that is silent on good texts is believed however rare bad texts are.
    """
    cast = np.stack([votes == vote for vote in (-1, 0, 1)]).astype(np.float64)
    good = np.where(votes.sum(axis=1) < 0, 0.1, 0.9)
    for _ in range(ITERATIONS):
        odds = np.zeros(len(votes))
        for sign, share in ((1, good), (-1, 1 - good)):
            texts = weights * share
            rates = (texts @ cast + UNSEEN) / (texts.sum() + 3 * UNSEEN)
            odds += sign * (np.log(texts.sum() + 1) + np.einsum("vpr,vr->p", cast, np.log(rates)))
        good = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    right = cast[2] * good[:, None] + cast[0] * (1 - good[:, None])
    return good, (weights @ right + 1) / (weights @ np.abs(votes) + 2)


def vote_patterns(documents: DataFrame) -> tuple[DataFrame, pd.DataFrame]:
    """Every row's counts and votes, stored, and how many rows have each combination of votes.

    The driver sees one row per combination, at most ``3 ** len(RULES)``.
    """
    kinds = ", ".join(f"{name} long" for name in ["doc_id", *COUNTS])
    counts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(text_counts, kinds)
    for name, vote in RULES.items():
        counts = counts.withColumn(name, F.expr(vote))
    counts = stored(counts, "rule_votes")
    return counts, counts.groupBy(*RULES).count().toPandas()


def judge_texts(documents: DataFrame) -> DataFrame:
    """Counts, ``good_probability``, ``base_failed`` and ``kept`` for every row.

    A text fails the base test with fewer than 10 words, or with more than a
    fifth of them in repeated five-word windows; it is then dropped whatever the
    rules say. A null or blank text has zero counts and fails. Repeated ids are judged
    one by one. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    counts, patterns = vote_patterns(documents)
    votes = patterns[list(RULES)].to_numpy(np.float64)
    patterns["good_probability"] = good_probabilities(votes, patterns["count"].to_numpy(np.float64))[0]
    judged = documents.sparkSession.createDataFrame(
        list(patterns.drop(columns="count").itertuples(index=False, name=None)),
        ", ".join(f"{name} int" for name in RULES) + ", good_probability double",
    )
    return (
        counts.join(F.broadcast(judged), list(RULES))
        .withColumn("base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words"))
        .withColumn("kept", F.expr("NOT base_failed AND good_probability >= 0.5"))
    )


def rule_accuracies(documents: DataFrame) -> DataFrame:
    """Per rule: texts it calls good, calls bad and abstains on, and the estimated share of its votes that are right.

    A rule whose votes are often wrong, or that never votes, no longer earns its place. ``accuracy`` is null for a rule without votes.
    """
    _, patterns = vote_patterns(documents)
    votes, weights = patterns[list(RULES)].to_numpy(np.float64), patterns["count"].to_numpy(np.float64)
    accuracies = good_probabilities(votes, weights)[1] if len(votes) else np.zeros(len(RULES))
    rows = []
    for rule, cast, accuracy in zip(RULES, votes.T, accuracies):
        good, bad, none = (int(weights[cast == vote].sum()) for vote in (1, -1, 0))
        rows.append((rule, good, bad, none, float(accuracy) if good + bad else None))
    return documents.sparkSession.createDataFrame(
        rows, "rule string, votes_good long, votes_bad long, abstained long, accuracy double"
    )


def quality_rule_accuracies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes and estimated accuracy of every quality rule over all documents."""
    return rule_accuracies(read(spark, tables_dir, "documents"))


def document_quality_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based quality of every document."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge_texts(read(spark, tables_dir, "documents")).select(
        "doc_id", *measures, "base_failed", "kept", "good_probability"
    )
