"""Sampling rates that bring a corpus to a wanted mix of domains.

Domains are not given for each document but learned from a label table: a classifier
gives every document a probability for each domain. A document's tokens count towards
domains by these, and projected gradient steps find nonnegative rates whose expected
token totals match the targets in the least-squares sense.
"""

from __future__ import annotations

import re
import warnings
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from reqlake.llm.labelled import training_sample
from reqlake.llm.tables import read, stored

WORD = re.compile(r"[^\W\d_]+|[^\w\s]+")
FEATURES = 600
STEM = 4
EPOCHS = 300
STEPS = 40
TOLERANCE = 1e-4
SHARES = {"clean": 0.98, "toxic": 0.01, "junk": 0.01}


def domain(quality: int, toxic: int) -> str:
    return "toxic" if toxic else "clean" if quality else "junk"


class DomainModel:
    """Softmax regression on which of some telling words a text has.

    A text's words are found again for each step, as the words of all texts take many times the memory of the texts.
    """

    def __init__(self, texts: list[str], labels: list[int], n_domains: int):
        y = np.eye(n_domains)[labels]
        sizes = y.sum(axis=0)
        with_word = {word: np.zeros(n_domains) for word, n in Counter(w for t in texts for w in self.words(t)).items() if n >= 3}
        for text, row in zip(texts, y):
            for word in self.words(text) & with_word.keys():
                with_word[word] += row
        rates = {w: (c + 0.5) / (sizes + 1) for w, c in with_word.items()}
        spread = {w: float(np.ptp(np.sqrt(r))) for w, r in rates.items()}  # equal steps are equally unlikely by chance
        self.places = {w: i for i, w in enumerate(sorted(spread, key=lambda w: (-spread[w], w))[:FEATURES])}
        x = np.zeros((len(texts), len(self.places) + 1))
        x[:, -1] = 1
        for i, text in enumerate(texts):
            x[i, [self.places[w] for w in self.words(text) & self.places.keys()]] = 1
        self.weights = np.zeros((x.shape[1], n_domains))
        self.weights[-1] = np.log((sizes + 0.5) / (len(texts) + 0.5 * n_domains))
        mean, square = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, EPOCHS + 1):  # Adam on the log loss, weights pulled towards zero
            slope = x.T @ (softmax(x @ self.weights) - y) / len(texts)
            slope[:-1] += 1e-4 * self.weights[:-1]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            self.weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    @staticmethod
    def words(text: str | None) -> set[str]:
        """The text's words and their first letters, which members of a word family share."""
        words = set(WORD.findall((text or "").lower()))
        return words | {f"{w[:STEM]}-" for w in words if len(w) > STEM}

    def posteriors(self, texts: list[str | None]) -> np.ndarray:
        sums = [self.weights[[self.places[w] for w in self.words(t) & self.places.keys()]].sum(axis=0) for t in texts]
        return softmax(np.array(sums).reshape(-1, self.weights.shape[1]) + self.weights[-1])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def domain_posteriors(documents: DataFrame, labels: DataFrame, domains: list[str]):
    """A column function from text to its probability for each domain, learned from a bounded labelled sample.

    If no labelled document belongs to the domains, all are equally likely.
    """
    texts, found = training_sample(documents, labels, ["quality", "toxic"])
    known = [(t, domains.index(domain(*f))) for t, f in zip(texts, found) if domain(*f) in domains]
    if not known:
        return lambda column: F.array(*[F.lit(1 / len(domains))] * len(domains))
    model = DomainModel([t for t, _ in known], [d for _, d in known], len(domains))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def posterior(column: pa.Array) -> pa.Array:
        return pa.array(list(shared.value.posteriors(column.to_numpy(zero_copy_only=False))), pa.list_(pa.float64()))

    return F.arrow_udf(posterior, ArrayType(DoubleType()))


def word_count(text: Column) -> Column:
    """Tokens of a text, taken as its words apart by white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def rate(posterior: Column, steps: list[list[float]]) -> Column:
    """A document's rate after the given gradient steps, starting from 1."""

    def stepped(column: pa.Array) -> pa.Array:
        shares = column.flatten().to_numpy().reshape(len(column), -1)
        rates = np.ones(len(column))
        for step in steps:
            rates = np.maximum(rates - shares @ np.array(step), 0.0)
        return pa.array(rates)

    return F.arrow_udf(stepped, DoubleType())(posterior)


def fit_steps(scored: DataFrame, shares: list[float]) -> list[list[float]]:
    """Gradient steps towards the token totals that ``shares`` ask for.

    ``scored`` has ``n_tokens`` and ``posterior``. The first domain keeps its tokens, and
    the others' totals follow from it. A document's rate depends only on its posterior
    and the steps, so the driver sees domain totals and the rates stay with their rows. Steps
    are scaled by the domains' second moments, with which length one never overshoots. Targets that
    nonnegative rates cannot reach are approached for ``STEPS`` steps, and a warning tells what was reached.
    """
    domains = range(len(shares))
    posterior, tokens = F.col("posterior"), F.col("n_tokens")
    moments = scored.agg(
        *(F.sum(tokens * posterior[i]) for i in domains),
        *(F.sum(tokens * posterior[i] * posterior[j]) for i in domains for j in domains),
    ).first()
    if not moments[0]:
        return []
    totals, second = np.array(moments[: len(shares)]), np.array(moments[len(shares) :]).reshape(len(shares), -1)
    wanted = np.array(shares) * totals[0] / shares[0]
    scale = np.linalg.pinv(second, rcond=1e-9, hermitian=True)
    steps: list[list[float]] = []
    for _ in range(STEPS):
        step = scale @ (totals - wanted)
        if np.abs(step).max() < TOLERANCE:
            break
        steps.append(step.tolist())
        rated = scored.withColumn("rate", rate(posterior, steps))
        totals = np.array(rated.agg(*(F.sum(tokens * posterior[k] * F.col("rate")) for k in domains)).first())
    else:
        warnings.warn(f"after {STEPS} steps the domains have {totals.round()} tokens, not {wanted.round()}", stacklevel=2)
    return steps


def mixing_rates(documents: DataFrame, labels: DataFrame, shares: dict[str, float] = SHARES) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``posterior``, ``rate`` and ``copies`` for every row.

    ``posterior`` follows the order of ``shares``. ``copies`` rounds the rate up or down by a
    hash of the id, so that totals are kept on average. A null or blank text has no tokens,
    and the rate of a text without telling words. Other columns are ignored.
    """
    posterior = domain_posteriors(documents, labels, list(shares))
    scored = stored(
        documents.select("doc_id", word_count(F.col("text")).alias("n_tokens"), posterior("text").alias("posterior")),
        "domain_posteriors",
    )
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return scored.withColumn("rate", rate(F.col("posterior"), fit_steps(scored, list(shares.values())))).withColumn(
        "copies", F.floor(F.col("rate") + chance)
    )


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling rates of all documents for a mix that is almost wholly clean."""
    return mixing_rates(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
