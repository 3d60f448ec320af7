"""Learned text quality: random-indexing word vectors, pooled, and a small neural network.

Every word gets a sparse random signature; a word's vector sums the signatures of
the words around it, so words used alike get similar vectors without a training
loop. A text is the mean and spread of its word vectors. A network with one hidden
layer scores it, and a temperature fitted on rows that it was not trained on makes
the score a probability.
"""

from __future__ import annotations

import operator
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from reqlake.llm.labelled import held_out, training_sample
from reqlake.llm.tables import read

TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
DIMENSIONS = 48
SIGNS = 6
CONTEXT = 2
ECHOES = (1, 2)
FEATURES = 2 * DIMENSIONS + len(ECHOES) + 1
FEW_WORDS = 5
LEAST_COUNT = 3
HIDDEN = 24
EPOCHS = 60
BATCH = 64
WORDS_AT_ONCE = 1 << 19


def shape(token: str) -> str:
    """What an unknown token looks like: its kind, case and length. Stands in for its own vector."""
    if token.isalpha():
        kind = "upper" if token.isupper() else "lower" if token.islower() else "title" if token.istitle() else "mixed"
    else:
        kind = "digits" if token[0].isdigit() else "symbols"
    return f"\n{kind}{min(len(token), 16).bit_length()}"


class Vocabulary(dict):
    """Token to vector number. Unknown tokens fall back to their shape, unknown shapes to 0."""

    def __missing__(self, token: str) -> int:
        return self.get(shape(token), 0)

    def ids(self, tokens: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))


def build_vocabulary(texts: Iterable[list[str]]) -> Vocabulary:
    """All tokens that occur ``LEAST_COUNT`` times; the rest are known by their shape."""
    counts = Counter(token for tokens in texts for token in tokens)
    kept = sorted((t for t, n in counts.items() if n >= LEAST_COUNT), key=lambda t: (-counts[t], t))
    shapes = sorted({shape(t) for t in counts})
    return Vocabulary({name: i + 1 for i, name in enumerate([*shapes, *kept])})


def in_groups(texts: Iterable[np.ndarray], words: int = WORDS_AT_ONCE) -> Iterator[list[np.ndarray]]:
    """The texts in lists of at least ``words`` words, but for the last."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= words:
            yield group
            group, size = [], 0
    if group:
        yield group


def word_vectors(texts: Iterable[np.ndarray], size: int, rng: np.random.Generator) -> np.ndarray:
    """Sums of the neighbours' signatures, scaled to length one."""
    places = rng.integers(0, DIMENSIONS, (size, SIGNS))
    signs = rng.choice([-1.0, 1.0], (size, SIGNS))
    vectors = np.zeros(size * DIMENSIONS)
    for group in in_groups(texts):
        for distance in range(1, CONTEXT + 1):
            left = np.concatenate([t[:-distance] for t in group])
            right = np.concatenate([t[distance:] for t in group])
            for word, neighbour in ((left, right), (right, left)):
                for k in range(SIGNS):
                    cells = word * DIMENSIONS + places[neighbour, k]
                    vectors += np.bincount(cells, weights=signs[neighbour, k], minlength=len(vectors))
    vectors = vectors.reshape(size, DIMENSIONS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class QualityModel:
    """Scores texts between 0 and 1. ``fit`` needs texts of both labels."""

    def __init__(self, vocabulary: Vocabulary, vectors: np.ndarray):
        self.vocabulary = vocabulary
        self.vectors = np.hstack((vectors, vectors**2))
        self.layers: list[np.ndarray] = []
        self.centre = self.scale = np.zeros(0)
        self.temperature = 1.0

    def pooled(self, tokens: list[str]) -> np.ndarray:
        """Mean and standard deviation of a text's word vectors, and how often a word repeats one just before it.

        Last comes the text's weight, near 1 unless it is short: a few words say little,
        so they move the score less from that of an average text.
        """
        if not tokens:
            return np.zeros(FEATURES)
        words, counts = np.unique(self.vocabulary.ids(tokens), return_counts=True)
        mean, square = np.split(counts @ self.vectors[words] / len(tokens), 2)
        echoes = [sum(map(operator.eq, tokens, tokens[back:])) / len(tokens) for back in ECHOES]
        return np.concatenate((mean, np.sqrt(np.maximum(square - mean**2, 0)), echoes, [len(tokens) / (len(tokens) + FEW_WORDS)]))

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh(self.standard(pooled) @ w1 + b1) @ w2 + b2

    def standard(self, pooled: np.ndarray) -> np.ndarray:
        return (pooled[:, :-1] - self.centre) / self.scale * pooled[:, -1:]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        pooled = np.array([self.pooled(TOKEN.findall(t or "")) for t in texts]).reshape(-1, FEATURES)
        return sigmoid(self.logits(pooled) / self.temperature)

    def train(self, x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> None:
        """Adam on the log loss, with a slight pull of the weights towards zero."""
        self.centre, self.scale = x[:, :-1].mean(axis=0), x[:, :-1].std(axis=0) + 1e-3
        x = self.standard(x)
        self.layers = [
            rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)),
            np.zeros(HIDDEN),
            rng.normal(0, HIDDEN**-0.5, HIDDEN),
            np.zeros(1),
        ]
        mean, square = ([np.zeros_like(p) for p in self.layers] for _ in range(2))
        step = 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(x))
            for at in range(0, len(x), BATCH):
                rows, step = order[at : at + BATCH], step + 1
                w1, b1, w2, b2 = self.layers
                hidden = np.tanh(x[rows] @ w1 + b1)
                error = (sigmoid(hidden @ w2 + b2) - y[rows]) / len(rows)
                back = np.outer(error, w2) * (1 - hidden**2)
                slopes = [x[rows].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
                for p, m, s, g in zip(self.layers, mean, square, slopes):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g**2 - s)
                    p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """The temperature with the least log loss on rows kept from training."""
        logits = self.logits(x)

        def loss(temperature: float) -> float:
            p = np.clip(sigmoid(logits / temperature), 1e-9, 1 - 1e-9)
            return -float(np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))

        self.temperature = min(np.geomspace(0.25, 16, 61), key=loss)


def fit_quality_model(texts: list[str], labels: np.ndarray, seed: int = 0) -> QualityModel:
    """A model fitted on four fifths of the rows and calibrated on the rest.

    Texts are split into tokens again for each step, as the tokens of all take many times the memory of the texts.
    """
    rng = np.random.default_rng(seed)
    vocabulary = build_vocabulary(map(TOKEN.findall, texts))
    vectors = word_vectors((vocabulary.ids(TOKEN.findall(t)) for t in texts), len(vocabulary) + 1, rng)
    model = QualityModel(vocabulary, vectors)
    pooled = np.array([model.pooled(TOKEN.findall(t)) for t in texts])
    order = rng.permutation(len(texts))
    spare = order[: len(order) // 5]
    train = order[len(order) // 5 :]
    model.train(pooled[train], labels[train], rng)
    if len(spare):
        model.calibrate(pooled[spare], labels[spare])
    return model


def quality_scorer(documents: DataFrame, labels: DataFrame):
    """A column function from text to quality score, fitted on a bounded labelled sample.

    Null and blank texts get the score of a text without words. Without labelled
    documents to learn from, every text scores one half.
    """
    texts, found = training_sample(documents, labels, ["quality"])
    if not texts:
        return lambda column: F.lit(0.5)
    model = fit_quality_model(texts, np.array([q for (q,) in found], np.float64))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def score(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(column.to_numpy(zero_copy_only=False)), pa.float64())

    return score


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label was kept from training."""
    documents = read(spark, tables_dir, "documents")
    score = quality_scorer(documents, read(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
