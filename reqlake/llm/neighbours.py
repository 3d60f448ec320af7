"""Nearest neighbours by cosine, from one vantage-point tree per shard of vectors.

Unit vectors are compared by straight-line distance, which orders pairs as cosine
does and obeys the triangle inequality. A tree splits its vectors by distance to a
vantage point; a search skips a half that, by that inequality, holds nothing
nearer than what it has. ``factor`` above 1 skips halves that are merely unlikely
to help; at 1 the search is exact.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reqlake.llm.tables import read

NEIGHBOURS = 5
SHARD_ROWS = 8_192
LEAF_ROWS = 128
QUERY_ROWS = 1_024
QUERY_EVERY = 50
SLACK = 1e-7  # rounding errors of a distance stay far below
SCHEMA = "query_id long, vec_id long, score double"


@dataclasses.dataclass
class Node:
    rows: np.ndarray
    vantage: np.ndarray | None = None
    radius: float = 0.0
    inner: Node | None = None
    outer: Node | None = None


class VantageTree:
    """A vantage-point tree over vectors of one length, none of them zero."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.units = self.vectors / self.norms[:, None]
        self.leaf_rows = leaf_rows
        self.root = self.grow(np.arange(len(ids)))

    def grow(self, rows: np.ndarray) -> Node:
        if len(rows) <= self.leaf_rows:
            return Node(rows)
        # The vector farthest from an arbitrary one lies at the rim, where distances spread most.
        start = self.units[rows[0]]
        vantage = self.units[rows[np.argmin(self.units[rows] @ start)]]
        distances = apart(self.units[rows] @ vantage)
        radius = float(np.median(distances))
        inside = distances < radius
        if not inside.any():  # more than half of them equal the vantage point or each other
            inside = distances <= radius
            if inside.all():
                return Node(rows)
            radius = float(distances[~inside].min())
        return Node(rows, vantage, radius, self.grow(rows[inside]), self.grow(rows[~inside]))

    def search(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, factor: float = 1.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest ids and cosines of each query, ties by id; missing ones have cosine ``-inf``.

        A stored vector with the query's own id never counts.
        """
        vectors = vectors.astype(np.float64)
        norms = np.linalg.norm(vectors, axis=1)
        units = vectors / norms[:, None]
        best_ids = np.full((len(ids), k), np.iinfo(np.int64).max)
        best = np.full((len(ids), k), -np.inf)

        def scan(rows: np.ndarray, queries: np.ndarray) -> None:
            for at in range(0, len(rows), 2 * self.leaf_rows):
                some = rows[at : at + 2 * self.leaf_rows]
                # einsum sums each pair alike, so equal vectors get equal scores; a matrix product may not
                scores = np.einsum("qd,vd->qv", vectors[queries], self.vectors[some])
                scores /= norms[queries][:, None] * self.norms[some]
                scores[ids[queries][:, None] == self.ids[some]] = -np.inf
                scores = np.concatenate((best[queries], scores), axis=1)
                found = np.broadcast_to(self.ids[some], (len(queries), len(some)))
                found = np.where(scores == -np.inf, np.iinfo(np.int64).max, np.concatenate((best_ids[queries], found), 1))
                order = np.lexsort((found, -scores), axis=1)[:, :k]
                best[queries] = np.take_along_axis(scores, order, 1)
                best_ids[queries] = np.take_along_axis(found, order, 1)

        def visit(node: Node, queries: np.ndarray) -> None:
            if not len(queries):
                return
            if node.vantage is None:
                scan(node.rows, queries)
                return
            gap = apart(units[queries] @ node.vantage) - node.radius
            inside = gap < 0
            visit(node.inner, queries[inside])
            visit(node.outer, queries[~inside])
            reach = apart(np.maximum(best[queries, -1], -1.0)) + SLACK
            crossing = np.abs(gap) * factor <= reach
            visit(node.outer, queries[inside & crossing])
            visit(node.inner, queries[~inside & crossing])

        visit(self.root, np.arange(len(ids)))
        return best_ids, best


def apart(cosines: np.ndarray) -> np.ndarray:
    """Straight-line distance of unit vectors with these cosines."""
    return np.sqrt(np.maximum(2.0 - 2.0 * cosines, 0.0))


def search_shards(batches: Iterable[pa.RecordBatch], k: int, factor: float) -> Iterator[pa.RecordBatch]:
    """For rows sorted by shard, stored vectors before queries: each shard's nearest to each query.

    Holds one shard and one block of queries at a time.
    """
    shard, tree = None, None
    ids, vectors = [], []
    for batch in batches:
        keys = list(zip(*(batch.column(c).to_pylist() for c in ("length", "shard", "is_query"))))
        cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            *of, is_query = keys[a]
            if of != shard:
                shard, tree, ids, vectors = of, None, [], []
            rows = batch.slice(a, b - a)
            own_ids = rows.column("vec_id").to_numpy()
            own = rows.column("embedding").flatten().to_numpy().reshape(b - a, of[0])
            if not is_query:
                ids.append(own_ids)
                vectors.append(own)
                continue
            if not ids:
                continue
            tree = tree or VantageTree(np.concatenate(ids), np.concatenate(vectors))
            for at in range(0, b - a, QUERY_ROWS):
                asked = own_ids[at : at + QUERY_ROWS]
                found, scores = tree.search(asked, own[at : at + QUERY_ROWS], k, factor)
                real = scores.ravel() > -np.inf
                columns = (np.repeat(asked, k)[real], found.ravel()[real], scores.ravel()[real])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, factor: float = 1.0, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """The ``k`` stored vectors with the largest cosine to each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Ties
    go to the smaller id. A query never finds a row with its own id. Vectors that are
    null, empty or zero, or hold a null or non-finite component, take no part, nor do rows
    with a null id. Vectors of different lengths are never compared. A stored row that occurs twice
    can be found twice; a query id that occurs twice asks once, with the smallest of its vectors.

    Every query block meets every shard, and only the ``k`` best per shard move on.
    """

    def usable(vectors: DataFrame) -> DataFrame:
        sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (
            vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .where(F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0))
            .withColumn("length", F.size("embedding"))
        )

    n_shards = max(1, -(-embeddings.count() // shard_rows))
    stored = usable(embeddings).withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int"))
    once = usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("length", F.size("embedding"))
    asked = once.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
    rows = stored.withColumn("is_query", F.lit(False)).unionByName(asked.withColumn("is_query", F.lit(True)))
    found = (
        rows.repartition("length", "shard")
        .sortWithinPartitions("length", "shard", "is_query")
        .mapInArrow(lambda batches: search_shards(batches, k, factor), SCHEMA)
    )
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(nearest_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector id, among all vectors."""
    embeddings = read(spark, tables_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where(F.col("vec_id") % QUERY_EVERY == 0))
