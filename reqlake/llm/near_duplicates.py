"""Near-duplicate documents, found exactly by a join on word shingles.

Documents and shingles form a sparse 0/1 matrix; its product with itself counts how
many shingles two documents share. Only blocks of that product are ever computed:

1. Documents with the same shingle set are one class from the start.
2. Shingles are ordered from rare to common. Two sets with a Jaccard similarity of at
   least ``t`` share one of the rarest ``n - ceil(t * n) + 1`` shingles of either, so only
   these bring documents together. Shingles of a single document bring none.
3. Of the documents that share such a shingle, one is its pivot. All documents with the same
   pivot form a group, which holds every pair that can link.
4. The members of a large group are first compared with its pivot alone. Those that link to it are
   one component already, so a million near copies take a million comparisons.
5. Each group is cut into blocks. A task multiplies the rows of two blocks, at least one of them of members
   that do not link to the pivot, drops pairs whose overlap is below the bound that follows from their
   sizes, and returns a spanning forest of the rest, so no list of pairs is ever written.
6. The connected components of all these links are the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlake.llm.graph import connected_components
from reqlake.llm.tables import read, stored
from reqlake.llm.words import mixed, shingles, split_words, text_slices, word_hashes

WIDTH = 5
PERCENT = 75
BLOCK_ROWS = 256
BLOCK_SHINGLES = 1_000_000
LARGE_GROUP = 4  # blocks from which comparing with the pivot first is worth one more copy of each set
COLUMNS = 8_192
SORTED_DF = 100_000
HASHED_BYTES = 1 << 20  # every byte takes some 50 more while words are hashed


def shingle_sets(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Each text's distinct shingle hashes in ascending order, A-Z taken as a-z."""
    for rows in text_slices(batches):
        sets: list[np.ndarray] = []
        for few in text_slices([rows], size=HASHED_BYTES):
            words, offsets = split_words(pc.ascii_lower(few.column("text")))
            hashes, starts = shingles(word_hashes(words), offsets, width)
            sets += [np.unique(hashes[a:b]) for a, b in zip(starts, starts[1:])]
        yield rows, sets


def set_key(hashes: np.ndarray) -> int:
    """A 64-bit key of a shingle set; ``n`` different sets share one with odds ``n**2 / 2**65``."""
    return int(mixed(np.array([mixed(hashes).sum() + np.uint64(len(hashes))])).view(np.int64)[0])


def set_keys(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_key`` of every row; the key is null for a text without words."""

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in shingle_sets(batches, width):
            keys = pa.array([set_key(s) if len(s) else None for s in sets], pa.int64())
            sizes = pa.array(np.array([len(s) for s in sets], np.int64))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), sizes, keys], names=["doc_id", "n_shingles", "set_key"]
            )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        keyed, "doc_id long, n_shingles long, set_key long"
    )


def incidence(documents: DataFrame, width: int, parts: int) -> DataFrame:
    """The matrix by shingle, packed: ``part``, and lists of its entries' ``set_key``, ``n`` and ``shingle``.

    A part is a range of shingle hashes, so common shingles do not gather documents in
    one part. Each task sends a set once, however many copies it reads, and one
    row to each part for a few megabytes of text.
    """

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, sets in shingle_sets(batches, width):
            new = {set_key(s): s for s in sets if len(s)}
            new = {k: s for k, s in new.items() if k not in seen}
            seen.update(new)
            if not new:
                continue
            sizes = np.array([len(s) for s in new.values()])
            flat = np.concatenate(list(new.values()))
            part = ((flat >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            counts = np.bincount(part)
            used = np.flatnonzero(counts)
            ends = pa.array(np.concatenate(([0], np.cumsum(counts[used]))).astype(np.int32))
            entries = (
                np.repeat(np.fromiter(new, np.int64, len(new)), sizes),
                np.repeat(sizes, sizes),
                flat.view(np.int64),
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array(used.astype(np.int32)), *(pa.ListArray.from_arrays(ends, pa.array(e[order])) for e in entries)],
                names=["part", "set_key", "n", "shingle"],
            )

    return documents.select("text").mapInArrow(
        spread, "part int, set_key array<long>, n array<long>, shingle array<long>"
    )


def shared_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by shingle and set: those of shingles that two or more sets have, with their number.

    Numbers above ``SORTED_DF`` may be given as that, so that a shingle of very many sets is
    passed on while it is read. They only serve to put shingles in order.
    """
    held = {c: np.zeros(0, np.int64) for c in ("shingle", "set_key", "n")}
    common = None  # a shingle whose first SORTED_DF rows have been passed on

    def passed(rows: dict[str, np.ndarray], df: np.ndarray) -> pa.RecordBatch:
        keep = df > 1
        columns = [pa.array(rows[c][keep]) for c in ("set_key", "n", "shingle")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(df[keep])], names=["set_key", "n", "shingle", "df"])

    def counted(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
        starts = np.flatnonzero(np.diff(rows["shingle"], prepend=rows["shingle"][:1] - 1) != 0)
        df = np.diff(np.append(starts, len(rows["shingle"])))
        df[rows["shingle"][starts] == common] = SORTED_DF
        return passed(rows, np.repeat(np.minimum(df, SORTED_DF), np.diff(np.append(starts, len(rows["shingle"])))))

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = {c: np.concatenate((held[c], batch.column(c).to_numpy().astype(np.int64))) for c in held}
        again = (np.diff(rows["shingle"], prepend=rows["shingle"][0] - 1) == 0) & (
            np.diff(rows["set_key"], prepend=rows["set_key"][0] - 1) == 0
        )
        rows = {c: v[~again] for c, v in rows.items()}
        last = int(np.searchsorted(rows["shingle"], rows["shingle"][-1]))
        if len(rows["shingle"]) - last > SORTED_DF:
            yield counted({c: v[:last] for c, v in rows.items()})
            common = rows["shingle"][-1]
            # the very last row stays, to recognise its repeats
            yield counted({c: v[last:-1] for c, v in rows.items()})
            held = {c: v[-1:] for c, v in rows.items()}
        else:
            yield counted({c: v[:last] for c, v in rows.items()})
            held = {c: v[last:] for c, v in rows.items()}
    if len(held["shingle"]):
        yield counted(held)


def forest(keys: np.ndarray, sizes: np.ndarray, shingle_lists: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Edges that join the linked rows of a block: each component's first row to its others."""
    rows = np.repeat(np.arange(len(keys)), [len(s) for s in shingle_lists])
    _, columns, counts = np.unique(np.concatenate(shingle_lists), return_inverse=True, return_counts=True)
    shared = counts > 1
    columns, rows = (np.cumsum(shared) - 1)[columns][shared[columns]], rows[shared[columns]]
    order = np.argsort(columns, kind="stable")
    columns, rows = columns[order], rows[order]
    overlap = np.zeros((len(keys), len(keys)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(columns, (start, start + COLUMNS))
        stripe = np.zeros((len(keys), min(COLUMNS, int(shared.sum()) - start)), np.float32)
        stripe[rows[a:b], columns[a:b] - start] = 1
        overlap += stripe @ stripe.T
    # overlap / (a + b - overlap) >= percent / 100
    linked = (100 + percent) * overlap.astype(np.float64) >= percent * (sizes[:, None] + sizes)
    np.fill_diagonal(linked, True)
    label = np.arange(len(keys))
    while True:
        lowest = np.where(linked, label, len(keys)).min(axis=1)
        if (lowest == label).all():
            break
        label = lowest
    return [(int(keys[a]), int(keys[b])) for b, a in enumerate(label) if a != b]


def n_blocks() -> Column:
    """Blocks that a group of ``n``-shingle sets takes."""
    return F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum("n") / BLOCK_SHINGLES)).cast("int")


def block_of(blocks: str) -> Column:
    return F.pmod(F.xxhash64("set_key", "pivot"), F.col(blocks)).cast("int")


def linked_to_pivot(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pivot`` and ``set_key`` of the members of large groups that link to their pivot, itself included.

    The pivot's set is copied to each block of its group, so no task gets a whole group.
    """
    large = members.groupBy("pivot").agg(n_blocks().alias("blocks")).where(F.col("blocks") >= LARGE_GROUP)
    pivots = large.join(sets, large["pivot"] == sets["set_key"]).select(
        "pivot",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.col("n").alias("pivot_n"),
        F.col("shingles").alias("pivot_shingles"),
    )
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles"))
    return (
        members.join(large, "pivot")
        .select("pivot", "set_key", block_of("blocks").alias("block"))
        .join(sets.select("set_key", "n", "shingles"), "set_key")
        .join(pivots, ["pivot", "block"])
        .where((100 + percent) * overlap >= percent * (F.col("n") + F.col("pivot_n")))
        .select("pivot", "set_key")
    )


def block_pairs(members: DataFrame, linked: DataFrame) -> DataFrame:
    """``pivot``, ``i``, ``j`` and ``set_key``: the sets of every pair of blocks that must be compared.

    Members that do not link to the pivot fill a group's first, open blocks. Two other blocks never meet.
    """
    marked = members.join(linked.withColumn("linked", F.lit(True)), ["pivot", "set_key"], "left").withColumn(
        "linked", F.coalesce("linked", F.lit(False))
    )
    parts = marked.groupBy("pivot", "linked").agg(n_blocks().alias("blocks"))
    groups = parts.groupBy("pivot").agg(
        F.coalesce(F.max(F.when(~F.col("linked"), F.col("blocks"))), F.lit(0)).alias("open"),
        F.coalesce(F.max(F.when(F.col("linked"), F.col("blocks"))), F.lit(0)).alias("closed"),
    )
    block = F.when(F.col("linked"), F.col("open") + block_of("closed")).otherwise(block_of("open"))
    others = F.when(F.col("linked"), F.col("open")).otherwise(F.col("open") + F.col("closed"))
    return (
        marked.join(groups.where("open > 0"), "pivot")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
        .select("pivot", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "set_key")
    )


def set_links(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Edges between shingle sets, ``a`` and ``b``, whose components are those of all links."""
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = (
        incidence(documents, width, parts)
        .repartitionById(parts, F.col("part"))
        .select(F.inline(F.arrays_zip("set_key", "n", "shingle")))
        .sortWithinPartitions("shingle", "set_key")
        .mapInArrow(shared_shingles, "set_key long, n long, shingle long, df long")
    )
    least = F.ceil(F.lit(percent) * F.col("n") / 100)  # a partner shares at least so many
    sets = stored(
        shared.groupBy("set_key")
        .agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("common"))
        .where(F.size("common") >= least)
        .select(
            "set_key",
            "n",
            F.col("common.shingle").alias("shingles"),
            F.slice("common.shingle", F.lit(1), (F.size("common") - least + 1).cast("int")).alias("rarest"),
        ),
        "shingle_sets",
    )

    postings = sets.select("set_key", "n", F.explode("rarest").alias("shingle"))
    pivots = (
        postings.groupBy("shingle")
        .agg(F.min(F.struct(F.xxhash64("set_key"), "set_key")).alias("pivot"), F.count(F.lit(1)).alias("df"))
        .where("df > 1")
        .select("shingle", F.col("pivot.set_key").alias("pivot"))
    )
    members = stored(
        postings.join(pivots, "shingle").groupBy("pivot", "set_key").agg(F.first("n").alias("n")), "pivot_groups"
    )
    linked = stored(linked_to_pivot(members, sets, percent), "pivot_links")
    tasks = (
        block_pairs(members, linked)
        .join(sets.select("set_key", "n", "shingles"), "set_key")
        .groupBy("pivot", "i", "j")
        .agg(F.collect_list(F.struct("set_key", "n", "shingles")).alias("rows"))
        .select("rows")
    )

    def multiplied(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            for block in batch.column("rows"):
                keys, sizes, lists = (block.values.field(c) for c in ("set_key", "n", "shingles"))
                flat, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
                edges += forest(
                    keys.to_numpy(), sizes.to_numpy(), [flat[a:b] for a, b in zip(ends, ends[1:])], percent
                )
            yield pa.RecordBatch.from_arrays(
                [pa.array([e[k] for e in edges], pa.int64()) for k in (0, 1)], names=["a", "b"]
            )

    to_pivots = linked.where("pivot <> set_key").select(F.col("pivot").alias("a"), F.col("set_key").alias("b"))
    return tasks.mapInArrow(multiplied, "a long, b long").union(to_pivots)


def near_duplicate_components(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Rows link when their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``percent`` / 100; the component is the smallest id that links reach. A text with
    fewer words has its whole sequence as its one shingle. A null or blank text links with
    nothing and is its own component. Equal texts always link. Null ids never name a component
    unless it has no other. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    keys = stored(set_keys(documents, width), "set_keys")
    labels = connected_components(set_links(documents, width, percent))
    classes = keys.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    rooted = classes.join(labels, classes["set_key"] == labels["node"], "left").select(
        "set_key", "first_id", F.coalesce("root", "set_key").alias("root")
    )
    roots = rooted.groupBy("root").agg(F.min("first_id").alias("component"))
    by_set = rooted.join(roots, "root").select("set_key", "component")
    return keys.join(by_set, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component")).alias("component_id"),
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicate_components(read(spark, tables_dir, "documents"))
