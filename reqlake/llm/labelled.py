"""Bounded samples of labelled documents for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqlake.llm.tables import stored

TRAINING_ROWS = 4_000
TRAINING_CHARS = 32 << 20


def held_out(doc_id: Column) -> Column:
    """The third of the documents whose labels no classifier may see."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def training_sample(
    documents: DataFrame, labels: DataFrame, targets: list[str], rows: int = TRAINING_ROWS, size: int = TRAINING_CHARS
) -> tuple[list[str], list[tuple]]:
    """Texts and labels of at most ``rows`` documents and ``size`` characters, chosen by a hash of their id.

    Held-out rows, null labels and null texts are left out, and so is a text that no longer
    fits; if none fits, the shortest is taken. Ids come from the label table first, so
    documents are scanned once and only the chosen ones move. Their texts are stored, and
    lengths alone decide which of them the driver gets.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()).dropna(subset=targets)
    chosen = known.select("doc_id", *targets).orderBy(F.xxhash64("doc_id"), "doc_id", *targets).limit(rows)
    texts = documents.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    place, row = F.xxhash64("doc_id").alias("place"), F.monotonically_increasing_id().alias("row")
    texts = stored(texts.select(place, "text", *targets, row), "training_texts")
    in_order = texts.orderBy("place", F.xxhash64("text"), *targets).select("row", F.length("text").alias("n")).limit(rows)
    lengths = in_order.collect()
    fitting = []
    for text in lengths:
        if text.n <= size:
            size -= text.n
            fitting.append(text.row)
    if lengths and not fitting:
        fitting = [min(lengths, key=lambda text: text.n).row]
    found = sorted(texts.where(F.col("row").isin(fitting)).drop("row").toLocalIterator())
    return [r.text for r in found], [tuple(r[t] for t in targets) for r in found]
