"""The language of a text, from filters that tell which languages have an n-gram.

Learning counts the character n-grams of a sample of texts for each language. An n-gram
belongs to every language in which it is about as frequent as anywhere. All languages share
one Bloom filter whose slots hold a bit for each of them, so the bits that all slots of an n-gram have in
common are the languages that contain it. A text's language is the one with the most of its
n-grams, less those that a filter so full reports by chance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reqlake.llm.tables import read
from reqlake.llm.words import mixed, text_slices

SAMPLE_ROWS = 2_000  # texts learned from for each language
GRAMS = 20_000  # n-grams kept for each language, the most frequent ones
WIDTH = 3
LEAST_SHARE = 0.5  # of an n-gram's highest rate in any language
SLOTS = 1 << 18  # a power of two, up to 1 << 21
HASHES = 3
SLICE_BYTES = 2 << 20  # every character takes some 50 bytes while its n-grams are looked up
UNKNOWN = "und"
NOT_LETTERS = r"[^\p{L}\p{M}]+"
MULTIPLIERS = np.random.default_rng(13).integers(0, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SCHEMA = "lang_pred string, score double"


def grams(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of the texts' lower-case words, a space on either side, and each text's offsets."""
    spaced = pc.binary_join_element_wise("", pc.utf8_lower(pc.fill_null(texts, "")), "", " ")
    plain = pc.replace_substring_regex(spaced, NOT_LETTERS, " ")
    ends = np.cumsum(pc.utf8_length(plain).to_numpy(zero_copy_only=False), dtype=np.int64)
    codes = np.frombuffer("".join(plain.to_pylist()).encode("utf-32-le"), np.uint32)
    hashes = np.zeros(max(len(codes) - width + 1, 0), np.uint64)
    for k in range(width):
        hashes += codes[k : k + len(hashes)] * MULTIPLIERS[k]
    inside = np.ones(len(codes), bool)
    inside[(ends[:, None] - np.arange(1, width)).ravel()] = False  # they would reach into the next text
    before = np.concatenate(([0], np.cumsum(inside)))
    return mixed(hashes[inside[: len(hashes)]]), np.concatenate(([0], before[ends]))


class LanguageFilters:
    """Bloom filters of several languages in one table, a bit for each language."""

    def __init__(self, languages: list[str], contents: list[np.ndarray], slots: int = SLOTS):
        self.languages = languages
        self.table = np.zeros((-(-len(languages) // 64), slots), np.uint64)
        filled = []
        for i, hashes in enumerate(contents):
            places = np.unique(np.concatenate(self.places(hashes))).astype(np.int64)
            self.table[i // 64, places] |= np.uint64(1 << i % 64)
            filled.append(len(places) / slots)
        self.by_chance = np.array(filled) ** HASHES

    def places(self, hashes: np.ndarray) -> list[np.ndarray]:
        """The slots of each n-gram, from three separate stretches of its hash."""
        return [(hashes >> np.uint64(21 * k)) & np.uint64(self.table.shape[1] - 1) for k in range(HASHES)]

    def contained(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text and language, how many of the text's n-grams the language has, without those found by chance."""
        places = self.places(hashes)
        counts = np.zeros((len(offsets) - 1, len(self.languages)))
        for group, slots in enumerate(self.table):
            found = slots[places[0]]
            for more in places[1:]:
                found &= slots[more]
            for i in range(64 * group, min(64 * group + 64, len(self.languages))):
                has = found >> np.uint64(i % 64) & np.uint64(1)
                counts[:, i] = np.diff(np.concatenate(([0], np.cumsum(has, dtype=np.int64)))[offsets])
        chance = self.by_chance
        return np.maximum((counts - np.diff(offsets)[:, None] * chance) / np.maximum(1 - chance, 1e-9), 0)

    def predictions(self, texts: pa.Array, width: int) -> tuple[list[str], np.ndarray]:
        """Each text's language, and that language's share of all languages' n-grams."""
        counts = self.contained(*grams(texts, width))
        best = counts.argmax(axis=1)
        found = [self.languages[i] for i in best]
        return found, counts.max(axis=1) / np.maximum(counts.sum(axis=1), 1e-9)


def sampled_texts(documents: DataFrame, sizes: dict[str, int], rows: int) -> DataFrame:
    """``lang`` and ``text`` of about ``rows`` documents of each language, or all if there are fewer.

    A hash of the id chooses them, so no language's documents are gathered or sorted.
    """
    shares = [(language, min(1.0, rows / size)) for language, size in sizes.items()]
    share = documents.sparkSession.createDataFrame(shares, "lang string, share double")
    place = F.pmod(F.xxhash64("doc_id", F.lit("languages")), F.lit(1 << 40)) / float(1 << 40)
    examples = documents.where("doc_id IS NOT NULL").select("lang", "text", place.alias("place"))
    return examples.join(F.broadcast(share), "lang").where("place < share").select("lang", "text")


def language_grams(texts: DataFrame, width: int, kept: int) -> DataFrame:
    """``lang`` and ``gram``: the n-grams that belong to each language, at most ``kept`` of them."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, size=SLICE_BYTES):
            hashes, offsets = grams(rows.column("text"), width)
            languages = rows.column("lang").dictionary_encode()
            of = np.repeat(languages.indices.to_numpy(), np.diff(offsets))
            for i, language in enumerate(languages.dictionary.to_pylist()):
                found, counts = np.unique(hashes[of == i], return_counts=True)
                columns = [pa.array([language] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "n"])

    counts = texts.mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rate = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    highest = F.max("rate").over(Window.partitionBy("gram"))
    frequent_first = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (
        counts.withColumn("rate", rate)
        .withColumn("highest", highest)
        .where(F.col("rate") >= LEAST_SHARE * F.col("highest"))
        .withColumn("place", F.row_number().over(frequent_first))
        .where(F.col("place") <= kept)
        .select("lang", "gram")
    )


def language_predictor(examples: DataFrame, rows: int = SAMPLE_ROWS, width: int = WIDTH, kept: int = GRAMS):
    """A column function from text to ``lang_pred`` and ``score``, learned from ``doc_id``, ``text`` and ``lang``.

    It learns from about ``rows`` texts and keeps ``kept`` n-grams for each language; only these n-grams reach the
    driver. Rows without id or language teach nothing. ``score`` is the share of the chosen
    language in the n-grams that all languages recognise, from 0 to 1. A text whose n-grams are all unknown
    gets the language with the most examples and score 0. A text that is null or has no letter is ``und``
    with score 0, and so is every text if there is nothing to learn from. Whole texts count, whatever their length.
    """
    spark = examples.sparkSession
    sizes = dict(examples.where("lang IS NOT NULL AND doc_id IS NOT NULL").groupBy("lang").count().collect())
    languages = sorted(sizes, key=lambda language: (-sizes[language], language))
    contents: dict[str, list[int]] = {language: [] for language in languages}
    for row in language_grams(sampled_texts(examples, sizes, rows), width, kept).toLocalIterator():
        contents[row["lang"]].append(row["gram"])
    filters = LanguageFilters(languages, [np.array(contents[x], np.int64).view(np.uint64) for x in languages])
    shared = spark.sparkContext.broadcast(filters)

    def predicted(texts: pa.Array) -> pa.Array:
        languages, scores = [], []
        for rows in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])], size=SLICE_BYTES):
            part = rows.column("text")
            written = pc.fill_null(pc.match_substring_regex(part, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if not shared.value.languages:
                written = np.zeros(len(part), bool)
                found, shares = [UNKNOWN] * len(part), np.zeros(len(part))
            else:
                found, shares = shared.value.predictions(part, width)
            languages += [x if w else UNKNOWN for x, w in zip(found, written)]
            scores.append(np.where(written, shares, 0.0))
        columns = [pa.array(languages, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))]
        return pa.StructArray.from_arrays(columns, names=["lang_pred", "score"])

    return F.arrow_udf(predicted, StructType.fromDDL(SCHEMA))


def unseen(doc_id: Column) -> Column:
    """The quarter of the documents from which no language is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was kept from learning."""
    documents = read(spark, tables_dir, "documents")
    predicted = language_predictor(documents.where(~unseen(F.col("doc_id"))))
    found = documents.select("doc_id", unseen(F.col("doc_id")).alias("held_out"), predicted("text").alias("found"))
    return found.select("doc_id", "held_out", "found.*")
