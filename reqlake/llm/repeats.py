"""Periodic runs in texts: stretches of words that repeat themselves again and again.

Words that are equal to the one ``q`` words before lie on diagonal ``q``. Diagonals are
followed word by word: a word's earlier occurrence lengthens the diagonal of its lag, and
a diagonal that is not lengthened ends; if it is long enough, it is a run.

A frequent word has too many earlier occurrences to follow them all. A run of period ``q`` and three
periods or more also repeats its last ``L`` words, ``L`` being the first power of two from ``q`` on, and their
latest earlier occurrence lies exactly ``q`` words back: any nearer one would make the period
smaller. So for each ``L`` one occurrence counts, that of the word with the ``L - 1`` words before it, and
only words whose context repeats go on to the next ``L``. The work is at most ``n log n`` steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlake.llm.words import split_words, text_slices

LEAST_LENGTH = 6
LEAST_PERIODS = 4
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def latest_lags(words: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags at which a word lengthens a diagonal, in the order of the words.

    ``words`` are numbers of the words of all texts, and ``text_of`` says to which text each belongs.
    """
    places = np.arange(len(words))
    contexts = text_of * (words.max(initial=0) + 1) + words
    width, found = 1, []
    while len(places):
        order = np.argsort(contexts, kind="stable")
        again = np.diff(contexts[order]) == 0
        later = places[order[1:]][again]
        lags = later - places[order[:-1]][again]
        fitting = (lags <= width) & (2 * lags > width)
        found.append((later[fitting], lags[fitting]))
        # contexts of twice the width: two that repeat, one right before the other
        repeated = np.append(again, False) | np.append(False, again)
        number = np.full(len(words), -1)
        number[places[order[repeated]]] = np.cumsum(np.append(True, ~again))[repeated]
        places = np.flatnonzero(number >= 0)
        places = places[places >= width]
        places = places[(number[places - width] >= 0) & (text_of[places - width] == text_of[places])]
        contexts = number[places - width] * (number.max(initial=0) + 1) + number[places]
        width *= 2
    places, lags = (np.concatenate(part) if found else np.zeros(0, np.int64) for part in zip(*found or [((), ())]))
    order = np.argsort(places, kind="stable")
    return places[order], lags[order]


def periodic_runs(
    words: np.ndarray, text_of: np.ndarray, least_length: int = LEAST_LENGTH, least_periods: int = LEAST_PERIODS
) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start and then period. Starts count all texts' words.

    A run has at least ``least_length`` words and ``least_periods`` periods (3 or more), and no word
    beside it goes on with its period.
    """
    runs = []
    active: dict[int, list[int]] = {}  # lag: first and last place where it was lengthened

    def end(lag: int) -> None:
        first, last = active.pop(lag)
        context = 1 << (lag - 1).bit_length()
        start = first - (context - 1) - lag
        if last - start + 1 >= max(least_length, least_periods * lag):
            runs.append((start, last - start + 1, lag))

    for place, lag in zip(*(column.tolist() for column in latest_lags(words, text_of))):
        for other in [d for d, (_, last) in active.items() if last < place - 1]:
            end(other)
        active.setdefault(lag, [place, place])[1] = place
    for lag in list(active):
        end(lag)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def find_repeats(
    documents: DataFrame, least_length: int = LEAST_LENGTH, least_periods: int = LEAST_PERIODS
) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every row.

    Words are apart by white space. ``runs`` lists start (word number), length and period of
    each periodic run, by start and then period. ``collapsed`` is the text with every run cut down to its
    first period, words joined by one space; it is empty for a null or blank text, which has no
    runs. Rows with equal ids or texts are treated alike. Texts are never shortened; a task holds one
    slice of a few megabytes, or one longer text. Other columns are ignored.
    """

    def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            words, offsets = split_words(rows.column("text"))
            counts = np.diff(offsets)
            numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
            text_of = np.repeat(np.arange(rows.num_rows), counts)
            runs = periodic_runs(numbers, text_of, least_length, least_periods)
            start, length, period = np.array(runs, np.int64).reshape(-1, 3).T
            steps = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(
                start + length, minlength=len(words) + 1
            )
            kept = np.cumsum(steps)[:-1] == 0
            kept_before = np.concatenate(([0], np.cumsum(kept)))[offsets].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(kept_before), words.filter(pa.array(kept)))
            text = text_of[start]
            fields = [pa.array(start - offsets[text]), pa.array(length), pa.array(period)]
            run_ends = np.searchsorted(text, np.arange(rows.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(run_ends), pa.StructArray.from_arrays(fields, fields=list(RUN_TYPE))),
                    pc.binary_join(lists, " "),
                ],
                names=["doc_id", "n_words", "runs", "collapsed"],
            )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(slices, SCHEMA)


def repeat_digests(documents: DataFrame) -> DataFrame:
    """One flat row per document: its runs' number and digest, its longest run, and a digest of the collapsed text.

    Of runs with equal length the first one counts, and then that with the smaller period.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("earliness"), (-r["period"]).alias("fineness"))))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = F.col("best.length"), -F.col("best.fineness")
    return find_repeats(documents).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.earliness")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
