import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reqlake.llm.languages import LanguageFilters, document_languages, grams, language_predictor
from tests.conftest import tables_dir
from tests.llm.rows import ODD_TEXTS, documents

# Made up for the tests: endings that stand for three languages.
ENDINGS = {"aa": ["ing", "tion", "the"], "bb": ["keit", "ung", "sch"], "cc": ["eau", "ment", "oir"]}


def examples(spark, n=60):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(n):
        lang = ["aa", "aa", "bb", "cc"][i % 4]
        rows.append((i, " ".join(f"{rng.choice(list('bdfgl'))}{rng.choice(ENDINGS[lang])}" for _ in range(40)), lang))
    return spark.createDataFrame([*rows, (None, "xyz", "dd"), (n, "xyz", None), (n + 1, None, "aa")], "doc_id long, text string, lang string")


def predictions(spark, learned, texts):
    predicted = language_predictor(learned)
    rows = documents(spark, texts).select("doc_id", predicted("text").alias("p")).select("doc_id", "p.*").collect()
    return [(r.lang_pred, r.score) for r in sorted(rows)]


def test_held_out_documents(spark):
    folder = tables_dir("sf0.1")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).join(known, "doc_id").where("held_out").collect()
    assert len(rows) > 2_000 and all(0 <= r.score <= 1 for r in rows)
    for lang in {r.lang for r in rows}:
        assert np.mean([r.lang_pred == lang for r in rows if r.lang == lang]) > 0.98


def test_grams_stay_within_their_text():
    texts = ["Ab, c", None, "", "é", "ab c"]
    hashes, offsets = grams(pa.array(texts), 3)
    assert np.diff(offsets).tolist() == [4, 0, 0, 1, 4]  # " ab c " and " é "
    assert hashes[:4].tolist() == hashes[-4:].tolist()


def test_filters_hold_every_gram_and_correct_for_chance():
    rng = np.random.default_rng(7)
    contents = [rng.integers(0, 2**63, n, dtype=np.uint64) for n in (3_000, 500, *[10] * 68)]  # more than one word of bits
    filters = LanguageFilters([f"l{i}" for i in range(70)], contents, slots=1 << 13)
    own = filters.contained(np.concatenate(contents), np.concatenate(([0], np.cumsum([len(c) for c in contents]))))
    assert np.allclose(np.diag(own), [len(c) for c in contents])
    others = rng.integers(0, 2**63, 50_000, dtype=np.uint64)
    assert filters.by_chance[0] > 0.2
    assert (filters.contained(others, np.array([0, len(others)])) < 0.02 * len(others)).all()


def test_odd_texts(spark):
    texts = [*ODD_TEXTS, "12 34 !?", "ding bing the lation", "DUNG, bkeit; gsch", "ббб ггг", "leau " * 2_000_000]
    found = predictions(spark, examples(spark), texts)
    assert [f for f, t in zip(found, texts) if not any(c.isalpha() for c in t or "")] == [("und", 0.0)] * 4
    assert [lang for lang, _ in found[-4:]] == ["aa", "bb", "aa", "cc"]
    assert found[-2][1] == 0.0 and all(0 <= score <= 1 for _, score in found)


def test_nothing_to_learn_from_and_nothing_to_tell(spark):
    none = examples(spark).limit(0)
    assert predictions(spark, none, ["some words", None]) == [("und", 0.0)] * 2
    assert predictions(spark, examples(spark), []) == []


def test_a_sample_of_each_language_is_enough(spark):
    predicted = language_predictor(examples(spark), rows=10, kept=50)
    rows = examples(spark).where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    assert rows.where(predicted("text")["lang_pred"] != F.col("lang")).count() == 0
