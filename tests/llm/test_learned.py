"""The two learned operators and the pipeline, on the sf0.1 and sf0.01 tables."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reqlake.llm.labelled import training_sample
from reqlake.llm.mixing import document_rates, fit_steps, mixing_rates, rate
from reqlake.llm.quality_classifier import document_quality_scores, fit_quality_model, quality_scorer
from reqlake.llm.tables import stored
from tests.conftest import tables_dir
from tests.llm.rows import ODD_TEXTS, documents, made_up_text

LABELS = "doc_id long, quality int, toxic int"


def labels(spark, name):
    return spark.read.parquet(f"{tables_dir(name)}/labels.parquet")


def test_quality_of_held_out_documents(spark):
    rows = document_quality_scores(spark, tables_dir("sf0.1")).join(labels(spark, "sf0.1"), "doc_id").where("held_out").collect()
    assert len(rows) > 1000 and all(0 <= r.score <= 1 for r in rows)
    for quality in (0, 1):
        assert np.mean([r.predicted == quality for r in rows if r.quality == quality]) > 0.95


def test_toxic_held_out_documents_get_low_rates(spark):
    rates = document_rates(spark, tables_dir("sf0.1")).join(labels(spark, "sf0.1"), "doc_id")
    rows = rates.where("crc32(cast(doc_id AS string)) % 3 = 1 AND quality = 1").collect()
    # with so few labels, insults in some languages are never seen in training
    assert np.mean([r.rate < 0.5 for r in rows if r.toxic]) > 0.85
    assert np.mean([r.rate > 0.5 for r in rows if not r.toxic]) > 0.98


def test_rates_meet_reachable_targets(spark):
    rng = np.random.default_rng(8)
    shares = rng.dirichlet((0.3, 0.3, 0.3), 300)
    scored = spark.createDataFrame([(int(n), p.tolist()) for n, p in zip(rng.integers(1, 999, 300), shares)], "n_tokens long, posterior array<double>")
    wanted = [0.5, 0.3, 0.2]
    rated = scored.withColumn("rate", rate(F.col("posterior"), fit_steps(scored, wanted))).toPandas()
    totals = (np.stack(rated.posterior) * (rated.n_tokens * rated.rate).to_numpy()[:, None]).sum(axis=0)
    assert np.allclose(totals / totals.sum(), wanted, atol=1e-3) and (rated.rate >= 0).all()


@pytest.mark.parametrize("share", [0.0005, 0.0015, 0.01, 0.1])
@pytest.mark.parametrize("doubt", [0.001, 0.3])
def test_toxic_documents_go_whatever_their_share(spark, share, doubt):
    rng = np.random.default_rng(9)
    toxic = np.arange(10_000) < share * 10_000
    unsure = doubt * rng.random(10_000) ** 4
    chance = np.where(toxic, 1 - unsure, unsure)
    rows = [(int(n), [float(1 - p), float(p)]) for n, p in zip(rng.integers(1, 999, 10_000), chance)]
    scored = spark.createDataFrame(rows, "n_tokens long, posterior array<double>")
    steps = corpus_pipeline.steps_to_clean(scored)
    kept = np.array([r.rate >= 0.5 for r in scored.select(rate(F.col("posterior"), steps).alias("rate")).collect()])
    assert not kept[toxic].any() and kept[~toxic].all()


def test_training_texts_are_chosen_by_hash_whatever_their_order_and_length(spark):
    n = 300
    texts = ["x" * (5_000 if i % 50 == 0 else 100) + str(i) for i in range(n)]
    docs = documents(spark, texts)
    marks = spark.createDataFrame([(i, int(i >= n // 2), 0) for i in range(n)], LABELS)
    by_hash = docs.where("crc32(cast(doc_id AS string)) % 3 <> 1").orderBy(F.xxhash64("doc_id")).select("text").collect()
    left, wanted = 4_000, []
    for (text,) in by_hash:
        if len(text) <= left:
            left -= len(text)
            wanted.append(text)
    found, qualities = training_sample(docs, marks, ["quality"], size=4_000)
    assert found == wanted and len(found) > 30 and set(qualities) == {(0,), (1,)}
    assert len(training_sample(docs, marks, ["quality"], size=50)[0]) == 1


def test_odd_texts_and_missing_labels(spark):
    docs = documents(spark, [*ODD_TEXTS, *(f"good plain words number {i}" for i in range(30)), *(f"$$$ bad {i}" for i in range(30))])
    n = len(ODD_TEXTS)
    marks = spark.createDataFrame([(i, int(i < n + 30), int(i % 7 == 0)) for i in range(n, n + 60)] + [(n, None, None), (None, 1, 0)], LABELS)
    scores = docs.select(quality_scorer(docs, marks)("text").alias("s")).collect()
    assert len(scores) == n + 60 and all(0 <= r.s <= 1 for r in scores)
    assert mixing_rates(docs, marks).count() == n + 60


def test_nothing_to_learn_from(spark):
    marks = spark.createDataFrame([], LABELS)
    for docs in (documents(spark, []), documents(spark, ["some text", None])):
        n = docs.count()
        assert [r.s for r in docs.select(quality_scorer(docs, marks)("text").alias("s")).collect()] == [0.5] * n
        assert [r.posterior for r in mixing_rates(docs, marks).collect()] == [[1 / 3] * 3] * n


def test_pipeline_of_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_one_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d = (made_up_text(np.random.default_rng(i), 50) for i in range(4))
    docs = documents(spark, [a, a, b, b, c, d, d, None], [1, 1, None, None, 5, 5, 6, None]).withColumn("key", F.lit("own"))
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(["", a, b, c, d])


def test_pipeline_keeps_columns_until_the_last_stage(spark):
    folder = tables_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = set(docs.columns), docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        assert set(docs.columns) == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == before


def test_fitting_takes_little_more_memory_than_the_texts():
    rng = np.random.default_rng(6)
    words = np.array([f"word{a}{b}" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"])
    texts = [" ".join(rng.choice(words, 4_000)) for _ in range(250)]
    tracemalloc.start()
    fit_quality_model(texts, np.arange(len(texts)) % 2)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 6 * sum(map(len, texts))
