"""From raw documents to packed training sequences, in five stages.

Each stage gets the documents that the one before it kept and returns those it
keeps, with the same columns; the last returns the packed sequences. Stages are
stored as Parquet in between, so a failed one can be run again on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlake.llm import mixing, near_duplicates, packing, quality_classifier, secrets
from reqlake.llm.tables import read, stored, with_keys

DOMAINS = ["clean", "toxic"]


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier scores at one half or more."""
    score = quality_classifier.quality_scorer(docs, read(spark, sf_dir, "labels"))
    return docs.where(score("text") >= 0.5)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first row of each near-duplicate component, by its place in the files, as ids may be missing or shared."""
    keyed = with_keys(docs)
    components = near_duplicates.near_duplicate_components(keyed.select(F.col("key").alias("doc_id"), "row.text"))
    copies = components.where("component_id <> doc_id").select(F.col("doc_id").alias("key"))
    return keyed.join(copies, "key", "left_anti").select("row.*")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return secrets.redact_secrets(docs)


def steps_to_clean(scored: DataFrame) -> list[list[float]]:
    """Rate steps towards the mix that is left if every document counts by its probability of being clean.

    The toxic target so follows from the toxic tokens that the input is expected to have:
    toxic documents go however few they are, and no clean ones go in their place.
    """
    clean, toxic = (F.col("posterior")[i] for i in range(2))
    left = scored.agg(*(F.sum(F.col("n_tokens") * clean * share) for share in (clean, toxic))).first()
    return mixing.fit_steps(scored, list(left)) if left[0] else []


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose rate for a clean mix rounds to one or more: hardly any toxic ones."""
    posterior = mixing.domain_posteriors(docs, read(spark, sf_dir, "labels"), DOMAINS)
    scored = docs.select(mixing.word_count(F.col("text")).alias("n_tokens"), posterior("text").alias("posterior"))
    steps = steps_to_clean(stored(scored, "domain_posteriors"))
    return docs.where(mixing.rate(posterior("text"), steps) >= 0.5)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 4,096 token ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("n-gram Jaccard join", one_of_each),
    ("secret scans", without_secrets),
    ("mixing sources to target weights", mixed),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
