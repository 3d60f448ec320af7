"""Publishing from a dirty archive: bad rows are set aside, and marts of the rest are checked and served."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlake.functions.expressions import day_bucket
from reqlake.operators import quality
from reqlake.operators.staging import dedup_requests, stg_requests
from reqlake.plans import refresh
from reqlake.schema import STAGING_SCHEMA
from reqlake.sources.serving import ServingStore
from reqlake.sources.tables import read_archive


def quarantine_rules(rules: Sequence[quality.Rule]) -> list[quality.Rule]:
    """The row-level rules on staging, and that every row names its backend, which only a mart is checked for."""
    row_rules = [r for r in rules if r.model == "stg_requests" and r.check_name in quality.ROW_LEVEL]
    named = quality.Rule(0, "stg_requests", "upstream", "not_null")
    return row_rules if any(r.label == named.label for r in row_rules) else [*row_rules, named]


def failed_checks(rules: Sequence[quality.Rule]) -> F.Column:
    """The sorted labels of the rules that a staging row fails."""
    flags = [F.when(quality.row_violation(r), F.lit(r.label)) for r in rules]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flags))))


def quarantine_publish(
    spark: SparkSession,
    archive_root: str,
    quarantine_root: str,
    marts_root: str,
    rules: Sequence[quality.Rule],
    store: ServingStore,
) -> DataFrame:
    """Publish marts of the archive's good rows; say per day what became of its rows.

    Rows that fail a rule go to ``quarantine_root/rejected`` with ``failed_checks``. Of the others, the newest of
    each request id go to ``quarantine_root/accepted``. The marts are built from these, every rule is
    evaluated on them and on the marts, and serving is replaced only if all pass; otherwise ``ChecksFailed`` is
    raised. The archive is only read. Both folders and the marts are replaced by each run.

    Returns ``day``, ``staging_rows``, ``quarantined_rows``, ``repeated_rows`` and ``published_rows``.
    """
    row_rules = quarantine_rules(rules)
    rejected, accepted = (f"{quarantine_root.rstrip('/')}/{name}" for name in ("rejected", "accepted"))
    staging = stg_requests(read_archive(spark, archive_root)).withColumn("failed_checks", failed_checks(row_rules))
    is_good = F.size("failed_checks") == 0
    staging.where(~is_good).write.mode("overwrite").parquet(rejected)
    dedup_requests(staging.where(is_good).drop("failed_checks")).write.mode("overwrite").parquet(accepted)
    good = spark.read.schema(STAGING_SCHEMA).parquet(accepted)

    refresh.store_marts(spark, good, marts_root)
    refresh.publish_if_sound(spark, good, marts_root, rules, store)

    loaded = staging.groupBy(day_bucket("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("staging_rows"), F.count_if(~is_good).alias("quarantined_rows")
    )
    served = refresh.read_stored_marts(spark, marts_root)["mart_error_rate"].select(
        F.col("day").alias("served_day"), "total_requests"
    )
    published = F.coalesce("total_requests", F.lit(0))
    # one row per day on both sides
    return loaded.join(F.broadcast(served), loaded["day"].eqNullSafe(served["served_day"]), "left").select(
        "day",
        "staging_rows",
        "quarantined_rows",
        (F.col("staging_rows") - F.col("quarantined_rows") - published).alias("repeated_rows"),
        published.alias("published_rows"),
    )
