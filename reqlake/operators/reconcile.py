"""Archive-versus-source reconciliation.

Rows are compared as multisets over all ten raw columns, NULL equal to
NULL, within a UTC date: a source row belongs to the date of its
``created_at``, an archive row to its partition date. One grouped aggregate
over the union of both sides counts every distinct row's copies on each side;
grouping treats NULLs as equal and combines repeated copies map-side, and
the shuffle hashes on the whole row, so neither a hot date nor a hot group
of copies lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlake.functions.expressions import partition_date, utc_date
from reqlake.schema import RAW_COLUMNS

# Copies emitted per generated batch when a multiset difference is expanded.
_COPY_CHUNK = 10_000


def copy_counts(source: DataFrame, archive: DataFrame) -> DataFrame:
    """``day``, the ten columns, ``source_copies`` and ``archive_copies`` per distinct row."""
    src = source.where(F.col("created_at").isNotNull()).select(
        utc_date("created_at").alias("day"), *RAW_COLUMNS, F.lit(1).alias("_s"), F.lit(0).alias("_a")
    )
    arc = archive.select(
        partition_date().alias("day"), *RAW_COLUMNS, F.lit(0).alias("_s"), F.lit(1).alias("_a")
    )
    return (
        src.unionByName(arc)
        .groupBy("day", *RAW_COLUMNS)
        .agg(
            F.sum("_s").cast("long").alias("source_copies"),
            F.sum("_a").cast("long").alias("archive_copies"),
        )
    )


def replicate(df: DataFrame, copies: str) -> DataFrame:
    """One output row per copy: each row is repeated ``copies`` times.

    Rows needing at most one batch of copies are expanded where they are.
    A row needing more is first cut into batches of ``_COPY_CHUNK`` copies,
    the batches are spread over all tasks, and only then expanded, so a row
    repeated billions of times neither builds one giant array nor makes one
    task emit every copy.
    """
    n = F.col(copies)
    few = df.where((n > 0) & (n <= _COPY_CHUNK)).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("long"), n))
    )
    many = df.where(n > _COPY_CHUNK).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / _COPY_CHUNK)))
    )
    size = F.least(F.lit(_COPY_CHUNK).cast("long"), n - F.col("_chunk") * _COPY_CHUNK)
    spread = many.repartition("_chunk", *[c for c in df.columns if c != copies]).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("long"), size))
    )
    return few.drop("_copy").unionByName(spread.drop("_chunk", "_copy"))


def archive_reconciliation(source: DataFrame, archive: DataFrame) -> DataFrame:
    """Per date: rows on each side and the rows each side lacks."""
    c = copy_counts(source, archive)
    return c.groupBy("day").agg(
        F.sum("source_copies").alias("source_rows"),
        F.sum("archive_copies").alias("archive_rows"),
        F.sum(F.greatest(F.col("source_copies") - F.col("archive_copies"), F.lit(0))).alias(
            "missing_in_archive"
        ),
        F.sum(F.greatest(F.col("archive_copies") - F.col("source_copies"), F.lit(0))).alias(
            "missing_in_source"
        ),
    )


def late_rows(source: DataFrame, archive: DataFrame) -> DataFrame:
    """Source rows of archived dates that the archive lacks, one row per copy."""
    c = copy_counts(source, archive)
    # one row per archived date: bounded by the days of the history
    archived = archive.select(partition_date().alias("day")).distinct()
    extra = c.join(F.broadcast(archived), "day", "left_semi").withColumn(
        "_extra", F.col("source_copies") - F.col("archive_copies")
    )
    return replicate(extra, "_extra").select(*RAW_COLUMNS, "day")


def archive_only_rows(source: DataFrame, archive: DataFrame) -> DataFrame:
    """Archive rows the source no longer holds, one row per copy, with their keys."""
    c = copy_counts(source, archive).withColumn(
        "_extra", F.col("archive_copies") - F.col("source_copies")
    )
    return replicate(c, "_extra").select(
        *RAW_COLUMNS,
        F.lpad(F.year("day").cast("string"), 4, "0").alias("year"),
        F.lpad(F.month("day").cast("string"), 2, "0").alias("month"),
        F.lpad(F.dayofmonth("day").cast("string"), 2, "0").alias("day"),
    )


def days_to_reload(source: DataFrame, archive: DataFrame) -> DataFrame:
    """Dates whose partition is missing (``missing``) or differs from the source (``stale``)."""
    c = copy_counts(source, archive)
    per_day = c.groupBy("day").agg(
        F.sum("source_copies").alias("source_rows"),
        F.sum("archive_copies").alias("archive_rows"),
        F.max(F.col("source_copies") != F.col("archive_copies")).alias("_differs"),
    )
    reason = (
        F.when((F.col("source_rows") > 0) & (F.col("archive_rows") == 0), F.lit("missing"))
        .when((F.col("archive_rows") > 0) & F.col("_differs"), F.lit("stale"))
    )
    return (
        per_day.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("day", "reason", "source_rows", "archive_rows")
    )


# Reference SQL (DuckDB) over ``requests`` and ``raw_requests``: copies of
# each distinct row per date on both sides.
_COLS = ", ".join(RAW_COLUMNS)
COPY_COUNTS_SQL = f"""
WITH src AS (SELECT CAST(created_at AS DATE) AS day, {_COLS}, 1 AS s, 0 AS a
             FROM requests WHERE created_at IS NOT NULL),
arc AS (SELECT make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS day,
               {_COLS}, 0 AS s, 1 AS a FROM raw_requests),
c AS (SELECT day, {_COLS}, sum(s)::BIGINT AS sc, sum(a)::BIGINT AS ac
      FROM (SELECT * FROM src UNION ALL SELECT * FROM arc) GROUP BY ALL)
"""

ARCHIVE_RECONCILIATION_SQL = COPY_COUNTS_SQL + """
SELECT day, sum(sc)::BIGINT AS source_rows, sum(ac)::BIGINT AS archive_rows,
       sum(greatest(sc - ac, 0))::BIGINT AS missing_in_archive,
       sum(greatest(ac - sc, 0))::BIGINT AS missing_in_source
FROM c GROUP BY day
"""

LATE_ROWS_SQL = COPY_COUNTS_SQL + f"""
SELECT {_COLS}, day FROM (
  SELECT *, unnest(range(sc - ac)) AS k FROM c
  WHERE sc > ac AND day IN (SELECT day FROM arc))
"""

ARCHIVE_ONLY_ROWS_SQL = COPY_COUNTS_SQL + f"""
SELECT {_COLS}, strftime(day, '%Y') AS year, strftime(day, '%m') AS month,
       strftime(day, '%d') AS day
FROM (SELECT *, unnest(range(ac - sc)) AS k FROM c WHERE ac > sc)
"""

DAYS_TO_RELOAD_SQL = COPY_COUNTS_SQL + """
SELECT day, reason, source_rows, archive_rows FROM (
  SELECT day, sum(sc)::BIGINT AS source_rows, sum(ac)::BIGINT AS archive_rows,
         CASE WHEN sum(sc) > 0 AND sum(ac) = 0 THEN 'missing'
              WHEN sum(ac) > 0 AND bool_or(sc <> ac) THEN 'stale' END AS reason
  FROM c GROUP BY day)
WHERE reason IS NOT NULL
"""
