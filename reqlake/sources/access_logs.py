"""Importing the access logs of proxies into an archive.

A line reads ``client_ip - - [11/Aug/2026:11:00:00.123456 +0200] "method path HTTP/1.1" status_code response_size "-"
"user_agent" "upstream" duration_ms``, with ``-`` for a missing value and ``\\xHH`` for bytes that are escaped.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reqlake.functions.expressions import ntz_literal
from reqlake.schema import RAW_COLUMNS
from reqlake.session import scratch_folder
from reqlake.sources.archive import path_exists, write_partitioned
from reqlake.sources.tables import read_archive

LINE = (
    r'^(\S*) - - \[([^\]]*)\] "([A-Za-z]+) ([^"]*) HTTP/[0-9.]+" (-|[0-9]+) (-|-?[0-9]+) "[^"]*" "([^"]*)" "([^"]*)" (-|-?[0-9]+)$'
)
FIELDS = ["client_ip", "time", "method", "path", "status_code", "response_size", "user_agent", "upstream", "duration_ms"]
TIME = "dd/MMM/yyyy:HH:mm:ss.SSSSSS Z"
LINES_PER_FILE = 2**36
FILES_SCHEMA = "file string, number long"


def text(field: str) -> Column:
    """A text field with its escaped bytes put back, if it has any; null for ``-``."""
    escaped = F.replace(F.replace(F.col(field), F.lit("%"), F.lit("%25")), F.lit("+"), F.lit("%2B"))
    decoded = F.url_decode(F.regexp_replace(escaped, r"\\x([0-9A-Fa-f]{2})", "%$1"))
    return F.when(F.col(field) != "-", F.when(F.contains(F.col(field), F.lit("\\")), decoded).otherwise(F.col(field)))


def parsed(lines: DataFrame) -> DataFrame:
    """The lines with ``request``, the raw columns but ``id``: null for a line that is no request.

    The expression is matched once a line. Its groups are put on lines of their own, which a line cannot hold, and split.
    """
    groups = "".join(f"${i + 1}\n" for i in range(len(FIELDS)))
    split = lines.withColumn("parts", F.split(F.regexp_replace("value", LINE, groups), "\n"))
    fields = split.select(*lines.columns, *(F.get("parts", F.lit(i)).alias(name) for i, name in enumerate(FIELDS)))
    fields = fields.withColumn("micros", F.unix_micros(F.try_to_timestamp("time", F.lit(TIME))))
    columns = {
        **{name: text(name) for name in ("method", "path", "upstream", "client_ip", "user_agent")},
        "status_code": F.expr("try_cast(status_code AS int)"),
        "duration_ms": F.expr("try_cast(duration_ms AS bigint)"),
        "response_size": F.expr("try_cast(response_size AS bigint)"),
        "created_at": F.timestamp_add("MICROSECOND", "micros", ntz_literal("1970-01-01 00:00:00")),
    }
    request = F.struct(*(columns[name].alias(name) for name in RAW_COLUMNS if name != "id"))
    return fields.select(*lines.columns, F.when(F.col("method").isNotNull() & F.col("micros").isNotNull(), request).alias("request"))


def numbered_lines(spark: SparkSession, files: DataFrame) -> DataFrame:
    """``id``, ``value`` and ``request`` of every line of ``files``; ``value`` is null where there is a request.

    The ``id`` is made of the file's number and the line's own, however Spark splits the files. Lines are read and parsed
    once and stored with their place in the piece of a file that a task reads; the lines of earlier pieces are added then.
    """
    paths = [unquote(row["file"]) for row in files.select("file").collect()]
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
    )
    lines = parsed(lines).withColumn("value", F.when(F.col("request").isNull(), F.col("value")))
    folder = scratch_folder(spark, "log_lines")
    lines.write.parquet(folder)
    lines = spark.read.schema(lines.schema).parquet(folder)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.count(F.lit(1)).alias("lines"), F.min("place").alias("first"))
    shift = F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1
    # one row per piece of a file
    starts = blocks.withColumn("shift", shift).join(F.broadcast(files), "file")
    starts = starts.select("file", "block", (F.col("number") * LINES_PER_FILE + F.col("shift")).alias("start"))
    return lines.join(F.broadcast(starts), ["file", "block"]).select((F.col("start") + F.col("place")).alias("id"), "value", "request")


def import_access_logs(spark: SparkSession, logs: str | Sequence[str], archive_root: str, import_root: str) -> DataFrame:
    """Add the requests of log files to an archive, once, and return the whole archive's raw columns.

    ``import_root`` keeps the ``files`` seen with their numbers, the numbers of those ``done``, and the ``rejected`` lines,
    unchanged: lines whose method is not made of letters, or that are not in the format. Files imported before are
    skipped. After a run that stopped half way, its files are read again and only lines not yet stored are added. Log files must
    not change once imported, and one import runs at a time.
    """
    seen, done, rejected = (f"{import_root.rstrip('/')}/{name}" for name in ("files", "done", "rejected"))

    def table(path: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    known = {row["file"] for row in table(seen, FILES_SCHEMA).collect()}
    # spelled as Spark names a row's file
    listed = {re.sub("^file:/+", "file:/", file) for file in spark.read.text(logs).inputFiles()}
    found = sorted(listed - known)
    if found:
        numbers = range(len(known), len(known) + len(found))
        spark.createDataFrame(list(zip(found, numbers)), FILES_SCHEMA).coalesce(1).write.mode("append").parquet(seen)
    files = table(seen, FILES_SCHEMA).join(table(done, "number long"), "number", "left_anti").select("file", "number")
    files = spark.createDataFrame(files.collect(), FILES_SCHEMA)
    if not files.isEmpty():
        lines = numbered_lines(spark, files)

        def missing(rows: DataFrame, stored: DataFrame) -> DataFrame:
            begun = stored.select("id", F.floor(F.col("id") / LINES_PER_FILE).alias("number")).join(F.broadcast(files), "number")
            return rows.join(begun.select("id"), "id", "left_anti")

        requests = lines.where("request IS NOT NULL").select("id", "request.*")
        if path_exists(spark, archive_root):
            requests = missing(requests, read_archive(spark, archive_root))
        write_partitioned(requests, archive_root, "append")
        others = lines.where("request IS NULL").select("id", "value")
        missing(others, table(rejected, "id long, value string")).write.mode("append").parquet(rejected)
        files.select("number").coalesce(1).write.mode("append").parquet(done)
    return read_archive(spark, archive_root).select(*RAW_COLUMNS)
