"""Allow and block rules for URLs, matched by hashed host suffixes and path prefixes.

A rule holds for its host and all subdomains, where the URL's path starts with
the rule's path. Each URL is expanded into the expressions that some rule could
have, these meet the rules in an equi-join on short hash prefixes, and full digests
confirm the match. All of it runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlake.llm.tables import read

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_DIGITS = 8
RULES_SQL = """
SELECT * FROM VALUES
    ('com', '/', 'allow'),
    ('example.com', '/en/', 'block'),
    ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'),
    ('net', '/fr/', 'block')
AS rules(host, path, verdict)
"""

# Plain statement of the result for the rules above.
URL_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), rules(rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), judged AS (
    SELECT page_id, host, path,
           (SELECT max(struct_pack(n := length(rule_host || rule_path), rule := rule_host || rule_path, verdict := verdict))
            FROM rules
            WHERE (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)) AS best
    FROM parts
)
SELECT page_id, host, path, best.rule AS rule, coalesce(best.verdict, 'allow') AS verdict FROM judged
"""


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The winning rule of each distinct ``(host, path)`` that has one.

    The longest rule wins, then the one whose host is longer, then ``block``.
    Which expressions a URL needs is read off the rules: only as many characters
    of host and path as some rule has, which is a short list even for millions of rules.
    """
    rules = rules.where("host <> '' AND path IS NOT NULL AND verdict IS NOT NULL").select(
        F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"),
        F.length("path").alias("path_length"),
        "verdict",
    )
    shapes = rules.agg(F.collect_set("host_length"), F.collect_set("path_length")).first()
    host_lengths, path_lengths = (F.array(*map(F.lit, sorted(s))).cast("array<int>") for s in shapes)

    def suffix_fits(n: Column) -> Column:
        return (n == F.length("host")) | (
            (n < F.length("host")) & (F.substring(F.col("host"), F.length("host") - n, F.lit(1)) == ".")
        )

    expressions = (
        urls.select("host", "path")
        .distinct()
        .withColumn("host_length", F.explode(F.filter(host_lengths, suffix_fits)))
        .withColumn("path_length", F.explode(F.filter(path_lengths, lambda n: n <= F.length("path"))))
        .withColumn("expression", F.expr("concat(right(host, host_length), left(path, path_length))"))
        .select("host", "path", F.sha2("expression", 256).alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    )
    hashed = rules.withColumn("rule_digest", F.sha2("rule", 256)).withColumn(
        "prefix", F.substring("rule_digest", 1, PREFIX_DIGITS)
    )
    precedence = F.struct(F.length("rule"), "host_length", F.col("verdict") == "block", "rule", "verdict")
    return (
        expressions.join(hashed, "prefix")
        .where("digest = rule_digest")
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    Without a matching rule, ``rule`` is null and the verdict is ``default``. A
    null URL, or one without ``://``, has empty host and path. Repeated rows are all
    kept and get the same verdict; other columns are ignored. Rules with an empty
    or null host, or another null, are skipped; equal rules count once.
    """
    url = F.col("url")
    urls = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    return urls.join(matched_rules(urls, rules), ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the standing rules."""
    return judge_urls(read(spark, tables_dir, "pages"), spark.sql(RULES_SQL))
