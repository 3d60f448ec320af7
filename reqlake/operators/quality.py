"""Declarative data checks on staging and the marts.

A check returns its violations and passes when there are none. Rules come
from a rules table (one row per check: model, column, check name and, for
``accepted_values``, the allowed list), so adding a check is a data change.

Check kinds and what they count:

- ``not_null``: rows where the column is NULL;
- ``non_negative``: rows with a value below zero (zero and NULL pass);
- ``unique``: distinct non-NULL values held by more than one row;
- ``accepted_values``: distinct non-NULL values outside the list, compared
  exactly (case and spaces matter; NULL passes).

Row-level checks on one model are fused into a single aggregate, so the
whole suite reads each staging column once per kind of check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqlake.functions.expressions import day_bucket
from reqlake.operators.staging import with_staging
from reqlake.schema import STAGING_COLUMNS


@dataclass(frozen=True)
class Rule:
    rule_id: int
    model: str
    column_name: str
    check_name: str
    accepted_values: tuple[str, ...] | None = None

    @property
    def label(self) -> str:
        return f"{self.column_name}:{self.check_name}"


# The declared checks: (model, column, check, accepted values), numbered 1 to 17.
DECLARED_CHECKS = [
    ("stg_requests", "request_id", "unique", None),
    ("stg_requests", "request_id", "not_null", None),
    ("stg_requests", "http_method", "not_null", None),
    ("stg_requests", "http_method", "accepted_values", ("GET", "POST", "PUT", "DELETE", "PATCH", "HEAD", "OPTIONS", "CONNECT")),
    ("stg_requests", "status_code", "not_null", None),
    ("stg_requests", "duration_ms", "not_null", None),
    ("stg_requests", "duration_ms", "non_negative", None),
    ("stg_requests", "response_size", "not_null", None),
    ("stg_requests", "response_size", "non_negative", None),
    ("stg_requests", "requested_at", "not_null", None),
    ("mart_traffic_by_hour", "hour", "not_null", None),
    ("mart_traffic_by_hour", "total_requests", "not_null", None),
    ("mart_latency_percentiles", "day", "not_null", None),
    ("mart_latency_percentiles", "p50_duration_ms", "not_null", None),
    ("mart_error_rate", "day", "not_null", None),
    ("mart_error_rate", "error_rate", "not_null", None),
    ("mart_traffic_by_upstream", "upstream", "not_null", None),
]

ROW_LEVEL = ("not_null", "non_negative", "accepted_values")
KNOWN_CHECKS = ("not_null", "non_negative", "accepted_values", "unique")


def default_rules(model: str | None = None, check_name: str | None = None) -> list[Rule]:
    """The declared checks, optionally narrowed to one model and one kind."""
    return [
        Rule(i, m, c, k, v)
        for i, (m, c, k, v) in enumerate(DECLARED_CHECKS, start=1)
        if (model is None or m == model) and (check_name is None or k == check_name)
    ]


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read the rules table; it is configuration, a few rows per model."""
    out = []
    for r in rules.orderBy("rule_id").collect():
        values = tuple(r["accepted_values"]) if r["accepted_values"] is not None else None
        if r["check_name"] not in KNOWN_CHECKS:
            raise ValueError(f"unknown check {r['check_name']!r} in rule {r['rule_id']}")
        out.append(Rule(int(r["rule_id"]), r["model"], r["column_name"], r["check_name"], values))
    return out


def row_violation(rule: Rule) -> Column:
    """True on a row that fails a row-level rule."""
    c = F.col(rule.column_name)
    if rule.check_name == "not_null":
        return c.isNull()
    if rule.check_name == "non_negative":
        return F.coalesce(c < 0, F.lit(False))
    if rule.check_name == "accepted_values":
        return c.isNotNull() & ~c.isin(list(rule.accepted_values or ()))
    raise ValueError(f"{rule.check_name} is not a row-level check")


def _row_failures(rule: Rule) -> Column:
    """How often a row-level rule fails: rows, or distinct values that are not accepted."""
    if rule.check_name == "accepted_values":
        return F.count_distinct(F.when(row_violation(rule), F.col(rule.column_name)))
    return F.count_if(row_violation(rule))


def _report_entry(rule: Rule, failures: Column) -> Column:
    return F.struct(
        F.lit(rule.rule_id).cast("long").alias("rule_id"),
        F.lit(rule.model).alias("model"),
        F.lit(rule.column_name).alias("column_name"),
        F.lit(rule.check_name).alias("check_name"),
        failures.cast("long").alias("failures"),
    )


def _entries(summary: DataFrame, entries: list[Column]) -> DataFrame:
    """Unpack one summary row into one report row per rule."""
    return summary.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def rule_failures(models: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """One report row per rule: ``rule_id, model, column_name, check_name, failures, passed``.

    Per model, every counting rule is one ``count_if`` of a single aggregate
    (one scan), and its row is unpacked into report rows afterwards, so the
    optimiser cannot split the aggregate into one scan per rule.
    """
    parts: list[DataFrame] = []
    for model in dict.fromkeys(r.model for r in rules):
        if model not in models:
            raise KeyError(f"no model named {model!r} to check")
        df = models[model]
        mine = [r for r in rules if r.model == model]
        counted = [r for r in mine if r.check_name in ROW_LEVEL]
        if counted:
            fused = df.agg(*[_row_failures(r).alias(f"r{r.rule_id}") for r in counted])
            parts.append(_entries(fused, [_report_entry(r, F.col(f"r{r.rule_id}")) for r in counted]))
        for r in mine:
            if r.check_name == "unique":
                parts.append(_entries(unique_failures(df, r.column_name), [_report_entry(r, F.col("f"))]))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0).orderBy("rule_id")


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One row: the number of distinct non-NULL values held by two or more rows."""
    repeated = duplicate_values(df, column)
    return repeated.agg(F.count(F.lit(1)).alias("f"))


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """``unique_field`` values held by more than one row, with ``n_records``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def accepted_values_violations(df: DataFrame, rule: Rule) -> DataFrame:
    """One row per distinct offending value with the rows holding it."""
    return (
        df.where(row_violation(rule))
        .groupBy(F.col(rule.column_name).alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def violating_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One output row per (row, failing rule): ``column_name`` then the row.

    A single scan: each row builds the list of columns it fails and is
    exploded once per entry, so a row failing two rules appears twice.
    """
    failing = F.array_compact(
        F.array(*[F.when(row_violation(r), F.lit(r.column_name)) for r in rules])
    )
    return df.select(F.explode(failing).alias("column_name"), *STAGING_COLUMNS)


def row_check_failures(staging: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every staging row failing a row-level or uniqueness rule, with its sorted labels."""
    row_rules = [r for r in rules if r.check_name in ROW_LEVEL]
    unique_rules = [r for r in rules if r.check_name == "unique"]
    df = staging
    flags = [F.when(row_violation(r), F.lit(r.label)) for r in row_rules]
    for r in unique_rules:
        flag = f"__dup_{r.rule_id}"
        dups = duplicate_values(staging, r.column_name).select(
            F.col("unique_field").alias(r.column_name), F.lit(True).alias(flag)
        )
        df = df.join(dups, r.column_name, "left")
        flags.append(F.when(F.col(flag), F.lit(r.label)))
    failed = F.array_sort(F.array_distinct(F.array_compact(F.array(*flags))))
    return (
        df.select(*STAGING_COLUMNS, failed.alias("failed_checks"))
        .where(F.size("failed_checks") > 0)
    )


def checks_by_day(staging: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Row-level rule failures and total rows per UTC day bucket, zeros included."""
    row_rules = [r for r in rules if r.check_name in ROW_LEVEL]
    daily = staging.groupBy(day_bucket("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(row_violation(r)).alias(f"r{r.rule_id}") for r in row_rules],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(r.column_name).alias("column_name"),
                F.lit(r.check_name).alias("check_name"),
                F.col(f"r{r.rule_id}").alias("failures"),
            )
            for r in row_rules
        ]
    )
    return daily.select("day", "total_rows", F.explode(entries).alias("e")).select(
        "day", "e.column_name", "e.check_name", "e.failures", "total_rows"
    )


# Reference SQL (DuckDB) for the checks, over the ``stg`` view and ``check_rules``.
def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_ACCEPTED = _quoted(DECLARED_CHECKS[3][3])
_NOT_NULL_COLUMNS = [c for m, c, k, _ in DECLARED_CHECKS if m == "stg_requests" and k == "not_null"]
_STAGING_LIST = ", ".join(STAGING_COLUMNS)
_DUPS = "SELECT request_id FROM stg WHERE request_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"

# (column, check, SQL predicate on a staging row) for the nine row-level rules
_ROW_PREDICATES = [
    ("request_id", "not_null", "request_id IS NULL"),
    ("http_method", "not_null", "http_method IS NULL"),
    ("http_method", "accepted_values", f"http_method NOT IN ({_ACCEPTED})"),
    ("status_code", "not_null", "status_code IS NULL"),
    ("duration_ms", "not_null", "duration_ms IS NULL"),
    ("duration_ms", "non_negative", "duration_ms < 0"),
    ("response_size", "not_null", "response_size IS NULL"),
    ("response_size", "non_negative", "response_size < 0"),
    ("requested_at", "not_null", "requested_at IS NULL"),
]

CHECK_NOT_NULL_SQL = with_staging(
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {_STAGING_LIST} FROM stg WHERE {c} IS NULL"
        for c in _NOT_NULL_COLUMNS
    )
)

CHECK_NON_NEGATIVE_SQL = with_staging(
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {_STAGING_LIST} FROM stg WHERE {c} < 0"
        for c in ("duration_ms", "response_size")
    )
)

CHECK_UNIQUE_SQL = with_staging("""
SELECT request_id AS unique_field, count(*)::BIGINT AS n_records
FROM stg WHERE request_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
""")

CHECK_ACCEPTED_VALUES_SQL = with_staging(f"""
SELECT http_method AS value_field, count(*)::BIGINT AS n_records
FROM stg WHERE http_method NOT IN ({_ACCEPTED}) GROUP BY 1
""")

ROW_CHECK_FAILURES_SQL = with_staging(
    """
SELECT * FROM (
  SELECT {cols}, list_sort(list_filter([{flags}], lambda x: x IS NOT NULL)) AS failed_checks
  FROM stg s LEFT JOIN (SELECT request_id AS dup_id FROM dups) d ON s.request_id = d.dup_id)
WHERE len(failed_checks) > 0
""".format(
        cols=", ".join(f"s.{c}" for c in STAGING_COLUMNS),
        flags=", ".join(
            [f"CASE WHEN {p} THEN '{c}:{k}' END" for c, k, p in _ROW_PREDICATES]
            + ["CASE WHEN d.dup_id IS NOT NULL THEN 'request_id:unique' END"]
        ),
    ),
    dups=_DUPS,
)

CHECKS_BY_DAY_SQL = with_staging(
    "\nUNION ALL\n".join(
        f"SELECT day, '{c}' AS column_name, '{k}' AS check_name, "
        f"(count(*) FILTER (WHERE {p}))::BIGINT AS failures, count(*)::BIGINT AS total_rows "
        f"FROM daily GROUP BY day"
        for c, k, p in _ROW_PREDICATES
    ),
    daily="SELECT date_trunc('day', requested_at) AS day, * FROM stg",
)


def _check_suite_sql() -> str:
    from reqlake.operators import marts

    results = [
        ("stg_requests", "request_id", "unique", f"SELECT count(*) FROM ({_DUPS})"),
        ("stg_requests", "http_method", "accepted_values",
         f"SELECT count(DISTINCT http_method) FROM stg WHERE http_method NOT IN ({_ACCEPTED})"),
    ]
    results += [
        ("stg_requests", c, k, f"SELECT count(*) FROM stg WHERE {p}")
        for c, k, p in _ROW_PREDICATES
        if k != "accepted_values"
    ]
    results += [
        (m, c, "not_null", f"SELECT count(*) FROM {m} WHERE {c} IS NULL")
        for m, c, k, _ in DECLARED_CHECKS
        if m != "stg_requests"
    ]
    rows = "\nUNION ALL\n".join(
        f"SELECT '{m}' AS model, '{c}' AS column_name, '{k}' AS check_name, ({q}) AS failures"
        for m, c, k, q in results
    )
    return with_staging(
        """
SELECT r.rule_id, r.model, r.column_name, r.check_name, f.failures::BIGINT AS failures,
       (f.failures = 0) AS passed
FROM check_rules r JOIN results f
  ON r.model = f.model AND r.column_name = f.column_name AND r.check_name = f.check_name
""",
        mart_traffic_by_hour=marts.HOURLY_TRAFFIC_BODY,
        mart_latency_percentiles=marts.DAILY_LATENCY_BODY,
        mart_error_rate=marts.DAILY_ERROR_RATE_BODY,
        mart_traffic_by_upstream=marts.UPSTREAM_TRAFFIC_BODY,
        results=rows,
    )


CHECK_SUITE_SQL = _check_suite_sql()
