"""Command-line entry points for scheduled runs.

Run with ``spark-submit`` (or ``python -m reqlake``) from any scheduler::

    python -m reqlake daily-refresh --source /lake/source/requests \\
        --archive /lake/raw/requests --marts /lake/marts --serving /lake/serving \\
        --rules /lake/control/check_rules --day 2026-08-15

The source is a Parquet table path, or a JDBC table when ``--jdbc-url`` is
given (credentials come from ``--jdbc-user`` and the ``REQLAKE_JDBC_PASSWORD``
environment variable). Serving tables are written to ``--serving-jdbc-url`` when
given, else to the ``--serving`` Parquet folder. A run whose checks fail exits
with status 2 after storing the archive and the marts.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import SparkSession


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _jdbc_props(args) -> dict[str, str]:
    props = {"user": args.jdbc_user or "", "password": os.environ.get("REQLAKE_JDBC_PASSWORD", "")}
    if args.jdbc_driver:
        props["driver"] = args.jdbc_driver
    return props


def _source(spark: SparkSession, args, first: dt.date | None = None, end: dt.date | None = None):
    from reqlake.sources import jdbc
    from reqlake.sources.tables import read_requests

    if args.jdbc_url:
        if first is not None and end is not None:
            start = dt.datetime.combine(first, dt.time(0))
            stop = dt.datetime.combine(end, dt.time(0))
            return jdbc.read_jdbc_interval(
                spark, args.jdbc_url, args.jdbc_table, _jdbc_props(args), start, stop, args.slices
            )
        return jdbc.read_jdbc_table(spark, args.jdbc_url, args.jdbc_table, _jdbc_props(args), args.slices)
    return read_requests(spark, args.source)


def _store(args):
    from reqlake.sources.serving import JdbcServingStore, ParquetServingStore

    if args.serving_jdbc_url:
        return JdbcServingStore(args.serving_jdbc_url, _jdbc_props(args))
    return ParquetServingStore(args.serving)


def _rules(spark: SparkSession, args):
    from reqlake.operators import quality
    from reqlake.sources.tables import read_check_rules

    if args.rules:
        return quality.load_rules(read_check_rules(spark, args.rules))
    return quality.default_rules()


def main(argv: list[str] | None = None) -> int:
    from reqlake.plans import refresh
    from reqlake.session import RECOMMENDED_CONF

    parser = argparse.ArgumentParser(prog="reqlake", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["daily-refresh", "backfill", "rebuild", "replay", "checks", "publish"])
    parser.add_argument("--source", help="Parquet path of the source request table")
    parser.add_argument("--jdbc-url")
    parser.add_argument("--jdbc-table", default="requests")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-driver")
    parser.add_argument("--slices", type=int, default=8, help="parallel JDBC readers")
    parser.add_argument("--archive", required=True, help="root of the partitioned raw archive")
    parser.add_argument("--marts", help="folder of the stored marts")
    parser.add_argument("--serving", help="Parquet folder of the serving tables")
    parser.add_argument("--serving-jdbc-url")
    parser.add_argument("--rules", help="Parquet path of the check rules (default: the declared checks)")
    parser.add_argument("--load-runs", help="Parquet path of the load queue (replay)")
    parser.add_argument("--run-log", help="folder recording applied and rejected runs (replay)")
    parser.add_argument("--day", type=_day, help="UTC day to load (daily-refresh; default yesterday)")
    parser.add_argument("--first-day", type=_day)
    parser.add_argument("--end-day", type=_day)
    parser.add_argument(
        "--conf", action="append", default=[], metavar="KEY=VALUE", help="extra Spark settings"
    )
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"reqlake {args.command}")
    # batch runs need no web UI unless asked for with --conf spark.ui.enabled=true
    settings = {**RECOMMENDED_CONF, "spark.ui.enabled": "false"}
    settings.update(dict(item.split("=", 1) for item in args.conf))
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    try:
        if args.command == "daily-refresh":
            day = args.day or dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
            source = _source(spark, args, day, day + dt.timedelta(days=1))
            refresh.daily_refresh(spark, source, day, args.archive, args.marts, _rules(spark, args), _store(args)).show(50, False)
        elif args.command == "backfill":
            source = _source(spark, args, args.first_day, args.end_day)
            refresh.backfill_range(spark, source, args.first_day, args.end_day, args.archive).show(1000, False)
        elif args.command == "rebuild":
            refresh.rebuild_from_raw(spark, args.archive, args.marts).show()
        elif args.command == "replay":
            from reqlake.sources.tables import read_load_runs

            runs = read_load_runs(spark, args.load_runs)
            refresh.replay_load_runs(spark, runs, _source(spark, args), args.archive, args.run_log).show(1000, False)
        elif args.command == "checks":
            rows = refresh.evaluate_checks(spark, args.archive, args.marts, _rules(spark, args))
            for r in rows:
                print(r["rule_id"], r["model"], r["column_name"], r["check_name"], r["failures"], r["passed"])
            return 0 if all(r["passed"] for r in rows) else 2
        elif args.command == "publish":
            refresh.gated_publish(spark, args.archive, args.marts, _rules(spark, args), _store(args)).show()
    except refresh.ChecksFailed as failed:
        print(failed, file=sys.stderr)
        return 2
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
