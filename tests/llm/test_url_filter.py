import itertools

import duckdb

from reqlake.llm.url_filter import RULES_SQL, URL_VERDICTS_SQL, judge_urls, page_url_verdicts
from tests.compare import assert_same_rows
from tests.conftest import tables_dir

URLS = [
    None, "", "no scheme", "://", "http://", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/x?y#z",
    "https://a.www.example.com/en/", "https://wwwexample.com/en/", "http://example.com/en", "http://example.com/en/?a=://b.net/es/",
    "http://shop.net/es/1", "http://shop.net/fr/#top", "http://net/fr/", "http://x.org/en/", "http://ÄB.com/é",
    "ftp://a.com:80/en/", "http://a..com/x", "http://.com/x", "x://y://z.net/es/", "http://a.com\n/b", "http://" + "a." * 3000 + "com/" + "b" * 9000,
]
COLUMNS = ["page_id", "host", "path", "rule", "verdict"]


def fits(host, path, rule_host, rule_path):
    return (host == rule_host or host.endswith("." + rule_host)) and path.startswith(rule_path)


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "h", "r") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")


def test_standing_rules_equal_sql(spark):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{tables_dir('sf0.01')}/pages.parquet')")
    actual = page_url_verdicts(spark, tables_dir("sf0.01")).collect()
    assert_same_rows(actual, con.sql(URL_VERDICTS_SQL).df(), COLUMNS)


def test_odd_urls(spark):
    rows = {r.page_id: r for r in judge_urls(pages(spark, URLS), spark.sql(RULES_SQL)).collect()}
    rules = [tuple(r) for r in spark.sql(RULES_SQL).collect()]
    assert len(rows) == len(URLS)
    for i, url in enumerate(URLS):
        rest = (url or "").partition("://")[2]
        host = "".join(itertools.takewhile(lambda c: c not in "/?#", rest))
        path = "".join(itertools.takewhile(lambda c: c not in "?#", rest[len(host) :]))
        host = "".join(c.lower() if c.isascii() else c for c in host)
        found = [(len(h + p), h + p, v) for h, p, v in rules if fits(host, path, h, p)]
        want = max(found)[1:] if found else (None, "allow")
        assert (rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) == (host, path, *want)


def test_odd_rules_and_repeated_pages(spark):
    rules = spark.createDataFrame(
        [("", "/", "block"), (None, "/", "block"), ("a.com", None, "block"), ("a.com", "/x", "block"), ("a.com", "/x", "allow"), ("b.com", "", "block")],
        "host string, path string, verdict string",
    )
    twice = pages(spark, ["http://a.com/xy", "http://b.com", "http://c.com/"])
    rows = judge_urls(twice.union(twice), rules).collect()
    assert sorted((r.page_id, r.rule, r.verdict) for r in rows if r.rule) == [(0, "a.com/x", "block")] * 2 + [(1, "b.com", "block")] * 2
    assert judge_urls(twice, rules.limit(0)).where("verdict <> 'allow'").isEmpty()
    assert judge_urls(twice.limit(0), rules).isEmpty()
