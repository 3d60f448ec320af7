"""Import of access logs; all lines are made up for the tests."""

from reqlake.sources.access_logs import FILES_SCHEMA, LINES_PER_FILE, import_access_logs, numbered_lines
from tests.fixtures import ts

LINE = r'10.0.0.1 - - [11/Aug/2026:01:00:00.123456 +0200] "GET /a b?q=1+1%20\xC3\xA9 HTTP/1.1" 200 512 "-" "say \x22hi\x22" "api-1" 17'
BAD = ['10.0.0.1 - - [11/Aug/2026:01:00:00.000000 +0200] "G3T / HTTP/1.1" 200 1 "-" "-" "-" 1', "", "no log line"]


def test_each_line_is_stored_once(spark, tmp_path):
    logs, archive, imports = (tmp_path / name for name in ("logs", "archive", "imports"))
    logs.mkdir()
    (logs / "one.log").write_text("\n".join([LINE, LINE, *BAD]) + "\n")

    def load():
        return sorted(map(tuple, import_access_logs(spark, str(logs), str(archive), str(imports)).collect()))

    first = load()
    assert [row[1:] for row in first] == [
        ("GET", "/a b?q=1+1%20é", 200, 17, 512, "api-1", "10.0.0.1", 'say "hi"', ts("2026-08-10 23:00:00.123456"))
    ] * 2
    assert load() == first
    (logs / "two more.log").write_text('- - - [11/Aug/2026:02:00:00.000000 +0200] "PUT - HTTP/1.1" - - "-" "-" "-" -\n')
    second = load()
    assert second[:2] == first and second[2][1:] == ("PUT", *[None] * 7, ts("2026-08-11 00:00:00"))
    assert sorted(r.value for r in spark.read.parquet(f"{imports}/rejected").collect()) == sorted(BAD)


def test_files_of_a_stopped_run_are_completed(spark, tmp_path):
    logs, archive, imports = (tmp_path / name for name in ("logs", "archive", "imports"))
    logs.mkdir()
    (logs / "one.log").write_text("\n".join([LINE, *BAD]))
    first = import_access_logs(spark, str(logs), str(archive), str(imports)).collect()
    (imports / "done").rename(tmp_path / "lost")  # as if the run had stopped before its last step
    spark.catalog.clearCache()
    assert import_access_logs(spark, str(logs), str(archive), str(imports)).collect() == first
    assert spark.read.parquet(f"{imports}/rejected").count() == len(BAD)


def test_lines_are_read_once_and_numbered_however_files_are_split(spark, tmp_path):
    lines = [LINE, *BAD] * 50
    paths = [tmp_path / name for name in ("one.log", "two.log")]
    for path in paths:
        path.write_text("\n".join(lines) + "\n")
    files = spark.createDataFrame([(f"file:{path}", i) for i, path in enumerate(paths)], FILES_SCHEMA)
    expected = [(i * LINES_PER_FILE + n + 1, None if line == LINE else line) for i in range(2) for n, line in enumerate(lines)]
    for size in ("1000", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            numbered = numbered_lines(spark, files)
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert not any(file.endswith(".log") for file in numbered.inputFiles())
        assert sorted((r.id, r.value) for r in numbered.collect()) == expected
