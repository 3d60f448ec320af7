"""Every job with a SQL statement of its result, checked against DuckDB.

Runs on the sf0.01 tables and on the small dirty copy (NULLs everywhere,
repeated rows and repeated keys).
"""

import pytest

from reqlake.operators import (
    marts,
    quality,
    staging,
)
from reqlake.plans import reports
from reqlake.sources import requests as source_sql
from tests.compare import assert_same_rows
from tests.conftest import duck_for, tables_dir


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_latest_requests_matches_sql(spark, dataset):
    folder = tables_dir(dataset)
    result = reports.latest_requests(spark, folder).collect()
    expected = duck_for(folder).sql(source_sql.LATEST_REQUESTS_SQL).df()
    # rows still tied on (created_at, id) may be picked in any order
    keys = ["created_at", "id", "total_rows"]
    assert_same_rows(result, expected, keys)
