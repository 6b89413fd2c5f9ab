"""Source and notice-selection queries against their SQL statements."""

from __future__ import annotations

import pytest

from marketlake import queries as q
from marketlake.plans import bond_sql
from marketlake.sources import source_sql
from tests.compare import assert_same_rows, duck_rows, duckdb_over, spark_rows

CASES = [
    (q.read_disclosure_feed, source_sql.DISCLOSURES_SQL),
    (q.latest_page_snapshots, source_sql.LATEST_PAGES_SQL),
    (q.read_ipo_registry, source_sql.STORED_REGISTRY_SQL),
    (q.write_ipo_registry, source_sql.STORED_REGISTRY_SQL),
    (q.pending_listings, source_sql.PENDING_LISTINGS_SQL),
    (q.filter_debt_disclosures, bond_sql.DEBT_DISCLOSURES_SQL),
    (q.filter_new_issues, bond_sql.NEW_ISSUES_SQL),
    (q.fold_text, bond_sql.FOLDED_TEXT_SQL),
    (q.notice_requests, bond_sql.NOTICE_REQUESTS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, job, statement):
    tables_dir = request.getfixturevalue(folder)
    expected = duck_rows(duckdb_over(tables_dir), statement)
    assert_same_rows(spark_rows(job(spark, tables_dir)), expected)
