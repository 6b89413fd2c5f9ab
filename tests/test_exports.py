"""The queries that write tables or list parts of the bond job, on a small set of tables made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from marketlake import queries as q
from marketlake.operators.bonds import TITLE_DEBT, TITLE_SUKUK
from marketlake.sources.prices import PRICE_BAR_SCHEMA
from tests.test_bond_rules import BASE, CASH, CASH_NO_PERIODIC, SEARCH, base_terms, notice_html

T = dt.datetime(2024, 7, 1)
D = dt.date
NO_PERIODIC = ("Ödeme Tarihi", "Faiz Oranı - Yıllık Basit (%)")


@pytest.fixture(scope="module")
def tables(spark) -> str:
    """Five notices, of which one is sukuk and one a redemption, two price requests and an offering without a page."""
    folder = tempfile.mkdtemp(prefix="run-")
    notice = lambda index, title, summary: ((index, "01.07.24 10:00", "Acme", title, summary, "ACME"), T)
    feed = [notice(1, TITLE_DEBT, "Tahvil İhracı"), notice(2, TITLE_DEBT, "Tahvil İhracı"), notice(3, TITLE_DEBT, "Bono itfası"), notice(4, TITLE_SUKUK, "Kira sertifikası"), notice(5, TITLE_DEBT, "Tahvil İhracı")]
    pages = [
        (BASE + "1", "notice", T, 200, notice_html(base_terms(sale_date="31.02.2024", issue_price="x"))),
        (BASE + "2", "notice", T, 200, notice_html(base_terms(isin="TR2", frequency="6 Ayda Bir", annual_rate=None), CASH_NO_PERIODIC, NO_PERIODIC)),
        (BASE + "3", "notice", T, 200, notice_html(base_terms(sale_date=None, issue_price=None, nominal="-"))),
        (SEARCH.format("TR2"), "search", T, 200, '<div class="g"><a href="https://cbonds.com/b/"><h3>Acme 7.5%</h3></a></div>'),
        ("https://ipo.example/arsiv/sayfa/1/", "ipo_list", T, 503, None),
    ]
    recrawls = [(BASE + "4", "notice", T, 200, notice_html(base_terms(isin="TR4", frequency="3 Ayda Bir", spread=None), CASH))]
    schema = "url string, kind string, fetched_at timestamp, status int, html string"
    bar = ("ABC.IS", D(2025, 7, 7), 1.0, 2.0, 0.5, 1.5, 1.25, 3, T)
    made = {
        "disclosure_feed": spark.createDataFrame(feed, "basic struct<disclosureIndex bigint, publishDate string, companyName string, title string, summary string, stockCodes string>, landed_at timestamp"),
        "page_snapshots": spark.createDataFrame(pages, schema),
        "page_recrawls": spark.createDataFrame(recrawls, schema),
        "price_requests": spark.createDataFrame([(1, "abc", None, None), (2, "zzz", None, None)], "request_id bigint, ticker string, start_date string, end_date string"),
        "price_bars": spark.createDataFrame([bar], PRICE_BAR_SCHEMA),
        "holidays": spark.createDataFrame([(D(2025, 1, 1), "Yılbaşı")], "holiday_date date, holiday_name string"),
        "ipo_store": spark.createDataFrame([(1, '{"AAA": [{"Bist Kodu": "AAA"}, "https://ipo.example/a/"]}')], "line_no bigint, entry_json string"),
    }
    for name, rows in made.items():
        rows.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_parts_of_the_bond_job(spark, tables):
    rows = lambda name: sorted(map(tuple, getattr(q, name)(spark, tables).collect()))
    assert rows("issue_terms") == [(1, None, None, 1000000.5, True, True), (2, D(2024, 7, 5), 100.0, 1000000.5, False, False)]
    assert rows("fallback_coupon_rates") == [(2, 1, 3.75, 7.5), (2, 2, 3.75, 7.5)]
    assert rows("first_annual_rate") == [(2, 7.5)]
    cash = [dict(zip(NO_PERIODIC, row)) for row in CASH_NO_PERIODIC]
    footer = {"Ödeme Tarihi": "Toplam"}
    found = sorted((row.disclosure_index, row.row_pos, row.cells, row.bad) for row in q.extract_cashflow_rows(spark, tables).collect())
    assert found == [(2, 1, cash[0], False), (2, 2, cash[1], False), (2, 3, footer, False)]
