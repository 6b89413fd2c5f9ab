"""Versions of securities over time: cases made up for the tests, and the bond job run as of earlier moments."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.config import DEFAULT_AS_OF
from marketlake.operators import bonds as ops
from marketlake.plans.bond_history import BondHistory
from marketlake.plans.bonds import BondPlan
from marketlake.queries import security_history
from marketlake.sources.tables import load_table
from tests.compare import assert_same_rows, spark_rows
from tests.test_bond_rules import AS_OF, BASE, CASH_NO_PERIODIC, SEARCH, base_terms, notice_html

FEED = "basic struct<disclosureIndex bigint, publishDate string, companyName string, title string, summary string, stockCodes string>, landed_at timestamp"
PAGES = "url string, kind string, fetched_at timestamp, status int, html string"


def day(number: int) -> dt.datetime:
    return dt.datetime(2024, 6, 27) + dt.timedelta(number)  # the spans cross the end of a month


def _versions(spark, feed, pages):
    told = [((index, None, None, title, None, codes), landed) for index, title, codes, landed in feed]
    plan = BondHistory(spark.createDataFrame(told, FEED), spark.createDataFrame(pages, PAGES), AS_OF, issue_only=False)
    return plan.securities.orderBy("disclosure_index", "valid_from").collect()


def test_records_end_with_their_page_and_begin_anew(spark):
    good, later = notice_html(base_terms()), notice_html(base_terms(maturity="06.07.2025"))
    fetches = [(1, 200, good), (2, 200, good), (3, 404, None), (5, 200, good), (6, 200, good + " "), (7, 200, later), (8, 200, notice_html(base_terms(maturity="x")))]
    found = _versions(
        spark,
        [(1, ops.TITLE_DEBT, " OLD ,X", day(0)), (1, ops.TITLE_DEBT, "NEW", day(2)), (1, ops.TITLE_DEBT, "NEW,X", day(6)), (2, ops.TITLE_DEBT, "A", day(0)), (2, "Other", "A", day(9))],
        [(f"{BASE}1", "notice", day(number), status, html) for number, status, html in fetches] + [(f"{BASE}2", "notice", day(-40), 200, good)],
    )
    assert [(row.disclosure_index, row.valid_from, row.valid_to, row.ISSUER_CODE, row.MATURITY_DATE.day) for row in found] == [
        (1, day(1), day(2), "OLD", 5),
        (1, day(2), day(3), "NEW", 5),
        (1, day(5), day(7), "NEW", 5),
        (1, day(7), day(8), "NEW", 6),
        (2, day(0), day(9), "A", 5),
    ]


def test_coupons_follow_the_hints_of_their_time(spark):
    headers = ("Ödeme Tarihi", "Faiz Oranı - Yıllık Basit (%)")
    notice = notice_html(base_terms(isin="TR7", frequency="6 Ayda Bir", annual_rate=None), CASH_NO_PERIODIC, headers)
    result = lambda rate: f'<div class="g"><a href="https://cbonds.com/b/"><h3>Acme {rate}% 2029</h3></a></div>'
    one, other = SEARCH.format("TR7"), SEARCH.format("TR7") + "+z"
    searches = [(one, 2, 200, result(6)), (other, 3, 200, result(9)), (one, 4, 200, result(7)), (one, 5, 429, None), (other, 6, 200, "nothing")]
    found = _versions(
        spark,
        [(1, ops.TITLE_DEBT, "A", day(0))],
        [(f"{BASE}1", "notice", day(1), 200, notice), *((url, "search", day(number), status, html) for url, number, status, html in searches)],
    )
    assert [(row.valid_from, row.valid_to, row.COUPON) for row in found] == [
        (day(1), day(2), None), (day(2), day(4), 6.0), (day(4), day(5), 7.0), (day(5), day(6), 9.0), (day(6), None, None),
    ]


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_each_moment_equals_the_job_over_what_had_landed(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    feed = load_table(spark, tables_dir, "disclosure_feed")
    pages = load_table(spark, tables_dir, "page_snapshots").unionByName(load_table(spark, tables_dir, "page_recrawls"))
    versions = security_history(spark, tables_dir).checkpoint()
    for moment in (dt.datetime(2020, 3, 1), dt.datetime(2023, 7, 9, 12), dt.datetime(2100, 1, 1)):
        now = F.lit(moment)
        plan = BondPlan(feed.filter(F.col("landed_at") <= now), pages.filter(F.col("fetched_at") <= now), DEFAULT_AS_OF, issue_only=False)
        valid = versions.filter((F.col("valid_from") <= now) & (F.col("valid_to").isNull() | (F.col("valid_to") > now)))
        expected = spark_rows(plan.securities)
        assert expected
        assert_same_rows(spark_rows(valid.drop("valid_from", "valid_to")), expected)
