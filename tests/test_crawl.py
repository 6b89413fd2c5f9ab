"""Which pages are due, and keys that most records share, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlake.operators import bonds as bond_ops
from marketlake.operators.crawl import bond_page_needs, ipo_page_needs, pages_to_fetch
from marketlake.operators.ipos import CODE_PARTS, ipo_rejects, repeated_codes
from marketlake.sources.pages import latest_page_snapshots
from marketlake.sources.registry import REGISTRY_SCHEMA
from tests.test_bond_rules import BASE, CASH_NO_PERIODIC, SEARCH, base_terms, notice_html, run

T = dt.datetime(2024, 7, 1)
PAGES = "url string, kind string, fetched_at timestamp, status int, html string"


def test_each_needed_page_has_its_first_kind_and_reason(spark):
    pages = spark.createDataFrame(
        [
            ("failed", "notice", T, 200, "ok"), ("failed", "notice", T + dt.timedelta(1), 404, None), ("good", "notice", T, 200, "ok"),
            ("archive", "ipo_list", T, 200, "ok"), ("offer", "ipo_detail", T, 200, "ok"), ("pending", "ipo_detail", T, 200, "ok"),
        ],
        PAGES,
    )
    requests = spark.createDataFrame([("failed",), ("good",), ("missing",), (None,)], "url string")
    rows = spark.createDataFrame([(True, True, "TR1"), (True, True, "TR1"), (True, True, None), (True, False, "TR2"), (False, True, "TR3")], "_kept boolean, fallback boolean, isin string")
    entries = spark.createDataFrame([("offer",), ("missing",), ("new",)], "link string")
    registry = spark.createDataFrame([("A", None, None, None, None, None, day, None, None, url) for day, url in (("Hazırlanıyor...", "pending"), ("Hazırlanıyor...", None), ("1 Mart 2024", "good"))], REGISTRY_SCHEMA)
    needs = bond_page_needs(requests, rows, "s?{}+").unionByName(ipo_page_needs(pages, entries, registry))
    assert {tuple(row) for row in pages_to_fetch(needs, latest_page_snapshots(pages)).collect()} == {
        ("failed", "notice", "FETCH_FAILED", T + dt.timedelta(1)),
        ("missing", "notice", "NEVER_FETCHED", None),
        ("s?TR1+", "search", "NEVER_FETCHED", None),
        ("archive", "ipo_list", "REFRESH", T),
        ("new", "ipo_detail", "NEVER_FETCHED", None),
        ("pending", "ipo_detail", "REFRESH", T),
    }


def test_notices_without_an_isin_do_not_meet_in_one_task(spark):
    headers = ("Ödeme Tarihi", "Faiz Oranı - Yıllık Basit (%)")
    search = (SEARCH.format("TR7"), "search", T, 200, '<div class="g"><a href="https://cbonds.com/b/"><h3>Acme 6% 2029</h3></a></div>')
    page = lambda isin: notice_html(base_terms(isin=isin, frequency="6 Ayda Bir"), CASH_NO_PERIODIC, headers)
    notices = {index: page(None) for index in range(1, 60)} | {60: page("TR7")}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        plan = run(spark, notices, extra_pages=[search])
        sizes = [row["count"] for row in plan.notices.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) > 4 and max(sizes) < 30
        assert {row.disclosure_index: row.fallback_periodic for row in plan.notices.collect()} == dict.fromkeys(range(1, 60)) | {60: 3.0}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _records(spark, rows):
    columns = "code string, url string, _listing_url string, entry_pos int, issuer string, shares bigint, _shares_raw string"
    return spark.createDataFrame([(code, url, "list", number, issuer, shares, raw) for number, (code, url, issuer, shares, raw) in enumerate(rows)], columns)


def test_a_code_that_most_records_share_is_rejected_everywhere(spark):
    many = [("Unknown", f"u{number}", "Acme", 1, "1") for number in range(500)]
    records = _records(spark, [*many, ("A", "a", "Acme", 1, "1"), ("B", "b", None, None, "x"), ("C", "c", "Acme", None, "x"), ("D", "d", "Acme", None, None)])
    listing = spark.createDataFrame([("page", False), ("other", True)], "url string, usable boolean")
    found = {row.record_key: row.reason for row in ipo_rejects(listing, records).collect()}
    assert found == {url: "DUPLICATE_CODE" for _, url, *_ in many} | {"page": "PAGE_UNAVAILABLE", "b": "MISSING_TITLE", "c": "BAD_SHARE_COUNT"}
    assert repeated_codes(records).count() == records.count()
    assert CODE_PARTS > 8


def test_sukuk_notices_are_selected_by_their_own_title(spark):
    rows = spark.createDataFrame([(1, bond_ops.TITLE_SUKUK), (2, bond_ops.TITLE_DEBT), (3, bond_ops.TITLE_SUKUK + " ")], "disclosure_index bigint, title string")
    assert [row.disclosure_index for row in bond_ops.filter_debt_disclosures(rows, is_sukuk=True).collect()] == [1]
    assert bond_ops.notice_requests(rows.withColumn("stock_codes", F.lit("A")), BASE, True).first().is_sukuk
