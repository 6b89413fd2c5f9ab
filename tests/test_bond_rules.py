"""Hand-written cases for the bond rules, on notices and pages built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlake.operators import bonds as ops
from marketlake.plans.bonds import BondPlan

BASE = "https://notices.example/tr/Bildirim/"
SEARCH = 'https://search.example/search?q="{}"+kupon'
T = dt.datetime(2024, 7, 1)
AS_OF = dt.date(2024, 8, 1)
HEADERS = ("Ödeme Tarihi", "Faiz Oranı - Dönemsel (%)", "Faiz Oranı - Yıllık Basit (%)")


# Notices, ISINs, search results and pages below are made up for the tests.


def notice_html(terms: dict, schedule: list[tuple] | None = None, headers=HEADERS, missing_value=()) -> str:
    rows = []
    for label, value in terms.items():
        cell = "" if label in missing_value else f'<div class="gwt-HTML control-label lineheight-32px"> {value} </div>'
        rows.append(f'<tr><td><div class="bold font14">{label}</div></td><td>{cell}</td></tr>')
    tables = ["<table>" + "".join(rows) + "</table>"]
    if schedule is None:
        tables += ["<table><tr><td>x</td></tr></table>"] * 8
    else:
        tables += ["<table></table>"] * 4
        head = "<tr>" + "".join(f"<td>{h}</td>" for h in headers) + "</tr>"
        body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in schedule)
        tables += [f"<table>{head}{body}<tr><td>Toplam</td></tr></table>"] + ["<table></table>"] * 4
    return "<html><body>" + "\n".join(tables) + "</body></html>"


def base_terms(**over) -> dict:
    terms = {
        "ISIN Kodu": "TR0000000001",
        "Vade Tarihi": "05.07.2025",
        "Döviz Cinsi": "TRY",
        "İhraç Fiyatı": "1",
        "Faiz Oranı - Yıllık Basit (%)": "40,50",
        "Satışı Gerçekleştirilen Nominal Tutar": "1.000.000,50",
        "Satışın Tamamlanma Tarihi": "5.7.2024",
        "Kupon Sayısı": "1",
        "Ek Getiri (%)": "1,25",
        "Kupon Ödeme Sıklığı": "Tek Kupon",
    }
    for k, v in over.items():
        label = dict(ops.NOTICE_LABELS)[k]
        if v is None:
            terms.pop(label)
        else:
            terms[label] = v
    return terms


CASH = [("04.10.2024", "12,25", "49,00"), ("04.01.2025", "12,25", "49,00")]
CASH_NO_PERIODIC = [("04.10.2024", "49,00"), ("04.01.2025", "49,00")]


def run(spark, notices: dict, summary: str = "Tahvil İhracı", extra_pages=(), more_indexes=()):
    feed = spark.createDataFrame(
        [
            ((idx, "01.07.24 10:00", "Acme", ops.TITLE_DEBT, summary, " ACME , ACMEX"), T)
            for idx in [*notices, *more_indexes]
        ],
        "basic struct<disclosureIndex bigint, publishDate string, companyName string, title string, "
        "summary string, stockCodes string>, landed_at timestamp",
    )
    pages = [(BASE + str(idx), "notice", T, 200, html) for idx, html in notices.items() if html is not None]
    pages += list(extra_pages)
    page_df = spark.createDataFrame(pages, "url string, kind string, fetched_at timestamp, status int, html string")
    return BondPlan(feed, page_df, AS_OF)


def by_index(df, column):
    return {r.disclosure_index: r[column] for r in df.collect()}


def test_frequency_rules_by_layout(spark):
    plan = run(
        spark,
        {
            1: notice_html(base_terms(frequency="Yıllık", annual_rate=None), CASH),
            2: notice_html(base_terms(frequency="YILLIK", annual_rate=None), CASH),
            3: notice_html(base_terms(frequency="2", annual_rate=None), CASH),
            4: notice_html(base_terms(frequency="2")),
            5: notice_html(base_terms(frequency="Yıllık")),
        },
    )
    assert by_index(plan.notices, "frequency_n") == {1: 1, 2: 0, 3: 0, 4: 2, 5: None}
    assert {r.record_key: r.reason for r in plan.rejects.collect()} == {"5": "BAD_FREQUENCY"}
    # Q6: YILLIK lower-cases to yillik, so this TRY bond is classed as discounted.
    assert by_index(plan.notices, "instrument_type")[2] == "CORP_DISCOUNTED"


def test_dash_spread_is_present_and_floating(spark):
    plan = run(spark, {1: notice_html(base_terms(frequency="3 Ayda Bir", spread="-"), CASH)})
    row = plan.securities.collect()[0]
    assert (row.INSTRUMENT_TYPE, row.SPREAD, row.FREQUENCY, row.COUPON) == ("CORP_FLOATING", 0.0, 4, 40.5)
    assert (row.ISSUE_PRICE, row.totalIssuedAmount, row.ISSUE_DATE) == (100.0, 1000000.5, dt.date(2024, 7, 5))
    assert row.ISSUER_CODE == "ACME"


def test_zero_coupon_count_by_layout(spark):
    plan = run(
        spark,
        {1: notice_html(base_terms(coupon_count="0")), 2: notice_html(base_terms(coupon_count="0", frequency="Aylık"), CASH)},
    )
    coupons = plan.coupons.collect()
    assert sorted((r.disclosure_index, r.COUPON_DATE, r.COUPON_RATE) for r in coupons) == [
        (2, dt.date(2024, 10, 4), 12.25),
        (2, dt.date(2025, 1, 4), 12.25),
    ]
    assert by_index(plan.notices, "instrument_type")[1] == "CORP_DISCOUNTED"


def test_search_fallback_rates(spark):
    search = (
        SEARCH.format("TR0000000002"),
        "search",
        T,
        200,
        '<div class="g"><a href="https://x.example/"><h3>Other 9.9%</h3></a></div>'
        '<div class="g"><a href="https://cbonds.com/b/"><h3>Acme bond</h3></a></div>'
        '<div class="g"><a href="https://cbonds.com/b/"><h3>Acme, 7.5% 2029</h3></a></div>',
    )
    hint_for_zero = (SEARCH.format("TR0000000003"), "search", T, 200, search[4])
    headers = ("Ödeme Tarihi", "Faiz Oranı - Yıllık Basit (%)")
    plan = run(
        spark,
        {
            2: notice_html(base_terms(isin="TR0000000002", frequency="6 Ayda Bir", annual_rate=None), CASH_NO_PERIODIC, headers),
            3: notice_html(base_terms(isin="TR0000000003", frequency="Diğer", annual_rate=None), CASH_NO_PERIODIC, headers),
            4: notice_html(base_terms(isin="TR0000000004", frequency="6 Ayda Bir", annual_rate=None), CASH_NO_PERIODIC, headers),
        },
        extra_pages=[search, hint_for_zero],
    )
    assert {r.isin: r.hint for r in plan.hints.collect()} == {"TR0000000002": 7.5, "TR0000000003": 7.5}
    rates = sorted((r.disclosure_index, r.COUPON_RATE) for r in plan.coupons.collect())
    assert rates == [(2, 3.75), (2, 3.75), (4, None), (4, None)]
    assert by_index(plan.securities, "COUPON") == {2: 7.5, 4: None}
    assert {r.record_key: r.reason for r in plan.rejects.collect()} == {"3": "ZERO_FREQUENCY"}


def test_schedule_failures_and_page_problems(spark):
    no_annual = ("Ödeme Tarihi", "Faiz Oranı - Dönemsel (%)")
    plan = run(
        spark,
        {
            1: notice_html(base_terms(annual_rate=None, frequency="Aylık"), [("04.10.2024", "1,5")], no_annual),
            2: notice_html(base_terms(frequency="Aylık"), [("x", "1")], ("Tarih", "Oran")),
            3: notice_html(base_terms(), missing_value=("Döviz Cinsi",)),
            4: notice_html(base_terms(maturity="31.02.2025")),
            5: notice_html(base_terms(issue_price="-")),
            6: notice_html(base_terms(coupon_count=None)),
            7: None,
            8: notice_html(base_terms(frequency="Aylık"), [("31.02.2025", "1", "2"), ("1.1.2025", "1", "2")]),
        },
        extra_pages=[
            (BASE + "9", "notice", T - dt.timedelta(days=1), 200, notice_html(base_terms())),
            (BASE + "9", "notice", T, 503, None),
        ],
        more_indexes=[9],
    )
    assert {r.record_key: r.reason for r in plan.rejects.collect()} == {
        "1": "BAD_SCHEDULE",
        "2": "BAD_SCHEDULE",
        "3": "MISSING_VALUE_CELL",
        "4": "BAD_DATE",
        "5": "BAD_ISSUE_PRICE",
        "6": "BAD_COUPON_COUNT",
        "7": "PAGE_UNAVAILABLE",
        "8": "BAD_DATE",
        "9": "PAGE_UNAVAILABLE",
    }
    assert plan.securities.count() == 0


def test_summary_folding_keeps_the_spelling_quirk(spark):
    pages = {1: notice_html(base_terms())}
    assert run(spark, pages, summary="Satışın Tamamlanması").requests.count() == 0
    assert run(spark, pages, summary="SATIŞIN TAMAMLANMASI").requests.count() == 1
    assert run(spark, pages, summary="İhraç edilen bononun itfası").requests.count() == 0


def test_sukuk_and_indexed_types(spark):
    df = spark.createDataFrame(
        [("schedule", True, 0, "USD", 4, 4, None), ("schedule", False, 1, "TRY", 4, 4, None), ("schedule", True, 0, "TRY", 0, 4, "1")],
        "layout string, sukuk boolean, idx int, currency string, freq int, cnt int, spread string",
    )
    got = df.select(
        ops.instrument_type(F.col("layout"), F.col("sukuk"), F.col("idx"), F.col("currency"), F.col("freq"), F.col("cnt"), F.col("spread"))
    ).collect()
    assert [r[0] for r in got] == ["CORP_SUKUK_FIXED_COUPON", "TÜFEX", "CORP_SUKUK_DISCOUNTED"]
