"""Hand-written cases for the price rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

from marketlake.operators import prices as ops
from marketlake.plans.prices import PricePlan

# Tickers, bars and holidays below are made up for the tests.
BAR_SCHEMA = (
    "symbol string, bar_date date, open double, high double, low double, close double, "
    "adj_close double, volume bigint, fetched_at timestamp"
)
T0 = dt.datetime(2024, 8, 1)


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, ticker string, start_date string, end_date string")


def test_default_window_on_leap_day(spark):
    df = ops.request_date_window(_requests(spark, [(1, "x", None, " "), (2, "x", "31.02.2024", None)]), dt.date(2024, 2, 29))
    rows = {r.request_id: r for r in df.collect()}
    assert (rows[1].start_date, rows[1].end_date, rows[1].reason) == (dt.date(2023, 2, 28), dt.date(2024, 2, 29), None)
    assert (rows[2].start_date, rows[2].end_date, rows[2].reason) == (None, None, "BAD_DATE")


def test_first_alias_in_list_order(spark):
    req = _requests(spark, [(1, "soybeanx", None, None), (2, "goldcorn", None, None), (3, "goat", None, None), (4, "abc", None, None)])
    got = {r.request_id: r.alias for r in ops.match_commodity_alias(ops.normalize_tickers(req)).collect()}
    assert got == {1: "soybean", 2: "corn", 3: "oat"}


def test_fill_keeps_whole_rows_and_drops_holidays_after(spark):
    # July 2024: Fri 12 close 1, Sat 13 close 2, Wed 17 NULL, Fri 19 close 4; Mon 15 is a holiday.
    bars = spark.createDataFrame(
        [
            ("ABC.IS", dt.date(2024, 7, 12), 1.0, 1.0, 1.0, 1.0, 1.0, 1, T0),
            ("ABC.IS", dt.date(2024, 7, 13), 2.0, 2.0, 2.0, 2.0, 2.0, 1, T0),
            ("ABC.IS", dt.date(2024, 7, 17), None, None, None, None, None, 1, T0),
            ("ABC.IS", dt.date(2024, 7, 19), 4.0, 4.0, 4.0, 4.0, 4.0, 1, T0),
        ],
        BAR_SCHEMA,
    )
    holidays = spark.createDataFrame([(dt.date(2024, 7, 15),)], "holiday_date date")
    plan = PricePlan(_requests(spark, [(1, "abc", "01.07.2024", "01.08.2024")]), bars, holidays, dt.date(2024, 8, 1))
    got = {r.RECORD_DATE.day: r.PRICE_CLOSE for r in plan.eod.collect()}
    assert got == {12: 1.0, 16: 2.0, 17: None, 18: None, 19: 4.0}
    assert plan.rejects.count() == 0


def test_istanbul_wins_and_duplicates_reject(spark):
    bars = spark.createDataFrame(
        [
            ("ABC.IS", dt.date(2024, 7, 10), 1.0, 1.0, 1.0, 1.0, 1.0, 1, T0),
            ("ABC", dt.date(2024, 7, 10), 9.0, 9.0, 9.0, 9.0, 9.0, 1, T0),
            # one download holding the same date twice with different prices
            ("DUP.IS", dt.date(2024, 7, 10), 1.0, 1.0, 1.0, 1.0, 1.0, 1, T0),
            ("DUP.IS", dt.date(2024, 7, 10), 2.0, 2.0, 2.0, 2.0, 2.0, 1, T0),
            # an older download is replaced by the latest one
            ("NEW.IS", dt.date(2024, 7, 10), 5.0, 5.0, 5.0, 5.0, 5.0, 1, T0 - dt.timedelta(days=3)),
            ("NEW.IS", dt.date(2024, 7, 10), 6.0, 6.0, 6.0, 6.0, 6.0, 1, T0),
        ],
        BAR_SCHEMA,
    )
    holidays = spark.createDataFrame([], "holiday_date date")
    req = _requests(
        spark,
        [(1, "ABC_US Equity", None, None), (2, "DUP", None, None), (3, "new", None, None), (4, "zzz", None, None), (5, "F_", None, None)],
    )
    plan = PricePlan(req, bars, holidays, dt.date(2024, 8, 1))
    resolved = {r.request_id: (r.priority, r.symbol, r.asset_name) for r in plan.resolved.collect()}
    assert resolved[1] == (1, "ABC.IS", "ABC_US")
    assert {r.record_key: r.reason for r in plan.rejects.collect()} == {
        "2": "DUPLICATE_BAR",
        "4": "TICKER_NOT_FOUND",
        "5": "EMPTY_TICKER",
    }
    assert [r.PRICE_CLOSE for r in plan.eod.filter("request_id = 3").collect()] == [6.0]
