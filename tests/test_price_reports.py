"""Restated prices, risk figures and offering returns, on bars made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from marketlake.operators.ipos import REGISTRY_COLUMNS
from marketlake.operators.returns import ipo_returns, listing_day, price_risk, restated_bars, restated_prices
from marketlake.plans.prices import PricePlan
from marketlake.sources.prices import PRICE_BAR_SCHEMA, read_price_bars
from marketlake.sources.registry import REGISTRY_SCHEMA

D = dt.date
EARLY, LATER, LAST = (dt.datetime(2024, 8, day) for day in (1, 2, 3))


def _bar(symbol, day, fetched, open_=1.0, adj=2.0, volume=5, close=9.0):
    return (symbol, day, open_, 3.0, 0.5, close, adj, volume, fetched)


def test_restated_bars_are_reported_for_every_day_that_they_fill(spark):
    friday, monday, tuesday, wednesday, thursday = (D(2024, 7, day) for day in (5, 8, 9, 10, 11))
    bars = [
        _bar("ABC.IS", friday, EARLY), _bar("ABC.IS", friday, LATER, adj=2.5),  # fills Monday, too
        _bar("ABC.IS", tuesday, EARLY), _bar("ABC.IS", tuesday, EARLY), _bar("ABC.IS", tuesday, LATER, volume=7, close=8.0),  # not shown
        _bar("ABC.IS", wednesday, EARLY, open_=None), _bar("ABC.IS", wednesday, LATER, open_=None), _bar("ABC.IS", wednesday, LAST, open_=4.0),
        # the first download of Thursday holds two versions and is passed over
        _bar("ABC.IS", thursday, EARLY), _bar("ABC.IS", thursday, EARLY, adj=7.0), _bar("ABC.IS", thursday, LATER, adj=6.0), _bar("ABC.IS", thursday, LAST, adj=6.0),
        _bar("XYZ.IS", friday, EARLY), _bar("XYZ.IS", friday, LATER, adj=8.0),  # nobody asks for it
    ]
    requests = spark.createDataFrame([(1, "abc", "01.07.2024", "12.07.2024")], "request_id bigint, ticker string, start_date string, end_date string")
    plan = PricePlan(requests, spark.createDataFrame(bars, PRICE_BAR_SCHEMA), spark.createDataFrame([], "holiday_date date"), D(2024, 8, 4))
    found = restated_prices(plan.without_holidays, restated_bars(plan.bars)).collect()
    shown = {(row.RECORD_DATE, row.bar_date, row.FIRST_OPEN, row.PRICE_OPEN, row.FIRST_CLOSE, row.PRICE_CLOSE, row.last_fetched_at) for row in found}
    assert shown == {
        (friday, friday, 1.0, 1.0, 2.0, 2.5, LATER),
        (monday, friday, 1.0, 1.0, 2.0, 2.5, LATER),
        (wednesday, wednesday, None, 4.0, 2.0, 2.0, LAST),
    }
    assert {row.first_fetched_at for row in found} == {EARLY}


def test_risk_figures_of_a_series(spark):
    prices = [100.0, None, 110.0, 99.0, float("nan"), 0.0, 99.0, 120.0, float("inf"), 90.0]
    rows = [(1, "A", "TRY", D(2024, 7, 1) + dt.timedelta(days), price) for days, price in enumerate(prices)]
    rows += [(2, "B", "USD", D(2024, 7, 1), -1.0), (3, "C", "USD", D(2024, 7, 2), 5.0)]
    rows += [(4, "D", None, D(2024, 1, 1) + dt.timedelta(days), 100.0 + days % 7) for days in range(202)]
    found = {row.request_id: row for row in price_risk(spark.createDataFrame(rows, "request_id bigint, ASSET_NAME string, CURRENCY_CODE string, RECORD_DATE date, PRICE_CLOSE double")).collect()}
    held = [price for price in prices if price and price > 0 and math.isfinite(price)]
    gains = [b / a - 1 for a, b in zip(held, held[1:])]
    assert (found[1].n_returns, found[1].first_date, found[1].last_date) == (5, D(2024, 7, 1), D(2024, 7, 10))
    assert found[1].volatility == pytest.approx(statistics.stdev(gains))
    assert (found[1].value_at_risk, found[1].max_drawdown) == (pytest.approx(0.25), pytest.approx(0.25))
    assert tuple(found[2])[3:] == (None, None, 0, None, None, None)
    assert tuple(found[3])[3:] == (D(2024, 7, 2), D(2024, 7, 2), 0, None, None, 0.0)
    # 201 returns: the third smallest, and equal ones count separately
    assert found[4].value_at_risk == pytest.approx(1 - 100 / 106)


def test_listing_days_in_prose(spark):
    texts = {"4 Temmuz 2024": D(2024, 7, 4), " 04 Şubat\n2021 (ilk gün)": D(2021, 2, 4), "31 Şubat 2021": None, "4 temmuz 2024": None, "4 Temmuz 2024'te": None, "Hazırlanıyor...": None, None: None}
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select("text", listing_day(F.col("text")).alias("day")).collect()
    assert {row.text: row.day for row in rows} == texts


def test_offerings_earn_from_their_listing_on(spark):
    def offer(code, price, listed):
        return tuple({"code": code, "offer_price": price, "listing_date": listed}.get(name) for name in REGISTRY_COLUMNS)

    registry = spark.createDataFrame([offer("AAA", 10.0, "2 Temmuz 2024"), offer("BBB", 0.0, "2 Temmuz 2024"), offer("CCC", 5.0, "2 Temmuz 2024"), offer("DDD", 5.0, None)], REGISTRY_SCHEMA)
    bars = [
        _bar("AAA.IS", D(2024, 7, 1), EARLY, close=1.0), _bar("AAA.IS", D(2024, 7, 2), EARLY, close=0.0), _bar("AAA.IS", D(2024, 7, 3), EARLY, close=12.0, adj=6.0),
        _bar("AAA.IS", D(2024, 7, 4), EARLY, close=7.0, adj=9.0), _bar("AAA.IS", D(2024, 7, 5), EARLY), _bar("AAA.IS", D(2024, 7, 5), EARLY, adj=99.0),
        _bar("AAA.IS", D(2024, 8, 1), EARLY), _bar("BBB.IS", D(2024, 7, 2), EARLY),
    ]
    found = {row.code: tuple(row)[4:] for row in ipo_returns(registry, read_price_bars(spark.createDataFrame(bars, PRICE_BAR_SCHEMA)), D(2024, 8, 1)).collect()}
    assert found == {
        "AAA": (D(2024, 7, 3), D(2024, 7, 4), pytest.approx(0.2), pytest.approx(0.8)),
        "BBB": (D(2024, 7, 2), D(2024, 7, 2), None, None),
        "CCC": (None, None, None, None),
    }
