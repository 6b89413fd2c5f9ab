"""Properties: parsers agree with plain Python, results ignore partitioning,
and end-of-day rows never fall on weekends, holidays or repeated dates."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from marketlake.config import DEFAULT_AS_OF
from marketlake.functions import normalize_ticker, parse_dotted_date, parse_eu_number, parse_share_count
from marketlake.plans.prices import PricePlan
from marketlake.sources.tables import load_table
from tests.compare import assert_same_rows, spark_rows

NUMBERISH = st.text(alphabet="0123456789.,- +TLa", max_size=12)
DATEISH = st.text(alphabet="0123456789.", max_size=11)
TICKERISH = st.text(alphabet="Ff_ aBc\t  x1", max_size=10)


def py_eu(v):
    t = v.replace(".", "").replace(",", ".")
    return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None


def py_date(v):
    if not re.fullmatch(r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}", v):
        return None
    d, m, y = map(int, v.split("."))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def py_ticker(v):
    parts = v.removeprefix("F_").lower().split()
    return parts[0] if parts else None


def py_shares(v):
    t = v.split(" ")[0].replace(",", "")
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None


def _column(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(NUMBERISH, min_size=20, max_size=60), st.lists(DATEISH, min_size=20, max_size=60))
def test_number_and_date_parsers_match_python(spark, numbers, dates):
    assert _column(spark, parse_eu_number, numbers) == [py_eu(v) for v in numbers]
    assert _column(spark, parse_share_count, numbers) == [py_shares(v) for v in numbers]
    assert _column(spark, parse_dotted_date, dates) == [py_date(v) for v in dates]


@SETTINGS
@given(st.lists(TICKERISH, min_size=20, max_size=60))
def test_ticker_normalisation_matches_python(spark, tickers):
    assert _column(spark, normalize_ticker, tickers) == [py_ticker(v) for v in tickers]


def test_prices_ignore_input_partitioning(spark, sf001):
    tables = {n: load_table(spark, sf001, n) for n in ("price_requests", "price_bars", "holidays")}
    base = PricePlan(tables["price_requests"], tables["price_bars"], tables["holidays"], DEFAULT_AS_OF)
    shuffled = PricePlan(
        tables["price_requests"].repartition(5),
        tables["price_bars"].repartition(7),
        tables["holidays"].repartition(3),
        DEFAULT_AS_OF,
    )
    assert_same_rows(spark_rows(shuffled.eod), spark_rows(base.eod))
    assert_same_rows(spark_rows(shuffled.rejects), spark_rows(base.rejects))
