"""Hand-written cases for the column functions."""

from __future__ import annotations

import datetime as dt
import sys
import unicodedata


from marketlake.functions import (
    fold_text,
    normalize_ticker,
    parse_dotted_date,
    parse_eu_number,
    parse_offer_price,
    parse_share_count,
    rate_from_title,
    strip,
)


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_fold_text_turkish(spark):
    assert _apply(spark, fold_text, ["İhracı Tamamlanması İTFA", "SATIŞIN TAMAMLANMASI", None]) == [
        "ihrac tamamlanmas itfa",
        "satisin tamamlanmasi",
        None,
    ]


def test_fold_text_matches_python_on_every_code_point(spark):
    chars = [chr(cp) for cp in range(0x20, sys.maxunicode + 1) if not 0xD800 <= cp <= 0xDFFF]
    chunks = ["".join(chars[i : i + 4000]) for i in range(0, len(chars), 4000)]
    expected = [unicodedata.normalize("NFKD", c).encode("ascii", "ignore").decode("ascii").lower() for c in chunks]
    assert _apply(spark, fold_text, chunks) == expected


def test_parse_eu_number(spark):
    got = _apply(spark, parse_eu_number, ["30.416.600", "30.416.600,99", "1.5", "-", "", "30,00 TL", " 12", "+3", None])
    assert got == [30416600.0, 30416600.99, 15.0, None, None, None, None, 3.0, None]


def test_parse_offer_price_and_share_count(spark):
    assert _apply(spark, parse_offer_price, ["30,00 TL", "20,00 - 22,00 TL", "20,00-22,00 TL", None]) == [
        30.0,
        20.0,
        None,
        None,
    ]
    assert _apply(spark, parse_share_count, ["35,000,000 Lot", "35.000.000 Lot", "12", None]) == [
        35000000,
        None,
        12,
        None,
    ]


def test_parse_dotted_date(spark):
    got = _apply(spark, parse_dotted_date, ["05.07.2024", "5.7.2024", "31.02.2024", "2024-07-05", "123.1.2024", "", None])
    assert got == [dt.date(2024, 7, 5), dt.date(2024, 7, 5), None, None, None, None, None]


def test_normalize_ticker(spark):
    got = _apply(spark, normalize_ticker, ["F_RTYU24", "AAPL_US Equity", "f_abc", "F_", " ABCDE", "F_ Equity", "", None])
    assert got == ["rtyu24", "aapl_us", "f_abc", None, "abcde", "equity", None, None]


def test_rate_from_title(spark):
    assert _apply(spark, rate_from_title, ["Acme, 7.5% 2029", "XS123 Acme 7.5%", "Acme", None]) == [7.5, 123.0, None, None]


def test_strip_unicode_space(spark):
    assert _apply(spark, strip, ["  x y\n", "\t", None]) == ["x y", "", None]
