"""Readers of landed files in their other formats."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from marketlake.sources.feed import read_disclosure_feed, read_feed_json
from marketlake.sources.prices import load_price_bars, read_holiday_csv
from marketlake.sources.tables import load_table
from tests.compare import assert_same_rows, spark_rows


def test_feed_json_arrays(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # made-up feed responses for the test
    records = [
        {"basic": {"disclosureIndex": 7, "title": "Başlık", "summary": None, "stockCodes": " ABC ,ABCX"}, "detail": {"x": 1}},
        {"basic": {"disclosureIndex": 8, "title": "T", "summary": "İhraç", "stockCodes": None}},
    ]
    with open(os.path.join(folder, "feed.json"), "w", encoding="utf-8") as f:
        json.dump(records, f, ensure_ascii=False)
    landed = dt.datetime(2024, 7, 1, 12, 0)
    rows = read_disclosure_feed(read_feed_json(spark, folder, landed)).orderBy("disclosure_index").collect()
    assert [(r.disclosure_index, r.title, r.summary, r.stock_codes, r.landed_at) for r in rows] == [
        (7, "Başlık", None, " ABC ,ABCX", landed),
        (8, "T", "İhraç", None, landed),
    ]


def test_price_bars_from_csv_equal_parquet(spark, sf001):
    bars = load_table(spark, sf001, "price_bars")
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "bars")
    bars.write.option("header", True).csv(folder)
    assert_same_rows(spark_rows(load_price_bars(spark, folder, "csv")), spark_rows(bars))


def test_holiday_csv_header(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(folder, "holidays.csv"), "w") as f:
        f.write("# holiday_date\n2024-01-01\n2024-04-23\n2024-01-01\n")
    got = sorted(r.holiday_date for r in read_holiday_csv(spark, folder).distinct().collect())
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 4, 23)]
