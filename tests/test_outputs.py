"""Sinks, the registry store and the registry stream."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.operators.ipos import REGISTRY_COLUMNS
from marketlake.plans.ipos import IpoPlan
from marketlake.queries import ipo_registry_stream as ipo_registry_stream_job
from marketlake.sources.registry import REGISTRY_SCHEMA, read_ipo_registry, read_registry_store, store_versions, write_ipo_registry
from marketlake.sources.tables import load_table
from marketlake.streaming.registry_stream import ipo_registry_stream
from tests.compare import assert_same_rows, spark_rows

T0 = dt.datetime(2024, 8, 1)


def _fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_registry_round_trip_keeps_awkward_values(spark):
    entries = [
        # made-up registry entries for the test: a newline inside a value, Turkish letters,
        # no first-trading date, a bare NaN price and a label without a column of its own
        '{"ABCDE": [{"Halka Arz Tarihi": "3 Mart 2021\\n(tek gün)", "Halka Arz Fiyatı/Aralığı": 8.25, '
        '"Pay": 1234567, "Bist Kodu": "ABCDE", "İhraççı": "Örnek Çiçekçilik", "Ek Pay": "Yok"}, "https://ipo.example/a/"]}',
        '{"FGHIJ": [{"Halka Arz Fiyatı/Aralığı": NaN, "Pay": 1.0E7, "Bist İlk İşlem Tarihi": "Hazırlanıyor...", '
        '"Pazar": "Ana \\"Pazar\\""}, "https://ipo.example/f/"]}',
    ]
    rows = read_ipo_registry(spark.createDataFrame([(e,) for e in entries], "entry_json string"))
    got = {r.code: r for r in rows.collect()}
    assert got["ABCDE"].offer_dates == "3 Mart 2021\n(tek gün)"
    assert got["ABCDE"].issuer == "Örnek Çiçekçilik" and got["ABCDE"].listing_date is None
    assert got["ABCDE"].extra == {"Ek Pay": "Yok"} and got["ABCDE"].shares == 1234567
    assert got["FGHIJ"].offer_price is None and got["FGHIJ"].shares == 10_000_000 and got["FGHIJ"].market == 'Ana "Pazar"'
    store = os.path.join(_fresh_dir(), "store")
    assert write_ipo_registry(rows, store) == 1
    assert write_ipo_registry(rows, store) == 2
    assert store_versions(spark, store) == [1, 2]
    assert_same_rows(spark_rows(read_registry_store(spark, store)), spark_rows(rows))
    text = spark.read.text(f"{store}/version=1").collect()[0].value
    assert "İhraççı" in text or "Bist İlk" in text


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"]), min_size=1), min_size=1, max_size=20))
def test_registry_keeps_any_text(spark, texts):
    # made-up registry rows: whatever text stands in a value comes back
    rows = [(f"C{n}", None, 1.5, None, 7, text + "\u2028\u0085", None, text, {text: text}, "u") for n, text in enumerate(texts)]
    store = os.path.join(_fresh_dir(), "store")
    write_ipo_registry(spark.createDataFrame(rows, REGISTRY_SCHEMA), store)
    found = {row.code: row for row in read_registry_store(spark, store).collect()}
    assert [tuple(found[row[0]]) for row in rows] == rows


def test_stream_reads_a_table_of_part_files(spark, sf001):
    pages = load_table(spark, sf001, "page_snapshots")
    folder = _fresh_dir()
    pages.repartition(3).write.parquet(f"{folder}/page_snapshots.parquet")
    load_table(spark, sf001, "ipo_store").write.parquet(f"{folder}/ipo_store.parquet")
    streamed = ipo_registry_stream_job(spark, folder)
    assert streamed.count() > 0
    assert_same_rows(spark_rows(streamed), spark_rows(ipo_registry_stream_job(spark, sf001)))


def _land(landing: str, name: str, pages: pd.DataFrame) -> None:
    pages.astype({"status": "Int32"}).to_parquet(os.path.join(landing, name), index=False)


@pytest.mark.parametrize("folder", ["sf001"])
def test_stream_equals_batch_and_restart_changes_nothing(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    pages = pd.read_parquet(os.path.join(tables_dir, "page_snapshots.parquet"))
    work = _fresh_dir()
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    store, checkpoint = os.path.join(work, "store"), os.path.join(work, "checkpoint")
    initial = load_table(spark, tables_dir, "ipo_store")
    # company pages land first, the listing page later
    _land(landing, "a.parquet", pages[pages.kind != "ipo_list"])
    ipo_registry_stream(spark, landing, store, checkpoint, initial).awaitTermination()
    _land(landing, "b.parquet", pages[pages.kind == "ipo_list"])
    ipo_registry_stream(spark, landing, store, checkpoint, initial).awaitTermination()
    streamed = spark_rows(read_registry_store(spark, store))
    batch = IpoPlan(load_table(spark, tables_dir, "page_snapshots"), initial).registry.select(*REGISTRY_COLUMNS)
    assert_same_rows(streamed, spark_rows(batch))
    versions = store_versions(spark, store)
    ipo_registry_stream(spark, landing, store, checkpoint, initial).awaitTermination()
    assert store_versions(spark, store) == versions
    assert_same_rows(spark_rows(read_registry_store(spark, store)), streamed)
    # replaying the last batch (as after a failure before its commit) gives the same rows
    last = max(int(n) for n in os.listdir(os.path.join(checkpoint, "commits")) if n.isdigit())
    os.remove(os.path.join(checkpoint, "commits", str(last)))
    crc = os.path.join(checkpoint, "commits", f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    ipo_registry_stream(spark, landing, store, checkpoint, initial).awaitTermination()
    assert len(store_versions(spark, store)) == len(versions) + 1
    assert_same_rows(spark_rows(read_registry_store(spark, store)), streamed)


def test_stream_parses_only_the_pages_of_its_batch(spark, sf001):
    pages = pd.read_parquet(os.path.join(sf001, "page_snapshots.parquet"))
    pages = pages[pages.kind.isin(["ipo_list", "ipo_detail"])]
    work = _fresh_dir()
    landing, store, parsed = (os.path.join(work, name) for name in ("landing", "store", "parsed"))
    os.makedirs(landing)
    seen = 0
    for number, kind in enumerate(["ipo_detail", "ipo_list"]):
        landed = pages[pages.kind == kind]
        _land(landing, f"{number}.parquet", landed)
        ipo_registry_stream(spark, landing, store, os.path.join(work, "checkpoint"), load_table(spark, sf001, "ipo_store"), parsed_path=parsed).awaitTermination()
        seen += landed.url.nunique()
        assert spark.read.parquet(parsed).count() == seen
    batch = IpoPlan(load_table(spark, sf001, "page_snapshots"), load_table(spark, sf001, "ipo_store")).registry.select(*REGISTRY_COLUMNS)
    assert_same_rows(spark_rows(read_registry_store(spark, store)), spark_rows(batch))


def test_merge_and_refresh_are_idempotent(spark, sf001):
    pages = load_table(spark, sf001, "page_snapshots")
    once = IpoPlan(pages, load_table(spark, sf001, "ipo_store")).registry
    store = os.path.join(_fresh_dir(), "store")
    write_ipo_registry(once, store)
    entries = spark.read.text(f"{store}/version=1").withColumnRenamed("value", "entry_json")
    twice = IpoPlan(pages, entries).registry
    assert_same_rows(spark_rows(twice), spark_rows(once))


def test_json_entries_are_valid_json(spark, sf001):
    store = os.path.join(_fresh_dir(), "store")
    write_ipo_registry(IpoPlan(load_table(spark, sf001, "page_snapshots"), load_table(spark, sf001, "ipo_store")).registry, store)
    for line in spark.read.text(f"{store}/version=1").collect():
        (code, (attrs, url)), = json.loads(line.value).items()
        assert isinstance(attrs, dict) and isinstance(url, str) and code


def test_uncommitted_version_is_ignored_and_replaced(spark):
    rows = read_ipo_registry(
        spark.createDataFrame([('{"ABCDE": [{"Bist Kodu": "ABCDE"}, "https://ipo.example/a/"]}',)], "entry_json string")
    )
    store = os.path.join(_fresh_dir(), "store")
    write_ipo_registry(rows, store)
    # a half-written version: data without its commit marker
    os.makedirs(os.path.join(store, "version=2"))
    with open(os.path.join(store, "version=2", "part-00000.txt"), "w") as f:
        f.write('{"ZZZZZ": [{}, "https://ipo.example/z/"]}\n')
    assert store_versions(spark, store) == [1]
    assert [r.code for r in read_registry_store(spark, store).collect()] == ["ABCDE"]
    assert write_ipo_registry(rows, store) == 3
    assert store_versions(spark, store) == [1, 3]
    assert os.path.exists(os.path.join(store, "version=2", "part-00000.txt"))
