"""The Spark registry job against an entry-by-entry Python version."""

from __future__ import annotations

import pytest

from marketlake import queries as q
from marketlake.operators.ipos import REGISTRY_COLUMNS
from tests import brute_ipos
from tests.compare import _norm, assert_same_rows, spark_rows


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def case(request, spark):
    tables_dir = request.getfixturevalue(request.param)
    return tables_dir, brute_ipos.run(tables_dir)


def _rows(dicts):
    return [tuple(_norm(d[c]) for c in REGISTRY_COLUMNS) for d in dicts]


def test_read_registry(spark, case):
    tables_dir, expected = case
    assert_same_rows(spark_rows(q.read_ipo_registry(spark, tables_dir)), _rows(expected["stored"]))


def test_records(spark, case):
    tables_dir, expected = case
    assert_same_rows(spark_rows(q.ipo_records(spark, tables_dir)), _rows(expected["records"]))


def test_rejects(spark, case):
    tables_dir, expected = case
    assert_same_rows(spark_rows(q.ipo_rejects(spark, tables_dir)), expected["rejects"])


def test_listing_refresh(spark, case):
    tables_dir, expected = case
    assert_same_rows(spark_rows(q.ipo_listing_refresh(spark, tables_dir)), _rows(expected["refreshed_store"]))


def test_store_round_trip(spark, case):
    tables_dir, _ = case
    assert_same_rows(spark_rows(q.write_ipo_registry(spark, tables_dir)), spark_rows(q.read_ipo_registry(spark, tables_dir)))
