"""The Spark bond job against a record-by-record Python version."""

from __future__ import annotations

import pytest

from marketlake import queries as q
from marketlake.config import DEFAULT_AS_OF
from marketlake.operators import bonds as ops
from tests import brute_bonds
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def case(request, spark):
    tables_dir = request.getfixturevalue(request.param)
    return tables_dir, brute_bonds.run(tables_dir, DEFAULT_AS_OF)


def _norm(rows):
    from tests.compare import _norm as n

    return [tuple(n(x) for x in r) for r in rows]


def test_coupons(spark, case):
    tables_dir, (_, coupons, _) = case
    assert_same_rows(spark_rows(q.bond_coupons(spark, tables_dir)), _norm(coupons))


def test_rejects(spark, case):
    tables_dir, (_, _, rejects) = case
    assert_same_rows(spark_rows(q.bond_rejects(spark, tables_dir)), _norm(rejects))


def test_grouped_pivot_equals_window_pivot(spark, case):
    tables_dir, _ = case
    fields = q.extract_notice_fields(spark, tables_dir)
    assert_same_rows(spark_rows(ops.pivot_notice_fields(fields)), spark_rows(q.pivot_notice_fields(spark, tables_dir)))
