"""Plan checks: what the optimizer is asked to run."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from marketlake import queries as q
from marketlake.plans.ipos import IpoPlan
from marketlake.plans.prices import PricePlan
from marketlake.sources.tables import load_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_job_stays_in_the_jvm(spark, sf001):
    plan = _plan(q.eod_projection(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_unused_columns_are_pruned_at_the_scan(spark, sf001):
    plan = _plan(q.eod_projection(spark, sf001))
    assert "ReadSchema: struct<holiday_date:date>" in plan
    feed_plan = _plan(q.filter_new_issues(spark, sf001))
    assert "publishDate" not in feed_plan.split("ReadSchema:")[1].split("\n")[0]


BOND_QUERIES = ("bond_coupons", "union_bond_rows", "single_coupon_rows", "scheduled_coupon_rows", "fallback_coupon_rates", "first_annual_rate", "coupon_calendar", "debt_outstanding", "security_master")


@pytest.mark.parametrize("name", BOND_QUERIES)
def test_bond_jobs_read_each_page_kind_once_and_have_no_cross_join(spark, sf001, name):
    rows = getattr(q, name)(spark, sf001)
    rows.collect()
    final = _plan(rows).split("== Initial Plan ==")[0]
    assert final.count("MapInPandas") == 2  # notices and searches
    assert "CartesianProduct" not in final and "BroadcastNestedLoopJoin" not in final


def test_registry_job_has_no_cross_join(spark, sf001):
    plan = _plan(q.refresh_listing_dates(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_price_job_cuts_the_landed_bars_before_their_one_shuffle(spark, sf001):
    rows = q.eod_projection(spark, sf001)
    rows.collect()
    final = _plan(rows).split("== Initial Plan ==")[0]
    bar_exchanges = re.findall(r"Exchange hashpartitioning\(symbol#\d+, bar_date#\d+", final)
    assert len(bar_exchanges) == 1
    # The tree lists inputs below what reads them.
    assert "LeftSemi" in final[final.index(bar_exchanges[0]) :]
    assert final.count("price_bars.parquet") == 2


def test_bond_job_deduplicates_the_feed_once(spark, sf001):
    plan = _plan(q.security_master(spark, sf001))
    feed_limits = re.findall(r"WindowGroupLimit \[disclosure_index#\d+L?\], \[landed_at#\d+ DESC[^\n]*Partial", plan)
    assert len(feed_limits) == 1


def test_materialized_price_plan_reads_the_bars_once_for_both_outputs(spark, sf001):
    plan = PricePlan(
        load_table(spark, sf001, "price_requests"),
        load_table(spark, sf001, "price_bars"),
        load_table(spark, sf001, "holidays"),
        dt.date(2026, 1, 1),
        materialize=True,
    )
    assert "price_bars.parquet" not in _plan(plan.eod)
    assert "price_bars.parquet" not in _plan(plan.rejects)


def test_materialized_registry_plan_parses_each_page_once(spark, sf001):
    plan = IpoPlan(load_table(spark, sf001, "page_snapshots"), load_table(spark, sf001, "ipo_store"), materialize=True)
    assert "MapInPandas" not in _plan(plan.registry)
    assert "MapInPandas" not in _plan(plan.rejects)
