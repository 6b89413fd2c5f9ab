"""Payment calendar, debt outstanding and yields, on notices and securities made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.operators import bonds as bond_ops
from marketlake.operators.debt import coupon_calendar, debt_outstanding, issue_yields, year_fraction
from tests.test_bond_rules import CASH, base_terms, notice_html, run

D = dt.date
SECURITY_TYPES = ("bigint", "string", "string", "date", "string", "int", "double", "double", "string", "int", "date", "string", "double", "double", "string", "string")
SECURITY_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in zip(bond_ops.SECURITY_COLUMNS, SECURITY_TYPES))


@pytest.mark.parametrize(
    "basis, start, end, days",
    [
        ("ACTL365", D(2024, 1, 1), D(2025, 1, 1), 366 * 360 / 365),
        ("EU30360", D(2024, 1, 31), D(2024, 2, 29), 29),
        ("US30360", D(2024, 1, 31), D(2024, 3, 31), 60),
        ("EU30360", D(2024, 1, 15), D(2024, 3, 31), 75),
        ("US30360", D(2024, 1, 15), D(2024, 3, 31), 76),
        ("US30360", D(2024, 1, 30), D(2024, 3, 31), 60),
        ("US30360", D(2024, 2, 29), D(2024, 3, 31), 32),
        ("EU30360", D(2023, 12, 30), D(2024, 1, 1), 1),
    ],
)
def test_year_fractions_at_month_ends(spark, basis, start, end, days):
    row = spark.range(1).select(year_fraction(F.lit(start), F.lit(end), F.lit(basis)).alias("years")).first()
    assert row.years == pytest.approx(days / 360, abs=1e-12)


def test_coupons_due_have_their_amounts(spark):
    plan = run(
        spark,
        {
            # 1,000,000.50 at 40.5 % a year, from 5 July 2024 to 5 July 2025
            1: notice_html(base_terms()),
            # 12.25 % for each period, of which the first is paid before the run date
            2: notice_html(base_terms(frequency="3 Ayda Bir"), CASH),
            3: notice_html(base_terms(nominal=None)),
            4: notice_html(base_terms(maturity="01.07.2024")),
        },
    )
    due = {(row.disclosure_index, row.COUPON_DATE): row.COUPON_AMOUNT for row in coupon_calendar(plan.accepted, D(2025, 1, 4)).collect()}
    assert due == {
        (1, D(2025, 7, 5)): pytest.approx(1000000.5 * 40.5 / 100),
        (2, D(2025, 1, 4)): pytest.approx(1000000.5 * 12.25 / 100),
        (3, D(2025, 7, 5)): None,
    }


def _security(index, isin="TR1", maturity=D(2027, 5, 1), currency="TRY", issuer="ACME", issued=D(2024, 1, 1), amount=100.0):
    return (index, isin, "CORP_FIXED_COUPON", maturity, currency, 1, 5.0, 0.0, issuer, 0, issued, "ACTL365", 100.0, amount, None, None)


def test_issues_announced_again_count_once_and_further_sales_all_count(spark):
    rows = [
        _security(1), _security(2),  # announced twice
        _security(3, amount=50.0), _security(4, amount=None), _security(5, amount=None), _security(6, isin=None),
        _security(7, maturity=D(2026, 1, 1)), _security(8, issued=D(2026, 1, 2)), _security(9, issued=D(2026, 1, 1), isin="TR9"),
        _security(10, maturity=None, currency=None, issuer=None, amount=None), _security(11, issuer="", issued=None),
    ]
    found = debt_outstanding(spark.createDataFrame(rows, SECURITY_SCHEMA), D(2026, 1, 1)).collect()
    assert {tuple(row) for row in found} == {
        ("ACME", "TRY", 2027, 2, 5, 350.0, 1),
        (None, None, None, 1, 1, None, 1),
        ("", "TRY", 2027, 1, 1, 100.0, 0),
    }


def test_yields_discount_all_payments_to_the_price(spark):
    no_coupon = dict(coupon_count="0", sale_date="01.07.2024", maturity="01.07.2025", annual_rate="0")
    plan = run(
        spark,
        {
            1: notice_html(base_terms(**no_coupon, issue_price="0,8")),  # 80 grows to 100 in 365 days
            2: notice_html(base_terms(**no_coupon, issue_price="1,25")),
            3: notice_html(base_terms(sale_date="01.07.2024", maturity="01.07.2025", annual_rate="40,50")),
            4: notice_html(base_terms(frequency="3 Ayda Bir", sale_date="04.07.2024", maturity="04.01.2025"), CASH),
            5: notice_html(base_terms(maturity="05.07.2024")),
            6: notice_html(base_terms(issue_price="0")),
            7: notice_html(base_terms(annual_rate="-1")),
            8: notice_html(base_terms(maturity=None)),
        },
    )
    found = {row.disclosure_index: row.ISSUE_YIELD for row in issue_yields(plan.accepted).collect()}
    assert {index: found[index] for index in (1, 2, 3, 5, 6, 7, 8)} == {1: 25.0, 2: -20.0, 3: 40.5, 5: None, 6: None, 7: None, 8: None}
    growth = 1 + found[4] / 100
    assert 12.25 / growth ** (92 / 365) + 112.25 / growth ** (184 / 365) == pytest.approx(100, abs=1e-6)
