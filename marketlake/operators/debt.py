"""Reports over the security master: payments due, debt outstanding and yields at issue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.bonds import SECURITY_COLUMNS, security_master, union_bond_rows

# Decimals of a yield in percent, and halvings of the range in which it is looked for.
YIELD_DECIMALS = 6
_HALVINGS = 80


def year_fraction(start: Column, end: Column, basis: Column) -> Column:
    """Years between two dates under ACTL365, EU30360 or US30360.

    The 30/360 rules count 30 days a month: a start day of 31 is 30, and so is an
    end day of 31, in the US rule only after a start day of 30 or 31.
    """
    first, last = F.day(start), F.day(end)
    capped = F.when((last == 31) & ((basis == "EU30360") | (first >= 30)), F.lit(30)).otherwise(last)
    days = 360 * (F.year(end) - F.year(start)) + 30 * (F.month(end) - F.month(start)) + capped - F.least(first, F.lit(30))
    return F.when(basis == "ACTL365", F.date_diff(end, start) / 365).otherwise(days / 360)


def _paid_rate() -> Column:
    """Percent of the nominal that a coupon row pays: the single-coupon layout gives the annual rate."""
    years = year_fraction(F.col("issue_date"), F.col("COUPON_DATE"), F.col("basis"))
    return F.when(F.col("layout") == "simple", F.col("COUPON_RATE") * years).otherwise(F.col("COUPON_RATE"))


_PAYMENT_TERMS = ("layout", "issue_date", "basis")


def coupon_calendar(accepted: DataFrame, as_of: dt.date) -> DataFrame:
    """Coupon payments on or after ``as_of``, with the amount due in the security's currency.

    ``accepted`` holds the evaluated rows of accepted notices, so amounts and
    rates come from one reading and need no join. The amount is NULL if a value
    that it needs is.
    """
    coupons = union_bond_rows(accepted, keep=(*_PAYMENT_TERMS, "issuer", "currency", "issued_amount"))
    return coupons.filter(F.col("COUPON_DATE") >= F.lit(as_of)).select(
        F.lit(as_of).alias("run_date"),
        "disclosure_index",
        "ISIN_CODE",
        F.col("issuer").alias("ISSUER_CODE"),
        F.col("currency").alias("CURRENCY"),
        "COUPON_DATE",
        "COUPON_RATE",
        (F.col("issued_amount") * _paid_rate() / 100).alias("COUPON_AMOUNT"),
    )


def debt_outstanding(securities: DataFrame, as_of: dt.date) -> DataFrame:
    """Issued and not yet matured debt by issuer, currency and maturity year.

    Securities that agree in all but their disclosure are one issue announced
    again; other rows of an ISIN are further sales. Absent dates exclude nothing,
    and absent issuers, currencies and years are groups of their own.
    """
    open_ = securities.filter(
        F.coalesce(F.col("ISSUE_DATE") <= F.lit(as_of), F.lit(True)) & F.coalesce(F.col("MATURITY_DATE") > F.lit(as_of), F.lit(True))
    )
    issues = open_.select([name for name in SECURITY_COLUMNS if name != "disclosure_index"]).distinct()
    return issues.groupBy("ISSUER_CODE", "CURRENCY", F.year("MATURITY_DATE").alias("maturity_year")).agg(
        F.count_distinct("ISIN_CODE").alias("isins"),
        F.count("*").alias("issues"),
        F.sum("totalIssuedAmount").alias("outstanding"),
        F.count_if(F.col("totalIssuedAmount").isNull()).alias("unknown_amounts"),
    )


def yield_to_maturity(price: Column, flows: Column) -> Column:
    """The yearly yield, in percent, at which discounted payments are worth ``price``.

    ``flows`` is an array of struct(years, payment) in order of time, with one
    payment above 0 at least and none below. Their worth falls as the yield
    grows, so the range of the yield's logarithm is halved until it is exhausted.
    It starts between the yield of the largest payment alone and that of all
    payments at once, first or last.
    """
    total = F.aggregate(flows, F.lit(0.0), lambda held, flow: held + flow["payment"])
    first, last = F.element_at(flows, 1), F.element_at(flows, -1)
    largest = F.array_max(F.transform(flows, lambda flow: F.struct(flow["payment"], flow["years"])))
    log_ratio = F.log(total / price)
    low = F.log(largest["payment"] / price) / largest["years"]
    high = log_ratio / F.when(log_ratio >= 0, first["years"]).otherwise(last["years"])

    def halved(held: Column, _: Column) -> Column:
        middle = (held["low"] + held["high"]) / 2
        worth = F.aggregate(flows, F.lit(0.0), lambda sum_, flow: sum_ + flow["payment"] * F.exp(-middle * flow["years"]))
        return F.struct(F.when(worth > price, middle).otherwise(held["low"]).alias("low"), F.when(worth > price, held["high"]).otherwise(middle).alias("high"))

    found = F.aggregate(F.sequence(F.lit(1), F.lit(_HALVINGS)), F.struct(low.alias("low"), high.alias("high")), halved, lambda held: (held["low"] + held["high"]) / 2)
    return F.round(100 * F.expm1(found), YIELD_DECIMALS)


def issue_yields(accepted: DataFrame) -> DataFrame:
    """Each accepted notice with ISSUE_YIELD, its yield to maturity at the issue price, in percent.

    A notice pays its coupons, and 100 at maturity; what is paid up to the issue
    date does not count. The yield is NULL without a positive price, without
    maturity after issue, with an absent payment date, or with a coupon that is
    absent or negative. The payments of one notice come from its own page.
    """
    since_issue = lambda date: F.date_diff(date, "issue_date")
    coupons = union_bond_rows(accepted, keep=_PAYMENT_TERMS)
    late = since_issue("COUPON_DATE") > 0
    payment = F.struct((since_issue("COUPON_DATE") / 365).alias("years"), _paid_rate().alias("payment"))
    unusable = F.col("COUPON_DATE").isNull() | late & ~F.coalesce(F.col("COUPON_RATE") >= 0, F.lit(False))
    flows = coupons.groupBy("disclosure_index").agg(F.collect_list(F.when(late, payment)).alias("coupons"), F.bool_or(unusable).alias("unusable"))
    joined = security_master(accepted.filter("_notice")).join(flows, "disclosure_index", "left")
    term = F.date_diff("MATURITY_DATE", "ISSUE_DATE")
    redemption = F.struct((term / 365).alias("years"), F.lit(100.0).alias("payment"))
    every = F.array_sort(F.array_append(F.coalesce("coupons", F.array().cast("array<struct<years:double,payment:double>>")), redemption))
    priced = (F.col("ISSUE_PRICE") > 0) & (term > 0) & ~F.coalesce("unusable", F.lit(False))
    return joined.select(
        "disclosure_index", "ISIN_CODE", "ISSUER_CODE", "CURRENCY", "INSTRUMENT_TYPE", "ISSUE_DATE", "MATURITY_DATE", "ISSUE_PRICE",
        F.when(priced, yield_to_maturity(F.col("ISSUE_PRICE"), every)).alias("ISSUE_YIELD"),
    )
