"""Rules that turn parsed debt-issue notices into securities and coupons.

Each notice page has been parsed into label/value rows and, for the schedule
layout, cash-flow rows. The rules below are Spark expressions over those
rows: a pivot of ten labels, the frequency, coupon and classification rules
per layout, the coupon rows, and the reject reason of every notice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.config import DEFAULT_NOTICE_BASE, SCHEDULE_TABLE_COUNT
from marketlake.functions.dates import DOTTED_DATE, parse_dotted_date, present
from marketlake.functions.numbers import PLAIN_INTEGER, parse_eu_number, rate_from_title
from marketlake.functions.text import fold_text, fold_text_sql, sql_name, sql_string, strip
from marketlake.operators.page_parsing import ANNUAL_RATE_HEADER, PAYMENT_DATE_HEADER, PERIODIC_RATE_HEADER

# Title of the interest-bearing debt-instrument notice.
TITLE_DEBT = "Pay Dışında Sermaye Piyasası Aracı İşlemlerine İlişkin Bildirim (Faiz İçeren)"

# Title of the interest-free one (sukuk).
TITLE_SUKUK = "Pay Dışında Sermaye Piyasası Aracı İşlemlerine İlişkin Bildirim (Faizsiz)"

# Term columns and the notice label each is read from.
NOTICE_LABELS = (
    ("isin", "ISIN Kodu"),
    ("maturity", "Vade Tarihi"),
    ("currency", "Döviz Cinsi"),
    ("issue_price", "İhraç Fiyatı"),
    ("annual_rate", "Faiz Oranı - Yıllık Basit (%)"),
    ("nominal", "Satışı Gerçekleştirilen Nominal Tutar"),
    ("sale_date", "Satışın Tamamlanma Tarihi"),
    ("coupon_count", "Kupon Sayısı"),
    ("spread", "Ek Getiri (%)"),
    ("frequency", "Kupon Ödeme Sıklığı"),
)
TERM_COLUMNS = tuple(c for c, _ in NOTICE_LABELS)

# Schedule-layout frequency words (lower-cased) and payments per year.
SCHEDULE_FREQUENCIES = (
    ("tek kupon", 1),
    ("yıllık", 1),
    ("6 ayda bir", 2),
    ("3 ayda bir", 4),
    ("aylık", 12),
)

# Reject reasons of the bond job, in the order they are reported.
BOND_REASONS = (
    "PAGE_UNAVAILABLE",
    "MISSING_VALUE_CELL",
    "BAD_FREQUENCY",
    "BAD_COUPON_COUNT",
    "BAD_SCHEDULE",
    "ZERO_FREQUENCY",
    "BAD_DATE",
    "BAD_ISSUE_PRICE",
)

SECURITY_COLUMNS = (
    "disclosure_index",
    "ISIN_CODE",
    "INSTRUMENT_TYPE",
    "MATURITY_DATE",
    "CURRENCY",
    "FREQUENCY",
    "COUPON",
    "SPREAD",
    "ISSUER_CODE",
    "ISSUE_INDEX",
    "ISSUE_DATE",
    "DAY_YEAR_BASIS",
    "ISSUE_PRICE",
    "totalIssuedAmount",
    "securityType",
    "fundUser",
)
COUPON_COLUMNS = ("disclosure_index", "ISIN_CODE", "COUPON_DATE", "COUPON_RATE")


# ------------------------------------------------------------ selection


def filter_debt_disclosures(disclosures: DataFrame, is_sukuk: bool = False) -> DataFrame:
    """Disclosures titled exactly as notices of interest-bearing debt, or of interest-free debt (sukuk)."""
    return disclosures.filter(F.col("title") == (TITLE_SUKUK if is_sukuk else TITLE_DEBT))


def fold_disclosure_text(disclosures: DataFrame) -> DataFrame:
    """Folded (NFKD, ASCII-only, lower-case) title and summary."""
    return disclosures.select(
        "disclosure_index",
        fold_text("title").alias("folded_title"),
        fold_text("summary").alias("folded_summary"),
    )


def announces_issue(summary: str) -> Column:
    """The folded summary names an issue or its completion, not a redemption."""
    folded = fold_text_sql(sql_name(summary))
    return F.expr(
        f"(contains({folded}, 'ihrac') OR contains({folded}, 'tamamlanmasi')) AND NOT contains({folded}, 'itfa')"
    )


def filter_new_issues(debt: DataFrame, issue_only: bool = True) -> DataFrame:
    """Debt notices announcing an issue; every notice when ``issue_only`` is false."""
    if not issue_only:
        return debt
    return debt.filter(announces_issue("summary"))


def notice_requests(
    selected: DataFrame, notice_base: str = DEFAULT_NOTICE_BASE, is_sukuk: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Page URL, sukuk flag and issuer (first stock code, stripped); ``keep`` names columns that are carried along."""
    return selected.select(
        "disclosure_index",
        F.concat(F.lit(notice_base), F.col("disclosure_index").cast("string")).alias("url"),
        F.lit(is_sukuk).alias("is_sukuk"),
        strip(F.split_part(F.col("stock_codes"), F.lit(","), F.lit(1))).alias("issuer"),
        *keep,
    )


def attach_notice_pages(requests: DataFrame, latest_pages: DataFrame) -> DataFrame:
    """Each requested notice with the body of its latest usable snapshot."""
    usable = latest_pages.filter("usable").select("url", "html")
    return requests.join(usable, "url").select("disclosure_index", "url", "issuer", "is_sukuk", "html")


# ------------------------------------------------------------ terms


def _term_aggregates() -> list[tuple[str, str]]:
    """(name, SQL aggregate) pairs giving the ten raw terms of a notice.

    Each term is the value of the first field row (smallest row_pos) whose
    label contains the term's label, case-sensitively; ``_{term}_pos`` keeps
    that row's position so that an absent label and a missing value cell
    can be told apart. Written as SQL text so that all of them reach Spark
    in one call.
    """
    aggs = [("notice_table_count", "max(CASE WHEN part = 'field' THEN table_count END)")]
    for column, label in NOTICE_LABELS:
        pos = f"CASE WHEN part = 'field' AND contains(label, {sql_string(label)}) THEN row_pos END"
        aggs.append((column, f"min_by(value, {pos})"))
        aggs.append((f"_{column}_pos", f"min({pos})"))
    return aggs


def _missing_value() -> Column:
    missing = [F.col(f"_{c}_pos").isNotNull() & F.col(c).isNull() for c in TERM_COLUMNS]
    out = missing[0]
    for m in missing[1:]:
        out = out | m
    return out


def pivot_notice_fields(fields: DataFrame) -> DataFrame:
    """One row of ten raw term strings per notice.

    NULL when no row matches (absent). ``missing_value`` is true when a
    first matching row has no value cell. Pages without label rows keep a
    row of NULLs.
    """
    grouped = (
        fields.withColumn("part", F.lit("field"))
        .groupBy("disclosure_index")
        .agg(*[F.expr(f"{agg} AS {name}") for name, agg in _term_aggregates()])
    )
    return grouped.select(
        "disclosure_index",
        F.col("notice_table_count").alias("table_count"),
        *TERM_COLUMNS,
        _missing_value().alias("missing_value"),
    )


def layout(table_count: Column, schedule_tables: int = SCHEDULE_TABLE_COUNT) -> Column:
    """``simple`` below ``schedule_tables`` tables, otherwise ``schedule``."""
    return F.when(table_count < schedule_tables, F.lit("simple")).otherwise(F.lit("schedule"))


def _integer(c: Column) -> Column:
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast("int"))


def simple_frequency(raw: Column) -> Column:
    """Single-coupon layout: absent or Diğer 0, Tek Kupon 1, an integer itself."""
    return F.when(raw.isNull() | (raw == "Diğer"), F.lit(0)).when(raw == "Tek Kupon", F.lit(1)).otherwise(_integer(raw))


def schedule_frequency(raw: Column) -> Column:
    """Schedule layout, lower-cased without Turkish rules; anything else is 0."""
    low = F.lower(raw)
    chain = None
    for word, per_year in SCHEDULE_FREQUENCIES:
        chain = F.when(low == word, F.lit(per_year)) if chain is None else chain.when(low == word, F.lit(per_year))
    return F.coalesce(chain, F.lit(0))


def instrument_type(
    layout_col: Column,
    is_sukuk: Column,
    issue_index: Column,
    currency: Column,
    frequency: Column,
    coupon_count: Column,
    spread_raw: Column,
) -> Column:
    """Instrument class; the first matching rule of the notice's layout wins.

    A spread of ``-`` counts as present. ``coupon_count`` is the parsed integer.
    """
    not_try = ~currency.eqNullSafe("TRY")
    simple = (
        F.when(not_try, F.lit("EUROBOND"))
        .when(coupon_count == 0, F.lit("CORP_DISCOUNTED"))
        .otherwise(F.lit("CORP_FIXED_COUPON"))
    )
    schedule = (
        F.when(is_sukuk & (frequency == 0), F.lit("CORP_SUKUK_DISCOUNTED"))
        .when(is_sukuk & spread_raw.isNull(), F.lit("CORP_SUKUK_FIXED_COUPON"))
        .when(is_sukuk, F.lit("CORP_SUKUK_FLOATING"))
        .when(not_try, F.lit("EUROBOND"))
        .when(frequency == 0, F.lit("CORP_DISCOUNTED"))
        .when(issue_index != 0, F.lit("TÜFEX"))
        .when(spread_raw.isNull(), F.lit("CORP_FIXED_COUPON"))
        .otherwise(F.lit("CORP_FLOATING"))
    )
    return F.when(layout_col == "simple", simple).otherwise(schedule)


def day_count_basis(currency: Column) -> Column:
    """TRY ACTL365, EUR EU30360, anything else (absent too) US30360."""
    return (
        F.when(currency == "TRY", F.lit("ACTL365"))
        .when(currency == "EUR", F.lit("EU30360"))
        .otherwise(F.lit("US30360"))
    )


def coupon_spread(raw: Column) -> Column:
    """Absent or ``-`` is 0; otherwise the EU number, which may be NULL."""
    return F.when(raw.isNull() | (raw == "-"), F.lit(0.0)).otherwise(parse_eu_number(raw))


# ------------------------------------------------------------ search hints


def rates_from_titles(results: DataFrame) -> DataFrame:
    """The first number in each result title, as a rate."""
    return results.select("url", "result_pos", rate_from_title("title").alias("rate"))


def rated_hits(results: DataFrame) -> DataFrame:
    """Search results for an ISIN that link to cbonds.com and have a number, with that ``rate``."""
    rated = results.withColumn("rate", rate_from_title("title"))
    return rated.filter(F.col("link").contains("cbonds.com") & F.col("rate").isNotNull() & F.col("isin").isNotNull())


def first_rate_hint(results: DataFrame) -> DataFrame:
    """Per ISIN, the rate of the first result linking to cbonds.com with a number.

    First means smallest result_pos, then smallest url. The aggregate is a
    ``min_by`` that is partially computed before the shuffle.
    """
    return rated_hits(results).groupBy("isin").agg(F.min_by("rate", F.struct("result_pos", "url")).alias("hint"))


# ------------------------------------------------------------ cash flows


_KEPT_ROW_SQL = "(part = 'cash' AND NOT bad AND row_pos IS NOT NULL AND row_pos < row_count)"


def _cash_aggregates() -> list[tuple[str, str]]:
    """(name, SQL aggregate) pairs summarising a notice's cash-flow table:
    table flags, whether rows survive the footer drop, the first row's raw
    annual rate and whether some payment date is unreadable."""
    kept = _KEPT_ROW_SQL
    date_raw = f"try_element_at(cells, {sql_string(PAYMENT_DATE_HEADER)})"
    bad_date = (
        f"{kept} AND {date_raw} IS NOT NULL AND {date_raw} != '' "
        f"AND NOT ({date_raw} RLIKE {sql_string(DOTTED_DATE)} AND try_to_date({date_raw}, 'd.M.yyyy') IS NOT NULL)"
    )
    annual_raw = f"try_element_at(cells, {sql_string(ANNUAL_RATE_HEADER)})"
    return [
        ("cash_bad", "bool_or(CASE WHEN part = 'cash' THEN bad END)"),
        ("cash_has_periodic", "bool_or(CASE WHEN part = 'cash' THEN has_periodic END)"),
        ("cash_has_annual", "bool_or(CASE WHEN part = 'cash' THEN has_annual END)"),
        ("has_rows", f"bool_or({kept})"),
        ("first_annual_raw", f"max(CASE WHEN {kept} AND row_pos = 1 THEN {annual_raw} END)"),
        ("bad_payment_date", f"bool_or({bad_date})"),
    ]


def notice_window(parsed: DataFrame, notice: str = "disclosure_index") -> DataFrame:
    """Parsed rows with their notice's terms and cash-flow summary on every row.

    One window over the columns that tell notices apart computes all notice-level values, so
    the parsed pages are shuffled once and every later output (the notice
    row, the kept cash-flow rows) is a filter on this one frame. ``_notice``
    marks one row per notice and ``_kept`` the cash-flow rows that survive
    the footer drop.
    """
    aggs = [
        f"{agg} OVER (PARTITION BY {notice}) AS {name}" for name, agg in _term_aggregates() + _cash_aggregates()
    ]
    marker = "part = 'field' AND (row_pos IS NULL OR row_pos = 1) AS _notice"
    return parsed.selectExpr("*", *aggs, marker, f"coalesce({_KEPT_ROW_SQL}, false) AS _kept")


def notice_rows(windowed: DataFrame) -> DataFrame:
    """The rows of ``notice_window`` that outputs are made of, with their notice's values.

    One row per notice (``_notice``), and its cash-flow rows without the footer (``_kept``).
    """
    return windowed.filter("_notice OR _kept").select(
        "disclosure_index",
        "_notice",
        "_kept",
        "row_pos",
        "cells",
        "issuer",
        "is_sukuk",
        "version",
        F.col("notice_table_count").alias("table_count"),
        *TERM_COLUMNS,
        _missing_value().alias("missing_value"),
        "cash_bad",
        F.col("cash_has_periodic").alias("has_periodic"),
        F.col("cash_has_annual").alias("has_annual"),
        "has_rows",
        "first_annual_raw",
        "bad_payment_date",
    )


def drop_footer_row(windowed: DataFrame) -> DataFrame:
    """Cash-flow rows without each table's last row; bad tables give nothing.

    The parse records each table's row count, so this is a row filter.
    """
    return windowed.filter("_kept")


# ------------------------------------------------------------ assembly


def evaluate_notices(
    rows: DataFrame,
    hints: DataFrame,
    as_of: dt.date,
    schedule_tables: int = SCHEDULE_TABLE_COUNT,
) -> DataFrame:
    """``notice_rows`` with every rule result and the reject reason of their notice.

    ``hints`` has ``_hint_isin`` and ``hint``. Added are layout, frequency,
    coupon, spread, basis, issue terms, instrument type, fallback rates and
    ``reason`` (NULL when the notice gives records). As cash-flow rows carry the
    verdict of their notice, all outputs are filters on this one frame.
    """
    lay = layout(F.col("table_count"), schedule_tables)
    is_simple = lay == "simple"
    freq_simple = simple_frequency(F.col("frequency"))
    frequency = F.when(is_simple, freq_simple).otherwise(schedule_frequency(F.col("frequency")))
    count_int = _integer(F.col("coupon_count"))
    fallback = ~is_simple & ~F.coalesce(F.col("cash_bad"), F.lit(True)) & ~F.col("has_periodic")
    # Only a notice that needs a hint looks for one. The others get keys of their own, so that they do not all
    # meet in the task of one key, such as that of a missing ISIN.
    key = F.when(fallback & F.col("isin").isNotNull(), F.col("isin")).otherwise(F.concat(F.lit("\0"), F.col("disclosure_index").cast("string")))
    base = rows.withColumn("_hint_key", key).join(hints, F.col("_hint_key") == F.col("_hint_isin"), "left")
    hint = F.when(fallback, F.col("hint"))
    first_annual = F.when(fallback, hint).otherwise(parse_eu_number(F.col("first_annual_raw")))
    annual_present = F.col("annual_rate").isNotNull()
    coupon = (
        F.when(annual_present, parse_eu_number(F.col("annual_rate")))
        .when(is_simple, F.lit(0.0))
        .otherwise(first_annual)
    )
    issue_price_num = parse_eu_number(F.col("issue_price"))
    evaluated = base.select(
        "*",
        lay.alias("layout"),
        frequency.alias("frequency_n"),
        count_int.alias("coupon_count_n"),
        fallback.alias("fallback"),
        F.when(fallback & hint.isNotNull(), F.try_divide(hint, frequency)).alias("fallback_periodic"),
        hint.alias("fallback_annual"),
        first_annual.alias("first_annual"),
        coupon.alias("coupon"),
        coupon_spread(F.col("spread")).alias("spread_n"),
        day_count_basis(F.col("currency")).alias("basis"),
        parse_dotted_date("maturity").alias("maturity_date"),
        F.when(F.col("sale_date").isNull(), F.lit(as_of)).otherwise(parse_dotted_date("sale_date")).alias("issue_date"),
        F.when(F.col("issue_price").isNull(), F.lit(100.0)).otherwise(issue_price_num * 100).alias("issue_price_n"),
        parse_eu_number("nominal").alias("issued_amount"),
        F.lit(0).alias("issue_index"),
        (is_simple & F.col("frequency").isNotNull() & freq_simple.isNull()).alias("bad_frequency"),
        (
            is_simple
            & (
                (F.col("coupon_count").isNotNull() & count_int.isNull())
                | (F.col("coupon_count").isNull() & (F.col("currency") == "TRY"))
            )
        ).alias("bad_count"),
        (
            ~is_simple
            & (
                F.coalesce(F.col("cash_bad"), F.lit(True))
                | (
                    ~annual_present
                    & (~F.coalesce(F.col("has_rows"), F.lit(False)) | (~F.col("has_annual") & ~fallback))
                )
            )
        ).alias("bad_schedule"),
        (fallback & hint.isNotNull() & (frequency == 0)).alias("zero_frequency"),
        (
            (present(F.col("maturity")) & parse_dotted_date("maturity").isNull())
            | (present(F.col("sale_date")) & parse_dotted_date("sale_date").isNull())
            | (~is_simple & F.coalesce(F.col("bad_payment_date"), F.lit(False)))
        ).alias("bad_date"),
        (F.col("issue_price").isNotNull() & issue_price_num.isNull()).alias("bad_price"),
    )
    reason = (
        F.when(F.col("missing_value"), F.lit("MISSING_VALUE_CELL"))
        .when(F.col("bad_frequency"), F.lit("BAD_FREQUENCY"))
        .when(F.col("bad_count"), F.lit("BAD_COUPON_COUNT"))
        .when(F.col("bad_schedule"), F.lit("BAD_SCHEDULE"))
        .when(F.col("zero_frequency"), F.lit("ZERO_FREQUENCY"))
        .when(F.col("bad_date"), F.lit("BAD_DATE"))
        .when(F.col("bad_price"), F.lit("BAD_ISSUE_PRICE"))
    )
    itype = instrument_type(
        F.col("layout"),
        F.col("is_sukuk"),
        F.col("issue_index"),
        F.col("currency"),
        F.col("frequency_n"),
        F.col("coupon_count_n"),
        F.col("spread"),
    )
    return evaluated.withColumn("reason", reason).withColumn("instrument_type", itype)


def security_master(notices: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The sixteen security columns of every evaluated notice; ``keep`` names columns that are carried along."""
    return notices.select(
        "disclosure_index",
        F.col("isin").alias("ISIN_CODE"),
        F.col("instrument_type").alias("INSTRUMENT_TYPE"),
        F.col("maturity_date").alias("MATURITY_DATE"),
        F.col("currency").alias("CURRENCY"),
        F.col("frequency_n").alias("FREQUENCY"),
        F.col("coupon").alias("COUPON"),
        F.col("spread_n").alias("SPREAD"),
        F.col("issuer").alias("ISSUER_CODE"),
        F.col("issue_index").alias("ISSUE_INDEX"),
        F.col("issue_date").alias("ISSUE_DATE"),
        F.col("basis").alias("DAY_YEAR_BASIS"),
        F.col("issue_price_n").alias("ISSUE_PRICE"),
        F.col("issued_amount").alias("totalIssuedAmount"),
        F.lit(None).cast("string").alias("securityType"),
        F.lit(None).cast("string").alias("fundUser"),
        *keep,
    )


def _is_single_coupon() -> Column:
    """The notice row of a single-coupon layout, unless its coupon count is absent or 0."""
    return F.col("_notice") & (F.col("layout") == "simple") & F.coalesce(F.col("coupon_count_n") != 0, F.lit(False))


def _is_scheduled_coupon() -> Column:
    """A cash-flow row of a schedule layout whose notice has a coupon count ('0' too)."""
    return F.col("_kept") & (F.col("layout") == "schedule") & F.col("coupon_count").isNotNull()


def union_bond_rows(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Coupon rows of both layouts from evaluated notice rows, repeats kept.

    COUPON_RATE is the annual rate in the single-coupon layout, paid at maturity.
    In the schedule layout it is the row's periodic rate, or the search
    fallback's when the table has no periodic column. Both come from one pass
    over ``rows``; ``keep`` names columns that are carried along.
    """
    single = _is_single_coupon()
    cell = lambda header: F.try_element_at(F.col("cells"), F.lit(header))
    periodic = F.when(F.col("fallback"), F.col("fallback_periodic")).otherwise(parse_eu_number(cell(PERIODIC_RATE_HEADER)))
    return rows.filter(single | _is_scheduled_coupon()).select(
        "disclosure_index",
        F.col("isin").alias("ISIN_CODE"),
        F.when(single, F.col("maturity_date")).otherwise(parse_dotted_date(cell(PAYMENT_DATE_HEADER))).alias("COUPON_DATE"),
        F.when(single, F.col("coupon")).otherwise(periodic).alias("COUPON_RATE"),
        *keep,
    )


def single_coupon_rows(rows: DataFrame) -> DataFrame:
    """The coupon row of each single-coupon-layout notice."""
    return union_bond_rows(rows.filter(_is_single_coupon()))


def scheduled_coupon_rows(rows: DataFrame) -> DataFrame:
    """Coupon rows of each schedule-layout notice, with their position in its table."""
    return union_bond_rows(rows.filter(_is_scheduled_coupon()), keep=("row_pos",))


def bond_rejects(requests: DataFrame, notices: DataFrame) -> DataFrame:
    """Selected notices that give no records, with the first reason that applies.

    A selected notice without an attached page is PAGE_UNAVAILABLE; an
    attached one carries the reason its rules produced.
    """
    attached = notices.select("disclosure_index", F.lit(True).alias("_attached"), "reason")
    out = requests.select("disclosure_index").join(attached, "disclosure_index", "left")
    reason = F.when(F.col("_attached").isNull(), F.lit("PAGE_UNAVAILABLE")).otherwise(F.col("reason"))
    return out.select(
        F.lit("bonds").alias("pipeline"),
        F.col("disclosure_index").cast("string").alias("record_key"),
        reason.alias("reason"),
    ).filter(F.col("reason").isNotNull())
