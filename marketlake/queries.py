"""Named jobs over a folder of landed tables.

Each function takes a SparkSession and the folder holding the input tables
(``disclosure_feed``, ``page_snapshots``, ``price_requests``, ``price_bars``,
``holidays``, ``ipo_store`` as Parquet) and returns a DataFrame. They run
the library's steps with the default parameters of ``marketlake.config``;
call the steps directly for other parameters.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.config import DEFAULT_AS_OF, DEFAULT_DATA_SOURCE, DEFAULT_SEARCH_URL, output_root
from marketlake.functions.dates import parse_dotted_date, present
from marketlake.functions.numbers import parse_eu_number
from marketlake.operators import bonds as bond_ops
from marketlake.operators import crawl
from marketlake.operators import debt as debt_ops
from marketlake.operators import extract as _extract
from marketlake.operators import ipos as ipo_ops
from marketlake.operators import prices as price_ops
from marketlake.operators import returns
from marketlake.plans import daily
from marketlake.plans.bond_history import BondHistory
from marketlake.plans.bonds import BondPlan
from marketlake.plans.ipos import IpoPlan
from marketlake.plans.prices import EOD_COLUMNS, PricePlan
from marketlake.sources.prices import read_holiday_calendar as _holiday_calendar
from marketlake.sources.prices import read_price_bars as _current_bars
from marketlake.sources.feed import read_disclosure_feed as _read_feed
from marketlake.sources.pages import latest_page_snapshots as _latest_pages
from marketlake.sources.registry import read_registry_store
from marketlake.sources.registry import write_ipo_registry as _write_store
from marketlake.sources.tables import load_table
from marketlake.streaming import registry_stream


def _price_plan(spark: SparkSession, tables_dir: str) -> PricePlan:
    return PricePlan(
        load_table(spark, tables_dir, "price_requests"),
        load_table(spark, tables_dir, "price_bars"),
        load_table(spark, tables_dir, "holidays"),
        DEFAULT_AS_OF,
        DEFAULT_DATA_SOURCE,
    )


# ---------------------------------------------------------------- prices


def eod_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled, holiday-free bars shaped into the end-of-day columns."""
    return _price_plan(spark, tables_dir).eod.select(*EOD_COLUMNS)


def asset_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset class of every end-of-day row from its market name."""
    eod = _price_plan(spark, tables_dir).eod
    return eod.select("request_id", "RECORD_DATE", price_ops.asset_class(F.col("MARKET_NAME")).alias("asset_class"))


def read_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars: the latest download of every (symbol, bar_date)."""
    return _current_bars(load_table(spark, tables_dir, "price_bars"))


def read_holiday_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct holiday dates."""
    return _holiday_calendar(load_table(spark, tables_dir, "holidays"))


def normalize_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup token of every request's ticker."""
    return price_ops.normalize_tickers(load_table(spark, tables_dir, "price_requests"))


def request_date_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price window of every request."""
    return price_ops.request_date_window(load_table(spark, tables_dir, "price_requests"), DEFAULT_AS_OF)


def match_commodity_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commodity alias named by each request's ticker, where there is one."""
    return price_ops.match_commodity_alias(price_ops.normalize_tickers(load_table(spark, tables_dir, "price_requests")))


def symbol_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked symbol candidates of every request with a ticker token."""
    normalized = price_ops.normalize_tickers(load_table(spark, tables_dir, "price_requests"))
    return price_ops.symbol_candidates(normalized).select("request_id", *price_ops.CANDIDATE_FIELDS)


def resolve_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen candidate of every request that has bars in its window."""
    return _price_plan(spark, tables_dir).resolved.select("request_id", *price_ops.CANDIDATE_FIELDS)


def bars_in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of each request's chosen symbol inside its window."""
    return _price_plan(spark, tables_dir).series.select(
        "request_id", "bar_date", *price_ops.SERIES_VALUES, "duplicate"
    )


def asof_fill_business_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday series filled from the latest bar on or before each day."""
    return _price_plan(spark, tables_dir).filled.select(
        "request_id", "record_date", "bar_date", *price_ops.SERIES_VALUES
    )


def drop_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled weekday series without listed holidays."""
    return _price_plan(spark, tables_dir).without_holidays.select(
        "request_id", "record_date", "bar_date", *price_ops.SERIES_VALUES
    )


def business_day_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weekday between each symbol's first and last current bar."""
    return price_ops.business_day_spine(load_table(spark, tables_dir, "price_bars"))


def price_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that give no series, with one reason each."""
    return _price_plan(spark, tables_dir).rejects


def restated_eod_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-of-day prices that a later download has restated since the first one."""
    plan = _price_plan(spark, tables_dir)
    wanted = price_ops.requested_bars(plan.bars, plan.months)
    return returns.restated_prices(plan.without_holidays, returns.restated_bars(wanted))


def price_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility, value at risk and worst drawdown of every requested price series."""
    return returns.price_risk(_price_plan(spark, tables_dir).eod)


# ---------------------------------------------------------------- bonds


def _bond_plan(spark: SparkSession, tables_dir: str) -> BondPlan:
    return BondPlan(load_table(spark, tables_dir, "disclosure_feed"), load_table(spark, tables_dir, "page_snapshots"), DEFAULT_AS_OF)


def bond_coupons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coupon schedule of the selected debt-issue notices that are not rejected."""
    return _bond_plan(spark, tables_dir).coupons


def _all_notice_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches of both crawlers; the latest fetch of a URL in either counts."""
    return load_table(spark, tables_dir, "page_snapshots").unionByName(load_table(spark, tables_dir, "page_recrawls"))


def _every_notice_plan(spark: SparkSession, tables_dir: str, is_sukuk: bool) -> BondPlan:
    """All notices of one kind, whatever they announce, from the pages of both crawlers."""
    pages = _all_notice_pages(spark, tables_dir)
    return BondPlan(load_table(spark, tables_dir, "disclosure_feed"), pages, DEFAULT_AS_OF, issue_only=False, is_sukuk=is_sukuk)


def security_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of the record of each interest-bearing debt notice, with the time it was valid."""
    return BondHistory(load_table(spark, tables_dir, "disclosure_feed"), _all_notice_pages(spark, tables_dir), DEFAULT_AS_OF, issue_only=False).securities


def coupon_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coupon payments due from the run date on, with their amounts."""
    return debt_ops.coupon_calendar(_bond_plan(spark, tables_dir).accepted, DEFAULT_AS_OF)


def debt_outstanding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debt outstanding at the run date by issuer, currency and maturity year."""
    return debt_ops.debt_outstanding(_bond_plan(spark, tables_dir).securities, DEFAULT_AS_OF)


def issue_yields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yield to maturity at which every new debt issue was sold."""
    plan = _bond_plan(spark, tables_dir)
    plan.materialize = True  # the notices meet their own coupons
    return debt_ops.issue_yields(plan.accepted)


def bond_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected notices that give no records, with one reason each."""
    return _bond_plan(spark, tables_dir).rejects


def read_disclosure_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per disclosure from its latest landed copy."""
    return _read_feed(load_table(spark, tables_dir, "disclosure_feed"))


def filter_debt_disclosures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disclosures titled exactly as interest-bearing debt notices."""
    return _bond_plan(spark, tables_dir).debt.select("disclosure_index", "title", "summary", "stock_codes")


def filter_new_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debt notices whose folded summary announces an issue, not a redemption."""
    return _bond_plan(spark, tables_dir).selected.select("disclosure_index", "summary", "stock_codes")


def fold_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded titles and summaries of every disclosure."""
    return bond_ops.fold_disclosure_text(_read_feed(load_table(spark, tables_dir, "disclosure_feed")))


def notice_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page URL, sukuk flag and issuer of every selected notice."""
    return _bond_plan(spark, tables_dir).requests


def latest_page_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest fetch of every landed URL and whether it is usable."""
    return _latest_pages(load_table(spark, tables_dir, "page_snapshots"))


def attach_notice_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected notices paired with their latest usable page."""
    return _bond_plan(spark, tables_dir).attached


def extract_notice_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label/value rows and table count of every attached notice page."""
    return _bond_plan(spark, tables_dir).fields


def pivot_notice_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten raw term strings per notice."""
    return _bond_plan(spark, tables_dir).terms


def notice_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-coupon or schedule layout of every notice."""
    return _bond_plan(spark, tables_dir).notices.select("disclosure_index", "layout")


def coupon_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coupon payments per year, with the unreadable single-layout values flagged."""
    return _bond_plan(spark, tables_dir).notices.select(
        "disclosure_index", F.col("frequency_n").alias("frequency"), F.col("bad_frequency").alias("bad")
    )


def annual_coupon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual coupon rate of every notice."""
    return _bond_plan(spark, tables_dir).notices.select("disclosure_index", "coupon")


def instrument_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instrument class of every notice."""
    return _bond_plan(spark, tables_dir).notices.select("disclosure_index", "instrument_type")


def day_count_basis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-count basis of every notice from its currency."""
    return _bond_plan(spark, tables_dir).notices.select("disclosure_index", "basis")


def coupon_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floating-rate spread of every notice."""
    return _bond_plan(spark, tables_dir).notices.select("disclosure_index", F.col("spread_n").alias("spread"))


def issue_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue date, price and amount of every notice, with unreadable values flagged."""
    notices = _bond_plan(spark, tables_dir).notices
    bad_sale = present(F.col("sale_date")) & parse_dotted_date("sale_date").isNull()
    return notices.select(
        "disclosure_index",
        "issue_date",
        F.col("issue_price_n").alias("issue_price"),
        "issued_amount",
        F.col("bad_price"),
        bad_sale.alias("bad_date"),
    )


def security_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Security columns of every attached notice, before rejection."""
    return _bond_plan(spark, tables_dir).master


def single_coupon_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coupon row of each single-coupon-layout notice."""
    return bond_ops.single_coupon_rows(_bond_plan(spark, tables_dir).rows)


def scheduled_coupon_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coupon rows of each schedule-layout notice."""
    return bond_ops.scheduled_coupon_rows(_bond_plan(spark, tables_dir).rows)


def union_bond_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coupon rows of both layouts together."""
    return bond_ops.union_bond_rows(_bond_plan(spark, tables_dir).rows)


def extract_cashflow_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw cash-flow rows of schedule-layout notice pages."""
    return _extract.extract_cashflow_rows(_bond_plan(spark, tables_dir).parsed)


def drop_footer_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cash-flow rows without each table's last row."""
    return _bond_plan(spark, tables_dir).kept_rows.select("disclosure_index", "row_pos", "cells")


def extract_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and titles of usable search-result pages."""
    return _bond_plan(spark, tables_dir).search_results


def rates_from_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First number of every search-result title."""
    return bond_ops.rates_from_titles(_bond_plan(spark, tables_dir).search_results)


def first_rate_hint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ISIN, the coupon-rate hint of its first matching search result."""
    return _bond_plan(spark, tables_dir).hints


def fallback_coupon_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search-hint rates of schedule notices whose table lacks a periodic column."""
    return _bond_plan(spark, tables_dir).rows.filter("_kept AND fallback").select(
        "disclosure_index",
        "row_pos",
        F.col("fallback_periodic").alias("periodic"),
        F.col("fallback_annual").alias("annual"),
    )


def first_annual_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual rate of the first cash-flow row of each schedule notice."""
    firsts = _bond_plan(spark, tables_dir).rows.filter("_kept AND row_pos = 1")
    return firsts.select("disclosure_index", F.col("first_annual").alias("annual"))


def parse_eu_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EU-style numbers parsed from every notice value."""
    fields = _bond_plan(spark, tables_dir).fields
    return fields.select("disclosure_index", "row_pos", "value", parse_eu_number("value").alias("number"))


def parse_dotted_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day.month.year dates parsed from every notice value."""
    fields = _bond_plan(spark, tables_dir).fields
    parsed = parse_dotted_date("value")
    return fields.select(
        "disclosure_index", "row_pos", "value", parsed.alias("date"), (present(F.col("value")) & parsed.isNull()).alias("bad")
    )


# ---------------------------------------------------------------- offerings


def _ipo_plan(spark: SparkSession, tables_dir: str) -> IpoPlan:
    return IpoPlan(load_table(spark, tables_dir, "page_snapshots"), load_table(spark, tables_dir, "ipo_store"))


def ipo_listing_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored registry with pending dates refreshed, written as a new version."""
    store = f"{output_root(spark)}/ipo_listing_refresh"
    version = _write_store(_ipo_plan(spark, tables_dir).refreshed_store, store)
    return read_registry_store(spark, store, version)


def read_ipo_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored registry as typed rows."""
    return _ipo_plan(spark, tables_dir).stored


def write_ipo_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored registry written as a new version and read back."""
    store = f"{output_root(spark)}/registry_store"
    version = _write_store(_ipo_plan(spark, tables_dir).stored, store)
    return read_registry_store(spark, store, version)


def extract_ipo_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of usable offering archive pages."""
    return _ipo_plan(spark, tables_dir).listing


def filter_new_ipos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New listing entries with a link."""
    return _ipo_plan(spark, tables_dir).new_entries


def extract_ipo_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer-table rows of usable company pages."""
    return _ipo_plan(spark, tables_dir).fields


def clean_ipo_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer-table rows without broker rows, labels cut by two characters."""
    return _ipo_plan(spark, tables_dir).clean_fields


def ipo_attribute_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One label-to-value map per company page."""
    return _ipo_plan(spark, tables_dir).attribute_maps


def ipo_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of new listing entries."""
    return _ipo_plan(spark, tables_dir).records.select(*ipo_ops.REGISTRY_COLUMNS)


def union_ipo_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every landed listing page stacked into one typed table."""
    return _ipo_plan(spark, tables_dir).records.select(*ipo_ops.REGISTRY_COLUMNS)


def merge_new_ipos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored registry plus accepted new records with new codes."""
    return _ipo_plan(spark, tables_dir).merged


def pending_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose first-trading date is pending."""
    return ipo_ops.pending_listings(_ipo_plan(spark, tables_dir).stored)


def refresh_listing_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged registry with pending first-trading dates refreshed."""
    return _ipo_plan(spark, tables_dir).registry


def parse_offer_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer price of every company page."""
    return _ipo_plan(spark, tables_dir).offer_prices


def parse_share_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share count of every company page."""
    return _ipo_plan(spark, tables_dir).share_counts


def ipo_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing pages and new entries the registry cannot accept."""
    return _ipo_plan(spark, tables_dir).rejects


def ipo_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every listed offering has earned on its first trading day and up to the run date."""
    bars = _current_bars(load_table(spark, tables_dir, "listing_bars"))
    return returns.ipo_returns(_ipo_plan(spark, tables_dir).registry, bars, DEFAULT_AS_OF)


def pages_to_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that the bond and offering jobs need and that are missing, failed or due again."""
    pages = _all_notice_pages(spark, tables_dir)
    offers = IpoPlan(pages, load_table(spark, tables_dir, "ipo_store"), materialize=True)
    needs = crawl.ipo_page_needs(pages, offers.new_entries, offers.registry)
    for is_sukuk in (False, True):
        plan = _every_notice_plan(spark, tables_dir, is_sukuk)
        needs = needs.unionByName(crawl.bond_page_needs(plan.requests, plan.rows, DEFAULT_SEARCH_URL))
    return crawl.pages_to_fetch(needs, _latest_pages(pages))


def _folder_key(tables_dir: str) -> str:
    """Name for what is kept between runs over one folder of tables."""
    return hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]


def ipo_registry_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the registry stream over the landed snapshots; return the latest version."""
    root = f"{output_root(spark)}/ipo_registry_stream/{_folder_key(tables_dir)}"
    landing, only = registry_stream.landing_of(spark, f"{tables_dir.rstrip('/')}/page_snapshots.parquet")
    query = registry_stream.ipo_registry_stream(
        spark,
        landing,
        f"{root}/store",
        f"{root}/checkpoint",
        initial_entries=load_table(spark, tables_dir, "ipo_store"),
        path_glob=only,
    )
    query.awaitTermination()
    return read_registry_store(spark, f"{root}/store")


# ---------------------------------------------------------------- outputs


def market_data_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run of all three jobs; one row per written output with its row count."""
    return daily.market_data_run(spark, tables_dir, f"{output_root(spark)}/market_data_run/{_folder_key(tables_dir)}", DEFAULT_AS_OF)
