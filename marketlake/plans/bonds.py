"""Bond job: disclosure feed and notice pages to a security master and coupons."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.config import CASHFLOW_TABLE_POSITION, DEFAULT_NOTICE_BASE, SCHEDULE_TABLE_COUNT
from marketlake.operators import bonds as ops
from marketlake.operators import extract
from marketlake.plans.materialize import materialize
from marketlake.sources.feed import flatten_feed, read_disclosure_feed
from marketlake.sources.pages import latest_page_snapshots


@dataclass
class BondPlan:
    """The stages of the bond job over one feed and one set of page snapshots.

    Securities, coupons and rejects are filters on ``rows``, which reads every
    notice page and every search page once. With ``materialize=True`` these rows
    are checkpointed to the session's checkpoint folder (or persisted when none
    is set), so that all three outputs share one reading.
    """

    feed: DataFrame
    pages: DataFrame
    as_of: dt.date
    issue_only: bool = True
    notice_base: str = DEFAULT_NOTICE_BASE
    schedule_tables: int = SCHEDULE_TABLE_COUNT
    cash_position: int = CASHFLOW_TABLE_POSITION
    materialize: bool = False
    is_sukuk: bool = False

    @cached_property
    def disclosures(self) -> DataFrame:
        return read_disclosure_feed(self.feed)

    @cached_property
    def debt(self) -> DataFrame:
        return ops.filter_debt_disclosures(self.disclosures, self.is_sukuk)

    @cached_property
    def selected(self) -> DataFrame:
        return ops.filter_new_issues(self.debt, self.issue_only)

    @cached_property
    def requests(self) -> DataFrame:
        return ops.notice_requests(self.selected, self.notice_base, self.is_sukuk)

    @cached_property
    def candidate_urls(self) -> DataFrame:
        """Notice URLs of every landed feed copy that passes the selection.

        A superset of the requested URLs (the latest copy of a selected
        disclosure is among them) that needs no shuffle of the feed, so the
        feed is deduplicated only once, for the requests themselves.
        """
        copies = ops.filter_new_issues(ops.filter_debt_disclosures(flatten_feed(self.feed), self.is_sukuk), self.issue_only)
        return ops.notice_requests(copies, self.notice_base).select("url")

    @cached_property
    def notice_pages(self) -> DataFrame:
        """Latest snapshots of the candidate notice URLs only.

        Pages are cut to the candidate URLs before any shuffle of their
        bodies (a broadcast semi join when the URL list is small); the
        latest-fetch window is per URL, so the cut changes no snapshot of a
        requested page.
        """
        wanted = self.pages.join(self.candidate_urls, "url", "left_semi")
        return latest_page_snapshots(wanted)

    @cached_property
    def attached(self) -> DataFrame:
        return ops.attach_notice_pages(self.requests, self.notice_pages)

    @cached_property
    def parsed(self) -> DataFrame:
        return extract.parse_notice_pages(self.attached, self.schedule_tables, self.cash_position)

    @cached_property
    def fields(self) -> DataFrame:
        return extract.extract_notice_fields(self.parsed)

    @cached_property
    def cash(self) -> DataFrame:
        return self.parsed.filter(F.col("part") == "cash")

    @cached_property
    def windowed(self) -> DataFrame:
        return ops.notice_window(self.parsed)

    @cached_property
    def terms(self) -> DataFrame:
        return ops.notice_rows(self.windowed).filter("_notice").select("disclosure_index", "table_count", *ops.TERM_COLUMNS, "missing_value")

    @cached_property
    def search_results(self) -> DataFrame:
        search = latest_page_snapshots(self.pages, kind="search").filter("usable")
        return extract.extract_search_results(search)

    @cached_property
    def hints(self) -> DataFrame:
        return ops.first_rate_hint(self.search_results)

    @cached_property
    def kept_rows(self) -> DataFrame:
        return ops.drop_footer_row(self.windowed)

    @cached_property
    def rows(self) -> DataFrame:
        """Notice and cash-flow rows with the rule results of their notice."""
        hints = self.hints.select(F.col("isin").alias("_hint_isin"), "hint")
        rows = ops.evaluate_notices(ops.notice_rows(self.windowed), hints, self.as_of, self.schedule_tables)
        return materialize(rows) if self.materialize else rows

    @cached_property
    def accepted(self) -> DataFrame:
        return self.rows.filter(F.col("reason").isNull())

    @cached_property
    def notices(self) -> DataFrame:
        return self.rows.filter("_notice")

    @cached_property
    def master(self) -> DataFrame:
        return ops.security_master(self.notices)

    @cached_property
    def securities(self) -> DataFrame:
        return ops.security_master(self.accepted.filter("_notice"))

    @cached_property
    def coupons(self) -> DataFrame:
        return ops.union_bond_rows(self.accepted)

    @cached_property
    def rejects(self) -> DataFrame:
        return ops.bond_rejects(self.requests, self.notices)
