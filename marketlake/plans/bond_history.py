"""The bond job at every moment of the past, from all landed versions of its inputs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators import bonds as ops
from marketlake.operators import extract, history
from marketlake.plans.bonds import BondPlan
from marketlake.sources.feed import flatten_feed
from marketlake.sources.pages import page_fetches


def _with_span(rows: DataFrame) -> DataFrame:
    """``rows`` with the span that their page's ``version`` names."""
    ends = F.split("version", " ")
    moment = lambda place: F.timestamp_micros(F.get(ends, F.lit(place)).cast("bigint"))
    return rows.withColumns({"valid_from": moment(0), "valid_to": moment(1)}).drop("version")


@dataclass
class BondHistory(BondPlan):
    """The stages of the bond job over spans of time instead of the latest state.

    Disclosures, pages and hints are cut into spans without a change, every
    different page is parsed once, and the rules of ``BondPlan`` apply to each
    version. ``securities`` has one row per notice and span with the same record.
    """

    @cached_property
    def disclosures(self) -> DataFrame:
        told = ["title", "summary", "stock_codes"]
        copies = flatten_feed(self.feed).select("disclosure_index", "landed_at", *told).dropDuplicates(["disclosure_index", "landed_at"])
        return history.spans(copies, ["disclosure_index"], "landed_at", told)

    @cached_property
    def requests(self) -> DataFrame:
        return ops.notice_requests(self.selected, self.notice_base, self.is_sukuk, keep=("valid_from", "valid_to"))

    def _page_versions(self, pages: DataFrame) -> DataFrame:
        """Usable pages with their span as a text, which the page walkers hand on unread."""
        versions = history.spans(page_fetches(pages), ["url"], "fetched_at", ["usable", "html"]).filter("usable")
        ends = [F.unix_micros(end).cast("string") for end in ("valid_from", "valid_to")]
        return versions.select("url", F.concat_ws(" ", *ends).alias("version"), "html")

    @cached_property
    def notice_pages(self) -> DataFrame:
        return self._page_versions(self.pages.join(self.candidate_urls, "url", "left_semi"))

    @cached_property
    def attached(self) -> DataFrame:
        """Every version of the requested pages. Issuers change with the feed, so they are added to the records."""
        notices = self.requests.select("disclosure_index", "url", "is_sukuk", F.lit(None).cast("string").alias("issuer")).distinct()
        return notices.join(self.notice_pages, "url")

    @cached_property
    def windowed(self) -> DataFrame:
        return ops.notice_window(self.parsed, "disclosure_index, version")

    @cached_property
    def search_results(self) -> DataFrame:
        return _with_span(extract.extract_search_results(self._page_versions(self.pages.filter("kind = 'search'"))))

    @cached_property
    def hints(self) -> DataFrame:
        return history.hint_spans(ops.rated_hits(self.search_results))

    @cached_property
    def rows(self) -> DataFrame:
        """The notice row of every page version, for each hint it had."""
        versions = _with_span(ops.notice_rows(self.windowed).filter("_notice"))
        hints = history.other_span(self.hints.withColumnRenamed("isin", "_hint_isin"))
        return history.common_time(ops.evaluate_notices(versions, hints, self.as_of, self.schedule_tables))

    @cached_property
    def securities(self) -> DataFrame:
        records = ops.security_master(self.accepted, keep=("valid_from", "valid_to")).drop("ISSUER_CODE")
        issuers = history.other_span(self.requests.select("disclosure_index", F.col("issuer").alias("ISSUER_CODE"), "valid_from", "valid_to"))
        known = history.common_time(records.join(issuers, "disclosure_index"))
        return history.merge_spans(known, ["disclosure_index"], [name for name in ops.SECURITY_COLUMNS if name != "disclosure_index"])
