"""Offering registry job: listing and company pages merged into the stored registry."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import parse_offer_price, parse_share_count
from marketlake.operators import extract
from marketlake.operators import ipos as ops
from marketlake.operators import page_parsing as pp
from marketlake.plans.materialize import materialize
from marketlake.sources.pages import latest_page_snapshots
from marketlake.sources.registry import read_ipo_registry


PARSED_PAGE_SCHEMA = (
    "url string, kind string, fetched_at timestamp, usable boolean, checksum string, "
    "entries array<struct<entry_pos:int,is_new:boolean,link:string,issuer:string>>, fields array<struct<row_pos:int,label:string,value:string>>"
)


@dataclass
class IpoPlan:
    """The stages of the registry job over landed pages and stored entries.

    ``pages`` are page snapshots; ``store_entries`` has an ``entry_json``
    column holding the stored registry. Company pages are parsed once and
    serve both the new records and the refresh of pending dates. With
    ``materialize=True`` the parsed listing entries and company-page fields
    are checkpointed, so that writing the registry and then its rejects
    parses each page once.
    """

    pages: DataFrame
    store_entries: DataFrame
    materialize: bool = False

    @cached_property
    def listing_pages(self) -> DataFrame:
        return latest_page_snapshots(self.pages, kind="ipo_list")

    @cached_property
    def listing(self) -> DataFrame:
        listing = extract.extract_ipo_listing(self.listing_pages.filter("usable"))
        return materialize(listing) if self.materialize else listing

    @cached_property
    def new_entries(self) -> DataFrame:
        return ops.filter_new_ipos(self.listing)

    @cached_property
    def company_pages(self) -> DataFrame:
        return latest_page_snapshots(self.pages, kind="ipo_detail").filter("usable")

    @cached_property
    def fields(self) -> DataFrame:
        fields = extract.extract_ipo_fields(self.company_pages)
        return materialize(fields) if self.materialize else fields

    @cached_property
    def clean_fields(self) -> DataFrame:
        return ops.clean_ipo_fields(self.fields)

    @cached_property
    def attribute_maps(self) -> DataFrame:
        return ops.ipo_attribute_map(self.clean_fields)

    @cached_property
    def records(self) -> DataFrame:
        return ops.ipo_records(self.new_entries, self.attribute_maps)

    @cached_property
    def rejects(self) -> DataFrame:
        return ops.ipo_rejects(self.listing_pages, self.records)

    @cached_property
    def batch(self) -> DataFrame:
        return ops.accepted_records(self.records, self.rejects)

    @cached_property
    def stored(self) -> DataFrame:
        return read_ipo_registry(self.store_entries)

    @cached_property
    def merged(self) -> DataFrame:
        return ops.merge_new_ipos(self.stored, self.batch)

    @cached_property
    def registry(self) -> DataFrame:
        return ops.refresh_listing_dates(self.merged, self.fields)

    @cached_property
    def refreshed_store(self) -> DataFrame:
        return ops.refresh_listing_dates(self.stored, self.fields)

    @cached_property
    def offer_prices(self) -> DataFrame:
        raw = F.try_element_at(F.col("attributes"), F.lit(ops.LABEL_OF["offer_price"]))
        return self.attribute_maps.select("url", raw.alias("raw"), parse_offer_price(raw).alias("offer_price"))

    @cached_property
    def share_counts(self) -> DataFrame:
        raw = F.try_element_at(F.col("attributes"), F.lit(ops.LABEL_OF["shares"]))
        shares = parse_share_count(raw)
        return self.attribute_maps.select(
            "url", raw.alias("raw"), shares.alias("shares"), (raw.isNotNull() & shares.isNull()).alias("bad")
        )


def parse_ipo_pages(pages: DataFrame) -> DataFrame:
    """The latest fetch of each offering page in ``pages`` with what was read from it, one row per URL.

    ``entries`` holds the listing entries of an archive page and ``fields`` the
    offer table of a company page (NULL without one). The checksum stands for the
    body, so that fetches of the same time can still be compared later.
    """
    latest = latest_page_snapshots(pages.filter(F.col("kind").isin("ipo_list", "ipo_detail")))
    latest = latest.select("url", "kind", "fetched_at", "usable", "html", F.sha2(F.col("html").cast("binary"), 256).alias("checksum"))
    return latest.mapInPandas(pp.ipo_page_batches, PARSED_PAGE_SCHEMA)


@dataclass
class ParsedIpoPlan(IpoPlan):
    """The registry job over pages that :func:`parse_ipo_pages` has read, in one or several runs.

    ``pages`` may hold a URL several times; its latest fetch counts, by the
    rules of ``latest_page_snapshots``.
    """

    @cached_property
    def latest(self) -> DataFrame:
        newest = F.rank().over(Window.partitionBy("url").orderBy(F.col("fetched_at").desc()))
        top = self.pages.withColumn("_rank", newest).filter("_rank = 1")
        agreed = F.bool_and("usable") & (F.min("checksum") == F.max("checksum"))
        latest = top.groupBy("url").agg(F.max("kind").alias("kind"), agreed.alias("usable"), F.first("entries", True).alias("entries"), F.first("fields", True).alias("fields"))
        return materialize(latest) if self.materialize else latest

    @cached_property
    def listing_pages(self) -> DataFrame:
        return self.latest.filter("kind = 'ipo_list'").select("url", F.coalesce("usable", F.lit(False)).alias("usable"))

    @cached_property
    def listing(self) -> DataFrame:
        return self.latest.filter("kind = 'ipo_list' AND usable").select("url", F.inline("entries"))

    @cached_property
    def fields(self) -> DataFrame:
        return self.latest.filter("kind = 'ipo_detail' AND usable").select("url", F.inline("fields"))
