"""What the crawler must fetch next for the bond and offering jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.ipos import pending_listings

# Kinds of pages in the order in which they are named if several jobs need one.
PAGE_KINDS = ("notice", "search", "ipo_list", "ipo_detail")


def _needs(urls: DataFrame, column: str, kind: str, refresh: bool = False) -> DataFrame:
    return urls.select(F.col(column).alias("url"), F.lit(PAGE_KINDS.index(kind)).alias("rank"), F.lit(refresh).alias("refresh"))


def bond_page_needs(requests: DataFrame, rows: DataFrame, search_url: str) -> DataFrame:
    """Pages that a bond run needs: every requested notice, and searches for the rates that notices lack.

    ``rows`` are the evaluated rows of the notices that were read. ``search_url`` has ``{}`` in place of the ISIN.
    """
    before, after = search_url.split("{}")
    lacking = rows.filter("_kept AND fallback AND isin IS NOT NULL")
    searches = lacking.select(F.concat(F.lit(before), "isin", F.lit(after)).alias("url"))
    return _needs(requests, "url", "notice").unionByName(_needs(searches, "url", "search"))


def ipo_page_needs(pages: DataFrame, new_entries: DataFrame, registry: DataFrame) -> DataFrame:
    """Pages that a registry run needs: archive pages, pages of new offers and those of pending listings.

    Archive pages and pages of pending listings change, so each run reads them afresh.
    """
    archive = _needs(pages.filter("kind = 'ipo_list'").select("url").distinct(), "url", "ipo_list", refresh=True)
    pending = _needs(pending_listings(registry), "url", "ipo_detail", refresh=True)
    return archive.unionByName(_needs(new_entries, "link", "ipo_detail")).unionByName(pending)


def pages_to_fetch(needs: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per needed URL that was never fetched, failed, or is due again.

    ``latest`` is the latest fetch of every landed URL. The first kind that needs
    the page and the first reason that applies are given. A missing URL needs nothing.
    """
    wanted = needs.filter("url IS NOT NULL").groupBy("url").agg(F.min("rank").alias("rank"), F.bool_or("refresh").alias("refresh"))
    joined = wanted.join(latest.select("url", "usable", "fetched_at"), "url", "left")
    reason = (
        F.when(F.col("usable").isNull(), F.lit("NEVER_FETCHED"))
        .when(~F.col("usable"), F.lit("FETCH_FAILED"))
        .when(F.col("refresh"), F.lit("REFRESH"))
    )
    kind = F.element_at(F.array(*[F.lit(name) for name in PAGE_KINDS]), F.col("rank") + 1)
    return joined.select("url", kind.alias("kind"), reason.alias("reason"), F.col("fetched_at").alias("last_fetched_at")).filter("reason IS NOT NULL")
