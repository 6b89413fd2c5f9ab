"""Page-table jobs: landed pages in, rows of raw strings out.

Pages are filtered and joined before they reach Python, because the batch
functions are opaque to the optimizer; only the key and the HTML cross into
the worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.config import CASHFLOW_TABLE_POSITION, SCHEDULE_TABLE_COUNT
from marketlake.operators import page_parsing as pp


def _version(pages: DataFrame) -> Column:
    return F.col("version") if "version" in pages.columns else F.lit(None).cast("string").alias("version")


def parse_notice_pages(
    pages: DataFrame,
    schedule_tables: int = SCHEDULE_TABLE_COUNT,
    cash_position: int = CASHFLOW_TABLE_POSITION,
) -> DataFrame:
    """Parse each (disclosure_index, issuer, is_sukuk, html) notice page once.

    Rows with ``part = 'field'`` carry table_count, row_pos, label, value (one
    all-NULL row for a page without label rows). Pages with at least
    ``schedule_tables`` tables also give ``part = 'cash'`` rows from the
    cash-flow table: row_pos, cells, row_count and the page's bad/has_* flags
    (one row with NULL row_pos when the table yields no data row). Pages may
    have a ``version`` text, which is handed on.
    """
    return pages.select("disclosure_index", "issuer", "is_sukuk", _version(pages), "html").mapInPandas(
        pp.notice_batches(schedule_tables, cash_position), pp.NOTICE_PARSE_SCHEMA
    )


def extract_notice_fields(parsed: DataFrame) -> DataFrame:
    """Label and value rows of each notice page, with its table count."""
    return parsed.filter(F.col("part") == "field").select(
        "disclosure_index", "table_count", "row_pos", "label", "value"
    )


def extract_cashflow_rows(parsed: DataFrame) -> DataFrame:
    """Cash-flow rows keyed by header, with the page's ``bad`` flag."""
    return parsed.filter(F.col("part") == "cash").select(
        "disclosure_index",
        "row_pos",
        F.when(~F.col("bad"), F.col("cells")).alias("cells"),
        "bad",
    ).filter(F.col("row_pos").isNotNull() | F.col("bad"))


def extract_search_results(search_pages: DataFrame) -> DataFrame:
    """Results of usable search pages, with the ISIN quoted in the page URL and the page's ``version`` if it has one."""
    rows = search_pages.select("url", _version(search_pages), "html").mapInPandas(pp.search_batches, pp.SEARCH_SCHEMA)
    kept = ["version"] if "version" in search_pages.columns else []
    isin = F.regexp_extract("url", r'"([^"]*)"', 1)
    return rows.select(
        "url", F.when(F.col("url").rlike('"[^"]*"'), isin).alias("isin"), "result_pos", "link", "title", *kept
    )


def extract_ipo_listing(listing_pages: DataFrame) -> DataFrame:
    """Entries of usable offering archive pages: badge, link, issuer title."""
    return listing_pages.select("url", "html").mapInPandas(pp.listing_batches, pp.LISTING_SCHEMA)


def extract_ipo_fields(company_pages: DataFrame) -> DataFrame:
    """Offer-table rows of usable company pages."""
    return company_pages.select("url", "html").mapInPandas(pp.ipo_field_batches, pp.IPO_FIELDS_SCHEMA)
