"""Steps of the public-offering registry.

Listing entries with a "new" badge lead to company pages whose offer table
becomes a typed record. New codes are added to the stored registry (stored
rows always win) and pending first-trading dates are refreshed from the
latest company pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import parse_offer_price, parse_share_count

# Registry columns and the offer-table label each comes from.
REGISTRY_LABELS = (
    ("code", "Bist Kodu"),
    ("offer_dates", "Halka Arz Tarihi"),
    ("offer_price", "Halka Arz Fiyatı/Aralığı"),
    ("distribution", "Dağıtım Yöntemi"),
    ("shares", "Pay"),
    ("market", "Pazar"),
    ("listing_date", "Bist İlk İşlem Tarihi"),
    ("issuer", "İhraççı"),
)
LABEL_OF = dict(REGISTRY_LABELS)
REGISTRY_COLUMNS = (*(c for c, _ in REGISTRY_LABELS), "extra", "url")

# First-trading date of an offering whose listing is still being prepared.
PENDING_LISTING = "Hazırlanıyor..."
# Code of a record whose page names none.
UNKNOWN_CODE = "Unknown"

# Places in which a repeated code is looked up.
CODE_PARTS = 32

IPO_REASONS = ("PAGE_UNAVAILABLE", "MISSING_TITLE", "BAD_SHARE_COUNT", "DUPLICATE_CODE")


def filter_new_ipos(listing: DataFrame) -> DataFrame:
    """Listing entries with the new badge and a link."""
    return listing.filter(F.col("is_new") & F.col("link").isNotNull()).select("url", "entry_pos", "link", "issuer")


def clean_ipo_fields(fields: DataFrame) -> DataFrame:
    """Drop broker rows (label contains ``arac``) and cut two characters off the other labels."""
    keep = fields.filter(F.col("label").isNull() | ~F.lower("label").contains("arac"))
    return keep.select("url", "row_pos", F.expr("substring(label, 1, length(label) - 2)").alias("label"), "value")


def ipo_attribute_map(clean: DataFrame) -> DataFrame:
    """One label-to-value map per page; a repeated label keeps its last value.

    The rows of one page (its offer table) are gathered, sorted by label and
    position, and the last entry of each label is kept.
    """
    entry = F.when(F.col("label").isNotNull(), F.struct("label", "row_pos", "value"))
    grouped = clean.groupBy("url").agg(F.array_sort(F.collect_list(entry)).alias("_rows"))
    rows = F.col("_rows")
    last = F.filter(
        rows, lambda x, i: (i + 1 == F.size(rows)) | (F.try_element_at(rows, i + 2)["label"] != x["label"])
    )
    pairs = F.transform(last, lambda x: F.struct(x["label"], x["value"]))
    return grouped.select("url", F.map_from_entries(pairs).alias("attributes"))


def _attr(label: str) -> Column:
    return F.try_element_at(F.col("attributes"), F.lit(label))


def extra_labels(attributes: Column) -> Column:
    """The labels that have no column of their own."""
    known = F.array(*[F.lit(label) for _, label in REGISTRY_LABELS])
    return F.map_filter(attributes, lambda k, v: ~F.array_contains(known, k))


def ipo_records(new_entries: DataFrame, attribute_maps: DataFrame) -> DataFrame:
    """Typed records of new entries whose company page was read.

    The issuer is the listing title; the code is the page's ``Bist Kodu`` or
    ``Unknown``; the price and share count are parsed from their text.
    """
    joined = new_entries.join(attribute_maps.withColumnRenamed("url", "_page"), F.col("link") == F.col("_page"))
    return joined.select(
        F.coalesce(_attr(LABEL_OF["code"]), F.lit(UNKNOWN_CODE)).alias("code"),
        _attr(LABEL_OF["offer_dates"]).alias("offer_dates"),
        parse_offer_price(_attr(LABEL_OF["offer_price"])).alias("offer_price"),
        _attr(LABEL_OF["distribution"]).alias("distribution"),
        parse_share_count(_attr(LABEL_OF["shares"])).alias("shares"),
        _attr(LABEL_OF["market"]).alias("market"),
        _attr(LABEL_OF["listing_date"]).alias("listing_date"),
        F.col("issuer"),
        extra_labels(F.col("attributes")).alias("extra"),
        F.col("link").alias("url"),
        _attr(LABEL_OF["shares"]).alias("_shares_raw"),
        "entry_pos",
        F.col("url").alias("_listing_url"),
    )


def share_count_problem() -> Column:
    """A share count that is present but not an integer."""
    return F.col("_shares_raw").isNotNull() & F.col("shares").isNull()


def repeated_codes(records: DataFrame) -> DataFrame:
    """``records`` with ``repeated``: whether another record has the same code.

    Codes are counted before they are shuffled, and only those that repeat meet
    the records again. Each of them does so in ``CODE_PARTS`` places, as many
    records can share one code, above all ``Unknown``.
    """
    counts = records.groupBy("code").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    parts = F.explode(F.sequence(F.lit(0), F.lit(CODE_PARTS - 1)))
    places = counts.select("code", parts.alias("_part"), F.lit(True).alias("_again"))
    placed = records.withColumn("_part", F.pmod(F.xxhash64("url", "_listing_url", "entry_pos"), F.lit(CODE_PARTS)).cast("int"))
    joined = placed.join(places, ["code", "_part"], "left")
    return joined.withColumn("repeated", F.coalesce("_again", F.lit(False))).drop("_part", "_again")


def ipo_rejects(listing_pages: DataFrame, records: DataFrame) -> DataFrame:
    """Listing pages and new entries the registry cannot accept, one reason each.

    PAGE_UNAVAILABLE for a listing page whose latest fetch is unusable (key:
    its url). For new entries whose company page was read (key: the link), the
    first of MISSING_TITLE, BAD_SHARE_COUNT and DUPLICATE_CODE; all records
    sharing a code are rejected. A link listed several times reports its first
    reason.
    """
    failed_pages = listing_pages.filter(~F.col("usable")).select(
        F.col("url").alias("record_key"), F.lit(0).alias("_rank")
    )
    per_record = repeated_codes(records).select(
        F.col("url").alias("record_key"),
        F.when(F.col("issuer").isNull(), F.lit(1)).when(share_count_problem(), F.lit(2)).when(F.col("repeated"), F.lit(3)).alias("_rank"),
    )
    ranks = failed_pages.unionByName(per_record).filter(F.col("_rank").isNotNull())
    first = ranks.groupBy("record_key").agg(F.min("_rank").alias("_rank"))
    reason = F.element_at(F.array(*[F.lit(r) for r in IPO_REASONS]), F.col("_rank") + 1)
    return first.select(F.lit("ipos").alias("pipeline"), "record_key", reason.alias("reason"))


def accepted_records(records: DataFrame, rejects: DataFrame) -> DataFrame:
    """Records whose link is not rejected, in registry columns."""
    rejected = rejects.select(F.col("record_key").alias("url"))
    return records.join(rejected, "url", "left_anti").select(*REGISTRY_COLUMNS)


def merge_new_ipos(registry: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert-only merge: stored rows unchanged, plus batch rows with new codes."""
    stored = registry.select(*REGISTRY_COLUMNS)
    new = batch.select(*REGISTRY_COLUMNS).join(stored.select("code"), "code", "left_anti")
    return stored.unionByName(new.select(*REGISTRY_COLUMNS))


def pending_listings(registry: DataFrame) -> DataFrame:
    """Rows whose first-trading date is exactly the pending sentinel."""
    return registry.filter(F.col("listing_date") == PENDING_LISTING)


def first_listing_dates(fields: DataFrame) -> DataFrame:
    """Per company page, the value of the first row whose raw label names the first-trading date."""
    hits = fields.filter(F.col("label").contains(LABEL_OF["listing_date"]))
    return hits.groupBy("url").agg(F.min_by("value", "row_pos").alias("_page_listing_date"))


def refresh_listing_dates(registry: DataFrame, fields: DataFrame) -> DataFrame:
    """Pending rows take the first-trading date their latest page shows.

    Any text is accepted; rows without a page match, not pending, or with no
    listing date keep their values. Applying it twice changes nothing more.
    """
    dates = first_listing_dates(fields)
    joined = registry.join(dates, "url", "left")
    refreshed = F.when(
        (F.col("listing_date") == PENDING_LISTING) & F.col("_page_listing_date").isNotNull(),
        F.col("_page_listing_date"),
    ).otherwise(F.col("listing_date"))
    return joined.withColumn("listing_date", refreshed).select(*REGISTRY_COLUMNS)
