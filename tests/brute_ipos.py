"""The registry job in plain Python and DuckDB, used to check the Spark job."""

from __future__ import annotations

import json
import math
import os
import re

import duckdb
import pandas as pd

from marketlake.operators.page_parsing import ipo_fields, ipo_listing, parse_html
from tests.brute_bonds import latest_pages

COLUMNS = {
    "Bist Kodu": "code",
    "Halka Arz Tarihi": "offer_dates",
    "Halka Arz Fiyatı/Aralığı": "offer_price",
    "Dağıtım Yöntemi": "distribution",
    "Pay": "shares",
    "Pazar": "market",
    "Bist İlk İşlem Tarihi": "listing_date",
    "İhraççı": "issuer",
}
PENDING = "Hazırlanıyor..."

# The value of every label of each company page: brokers are left out, a label ends two characters early, the last row counts.
ATTRIBUTES_SQL = """
    SELECT url, left(label, greatest(length(label) - 2, 0)) AS name, arg_max(value, row_pos) AS value
    FROM offer_rows
    WHERE NOT contains(lower(label), 'arac')
    GROUP BY ALL
"""


def eu(text):
    t = text.replace(".", "").replace(",", ".")
    return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None


def shares_of(text):
    t = text.split(" ")[0].replace(",", "")
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None


def as_row(code, attrs, url):
    row = {c: None for c in COLUMNS.values()}
    row["code"] = code
    extra = {}
    for label, value in attrs.items():
        if label in COLUMNS and label != "Bist Kodu":
            row[COLUMNS[label]] = value
        elif label not in COLUMNS:
            extra[label] = value
    row["extra"] = extra
    row["url"] = url
    return row


def stored_rows(entries):
    rows = {}
    for text in entries:
        for code, (attrs, url) in json.loads(text).items():
            row = as_row(code, {k: v for k, v in attrs.items()}, url)
            price = attrs.get("Halka Arz Fiyatı/Aralığı")
            row["offer_price"] = None if price is None or (isinstance(price, float) and math.isnan(price)) else float(price)
            shares = attrs.get("Pay")
            row["shares"] = None if shares is None or (isinstance(shares, float) and math.isnan(shares)) else int(shares)
            rows[code] = row
    return rows


def run(tables_dir: str):
    pages = pd.read_parquet(os.path.join(tables_dir, "page_snapshots.parquet"))
    store = pd.read_parquet(os.path.join(tables_dir, "ipo_store.parquet"))
    kinds = dict(zip(pages.url, pages.kind))
    latest = latest_pages(pages)
    rejects = {}
    entries = []
    for url, html in latest.items():
        if kinds[url] != "ipo_list":
            continue
        if html is None:
            rejects[url] = "PAGE_UNAVAILABLE"
            continue
        entries.extend(e for e in ipo_listing(parse_html(html)) if e[1] and e[2] is not None)
    company = {}
    for url, html in latest.items():
        if kinds[url] == "ipo_detail" and html is not None:
            found = ipo_fields(parse_html(html))
            if found is not None:
                company[url] = found
    offer_rows = pd.DataFrame([(url, *row) for url, rows in company.items() for row in rows if row[0] is not None], columns=["url", "row_pos", "label", "value"])
    attributes = {url: {} for url in company}
    for url, name, value in duckdb.query(ATTRIBUTES_SQL).fetchall():
        attributes[url][name] = value
    records = []
    for _, _, link, issuer in entries:
        if link not in company:
            continue
        if issuer is None:
            rejects.setdefault(link, "MISSING_TITLE")
        info = attributes[link]
        row = as_row(info.get("Bist Kodu", "Unknown"), info, link)
        row["issuer"] = issuer
        price = info.get("Halka Arz Fiyatı/Aralığı")
        row["offer_price"] = None if price is None else eu(price.split(" ")[0])
        pay = info.get("Pay")
        row["shares"] = None if pay is None else shares_of(pay)
        row["_bad_shares"] = pay is not None and row["shares"] is None
        records.append(row)
    codes = [r["code"] for r in records]
    for r in records:
        if r["_bad_shares"]:
            reason = "BAD_SHARE_COUNT"
        elif codes.count(r["code"]) > 1:
            reason = "DUPLICATE_CODE"
        else:
            continue
        order = ("MISSING_TITLE", "BAD_SHARE_COUNT", "DUPLICATE_CODE")
        if r["url"] not in rejects or order.index(reason) < order.index(rejects[r["url"]]):
            rejects[r["url"]] = reason
    stored = stored_rows(store.entry_json)
    merged = dict(stored)
    for r in records:
        if r["url"] not in rejects and r["code"] not in merged:
            merged[r["code"]] = {k: v for k, v in r.items() if not k.startswith("_")}

    def refresh(rows):
        out = []
        for row in rows.values():
            row = dict(row)
            if row["listing_date"] == PENDING and row["url"] in company:
                for pos, label, value in company[row["url"]]:
                    if pos is not None and "Bist İlk İşlem Tarihi" in label:
                        row["listing_date"] = value
                        break
            out.append(row)
        return out

    return {
        "records": [{k: v for k, v in r.items() if not k.startswith("_")} for r in records],
        "rejects": [("ipos", k, v) for k, v in rejects.items()],
        "stored": list(stored.values()),
        "registry": refresh(merged),
        "refreshed_store": refresh(stored),
    }
