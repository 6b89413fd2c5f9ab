"""A plain-Python bond job, record by record, used to check the Spark job.

It walks the same parsed pages but applies every rule imperatively, one
notice at a time, turning each failure into a reason.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import unicodedata

import pandas as pd

from marketlake.operators.page_parsing import (
    ANNUAL_RATE_HEADER,
    PAYMENT_DATE_HEADER,
    PERIODIC_RATE_HEADER,
    cashflow_table,
    notice_fields,
    parse_html,
    search_results,
)

TITLE = "Pay Dışında Sermaye Piyasası Aracı İşlemlerine İlişkin Bildirim (Faiz İçeren)"
BASE = "https://notices.example/tr/Bildirim/"
LABELS = {
    "isin": "ISIN Kodu",
    "maturity": "Vade Tarihi",
    "currency": "Döviz Cinsi",
    "issue_price": "İhraç Fiyatı",
    "annual_rate": "Faiz Oranı - Yıllık Basit (%)",
    "nominal": "Satışı Gerçekleştirilen Nominal Tutar",
    "sale_date": "Satışın Tamamlanma Tarihi",
    "coupon_count": "Kupon Sayısı",
    "spread": "Ek Getiri (%)",
    "frequency": "Kupon Ödeme Sıklığı",
}


class Reject(Exception):
    pass


def fold(s):
    return unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii").lower()


def eu(v):
    if v is None:
        return None
    if isinstance(v, float):
        return v
    t = v.replace(".", "").replace(",", ".")
    return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None


def ddate(v):
    if v is None or not re.fullmatch(r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}", v):
        return None
    d, m, y = (int(x) for x in v.split("."))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def bad_date(v):
    return v not in (None, "") and ddate(v) is None


def integer(v):
    return int(v) if v is not None and re.fullmatch(r"[+-]?[0-9]+", v) else None


def latest_pages(pages: pd.DataFrame) -> dict:
    out = {}
    for url, grp in pages.groupby("url"):
        top = grp[grp.fetched_at == grp.fetched_at.max()]
        statuses = set(top.status.tolist())
        htmls = top.html.tolist()
        ok = statuses == {200} and all(h is not None for h in htmls) and len(set(htmls)) == 1
        out[url] = htmls[0] if ok else None
    return out


def hints_by_isin(latest: dict, kinds: dict) -> dict:
    found = {}
    for url, html in sorted(latest.items()):
        if html is None or kinds[url] != "search" or '"' not in url:
            continue
        isin = url.split('"')[1]
        for pos, link, title in search_results(parse_html(html)):
            m = re.search(r"([0-9]+(\.[0-9]+)?)", title)
            if "cbonds.com" in link and m:
                cand = (pos, url, float(m.group(1)))
                if isin not in found or cand[:2] < found[isin][:2]:
                    found[isin] = cand
                break
    return {k: v[2] for k, v in found.items()}


def run(tables_dir: str, as_of: dt.date):
    feed = pd.read_parquet(os.path.join(tables_dir, "disclosure_feed.parquet"))
    pages = pd.read_parquet(os.path.join(tables_dir, "page_snapshots.parquet"))
    latest = latest_pages(pages)
    kinds = dict(zip(pages.url, pages.kind))
    hints = hints_by_isin(latest, kinds)
    newest = {}
    for basic, landed in zip(feed.basic, feed.landed_at):
        idx = basic["disclosureIndex"]
        if idx not in newest or landed > newest[idx][1]:
            newest[idx] = (basic, landed)
    securities, coupons, rejects = [], [], []
    for idx, (basic, _) in newest.items():
        if basic["title"] != TITLE or basic["summary"] is None:
            continue
        s = fold(basic["summary"])
        if not (("ihrac" in s or "tamamlanmasi" in s) and "itfa" not in s):
            continue
        codes = basic["stockCodes"]
        issuer = None if codes is None else codes.split(",")[0].strip()
        try:
            sec, cps = notice(idx, issuer, latest.get(BASE + str(idx)), hints, as_of)
            securities.append(sec)
            coupons.extend(cps)
        except Reject as r:
            rejects.append(("bonds", str(idx), str(r)))
    return securities, coupons, rejects


def notice(idx, issuer, html, hints, as_of):
    if html is None:
        raise Reject("PAGE_UNAVAILABLE")
    doc = parse_html(html)
    rows = notice_fields(doc)
    terms = {}
    for col, label in LABELS.items():
        terms[col] = None
        for _, lab, value in rows:
            if label in lab:
                if value is None:
                    raise Reject("MISSING_VALUE_CELL")
                terms[col] = value
                break
    tables = len(doc.find_all("table"))
    simple = tables < 10
    cur, cnt, spread_raw = terms["currency"], terms["coupon_count"], terms["spread"]
    out_coupons = []
    if simple:
        coupon = eu(terms["annual_rate"]) if terms["annual_rate"] is not None else 0.0
        f = terms["frequency"]
        if f is None or f == "Diğer":
            freq = 0
        elif f == "Tek Kupon":
            freq = 1
        elif integer(f) is not None:
            freq = integer(f)
        else:
            raise Reject("BAD_FREQUENCY")
        if cnt is not None and integer(cnt) is None:
            raise Reject("BAD_COUPON_COUNT")
        if cnt is None and cur == "TRY":
            raise Reject("BAD_COUPON_COUNT")
        if cur != "TRY":
            itype = "EUROBOND"
        elif integer(cnt) == 0:
            itype = "CORP_DISCOUNTED"
        else:
            itype = "CORP_FIXED_COUPON"
        if cnt is not None and integer(cnt) != 0:
            out_coupons.append((idx, terms["isin"], ddate(terms["maturity"]), coupon))
        pay_dates = []
    else:
        words = {"tek kupon": 1, "yıllık": 1, "6 ayda bir": 2, "3 ayda bir": 4, "aylık": 12}
        freq = words.get(terms["frequency"].lower(), 0) if terms["frequency"] is not None else 0
        cash = cashflow_table(doc, 6)
        if cash["bad"]:
            raise Reject("BAD_SCHEDULE")
        kept = cash["rows"][:-1]
        fallback = not cash["has_periodic"]
        hint = hints.get(terms["isin"]) if fallback else None
        if terms["annual_rate"] is None:
            if not kept or (not cash["has_annual"] and not fallback):
                raise Reject("BAD_SCHEDULE")
            coupon = hint if fallback else eu(kept[0].get(ANNUAL_RATE_HEADER))
        else:
            coupon = eu(terms["annual_rate"])
        if fallback and hint is not None and freq == 0:
            raise Reject("ZERO_FREQUENCY")
        periodic = (hint / freq) if (fallback and hint is not None) else None
        pay_dates = [r.get(PAYMENT_DATE_HEADER) for r in kept]
        if cnt is not None:
            for r in kept:
                rate = periodic if fallback else eu(r.get(PERIODIC_RATE_HEADER))
                out_coupons.append((idx, terms["isin"], ddate(r.get(PAYMENT_DATE_HEADER)), rate))
        if cur != "TRY":
            itype = "EUROBOND"
        elif freq == 0:
            itype = "CORP_DISCOUNTED"
        elif spread_raw is None:
            itype = "CORP_FIXED_COUPON"
        else:
            itype = "CORP_FLOATING"
    if bad_date(terms["maturity"]) or bad_date(terms["sale_date"]) or any(bad_date(d) for d in pay_dates):
        raise Reject("BAD_DATE")
    price = terms["issue_price"]
    if price is not None and eu(price) is None:
        raise Reject("BAD_ISSUE_PRICE")
    basis = {"TRY": "ACTL365", "EUR": "EU30360"}.get(cur, "US30360")
    spread = 0.0 if spread_raw in (None, "-") else eu(spread_raw)
    sec = (
        idx,
        terms["isin"],
        itype,
        ddate(terms["maturity"]),
        cur,
        freq,
        coupon,
        spread,
        issuer,
        0,
        ddate(terms["sale_date"]) if terms["sale_date"] is not None else as_of,
        basis,
        eu(price) * 100 if price is not None else 100.0,
        eu(terms["nominal"]),
        None,
        None,
    )
    return sec, out_coupons
