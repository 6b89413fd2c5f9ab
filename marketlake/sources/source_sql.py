"""DuckDB SQL stating what the source queries return, over the landed tables.

Tables are views named ``disclosure_feed``, ``page_snapshots`` and
``ipo_store``. Tests compare these statements with the Spark readers.
"""

from __future__ import annotations

DISCLOSURES_SQL = """
SELECT disclosure_index, publish_date, company_name, title, summary, stock_codes, landed_at FROM (
    SELECT basic.disclosureIndex AS disclosure_index, basic.publishDate AS publish_date,
           basic.companyName AS company_name, basic.title AS title, basic.summary AS summary,
           basic.stockCodes AS stock_codes, landed_at,
           row_number() OVER (PARTITION BY basic.disclosureIndex ORDER BY landed_at DESC) AS rn
    FROM disclosure_feed
) WHERE rn = 1
"""

LATEST_PAGES_SQL = """
WITH top AS (
    SELECT * FROM page_snapshots p
    WHERE fetched_at = (SELECT max(fetched_at) FROM page_snapshots q WHERE q.url = p.url)
),
grouped AS (
    SELECT url, fetched_at, min(kind) AS kind, count(*) AS n, count(status) AS n_status,
           min(status) AS status_lo, max(status) AS status_hi,
           count(html) AS n_html, count(DISTINCT html) AS distinct_html, min(html) AS html_one
    FROM top GROUP BY url, fetched_at
)
SELECT url, kind, fetched_at,
       CASE WHEN n_status = n AND status_lo = status_hi THEN status_lo END AS status,
       CASE WHEN n_status = n AND status_lo = 200 AND status_hi = 200 AND n_html = n AND distinct_html = 1
            THEN html_one END AS html,
       coalesce(n_status = n AND status_lo = 200 AND status_hi = 200 AND n_html = n AND distinct_html = 1, false) AS usable
FROM grouped
"""

# The stored registry; a bare NaN (not valid JSON) is read as null first.
STORED_REGISTRY_SQL = """
WITH entries AS (
    SELECT regexp_replace(entry_json, ':\\s*NaN\\s*([,}])', ': null\\1', 'g') AS js FROM ipo_store
),
coded AS (
    SELECT js, unnest(json_keys(js)) AS code FROM entries
),
parts AS (
    SELECT code,
           json_extract(js, '$."' || code || '"[0]') AS attrs,
           json_extract_string(js, '$."' || code || '"[1]') AS url
    FROM coded
)
SELECT code,
       json_extract_string(attrs, '$."Halka Arz Tarihi"') AS offer_dates,
       TRY_CAST(json_extract_string(attrs, '$."Halka Arz Fiyatı/Aralığı"') AS DOUBLE) AS offer_price,
       json_extract_string(attrs, '$."Dağıtım Yöntemi"') AS distribution,
       TRY_CAST(json_extract_string(attrs, '$."Pay"') AS BIGINT) AS shares,
       json_extract_string(attrs, '$."Pazar"') AS market,
       json_extract_string(attrs, '$."Bist İlk İşlem Tarihi"') AS listing_date,
       json_extract_string(attrs, '$."İhraççı"') AS issuer,
       map_from_entries([
           {'key': k, 'value': json_extract_string(attrs, '$."' || k || '"')}
           FOR k IN json_keys(attrs)
           IF k NOT IN ('Bist Kodu', 'Halka Arz Tarihi', 'Halka Arz Fiyatı/Aralığı', 'Dağıtım Yöntemi',
                        'Pay', 'Pazar', 'Bist İlk İşlem Tarihi', 'İhraççı')
       ]) AS extra,
       url
FROM parts
"""

PENDING_LISTINGS_SQL = f"""
SELECT * FROM ({STORED_REGISTRY_SQL}) WHERE listing_date = 'Hazırlanıyor...'
"""
