"""DuckDB SQL stating what the price queries return, over the landed tables.

The statements read the tables as views named ``price_requests``,
``price_bars`` and ``holidays`` and use the default run date of 2026-01-01.
They are written the way SQL states it (an alias join, EXISTS, ASOF JOIN),
independently of the Spark plans, so tests can compare the two.
"""

from __future__ import annotations

_AS_OF = "DATE '2026-01-01'"

# Commodity aliases in list order, as a VALUES table.
_ALIASES = """(VALUES
    (1, 'cotton', 'CT=F'), (2, 'sugar', 'SB=F'), (3, 'coffee', 'KC=F'), (4, 'crude', 'CL=F'),
    (5, 'woil', 'CL=F'), (6, 'brent', 'BZ=F'), (7, 'cattle', 'LE=F'), (8, 'feeder', 'LE=F'),
    (9, 'cocoa', 'CC=F'), (10, 'copper', 'HG=F'), (11, 'corn', 'ZC=F'), (12, 'ngas', 'NG=F'),
    (13, 'natural', 'NG=F'), (14, 'oat', 'ZO=F'), (15, 'platn', 'PL=F'), (16, 'plat', 'PL=F'),
    (17, 'soybean', 'ZS=F'), (18, 'soy', 'ZS=F'), (19, 'wheat', 'KE=F'), (20, 'kcbt', 'KE=F'),
    (21, 'silver', 'SI=F'), (22, 'gold', 'GC=F'), (23, 'gc', 'GC=F')
) AS a(alias_pos, alias, symbol)"""

_BASE = f"""
WITH norm AS (
    SELECT request_id, start_date AS start_raw, end_date AS end_raw,
           nullif(regexp_extract(lower(regexp_replace(ticker, '^F_', '')), '[^\\s\\x0b\\x1c-\\x1f\\x85\\p{{Z}}]+', 0), '') AS t
    FROM price_requests
),
parsed AS (
    SELECT *,
        start_raw IS NULL OR regexp_full_match(start_raw, '[\\s\\x0b\\x1c-\\x1f\\x85\\p{{Z}}]*') AS start_absent,
        end_raw IS NULL OR regexp_full_match(end_raw, '[\\s\\x0b\\x1c-\\x1f\\x85\\p{{Z}}]*') AS end_absent,
        CASE WHEN regexp_full_match(start_raw, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}')
             THEN CAST(try_strptime(start_raw, '%d.%m.%Y') AS DATE) END AS start_parsed,
        CASE WHEN regexp_full_match(end_raw, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}')
             THEN CAST(try_strptime(end_raw, '%d.%m.%Y') AS DATE) END AS end_parsed
    FROM norm
),
prep AS (
    SELECT request_id, t,
        (NOT start_absent AND start_parsed IS NULL) OR (NOT end_absent AND end_parsed IS NULL) AS bad,
        start_absent, end_absent, start_parsed, end_parsed
    FROM parsed
),
win AS (
    SELECT request_id, t, bad,
        CASE WHEN NOT bad THEN CASE WHEN start_absent THEN CAST({_AS_OF} - INTERVAL 12 MONTH AS DATE) ELSE start_parsed END END AS start_date,
        CASE WHEN NOT bad THEN CASE WHEN end_absent THEN {_AS_OF} ELSE end_parsed END END AS end_date
    FROM prep
),
alias_hit AS (
    SELECT w.request_id, arg_min(a.alias, a.alias_pos) AS alias, arg_min(a.symbol, a.alias_pos) AS symbol
    FROM win w JOIN {_ALIASES} ON contains(w.t, a.alias)
    GROUP BY w.request_id
),
cand AS (
    SELECT w.request_id, w.start_date, w.end_date, c.priority, c.symbol, c.currency, c.market, c.asset_name
    FROM win w LEFT JOIN alias_hit h USING (request_id),
    LATERAL (VALUES
        (1, upper(split_part(w.t, '_', 1)) || '.IS', 'TRY', 'IMKB', upper(w.t)),
        (2, upper(split_part(w.t, '_', 1)), 'USD', 'SP500',
            CASE WHEN contains(w.t, '_us') THEN upper(w.t) ELSE upper(w.t) || '_US' END),
        (3, '^' || upper(w.t), 'USD', 'FOR_IND', upper(w.t)),
        (4, upper(h.symbol), 'USD', 'COMDTY_MARKET', upper(h.alias)),
        (5, upper(w.t) || '.CBT', 'USD', 'COMDTY_MARKET', upper(w.t)),
        (6, upper(w.t) || '.CMX', 'USD', 'COMDTY_MARKET', upper(w.t))
    ) AS c(priority, symbol, currency, market, asset_name)
    WHERE w.t IS NOT NULL AND c.symbol IS NOT NULL
),
latest AS (
    SELECT DISTINCT symbol, bar_date, open, high, low, close, adj_close, volume, fetched_at
    FROM (SELECT *, max(fetched_at) OVER (PARTITION BY symbol, bar_date) AS newest FROM price_bars)
    WHERE fetched_at = newest
),
cur AS (
    SELECT *, count(*) OVER (PARTITION BY symbol, bar_date) > 1 AS duplicate FROM latest
),
resolved AS (
    SELECT request_id, priority, symbol, currency, market, asset_name, start_date, end_date
    FROM (
        SELECT c.*, row_number() OVER (PARTITION BY c.request_id ORDER BY c.priority) AS rn
        FROM cand c
        WHERE NOT c.bad_window AND EXISTS (
            SELECT 1 FROM cur b
            WHERE upper(b.symbol) = c.symbol AND b.bar_date >= c.start_date AND b.bar_date < c.end_date)
    ) WHERE rn = 1
),
series AS (
    SELECT r.request_id, r.asset_name, r.currency, r.market,
           b.bar_date, b.open, b.high, b.low, b.close, b.adj_close, b.volume, b.duplicate
    FROM resolved r JOIN cur b
      ON upper(b.symbol) = r.symbol AND b.bar_date >= r.start_date AND b.bar_date < r.end_date
),
dup AS (
    SELECT DISTINCT request_id FROM (
        SELECT request_id, bar_date FROM series GROUP BY request_id, bar_date HAVING count(*) > 1)
),
spans AS (
    SELECT request_id, min(bar_date) AS lo, max(bar_date) AS hi
    FROM series WHERE request_id NOT IN (SELECT request_id FROM dup)
    GROUP BY request_id
),
days AS (
    SELECT request_id, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS record_date
    FROM spans
),
filled AS (
    SELECT d.request_id, d.record_date, s.bar_date, s.open, s.high, s.low, s.close, s.adj_close, s.volume,
           s.asset_name, s.currency, s.market
    FROM days d ASOF JOIN (SELECT * FROM series WHERE request_id NOT IN (SELECT request_id FROM dup)) s
      ON d.request_id = s.request_id AND d.record_date >= s.bar_date
    WHERE isodow(d.record_date) <= 5
),
kept AS (
    SELECT * FROM filled WHERE record_date NOT IN (SELECT holiday_date FROM holidays)
)
"""

# The window-validity flag is needed inside ``cand`` for the EXISTS filter.
_BASE = _BASE.replace(
    "SELECT w.request_id, w.start_date, w.end_date, c.priority",
    "SELECT w.request_id, w.bad AS bad_window, w.start_date, w.end_date, c.priority",
)

NORMALIZED_TICKERS_SQL = _BASE + """
SELECT request_id, t AS norm_ticker, CASE WHEN t IS NULL THEN 'EMPTY_TICKER' END AS reason FROM norm
"""

REQUEST_WINDOWS_SQL = _BASE + """
SELECT request_id, start_date, end_date, CASE WHEN bad THEN 'BAD_DATE' END AS reason FROM win
"""

COMMODITY_ALIAS_MATCHES_SQL = _BASE + """
SELECT request_id, alias, symbol FROM alias_hit
"""

SYMBOL_CANDIDATES_SQL = _BASE + """
SELECT n.request_id, c.priority, c.symbol, c.currency, c.market, c.asset_name
FROM norm n JOIN (SELECT request_id, priority, symbol, currency, market, asset_name FROM cand) c USING (request_id)
"""

RESOLVED_SYMBOLS_SQL = _BASE + """
SELECT request_id, priority, symbol, currency, market, asset_name FROM resolved
"""

CURRENT_BARS_SQL = _BASE + """
SELECT symbol, bar_date, open, high, low, close, adj_close, volume, fetched_at, duplicate FROM cur
"""

HOLIDAY_DATES_SQL = """
SELECT DISTINCT holiday_date FROM holidays WHERE holiday_date IS NOT NULL
"""

WINDOW_BARS_SQL = _BASE + """
SELECT request_id, bar_date, open, high, low, close, adj_close, volume, duplicate FROM series
"""

FILLED_BUSINESS_DAYS_SQL = _BASE + """
SELECT request_id, record_date, bar_date, open, high, low, close, adj_close, volume FROM filled
"""

HOLIDAY_FREE_DAYS_SQL = _BASE + """
SELECT request_id, record_date, bar_date, open, high, low, close, adj_close, volume FROM kept
"""

EOD_PRICES_SQL = _BASE + """
SELECT request_id, record_date AS RECORD_DATE, asset_name AS ASSET_NAME, currency AS CURRENCY_CODE,
       market AS MARKET_NAME, open AS PRICE_OPEN, high AS PRICE_HIGH, low AS PRICE_LOW,
       adj_close AS PRICE_CLOSE, 'BLOOMBERG' AS DATA_SOURCE, 'EOD' AS DATA_TYPE,
       CAST(NULL AS VARCHAR) AS RECORD_TIME
FROM kept
"""

EOD_ASSET_CLASSES_SQL = _BASE + """
SELECT request_id, record_date AS RECORD_DATE,
       CASE market WHEN 'SP500' THEN 'EQUITY' WHEN 'FOR_IND' THEN 'INDEX' ELSE 'COMMODITY' END AS asset_class
FROM kept
"""

BUSINESS_DAY_SPINE_SQL = _BASE + """
SELECT symbol, spine_date FROM (
    SELECT symbol, CAST(unnest(generate_series(CAST(min(bar_date) AS TIMESTAMP), CAST(max(bar_date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS spine_date
    FROM cur GROUP BY symbol
) WHERE isodow(spine_date) <= 5
"""

PRICE_REJECTS_SQL = _BASE + """
SELECT 'prices' AS pipeline, CAST(request_id AS VARCHAR) AS record_key, reason FROM (
    SELECT w.request_id,
        CASE WHEN w.bad THEN 'BAD_DATE'
             WHEN w.t IS NULL THEN 'EMPTY_TICKER'
             WHEN r.request_id IS NULL THEN 'TICKER_NOT_FOUND'
             WHEN w.request_id IN (SELECT request_id FROM dup) THEN 'DUPLICATE_BAR' END AS reason
    FROM win w LEFT JOIN resolved r USING (request_id)
) WHERE reason IS NOT NULL
"""
