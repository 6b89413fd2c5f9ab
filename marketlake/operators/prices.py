"""Steps that turn loose price requests into end-of-day series.

A request names a ticker loosely and an optional window. It resolves to the
best-ranked market symbol that has a bar inside the window; that symbol's
bars are then filled forward over every weekday and listed holidays are
removed. Everything runs as built-in Spark expressions, joins and windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import parse_dotted_date
from marketlake.functions.text import WHITE_SPACE_CLASS, normalize_ticker, sql_name

# Commodity aliases and the futures symbol each names. The order matters: a
# ticker takes the first alias it contains.
COMMODITY_ALIASES = (
    ("cotton", "CT=F"),
    ("sugar", "SB=F"),
    ("coffee", "KC=F"),
    ("crude", "CL=F"),
    ("woil", "CL=F"),
    ("brent", "BZ=F"),
    ("cattle", "LE=F"),
    ("feeder", "LE=F"),
    ("cocoa", "CC=F"),
    ("copper", "HG=F"),
    ("corn", "ZC=F"),
    ("ngas", "NG=F"),
    ("natural", "NG=F"),
    ("oat", "ZO=F"),
    ("platn", "PL=F"),
    ("plat", "PL=F"),
    ("soybean", "ZS=F"),
    ("soy", "ZS=F"),
    ("wheat", "KE=F"),
    ("kcbt", "KE=F"),
    ("silver", "SI=F"),
    ("gold", "GC=F"),
    ("gc", "GC=F"),
)

CANDIDATE_FIELDS = ("priority", "symbol", "currency", "market", "asset_name")
SERIES_VALUES = ("open", "high", "low", "close", "adj_close", "volume")

_BLANK = rf"^{WHITE_SPACE_CLASS}*$"


def _absent(c: Column) -> Column:
    return c.isNull() | c.rlike(_BLANK)


def prepare_requests(requests: DataFrame, as_of: dt.date) -> DataFrame:
    """Normalised ticker and parsed window of every request, in one pass.

    Columns: request_id, norm_ticker, start_date, end_date, reason. ``reason``
    is BAD_DATE when a given bound does not parse (both dates are then NULL),
    else EMPTY_TICKER when no ticker token is left, else NULL.
    """
    as_of_lit = F.lit(as_of)
    start_raw, end_raw = F.col("start_date"), F.col("end_date")
    start_parsed, end_parsed = parse_dotted_date(start_raw), parse_dotted_date(end_raw)
    bad = (~_absent(start_raw) & start_parsed.isNull()) | (~_absent(end_raw) & end_parsed.isNull())
    norm = normalize_ticker("ticker")
    return requests.select(
        "request_id",
        norm.alias("norm_ticker"),
        F.when(~bad, F.when(_absent(start_raw), F.add_months(as_of_lit, -12)).otherwise(start_parsed)).alias(
            "start_date"
        ),
        F.when(~bad, F.when(_absent(end_raw), as_of_lit).otherwise(end_parsed)).alias("end_date"),
        F.when(bad, F.lit("BAD_DATE")).when(norm.isNull(), F.lit("EMPTY_TICKER")).alias("reason"),
    )


def normalize_tickers(requests: DataFrame) -> DataFrame:
    """request_id, norm_ticker and reason (EMPTY_TICKER when nothing is left)."""
    norm = normalize_ticker("ticker")
    return requests.select(
        "request_id",
        norm.alias("norm_ticker"),
        F.when(norm.isNull(), F.lit("EMPTY_TICKER")).alias("reason"),
    )


def request_date_window(requests: DataFrame, as_of: dt.date) -> DataFrame:
    """Window [start_date, end_date) of every request, with BAD_DATE reasons.

    Absent bounds default to ``as_of`` minus twelve months and ``as_of``.
    """
    prepared = prepare_requests(requests, as_of)
    return prepared.select(
        "request_id",
        "start_date",
        "end_date",
        F.when(F.col("reason") == "BAD_DATE", F.col("reason")).alias("reason"),
    )


def commodity_alias_sql(ticker_sql: str) -> str:
    """SQL CASE giving struct(alias, symbol) of the first listed alias in the ticker."""
    arms = " ".join(
        f"WHEN contains({ticker_sql}, '{alias}') THEN named_struct('alias', '{alias}', 'symbol', '{symbol}')"
        for alias, symbol in COMMODITY_ALIASES
    )
    return f"CASE {arms} END"


def commodity_alias(ticker: str) -> Column:
    """Struct(alias, symbol) of the first listed alias contained in the ticker column.

    A first-match CASE over the fixed alias list: no join is needed.
    """
    return F.expr(commodity_alias_sql(sql_name(ticker)))


def match_commodity_alias(normalized: DataFrame) -> DataFrame:
    """request_id, alias, symbol for requests whose ticker contains an alias."""
    matched = normalized.select("request_id", commodity_alias("norm_ticker").alias("_hit"))
    return matched.filter(F.col("_hit").isNotNull()).select("request_id", "_hit.alias", "_hit.symbol")


def symbol_candidates(prepared: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Five or six ranked (symbol, currency, market, asset_name) per ticker.

    1 ``{base}.IS`` Istanbul; 2 ``{base}`` US (asset name gains ``_US``
    unless the ticker has ``_us``); 3 ``^{t}`` index; 4 the commodity alias's
    future; 5 ``{t}.CBT``; 6 ``{t}.CMX``. ``base`` is the ticker before its
    first underscore. Symbols are upper-cased. ``keep`` names extra columns
    of ``prepared`` carried through.
    """
    t = "`norm_ticker`"
    up = f"upper({t})"
    base = f"upper(split_part({t}, '_', 1))"
    hit = commodity_alias_sql(t)

    def cand(priority: int, symbol: str, currency: str, market: str, name: str) -> str:
        return (
            f"named_struct('priority', {priority}, 'symbol', {symbol}, 'currency', '{currency}', "
            f"'market', '{market}', 'asset_name', {name})"
        )

    us_name = f"CASE WHEN contains({t}, '_us') THEN {up} ELSE concat({up}, '_US') END"
    options = ", ".join(
        [
            cand(1, f"concat({base}, '.IS')", "TRY", "IMKB", up),
            cand(2, base, "USD", "SP500", us_name),
            cand(3, f"concat('^', {up})", "USD", "FOR_IND", up),
            cand(4, f"upper(({hit}).symbol)", "USD", "COMDTY_MARKET", f"upper(({hit}).alias)"),
            cand(5, f"concat({up}, '.CBT')", "USD", "COMDTY_MARKET", up),
            cand(6, f"concat({up}, '.CMX')", "USD", "COMDTY_MARKET", up),
        ]
    )
    exploded = prepared.filter(F.col("norm_ticker").isNotNull()).select(
        "request_id", *keep, F.expr(f"explode(array({options}))").alias("_c")
    )
    return exploded.filter(F.col("_c.symbol").isNotNull()).select("request_id", *keep, "_c.*")


def bar_keys(current_bars: DataFrame) -> DataFrame:
    """Current bars keyed for window matching: upper-case symbol and month."""
    return current_bars.withColumn("sym_key", F.upper("symbol")).withColumn(
        "month", F.trunc("bar_date", "month")
    )


def symbol_spans(bars: DataFrame) -> DataFrame:
    """First and last bar date per upper-case symbol (partially aggregated).

    Taken from the landed bars, not the current ones: keeping the latest
    download of each (symbol, bar_date) never drops a pair, so the span is
    the same, and this way it reads two columns and needs no second
    shuffle of the whole table.
    """
    return bars.groupBy(F.upper("symbol").alias("sym_key")).agg(
        F.min("bar_date").alias("first_bar"), F.max("bar_date").alias("last_bar")
    )


def _window_months(lo: Column, hi: Column) -> Column:
    """Months touched by the half-open date range [lo, hi), with lo < hi."""
    return F.explode(
        F.sequence(F.trunc(lo, "month"), F.trunc(F.date_sub(hi, 1), "month"), F.expr("INTERVAL 1 MONTH"))
    )


def candidate_months(candidates: DataFrame, spans: DataFrame) -> DataFrame:
    """The months (month) of every candidate's window, which is first clamped to its symbol's bar span.

    The clamp is an equi-join with one row per symbol; ``spans`` is
    ``symbol_spans`` of the landed bars. Symbols match ignoring case (sym_key).
    """
    clamped = (
        candidates.withColumn("sym_key", F.col("symbol"))
        .join(spans, "sym_key")
        .withColumn("lo", F.greatest("start_date", "first_bar"))
        .withColumn("hi", F.least("end_date", F.date_add("last_bar", 1)))
        .filter(F.col("lo") < F.col("hi"))
    )
    return clamped.select(
        "request_id", *CANDIDATE_FIELDS, "sym_key", "lo", "hi", _window_months(F.col("lo"), F.col("hi")).alias("month")
    )


def requested_bars(bars: DataFrame, months: DataFrame) -> DataFrame:
    """Landed bars of the symbols and months that some candidate asks for.

    A (symbol, date) pair is kept or dropped as a whole, so the latest download
    of a pair can be chosen afterwards, among far fewer bars.
    """
    wanted = months.select("sym_key", "month").distinct()
    return bar_keys(bars).join(wanted, ["sym_key", "month"], "left_semi").drop("sym_key", "month")


def candidate_bars(by_month: DataFrame, keyed_bars: DataFrame) -> DataFrame:
    """Every current bar inside a candidate's window, for every candidate.

    ``by_month`` is ``candidate_months``: bars are matched by an equi-join on
    (symbol, month) plus a date range, so a heavily traded symbol spreads over
    many join keys, and each candidate-month meets at most a month of bars.
    One join serves both the choice of symbol and its series.
    """
    bars = keyed_bars.select(
        F.col("sym_key").alias("_bar_sym"),
        F.col("month").alias("_bar_month"),
        "bar_date",
        *SERIES_VALUES,
        "duplicate",
    )
    cond = (
        (F.col("sym_key") == F.col("_bar_sym"))
        & (F.col("month") == F.col("_bar_month"))
        & (F.col("bar_date") >= F.col("lo"))
        & (F.col("bar_date") < F.col("hi"))
    )
    return by_month.join(bars, cond).select("request_id", *CANDIDATE_FIELDS, "bar_date", *SERIES_VALUES, "duplicate")


def resolve_symbol(matched: DataFrame) -> DataFrame:
    """Best-ranked candidate with at least one bar in the request's window.

    ``matched`` is ``candidate_bars``. The best candidate per request is a
    partially aggregated ``min`` of a struct led by the priority.
    """
    best = matched.groupBy("request_id").agg(F.min(F.struct(*CANDIDATE_FIELDS)).alias("_best"))
    return best.select("request_id", "_best.*")


def bars_in_window(matched: DataFrame) -> DataFrame:
    """The bars of each request's chosen (best-ranked matching) symbol.

    A date held twice by the latest download gives two rows. Candidate
    fields of the chosen symbol are carried along.
    """
    per_request = Window.partitionBy("request_id")
    best = matched.withColumn("_best_priority", F.min("priority").over(per_request))
    return best.filter(F.col("priority") == F.col("_best_priority")).select(
        "request_id", *CANDIDATE_FIELDS[1:], "bar_date", *SERIES_VALUES, "duplicate"
    )


def flag_repeated_dates(series: DataFrame) -> DataFrame:
    """Add ``next_date`` and ``repeated`` (the series holds some date twice).

    Both come from one sort of each request's series.
    """
    ordered = Window.partitionBy("request_id").orderBy("bar_date")
    whole = Window.partitionBy("request_id")
    return (
        series.withColumn("next_date", F.lead("bar_date").over(ordered))
        .withColumn("_same_as_prev", F.lag("bar_date").over(ordered) == F.col("bar_date"))
        .withColumn("repeated", F.coalesce(F.max("_same_as_prev").over(whole), F.lit(False)))
        .drop("_same_as_prev")
    )


def asof_fill_business_days(flagged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each weekday from a series' first to last bar takes the latest bar on or before it.

    The whole bar fills the day: a NULL cell is not filled from an earlier
    bar. Weekend bars are not output but fill the following weekdays. Series
    with a repeated date are left out (they are rejected as DUPLICATE_BAR).
    Each bar covers the days up to the day before the next bar, so the fill
    is an ``explode`` of a date sequence, not a join.
    """
    days = F.sequence(F.col("bar_date"), F.coalesce(F.date_sub("next_date", 1), F.col("bar_date")))
    filled = flagged.filter(~F.col("repeated")).select(
        "request_id", *keep, F.explode(days).alias("record_date"), "bar_date", *SERIES_VALUES
    )
    return filled.filter(~F.dayofweek("record_date").isin(1, 7))


def drop_holidays(filled: DataFrame, holiday_dates: DataFrame) -> DataFrame:
    """Remove listed holidays after the fill; they apply to every market.

    The calendar is small, so the planner broadcasts it from its measured
    size; a larger calendar would fall back to a shuffled anti join.
    """
    return filled.join(
        holiday_dates, filled["record_date"] == holiday_dates["holiday_date"], "left_anti"
    )


def eod_projection(clean: DataFrame, data_source: str) -> DataFrame:
    """End-of-day output columns; PRICE_CLOSE is the adjusted close."""
    return clean.select(
        "request_id",
        F.col("record_date").alias("RECORD_DATE"),
        F.col("asset_name").alias("ASSET_NAME"),
        F.col("currency").alias("CURRENCY_CODE"),
        F.col("market").alias("MARKET_NAME"),
        F.col("open").alias("PRICE_OPEN"),
        F.col("high").alias("PRICE_HIGH"),
        F.col("low").alias("PRICE_LOW"),
        F.col("adj_close").alias("PRICE_CLOSE"),
        F.lit(data_source).alias("DATA_SOURCE"),
        F.lit("EOD").alias("DATA_TYPE"),
        F.lit(None).cast("string").alias("RECORD_TIME"),
    )


def asset_class(market: Column) -> Column:
    """SP500 is EQUITY, FOR_IND is INDEX, anything else (IMKB too) COMMODITY."""
    return (
        F.when(market == "SP500", F.lit("EQUITY"))
        .when(market == "FOR_IND", F.lit("INDEX"))
        .otherwise(F.lit("COMMODITY"))
    )


def business_day_spine(bars: DataFrame) -> DataFrame:
    """Every Monday to Friday between each symbol's first and last bar.

    Landed bars give the same spans as current ones, see :func:`symbol_spans`.
    """
    spans = bars.groupBy("symbol").agg(
        F.min("bar_date").alias("_lo"), F.max("bar_date").alias("_hi")
    )
    days = spans.select("symbol", F.explode(F.sequence("_lo", "_hi")).alias("spine_date"))
    return days.filter(~F.dayofweek("spine_date").isin(1, 7))


def price_rejects(prepared: DataFrame, flagged: DataFrame) -> DataFrame:
    """Requests that give no series, with the first reason that applies.

    BAD_DATE and EMPTY_TICKER come from the request itself; TICKER_NOT_FOUND
    means no candidate has a bar in the window; DUPLICATE_BAR means the
    resolved series repeats a date. ``flagged`` is the chosen series of each
    request: a request has rows there exactly when some candidate matched,
    so both later reasons come from one partially aggregated pass over it.
    """
    served = flagged.groupBy("request_id").agg(F.max("repeated").alias("_dup"))
    joined = prepared.select("request_id", "reason").join(served, "request_id", "left")
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("_dup").isNull(), F.lit("TICKER_NOT_FOUND"))
        .when(F.col("_dup"), F.lit("DUPLICATE_BAR"))
    )
    out = joined.select(
        F.lit("prices").alias("pipeline"),
        F.col("request_id").cast("string").alias("record_key"),
        reason.alias("reason"),
    )
    return out.filter(F.col("reason").isNotNull())
