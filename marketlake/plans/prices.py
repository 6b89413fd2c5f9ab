"""End-of-day price job: loose ticker requests to business-day price series."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.config import DEFAULT_DATA_SOURCE
from marketlake.operators import prices as ops
from marketlake.plans.materialize import materialize
from marketlake.sources.prices import read_holiday_calendar, read_price_bars

EOD_COLUMNS = (
    "request_id",
    "RECORD_DATE",
    "ASSET_NAME",
    "CURRENCY_CODE",
    "MARKET_NAME",
    "PRICE_OPEN",
    "PRICE_HIGH",
    "PRICE_LOW",
    "PRICE_CLOSE",
    "DATA_SOURCE",
    "DATA_TYPE",
    "RECORD_TIME",
)


@dataclass
class PricePlan:
    """The stages of the price job over one set of inputs, built lazily.

    ``requests`` has request_id, ticker, start_date, end_date; ``bars`` the
    landed daily bars; ``holidays`` a holiday_date column. Each property is a
    DataFrame; stages share their inputs so one action plans them together.
    With ``materialize=True`` the chosen series of every request is
    checkpointed, so that the end-of-day rows and the rejects written after
    it do not each repeat the bar deduplication and the symbol join.
    """

    requests: DataFrame
    bars: DataFrame
    holidays: DataFrame
    as_of: dt.date
    data_source: str = DEFAULT_DATA_SOURCE
    materialize: bool = False

    @cached_property
    def prepared(self) -> DataFrame:
        return ops.prepare_requests(self.requests, self.as_of)

    @cached_property
    def current_bars(self) -> DataFrame:
        """Latest downloads of the bars that requests can reach."""
        return read_price_bars(ops.requested_bars(self.bars, self.months))

    @cached_property
    def keyed_bars(self) -> DataFrame:
        return ops.bar_keys(self.current_bars)

    @cached_property
    def spans(self) -> DataFrame:
        return ops.symbol_spans(self.bars)

    @cached_property
    def candidates(self) -> DataFrame:
        valid = self.prepared.filter(F.col("reason").isNull())
        return ops.symbol_candidates(valid, keep=("start_date", "end_date"))

    @cached_property
    def months(self) -> DataFrame:
        return ops.candidate_months(self.candidates, self.spans)

    @cached_property
    def matched(self) -> DataFrame:
        return ops.candidate_bars(self.months, self.keyed_bars)

    @cached_property
    def resolved(self) -> DataFrame:
        return ops.resolve_symbol(self.matched)

    @cached_property
    def series(self) -> DataFrame:
        return ops.bars_in_window(self.matched)

    @cached_property
    def flagged(self) -> DataFrame:
        flagged = ops.flag_repeated_dates(self.series)
        return materialize(flagged) if self.materialize else flagged

    @cached_property
    def filled(self) -> DataFrame:
        return ops.asof_fill_business_days(self.flagged, keep=("symbol", "currency", "market", "asset_name"))

    @cached_property
    def holiday_dates(self) -> DataFrame:
        return read_holiday_calendar(self.holidays)

    @cached_property
    def without_holidays(self) -> DataFrame:
        return ops.drop_holidays(self.filled, self.holiday_dates)

    @cached_property
    def eod(self) -> DataFrame:
        return ops.eod_projection(self.without_holidays, self.data_source)

    @cached_property
    def rejects(self) -> DataFrame:
        return ops.price_rejects(self.prepared, self.flagged)


def eod_prices(
    requests: DataFrame,
    bars: DataFrame,
    holidays: DataFrame,
    as_of: dt.date,
    data_source: str = DEFAULT_DATA_SOURCE,
) -> DataFrame:
    """End-of-day prices for every request on the Turkish business calendar.

    One row per request and remaining weekday. Requests that cannot be
    served are in ``PricePlan(...).rejects`` instead.
    """
    return PricePlan(requests, bars, holidays, as_of, data_source).eod
