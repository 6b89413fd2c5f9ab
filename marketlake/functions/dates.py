"""Date parsing as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DOTTED_DATE = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dotted_date(c: str | Column) -> Column:
    """Day.month.year with one- or two-digit day and month and a four-digit year.

    NULL unless the text forms a real calendar date (``31.02.2024`` is NULL).
    """
    c = _col(c)
    return F.when(c.rlike(DOTTED_DATE), F.try_to_date(c, "d.M.yyyy"))


def present(c: str | Column) -> Column:
    """True when the text is neither NULL nor empty."""
    c = _col(c)
    return c.isNotNull() & (c != "")
