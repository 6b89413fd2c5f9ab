"""Number parsing as Spark column expressions.

Casts are guarded by a plain-number pattern so that Spark's lenient spellings
(``1d``, ``NaN``, ``Infinity``) never pass as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: str | Column) -> Column:
    """Dot-decimal text (optional sign, digits, optional dot and digits) as double."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def parse_eu_number(c: str | Column) -> Column:
    """Number written with dot thousands separators and a decimal comma.

    Every ``.`` is deleted and every ``,`` becomes the decimal point, so
    ``1.5`` reads as 15.0. Anything that is then not a plain number is NULL;
    surrounding white space is not removed.
    """
    return parse_decimal(F.translate(_col(c), ",.", "."))


def parse_offer_price(c: str | Column) -> Column:
    """Offer price: the text before the first space read as an EU number.

    Units go (``30,00 TL`` is 30.0) and a spaced range gives its lower bound.
    """
    return parse_eu_number(F.split_part(_col(c), F.lit(" "), F.lit(1)))


def parse_share_count(c: str | Column) -> Column:
    """Share count: the text before the first space, commas deleted, as bigint."""
    digits = F.replace(F.split_part(_col(c), F.lit(" "), F.lit(1)), F.lit(","), F.lit(""))
    return F.when(digits.rlike(PLAIN_INTEGER), digits.try_cast("bigint"))


def parse_json_integer(c: str | Column) -> Column:
    """A stored JSON number without a fraction (``26300000``, ``26300000.0``, ``2.63E7``) as bigint; else NULL."""
    c = _col(c)
    exact = F.when(c.rlike(PLAIN_INTEGER), c.try_cast("bigint"))
    number = parse_json_number(c).try_cast("decimal(38,6)")
    return F.coalesce(exact, F.when(number == F.floor(number), number.try_cast("bigint")))


def parse_json_number(c: str | Column) -> Column:
    """A stored JSON number as double; ``NaN`` and non-numbers give NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"), c.try_cast("double"))


def rate_from_title(c: str | Column) -> Column:
    """First run of ASCII digits, with an optional dot and digits, as double."""
    found = F.regexp_extract(_col(c), r"([0-9]+(\.[0-9]+)?)", 1)
    return F.when(found != "", found.try_cast("double"))
