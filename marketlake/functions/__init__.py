"""Column expressions built from Spark's own functions.

They run inside whole-stage code generation; none of them calls Python.
"""

from marketlake.functions.dates import parse_dotted_date, present
from marketlake.functions.numbers import parse_eu_number, parse_offer_price, parse_share_count, rate_from_title
from marketlake.functions.text import fold_text, normalize_ticker, strip

__all__ = [
    "fold_text",
    "normalize_ticker",
    "parse_dotted_date",
    "parse_eu_number",
    "parse_offer_price",
    "parse_share_count",
    "present",
    "rate_from_title",
    "strip",
]
