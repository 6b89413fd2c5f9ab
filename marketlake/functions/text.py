"""Text cleaning as Spark column expressions."""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() and str.split() see it: the Unicode
# White_Space property plus the four ASCII information separators.
WHITE_SPACE_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"
_STRIP_PATTERN = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
_TOKEN_PATTERN = rf"[^\p{{IsWhite_Space}}\x1c-\x1f]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


@functools.lru_cache(maxsize=1)
def _ascii_folds() -> tuple[str, str, dict[str, str]]:
    """Derive the ASCII fold of every non-ASCII code point from Unicode data.

    A code point folds to the ASCII characters of its compatibility
    decomposition (NFKD). Those folding to one character go to ``translate``;
    those folding to several (ligatures, fractions, Roman numerals) to a map.
    Code points that fold to nothing are removed afterwards.
    """
    one_from, one_to, several = [], [], {}
    for cp in range(0x80, sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        folded = unicodedata.normalize("NFKD", ch).encode("ascii", "ignore").decode("ascii")
        if len(folded) == 1:
            one_from.append(ch)
            one_to.append(folded)
        elif folded:
            several[ch] = folded
    return "".join(one_from), "".join(one_to), several


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


@functools.lru_cache(maxsize=1)
def _fold_parts() -> tuple[str, str, str]:
    one_from, one_to, several = _ascii_folds()
    several_class = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in several) + "]"
    several_map = "map(" + ", ".join(f"{sql_string(k)}, {sql_string(v)}" for k, v in several.items()) + ")"
    return f"{sql_string(one_from)}, {sql_string(one_to)}", sql_string(several_class), several_map


def fold_text_sql(column_sql: str) -> str:
    """SQL text of ``fold_text`` applied to the SQL expression ``column_sql``."""
    table, several_class, several_map = _fold_parts()
    t = f"translate({column_sql}, {table})"
    by_char = f"array_join(transform(split({t}, ''), ch -> coalesce(try_element_at({several_map}, ch), ch)), '')"
    return f"lower(regexp_replace(CASE WHEN {t} RLIKE {several_class} THEN {by_char} ELSE {t} END, '[^\\\\x00-\\\\x7F]', ''))"


def fold_text(column: str) -> Column:
    """NFKD, drop every non-ASCII code point, lower-case ASCII letters.

    Turkish ç, ğ, ö, ş, ü and İ lose their marks; dotless ı has no
    decomposition and disappears. White space is kept. NULL stays NULL.
    The whole expression is handed to Spark as one SQL expression.
    """
    return F.expr(fold_text_sql(sql_name(column)))


def normalize_ticker(c: str | Column) -> Column:
    """Ticker token used for symbol lookup, NULL when nothing is left.

    One leading upper-case ``F_`` is removed (case-sensitive), the rest is
    lower-cased and its first run of non-white-space characters is kept.
    """
    token = F.regexp_extract(F.lower(F.regexp_replace(_col(c), "^F_", "")), _TOKEN_PATTERN, 0)
    return F.when(token != "", token)
