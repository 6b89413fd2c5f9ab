"""DuckDB SQL stating what the notice-selection queries return.

Tables are views named ``disclosure_feed`` and ``page_snapshots``. Folding
uses DuckDB's accent stripping followed by removal of non-ASCII characters,
which agrees with compatibility decomposition on Turkish text.
"""

from __future__ import annotations

from marketlake.sources.source_sql import DISCLOSURES_SQL

_TITLE = "Pay Dışında Sermaye Piyasası Aracı İşlemlerine İlişkin Bildirim (Faiz İçeren)"


def _fold(column: str) -> str:
    return f"lower(regexp_replace(strip_accents({column}), '[^\\x00-\\x7F]', '', 'g'))"


DEBT_DISCLOSURES_SQL = f"""
SELECT disclosure_index, title, summary, stock_codes FROM ({DISCLOSURES_SQL}) WHERE title = '{_TITLE}'
"""

NEW_ISSUES_SQL = f"""
SELECT disclosure_index, summary, stock_codes FROM ({DEBT_DISCLOSURES_SQL})
WHERE (contains({_fold('summary')}, 'ihrac') OR contains({_fold('summary')}, 'tamamlanmasi'))
  AND NOT contains({_fold('summary')}, 'itfa')
"""

FOLDED_TEXT_SQL = f"""
SELECT disclosure_index, {_fold('title')} AS folded_title, {_fold('summary')} AS folded_summary
FROM ({DISCLOSURES_SQL})
"""

NOTICE_REQUESTS_SQL = f"""
SELECT disclosure_index,
       'https://notices.example/tr/Bildirim/' || CAST(disclosure_index AS VARCHAR) AS url,
       false AS is_sukuk,
       regexp_replace(split_part(stock_codes, ',', 1), '^[\\s\\x0b\\x1c-\\x1f\\x85\\p{{Z}}]+|[\\s\\x0b\\x1c-\\x1f\\x85\\p{{Z}}]+$', '', 'g') AS issuer
FROM ({NEW_ISSUES_SQL})
"""
