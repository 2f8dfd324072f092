"""DuckDB batch reference queries for the final output tables of the streaming jobs."""

from corpuslens.plans import common_sql as sql
from corpuslens.sources.export import STANDARD_HEADER

LOADED_ARTICLES = f"""
SELECT line_no, {sql.EXPORT_FIELDS}
FROM (SELECT *, string_split(line, ';') AS f FROM article_lines)
WHERE line <> '{STANDARD_HEADER}' AND len(f) >= 4
"""

LATEST_WORD_COUNTS = f"""
WITH {sql.LATEST_VERSIONS}, counts AS ({sql.counts('latest WHERE source IS NOT NULL', 'source')})
SELECT source, word, n AS count FROM counts
"""

EVENT_TOP_WORDS = f"""
WITH {sql.EVENT_COUNTS}
SELECT source, event, position, word, count FROM ({sql.top_words('source, event')})
"""

_DELIVERIES = """deliveries AS (
    SELECT DISTINCT delivery_id, source, sent_at::DATE AS sent_date, text
    FROM article_feed WHERE source IS NOT NULL)"""

WEEKLY_TOP_WORDS = f"""
WITH {_DELIVERIES},
windows AS (SELECT *, sent_date - unnest(range(7))::INT AS window_start FROM deliveries),
counts AS ({sql.counts('windows', 'source, window_start')})
SELECT source, window_start, position, word, count FROM ({sql.top_words('source, window_start')})
"""

DAILY_DRIFT = f"""
WITH {_DELIVERIES}, {sql.SOURCE_COUNTS},
daily AS ({sql.counts('deliveries', 'source, sent_date')})
SELECT source, sent_date, sum(n)::BIGINT AS tokens, sum(if(q > 0, p, 0)) AS p_coverage,
    sum(p * ln(p / q)) AS dkl
FROM (SELECT *, n / sum(n) OVER (PARTITION BY source, sent_date) AS p FROM daily)
LEFT JOIN (SELECT source, word, n / sum(n) OVER (PARTITION BY source) AS q FROM counts)
USING (source, word)
GROUP BY ALL
"""
