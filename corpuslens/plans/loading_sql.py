"""DuckDB reference queries for the ingestion jobs."""

from corpuslens.plans import common_sql as sql

EXPORTED_ARTICLES = f"WITH {sql.EXPORT} SELECT * FROM dated"

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^";]*)'

QUOTED_ARTICLES = f"""
WITH well_formed AS (
    SELECT regexp_extract_all(line || ';', '{_FIELD_PATTERN};', 1) AS fields
    FROM article_lines
    WHERE line <> {sql.EXPORT_HEADER} AND regexp_full_match(line, '{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*')),
unquoted AS (
    SELECT list_transform(
        fields, lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) AS f
    FROM well_formed WHERE len(fields) >= 4)
SELECT {sql.article_day('f[1]')} AS pub_date, f[2] AS title, f[3] AS text, f[4] AS source
FROM unquoted
"""

LINE_FINDINGS = f"""
WITH fields AS (
    SELECT *, string_split(replace(line, '"', ''), ';') AS f, f[3] AS text FROM article_lines),
checked AS (
    SELECT line_no, CASE
        WHEN line = {sql.EXPORT_HEADER} THEN 'header'
        WHEN len(f) < 4 THEN 'short'
        WHEN len(f) > 4 THEN 'extra_fields'
        WHEN f[4] = '' THEN 'no_source'
        WHEN {sql.article_day('f[1]')} IS NULL THEN 'bad_date'
        WHEN len({sql.WORDS}) = 0 THEN 'no_words'
        ELSE 'ok' END AS finding
    FROM fields)
SELECT finding, count(line_no) AS line_count, min(line_no) AS first_line_no
FROM unnest(['header', 'short', 'extra_fields', 'no_source', 'bad_date', 'no_words', 'ok'])
    AS findings(finding)
LEFT JOIN checked USING (finding) GROUP BY finding
"""

EVENT_CALENDAR = f"""
WITH {sql.EVENT_FILE}
SELECT event_id, event_date, event_id || if(days < 0, '_start', '_end') AS event,
    event_date + days::INT AS calendar_date
FROM (SELECT *, unnest(range(-7, 8)) AS days FROM listed) WHERE days <> 0
"""

ARCHIVED_ARTICLES = "SELECT article_id, pub_date, title, text, source FROM articles"

_MERGED = f"""{sql.LATEST_VERSIONS},
merged AS (
    SELECT article_id, pub_date, title, text, source, delivery_id FROM latest
    UNION ALL
    SELECT article_id, pub_date, title, text, source, NULL
    FROM articles ANTI JOIN latest USING (article_id))"""

MERGED_ARCHIVE = f"WITH {_MERGED} SELECT * FROM merged"

COUNTS_BEFORE_AND_AFTER = f"""
WITH {_MERGED},
earlier AS ({sql.counts('articles WHERE source IS NOT NULL', 'source')}),
later AS ({sql.counts('merged WHERE source IS NOT NULL', 'source')})
SELECT source, word, coalesce(earlier.n, 0) AS count_before, coalesce(later.n, 0) AS count_after
FROM earlier FULL JOIN later USING (source, word)
"""
