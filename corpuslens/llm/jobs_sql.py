"""DuckDB SQL reference queries that reproduce selected jobs over the same tables."""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, md5(text) AS page, place, line,
           trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, place)
),
totals AS (SELECT source, count(DISTINCT page) AS total FROM lines GROUP BY source),
boilerplate AS (
    SELECT source, content, true AS goes
    FROM lines JOIN totals USING (source)
    WHERE content <> ''
    GROUP BY source, content, total
    HAVING count(DISTINCT page) >= 3 AND count(DISTINCT page) / total > 0.02
),
cleaned AS (
    SELECT doc_id, count(goes) AS dropped,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') AS kept
    FROM lines LEFT JOIN boilerplate USING (source, content)
    GROUP BY doc_id
)
SELECT doc_id, source, kept AS text, coalesce(dropped, 0) AS n_dropped_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
