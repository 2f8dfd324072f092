"""DuckDB reference queries for the study's report jobs."""

from corpuslens.plans import common_sql as sql
from corpuslens.plans.common import SOURCE_P, SOURCE_Q, STUDIED_SOURCES

_EVENT_COUNTS = f"""{sql.EVENT_FILE}, {sql.TAGGED},
counts AS ({sql.counts('tagged', 'source, event', sql.SPACE_WORDS)})"""

_DIVERGENCES = f"""
studied AS (SELECT unnest({list(STUDIED_SOURCES)}) AS source),
p_counts AS ({sql.counts('dated', 'source', sql.LATE_STRIP_WORDS)}),
q_counts AS ({sql.counts('dated', 'source', sql.SPACE_WORDS)}),
from_corpus AS (
    SELECT source, sum(p * ln(p / q)) AS dkl
    FROM studied
    LEFT JOIN (
        SELECT *, n / (SELECT count(DISTINCT word) FROM p_counts) AS p FROM p_counts) USING (source)
    LEFT JOIN (
        SELECT word, sum(n) / sum(sum(n)) OVER () AS q FROM q_counts GROUP BY word) USING (word)
    GROUP BY source),
from_other AS (
    SELECT count(*) AS shared_words, sum(p * ln(p / q)) AS dkl
    FROM (SELECT word, n / count(*) OVER () AS p FROM p_counts WHERE source = '{SOURCE_P}')
    JOIN (SELECT word, n / sum(n) OVER () AS q FROM q_counts WHERE source = '{SOURCE_Q}')
    USING (word))"""

EVENT_TOP_WORDS = f"WITH {sql.EXPORT}, {_EVENT_COUNTS} {sql.top_words('source, event')}"

CORPUS_DIVERGENCES = f"WITH {sql.EXPORT}, {_DIVERGENCES} SELECT * FROM from_corpus"

PAIR_DIVERGENCE = f"""
WITH {sql.EXPORT}, {_DIVERGENCES}
SELECT '{SOURCE_P}' AS source_p, '{SOURCE_Q}' AS source_q, * FROM from_other
"""

STUDY_SUMMARY = f"""
WITH {sql.EXPORT}, {_EVENT_COUNTS}, {_DIVERGENCES},
topic_words AS ({sql.counts('dated', 'source')})
SELECT 'topics_' || source AS item, 8 * least(15, count(word)) AS row_count, NULL::DOUBLE AS dkl
FROM studied LEFT JOIN topic_words USING (source) GROUP BY source
UNION ALL SELECT 'event_map', count(DISTINCT (source, event)), NULL FROM counts
UNION ALL SELECT 'event_top_words', count(*), NULL FROM ({sql.top_words('source, event')})
UNION ALL SELECT 'corpus_' || source, NULL, dkl FROM from_corpus
UNION ALL SELECT 'pair', NULL, dkl FROM from_other
"""
