"""DuckDB reference queries for the divergence jobs, derived directly from the definitions."""

from corpuslens.plans import common_sql as sql
from corpuslens.plans.common import SOURCE_P, SOURCE_Q

_CORPUS_SHARES = f"""counts AS ({sql.counts('articles', 'source')}),
shares AS (
    SELECT source, word, n AS count, n / sum(n) OVER (PARTITION BY source) AS p,
        sum(n) OVER (PARTITION BY word) / sum(n) OVER () AS q, p * ln(p / q) AS contribution
    FROM counts QUALIFY source IS NOT NULL)"""

CORPUS_DIVERGENCE = f"""
WITH {_CORPUS_SHARES}
SELECT source, sum(count)::BIGINT AS tokens, sum(contribution) AS dkl FROM shares GROUP BY source
"""

CORPUS_WORD_CONTRIBUTIONS = f"WITH {_CORPUS_SHARES} SELECT * FROM shares"

DISTINCTIVE_WORDS = f"""
WITH {_CORPUS_SHARES}
SELECT source,
    row_number() OVER (PARTITION BY source ORDER BY contribution DESC, word)::INT AS position,
    word, count, p, q, contribution
FROM shares QUALIFY position <= 15
"""

MONTHLY_DIVERGENCE = f"""
WITH {sql.ARCHIVE},
monthly AS (
    SELECT *, date_trunc('month', pub_date)::DATE AS month_start
    FROM dated WHERE pub_date IS NOT NULL),
counts AS ({sql.counts('monthly', 'source, month_start')}),
scores AS ({sql.divergence_from_pool('month_start')})
SELECT this.source, this.month_start, this.tokens, this.dkl, earlier.dkl AS previous_dkl
FROM scores AS this LEFT JOIN scores AS earlier
    ON earlier.source = this.source AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
"""

LANGUAGE_DIVERGENCE = f"""
WITH counts AS ({sql.counts('documents WHERE lang IS NOT NULL', 'lang, source')})
{sql.divergence_from_pool('lang')}
"""

ARTICLE_DIVERGENCE = f"""
WITH counts AS ({sql.counts('articles WHERE source IS NOT NULL', 'article_id, source')})
SELECT article_id, source, sum(n)::BIGINT AS tokens, sum(p * ln(p / q)) AS dkl
FROM (
    SELECT *, n / sum(n) OVER (PARTITION BY article_id) AS p,
        sum(n) OVER (PARTITION BY source, word) / sum(n) OVER (PARTITION BY source) AS q
    FROM counts)
GROUP BY ALL
"""

_SIZES = f"""{sql.SOURCE_COUNTS},
sizes AS (
    SELECT source, sum(n) AS total, (SELECT count(DISTINCT word) FROM counts) AS vocabulary
    FROM counts GROUP BY source)"""

# Probability `p` and smoothed probability `smooth` per source and word, including zero counts.
_GRID = f"""{_SIZES},
grid AS (
    SELECT source, word, coalesce(n, 0) / total AS p,
        (coalesce(n, 0) + 1) / (total + vocabulary) AS smooth
    FROM (SELECT *, unnest((SELECT list(DISTINCT word) FROM counts)) AS word FROM sizes)
    LEFT JOIN counts USING (source, word))"""

CLOSEST_SOURCES = f"""
WITH {_GRID},
terms AS ({sql.counts('articles WHERE source IS NULL', 'article_id')}),
scores AS (
    SELECT article_id, source, sum(n) AS known, -sum(n * ln(smooth)) / known AS cross_entropy
    FROM terms JOIN grid USING (word) GROUP BY article_id, source
    QUALIFY row_number() OVER (
        PARTITION BY article_id ORDER BY cross_entropy::DECIMAL(18, 11), source) = 1)
SELECT article_id, coalesce(known, 0)::BIGINT AS known_tokens, scores.source AS closest_source,
    cross_entropy
FROM articles LEFT JOIN scores USING (article_id) WHERE articles.source IS NULL
"""

SHARED_WORD_DIVERGENCE = f"""
WITH {_GRID}
SELECT a.source AS source_p, b.source AS source_q, count(*) FILTER (b.p > 0) AS shared_words,
    sum(if(b.p > 0, a.p, 0)) AS p_coverage, sum(if(b.p > 0, a.p * ln(a.p / b.p), NULL)) AS dkl
FROM grid AS a JOIN grid AS b USING (word) WHERE a.source <> b.source AND a.p > 0 GROUP BY ALL
"""

SMOOTHED_DIVERGENCE = f"""
WITH {_GRID}
SELECT a.source AS source_p, b.source AS source_q, sum(a.smooth * ln(a.smooth / b.smooth)) AS dkl
FROM grid AS a JOIN grid AS b USING (word) WHERE a.source <> b.source GROUP BY ALL
"""

JENSEN_SHANNON = f"""
WITH {_GRID}
SELECT a.source AS source_a, b.source AS source_b,
    sum(if(a.p > 0, a.p * ln(2 * a.p / (a.p + b.p)), 0)
        + if(b.p > 0, b.p * ln(2 * b.p / (a.p + b.p)), 0)) / 2 AS jsd
FROM grid AS a JOIN grid AS b USING (word) WHERE a.source < b.source GROUP BY ALL
"""

_PAIR = f"""{sql.SOURCE_COUNTS},
aligned AS (
    SELECT word, p, q
    FROM (SELECT word, n / sum(n) OVER () AS p FROM counts WHERE source = '{SOURCE_P}')
    LEFT JOIN (SELECT word, n / sum(n) OVER () AS q FROM counts WHERE source = '{SOURCE_Q}')
    USING (word))"""

ALIGNED_PAIR = f"WITH {_PAIR} SELECT * FROM aligned"

PAIR_WORD_CONTRIBUTIONS = f"""
WITH {_PAIR} SELECT *, p * ln(p / q) AS contribution FROM aligned WHERE q IS NOT NULL
"""

_STUDY_COUNTS = f"""p_counts AS ({sql.counts('articles', 'source', sql.LATE_STRIP_WORDS)}),
q_counts AS ({sql.counts('articles', 'source', sql.SPACE_WORDS)})"""

STUDY_CORPUS_DIVERGENCES = f"""
WITH {_STUDY_COUNTS}
SELECT source, sum(p * ln(p / q)) AS dkl
FROM (SELECT *, n / (SELECT count(DISTINCT word) FROM p_counts) AS p FROM p_counts)
LEFT JOIN (SELECT word, sum(n) / sum(sum(n)) OVER () AS q FROM q_counts GROUP BY word) USING (word)
WHERE source IS NOT NULL GROUP BY source
"""

STUDY_PAIR_DIVERGENCES = f"""
WITH {_STUDY_COUNTS}
SELECT source AS source_p, '{SOURCE_Q}' AS source_q, count(q) AS shared_words,
    sum(p * ln(p / q)) AS dkl
FROM (SELECT *, n / count(*) OVER (PARTITION BY source) AS p FROM p_counts)
LEFT JOIN (SELECT word, n / sum(n) OVER () AS q FROM q_counts WHERE source = '{SOURCE_Q}')
USING (word)
WHERE source IS NOT NULL GROUP BY source
"""
