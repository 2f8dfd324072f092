"""DuckDB reference queries for the word count jobs."""

from corpuslens.plans import common_sql as sql
from corpuslens.plans.common import SOURCE_Q, STUDIED_SOURCES

_ARTICLES_WITH_SOURCE = "articles WHERE source IS NOT NULL"

STUDIED_ARTICLES = f"""
WITH {sql.ARCHIVE}
SELECT article_id, pub_date, title, text, source FROM dated WHERE source IN {STUDIED_SOURCES}
"""

ARTICLE_TOKENS = f"""
SELECT article_id, unnest(range(len(words)))::INT AS position, unnest(words) AS word
FROM (SELECT article_id, {sql.WORDS} AS words FROM articles)
"""

ARTICLE_NUMBERS = f"""
SELECT source, article_id, row_number() OVER (PARTITION BY source ORDER BY article_id) - 1 AS row_id
FROM {_ARTICLES_WITH_SOURCE}
"""

TOKENIZER_TOTALS = f"""
WITH readings AS (
    SELECT source, 'whitespace' AS mode, {sql.WORDS} AS words FROM articles
    UNION ALL SELECT source, 'whitespace_late_strip', {sql.LATE_STRIP_WORDS} FROM articles
    UNION ALL SELECT source, 'space', {sql.SPACE_WORDS} FROM articles)
SELECT source, mode, count(word) AS tokens, count(*) FILTER (word = '') AS empty_tokens,
    count(DISTINCT word) AS distinct_words
FROM (SELECT source, mode, unnest(list_append(words, NULL)) AS word FROM readings)
WHERE source IS NOT NULL GROUP BY ALL
"""

CORPUS_TOTALS = f"""
SELECT grouping(source) = 1 AS is_total, source, count(DISTINCT article_id) AS articles,
    count(word) AS tokens, count(DISTINCT word) AS distinct_words
FROM (SELECT article_id, source, unnest(list_append({sql.WORDS}, NULL)) AS word FROM articles)
GROUP BY ROLLUP (source) HAVING grouping(source) = 1 OR source IS NOT NULL
"""

CORPUS_WORD_COUNTS = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({sql.WORDS}) AS word FROM articles) GROUP BY word
"""

SOURCE_WORD_COUNTS = (
    f"WITH {sql.SOURCE_COUNTS} SELECT source, word, n AS count FROM counts"
)

CORPUS_DISTRIBUTION = f"""
SELECT word, count(*) AS count, count(*) / sum(count(*)) OVER () AS prob
FROM (SELECT unnest({sql.SPACE_WORDS}) AS word FROM articles) GROUP BY word
"""

BASELINE_DISTRIBUTION = f"""
SELECT word, count(*) AS count, count(*) / sum(count(*)) OVER () AS prob
FROM (SELECT unnest({sql.SPACE_WORDS}) AS word FROM articles WHERE source = '{SOURCE_Q}')
GROUP BY word
"""

SOURCE_DISTRIBUTIONS = f"""
WITH counts AS ({sql.counts('articles', 'source', sql.LATE_STRIP_WORDS)})
SELECT source, word, n AS count, n / sum(n) OVER (PARTITION BY source) AS prob,
    n / count(*) OVER (PARTITION BY source) AS per_source_vocabulary,
    n / (SELECT count(DISTINCT word) FROM counts) AS per_corpus_vocabulary
FROM counts WHERE source IS NOT NULL
"""

SOURCE_WORD_MATRIX = f"""
WITH counts AS ({sql.counts(_ARTICLES_WITH_SOURCE, 'source', sql.LATE_STRIP_WORDS)}),
by_word AS (
    SELECT word, map(list(source), list(n)) AS used,
        (SELECT list(DISTINCT source ORDER BY source) FROM counts) AS sources
    FROM counts GROUP BY word)
SELECT word, list_transform(sources, lambda source: coalesce(used[source], 0)) AS counts
FROM by_word
"""

_TERMS = f"terms AS ({sql.counts(_ARTICLES_WITH_SOURCE, 'article_id, source')})"

_VOCABULARY = f"""{sql.SOURCE_COUNTS},
vocabulary AS (
    SELECT source, word,
        (row_number() OVER (PARTITION BY source ORDER BY n DESC, word) - 1)::INT AS word_id,
        n AS count_all, count(*) OVER (PARTITION BY source)::INT AS size
    FROM counts)"""

ARTICLE_TERM_COUNTS = (
    f"WITH {_TERMS} SELECT article_id, source, word, n AS count FROM terms"
)

SOURCE_VOCABULARIES = f"WITH {_VOCABULARY} SELECT * EXCLUDE (size) FROM vocabulary"

ENCODED_TERMS = f"""
WITH {_TERMS}, {_VOCABULARY}
SELECT article_id, source, word_id, n AS count FROM terms JOIN vocabulary USING (source, word)
"""

WORD_REACH = f"""
WITH {_TERMS}
SELECT source, word, sum(n)::BIGINT AS count_all, count(*) AS articles FROM terms GROUP BY ALL
"""

ARTICLE_VECTORS = f"""
WITH {_TERMS}, {_VOCABULARY}
SELECT article_id, source, size, sum(n)::BIGINT AS tokens,
    list(word_id ORDER BY word_id) AS indices, list(word ORDER BY word_id) AS words,
    list(n::DOUBLE ORDER BY word_id) AS counts
FROM terms JOIN vocabulary USING (source, word) GROUP BY article_id, source, size
"""
