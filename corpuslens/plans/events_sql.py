"""DuckDB reference queries for the event jobs."""

from corpuslens.plans import common_sql as sql

ARTICLE_TAGS = f"""
WITH {sql.TAGGED_ARCHIVE}
SELECT article_id, source, pub_date, event_id, event_date, event, day_offset FROM tagged
"""

WORD_COUNTS = (
    f"WITH {sql.EVENT_COUNTS} SELECT source, event, word, n AS count FROM counts"
)

TOP_WORDS = f"WITH {sql.EVENT_COUNTS} {sql.top_words('source, event')}"

BUSIEST_WEEK_TOP_WORDS = f"""
WITH {sql.EVENT_COUNTS},
busiest AS (
    SELECT source, event FROM counts GROUP BY ALL ORDER BY sum(n) DESC, source, event LIMIT 1)
SELECT * FROM ({sql.top_words('source, event')}) SEMI JOIN busiest USING (source, event)
"""

WORD_MATRIX = f"""
WITH {sql.EVENT_COUNTS},
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY source || '__' || event, source) AS place FROM counts),
by_word AS (
    SELECT word, map(list(place), list(n)) AS used, (SELECT max(place) FROM numbered) AS width
    FROM numbered GROUP BY word)
SELECT word,
    list_transform(range(1, width + 1), lambda place: coalesce(used[place], 0)::DOUBLE) AS features
FROM by_word
"""

COVERAGE = f"""
WITH {sql.TAGGED_ARCHIVE},
weeks AS (SELECT DISTINCT event_id || unnest(['_start', '_end']) AS event FROM listed),
expected AS (
    SELECT source, unnest((SELECT list(event) FROM weeks)) AS event
    FROM (SELECT DISTINCT source FROM articles WHERE source IS NOT NULL)),
once AS (SELECT DISTINCT source, event, article_id, pub_date, len({sql.WORDS}) AS n FROM tagged)
SELECT source, event, count(article_id) AS articles, count(DISTINCT pub_date) AS active_days,
    coalesce(sum(n), 0)::BIGINT AS tokens
FROM expected LEFT JOIN once USING (source, event) GROUP BY ALL
"""

_PHASES = f"""{sql.TAGGED_ARCHIVE},
counts AS ({sql.counts('tagged WHERE source IS NOT NULL', 'source, event_id, day_offset')}),
sides AS (
    SELECT source, event_id, word, sum(if(day_offset < 0, n, 0))::BIGINT AS count_before,
        sum(if(day_offset > 0, n, 0))::BIGINT AS count_after
    FROM counts GROUP BY ALL),
phases AS (
    SELECT *, sum(count_before) OVER event AS tokens_before,
        sum(count_after) OVER event AS tokens_after
    FROM sides WINDOW event AS (PARTITION BY source, event_id)
    QUALIFY tokens_before > 0 AND tokens_after > 0)"""

WORD_SHIFTS = f"""
WITH {_PHASES}
SELECT source, event_id,
    row_number() OVER (PARTITION BY source, event_id ORDER BY abs(gap) DESC, word)::INT AS position,
    word, count_before, count_after, gap / (tokens_before * tokens_after) AS shift
FROM (SELECT *, count_after * tokens_before - count_before * tokens_after AS gap FROM phases)
WHERE gap <> 0 QUALIFY position <= 10
"""

PHASE_DIVERGENCE = f"""
WITH {_PHASES}
SELECT source, event_id, tokens_before::BIGINT AS tokens_before,
    tokens_after::BIGINT AS tokens_after, sum(p * ln(p / q)) AS dkl
FROM (
    SELECT *, count_after / tokens_after AS p,
        (count_before + count_after) / (tokens_before + tokens_after) AS q
    FROM phases WHERE count_after > 0)
GROUP BY ALL
"""

NEW_WORDS = f"""
WITH {sql.ARCHIVE}, {sql.EVENT_TABLE},
counts AS ({sql.counts('dated WHERE pub_date IS NOT NULL', 'source, pub_date')})
SELECT event_id, event_date, word, sum(n)::BIGINT AS count, count(DISTINCT source) AS sources,
    first_date
FROM (SELECT *, min(pub_date) OVER (PARTITION BY word) AS first_date FROM counts)
JOIN (SELECT DISTINCT * FROM listed) ON pub_date - event_date BETWEEN 1 AND 7
WHERE first_date >= event_date GROUP BY ALL
"""

SOURCE_DIVERGENCE = f"""
WITH {sql.TAGGED_ARCHIVE}, counts AS ({sql.counts('tagged', 'source, event')})
SELECT source, event, tokens, dkl FROM ({sql.divergence_from_pool('event')})
"""

CHANGE_BY_DAY = f"""
WITH {sql.ARCHIVE},
days AS (SELECT DISTINCT pub_date AS day FROM dated WHERE pub_date IS NOT NULL),
counts AS ({sql.counts('dated', 'pub_date')}),
sides AS (
    SELECT day, word, sum(if(pub_date < day, n, 0)) AS earlier,
        sum(if(pub_date > day, n, 0)) AS later
    FROM days JOIN counts ON pub_date BETWEEN day - 7 AND day + 7 AND pub_date <> day GROUP BY ALL),
shares AS (
    SELECT *, later / sum(later) OVER (PARTITION BY day) AS p,
        (earlier + later) / sum(earlier + later) OVER (PARTITION BY day) AS q
    FROM sides)
SELECT day AS pub_date, coalesce(sum(earlier), 0)::BIGINT AS tokens_before,
    coalesce(sum(later), 0)::BIGINT AS tokens_after,
    if(tokens_before > 0, sum(if(later > 0, p * ln(p / q), NULL)), NULL) AS dkl
FROM days LEFT JOIN shares USING (day) GROUP BY day
"""

DAILY_WORD_COUNTS = f"""
WITH {sql.ARCHIVE}, counts AS ({sql.counts('dated', 'source, pub_date')})
SELECT source, pub_date, word, n AS count, n / sum(n) OVER (PARTITION BY source, pub_date) AS share
FROM counts WHERE source IS NOT NULL AND pub_date IS NOT NULL
"""
