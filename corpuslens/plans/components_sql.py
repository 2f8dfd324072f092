"""DuckDB reference queries for the covariance jobs. Eigenvectors are tested against NumPy."""

from corpuslens.plans import common_sql as sql

EVENT_COVARIANCE = f"""
WITH {sql.EVENT_COUNTS},
means AS (
    SELECT source, event, words, sum(n) / words AS mean
    FROM (SELECT *, (SELECT count(DISTINCT word) FROM counts) AS words FROM counts)
    GROUP BY source, event, words),
products AS (
    SELECT i.source AS source_i, i.event AS event_i, j.source AS source_j, j.event AS event_j,
        sum(i.n * j.n) AS product
    FROM counts AS i JOIN counts AS j USING (word) GROUP BY ALL),
pairs AS (
    SELECT i.source AS source_i, i.event AS event_i, j.source AS source_j, j.event AS event_j,
        words, i.mean * j.mean AS expected
    FROM means AS i JOIN means AS j USING (words))
SELECT source_i, event_i, source_j, event_j, coalesce(product, 0) / words - expected AS covariance
FROM pairs LEFT JOIN products USING (source_i, event_i, source_j, event_j)
"""

_DEVIATIONS = """entries AS (
    SELECT row_id, unnest(range(24))::INT AS feature, unnest(features) AS value
    FROM feature_rows
    WHERE len(features) = 24 AND len(list_filter(features, lambda value: isfinite(value))) = 24),
deviations AS (
    SELECT *, favg(value) OVER (PARTITION BY feature) AS mean, value - mean AS deviation
    FROM entries)"""

CENTRED_FEATURES = f"""
WITH {_DEVIATIONS}
SELECT row_id, list(deviation ORDER BY feature) AS features FROM deviations GROUP BY row_id
"""

FEATURE_COVARIANCE = f"""
WITH {_DEVIATIONS}
SELECT i.feature AS feature_i, j.feature AS feature_j, count(*) AS rows_used, min(i.mean) AS mean_i,
    avg(i.deviation * j.deviation) AS covariance
FROM deviations AS i JOIN deviations AS j USING (row_id) GROUP BY ALL
"""
