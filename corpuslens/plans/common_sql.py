"""DuckDB expressions and common table expressions (CTEs) shared by the reference queries."""

# Unicode White_Space and the separators U+001C to U+001F.
_WHITE_SPACE = (
    r"\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Expressions that split the `text` column into a list of words, one per tokenizer.
WORDS = f"""regexp_extract_all(replace(text, '"', ''), '[^{_WHITE_SPACE}]+')"""
LATE_STRIP_WORDS = f"""list_transform(
    regexp_extract_all(text, '[^{_WHITE_SPACE}]+'), lambda piece: replace(piece, '"', ''))"""
SPACE_WORDS = """string_split(replace(text, '"', ''), ' ')"""


def article_day(expr: str) -> str:
    """Build an expression that parses a dd.MM.yyyy date, yielding null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d\d\.\d\d\.\d{{4}}')
        AND {expr} NOT LIKE '%0000' THEN try_strptime({expr}, '%d.%m.%Y')::DATE END"""


def event_day(expr: str) -> str:
    """Build an expression that parses a yyyy-MM-dd date, yielding null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d')
        AND {expr} NOT LIKE '0000%' THEN try_strptime({expr}, '%Y-%m-%d')::DATE END"""


def counts(relation: str, keys: str, words_expr: str = WORDS) -> str:
    """Build a query for the count `n` of each word in `relation`, grouped by `keys`."""
    return f"""SELECT {keys}, word, count(*) AS n
    FROM (SELECT {keys}, unnest({words_expr}) AS word FROM {relation}) GROUP BY ALL"""


def divergence_from_pool(keys: str) -> str:
    """Build a query for each source's KL divergence from the pooled `counts`, per `keys`."""
    return f"""SELECT {keys}, source, sum(n)::BIGINT AS tokens, sum(p * ln(p / q)) AS dkl
    FROM (
        SELECT *, n / sum(n) OVER (PARTITION BY {keys}, source) AS p,
            sum(n) OVER (PARTITION BY {keys}, word) / sum(n) OVER (PARTITION BY {keys}) AS q
        FROM counts)
    WHERE source IS NOT NULL GROUP BY ALL"""


def top_words(keys: str) -> str:
    """Build a query for the ten most frequent words in `counts`, per `keys`."""
    return f"""SELECT {keys}, word, n AS count,
        row_number() OVER (PARTITION BY {keys} ORDER BY n DESC, word)::INT AS position
    FROM counts WHERE source IS NOT NULL QUALIFY position <= 10"""


# The `dated` CTE holds articles with a parsed `pub_date`, from either the archive or the export.
ARCHIVE = (
    f"dated AS (SELECT * REPLACE ({article_day('pub_date')} AS pub_date) FROM articles)"
)

EXPORT_HEADER = "(SELECT arg_min(line, line_no) FROM article_lines)"
EXPORT_FIELDS = f"""{article_day("replace(f[1], chr(34), '')")} AS pub_date,
    f[2] AS title, f[3] AS text, replace(f[4], '"', '') AS source"""
EXPORT = f"""dated AS (
    SELECT {EXPORT_FIELDS}
    FROM (SELECT string_split(line, ';') AS f FROM article_lines WHERE line <> {EXPORT_HEADER})
    WHERE len(f) >= 4)"""

# The `listed` CTE holds the valid events, from either the event table or the raw event file.
EVENT_TABLE = f"""listed AS (
    SELECT * FROM (SELECT event_id, {event_day('event_date')} AS event_date FROM news_events)
    WHERE event_id IS NOT NULL AND event_date IS NOT NULL)"""

EVENT_FILE = f"""event_fields AS (
    SELECT line_no, string_split(replace(line, '"', ''), ';') AS f FROM event_lines),
listed AS (
    SELECT f[list_position(names, 'id')] AS event_id,
        {event_day("f[list_position(names, 'data')]")} AS event_date
    FROM (SELECT f, (SELECT arg_min(f, line_no) FROM event_fields) AS names FROM event_fields)
    WHERE event_id <> '' AND event_date IS NOT NULL)"""

TAGGED = """tagged AS (
    SELECT *, (pub_date - event_date)::INT AS day_offset,
        event_id || if(pub_date < event_date, '_start', '_end') AS event
    FROM dated JOIN listed ON abs(pub_date - event_date) BETWEEN 1 AND 7)"""

TAGGED_ARCHIVE = f"{ARCHIVE}, {EVENT_TABLE}, {TAGGED}"

SOURCE_COUNTS = f"counts AS ({counts('articles WHERE source IS NOT NULL', 'source')})"

EVENT_COUNTS = f"""{TAGGED_ARCHIVE},
counts AS ({counts('tagged WHERE source IS NOT NULL', 'source, event', SPACE_WORDS)})"""

LATEST_VERSIONS = """latest AS (
    SELECT * FROM article_feed
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY delivery_id DESC) = 1)"""
