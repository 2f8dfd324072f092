"""Small test datasets. All articles, events and malformed lines are synthetic."""

import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from corpuslens.plans.common import STUDIED_SOURCES
from corpuslens.sources.export import STANDARD_HEADER
from corpuslens.sources.tables import SCHEMAS

ORVANE, KELDRY, ZUMBRA = STUDIED_SOURCES
SUBJECTS = 8

_ARROW_TYPES = {
    "long": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    '""',
    'a " b',
    ' the  "quoted" word, ',
    "tab\tand\nline\u00a0break\u001fhere\u2028there\u0085",
    "żółć Żółć z\u0307ółć \U0001f600 ﬁn zero\u200bwidth",
    "NA null back\\slash #hash semi;colon",
    "the " * 300,
]
EDGE_CASE_DATES = [
    None,
    "",
    "3.1.2024",
    "31.02.2024",
    "2024-01-09",
    "09.01.24",
    "09.01.2024 ",
    "09.01.2024\n",
    "٠٩.٠١.٢٠٢٤",
    "01.01.1970",
    "01.01.0000",
]
EDGE_CASE_SOURCES = [
    None,
    "",
    f"{KELDRY} ",
    ORVANE.lower(),
    "A__b",
    "A",
    "St.Ulvet, 24/7",
    "\U0001f4f0",
    "\ufb01",
]


def write_table(
    data_dir: Path, name: str, rows: list[tuple], file: str | None = None
) -> None:
    """Write a table as a single Parquet file, or as part file ``file`` in the table's directory."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[type_name]) for column, type_name in fields]
    )
    path = Path(data_dir, f"{name}.parquet", *([f"{file}.parquet"] if file else []))
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    for name in SCHEMAS:
        write_table(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table's rows as dictionaries."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def generate_topic_text(rng: random.Random, topic: int, num_words: int = 60) -> str:
    """Generate text that mixes topic-specific words ``s<topic>w<n>`` with stop words."""
    topic_words = [f"s{topic}w{n}" for n in range(20)]
    weights = [*range(30, 10, -1), 40, 25, 15]
    return " ".join(
        rng.choices([*topic_words, "the", "of", "and"], weights, k=num_words)
    )


def generate_topic_articles(
    count: int, seed: int = 1, first_id: int = 0
) -> list[tuple]:
    """Generate single-topic articles for the studied sources, with the topic label as the title."""
    rng = random.Random(seed)
    articles = []
    for index in range(count):
        topic = rng.randrange(SUBJECTS)
        pub_date = date(2023, 12, 28) + timedelta(days=rng.randrange(30))
        text = generate_topic_text(rng, topic, rng.randrange(40, 120))
        source = STUDIED_SOURCES[index % 3]
        articles.append(
            (first_id + index, f"{pub_date:%d.%m.%Y}", f"s{topic}", text, source)
        )
    return articles


def edge_case_tables() -> dict[str, list[tuple]]:
    """Build all tables with the nulls, duplicates and malformed values that the jobs must handle."""
    rng = random.Random(7)
    records = [article[1:] for article in generate_topic_articles(24)]
    for index, text in enumerate(EDGE_CASE_TEXTS * 2):
        records.append(
            (f"{5 + index // 2:02}.01.2024", None, text, STUDIED_SOURCES[index % 2])
        )
    records += [
        (date_str, '"t"', generate_topic_text(rng, 0, 9), KELDRY)
        for date_str in EDGE_CASE_DATES
    ]
    for date_str in ("08.01.2024", "12.01.2024", "20.03.2024"):
        records += [
            (date_str, "", generate_topic_text(rng, 1, 12), source)
            for source in EDGE_CASE_SOURCES
        ]
    records += [
        ("09.01.2024", "t", "αλφα βήτα αλφα", "Ζελμορ"),
        ("09.01.2024", "t", None, "Silent"),
        ("11.01.2024", "t", "unheard-of", None),
        ("11.01.2024", "t", None, None),
        *records[:2] * 3,
    ]
    ids = [-(2**63), -3, *range(0, 3 * (len(records) - 3), 3), 2**63 - 1]
    articles = [
        (article_id, *record) for article_id, record in zip(ids, records, strict=True)
    ]
    events = [
        ("vote", "2024-01-10"),
        ("vote", "2024-01-10"),
        ("vote", "2024-01-16"),
        ("b__c d", "2024-01-03"),
        ("", "2024-01-07"),
        ("far", "2031-01-15"),
        (None, "2024-01-11"),
        ("undated", None),
        ("unreal", "2024-02-30"),
        ("loose", "2024-1-9"),
    ]
    event_lines = ['note;"data";id', "", "x;2024-01-12", 'note;"data";id']
    event_lines += [
        f'x;{date_str or ""};"{event_id or ""}";extra' for event_id, date_str in events
    ]
    return {
        "articles": rng.sample(articles, len(articles)),
        "article_lines": _number_and_shuffle_lines(_export_lines(records), rng),
        "article_feed": _feed_rows(records, rng),
        "news_events": events,
        "event_lines": _number_and_shuffle_lines(event_lines, rng),
        "feature_rows": _vector_rows(24),
        "embeddings": _vector_rows(64),
        "documents": [
            (article_id, text, rng.choice(["en", "pl", None]), source)
            for article_id, _, _, text, source in articles
        ],
    }


def _export_lines(records: list[tuple]) -> list[str]:
    def quote_field(value: str | None) -> str:
        return '"' + (value or "").replace("\n", "\t").replace('"', '""') + '"'

    return [
        STANDARD_HEADER,
        *[";".join(map(quote_field, record)) for record in records],
        STANDARD_HEADER,
        "date;title;text;source",
        "",
        ";;;",
        ";;",
        '"09.01.2024";"cut off',
        f"09.01.2024;bare;no quotes at all;{ORVANE};extra;",
        f'"11.01.2024";"t";"an "undoubled" quote";"{KELDRY}"',
        f'"11.01.2024";"t";"ends in a backslash\\";"{KELDRY}";"broken"extra"',
    ]


def _number_and_shuffle_lines(lines: list[str], rng: random.Random) -> list[tuple]:
    return rng.sample(
        [(5 + 2 * index, line) for index, line in enumerate(lines)], len(lines)
    )


def _feed_rows(records: list[tuple], rng: random.Random) -> list[tuple]:
    deliveries = [
        (
            delivery_id,
            rng.choice([0, 3, 6, 9, 5_000_000, 9_000_001, *range(1000, 1015)]),
            datetime(2024, 7, rng.randrange(1, 12), rng.choice([0, 23]), 30),
            *rng.choice(records),
        )
        for delivery_id in range(45)
    ]
    deliveries += deliveries[:8]
    return rng.sample(deliveries, len(deliveries))


def _vector_rows(dim: int) -> list[tuple]:
    rng = np.random.default_rng(dim)
    valid_vectors = rng.normal(size=(90, dim)) @ rng.normal(size=(dim, dim))
    valid_vectors[:, 1] += 1e6
    first = valid_vectors[0].tolist()
    invalid_vectors = [
        [invalid_value, *first[1:]] for invalid_value in (None, nan, inf, -inf)
    ]
    return list(
        enumerate(
            [
                *valid_vectors.tolist(),
                first,
                None,
                [],
                first[1:],
                [*first, 1.0],
                *invalid_vectors,
            ]
        )
    )
