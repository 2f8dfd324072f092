"""Brute-force reference implementations of the library's algorithms in plain Python and NumPy."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from datetime import date
from math import exp, log

import numpy as np

from tests.corpus import read_rows


def words(text: str | None) -> list[str]:
    return (text or "").replace('"', "").split()


def space_words(text: str | None) -> list[str]:
    return [] if text is None else text.replace('"', "").split(" ")


def parse_article_date(text: str | None) -> date | None:
    return _parse_date(r"(?P<day>\d\d)\.(?P<month>\d\d)\.(?P<year>\d{4})", text)


def parse_event_date(text: str | None) -> date | None:
    return _parse_date(r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)", text)


def tag_with_events(
    articles: list[dict], events: list[dict]
) -> Iterator[tuple[dict, str]]:
    """Yield (article, event label) for each article and event row dated 1 to 7 days apart."""
    for event in events:
        for article in articles:
            event_date = parse_event_date(event["event_date"])
            pub_date = parse_article_date(article["pub_date"])
            if event["event_id"] is not None and event_date and pub_date:
                if 1 <= abs((pub_date - event_date).days) <= 7:
                    yield article, event["event_id"] + (
                        "_end" if pub_date > event_date else "_start"
                    )


def tag_archive(data_dir: str) -> Iterator[tuple[dict, str]]:
    return tag_with_events(
        read_rows(data_dir, "articles"), read_rows(data_dir, "news_events")
    )


def counts_by(keyed_words: Iterable[tuple[object, list[str]]]) -> dict[object, Counter]:
    """Count words per key, omitting keys with no words."""
    counts = defaultdict(Counter)
    for key, tokens in keyed_words:
        if tokens:
            counts[key].update(tokens)
    return dict(counts)


def source_counts(articles: Iterable[dict]) -> dict[str | None, Counter]:
    return counts_by(
        (article["source"], words(article["text"])) for article in articles
    )


def divergence(p: Counter, q: Counter) -> float:
    p_total, q_total = p.total(), q.total()
    return sum(
        n / p_total * log(n / p_total / (q[word] / q_total)) for word, n in p.items()
    )


def corpus_divergences(articles: Iterable[dict]) -> dict[str, float]:
    counts = source_counts(articles)
    corpus_counts = Counter()
    for word_counts in counts.values():
        corpus_counts.update(word_counts)
    return {
        source: divergence(p, corpus_counts)
        for source, p in counts.items()
        if source is not None
    }


def to_dense_matrix(
    counts: dict[object, Counter],
) -> tuple[list[str], list, np.ndarray]:
    """Return the vocabulary, the keys and the zero-filled word-by-key count matrix."""
    vocabulary = sorted(set().union(*counts.values()))
    keys = sorted(counts)
    matrix = np.array(
        [[counts[key][word] for key in keys] for word in vocabulary], float
    )
    return vocabulary, keys, matrix


def eigendecompose(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues and their eigenvectors, with each largest-magnitude entry positive."""
    eigenvectors, eigenvalues, _ = np.linalg.svd(covariance)
    largest_entries = eigenvectors[
        np.abs(eigenvectors).argmax(axis=0), range(len(eigenvalues))
    ]
    return eigenvalues, eigenvectors * np.sign(largest_entries)


def topic_counts(articles: list[dict], iterations: int) -> dict[str, np.ndarray]:
    """Compute each word's expected counts in 8 topics by EM, one (article, word) pair at a time."""
    term_counts = Counter(
        (row["article_id"], word) for row in articles for word in words(row["text"])
    )
    assignments = {
        key: np.eye(8)[key[0] % 8] * count for key, count in term_counts.items()
    }
    for iteration in range(iterations + 1):
        article_topics = defaultdict(float)
        word_topics = defaultdict(float)
        for (article, word), assignment in assignments.items():
            article_topics[article] += assignment
            word_topics[word] += assignment
        if iteration == iterations:
            return dict(word_topics)
        topic_totals = sum(word_topics.values()) + 0.1 * len(word_topics)
        for (article, word), count in term_counts.items():
            weights = (
                (article_topics[article] + 6.25)
                * (word_topics[word] + 0.1)
                / topic_totals
            )
            assignments[article, word] = count * weights / weights.sum()


def perplexity(probabilities: Iterable[float]) -> float:
    return exp(-np.mean([log(probability) for probability in probabilities]))


def _parse_date(pattern: str, text: str | None) -> date | None:
    match = re.fullmatch(pattern, text or "", re.ASCII)
    try:
        return match and date(
            **{part: int(value) for part, value in match.groupdict().items()}
        )
    except ValueError:
        return None
