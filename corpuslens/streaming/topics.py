"""Incrementally train a topic model on a stream of deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from corpuslens.operators.archive import merge_deliveries
from corpuslens.operators.topics.model import TopicModel
from corpuslens.operators.topics.settings import MIXTURE_SETTINGS, TopicSettings
from corpuslens.operators.topics.updating import remove_articles, add_articles
from corpuslens.sources.store import Store, Table
from corpuslens.streaming.runner import start_transactional_stream

_TOPIC_WORDS = Table(
    "topic_words", "word string, count_all long, topic_counts array<double>"
)


def start_topics_stream(
    deliveries_df: DataFrame,
    store: Store,
    settings: TopicSettings = MIXTURE_SETTINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the stored topic model without reprocessing earlier articles.

    The same update rule applies to every batch, however small the first ones are, and a subject
    that first appears later still gets a topic. Word counts from superseded versions are
    retracted, so the model always counts exactly the latest version of each article.
    """

    def process_batch(batch_df: DataFrame) -> None:
        changes = merge_deliveries(store, batch_df)
        model = add_articles(
            remove_articles(read_committed_model(store, settings), changes.removed),
            changes.added,
        )
        store.write(_TOPIC_WORDS, model.words)

    return start_transactional_stream(deliveries_df, store, process_batch, interval)


def read_committed_model(
    store: Store, settings: TopicSettings = MIXTURE_SETTINGS
) -> TopicModel:
    """Load the latest model committed by ``start_topics_stream``."""
    return TopicModel(store.read(_TOPIC_WORDS), (), settings)
