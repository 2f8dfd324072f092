"""Topic models stored as DataFrames, with one row per vocabulary word."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    desc,
    get,
    lit,
    posexplode,
    rint,
    transform,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from corpuslens.functions.vectors import sum_vectors
from corpuslens.operators.joins import with_totals
from corpuslens.operators.ranking import top_k
from corpuslens.operators.topics.settings import TOP_WORDS_PER_TOPIC, TopicSettings
from corpuslens.sources.files import Files, escape_glob
from corpuslens.sources.reports import write_table


@dataclass(frozen=True)
class TopicModel:
    """One topic model per ``by`` group. Topic ids are not comparable across models.

    Attributes:
        words: The group keys, ``word``, its total count ``count_all``, and ``topic_counts``: its
            expected (fractional) count in each topic.
    """

    words: DataFrame
    by: tuple[str, ...]
    settings: TopicSettings

    def probabilities(self, smoothed: bool = False) -> DataFrame:
        """Return the words with their ``probabilities`` within each topic.

        Args:
            smoothed: Apply the word prior, as fitting does, so that no probability is 0.
        """
        pseudocount = self.settings.word_prior - 1 if smoothed else 0
        counts = transform("topic_counts", lambda count: count + pseudocount)
        words_with_totals = with_totals(
            self.words.withColumn("amounts", counts),
            self.by,
            totals=sum_vectors("amounts", self.settings.topics),
        )
        word_probs = zip_with("amounts", "totals", try_divide)
        return words_with_totals.select(
            *self.words.columns, word_probs.alias("probabilities")
        )

    def topic_words(self) -> DataFrame:
        """Return one row per topic and word, with ``topic_count`` and probability (``weight``)."""
        weight = get("probabilities", "topic_id").alias("weight")
        return _explode_topic_counts(self.probabilities()).select(
            *self.by, "topic_id", "word", "count_all", "topic_count", weight
        )

    def leaders(self, num_words: int) -> DataFrame:
        """Return each topic's top words with their ``position``, breaking ties by code point."""
        entries = _explode_topic_counts(self.words).drop("topic_counts")
        return top_k(
            entries, [*self.by, "topic_id"], [desc("topic_count"), "word"], num_words
        )

    def describe(self, num_words: int = TOP_WORDS_PER_TOPIC) -> DataFrame:
        """Return each topic's top words with their probability within the topic as ``weight``."""
        topic_keys = [*self.by, "topic_id"]
        totals = (
            _explode_topic_counts(self.words)
            .groupBy(*topic_keys)
            .agg(F.sum("topic_count").alias("total"))
        )
        weight = try_divide("topic_count", "total").alias("weight")
        top_words = self.leaders(num_words).join(totals, topic_keys)
        return top_words.select(*topic_keys, "position", "word", weight, "count_all")

    def save(self, path: str) -> None:
        """Write the words and probabilities, then the metadata, overwriting any existing model."""
        write_table(self.probabilities(), path)
        metadata = {
            "by": self.by,
            "settings": asdict(self.settings),
            "schema": self.words.schema.jsonValue(),
        }
        Files(self.words.sparkSession).write_json(f"{path}/_model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModel":
        """Load a model written by ``save``."""
        metadata = Files(spark).read_json(f"{path}/_model.json")
        schema = StructType.fromJson(metadata["schema"])
        words = spark.read.schema(schema).parquet(escape_glob(path))
        return cls(words, tuple(metadata["by"]), TopicSettings(**metadata["settings"]))


def compute_mixtures(
    articles: DataFrame, by: Sequence[str], settings: TopicSettings
) -> DataFrame:
    """Compute topic mixtures for articles with ``tokens`` and expected counts (``amounts``).

    An article's expected counts sum to ``known_tokens``, its number of in-vocabulary tokens.
    If that is 0, the mixture is null.
    """

    def normalize_count(count: Column) -> Column:
        pseudocount = settings.article_prior - 1
        return (count + pseudocount) / (
            col("known_tokens") + pseudocount * array_size("amounts")
        )

    known_tokens = rint(aggregate("amounts", lit(0.0), lambda acc, x: acc + x)).cast(
        "long"
    )
    mixture = when(col("known_tokens") > 0, transform("amounts", normalize_count))
    with_known_tokens = articles.withColumn("known_tokens", known_tokens)
    return with_known_tokens.select(
        *by, "article_id", "tokens", "known_tokens", mixture.alias("mixture")
    )


def _explode_topic_counts(words: DataFrame) -> DataFrame:
    return words.select(
        "*", posexplode("topic_counts").alias("topic_id", "topic_count")
    )
