"""Reports on fitted topics: prevalence by group, coherence, and alignment across sources."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    array_remove,
    array_size,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    flatten,
    inline,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    transform,
)

from corpuslens.functions.text import words
from corpuslens.functions.vectors import sum_vectors
from corpuslens.operators.joins import lookup_join
from corpuslens.operators.ranking import top_k
from corpuslens.operators.topics.model import TopicModel
from corpuslens.operators.topics.settings import TOP_WORDS_PER_TOPIC
from corpuslens.workspace import checkpoint


def topic_shares(mixtures: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's total ``tokens`` and token-weighted ``share`` of each topic."""
    shares = mixtures.select(
        *by, "tokens", posexplode("mixture").alias("topic_id", "share")
    )
    return shares.groupBy(*by, "topic_id").agg(
        F.sum("tokens").alias("tokens"),
        (F.sum(col("tokens") * col("share")) / F.sum("tokens")).alias("share"),
    )


def top_articles(
    mixtures: DataFrame, by: Sequence[str], num_articles: int = 10
) -> DataFrame:
    """Return each topic's top articles by ``share``, breaking ties by ``article_id``."""
    shares = mixtures.select("*", posexplode("mixture").alias("topic_id", "share"))
    return top_k(
        shares.drop("mixture"),
        [*by, "topic_id"],
        [desc("share"), "article_id"],
        num_articles,
    )


def word_lists(model: TopicModel, num_words: int = TOP_WORDS_PER_TOPIC) -> DataFrame:
    """Return one row per topic, with an array of its top ``words`` by descending weight."""
    ranked = sort_array(collect_list(struct("position", "word")))
    return (
        model.leaders(num_words)
        .groupBy(*model.by, "topic_id")
        .agg(ranked["word"].alias("words"))
    )


def coherence(
    model: TopicModel, articles: DataFrame, num_words: int = TOP_WORDS_PER_TOPIC
) -> DataFrame:
    """Return each topic's top ``words`` and their UMass ``coherence`` on the model's own articles.

    The score is the sum of ``ln((D(a, b) + 1) / D(a))`` over pairs of top words with a ranked
    before b, where D is the number of articles containing the given words.
    """
    topic_keys = [*model.by, "topic_id"]
    top_words = checkpoint(word_lists(model, num_words))

    def count_articles_with(word: Column) -> Column:
        return array_contains("held", word).cast("long") * col("count")

    def add_pair_score(acc: Column, pair_count: Column) -> Column:
        return acc + log((pair_count + 1) / element_at("together", col("place")))

    # One row per top word a, with D(a, b) for every top word b of the same topic.
    cooccurrences = (
        _count_word_subsets(articles, top_words, model.by)
        .join(top_words, topic_keys)
        .select(
            *topic_keys,
            "words",
            transform("words", count_articles_with).alias("together"),
            "held"
        )
        .withColumn("word", explode("held"))
        .groupBy(
            *topic_keys, array_position("words", col("word")).cast("int").alias("place")
        )
        .agg(sum_vectors("together", num_words).alias("together"))
    )
    pair_counts = F.slice("together", col("place") + 1, num_words)
    score = F.sum(aggregate(pair_counts, lit(0.0), add_pair_score)).alias("coherence")
    return top_words.join(cooccurrences.groupBy(*topic_keys).agg(score), topic_keys)


def align_topics(
    model: TopicModel, sources: Sequence[str], num_words: int = TOP_WORDS_PER_TOPIC
) -> DataFrame:
    """Match each topic of a per-source model to the closest topic of every other given source.

    The closest topic has the largest overlap in top words; ties go to the lowest topic id.
    """
    top_words = checkpoint(word_lists(model, num_words))
    other_sources = explode(
        array_remove(array_distinct(lit(list(sources))), col("source"))
    )
    candidates = lookup_join(
        top_words.withColumn("other_source", other_sources),
        top_words.toDF("other_source", "other_topic_id", "other_words"),
        ["other_source"],
    ).withColumn("shared_words", array_size(array_intersect("words", "other_words")))
    group_keys = ["source", "topic_id", "other_source"]
    closest = top_k(candidates, group_keys, [desc("shared_words"), "other_topic_id"], 1)
    return closest.select(
        *group_keys, "words", "other_topic_id", "other_words", "shared_words"
    )


def _count_word_subsets(
    articles: DataFrame, top_words: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count articles per topic by the exact subset of its top words they contain (``held``).

    The number of subsets is small regardless of corpus size, so little data is shuffled.
    """
    topics = collect_list(struct("topic_id", "words")).alias("topics")
    if by:
        articles = lookup_join(articles, top_words.groupBy(*by).agg(topics), by)
    else:
        articles = articles.withColumn("topics", top_words.agg(topics).scalar())
    return (
        articles.withColumn(
            "listed", array_intersect(words("text"), flatten("topics.words"))
        )
        .select(*by, "listed", inline("topics"))
        .groupBy(*by, "topic_id", array_intersect("words", "listed").alias("held"))
        .count()
    )
