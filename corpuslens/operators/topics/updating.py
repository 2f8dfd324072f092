"""Incremental topic model updates: add or remove articles without reprocessing earlier ones."""

from dataclasses import replace
from functools import cache
from itertools import combinations
from math import lgamma

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    lit,
    pmod,
    transform,
    xxhash64,
)

from corpuslens.functions.vectors import sum_vectors
from corpuslens.operators.arrays import from_vectors
from corpuslens.operators.counts import word_counts
from corpuslens.operators.topics.fit import fit_with_prior
from corpuslens.operators.topics.model import TopicModel
from corpuslens.workspace import checkpoint

# Number of word hash buckets used to compare topics, independent of the vocabulary size.
_PROFILE_BUCKETS = 2**13


def add_articles(model: TopicModel, articles: DataFrame) -> TopicModel:
    """Update a single, possibly empty, model with new articles and return the result.

    The articles are fitted from seeded mixtures with twice as many topics, using the model's
    counts as a prior. The most similar topics are then merged back down to the original number.
    A new subject can thus occupy an extra topic and be retained when two redundant topics merge.
    """
    num_topics = model.settings.topics
    padded_counts = concat("topic_counts", array_repeat(lit(0.0), num_topics))
    expanded_settings = replace(model.settings, topics=2 * num_topics)
    prior = TopicModel(
        checkpoint(model.words.withColumn("topic_counts", padded_counts)),
        model.by,
        expanded_settings,
    )
    words = checkpoint(fit_with_prior(articles, prior).words)

    buckets = words.groupBy(pmod(xxhash64("word"), _PROFILE_BUCKETS).alias("bucket"))
    bucket_counts = buckets.agg(
        sum_vectors("topic_counts", expanded_settings.topics).alias("counts")
    ).toArrow()
    profiles = from_vectors(
        bucket_counts.sort_by("bucket")["counts"], expanded_settings.topics
    ).T
    groups = merge_topics(profiles, num_topics, expanded_settings.word_prior - 1)
    merged_counts = [
        sum(get("topic_counts", topic) for topic in group) for group in groups
    ]
    return replace(model, words=words.withColumn("topic_counts", array(*merged_counts)))


def remove_articles(model: TopicModel, articles: DataFrame) -> TopicModel:
    """Return the model with the word counts of previously fitted articles subtracted.

    Each word's topic counts are scaled proportionally. Words with no occurrences left are dropped.
    """
    join_keys = [*model.by, "word"]
    scaled_counts = transform(
        "topic_counts", lambda count: count * col("kept") / col("before")
    )
    words = (
        model.words.withColumnRenamed("count_all", "before")
        .join(word_counts(articles, model.by), join_keys, "left")
        .withColumn("kept", col("before") - coalesce("count", lit(0)))
        .filter("kept > 0")
        .select(
            *join_keys,
            col("kept").alias("count_all"),
            scaled_counts.alias("topic_counts"),
        )
    )
    return replace(model, words=words)


def merge_topics(
    profiles: np.ndarray, num_groups: int, smoothing: float
) -> list[tuple[int, ...]]:
    """Greedily merge topics, given as rows of word counts, into ``num_groups`` groups.

    Each step merges the two groups whose counts most likely come from the same distribution. A
    group takes the index of its largest topic among the first ``num_groups``, or an unused index
    if it contains none of them.
    """
    log_gamma = np.vectorize(lgamma, otypes=[float])

    @cache
    def log_evidence(group: tuple[int, ...]) -> float:
        counts = profiles[list(group)].sum(axis=0) + smoothing
        return log_gamma(counts).sum() - lgamma(counts.sum() or 1)

    def merge_gain(pair: tuple[tuple[int, ...], tuple[int, ...]]) -> float:
        return (
            log_evidence(pair[0] + pair[1])
            - log_evidence(pair[0])
            - log_evidence(pair[1])
        )

    groups = [(topic,) for topic in range(len(profiles))]
    while len(groups) > num_groups:
        best_pair = max(combinations(groups, 2), key=merge_gain)
        groups = [group for group in groups if group not in best_pair] + [
            best_pair[0] + best_pair[1]
        ]

    groups_by_index, unassigned_groups = {}, []
    for group in groups:
        if original_topics := [topic for topic in group if topic < num_groups]:
            groups_by_index[
                max(original_topics, key=lambda topic: profiles[topic].sum())
            ] = group
        else:
            unassigned_groups.append(group)
    return [
        groups_by_index.get(index) or unassigned_groups.pop()
        for index in range(num_groups)
    ]
