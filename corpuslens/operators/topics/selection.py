"""Select the number of topics by document-completion perplexity on held-out articles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    inline,
    lit,
    log,
    min_by,
    struct,
)

from corpuslens.functions.entropy import non_negative
from corpuslens.functions.text import words
from corpuslens.functions.vectors import dot
from corpuslens.operators.counts import article_terms, tokens
from corpuslens.operators.joins import lookup_join, reindex_by_key, with_totals
from corpuslens.operators.topics.fit import fit_topic_counts
from corpuslens.operators.topics.inference import infer_mixtures_from_terms
from corpuslens.operators.topics.model import TopicModel
from corpuslens.operators.topics.settings import MIXTURE_SETTINGS, TopicSettings
from corpuslens.workspace import checkpoint


def compare_topic_counts(
    train_df: DataFrame,
    held_out_df: DataFrame,
    candidates: Sequence[int],
    settings: TopicSettings = MIXTURE_SETTINGS,
) -> DataFrame:
    """Return the held-out ``perplexity`` of each candidate ``k``, flagging the lowest as ``best``.

    Each held-out article's mixture is inferred from its 1st, 3rd, 5th... tokens. The remaining
    tokens are scored if they are in the training vocabulary. ``baseline_perplexity`` scores the
    same tokens under the training unigram distribution. Word counts and shuffles are shared across
    all candidates.
    """
    k_values = sorted(set(candidates))
    model = fit_topic_counts(train_df, k_values, settings)

    exploded_k = explode(lit(k_values)).alias("k")
    split_df = held_out_df.select(
        "article_id",
        _alternate_words(0).alias("text"),
        _alternate_words(1).alias("unseen"),
    )
    split_df = checkpoint(article_terms(split_df, ["article_id", "unseen"]))
    inferred = infer_mixtures_from_terms(
        model, split_df.select("article_id", "tokens", "terms", exploded_k)
    )
    uniform_mixture = array_repeat(1 / col("k"), col("k"))
    mixture_struct = struct("k", coalesce("mixture", uniform_mixture).alias("mixture"))
    mixtures = inferred.groupBy("article_id").agg(
        collect_list(mixture_struct).alias("guesses")
    )
    eval_texts = split_df.select("article_id", col("unseen").alias("text")).join(
        mixtures, "article_id"
    )
    eval_tokens = tokens(eval_texts, ["article_id", "guesses"]).select(
        "article_id", "word", inline("guesses")
    )
    scores = checkpoint(_compute_perplexities(model, eval_tokens))
    best_k = scores.agg(min_by("k", struct("perplexity", "k"))).scalar()
    candidate_scores = reindex_by_key(scores, "k", candidates).fillna(
        0, ["scored_tokens"]
    )
    return candidate_scores.withColumn("best", col("k").eqNullSafe(best_k))


def _alternate_words(offset: int) -> Column:
    """Join every other word of ``text`` into a string, starting at the 0-based ``offset``."""
    return array_join(
        F.filter(words("text"), lambda _, index: index % 2 == offset), " "
    )


def _compute_perplexities(model: TopicModel, eval_tokens: DataFrame) -> DataFrame:
    """Compute per-model perplexity over in-vocabulary tokens, using each article's ``mixture``."""

    def perplexity(probability: Column) -> Column:
        return exp(avg(non_negative(-log(probability))))

    probabilities = model.probabilities(smoothed=True).drop("topic_counts")
    vocabulary = with_totals(probabilities, model.by, corpus=F.sum("count_all"))
    scored = lookup_join(eval_tokens, vocabulary, [*model.by, "word"], load="count_all")
    return scored.groupBy(*model.by).agg(
        count("*").alias("scored_tokens"),
        perplexity(col("count_all") / col("corpus")).alias("baseline_perplexity"),
        perplexity(dot("mixture", "probabilities")).alias("perplexity"),
    )
