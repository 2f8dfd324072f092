"""Jobs that compute cheaper approximations of exact metrics or quantify their uncertainty."""

from pyspark.sql import DataFrame, SparkSession

from corpuslens.operators import resampling, sketches
from corpuslens.plans.common import read_calendar
from corpuslens.sources.tables import read_articles


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts per source and month, per source, and overall.

    ``level`` identifies the aggregation level. ``tokens`` is exact, and ``distinct_words`` has a
    standard error of about 1%.
    """
    return sketches.estimate_vocabulary_sizes(read_articles(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that account for at least 0.2% of a source's tokens, in fixed memory per source.

    There are no false negatives, but words with a frequency as low as 0.1% may be included.
    ``count`` is approximate.
    """
    return sketches.estimate_frequent_words(read_articles(spark, data_dir))


def approx_shared_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary overlap of each pair of sources, using one sketch per source.

    Unsmoothed divergence is uninformative when ``shared_words`` is a small fraction of
    ``union_words``.
    """
    return sketches.estimate_shared_words(read_articles(spark, data_dir))


def approx_corpus_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's divergence from the corpus by counting a bounded set of words.

    This takes more scans than the exact job, but its tables do not grow with the vocabulary.
    ``tokens`` is always exact, and ``dkl`` is exact for small sources.
    """
    return sketches.estimate_corpus_divergence(read_articles(spark, data_dir))


def divergence_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sampling error of each source's divergence by bootstrapping articles.

    Two sources cannot be reliably ranked if their ``dkl`` values are within one or two standard
    errors (``std_error``) of each other.
    """
    return resampling.bootstrap_divergence(read_articles(spark, data_dir))


def event_shift_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the significance of the shift in each source's word distribution around each event.

    Returns one row per source and event with articles both before and after it. A small ``p_value``
    indicates that ``dkl`` exceeds the sampling noise expected from having few articles.
    """
    articles = read_articles(spark, data_dir)
    return resampling.shift_significance(articles, read_calendar(spark, data_dir))
