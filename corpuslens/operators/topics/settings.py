"""Topic model hyperparameters and the presets used by the jobs."""

from dataclasses import dataclass

# Number of highest-weighted words shown for each topic in summaries.
TOP_WORDS_PER_TOPIC = 15


@dataclass(frozen=True)
class TopicSettings:
    """Hyperparameters for latent Dirichlet allocation fitted by expectation maximization (EM).

    Attributes:
        topics: The number of topics.
        iterations: The number of topic updates. Each update aggregates across the blocks.
        article_prior: The Dirichlet prior on an article's topic mixture. Must be greater than 1.
        word_prior: The Dirichlet prior on a topic's word distribution. Must be greater than 1.
        sweeps: If 1, mixtures and topics are updated together, as in standard EM. Otherwise,
            each iteration refits the mixtures from scratch in that many passes. These passes
            need no shuffle, and the topics then converge in far fewer iterations.
        seed: The random seed, combined with each article's text to initialize its mixture. If
            None, an article is initially assigned to topic ``article_id`` modulo ``topics`` only.
    """

    topics: int = 8
    iterations: int = 100
    article_prior: float = 7.25
    word_prior: float = 1.1
    sweeps: int = 1
    seed: int | None = 0

    def __post_init__(self) -> None:
        if min(self.topics, self.iterations, self.sweeps) < 1:
            raise ValueError("topics, iterations and sweeps must be at least 1")
        if min(self.article_prior, self.word_prior) <= 1:
            raise ValueError("Expectation maximization needs priors above 1")

    @classmethod
    def for_topics(cls, topics: int, iterations: int) -> "TopicSettings":
        """Return standard EM settings with the usual article prior of ``50 / topics + 1``."""
        return cls(topics, iterations, article_prior=50 / topics + 1)


# The settings used in the study: 8 topics, 100 iterations, priors 50 / 8 + 1 and 1.1.
STUDY_SETTINGS = TopicSettings()

# Initialization uses no random numbers, so any implementation can reproduce the result.
REPEATABLE_SETTINGS = TopicSettings(iterations=10, seed=None)

# For jobs that analyze article mixtures. The weak prior avoids over-smoothing short articles.
MIXTURE_SETTINGS = TopicSettings(iterations=8, article_prior=1.1, sweeps=8)
