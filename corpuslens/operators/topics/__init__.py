"""Latent Dirichlet allocation for many models at once, with no limit on corpus or vocabulary size.

``fit`` trains the models, ``model`` represents and persists them, ``inference`` applies them to new
articles, ``updating`` adds articles to them, and ``reports`` and ``selection`` summarize and
evaluate them. Internally, ``blocks`` partitions the articles' term counts into blocks, ``em``
implements the per-block computation, ``exchange`` aggregates across blocks, and ``iteration``
alternates those two steps.

Spark ML's LDA is not used because it fits one model per job, does not support warm starts, gives
partitioning-dependent topics, and needs the whole topic matrix on one machine to score articles.
"""
