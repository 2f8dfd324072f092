"""Toxicity severity scoring with ordinal regression on word and stem features.

Spark counts all terms in the labelled texts and selects those associated with the grades. The
model is fitted on the driver using these features, then applied to every text without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    xxhash64,
)

from corpuslens.functions.entropy import kl_term
from corpuslens.llm.batches import Tokens, map_texts, normalise, make_text_udf
from corpuslens.llm.ordinal import DesignMatrix, exceedance_probabilities, fit_ordinal
from corpuslens.llm.rows import pack_rows, unpack_rows
from corpuslens.workspace import measure

# Stems let the model generalise to inflected forms that are not in the training data.
_STEM_LENGTHS = (3, 4, 5, 6)

# Term counts are divided by the square root of the text length in hundreds of words, so a single
# toxic word does not flag a long text. The offset bounds the values for very short texts.
_UNIT_WORDS, _OFFSET_WORDS = 100, 50

# Longer alphanumeric tokens are not real words and are excluded from the features.
_MAX_TERM_LENGTH = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a severity model.

    Attributes:
        max_labels: Maximum number of labels and labelled texts, sampled by hash. Together with
            ``max_terms``, this bounds the size of the matrix collected to the driver.
        max_terms: Maximum number of terms in the model.
        min_evidence: Minimum likelihood-ratio statistic for a term to be considered.
        lasso: L1 penalty on the weights.
        severe_dose: Threshold for deriving an extra grade from binary labels. Texts in the
            highest grade move up one grade if their length-normalised toxic term count exceeds
            this multiple of that grade's median.
    """

    max_labels: int = 20_000
    max_terms: int = 2_000
    min_evidence: float = 15.0
    lasso: float = 0.3
    severe_dose: float | None = None


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with one weight per term and ordered ``thresholds`` between ``grades``."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    thresholds: tuple[float, ...]
    grades: tuple[int, ...]

    def assess(self, text: Column | str) -> Column:
        """Return a struct of expected ``severity``, median ``grade`` and ``toxic_probability``.

        ``toxic_probability`` is the probability of a grade above 0. Null or empty text gets the
        same score as text with no known terms.
        """

        def predict(texts: pa.Array) -> pa.Array:
            scores = _build_design_matrix(texts, self.terms).times(
                np.array(self.weights)
            )
            exceedance = exceedance_probabilities(scores, np.array(self.thresholds))
            grades = np.array(self.grades)
            grade_probs = -np.diff(exceedance, prepend=1.0, append=0.0)
            median = grades[(exceedance > 0.5).sum(axis=1)].astype(np.int32)
            columns = [
                grade_probs @ grades,
                median,
                grade_probs[:, grades > 0].sum(axis=1),
            ]
            return pa.StructArray.from_arrays(
                columns, ["severity", "grade", "toxic_probability"]
            )

        return make_text_udf(
            predict, "severity double, grade int, toxic_probability double"
        )(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``severity``, ``grade``, ``toxic_probability`` and a ``toxic`` flag (grade > 0)."""
        scored = pack_rows(docs, verdict=self.assess("text")).select("row", "verdict.*")
        score_columns = {name: col(name) for name in scored.columns[1:]}
        return unpack_rows(scored, **score_columns, toxic=col("grade") > 0)

    def drop_toxic(self, docs: DataFrame, max_grade: int = 0) -> DataFrame:
        """Filter to rows whose ``text`` has a predicted median grade of at most ``max_grade``."""
        return docs.filter(self.assess("text")["grade"] <= max_grade)


def fit_severity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SeverityModel:
    """Fit a model to ``labels`` of ``doc_id, grade``, where 0 is non-toxic and higher is worse.

    Labels with nulls or no matching document are dropped, duplicate ids keep their highest
    grade, and examples are deduplicated by text and grade. If only one grade remains, the model
    always predicts it. If none remain, it always predicts 0.
    """
    doc_grades = labels.dropna(subset=["doc_id", "grade"]).groupBy("doc_id")
    doc_grades = doc_grades.agg(F.max("grade").cast("int").alias("grade"))
    matched_labels = doc_grades.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        config.max_labels
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled_docs.select("text", "grade").distinct()
    examples = measure(deduplicated, toxic=count_if(col("grade") > 0))
    if not examples.count:
        return SeverityModel((), (), (), (0,))

    features = _select_discriminative_terms(
        examples.rows, examples.figures["toxic"] / examples.count, config
    )
    terms = tuple(features["term"].to_pylist())
    design, grades = _collect_design_matrix(examples.rows, terms, config.max_labels)
    if config.severe_dose and grades.max() > 0:
        toxicity = design.times(features["is_toxic"].to_numpy())
        is_top = grades == grades.max()
        grades = grades + (
            is_top & (toxicity > config.severe_dose * np.median(toxicity[is_top]))
        )
    levels, ranks = np.unique(grades, return_inverse=True)
    if len(levels) == 1:
        return SeverityModel((), (), (), tuple(levels.tolist()))
    weights, thresholds = fit_ordinal(design, ranks, config.lasso)
    nonzero_indices = np.flatnonzero(weights)
    params = (
        tuple(values.tolist())
        for values in (weights[nonzero_indices], thresholds, levels)
    )
    return SeverityModel(tuple(terms[index] for index in nonzero_indices), *params)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fit a three-grade model to binary ``labels`` of ``doc_id, toxic``.

    Grade 0 is non-toxic, 1 is toxic, and 2 is toxic with a length-normalised toxic term count
    of more than twice the median among toxic texts.
    """
    grades = labels.select("doc_id", col("toxic").cast("int").alias("grade"))
    return fit_severity(docs, grades, TrainingConfig(severe_dose=2.0))


def _extract_terms(texts: pa.Array) -> list[Tokens]:
    """Return the word tokens, followed by their stems for each stem length."""
    words = Tokens.words(normalise(texts))
    return [words, *[words.stems(length) for length in _STEM_LENGTHS]]


def _build_design_matrix(texts: pa.Array, terms: tuple[str, ...]) -> DesignMatrix:
    vocabulary = pa.array(terms, pa.string())
    token_sets = _extract_terms(texts)
    flat_indices = []
    for tokens in token_sets:
        columns = (
            pc.index_in(tokens.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[tokens.codes]
        )
        flat_indices.append(
            tokens.owners[columns >= 0] * len(terms) + columns[columns >= 0]
        )
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(unique_indices, max(len(terms), 1))
    lengths = (token_sets[0].per_text() + _OFFSET_WORDS) / _UNIT_WORDS
    return DesignMatrix(
        rows, columns, counts / np.sqrt(lengths[rows]), (len(texts), len(terms))
    )


def _select_discriminative_terms(
    examples: DataFrame, toxic_rate: float, config: TrainingConfig
) -> pa.Table:
    """Select terms whose toxic rate differs from the base rate, using a likelihood-ratio test."""

    def count_terms(texts: pa.Array, grades: pa.Array) -> Iterator[dict]:
        for tokens in map(Tokens.distinct, _extract_terms(texts)):
            toxic = tokens.per_entry(grades.to_numpy() > 0)
            yield {
                "term": tokens.vocabulary,
                "toxic": toxic,
                "clean": tokens.per_entry() - toxic,
            }

    counts = map_texts(examples, count_terms, "term string, toxic long, clean long")
    totals = counts.filter(F.length("term") <= _MAX_TERM_LENGTH).groupBy("term").sum()
    toxic = col("sum(toxic)")
    clean = col("sum(clean)")

    def g_test_term(observed: Column, base_rate: float) -> Column:
        return coalesce(kl_term(observed, (toxic + clean) * base_rate), lit(0.0))

    g_statistic = 2 * (
        g_test_term(toxic, toxic_rate) + g_test_term(clean, 1 - toxic_rate)
    )
    is_toxic = toxic > (toxic + clean) * toxic_rate
    scored = totals.select(
        "term", g_statistic.alias("evidence"), is_toxic.alias("is_toxic")
    )
    significant = scored.filter(col("evidence") >= config.min_evidence)
    return (
        significant.orderBy(desc("evidence"), "term").limit(config.max_terms).toArrow()
    )


def _collect_design_matrix(
    examples: DataFrame, terms: tuple[str, ...], max_rows: int
) -> tuple[DesignMatrix, np.ndarray]:
    """Collect the design matrix and grades in an order that is independent of partitioning.

    One label can match any number of texts with the same id, so the limit is applied again here.
    """

    def vectorize(texts: pa.Array) -> pa.Array:
        design = _build_design_matrix(texts, terms)
        offsets = np.searchsorted(design.rows, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        fields = design.columns.astype(np.int32), design.values.astype(np.float32)
        entries = pa.StructArray.from_arrays(fields, ["term", "value"])
        return pa.ListArray.from_arrays(offsets, entries)

    vectors = make_text_udf(vectorize, "array<struct<term int, value float>>")(
        "text"
    ).alias("cells")
    vectorized = examples.select(
        xxhash64("text", "grade").alias("order"), "grade", vectors
    )
    table = vectorized.orderBy("order").limit(max_rows).toArrow()
    sparse_rows = table["cells"].combine_chunks()
    columns, values = (field.to_numpy() for field in sparse_rows.flatten().flatten())
    rows = pc.list_parent_indices(sparse_rows).to_numpy()
    return (
        DesignMatrix(rows, columns, values, (len(table), len(terms))),
        table["grade"].to_numpy(),
    )
