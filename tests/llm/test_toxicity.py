"""Test ordinal regression against known parameters, and the classifier on held-out labels.

The insults used here are synthetic test tokens.
"""

import numpy as np
import pytest

from corpuslens.llm import jobs
from corpuslens.llm.ordinal import (
    DesignMatrix,
    exceedance_probabilities,
    fit_ordinal,
    negative_log_likelihood,
)
from corpuslens.llm.tables import read_documents, read_table
from corpuslens.llm.toxicity import TrainingConfig, fit_severity, fit_toxicity
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)

WEIGHTS = np.array([2.0, -1.0, 0.0, 0.5])
THRESHOLDS = np.array([-0.5, 1.0, 2.5])
INSULTS = ["", "xyzzy", "qwertyish", "qwertyish zzyzx zzyzx"]
GRADES_SCHEMA = "doc_id long, grade int"


def simulate_training_data(num_samples):
    rng = np.random.default_rng(0)
    dense = rng.poisson(0.5, (num_samples, len(WEIGHTS))).astype(float)
    ranks = (
        rng.random((num_samples, 1))
        < exceedance_probabilities(dense @ WEIGHTS, THRESHOLDS)
    ).sum(axis=1)
    return DesignMatrix(*np.nonzero(dense), dense[dense > 0], dense.shape), ranks


@pytest.fixture(scope="module")
def graded(spark):
    docs = create_documents_df(
        spark, [f"{generate_text(n, 50)} {INSULTS[n % 4]}" for n in range(400)]
    )
    return docs, table(spark, [(n, n % 4) for n in range(400)], GRADES_SCHEMA)


def test_gradient_matches_finite_differences():
    design, ranks = simulate_training_data(200)

    def loss(params):
        return negative_log_likelihood(design, ranks, params[:4], params[4:])

    params = np.concatenate([WEIGHTS, THRESHOLDS])
    numerical_gradient = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in np.eye(7) * 1e-6
    ]
    np.testing.assert_allclose(loss(params)[1], numerical_gradient, atol=1e-5)


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    weights, thresholds = fit_ordinal(*simulate_training_data(20_000), lasso=0.0)
    np.testing.assert_allclose(weights, WEIGHTS, atol=0.08)
    np.testing.assert_allclose(thresholds, THRESHOLDS, atol=0.08)
    assert fit_ordinal(*simulate_training_data(2000), lasso=50.0)[0][2] == 0


def test_predicted_severity_matches_grades(spark, graded):
    model = fit_severity(*graded)
    assert model.grades == (0, 1, 2, 3) and list(model.thresholds) == sorted(
        model.thresholds
    )
    assert model == fit_severity(graded[0].repartition(3), graded[1])

    texts = [f"{generate_text(999, 50)} {insult.upper()}!" for insult in INSULTS]
    texts += [None, "", f"{generate_text(1000, 40_000)} xyzzy"]
    rows = collect_sorted_by_id(
        model.score(
            with_conflicting_columns(
                create_documents_df(spark, texts), "severity", "verdict"
            )
        )
    )
    assert [row.severity for row in rows] == pytest.approx(
        [0, 1, 2, 3, 0, 0, 0], abs=0.2
    )
    assert [row.toxic for row in rows] == [False, True, True, True, False, False, False]
    assert_conflicting_columns_preserved(rows)
    filtered_df = model.drop_toxic(create_documents_df(spark, texts), max_grade=1)
    assert [row.doc_id for row in collect_sorted_by_id(filtered_df)] == [0, 1, 4, 5, 6]


def test_held_out_accuracy(spark, larger_sample_dir):
    docs = read_documents(spark, larger_sample_dir)
    labels = read_table(spark, larger_sample_dir, "labels")
    model = fit_toxicity(docs, labels.filter("doc_id % 4 > 0"))
    held_out = labels.filter("doc_id % 4 = 0").withColumnRenamed("toxic", "truth")
    rows = model.score(docs.join(held_out, "doc_id")).select("truth", "toxic").collect()
    assert model.grades == (0, 1, 2)
    assert np.mean([row.toxic for row in rows if row.truth]) > 0.9
    assert np.mean([row.toxic for row in rows if not row.truth]) < 0.01


@pytest.mark.parametrize(
    "labels, grade",
    [
        ([], 0),
        ([(None, 1), (0, None), (77, 1)], 0),
        ([(0, 0), (0, 2), (1, 2)], 2),
        ([(1, 0)], 0),
    ],
)
def test_predicts_constant_with_fewer_than_two_grades(spark, labels, grade):
    docs = table(
        spark, [(0, "a"), (0, "a"), (1, None), (None, "b")], "doc_id long, text string"
    )
    rows = fit_severity(docs, table(spark, labels, GRADES_SCHEMA)).score(docs).collect()
    assert [(row.severity, row.toxic) for row in rows] == [(grade, grade > 0)] * 4


def test_fit_respects_max_terms_and_max_labels(graded):
    assert len(fit_severity(*graded, TrainingConfig(max_terms=2)).terms) <= 2
    assert len(fit_severity(*graded, TrainingConfig(max_labels=1)).grades) == 1


def test_job_scores_every_document(spark, odd_corpus):
    rows = jobs.toxicity_severity(spark, odd_corpus).collect()
    assert len(rows) == read_documents(spark, odd_corpus).count()
    assert all(
        0 <= row.toxic_probability <= row.severity + 1e-12 <= 2.001 for row in rows
    )
    assert 0 < sum(row.toxic for row in rows) < len(rows) / 4


def test_max_labels_caps_training_rows_with_duplicate_ids(spark, monkeypatch):
    row_counts = []

    def spy_fit_ordinal(design, ranks, lasso):
        row_counts.append(design.shape[0])
        return fit_ordinal(design, ranks, lasso)

    monkeypatch.setattr("corpuslens.llm.toxicity.fit_ordinal", spy_fit_ordinal)
    texts = [(i % 2, generate_text(i, 10)) for i in range(300)]
    labels = table(spark, [(0, 0), (1, 1)], "doc_id long, grade int")
    fit_severity(
        table(spark, texts, "doc_id long, text string"),
        labels,
        TrainingConfig(max_labels=40),
    )
    assert row_counts == [40]
