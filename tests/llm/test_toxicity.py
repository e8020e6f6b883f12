import random

import numpy as np
import pyarrow as pa
import pytest

from feedlake.llm import queries
from feedlake.llm.regression import fit_cumulative_logit
from feedlake.llm.toxicity import (
    SeverityModel,
    fit_severity,
    sample_examples,
    with_severity,
)
from tests.building import make_df, collect_sorted
from tests.llm.corpus import (
    assert_preserves_columns,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Synthetic insults, keyed by the severity grade of the texts that contain them.
INSULTS = {0: [], 1: ["blork", "snarf"], 2: ["grumph", "zorch"], 5: ["vrex", "quagg"]}
MODEL = SeverityModel((0, 1, 3), (2.0, 6.0), {"one": 4.0, "école": 9.0})


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, grade bigint", rows)


def test_cumulative_logit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    thresholds = np.array([-0.5, 1.0, 2.5])
    feature_matrix = rng.random((20_000, 4)) < 0.4
    grades = np.searchsorted(
        thresholds, feature_matrix @ weights + rng.logistic(size=len(feature_matrix))
    )
    features = pa.array([np.flatnonzero(row) for row in feature_matrix])
    fitted = fit_cumulative_logit(features, grades, np.array([0, 0, 300, 0]), 0.01)
    assert np.allclose(np.concatenate(fitted), [*weights, *thresholds], atol=0.08)
    assert fitted.weights[2] == 0


def test_predicts_grades_for_held_out_texts(spark):
    rng = random.Random(0)
    grades = rng.choices(list(INSULTS), [6, 1, 1, 1], k=900)
    insults = [rng.choice(INSULTS[grade] or [""]) for grade in grades]
    texts = [f"{generate_text(40, n)} {insult}!" for n, insult in enumerate(insults)]
    docs = make_documents_df(spark, list(enumerate(texts)))
    model = fit_severity(
        sample_examples(docs, make_labels_df(spark, list(enumerate(grades[:600]))))
    )
    assert model.grades == (0, 1, 2, 5) and list(model.thresholds) == sorted(
        model.thresholds
    )
    for row in with_severity(docs.where("doc_id >= 600"), model).collect():
        assert (row.grade, row.toxic) == (grades[row.doc_id], grades[row.doc_id] > 0)
        assert row.expected_severity == pytest.approx(grades[row.doc_id], abs=0.5)


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    # The insults are synthetic.
    insults = [f"blork{n}" for n in range(1_200)]
    rows = [(1, ["you", insult]) for insult in insults] * 5 + [(0, ["you"])] * 18_000
    model = fit_severity(spark.createDataFrame(rows, "grade int, words array<string>"))
    docs = make_documents_df(spark, list(enumerate(["you", *insults])))
    assert collect_sorted(with_severity(docs, model).where("NOT toxic"), "text") == [
        ("you",)
    ]


def test_cumulative_logit_matches_newtons_method():
    rng = np.random.default_rng(1)
    feature_matrix = rng.random((400, 3)) < 0.4
    grades = np.searchsorted(
        [0.0, 1.5], feature_matrix @ [2, -1, 0.5] + rng.logistic(size=400)
    )

    def loss(params):
        thresholds = np.array([-np.inf, *params[3:], np.inf])
        cdf = 1 / (
            1 + np.exp(feature_matrix @ params[:3] - thresholds[[grades, grades + 1]])
        )
        return (
            params[:3] @ params[:3]
            + np.abs(params[:3]).sum()
            - np.log(cdf[1] - cdf[0]).sum()
        )

    def gradient(func, params):
        return (
            np.array([func(params + step) - func(params - step) for step in steps])
            / 2e-4
        )

    params, steps = np.array([1.0, -0.5, 0.3, 0.0, 1.0]), 1e-4 * np.eye(5)
    for _ in range(8):
        params -= np.linalg.solve(
            gradient(lambda x: gradient(loss, x), params), gradient(loss, params)
        )
    fitted = fit_cumulative_logit(
        pa.array(map(np.flatnonzero, feature_matrix)), grades, np.ones(3), 2.0
    )
    assert np.allclose(np.concatenate(fitted), params, atol=0.005)


def test_learns_grades_from_toxic_only_data_and_context_words(spark):
    def fit_and_predict(grade_by_text):
        rows = [(grade, text.split()) for text, grade in grade_by_text.items()] * 100
        model = fit_severity(
            spark.createDataFrame(rows, "grade int, words array<string>")
        )
        docs = make_documents_df(spark, list(enumerate(grade_by_text)))
        return dict(collect_sorted(with_severity(docs, model), "text", "grade"))

    # The insults are synthetic. "You" raises an insult's severity, and "said" makes it non-toxic.
    toxic_only = {"blork": 1, "grumph": 2, "vrex": 3}
    contextual = {
        "": 0,
        "you": 0,
        "you too": 0,
        "said blork": 0,
        "blork": 1,
        "you blork": 2,
    }
    assert (
        fit_and_predict(toxic_only) == toxic_only
        and fit_and_predict(contextual) == contextual
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_folder):
    docs = queries.read_table(spark, sample_folder)
    labels = queries.read_table(spark, sample_folder, "labels")
    train_labels = labels.where("doc_id % 4 != 0").selectExpr(
        "doc_id", "toxic AS grade"
    )
    model = fit_severity(sample_examples(docs, train_labels))
    test_labels = labels.where("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS label"
    )
    outcomes = collect_sorted(
        with_severity(docs.join(test_labels, "doc_id"), model), "label", "toxic"
    )
    assert model.grades == (0, 1)
    assert sum(label == toxic for label, toxic in outcomes) >= 0.9 * len(outcomes)
    assert outcomes.count((False, True)) <= 1 < outcomes.count((True, True))


def test_toxicity_query_grades_every_document(spark, sample_folder):
    graded = queries.toxicity_grades(spark, sample_folder).toPandas()
    assert len(graded) == queries.read_table(spark, sample_folder).count()
    assert graded.expected_severity.between(0, 1).all()
    assert (graded.toxic == (graded.grade > 0)).all()
    assert graded.groupby("grade").expected_severity.mean().is_monotonic_increasing


def test_edge_case_scores_match_hand_computed_values(spark):
    scored = with_severity(
        make_documents_df(spark, make_edge_case_rows()), MODEL
    ).collect()
    assert len(scored) == len(make_edge_case_rows())
    for row in scored:
        score, grade = {4: (4, 1), -8: (9, 3)}.get(row.doc_id, (0, 0))
        p_toxic, p_severe = 1 / (1 + np.exp(np.array(MODEL.thresholds) - score))
        assert row[2:] == pytest.approx(
            (grade > 0, p_toxic + 2 * p_severe, p_toxic, grade)
        )


def test_sample_examples_handles_edge_case_labels_and_max_examples(spark):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    rows = [(1, 0), (4, None), (None, 3), (99, 3), (5, 0), (5, 1), (6, 2), (7, 0)]
    labels = make_labels_df(spark, rows)
    assert collect_sorted(sample_examples(docs, labels), "grade") == [
        (0,),
        (0,),
        (0,),
        (2,),
    ]
    assert (
        sample_examples(docs, labels.where("doc_id = 7"), max_examples=1).count() == 1
    )


@pytest.mark.parametrize(
    ("labels", "grade"), [([], 0), ([(1, 0)], 0), ([(1, 2), (2, 2)], 2)]
)
def test_predicts_constant_grade_with_fewer_than_two_classes(spark, labels, grade):
    docs = make_documents_df(spark, [(1, "a"), (2, None)])
    model = fit_severity(sample_examples(docs, make_labels_df(spark, labels)))
    assert (
        collect_sorted(with_severity(docs, model), "toxic", "grade")
        == [(grade > 0, grade)] * 2
    )


def test_handles_empty_input_and_preserves_columns(spark):
    assert with_severity(make_documents_df(spark, []), MODEL).count() == 0
    input_df = with_conflicting_columns(make_documents_df(spark, [(1, "a")]))
    output_columns = ["toxic", "expected_severity", "toxic_chance", "grade"]
    assert_preserves_columns(input_df, with_severity(input_df, MODEL), output_columns)
