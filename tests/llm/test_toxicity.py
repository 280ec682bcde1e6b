from random import Random

import numpy as np
import pytest

from posmart.llm.ordinal import (
    SparseMatrix,
    compute_exceedance_probabilities,
    fit_ordinal,
)
from posmart.llm.toxicity import fit_severity_model, score_toxicity
from posmart.session import create_small_df
from tests.builders import count_rows, expected_counts
from tests.llm.corpus import build_documents_df, generate_words

# Synthetic insults and their frequency per 100 words for each severity grade.
INSULTS = ["zorfwit", "quaxhead", "vyxling", "wuzzjaw"]
INSULTS_BY_GRADE = {0: 0, 1: 4, 3: 20}
NON_TOXIC_WORDS = generate_words(Random(0), 400)


def generate_graded_text(rng: Random, grade: int, hundreds_of_words: int = 1) -> str:
    insult_count = INSULTS_BY_GRADE[grade] * hundreds_of_words
    return " ".join(
        rng.choices(NON_TOXIC_WORDS, k=100 * hundreds_of_words - insult_count)
        + rng.choices(INSULTS, k=insult_count)
    )


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, grade int")


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    grades = [0] * 400 + [1] * 60 + [3] * 40
    texts = [
        *enumerate(generate_graded_text(rng, grade) for grade in grades),
        (500, None),
        (None, "no ID"),
    ]
    edge_case_labels = [(499, 0), (500, 7), (501, 7), (None, 7), (0, None)]
    return fit_severity_model(
        build_documents_df(spark, texts),
        labels(spark, [*enumerate(grades), *edge_case_labels]),
        150,
    )


def test_predicts_grades_of_held_out_texts_regardless_of_length(spark, model):
    rng, grades = Random(2), [0, 1, 3] * 50
    texts = [generate_graded_text(rng, grade, rng.randint(1, 5)) for grade in grades]
    rows = sorted(
        score_toxicity(build_documents_df(spark, enumerate(texts)), model).collect()
    )
    assert (
        model.grades.tolist() == [0, 1, 3] and model.thresholds[0] < model.thresholds[1]
    )
    assert (
        np.mean(
            [
                (row.grade, row.toxic) == (grade, grade > 0)
                for row, grade in zip(rows, grades)
            ]
        )
        >= 0.97
    )
    for row in rows:
        assert min(row.grade_chances) >= 0 and sum(row.grade_chances) == pytest.approx(
            1
        )
        assert row.severity == pytest.approx(np.dot(row.grade_chances, [0, 1, 3]))


def test_scores_edge_case_rows(spark, model):
    rng = Random(3)
    rows = [
        (1, None),
        (2, ""),
        (3, generate_graded_text(rng, 0, 2000)),
        (4, generate_graded_text(rng, 3, 2000)),
    ]
    scored_df = score_toxicity(
        build_documents_df(spark, [*rows, *[(None, "ZORFWITS, Quaxheads!")] * 2]), model
    )
    assert count_rows(scored_df, "doc_id", "grade") == expected_counts(
        (1, 0), (2, 0), (3, 0), (4, 3), (None, 3), (None, 3)
    )


@pytest.mark.parametrize(("known", "grade"), [([], 0), ([(1, 2)], 2)])
def test_predicts_constant_grade_with_fewer_than_two_classes(spark, known, grade):
    docs = build_documents_df(spark, [(1, "zorfwit"), (2, None)])
    scored_df = score_toxicity(docs, fit_severity_model(docs, labels(spark, known)))
    assert count_rows(scored_df, "grade", "severity", "toxic") == {
        (grade, grade, grade > 0): 2
    }


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(4)
    weights = np.array([2, -1, 0.5])
    thresholds = np.array([-1, 0.5, 3])
    features = rng.normal(size=(20_000, 3)) * (rng.random((20_000, 3)) < 0.5)
    grades = (
        rng.random((20_000, 1))
        < compute_exceedance_probabilities(features @ weights, thresholds)
    ).sum(axis=1)
    sparse_features = SparseMatrix(*features.nonzero(), features[features != 0], 3)
    fitted_params = fit_ordinal(sparse_features, grades, np.ones(20_000), penalty=0.01)
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.1
    )


def test_classifies_held_out_documents_accurately(spark, data_folder):
    docs, labels_df = (
        spark.read.parquet(f"{data_folder}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    labels_df = labels_df.selectExpr("doc_id", "toxic grade", "doc_id % 3 = 0 held_out")
    model = fit_severity_model(docs, labels_df.filter("NOT held_out"))
    held_out_df = docs.join(
        labels_df.filter("held_out").selectExpr("doc_id", "grade = 1 labelled"),
        "doc_id",
    )
    confusion_matrix = count_rows(
        score_toxicity(held_out_df, model), "labelled", "toxic"
    )
    assert (
        confusion_matrix[True, False] + confusion_matrix[False, True]
        <= 0.1 * confusion_matrix[True, True]
    ), confusion_matrix
