from random import Random

import numpy as np
import pytest

from posmart.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_identified_docs,
    make_codewords,
)
from posmart.session import create_small_df
from tests.builders import count_rows, expected_counts
from tests.llm.corpus import SYLLABLES, build_documents_df, prose


def build_labelled_df(spark, rows):
    return create_small_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def examples(spark):
    rng = Random(1)
    rows = [
        (prose(rng, 60, language), language)
        for language in ["aa"] * 100 + ["bb", "cc"] * 15
    ]
    return build_labelled_df(
        spark, [*rows, (None, "dd"), ("12 34", "dd"), ("no label", None)]
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples)


def test_identifies_language_of_held_out_three_word_texts(spark, model):
    rng = Random(2)
    held_out_df = build_labelled_df(
        spark,
        [(prose(rng, 3, language), language) for language in list(SYLLABLES) * 100],
    )
    rows = identify_languages(held_out_df, model).collect()
    assert model.languages == ["aa", "bb", "cc"]
    assert sum(row.lang_pred == row.lang and not row.ambiguous for row in rows) >= 297
    assert all(0 < row.score <= 1 and row.runner_up != row.lang_pred for row in rows)


def test_model_is_independent_of_partitioning(examples, model):
    assert np.array_equal(
        fit_language_model(examples.repartition(3)).weights, model.weights
    )


def test_handles_edge_case_rows(spark, model):
    rng = Random(3)
    mostly_bb = f"{prose(rng, 20_000)} {prose(rng, 150_000, 'bb')}"
    docs = build_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 + 3 = 15!"),
            (4, mostly_bb),
            *[(None, "かきくけこ")] * 2,
        ],
    )
    predictions_df = identify_languages(docs, model).selectExpr(
        "doc_id", "lang_pred", "score > 0"
    )
    undetermined = [(doc_id, "und", False) for doc_id in (1, 2, 3)]
    assert count_rows(predictions_df) == expected_counts(
        *undetermined, (4, "bb", True), (None, "cc", True), (None, "cc", True)
    )
    assert count_rows(filter_identified_docs(docs, model), "doc_id") == expected_counts(
        4, None, None
    )


@pytest.mark.parametrize(("languages", "predicted"), [([], "und"), (["aa"], "aa")])
def test_keeps_all_texts_with_letters_when_model_has_at_most_one_language(
    spark, languages, predicted
):
    model = fit_language_model(
        build_labelled_df(spark, [("bada", language) for language in languages])
    )
    docs = build_documents_df(spark, [(1, "äch"), (2, "1")])
    assert count_rows(
        identify_languages(docs, model), "doc_id", "lang_pred"
    ) == expected_counts((1, predicted), (2, "und"))
    assert count_rows(filter_identified_docs(docs, model), "doc_id") == expected_counts(
        1
    )


def test_tie_resolves_to_first_language_and_is_flagged_ambiguous(model):
    tied_model = LanguageModel(
        ["aa", "bb"],
        make_codewords(2),
        np.ones((2, 1)),
        np.zeros_like(model.weights[:, :1]),
    )
    expected = {"lang_pred": "aa", "score": 0.5, "runner_up": "bb", "ambiguous": True}
    assert tied_model.judge(["bada"], min_lead=0.2).to_pylist() == [expected]


@pytest.mark.parametrize(("languages", "wrong_bits"), [(4, 1), (6, 7), (40, 8)])
def test_decoding_corrects_bit_errors(languages, wrong_bits):
    codewords = make_codewords(languages)
    rng = np.random.default_rng(4)
    flips = np.where(np.arange(codewords.shape[1]) < wrong_bits, -1, 1)
    margins = 3.0 * codewords * rng.permuted(np.tile(flips, (languages, 1)), axis=1)
    model = LanguageModel([], codewords, np.ones(codewords.shape), np.zeros(0))
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(languages))


def test_decoding_weights_bits_by_classifier_reliability():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[1.0, -2.0]])
    uniform, weighted = (
        LanguageModel([], codewords, np.array([reliability] * 2), np.zeros(0))
        for reliability in ([1, 1], [4, 1])
    )
    assert (uniform.decode(margins).argmax(), weighted.decode(margins).argmax()) == (
        1,
        0,
    )
