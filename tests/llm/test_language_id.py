"""Tests for language identification: held-out accuracy, calibration and rejection."""

import random

import numpy as np
import pytest

from starloom.llm.language_id import identify_languages, train_language_model
from starloom.llm.queries import predicted_languages, read_documents
from tests.llm.corpus import SYLLABLES, edge_case_rows, generate_text, make_text_df

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    """A model trained on a sample of an imbalanced corpus with two rare languages."""
    rng = random.Random(8)
    languages = ["en"] * 2000 + ["de", "ru"] * 16
    rows = [
        (1000 + i, generate_text(rng, 60, lang), lang)
        for i, lang in enumerate(languages)
    ]
    edge_cases = [
        (doc_id, text, lang)
        for doc_id, text in edge_case_rows()[:5]
        for lang in ("de", None)
    ]
    return train_language_model(
        spark.createDataFrame(rows + edge_cases, LABELLED_SCHEMA), max_rows=60
    )


def test_identifies_language_of_held_out_documents(spark, sample_data):
    rows = (
        predicted_languages(spark, sample_data)
        .join(read_documents(spark, sample_data), "doc_id")
        .collect()
    )
    assert (
        np.mean(
            [
                row.lang_pred == row.lang and not row.rejected
                for row in rows
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_identifies_rare_languages(spark, model):
    rng = random.Random(9)
    languages = list(SYLLABLES) * 20
    docs_df = make_text_df(
        spark,
        [(i, generate_text(rng, 10, lang).upper()) for i, lang in enumerate(languages)],
    )
    assert [
        row.language for row in identify_languages(docs_df, model).collect()
    ] == languages


def test_calibrates_confidence_and_rejects_low_confidence_predictions(spark):
    rng = random.Random(10)

    def generate_dialect_text(doc_id, n_words):
        return " ".join(
            rng.choices(["both", "same", ["north", "south"][doc_id % 2]], k=n_words)
        )

    rows = [(i, generate_dialect_text(i, 200), str(i % 2)) for i in range(400)]
    model = train_language_model(
        spark.createDataFrame(rows, LABELLED_SCHEMA), precision=0.99
    )
    predictions = identify_languages(
        make_text_df(
            spark, [(i, generate_dialect_text(i, 1 + i % 5)) for i in range(1000)]
        ),
        model,
    ).collect()
    accuracy = np.mean([row.best_guess == str(row.doc_id % 2) for row in predictions])
    accepted = [
        row.language == str(row.doc_id % 2)
        for row in predictions
        if row.language != "und"
    ]
    assert np.mean([row.confidence for row in predictions]) == pytest.approx(
        accuracy, abs=0.06
    )
    assert accuracy < 0.9 and np.mean(accepted) >= 0.97 and len(accepted) > 500


def test_only_texts_without_letters_have_no_prediction(spark, model):
    predictions = identify_languages(
        make_text_df(spark, edge_case_rows()), model
    ).collect()
    for (doc_id, text), row in zip(edge_case_rows(), predictions, strict=True):
        if any(character.isalpha() for character in text or ""):
            assert (
                row.doc_id == doc_id
                and row.best_guess in SYLLABLES
                and 0 < row.confidence <= 1
            )
        else:
            assert row == (doc_id, "und", 0, "und")


def test_model_trained_without_labels_predicts_undetermined(spark):
    model = train_language_model(
        spark.createDataFrame([(1, "text", None)], LABELLED_SCHEMA)
    )
    assert identify_languages(make_text_df(spark, [(1, "text")]), model).collect() == [
        (1, "und", 0, "und")
    ]
