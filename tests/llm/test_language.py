"""Test error-correcting output codes, decoding, and language ID accuracy on held-out documents."""

import math
import random
import string
from dataclasses import replace

import numpy as np
import pytest
import regex

from papertwine.llm import arrays
from papertwine.llm.language import (
    MAX_NGRAM_LENGTH,
    LanguageModel,
    code_distance,
    build_codewords,
    fit_language_model,
    identify_languages,
)
from papertwine.llm.queries import document_languages
from tests.llm.made_up import documents, make_edge_case_rows, generate_text


def generate_language_text(language_id, seed, num_words):
    rng = random.Random(language_id)
    syllables = ["".join(rng.choices(string.ascii_lowercase, k=2)) for _ in range(15)]
    return generate_text(seed, num_words, syllables)


def make_decoder_model(codewords, bit_weights):
    return LanguageModel([], codewords, np.empty(0), np.empty(0), bit_weights)


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decoding_corrects_bit_errors(languages):
    codewords = build_codewords(languages)
    correctable_bits = (code_distance(codewords) - 1) // 2
    assert correctable_bits >= 1
    assert (np.abs(codewords.sum(axis=0)) < languages).all()
    margins = 5.0 * codewords
    margins[:, :correctable_bits] *= -1
    probabilities = make_decoder_model(codewords, np.ones(codewords.shape)).decode(
        margins
    )
    assert probabilities.argmax(axis=1).tolist() == list(range(languages))


def test_decoding_downweights_unreliable_bits_per_language():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[2.0, -3.0]])
    assert make_decoder_model(codewords, np.ones((2, 2))).decode(margins).argmax() == 1
    assert (
        make_decoder_model(codewords, np.array([[1.8, 0.2], [1, 1]]))
        .decode(margins)
        .argmax()
        == 0
    )


def test_held_out_accuracy_on_sample_data(spark, data_dirs):
    docs = spark.read.parquet(f"{data_dirs['small']}/documents.parquet")
    rows = document_languages(spark, data_dirs["small"]).join(docs, "doc_id").collect()
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert len(rows) == docs.count()
    assert len(is_correct) > len(rows) / 4
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert all(0 <= row.score <= 1 for row in rows)


def test_identifies_many_languages_and_flags_mixed_text_as_ambiguous(spark):
    train_rows = [
        (n, generate_language_text(n % 9, n, 60), f"l{n % 9}") for n in range(270)
    ]
    model = fit_language_model(documents(spark, train_rows))
    test_rows = [(n, generate_language_text(n, -1, 40), "wrong") for n in range(9)]
    mixed_row = (
        9,
        f"{generate_language_text(2, -2, 200)} {generate_language_text(5, -2, 200)}",
    )
    predictions = (
        identify_languages(documents(spark, [*test_rows, mixed_row]), model)
        .sort("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.ambiguous) for row in predictions[:9]] == [
        (f"l{n}", False) for n in range(9)
    ]
    assert predictions[9].ambiguous
    assert {predictions[9].lang_pred, predictions[9].runner_up} == {"l2", "l5"}


def test_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows())
    predictions = identify_languages(docs, fit_language_model(docs)).collect()
    assert len(predictions) == len(make_edge_case_rows())
    undetermined = {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == {(1, 0), (2, 0), (3, 0), (-10, 0)}
    assert {row.lang_pred for row in predictions} <= {"und", "en", "fr", "ja"}


def test_single_language_and_empty_input(spark):
    docs = documents(spark, [(1, "some words", "xx")])
    empty_df = documents(spark, [])
    assert identify_languages(docs, fit_language_model(docs)).first()[1:] == (
        "xx",
        1,
        None,
        False,
    )
    untrained_model = fit_language_model(empty_df)
    assert identify_languages(docs, untrained_model).first()[1:] == (
        "und",
        0,
        None,
        False,
    )
    assert identify_languages(empty_df, untrained_model).collect() == []


def reference_probabilities(model, text):
    """Compute each language's probability with explicit loops over n-grams and codeword bits."""
    letters = "".join(
        f"{word}\0" for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())
    )
    weight_sums = np.zeros(len(model.biases))
    for start in range(len(letters)):
        code_points = np.array(
            [ord(char) for char in letters[start : start + MAX_NGRAM_LENGTH]], np.uint64
        )
        for hashes in arrays.ngram_hashes(
            code_points, np.array([0, len(code_points)]), MAX_NGRAM_LENGTH
        ):
            weight_sums += model.weights[
                arrays.top_bits(hashes, len(model.weights).bit_length() - 1)[0]
            ]
    margins = weight_sums / (len(letters) + 10) + model.biases
    losses = [
        sum(
            bit_weights[n] * math.log1p(math.exp(-bit * margins[n]))
            for n, bit in enumerate(codeword)
        )
        for codeword, bit_weights in zip(model.code, model.trust, strict=True)
    ]
    scores = [math.exp(-loss / code_distance(model.code)) for loss in losses]
    return {
        language: score / sum(scores)
        for language, score in zip(model.languages, scores, strict=True)
    }


def make_random_model():
    rng = np.random.default_rng(0)
    codewords = build_codewords(4)
    weights = rng.normal(size=(256, 7))
    biases = rng.normal(size=7) / 10
    return LanguageModel(
        list("abcd"), codewords, weights, biases, rng.uniform(0.5, 1.5, codewords.shape)
    )


def test_predictions_match_reference_implementation(spark):
    model = make_random_model()
    texts = ["A", "Ünï, 12 日本語!", *(generate_text(n, 4**n) for n in range(7))]
    predictions = (
        identify_languages(documents(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    )
    for row, text in zip(predictions, texts, strict=True):
        probabilities = reference_probabilities(model, text)
        best, runner_up = sorted(probabilities, key=probabilities.get, reverse=True)[:2]
        assert (row.lang_pred, row.runner_up) == (best, runner_up)
        assert row.score == pytest.approx(probabilities[best])


def test_breaks_ties_by_language_order(spark):
    zero_params = {
        "weights": np.zeros((256, 7)),
        "biases": np.zeros(7),
        "trust": np.zeros((4, 7)),
    }
    predictions_df = identify_languages(
        documents(spark, [(1, "words")]), replace(make_random_model(), **zero_params)
    )
    assert predictions_df.first()[1:] == ("a", 0.25, "b", True)
