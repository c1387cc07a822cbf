"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. For each bit, a linear classifier over hashed character
n-grams separates the +1 languages from the rest (Dietterich and Bakiri, 1995). A text is assigned
to the codeword with the lowest loss, with each bit weighted by its accuracy for that language
(loss-weighted decoding; Escalera, Pujol and Radeva, 2008). Codewords differ in many bits, so a few
classifier errors are tolerated, and a text between two codewords is flagged as ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from papertwine.llm import arrays
from papertwine.llm.histograms import count_features
from papertwine.llm.logistic import fit_logistic, softmax
from papertwine.llm.texts import TextBatch, fold_case, to_list_array, apply_text_udf
from papertwine.operators.ranking import top_n_per_group

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

_MAX_EXHAUSTIVE_LANGUAGES = 6
_CODE_TRIALS = 200
# Pseudocount added to the letter count when averaging margins, so short texts get lower confidence.
_NEUTRAL_LETTERS = 10
_CHUNK_SIZE = 1 << 13


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a code matrix of +1 and -1 with one row per language and no constant column.

    Up to six languages use an exhaustive code of every binary split. Larger sets use ``10 log2(n)``
    balanced splits, taken from the seeded random trial with the largest minimum Hamming distance.
    """
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2 - 1
    balanced_split = np.arange(num_languages)[:, None] % 2 * 2 - 1
    columns = np.tile(balanced_split, math.ceil(10 * math.log2(num_languages)))
    rng = np.random.default_rng(0)
    return max(
        (rng.permuted(columns, axis=0) for _ in range(_CODE_TRIALS)), key=code_distance
    )


def code_distance(code: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    distances = (code.shape[1] - code @ code.T) // 2
    return int(
        distances[np.triu_indices(len(code), 1)].min(initial=max(code.shape[1], 1))
    )


@dataclass(frozen=True)
class LanguageModel:
    """Codewords, per-bit classifier ``weights`` and ``biases``, and decoding weights ``trust``."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    trust: np.ndarray

    def margins(self, texts: TextBatch) -> np.ndarray:
        """Return the log odds of +1 for each text and bit."""
        letters, offsets = _extract_letters(texts)
        totals = np.zeros((len(texts), self.code.shape[1]))
        for ngrams, chunk_offsets in _iter_ngram_buckets(
            letters, offsets, len(self.weights).bit_length() - 1
        ):
            totals += arrays.segment_sums(
                sum(self.weights.take(buckets, axis=0) for buckets in ngrams),
                chunk_offsets,
            )
        return totals / (np.diff(offsets)[:, None] + _NEUTRAL_LETTERS) + self.biases

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to a probability per text and language by loss-weighted decoding."""
        pos_loss = np.logaddexp(0, -margins)
        neg_loss = np.logaddexp(0, margins)
        losses = pos_loss @ (self.trust * (self.code > 0)).T
        losses += neg_loss @ (self.trust * (self.code < 0)).T
        # The bits that separate two languages share the same evidence, so scale to count it once.
        return softmax(-losses / code_distance(self.code))


def fit_language_model(
    docs: DataFrame, hash_bits: int = 17, max_examples: int = 1000
) -> LanguageModel:
    """Train a model on the ``text`` of all rows of ``docs`` with a non-null ``lang``.

    Each bit's weights are the naive Bayes log ratio between its two language groups, computed over
    all rows with languages weighted equally. Its scale, bias and decoding weights are then fitted
    on at most ``max_examples`` texts per language.
    """

    def extract_features(texts: TextBatch) -> Iterator[np.ndarray]:
        for ngrams, _ in _iter_ngram_buckets(*_extract_letters(texts), hash_bits):
            yield from ngrams

    labelled_df = docs.select(col("lang").alias("label"), "text").dropna()
    counts = count_features(labelled_df, extract_features, hash_bits)
    counts = {
        language: histogram for language, histogram in counts.items() if histogram.any()
    }
    code = build_codewords(len(counts))
    histograms = np.array(list(counts.values()), np.float32).reshape(-1, 1 << hash_bits)
    smoothing = len(counts) / max(histograms.sum(), 1)
    freqs = (histograms / histograms.sum(axis=1, keepdims=True)).T
    pos_probs, neg_probs = (
        freqs @ (mask / mask.sum(axis=0)) + smoothing for mask in (code > 0, code < 0)
    )
    weights = np.log(pos_probs / neg_probs).astype(np.float32)
    model = LanguageModel(
        list(counts), code, weights, np.zeros(code.shape[1]), np.ones(code.shape)
    )
    return _calibrate(model, labelled_df, max_examples) if len(counts) > 1 else model


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_prob_gap: float = 0.8
) -> DataFrame:
    """Return ``doc_id, lang_pred, score, runner_up, ambiguous`` for every row of ``docs``.

    A prediction depends only on the full text. It is ambiguous if its probability exceeds the
    runner-up's by less than ``min_prob_gap``; ties go to the first language in code point order.
    Null texts and texts without letters get ``und`` with score 0, as does every text if the model
    has no languages. Null and duplicate ids are passed through; other columns are ignored.
    """
    labels = np.array([*model.languages, None, None])

    def predict(texts: TextBatch) -> list:
        probs = np.zeros((len(texts), len(labels)))
        if model.languages:
            probs[:, :-2] = model.decode(model.margins(texts))
        ranking = np.argsort(-probs, axis=1, kind="stable")[:, :2]
        best, second = np.take_along_axis(probs, ranking, axis=1).T
        is_identified = np.array(
            [any(map(str.isalpha, text)) for text in texts.each]
        ) & (best > 0)
        return [
            np.where(is_identified, labels[ranking[:, 0]], UNDETERMINED),
            best * is_identified,
            np.where(is_identified, labels[ranking[:, 1]], None),
            is_identified & (best - second < min_prob_gap),
        ]

    fields = "lang_pred STRING, score DOUBLE, runner_up STRING, ambiguous BOOLEAN"
    prediction = apply_text_udf(predict, fields, col("text")).alias("verdict")
    return docs.select("doc_id", prediction).select("doc_id", "verdict.*")


def _calibrate(
    model: LanguageModel, labelled_df: DataFrame, max_examples: int
) -> LanguageModel:
    num_bits = model.code.shape[1]

    def compute_margins(texts: TextBatch) -> list:
        return [
            to_list_array(
                model.margins(texts).ravel(), np.arange(len(texts) + 1) * num_bits
            )
        ]

    known_df = labelled_df.filter(col("label").isin(model.languages))
    text_hash = xxhash64("text")
    # Safe to broadcast: one row per language, and count_features limits the number of languages.
    downsampled_df = known_df.join(
        broadcast(known_df.groupBy("label").count()), "label"
    ).filter(pmod(text_hash, "count") < 2 * max_examples)
    margins_col = apply_text_udf(compute_margins, "margins ARRAY<DOUBLE>", col("text"))[
        "margins"
    ]
    sample = (
        top_n_per_group(downsampled_df.distinct(), ["label"], [text_hash], max_examples)
        .select("label", "place", margins_col.alias("margins"))
        .toArrow()
        .sort_by([("label", "ascending"), ("place", "ascending")])
    )
    raw_margins = pc.list_flatten(sample["margins"]).to_numpy().reshape(-1, num_bits)
    label_ids = np.array(
        [model.languages.index(name) for name in sample["label"].to_pylist()], int
    )
    is_positive = model.code[label_ids] > 0
    coefficients = [
        fit_logistic(
            np.c_[raw_margins[:, bit], np.ones(len(raw_margins))],
            is_positive[:, bit],
            np.array([1, 0]),
        )
        for bit in range(num_bits)
    ]
    scales, biases = np.array(coefficients).T
    correct_counts = np.ones(model.code.shape)
    np.add.at(
        correct_counts, label_ids, (raw_margins * scales + biases > 0) == is_positive
    )
    decoding_weights = correct_counts / correct_counts.mean(axis=1, keepdims=True)
    weights = (model.weights * scales).astype(np.float32)
    return replace(model, weights=weights, biases=biases, trust=decoding_weights)


def _extract_letters(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased letters, with a zero after each word, and their per-text offsets."""
    letters = texts.translate(lambda char: fold_case(char, "LM"))
    keep_mask = letters != 0
    keep_mask |= np.roll(keep_mask, 1)
    return letters[keep_mask], arrays.lengths_to_offsets(
        arrays.segment_sums(keep_mask, texts.bounds, np.int32)
    )


def _iter_ngram_buckets(
    letters: np.ndarray, offsets: np.ndarray, hash_bits: int
) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Yield each chunk's hash buckets, grouped by n-gram length, and its per-text offsets."""
    for start in range(0, len(letters), _CHUNK_SIZE):
        chunk = letters[start : start + _CHUNK_SIZE + MAX_NGRAM_LENGTH - 1].astype(
            np.uint64
        )
        chunk_offsets = np.clip(offsets - start, 0, len(chunk))
        ngrams = arrays.ngram_hashes(chunk, chunk_offsets, MAX_NGRAM_LENGTH)
        buckets = [
            arrays.top_bits(hashes[:_CHUNK_SIZE], hash_bits) for hashes in ngrams
        ]
        yield buckets, np.minimum(chunk_offsets, _CHUNK_SIZE)
