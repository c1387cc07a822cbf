"""Train the licence scanner's paragraph classifier on a bounded set of examples.

The classifier is a multinomial logistic regression on binary word unigram and bigram features,
with L1 regularization for sparsity. Templates are augmented with word dropout and surrounding text,
and background paragraphs from the corpus provide examples of the unknown class. A quarter of the
examples is held out to calibrate the temperature and the unknown class's bias.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np

from papertwine.llm import arrays
from papertwine.llm.license_templates import UNKNOWN, Template
from papertwine.llm.logistic import softmax

_VARIANTS_PER_TEMPLATE = 12
_WORD_DROPOUT_RATE = 0.08
_STEPS = 150
_LEARNING_RATE = 4.0
_MOMENTUM = 0.95
_L1 = 2e-5
_TEMPERATURES = np.geomspace(0.5, 2, 9)
_UNKNOWN_SHIFTS = np.linspace(-2, 2, 9)


@dataclass(frozen=True)
class LicenseModel:
    """Log-odds weights for each family versus unknown, and templates to confirm predictions.

    ``templates`` holds each template's normalized n-gram weights, which are higher for n-grams used
    by fewer families. ``cues`` are prefilter words derived from the classifier weights: a paragraph
    with none of them is always classified as unknown.
    """

    families: list[str]
    biases: list[float]
    weights: dict[str, list[float]]
    templates: dict[Template, dict[str, float]]
    cues: list[str]


def train(templates: Sequence[Template], background: list[list[str]]) -> LicenseModel:
    """Train a model on ``templates`` and tokenized ``background`` paragraphs."""
    template_weights = _compute_template_weights(
        [template for template in templates if template.family != UNKNOWN]
    )
    families = sorted({template.family for template in template_weights})
    vocabulary = sorted(
        set().union(*(_ngrams(tokenize_template(text)) for _, text in templates))
    )
    background = [
        words
        for words in background
        if not _is_notice(_ngrams(words), template_weights)
    ]
    examples = [
        *_augment_templates(templates, background),
        *((UNKNOWN, words) for words in background),
    ]
    random.Random(0).shuffle(examples)

    # Column 0 is the bias term, which is active in every example.
    columns = {gram: column for column, gram in enumerate(vocabulary, 1)}
    rows = [
        sorted({0, *(columns.get(gram, 0) for gram in _ngrams(words))})
        for _, words in examples
    ]
    labels = np.array([[*families, UNKNOWN].index(family) for family, _ in examples])
    n_holdout = len(examples) // 4
    weights = _fit(
        rows[n_holdout:], labels[n_holdout:], (len(vocabulary) + 1, len(families) + 1)
    )
    weights = _calibrate(weights, rows[:n_holdout], labels[:n_holdout])
    log_odds = (weights[:, :-1] - weights[:, -1:]).round(4)
    gram_weights = dict(zip(vocabulary, log_odds[1:].tolist(), strict=True))
    cues = _select_cue_words(
        gram_weights,
        log_odds[0],
        [words for family, words in examples if family == UNKNOWN],
    )
    return LicenseModel(
        families, log_odds[0].tolist(), gram_weights, template_weights, cues
    )


def tokenize_template(text: str) -> list[str]:
    """Split text into lowercase alphanumeric tokens, matching the scanner's tokenization."""
    return re.findall(r"[^\W_]+", text.lower())


def _ngrams(words: Sequence[str]) -> set[str]:
    return {*words, *map(" ".join, pairwise(words))}


def _compute_template_weights(
    templates: Sequence[Template],
) -> dict[Template, dict[str, float]]:
    template_grams = {
        template: sorted(_ngrams(tokenize_template(template.text)))
        for template in templates
    }
    family_grams = {
        (template.family, gram)
        for template in templates
        for gram in template_grams[template]
    }
    family_counts = Counter(gram for _, gram in family_grams)
    totals = {
        template: sum(1 / family_counts[gram] for gram in grams)
        for template, grams in template_grams.items()
    }
    return {
        template: {gram: 1 / family_counts[gram] / totals[template] for gram in grams}
        for template, grams in template_grams.items()
    }


def _is_notice(
    grams: set[str], template_weights: dict[Template, dict[str, float]]
) -> bool:
    return any(
        sum(weights[gram] for gram in weights.keys() & grams) > 0.5
        for weights in template_weights.values()
    )


def _augment_templates(
    templates: Sequence[Template], background: list[list[str]]
) -> Iterator[tuple[str, list[str]]]:
    """Yield template variants with word dropout, half of them embedded in background text."""
    rng = random.Random(0)
    for template, variant in product(templates, range(_VARIANTS_PER_TEMPLATE)):
        words = tokenize_template(template.text)
        words = [
            word if variant < 2 or rng.random() > _WORD_DROPOUT_RATE else "?"
            for word in words
        ]
        context = rng.choice(background) if background and variant % 2 else []
        insert_at = rng.randint(0, len(context))
        yield template.family, [*context[:insert_at], *words, *context[insert_at:]]
    yield from [(UNKNOWN, [])] * len(templates)


def _fit(
    rows: list[list[int]], labels: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Minimize the L1-regularized mean log loss with accelerated proximal gradient descent."""
    columns = np.concatenate(rows)
    row_offsets = arrays.lengths_to_offsets([len(row) for row in rows])
    rows_by_column = arrays.segment_ids(row_offsets)[np.argsort(columns, kind="stable")]
    column_offsets = arrays.lengths_to_offsets(np.bincount(columns, minlength=shape[0]))
    weights = lookahead = np.zeros(shape)
    for _ in range(_STEPS):
        errors = (
            softmax(arrays.segment_sums(lookahead[columns], row_offsets))
            - np.eye(shape[1])[labels]
        )
        updated = lookahead - _LEARNING_RATE * arrays.segment_sums(
            errors[rows_by_column], column_offsets
        ) / len(rows)
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - _LEARNING_RATE * _L1, 0
        )
        weights, lookahead = thresholded, thresholded + _MOMENTUM * (
            thresholded - weights
        )
    return weights


def _calibrate(
    weights: np.ndarray, rows: list[list[int]], labels: np.ndarray
) -> np.ndarray:
    """Apply the temperature and unknown-class bias that minimize log loss on held-out examples."""
    logits = np.array([weights[row].sum(axis=0) for row in rows])
    unknown_mask = np.eye(weights.shape[1])[-1]

    def loss(params: tuple[float, float]) -> float:
        probs = softmax(logits / params[0] + params[1] * unknown_mask)
        return -np.log(probs[np.arange(len(labels)), labels] + 1e-12).mean()

    temperature, shift = min(product(_TEMPERATURES, _UNKNOWN_SHIFTS), key=loss)
    calibrated = weights / temperature
    calibrated[0] += shift * unknown_mask
    return calibrated


def _select_cue_words(
    weights: dict[str, list[float]], biases: np.ndarray, negatives: list[list[str]]
) -> list[str]:
    """Return all unigrams except common words whose combined n-grams cannot outscore unknown."""
    doc_frequency = Counter(word for words in negatives for word in set(words))
    unigrams = [gram for gram in weights if " " not in gram]
    grams_by_word = {word: [] for word in unigrams}
    for gram in weights:
        for word in set(gram.split()):
            grams_by_word[word].append(gram)
    stop_words, max_log_odds = set(), biases
    for word in sorted(unigrams, key=lambda word: -doc_frequency[word]):
        new_grams = [
            gram
            for gram in grams_by_word[word]
            if set(gram.split()) <= stop_words | {word}
        ]
        new_log_odds = max_log_odds + np.maximum(
            [weights[gram] for gram in new_grams], 0
        ).sum(axis=0)
        if new_log_odds.max() < 0:
            stop_words, max_log_odds = stop_words | {word}, new_log_odds
    return [word for word in unigrams if word not in stop_words]
