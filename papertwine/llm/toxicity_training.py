"""Learn a toxicity lexicon and its fuzzy-match weights from labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    xxhash64,
)

from papertwine.llm.corpus import bounded_sample
from papertwine.llm.lexicon import NO_TERM, LexiconAutomaton, Term
from papertwine.llm.logistic import fit_logistic
from papertwine.llm.texts import TextBatch, to_list_array, apply_text_udf
from papertwine.llm.toxicity import PRIOR_COEFFICIENTS, WINDOW_WORDS, ToxicityModel
from papertwine.runtime import (
    MAX_BROADCAST_ROWS,
    create_local_df,
    spread,
    materialize_iteration,
)

MIN_TERM_LENGTH = 3
MIN_STEM_LENGTH = 4
MAX_STEM_LENGTH = 10
MAX_TERM_LENGTH = 40
# Minimum term lengths for matching at edit distance 1 and 2, respectively.
EDIT_LENGTHS = (4, 8)
# Expected fraction of a term's mentions with each additional edit.
MISSPELLING_RATE = 0.1

_MIN_TOXIC_MENTIONS = 3
_MIN_ODDS_RATIO = 4
# A term must reach this log-likelihood ratio against chance, or cover this many new examples.
_BEYOND_CHANCE, _NEWLY_EXPLAINED = 10, 1.5
_WORDS_EXPR = r"regexp_extract_all(lower(text), '[\\p{L}\\p{M}\\p{N}]+', 0)"


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    known: Sequence[str] = (),
) -> ToxicityModel:
    """Fit a model on the ``text`` of at most ``max_examples`` documents with a ``toxic`` label.

    The lexicon contains the words and stems that best cover the toxic examples, plus the lowercase
    seed words in ``known``. Each seed word gets a toxic pseudocount of one, so labels can outweigh
    it. Null labels and texts are ignored, texts are deduplicated, and a text with conflicting
    labels is treated as toxic. If either class is missing, the lexicon has only the seed words.
    """
    if max_examples > MAX_BROADCAST_ROWS:
        raise ValueError(f"max_examples may be at most {MAX_BROADCAST_ROWS}")
    sampled_labels = bounded_sample(
        labels.select("doc_id", "toxic").dropna(), max_examples, "doc_id"
    )
    labelled = (
        docs.select("doc_id", "text").dropna().join(broadcast(sampled_labels), "doc_id")
    )
    deduplicated = labelled.groupBy("text").agg(F.max(col("toxic") == 1).alias("toxic"))
    examples = materialize_iteration(
        spread(deduplicated.withColumn("example", xxhash64("text")), "example")
    )
    class_counts = dict(examples.groupBy("toxic").count().collect())
    has_both_classes = len(class_counts) == 2
    vocabulary = materialize_iteration(
        examples.selectExpr("toxic", f"explode(array_distinct({_WORDS_EXPR})) AS word")
        .filter(F.length("word").between(MIN_TERM_LENGTH, MAX_TERM_LENGTH))
        .groupBy("word")
        .agg(count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean"))
    )
    terms = []
    if has_both_classes:
        terms = _select_terms(
            examples,
            _candidates(vocabulary, class_counts[True] / class_counts[False]),
            class_counts,
        )
    terms = list(dict.fromkeys([*terms, *map(Term, known)]))
    if not terms:
        return ToxicityModel(())
    model = _fit_term_weights(vocabulary, terms, known)
    return _fit_score_coefficients(model, examples) if has_both_classes else model


def _candidates(vocabulary: DataFrame, prior_odds: float) -> list[Term]:
    """Return all words and stems that are strongly associated with toxic examples."""
    stem_lengths = sequence(lit(MIN_STEM_LENGTH), lit(MAX_STEM_LENGTH))
    stems = (
        vocabulary.withColumn("length", explode(stem_lengths))
        .filter("length <= length(word)")
        .selectExpr("left(word, length) AS word", "true AS is_stem", "toxic", "clean")
        .groupBy("word", "is_stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    toxic_count = col("toxic")
    clean_count = col("clean")
    candidates = (
        stems.unionByName(vocabulary.withColumn("is_stem", lit(False)))
        .filter(
            (toxic_count >= _MIN_TOXIC_MENTIONS)
            & (toxic_count >= _MIN_ODDS_RATIO * prior_odds * clean_count)
        )
        .select("word", "is_stem")
        .collect()
    )
    # Term selection breaks ties by position, so sort the most specific terms first.
    candidates.sort(key=lambda row: (row.is_stem, -len(row.word), row.word))
    return [Term(row.word, is_stem=row.is_stem) for row in candidates]


def _select_terms(
    examples: DataFrame, candidates: list[Term], class_counts: dict[bool, int]
) -> list[Term]:
    """Greedily select terms by their marginal gain in coverage of the toxic examples.

    A term's coverage of an example grows with its density there, and coverage of clean examples is
    penalized. Words that appear in toxic examples only incidentally lose their gain once the truly
    toxic terms are selected.
    """
    rows = [
        (term_id, term.text, term.is_stem) for term_id, term in enumerate(candidates)
    ]
    candidates_df = create_local_df(
        examples.sparkSession, rows, "number INT, term STRING, is_stem BOOLEAN"
    )
    candidates_df = candidates_df.hint(
        "broadcast" if len(rows) <= MAX_BROADCAST_ROWS else "merge"
    )
    join_condition = expr(
        f"left(word, {MIN_TERM_LENGTH}) = left(term, {MIN_TERM_LENGTH})"
        " AND if(is_stem, startswith(word, term), word = term)"
    )
    mentions = (
        examples.selectExpr("example", "toxic", f"{_WORDS_EXPR} AS words")
        .selectExpr("example", "toxic", "size(words) AS length", "words")
        .selectExpr("example", "toxic", "length", "explode_outer(words) AS word")
        .join(candidates_df, join_condition)
        .groupBy("example", "number", "toxic", "length")
        .count()
        .toArrow()
        .sort_by([("example", "ascending"), ("number", "ascending")])
    )
    example_ids, term_ids, is_toxic, lengths, counts = (
        column.to_numpy() for column in mentions.columns
    )
    example_ids = np.unique(example_ids, return_inverse=True)[1]
    coverage = -np.expm1(-counts * WINDOW_WORDS / (lengths + WINDOW_WORDS / 2))
    support = {
        label: np.bincount(term_ids[is_toxic == label], minlength=len(rows))
        for label in class_counts
    }
    base_rates = (support[True] + support[False]) / sum(class_counts.values())
    log_likelihood_ratios = sum(
        n * np.log(n.clip(1) / (base_rates * class_counts[k]))
        for k, n in support.items()
    )
    min_gain = max(0.25, class_counts[True] / 1000)
    gain_thresholds = np.where(
        log_likelihood_ratios >= _BEYOND_CHANCE,
        min_gain,
        max(min_gain, _NEWLY_EXPLAINED),
    )
    is_eligible = np.ones(len(rows), bool)
    uncovered = np.ones(len(example_ids))
    candidate_texts = np.array([term.text for term in candidates], str)
    stem_mask = np.array([term.is_stem for term in candidates], bool)
    selected = []
    while is_eligible.any():
        contributions = coverage * np.where(is_toxic, uncovered[example_ids], -1)
        gains = np.bincount(term_ids, contributions, len(rows))
        is_eligible &= gains >= gain_thresholds
        best_id = int((gains * is_eligible).argmax())
        if not is_eligible[best_id]:
            break
        selected.append(candidates[best_id])
        uncovered[example_ids[term_ids == best_id]] *= 1 - coverage[term_ids == best_id]
        is_eligible &= ~_overlaps(candidates[best_id], candidate_texts, stem_mask)
    return selected


def _overlaps(
    term: Term, candidate_texts: np.ndarray, stem_mask: np.ndarray
) -> np.ndarray:
    covered = (
        np.strings.startswith(candidate_texts, term.text)
        if term.is_stem
        else candidate_texts == term.text
    )
    return covered | (stem_mask & np.strings.startswith(term.text, candidate_texts))


def _fit_term_weights(
    vocabulary: DataFrame, terms: list[Term], known: Sequence[str]
) -> ToxicityModel:
    """Estimate each term's weight at each edit distance from the training words that match it.

    Fuzzy matches seen in clean examples are allowlisted. Those seen only once give a Good-Turing
    estimate of unseen false positives, which is weighed against the expected misspellings.
    """
    max_edits = [
        sum(len(term.text) >= length for length in EDIT_LENGTHS) for term in terms
    ]
    automaton = LexiconAutomaton(
        [
            term._replace(weights=(1.0,) * (k + 1))
            for term, k in zip(terms, max_edits, strict=True)
        ]
    )

    def find_nearest_terms(texts: TextBatch) -> list[np.ndarray]:
        words = texts.terms()
        first_word_indices = np.where(np.diff(words.bounds) > 0, words.bounds[:-1], -1)
        return [
            np.append(values, NO_TERM)[first_word_indices]
            for values in automaton.match(words)
        ]

    nearest_term = apply_text_udf(
        find_nearest_terms, "number INT, edits INT", col("word")
    ).alias("near")
    matches = (
        vocabulary.select("*", nearest_term)
        .filter(col("near.number") != NO_TERM)
        .collect()
    )
    allowlist = {row.word for row in matches if row.near.edits and row.clean}
    toxic_counts = Counter({(terms.index(Term(word)), 0): 1 for word in known})
    clean_counts = Counter()
    for row in matches:
        toxic_counts[tuple(row.near)] += 0 if row.word in allowlist else row.toxic
        clean_counts[tuple(row.near)] += (
            row.clean == 1 if row.word in allowlist else row.clean
        )

    def estimate_weight(term_id: int, edits: int) -> float:
        expected = toxic_counts[term_id, 0] * MISSPELLING_RATE**edits
        return expected / (expected + clean_counts[term_id, edits] + MISSPELLING_RATE)

    weighted_terms = tuple(
        term._replace(
            weights=tuple(
                estimate_weight(term_id, edits)
                for edits in range(max_edits[term_id] + 1)
            )
        )
        for term_id, term in enumerate(terms)
    )
    return ToxicityModel(weighted_terms, frozenset(allowlist))


def _fit_score_coefficients(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    prior = np.array(PRIOR_COEFFICIENTS)

    def extract_features(texts: TextBatch) -> list:
        values = model.hits(texts).features().ravel()
        return [to_list_array(values, np.arange(len(texts) + 1) * len(prior))]

    features_col = apply_text_udf(
        extract_features, "features ARRAY<DOUBLE>", col("text")
    )["features"]
    rows = (
        examples.select("example", "toxic", features_col.alias("features"))
        .toArrow()
        .sort_by("example")
    )
    feature_matrix = (
        pc.list_flatten(rows["features"]).to_numpy().reshape(-1, len(prior))
    )
    coefficients = fit_logistic(feature_matrix, rows["toxic"].to_numpy(), prior)
    return replace(model, coefficients=tuple(coefficients.tolist()))
