"""Score toxicity from fuzzy lexicon hits and their context.

Each word is matched against a :class:`LexiconAutomaton`. A hit's base strength is its term's weight
at the matched edit distance. The hit is down-weighted if it appears in a quotation or reported
speech, and up-weighted if it addresses the reader. The score is a logistic function of total hit
strength, hit density, and the maximum strength within a sliding window.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from papertwine.llm import arrays
from papertwine.llm.corpus import DOCUMENT_COLUMNS
from papertwine.llm.lexicon import NO_TERM, LexiconAutomaton, Term
from papertwine.llm.logistic import sigmoid
from papertwine.llm.texts import TextBatch, WordSpans, to_list_array, apply_text_udf

THRESHOLD = 0.7
CONTEXT_CHARS = 160
WINDOW_WORDS = 100
QUOTED_FACTOR = 0.2
REPORTED_FACTOR = 0.4
ADDRESSED_FACTOR = 1.5
# Intercept, total strength, density and maximum window strength. A sentence with one plain insult
# scores about 0.85, or 0.15 if it is quoted. Training starts from this prior and stays close to it
# when labels are scarce.
PRIOR_COEFFICIENTS = (-3.0, 0.5, 1.5, 3.0)

# Nouns used only as insults in English, French, German and Spanish.
COMMON_INSULTS = (
    "arsehole asshole dickhead dimwit douchebag dumbass halfwit idiot imbecile moron motherfucker"
    " scumbag shithead wanker"
    " abruti connard connasse crétin enfoiré imbécile salaud salope"
    " arschloch drecksau dummkopf hurensohn mistkerl schwachkopf trottel vollidiot wichser"
    " gilipollas idiota imbécil malnacido pendejo"
).split()
# Reported-speech cues and second-person pronouns in English, French, German and Spanish.
REPORTING_WORDS = (
    "said says wrote writes called calling quoted quoting word term slur insult"
    " dit écrit traité mot terme sagte schrieb nannte wort begriff dijo escribió llamó palabra"
).split()
SECOND_PERSON_WORDS = (
    "you your yourself tu toi vous dich dir dein bist tú usted eres".split()
)
# Opening and closing quotation marks.
QUOTATION_MARKS = ('""', "“”", "„“", "«»", "»«", "‘’", "''")

_QUOTATION_PATTERN = re.compile(
    "|".join(
        rf"(?<!\w){left}[^{left}{right}\n]+{right}(?!\w)"
        for left, right in QUOTATION_MARKS
    )
)
_CLAUSE_END_PATTERN = re.compile(r"[.!?;\n]")
_CUE_WINDOW_WORDS = 5
_RESULT_SCHEMA = (
    "score DOUBLE, hits ARRAY<STRUCT<"
    "start: BIGINT, end: BIGINT, term: STRING, edits: BIGINT, strength: DOUBLE>>"
)


class LexiconHits(NamedTuple):
    """Lexicon hits in a batch of texts. ``places`` holds indices into ``words``."""

    words: WordSpans
    places: np.ndarray
    terms: np.ndarray
    edits: np.ndarray
    strengths: np.ndarray

    def features(self) -> np.ndarray:
        """Return per-text features: intercept and log1p of total, density and max window strength."""
        text_ids = arrays.segment_ids_at(self.words.bounds, self.places)
        total = arrays.segment_sums(
            self.strengths, np.searchsorted(self.places, self.words.bounds)
        )
        window_ends = np.minimum(
            self.places + WINDOW_WORDS, self.words.bounds[text_ids + 1]
        )
        prefix_sums = np.append(0, np.cumsum(self.strengths))
        max_window_sum = np.zeros(len(total))
        np.maximum.at(
            max_window_sum,
            text_ids,
            prefix_sums[np.searchsorted(self.places, window_ends)] - prefix_sums[:-1],
        )
        density = total * WINDOW_WORDS / (np.diff(self.words.bounds) + WINDOW_WORDS / 5)
        return np.c_[
            np.ones(len(total)),
            np.log1p(np.c_[total, density, max_window_sum.round(9)]),
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, an allowlist of false-positive fuzzy matches (``harmless``) and score coefficients."""

    terms: tuple[Term, ...]
    harmless: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS

    @cached_property
    def automaton(self) -> LexiconAutomaton:
        """The lexicon's automaton, which caches the states it builds."""
        return LexiconAutomaton(self.terms)

    def hits(self, texts: TextBatch) -> LexiconHits:
        """Return all lexicon hits in ``texts``, weighted by context.

        If a fuzzy match is a false positive, so are all its repeats. Their weight therefore decays
        geometrically within a text, which bounds the total contribution of an uncertain match.
        """
        words = texts.terms()
        term_ids, edits = self.automaton.match(words)
        matched = np.flatnonzero(term_ids != NO_TERM)
        positions, strengths, repeats = [], [], Counter()
        for position, text_id in np.c_[
            matched, arrays.segment_ids_at(words.bounds, matched)
        ].tolist():
            start = int(words.starts[position])
            end = int(words.ends[position])
            word = texts.joined[start:end].lower()
            if word not in self.harmless:
                weight = self.terms[term_ids[position]].weights[edits[position]] ** (
                    1 + repeats[text_id, word]
                )
                repeats[text_id, word] += bool(edits[position])
                positions.append(position)
                strengths.append(weight * context_factor(texts.joined, start, end))
        positions = np.array(positions, np.int64)
        return LexiconHits(
            words, positions, term_ids[positions], edits[positions], np.array(strengths)
        )

    def judge(self, texts: TextBatch) -> list:
        """Return the toxicity score and list of hits for each text."""
        hits = self.hits(texts)
        text_starts = texts.bounds[
            arrays.segment_ids_at(hits.words.bounds, hits.places)
        ]
        hit_columns = {
            "start": hits.words.starts[hits.places] - text_starts,
            "end": hits.words.ends[hits.places] - text_starts,
            "term": pa.array(
                [self.terms[term_id].text for term_id in hits.terms], pa.string()
            ),
            "edits": hits.edits,
            "strength": hits.strengths,
        }
        offsets = np.searchsorted(hits.places, hits.words.bounds)
        scores = sigmoid(hits.features() @ self.coefficients)
        return [
            scores,
            to_list_array(pa.record_batch(hit_columns).to_struct_array(), offsets),
        ]


def context_factor(text: str, start: int, end: int) -> float:
    """Return the weight multiplier for the hit ``text[start:end]``, based on same-line context."""
    before = text[max(start - CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
    window = before + text[start : end + CONTEXT_CHARS].partition("\n")[0]
    cues = set(
        re.findall(r"\w+", _CLAUSE_END_PATTERN.split(before)[-1].lower())[
            -_CUE_WINDOW_WORDS:
        ]
    )
    is_quoted = any(
        q.start() < len(before) < q.end() for q in _QUOTATION_PATTERN.finditer(window)
    )
    is_reported = not cues.isdisjoint(REPORTING_WORDS)
    if is_quoted or is_reported:
        return QUOTED_FACTOR**is_quoted * REPORTED_FACTOR**is_reported
    return 1.0 if cues.isdisjoint(SECOND_PERSON_WORDS) else ADDRESSED_FACTOR


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id, score, predicted, hits`` for every row of ``docs``.

    The score ranges from 0 to 1 and depends only on the full text; ``predicted`` is 1 when it is at
    least ``threshold``. Hit spans are measured in code points. Null and empty texts score the same
    as any text without hits. Null and duplicate ids are passed through, other columns are ignored,
    and empty input gives empty output. A task holds even a very long text fully in memory, as
    several arrays of four bytes per character.
    """
    return docs.select("doc_id", _verdict(model).alias("verdict")).select(
        "doc_id",
        "verdict.score",
        (col("verdict.score") >= threshold).cast("int").alias("predicted"),
        "verdict.hits",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop rows that :func:`score_toxicity` predicts as toxic and return the document columns."""
    return docs.select(DOCUMENT_COLUMNS).filter(_verdict(model)["score"] < threshold)


def _verdict(model: ToxicityModel) -> Column:
    return apply_text_udf(model.judge, _RESULT_SCHEMA, col("text"))
