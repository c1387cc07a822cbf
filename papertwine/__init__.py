"""Record linkage for bibliographic sources on Spark."""

from papertwine.metrics import register_metric
from papertwine.operators.assignment import one_to_one
from papertwine.operators.entities import resolve_entities
from papertwine.operators.matching import (
    BASELINE_RULE,
    EDIT_RULE,
    MatchRule,
    match_ids,
    match_rows,
)
from papertwine.operators.ngram_blocking import NgramBlocking, candidate_pairs
from papertwine.operators.selection import Selection, filter_papers
from papertwine.operators.tfidf import TfidfModel
from papertwine.runtime import build_session
from papertwine.sources.dumps import read_dumps

__all__ = [
    "BASELINE_RULE",
    "EDIT_RULE",
    "MatchRule",
    "NgramBlocking",
    "Selection",
    "TfidfModel",
    "build_session",
    "candidate_pairs",
    "filter_papers",
    "match_ids",
    "match_rows",
    "one_to_one",
    "read_dumps",
    "register_metric",
    "resolve_entities",
]
