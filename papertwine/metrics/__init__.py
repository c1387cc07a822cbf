"""Registry of built-in and custom similarity metrics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column

from papertwine.metrics.base import FunctionMetric, Metric
from papertwine.metrics.cosine import TfidfCosine
from papertwine.metrics.edit import EditSimilarity
from papertwine.metrics.edit_bands import ApproximateEditSimilarity
from papertwine.metrics.sets import CharJaccard, SetMetric, TokenJaccard

__all__ = [
    "STRING_METRICS",
    "ApproximateEditSimilarity",
    "EditSimilarity",
    "Metric",
    "SetMetric",
    "TfidfCosine",
    "get_metric",
    "register_metric",
]

STRING_METRICS = ("levenshtein", "char_jaccard", "token_jaccard")

_metrics: dict[str, Metric] = {
    "levenshtein": EditSimilarity(),
    "approximate_levenshtein": ApproximateEditSimilarity(),
    "char_jaccard": CharJaccard(),
    "token_jaccard": TokenJaccard(),
    "tfidf": TfidfCosine(),
}
# Common alternative spellings of the built-in metric names.
_ALIASES = {"Levenshtein": "levenshtein", "Jaccard": "char_jaccard", "TF-IDF": "tfidf"}
_BUILT_IN = frozenset(_metrics) | frozenset(_ALIASES)


def register_metric(
    name: str, metric: Metric | Callable[[Column, Column], Column]
) -> None:
    """Register a :class:`Metric`, or a function of two text columns, under ``name``."""
    if name in _BUILT_IN:
        raise ValueError(f"the built-in metric {name!r} cannot be replaced")
    _metrics[name] = metric if isinstance(metric, Metric) else FunctionMetric(metric)


def get_metric(metric: str | Metric) -> Metric:
    """Look up a metric by name, raising ``ValueError`` if unknown. Instances are returned as is."""
    if isinstance(metric, Metric):
        return metric
    try:
        return _metrics[_ALIASES.get(metric, metric)]
    except KeyError:
        raise ValueError(
            f"unknown metric {metric!r}; known are {sorted(_metrics)}"
        ) from None
