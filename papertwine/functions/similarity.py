"""Similarity measures between two columns, each ranging from 0 to 1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_remove,
    call_function,
    coalesce,
    get,
    greatest,
    least,
    length,
    lit,
    map_keys,
    nullif,
    size,
    try_divide,
    when,
)

from papertwine.functions.edit_distance import edit_distance
from papertwine.functions.numbers import exact_floor, safe_divide


def max_allowed_edits(max_length: Column, threshold: float) -> Column:
    """Return the maximum edit distance at which two strings still meet ``threshold``."""
    return exact_floor(max_length * (1.0 - threshold))


def edit_similarity(left: Column, right: Column) -> Column:
    """Return ``1 - Levenshtein distance / max length``, or 0 if either string is empty."""
    distance = edit_distance(nullif(left, right), nullif(right, left))
    return coalesce(1.0 - try_divide(distance, _max_length(left, right)), lit(0.0))


def bounded_edit_similarity(left: Column, right: Column, threshold: float) -> Column:
    """Return :func:`edit_similarity` if it meets ``threshold``, otherwise null.

    Runs entirely in the JVM and terminates early once a pair can no longer meet the threshold.
    """
    max_length = _max_length(left, right)
    distance = call_function(
        "levenshtein", left, right, max_allowed_edits(max_length, threshold)
    )
    # Spark returns -1 above the limit. Unlike nullif, this evaluates the distance only once.
    bounded_distance = get(array_remove(array(distance), -1), 0)
    return when(left != right, 1.0 - bounded_distance / max_length).when(
        (left == right) & (left != ""), 1.0
    )


def _max_length(left: Column, right: Column) -> Column:
    return greatest(length(left), length(right))


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two deduplicated arrays, or 0 if both are empty."""
    overlap = size(array_intersect(left, right))
    return overlap / greatest(size(left) + size(right) - overlap, lit(1))


def dice(left: Column, right: Column) -> Column:
    """Return the Dice coefficient of two deduplicated arrays."""
    return safe_divide(2 * size(array_intersect(left, right)), size(left) + size(right))


def containment(left: Column, right: Column) -> Column:
    """Return the overlap coefficient (intersection / smaller size) of two deduplicated arrays."""
    return safe_divide(
        size(array_intersect(left, right)), least(size(left), size(right))
    )


def cosine(left: Column, right: Column) -> Column:
    """Return the cosine similarity of two unit vectors stored as term-to-weight maps."""
    common_terms = array_intersect(map_keys(left), map_keys(right))
    dot_product = aggregate(
        common_terms, lit(0.0), lambda acc, term: acc + left[term] * right[term]
    )
    return least(dot_product, lit(1.0))
