"""Pair classifier features that compare title, authors, venue and year. IDs are never used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    expr,
    least,
    lit,
    size,
    struct,
    transform,
)

from papertwine.functions.similarity import (
    bounded_edit_similarity,
    containment,
    edit_similarity,
    jaccard,
)
from papertwine.functions.text import (
    concat_key_columns,
    extract_numerals,
    normalize_text,
    terms,
)
from papertwine.operators.matching import EDIT_RULE

# Features that are 1 for two identical, complete rows and 0 for two unrelated ones.
SIMILARITY_FEATURES = (
    "plain_rule",
    "title_edit",
    "title_equal",
    "title_words",
    "title_contained",
    "last_word_equal",
    "author_words",
    "authors_contained",
    "venue_contained",
    "same_year",
)
# Features that are 0 in both of those cases.
FLAG_FEATURES = (
    "adjacent_years",
    "year_missing",
    "numerals_differ",
    "left_subtitle_only",
    "right_subtitle_only",
    "title_missing",
    "authors_missing",
    "venue_missing",
)
FEATURES = (*SIMILARITY_FEATURES, *FLAG_FEATURES)


def prepare_papers(papers: DataFrame) -> DataFrame:
    """Replace title and venue with a ``paper`` struct of the fields :func:`compare` needs."""
    title = normalize_text(concat_key_columns("title"))
    paper = struct(
        EDIT_RULE.text(),
        title.alias("title"),
        extract_numerals(title).alias("numerals"),
        concat_key_columns("title").contains(":").alias("has_subtitle"),
        *(
            array_distinct(terms(concat_key_columns(field))).alias(f"{field}_words")
            for field in ("title", "authors", "venue")
        ),
        "pub_year",
    )
    return papers.withColumn("paper", paper).drop("title", "venue")


def compare() -> Column:
    """Build the :data:`FEATURES` array from the ``left_paper`` and ``right_paper`` columns."""

    def get_column_pair(field: str) -> tuple[Column, Column]:
        return col(f"left_paper.{field}"), col(f"right_paper.{field}")

    def pair_expr(template: str) -> Column:
        return expr(template.format(a="left_paper", b="right_paper"))

    def is_missing(field: str) -> Column:
        return least(*map(size, get_column_pair(f"{field}_words"))) == 0

    same_year = pair_expr("{a}.pub_year = {b}.pub_year")
    similar_text = bounded_edit_similarity(
        *get_column_pair("text"), EDIT_RULE.threshold
    ).isNotNull()
    features = {
        "plain_rule": same_year & similar_text,
        "title_edit": edit_similarity(*get_column_pair("title")),
        "title_equal": pair_expr("{a}.title = {b}.title AND {a}.title != ''"),
        "title_words": jaccard(*get_column_pair("title_words")),
        "title_contained": containment(*get_column_pair("title_words")),
        "last_word_equal": pair_expr(
            "try_element_at({a}.title_words, -1) = try_element_at({b}.title_words, -1)"
        ),
        "author_words": jaccard(*get_column_pair("authors_words")),
        "authors_contained": containment(*get_column_pair("authors_words")),
        "venue_contained": containment(*get_column_pair("venue_words")),
        "same_year": same_year,
        "adjacent_years": pair_expr("abs(bigint({a}.pub_year) - {b}.pub_year) = 1"),
        "year_missing": pair_expr("{a}.pub_year IS NULL OR {b}.pub_year IS NULL"),
        "numerals_differ": pair_expr("{a}.numerals != {b}.numerals"),
        "left_subtitle_only": pair_expr("{a}.has_subtitle AND NOT {b}.has_subtitle"),
        "right_subtitle_only": pair_expr("{b}.has_subtitle AND NOT {a}.has_subtitle"),
        "title_missing": is_missing("title"),
        "authors_missing": is_missing("authors"),
        "venue_missing": is_missing("venue"),
    }
    values = array(*(features[name].cast("double") for name in FEATURES))
    return transform(values, lambda value: coalesce(value, lit(0.0)))
