"""Record linkage queries. Defaults: compare title and authors, block by year, threshold 0.9."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from papertwine.functions.similarity import dice
from papertwine.functions.text import ngram_set
from papertwine.metrics import SetMetric, register_metric
from papertwine.operators.approximate import match_ids_approximately
from papertwine.operators.coverage import duplicates_within
from papertwine.operators.matching import (
    BASELINE_RULE,
    EDIT_RULE,
    MatchRule,
    deduplicate_rows,
    match_ids,
    match_rows,
)
from papertwine.operators.ngram_blocking import AUTHOR_NGRAMS
from papertwine.operators.propagation import propagate_by_authors
from papertwine.operators.review import nearest_partner
from papertwine.operators.sides import union_sides
from papertwine.plans.linkage import link_by_function, link_without_hot_blocks
from papertwine.runtime import new_work_dir
from papertwine.schema import PAIR_KEY
from papertwine.sources.datasets import read_catalogs

ANY_YEAR = {"block_on": (), "require_equal": ()}


class TrigramDice(SetMetric):
    """Dice similarity of character trigrams, as an example of a custom metric."""

    radius = 2

    def elements(self, text: Column) -> Column:
        return ngram_set(text, 3)

    def score(self, left: Column, right: Column) -> Column:
        return dice(left, right)

    def least_jaccard(self, threshold: float) -> float:
        return threshold / (2 - threshold)


def _match_row_pairs(spark: SparkSession, data_dir: str, rule: MatchRule) -> DataFrame:
    return match_rows(*read_catalogs(spark, data_dir), rule).select(
        *PAIR_KEY, "similarity"
    )


def match_year_levenshtein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row pairs that match by Levenshtein similarity."""
    return _match_row_pairs(spark, data_dir, EDIT_RULE)


def match_year_char_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row pairs that match by Jaccard similarity of character sets (the baseline rule)."""
    return _match_row_pairs(spark, data_dir, BASELINE_RULE)


def match_year_token_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row pairs that match by Jaccard similarity of token sets."""
    return _match_row_pairs(spark, data_dir, MatchRule("token_jaccard"))


def match_year_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row pairs that match by TF-IDF cosine, using a model fitted on both catalogs."""
    return _match_row_pairs(spark, data_dir, MatchRule("tfidf"))


def match_ngram_levenshtein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row pairs that match by Levenshtein similarity and share an author 10-gram."""
    return _match_row_pairs(spark, data_dir, MatchRule(ngrams=AUTHOR_NGRAMS))


def match_ngram_char_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row pairs that match by the baseline metric and share an author 10-gram."""
    return _match_row_pairs(
        spark, data_dir, MatchRule("char_jaccard", ngrams=AUTHOR_NGRAMS)
    )


def match_ngram_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row pairs that match by TF-IDF cosine and share an author 10-gram."""
    return _match_row_pairs(spark, data_dir, MatchRule("tfidf", ngrams=AUTHOR_NGRAMS))


def match_ngram_without_hot_blocks(
    spark: SparkSession,
    data_dir: str,
    max_block_size: int = 20,
    output: str | None = None,
) -> DataFrame:
    """Return matching id pairs, skipping oversized n-gram blocks and writing out their n-grams."""
    output = output or new_work_dir(spark, "skipped-grams")
    return link_without_hot_blocks(
        *read_catalogs(spark, data_dir), max_block_size, output
    ).rows


def match_titles_within_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row pairs with the same venue and year whose titles match, ignoring authors."""
    rule = MatchRule(columns=("title",), block_on=("venue",))
    pairs = match_rows(*read_catalogs(spark, data_dir), rule)
    return pairs.select("venue", *PAIR_KEY, "similarity")


def match_across_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matching id pairs regardless of year, flagging those year blocking would miss."""
    left, right = (
        deduplicate_rows(catalog, EDIT_RULE)
        for catalog in read_catalogs(spark, data_dir)
    )
    pairs = match_rows(
        left, right, MatchRule(**ANY_YEAR), keep=["paper_id", "pub_year"]
    )
    return pairs.groupBy(*PAIR_KEY).agg(
        F.max("similarity").alias("similarity"),
        expr("count_if(left_pub_year = right_pub_year) = 0 AS lost_by_year_blocking"),
    )


def match_custom_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return id pairs that match by a registered custom metric and share an author 10-gram."""
    register_metric("trigram_dice", TrigramDice())
    rule = MatchRule("trigram_dice", ngrams=AUTHOR_NGRAMS)
    return match_ids(*read_catalogs(spark, data_dir), rule)


def link_with_plain_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row pairs that match by a Python function computing character multiset Jaccard."""

    def multiset_jaccard(left: str, right: str) -> float:
        overlap = sum(
            min(count, right.count(char)) for char, count in Counter(left).items()
        )
        return overlap / (len(left) + len(right) - overlap) if left or right else 1.0

    catalogs = read_catalogs(spark, data_dir)
    return link_by_function(*catalogs, multiset_jaccard, triangle_inequality=True).rows


def match_normalized_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return id pairs that match after normalizing case, accents and punctuation."""
    return match_ids(*read_catalogs(spark, data_dir), MatchRule(normalized=True))


def duplicates_within_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return id pairs of duplicate papers within each source."""
    return duplicates_within(union_sides(*read_catalogs(spark, data_dir)))


def propagate_matches_by_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches, plus links with similarity >= 0.7 that share a confirmed author."""
    return propagate_by_authors(*read_catalogs(spark, data_dir))


def approx_levenshtein_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nearly all id pairs with Levenshtein similarity >= 0.7, with exact best scores."""
    return match_ids_approximately(
        *read_catalogs(spark, data_dir), MatchRule("levenshtein", 0.7)
    )


def approx_token_jaccard_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return id pairs with token Jaccard similarity >= 0.75, regardless of year.

    Covering signatures cost no more than MinHash banding and produce no false negatives.
    """
    rule = MatchRule("token_jaccard", 0.75, **ANY_YEAR)
    return match_ids(*read_catalogs(spark, data_dir), rule)


def approx_tfidf_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each left paper's nearest neighbor on the right with cosine >= 0.5, if any."""
    rule = MatchRule("tfidf", 0.5, **ANY_YEAR)
    return nearest_partner(*read_catalogs(spark, data_dir), rule)
