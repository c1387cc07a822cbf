"""Collocation extraction: find phrases whose words occur together far more often than apart.

Only maximum-length windows are counted. Every shorter phrase is a prefix of a window, and padding
ensures that even the last word of a text segment starts one. A single ROLLUP over the window
columns therefore yields counts for every phrase length, with the word count as its grand total.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    desc,
    lit,
    pmod,
    struct,
    xxhash64,
)

from papertwine.llm.word_windows import BUCKET_BYTES, PAD, count_windows
from papertwine.operators.ranking import top_n_per_group
from papertwine.operators.skew import lookup_join
from papertwine.runtime import get_parallelism, materialize_iteration

# Scores are Dice coefficients in millionths.
SCORE_SCALE = 1_000_000


@dataclass(frozen=True)
class CollocationConfig:
    """Configuration for collocation extraction.

    Attributes:
        longest: maximum number of words in a phrase.
        min_count: minimum number of occurrences in one language for a phrase to be a candidate.
        absorbing_percent: a candidate is dropped as subsumed if a longer one accounts for at least
            this percentage of its occurrences.
        bucket_bytes: bytes of text per window-counting bucket. Does not affect results.
    """

    longest: int = 4
    min_count: int = 30
    absorbing_percent: int = 80
    bucket_bytes: int = BUCKET_BYTES

    def __post_init__(self) -> None:
        if self.longest < 2 or self.min_count < 1:
            raise ValueError("a phrase has at least two words and occurs at least once")
        if self.bucket_bytes < 1:
            raise ValueError(f"bucket_bytes must be positive, got {self.bucket_bytes}")


DEFAULT_CONFIG = CollocationConfig()


def count_phrases(
    docs: DataFrame, config: CollocationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return ``lang, phrase, length, count`` for words and phrases that reach ``min_count``.

    The empty phrase holds the total word count of its language. A-Z are lowercased, words are
    split on spaces and tabs, and no phrase crosses ``. , ; : ! ?`` or a line break.
    Overlapping occurrences and occurrences in duplicate rows are all counted. Null text has no
    words, a null language becomes ``und``, and other columns are ignored. A task loads each text
    fully into memory, using about 30 times its size.
    """
    word_cols = [f"w{n + 1}" for n in range(config.longest)]
    prefix_counts = (
        count_windows(docs, config.longest, config.min_count, config.bucket_bytes)
        .rollup("lang", *word_cols)
        .agg(F.sum("count").alias("count"))
        # Spark pushes this filter below the aggregation, so padded prefixes add no cost.
        .filter(
            " AND ".join(
                [
                    "lang IS NOT NULL",
                    *(f"NOT {word_col} <=> '{PAD}'" for word_col in word_cols),
                ]
            )
        )
    )
    return prefix_counts.filter(col("count") >= config.min_count).select(
        "lang",
        concat_ws(" ", *word_cols).alias("phrase"),
        sum(col(word_col).isNotNull().cast("int") for word_col in word_cols).alias(
            "length"
        ),
        "count",
    )


def find_collocations(
    docs: DataFrame, config: CollocationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return ``lang, phrase, a, l, r, n, score`` for each candidate not subsumed by a longer one.

    ``a`` is the phrase count and ``n`` is the total word count of its language. Splitting a phrase
    in two gives parts with counts ``l`` and ``r``, and the score ``2a / (l + r)`` in millionths,
    rounded down. The lowest-scoring split is reported, with ties going to the first. Text is
    tokenized as in :func:`count_phrases`. The result is empty if the input is empty or has no
    frequent phrases.
    """
    return score_phrases(materialize_iteration(count_phrases(docs, config)), config)


def score_phrases(
    counts: DataFrame, config: CollocationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute :func:`find_collocations` from the materialized output of :func:`count_phrases`."""
    splits = materialize_iteration(_cuts(counts))
    score = call_function(
        "div", 2 * SCORE_SCALE * _to_decimal("a"), _to_decimal("l") + _to_decimal("r")
    )
    min_score_splits = splits.groupBy("lang", "phrase", "a").agg(
        F.min(struct(score.alias("score"), "place", "l", "r")).alias("cut")
    )
    # Any phrase that subsumes another contains a one-word extension of it that is at least as
    # frequent, so checking the two parts of each split is sufficient.
    subsumed = (
        splits.selectExpr("lang", "a", "stack(2, head, l, tail, r) AS (phrase, count)")
        .filter(
            100 * _to_decimal("a") >= config.absorbing_percent * _to_decimal("count")
        )
        .select("lang", "phrase")
    )
    totals = counts.filter("length = 0").selectExpr("lang", "count AS n")
    collocations = lookup_join(
        min_score_splits.join(subsumed, ["lang", "phrase"], "left_anti"),
        totals,
        ["lang"],
    )
    return collocations.select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def top_collocations(collocations: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` rows per language with their ``rank`` by score, ``a`` and phrase."""
    order = [desc("score"), desc("a"), "phrase"]
    # Phrases may be skewed toward one language, so rank within salted groups first.
    salt = pmod(xxhash64("phrase"), lit(get_parallelism(collocations.sparkSession)))
    salted = collocations.withColumn("heat", salt)
    top_per_salt = top_n_per_group(salted, ["lang", "heat"], order, top_n)
    return top_n_per_group(top_per_salt, ["lang"], order, top_n).select(
        "lang", col("place").cast("long").alias("rank"), *collocations.columns[1:]
    )


def _cuts(counts: DataFrame) -> DataFrame:
    """Return one row per candidate and split position, with ``head``, ``tail`` and their counts."""
    splits = (
        counts.filter("length > 1")
        .selectExpr("*", "explode(sequence(1, length - 1)) AS place")
        .selectExpr(
            "lang",
            "phrase",
            "count AS a",
            "place",
            "substring_index(phrase, ' ', place) AS head",
            "substring_index(phrase, ' ', place - length) AS tail",
        )
    )
    for part_col, count_col in (("head", "l"), ("tail", "r")):
        part_counts = counts.selectExpr(
            "lang", f"phrase AS {part_col}", f"count AS {count_col}"
        )
        splits = lookup_join(splits, part_counts, ["lang", part_col])
    return splits


def _to_decimal(count_col: str) -> Column:
    """Cast a count column to decimal so that multiplication cannot overflow."""
    return col(count_col).cast("decimal(19, 0)")
