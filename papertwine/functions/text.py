"""Text expressions. Lengths and offsets are in code points; case and whitespace are significant."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    exists,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    split,
    substring,
    to_json,
    transform,
    trim,
    unhex,
    when,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = "".join(
    map(
        chr,
        [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
        + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000],
    )
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def parse_year(text: Column) -> Column:
    """Parse ``text`` as a year, returning null unless it is all ASCII digits and fits an int."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("int"))


def concat_key_columns(*columns: str) -> Column:
    """Build a row's comparison key by joining ``columns`` with a space, treating null as empty."""
    return concat_ws(" ", *(coalesce(col(c).cast("string"), lit("")) for c in columns))


def digest(*columns: Column | str) -> Column:
    """Return a 128-bit hash of ``columns``, which is cheaper to shuffle than long strings."""
    values = [(col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return substring(unhex(sha2(to_json(array(*values)), 256)), 1, 16)


def character_set(text: Column | str) -> Column:
    """Return the distinct code points in ``text``."""
    characters = array_remove(array_distinct(split(text, "")), "")
    return transform(characters, lambda character: F.ascii(character))


def token_set(text: Column | str) -> Column:
    """Split ``text`` on Unicode whitespace and return the distinct tokens."""
    return array_distinct(regexp_extract_all(text, lit(r"\P{IsWhite_Space}+"), 0))


def terms(text: Column | str) -> Column:
    """Extract TF-IDF terms (lowercased runs of 2+ letters, numbers or ``_``), with duplicates."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}_]{2,}"), 0)


def char_ngrams(text: Column | str, length: int) -> Column:
    """Return all character n-grams, with duplicates; empty if ``text`` is null or too short."""
    if length < 1:
        raise ValueError(f"gram length must be at least 1, got {length}")
    pattern = f"(?s)(?=(.{{{length}}}))."
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 1)


def ngram_set(text: Column | str, length: int) -> Column:
    """Return the distinct character n-grams of the given ``length``."""
    return array_distinct(char_ngrams(text, length))


def shares_ngram(left: Column, right: Column, length: int) -> Column:
    """Check whether two strings share an n-gram of ``length``; false if either is null."""
    offsets = sequence(lit(1), F.length(left) - length + 1)
    found = exists(
        offsets, lambda start: right.contains(left.substr(start, lit(length)))
    )
    return when(
        (F.length(left) >= length) & (F.length(right) >= length), found
    ).otherwise(False)


def split_author_names(authors: Column | str) -> Column:
    """Split ``authors`` on commas into distinct, non-empty names, trimmed of spaces."""
    names = transform(split(coalesce(authors, lit("")), ","), lambda name: trim(name))
    return array_remove(array_distinct(names), "")


def normalize_text(text: Column | str) -> Column:
    """Lowercase ``text``, collapse each non-alphanumeric run to a single space, and trim."""
    return trim(regexp_replace(lower(text), r"[^\p{L}\p{N}]+", " "))


def extract_numerals(normalized_text: Column | str) -> Column:
    """Return the sorted, distinct tokens that are numbers or Roman numerals from II to IX."""
    pattern = r"(?<![^ ])(?:[0-9]+|i{2,3}|iv|vi{0,3}|ix)(?![^ ])"
    return sort_array(
        array_distinct(regexp_extract_all(normalized_text, lit(pattern), 0))
    )


def strip_accents(text: Column) -> Column:
    """Remove combining marks from both precomposed and decomposed characters.

    Spark has no built-in canonical decomposition (NFD), so that step uses a pandas UDF.
    """

    @pandas_udf("string")
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFD")

    return regexp_replace(decompose(text), r"\p{M}+", "")


def normalize(text: Column) -> Column:
    """Strip accents, then apply :func:`normalize_text`."""
    return normalize_text(strip_accents(text))
