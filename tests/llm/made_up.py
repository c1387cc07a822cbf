"""Synthetic documents for the corpus operator tests."""

import random

from pyspark.sql.functions import lit

from papertwine.llm.corpus import SCHEMAS
from papertwine.runtime import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size score key digest body shard bucket label leaks verdict words count row_id kept spans"
    " measures name weight target block content pos col is_null place original page payload"
).split()


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "nu", "pre", "sto", "va", "zé", "dri", "wen"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_replacements):
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for pos in random.Random(seed).sample(range(len(words)), num_replacements):
        words[pos] = f"new{seed}x{pos}"
    return " ".join(words)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark, rows):
    """Build a documents DataFrame with the conflicting columns added.

    Each row is ``(doc_id, text)``, optionally followed by ``lang`` and ``source``.
    """
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return with_conflicting_columns(
        create_local_df(spark, full_rows, SCHEMAS["documents"])
    )


def make_edge_case_rows():
    """Return rows with nulls in every column, blank and very long texts, and duplicate rows and IDs."""
    duplicate_text = generate_text("twice", 40)
    shared_text = generate_text("shared", 60)
    return [
        (1, None, None, None),
        (2, "", "en", "web"),
        (3, " \t\n\v\f\r", "en", None),
        (4, "short", None, "web"),
        (5, duplicate_text, "en", "web"),
        (5, duplicate_text, "en", "web"),
        (6, shared_text, "fr", "books"),
        (6, f"{generate_text('other', 30)} {shared_text}", "fr", "books"),
        (None, shared_text, "en", "books"),
        (7, generate_text("long", 60_000), "en", "web"),
        (8, "x" * 300_000, "en", "junk"),
        (9, "\0" * 80 + "😀 日本語 Ünï " * 20, "ja", "Ünï"),
        (-10, "12 345 ### <> |\n\n12 345 ### <> |\n \n ", "en", ""),
    ]


def sort_rows_null_safe(rows):
    """Return the rows as tuples, sorted by ``repr`` so that nulls are comparable."""
    return sorted(map(tuple, rows), key=repr)
