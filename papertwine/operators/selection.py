"""Filter the papers to link by year and venue."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


@dataclass(frozen=True)
class Selection:
    """Filter criteria: an inclusive year range and a regex to search for in the venue.

    Matching ignores ASCII case unless ``case_sensitive``. A null year or venue never matches.
    """

    year_from: int = 1995
    year_to: int = 2004
    venue_pattern: str = "VLDB|SIGMOD"
    case_sensitive: bool = False

    def __post_init__(self) -> None:
        if self.year_from > self.year_to:
            raise ValueError(f"empty year range {self.year_from} to {self.year_to}")


DATABASE_VENUES = Selection()


def filter_papers(
    papers: DataFrame, selection: Selection = DATABASE_VENUES
) -> DataFrame:
    """Return the rows of ``papers`` that match ``selection``, unchanged."""
    flags = "" if selection.case_sensitive else "(?i)"
    return papers.filter(
        col("pub_year").between(selection.year_from, selection.year_to)
        & col("venue").rlike(flags + selection.venue_pattern)
    )
