"""Interfaces that a similarity metric must implement to be used by the matcher."""

from __future__ import annotations

import math
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, lit

from papertwine.functions.numbers import meets_threshold


class JoinPartners(NamedTuple):
    """The other side of a similarity join with blocking keys ``on``.

    Its signatures may be broadcast if there are few enough. If both sides are partitioned by a
    ``tile`` column, only rows in the same tile are compared.
    """

    profiles: DataFrame
    on: Sequence[str]
    have_few_signatures: bool
    tile: str | None = None


class InMemoryJoinSpec(NamedTuple):
    """Settings for a join in which each task holds the build side's signatures in memory.

    ``side`` is the build side, by default the one with fewer signatures. ``meetings`` is the
    signature collision budget per tile, which bounds the candidates counted at once. Without
    tiling, each collision would add about ``meeting_bytes`` of shuffle data, since only some pass
    the sketch filter. A wide sketch would add ``sketch_bytes`` to every signature. It also prunes
    so many collisions that its selectivity is worth measuring.

    Spark shuffles the output of a Python function before joining it, so schemes that generate
    signatures in Python supply their own ``join``. It takes a tile's build-side and probe-side
    ``block, text, sketch`` as Arrow tables and yields batches of candidate pairs as arrays: their
    row indices in each table and their shared signature counts.
    """

    signature_bytes: int = 150
    side: str | None = None
    meetings: int = 8_000_000
    meeting_bytes: float = 20
    join: Callable | None = None
    sketch_bytes: int = 0


class SignatureScheme(ABC):
    """Turns a similarity search into an equi-join: similar texts share a signature."""

    def sketch(self, profiles: DataFrame) -> DataFrame:
        """Add any columns that should be precomputed once per text."""
        return profiles

    @abstractmethod
    def emit(self, profiles: DataFrame, side: str) -> DataFrame:
        """Return one row per text and ``signature``, with a compact ``sketch`` for prefiltering."""

    def emit_against(
        self, profiles: DataFrame, side: str, partners: JoinPartners
    ) -> DataFrame:
        """Like :meth:`emit`, but may omit signatures that have no match in ``partners``."""
        return self.emit(profiles, side)

    @abstractmethod
    def plausible(self, left: str, right: str) -> Column:
        """Return a cheap prefilter on the named sketch columns that has no false negatives."""

    def least_hits(self, left: str, right: str) -> Column:
        """Return the minimum number of signatures shared by a similar pair with these sketches."""
        return lit(1)

    def for_size(self, num_texts: int) -> SignatureScheme:
        """Return the cheapest equivalent scheme when the smaller side has ``num_texts`` texts."""
        return self

    def for_texts(
        self, profiles: DataFrame, num_texts: int, on: Sequence[str]
    ) -> SignatureScheme:
        """Like :meth:`for_size`, but may also inspect the smaller side's texts and blocks."""
        return self.for_size(num_texts)

    def parts(self) -> list[SignatureScheme]:
        """Return sub-schemes that partition this scheme's pairs.

        They are joined separately because the smaller side can differ between them.
        """
        return [self]

    def holding(self) -> InMemoryJoinSpec | None:
        """Return the spec for an in-memory join within tiles, or ``None`` if not applicable.

        This applies when signatures are larger than their text and need not be shuffled.
        """
        return None

    def most_signatures(self, side: str, num_texts: int, num_chars: int) -> float:
        """Return an upper bound on the row count of :meth:`emit` for the given input size."""
        return math.inf


class Metric(ABC):
    """A text similarity metric with scores from 0 to 1."""

    def fingerprint(self) -> str:
        """Return a string that uniquely identifies this metric and is stable across processes.

        It covers the class, its attributes and the code of :meth:`score`. Override it if the metric
        has state that these do not capture.
        """
        attributes = vars(self) | {"score": self.score}
        attribute_reprs = sorted(
            (name, _stable_repr(value)) for name, value in attributes.items()
        )
        return re.sub(r" at 0x\w+", "", f"{type(self).__qualname__}{attribute_reprs}")

    def fit(self, corpus: DataFrame) -> Metric:
        """Return the metric fitted to the ``text`` column of ``corpus``; a no-op for most metrics."""
        return self

    def with_features(self, texts: DataFrame) -> DataFrame:
        """Add ``features``, the representation of ``text`` that :meth:`score` compares.

        ``texts`` is already deduplicated. If no column is added, the raw texts are scored.
        """
        return texts

    def features_of(self, text: Column) -> Column | None:
        """Return the features if they depend only on ``text`` and need no storing, else ``None``."""
        return None

    @abstractmethod
    def score(self, left: Column, right: Column) -> Column:
        """Compute the similarity of two texts from their features."""

    def score_at_least(self, left: Column, right: Column, threshold: float) -> Column:
        """Return the similarity if it meets ``threshold``, otherwise null."""
        passing_scores = F.filter(
            array(self.score(left, right)),
            lambda score: meets_threshold(score, threshold),
        )
        return get(passing_scores, 0)

    def signatures(self, threshold: float) -> SignatureScheme | None:
        """Return a scheme to find pairs meeting ``threshold`` without a cross join, or ``None``."""
        return None


@dataclass(frozen=True)
class FunctionMetric(Metric):
    """Wraps a function of two text columns. It has no signatures, so it scores all pairs per block."""

    function: Callable[[Column, Column], Column]

    def score(self, left: Column, right: Column) -> Column:
        return self.function(left, right).cast("double")


def _stable_repr(value: object) -> str:
    """Return ``repr(value)``, but represent functions by their bytecode and closure values."""
    if not hasattr(value, "__code__"):
        return repr(value)
    code = value.__code__
    closure_values = [cell.cell_contents for cell in value.__closure__ or ()]
    return repr((code.co_code.hex(), code.co_names, code.co_consts, closure_values))
