"""A compact bitmap sketch that gives a lower bound on the edit distance between two texts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from papertwine.functions.similarity import max_allowed_edits


@dataclass(frozen=True)
class LetterCountSketch:
    """Encodes a text's length and the character counts of each half, capped at ``depth``.

    Characters map to 64 buckets. Bitmap ``n`` of a half has a bit set for each bucket with more
    than ``n`` occurrences in that half. An edit removes at most one character, so each bit set in
    one text but not the other requires an edit. Lower thresholds need more depth to prune pairs.
    """

    depth: int

    def sketch(self, profiles: DataFrame) -> DataFrame:
        """Add a ``sketch`` column computed from ``text``."""
        char_bits = "transform(split(text, ''), letter -> shiftleft(1L, ascii(letter)))"
        halves = profiles.selectExpr("*", f"{char_bits} AS bits").selectExpr(
            "* EXCEPT (bits)",
            "sort_array(slice(bits, 1, size(bits) DIV 2)) AS front",
            "sort_array(slice(bits, size(bits) DIV 2 + 1, size(bits))) AS back",
        )

        def build_bitmap(half: str, n: int) -> str:
            # In a sorted array, a value that occurs more than n times repeats n positions later.
            shifted = f"slice({half}, {n + 1}, size({half}))"
            repeated = f"zip_with({half}, {shifted}, (a, b) -> a & b)" if n else half
            return f"aggregate({repeated}, 0L, (word, bit) -> word | coalesce(bit, 0L))"

        # Non-nullable fields keep the join's generated code small enough to be compiled.
        bitmaps = ", ".join(
            f"coalesce({build_bitmap(half, n)}, 0L) AS {half}{n}"
            for half, n in self._words
        )
        sketch = f"struct(coalesce(length(text), 0) AS size, {bitmaps}) AS sketch"
        return halves.selectExpr("* EXCEPT (front, back)", sketch)

    def may_reach(self, left: str, right: str, threshold: float) -> Column:
        """Return whether the two sketch columns allow an edit similarity of at least ``threshold``."""
        max_edits = max_allowed_edits(
            expr(f"greatest({left}.size, {right}.size)"), threshold
        )

        def compute_min_edits(source: str, target: str) -> Column:
            fields = (f"{half}{n}" for half, n in self._words)
            num_missing = " + ".join(
                f"bit_count({source}.{field} & ~{target}.{field})" for field in fields
            )
            # Texts of different lengths have different midpoints, which shifts the bound by
            # half the length difference.
            return expr(
                f"{num_missing} - shiftright({source}.size - {target}.size + 1, 1)"
            )

        return (
            (expr(f"abs({left}.size - {right}.size)") <= max_edits)
            & (compute_min_edits(left, right) <= max_edits)
            & (compute_min_edits(right, left) <= max_edits)
        )

    @property
    def _words(self) -> list[tuple[str, int]]:
        return [(half, n) for half in ("front", "back") for n in range(self.depth)]
