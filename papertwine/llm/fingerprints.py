"""Text fingerprints for recovering the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011). Each
paragraph digest is inserted into three cells, each of which stores a count, the XOR of its digests
and the XOR of their checksums. Subtracting two tables cancels all shared paragraphs, however many
there are. A *pure* cell holds a single digest, which can be recovered and removed from its other
cells to expose more pure cells. If this *peeling* stalls, the difference is too large for the
table, and the comparison is retried with larger tables.

Everything here is a column expression of built-in functions, with no shuffle, Python worker or
dependency on other columns. Duplicate rows give duplicate results and empty input gives no rows.
Tables are sorted sparse arrays of cells, so a step over n paragraphs takes O(n log n) time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from papertwine.functions.text import strip

CELLS_PER_PARAGRAPH = 3
# Each retry grows the table by this factor; the last has more cells than any text has paragraphs.
GROWTH_FACTOR = 16
MAX_RETRIES = 10

_CELL_FIELDS = ("cell", "count", "digests", "checksums")
_PEEL_STATE_TYPE = (
    f"struct<cells: array<struct<{', '.join(f'{name}: bigint' for name in _CELL_FIELDS)}>>,"
    " removed: array<bigint>, added: array<bigint>, width: bigint>"
)


@dataclass(frozen=True)
class Fingerprinter:
    """Builds and compares fingerprints.

    Attributes:
        width: the number of cells in each of the three subtables, regardless of text length. Up
            to about ``2 * width`` differing paragraphs can be recovered.
        separator: the regex that separates paragraphs.

    A text is treated as the *set* of its paragraphs, stripped of surrounding whitespace. Order,
    duplicates and blank paragraphs are ignored, and a null text is treated as empty.
    """

    width: int = 32
    separator: str = "\n"

    def __post_init__(self) -> None:
        if not 1 <= self.width <= 1 << 20:
            raise ValueError(f"width must be from 1 to {1 << 20}, got {self.width}")

    def paragraphs(self, text: Column) -> Column:
        """Split a text into ``digest, paragraph`` structs, for looking up recovered digests."""
        stripped = transform(split(coalesce(text, lit("")), self.separator), strip)
        return transform(
            array_remove(stripped, ""),
            lambda para: struct(
                xxhash64(para).alias("digest"), para.alias("paragraph")
            ),
        )

    def version(self, text: Column) -> Column:
        """Return a text's table ``cells`` and the ``digests`` needed to rebuild it on retry."""
        return _let(
            array_distinct(self.paragraphs(text)["digest"]),
            lambda digests: _struct(
                ("cells", "digests"), _table(digests, self._width), digests
            ),
        )

    @staticmethod
    def fingerprint(version: Column) -> Column:
        """Serialize a :meth:`version` table as ``[cell:count:digests:checksums,...]``, in hex."""
        cells = transform(
            version["cells"],
            lambda cell: concat_ws(":", *(F.hex(cell[name]) for name in _CELL_FIELDS)),
        )
        return concat(lit("["), array_join(cells, ","), lit("]"))

    def subtract(self, old: Column, new: Column) -> Column:
        """Diff two serialized fingerprints of this width; null if too many paragraphs differ.

        The result holds the sorted ``removed`` and ``added`` digests, the ``likeness`` and the
        table ``width``. ``likeness`` is the Jaccard similarity of the two paragraph sets, or 1 if
        both are empty.
        """
        old = _parse_fingerprint(old)
        new = _parse_fingerprint(new)
        insertions = aggregate(old["count"], lit(0.0), lambda acc, count: acc + count)
        peeled = _peel(_subtract_cells(old, new), self._width)
        return _summarize_diff(peeled, insertions / CELLS_PER_PARAGRAPH)

    def compare(self, old: Column, new: Column) -> Column:
        """Diff two :meth:`version` columns like :meth:`subtract`, retrying with larger tables."""

        def try_peel(peeled: Column, width: Column) -> Column:
            stored = _subtract_cells(old["cells"], new["cells"])
            resized = _digests_to_cells(old["digests"], 1, width), _digests_to_cells(
                new["digests"], -1, width
            )
            cells = when(width == self._width, stored).otherwise(concat(*resized))
            return coalesce(peeled, _peel(cells, width))

        widths = [
            lit(self.width * GROWTH_FACTOR**n).cast("long")
            for n in range(MAX_RETRIES + 1)
        ]
        peeled = aggregate(array(*widths), lit(None).cast(_PEEL_STATE_TYPE), try_peel)
        return _summarize_diff(peeled, size(old["digests"]))

    @property
    def _width(self) -> Column:
        return lit(self.width).cast("long")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _struct(names: Sequence[str], *values: Column) -> Column:
    return struct(
        *(value.alias(name) for name, value in zip(names, values, strict=True))
    )


def _cell(*values: Column) -> Column:
    return _struct(_CELL_FIELDS, *values)


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(xxhash64(digest), 32)


def _digests_to_cells(digests: Column, count: int, width: Column) -> Column:
    """Hash each digest to one cell per subtable, with the given signed ``count``."""

    def to_cells(digest: Column) -> Column:
        indices = (
            pmod(xxhash64(digest, width + subtable), width) + subtable * width
            for subtable in range(CELLS_PER_PARAGRAPH)
        )
        contents = lit(count).cast("long"), digest, _checksum(digest)
        return array(*(_cell(index, *contents) for index in indices))

    return flatten(transform(digests, to_cells))


def _table(digests: Column, width: Column) -> Column:
    return _merge_cells(_digests_to_cells(digests, 1, width))


def _merge_cells(cells: Column) -> Column:
    """Merge cells with the same index and drop those that cancel out."""

    def merge(left: Column, right: Column) -> Column:
        xors = (left[name].bitwiseXOR(right[name]) for name in ("digests", "checksums"))
        return _cell(left["cell"], left["count"] + right["count"], *xors)

    def merge_runs(ordered: Column) -> Column:
        def merge_run(start: Column, end: Column) -> Column:
            rest = sequence(start + 1, end - 1)
            merged = aggregate(
                rest, ordered[start], lambda acc, i: merge(acc, ordered[i])
            )
            return when(end - start > 1, merged).otherwise(ordered[start])

        def is_run_boundary(i: Column) -> Column:
            return ~get(ordered, i - 1)["cell"].eqNullSafe(get(ordered, i)["cell"])

        return _let(
            F.filter(sequence(lit(0), size(ordered)), is_run_boundary),
            lambda offsets: transform(
                array_remove(offsets, 0), lambda end, i: merge_run(offsets[i], end)
            ),
        )

    merged = _let(sort_array(cells), merge_runs)
    return F.filter(merged, lambda cell: (cell["count"] != 0) | (cell["digests"] != 0))


def _subtract_cells(old: Column, new: Column) -> Column:
    """Concatenate the cells of ``old`` and the negated cells of ``new``, without merging."""
    return concat(
        old, transform(new, lambda cell: cell.withField("count", -cell["count"]))
    )


def _peel(cells: Column, width: Column) -> Column:
    """Decode ``cells`` into removed and added digests; null if cells remain but none is pure."""

    def make_state(*values: Column) -> Column:
        return _struct(("cells", "removed", "added", "width"), *values, width)

    def find_pure_digests(table: Column, count: int) -> Column:
        def is_pure(cell: Column) -> Column:
            return (cell["count"] == count) & (
                cell["checksums"] == _checksum(cell["digests"])
            )

        return array_distinct(F.filter(table, is_pure)["digests"])

    def peel_once(state: Column, table: Column) -> Column:
        def remove_digests(recovered: Column) -> Column:
            removed, added = recovered[0], recovered[1]
            next_state = make_state(
                concat(
                    table,
                    _digests_to_cells(removed, -1, width),
                    _digests_to_cells(added, 1, width),
                ),
                concat(state["removed"], removed),
                concat(state["added"], added),
            )
            return when(
                (size(table) == 0) | (size(removed) + size(added) > 0), next_state
            )

        return _let(
            array(find_pure_digests(table, 1), find_pure_digests(table, -1)),
            remove_digests,
        )

    def step(state: Column, _: Column) -> Column:
        next_state = _let(
            _merge_cells(state["cells"]), lambda table: peel_once(state, table)
        )
        return when(size(state["cells"]) > 0, next_state).otherwise(state)

    # Each pass empties at least one cell, so one pass per cell is enough. Extra passes are no-ops.
    empty = array().cast("array<bigint>")
    return _let(
        cells,
        lambda initial: aggregate(initial, make_state(initial, empty, empty), step),
    )


def _summarize_diff(peeled: Column, old_count: Column) -> Column:
    def summarize(diff: Column) -> Column:
        # A mixed cell that passes the purity check by chance is peeled once with each sign.
        removed = array_except(diff["removed"], diff["added"])
        added = array_except(diff["added"], diff["removed"])
        similarity = try_divide(old_count - size(removed), old_count + size(added))
        fields = struct(
            sort_array(removed).alias("removed"),
            sort_array(added).alias("added"),
            coalesce(similarity, lit(1.0)).alias("likeness"),
            diff["width"].alias("width"),
        )
        return when(diff.isNotNull(), fields)

    return _let(peeled, summarize)


def _parse_fingerprint(fingerprint: Column) -> Column:
    def parse_cell(parts: Column) -> Column:
        return _cell(
            *(conv(parts[i], 16, -10).cast("long") for i in range(len(_CELL_FIELDS)))
        )

    cells = array_remove(split(btrim(fingerprint, lit("[]")), ","), "")
    return transform(transform(cells, lambda cell: split(cell, ":")), parse_cell)
