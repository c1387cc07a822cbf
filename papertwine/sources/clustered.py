"""Hash-clustered tables that support point lookups without a full scan or shuffle.

Rows are range-partitioned and sorted by a 64-bit hash, and written in small pages. Parquet's min/max
statistics for row groups and pages prune a hash lookup to one page of one file per commit. The
amount of data decoded therefore depends on the number of hashes requested, not on the table size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from papertwine.runtime import (
    MAX_BROADCAST_ROWS,
    materialize,
    set_conf_if_unset,
    get_parallelism,
    union_all,
    get_partition_count,
)
from papertwine.sources.store import Table

PAGE_ROWS = 128
ROW_GROUP_BYTES = 8 << 20
# Each hash in a pushed-down filter costs about as much as scanning this many bytes.
BYTES_PER_LISTED_HASH = 8 << 10
# Maximum hashes collected to the driver for pushdown. Larger lookups join against the full table.
MAX_PUSHDOWN_HASHES = 200_000
# A hash is much smaller than the rows that the default broadcast limit assumes.
MAX_BROADCAST_HASHES = 4 * MAX_BROADCAST_ROWS

# Parquet checks IN list values individually up to this size, and only their min/max range above it.
_IN_FILTER_THRESHOLD_KEY = "spark.sql.parquet.pushdown.inFilterThreshold"
_MAX_IN_LIST_SIZE = 256
# A filter with many more IN lists than this is too large for Spark to compile.
_IN_LISTS_PER_SCAN = 64
_CLUSTERING_COLUMNS = ("_copy", "_hash")


@dataclass(frozen=True)
class ClusteredTable(Table):
    """A table with an explicit ``schema``, clustered by the 64-bit hash expression ``hashed``.

    If ``also_hashed`` is set, each commit stores a second copy of its rows sorted by that hash. Rows
    can then be looked up by either hash, and an interrupted write cannot leave the copies out of sync.
    If ``hashed`` names a column and there is no key or second hash, that column is stored only once.
    """

    hashed: Column | str = field(kw_only=True, compare=False)
    also_hashed: Column | None = field(default=None, kw_only=True, compare=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "schema", f"{self.schema}, _copy INT, _hash BIGINT")
        self.options.setdefault("parquet.block.size", str(ROW_GROUP_BYTES))
        self.options.setdefault("parquet.page.row.count.limit", str(PAGE_ROWS))
        # Dictionary encoding would require the row group's entire dictionary to decode one page.
        self.options.setdefault("parquet.enable.dictionary", "false")

    def read(self) -> DataFrame:
        return self._filed(0).drop(*_CLUSTERING_COLUMNS)

    def fill(self, rows: DataFrame, row_count: int, label: str | None = None) -> None:
        """Like :meth:`replace`, for ``rows`` that are cheaper to recompute than to checkpoint.

        ``row_count`` is an estimate used to choose the number of partitions.
        """
        self.replace(self._in_ranges(self._with_filing(rows), row_count), label)

    def fetch(
        self,
        lookup_df: DataFrame,
        hashed: Column | str | None = None,
        mostly_absent: bool = False,
    ) -> DataFrame:
        """Return the rows whose hash matches a row of ``lookup_df``.

        ``hashed`` is evaluated on ``lookup_df`` and defaults to the table's hash expression.
        Set ``mostly_absent`` if most lookups will miss: the hash column is then checked first, so
        that pages of the other columns are read only for hashes that exist.
        """
        hashes = lookup_df.select(self.hashed if hashed is None else hashed)
        if mostly_absent:
            hashes = self._occurring(hashes.toDF("_hash"))
        return self._fetch(0, hashes).drop(*_CLUSTERING_COLUMNS)

    def fetch_by_other(self, lookup_df: DataFrame) -> DataFrame:
        """Like :meth:`fetch`, but look up rows by the secondary hash, ``also_hashed``."""
        if self.also_hashed is None:
            raise ValueError("this table is stored in one order only")
        return self._fetch(1, lookup_df.select(self.also_hashed)).drop(
            *_CLUSTERING_COLUMNS
        )

    @property
    def _hash_stands_in(self) -> bool:
        return (
            isinstance(self.hashed, str) and self.also_hashed is None and not self.key
        )

    def _occurring(self, hashes: DataFrame) -> DataFrame:
        hash_count = hashes.count()
        if hash_count <= MAX_BROADCAST_HASHES:
            return self._fetch(0, hashes).select("_hash")
        hashes = hashes.repartition(
            get_partition_count(self.spark, hash_count), "_hash"
        ).hint("merge")
        return self._filed(0).select("_hash").join(hashes, "_hash", "left_semi")

    def _fetch(self, copy_index: int, hashes: DataFrame) -> DataFrame:
        hashes = materialize(hashes.toDF("_hash").dropna().distinct())
        rows = self._filed(copy_index)
        hash_count = hashes.count()
        if hash_count <= min(MAX_PUSHDOWN_HASHES, self.size() // BYTES_PER_LISTED_HASH):
            set_conf_if_unset(
                self.spark, _IN_FILTER_THRESHOLD_KEY, str(_MAX_IN_LIST_SIZE)
            )
            sorted_hashes = sorted(hashes.toArrow()["_hash"].to_pylist())
            batches = list(
                batched(sorted_hashes, _IN_LISTS_PER_SCAN * _MAX_IN_LIST_SIZE)
            ) or [()]
            return union_all(
                rows.filter(_build_hash_predicate(batch)) for batch in batches
            )
        if hash_count <= MAX_BROADCAST_HASHES:
            return rows.join(broadcast(hashes), "_hash", "left_semi")
        return apply_bloom_filter(rows, "_hash", hashes).join(
            hashes.hint("merge"), "_hash", "left_semi"
        )

    def _filed(self, copy_index: int) -> DataFrame:
        rows = super().read()
        if self._hash_stands_in:
            rows = rows.withColumn(self.hashed, col("_hash"))
        return (
            rows
            if self.also_hashed is None
            else rows.filter(col("_copy") == copy_index)
        )

    def _commit(self, rows: DataFrame, kind: str, label: str | None) -> None:
        if "_hash" not in rows.columns:
            # Range partitioning needs a sampling pass, and the rows may be expensive to recompute.
            rows = self._with_filing(materialize(rows))
            rows = self._in_ranges(rows, rows.count())
        elif kind == "merged":
            rows = self._in_ranges(rows, 0)
        if self._hash_stands_in:
            rows = rows.drop(self.hashed)
        super()._commit(rows, kind, label)

    def _with_filing(self, rows: DataFrame) -> DataFrame:
        hash_exprs = [
            expr for expr in (self.hashed, self.also_hashed) if expr is not None
        ]
        return rows.select(
            "*", posexplode(array(hash_exprs)).alias(*_CLUSTERING_COLUMNS)
        )

    def _in_ranges(self, rows: DataFrame, row_count: int) -> DataFrame:
        """Range-partition and sort ``rows`` by the clustering columns.

        Spark chooses the partition count unless ``row_count`` is large enough to cause spills.
        """
        num_partitions = get_partition_count(self.spark, row_count)
        partition_args = (
            [num_partitions] if num_partitions > get_parallelism(self.spark) else []
        )
        # The last key is a salt that lets the rows of a skewed hash span several partitions.
        partitioned = rows.repartitionByRange(
            *partition_args, *_CLUSTERING_COLUMNS, xxhash64(*rows.columns)
        )
        return partitioned.sortWithinPartitions(*_CLUSTERING_COLUMNS)


def apply_bloom_filter(rows: DataFrame, column: str, hashes: DataFrame) -> DataFrame:
    """Keep the ``rows`` whose ``column`` may be in the 64-bit ``hashes``, without shuffling them.

    Uses a bounded-size Bloom filter in which each hash sets three bits of one word, so the result
    can include false positives.
    """

    def word_index(col_name: str) -> Column:
        return pmod(col_name, lit(MAX_BROADCAST_HASHES))

    def bit_mask(col_name: str) -> Column:
        positions = (
            f"int(shiftright(`{col_name}`, {shift}) & 63)" for shift in (40, 46, 52)
        )
        return F.expr(
            " | ".join(f"shiftleft(1L, {position})" for position in positions)
        )

    bloom_words = (
        hashes.toDF("hash").groupBy(word_index("hash")).agg(bit_or(bit_mask("hash")))
    )
    all_bits_set = col("_bits").bitwiseAND(bit_mask(column)) == bit_mask(column)
    might_contain = (word_index(column) == col("_word")) & all_bits_set
    return rows.join(
        broadcast(bloom_words.toDF("_word", "_bits")), might_contain, "left_semi"
    )


def _build_hash_predicate(hashes: Sequence[int]) -> str:
    """Build a SQL predicate that binary-searches the sorted ``hashes`` down to short IN lists.

    The comparisons are pushed down to Parquet, so each row group checks only the lists in its range.
    """
    if len(hashes) <= _MAX_IN_LIST_SIZE:
        return (
            f"_hash IN ({', '.join(f'{value}L' for value in hashes)})"
            if hashes
            else "false"
        )
    mid = len(hashes) // 2
    lower = _build_hash_predicate(hashes[:mid])
    upper = _build_hash_predicate(hashes[mid:])
    return (
        f"(_hash < {hashes[mid]}L AND {lower} OR _hash >= {hashes[mid]}L AND {upper})"
    )
