"""Edit similarity with candidate generation based on segment signatures.

``k`` edits cannot modify all ``k + 1`` disjoint segments of a text, so at least one segment appears
unchanged in every similar text. Moreover, counting from the nearer end of the text, some unchanged
segment ``i`` is preceded by at most ``i`` edits and is shifted by at most ``i`` positions
(Li, Deng, Wang and Feng, "Pass-Join", 2011). The *indexed* (``cut``) side is therefore split into
segments, taken alternately from the start and end of the text, and the other side *probes* the few
positions each segment could have shifted to. Each *extra* segment beyond ``k + 1`` requires one
more match from a similar text, which filters out pairs that share a segment by chance.

At low thresholds, segments are so short that most texts share one. The text is then split into half
as many *chunks*. At least one chunk has at most one edit, leaving two of its thirds unchanged. A
key built from those two disjoint segments is a third longer and has far fewer chance collisions.

Such a key could match several chunks of candidates in several length bands, which would require
thousands of probes per text. Each key is therefore looked up once in a *directory* of the slots and
bands where it occurs on the indexed side, and only those are probed.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, lit, xxhash64

from papertwine.functions.numbers import EPSILON
from papertwine.functions.similarity import (
    bounded_edit_similarity,
    max_allowed_edits,
    edit_similarity,
)
from papertwine.metrics.base import (
    InMemoryJoinSpec,
    Metric,
    JoinPartners,
    SignatureScheme,
)
from papertwine.metrics.letter_counts import LetterCountSketch
from papertwine.runtime import broadcast_if_small, materialize
from papertwine.schema import SIDES

# At or above this threshold, indexing only the left side still gives selective segments, and
# Spark's banded Levenshtein distance is faster than the unbounded version.
HIGH_THRESHOLD = 0.85
# Segments at or beyond this index share two signature slots, one per end of the text. This keeps
# the probe count linear in text length for very long texts.
FIRST_SHARED_SLOT = 16
SLOTS_PER_BAND = FIRST_SHARED_SLOT + 2
# Number of 64-bit words in a directory entry's bitmap, which has one bit per slot and band. Distant
# bands wrap around and share bits, at the cost of a few unnecessary probes.
DIRECTORY_WORDS = 8
# Below this threshold and without a directory, segment-pair keys need five times as many probes as
# single segments and match a fifth as many rows. That pays off from MIN_SEGMENT_PAIR_TEXTS texts
# per side, and length bands only pay off from MIN_BANDED_TEXTS.
SEGMENT_PAIR_THRESHOLD = 0.78
MIN_SEGMENT_PAIR_TEXTS = 1_000_000
MIN_BANDED_TEXTS = 50_000_000

_BAND_WORD_INDEX = f"band % {DIRECTORY_WORDS}"
_BAND_BIT_OFFSET = (
    f"int(band DIV {DIRECTORY_WORDS} % {64 // SLOTS_PER_BAND} * {SLOTS_PER_BAND})"
)


@dataclass(frozen=True)
class EditSimilarity(Metric):
    """Normalized edit similarity: ``1 - Levenshtein distance / longer length``."""

    def score(self, left: Column, right: Column) -> Column:
        return edit_similarity(left, right)

    def score_at_least(self, left: Column, right: Column, threshold: float) -> Column:
        if threshold >= HIGH_THRESHOLD:
            return bounded_edit_similarity(left, right, threshold)
        return super().score_at_least(left, right, threshold)

    def signatures(self, threshold: float) -> SignatureScheme:
        return (
            LeftSegmentSignatures(threshold)
            if threshold >= HIGH_THRESHOLD
            else LongerSegmentSignatures(threshold)
        )


@dataclass(frozen=True)
class SegmentationScheme(ABC):
    """Strategy for segmenting texts that tolerates up to ``edit_rate`` edits per character.

    Methods with a ``length`` parameter accept and return SQL expressions.
    """

    edit_rate: float
    letters_per_spare: int

    def edits(self, length: str) -> str:
        """Return the maximum edit distance between a text of ``length`` and any match."""
        return f"int({self.edit_rate}D * {length} + {EPSILON}D)"

    def width(self, length: str) -> str:
        """Return the segment width, which is non-decreasing in ``length``."""
        return f"greatest(1, int({length} / ({self.edit_rate}D * {length} + 1)))"

    def wanted(self, length: str) -> str:
        """Return the target segment count, including extra segments."""
        return (
            f"({self.spoiled(length)} + 1 + int({length} / {self.letters_per_spare}))"
        )

    def count(self, length: str) -> str:
        """Return the target segment count, capped at the number that fit in the text."""
        return f"least({self.wanted(length)}, int({length} / {self.width(length)}))"

    def spoiled(self, length: str) -> str:
        """Return the maximum number of segments that edits can prevent from matching."""
        return self.edits(length)

    def most_cuts(self, num_texts: int, num_chars: int) -> float:
        """Return an upper bound on the row count of :meth:`cut` for the given input size."""
        return num_texts + num_chars * (self.edit_rate + 1 / self.letters_per_spare)

    @abstractmethod
    def cut(self, profiles: DataFrame) -> DataFrame:
        """Segment each text and return one row per key, with its ``signature``."""

    @staticmethod
    def _with_letters(profiles: DataFrame) -> DataFrame:
        # A fixed-width encoding makes the cost of a substring independent of its offset.
        return profiles.filter("text != ''").selectExpr(
            "*", "sketch.size AS size", "encode(text, 'UTF-32') AS letters"
        )


@dataclass(frozen=True)
class SingleSegmentScheme(SegmentationScheme):
    """Generates one signature per segment."""

    def cut(self, profiles: DataFrame) -> DataFrame:
        segments = self._with_letters(profiles).selectExpr(
            "*",
            f"{self.width('size')} AS width",
            f"explode(sequence(0, {self.count('size')} - 1)) AS number",
        )
        slot = f"least(number, {FIRST_SHARED_SLOT} + number % 2)"
        return self._signed(segments, profiles, slot, offset="int(number / 2) * width")

    def probe(
        self,
        profiles: DataFrame,
        min_length: str,
        max_length: str,
        num_segments: str,
        max_insertions: str = "size",
    ) -> DataFrame:
        """Generate probes for the first ``num_segments`` segments of any match in the length range.

        At most ``max_insertions`` characters of the probe text may be insertions relative to the
        matching text.
        """
        last_segment = f"{num_segments} - 1"
        widths = f"sequence({self.width(min_length)}, {self.width(max_length)})"
        max_index = f"int(if(slot < {FIRST_SHARED_SLOT}, slot, {last_segment}) / 2)"
        min_offset = "int(slot / 2) * (width - 1)"
        max_offset = f"least({max_index} * width + least({max_index}, {max_insertions}), size - width)"
        slots = f"sequence(0, least({last_segment}, {FIRST_SHARED_SLOT + 1}))"
        positions = (
            self._with_letters(profiles)
            .selectExpr("*", f"explode({widths}) AS width")
            .selectExpr("*", f"explode({slots}) AS slot")
            .filter(f"{min_offset} <= {max_offset}")
            .selectExpr("*", f"explode(sequence({min_offset}, {max_offset})) AS offset")
        )
        return self._signed(positions, profiles, "slot", "offset")

    @staticmethod
    def _signed(
        positions: DataFrame, profiles: DataFrame, slot: str, offset: str
    ) -> DataFrame:
        start = f"if({slot} % 2 = 0, {offset}, size - {offset} - width)"
        signature = f"xxhash64({slot}, substr(letters, 4 * {start} + 1, 4 * width))"
        return positions.select(*profiles.columns, expr(signature).alias("signature"))


@dataclass(frozen=True)
class SegmentPairScheme(SegmentationScheme):
    """Splits a text into chunks that tolerate one edit, using three keys that each omit a third.

    Counting from the nearer end, the first chunk ``i`` with at most ``2i + 1`` cumulative edits
    contains at most one edit. An edit in its middle third can widen or narrow the gap between the
    outer thirds by one character, which the ``stretch`` column accounts for.
    """

    def spoiled(self, length: str) -> str:
        return f"int({self.edits(length)} / 2)"

    def width(self, length: str) -> str:
        return f"greatest(1, int({length} / ({self.edit_rate / 2}D * {length} + 1)))"

    def most_cuts(self, num_texts: int, num_chars: int) -> float:
        return 3 * (
            num_texts + num_chars * (self.edit_rate / 2 + 1 / self.letters_per_spare)
        )

    def cut(self, profiles: DataFrame) -> DataFrame:
        return self.sign(self.keys(profiles), profiles.columns)

    def keys(self, profiles: DataFrame) -> DataFrame:
        """Return a row with ``slot`` and ``segment_pair`` per chunk and omitted third (``hole``)."""
        chunks = self._with_letters(profiles).selectExpr(
            "*",
            f"{self.width('size')} AS width",
            f"explode(sequence(0, {self.count('size')} - 1)) AS number",
        )
        offset = "(int(number / 2) * width + opening)"
        return self._with_segment_pair(
            self._with_holes(chunks, stretches=[0]).selectExpr(
                "*",
                f"least(number, {FIRST_SHARED_SLOT} + number % 2) AS slot",
                f"if(number % 2 = 0, {offset}, size - span - {offset}) AS start",
            )
        )

    def places(
        self, profiles: DataFrame, min_length: str, max_length: str
    ) -> DataFrame:
        """Enumerate every ``segment_pair`` that could be a key of a match in the length range."""
        widths = f"explode(sequence({self.width(min_length)}, {self.width(max_length)})) AS width"
        key_layouts = self._with_holes(
            self._with_letters(profiles).selectExpr("*", widths), [-1, 0, 1]
        )
        starts = "explode(sequence(0, size - span)) AS start"
        return self._with_segment_pair(
            key_layouts.filter("span <= size").selectExpr("*", starts)
        )

    def slots(self, num_chunks: str, max_insertions: str) -> str:
        """Return a bitmask of the slots whose key could have shifted to a row of :meth:`places`.

        The matching text has up to ``num_chunks`` chunks and is missing at most ``max_insertions``
        characters of the probe text.
        """
        # An edit within the chunk precedes the key only if the key omits the first third.
        leading_edit = "int(hole = 0)"
        first_shared_chunk = FIRST_SHARED_SLOT // 2
        even_slot_mask = sum(1 << slot for slot in range(0, SLOTS_PER_BAND, 2))

        def build_slot_mask(end: int, offset: str) -> str:
            first_chunk = (
                f"greatest(0, ceil(({offset} - {leading_edit}) / (width + 2)),"
                f" ceil(({offset} - {max_insertions}) / width))"
            )
            last_chunk = (
                f"least(floor(try_divide({offset} + {leading_edit}, greatest(width - 2, 0))),"
                f" shiftright({num_chunks} - {1 + end}, 1))"
            )
            low_bit, high_bit = (
                f"2 * int(least({chunk}, {first_shared_chunk}))"
                for chunk in (first_chunk, last_chunk)
            )
            mask = f"(shiftleft(2, {high_bit}) - shiftleft(1, {low_bit})) & {even_slot_mask}"
            return f"if({first_chunk} <= {last_chunk}, shiftleft({mask}, {end}), 0)"

        offsets = "start - opening", "size - span - start - opening"
        return f"({' | '.join(build_slot_mask(*args) for args in enumerate(offsets))})"

    @staticmethod
    def sign(keys: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Select ``columns`` and a ``signature`` hashed from ``slot`` and ``segment_pair``."""
        return keys.select(
            *columns, xxhash64("slot", "segment_pair").alias("signature")
        )

    @staticmethod
    def _with_holes(chunks: DataFrame, stretches: list[int]) -> DataFrame:
        """Return a row per key with its offset in the chunk (``opening``), ``span`` and ``gap``."""
        key_layouts = [(0, 0), *((1, gap_delta) for gap_delta in stretches), (2, 0)]
        third_width = "int((width + 1) / 3)"
        return chunks.selectExpr(
            "*", f"inline(array{tuple(key_layouts)}) AS (hole, stretch)"
        ).selectExpr(
            "*",
            f"if(hole = 0, {third_width}, 0) AS opening",
            f"if(hole = 1, width + stretch, width - {third_width}) AS span",
            f"if(hole = 1, width + stretch - 2 * {third_width}, 0) AS gap",
        )

    @staticmethod
    def _with_segment_pair(keys: DataFrame) -> DataFrame:
        segment_bytes = "2 * (span - gap)"
        starts = "4 * start + 1", f"4 * (start + gap) + {segment_bytes} + 1"
        segments = ", ".join(
            f"substr(letters, {start}, {segment_bytes})" for start in starts
        )
        return keys.selectExpr(
            "*", f"xxhash64(hole, width, {segments}) AS segment_pair"
        )


@dataclass(frozen=True)
class LeftSegmentSignatures(SignatureScheme):
    """Signature scheme for high thresholds that indexes the left side and probes from the right.

    Each left text is segmented using the edit limit of its longest possible match.
    """

    threshold: float

    @property
    def segments(self) -> SingleSegmentScheme:
        # Only long texts need extra segments, because any two of them share a segment by chance.
        return SingleSegmentScheme(
            (1 - self.threshold) / self.threshold, letters_per_spare=160
        )

    @property
    def letters(self) -> LetterCountSketch:
        return LetterCountSketch(depth=2)

    def sketch(self, profiles: DataFrame) -> DataFrame:
        return self.letters.sketch(profiles)

    def emit(self, profiles: DataFrame, side: str) -> DataFrame:
        if side == "left":
            return self.segments.cut(profiles)
        length_bounds = _partner_length_bounds(self.threshold)
        return self.segments.probe(
            profiles, *length_bounds, self.segments.wanted("size")
        )

    def plausible(self, left: str, right: str) -> Column:
        return self.letters.may_reach(left, right, self.threshold)

    def least_hits(self, left: str, right: str) -> Column:
        max_edits = max_allowed_edits(
            expr(f"greatest({left}.size, {right}.size)"), self.threshold
        )
        num_indexed = self.segments.count(f"{left}.size")
        num_probed = self.segments.wanted(f"{right}.size")
        return expr(f"least({num_indexed}, {num_probed})") - max_edits

    def most_signatures(self, side: str, num_texts: int, num_chars: int) -> float:
        if side == "left":
            return self.segments.most_cuts(num_texts, num_chars)
        # Each text probes at most two widths, with at most two probes per character for each.
        return 4 * num_chars if self.threshold >= HIGH_THRESHOLD else math.inf

    def holding(self) -> InMemoryJoinSpec:
        # A text has far fewer segments than probes, so a tile fits more indexed-side texts.
        return InMemoryJoinSpec(side="left", meeting_bytes=0.5, sketch_bytes=24)


@dataclass(frozen=True)
class LongerSegmentSignatures(SignatureScheme):
    """Signature scheme for low thresholds that matches on the segments of the longer text.

    Both sides emit segments and probes. This doubles the signatures, but each text needs fewer and
    therefore wider segments. Short segments still have poor selectivity, so length is part of the
    join key: the length range of a text's longer matches is divided into ``bands``, each probed
    separately. ``bands=0`` uses one band for all lengths. Keys are segment pairs if ``paired`` is
    set and single segments otherwise. If ``cut_side`` is set, only pairs whose longer text is on
    that side are found.
    """

    threshold: float
    bands: int = 4
    paired: bool = False
    cut_side: str | None = None

    @property
    def segments(self) -> SingleSegmentScheme | SegmentPairScheme:
        if self.paired:
            return SegmentPairScheme(1 - self.threshold, letters_per_spare=60)
        return SingleSegmentScheme(1 - self.threshold, letters_per_spare=30)

    @property
    def letters(self) -> LetterCountSketch:
        return LetterCountSketch(depth=3 if self.threshold >= 0.8 else 5)

    def sketch(self, profiles: DataFrame) -> DataFrame:
        return self.letters.sketch(profiles)

    def emit(self, profiles: DataFrame, side: str) -> DataFrame:
        def build_signatures(is_cut: bool) -> DataFrame:
            return _tag_signatures(
                self._cuts(profiles) if is_cut else self._probes(profiles), side, is_cut
            )

        return (
            build_signatures(side == self.cut_side)
            if self.cut_side
            else build_signatures(True).union(build_signatures(False))
        )

    def emit_against(
        self, profiles: DataFrame, side: str, partners: JoinPartners
    ) -> DataFrame:
        if not self.paired or self.cut_side in (None, side):
            return self.emit(profiles, side)
        return _tag_signatures(
            self._paired_probes(profiles, partners), side, is_cut=False
        )

    def for_texts(
        self, profiles: DataFrame, num_texts: int, on: Sequence[str]
    ) -> SignatureScheme:
        return replace(self, paired=True)

    def for_size(self, num_texts: int) -> SignatureScheme:
        bands = self.bands if num_texts >= MIN_BANDED_TEXTS else 0
        paired = (
            self.threshold >= SEGMENT_PAIR_THRESHOLD
            or num_texts >= MIN_SEGMENT_PAIR_TEXTS
        )
        return replace(self, bands=bands, paired=paired)

    def parts(self) -> list[SignatureScheme]:
        return [replace(self, cut_side=side) for side in SIDES]

    def holding(self) -> InMemoryJoinSpec | None:
        # Each key is stored twice: once with its sketch and once in the directory.
        return (
            InMemoryJoinSpec(signature_bytes=400, side=self.cut_side)
            if self.cut_side
            else None
        )

    def most_signatures(self, side: str, num_texts: int, num_chars: int) -> float:
        return (
            self.segments.most_cuts(num_texts, num_chars)
            if side == self.cut_side
            else math.inf
        )

    def plausible(self, left: str, right: str) -> Column:
        longer_is_indexed = expr(
            f"if({left}.size >= {right}.size, {left}.is_cut, {right}.is_cut)"
        )
        return longer_is_indexed & self.letters.may_reach(left, right, self.threshold)

    def least_hits(self, left: str, right: str) -> Column:
        max_length = f"greatest({left}.size, {right}.size)"
        return expr(
            f"{self.segments.count(max_length)} - {self.segments.spoiled(max_length)}"
        )

    def _band(self, length: str) -> str:
        return f"int(ln({length}) * {self.bands / -math.log(self.threshold)}D)"

    @property
    def _longest_partner(self) -> str:
        return f"int(sketch.size / {self.threshold}D + {EPSILON}D)"

    def _in_own_band(self, profiles: DataFrame) -> DataFrame:
        return profiles.selectExpr("*", f"{self._band('sketch.size')} AS band")

    def _partners_in_band(self) -> tuple[str, str, str]:
        """Return SQL for the min length, max length and max insertions of matches in a band."""
        min_length = "sketch.size"
        max_length = self._longest_partner
        if self.bands:
            log_step = -math.log(self.threshold) / self.bands
            min_length = f"greatest({min_length}, int(exp({log_step}D * band)))"
            max_length = (
                f"least({max_length}, int(ceil(exp({log_step}D * (band + 1)))))"
            )
        # The matching text is longer, so each insertion into it also requires a deletion.
        return (
            min_length,
            max_length,
            f"int((size - {self.threshold}D * {min_length}) / 2 + {EPSILON}D)",
        )

    def _cuts(self, profiles: DataFrame) -> DataFrame:
        return self.segments.cut(self._in_own_band(profiles))

    def _probes(self, profiles: DataFrame) -> DataFrame:
        if self.paired:
            return self._paired_probes(profiles)
        min_length, max_length, max_insertions = self._partners_in_band()
        num_segments = self.segments.wanted(max_length)
        first_band, last_band = map(self._band, ("sketch.size", self._longest_partner))
        banded = profiles.selectExpr(
            "*", f"explode(sequence({first_band}, {last_band})) AS band"
        )
        return self.segments.probe(
            banded, min_length, max_length, num_segments, max_insertions
        )

    def _paired_probes(
        self, profiles: DataFrame, partners: JoinPartners | None = None
    ) -> DataFrame:
        scheme = self.segments
        length_bounds = ("sketch.size", self._longest_partner)
        first_band, last_band = map(self._band, length_bounds)
        with_band_range = profiles.selectExpr(
            "*", f"{first_band} AS first_band", f"{last_band} AS last_band"
        )
        positions = scheme.places(with_band_range, *length_bounds)
        directory_mask = "-1"
        if partners is not None:
            positions = positions.withColumn("entry", _directory_entry_hash(partners))
            positions = positions.join(
                self._directory(partners), _directory_join_key(partners)
            )
            directory_mask = f"(shiftright(held[{_BAND_WORD_INDEX}], {_BAND_BIT_OFFSET}) & {2**SLOTS_PER_BAND - 1})"
        bounds = zip(
            ("shortest", "longest", "most_added"), self._partners_in_band(), strict=True
        )
        width_in_range = (
            f"width BETWEEN {scheme.width('shortest')} AND {scheme.width('longest')}"
        )
        slot_mask = scheme.slots("piece_count", "most_added")
        probes = (
            positions.selectExpr(
                "*", "explode(sequence(first_band, last_band)) AS band"
            )
            .filter(f"{directory_mask} != 0")
            .withColumns({name: expr(bound) for name, bound in bounds})
            .selectExpr(
                "*",
                f"if({width_in_range}, {scheme.wanted('longest')}, 0) AS piece_count",
            )
            .selectExpr("*", f"explode(array({directory_mask} & {slot_mask})) AS slots")
            .filter("slots != 0")
            .selectExpr("*", f"explode(sequence(0, {SLOTS_PER_BAND - 1})) AS slot")
            .filter("shiftright(slots, slot) & 1 = 1")
        )
        return scheme.sign(probes, [*profiles.columns, "band"])

    def _directory(self, partners: JoinPartners) -> DataFrame:
        """Build one ``entry`` per block and key, with a bitmap (``held``) of its slots per band."""
        slot_bit = f"shiftleft(1L, {_BAND_BIT_OFFSET} + slot)"
        bitmap_words = (
            f"bit_or(if({_BAND_WORD_INDEX} = {n}, {slot_bit}, 0))"
            for n in range(DIRECTORY_WORDS)
        )
        entries = (
            self.segments.keys(self._in_own_band(partners.profiles))
            .withColumn("entry", _directory_entry_hash(partners))
            .groupBy(_directory_join_key(partners))
            .agg(array(*map(expr, bitmap_words)).alias("held"))
        )
        if partners.tile:
            return entries.hint("shuffle_hash")
        if partners.have_few_signatures:
            return broadcast(entries)
        return broadcast_if_small(materialize(entries))


def _directory_entry_hash(partners: JoinPartners) -> Column:
    # A tile has few enough keys for a 32-bit hash. Collisions only cause extra probes.
    return (F.hash if partners.tile else xxhash64)(*partners.on, "segment_pair")


def _directory_join_key(partners: JoinPartners) -> list[str]:
    return [partners.tile, "entry"] if partners.tile else ["entry"]


def _tag_signatures(signatures: DataFrame, side: str, is_cut: bool) -> DataFrame:
    """Namespace signatures by length band and indexed side, and add ``is_cut`` to the sketch."""
    left_is_indexed = lit(is_cut == (side == "left"))
    return signatures.withColumns(
        {
            "signature": xxhash64(left_is_indexed, "band", "signature"),
            "sketch": col("sketch").withField("is_cut", lit(is_cut)),
        }
    )


def _partner_length_bounds(threshold: float) -> tuple[str, str]:
    """Return SQL for the minimum and maximum length of a match for a text of length ``size``."""
    return (
        f"ceil(size * {threshold}D - {EPSILON}D)",
        f"int(size / {threshold}D + {EPSILON}D)",
    )
