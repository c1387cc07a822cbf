"""Set similarity metrics that use covering signatures for candidate generation.

A Jaccard threshold bounds the number of elements in which two sets can differ. When each set is
XOR-folded into a 64-bit word, the same bound applies to the Hamming distance between the words.
For any ``r`` differing bits, one of ``2 ** (r + 1) - 1`` parity masks clears them all while
retaining half of the word (Pagh, "Locality-sensitive hashing without false negatives", 2016), so
similar sets share a masked word. If the allowed difference ``d`` exceeds a single radius, the sets
are first split into parts. If the parts' radii, each plus one, sum to ``d + 1``, then at least one
part is within its radius (Qin et al., "GPH: similarity search in Hamming space", 2018).
"""

from __future__ import annotations

from abc import abstractmethod
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    expr,
    get,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from papertwine.functions.numbers import EPSILON, exact_floor, uniform_hash
from papertwine.functions.similarity import jaccard
from papertwine.functions.text import character_set, token_set
from papertwine.metrics.alphabet import (
    PARTITION_LEVELS,
    WORD_BITS,
    BitLayout,
    choose_layout,
)
from papertwine.metrics.base import InMemoryJoinSpec, Metric, SignatureScheme

MAX_RADIUS = 5
# Any bit labelling guarantees coverage. An odd stride spreads out consecutive characters.
STRIDED_LABELS = tuple(bit * 37 % WORD_BITS for bit in range(WORD_BITS))
# Below this threshold, character set masks are tuned on a sample of about LAYOUT_SAMPLE_SIZE sets.
LAYOUT_TUNING_THRESHOLD = 0.85
LAYOUT_SAMPLE_SIZE = 2000
# Latin letters in descending order of frequency in English.
LETTERS_BY_FREQUENCY = "etaoinshrdlcumwfgypbvkjxqz"


def covering_masks(
    labels: Sequence[int] = STRIDED_LABELS, radius: int = MAX_RADIUS
) -> list[int]:
    """Return parity masks as signed longs; the first ``2 ** (r + 1) - 1`` cover radius ``r``."""
    return [
        _to_signed_word([(label & mask_id).bit_count() % 2 for label in labels])
        for mask_id in range(1, 2 ** (radius + 1))
    ]


class SetMetric(Metric):
    """Base class for set-based text similarity metrics. Uses Jaccard similarity by default."""

    # Each increment doubles the number of signatures per part and allows larger parts.
    radius = 4
    # A sketch prunes unrelated sets as long as the allowed difference is under 20 elements per word.
    sketch_words = 4

    @abstractmethod
    def elements(self, text: Column) -> Column:
        """Return the distinct elements of ``text`` as an array."""

    def code(self, element: Column) -> Column:
        """Return an integer whose low six bits give the bit position of ``element`` in a word."""
        return F.hash(element)

    def lot(self, code: Column) -> Column:
        """Return an integer whose low bits select the part for an element with this :meth:`code`."""
        return F.hash(code)

    def least_jaccard(self, threshold: float) -> float:
        """Return the minimum Jaccard similarity of two sets that score at least ``threshold``."""
        return threshold

    def with_features(self, texts: DataFrame) -> DataFrame:
        return texts.withColumn("features", self.elements(col("text")))

    def features_of(self, text: Column) -> Column:
        return self.elements(text)

    def score(self, left: Column, right: Column) -> Column:
        return jaccard(left, right)

    def signatures(self, threshold: float) -> SignatureScheme:
        min_jaccard = self.least_jaccard(threshold)
        return CoveringSignatures(
            min_jaccard, self.radius, self.code, self.lot, self.sketch_words
        )


class CharJaccard(SetMetric):
    """Jaccard similarity of the code points in two texts."""

    # All texts share one small alphabet, so small parts would have poor selectivity.
    radius = MAX_RADIUS
    sketch_words = 1

    def elements(self, text: Column) -> Column:
        return character_set(text)

    def code(self, element: Column) -> Column:
        return element

    def lot(self, code: Column) -> Column:
        # A part containing only letters that occur in every text, or in none, would prune nothing.
        # Assign letters round-robin by frequency so each part gets both common and rare ones.
        letters = f"{LETTERS_BY_FREQUENCY} {LETTERS_BY_FREQUENCY.upper()}"
        part_keys = [
            letters.index(chr(n)) if chr(n) in letters else n for n in range(128)
        ]
        return coalesce(get(expr(f"array{tuple(part_keys)}"), code), F.hash(code))

    def signatures(self, threshold: float) -> SignatureScheme:
        scheme_cls = (
            LetterSignatures
            if threshold < LAYOUT_TUNING_THRESHOLD
            else CoveringSignatures
        )
        return scheme_cls(
            threshold, self.radius, self.code, self.lot, self.sketch_words
        )


class TokenJaccard(SetMetric):
    """Jaccard similarity of the whitespace-separated tokens in two texts."""

    sketch_words = 1

    def elements(self, text: Column) -> Column:
        return token_set(text)


@dataclass(frozen=True)
class CoveringSignatures(SignatureScheme):
    """Masked-word signatures; any two sets that meet the Jaccard ``threshold`` share one."""

    threshold: float
    radius: int
    code: Callable[[Column], Column]
    lot: Callable[[Column], Column]
    sketch_words: int = 1

    def sketch(self, features_df: DataFrame) -> DataFrame:
        return self._sketch_with_codes(features_df).drop("codes")

    def emit(self, sketches: DataFrame, side: str) -> DataFrame:
        words = self._with_parts(sketches).selectExpr(
            "*", "words[level_place][part] AS word"
        )
        return self._masked(words, covering_masks())

    def holding(self) -> InMemoryJoinSpec:
        extra_bytes = 8 * len(self._shares)
        return InMemoryJoinSpec(
            signature_bytes=120 + extra_bytes, sketch_bytes=extra_bytes
        )

    def plausible(self, left: str, right: str) -> Column:
        max_diff_ratio = (1 - self.threshold) / (1 + self.threshold)
        max_diff = exact_floor(expr(f"{left}.size + {right}.size") * max_diff_ratio)
        full_xor, *subset_xors = (
            f"{left}.{name} ^ {right}.{name}" for name in ("word", *self._shares)
        )
        # Recover the first subset's word by XORing the full word with those of the other subsets.
        hamming_sql = " + ".join(
            f"bit_count({word})"
            for word in (" ^ ".join([full_xor, *subset_xors]), *subset_xors)
        )
        return (
            expr(f"greatest({hamming_sql}, abs({left}.size - {right}.size))")
            <= max_diff
        )

    @property
    def _shares(self) -> dict[str, str]:
        """SQL for the extra sketch words by field name; each XOR-folds a subset of the codes."""
        subset_id_sql = f"pmod(shiftright(code, 6), {self.sketch_words})"
        subsets = {
            n: f"filter(codes, code -> {subset_id_sql} = {n})"
            for n in range(1, self.sketch_words)
        }
        return {
            f"share{n}": f"coalesce({_xor_fold_sql(codes)}, 0L)"
            for n, codes in subsets.items()
        }

    def _sketch_with_codes(self, features_df: DataFrame) -> DataFrame:
        encoded = features_df.withColumn(
            "codes", transform("features", lambda e: self.code(e))
        )
        extra_fields_sql = "".join(
            f", {word} {name}" for name, word in self._shares.items()
        )
        sketch_sql = f"struct(size(codes) size, {_xor_fold_sql('codes')} word{extra_fields_sql}) sketch"
        words = transform(expr(self._levels), lambda level: self._words_of_parts(level))
        return encoded.selectExpr("*", sketch_sql).withColumn("words", words)

    def _words_of_parts(self, level: Column) -> Column:
        """Return one word per part: enough to generate signatures, and far smaller than the set."""
        num_parts = call_function("shiftleft", lit(1), level)

        def toggle_bit(word: Column, code: Column) -> Column:
            return word.bitwiseXOR(call_function("shiftleft", expr("1L"), code))

        def xor_fold_part(part: Column) -> Column:
            part_codes = F.filter(
                "codes", lambda code: pmod(self.lot(code), num_parts) == part
            )
            return aggregate(part_codes, expr("0L"), toggle_bit)

        part_words = transform(sequence(lit(0), num_parts - 1), xor_fold_part)
        return when(level == 0, array("sketch.word")).otherwise(part_words)

    @property
    def _levels(self) -> str:
        # A pair is joined at the part count of its smaller set, so each set also includes the
        # levels of all smaller sets it could match.
        min_size_sql = f"ceil(sketch.size * {self.threshold}D - {EPSILON}D)"
        return f"sequence({self._level(min_size_sql)}, {self._level('sketch.size')})"

    def _with_parts(self, sketches: DataFrame) -> DataFrame:
        return (
            sketches.filter("sketch.size > 0")
            .selectExpr("*", f"posexplode({self._levels}) AS (level_place, level)")
            .selectExpr("*", "explode(sequence(0, shiftleft(1, level) - 1)) AS part")
        )

    def _masked(self, words: DataFrame, masks: Sequence[int]) -> DataFrame:
        part_diff_sql = f"shiftright({self._differences('sketch.size')} - part, level)"
        radius_sql = f"least({self.radius}, greatest({part_diff_sql}, 0))"
        masked = words.selectExpr(
            "*",
            f"explode(slice({_long_array_sql(masks)}, 1, shiftleft(2, {radius_sql}) - 1)) AS mask",
        )
        return masked.selectExpr(
            "*", "xxhash64(level, part, mask, word & mask) AS signature"
        )

    def _differences(self, size: str) -> str:
        """Return SQL for the maximum symmetric difference between a set of ``size`` and a match."""
        return f"int({size} * {(1 - self.threshold) / self.threshold}D + {EPSILON}D)"

    def _level(self, size: str) -> str:
        """Return SQL for how many times to halve a set of ``size`` so a part is within the radius."""
        quotient_sql = f"({self._differences(size)} DIV {self.radius + 1})"
        return f"if({quotient_sql} = 0, 0, length(bin({quotient_sql})))"


@dataclass(frozen=True)
class LetterSignatures(CoveringSignatures):
    """Covering signatures for character sets, with a bit ``layout`` tuned on an input sample."""

    layout: BitLayout | None = None

    def sketch(self, features_df: DataFrame) -> DataFrame:
        return self._sketch_with_codes(features_df)

    def for_texts(
        self, sketches: DataFrame, count: int, on: Sequence[str]
    ) -> SignatureScheme:
        sampled = sketches.filter(uniform_hash(0, "text") * count < LAYOUT_SAMPLE_SIZE)
        sampled = sampled.select(
            xxhash64(lit(0), *on), F.slice("codes", 1, 4 * WORD_BITS)
        )
        sampled = sampled.toDF("block", "codes")
        # Cap the row count, since a sampled text can appear in any number of blocks.
        rows = sampled.orderBy(F.hash("block", "codes")).take(2 * LAYOUT_SAMPLE_SIZE)
        if not rows:
            return self
        blocks, sample_codes = zip(*rows, strict=True)
        same_block_rate = (
            sum(n * (n - 1) for n in Counter(blocks).values()) / len(rows) ** 2
        )
        layout = choose_layout(sample_codes, self.threshold, same_block_rate * count)
        return replace(self, radius=layout.radius, layout=layout)

    def emit(self, sketches: DataFrame, side: str) -> DataFrame:
        if self.layout is None:
            return super().emit(sketches, side)
        radius, letters, part_keys, labels = self.layout
        # Letters missing from the layout are hashed onto the bits of the least selective ones.
        fallback_sql = f"{WORD_BITS} - pmod(hash(code), {WORD_BITS // 2})"
        bit_sql = f"int(coalesce(nullif(array_position({_long_array_sql(letters)}, code), 0), {fallback_sql})) - 1"
        # The mask for part p of level n is at index 2 ** n + p.
        part_masks = [0] + [
            _to_signed_word([part_key % (1 << level) == part for part_key in part_keys])
            for level in range(PARTITION_LEVELS)
            for part in range(1 << level)
        ]
        part_mask_sql = (
            f"get({_long_array_sql(part_masks)}, shiftleft(1, level) + part)"
        )
        part_codes_sql = (
            "filter(codes, code -> pmod(hash(code), shiftleft(1, level)) = part)"
        )
        folded = sketches.selectExpr(
            "*", f"{_xor_fold_sql(f'transform(codes, code -> {bit_sql})')} AS whole"
        )
        word_sql = f"coalesce(whole & {part_mask_sql}, {_xor_fold_sql(part_codes_sql)}) AS word"
        words = self._with_parts(folded).selectExpr("*", word_sql)
        return self._masked(words, covering_masks(labels, radius))


def _to_signed_word(bits: Sequence[int]) -> int:
    word = sum(is_set << bit for bit, is_set in enumerate(bits))
    return word - (word >> WORD_BITS - 1 << WORD_BITS)


def _long_array_sql(values: Sequence[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})"


def _xor_fold_sql(codes: str) -> str:
    return f"aggregate({codes}, 0L, (word, code) -> word ^ shiftleft(1L, code))"
