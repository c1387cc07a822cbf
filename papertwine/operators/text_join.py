"""The similarity join underlying all matching.

It operates on distinct texts, so a group of duplicates costs the same as one row:

1. *Profile*: deduplicate each side's texts per block and count their occurrences.
2. *Candidates*: equi-join on the metric's signatures, tiling hot ones, and filter by sketch.
3. *Verify*: score each remaining pair once, on the full texts.

When both sides are large, steps 2 and 3 run within :mod:`~papertwine.operators.tiles`, so that
neither signatures nor candidates are shuffled.

The result is a table of *links* between texts. :func:`expand_to_row_pairs` expands links to row
pairs; jobs that only count or cluster can skip that step. Throughout, ``on`` names the blocking
columns and ``by`` the columns that identify a text within a block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from papertwine.functions.numbers import uniform_hash
from papertwine.functions.text import digest
from papertwine.metrics.base import Metric, JoinPartners, SignatureScheme
from papertwine.operators.sides import (
    is_left,
    prefix_columns,
    side_column_name,
    union_sides,
)
from papertwine.operators.skew import (
    TILE_ROWS,
    count_rows_per_key,
    plan_tiles,
    tiled_join,
)
from papertwine.operators.tiles import (
    TILE,
    BucketLoad,
    SideLoad,
    Tiling,
    bucket_of,
    plan_tiling,
)
from papertwine.runtime import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    has_rows,
    materialize,
    spread,
    union_all,
    with_column_no_inline,
)
from papertwine.schema import SIDES

# Broadcast limit for a side's texts, in characters; with features, each takes about 20 bytes.
MAX_BROADCAST_LETTERS = 2_000_000
# Up to this many text pairs, no signature can cause a straggler task.
MAX_UNTILED_PAIRS = 250_000_000
# Signature frequencies are estimated by sampling one in this many texts.
LOAD_SAMPLING = 64
# Safety factor applied to the sampled candidate estimate when sizing tiles.
ESTIMATE_MARGIN = 8
# Approximate task memory for a text lookup: bytes per text, per character without features, and
# per character with features.
TEXT_BYTES = 150
LETTER_BYTES = 2
FEATURE_BYTES = 20
TEXT_PAIR_KEY = ("left_text_id", "right_text_id")


class TextProfile(NamedTuple):
    """One side's distinct texts, with ``text_id``, ``copies``, features and sketch."""

    texts: DataFrame
    count: int
    letters: int

    @property
    def is_small(self) -> bool:
        """Whether the texts are small enough to broadcast."""
        return (
            self.letters <= MAX_BROADCAST_LETTERS and self.count <= MAX_BROADCAST_ROWS
        )


def link_texts(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    metric: Metric,
    threshold: float,
) -> DataFrame:
    """Find the pairs of deduplicated ``text`` values that share a block and reach ``threshold``.

    Returns ``*on``, ``similarity``, and each side's ``text``, ``text_id`` and ``copies`` with a
    side prefix. The links are materialized, so they are cheap to read repeatedly.
    """
    return materialize(search_texts(left, right, on, metric, threshold))


def search_texts(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    metric: Metric,
    threshold: float,
    by: Sequence[str] = ("text",),
) -> DataFrame:
    """Return the links of :func:`link_texts` with all ``by`` columns, recomputed on each read."""
    signatures = metric.signatures(threshold)
    profiles = profile_texts(left, right, on, signatures, metric, by)
    if signatures is None:
        return score_groups(*profiles, on, metric, threshold, by)
    return search_profiles(*profiles, on, signatures, metric, threshold, by)


def get_signature_scheme(metric: Metric, threshold: float) -> SignatureScheme:
    """Return the metric's signature scheme, or raise ``ValueError`` if it has none."""
    signatures = metric.signatures(threshold)
    if signatures is None:
        raise ValueError("this job needs a metric that can search for similar texts")
    return signatures


def profile_texts(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    signatures: SignatureScheme | None,
    metric: Metric | None = None,
    by: Sequence[str] = ("text",),
) -> tuple[TextProfile, TextProfile]:
    """Profile both sides in one pass. Rows with a null in ``on`` or ``by`` are dropped."""
    left_df, right_df = (side.select(*on, *by).dropna() for side in (left, right))
    if left is right:
        rows = left_df.selectExpr("*", "explode(array(true, false)) AS is_left")
    else:
        rows = left_df.selectExpr("*", "true AS is_left").union(
            right_df.selectExpr("*", "false")
        )
    counts = expr("count_if(is_left) AS left_rows"), expr(
        "count_if(!is_left) AS right_rows"
    )
    texts = spread(rows.groupBy(*on, *by).agg(*counts), *on, *by)
    if metric is not None:
        texts = metric.with_features(texts)
    if signatures is not None:
        texts = signatures.sketch(texts)
    texts = texts.withColumn("text_id", monotonically_increasing_id())
    if _can_derive_features(metric):
        texts = metric.with_features(materialize(texts.drop("features")))
    else:
        texts = materialize(texts)
    sizes = texts.selectExpr(
        *(f"count_if({side}_rows > 0) AS {side}_count" for side in SIDES),
        *(
            f"sum(if({side}_rows > 0, length(`{by[0]}`), 0)) AS {side}_letters"
            for side in SIDES
        ),
    ).collect()[0]

    def build_profile(side: str) -> TextProfile:
        side_texts = texts.selectExpr(
            "* EXCEPT (left_rows, right_rows)", f"{side}_rows AS copies"
        )
        count = sizes[f"{side}_count"]
        char_count = sizes[f"{side}_letters"]
        return TextProfile(side_texts.filter("copies > 0"), count, char_count or 0)

    return build_profile("left"), build_profile("right")


def _can_derive_features(metric: Metric | None) -> bool:
    return metric is not None and metric.features_of(col("text")) is not None


def link_profiles(
    left: TextProfile,
    right: TextProfile,
    on: Sequence[str],
    signatures: SignatureScheme,
    metric: Metric,
    threshold: float,
    by: Sequence[str] = ("text",),
) -> DataFrame:
    """Like :func:`link_texts`, for sides that are already profiled."""
    return materialize(
        search_profiles(left, right, on, signatures, metric, threshold, by)
    )


def search_profiles(
    left: TextProfile,
    right: TextProfile,
    on: Sequence[str],
    signatures: SignatureScheme,
    metric: Metric,
    threshold: float,
    by: Sequence[str] = ("text",),
) -> DataFrame:
    """Like :func:`search_texts`, for sides that are already profiled."""
    if _can_derive_features(metric) and _candidates_are_rare(
        left, right, on, signatures
    ):
        # Features are much larger than their text, so recompute them for the candidates only.
        left, right = (
            profile._replace(texts=profile.texts.drop("features"))
            for profile in (left, right)
        )
    else:
        pairs = find_tiled_candidates(
            left, right, on, signatures, _compared_columns(left, by)
        )
        if pairs is not None:
            return filter_by_similarity(pairs.drop("hits"), metric, threshold)
    pairs = find_candidates(left, right, on, signatures).drop("hits")
    return verify(pairs, left, right, on, metric, threshold, by)


def verify(
    pairs: DataFrame,
    left: TextProfile,
    right: TextProfile,
    on: Sequence[str],
    metric: Metric,
    threshold: float,
    by: Sequence[str] = ("text",),
) -> DataFrame:
    """Return the links among candidate ``pairs`` of text ids. Scores are recomputed on each read."""
    if left.is_small != right.is_small:
        # A small side yields few candidates; broadcasting them avoids shuffling the large side.
        pairs = broadcast_if_small(materialize(pairs))
    pairs = attach_texts(pairs, left, right, on, _compared_columns(left, by))
    return filter_by_similarity(pairs, metric, threshold)


def score_groups(
    left: TextProfile,
    right: TextProfile,
    on: Sequence[str],
    metric: Metric,
    threshold: float,
    by: Sequence[str] = ("text",),
) -> DataFrame:
    """Find links by scoring all pairs in each block, for blocks that signatures cannot subdivide.

    Texts are distributed to their block's tiles, where each pair is joined once and scored in place.
    No pair is shuffled or stored, and an aggregation over the links starts in the same stage.
    """
    columns = _compared_columns(left, by)
    sides = [
        profile.texts.select(*on, "text_id", "copies", *columns)
        for profile in (left, right)
    ]
    key_counts = count_rows_per_key(
        union_sides(*sides), on, count_if(is_left()), count_if(~is_left())
    )
    left_df, right_df = (
        prefix_columns(texts, side, on)
        for side, texts in zip(SIDES, sides, strict=True)
    )
    pairs = tiled_join(left_df, right_df, on, plan_tiles(key_counts), rows_repeat=False)
    return filter_by_similarity(pairs, metric, threshold)


def _compared_columns(profile: TextProfile, by: Sequence[str]) -> list[str]:
    return [name for name in profile.texts.columns if name in (*by, "features")]


def filter_by_similarity(
    pairs: DataFrame, metric: Metric, threshold: float
) -> DataFrame:
    """Keep the ``pairs`` that reach ``threshold``, replacing their features with ``similarity``."""
    if "left_features" not in pairs.columns and _can_derive_features(metric):
        for side in SIDES:
            pairs = pairs.withColumn(
                f"{side}_features", metric.features_of(col(f"{side}_text"))
            )
    input_column = "features" if "left_features" in pairs.columns else "text"
    left, right = (col(f"{side}_{input_column}") for side in SIDES)
    scored = with_column_no_inline(
        pairs, "similarity", metric.score_at_least(left, right, threshold)
    )
    return scored.filter("similarity IS NOT NULL").drop(
        "left_features", "right_features"
    )


def find_candidates(
    left: TextProfile,
    right: TextProfile,
    on: Sequence[str],
    signatures: SignatureScheme,
) -> DataFrame:
    """Return candidate pairs as ``left_text_id, right_text_id, hits`` (shared signature count)."""
    if (pairs := find_tiled_candidates(left, right, on, signatures, [])) is not None:
        return pairs.select(*TEXT_PAIR_KEY, "hits")
    hits = union_all(
        _filter_plausible_hits(
            join_signatures(left, right, on, part), part, TEXT_PAIR_KEY
        )
        for part in _get_signature_parts(left, right, on, signatures)
    )
    return _filter_by_min_hits(spread(hits, *TEXT_PAIR_KEY))


def find_tiled_candidates(
    left: TextProfile,
    right: TextProfile,
    on: Sequence[str],
    signatures: SignatureScheme,
    columns: Sequence[str],
) -> DataFrame | None:
    """Like :func:`find_candidates` followed by :func:`attach_texts`, but shuffles only the texts.

    Returns ``None`` when tiling is not worthwhile: if a side is small, or if blocks are so large
    and signatures so selective that shuffling signatures is cheaper than replicating texts to tiles.
    """
    if left.count * right.count <= MAX_UNTILED_PAIRS:
        return None
    profiles = {"left": left, "right": right}
    candidate_dfs = []
    for part in _get_signature_parts(left, right, on, signatures):
        build_spec = part.holding()
        if build_spec is None or any(
            _is_broadcastable(part, profiles[side], side) for side in SIDES
        ):
            return None
        build_side, loads = _estimate_bucket_loads(profiles, on, part, columns)
        if build_spec.sketch_bytes and any(
            load.meetings > build_spec.meetings for load in loads
        ):
            loads = _with_pass_rates(loads, _estimate_candidates(left, right, on, part))
        tiling = plan_tiling(left.texts.sparkSession, loads, build_spec)
        if tiling is None:
            return None
        join_fn = _join_in_arrow if build_spec.join else _join_in_spark
        candidate_dfs.append(join_fn(profiles, on, part, columns, tiling, build_side))
    return union_all(candidate_dfs)


def _sample_texts(profile: TextProfile, side: str) -> DataFrame:
    # A text present on both sides has the same id, so each side is sampled with its own seed.
    return profile.texts.filter(
        uniform_hash(SIDES.index(side), "text_id") < 1 / LOAD_SAMPLING
    )


def _estimate_candidates(
    left: TextProfile,
    right: TextProfile,
    on: Sequence[str],
    signatures: SignatureScheme,
) -> dict[int, int]:
    """Estimate how many pairs per bucket share a signature and pass the sketch filter."""
    join_key = [*on, "signature"]

    def sample_signatures(profile: TextProfile, side: str) -> DataFrame:
        signature_df = signatures.emit(_sample_texts(profile, side), side)
        return prefix_columns(
            signature_df.select(*join_key, "text_id", "sketch"), side, join_key
        )

    joined = (
        sample_signatures(left, "left")
        .hint("merge")
        .join(sample_signatures(right, "right"), join_key)
    )
    pairs = joined.filter(signatures.plausible("left_sketch", "right_sketch"))
    pairs = pairs.select(bucket_of(on).alias("bucket"), *TEXT_PAIR_KEY).distinct()
    return dict(pairs.groupBy("bucket").agg(F.count("*") * LOAD_SAMPLING**2).collect())


def _candidates_are_rare(
    left: TextProfile,
    right: TextProfile,
    on: Sequence[str],
    signatures: SignatureScheme,
) -> bool:
    """Return whether both sides are large and a wide sketch leaves fewer candidates than texts."""
    build_spec = signatures.holding()
    if (
        left.is_small
        or right.is_small
        or build_spec is None
        or not build_spec.sketch_bytes
    ):
        return False
    candidates = _estimate_candidates(left, right, on, signatures)
    return sum(candidates.values()) < left.count + right.count


def _with_pass_rates(
    loads: Sequence[BucketLoad], candidates: dict[int, int]
) -> list[BucketLoad]:
    def estimate_pass_rate(load: BucketLoad) -> float:
        return min(
            1.0,
            candidates.get(load.bucket, 0) * ESTIMATE_MARGIN / max(load.meetings, 1),
        )

    return [load._replace(passing=estimate_pass_rate(load)) for load in loads]


def _estimate_bucket_loads(
    profiles: dict[str, TextProfile],
    on: Sequence[str],
    signatures: SignatureScheme,
    columns: Sequence[str],
) -> tuple[str, list[BucketLoad]]:
    """Return the build side and per-bucket loads. Text counts are exact, signature counts sampled."""
    bucket = bucket_of(on).alias("bucket")
    char_count = length("text") if "text" in columns else lit(0)
    memory = TEXT_BYTES + char_count * lit(
        FEATURE_BYTES if "features" in columns else LETTER_BYTES
    )

    def sample_signatures(side: str) -> DataFrame:
        sample = _sample_texts(profiles[side], side)
        return signatures.emit(sample, side).select(
            bucket, F.hash(*on, "signature").alias("key")
        )

    def get_bucket_sizes(side: str) -> DataFrame:
        aggregates = F.count("*").alias(f"{side}_texts"), F.sum(memory).alias(
            f"{side}_memory"
        )
        return profiles[side].texts.groupBy(bucket).agg(*aggregates)

    rows = (
        union_sides(*map(sample_signatures, SIDES))
        .groupBy("bucket", "key")
        .agg(
            *(
                expr(f"count_if(side = '{side}') * {LOAD_SAMPLING} AS {side}s")
                for side in SIDES
            )
        )
        .groupBy("bucket")
        .agg(
            *(F.sum(f"{side}s").alias(f"{side}_signatures") for side in SIDES),
            expr("sum(lefts * rights) AS meetings"),
        )
        .join(
            get_bucket_sizes("left").join(get_bucket_sizes("right"), "bucket"),
            "bucket",
            "right",
        )
        .fillna(0)
        .collect()
    )
    smaller_side = min(
        SIDES, key=lambda side: sum(row[f"{side}_signatures"] for row in rows)
    )
    build_side = signatures.holding().side or smaller_side

    def get_side_load(row: Row, side: str) -> SideLoad:
        return SideLoad(
            *(row[f"{side}_{name}"] for name in ("texts", "signatures", "memory"))
        )

    return build_side, [
        BucketLoad(
            row.bucket,
            get_side_load(row, build_side),
            get_side_load(row, _opposite_side(build_side)),
            row.meetings,
        )
        for row in rows
    ]


def _join_in_spark(
    profiles: dict[str, TextProfile],
    on: Sequence[str],
    signatures: SignatureScheme,
    columns: Sequence[str],
    tiling: Tiling,
    held: str,
) -> DataFrame:
    partition_by_tile = tiling.gather_whole if columns else tiling.gather
    tiled_texts = {
        side: partition_by_tile(tiling.deal(profile.texts, on, side == held))
        for side, profile in profiles.items()
    }

    def emit_signatures(side: str) -> DataFrame:
        partners = JoinPartners(
            tiled_texts[_opposite_side(side)], on, have_few_signatures=False, tile=TILE
        )
        # The tile id and a 32-bit hash form a join key that fits in one machine word.
        return signatures.emit_against(tiled_texts[side], side, partners).select(
            TILE,
            F.hash(*on, "signature").alias("signature"),
            col("text_id").alias(f"{side}_text_id"),
            col("sketch").alias(f"{side}_sketch"),
        )

    joined = emit_signatures(_opposite_side(held)).join(
        emit_signatures(held).hint("shuffle_hash"), [TILE, "signature"]
    )
    pairs = _filter_by_min_hits(
        _filter_plausible_hits(joined, signatures, [TILE, *TEXT_PAIR_KEY])
    )
    for side, block_columns in zip(SIDES, ([], on), strict=True):
        texts = tiled_texts[side].select(TILE, *on, "text_id", "copies", *columns)
        texts = prefix_columns(texts, side, [TILE, *on]).hint("shuffle_hash")
        pairs = pairs.join(texts, [TILE, f"{side}_text_id", *block_columns])
    return pairs.drop(TILE)


def _join_in_arrow(
    profiles: dict[str, TextProfile],
    on: Sequence[str],
    signatures: SignatureScheme,
    columns: Sequence[str],
    tiling: Tiling,
    held: str,
) -> DataFrame:
    join_fn = signatures.holding().join
    sides = (held, _opposite_side(held))
    side_columns = ["keys", "text_id", "copies", *columns]
    tiled_texts = union_sides(
        *(tiling.deal(profiles[side].texts, on, side == held) for side in SIDES)
    )
    rows = (
        tiling.gather(tiled_texts)
        .withColumn("keys", struct(TILE, *on))
        .withColumn("block", xxhash64("keys"))
        .select(*dict.fromkeys(["side", "block", "text", "sketch", *side_columns]))
    )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        tile = pa.Table.from_batches(batches)
        is_build_side = tile["side"].to_numpy() == held
        tables = [
            tile.filter(mask).combine_chunks()
            for mask in (is_build_side, ~is_build_side)
        ]
        for *indices, hits in join_fn(*tables):
            matched = (
                table.select(side_columns).take(idx)
                for table, idx in zip(tables, indices, strict=True)
            )
            arrays = [*(column for table in matched for column in table.columns), hits]
            yield from pa.table(arrays, output_columns).to_batches(10_000)

    fields = (
        field
        for side in sides
        for field in prefix_columns(rows.select(side_columns), side).schema
    )
    schema = StructType(list(fields)).add("hits", "long")
    output_columns = schema.names
    return (
        rows.mapInArrow(join_partition, schema)
        .filter("left_keys = right_keys")
        .select("left_keys.*", "*")
        .drop(TILE, "left_keys", "right_keys")
    )


def _opposite_side(side: str) -> str:
    return "right" if side == "left" else "left"


def _get_signature_parts(
    left: TextProfile,
    right: TextProfile,
    on: Sequence[str],
    signatures: SignatureScheme,
) -> list[SignatureScheme]:
    smaller = min(left, right, key=lambda profile: profile.count)
    return signatures.for_texts(smaller.texts, smaller.count, on).parts()


def _is_broadcastable(
    signatures: SignatureScheme, profile: TextProfile, side: str
) -> bool:
    return (
        signatures.most_signatures(side, profile.count, profile.letters)
        <= MAX_BROADCAST_ROWS
    )


def _filter_plausible_hits(
    joined: DataFrame, signatures: SignatureScheme, key: Sequence[str]
) -> DataFrame:
    """Keep the signature hits that pass the sketch filter, with the minimum count as ``needed``."""
    sketches = ["left_sketch", "right_sketch"]
    min_hits = signatures.least_hits(*sketches).alias("needed")
    return joined.filter(signatures.plausible(*sketches)).select(*key, min_hits)


def _filter_by_min_hits(hits: DataFrame) -> DataFrame:
    hit_counts = hits.groupBy(hits.columns).agg(F.count("*").alias("hits"))
    return hit_counts.filter("hits >= needed").drop("needed")


def join_signatures(
    left: TextProfile,
    right: TextProfile,
    on: Sequence[str],
    signatures: SignatureScheme,
) -> DataFrame:
    """Join on signature, returning both ids and sketches. The row count measures search cost."""

    def emit_signatures(
        profile: TextProfile, side: str, partners: JoinPartners
    ) -> DataFrame:
        return signatures.emit_against(profile.texts, side, partners).select(
            xxhash64(*on, "signature").alias("signature"),
            col("text_id").alias(f"{side}_text_id"),
            col("sketch").alias(f"{side}_sketch"),
        )

    broadcast_left = _is_broadcastable(signatures, left, "left")
    broadcast_right = _is_broadcastable(signatures, right, "right")
    left_df = emit_signatures(
        left, "left", JoinPartners(right.texts, on, broadcast_right)
    )
    right_df = emit_signatures(
        right, "right", JoinPartners(left.texts, on, broadcast_left)
    )
    if broadcast_left:
        return right_df.join(broadcast(left_df), "signature")
    if broadcast_right:
        return left_df.join(broadcast(right_df), "signature")
    grids = (
        _plan_hot_signature_tiles(left_df, right_df)
        if left.count * right.count > MAX_UNTILED_PAIRS
        else None
    )
    # Spark's size estimates ignore signature fan-out; the merge hint prevents it from choosing a
    # broadcast join based on those estimates.
    left_df = left_df.hint("merge")
    char_count = left.letters + right.letters
    return tiled_join(
        left_df, right_df, ["signature"], grids, rows_repeat=False, rows=char_count
    )


def _plan_hot_signature_tiles(
    left_df: DataFrame, right_df: DataFrame
) -> DataFrame | None:
    def sample_signatures(signature_df: DataFrame, side: str) -> DataFrame:
        is_sampled = uniform_hash(0, f"{side}_text_id") < 1 / LOAD_SAMPLING
        return signature_df.filter(is_sampled).select("signature")

    sample = union_sides(
        sample_signatures(left_df, "left"), sample_signatures(right_df, "right")
    )
    counts = (count_if(is_left()) * LOAD_SAMPLING, count_if(~is_left()) * LOAD_SAMPLING)
    # Each pair costs only a sketch comparison here, so the hot-key threshold is higher.
    counts = count_rows_per_key(sample, ["signature"], *counts)
    return plan_tiles(counts.filter(greatest("left", "right") > 8 * TILE_ROWS))


def attach_texts(
    pairs: DataFrame,
    left: TextProfile,
    right: TextProfile,
    on: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Look up ``columns`` for both text ids of each pair.

    Signatures contain only a hash of the blocking key, so it is compared by value here.
    """
    block_columns: list[str] = []
    larger_first = sorted(
        zip(SIDES, (left, right), strict=True), key=lambda item: item[1].is_small
    )
    for side, profile in larger_first:
        texts = prefix_columns(
            profile.texts.select(*on, "text_id", "copies", *columns), side, on
        )
        texts = texts.hint("broadcast" if profile.is_small else "merge")
        pairs = pairs.join(texts, [f"{side}_text_id", *block_columns])
        block_columns = list(on)
    return pairs


def expand_to_row_pairs(
    links: DataFrame,
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    by: Sequence[str] = ("text",),
) -> DataFrame:
    """Expand ``links`` to the pairs of rows that contain the linked texts.

    ``left`` and ``right`` must contain ``*on, *by``; any other columns are returned prefixed.
    Large groups of duplicates are tiled to distribute their pairs across tasks.
    """
    left_key, right_key = (
        [*on, *(side_column_name(side, name) for name in by)] for side in SIDES
    )
    grids = None
    if has_rows(links.filter(f"greatest(left_copies, right_copies) > {TILE_ROWS}")):
        grids = plan_tiles(
            count_rows_per_key(links, left_key, F.count("*"), F.max("left_copies")),
            count_rows_per_key(
                links, right_key, F.sum("left_copies"), F.max("right_copies")
            ),
        )
    unused_columns = [name for name in ("text_id", "copies") if name not in by]
    links = links.drop(
        *(side_column_name(side, name) for side in SIDES for name in unused_columns)
    )
    with_left = tiled_join(links, prefix_columns(left, "left", on), left_key, grids)
    return tiled_join(with_left, prefix_columns(right, "right", on), right_key, grids)


def expand_to_row_pairs_by_digest(
    links: DataFrame,
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    by: Sequence[str] = ("text",),
    repeats: bool = True,
) -> DataFrame:
    """Like :func:`expand_to_row_pairs`, but drops the ``by`` columns and shuffles only their digest.

    With ``repeats=False``, the input rows are deduplicated.
    """

    def with_digest(df: DataFrame, prefix: str = "") -> DataFrame:
        names = [f"{prefix}{name}" for name in by]
        return df.withColumn(f"{prefix}_digest", digest(*names)).drop(*names)

    sides = (
        with_digest(rows) if repeats else with_digest(rows).distinct()
        for rows in (left, right)
    )
    pairs = expand_to_row_pairs(
        with_digest(with_digest(links, "left_"), "right_"), *sides, on, ["_digest"]
    )
    return pairs.drop("left__digest", "right__digest")


def linked_texts(links: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return ``*on, side, text`` for each text that has a link."""
    endpoints = "stack(2, 'left', left_text, 'right', right_text) AS (side, text)"
    return links.select(*on, expr(endpoints)).distinct()
