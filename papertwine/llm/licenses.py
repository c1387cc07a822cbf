"""Scan every paragraph of a corpus for licence notices using only DataFrame functions.

Each paragraph's n-grams are joined to the classifier's weight table, whose size depends only on the
templates, and the weights are summed into log odds. When a family's calibrated probability against
the unknown class meets the threshold, its templates are aligned with the paragraph. The prediction
is confirmed only if a template's words appear in order, close together and without negation.
Hard wrapping can split a notice across lines, so multi-line spans are also scored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    array_position,
    array_union,
    arrays_overlap,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    exists,
    exp,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from papertwine.llm.corpus import bounded_sample, create_literal_df
from papertwine.llm.license_model import LicenseModel, tokenize_template, train
from papertwine.llm.license_templates import (
    NEGATIONS,
    PROPRIETARY,
    UNKNOWN,
    Template,
    build_default_templates,
)
from papertwine.runtime import with_column_no_inline

LINE_BREAK = "\n"
BLANK_LINE = r"\n\s*\n"

# Maximum distance, in words, between a template n-gram and its expected position.
SLACK_WORDS = 2

_SPAN_COLUMNS = ["doc_id", "paragraph_no", "n_paragraphs", "wording"]
_TEMPLATES_SCHEMA = (
    "family STRING, templates ARRAY<STRUCT<text: STRING, words: ARRAY<STRING>,"
    " pairs: ARRAY<STRING>, grams: ARRAY<STRUCT<feature: INT, gram: STRING, place: INT,"
    " size: INT, share: DOUBLE>>>>"
)


def fit_license_model(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    max_background: int = 1500,
    max_chars: int = 2000,
) -> LicenseModel:
    """Train a licence model on ``templates``, defaulting to the built-in set.

    The unknown class is trained on one paragraph from each of up to ``max_background`` documents.
    Paragraphs that exceed ``max_chars`` or resemble a template are skipped. ``docs`` may be empty.
    """
    sample_df = bounded_sample(docs.select("doc_id", "text"), max_background, "doc_id")
    paragraphs = split("text", LINE_BREAK)
    paragraph = get(paragraphs, pmod(F.hash("text"), F.size(paragraphs)))
    examples = (
        sample_df.filter(length(paragraph) <= max_chars)
        .select(_words(paragraph))
        .collect()
    )
    return train(
        templates or build_default_templates(), sorted(words for (words,) in examples)
    )


def find_notices(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
    paragraph_break: str = LINE_BREAK,
) -> DataFrame:
    """Find the paragraphs that the classifier assigns to a licence family.

    Each row has ``doc_id``, ``paragraph_no`` (zero-based), ``family``, its ``probability`` against
    unknown, and a ``confirmed`` flag. Confirmed rows also have the closest ``template``, its
    ``similarity`` (the weighted fraction of its n-grams found) and the ``matched`` n-gram count. A
    paragraph can confirm several families, but only the best match at each position is kept. If
    none is confirmed, the most probable family is returned. Null and empty texts produce no rows,
    duplicate rows count once, and other columns are ignored. Each task holds the tokens of one
    document at a time.

    When splitting on line breaks, consecutive lines are also scored as one span if they lie between
    two lines with no tokens, or if the breaks fall inside a template's wording. These spans are
    returned only if confirmed, with the number of their first line and ``n_paragraphs`` above 1.
    """
    if min_probability < 0.5:
        raise ValueError("min_probability must be at least 0.5")
    spark = docs.sparkSession
    rows = (
        (feature_id, *entry) for feature_id, entry in enumerate(model.weights.items())
    )
    weights_df = create_literal_df(
        spark, rows, "feature INT, gram STRING, odds ARRAY<DOUBLE>"
    )
    words = col("words")
    next_words = F.slice(words, 2, F.size(words))
    bigrams = zip_with(
        words, next_words, lambda first, second: concat_ws(" ", first, second)
    )
    vocab_grams = F.filter(
        concat(words, bigrams), lambda gram: gram.isin(list(model.weights))
    )
    required_grams = sorted(_select_required_ngrams(model, min_similarity))
    # Keep tokens only for the few spans that could be confirmed, on their first n-gram's row.
    candidate_words = array(
        when(exists("grams", lambda gram: gram.isin(required_grams)), words)
    )
    # Duplicate rows share a group, so divide the sums by the number of copies.
    n_copies = count("*") / F.size(collect_set("feature"))
    log_odds = [
        F.sum(col("odds")[k]) / n_copies + bias for k, bias in enumerate(model.biases)
    ]
    scored_df = (
        _extract_spans(docs, model, paragraph_break)
        .filter(exists(words, lambda word: word.isin(model.cues)))
        .withColumns({"wording": xxhash64(words), "grams": array_distinct(vocab_grams)})
        .select(
            *_SPAN_COLUMNS,
            inline_outer(arrays_zip("grams", candidate_words)).alias("gram", "words"),
        )
        .join(broadcast(weights_df), "gram")
        .groupBy(_SPAN_COLUMNS)
        .agg(
            array(*log_odds).alias("odds"),
            collect_set("feature").alias("features"),
            any_value("words", True).alias("words"),
        )
    )
    predictions_df = (
        scored_df.filter(array_max("odds") >= 0)
        .select(
            "*", inline(arrays_zip(lit(model.families), "odds")).alias("family", "own")
        )
        .withColumn("probability", F.round(1 / (1 + exp(-col("own"))), 9))
        .filter(col("probability") >= min_probability)
        .join(
            broadcast(
                create_literal_df(spark, _template_rows(model), _TEMPLATES_SCHEMA)
            ),
            "family",
        )
    )
    matches_df = predictions_df.select(
        *_SPAN_COLUMNS,
        "family",
        "own",
        "probability",
        inline_outer(_align_templates(min_similarity)),
    )
    match_rank = struct("similarity", "matched", "own", "family", "template")
    span_window = Window.partitionBy(_SPAN_COLUMNS)
    overlap_window = span_window.orderBy("end").rangeBetween(
        -2 * SLACK_WORDS, 2 * SLACK_WORDS
    )
    return (
        matches_df.withColumns(
            {
                "rival": F.max(match_rank).over(overlap_window),
                "best": F.max(match_rank).over(span_window),
            }
        )
        .withColumn("confirmed", isnotnull("similarity"))
        .filter(
            when(col("confirmed"), col("rival")).otherwise(col("best")) == match_rank
        )
        .filter("n_paragraphs = 1 OR confirmed")
        .groupBy(*_SPAN_COLUMNS, "family", "probability", "confirmed")
        .agg(F.max(match_rank).alias("fit"))
        .select(
            *_SPAN_COLUMNS[:-1],
            "family",
            "probability",
            "fit.template",
            "fit.similarity",
            "fit.matched",
            "confirmed",
        )
    )


def licenses_by_document(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """Aggregate :func:`find_notices` output to one row per ``doc_id`` in ``docs``, including null.

    ``license``, ``probability`` and ``similarity`` come from the longest confirmed notice. If there
    is none, ``license`` is ``unknown`` and the scores are null. Notices that grant rights take
    precedence over proprietary ones; ties are broken by higher similarity, then earlier position.
    ``families`` lists all confirmed families, and ``n_unconfirmed`` counts predictions with no
    matching template. Empty input produces an empty result.
    """
    confirmed = col("confirmed")
    sort_keys = (
        col("family") != PROPRIETARY,
        "matched",
        "similarity",
        -col("paragraph_no"),
    )
    rank = struct(*sort_keys, "probability", "family")
    return (
        docs.select("doc_id")
        .unionByName(notices.drop("template"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max(when(confirmed, rank)).alias("best"),
            sort_array(collect_set(when(confirmed, col("family")))).alias("families"),
            count_if(~confirmed).alias("n_unconfirmed"),
        )
        .select(
            "doc_id",
            coalesce("best.family", lit(UNKNOWN)).alias("license"),
            "best.probability",
            "best.similarity",
            "families",
            "n_unconfirmed",
        )
    )


def _align_templates(min_similarity: float) -> Column:
    """Return all alignments of ``templates`` to ``words`` that meet ``min_similarity``."""
    words = col("words")

    def sum_weights(grams: Column) -> Column:
        return F.round(aggregate(grams["share"], lit(0.0), lambda acc, x: acc + x), 9)

    def slice_words(start: Column, end: Column) -> Column:
        start = greatest(start, lit(0))
        return F.slice(words, start + 1, greatest(end - start, lit(0)))

    def find_candidate_starts(template: Column) -> Column:
        def infer_start(word: Column, position: Column) -> Column:
            bigram = concat(word, lit(" "), get(words, position + 1))
            bigram_position = array_position(template["pairs"], bigram).cast("int")
            return when(bigram_position > 0, position + 1 - bigram_position)

        return array_distinct(
            F.filter(transform(words, infer_start), lambda n: n.isNotNull())
        )

    def score_alignment(template: Column, start: Column) -> Column:
        def is_aligned(gram: Column) -> Column:
            position = start + gram["place"]
            context = slice_words(
                position - SLACK_WORDS, position + gram["size"] + SLACK_WORDS
            )
            return concat_ws(" ", lit(""), context, lit("")).contains(gram["gram"])

        matched_grams = F.filter(template["grams"], is_aligned)
        size = F.size(template["words"])
        negation_scope = slice_words(start - SLACK_WORDS, start + shiftright(size, 1))
        is_negated = arrays_overlap(
            array_except(negation_scope, template["words"]), lit(NEGATIONS)
        )
        return struct(
            when(~is_negated, sum_weights(matched_grams)).alias("similarity"),
            F.size(matched_grams).alias("matched"),
            (start + size).alias("end"),
            template["text"].alias("template"),
        )

    def is_candidate(template: Column) -> Column:
        shared_grams = F.filter(
            template["grams"], lambda gram: array_contains("features", gram.feature)
        )
        return sum_weights(shared_grams) >= min_similarity

    alignments = transform(
        F.filter("templates", is_candidate),
        lambda template: transform(
            find_candidate_starts(template),
            lambda start: score_alignment(template, start),
        ),
    )
    return F.filter(
        flatten(alignments), lambda alignment: alignment["similarity"] >= min_similarity
    )


def _select_required_ngrams(model: LicenseModel, min_similarity: float) -> set[str]:
    """Select each template's longest n-grams so that any confirmed match contains at least one."""
    required_grams = set()
    for weights in model.templates.values():
        remaining = 1.0
        for gram in sorted(weights, key=len, reverse=True):
            if remaining > min_similarity - 1e-9:
                required_grams.add(gram)
            remaining -= weights[gram]
    return required_grams


def _extract_spans(
    docs: DataFrame, model: LicenseModel, paragraph_break: str
) -> DataFrame:
    """Return ``doc_id, paragraph_no, n_paragraphs, words`` for each span to score."""
    lines = col("lines")

    def build_span(start: Column, size: Column, words: Column) -> Column:
        return struct(
            start.alias("paragraph_no"),
            size.alias("n_paragraphs"),
            words.alias("words"),
        )

    def find_line_runs(is_continuation: Callable[[Column, Column], Column]) -> Column:
        boundaries = F.filter(
            sequence(lit(0), F.size(lines)),
            lambda n: ~is_continuation(get(lines, n - 1), get(lines, n)).eqNullSafe(
                True
            ),
        )
        runs = zip_with(
            boundaries,
            F.slice(boundaries, 2, F.size(lines)),
            lambda start, end: struct(
                start.alias("first"), (end - start).alias("size")
            ),
        )
        return F.filter(runs, lambda run: run["size"] > 1)

    def is_same_paragraph(line: Column, next_line: Column) -> Column:
        return (F.size(line) > 0) & (F.size(next_line) > 0)

    def splits_template_bigram(line: Column, next_line: Column) -> Column:
        bigrams = {
            gram
            for weights in model.templates.values()
            for gram in weights
            if " " in gram
        }
        boundary_bigram = concat(
            try_element_at(line, lit(-1)), lit(" "), get(next_line, 0)
        )
        return boundary_bigram.isin(sorted(bigrams))

    def merge_lines(run: Column) -> Column:
        start, size = run["first"], run["size"]
        return build_span(start, size, flatten(F.slice(lines, start + 1, size)))

    spans = transform(lines, lambda words, n: build_span(n, lit(1), words))
    if paragraph_break == LINE_BREAK:
        wrapped_runs = array_union(
            find_line_runs(is_same_paragraph), find_line_runs(splits_template_bigram)
        )
        spans = concat(spans, transform(wrapped_runs, merge_lines))
    tokenized_lines = transform(split("text", paragraph_break), _words)
    texts_df = docs.select("doc_id", "text").filter("text IS NOT NULL")
    return with_column_no_inline(texts_df, "lines", tokenized_lines).select(
        "doc_id", inline(spans)
    )


def _words(paragraph: Column) -> Column:
    return regexp_extract_all(lower(paragraph), lit(r"[\p{L}\p{N}]+"), 0)


def _template_rows(model: LicenseModel) -> list[tuple[str, list[dict]]]:
    feature_ids = {gram: feature_id for feature_id, gram in enumerate(model.weights)}
    by_family = {family: [] for family in model.families}
    for template, weights in model.templates.items():
        words = tokenize_template(template.text)
        bigrams = list(map(" ".join, pairwise(words)))
        grams = [
            {
                "feature": feature_ids[gram],
                "gram": f" {gram} ",
                "place": (bigrams if " " in gram else words).index(gram),
                "size": len(gram.split()),
                "share": weight,
            }
            for gram, weight in weights.items()
        ]
        row = {"text": template.text, "words": words, "pairs": bigrams, "grams": grams}
        by_family[template.family].append(row)
    return list(by_family.items())
