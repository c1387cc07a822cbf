"""Validate blank-line dumps, reporting records that parsing would drop or silently alter."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    when,
)

from papertwine.functions.numbers import total
from papertwine.functions.text import parse_year, strip
from papertwine.runtime import materialize
from papertwine.sources.dumps import BLANK_LINE, TAGS, assemble_records
from papertwine.sources.lines import file_columns

# Bucket size used to turn the range join on line position into an equi-join.
LINES_PER_BUCKET = 32


class ValidationResult(NamedTuple):
    """``report`` has one row per file; ``dropped`` has one per raw line of each dropped record."""

    report: DataFrame
    dropped: DataFrame


def validate_dumps(lines: DataFrame) -> ValidationResult:
    """Validate each record (a run of non-blank lines). Positions in ``lines`` must be stable.

    The report counts all ``records``, broken down into ``no_year``, ``bad_year`` and ``accepted``.
    ``no_id``, ``repeated_tag`` and ``repeated_id`` count accepted records with data quality issues.
    """
    file_cols = file_columns(lines)
    status = (
        when(col("filled_lines") == 0, "blank")
        .when(col("pub_year").isNull(), "no_year")
        .when(parse_year(strip("pub_year")).isNull(), "bad_year")
        .otherwise("accepted")
    )
    has_duplicate_tag = col("tag_lines") > size(array_compact(array(*TAGS)))
    records = materialize(
        assemble_records(lines, BLANK_LINE).select(
            *file_cols,
            coalesce("paper_id", lit("")).alias("paper_id"),
            status.alias("verdict"),
            has_duplicate_tag.alias("repeats_tag"),
            "spans",
        )
    )
    return ValidationResult(
        _build_report(records, file_cols), _get_dropped_lines(records, lines, file_cols)
    )


def _build_report(records: DataFrame, file_cols: list[str]) -> DataFrame:
    status = col("verdict")
    has_id = col("paper_id") != ""
    is_accepted = status == "accepted"
    return (
        records.groupBy(*file_cols, "verdict", "paper_id")
        .agg(count("*").alias("uses"), count_if("repeats_tag").alias("repeats_tag"))
        .groupBy(*file_cols)
        .agg(
            total("uses", status != "blank").alias("records"),
            total("uses", status == "no_year").alias("no_year"),
            total("uses", status == "bad_year").alias("bad_year"),
            total("uses", is_accepted).alias("accepted"),
            total("uses", is_accepted & ~has_id).alias("no_id"),
            total("repeats_tag", is_accepted).alias("repeated_tag"),
            total(col("uses") - 1, is_accepted & has_id).alias("repeated_id"),
        )
    )


def _get_dropped_lines(
    records: DataFrame, lines: DataFrame, file_cols: list[str]
) -> DataFrame:
    buckets_expr = (
        f"sequence(first DIV {LINES_PER_BUCKET}, last DIV {LINES_PER_BUCKET})"
    )
    dropped_spans = (
        records.filter("verdict IN ('no_year', 'bad_year')")
        .selectExpr(
            *file_cols,
            "verdict reason",
            "array_min(spans).first AS record",
            "inline(spans)",
        )
        .selectExpr("*", f"explode({buckets_expr}) AS stretch")
    )
    return (
        lines.selectExpr("*", f"position DIV {LINES_PER_BUCKET} AS stretch")
        .join(dropped_spans, [*file_cols, "split", "stretch"])
        .filter("position BETWEEN first AND last")
        .filter(col("line").rlike(r"\P{IsWhite_Space}"))
        .select(*file_cols, "record", "reason", "position", "line")
    )
