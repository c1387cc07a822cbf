"""Parse citation dumps in tagged text format, with one field per line.

Two dialects are supported:

``blank_line``
    Lines are trimmed and a blank line ends a record. The last year line is used, even if invalid.
``index_first``
    Lines are not trimmed and the ID line starts a record. The last valid year line is used.

In both dialects, a repeated tag takes its last value, missing text fields become empty strings,
unrecognized lines are ignored, and records without a year are dropped.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    substr,
    when,
)

from papertwine.functions.text import parse_year, strip
from papertwine.runtime import with_column_no_inline
from papertwine.sources.lines import file_columns, read_lines

# Line prefix that identifies each field.
TAGS = {
    "paper_id": "#index",
    "title": "#*",
    "authors": "#@",
    "venue": "#c",
    "pub_year": "#t",
}
CITATION_TAG = "#%"

BLANK_LINE = "blank_line"
INDEX_FIRST = "index_first"
DIALECTS = (BLANK_LINE, INDEX_FIRST)

_TAG_PATTERN = "|".join(map(re.escape, TAGS.values()))


def read_dumps(
    spark: SparkSession,
    path: str,
    dialect: str = BLANK_LINE,
    encoding: str = "UTF-8",
    citations: bool = False,
) -> DataFrame:
    """Read papers from the dump files at ``path``, each with its source ``file_name``."""
    return parse_dumps(read_lines(spark, path, encoding), dialect, citations).drop(
        "file_path"
    )


def parse_dumps(
    lines: DataFrame, dialect: str = BLANK_LINE, citations: bool = False
) -> DataFrame:
    """Parse a DataFrame of lines into papers, with the source file columns first.

    If ``citations`` is set, the result also includes ``cited_ids``.
    """
    if dialect not in DIALECTS:
        raise ValueError(f"unknown dialect {dialect!r}; known are {list(DIALECTS)}")
    # Abstracts and citations make up most of a dump, so drop unneeded lines before the shuffle.
    tag_pattern = f"{_TAG_PATTERN}|{CITATION_TAG}" if citations else _TAG_PATTERN
    if dialect == BLANK_LINE:
        line_pattern = rf"\A\p{{IsWhite_Space}}*+(?:{tag_pattern}|\z)"
    else:
        line_pattern = rf"\A(?:{tag_pattern})"
    records = assemble_records(lines.filter(col("line").rlike(line_pattern)), dialect)
    if dialect == INDEX_FIRST:
        records = records.filter("paper_id IS NOT NULL")
    papers = to_papers(records.select(*file_columns(lines), *TAGS, "cited_ids"))
    return papers if citations else papers.drop("cited_ids")


def to_papers(records: DataFrame) -> DataFrame:
    """Parse the year, drop records without a valid one, and fill null text with empty strings."""
    typed = with_column_no_inline(records, "pub_year", parse_year(strip("pub_year")))
    return typed.filter("pub_year IS NOT NULL").fillna(
        "", [f for f in TAGS if f != "pub_year"]
    )


def assemble_records(lines: DataFrame, dialect: str) -> DataFrame:
    """Group lines into one row per record.

    Returns the file columns, the raw fields and ``cited_ids, filled_lines, tag_lines, spans``.

    Each input split is divided into fragments at record boundaries. Only the first and last
    fragments can continue in an adjacent split, so only those are merged across the file's splits.
    This limits line-level work to one split at a time while keeping every record intact.
    """
    file_cols = file_columns(lines)
    fragments = _aggregate_record_fragments(lines, dialect).selectExpr(
        "*", "if(piece = 0 OR ends_split, NULL, split) AS home"
    )
    window = Window.partitionBy(*file_cols, "home").orderBy("split", "piece")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = fragments.withColumns(
        {
            "record": count_if(col("piece") > 0).over(running_window),
            "order": row_number().over(running_window),
        }
    )
    records = numbered.groupBy(*file_cols, "home", "record").agg(
        *(expr(f"max_by({f}, if({f} IS NULL, NULL, `order`)) AS {f}") for f in TAGS),
        flatten(collect_list("cited_ids")).alias("cited_ids"),
        F.sum("filled_lines").alias("filled_lines"),
        F.sum("tag_lines").alias("tag_lines"),
        collect_list(struct("split", "first", "last")).alias("spans"),
    )
    return records.drop("home", "record")


def _aggregate_record_fragments(lines: DataFrame, dialect: str) -> DataFrame:
    file_cols = file_columns(lines)
    line = col("line")
    has_field = {field: line.startswith(tag) for field, tag in TAGS.items()}
    if dialect == BLANK_LINE:
        lines = lines.withColumn("line", strip("line"))
        starts_record = line == ""
    else:
        starts_record = has_field["paper_id"]
        raw_year = strip(substr(line, lit(len(TAGS["pub_year"]) + 1)))
        has_field["pub_year"] &= parse_year(raw_year).isNotNull()
    window = Window.partitionBy(*file_cols, "split").orderBy("position")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = lines.withColumns(
        {
            "piece": count_if(starts_record).over(running_window),
            "next": lead("position").over(window),
        }
    )
    field_values = (
        substr(max_by(line, when(has_field[field], col("position"))), lit(len(tag) + 1))
        for field, tag in TAGS.items()
    )
    cited_id = when(
        line.startswith(CITATION_TAG), substr(line, lit(len(CITATION_TAG) + 1))
    )
    return numbered.groupBy(*file_cols, "split", "piece").agg(
        *(value.alias(field) for field, value in zip(TAGS, field_values, strict=True)),
        collect_list(cited_id).alias("cited_ids"),
        expr("bool_or(next IS NULL) AS ends_split"),
        expr("count_if(line != '') AS filled_lines"),
        count_if(line.rlike(rf"\A(?:{_TAG_PATTERN})")).alias("tag_lines"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
    )
