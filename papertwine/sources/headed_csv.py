"""Read prepared papers from CSV files of any layout, resolving columns by each file's header."""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    isnotnull,
    isnull,
    lit,
    transform,
    try_element_at,
    when,
)

from papertwine.functions.text import parse_year
from papertwine.runtime import broadcast_if_small, materialize, with_column_no_inline
from papertwine.schema import PAPER_COLUMNS
from papertwine.sources.csv_records import read_headed_records, split_fields, unquote
from papertwine.sources.paper_csv import HEADER

# Maps each paper column to its CSV header name. Other CSV columns are ignored.
COLUMN_TO_HEADER = dict(zip(PAPER_COLUMNS, HEADER[1:], strict=True))


class CsvScanResult(NamedTuple):
    """The ``records`` of usable files, and the ``unusable_files`` with their ``missing`` columns."""

    records: DataFrame
    unusable_files: DataFrame


def scan_by_header(
    spark: SparkSession, path: str, prepared: bool = True
) -> CsvScanResult:
    """Parse the RFC 4180 files at ``path`` into papers, flagging invalid records in ``problem``.

    Each record includes its source ``file``, and ``key=value`` directories become partition columns.
    Invalid records retain their raw ``fields``. Values are preserved verbatim, including line breaks,
    and empty values become null. Files of any size and column count are read in parallel.

    If ``prepared`` is set, each paper needs an ID and a digits-only year. Otherwise, a record is
    invalid only if its year is present but not an integer.
    """
    first_records, records = (
        df.select(
            *df.drop("path", "record").columns, col("path").alias("file"), "record"
        )
        for df in read_headed_records(spark, path)
    )
    file_cols = records.columns[:-1]
    fields = split_fields(col("record"))
    headers = materialize(
        first_records.select(
            *file_cols, transform(fields, unquote).alias("names")
        ).withColumn(
            "missing", array_except(lit(list(COLUMN_TO_HEADER.values())), "names")
        )
    )
    positions = array(
        *(
            array_position("names", name).cast("int")
            for name in COLUMN_TO_HEADER.values()
        )
    )
    usable_files = headers.filter("size(missing) = 0").select(
        "file", positions.alias("places")
    )

    def get_field(index: int) -> Column:
        return unquote(try_element_at("fields", col("places")[index]))

    raw_year = col("pub_year")
    parsed_year = parse_year(raw_year) if prepared else raw_year.try_cast("int")
    error_reason = when(isnull("paper_id") & lit(prepared), "empty_id").when(
        parsed_year.isNull() & (raw_year.isNotNull() | lit(prepared)), "bad_year"
    )
    is_header = reduce(
        and_,
        (col(column).eqNullSafe(name) for column, name in COLUMN_TO_HEADER.items()),
    )
    fields_if_invalid = when(isnotnull("problem"), transform("fields", unquote)).alias(
        "fields"
    )
    papers = (
        with_column_no_inline(records, "fields", fields)
        .join(broadcast_if_small(usable_files), "file")
        .withColumns(
            {column: get_field(index) for index, column in enumerate(COLUMN_TO_HEADER)}
        )
        .filter(~is_header)
        .withColumns({"pub_year": parsed_year, "problem": error_reason})
        .select(*file_cols, *PAPER_COLUMNS, "problem", fields_if_invalid)
    )
    return CsvScanResult(
        papers, headers.filter("size(missing) > 0").select(*file_cols, "missing")
    )
