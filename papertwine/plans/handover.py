"""Lossless CSV export and import of full catalogs, for exchange with other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, assert_true, col, format_string, isnull

from papertwine.operators.sides import union_sides
from papertwine.plans.result import JobResult, finish_job
from papertwine.runtime import parallel_map
from papertwine.schema import PAPER_COLUMNS, SIDES
from papertwine.sources.headed_csv import COLUMN_TO_HEADER, scan_by_header
from papertwine.sources.paper_csv import write_csv
from papertwine.sources.store import Table


def export_catalogs(
    left: DataFrame, right: DataFrame, output: str, single_file: bool = False
) -> JobResult:
    """Write both catalogs in full to ``output/left`` and ``/right``, overwriting earlier exports.

    The files follow RFC 4180 and each has a header. Line breaks in values are preserved. Set
    ``single_file`` to get one file per side, at the cost of writing it in a single task.
    """

    def export_side(source: tuple[str, DataFrame]) -> Table:
        side, papers = source
        renamed = papers.select(
            *(col(column).alias(header) for column, header in COLUMN_TO_HEADER.items())
        )
        return write_csv(
            renamed.repartition(1) if single_file else renamed, f"{output}/{side}"
        )

    tables = parallel_map(export_side, zip(SIDES, (left, right), strict=True))
    exported = union_sides(*(side.select(*PAPER_COLUMNS) for side in (left, right)))
    return finish_job(
        "export_catalogs", exported, folders=[table.folders()[-1] for table in tables]
    )


def load_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Load all papers from an exported side, or from any CSV files with the paper columns.

    Files of any size are read in parallel. Empty values become null and all others are returned
    as written. No record is dropped: a missing column or a non-integer year fails the job.
    """
    export_folders = Table(spark, path).folders()
    records, invalid_files = scan_by_header(
        spark, export_folders[-1] if export_folders else path, prepared=False
    )
    if invalid_file := invalid_files.first():
        raise ValueError(
            f"{invalid_file.file} lacks the columns {invalid_file.missing}"
        )
    error_message = format_string(
        "%s has a bad year: %s", "file", array_join("fields", ",", "")
    )
    validated = records.filter(assert_true(isnull("problem"), error_message).isNull())
    return validated.select(*PAPER_COLUMNS)


def load_catalogs(spark: SparkSession, folder: str) -> JobResult:
    """Load and union both sides written by :func:`export_catalogs`."""
    sides = parallel_map(lambda side: load_catalog(spark, f"{folder}/{side}"), SIDES)
    return finish_job("load_catalogs", union_sides(*sides), folder=folder)
