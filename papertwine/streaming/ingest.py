"""Streaming ingestion of dump files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from papertwine.operators.selection import DATABASE_VENUES, Selection, filter_papers
from papertwine.runtime import materialize
from papertwine.schema import DUMP_FILES_SCHEMA, PAPERS_SCHEMA
from papertwine.sources.encoded import decode_files, parse_files, get_undecodable_files
from papertwine.sources.store import Table
from papertwine.streaming.job import StreamJob


def stream_bundles(
    spark: SparkSession, folder: str, max_bundles: int = 1_000
) -> DataFrame:
    """Stream the Parquet bundles that land in ``folder``, with one row per dump file.

    Bundling helps with many small dumps, where file listing costs more than parsing. For
    unbundled files, see :func:`papertwine.sources.encoded.stream_landed_files`.
    """
    reader = spark.readStream.schema(DUMP_FILES_SCHEMA).option(
        "maxFilesPerTrigger", max_bundles
    )
    return reader.parquet(folder)


class DumpIngestionJob(StreamJob):
    """Appends each file's selected papers to ``papers`` exactly once.

    Files that cannot be decoded are written to ``quarantine``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, selection: Selection = DATABASE_VENUES
    ) -> None:
        super().__init__(spark, folder)
        self.selection = selection
        papers_schema = f"file_id BIGINT, side STRING, {PAPERS_SCHEMA}"
        quarantine_schema = f"{DUMP_FILES_SCHEMA}, problem STRING"
        self.papers = Table(spark, f"{folder}/papers", schema=papers_schema)
        self.quarantine = Table(spark, f"{folder}/quarantine", schema=quarantine_schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return decode_files(stream)

    def write(self, batch: DataFrame, label: str) -> None:
        decoded = materialize(batch)
        self.quarantine.append(get_undecodable_files(decoded), label)
        self.papers.append(filter_papers(parse_files(decoded), self.selection), label)

    def result(self) -> DataFrame:
        return self.papers.read()
