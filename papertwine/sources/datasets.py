"""Readers for the Parquet tables in a data directory, each named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from papertwine import schema

TABLE_SCHEMAS = {
    "left_papers": schema.PAPERS_SCHEMA,
    "right_papers": schema.PAPERS_SCHEMA,
    "paper_feed": schema.FEED_SCHEMA,
    "pair_labels": schema.LABELS_SCHEMA,
    "dump_lines": schema.LINES_SCHEMA,
    "index_first_lines": schema.LINES_SCHEMA,
    "csv_lines": schema.LINES_SCHEMA,
    "dump_files": f"{schema.DUMP_FILES_SCHEMA}, received_at TIMESTAMP",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_catalogs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the left and right paper catalogs."""
    return read_table(spark, data_dir, "left_papers"), read_table(
        spark, data_dir, "right_papers"
    )
