"""Corpus table schemas and row-level helpers shared by all operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    from_json,
    inline,
    lit,
    pmod,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from papertwine.runtime import broadcast_if_small, materialize_iteration

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def held_out() -> Column:
    """Return whether a document is in the third held out from training. False for a null ID."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def digest(text: Column) -> Column:
    """Return the SHA-256 digest of ``text``, treating null as an empty string."""
    return unhex(sha2(coalesce(text, lit("")), 256))


def row_key(doc_id: Column, text_digest: Column) -> Column:
    """Build a non-null key that is equal only for rows with the same ID and text."""
    return concat(text_digest, coalesce(doc_id.cast("string"), lit("")).cast("binary"))


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose :func:`row_key` is in the single column of ``keys``."""
    keys = broadcast_if_small(materialize_iteration(keys.toDF("key")))
    return docs.join(
        keys, row_key(docs["doc_id"], digest(docs["text"])) == keys["key"], "anti"
    )


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows by hashing ``key_cols``."""
    sample_hash = xxhash64(lit("sample"), *key_cols)
    # Prefilter so that each task doesn't send its own `max_rows` rows to the final merge.
    prefiltered = df.filter(pmod(sample_hash, lit(max(df.count(), 1))) < 2 * max_rows)
    return prefiltered.orderBy(sample_hash, *df.columns).limit(max_rows)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed parameter rows as a query plan literal, so executors need no Python worker."""
    struct = StructType.fromDDL(schema)
    records = json.dumps([dict(zip(struct.names, row, strict=True)) for row in rows])
    return spark.sql("SELECT 1").select(
        inline(from_json(lit(records), ArrayType(struct)))
    )
