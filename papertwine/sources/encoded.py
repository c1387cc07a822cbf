"""Read small blank-line dumps as whole files, each with its own declared encoding.

A single invalid byte rejects the entire file, so each file is read as one binary value. For dumps
too large for that, use :func:`papertwine.sources.dumps.read_dumps`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    decode,
    explode,
    lit,
    regexp_extract,
    split,
    substring_index,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from papertwine.functions.text import strip
from papertwine.runtime import get_parallelism, with_column_no_inline
from papertwine.sources.dumps import TAGS, to_papers

CHARSETS = ("UTF-8", "ISO-8859-1", "UTF-16LE")

# Matches valid UTF-16LE at the byte level: non-surrogate code units or high/low surrogate pairs.
_VALID_UTF_16LE_PATTERN = r"(?s)\A(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z"
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_LANDING_PATH_PATTERN = r"/([^/]+)/([^/]+)/([^/]+?)(?:\.txt)?\z"


def read_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the files in a landing directory as ``file_id, side, charset_name, file_bytes``.

    Files are expected at ``<landing_dir>/<side>/<declared encoding>/<file_id>.txt``.
    """
    # Coalesce because Spark would otherwise create a task for every few dozen small files.
    return _load(spark.read, landing_dir).coalesce(get_parallelism(spark))


def stream_landed_files(
    spark: SparkSession, landing_dir: str, max_files: int = 100_000
) -> DataFrame:
    """Like :func:`read_landed_files`, but stream at most ``max_files`` files per micro-batch."""
    return _load(spark.readStream.option("maxFilesPerTrigger", max_files), landing_dir)


def decode_files(files: DataFrame) -> DataFrame:
    """Decode each file into ``text``, or record the failure reason in ``problem``.

    ``file_bytes`` is retained only for files that fail to decode.
    """
    content = col("file_bytes")
    charset = col("charset_name")
    latin1_text = decode(content, "ISO-8859-1")
    is_utf_16le = (charset == "UTF-16LE") & latin1_text.rlike(_VALID_UTF_16LE_PATTERN)
    text = (
        when(charset == "UTF-8", try_validate_utf8(content.cast("string")))
        .when(charset == "ISO-8859-1", latin1_text)
        .when(is_utf_16le, decode(content, "UTF-16LE"))
    )
    failed = col("text").isNull()
    error_reason = when(charset.isin(*CHARSETS), "invalid_bytes").otherwise(
        "unknown_charset"
    )
    return with_column_no_inline(files, "text", text).withColumns(
        {"problem": when(failed, error_reason), "file_bytes": when(failed, content)}
    )


def get_undecodable_files(decoded: DataFrame) -> DataFrame:
    """Return the files to quarantine after :func:`decode_files`, with their bytes and ``problem``."""
    return decoded.filter("problem IS NOT NULL").drop("text")


def parse_files(decoded: DataFrame) -> DataFrame:
    """Parse decoded files into one row per record, with ``file_id, side`` and the paper columns."""
    lines = transform(split("text", r"\r\n|\r|\n"), lambda line: strip(line))
    blocks = split(array_join(lines, "\n"), r"\n{2,}")
    records = decoded.select(
        "file_id", "side", explode(blocks).alias("block")
    ).withColumn("block", concat(lit("\n"), "block"))

    def last_tag_value(tag: str) -> Column:
        after_tag = substring_index("block", f"\n{tag}", -1)
        return when(
            col("block").contains(f"\n{tag}"), substring_index(after_tag, "\n", 1)
        )

    fields = (last_tag_value(tag).alias(field) for field, tag in TAGS.items())
    return to_papers(records.select("file_id", "side", *fields))


def _load(reader: DataFrameReader | DataStreamReader, landing_dir: str) -> DataFrame:
    files = reader.load(
        landing_dir, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    side, charset, file_stem = (
        regexp_extract("path", _LANDING_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    columns = file_stem.try_cast("bigint"), side, charset, "content"
    return files.select(*columns).toDF("file_id", "side", "charset_name", "file_bytes")
