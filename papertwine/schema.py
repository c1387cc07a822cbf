"""Explicit schemas for all inputs. The library does not use schema inference."""

SIDES = ("left", "right")

PAPER_FIELDS = ("title", "authors", "venue", "pub_year")
PAPER_COLUMNS = ("paper_id", *PAPER_FIELDS)
PAPER_KEY = ("side", "paper_id")
PAIR_KEY = ("left_id", "right_id")

PAPERS_SCHEMA = (
    "paper_id STRING, title STRING, authors STRING, venue STRING, pub_year INT"
)
FEED_SCHEMA = f"delivery_id BIGINT, side STRING, {PAPERS_SCHEMA}, changed_at TIMESTAMP, received_at TIMESTAMP"
LABELS_SCHEMA = "label_id BIGINT, left_id STRING, right_id STRING, is_match BOOLEAN"
LINES_SCHEMA = "side STRING, file_name STRING, line_no BIGINT, line_text STRING"
DUMP_FILES_SCHEMA = (
    "file_id BIGINT, side STRING, charset_name STRING, file_bytes BINARY"
)
