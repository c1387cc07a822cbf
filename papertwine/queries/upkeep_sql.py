"""DuckDB SQL equivalents of the queries in :mod:`papertwine.queries.upkeep`."""

from papertwine.queries import sql_parts as sql


def trim_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from ``text``."""
    return f"regexp_replace({text}, '^[{sql.WHITE_SPACE}]+|[{sql.WHITE_SPACE}]+$', '', 'g')"


def parse_year(text: str) -> str:
    """Return SQL that parses ``text`` as a year: NULL unless it is ASCII digits that fit an int."""
    return f"if(regexp_full_match({text}, '[0-9]+'), try_cast({text} AS INT), NULL)"


def last_tag_value(tag: str) -> str:
    """Return a SQL aggregate for the value of the last ``line`` that starts with ``tag``."""
    return f"arg_max(substr(line, {len(tag) + 1}), line_no) FILTER (starts_with(line, '{tag}'))"


TEXT_FIELDS = f"""coalesce({last_tag_value("#index")}, '') AS paper_id,
    coalesce({last_tag_value("#*")}, '') AS title, coalesce({last_tag_value("#@")}, '') AS authors,
    coalesce({last_tag_value("#c")}, '') AS venue"""


def parse_blank_line_records(lines_table: str, file_cols: str) -> str:
    """Return SQL that parses each run of non-blank lines within a file into one record."""
    return f"""
    SELECT {file_cols}, record, {TEXT_FIELDS}, {last_tag_value("#t")} AS raw_year,
        {parse_year(trim_whitespace("raw_year"))} AS pub_year, count(tag) > count(DISTINCT tag) AS repeats_tag,
        list(substr(line, 3)) FILTER (starts_with(line, '#%')) AS cited_ids
    FROM (
        SELECT *, nullif(regexp_extract(line, '^#(index|[*@ct])'), '') AS tag,
            count(*) FILTER (line = '') OVER (PARTITION BY {file_cols} ORDER BY line_no) AS record
        FROM (SELECT *, {trim_whitespace("line_text")} AS line FROM {lines_table}))
    WHERE line != '' GROUP BY {file_cols}, record"""


DUMP_VALIDATION = f"""
    WITH parsed AS ({parse_blank_line_records("dump_lines", "side, file_name")})
    SELECT side, file_name, count(record) AS records, count(record) - count(raw_year) AS no_year,
        count(raw_year) - count(pub_year) AS bad_year, count(pub_year) AS accepted,
        count(pub_year) FILTER (paper_id = '') AS no_id,
        count(pub_year) FILTER (repeats_tag) AS repeated_tag,
        count(pub_year) FILTER (paper_id != '') - count(DISTINCT paper_id)
            FILTER (paper_id != '' AND pub_year IS NOT NULL) AS repeated_id
    FROM (SELECT DISTINCT side, file_name FROM dump_lines) LEFT JOIN parsed USING (side, file_name)
    GROUP BY side, file_name"""

SELECTED_PAPERS = sql.SELECTED

UPSERTED_CATALOGS = f"""
    SELECT * EXCLUDE (stored, delivered),
        CASE WHEN delivered AND stored THEN 'updated' WHEN delivered THEN 'inserted'
            ELSE 'kept' END AS outcome
    FROM ({sql.UPDATED_CATALOGS})
    LEFT JOIN (SELECT DISTINCT side, paper_id, true AS stored FROM ({sql.CATALOGS}))
        USING (side, paper_id)
    LEFT JOIN (SELECT DISTINCT side, paper_id, true AS delivered FROM paper_feed)
        USING (side, paper_id)"""

_MATCHED_PAIRS = sql.deduplicate_pairs(sql.levenshtein_matches())

MATCH_CHANGES = f"""
    SELECT left_id, right_id, was.similarity AS old_similarity, now.similarity AS new_similarity,
        CASE WHEN old_similarity IS NULL THEN 'added' WHEN new_similarity IS NULL THEN 'removed'
            WHEN old_similarity != new_similarity THEN 'rescored' ELSE 'kept' END AS outcome
    FROM (WITH {sql.build_side_ctes()} {_MATCHED_PAIRS}) was
    FULL JOIN (WITH {sql.build_side_ctes(sql.UPDATED_CATALOGS)} {_MATCHED_PAIRS}) now USING (left_id, right_id)"""

ENTITY_CHANGES = f"""
    SELECT side, paper_id, was.entity_id AS old_entity_id, now.entity_id AS new_entity_id
    FROM (WITH {sql.build_side_ctes(sql.UPDATED_CATALOGS)} FROM ({sql.entities(_MATCHED_PAIRS)})) now
    LEFT JOIN (WITH {sql.build_side_ctes()} FROM ({sql.entities(_MATCHED_PAIRS)})) was USING (side, paper_id)
    WHERE old_entity_id IS DISTINCT FROM new_entity_id"""
