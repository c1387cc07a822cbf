"""DuckDB reference queries for :mod:`papertwine.queries.entities`."""

from papertwine.queries import sql_parts as sql

_ENTITIES = f"""{sql.build_side_ctes()},
    links AS MATERIALIZED ({sql.deduplicate_pairs(sql.levenshtein_matches())}),
    entities AS MATERIALIZED ({sql.entities("FROM links")})"""
_MEMBER_COUNTS = """count(*) FILTER (side = 'left') AS left_members,
    count(*) FILTER (side = 'right') AS right_members"""

ENTITY_CLUSTERS = f"""
    WITH {_ENTITIES}
    SELECT *, count(*) OVER (PARTITION BY entity_id) AS entity_size FROM entities"""


def _most_frequent_value_join(field: str) -> str:
    return f"""LEFT JOIN (
        SELECT entity_id, {field} FROM papers JOIN entities USING (side, paper_id)
        WHERE {field}::VARCHAR != '' GROUP BY entity_id, {field}
        QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY count(*) DESC, {field}) = 1)
        USING (entity_id)"""


MERGED_CATALOG = f"""
    WITH {_ENTITIES}
    SELECT entity_id, title, authors, venue, pub_year, left_members, right_members
    FROM (SELECT entity_id, {_MEMBER_COUNTS} FROM entities GROUP BY entity_id)
    {" ".join(map(_most_frequent_value_join, ["title", "authors", "venue", "pub_year"]))}"""

ENTITY_AUDIT = f"""
    WITH {_ENTITIES},
    members AS (SELECT entity_id, {_MEMBER_COUNTS} FROM entities GROUP BY entity_id HAVING count(*) > 2)
    SELECT entity_id, left_members, right_members, count(*) AS links,
        count(*) / (left_members * right_members) AS density, min(similarity) AS weakest_link
    FROM members JOIN entities USING (entity_id) JOIN links ON side = 'left' AND paper_id = left_id
    GROUP BY entity_id, left_members, right_members"""


def _connected_pairs(links_sql: str) -> str:
    return f"""
    WITH grouped AS MATERIALIZED ({sql.entities(links_sql)})
    SELECT a.paper_id AS left_id, b.paper_id AS right_id FROM grouped a JOIN grouped b
        ON a.entity_id = b.entity_id AND a.side = 'left' AND b.side = 'right'"""


_TRANSITIVE_PAIR_SETS = sql.compare_match_sets(
    _connected_pairs(sql.matches(sql.CHAR_JACCARD)),
    _connected_pairs(sql.levenshtein_matches()),
)
CLUSTERING_EVALUATION = f"WITH {sql.build_side_ctes(sql.SELECTED)}" + sql.with_metrics(
    f"SELECT {sql.confusion_counts('expected', 'found')} FROM ({_TRANSITIVE_PAIR_SETS})"
)

_CORRECTED_LINKS = f"""
    SELECT left_id, right_id FROM ({sql.levenshtein_matches()})
    ANTI JOIN (FROM leads WHERE lead < 0) USING (left_id, right_id)
    UNION ALL SELECT left_id, right_id FROM leads WHERE lead > 0"""
CORRECTED_ENTITIES = f"""
    WITH {sql.build_side_ctes()},
    leads AS MATERIALIZED (
        SELECT left_id, right_id,
            count(*) FILTER (is_match) - count(*) FILTER (NOT is_match) AS lead
        FROM pair_labels
        WHERE left_id IN (SELECT paper_id FROM l) AND right_id IN (SELECT paper_id FROM r)
        GROUP BY ALL),
    entities AS MATERIALIZED ({sql.entities(_CORRECTED_LINKS)}),
    disputes AS (
        SELECT a.entity_id FROM leads
        JOIN entities a ON a.side = 'left' AND a.paper_id = left_id
        JOIN entities b ON b.side = 'right' AND b.paper_id = right_id
        WHERE lead < 0 AND a.entity_id = b.entity_id)
    SELECT *, count(*) OVER (PARTITION BY entity_id) AS entity_size,
        entity_id IN (FROM disputes) AS disputed
    FROM entities"""
