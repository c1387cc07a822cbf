"""DuckDB reference queries for :mod:`papertwine.queries.evaluation`."""

from papertwine.queries import sql_parts as sql

MATCH_SET_DIFFERENCES = f"""
    WITH {sql.build_side_ctes(sql.SELECTED)}
    SELECT left_id, right_id,
        CASE WHEN NOT found THEN 'missed' WHEN expected THEN 'agreeing' ELSE 'spurious' END outcome
    FROM ({sql.LEVENSHTEIN_VS_BASELINE})"""

_YEARLY_SETS = sql.compare_match_sets(
    sql.matches(sql.CHAR_JACCARD, also="l.pub_year"),
    sql.levenshtein_matches(pairs=sql.CANDIDATE_JOIN, also="l.pub_year"),
    key="pub_year, left_id, right_id",
)
NGRAM_EVALUATION_BY_YEAR = f"WITH {sql.build_side_ctes(sql.SELECTED)}" + sql.with_metrics(
    f"""
    SELECT pub_year, {sql.confusion_counts("expected", "found")}
    FROM (SELECT DISTINCT pub_year FROM papers) LEFT JOIN ({_YEARLY_SETS}) USING (pub_year)
    GROUP BY pub_year"""
)

_LABELLED_ROWS = (
    "pair_labels JOIN l ON l.paper_id = left_id JOIN r ON r.paper_id = right_id"
)
_METRICS = "levenshtein, char_jaccard, token_jaccard"

# CTEs: ``metrics``, and ``verdicts`` with one ``score`` per valid label and metric.
SCORED_VERDICTS = f"""{sql.build_side_ctes()},
    metrics AS (SELECT unnest(['levenshtein', 'char_jaccard', 'token_jaccard']) AS metric),
    verdicts AS (
        SELECT label_id, is_match, metric, max(if(same_year, score, 0)) AS score FROM (
            SELECT label_id, is_match, l.pub_year = r.pub_year AS same_year, {sql.STRING_SCORES}
            FROM {_LABELLED_ROWS} WHERE is_match IS NOT NULL)
        UNPIVOT (score FOR metric IN ({_METRICS})) GROUP BY label_id, is_match, metric)"""

EVALUATION_AGAINST_VERDICTS = f"WITH {SCORED_VERDICTS}" + sql.with_metrics(f"""
    SELECT metric, {sql.confusion_counts("is_match", "score >= 0.9")}
    FROM metrics LEFT JOIN verdicts USING (metric) GROUP BY metric""")

LISTED_PAIR_SCORES = f"""
    WITH {sql.build_side_ctes()}, {sql.COSINE_CTES},
    scores AS (
        SELECT label_id, max(if(same_year, COLUMNS(* EXCLUDE (label_id, same_year)), 0)) FROM (
            SELECT label_id, l.pub_year = r.pub_year AS same_year, {sql.STRING_SCORES},
                {sql.TFIDF} AS tfidf
            FROM {_LABELLED_ROWS} {sql.COSINE_JOIN}) GROUP BY label_id)
    SELECT label_id, left_id, right_id, {_METRICS}, tfidf
    FROM pair_labels LEFT JOIN scores USING (label_id)"""

SIMILARITY_HISTOGRAM = f"""
    WITH {sql.build_side_ctes()}
    SELECT metric, floor(20 * score + 1e-9)::INT AS bucket, count(*) AS pairs,
        sum(count(*)) OVER (PARTITION BY metric ORDER BY bucket DESC)::BIGINT AS pairs_at_least
    FROM (SELECT {sql.STRING_SCORES} FROM {sql.CANDIDATE_JOIN})
    UNPIVOT (score FOR metric IN ({_METRICS})) GROUP BY metric, bucket"""

MATCH_COUNTS = f"""
    WITH {sql.build_side_ctes()}, {sql.COSINE_CTES}
    SELECT 'levenshtein' AS metric, 0.9::DOUBLE AS threshold, count(*) AS matches
    FROM ({sql.levenshtein_matches()})
    UNION ALL SELECT 'char_jaccard', 0.9, count(*) FROM ({sql.matches(sql.CHAR_JACCARD)})
    UNION ALL SELECT 'token_jaccard', 0.9, count(*) FROM ({sql.matches(sql.TOKEN_JACCARD)})
    UNION ALL SELECT 'tfidf', 0.9, count(*)
    FROM ({sql.matches(sql.TFIDF, pairs=f"{sql.SAME_YEAR_JOIN} {sql.COSINE_JOIN}")})"""

_UNDATED_WITH_DATED = """
    (FROM papers QUALIFY count(pub_year) OVER (PARTITION BY side, paper_id) = 0) l
    JOIN papers r ON l.side != r.side AND r.pub_year IS NOT NULL"""
SUGGESTED_YEARS = f"""
    WITH {sql.build_side_ctes()}
    SELECT side, left_id AS paper_id, pub_year AS suggested_year, similarity
    FROM ({sql.levenshtein_matches(pairs=_UNDATED_WITH_DATED, also="l.side, r.pub_year")})
    QUALIFY row_number() OVER (PARTITION BY side, left_id ORDER BY similarity DESC, pub_year) = 1"""

COVERAGE_BY_YEAR = f"""
    WITH {sql.build_side_ctes()},
    years AS (
        SELECT pub_year, count(DISTINCT paper_id) FILTER (side = 'left') AS left_ids,
            count(DISTINCT paper_id) FILTER (side = 'right') AS right_ids
        FROM papers WHERE pub_year IS NOT NULL GROUP BY pub_year),
    found AS (
        SELECT DISTINCT pub_year, left_id, right_id FROM ({sql.levenshtein_matches(also="l.pub_year")}))
    SELECT pub_year, left_ids, right_ids, count(left_id) AS matched_pairs,
        count(DISTINCT left_id) AS left_matched, count(DISTINCT right_id) AS right_matched,
        {sql.safe_divide("left_matched", "left_ids")} AS left_coverage,
        {sql.safe_divide("right_matched", "right_ids")} AS right_coverage
    FROM years LEFT JOIN found USING (pub_year) GROUP BY pub_year, left_ids, right_ids"""

_LINKED = f"""
    SELECT unnest(['left', 'right']) AS side, unnest([left_id, right_id]) AS paper_id
    FROM ({sql.levenshtein_matches()})"""

UNMATCHED_PAPERS = f"""
    WITH {sql.build_side_ctes()},
    shared_years AS (SELECT pub_year AS year FROM l INTERSECT SELECT pub_year FROM r)
    SELECT side, paper_id, CASE WHEN count(pub_year) = 0 THEN 'no_year'
        WHEN count(year) = 0 THEN 'no_block' ELSE 'below_threshold' END AS reason
    FROM papers ANTI JOIN ({_LINKED}) USING (side, paper_id)
    LEFT JOIN shared_years ON year = pub_year GROUP BY side, paper_id"""

VENUE_CROSSWALK = f"""
    WITH {sql.build_side_ctes()}
    SELECT left_venue, right_venue, count(DISTINCT (left_id, right_id)) AS pairs,
        pairs / sum(pairs) OVER (PARTITION BY left_venue) AS share,
        row_number() OVER (PARTITION BY left_venue ORDER BY pairs DESC, right_venue) = 1 preferred
    FROM ({sql.levenshtein_matches(also="l.venue AS left_venue, r.venue AS right_venue")})
    WHERE left_venue != '' AND right_venue != '' GROUP BY left_venue, right_venue"""

SCORED_CANDIDATES = f"""
    WITH {sql.build_side_ctes()} {sql.deduplicate_pairs(sql.matches(sql.LEVENSHTEIN, 0, sql.CANDIDATE_JOIN))}"""

TOP_CANDIDATES = f"""
    SELECT left_id,
        row_number() OVER (PARTITION BY left_id ORDER BY similarity DESC, right_id)::INT AS place,
        right_id, similarity,
        place = 1 AND row_number()
            OVER (PARTITION BY right_id ORDER BY similarity DESC, left_id) = 1 AS mutual
    FROM ({SCORED_CANDIDATES}) QUALIFY place <= 3"""

NEAR_MISSES = f"""
    WITH {sql.build_side_ctes()}, near AS MATERIALIZED ({sql.deduplicate_pairs(sql.levenshtein_matches(0.8))})
    SELECT * FROM near
    ANTI JOIN (FROM pair_labels WHERE is_match IS NOT NULL) USING (left_id, right_id)
    WHERE left_id NOT IN (SELECT left_id FROM near WHERE similarity >= 0.9)
        AND right_id NOT IN (SELECT right_id FROM near WHERE similarity >= 0.9)"""
