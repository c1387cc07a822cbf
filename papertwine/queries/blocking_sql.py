"""DuckDB reference queries for :mod:`papertwine.queries.blocking`."""

from papertwine.queries import sql_parts as sql

_SIDE_ROW_COUNTS = """count(*) FILTER (side = 'left') AS left_rows,
    count(*) FILTER (side = 'right') AS right_rows, left_rows * right_rows AS pairs"""

YEAR_BLOCK_PAGES = f"""
    SELECT side, pub_year, (place // 1000)::INT AS page, any_value(block_rows) AS block_rows,
        list(struct_pack(paper_id, title, authors, venue, pub_year) ORDER BY place) AS paper_details
    FROM (
        SELECT *, count(*) OVER (PARTITION BY side, pub_year) AS block_rows,
            row_number() OVER (PARTITION BY side, pub_year ORDER BY
                paper_id, title NULLS FIRST, authors NULLS FIRST, venue NULLS FIRST) - 1 AS place
        FROM ({sql.CATALOGS}) WHERE pub_year IS NOT NULL)
    GROUP BY side, pub_year, page"""

YEAR_BLOCK_SIZES = f"""
    SELECT *, {sql.safe_divide("pairs", "sum(pairs) OVER ()")} AS pair_share FROM (
        SELECT pub_year, {_SIDE_ROW_COUNTS} FROM ({sql.CATALOGS})
        WHERE pub_year IS NOT NULL GROUP BY pub_year)"""

KEY_PROFILES = f"""
    WITH columns AS (SELECT unnest(['title', 'authors', 'venue', 'pub_year']) AS key_column),
    blocks AS (
        SELECT key_column, CASE key_column WHEN 'title' THEN title WHEN 'authors' THEN authors
            WHEN 'venue' THEN venue ELSE pub_year::VARCHAR END AS block, {_SIDE_ROW_COUNTS}
        FROM columns, ({sql.CATALOGS}) GROUP BY key_column, block),
    profiles AS (
        SELECT key_column,
            coalesce(sum(left_rows + right_rows) FILTER (block IS NULL), 0)::BIGINT AS null_rows,
            count(block) FILTER (left_rows > 0) AS left_blocks,
            count(block) FILTER (right_rows > 0) AS right_blocks,
            count(block) FILTER (blocks.pairs > 0) AS shared_blocks,
            coalesce(sum(blocks.pairs) FILTER (block IS NOT NULL), 0)::BIGINT AS pairs,
            coalesce(max(blocks.pairs) FILTER (block IS NOT NULL), 0) AS largest_pairs,
            sum(left_rows) * sum(right_rows) AS unblocked
        FROM columns LEFT JOIN blocks USING (key_column) GROUP BY key_column)
    SELECT * EXCLUDE (unblocked), {sql.safe_divide("unblocked - pairs", "unblocked")} AS reduction
    FROM profiles"""

NGRAM_OCCURRENCES = f"""
    SELECT gram, side, paper_id, count(*) AS occurrences
    FROM (SELECT *, unnest({sql.char_ngrams("authors", 10)}) AS gram FROM ({sql.CATALOGS}))
    GROUP BY ALL"""

NGRAM_BLOCK_SIZES = f"""
    WITH {sql.build_side_ctes()}
    SELECT gram, {_SIDE_ROW_COUNTS} FROM (SELECT side, unnest(grams) AS gram FROM papers) GROUP BY gram"""

NGRAM_CANDIDATES = f"""
    WITH {sql.build_side_ctes()}
    SELECT {sql.PAIR_ID_COLUMNS}, max(len(list_intersect(l.grams, r.grams)))::INT AS shared_grams
    FROM {sql.CANDIDATE_JOIN} GROUP BY ALL"""

NGRAM_LENGTH_TRADE_OFF = f"""
    WITH {sql.build_side_ctes()},
    lengths AS (SELECT unnest([6, 8, 10, 12, 14]) AS gram_length),
    sizes AS (
        SELECT gram_length, gram, {_SIDE_ROW_COUNTS} FROM (
            SELECT *, unnest(list_distinct({sql.char_ngrams("authors", "gram_length")})) AS gram
            FROM lengths, papers) GROUP BY gram_length, gram),
    found AS (
        SELECT gram_length,
            list_has_any({sql.char_ngrams("a", "gram_length")}, {sql.char_ngrams("b", "gram_length")}) AS kept
        FROM lengths, ({sql.levenshtein_matches(also="l.authors AS a, r.authors AS b")}))
    SELECT gram_length, count(gram) AS blocks, coalesce(sum(pairs), 0)::BIGINT AS comparisons,
        count(*) FILTER (kept) AS matches_kept, count(*) FILTER (NOT kept) AS matches_lost
    FROM (FROM lengths UNION ALL BY NAME FROM sizes UNION ALL BY NAME FROM found)
    GROUP BY gram_length"""

_ADMITTED_BY = f"""['none', if(l.pub_year = r.pub_year, 'year', NULL),
    if(l.pub_year = r.pub_year AND l.venue = r.venue, 'year_venue', NULL),
    if(l.pub_year = r.pub_year AND {sql.HAS_SHARED_NGRAM}, 'year_ngram', NULL)]"""
BLOCKING_SCHEME_EVALUATION = f"""
    WITH {sql.build_side_ctes()},
    counts AS (
        SELECT scheme, count(candidate) AS candidates, count(found) AS similar_pairs FROM (
            SELECT unnest(['none', 'year', 'year_venue', 'year_ngram']) AS scheme
            UNION ALL BY NAME SELECT unnest({_ADMITTED_BY}) AS scheme, 1 AS candidate FROM l, r
            UNION ALL BY NAME SELECT unnest(schemes) AS scheme, 1 AS found
            FROM ({sql.levenshtein_matches(pairs="l, r", also=f"{_ADMITTED_BY} AS schemes")}))
        WHERE scheme IS NOT NULL GROUP BY scheme)
    SELECT own.*, {sql.safe_divide("every.candidates - own.candidates", "every.candidates")} AS reduction,
        {sql.safe_divide("own.similar_pairs", "every.similar_pairs")} AS completeness
    FROM counts own JOIN counts every ON every.scheme = 'none'"""

# Exact values for validating the approximate queries.
NGRAM_BLOCKS_PER_YEAR = f"""
    WITH {sql.build_side_ctes()}
    SELECT pub_year, count(DISTINCT gram) FILTER (side = 'left') AS left_blocks,
        count(DISTINCT gram) FILTER (side = 'right') AS right_blocks,
        count(DISTINCT gram) AS all_blocks
    FROM (SELECT side, pub_year, unnest(list_append(grams, NULL)) AS gram FROM papers)
    WHERE pub_year IS NOT NULL GROUP BY pub_year"""

BASELINE_SIZES = f"""
    WITH {sql.build_side_ctes()}
    SELECT threshold, count(score) AS candidates, count(*) FILTER (score >= threshold) AS matches
    FROM (SELECT unnest([0.75, 0.8, 0.85, 0.9])::DOUBLE AS threshold)
    LEFT JOIN (SELECT {sql.CHAR_JACCARD} AS score FROM {sql.SAME_YEAR_JOIN}) ON true
    GROUP BY threshold"""
