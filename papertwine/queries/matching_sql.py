"""DuckDB reference queries for :mod:`papertwine.queries.matching`."""

from papertwine.queries import sql_parts as sql

EDIT_MATCHES = f"WITH {sql.build_side_ctes()} {sql.levenshtein_matches()}"

CHAR_JACCARD_MATCHES = f"WITH {sql.build_side_ctes()} {sql.matches(sql.CHAR_JACCARD)}"

TOKEN_JACCARD_MATCHES = f"WITH {sql.build_side_ctes()} {sql.matches(sql.TOKEN_JACCARD)}"

TFIDF_MATCHES = f"""
    WITH {sql.build_side_ctes()}, {sql.COSINE_CTES}
    {sql.matches(sql.TFIDF, pairs=f"{sql.SAME_YEAR_JOIN} {sql.COSINE_JOIN}")}"""

NGRAM_EDIT_MATCHES = (
    f"WITH {sql.build_side_ctes()} {sql.levenshtein_matches(pairs=sql.CANDIDATE_JOIN)}"
)

NGRAM_CHAR_JACCARD_MATCHES = f"""
    WITH {sql.build_side_ctes()} {sql.matches(sql.CHAR_JACCARD, pairs=sql.CANDIDATE_JOIN)}"""

NGRAM_TFIDF_MATCHES = f"""
    WITH {sql.build_side_ctes()}, {sql.COSINE_CTES}
    {sql.matches(sql.TFIDF, pairs=f"{sql.CANDIDATE_JOIN} {sql.COSINE_JOIN}")}"""

MATCHES_THROUGH_SMALL_BLOCKS = f"""
    WITH {sql.build_side_ctes()},
    small AS (
        SELECT gram FROM (SELECT unnest(grams) AS gram FROM papers)
        GROUP BY gram HAVING count(*) <= 20),
    found AS ({sql.levenshtein_matches(also="list_intersect(l.grams, r.grams) AS shared")})
    {sql.deduplicate_pairs("FROM (SELECT *, unnest(shared) AS gram FROM found) JOIN small USING (gram)")}"""

_SAME_VENUE = (
    f"{sql.SAME_YEAR_JOIN} AND l.venue = r.venue AND l.title != '' AND r.title != ''"
)
TITLE_MATCHES_WITHIN_VENUE = f"""
    WITH {sql.build_side_ctes(text="title")}
    SELECT venue, left_id, right_id, similarity
    FROM ({sql.levenshtein_matches(pairs=_SAME_VENUE, also="l.venue")})"""

MATCHES_ACROSS_YEARS = f"""
    WITH {sql.build_side_ctes()}
    SELECT left_id, right_id, max(similarity) AS similarity,
        count(*) FILTER (same_year) = 0 AS lost_by_year_blocking
    FROM ({sql.levenshtein_matches(pairs="l, r", also="l.pub_year = r.pub_year AS same_year")})
    GROUP BY left_id, right_id"""

_WITH_TRIGRAMS = f"SELECT *, list_distinct({sql.char_ngrams(sql.MATCH_TEXT, 3)}) trigrams FROM ({sql.CATALOGS})"
_DICE = "2 * len(list_intersect(l.trigrams, r.trigrams)) / (len(l.trigrams) + len(r.trigrams))"
TRIGRAM_DICE_MATCHES = f"""
    WITH {sql.build_side_ctes(_WITH_TRIGRAMS)} {sql.deduplicate_pairs(sql.matches(_DICE, pairs=sql.CANDIDATE_JOIN))}"""

_LETTER_COUNT = "length({0}.text) - length(replace({0}.text, letter, ''))"
_SHARED_LETTER_COUNT = f"""list_sum(list_transform(
    l.letters, lambda letter: least({_LETTER_COUNT.format("l")}, {_LETTER_COUNT.format("r")})))"""
LETTER_COUNT_MATCHES = f"""
    WITH {sql.build_side_ctes()} {sql.matches(f"{_SHARED_LETTER_COUNT} / (length(l.text || r.text) - {_SHARED_LETTER_COUNT})")}"""

_NORMALIZED = rf"trim(regexp_replace(lower(strip_accents({sql.MATCH_TEXT})), '[^\pL\pN]+', ' ', 'g'))"
NORMALIZED_MATCHES = f"""
    WITH {sql.build_side_ctes(text=f"nullif({_NORMALIZED}, '')")} {sql.deduplicate_pairs(sql.levenshtein_matches())}"""

_SAME_SOURCE_JOIN = """papers l JOIN papers r
    ON l.side = r.side AND l.pub_year = r.pub_year AND l.paper_id < r.paper_id"""
DUPLICATES_WITHIN_SOURCE = f"""
    WITH {sql.build_side_ctes()}
    SELECT side, left_id AS first_id, right_id AS second_id, max(similarity) AS similarity
    FROM ({sql.levenshtein_matches(pairs=_SAME_SOURCE_JOIN, also="l.side")}) GROUP BY ALL"""

TOKEN_MATCHES_ACROSS_YEARS = f"""
    WITH {sql.build_side_ctes()} {sql.deduplicate_pairs(sql.matches(sql.TOKEN_JACCARD, 0.75, "l, r"))}"""

# Exact results, on which the approximate queries should have near-perfect recall.
LOOSE_EDIT_MATCHES = f"WITH {sql.build_side_ctes()} {sql.deduplicate_pairs(sql.levenshtein_matches(0.7))}"

LOOSE_TFIDF_MATCHES = f"""
    WITH {sql.build_side_ctes()}, {sql.COSINE_CTES}
    {sql.deduplicate_pairs(sql.matches(sql.TFIDF, 0.5, f"l JOIN r ON true {sql.COSINE_JOIN}"))}"""
