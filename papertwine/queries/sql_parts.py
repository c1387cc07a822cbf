"""SQL fragments for building the DuckDB reference queries used in tests.

They compare all pairs by brute force and share no code with the library. ``l`` and ``r`` are the
left and right sides.
"""

from __future__ import annotations

CATALOGS = """
    SELECT 'left' AS side, * FROM left_papers
    UNION ALL BY NAME SELECT 'right' AS side, * FROM right_papers"""
IS_SELECTED = """pub_year BETWEEN 1995 AND 2004
    AND regexp_matches(venue, '[Vv][Ll][Dd][Bb]|[Ss][Ii][Gg][Mm][Oo][Dd]')"""
SELECTED = f"SELECT * FROM ({CATALOGS}) WHERE {IS_SELECTED}"
LATEST_DELIVERIES = """
    SELECT * FROM paper_feed QUALIFY row_number()
        OVER (PARTITION BY side, paper_id ORDER BY changed_at DESC, delivery_id DESC) = 1"""
UPDATED_CATALOGS = f"""
    SELECT * FROM ({CATALOGS}) ANTI JOIN paper_feed USING (side, paper_id)
    UNION ALL BY NAME
    SELECT side, paper_id, title, authors, venue, pub_year FROM ({LATEST_DELIVERIES})"""

MATCH_TEXT = "coalesce(title, '') || ' ' || coalesce(authors, '')"
WHITE_SPACE = r"\t-\r\x{85}\p{Z}"
SAME_YEAR_JOIN = "l JOIN r ON l.pub_year = r.pub_year"
HAS_SHARED_NGRAM = "list_has_any(l.grams, r.grams)"
CANDIDATE_JOIN = f"{SAME_YEAR_JOIN} AND {HAS_SHARED_NGRAM}"
PAIR_ID_COLUMNS = "l.paper_id AS left_id, r.paper_id AS right_id"


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a division that yields 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)::DOUBLE"


def char_ngrams(text: str, length: int | str) -> str:
    """Build an expression listing all character n-grams of ``length``, including duplicates."""
    start_positions = f"range(1, length(coalesce({text}, '')) - {length} + 2)"
    return f"list_transform({start_positions}, lambda i: substr({text}, i, {length}))"


def build_side_ctes(source: str = CATALOGS, text: str = MATCH_TEXT) -> str:
    """Build the ``papers``, ``l`` and ``r`` CTEs from ``source``."""
    return f"""
    papers AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_no,
            list_distinct(regexp_extract_all(text, '(?s).')) AS letters,
            list_distinct(regexp_extract_all(text, '[^{WHITE_SPACE}]+')) AS tokens,
            list_distinct({char_ngrams("authors", 10)}) AS grams
        FROM (SELECT *, {text} AS text FROM ({source}))),
    l AS (SELECT * FROM papers WHERE side = 'left'),
    r AS (SELECT * FROM papers WHERE side = 'right')"""


def _jaccard(column: str) -> str:
    overlap = f"len(list_intersect(l.{column}, r.{column}))"
    return safe_divide(overlap, f"len(l.{column}) + len(r.{column}) - {overlap}")


def _remap_to_single_byte_chars(side: str) -> str:
    # DuckDB computes edit distance on bytes, so map each distinct character of the left text (at
    # most 126) to a single-byte code. Characters found only in the right text can share one code.
    char_code = "coalesce(list_position(l.letters, letter), 127)::INT"
    chars = f"regexp_extract_all({side}.text, '(?s).')"
    return (
        f"array_to_string(list_transform({chars}, lambda letter: chr({char_code})), '')"
    )


_MAX_TEXT_LENGTH = "greatest(length(l.text), length(r.text))"
_EDIT_DISTANCE = f"levenshtein({_remap_to_single_byte_chars('l')}, {_remap_to_single_byte_chars('r')})"
LEVENSHTEIN = f"1 - {_EDIT_DISTANCE} / {_MAX_TEXT_LENGTH}"
CHAR_JACCARD = _jaccard("letters")
TOKEN_JACCARD = _jaccard("tokens")
STRING_SCORES = f"""{LEVENSHTEIN} AS levenshtein, {CHAR_JACCARD} AS char_jaccard,
    {TOKEN_JACCARD} AS token_jaccard"""


def matches(
    score: str, threshold: float = 0.9, pairs: str = SAME_YEAR_JOIN, also: str = ""
) -> str:
    """Select the ids, ``also`` columns and similarity of ``pairs`` with ``score >= threshold``."""
    return f"""
    SELECT * FROM (SELECT {PAIR_ID_COLUMNS}, {also and also + ","} {score} AS similarity FROM {pairs})
    WHERE similarity >= {threshold} - 1e-12"""


def levenshtein_matches(
    threshold: float = 0.9, pairs: str = SAME_YEAR_JOIN, also: str = ""
) -> str:
    """Build a :func:`matches` query using Levenshtein similarity.

    Pairs are pruned by a lower bound: each character missing from one text costs at least one edit.
    """
    max_edits = f"(1 - {threshold}) * {_MAX_TEXT_LENGTH}"
    score = f"""CASE WHEN abs(length(l.text) - length(r.text)) > {max_edits} THEN NULL
        WHEN len(l.letters) - len(list_intersect(l.letters, r.letters)) > {max_edits} THEN NULL
        ELSE {LEVENSHTEIN} END"""
    return matches(score, threshold, pairs, also)


def deduplicate_pairs(row_pairs_sql: str) -> str:
    """Deduplicate by id pair, keeping the highest similarity."""
    return f"""
    SELECT left_id, right_id, max(similarity) AS similarity FROM ({row_pairs_sql}) GROUP BY ALL"""


def term_counts(source: str) -> str:
    """Select term frequencies (``text, term, n``) for the distinct texts in ``source``."""
    # DuckDB lowercases per character, so handle Unicode's two special cases explicitly: final
    # sigma and dotted capital I.
    final_sigma = (
        r"regexp_replace(text, '([\p{Lu}\p{Ll}])Σ($|[^\p{Lu}\p{Ll}])', '\1ς\2', 'g')"
    )
    lowercased = f"lower(replace({final_sigma}, chr(304), 'i' || chr(775)))"
    return rf"""
    SELECT text, term, count(*) AS n FROM (
        SELECT text, unnest(regexp_extract_all({lowercased}, '[\p{{L}}\p{{N}}_]{{2,}}')) AS term
        FROM (SELECT DISTINCT text FROM {source})) GROUP BY ALL"""


def tfidf_model(corpus: str = "papers") -> str:
    """Select ``term, df, idf`` computed over the distinct texts in ``corpus``."""
    return f"""
    SELECT term, count(*) AS df,
        ln((1 + (SELECT count(DISTINCT text) FROM {corpus})) / (1 + count(*))) + 1 AS idf
    FROM ({term_counts(corpus)}) GROUP BY term"""


def normalized_tfidf_vectors(source: str = "papers") -> str:
    """Select L2-normalized vectors (``text, term, weight``) using the IDF of ``papers``."""
    return f"""
    SELECT text, term, n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY text)) AS weight
    FROM ({term_counts(source)}) JOIN ({tfidf_model()}) USING (term)"""


COSINE_CTES = f"""
    weights AS MATERIALIZED (SELECT side, row_no, term, weight
        FROM papers JOIN ({normalized_tfidf_vectors()}) USING (text)),
    cosines AS (
        SELECT a.row_no AS left_row, b.row_no AS right_row, sum(a.weight * b.weight) AS cosine
        FROM weights a JOIN weights b USING (term)
        WHERE a.side = 'left' AND b.side = 'right' GROUP BY ALL)"""
COSINE_JOIN = "LEFT JOIN cosines ON left_row = l.row_no AND right_row = r.row_no"
TFIDF = "coalesce(cosine, 0)"


def entities(links_sql: str) -> str:
    """Select ``side, paper_id, entity_id`` for ``papers``, one entity per connected component."""
    return f"""
    WITH RECURSIVE
    ends AS MATERIALIZED (
        SELECT DISTINCT 'left:' || left_id AS a, 'right:' || right_id AS b FROM ({links_sql})),
    edges AS (SELECT a, b FROM ends UNION ALL SELECT b, a FROM ends),
    reached(side, paper_id, node) AS (
        SELECT side, paper_id, side || ':' || paper_id FROM papers
        UNION SELECT side, paper_id, b FROM reached JOIN edges ON a = node)
    SELECT side, paper_id, min(node) AS entity_id FROM reached GROUP BY ALL"""


def confusion_counts(expected: str, predicted: str) -> str:
    """Build the ``tp``, ``fp`` and ``fn`` aggregate expressions."""
    return f"""count(*) FILTER ({expected} AND {predicted}) AS tp,
        count(*) FILTER (NOT {expected} AND {predicted}) AS fp,
        count(*) FILTER ({expected} AND NOT {predicted}) AS fn"""


def with_metrics(counts_sql: str) -> str:
    """Add precision, recall and F1 columns to ``counts_sql``."""
    return f"""
    SELECT *, {safe_divide("tp", "tp + fp")} AS "precision", {safe_divide("tp", "tp + fn")} AS recall,
        {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1
    FROM ({counts_sql})"""


def compare_match_sets(
    baseline_sql: str, comparison_sql: str, key: str = "left_id, right_id"
) -> str:
    """Select each ``key`` in either match set, with ``expected`` and ``found`` flags."""
    return f"""
    SELECT {key}, bool_or(is_baseline) AS expected, bool_or(NOT is_baseline) AS found FROM (
        SELECT {key}, true AS is_baseline FROM ({baseline_sql})
        UNION ALL SELECT {key}, false FROM ({comparison_sql})) GROUP BY ALL"""


LEVENSHTEIN_VS_BASELINE = compare_match_sets(
    matches(CHAR_JACCARD), levenshtein_matches()
)
