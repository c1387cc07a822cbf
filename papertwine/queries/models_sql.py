"""DuckDB reference queries for :mod:`papertwine.queries.models`, where expressible in SQL."""

from papertwine.queries import sql_parts as sql
from papertwine.queries.evaluation_sql import SCORED_VERDICTS

TFIDF_MODEL = f"WITH {sql.build_side_ctes()} {sql.tfidf_model()}"

FEED_VECTORS = f"""
    WITH {sql.build_side_ctes()},
    deliveries AS (SELECT DISTINCT delivery_id, {sql.MATCH_TEXT} AS text FROM paper_feed)
    SELECT delivery_id, term, weight
    FROM deliveries JOIN ({sql.normalized_tfidf_vectors("deliveries")}) USING (text)"""

SCORED_FEED_CANDIDATES = f"""
    WITH {sql.build_side_ctes()},
    deliveries AS MATERIALIZED (
        SELECT DISTINCT delivery_id, side, paper_id, pub_year, {sql.MATCH_TEXT} AS text,
            {sql.char_ngrams("authors", 10)} AS grams
        FROM paper_feed),
    cosines AS (
        SELECT a.text AS delivered, b.text AS listed, sum(a.weight * b.weight) AS cosine
        FROM ({sql.normalized_tfidf_vectors("deliveries")}) a JOIN ({sql.normalized_tfidf_vectors()}) b USING (term)
        GROUP BY ALL)
    SELECT delivery_id, d.side, d.paper_id, p.paper_id AS candidate_id,
        max({sql.TFIDF}) AS similarity, max({sql.TFIDF}) >= 0.9 AS is_link
    FROM deliveries d
    JOIN papers p ON d.pub_year = p.pub_year AND d.side != p.side AND list_has_any(d.grams, p.grams)
    LEFT JOIN cosines ON delivered = d.text AND listed = p.text
    GROUP BY ALL"""

_THRESHOLD_EVALUATION = sql.with_metrics(f"""
    SELECT metric, step / 100 AS threshold,
        {sql.confusion_counts("is_match", "score * 100 + 1e-9 >= step")}
    FROM metrics JOIN range(1, 101) steps(step) ON true LEFT JOIN verdicts USING (metric)
    GROUP BY metric, step""")

BEST_THRESHOLDS = f"""
    WITH {SCORED_VERDICTS}
    SELECT metric, threshold, tp, fp, fn, f1 FROM ({_THRESHOLD_EVALUATION})
    QUALIFY row_number() OVER (PARTITION BY metric ORDER BY f1 DESC, threshold DESC) = 1"""
