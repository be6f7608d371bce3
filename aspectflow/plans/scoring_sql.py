"""DuckDB equivalents of the ``scoring`` queries that use linear models, which can be expressed in SQL."""

from aspectflow.plans import sql_fragments as sql

_PRODUCTION_PATH = f"SELECT model_path FROM ({sql.PRODUCTION_VERSION})"
_CANDIDATE_PATH = f"SELECT model_path FROM ({sql.LATEST_VERSION})"

SCORE_REVIEW_TABLE = f"""
SELECT id, (SELECT version FROM ({sql.PRODUCTION_VERSION})) AS model_version, {sql.PIVOTED_CODES}
FROM scored_reviews JOIN ({sql.predict_linear_codes("scored_reviews", _PRODUCTION_PATH)}) ON text = review GROUP BY id
"""

SHADOW_SCORE_CANDIDATE = f"""
WITH reviews AS ({sql.TOPIC_REVIEWS})
SELECT aspect, production.pred AS production_code, candidate.pred AS candidate_code, count(*) AS messages,
       count(*) / (SELECT count(*) FROM reviews) AS share
FROM ({sql.predict_linear_codes("reviews", _PRODUCTION_PATH)}) production
JOIN ({sql.predict_linear_codes("reviews", _CANDIDATE_PATH)}) candidate USING (text, aspect)
JOIN reviews ON review = text
GROUP BY 1, 2, 3
"""
