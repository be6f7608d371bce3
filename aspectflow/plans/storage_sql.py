"""DuckDB equivalents of the ``storage`` queries."""

from aspectflow.plans.sql_fragments import (
    AS_OF,
    PIVOTED_CODES,
    PRODUCTION_VERSION,
    for_each_aspect,
    code_to_label,
    predict_linear_codes,
)

COPY_RESULTS_TO_DATABASE = "SELECT * FROM scored_reviews"

RESCORE_STORED_RESULTS = f"""
WITH fresh AS (
    SELECT text, {PIVOTED_CODES}
    FROM ({predict_linear_codes("scored_reviews", f"SELECT model_path FROM ({PRODUCTION_VERSION})")}) GROUP BY text)
SELECT id, {for_each_aspect("if(text IS NULL, kept.pred_{a}, fresh.pred_{a}) AS pred_{a}")}, processed_at,
       if(text IS NULL, 0, {for_each_aspect("(kept.pred_{a} IS DISTINCT FROM fresh.pred_{a})::INT", " + ")}) AS changed_aspects
FROM scored_reviews kept LEFT JOIN fresh ON text = if(processed_at >= {AS_OF} - INTERVAL 7 DAY, review, NULL)
"""

EXPORT_LABELLED_RESULTS = f"""
SELECT * RENAME (shop_service AS service)
FROM (SELECT id, review, {for_each_aspect(code_to_label("pred_{a}") + " AS {a}")}, processed_at AS time FROM scored_reviews)
"""
