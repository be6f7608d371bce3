"""DuckDB equivalents of the ``evaluation`` queries that can be expressed in SQL."""

from aspectflow.plans import sql_fragments as sql
from aspectflow.plans.defaults import BASELINE, CHALLENGER

ACCURACY_BY_REVIEW_LENGTH = f"""
SELECT CASE WHEN size = 0 THEN '0' WHEN size <= 10 THEN '1-10' WHEN size <= 30 THEN '11-30'
            WHEN size <= 100 THEN '31-100' WHEN size <= 750 THEN '101-750' ELSE '751+' END AS length_band,
       aspect, count(*) AS reviews, {sql.count_where("pred = label")} AS correct, correct / reviews AS accuracy
FROM (SELECT *, len({sql.tokens("review")}) AS size
      FROM ({sql.labelled_test_pairs(f"SELECT model_path FROM ({sql.PRODUCTION_VERSION})")}))
GROUP BY 1, 2
"""

MODEL_LEADERBOARD = f"""
SELECT model_path, aspect, pairs AS reviews, correct, accuracy, f1_score,
       (rank() OVER (PARTITION BY aspect ORDER BY correct DESC))::INT AS accuracy_rank
FROM ({sql.aspect_scores(sql.labelled_test_pairs(sql.LOADABLE_MODEL_PATHS), "model_path")})
"""

DECODE_MODEL_OUTPUTS = f"""
SELECT DISTINCT model_name, review_id, is_complete,
       {sql.for_each_aspect("CASE WHEN is_complete THEN list_position(probs[{n}], list_max(probs[{n}])) - 2 END AS pred_{a}")}
FROM (SELECT *, {sql.IS_COMPLETE} AS is_complete FROM model_outputs)
"""

ALIGN_LABELS_AND_PREDICTIONS = (
    f"SELECT * EXCLUDE (review), pred = label AS is_correct FROM ({sql.LOGGED_PAIRS})"
)

ASPECT_METRICS = f"""
WITH scores AS (SELECT * EXCLUDE (correct) FROM ({sql.aspect_scores(sql.LOGGED_PAIRS, "model_name")}))
SELECT * FROM scores
UNION ALL SELECT model_name, 'average', sum(pairs)::BIGINT, avg(accuracy), avg(f1_score) FROM scores GROUP BY model_name
"""

CONFUSION_MATRIX = f"""
WITH cells AS (
    SELECT model_name, aspect, (cell // 4 - 1)::INT AS row_code, (cell % 4 - 1)::INT AS column_code,
           {sql.count_where("cell = (label + 1) * 4 + pred + 1")} AS pairs
    FROM (SELECT *, unnest(range(16)) AS cell FROM ({sql.LOGGED_PAIRS})) GROUP BY model_name, aspect, cell)
SELECT model_name, aspect, row_code AS label, column_code AS pred, pairs,
       pairs / greatest(sum(pairs) OVER (PARTITION BY model_name, aspect, row_code), 1) AS share_of_label,
       pairs / greatest(sum(pairs) OVER (PARTITION BY model_name, aspect, column_code), 1) AS share_of_pred
FROM cells
"""

VALIDATION_LOSS = f"""
WITH losses AS (
    SELECT model_name, aspect, count(*) AS pairs, avg(-ln(greatest(label_probability, 1e-7))) AS loss
    FROM ({sql.LOGGED_PAIRS}) GROUP BY ALL)
SELECT * FROM losses UNION ALL SELECT model_name, 'total', sum(pairs)::BIGINT, sum(loss) FROM losses GROUP BY model_name
"""

CONFIDENCE_CALIBRATION = f"""
SELECT model_name, aspect, least(floor(confidence * 10), 9)::INT AS band, count(*) AS pairs,
       avg(confidence) AS mean_confidence, avg((pred = label)::INT) AS accuracy,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name, aspect) AS share_of_pairs
FROM ({sql.LOGGED_PAIRS}) GROUP BY 1, 2, 3
"""

MOST_CONFIDENT_ERRORS = f"""
SELECT model_name, aspect,
       (row_number() OVER (PARTITION BY model_name, aspect ORDER BY confidence DESC, review_id))::INT AS position,
       review_id, review, label, pred, confidence
FROM ({sql.LOGGED_PAIRS}) WHERE pred != label QUALIFY position <= 10
"""

COMPARE_LOGGED_MODELS = f"""
WITH marks AS (SELECT model_name, review_id, aspect, pred = label AS hit FROM ({sql.LOGGED_PAIRS}))
SELECT aspect, count(*) AS reviews, {sql.count_where("b.hit AND c.hit")} AS both_right,
       {sql.count_where("b.hit AND NOT c.hit")} AS only_baseline,
       {sql.count_where("c.hit AND NOT b.hit")} AS only_challenger,
       {sql.count_where("NOT b.hit AND NOT c.hit")} AS both_wrong,
       (only_challenger - only_baseline) / reviews AS accuracy_gain,
       (only_challenger - only_baseline) ** 2 / greatest(only_challenger + only_baseline, 1) AS chi_square,
       chi_square > 3.841 AS is_significant
FROM marks b JOIN marks c USING (review_id, aspect)
WHERE b.model_name = '{BASELINE}' AND c.model_name = '{CHALLENGER}' GROUP BY aspect
"""
