"""DuckDB equivalents of the ``monitoring`` queries that can be expressed in SQL."""

from aspectflow.plans import sql_fragments as sql
from aspectflow.plans.defaults import SERVED_MODEL

_PRODUCTION_PATH = f"SELECT model_path FROM ({sql.PRODUCTION_VERSION})"

RECONCILE_TOPIC_AND_RESULTS = f"""
SELECT review, count(*) AS published, coalesce(any_value(kept), 0) AS stored_rows, published - stored_rows AS missing,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM ({sql.TOPIC_REVIEWS})
LEFT JOIN (SELECT review, count(*) AS kept FROM scored_reviews GROUP BY review) USING (review)
GROUP BY review HAVING missing > 0
"""

TOPIC_OFFSET_GAPS = """
SELECT topic_partition, previous + 1 AS first_missing, topic_offset - 1 AS last_missing,
       topic_offset - previous - 1 AS lost_offsets, sent_at AS resumed_at
FROM (SELECT *, lag(topic_offset) OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS previous
      FROM review_messages)
WHERE topic_offset - previous > 1
"""

SCORING_OUTAGES = """
SELECT stopped_at, resumed_at, (epoch_us(resumed_at) - epoch_us(stopped_at)) / 1e6 AS gap_seconds, resumed_rows
FROM (SELECT lag(processed_at) OVER (ORDER BY processed_at) AS stopped_at, processed_at AS resumed_at,
             count(*) AS resumed_rows
      FROM scored_reviews WHERE processed_at IS NOT NULL GROUP BY processed_at)
WHERE gap_seconds > 3600
"""

FIND_FAILED_BATCHES = f"""
WITH suspects AS (
    SELECT * FROM scored_reviews WHERE processed_at IN (
        SELECT processed_at FROM ({sql.TIMESTAMPED_CODES})
        GROUP BY processed_at HAVING count(DISTINCT id) >= 5 AND count(*) = {sql.count_where("code = -1")})),
opinions AS (
    SELECT text, bool_or(pred != -1) AS has_opinion
    FROM ({sql.predict_linear_codes("suspects", _PRODUCTION_PATH)}) GROUP BY text)
SELECT processed_at, count(*) AS reviews, min(id) AS min_id, max(id) AS max_id,
       sum(has_opinion::INT)::BIGINT AS recoverable
FROM suspects LEFT JOIN opinions ON text = review GROUP BY processed_at
"""

_SMOOTHED_SHARE = f"({sql.count_where('code = class')} + 1) / (count(*) + 4)"

PREDICTION_DRIFT = f"""
WITH observed AS (
    SELECT processed_at::DATE AS processed_date, aspect, class, count(*) AS reviews, {_SMOOTHED_SHARE} AS p
    FROM (SELECT *, unnest([-1, 0, 1, 2]) AS class FROM ({sql.TIMESTAMPED_CODES}) WHERE code BETWEEN -1 AND 2) GROUP BY ALL),
expected AS (
    SELECT aspect, class, {_SMOOTHED_SHARE} AS q
    FROM (SELECT aspect, label AS code, unnest([-1, 0, 1, 2]) AS class FROM ({sql.valid_labels("train_reviews")}))
    GROUP BY ALL)
SELECT processed_date, aspect, reviews, sum((p - coalesce(q, 0.25)) * ln(p / coalesce(q, 0.25))) AS drift,
       drift > 0.2 AS is_drifted
FROM observed LEFT JOIN expected USING (aspect, class) GROUP BY processed_date, aspect, reviews
"""

VOCABULARY_COVERAGE = f"""
WITH reviews AS (
    SELECT processed_at::DATE AS processed_date, {sql.tokens("review")} AS tokens,
           (SELECT max_length FROM model_artifacts WHERE model_path = ({_PRODUCTION_PATH})) AS max_length
    FROM scored_reviews WHERE processed_at IS NOT NULL),
strangers AS (
    SELECT processed_date, count(*) AS occurrences
    FROM (SELECT processed_date, unnest(tokens[1:max_length]) AS token FROM reviews)
    WHERE token NOT IN (SELECT token FROM ({sql.SAVED_VOCABULARIES}) WHERE model_path = ({_PRODUCTION_PATH}))
    GROUP BY processed_date)
SELECT processed_date, count(*) AS reviews, {sql.count_where("len(tokens) = 0")} AS empty_reviews,
       {sql.count_where("len(tokens) > max_length")} AS truncated_reviews,
       sum(least(len(tokens), max_length))::BIGINT AS kept_tokens, sum(len(tokens))::BIGINT - kept_tokens AS cut_tokens,
       coalesce(any_value(occurrences), 0) AS unknown_tokens, unknown_tokens / nullif(kept_tokens, 0) AS unknown_share
FROM reviews LEFT JOIN strangers USING (processed_date) WHERE max_length IS NOT NULL GROUP BY processed_date
"""

APPROX_FREQUENT_UNKNOWN_TOKENS = f"""
SELECT token, count(*) AS occurrences, (sum(count(*)) OVER ())::BIGINT AS total_unknown
FROM (SELECT unnest({sql.tokens("review")}) AS token FROM scored_reviews)
WHERE '{SERVED_MODEL}' IN (SELECT model_path FROM model_artifacts)
  AND token NOT IN (SELECT token FROM ({sql.SAVED_VOCABULARIES}) WHERE model_path = '{SERVED_MODEL}')
GROUP BY token QUALIFY occurrences * 1000 >= total_unknown
"""

APPROX_LENGTH_QUANTILES = f"""
SELECT source, unnest([500, 900, 990, 999]) AS permille, count(*) AS reviews,
       unnest(quantile_disc(len({sql.tokens("review")})::INT, [0.5, 0.9, 0.99, 0.999])) AS token_count
FROM (SELECT 'train' AS source, review FROM train_reviews UNION ALL SELECT 'traffic', review FROM scored_reviews)
GROUP BY source
"""
