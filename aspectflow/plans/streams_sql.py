"""DuckDB batch queries for the final state of the ``streams`` jobs that can be expressed in SQL."""

from aspectflow.plans import sql_fragments as sql
from aspectflow.plans.defaults import SERVED_MODEL

_SERVED_CODES = f"""
WITH reviews AS ({sql.TOPIC_REVIEWS})
SELECT sent_at, aspect, pred AS code
FROM reviews JOIN ({sql.predict_linear_codes("reviews", f"'{SERVED_MODEL}'")}) ON text = review
"""

STREAM_TOPIC_TO_DASHBOARD = f"""
SELECT aspect, {sql.code_to_label("code")} AS sentiment_label, count(*) AS reviews FROM ({_SERVED_CODES}) GROUP BY ALL
"""

STREAM_EVENT_TIME_SENTIMENT = f"""
SELECT date_trunc('hour', sent_at) AS hour_start, aspect, count(*) AS reviews, {sql.OPINION_COUNTS}
FROM ({_SERVED_CODES}) GROUP BY 1, 2
"""

STREAM_TOPIC_HEALTH = f"""
SELECT topic_partition, deliveries, count(*) AS messages, deliveries - count(*) AS redeliveries,
       {sql.count_where("status != 'ok'")} AS rejected, min(topic_offset) AS first_offset,
       max(topic_offset) AS last_offset, last_offset - first_offset + 1 - count(*) AS lost_offsets,
       max(sent_at) AS latest_sent_at
FROM ({sql.MESSAGES})
JOIN (SELECT topic_partition, count(*) AS deliveries FROM review_messages GROUP BY ALL) USING (topic_partition)
GROUP BY topic_partition, deliveries
"""

STREAM_DASHBOARD_COUNTS = f"""
SELECT date_trunc('minute', processed_at) AS minute_start, aspect,
       coalesce({sql.code_to_label("code")}, 'Invalid') AS sentiment_label, count(*) AS reviews
FROM ({sql.TIMESTAMPED_CODES}) GROUP BY ALL
"""

STREAM_SENTIMENT_TREND = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, processed_at) - to_minutes(back) AS window_start, {sql.TREND_MEASURES}
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM scored_reviews WHERE processed_at IS NOT NULL) GROUP BY 1
"""

STREAM_LATEST_COMPLAINTS = f"""
SELECT aspect,
       (row_number() OVER (PARTITION BY aspect ORDER BY processed_at DESC NULLS LAST, id DESC))::INT AS position,
       id, review, processed_at
FROM ({sql.STORED_CODES}) WHERE code = 0 QUALIFY position <= 20
"""

STREAM_LIVE_ACCURACY = f"SELECT * EXCLUDE (f1_score) FROM ({sql.aspect_scores(sql.LOGGED_PAIRS, 'model_name')})"
