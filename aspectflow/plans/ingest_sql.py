"""DuckDB equivalents of the ``ingest`` queries that can be expressed in SQL."""

from aspectflow.plans.sql_fragments import MESSAGES, unpivot_aspects, count_where

AUDIT_LABELS = f"""
SELECT dataset, aspect, count(review_id) AS reviews, {count_where("label = -1")} AS not_mentioned,
       {count_where("label = 0")} AS negative, {count_where("label = 1")} AS positive,
       {count_where("label = 2")} AS neutral, count(review_id) - count(label) AS missing,
       {count_where("label NOT BETWEEN -1 AND 2")} AS invalid,
       greatest(not_mentioned, negative, positive, neutral) / nullif(reviews - missing - invalid, 0) AS majority_share
FROM (SELECT dataset, review_id, {unpivot_aspects(label="label_{a}")}
      FROM (VALUES ('train'), ('test')) datasets(dataset)
      LEFT JOIN (SELECT 'train' AS dataset, * FROM train_reviews UNION ALL SELECT 'test', * FROM test_reviews)
      USING (dataset))
GROUP BY dataset, aspect
"""

DECODE_REVIEW_MESSAGES = (
    f"SELECT topic_partition, topic_offset, status, review FROM ({MESSAGES})"
)
