"""DuckDB equivalents of the ``complaints`` queries that can be expressed in SQL."""

from aspectflow.plans import sql_fragments as sql

COMPLAINT_SPIKES = f"""
WITH hourly AS (
    SELECT date_trunc('hour', processed_at) AS hour_start, aspect, count(*) AS reviews,
           {sql.count_where("code = 0")} AS negative
    FROM ({sql.TIMESTAMPED_CODES}) GROUP BY ALL),
compared AS (
    SELECT this.*, sum(earlier.reviews)::BIGINT AS baseline_reviews, sum(earlier.negative)::BIGINT AS baseline_negative
    FROM hourly this JOIN hourly earlier ON earlier.aspect = this.aspect
     AND earlier.hour_start >= this.hour_start - INTERVAL 168 HOUR AND earlier.hour_start < this.hour_start
    GROUP BY ALL)
SELECT *, (negative / reviews) / (nullif(baseline_negative, 0) / baseline_reviews) AS rate_ratio
FROM compared WHERE negative >= 5 AND negative * baseline_reviews >= 3 * baseline_negative * reviews
"""

COMPLAINT_PHRASES = f"""
WITH phrases AS (
    SELECT *, unnest(list_distinct(list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1])))
              AS phrase
    FROM (SELECT *, {sql.tokens("review")} AS tokens FROM scored_reviews)),
counts AS (
    SELECT aspect, phrase, count(*) AS reviews, {sql.count_where("code = 0")} AS negative,
           negative / (reviews + 20) AS typicality
    FROM (SELECT phrase, {sql.unpivot_aspects(code="pred_{a}")} FROM phrases) GROUP BY aspect, phrase HAVING negative >= 2)
SELECT aspect,
       (row_number() OVER (PARTITION BY aspect ORDER BY typicality DESC, negative DESC, phrase))::INT AS position,
       phrase, reviews, negative, typicality
FROM counts QUALIFY position <= 20
"""

FREQUENT_OPINION_SETS = f"""
WITH RECURSIVE held AS (
    SELECT id, place, aspect || '=' || {sql.code_to_label("code")} AS opinion,
           count(*) OVER (PARTITION BY aspect, code) / (SELECT count(*) FROM scored_reviews) AS own_support
    FROM (SELECT id, {sql.unpivot_aspects(code="pred_{a}", place="{n}")} FROM scored_reviews) WHERE code BETWEEN 0 AND 2),
subsets AS (
    SELECT id, place, opinion AS opinions, 1 AS set_size, own_support AS expected FROM held
    UNION ALL
    SELECT held.id, held.place, opinions || ',' || opinion, set_size + 1, expected * own_support
    FROM subsets JOIN held ON held.id = subsets.id AND held.place > subsets.place)
SELECT opinions, set_size, count(*) AS reviews, count(*) / (SELECT count(*) FROM scored_reviews) AS support,
       count(*) / (SELECT count(*) FROM scored_reviews) / any_value(expected) AS lift
FROM subsets GROUP BY opinions, set_size HAVING count(*) * 200 >= (SELECT count(*) FROM scored_reviews)
"""
