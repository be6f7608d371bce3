"""DuckDB equivalents of the ``reports`` queries."""

from aspectflow.operators.dashboard import ASPECT_HEADINGS
from aspectflow.plans import sql_fragments as sql
from aspectflow.schema import PRED_COLUMNS


def _within_last_hours(hours: int | str) -> str:
    return f"processed_at >= {sql.AS_OF} - to_hours({hours})"


def _review_totals_sql(condition: str) -> str:
    codes = {"positive": 1, "negative": 0, "neutral": 2}
    predicates = {
        "total": "true",
        **{sentiment: f"pred_general = {code}" for sentiment, code in codes.items()},
    }
    return ", ".join(
        f"(SELECT count(*) FROM scored_reviews WHERE {condition} AND {predicate}) AS {prefix}_reviews"
        for prefix, predicate in predicates.items()
    )


def _trend_sql(hours: int) -> str:
    return f"""
    SELECT date_trunc('minute', processed_at) AS time, {sql.TREND_MEASURES}
    FROM scored_reviews WHERE {_within_last_hours(hours)} GROUP BY 1
    """


SENTIMENT_DISTRIBUTION = f"""
SELECT hours, aspect, code AS sentiment, {sql.code_to_label("code")} AS sentiment_label, count(*) AS count
FROM (SELECT *, unnest([1, 6, 12, 24, 168, 720]) AS hours FROM ({sql.STORED_CODES}))
WHERE {_within_last_hours("hours")} GROUP BY ALL
"""

SENTIMENT_TREND = _trend_sql(720)

OVERALL_STATS = f"""
SELECT preset, hours, {_review_totals_sql(_within_last_hours("hours"))}
FROM (VALUES ('1 hour', 1), ('6 hours', 6), ('12 hours', 12), ('24 hours', 24), ('7 days', 168), ('30 days', 720),
             ('all time', 24)) presets(preset, hours)
"""

ASPECT_COMPARISON = f"SELECT aspect, {sql.OPINION_COUNTS} FROM ({sql.STORED_CODES}) WHERE {_within_last_hours(24)} GROUP BY aspect"

SENTIMENT_SHARE = f"""
SELECT aspect, {sql.code_to_label("code")} AS sentiment_label, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY aspect) AS share
FROM ({sql.STORED_CODES}) WHERE {_within_last_hours(24)} AND code BETWEEN -1 AND 2 GROUP BY aspect, code
"""

RECENT_REVIEWS = """
SELECT (row_number() OVER (ORDER BY processed_at DESC NULLS LAST, id DESC))::INT AS position, *
FROM scored_reviews QUALIFY position <= 20
"""

REFRESH_DASHBOARD = f"""
SELECT 'totals' AS panel, 'all' AS item,
       unnest(['total_reviews', 'positive_reviews', 'negative_reviews', 'neutral_reviews']) AS measure,
       unnest([total_reviews, positive_reviews, negative_reviews, neutral_reviews])::DOUBLE AS value
FROM (SELECT {_review_totals_sql(_within_last_hours(24))})
UNION ALL
SELECT 'trend', strftime(time, '%Y-%m-%d %H:%M'), unnest(['review_count', 'avg_price', 'avg_quality', 'avg_general']),
       unnest([review_count, avg_price, avg_quality, avg_general])
FROM ({_trend_sql(24)})
UNION ALL
SELECT 'aspects', aspect, {sql.code_to_label("shown")}, {sql.count_where("code = shown")}
FROM (SELECT *, unnest([-1, 0, 1, 2]) AS shown FROM ({sql.STORED_CODES})) WHERE {_within_last_hours(24)} GROUP BY aspect, shown
UNION ALL
SELECT 'recent', id::VARCHAR, 'position', position FROM ({RECENT_REVIEWS})
"""

SENTIMENT_ROLLUP = f"""
SELECT CASE WHEN hour IS NOT NULL THEN 'hour' WHEN day IS NOT NULL THEN 'day' ELSE 'total' END AS grain,
       coalesce(hour, day, 'all') AS period, coalesce(aspect, 'all') AS aspect, count(DISTINCT id) AS reviews,
       count(DISTINCT id) FILTER (code BETWEEN 0 AND 2) AS mentioning_reviews, {sql.OPINION_COUNTS}
FROM (SELECT *, strftime(processed_at, '%Y-%m-%d') AS day, strftime(processed_at, '%Y-%m-%d %H') AS hour
      FROM ({sql.TIMESTAMPED_CODES})) codes
GROUP BY ROLLUP (day, hour), ROLLUP (codes.aspect) HAVING count(*) > 0
"""

WEEK_OVER_WEEK_COMPLAINTS = f"""
WITH weekly AS (
    SELECT date_trunc('week', processed_at)::DATE AS week_start, aspect,
           {sql.count_where("code BETWEEN 0 AND 2")} AS mentions, {sql.count_where("code = 0")} AS negative,
           negative / nullif(mentions, 0) AS negative_share
    FROM ({sql.TIMESTAMPED_CODES}) GROUP BY 1, 2)
SELECT this.*, earlier.negative_share AS previous_share, this.negative_share - earlier.negative_share AS share_change,
       CASE WHEN this.negative_share IS NOT NULL THEN (
           SELECT 1 + count(*) FROM weekly other
           WHERE other.week_start = this.week_start AND other.negative_share > this.negative_share)
       END::INT AS complaint_rank
FROM weekly this LEFT JOIN weekly earlier ON earlier.aspect = this.aspect AND earlier.week_start = this.week_start - 7
"""

ROLLING_NET_SENTIMENT = f"""
SELECT hour_end, series.aspect, {sql.count_where("code BETWEEN 0 AND 2")} AS mentions,
       {sql.count_where("code = 1")} AS positive, {sql.count_where("code = 0")} AS negative,
       (positive - negative) / nullif(mentions, 0) AS net_sentiment
FROM (SELECT {sql.AS_OF} - to_hours(back) AS hour_end, {sql.unpivot_aspects()} FROM range(720) hours(back)) series
LEFT JOIN ({sql.TIMESTAMPED_CODES}) codes
  ON codes.aspect = series.aspect AND processed_at >= hour_end - INTERVAL 24 HOUR AND processed_at < hour_end
GROUP BY 1, 2
"""

_LABELS = ", ".join(
    f'{sql.code_to_label(name)} AS "{heading}"'
    for name, heading in zip(PRED_COLUMNS, ASPECT_HEADINGS)
)

LABELLED_RECENT_REVIEWS = f"""
SELECT position, id, review AS "Review", {_LABELS}, processed_at AS "Time" FROM ({RECENT_REVIEWS})
"""
