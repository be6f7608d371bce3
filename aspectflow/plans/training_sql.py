"""DuckDB equivalents of the ``training`` plans that have a closed-form solution."""

from aspectflow.plans import sql_fragments as sql

FIT_NAIVE_BAYES = f"""
WITH vocabulary AS ({sql.FITTED_VOCABULARY}),
training AS (SELECT *, {sql.tokens("review")}[1:100] AS features FROM train_reviews WHERE {sql.DATASET_SPLIT} = 'train'),
labels AS ({sql.valid_labels("training")}),
priors AS (
    SELECT aspect, label, ln(count(*) / sum(count(*)) OVER (PARTITION BY aspect)) AS log_prior
    FROM labels GROUP BY aspect, label),
counts AS (SELECT *, count(*) AS seen FROM (SELECT aspect, label, unnest(features) AS token FROM labels) GROUP BY ALL)
SELECT aspect, label AS code, token, coalesce(seen, 0) AS occurrences,
       ln((occurrences + 1) / sum(coalesce(seen, 0) + 1) OVER (PARTITION BY aspect, label)) AS log_likelihood, log_prior
FROM (SELECT *, unnest((SELECT list(token) FROM vocabulary)) AS token FROM priors)
LEFT JOIN counts USING (aspect, label, token)
"""

SCORE_NAIVE_BAYES = f"""
WITH weights AS ({FIT_NAIVE_BAYES}),
terms AS (
    SELECT review_id, aspect, code, log_likelihood AS term
    FROM (SELECT review_id, unnest({sql.tokens("review")}[1:100]) AS token FROM test_reviews) JOIN weights USING (token)
    UNION ALL
    SELECT review_id,
           unnest((SELECT list(DISTINCT struct_pack(aspect, code, log_prior)) FROM weights), recursive := true)
    FROM test_reviews),
scores AS (
    SELECT review_id, aspect, code, sum(term) - max(sum(term)) OVER (PARTITION BY review_id, aspect) AS behind
    FROM terms GROUP BY review_id, aspect, code)
SELECT review_id, aspect, min(code) FILTER (behind = 0) AS pred, 1 / sum(exp(behind)) AS confidence
FROM scores GROUP BY ALL
"""

CROSS_VALIDATE_SMOOTHING = f"""
WITH reviews AS (SELECT *, {sql.ID_HASH} % 5 AS fold, {sql.tokens("review")}[1:100] AS features FROM train_reviews),
fitting AS (SELECT * FROM (SELECT *, unnest(range(5)) AS held_out FROM reviews) WHERE fold != held_out),
known AS (SELECT DISTINCT held_out AS fold, unnest(features) AS token FROM fitting),
classes AS (
    SELECT held_out AS fold, aspect, label AS code, sum(len(features)) AS total,
           ln(count(*) / sum(count(*)) OVER (PARTITION BY held_out, aspect)) AS log_prior,
           (SELECT count(*) FROM known WHERE known.fold = held_out) AS size
    FROM ({sql.valid_labels("fitting")}) GROUP BY held_out, aspect, label),
counts AS (
    SELECT *, count(*) AS seen
    FROM (SELECT held_out AS fold, aspect, label AS code, unnest(features) AS token
          FROM ({sql.valid_labels("fitting")}))
    GROUP BY ALL),
cases AS (
    SELECT review_id, fold, aspect, label, unnest(['0.1', '0.3', '1', '3']) AS smoothing
    FROM ({sql.valid_labels("reviews")})),
usable AS (
    SELECT review_id, token
    FROM (SELECT review_id, fold, unnest(features) AS token FROM reviews) JOIN known USING (fold, token)),
scores AS (
    SELECT review_id, aspect, smoothing, code, any_value(log_prior) + coalesce(sum(
               ln((coalesce(seen, 0) + smoothing::DOUBLE) / (total + smoothing::DOUBLE * size))
           ) FILTER (usable.token IS NOT NULL), 0) AS score
    FROM cases JOIN classes USING (fold, aspect) LEFT JOIN usable USING (review_id)
    LEFT JOIN counts USING (fold, aspect, code, token)
    GROUP BY review_id, aspect, smoothing, code),
posteriors AS (
    SELECT review_id, aspect, smoothing, code AS label,
           odds / sum(odds) OVER (PARTITION BY review_id, aspect, smoothing) AS posterior
    FROM (SELECT *, exp(score - max(score) OVER (PARTITION BY review_id, aspect, smoothing)) AS odds FROM scores)),
losses AS (
    SELECT aspect, smoothing, count(*) AS reviews, avg(-ln(greatest(coalesce(posterior, 0), 1e-7))) AS loss
    FROM cases LEFT JOIN posteriors USING (review_id, aspect, smoothing, label) GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY aspect ORDER BY round(loss, 12), smoothing::DOUBLE) = 1 AS is_best FROM losses
"""
