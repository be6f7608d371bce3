"""DuckDB equivalents of the ``text`` plans."""

from aspectflow.functions.lexicon import VIETNAMESE
from aspectflow.plans import sql_fragments as sql
from aspectflow.plans.defaults import NETWORK
from aspectflow.plans.text import WESTERN_EUROPEAN


def _id_sequences(reviews_table: str, vocabulary_sql: str) -> str:
    """Build a query that returns ``review_id, input_ids`` from a table with ``tokens`` and ``max_length``."""
    return f"""
    SELECT review_id, list(if(token IS NULL, 0, coalesce(token_id, 1))::BIGINT ORDER BY slot) AS input_ids
    FROM (SELECT review_id, unnest(range(max_length)) AS slot, unnest(tokens[1:max_length]) AS token FROM {reviews_table})
    LEFT JOIN ({vocabulary_sql}) USING (token) GROUP BY review_id
    """


_NORMALIZED = "coalesce(array_to_string(tokens, ' '), '') AS normalized, len(tokens)::INT AS token_count"

CLEAN_REVIEW_TEXT = f"""
SELECT review_id, coalesce(array_to_string(words, ' '), '') AS cleaned, words
FROM (SELECT review_id, {sql.words("review")} AS words FROM train_reviews)
"""

NORMALIZE_REVIEWS = f"SELECT id, {_NORMALIZED} FROM (SELECT id, {sql.tokens('review')} AS tokens FROM scored_reviews)"

NORMALIZE_WITH_CUSTOM_LEXICON = f"""
SELECT doc_id, {_NORMALIZED} FROM (SELECT doc_id, {sql.tokens("text", WESTERN_EUROPEAN)} AS tokens FROM documents)
"""

TRACE_TEXT_STEPS = f"""
SELECT review_id, lower(replace(coalesce(review, ''), 'İ', 'i' || chr(775))) AS folded,
       regexp_replace(folded, '[^{VIETNAMESE.alphabet}]', ' ', 'g') AS letters,
       trim(regexp_replace(letters, ' +', ' ', 'g')) AS cleaned,
       array_to_string(list_transform(split(cleaned, ' '), lambda w: {sql.replace_slang("w")}), ' ') AS expanded,
       coalesce(array_to_string({sql.tokens("review")}, ' '), '') AS normalized
FROM test_reviews
"""

LEXICON_RULE_USAGE = f"""
WITH used AS (SELECT id, unnest({sql.words("review")}) AS word FROM scored_reviews),
firings AS (SELECT id, 'slang' AS kind, word FROM used
            UNION ALL SELECT id, 'stopword', {sql.replace_slang("word")} FROM used),
rules AS (SELECT 'slang' AS kind, unnest({list(VIETNAMESE.slang)}) AS word
          UNION ALL SELECT 'stopword', unnest({list(VIETNAMESE.stopwords)}))
SELECT kind, word, count(id) AS occurrences, count(DISTINCT id) AS reviews
FROM rules LEFT JOIN firings USING (kind, word) GROUP BY ALL
"""

VOCABULARY_FROM_LIST = sql.SAVED_VOCABULARIES

HOLDOUT_SPLIT = f"SELECT review_id, {sql.DATASET_SPLIT} AS side FROM train_reviews"

FIT_VOCABULARY = sql.FITTED_VOCABULARY

ENCODE_REVIEW_IDS = f"""
WITH reviews AS (
    SELECT review_id, {sql.tokens("review")} AS tokens,
           (SELECT max_length FROM model_artifacts WHERE model_path = '{NETWORK}') AS max_length
    FROM test_reviews),
sequences AS ({_id_sequences("reviews", f"SELECT * FROM ({sql.SAVED_VOCABULARIES}) WHERE model_path = '{NETWORK}'")})
SELECT review_id, input_ids, len(tokens)::INT AS token_count, len(tokens) > max_length AS is_truncated
FROM reviews JOIN sequences USING (review_id)
"""

ENCODE_LABEL_TARGETS = f"""
SELECT review_id, aspect, CASE WHEN label BETWEEN -1 AND 2 THEN label + 1 END AS class_index,
       CASE WHEN label BETWEEN -1 AND 2 THEN [label = -1, label = 0, label = 1, label = 2]::FLOAT[] END AS target
FROM (SELECT review_id, {sql.unpivot_aspects(label="label_{a}")} FROM train_reviews)
"""

PREPARE_TRAINING_SET = f"""
WITH reviews AS (SELECT *, {sql.tokens("review")} AS tokens, 100 AS max_length FROM train_reviews),
sequences AS ({_id_sequences("reviews", sql.FITTED_VOCABULARY)})
SELECT review_id, {sql.DATASET_SPLIT} AS side, input_ids,
       [{sql.for_each_aspect("CASE WHEN label_{a} BETWEEN -1 AND 2 THEN label_{a} + 1 END")}] AS classes
FROM reviews JOIN sequences USING (review_id)
"""
