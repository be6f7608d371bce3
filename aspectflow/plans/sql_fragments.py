"""Building blocks of the DuckDB statements that the built-in queries are tested against."""

from aspectflow.functions.lexicon import VIETNAMESE, Lexicon
from aspectflow.plans.defaults import REPORT_TIME
from aspectflow.schema import ASPECTS

AS_OF = f"TIMESTAMP '{REPORT_TIME}'"


def for_each_aspect(template: str, separator: str = ", ") -> str:
    """Render the template per aspect and join the results; ``{a}`` is the aspect name, ``{n}`` its 1-based index."""
    return separator.join(
        template.format(a=aspect, n=index) for index, aspect in enumerate(ASPECTS, 1)
    )


def unpivot_aspects(**columns: str) -> str:
    """Build SELECT expressions that unpivot to one row per ``aspect``; values are ``for_each_aspect`` templates."""
    templates = {"aspect": "'{a}'", **columns}
    return ", ".join(
        f"unnest([{for_each_aspect(template)}]) AS {name}"
        for name, template in templates.items()
    )


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def code_to_label(code: str) -> str:
    return f"CASE {code} WHEN -1 THEN 'None' WHEN 0 THEN 'Negative' WHEN 1 THEN 'Positive' WHEN 2 THEN 'Neutral' END"


def words(text: str, lexicon: Lexicon = VIETNAMESE) -> str:
    """Build an expression that splits text into lowercase words.

    The dotted capital I is replaced first: DuckDB lowercases it to one character, whereas Unicode adds a combining dot.
    """
    return f"regexp_extract_all(lower(replace(coalesce({text}, ''), 'İ', 'i ')), '[{lexicon.alphabet}]+')"


def replace_slang(word: str, lexicon: Lexicon = VIETNAMESE) -> str:
    cases = " ".join(
        f"WHEN '{slang_term}' THEN '{replacement}'"
        for slang_term, replacement in lexicon.slang.items()
    )
    return f"CASE {word} {cases} ELSE {word} END"


def tokens(text: str, lexicon: Lexicon = VIETNAMESE) -> str:
    normalized_words = f"list_transform({words(text, lexicon)}, lambda w: {replace_slang('w', lexicon)})"
    return f"list_filter({normalized_words}, lambda t: t NOT IN {tuple(lexicon.stopwords)})"


ID_HASH = "('0x' || substr(md5(review_id || ':42'), 1, 8))::BIGINT"
DATASET_SPLIT = f"if({ID_HASH} % 100 < 20, 'validation', 'train')"

OPINION_COUNTS = ", ".join(
    f"{count_where(f'code = {code}')} AS {name}"
    for name, code in (("positive", 1), ("negative", 0), ("neutral", 2))
)
TREND_MEASURES = (
    ", ".join(
        f"avg(pred_{a}) FILTER (pred_{a} >= 0) AS avg_{a}"
        for a in ("price", "quality", "general")
    )
    + ", count(*) AS review_count"
)
PIVOTED_CODES = for_each_aspect("max(pred) FILTER (aspect = '{a}') AS pred_{a}")

STORED_CODES = f"SELECT id, review, processed_at, {unpivot_aspects(code='pred_{a}')} FROM scored_reviews"
TIMESTAMPED_CODES = f"SELECT * FROM ({STORED_CODES}) WHERE processed_at IS NOT NULL"


def valid_labels(table: str) -> str:
    return f"SELECT * FROM (SELECT *, {unpivot_aspects(label='label_{a}')} FROM {table}) WHERE label BETWEEN -1 AND 2"


MESSAGES = """
SELECT *, CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'no_payload' WHEN NOT is_object THEN 'not_object'
               WHEN review IS NULL THEN 'no_review' ELSE 'ok' END AS status
FROM (SELECT *, CASE WHEN is_object THEN json_extract_string(body, '$.review') END AS review
      FROM (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
            FROM (SELECT DISTINCT *, try(decode(payload)) AS body FROM review_messages)))
"""
TOPIC_REVIEWS = f"SELECT topic_partition, topic_offset, sent_at, review FROM ({MESSAGES}) WHERE status = 'ok'"

LATEST_VERSION = "SELECT * FROM model_versions ORDER BY created_at DESC NULLS LAST, version DESC LIMIT 1"
PRODUCTION_VERSION = LATEST_VERSION.replace("ORDER BY", "WHERE is_production ORDER BY")
LOADABLE_MODEL_PATHS = """
SELECT model_path FROM model_artifacts
WHERE network_file IS NOT NULL OR model_path IN (SELECT model_path FROM model_weights)
"""

SAVED_VOCABULARIES = """
SELECT model_path, token, max(position - 1)::INT AS token_id
FROM (SELECT model_path, unnest(vocab) AS token, generate_subscripts(vocab, 1) AS position FROM model_artifacts)
WHERE token IS NOT NULL GROUP BY ALL
"""

FITTED_VOCABULARY = f"""
SELECT token, (row_number() OVER (ORDER BY count(*) DESC, token DESC) + 1)::INT AS token_id, count(*) AS freq
FROM (SELECT unnest({tokens("review")}) AS token FROM train_reviews WHERE {DATASET_SPLIT} = 'train')
GROUP BY token QUALIFY token_id < 10000
"""


def predict_linear_codes(reviews_table: str, model_paths: str) -> str:
    """Build a query scoring each distinct text with the loadable linear models: ``model_path, text, aspect, pred``."""
    weight_sums = ", ".join(
        f"coalesce(sum(w_{name}), 0)"
        for name in ("none", "negative", "positive", "neutral")
    )
    return f"""
    WITH texts AS (SELECT text, {tokens("text")} AS tokens
                   FROM (SELECT DISTINCT coalesce(review, '') AS text FROM {reviews_table})),
    models AS (SELECT model_path, max_length FROM model_artifacts
               WHERE network_file IS NULL AND model_path IN ({LOADABLE_MODEL_PATHS}) AND model_path IN ({model_paths})),
    features AS (SELECT model.model_path, text, unnest(list_append(tokens[1:model.max_length], NULL)) AS token
                 FROM (SELECT *, unnest((SELECT list(models) FROM models)) AS model FROM texts)),
    ids AS (SELECT model_path, text, if(token IS NULL, NULL, coalesce(token_id, 1)) AS token_index, {unpivot_aspects()}
            FROM features LEFT JOIN ({SAVED_VOCABULARIES}) USING (model_path, token)),
    scored AS (SELECT model_path, text, aspect, [{weight_sums}] AS scores
               FROM ids LEFT JOIN model_weights USING (model_path, aspect, token_index)
               GROUP BY model_path, text, aspect)
    SELECT model_path, text, aspect, (list_position(scores, list_max(scores)) - 2)::INT AS pred FROM scored
    """


def labelled_test_pairs(model_paths: str) -> str:
    """Build a query that joins valid test labels to the predictions of each given linear model."""
    return f"""
    SELECT model_path, review, labels.aspect, label, pred
    FROM ({valid_labels("test_reviews")}) labels JOIN ({predict_linear_codes("test_reviews", model_paths)}) codes
      ON codes.text = coalesce(review, '') AND codes.aspect = labels.aspect
    """


IS_COMPLETE = """coalesce(len(probs) = 8 AND len(list_filter(probs,
    lambda head: len(head) = 4 AND len(list_filter(head, lambda p: p BETWEEN 0 AND 1)) = 4)) = 8, false)"""

LOGGED_PAIRS = f"""
SELECT model_name, review_id, review, aspect, label, (list_position(head, list_max(head)) - 2)::INT AS pred,
       list_max(head) AS confidence, head[label + 2] AS label_probability
FROM (SELECT model_name, review_id, {unpivot_aspects(head="probs[{n}]")}
      FROM (SELECT DISTINCT * FROM model_outputs) WHERE {IS_COMPLETE})
JOIN ({valid_labels("test_reviews")}) USING (review_id, aspect)
"""


def aspect_scores(pairs_query: str, group_key: str) -> str:
    """Build a query that computes ``pairs, correct, accuracy, f1_score`` per grouping key and aspect."""
    return f"""
    SELECT {group_key}, aspect, sum(support)::BIGINT AS pairs, sum(hits)::BIGINT AS correct,
           sum(hits) / sum(support) AS accuracy,
           sum(if(support = 0, 0, support * 2 * hits / (support + predicted)) ORDER BY code) / sum(support) AS f1_score
    FROM (SELECT {group_key}, aspect, code, {count_where("label = code")} AS support,
                 {count_where("pred = code")} AS predicted, {count_where("label = code AND pred = code")} AS hits
          FROM (SELECT *, unnest([-1, 0, 1, 2]) AS code FROM ({pairs_query})) GROUP BY ALL)
    GROUP BY ALL
    """
