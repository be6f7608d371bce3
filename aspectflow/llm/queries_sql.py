"""DuckDB SQL for the corpus queries. It compares raw text rather than hashes and is only suitable for small tables."""

from string import ascii_lowercase, ascii_uppercase

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TRIM_PATTERN = r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$"

_DOCS_SQL = "SELECT doc_id, coalesce(max(text), '') AS text FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id"

_LINES_SQL = """
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM docs)
"""


def _ascii_lower_sql(text_expr: str) -> str:
    return f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _phrases_sql(table: str, text_expr: str, pattern: str, ngram_size: int) -> str:
    """Build SQL for one row per ``word``, with the ``phrase`` of up to ``ngram_size`` words starting at ``place``."""
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER in_order" for offset in range(ngram_size)
    )
    return f"""
    SELECT *, concat_ws(' ', {lead_exprs}) AS phrase
    FROM (
        SELECT * EXCLUDE words, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
        FROM (
            SELECT * EXCLUDE text, row_number() OVER () AS text_id, regexp_extract_all({text_expr}, '{pattern}') AS words
            FROM {table}
        )
    )
    WINDOW in_order AS (PARTITION BY text_id ORDER BY place)
    """


NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE docs AS ({_DOCS_SQL}), shingles AS (
    SELECT DISTINCT doc_id, phrase FROM ({_phrases_sql("docs", _ascii_lower_sql("text"), _WORD_PATTERN, 4)})
    WHERE place <= greatest(n_words - 3, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized one JOIN sized other ON one.phrase = other.phrase AND one.doc_id != other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM docs
    UNION SELECT reach.doc_id, partner FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = docs.doc_id) AS n_shingles,
    (SELECT min(reached) FROM reach WHERE reach.doc_id = docs.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = docs.doc_id) AS n_links
FROM docs
"""

URL_VERDICTS = f"""
WITH rules (domain, prefix, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts FROM pages
), addresses AS (
    SELECT page_id, {_ascii_lower_sql("parts.host")} AS host, parts.path AS path FROM parsed
)
SELECT page_id, host, path,
    arg_max(domain || prefix, length(domain || prefix)) AS rule,
    coalesce(arg_max(verdict, length(domain || prefix)), 'allow') AS verdict
FROM addresses LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""

COMMON_LINE_REMOVAL = f"""
WITH docs AS ({_DOCS_SQL}), keyed AS (
    SELECT *, regexp_replace({_ascii_lower_sql("line")}, '{_TRIM_PATTERN}', '', 'g') AS key FROM ({_LINES_SQL})
), judged AS (
    SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS is_common FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_common) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_common), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

# The columns of ``benchmark_overlap`` that count exact matches.
EXACT_BENCHMARK_OVERLAP = f"""
WITH docs AS ({_DOCS_SQL}), words AS ({_phrases_sql("docs", _ascii_lower_sql("text"), _TERM_PATTERN, 10)}), windows AS (
    SELECT item_id, word, phrase, least(n_words, 10) AS length FROM ({_phrases_sql("benchmark", _ascii_lower_sql("text"), _TERM_PATTERN, 10)})
    WHERE place <= greatest(n_words - 9, 1)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(place, place + length)) AS hit
    FROM words JOIN windows ON words.word = windows.word AND starts_with(words.phrase || ' ', windows.phrase || ' ')
), sizes AS (
    SELECT doc_id, count(word) AS n_words FROM docs LEFT JOIN words USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM sizes LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

# The columns of ``quality_verdicts`` that do not depend on labels.
QUALITY_COUNTS = f"""
WITH docs AS ({_DOCS_SQL}), repeated AS (
    SELECT doc_id, place FROM ({_phrases_sql("docs", "text", _WORD_PATTERN, 3)})
    WHERE place <= n_words - 2 QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeat_words AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 3)) FROM repeated
), worded_lines AS (
    SELECT * FROM ({_LINES_SQL}) WHERE regexp_matches(line, '{_WORD_PATTERN}')
), counts AS (
    SELECT doc_id,
        len(regexp_extract_all(text, '{_WORD_PATTERN}')) AS n_words,
        length(text) - length(regexp_replace(text, '{_WORD_PATTERN}', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        (SELECT count(*) - count(DISTINCT line) FROM worded_lines own WHERE own.doc_id = docs.doc_id) AS n_dup_lines,
        (SELECT count(*) FROM repeat_words own WHERE own.doc_id = docs.doc_id) AS n_repeat_words
    FROM docs
)
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM counts
"""
