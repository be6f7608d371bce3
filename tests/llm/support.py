"""Helpers for building small test corpora. All texts are synthetic."""

import re
from collections.abc import Mapping
from random import Random

from pyspark.sql import DataFrame, SparkSession

from aspectflow.cluster import create_local_dataframe
from tests.support import records, read_records

Texts = Mapping[int, str | None]

# Column names that collide with those the operators use internally.
COLLIDING_COLUMNS = (
    "row",
    "rank",
    "size",
    "keep",
    "copies",
    "is_unwanted",
    "removed",
    "batch",
    "key",
    "a.b",
)
CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(
    f"`{name}` int" for name in COLLIDING_COLUMNS
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(seed: int, n_words: int) -> str:
    """Generate random words, so that texts with different seeds are unlikely to overlap."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklmnopqé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def edge_case_texts() -> dict[int, str | None]:
    """Return null, empty, whitespace-only, tiny, single-token and very long texts, keyed by negative ids."""
    texts = [
        None,
        "",
        " \t\n\r\v\f",
        "Ébène",
        "ébène",
        "a\u00a0b\x00c 😀",
        "x" * 70_000,
        random_text(-1, 30_000),
    ]
    return {-index: text for index, text in enumerate(texts, 1)}


def create_corpus(
    spark: SparkSession, texts: Texts, groups: Mapping[int, str | None] | None = None
) -> DataFrame:
    """Create a three-partition corpus with colliding column names and three extra rows that must not affect results.

    The extra rows are a null id, an exact duplicate, and a duplicate id with null text. ``groups`` populates both
    ``lang`` and ``source``.
    """
    pairs = list(texts.items())
    if pairs:
        pairs += [(None, pairs[0][1]), pairs[0], (pairs[0][0], None)]
    rows = [
        (
            doc_id,
            text,
            *[(groups or {}).get(doc_id)] * 2,
            *range(len(COLLIDING_COLUMNS)),
        )
        for doc_id, text in pairs
    ]
    return create_local_dataframe(spark, rows, CORPUS_SCHEMA).coalesce(3)


def read_document_texts(data_dir: str) -> dict[int, str | None]:
    return {row["doc_id"]: row["text"] for row in read_records(data_dir, "documents")}


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to one column's value, or to a tuple for several columns. Assert that ids are unique."""
    rows = records(df.select("doc_id", *columns))
    by_id = {
        row["doc_id"]: (
            tuple(row[name] for name in columns) if columns[1:] else row[columns[0]]
        )
        for row in rows
    }
    assert len(by_id) == len(rows)
    return by_id


def assert_preserves_columns(df: DataFrame) -> None:
    assert df.columns == ["doc_id", "text", "lang", "source", *COLLIDING_COLUMNS]
    assert tuple(df.first())[4:] == tuple(range(len(COLLIDING_COLUMNS)))
