"""Check the corpus queries against their DuckDB SQL equivalents. All texts and URLs are synthetic."""

import pytest

from aspectflow.cluster import create_local_dataframe
from aspectflow.llm import queries, queries_sql
from tests.llm.support import create_corpus, edge_case_texts, random_text
from tests.support import assert_same_rows, run_sql

SQL_STATEMENTS = {
    queries.near_duplicate_components: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.common_line_removal: queries_sql.COMMON_LINE_REMOVAL,
    queries.benchmark_overlap: queries_sql.EXACT_BENCHMARK_OVERLAP,
    queries.quality_verdicts: queries_sql.QUALITY_COUNTS,
}

URLS = [
    None,
    "example.com/en/",
    "http://example.com",
    "http://A.Example.COM/en/a?b#c",
    "http://www.example.com/en/",
    "http://badexample.com/en/",
    "http://É.example.net/es/",
    "http://example.net?next=http://example.net/fr/",
]


@pytest.fixture(scope="module")
def boundary_dir(spark, tmp_path_factory):
    """Edge-case texts plus boundary values: similarity of exactly 0.85, lines in 9 and 10 documents, 49 and 50 words."""
    texts = {
        1: random_text(1, 23),
        2: random_text(1, 20),
        3: random_text(2, 23),
        4: random_text(2, 19),
        5: random_text(3, 49),
        6: random_text(4, 50),
    }
    texts |= {
        7: "a b c\na b c\n\n\n<d> a b",
        8: random_text(5, 10),
        9: random_text(5, 9),
    }
    texts |= {
        doc_id: f"{random_text(doc_id, 5)}\n\tTen\r\n{'nine' if doc_id > 10 else 'ten'}\n"
        for doc_id in range(10, 20)
    }
    items = [
        (2, random_text(5, 12)),
        (10, random_text(5, 10)),
        (3, "A, b!"),
        (None, "ébène"),
        (4, None),
        (5, "?"),
    ]
    tables = {
        "documents": create_corpus(spark, texts | edge_case_texts()),
        "benchmark": create_local_dataframe(spark, items, "item_id long, text string"),
        "labels": create_local_dataframe(spark, [], "doc_id long, quality int"),
        "pages": create_local_dataframe(
            spark, [*enumerate(URLS), (None, URLS[3])], "page_id long, url string"
        ),
    }
    data_dir = tmp_path_factory.mktemp("boundaries")
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", SQL_STATEMENTS)
@pytest.mark.parametrize("folder", ["medium_dir", "boundary_dir"])
def test_query_matches_duckdb_sql(spark, request, folder, query):
    data_dir = request.getfixturevalue(folder)
    columns, expected = run_sql(data_dir, SQL_STATEMENTS[query])
    assert_same_rows(query(spark, data_dir).select(*columns), expected)
