import re
from random import Random

from aspectflow.cluster import create_local_dataframe
from aspectflow.llm import queries
from aspectflow.llm.url_filter import drop_blocked, evaluate_url_rules
from tests.llm.support import lower
from tests.support import assert_same_rows, physical_plan, read_records

PAGES = "page_id long, url string, host int, key int"
RULES = "host string, path string, verdict string"


def expected_verdict(page_id, url, rules, default="allow"):
    host, path = re.search(
        "://([^/?#]*)([^?#]*)", url if "://" in (url or "") else "://"
    ).groups()
    host = lower(host)
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, default=(0, 0, None, default))[2:],
    )


def run_url_filter(spark, pages, rules, default="allow"):
    pages_with_conflicting_columns = [(*page, 0, 0) for page in pages]
    return evaluate_url_rules(
        create_local_dataframe(spark, pages_with_conflicting_columns, PAGES),
        create_local_dataframe(spark, rules, RULES),
        default,
    )


def test_url_verdicts_match_brute_force(spark, small_dir):
    verdicts_df = queries.url_verdicts(spark, small_dir)
    pages = read_records(small_dir, "pages")
    assert_same_rows(
        verdicts_df,
        [
            expected_verdict(page["page_id"], page["url"], queries.URL_RULES)
            for page in pages
        ],
    )
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", physical_plan(verdicts_df)
    )


def test_nested_rules_apply_across_range_partitions_with_skewed_urls(spark):
    rng = Random(0)

    def random_host(max_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )

    def random_path(max_parts):
        return "/" + "".join(
            rng.choices(["x", "/", "😀", "y" * 150], k=rng.randint(0, max_parts))
        )

    rules = [
        (random_host(3), random_path(3), rng.choice(["allow", "block"]))
        for _ in range(250)
    ]
    pages = list(
        enumerate(
            [f"http://{random_host(4)}{random_path(5)}" for _ in range(1_000)]
            + ["http://a.b/x"] * 500
        )
    )
    assert_same_rows(
        run_url_filter(spark, pages, rules, "block"),
        [expected_verdict(*page, rules, "block") for page in pages],
    )


def test_handles_edge_case_urls_and_rules(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "x://WWW.Example.COM/en/A?b#c",
        "x://example.com",
        "x://notexample.com/en/",
    ]
    urls += ["x://É.org?/en/", "x://a.net/go/x://example.com/en/"]
    rules = [
        *queries.URL_RULES,
        ("ORG", None, None),
        (None, "/", "block"),
        ("net", "/go", "allow"),
    ]
    rules += [("net", "/go", "block")]
    assert_same_rows(
        run_url_filter(
            spark,
            [*enumerate(urls), (3, urls[3]), (None, "x://m.example.com/en/")],
            rules,
        ),
        [
            *((page_id, "", "", None, "allow") for page_id in range(3)),
            (3, "www.example.com", "/en/A", "www.example.com/en/", "allow"),
            (4, "example.com", "", None, "allow"),
            (5, "notexample.com", "/en/", "com/", "allow"),
            (6, "É.org", "", "org", "block"),
            (7, "a.net", "/go/x://example.com/en/", "net/go", "block"),
            (None, "m.example.com", "/en/", "example.com/en/", "block"),
        ],
    )


def test_handles_empty_tables(spark):
    assert run_url_filter(spark, [], queries.URL_RULES).count() == 0
    assert_same_rows(
        run_url_filter(spark, [(1, "x://a/b")], []), [(1, "a", "/b", None, "allow")]
    )


def test_drops_blocked_rows_and_preserves_allowed_rows(spark):
    allowed = [
        (1, "http://a.example/", 1, "x"),
        (1, "http://a.example/", 1, "x"),
        (None, None, 2, None),
    ]
    blocked = [
        (1, "http://a.example/ads/", 3, "y"),
        (None, "http://B.a.example/ads/1", 4, "z"),
    ]
    pages_df = create_local_dataframe(
        spark, allowed + blocked, "page_id long, url string, row int, host string"
    )
    rules_df = create_local_dataframe(
        spark,
        [("a.example", "/ads/", "block")],
        "host string, path string, verdict string",
    )
    filtered_df = drop_blocked(pages_df, rules_df)
    assert filtered_df.columns == pages_df.columns
    assert list(map(tuple, filtered_df.orderBy("row").collect())) == allowed
