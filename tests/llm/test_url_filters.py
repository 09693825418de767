"""Tests for URL filtering against brute-force rule matching. All URLs are synthetic."""

import random
import re

import duckdb

from chartspark.llm import queries, queries_sql, url_filters
from tests.llm.support import write_corpus
from tests.support import assert_rows_equal, get_executed_plan, make_df

PAGES_SCHEMA = "page_id long, url string"
URL_CASES = [
    (
        "http://WWW.Example.COM/en/a?/b",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "https://m.example.com/en/#top",
        "m.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("https://example.com", "example.com", "", None, "allow"),
    ("https://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("ftp://net/es/\nx", "net", "/es/\nx", "net/es/", "block"),
    ("http://É.org?to=http://a.net/fr/", "É.org", "", None, "allow"),
    ("http://casino.example.org/", "casino.example.org", "/", None, "block"),
    ("http://casino.com/", "casino.com", "/", "com/", "allow"),
    ("example.com/en/", "", "", None, "allow"),
    (":///en/", "", "/en/", None, "allow"),
    (
        f"http://a.net/fr/{'x/' * 50_000}",
        "a.net",
        f"/fr/{'x/' * 50_000}",
        "net/fr/",
        "block",
    ),
    (None, "", "", None, "allow"),
]


def compile_rules(spark, sites=(), patterns=()):
    sites_df = make_df(spark, "verdict string, host string, path string", sites)
    patterns_df = make_df(spark, "verdict string, pattern string", patterns)
    return url_filters.compile_site_rules(sites_df).union(
        url_filters.compile_pattern_rules(patterns_df)
    )


def reference_decision(url, sites, patterns):
    host, path, suffix = re.fullmatch(r"http://([^/?#]*)([^?#]*)(.*)", url).groups()
    matches = [
        (True, len(site + path_prefix), verdict == "block", site + path_prefix, verdict)
        for verdict, site, path_prefix in sites
        if f".{host.lower()}".endswith(f".{site}") and path.startswith(path_prefix)
    ]
    wildcards = {"*": ".*", "^": "(?:[^a-z0-9]|^|$)"}
    matches += [
        (False, len(pattern), verdict == "block", pattern, verdict)
        for verdict, pattern in patterns
        if re.search(
            "".join(wildcards.get(c, re.escape(c)) for c in pattern),
            host + path + suffix,
            re.I,
        )
    ]
    return max(matches)[-2:] if matches else (None, "allow")


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(0)

    def random_text(fragments, max_fragments, separator=""):
        return separator.join(rng.choices(fragments, k=rng.randint(1, max_fragments)))

    def random_host():
        return random_text(["ad", "ads", "a-d", "é", "net", "org"], 3, ".")

    fragments = ["ad", "Ads", "1", "/", "/", ".", "(", "+", "\\E", "é"]
    verdicts = ["allow", "block"]
    sites = [
        (rng.choice(verdicts), random_host(), f"/{random_text(fragments, 3)}"[: n % 9])
        for n in range(40)
    ]
    patterns = [
        (rng.choice(verdicts), random_text([*fragments, *"*^^?"], 6))
        for _ in range(150)
    ]
    urls = [
        f"http://{random_host().title()}/{random_text([*fragments, '?'], 9)}"
        for _ in range(1500)
    ]
    urls = [url.replace("É", "é") for url in urls]
    result_df = url_filters.judge_urls(
        make_df(spark, PAGES_SCHEMA, [(None, url) for url in urls]),
        compile_rules(spark, sites, patterns),
    )
    expected = [(url, *reference_decision(url, sites, patterns)) for url in urls]
    assert len({rule for _, rule, _ in expected}) > 50
    assert_rows_equal(result_df.select("url", "rule", "verdict"), expected)


def test_multiple_wildcards_avoid_catastrophic_backtracking(spark):
    near_miss_url = f"http://end.example{'/a/b/c' * 20_000}"
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(1, near_miss_url), (2, f"{near_miss_url}/end")]
    )
    result_df = url_filters.judge_urls(
        pages_df, compile_rules(spark, patterns=[("block", "/a*/b*/c*^end^")])
    )
    assert_rows_equal(
        result_df.select("page_id", "verdict"), [(1, "allow"), (2, "block")]
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    urls = [
        "http://shop.example.com/x/",
        "http://example.com/x/",
        "http://example.org/tr",
    ]
    sites = [("shop.example.com", "/x/"), ("example.com", "/zz"), (None, "")]
    rules_df = compile_rules(
        spark,
        [("block", *site) for site in sites],
        [("block", "/x/*zz.org^"), ("block", "track*"), ("block", None), (None, "/x/")],
    )
    index_df = url_filters.index_rules(
        rules_df, make_df(spark, PAGES_SCHEMA, list(enumerate(urls)))
    )
    assert_rows_equal(index_df.select("token"), [("shop",), ("com",), ("org",), ("",)])


def test_query_matches_expected_verdicts_and_reference_sql(spark, sample_dir, tmp_path):
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(n, row[0]) for n, row in enumerate(URL_CASES)] * 2
    )
    cases_dir = write_corpus(tmp_path, pages=pages_df.toArrow())
    assert_rows_equal(
        queries.url_verdicts(spark, cases_dir).drop("pattern"),
        [(n, *row[1:]) for n, row in enumerate(URL_CASES)] * 2,
    )
    for data_dir in (sample_dir, cases_dir):
        with duckdb.connect() as connection:
            connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
            expected = connection.sql(queries_sql.URL_VERDICTS).to_arrow_table()
        assert_rows_equal(queries.url_verdicts(spark, data_dir), expected)


def test_plan_has_no_python_udf_cross_join_or_html_column(spark, sample_dir):
    plan = get_executed_plan(queries.url_verdicts(spark, sample_dir))
    assert not re.search(
        "Python|Pandas|Arrow|RDD|CartesianProduct|NestedLoop|html", plan
    )
