"""Tests for URL filtering. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from stallbook.llm import queries
from stallbook.llm.settings import URL_RULES
from stallbook.llm.url_filter import UrlVocabulary, drop_blocked, classify_urls
from stallbook.llm.url_rules import ALLOW, BLOCK, UrlRule, find_matching_rules
from tests.support import (
    to_multiset,
    final_plan,
    make_df,
    collect_tuples,
    count_shuffled_rows,
    read_table_rows,
)

RULES_SCHEMA = "verdict string, host string, path string"


@pytest.fixture(params=["list", "table"])
def given_as(request, spark):
    return (
        list
        if request.param == "list"
        else lambda rules: make_df(spark, RULES_SCHEMA, rules)
    )


def pages(spark, urls):
    return make_df(spark, "page_id bigint, url string", list(enumerate(urls)))


def collect_verdicts(spark, urls, *columns, **options):
    return collect_tuples(
        classify_urls(pages(spark, urls), **options).orderBy("page_id"), *columns
    )


def test_longest_rule_matching_host_and_path_takes_precedence(spark, given_as):
    cases = {
        "http://A.Example.NET/en/X?q=/#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/en/porn": (
            "example.net",
            "/en/porn",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "x://net/": ("net", "/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://example.net:80/a": ("example.net:80", "/a", None, ALLOW),
        "http://planet/": ("planet", "/", None, ALLOW),
        "://É.org/fr/a\nb#c?d": ("É.org", "/fr/a\nb", "org/fr/", ALLOW),
        "a.com/?to=http://b.net/c://d": ("b.net", "/c://d", "net/", BLOCK),
        "http://porn.example.com/": ("porn.example.com", "/", None, BLOCK),
        "example.net/xxx": ("", "", None, BLOCK),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    actual = collect_verdicts(
        spark, cases, "host", "path", "rule", "verdict", rules=given_as(URL_RULES)
    )
    assert actual == list(cases.values())


def test_rule_length_ties_prefer_block_then_longer_host(spark, given_as):
    rules = [
        UrlRule(ALLOW, "A.b", "/"),
        UrlRule(BLOCK, "b", "/xy"),
        UrlRule(ALLOW, "b", "/zz"),
    ]
    actual = collect_verdicts(
        spark, ["s://a.b/xy", "s://a.b/zz"], "rule", "verdict", rules=given_as(rules)
    )
    assert actual == [("b/xy", BLOCK), ("a.b/", ALLOW)]


def test_rule_verdicts_match_brute_force_reference(spark, given_as, as_on_a_cluster):
    rng = random.Random(2)

    def random_host_path(max_parts):
        host = ".".join(
            rng.choices(["a", "b", "ab", "É", "😀", ""], k=rng.randint(1, max_parts))
        )
        return host, "/".join(
            ["", *rng.choices(["a", "A", "😀", ""], k=rng.randint(0, max_parts))]
        )

    candidates = [
        UrlRule(rng.choice([ALLOW, BLOCK]), *random_host_path(3)) for _ in range(120)
    ]
    rules = [rule for rule in candidates if rule.host]
    host_paths = [random_host_path(5) for _ in range(1500)]
    host_paths.append(("a." * 200_000 + rules[0].host, rules[0].path + "/a" * 200_000))

    def reference_verdict(host, path):
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        matches.sort(
            key=lambda rule: (len(rule.name), rule.verdict == BLOCK, len(rule.host))
        )
        return (matches[-1].name, matches[-1].verdict) if matches else (None, ALLOW)

    urls = [f"s://{host}{path}" for host, path in host_paths]
    actual = collect_verdicts(spark, urls, "rule", "verdict", rules=given_as(rules))
    assert (
        actual == [reference_verdict(*host_path) for host_path in host_paths]
        and len(set(actual)) > 30
    )


def test_host_with_many_rules_avoids_join_explosion(spark, as_on_a_cluster):
    site_df = spark.range(5000).selectExpr(
        "'big.test' AS host", "concat('/', id, '/') AS path"
    )
    matches_df = find_matching_rules(site_df, site_df.withColumn("verdict", lit(BLOCK)))
    assert (
        len(matches_df.collect()) == 5000
        and 0 < count_shuffled_rows(matches_df) < 10 * 5000
    )


def test_rules_table_may_be_empty_or_have_duplicates_nulls_and_extra_columns(spark):
    extra_columns = dict.fromkeys(
        ["place", "fit", "domain", "Rule", "start"], lit("mine")
    )
    pages_df = pages(
        spark, ["s://a.test/x", "s://a.test/x", "s://b.test", None]
    ).withColumns(extra_columns)
    rules_df = make_df(spark, RULES_SCHEMA, [(BLOCK, "A.test", None)] * 2).withColumns(
        extra_columns
    )
    from_table_df = classify_urls(pages_df, rules_df)
    from_list_df = classify_urls(pages_df, [UrlRule(BLOCK, "a.test")])
    assert from_table_df.columns == from_list_df.columns
    assert sorted(from_table_df.collect()) == sorted(from_list_df.collect())
    assert to_multiset(drop_blocked(pages_df, rules_df)) == to_multiset(
        pages_df.filter("page_id > 1")
    )
    assert to_multiset(drop_blocked(pages_df, rules_df.limit(0))) == to_multiset(
        pages_df
    )
    assert classify_urls(pages_df.limit(0), rules_df).collect() == []


@pytest.mark.parametrize(
    "rule", [("deny", "a"), (None, "a"), (BLOCK, ""), (BLOCK, None)]
)
def test_rejects_invalid_rule(spark, given_as, rule):
    with pytest.raises(ValueError, match="needs a host"):
        classify_urls(
            pages(spark, []), given_as([UrlRule(ALLOW, "a.test"), UrlRule(*rule)])
        )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://x.test/a/HENTAI2": (BLOCK, ["hentai"], []),
        "http://x.test/?q=%70orn": (BLOCK, ["porn"], []),
        "http://ｘｘｘ.test/": (BLOCK, ["xxx"], []),
        "http://x.test/cheap__pills": (BLOCK, ["cheap pills"], ["cheap", "pills"]),
        "http://casino.test/poker": (BLOCK, [], ["casino", "poker"]),
        "http://freecasinobonus.test/": (BLOCK, [], ["bonus", "casino", "free"]),
        "http://casino.test/casino/casino": (ALLOW, [], ["casino"]),
        "http://x.test/free-download": (ALLOW, [], ["download", "free"]),
        "http://essex.test/alphabet/milford/sextant/hotel": (ALLOW, [], []),
        f"http://{'a.' * 500_000}test/warez": (BLOCK, ["warez"], []),
    }
    assert collect_verdicts(
        spark, cases, "verdict", "strict_terms", "soft_terms"
    ) == list(cases.values())


def test_matched_terms_equal_per_term_regex_search(spark):
    strict = ["abba", "b ccc"]
    soft = {"ab": 1, "ba": 2, "abc": 2, "c": 1, "a b": 3}
    rng = random.Random(1)
    terms_pattern = "(?:{})*".format("|".join([*strict, *soft]))
    urls = [
        "".join(rng.choices("aabbcc-/9", k=rng.randint(0, 24))) for _ in range(3000)
    ]

    def reference_result(url):
        text = " ".join(re.findall("[abc]+", url))
        strict_matches, soft_matches = (
            sorted(
                term
                for term in terms
                if re.search(rf"\b{terms_pattern}{term}{terms_pattern}\b", text)
            )
            for terms in (strict, soft)
        )
        weight = sum(soft[term] for term in soft_matches)
        return (
            strict_matches,
            soft_matches,
            weight,
            BLOCK if strict_matches or weight >= 4 else ALLOW,
        )

    columns = "strict_terms", "soft_terms", "soft_weight", "verdict"
    actual = collect_verdicts(
        spark, urls, *columns, vocabulary=UrlVocabulary(strict, soft, limit=4)
    )
    assert actual == list(map(reference_result, urls))


def test_preserves_duplicate_rows_and_extra_columns_without_a_shuffle(spark):
    rows = [(None, "s://a/"), (None, "s://a/"), (1, "s://xxx/"), (1, None)]
    extra_columns = dict.fromkeys(["row", "HOST", "verdict", "a.b"], lit("mine"))
    pages_df = make_df(spark, "page_id bigint, url string", rows).withColumns(
        extra_columns
    )
    expected = [*[(None, "a", ALLOW)] * 2, (1, "xxx", BLOCK), (1, "", ALLOW)]
    actual = to_multiset(
        classify_urls(pages_df), "page_id", "host", "verdict", "row", "`a.b`"
    )
    assert actual == to_multiset((*row, "mine", "mine") for row in expected)
    assert to_multiset(drop_blocked(pages_df)) == to_multiset(
        pages_df.filter("NOT url <=> 's://xxx/'")
    )
    assert "Exchange" not in final_plan(drop_blocked(pages_df))


def test_empty_tables_and_vocabularies_block_nothing(spark):
    assert collect_verdicts(spark, [], "verdict") == []
    assert collect_verdicts(
        spark, ["s://xxx/"], "verdict", vocabulary=UrlVocabulary([], {})
    ) == [(ALLOW,)]


def test_rejects_invalid_settings(spark):
    for settings in ({"soft": {"a": 6}}, {"strict": ["18+"]}):
        with pytest.raises(ValueError):
            UrlVocabulary(**settings)
    with pytest.raises(ValueError):
        classify_urls(pages(spark, []), [UrlRule("deny", "a.test")])


def test_query_applies_configured_rules_to_every_page(spark, medium_tables):
    def find_longest_rule(url):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        host_rules = [
            rule for rule in URL_RULES if f".{host}".endswith(f".{rule.host}")
        ]
        matching_names = [
            rule.name for rule in host_rules if path.startswith(rule.path)
        ]
        return host, path, max(matching_names, key=len, default=None)

    expected = [
        (row.page_id, *find_longest_rule(row.url))
        for row in read_table_rows(medium_tables, "pages")
    ]
    result_df = queries.url_verdicts(spark, medium_tables)
    assert to_multiset(result_df, "page_id", "host", "path", "rule") == to_multiset(
        expected
    )
    verdicts = {(rule.name, rule.verdict) for rule in URL_RULES}
    assert set(collect_tuples(result_df.dropna(), "rule", "verdict")) == verdicts
