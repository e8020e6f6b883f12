import random
import re

import numpy as np
import pytest

from feedlake.llm import queries
from feedlake.llm.urls import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    fit_url_model,
    classify_urls_by_rule_table,
    classify_urls,
)
from tests.building import make_df, collect_sorted
from tests.llm.corpus import (
    assert_preserves_columns,
    generate_text,
    with_conflicting_columns,
)

BLOCKS_ALL = UrlModel([0.0], -9.0)
ALLOWS_ALL = UrlModel([0.0], 9.0)
RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/fr/"),
]
# Synthetic URLs mapped to their expected (host, path, matching rule, rule verdict).
CASES = {
    None: ("", "", None, None),
    "": ("", "", None, None),
    "example.com/en/": ("", "", None, None),
    "http://example.com": ("example.com", "", None, None),
    "http://example.com?next=/en/": ("example.com", "", None, None),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "http://É.Example.COM/en/a#b?c": (
        "É.example.com",
        "/en/a",
        "example.com/en/",
        BLOCK,
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "x://net/fr/\n?y://example.com/": ("net", "/fr/\n", "net/fr/", BLOCK),
    "http://example.net:80/es/": ("example.net:80", "/es/", None, None),
    "http://example.org/"
    + "ab" * 50_000: ("example.org", "/" + "ab" * 50_000, None, None),
}


def make_pages_df(spark, urls):
    return make_df(spark, "page_id bigint, url string", list(enumerate(urls)))


def collect_verdicts(spark, urls, model, rules=()):
    classified = classify_urls(make_pages_df(spark, urls), model, rules)
    return [
        row[1:]
        for row in collect_sorted(
            classified, "page_id", "host", "path", "rule", "verdict"
        )
    ]


@pytest.mark.parametrize(
    ("model", "otherwise"), [(BLOCKS_ALL, BLOCK), (ALLOWS_ALL, ALLOW)]
)
def test_uses_longest_matching_rule_with_model_fallback(spark, model, otherwise):
    expected = [(*case[:3], case[3] or otherwise) for case in CASES.values()]
    assert collect_verdicts(spark, [*CASES] * 2, model, RULES) == expected * 2


def test_large_rule_table_matches_rule_list(spark):
    rules = [*RULES, UrlRule(ALLOW, "net", "/fr/"), UrlRule(BLOCK, "org", "")]
    extra_rules_df = spark.range(200_000).selectExpr(
        "'block'", "concat('site', id, '.com')", "'/'"
    )
    invalid_rules = [
        (None, "com", "/EN/"),
        ("maybe", "com", "/EN/"),
        (BLOCK, None, None),
    ]
    rules_df = make_df(
        spark,
        "verdict string, host string, path string",
        [*map(vars, rules), *invalid_rules],
    )
    input_df = with_conflicting_columns(
        make_pages_df(spark, [*CASES, *CASES, "http://www.site77.com/a"])
    )
    by_table = classify_urls_by_rule_table(
        input_df, ALLOWS_ALL, rules_df.union(extra_rules_df)
    )
    by_list = classify_urls(
        input_df, ALLOWS_ALL, [*rules, UrlRule(BLOCK, "site77.com")]
    )
    assert by_table.columns == by_list.columns and collect_sorted(
        by_table
    ) == collect_sorted(by_list)


def test_query_falls_back_to_model_trained_on_custom_labels(spark, sample_folder):
    sites = [
        (site, lang)
        for site in generate_text(60, 0).split()
        for lang in ("de", "en", "es", "fr")
    ]
    rows = [(f"https://{site}.example/{lang}/1", lang == "de") for site, lang in sites]
    labelled = make_df(spark, "url string, blocked boolean", rows)
    classified = (
        queries.page_verdicts(spark, sample_folder, labelled)
        .where("rule IS NULL")
        .toPandas()
    )
    other_pages, german_pages = (
        group for _, group in classified.groupby(classified.path.str.startswith("/de/"))
    )
    assert other_pages.block_chance.max() < german_pages.block_chance.min()
    assert set(other_pages.verdict) == {ALLOW} and BLOCK in set(german_pages.verdict)


def test_block_takes_precedence_when_rules_tie(spark):
    rules = [UrlRule(verdict, "example.org") for verdict in (ALLOW, BLOCK, ALLOW)]
    assert (
        collect_verdicts(spark, ["http://example.org/"], ALLOWS_ALL, rules)[0][3]
        == BLOCK
    )


def test_classifies_held_out_urls_by_host_and_path(spark):
    templates = [
        "zorbex{}.example/{}",
        "{}.example/{}",
        "{}.example/quiffle-{}",
        "{}.example/a/{}",
    ]
    urls = [
        f"http://{templates[n % 4].format(*generate_text(2, n).split())}"
        for n in range(600)
    ]
    labelled = [(url, n % 2 == 0) for n, url in enumerate(urls[:400])] + [
        (None, True),
        ("a", None),
    ]
    examples = make_df(spark, "url string, blocked boolean", labelled * 2)
    model = fit_url_model(examples, max_examples=300)
    assert [row[3] for row in collect_verdicts(spark, urls[400:], model)] == [
        BLOCK,
        ALLOW,
    ] * 100


def test_probabilities_match_newtons_method_on_unhashed_ngrams(spark):
    def extract_ngrams(url):
        normalized = re.sub(
            r"\d+", "0", re.sub(r"\W+", ".", f".{url.split('://')[1].lower()}.")
        )
        return {
            normalized[i : i + size]
            for size in (3, 4, 5)
            for i in range(len(normalized) - size + 1)
        }

    rng = random.Random(2)
    sites = ["zorbex", "Mill", "zorb-77", "oak", "oakmill9", "bex"]
    urls = [
        f"http://{site}.example/{path}"
        for site in sites
        for path in ("", "a/1", "quif", "Ex")
    ]
    train_urls = urls[:16]
    blocked = np.array(
        [rng.random() < (0.8 if "zorb" in url else 0.2) for url in train_urls]
    )
    vocabulary = sorted(set().union(*map(extract_ngrams, train_urls)))
    design = np.array(
        [[1, *(ngram in extract_ngrams(url) for ngram in vocabulary)] for url in urls],
        float,
    )
    x_train = design[:16]
    weights = np.zeros(1 + len(vocabulary))
    penalty = np.diag([0] + [1] * len(vocabulary))
    for _ in range(10):
        fitted = 1 / (1 + np.exp(-x_train @ weights))
        hessian = x_train.T * (fitted * (1 - fitted)) @ x_train + penalty
        weights -= np.linalg.solve(
            hessian, x_train.T @ (fitted - blocked) + penalty @ weights
        )

    examples = make_df(
        spark, "url string, blocked boolean", list(zip(train_urls, blocked.tolist()))
    )
    classified = classify_urls(make_pages_df(spark, urls), fit_url_model(examples))
    probabilities = [
        prob for _, prob in collect_sorted(classified, "page_id", "block_chance")
    ]
    assert probabilities == pytest.approx(1 / (1 + np.exp(-design @ weights)), abs=0.01)


def test_sample_page_verdicts_match_brute_force(spark, sample_folder):
    pages = queries.read_table(spark, sample_folder, "pages").select("page_id", "url")
    urls = dict(collect_sorted(pages))
    classified = classify_urls(pages, BLOCKS_ALL, RULES).drop("url").collect()
    assert sorted(row.page_id for row in classified) == sorted(urls)
    for row in classified:
        host, slash, rest = re.split("[?#]", urls[row.page_id].split("://")[1])[
            0
        ].partition("/")
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in RULES
            if f".{host}".endswith(f".{rule.host}")
            and (slash + rest).startswith(rule.path)
        }
        assert row[1:4] == (
            host,
            slash + rest,
            max(matching_rules, key=len, default=None),
        )
        assert row.verdict == matching_rules.get(row.rule, BLOCK)


def test_fit_requires_both_classes(spark):
    with pytest.raises(ValueError, match="both"):
        fit_url_model(
            make_df(spark, "url string, blocked boolean", [("http://a.example/", True)])
        )


def test_handles_empty_input_and_preserves_columns(spark):
    assert collect_verdicts(spark, [], BLOCKS_ALL) == []
    input_df = with_conflicting_columns(make_pages_df(spark, ["a"]))
    output_columns = ["host", "path", "rule", "verdict", "block_chance"]
    assert_preserves_columns(
        input_df, classify_urls(input_df, BLOCKS_ALL), output_columns
    )
