"""Tests for URL filter rules and alias resolution. Hosts and pages are synthetic."""

import random
from urllib.parse import urljoin

from tests.llm.corpus import (
    assert_native_plan,
    compute_expected_components,
    table,
    with_conflicting_columns,
)
from viewmill.llm.queries import URL_RULES, url_verdicts
from viewmill.llm.url_filter import extract_aliases, apply_url_rules, create_rule_table

ALIASES_SCHEMA = "url string, alias string"


def collect_url_decisions(spark, urls, aliases=(), rules=URL_RULES) -> list:
    pages = with_conflicting_columns(
        table(spark, "page_id long, url string", enumerate(urls)),
        "node",
        "HOST",
        "verdict",
    )
    return (
        apply_url_rules(
            pages,
            create_rule_table(spark, rules),
            table(spark, ALIASES_SCHEMA, aliases),
        )
        .orderBy("page_id")
        .collect()
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.COM/en/x?q#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/fr/a://b": ("net", "/fr/a://b", "net/fr/", "block"),
        "http://É.planet/es/": ("É.planet", "/es/", None, "allow"),
        f"http://{'a.' * 50_000}net/es/": (
            f"{'a.' * 50_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = collect_url_decisions(spark, [*cases, *cases])
    assert [(row.host, row.path, row.rule, row.verdict) for row in actual] == [
        *cases.values()
    ] * 2
    assert {row.node for row in actual} == {"mine"}


def test_block_propagates_through_alias_chains_except_to_explicitly_allowed_urls(spark):
    chain = [
        (f"http://hop{n}.org/", f"https://hop{n + 1}.org?utm_source=x#top")
        for n in range(12)
    ]
    aliases = [
        *chain,
        ("http://uncrawled.net/es/", "http://hop12.org/"),
        ("http://safe.com/", "http://hop3.org/"),
    ]
    aliases += [
        ("http://a.org/", "http://other.com/"),
        (None, "http://b.net/fr/"),
        ("nonsense", "http://b.net/fr/"),
    ]
    urls = [
        "http://hop0.org/",
        "http://safe.com/",
        "http://a.org/",
        "http://hop0.org/?page=2",
        None,
    ]
    actual = [
        (row.verdict, row.blocked_alias)
        for row in collect_url_decisions(spark, urls, aliases)
    ]
    assert actual == [("block", "uncrawled.net/es/")] + [("allow", None)] * 4


def test_prefers_allow_on_rule_length_tie_and_handles_empty_tables(spark):
    rules = [
        ("block", "a.org", "/"),
        ("allow", "A.org", "/"),
        ("block", None, "/"),
        ("block", "org", None),
    ]
    assert [
        row.verdict
        for row in collect_url_decisions(
            spark, ["http://a.org/x", "http://b.org/"], rules=rules
        )
    ] == ["allow"] * 2
    assert [
        row.verdict
        for row in collect_url_decisions(spark, ["http://a.net/es/"], rules=[])
    ] == ["allow"]
    assert collect_url_decisions(spark, []) == []


def test_extracts_canonical_links_and_meta_refreshes_from_html(spark):
    htmls = [
        '<LINK href="https://b.org/?x=1&amp;y=2" REL=canonical>',
        "<link rel='canonical' href='/root'><link rel=stylesheet href=/style>",
        '<meta http-equiv="Refresh" content="0; URL=\'next.html\'"><meta http-equiv=refresh content=30>',
        '<!-- <link rel="canonical" href="/old"> --><link rel="canonical" href="//c.org/">',
        "canonical",
        None,
    ]
    pages = table(
        spark,
        "url string, html string",
        [("http://a.org/dir/page", html) for html in htmls],
    )
    actual = sorted(row.alias for row in extract_aliases(pages).collect())
    assert actual == [
        "://a.org/dir/next.html",
        "://a.org/root",
        "://c.org/",
        "https://b.org/?x=1&y=2",
    ]


def test_relative_link_resolution_matches_urljoin(spark):
    base = "http://a.net/en/deep/x"
    links = [
        "../es/x",
        "./y",
        "..",
        ".",
        "../../../../z",
        "/a/./b/../c?q=../d",
        "a/..",
        "..a/.b",
        "//b.org/k/../m",
    ]
    pages = table(
        spark,
        "url string, html string",
        [(base, f'<link rel=canonical href="{link}">') for link in links],
    )
    actual = sorted(f"http{row.alias}" for row in extract_aliases(pages).collect())
    # urljoin keeps dot segments in links that include a host, whereas browsers remove them.
    assert actual == [
        *sorted(urljoin(base, link) for link in links[:-1]),
        "http://b.org/m",
    ]


def test_block_propagation_over_random_canonical_links_matches_brute_force(
    spark, tmp_path
):
    rng = random.Random(0)
    hosts = ["a.net", "a.net", "b.com"]
    path_segments = ["en", "de", "es"]
    urls = [
        f"http://{rng.choice(hosts)}/{rng.choice(path_segments)}/{n}"
        for n in range(150)
    ]
    links = {n: rng.randrange(150) for n in rng.sample(range(150), 80)}

    def make_html(n: int) -> str:
        target = urls[links.get(n, n)]
        return f"<link rel=canonical href={target.replace(urls[n][:12], '..')}>"

    pages = table(
        spark,
        "page_id long, url string, html string",
        [(n, url, make_html(n)) for n, url in enumerate(urls)],
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    components = compute_expected_components(range(150), links.items())
    blocked_components = {
        components[n] for n, url in enumerate(urls) if "net/es/" in url
    }
    expected = [
        (
            "block"
            if components[n] in blocked_components and ".com" not in url
            else "allow"
        )
        for n, url in enumerate(urls)
    ]
    actual = url_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [row.verdict for row in actual] == expected and sum(
        bool(row.blocked_alias) for row in actual
    ) > 10


def test_sample_page_decisions_match_url_rules(spark, sample_dir, capsys):
    verdicts = url_verdicts(spark, sample_dir)
    assert_native_plan(verdicts, capsys)
    for row in verdicts.collect():
        host_rules = [
            rule for rule in URL_RULES if f".{row.host}".endswith(f".{rule[1]}")
        ]
        matching_rules = [rule for rule in host_rules if row.path.startswith(rule[2])]
        verdict, host, path = max(
            matching_rules,
            key=lambda rule: len(rule[1] + rule[2]),
            default=("allow", "", ""),
        )
        assert (row.rule, row.verdict) == (host + path or None, verdict)
