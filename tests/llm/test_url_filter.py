"""Tests for URL rules against handwritten cases, and reputation against an exact solution. All data is synthetic."""

from random import Random

import numpy as np
import pytest

from starmart.llm import jobs
from starmart.llm.url_filter import (
    apply_rules,
    host_links,
    host_reputation,
    classify_urls,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import SCHEMAS, with_conflicting_columns, write_corpus
from tests.rows import make_df

LINKS = "source string, target string, weight double"
SEEDS = "host string, verdict string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.COM/en/x?y#z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, None),
        "x://net/es/a\nb://c": ("net", "/es/a\nb://c", "net/es/", "block"),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, None),
        "example.net/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages_df = with_conflicting_columns(
        make_df(spark, SCHEMAS["pages"], [(None, url) for url in cases] * 2)
    )
    assert_same_rows(
        apply_rules(pages_df, jobs.URL_RULES),
        [(None, *row) for row in cases.values()] * 2,
    )


def test_builds_host_graph_from_links_and_parent_domains(spark):
    html = (
        """<A class=x HREF='HTTP://B.org/1'><a href="//b.org"><a href=https://c.org?x><a href="/local">
        <a data-href="//no.org"><img src="//no.org"><a href="http://m.www.a.org/self">"""
        + "<a " * 20_000
    )
    pages = [
        (1, "http://m.www.a.org/", html),
        (2, None, html),
        (3, "http://192.0.2.1/", None),
    ]
    parent_edges = [("m.www.a.org", "www.a.org"), ("www.a.org", "a.org")]
    expected = [("m.www.a.org", host, 1.0) for host in ("b.org", "c.org")]
    expected += [
        (*edge[::direction], 0.25) for edge in parent_edges for direction in (1, -1)
    ]
    assert_same_rows(
        host_links(with_conflicting_columns(make_df(spark, SCHEMAS["pages"], pages))),
        expected,
    )


def test_reputation_solves_the_pagerank_equations(spark):
    rng = Random(4)
    num_hosts = 30
    trusted = [0, 1]
    blocked = [2, 3]
    weights = np.array(
        [
            [rng.choice([0] * 20 + [0.25, 1, 1]) for _ in range(num_hosts)]
            for _ in range(num_hosts)
        ]
    )
    weights[:, 5] = 1
    links = [
        (str(source), str(target), weight)
        for (source, target), weight in np.ndenumerate(weights)
        if weight
    ]
    seeds = [(str(host), "allow") for host in [*trusted, 2]] + [
        (str(host), "block") for host in blocked
    ]

    def solve_pagerank(adjacency, seed_hosts, excluded_hosts):
        transition = (
            0.85 * adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        )
        transition[:, excluded_hosts] = 0
        return np.linalg.solve(
            np.eye(num_hosts) - transition.T,
            np.isin(np.arange(num_hosts), seed_hosts) * 1.0,
        )

    reputation_df = host_reputation(
        make_df(spark, LINKS, links),
        make_df(spark, SEEDS, [*seeds, (None, "block"), ("7", None)]),
        tolerance=1e-9,
    )
    scores = np.zeros((2, num_hosts))
    for host, *host_scores in reputation_df.collect():
        scores[:, int(host)] = host_scores
    assert scores == pytest.approx(
        np.stack(
            [
                solve_pagerank(weights, trusted, blocked),
                solve_pagerank(weights.T, blocked, []),
            ]
        ),
        abs=1e-8,
    )


def test_distrust_propagates_through_long_link_chain(spark):
    seeds = [(f"blocked{i}", "block") for i in range(3)]
    links = [("relay1", host, 1.0) for host, _ in seeds] + [
        (f"relay{n + 1}", f"relay{n}", 1.0) for n in range(1, 18)
    ]
    reputation_df = host_reputation(
        make_df(spark, LINKS, links), make_df(spark, SEEDS, seeds)
    )
    pages_df = make_df(
        spark,
        SCHEMAS["pages"],
        [(hops, f"http://relay{hops}/") for hops in range(1, 19)],
    )
    # 3 * 0.85**15 is the last distrust score in the chain to reach the 0.25 threshold.
    expected = [(hops, "block" if hops <= 15 else "allow") for hops in range(1, 19)]
    assert_same_rows(
        classify_urls(pages_df, [], reputation_df).select("page_id", "verdict"),
        expected,
    )


def test_blocks_hosts_linking_to_blocked_host_unless_trust_outweighs_distrust(
    spark, tmp_path
):
    links = {
        "casino-test.org": ["victim.org"],
        "shill.org": ["casino-test.org"],
        "second-hand.org": ["shill.org"],
        "trusted.com": ["watchdog.org"],
        "watchdog.org": ["casino-test.org"],
        "victim.org": [],
    }
    pages = [
        (0, f"http://{host}/", "".join(f'<a href="//{dst}/">' for dst in targets))
        for host, targets in links.items()
    ]
    verdicts = jobs.url_verdicts(
        spark, write_corpus(tmp_path, pages=[*pages, (1, None, None)])
    ).collect()
    blocked, allowed = (
        {row.host for row in verdicts if row.verdict == verdict}
        for verdict in ("block", "allow")
    )
    assert blocked == {"casino-test.org", "shill.org", "second-hand.org"}
    assert allowed == {"trusted.com", "watchdog.org", "victim.org", ""}
