"""Test URL rules against known cases and PageRank against a linear solve. Hosts are fictitious."""

import re

import numpy as np
import pytest

from heliotally.llm.link_rank import PageRankConfig, personalised_pagerank
from heliotally.llm.queries import URL_RULES
from heliotally.llm.url_filter import apply_rules, extract_host_links, classify_urls
from heliotally.session import setting
from heliotally.sources.scratch import ScratchDir
from tests.llm.corpus import sorted_tuples, pages, table

RULES_SCHEMA = "host string, path string, verdict string"
EDGES_SCHEMA = "graph string, node long, target long, weight long"
SEEDS_SCHEMA = "graph string, node long, weight double"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.ORG/es/x?q#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/10": (
            "example.org",
            "/en/10",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, None),
        "x://É.com/fr/\n://b.org/": ("É.com", "/fr/\n://b.org/", "com/fr/", "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, None),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "block"),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    edge_case_rules = [
        ("tie.test", "/", "allow"),
        ("TIE.test", "/", "block"),
        ("org", None, "block"),
    ]
    rules_df = table(spark, [*URL_RULES, *URL_RULES, *edge_case_rules], RULES_SCHEMA)
    result_df = apply_rules(pages(spark, ((1, url, None) for url in cases)), rules_df)
    actual = result_df.select("url", "host", "path", "rule", "verdict").collect()
    assert sorted_tuples(actual) == sorted_tuples(
        (url, *expected) for url, expected in cases.items()
    )


def test_rule_matches_host_with_many_labels(spark):
    rows = [(1, f"http://{'a.' * 200_000}example.org/es/", None)]
    result_df = apply_rules(pages(spark, rows), table(spark, URL_RULES, RULES_SCHEMA))
    assert result_df.select("rule", "verdict").collect() == [
        ("example.org/es/", "block")
    ]


def test_extracts_only_valid_cross_host_links(spark):
    markup = """<a href="http://B.test/x"><A class=x HREF='//b.test'><a href=https://c.test?q>
        <a href="/local"><a href="http://a.test/self"><a data-href="http://no.test">
        <!-- <a href="http://no.test"> --><script>'<a href="http://no.test">'</script>"""
    url = "http://a.test/"
    rows = [(1, url, markup + "x" * 10**6), (2, url, markup), (3, None, markup)]
    links = extract_host_links(pages(spark, rows)).collect()
    assert sorted_tuples(links) == [("a.test", "b.test", 2), ("a.test", "c.test", 2)]


@pytest.mark.parametrize("lane_edges", [PageRankConfig.lane_edges, 2])
def test_scores_solve_the_pagerank_equations(spark, lane_edges):
    rng = np.random.default_rng(0)
    weights = rng.integers(1, 4, (12, 12)) * (rng.random((12, 12)) < 0.25)
    weights[:, 0], weights[5] = 2, 0
    seeds = np.array([0, 1, 0.5] + [0] * 9)
    edges = (
        ("g", int(src), int(dst), int(weights[src, dst]))
        for src, dst in zip(*weights.nonzero())
    )
    scores_df = personalised_pagerank(
        table(spark, edges, EDGES_SCHEMA),
        table(spark, [("g", 1, 1.0), ("g", 2, 0.5)], SEEDS_SCHEMA),
        PageRankConfig(damping=0.4, tolerance=1e-4, lane_edges=lane_edges),
    )
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, seeds)
    transitions = transitions / transitions.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(np.eye(12) - 0.4 * transitions.T, 0.6 * seeds)
    scores = dict(scores_df.select("node", "score").collect())
    assert [scores.get(node, 0) for node in range(12)] == pytest.approx(
        expected, abs=2e-4
    )


def test_pagerank_iterations_do_not_shuffle_or_sort_cached_edges(
    spark, capsys, monkeypatch
):
    original_write = ScratchDir.table
    iteration_plans = []

    def explain_and_write(scratch, df):
        df.explain()
        if "InMemoryTableScan" in (plan := capsys.readouterr().out):
            iteration_plans.append(plan)
        return original_write(scratch, df)

    monkeypatch.setattr(ScratchDir, "table", explain_and_write)
    star_edges_df = table(
        spark, (("g", 0, target, 1) for target in range(1, 101)), EDGES_SCHEMA
    )
    seeds_df = table(spark, [("g", 0, 1.85)], SEEDS_SCHEMA)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        scores_df = personalised_pagerank(
            star_edges_df, seeds_df, PageRankConfig(lane_edges=9)
        )
    scores = [row.score for row in scores_df.orderBy("node").collect()]
    assert scores == pytest.approx([1] + [0.0085] * 100)
    assert len(iteration_plans) == 2
    for plan in iteration_plans:
        join_to_scan = re.search(
            "SortMergeJoin(.*?)InMemoryTableScan", plan, re.DOTALL
        )[1]
        assert not re.search("Exchange|Sort", join_to_scan)


def test_trust_propagates_forward_and_distrust_backward(spark):
    links = {
        "good": ["vouched"],
        "vouched": ["bad"],
        "shill": ["bad"],
        "feeder": ["shill"],
        "bad": ["victim"],
        "victim": [],
        "stranger": [],
    }
    rows = [
        (
            None,
            f"http://{host}.test/",
            "".join(f'<a href="http://{t}.test/">' for t in targets),
        )
        for host, targets in links.items()
    ]
    rules_df = table(
        spark, [("good.test", "/", "allow"), ("bad.test", "/", "block")], RULES_SCHEMA
    )
    classified = classify_urls(
        pages(spark, [*rows, rows[2], (1, None, None)]), rules_df
    ).collect()
    blocked = sorted(row.host for row in classified if row.verdict == "block")
    assert blocked == ["bad.test", "feeder.test", "shill.test", "shill.test"]
    assert [row.verdict for row in classified].count("allow") == 5


def test_handles_empty_pages_or_rules(spark):
    assert classify_urls(
        pages(spark, []), table(spark, URL_RULES, RULES_SCHEMA)
    ).isEmpty()
    classified_df = classify_urls(
        pages(spark, [(1, "http://a.test/", "")]), table(spark, [], RULES_SCHEMA)
    )
    assert classified_df.select("rule", "verdict").collect() == [(None, "allow")]
