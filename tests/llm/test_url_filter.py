"""Test URL rules on hand-computed cases and link propagation against a linear solver. All hosts are fictional."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from staymart.llm.queries import URL_RULES
from staymart.llm.url_filter import (
    Propagation,
    UrlRule,
    _build_salted_edges,
    _propagation_step,
    filter_urls,
    propagate_trust,
)
from tests.llm.support import frame
from tests.support import multiset, collect_dicts, collect_multiset

TEXT, NUMBER = pa.string(), pa.float64()


def pages(spark, rows):
    return frame(spark, rows, url=TEXT, html=TEXT)


def page_with_links(host: str, *targets: str) -> tuple[str, str]:
    return f"http://{host}/", "".join(
        f'<A class="x" HREF="https://{target}/page">link</a>' for target in targets
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://a.EXAMPLE.net/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        # No rule matches an empty path, but half of this host's pages are blocked.
        "http://example.net": ("example.net", "", None, "block"),
        "http://example.com?next=http://x.net/": ("example.com", "", None, "allow"),
        "ftp://É.example.com/de/\nline": (
            "É.example.com",
            "/de/\nline",
            "example.com/de/",
            "block",
        ),
        "http://internet/": ("internet", "/", None, "allow"),
        "example.net/x": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    conflicting_columns_df = pages(
        spark, [(url, None) for url in cases] * 2
    ).selectExpr("*", "'stale' AS host", "1 AS decision")
    result_df = filter_urls(conflicting_columns_df, URL_RULES)
    assert collect_multiset(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == multiset(*[(url, *row) for url, row in cases.items()] * 2)


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_linked_from_trusted_hosts(
    spark, capsys
):
    rows = [
        page_with_links("spam.test", "victim.test"),
        page_with_links("shill.test", "SPAM.test", "shill.test"),
        page_with_links("feeder.test", "shill.test"),
        page_with_links("critic.test", "spam.test"),
        page_with_links("library.test", "critic.test"),
        page_with_links("fan.test", "listed.test"),
        (
            "http://quoting.test/",
            "<a " * 50_000 + '<a data-href="//spam.test/">http://spam.test/',
        ),
    ]
    rules = [UrlRule("block", "spam.test"), UrlRule("allow", "library.test")]
    seeds_df = frame(
        spark, [("Listed.test", None, 1.0)], host=TEXT, trust=NUMBER, distrust=NUMBER
    )
    result_df = filter_urls(pages(spark, rows), rules, seeds_df)
    blocked_hosts = {
        host
        for host, verdict in collect_multiset(result_df, "host", "verdict")
        if verdict == "block"
    }
    assert blocked_hosts == {"spam.test", "shill.test", "feeder.test", "fan.test"}

    result_df.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("unlinked", [0, 3000])
def test_unlinked_seed_hosts_do_not_affect_chain_scores(spark, unlinked):
    distrusted_pages = [
        page_with_links("a.com", "b.com"),
        page_with_links("b.com", "spam.net"),
        page_with_links("spam.net"),
    ]
    trusted_pages = [
        page_with_links("library.org", "c.com"),
        page_with_links("c.com", "d.com"),
        page_with_links("d.com", "junk.net"),
    ]
    unlinked_pages = [
        page_with_links(f"host{i}.{domain}")
        for i in range(unlinked)
        for domain in ("net", "org")
    ]
    rules = [UrlRule("block", "net"), UrlRule("allow", "org")]
    result_df = filter_urls(
        pages(
            spark,
            [
                *distrusted_pages,
                *trusted_pages,
                page_with_links("junk.net"),
                *unlinked_pages,
            ],
        ),
        rules,
    )
    chain_rows = collect_dicts(result_df.where("endswith(host, '.com')"))
    assert {
        row["host"]: (row["verdict"], row["trust"], row["distrust"])
        for row in chain_rows
    } == {
        "a.com": ("block", 0, pytest.approx(0.7225)),
        "b.com": ("block", 0, pytest.approx(0.85)),
        "c.com": ("allow", pytest.approx(0.85), pytest.approx(0.7225)),
        "d.com": ("allow", pytest.approx(0.7225), pytest.approx(0.85)),
    }


@pytest.mark.parametrize(
    ("seeded", "verdict"),
    [
        ([("a.test", 0.0, 0.18751)], "block"),
        ([("a.test", 0.0, 0.18749)], "allow"),
        ([("a.test", 0.0, 0.375), ("b.test", 0.37502, 0.0)], "allow"),
        ([("a.test", 0.0, 0.375), ("b.test", 0.37498, 0.0)], "block"),
    ],
)
def test_verdict_converges_when_score_is_within_tolerance_of_margin(
    spark, seeded, verdict
):
    # In this cycle a score converges to 4/3 of the host's seed plus 2/3 of the other's, 0.000013 from the margin.
    cycle_df = pages(
        spark,
        [page_with_links("a.test", "b.test"), page_with_links("b.test", "a.test")],
    )
    seeds_df = frame(spark, seeded, host=TEXT, trust=NUMBER, distrust=NUMBER)
    result_df = filter_urls(cycle_df, [], seeds_df, Propagation(damping=0.5))
    assert ("a.test", verdict) in collect_multiset(result_df, "host", "verdict")


@pytest.mark.parametrize("weight", [float("inf"), float("nan")])
def test_rejects_non_finite_seed_weight(spark, weight):
    seeds_df = frame(
        spark, [("a.test", 0.0, weight)], host=TEXT, trust=NUMBER, distrust=NUMBER
    )
    with pytest.raises(ValueError, match="finite"):
        filter_urls(pages(spark, [page_with_links("a.test")]), [], seeds_df)


@pytest.mark.parametrize("links_per_salt", [2, 1000])
def test_scores_match_personalised_pagerank_on_forward_and_reverse_graphs(
    spark, links_per_salt
):
    rng, num_hosts = random.Random(11), 30
    edges = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(60)} | {
        (host, 0) for host in range(1, 12)
    }
    adjacency = np.zeros((num_hosts, num_hosts))
    seed_weights = np.zeros((2, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    seed_weights[0, [3, 4]], seed_weights[1, 0] = (1, 0.5), 1

    scores_df = propagate_trust(
        frame(
            spark, [tuple(map(str, edge)) for edge in edges], source=TEXT, target=TEXT
        ),
        frame(
            spark,
            list(zip(map(str, range(num_hosts)), *seed_weights)),
            host=TEXT,
            trust=NUMBER,
            distrust=NUMBER,
        ),
        Propagation(damping=0.5, tolerance=0.002),
        links_per_salt,
    )
    actual = np.zeros((2, num_hosts))
    for row in collect_dicts(scores_df):
        actual[:, int(row["host"])] = row["trust"], row["distrust"]
    for graph, seeds, scores in zip((adjacency, adjacency.T), seed_weights, actual):
        transition_matrix = graph / graph.sum(axis=1, keepdims=True).clip(min=1)
        assert scores == pytest.approx(
            np.linalg.solve(np.eye(num_hosts) - 0.5 * transition_matrix.T, seeds),
            abs=0.003,
        )


def test_hub_is_salted_and_propagation_step_does_not_shuffle_edges(
    spark, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edges_df, hubs_df = _build_salted_edges(
        spark.range(400).selectExpr("'hub' AS source", "string(id) AS target"), 0.5, 50
    )
    assert max(collect_multiset(edges_df, "trusting", "host", "salt").values()) < 100
    with _propagation_step(edges_df, hubs_df) as propagate:
        propagated_df = propagate(
            frame(
                spark,
                [(True, "hub", 800.0)],
                trusting=pa.bool_(),
                host=TEXT,
                weight=NUMBER,
            )
        )
        propagated_df.explain()
        plan_above_edge_scan = re.search(
            r"(?s)SortMergeJoin.*?InMemoryTableScan", capsys.readouterr().out
        ).group()
        assert "Exchange" not in plan_above_edge_scan
        assert collect_multiset(propagated_df) == multiset(
            *((True, str(host), 1.0) for host in range(400))
        )


def test_block_takes_precedence_between_equal_length_rules(spark):
    rules = [UrlRule("allow", "a.test", "/"), UrlRule("block", "test", "/x/")]
    result_df = filter_urls(pages(spark, [("http://a.test/x/", None)]), rules)
    assert collect_multiset(result_df, "rule", "verdict") == multiset(
        ("test/x/", "block")
    )


def test_handles_empty_input_and_empty_rules(spark):
    assert collect_dicts(filter_urls(pages(spark, []), URL_RULES)) == []
    result_df = filter_urls(pages(spark, [page_with_links("a.test", "b.test")]), [])
    assert collect_multiset(result_df, "rule", "verdict") == multiset((None, "allow"))
