"""URL filtering with allow and block rules, falling back to link graph scores where no rule matches.

Trust propagates along links from trusted hosts, as personalised PageRank (Gyöngyi et al., "TrustRank", 2004).
Distrust propagates backwards from blocked hosts to the hosts that link to them (Krishnan and Raj, "Anti-Trust
Rank", 2006). This module uses only built-in DataFrame operations.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import isfinite, ulp
from typing import Literal

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.functions.sql import literal
from staymart.llm.frames import (
    checkpoint,
    unwrap_original_columns,
    wrap_original_columns,
)
from staymart.operators.frames import (
    ObservedMetrics,
    aggregate,
    extend,
    project,
    union_all,
)
from staymart.operators.joins import ROWS_PER_SALT, lookup_join
from staymart.sources.scratch import loop_table

_SENDER_KEY = ("trusting", "host")
_HOST_AND_PATH = literal(r"://([^/?#]*+)([^?#]*+)")
_LINKED_HOST = literal(
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?+\s*+(?:https?:)?//([^/?#"'\s<>]++)"""
)


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs on a lowercase ``host`` and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Propagation:
    """Settings for trust propagation.

    Each host forwards a ``damping`` fraction of the weight it receives, until verdicts are stable and scores have
    converged to within ``tolerance``. Scores and the tolerance are relative to a seed weight of 1, regardless of
    graph size. A host is blocked when its distrust exceeds its trust by at least ``margin``.
    """

    damping: float = 0.85
    tolerance: float = 0.001
    margin: float = 0.25

    def __post_init__(self):
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "Propagation ends only with a damping under 1 and a positive tolerance."
            )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    propagation: Propagation = Propagation(),
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add each page's ``host``, ``path``, matched ``rule``, ``verdict``, and its host's ``trust`` and ``distrust``.

    The longest matching rule applies, and block rules win ties. If no rule matches, the host's scores determine
    the verdict. Each host is seeded with the fractions of its pages that rules allow and block, plus any weights
    in ``seeds`` (columns ``host``, ``trust`` and ``distrust``). Use ``seeds`` rather than rules for large lists.

    A null URL or one without ``://`` gets an empty host and path and is allowed; null HTML has no links.
    Duplicate rows are preserved. Other columns pass through unless their names collide with the added columns.
    URLs and HTML are never truncated, and empty input produces empty output.
    """
    parsed = extend(
        wrap_original_columns(pages, url=F.col(url_column), html=F.col(html_column)),
        host=_ascii_lower(f"coalesce(regexp_extract(url, {_HOST_AND_PATH}, 1), '')"),
        path=f"coalesce(regexp_extract(url, {_HOST_AND_PATH}, 2), '')",
    )
    with_rules = extend(parsed, decision=_longest_matching_rule(rules))
    seed_weights = aggregate(
        with_rules,
        ["host"],
        trust="count_if(decision.verdict = 'allow') / count(*)",
        distrust="count_if(decision.verdict = 'block') / count(*)",
    )
    if seeds is not None:
        seed_weights = union_all(
            [
                seed_weights,
                project(seeds, "trust", "distrust", host=_ascii_lower("host")),
            ]
        )

    scores = propagate_trust(
        extract_host_links(parsed), seed_weights.where("host <> ''"), propagation
    )
    with_scores = extend(
        lookup_join(with_rules, scores, ["host"]),
        trust="coalesce(trust, 0)",
        distrust="coalesce(distrust, 0)",
    )
    fallback_verdict = (
        f"if({_is_blocked('trust', 'distrust', propagation.margin)}, 'block', 'allow')"
    )
    with_verdicts = extend(
        with_scores,
        rule="decision.rule",
        verdict=f"coalesce(decision.verdict, {fallback_verdict})",
    )
    return unwrap_original_columns(
        with_verdicts, "host", "path", "rule", "verdict", "trust", "distrust"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (``source``, ``target``) host pairs from anchor tags, excluding same-host links."""
    targets_expr = (
        f"explode(array_distinct(regexp_extract_all(html, {_LINKED_HOST}, 1)))"
    )
    links = extend(
        project(pages, source="host", target=targets_expr),
        target=_ascii_lower("target"),
    )
    return links.where("source <> '' AND source <> target").distinct()


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    propagation: Propagation = Propagation(),
    links_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from the seeds over distinct links.

    Scores are the sum of per-iteration deltas. A state table in shared storage holds each host's latest delta and
    running score, and is replaced every iteration. Links are shuffled only once, with hubs salted into groups of
    ``links_per_salt``. Weight that reaches a dangling host is not redistributed. Iteration stops once all remaining
    deltas combined can neither add more than the tolerance to a score nor change a verdict, up to floating-point
    rounding. Seed weights must be finite.
    """
    flows, hubs = _build_salted_edges(links, propagation.damping, links_per_salt)
    seed_weights = seeds.selectExpr(
        "host",
        "stack(2, TRUE, double(trust), FALSE, double(distrust)) AS (trusting, weight)",
    )

    with loop_table(links.sparkSession) as store, _propagation_step(
        flows, hubs
    ) as propagate:

        def apply_deltas(
            deltas: DataFrame, *previous_state: DataFrame
        ) -> tuple[DataFrame, list[float]]:
            combined = union_all([extend(deltas, score="weight"), *previous_state])
            metrics = ObservedMetrics(
                trust="sum(if(trusting, weight, 0))",
                distrust="sum(if(trusting, 0, weight))",
            )
            new_state = store(
                metrics(
                    aggregate(
                        combined, _SENDER_KEY, weight="sum(weight)", score="sum(score)"
                    )
                )
            )
            return new_state, [
                _max_remaining_weight(metrics.values[name], propagation.damping)
                for name in ("trust", "distrust")
            ]

        (state, residuals), threshold = (
            apply_deltas(seed_weights.where("weight > 0")),
            propagation.tolerance,
        )
        while True:
            while max(residuals) > threshold:
                state, residuals = apply_deltas(
                    propagate(state.where("weight > 0")), state.drop("weight")
                )
            scores = aggregate(
                state,
                ["host"],
                trust="sum(if(trusting, score, 0))",
                distrust="sum(if(trusting, 0, score))",
            )
            # A score that converges to exactly the margin stays borderline, so also stop at machine epsilon.
            if (
                max(residuals) < ulp(1.0)
                or _find_borderline_hosts(
                    scores, flows, *residuals, propagation.margin
                ).isEmpty()
            ):
                return checkpoint(scores)
            threshold = max(residuals) / 10


def _build_salted_edges(
    links: DataFrame, damping: float, links_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Return edges in both directions with their ``share`` and ``salt``, and hubs with their number of ``salts``."""
    bidirectional_expr = "stack(2, TRUE, source, target, FALSE, target, source) AS (trusting, host, neighbour)"
    flows = checkpoint(links).selectExpr(bidirectional_expr)
    senders = checkpoint(
        aggregate(
            flows,
            _SENDER_KEY,
            share=f"double({damping}) / count(*)",
            salts=f"ceil(count(*) / {links_per_salt:d})",
        )
    )
    salted = extend(
        lookup_join(flows, senders, _SENDER_KEY),
        salt="pmod(xxhash64(neighbour), salts)",
    )
    return checkpoint(salted.drop("salts")), checkpoint(
        senders.where("salts > 1").drop("share")
    )


@contextmanager
def _propagation_step(
    flows: DataFrame, hubs: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that propagates deltas by one hop, shuffling the deltas but not the edges.

    The edges are persisted, partitioned and sorted, on executor disks. Partitions lost with an executor are
    recomputed from the source table.
    """
    join_keys = [*_SENDER_KEY, "salt"]
    n_partitions = int(flows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cached_edges = (
        flows.repartition(n_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist(StorageLevel.DISK_ONLY)
    )

    def propagate(deltas: DataFrame) -> DataFrame:
        salted = extend(
            lookup_join(deltas, hubs, _SENDER_KEY),
            salt="explode(sequence(0L, coalesce(salts, 1) - 1))",
        )
        return project(
            cached_edges.join(salted, join_keys),
            "trusting",
            host="neighbour",
            weight="weight * share",
        )

    try:
        # Spark only uses a cached table's partitioning and sort order once the cache is materialized.
        cached_edges.count()
        yield propagate
    finally:
        cached_edges.unpersist()


def _max_remaining_weight(total_delta: float | None, damping: float) -> float:
    """Return an upper bound on all future deltas combined, as each is at most ``damping`` times the previous one."""
    if not isfinite(total_delta or 0.0):
        raise ValueError("Propagation ends only with finite seeds.")
    return (total_delta or 0.0) * damping / (1 - damping)


def _find_borderline_hosts(
    scores: DataFrame,
    flows: DataFrame,
    trust_residual: float,
    distrust_residual: float,
    margin: float,
) -> DataFrame:
    """Return the hosts whose verdict would flip if they received the residual trust or distrust over their links."""
    max_gains = project(
        flows,
        host="neighbour",
        more_trust=f"if(trusting, double({trust_residual}), 0)",
        more_distrust=f"if(trusting, 0, double({distrust_residual}))",
    )
    measures = {
        name: f"coalesce(max({name}), 0)"
        for name in ("trust", "distrust", "more_trust", "more_distrust")
    }
    blocked_best_case = _is_blocked("trust + more_trust", "distrust", margin)
    blocked_worst_case = _is_blocked("trust", "distrust + more_distrust", margin)
    return aggregate(union_all([scores, max_gains]), ["host"], **measures).where(
        f"({blocked_best_case}) <> ({blocked_worst_case})"
    )


def _is_blocked(trust: str, distrust: str, margin: float) -> str:
    return f"({distrust}) > 0 AND ({distrust}) - ({trust}) >= {margin}"


def _ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> str:
    """Build SQL for the ``rule`` and ``verdict`` of the longest match on ``host`` and ``path``, or null if none."""
    branches = [
        f"WHEN endswith('.' || host, {literal('.' + rule.host)}) AND startswith(path, {literal(rule.path)}) "
        f"THEN struct({literal(rule.name)} AS rule, {literal(rule.verdict)} AS verdict)"
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name),
        )
    ]
    no_match = "CAST(NULL AS STRUCT<rule STRING, verdict STRING>)"
    return f"CASE {' '.join(branches)} ELSE {no_match} END" if branches else no_match
