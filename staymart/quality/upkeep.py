"""Incrementally update check failure counts from the rows added to and removed from models.

A check's failure count is a sum over the values of a column, so only values whose row count changed can affect
it. If an update leaves the checked columns unchanged, no stored rows are read.
"""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame

from staymart.operators.frames import ObservedMetrics, aggregate, project, union_all
from staymart.quality.checks import Check, Probe, unpivot_probed_columns, collect_probes
from staymart.sources.scratch import materialize

_VALUE_KEY = ["probe", "domain", "value"]

# Looks up a model's current rows by value. The values are passed in a column named after the model column to match.
type RowsOf = Callable[[str, DataFrame], DataFrame]


def compute_failure_deltas(
    checks: Sequence[Check], deltas: Mapping[str, DataFrame], lookup_rows: RowsOf
) -> dict[Check, int]:
    """Return the signed change in each check's failure count.

    ``deltas`` maps each changed model to its added rows (``_sign`` = 1) and removed rows (``_sign`` = -1).
    """
    zero_deltas = dict.fromkeys(checks, 0)
    if not (
        affected_checks := [check for check in checks if check.models & deltas.keys()]
    ):
        return zero_deltas

    probes = collect_probes(affected_checks)
    metrics = ObservedMetrics(probes="collect_set(probe)")
    count_deltas = aggregate(
        unpivot_probed_columns(deltas, probes, "_sign"), _VALUE_KEY, shift="sum(_sign)"
    )
    count_deltas = materialize(metrics(count_deltas.where("shift <> 0")))
    if not (changed_probes := {probes[index] for index in metrics.values["probes"]}):
        return zero_deltas

    value_counts = aggregate(
        union_all(
            [
                project(count_deltas, "*", present="0"),
                *_find_current_occurrences(
                    count_deltas, probes, changed_probes, lookup_rows
                ),
            ]
        ),
        _VALUE_KEY,
        now="sum(present)",
        was="sum(present - shift)",
    )
    probe_deltas = {
        probes[row.probe]: row
        for row in _failure_deltas_by_test(value_counts).collect()
    }
    return zero_deltas | {
        check: probe_deltas[Probe.of(check)][check.test]
        for check in affected_checks
        if Probe.of(check) in probe_deltas
    }


def _find_current_occurrences(
    count_deltas: DataFrame,
    probes: list[Probe],
    changed_probes: Collection[Probe],
    lookup_rows: RowsOf,
) -> Iterator[DataFrame]:
    """Yield the current occurrences of the values whose row counts changed.

    A key column is searched for values that changed in it or in its children. A child column is searched only for
    values that changed in its parent: for any other value, the change in orphans follows from its own row delta.
    """
    for index, probe in enumerate(probes):
        if probe.domain is None:
            continue
        key_probe = Probe(probe.domain, probe.domain)
        related_probes = [
            other
            for other in changed_probes
            if other.domain == probe.domain and key_probe in (probe, other)
        ]
        if related_probes:
            model, column = probe.subject
            lookup_values = count_deltas.where(
                count_deltas.probe.isin(
                    [probes.index(other) for other in related_probes]
                )
            )
            matched_rows = lookup_rows(
                model, project(lookup_values, **{column: "value"})
            )
            key_exprs = {
                "probe": str(index),
                "domain": str(probes.index(key_probe)),
                "value": f"string({column})",
            }
            yield project(matched_rows, **key_exprs, shift="0", present="1")


def _failure_deltas_by_test(value_counts: DataFrame) -> DataFrame:
    """Return one row per probe with the current minus the previous failure count for each test type."""
    in_parent = "bool_or(probe = domain AND {} > 0) OVER (PARTITION BY domain, value)"
    return aggregate(
        project(
            value_counts,
            "*",
            has_parent=in_parent.format("now"),
            had_parent=in_parent.format("was"),
        ),
        ["probe"],
        unique="count_if(now > 1) - count_if(was > 1)",
        not_null="sum(now - was)",
        relationships="sum(IF(has_parent, 0, now) - IF(had_parent, 0, was))",
    )
