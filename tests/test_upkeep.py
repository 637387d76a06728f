"""Test pending changes, and compare incrementally maintained failure counts with a full recount."""

import random
from collections import Counter

import pytest

from staymart.ingest.changes import PendingChanges
from staymart.operators.frames import constant_table, signed_union
from staymart.operators.joins import semi_join
from staymart.quality.checks import ModelColumn, foreign_key, primary_key
from staymart.quality.upkeep import compute_failure_deltas
from staymart.sources.schemas import SCHEMAS
from tests.support import multiset, make_raw_row, collect_multiset

CHECKS = [
    *primary_key("homes", "home"),
    *foreign_key("stays", "home", ModelColumn("homes", "home")),
]


def failures(homes: list, stays: list) -> list[int]:
    duplicate_count = sum(
        count > 1 for key, count in Counter(homes).items() if key is not None
    )
    orphan_count = sum(key is not None and key not in homes for key in stays)
    return [duplicate_count, homes.count(None), orphan_count, stays.count(None)]


def run_incremental_checks(
    spark, before: dict[str, list], after: dict[str, list]
) -> tuple[list[int], list[str]]:
    """Return the failure counts updated from the change's deltas, and the models scanned to compute them."""

    def make_df(values):
        return constant_table(
            spark, "home STRING", ({"home": value} for value in values)
        )

    def lookup_rows(model, keys):
        scanned_models.append(model)
        return semi_join(make_df(after[model]), keys, ["home"])

    scanned_models = []
    deltas = {
        model: signed_union(make_df(after[model]), make_df(old_values))
        for model, old_values in before.items()
        if old_values != after[model]
    }
    failure_deltas = compute_failure_deltas(CHECKS, deltas, lookup_rows)
    return [
        count + failure_deltas[check]
        for check, count in zip(CHECKS, failures(**before))
    ], scanned_models


@pytest.mark.parametrize("seed", range(4))
def test_incremental_counts_match_full_recount(spark, seed):
    rng = random.Random(seed)
    values = [None, "", *"abcdefgh"]
    before, after = (
        {"homes": rng.choices(values, k=8), "stays": rng.choices(values, k=30)}
        for _ in range(2)
    )
    assert run_incremental_checks(spark, before, after)[0] == failures(**after)


@pytest.mark.parametrize(
    ("change", "searched"),
    [
        ({}, []),
        ({"stays": ["b", "b", "a"]}, []),
        ({"stays": ["a", "b", "b", None]}, []),
        ({"stays": ["a", "a", "b", "c"]}, ["homes"]),
        ({"homes": ["a", "b"]}, ["homes", "stays"]),
        ({"homes": []}, ["homes", "stays"]),
    ],
)
def test_model_is_scanned_only_if_it_can_affect_failure_counts(spark, change, searched):
    before = {"homes": ["a"], "stays": ["a", "b", "b"]}
    assert run_incremental_checks(spark, before, before | change) == (
        failures(**before | change),
        searched,
    )


def test_redeliveries_and_reverted_updates_produce_no_net_change(spark, warehouse):
    def make_owners_df(**payloads):
        rows = [
            make_raw_row(feed="owners", uid=uid, payload=payload)
            for uid, payload in payloads.items()
        ]
        return constant_table(spark, SCHEMAS["raw_agency_records"], rows)

    changes = PendingChanges(warehouse)
    assert changes.net("owners").isEmpty()
    changes.add(
        "owners",
        make_owners_df(same="1", undone="2", new="1"),
        make_owners_df(same="1", undone="1"),
    )
    changes.add(
        "owners",
        make_owners_df(undone="1", new="1"),
        make_owners_df(undone="2", new="1"),
    )
    assert set(collect_multiset(changes.delivered("owners"), "uid")) == {
        ("same",),
        ("undone",),
        ("new",),
    }
    assert set(collect_multiset(changes.altered("owners"), "uid")) == {
        ("undone",),
        ("new",),
    }
    assert collect_multiset(changes.net("owners"), "uid", "_sign") == multiset(
        ("new", 1)
    )
