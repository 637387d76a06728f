"""Test the DataFrame operators against brute-force reference implementations, using data with a skewed key."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import pairwise

import pytest

from staymart.operators import sequences
from staymart.operators.components import connected_components
from staymart.operators.frames import constant_table, empty_table, rollup_subtotals
from staymart.operators.history import Versioning, changed_versions
from staymart.operators.intervals import with_overlaps
from staymart.operators.joins import salted_left_join, lookup_join, upsert
from staymart.operators.ranking import exact_quantiles, first_per_key, top_n_rows
from staymart.operators.sequences import Cuts, with_previous
from staymart.sources.files import SharedPath
from staymart.sources.scratch import loop_table
from tests.support import at, multiset, collect_dicts, collect_multiset


@pytest.fixture
def table(spark):
    def create_df(schema: str, rows):
        column_names = [column.split()[0] for column in schema.split(",")]
        return constant_table(
            spark, schema, (dict(zip(column_names, row)) for row in rows)
        ).repartition(3)

    return create_df


@pytest.fixture
def chance():
    return random.Random(11)


def test_first_per_key_treats_null_as_a_key(table):
    df = table("k STRING, v INT", [("a", 1), ("a", 2), ("a", 2), (None, 3), (None, 4)])
    assert collect_multiset(first_per_key(df, ["k"], "v DESC")) == multiset(
        ("a", 2), (None, 4)
    )


def test_top_n_rows_assigns_row_numbers(table):
    df = table("k STRING, v INT", [("a", 1), ("b", 3), ("c", 3), ("d", None)])
    assert collect_multiset(top_n_rows(df, "v DESC, k", 3)) == multiset(
        (1, "b", 3), (2, "c", 3), (3, "a", 1)
    )


def test_rollup_distinguishes_null_group_from_grand_total(spark, table):
    df = table("k STRING", [("a",), (None,)])
    assert collect_multiset(rollup_subtotals(df, ["k"], n="count(*)")) == multiset(
        (1, "a", 1), (1, None, 1), (0, None, 2)
    )
    assert rollup_subtotals(
        empty_table(spark, "k STRING"), ["k"], n="count(*)"
    ).isEmpty()


def test_exact_quantiles(table, chance):
    groups = {
        size: sorted(chance.randrange(20) for _ in range(size))
        for size in (1, 2, 10, 11, 300)
    }
    df = table(
        "k INT, v INT",
        [(size, value) for size, values in groups.items() for value in [*values, None]],
    )
    result_df = exact_quantiles(
        df, ["k"], "v", median=Decimal("0.5"), tail=Decimal("0.9")
    )
    expected = [
        (n, values[(n + 1) // 2 - 1], values[(9 * n + 9) // 10 - 1])
        for n, values in groups.items()
    ]
    assert collect_multiset(result_df) == multiset(*expected)


def test_lookup_join_does_not_match_null_keys(table):
    df = table("k STRING", [("a",), ("a",), ("b",), (None,)])
    lookup_df = table("k STRING, name STRING", [("a", "A"), (None, "nobody")])
    assert collect_multiset(lookup_join(df, lookup_df, ["k"])) == multiset(
        ("a", "A"), ("a", "A"), ("b", None), (None, None)
    )


def test_upsert_replaces_whole_rows_and_merges_schemas(table):
    target_df = table("k STRING, old INT", [("a", 1), ("b", 2), (None, 3)])
    batch_df = table("k STRING, new INT", [(None, 4), ("c", 5)])
    expected = multiset(("a", 1, None), ("b", 2, None), (None, None, 4), ("c", None, 5))
    assert collect_multiset(upsert(target_df, batch_df, ["k"])) == expected


@pytest.mark.parametrize("rows_per_salt", [1, 7, 1000])
def test_salted_left_join_matches_plain_left_join(table, rows_per_salt):
    child_rows = [("hot", child_id) for child_id in range(60)] + [
        ("cold", 60),
        ("unknown", 61),
        (None, 62),
        (None, 63),
    ]
    parents_df = table("k STRING", [("hot",), ("cold",), ("childless",)])
    joined_df = salted_left_join(
        parents_df, table("k STRING, id INT", child_rows), "k", "id", rows_per_salt
    )
    assert collect_multiset(joined_df) == multiset(
        *child_rows[:61], ("childless", None)
    )


@pytest.mark.parametrize(
    ("slices", "seconds"), [(1, 900), (7, 900), (200, 900), (7, 1)]
)
def test_with_previous_matches_lag_for_any_slice_count(table, chance, slices, seconds):
    start = at("1969-12-31 23:55")
    timestamps = [
        None,
        *(start + timedelta(seconds=chance.randrange(seconds)) for _ in range(60)),
    ]
    events = [
        (chance.choice([*"hhhhhhab", None]), chance.choice(timestamps), event_id)
        for event_id in range(300)
    ]
    expected = {event_id: None for _, _, event_id in events}
    for group in [*"hab", None]:
        sorted_events = sorted(
            (ts, event_id)
            for key, ts, event_id in events
            if key == group and ts is not None
        )
        expected |= {
            current_id: previous_id
            for (_, previous_id), (_, current_id) in pairwise(sorted_events)
        }
    lagged_df = with_previous(
        table("g STRING, t TIMESTAMP, id INT", events),
        "g",
        "t",
        ["id"],
        ["id"],
        300 // slices,
    )
    assert {
        row["id"]: row["previous"] and row["previous"]["id"]
        for row in collect_dicts(lagged_df)
    } == expected


def test_hot_key_with_identical_timestamps_is_split_across_slices(spark):
    skewed_df = spark.range(4000).selectExpr(
        "'hot' AS g", "TIMESTAMP '2026-01-01' AS t", "id"
    )
    assert (
        max(
            collect_multiset(
                Cuts.pick(skewed_df, ["g", "t", "id"], 100).in_slices(skewed_df),
                "_slice",
            ).values()
        )
        < 1000
    )


def test_with_previous_shuffles_once_and_is_correct_with_capped_slice_boundaries(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(sequences, "MAX_CUTS", 5)
    duplicated_df = spark.range(200).selectExpr("'hot' AS g", "id DIV 2 AS t")
    assert Cuts.pick(duplicated_df, ["g", "t"], 1).size == 5
    lagged_df = with_previous(duplicated_df, "g", "t", [], ["t"], rows_per_slice=1)
    lagged_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert collect_multiset(
        lagged_df, "t", lagged_df["previous.t"].alias("before")
    ) == multiset(
        (0, None),
        *((ts, ts) for ts in range(100)),
        *((ts, ts - 1) for ts in range(1, 100)),
    )
    assert (
        collect_dicts(with_previous(duplicated_df.limit(0), "g", "t", [], ["t"])) == []
    )


def test_loop_table_retains_only_latest_iteration(spark):
    state_df, files = spark.range(3), []
    with loop_table(spark) as replace:
        for _ in range(3):
            state_df = replace(state_df.selectExpr("id + 1 AS id"))
            files.append(SharedPath(spark, state_df.inputFiles()[0]))
        assert [file.exists() for file in files] == [False, False, True]
        assert collect_multiset(state_df) == multiset((3,), (4,), (5,))
    assert not files[-1].exists()


def test_with_overlaps_matches_pairwise_comparison(table, chance):
    start_dates = [
        date(2026, 1, 1) + timedelta(days=chance.randrange(60)) for _ in range(120)
    ]
    stays = [
        (
            stay_id,
            chance.choice("hhhhabcdef"),
            day,
            day + timedelta(days=chance.randint(1, 6)),
        )
        for stay_id, day in enumerate(start_dates)
    ]
    expected = []
    for stay_id, property_id, start, end in stays:
        overlap_starts = [
            max(start, s)
            for i, p, s, e in stays
            if p == property_id and i != stay_id and s < end and start < e
        ]
        expected.append(
            (stay_id, len(overlap_starts), min(overlap_starts, default=None))
        )
    overlaps_df = with_overlaps(
        table("id INT, home STRING, s DATE, e DATE", stays), "home", "s", "e"
    )
    assert collect_multiset(
        overlaps_df, "id", "overlap_count", "first_shared_day"
    ) == multiset(*expected)


def test_connected_components_match_depth_first_search(table, chance):
    path_nodes = chance.sample(range(150), 150)
    edges = [
        *pairwise(path_nodes),
        *((300, spoke) for spoke in range(200, 400)),
        (900, 900),
        (901, None),
    ]
    edges += [
        (chance.randrange(500, 700), chance.randrange(500, 700)) for _ in range(150)
    ]
    neighbours = defaultdict(set)
    for a, b in edges:
        if b is not None:
            neighbours[a].add(b)
            neighbours[b].add(a)
    roots = {}
    for start_node in sorted(neighbours):
        stack = [start_node]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start_node
                stack += neighbours[node]
    expected = Counter((node, root) for node, root in roots.items() if node != root)
    assert (
        collect_multiset(connected_components(table("a INT, b INT", edges), "a", "b"))
        == expected
    )


def test_column_versioning_detects_nulls_and_reverted_values_and_ignores_untracked_columns(
    table,
):
    rows = [
        ("k", 1, None, "x"),
        ("k", 2, None, "reworded"),
        ("k", 3, 5, "x"),
        ("k", 4, None, "x"),
        ("k", 5, None, "x"),
    ]
    snapshots_df = table("k STRING, valid_from INT, price INT, note STRING", rows)
    versions_df = changed_versions(snapshots_df, Versioning(("k",), tracked=("price",)))
    assert collect_multiset(versions_df, "price", "valid_from", "valid_to") == multiset(
        (None, 1, 3), (5, 3, 4), (None, 4, None)
    )


def test_timestamp_versioning_ignores_stale_equal_and_null_timestamps(table):
    rows = [
        ("k", 1, None),
        ("k", 2, 20),
        ("k", 3, 10),
        ("k", 4, 15),
        ("k", 5, 20),
        ("k", 6, 21),
    ]
    versions_df = changed_versions(
        table("k STRING, run INT, valid_from INT", rows), Versioning(("k",), run="run")
    )
    assert collect_multiset(versions_df, "run", "valid_from", "valid_to") == multiset(
        (2, 20, 21), (6, 21, None)
    )


def test_incremental_history_matches_full_rebuild(table, chance):
    rows = [
        (key, run, chance.choice([None, 1, 2]))
        for key in "abcd"
        for run in chance.sample(range(30), 12)
    ]
    snapshots_df = table("k STRING, valid_from INT, v INT", rows)
    versioning = Versioning(("k",), tracked=("v",))
    full_df = changed_versions(snapshots_df, versioning)
    initial_df = changed_versions(snapshots_df.where("valid_from < 15"), versioning)
    assert collect_multiset(
        upsert(
            initial_df,
            changed_versions(snapshots_df, versioning, initial_df),
            ["k", "valid_from"],
        )
    ) == collect_multiset(full_df)
    assert changed_versions(snapshots_df, versioning, full_df).isEmpty()
