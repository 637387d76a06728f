"""Test that a small update to a large table shuffles the changed rows rather than the whole table."""

from staymart.jobs.monitoring import build_model_report
from staymart.operators.sieve import bloom_filter_condition
from staymart.sources.buckets import BUCKET_SETTING, Layout
from tests.support import multiset, collect_multiset
from tests.test_buckets import notes


def test_bloom_filter_has_few_false_positives_and_no_false_negatives(
    spark, monkeypatch
):
    df = notes(spark, 0, 20_000)
    keys_df = df.where("id IS NULL OR id % 20 = 0").selectExpr("int(id) AS id")
    expected_keys = collect_multiset(keys_df)
    matched_keys = collect_multiset(
        df.where(bloom_filter_condition(df, keys_df, 1_000)), "id"
    )
    assert expected_keys <= matched_keys and len(matched_keys) < 1_300
    monkeypatch.setattr("staymart.operators.sieve.MAX_WORDS", 20)
    assert expected_keys <= collect_multiset(
        df.where(bloom_filter_condition(df, keys_df, 1_000)), "id"
    )


def test_upsert_skips_shuffle_for_unchanged_rows_until_compaction(
    spark, warehouse, settings, monkeypatch
):
    settings({BUCKET_SETTING: "50000"})
    warehouse.replace("raw.notes", notes(spark, 0, 6_000), Layout(("id",)))
    result_df = warehouse.upsert(
        "raw.notes",
        notes(spark, 0, 100, "'new'"),
        ["id"],
        removed=notes(spark, 100, 110),
    )
    expected = collect_multiset(
        notes(spark, 0, 100, "'new'").union(notes(spark, 110, 6_000))
    )
    assert collect_multiset(result_df) == expected
    shuffled_files = {
        file
        for (file,) in result_df.where("note = 'new'")
        .select("_metadata.file_path")
        .collect()
    }
    assert spark.read.parquet(*shuffled_files).count() < 300

    monkeypatch.setattr("staymart.sources.buckets.MAX_FILES_PER_BUCKET", 1)
    result_df = warehouse.upsert("raw.notes", notes(spark, 0, 100, "'new'"), ["id"])
    assert (
        collect_multiset(result_df) == expected
        and len(result_df.inputFiles()) == warehouse.describe("raw.notes").buckets
    )


def test_change_detection_distinguishes_microseconds_and_null_positions(
    spark, warehouse
):
    def make_df(*values: str):
        return spark.sql(
            f"SELECT a, b, timestamp_micros(t) AS t FROM VALUES {', '.join(values)} AS given(a, b, t)"
        )

    warehouse.replace("marts.m", make_df("('x', NULL, 0)", "('y', 'y', 0)"))
    current_df = make_df(
        "('x', NULL, 0)", "(NULL, 'x', 0)", "(NULL, 'x', 0)", "('y', 'y', 1)"
    )
    assert collect_multiset(
        build_model_report({("marts", "m"): current_df}, [], warehouse),
        "row_count",
        "changed_rows",
    ) == multiset((4, 3))
