"""Test that refreshing labels in a large bookings fact table joins only the rows with stale labels."""

from staymart.plans import stored
from staymart.plans.refresh import Refresh
from staymart.queries.defaults import load_models
from staymart.sources.buckets import BUCKET_SETTING, Layout
from tests.support import make_raw_row, collect_multiset, write_tables


def test_refresh_updates_labels_and_shuffles_only_stale_bookings(
    spark, warehouse, settings, tmp_path
):
    settings({BUCKET_SETTING: "8000"})
    leads = [
        make_raw_row(uid=f"lead {i}", property_uid=f"home {i % 100}")
        for i in range(4_000)
    ]
    properties = [make_raw_row(uid=f"home {i}", name="Old name") for i in range(100)]
    before_dir = write_tables(
        tmp_path / "before", raw_leads=leads, raw_properties=properties[1:]
    )
    renamed_property = make_raw_row(uid="home 1", name="New name")
    after_dir = write_tables(
        tmp_path / "after",
        raw_leads=leads,
        raw_properties=[*properties, renamed_property],
    )
    warehouse.replace(
        stored.BOOKINGS.table,
        load_models(spark, before_dir).fct_bookings,
        Layout(("lead_id",)),
    )
    assert warehouse.describe(stored.BOOKINGS.table).buckets > 1

    settings({BUCKET_SETTING: "4000000"})
    Refresh(warehouse, load_models(spark, after_dir), None, {}).run(
        [[stored.BOOKING_LABELS]]
    )
    bookings_df = warehouse.read(stored.BOOKINGS.table)
    assert collect_multiset(bookings_df) == collect_multiset(
        load_models(spark, after_dir).fct_bookings
    )
    updated_files = collect_multiset(
        bookings_df.where("property_id IN ('home 0', 'home 1')"), "_metadata.file_path"
    )
    assert spark.read.parquet(*(file for (file,) in updated_files)).count() < 400
