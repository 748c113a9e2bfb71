"""Tests for key-based lookups, upserts and deletes, log replay and table publishing."""

from datetime import datetime

import pytest

from sliceload import PublishedTable
from sliceload.operators import merges, replay
from sliceload.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import to_multiset, inject_read_failure, frame

STORED_PARAMS = [
    ("alpha", "1", "kept"),
    ("Beta", None, None),
    ("dup", "2", None),
    ("DUP", "x", None),
]


@pytest.fixture
def store(spark):
    return frame(spark, STORED_PARAMS, SCHEMAS["param_store"])


def names(spark, *values):
    return frame(spark, [(value,) for value in values], "name string")


def test_lookup_returns_null_for_missing_and_ambiguous_keys(spark, store):
    result_df = merges.lookup_keys(
        names(spark, "ALPHA", "beta", "dup", "alpha ", None), store
    )
    assert to_multiset(result_df) == to_multiset(
        [
            ("ALPHA", "1", "FOUND"),
            ("beta", None, "FOUND"),
            ("dup", None, "AMBIGUOUS"),
            ("alpha ", None, "MISSING"),
            (None, None, "MISSING"),
        ]
    )


def test_lookup_matches_keys_using_full_unicode_uppercasing(spark):
    store = frame(spark, [("STRASSE", "1", None)], SCHEMAS["param_store"])
    assert merges.lookup_keys(names(spark, "straße"), store).first().outcome == "FOUND"


def test_upsert_preserves_key_case_and_description_and_allows_null_values(spark, store):
    update_rows = [("ALPHA", None), ("Dup", "9"), ("new", "5")]
    updates_df = frame(spark, update_rows, "name string, value string")
    expected = [
        ("alpha", None, "kept"),
        STORED_PARAMS[1],
        ("dup", "9", None),
        ("DUP", "9", None),
    ]
    merged_df = merges.merge_upsert(store, updates_df)
    assert to_multiset(merged_df) == to_multiset([*expected, ("NEW", "5", None)])
    assert to_multiset(merges.merge_upsert(merged_df, updates_df)) == to_multiset(
        merged_df
    )


def test_upsert_without_ordering_rejects_duplicate_keys(spark, store):
    updates_df = frame(spark, [("a", "1"), ("A", "2")], "name string, value string")
    with pytest.raises(Exception, match="several updates to the key A"):
        merges.merge_upsert(store, updates_df).collect()


def test_accumulate_reports_rejected_keys(spark, store):
    events_df = names(spark, "alpha", "ALPHA", "beta", "dup", "new", None)
    merged_df, rejected_df = merges.merge_accumulate(store, events_df)
    assert to_multiset(merged_df) == to_multiset(
        [("alpha", "3", "kept"), *STORED_PARAMS[1:], ("NEW", "1", None)]
    )
    assert to_multiset(rejected_df) == to_multiset([("DUP", 1)])


def test_delete_is_case_insensitive(spark, store):
    assert to_multiset(
        merges.delete_by_key(store, names(spark, "Dup", "none", None))
    ) == to_multiset(STORED_PARAMS[:2])


def test_replay_increments_past_18_digits_while_reads_saturate(spark):
    stored_rows = [("n", "9" * 17 + "8", None), ("N", "5", None), ("m", "9" * 18, None)]
    call_types = ["ADD"] * 8 + ["GET"] * 2
    calls = [
        (i, datetime(2025, 1, 1), call_type, "nm"[i % 2], None)
        for i, call_type in enumerate(call_types)
    ]
    input_dfs = frame(spark, stored_rows, SCHEMAS["param_store"]), frame(
        spark, calls, SCHEMAS["param_calls"]
    )
    expected_store, expected_reads = brute_force.replay_param_calls(stored_rows, calls)
    assert [row[1] for row in expected_store] == [str(10**18 + 2), "9", str(10**18 + 3)]
    assert expected_reads[-1] == (9, 1, str(10**18))
    assert to_multiset(replay.replay_calls(*input_dfs)) == to_multiset(expected_store)
    assert to_multiset(replay.replay_reads(*input_dfs)) == to_multiset(expected_reads)


def test_failed_publish_preserves_previous_version(workspace, store):
    table = workspace.table(PublishedTable, "store", store.schema)
    table.publish(store)
    snapshot_df = table.read()
    with pytest.raises(Exception, match="made to fail"):
        table.publish(inject_read_failure(table.read(), "value", "name = 'dup'"))
    assert to_multiset(table.read()) == to_multiset(STORED_PARAMS)

    table.publish(table.read().where("name = 'alpha'"))
    assert to_multiset(table.read()) == to_multiset(STORED_PARAMS[:1])
    assert to_multiset(snapshot_df) == to_multiset(STORED_PARAMS)
    assert len(table.unused_folders()) == 2
