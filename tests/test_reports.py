"""Tests for reconciliation, error-cause and model reports on handcrafted edge cases."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import expr, xxhash64

from sliceload import Source, copy_table
from sliceload.monitoring import failures, models, runs
from sliceload.monitoring.own_history import history_from_audit
from sliceload.operators import reconcile
from sliceload.sources.tables import SCHEMAS
from tests.support import to_multiset, frame, get_plan_text, count_shuffled_rows


def test_fingerprints_detect_differences_missed_by_row_counts_and_naive_hashes(spark):
    row_a, row_b = ("a", "b", None), ("c", "d", None)
    cases = {
        "same rows in another order": ([row_a, row_b], [row_b, row_a]),
        "other rows doubled": ([row_a, row_a], [row_b, row_b]),
        "moved to the next column": ([("a", None, None)], [(None, "a", None)]),
        "moved across the boundary": ([("ab", "c", None)], [("a", "bc", None)]),
        "null against empty": ([(None, "a", None)], [("", "a", None)]),
        "swapped between rows": ([row_a, row_b], [("a", "d", None), ("c", "b", None)]),
        "null within a list": ([("a", "b", [None])], [("a", "b", [])]),
        "one side only": ([row_a], []),
    }
    schema = "name string, x string, y string, z array<int>"
    input_dfs = [
        frame(
            spark,
            [(name, *row) for name, rows in cases.items() for row in rows[side]],
            schema,
        )
        for side in (0, 1)
    ]
    result_rows = reconcile.compare_fingerprints(
        *input_dfs, ["name"], ["x", "y", "z"]
    ).collect()
    assert {row.name: row.content_matches for row in result_rows} == {
        name: name.startswith("same") for name in cases
    }


def test_bucketed_diff_finds_changed_row_and_skips_shuffle_for_identical_inputs(spark):
    source_df = spark.range(50_000).selectExpr("id", "STRING(id) AS text")
    changed_df = source_df.selectExpr("id", "nullif(text, '777') AS text")
    assert to_multiset(
        reconcile.diff_rows_by_bucket(source_df, changed_df, source_df.columns)
    ) == to_multiset([(777, "777", 1, 0, "MISSING"), (777, None, 0, 1, "EXTRA")])
    assert "Exchange" not in get_plan_text(
        reconcile.diff_rows_by_bucket(source_df, source_df, source_df.columns)
    )


def test_key_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    input_dfs = [
        spark.range(n, n + 900_000).selectExpr("1 AS day", "id") for n in (0, 100_000)
    ]
    sketch_dfs = [reconcile.build_key_sketches(df, ["day"], "id") for df in input_dfs]
    assert len(sketch_dfs[0].first().sketch) < 2**20
    estimates = reconcile.compare_key_sketches(*sketch_dfs, ["day"]).first()
    assert estimates[1:] == pytest.approx(
        (900_000, 900_000, 100_000, 100_000), abs=15_000
    )


@pytest.mark.parametrize("blanks", [1, 300])
def test_duplicate_load_counts_are_exact_for_nulls_duplicates_and_hot_keys(
    spark, tiny_lanes, blanks
):
    partitions = {
        1: [("a", 1), ("b", 2), ("c", None)] * 2 + [(None, None)] * blanks,
        2: [("a", 1)] * 3 + [("A", 1)],
        3: [("a ", 1), ("", None), (None, 0)],
        -1: [(None, None)] * 2 * blanks,
        None: [("a", 1), ("d", 4)] * 2 + [(None, None)],
    }
    rows = [
        (part_num, *row)
        for part_num, partition_rows in partitions.items()
        for row in partition_rows
    ]
    target_df = frame(spark, rows, "part_num int, `a.note` string, quantity int")
    assert to_multiset(
        reconcile.detect_duplicate_loads(target_df, ["a.note", "quantity"])
    ) == to_multiset(
        [
            (1, 6 + blanks, 4, 2, 2),
            (2, 4, 2, 1, 1),
            (3, 3, 3, 1, 0),
            (-1, 2 * blanks, 1, 2 * blanks, 1),
            (None, 5, 3, 2, 2),
        ]
    )
    assert not to_multiset(
        reconcile.detect_duplicate_loads(target_df.limit(0), ["a.note", "quantity"])
    )


def test_duplicate_load_detection_handles_hash_collision_with_hot_key(
    spark, tiny_lanes
):
    target_df = frame(
        spark, [(1, 7, None)] * 300 + [(2, None, 7)], "part_num int, x int, y int"
    )
    assert len(to_multiset(target_df.select(xxhash64("x", "y")))) == 1
    assert to_multiset(
        reconcile.detect_duplicate_loads(target_df, ["x", "y"])
    ) == to_multiset([(1, 300, 1, 300, 0), (2, 1, 1, 1, 0)])


@pytest.mark.parametrize("n_hot", [0, 1000])
def test_duplicate_load_detection_shuffles_once_and_preaggregates_hot_keys(
    spark, tiny_lanes, n_hot
):
    target_df = spark.range(4000 + n_hot, numPartitions=4).selectExpr(
        "INT(id % 5) AS part_num", "IF(id < 4000, id, NULL) AS reading_id"
    )
    assert (
        4000
        <= count_shuffled_rows(
            reconcile.detect_duplicate_loads(target_df, ["reading_id"])
        )
        < 4200
    )


def test_errors_are_grouped_by_message_template_regardless_of_code(spark):
    # These error messages are synthetic.
    timeout_template = "link * went silent after * ms"
    expected = {
        "DB-10001: link NORTH went silent after 15 ms": timeout_template,
        "db-10001: link SOUTH_2 went silent after 7 ms\nat step one": timeout_template,
        "link 'far away' went silent after 9 ms": timeout_template,
        "link east went silent after 3 ms (DB-10001)": timeout_template,
        "told by the night shift\nlink WEST went silent after 1 ms": timeout_template,
        "DB-10001: no room in area POOL_3": "no room in area *",
        "DB-20002": failures.NO_TEXT,
        None: failures.NO_TEXT,
    }
    rows = [
        (i, 1, 1, "ERROR", datetime(2025, 1, 1), None, text)
        for i, text in enumerate(expected)
    ]
    causes_df = failures.assign_error_causes(
        frame(spark, rows * 2, SCHEMAS["load_audit"])
    )
    assert [row.cause for row in sorted(causes_df.collect())] == list(expected.values())
    top_cause = (
        failures.summarize_causes(causes_df)
        .orderBy("n_errors", ascending=False)
        .first()
    )
    assert (
        top_cause.n_errors,
        top_cause.n_uncoded,
        top_cause.n_wordings,
        top_cause.usual_code,
    ) == (5, 2, 2, "DB-10001")


def test_reports_read_audit_log_written_by_copy_table(spark, workspace):
    target = workspace.target("n int")

    def run_copy(*values):
        source = Source("S.T", frame(spark, zip(values), "n string"))
        result = copy_table(
            source, target, 1, audit=workspace.audit, raise_on_failure=False
        )
        return result.run.run_id

    full_run_id = run_copy("1", "2", "3")
    small_run_id = run_copy("1")
    failed_run_id = run_copy("x")
    history = history_from_audit(workspace.audit)
    assert to_multiset(
        runs.run_status(*history).select("run_id", "n_rows", "status")
    ) == to_multiset(
        [
            (full_run_id, 3, "COMPLETED"),
            (small_run_id, 1, "COMPLETED"),
            (failed_run_id, 0, "FAILED"),
        ]
    )
    assert (small_run_id, 1, 3, "SHRANK") in to_multiset(runs.row_count_drift(*history))
    freshness = runs.target_freshness(*history).first()
    assert (freshness.usable, freshness.last_good_run) == (False, small_run_id)
    assert failures.summarize_errors(history.events, history.runs).first().n_errors == 1


def test_linear_model_round_trip_prediction_and_auc(spark, workspace):
    model = models.LinearModel.of(spark, {"intercept": -1.0, "link:O'K": 2.5e-1})
    model.save(workspace.folder)
    assert to_multiset(
        models.LinearModel.load(spark, workspace.folder).weights
    ) == to_multiset(model.weights)

    rows = [("O'K", 1.0), ("O'K", 0.0), ("OTHER", 1.0), ("OTHER", 0.0), ("OTHER", 0.0)]
    slices_df = frame(spark, rows, "db_link string, label double")
    assert model.with_seconds(slices_df).first().predicted_seconds == pytest.approx(
        math.exp(-0.75)
    )
    assert models.evaluate_failure_model(model, slices_df).first() == (
        2,
        3,
        pytest.approx(3.5 / 6),
    )


def test_duration_model_fits_separate_weight_for_rarest_link(spark):
    training_df = spark.range(1, 1601).selectExpr(
        "STRING(ceil(sqrt(id))) AS db_link",
        "IF(id = 1, 5D, 1D) AS label",
        *(
            "8L AS planned_blocks",
            "false AS use_exchange",
            "'' AS filter_text",
            "1 AS part_num",
        ),
        "TIMESTAMP_NTZ '2025-01-01' AS started_at",
    )
    model = models.fit_duration_model(training_df)
    assert model.weights.where("feature LIKE 'link:%'").count() == 40
    scoring_df = training_df.withColumn(
        "db_link", expr("replace(db_link, '40', 'unseen')")
    )
    seconds_by_link = dict(
        model.with_seconds(scoring_df).select("db_link", "predicted_seconds").collect()
    )
    # One slow attempt is weak evidence, so regularization shrinks its link's weight, but the
    # prediction is still clearly higher than for any other link.
    assert seconds_by_link.pop("1") > 1.3 * max(seconds_by_link.values())
    assert seconds_by_link["unseen"] == pytest.approx(math.e, rel=0.05)
