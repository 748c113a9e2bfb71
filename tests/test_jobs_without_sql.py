"""Tests for jobs validated by brute force, round trips, error bounds or held-out runs."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise
from statistics import fmean, median

import pytest

from sliceload.jobs import copying, forecasting, history, params, planning, reconciling
from sliceload.jobs.copying_sql import DIAL_SLICE_STATUS
from sliceload.jobs.history_sql import ATTEMPTS_CTES
from sliceload.jobs.readings_sql import BILLABLE
from sliceload.jobs.reconciling_sql import DAILY_CONTENT_MATCHES
from sliceload.monitoring.failures import infer_error_codes
from sliceload.sources.tables import read_table
from tests import brute_force
from tests.support import assert_matches_sql, to_multiset, query_duckdb

DEFAULT_COLUMNS = "ACCOUNT_ID,CHARGE,NOTE,QUANTITY,READING_ID,READ_AT"


def count(data_dir, condition):
    return query_duckdb(
        data_dir, f"SELECT count(*) FROM meter_readings WHERE {condition}"
    )[0][0]


def assert_near_quantile(sorted_values, estimate, quantile, rank_error):
    assert estimate in sorted_values
    assert bisect_right(sorted_values, estimate) >= (quantile - rank_error) * len(
        sorted_values
    )
    assert bisect_left(sorted_values, estimate) <= (quantile + rank_error) * len(
        sorted_values
    )


def test_keyless_copy_preserves_rows_and_balances_slices(spark, data_dir):
    copied_rows = to_multiset(copying.table_copy_keyless(spark, data_dir))
    columns = "account_id, read_at, quantity, note, flags, device"
    source_rows = to_multiset(
        query_duckdb(data_dir, f"SELECT {columns} FROM meter_readings")
    )
    assert {row[:-1]: n for row, n in copied_rows.items()} == source_rows
    assert len(copied_rows) == len(source_rows)

    slice_sizes = Counter(row[-1] for row in copied_rows)
    tolerance = len(source_rows) / 800 + 1.5 * math.sqrt(len(source_rows))
    assert slice_sizes.keys() <= set(range(1, 17))
    assert all(
        abs(slice_sizes[n] - len(source_rows) / 16) <= tolerance for n in range(1, 17)
    )


def test_sample_copy_jobs(spark, samples):
    data_dir = str(samples / "sf0.001")
    owner_count = count(data_dir, "channel = 'owner''s' OR quantity > 198")
    credit_count = count(data_dir, "quantity < 0 AND account_id IS NOT NULL")
    assert sorted(to_multiset(copying.copy_jobs_run(spark, data_dir))) == [
        (1, "COMPLETED", count(data_dir, "true"), DEFAULT_COLUMNS),
        (2, "COMPLETED", owner_count, "ACCOUNT_ID,CHANNEL,READING_ID"),
        (3, "COMPLETED", count(data_dir, "true"), "CHARGE,READING_ID"),
        (4, "COMPLETED", credit_count, "DEVICE,QUANTITY,READ_AT"),
        (5, "COMPLETED", 0, DEFAULT_COLUMNS),
        (6, "BAD_SOURCE", None, None),
        (7, "BAD_SLICES", None, None),
        (8, "BAD_COLUMNS", None, None),
        (9, "BAD_FILTER", None, None),
        (10, "BAD_FILTER", None, None),
    ]


def test_copy_jobs_report_first_error_and_allow_shared_target(spark, awkward_dir):
    assert sorted(to_multiset(copying.copy_jobs_run(spark, awkward_dir))) == [
        (1, "COMPLETED", count(awkward_dir, "true"), DEFAULT_COLUMNS),
        (2, "BAD_SOURCE", None, None),
        (3, "BAD_SOURCE", None, None),
        (4, "BAD_TARGET", None, None),
        (5, "BAD_SLICES", None, None),
        (6, "BAD_COLUMNS", None, None),
        (7, "BAD_FILTER", None, None),
        (9, "COMPLETED", count(awkward_dir, "channel = 'owner''s'"), "FLAGS,NOTE"),
    ]


def test_min_max_plan_matches_brute_force_optimum(spark, data_dir):
    tables = query_duckdb(
        data_dir,
        """SELECT owner, segment_name, list(blocks ORDER BY file_no, block_id) FROM storage_extents
           WHERE blocks > 0 AND segment_type <> 'INDEX' GROUP BY 1, 2""",
    )
    optimal_max = brute_force.lightest_heaviest_slice
    bucket_max = brute_force.heaviest_bucket
    expected = [
        (owner, name, sum(w), optimal_max(w, 16), bucket_max(w, 16))
        for owner, name, w in tables
    ]
    assert to_multiset(planning.plan_min_max(spark, data_dir)) == to_multiset(expected)


def test_param_replay_and_reads_match_sequential_replay(spark, data_dir):
    inputs = query_duckdb(data_dir, "FROM param_store"), query_duckdb(
        data_dir, "FROM param_calls"
    )
    expected_store, expected_reads = brute_force.replay_param_calls(*inputs)
    assert to_multiset(params.param_replay(spark, data_dir)) == to_multiset(
        expected_store
    )
    assert to_multiset(params.param_reads_as_of(spark, data_dir)) == to_multiset(
        expected_reads
    )


def test_daily_fingerprints_match_iff_content_is_equal(spark, data_dir):
    daily_df = reconciling.reconcile_fingerprints(spark, data_dir)
    assert_matches_sql(
        daily_df.drop("source_digest", "target_digest"), data_dir, DAILY_CONTENT_MATCHES
    )
    assert {row.content_matches for row in daily_df.collect()} == {True, False}


@pytest.fixture(params=["large", "awkward", "empty"])
def estimated_dir(request, samples):
    """Return a data directory for testing approximate jobs.

    Sketches are exact on small inputs, so the largest sample is included as well.
    """
    if request.param == "large":
        return str(samples / "sf0.1")
    return request.getfixturevalue(f"{request.param}_dir")


def test_approximate_cuts_are_within_rank_error(spark, estimated_dir):
    rows = query_duckdb(
        estimated_dir, "SELECT reading_id FROM meter_readings ORDER BY 1"
    )
    ids = [key for (key,) in rows if key is not None]
    cuts = sorted(to_multiset(planning.plan_ranges_approx(spark, estimated_dir)))
    assert [cut[0] for cut in cuts] == (list(range(1, 16)) if ids else [])
    for cut_no, cut_key, n_rows in cuts:
        assert n_rows == len(ids)
        assert_near_quantile(ids, cut_key, cut_no / 16, 0.002)


def test_quantile_copy_is_complete_ordered_and_balanced_up_to_key_skew(
    spark, estimated_dir
):
    id_counts = Counter(
        key
        for (key,) in query_duckdb(
            estimated_dir, "SELECT reading_id FROM meter_readings"
        )
    )
    partitions = sorted(copying.table_copy_by_quantiles(spark, estimated_dir).collect())
    assert sum(row.n_rows for row in partitions) == id_counts.total()
    del id_counts[None]
    slices = [row for row in partitions if row.part_num > 0]
    assert all(lower.max_key < upper.min_key for lower, upper in pairwise(slices))
    assert all(
        row.n_rows <= id_counts.total() * (1 / 16 + 0.002) + max(id_counts.values())
        for row in slices
    )


def test_key_profile_approximates_exact_counts(spark, estimated_dir):
    profile = planning.split_key_profile(spark, estimated_dir).collect()
    assert len(profile) == 5
    for column, n_rows, null_rows, distinct_values in profile:
        ((exact_distinct,),) = query_duckdb(
            estimated_dir, f"SELECT count(DISTINCT {column}) FROM meter_readings"
        )
        assert n_rows == count(estimated_dir, "true")
        assert null_rows == count(estimated_dir, f"{column} IS NULL")
        assert distinct_values == pytest.approx(exact_distinct, rel=0.02)


def test_key_sketches_approximate_exact_set_differences(spark, estimated_dir):
    monthly_counts = query_duckdb(
        estimated_dir,
        f"""SELECT month, count(*), count(*) FILTER (s), count(*) FILTER (t),
                   count(*) FILTER (NOT t), count(*) FILTER (NOT s)
            FROM (SELECT date_trunc('month', read_at)::DATE AS month, reading_id,
                         bool_or(in_source) AS s, bool_or(NOT in_source) AS t
                  FROM (SELECT read_at, reading_id, true AS in_source
                        FROM meter_readings WHERE {BILLABLE}
                        UNION ALL SELECT read_at, reading_id, false FROM readings_copy)
                  WHERE reading_id IS NOT NULL GROUP BY 1, 2)
            GROUP BY 1""",
    )
    estimates = {
        row[0]: row[1:]
        for row in to_multiset(reconciling.reconcile_estimate(spark, estimated_dir))
    }
    assert estimates.keys() == {month for month, *_ in monthly_counts}
    for month, n_keys, *exact_counts in monthly_counts:
        assert estimates[month] == pytest.approx(exact_counts, abs=0.02 * n_keys)


def test_duration_quantiles_are_within_rank_error(spark, estimated_dir):
    sql = f"""WITH {ATTEMPTS_CTES} SELECT db_link, list(micros / 1e6 ORDER BY micros)
              FROM attempts JOIN runs USING (run_id) WHERE status = 'SUCCESS' GROUP BY 1"""
    durations = dict(query_duckdb(estimated_dir, sql))
    link_stats = history.slice_duration_quantiles(spark, estimated_dir).collect()
    assert {row[0]: row[1] for row in link_stats} == {
        link: len(seconds) for link, seconds in durations.items()
    }
    for link, _, *estimates in link_stats:
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_near_quantile(durations[link], estimate, quantile, 0.005)


def test_error_cause_clusters_match_held_out_error_codes(spark, samples):
    data_dir = str(samples / "sf0.1")
    code_counts = query_duckdb(
        data_dir,
        """SELECT nullif(upper(regexp_extract(error_text, '(?i)DB-[0-9]{5}')), ''),
                  count(DISTINCT event_id)
           FROM load_audit WHERE status = 'ERROR' AND error_text NOT LIKE 'worker%' GROUP BY 1""",
    )
    causes = {
        row.cause: row
        for row in history.error_cause_clusters(spark, data_dir).collect()
    }
    assert causes.pop("worker * left without a reason").usual_code is None
    assert causes.pop("(no text)").usual_code is None
    assert to_multiset(
        (row.usual_code, row.n_errors) for row in causes.values()
    ) == to_multiset(code_counts)


def test_inferred_error_codes_match_masked_codes(spark, samples):
    data_dir = str(samples / "sf0.1")
    mask_expr = "IF(report_id % 5 = 0, regexp_replace(error_text, '(?i)DB-[0-9]{5}', ''), error_text)"
    reports_df = read_table(spark, data_dir, "error_reports")
    inferred_df = infer_error_codes(
        reports_df.selectExpr("report_id", f"{mask_expr} AS error_text")
    )
    masked_codes = query_duckdb(
        data_dir,
        """SELECT DISTINCT report_id, upper(regexp_extract(error_text, '(?i)DB-[0-9]{5}')) AS code
           FROM error_reports WHERE report_id % 5 = 0 AND code <> ''""",
    )
    correct_codes = to_multiset(
        inferred_df.where("is_inferred").drop("is_inferred")
    ) & to_multiset(masked_codes)
    assert correct_codes.total() >= 0.97 * len(masked_codes)


def _compute_scores(job, spark, data_dir):
    scores = {
        (run_id, part_num): score
        for run_id, part_num, score in to_multiset(job(spark, data_dir))
    }
    holdout_sql = """SELECT run_id, part_num FROM run_slices JOIN copy_runs USING (run_id)
               WHERE started_at >= '2025-10-01'"""
    assert scores.keys() == set(query_duckdb(data_dir, holdout_sql))
    return scores


def test_duration_model_halves_median_baseline_error_on_holdout(spark, samples):
    data_dir = str(samples / "sf0.01")
    predictions = _compute_scores(forecasting.slice_duration_model, spark, data_dir)
    attempts = query_duckdb(
        data_dir,
        f"""WITH {ATTEMPTS_CTES} SELECT run_id, part_num, ln(micros / 1e6)
            FROM attempts JOIN runs USING (run_id) JOIN run_slices USING (run_id, part_num)
            WHERE status = 'SUCCESS' AND micros > 0""",
    )
    baseline = median(row[2] for row in attempts if row[:2] not in predictions)
    holdout = [
        (math.log(predictions[row[:2]]), row[2])
        for row in attempts
        if row[:2] in predictions
    ]
    model_mae = fmean(abs(prediction - actual) for prediction, actual in holdout)
    assert model_mae <= fmean(abs(baseline - actual) for _, actual in holdout) / 2
    assert (
        _compute_scores(forecasting.slice_duration_model, spark, data_dir)
        == predictions
    )


def test_failure_model_meets_auc_threshold_on_holdout(spark, samples):
    data_dir = str(samples / "sf0.1")
    risks = _compute_scores(forecasting.slice_failure_model, spark, data_dir)
    failed_slices = set(
        query_duckdb(
            data_dir, "SELECT run_id, part_num FROM load_audit WHERE status = 'ERROR'"
        )
    )
    negatives = sorted(risk for key, risk in risks.items() if key not in failed_slices)
    positives = [risk for key, risk in risks.items() if key in failed_slices]
    mean_rank = (
        fmean(
            bisect_left(negatives, risk) + bisect_right(negatives, risk)
            for risk in positives
        )
        / 2
    )
    assert mean_rank / len(negatives) >= 0.68
    assert _compute_scores(forecasting.slice_failure_model, spark, data_dir) == risks


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_models_score_every_slice_with_edge_case_or_empty_history(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    durations = _compute_scores(
        forecasting.slice_duration_model, spark, data_dir
    ).values()
    risks = _compute_scores(forecasting.slice_failure_model, spark, data_dir).values()
    assert all(0 < value < math.inf for value in durations)
    assert all(0 <= value <= 1 for value in risks)


def test_only_slices_with_unreadable_dial_fail(spark, data_dir):
    report_df = copying.copy_isolate_errors(spark, data_dir)
    assert_matches_sql(report_df.drop("error_text"), data_dir, DIAL_SLICE_STATUS)
    for row in report_df.collect():
        assert ("unreadable dial" in (row.error_text or "")) == (row.status == "ERROR")
