"""Tests for database sources and delimited extracts. The database is embedded in the test JVM."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from sliceload.errors import BadColumns
from sliceload.operators.slicing import ComputedPlan
from sliceload.plans.quarantine import load_extract
from sliceload.sources.delimited import (
    CORRUPT_RECORD_COLUMN,
    read_extract,
    write_extract,
)
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import to_multiset, frame

START_TIME = datetime(2025, 6, 1, 0, 30, 0, 1)
STORED_ROWS = [
    (i - 100, START_TIME + timedelta(hours=i), i % 3) for i in range(192)
] + [(None, None, 1)]

# The database collation ignores trailing spaces and sorts the last two values in the opposite order to Spark.
WORDS = [
    None,
    "",
    " ",
    "a",
    "a ",
    "a\t",
    "A",
    "it's",
    "b\\",
    "{d}",
    "z",
    "\uffff",
    "😀",
]
NOTE_PAIRS = [(first, second) for first in WORDS for second in WORDS]


@pytest.fixture(params=["UTC", "Asia/Tokyo"])
def jvm_zone(spark, request):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone(request.param))
    yield
    timezone_class.setDefault(original_timezone)


def test_extract_round_trips_edge_case_strings(spark, workspace):
    source_df = frame(
        spark,
        [(a, b) for a in EDGE_CASE_STRINGS for b in EDGE_CASE_STRINGS],
        "a string, b string",
    )
    write_extract(source_df, workspace.folder, rows_per_file=100)
    extract_df = read_extract(spark, workspace.folder, ["a", "b"])
    assert to_multiset(extract_df) == to_multiset(
        (*row, None) for row in source_df.collect()
    )
    with pytest.raises(BadColumns):
        write_extract(source_df.select("a"), workspace.path("single"))


def test_load_extract_quarantines_malformed_records_and_fails_on_header_mismatch(
    workspace, tmp_path
):
    # The malformed records are synthetic test data.
    (tmp_path / "a.csv").write_text("id,n\n1, 7 \n2,seven\n3\n4,4,4\n5,\n")
    target = workspace.target("id bigint, n int")
    plan = ComputedPlan("1", 1)
    with pytest.raises(Exception, match="CSV header does not conform"):
        load_extract(str(tmp_path), ["n", "id"], target, plan, workspace.path("bad"))

    quarantined_df = load_extract(
        str(tmp_path), ["id", "n"], target, plan, workspace.path("bad")
    )
    assert to_multiset(target.read()) == to_multiset([(1, 7, 1), (5, None, 1)])
    assert to_multiset(quarantined_df.select("id", "n", "misfits")) == to_multiset(
        [
            ("2", "seven", "N"),
            ("3", None, CORRUPT_RECORD_COLUMN.upper()),
            ("4", "4", CORRUPT_RECORD_COLUMN.upper()),
        ]
    )
