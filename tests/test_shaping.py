"""Tests for row filtering and projection onto a target schema."""

from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from sliceload.errors import BadColumns, BadFilter
from sliceload.operators.shaping import (
    Projection,
    list_partition,
    ordered_listagg,
    project_to_target,
    filter_rows,
)
from tests.support import to_multiset, frame


@pytest.fixture
def rows(spark):
    data = [(1, "O'K", [1]), (2, None, None), (300, " 12 ", [])]
    return frame(spark, data, "id bigint, tag string, list array<int>")


@pytest.mark.parametrize(
    ("predicate", "ids"),
    [
        (None, [1, 2, 300]),
        ("  ", [1, 2, 300]),
        ("tag = 'O''K'", [1]),
        ("tag <> 'O''K' -- null fails", [300]),
        ("1=0", []),
    ],
)
def test_filter_keeps_rows_matching_predicate(rows, predicate, ids):
    assert sorted(row.id for row in filter_rows(rows, predicate).collect()) == ids


@pytest.mark.parametrize(
    "predicate",
    ["nope = 1", "id > (5", "id", "id > 1 stray", "1=0) OR (1=1", "sum(id) > 1"],
)
def test_filter_rejects_invalid_predicate(rows, predicate):
    with pytest.raises(BadFilter):
        filter_rows(rows, predicate)


def test_projection_matches_columns_by_name_and_skips_metadata_columns(rows):
    target_schema = StructType.fromDDL(
        "TAG int, row_id string, Id tinyint, PART_NUM int"
    )
    projected_df = project_to_target(rows, target_schema)
    assert projected_df.columns == ["Id", "TAG", "misfits"]
    assert to_multiset(projected_df) == to_multiset(
        [(1, None, "TAG"), (2, None, None), (None, 12, "ID")]
    )


def test_string_cast_covers_full_bigint_range(spark):
    strings_df = frame(spark, zip(map(str, [-(2**63), 2**63 - 1, 2**63])), "n string")
    projected_df = project_to_target(strings_df, StructType.fromDDL("n bigint"))
    assert to_multiset(projected_df) == to_multiset(
        [(-(2**63), None), (2**63 - 1, None), (None, "N")]
    )


def test_string_cast_covers_full_int_range_unless_digits_are_limited(spark):
    numbers = ["2147483647", "-2147483648", "0" * 30 + "7", "2147483648"]
    strings_df = frame(spark, zip(numbers), "n string")
    target_schema = StructType.fromDDL("n int")
    projected_rows = project_to_target(strings_df, target_schema).collect()
    assert [row.n for row in projected_rows] == [2**31 - 1, -(2**31), 7, None]
    two_column_df = strings_df.selectExpr("n AS m", "n")
    projection = Projection(
        two_column_df, StructType.fromDDL("m int, n int"), text_digits={"N": 9}
    )
    assert to_multiset(
        projection.converted(two_column_df).drop("misfits")
    ) == to_multiset((row.n, None) for row in projected_rows)


@pytest.mark.parametrize(
    ("kind", "number"), [("decimal(6,2)", Decimal), ("double", float)]
)
def test_integer_cast_rounds_instead_of_truncating(spark, kind, number):
    numbers = map(number, ["12.75", "-0.99", "-2.5", "0.49", "127.5"])
    source_df = frame(spark, zip(numbers), f"n {kind}")
    projected_df = project_to_target(source_df, StructType.fromDDL("n tinyint"))
    assert to_multiset(projected_df) == to_multiset(
        [(13, None), (-1, None), (-3, None), (0, None), (None, "N")]
    )


@pytest.mark.parametrize(
    ("target", "columns"),
    [
        ("id bigint, absent int", None),
        ("id bigint", ["tag"]),
        ("row_id string, part_num int", None),
        ("id bigint NOT NULL, tag string", ["tag"]),
        ("list date", None),
    ],
)
def test_projection_rejects_incompatible_target_schema(rows, target, columns):
    with pytest.raises(BadColumns):
        project_to_target(rows, StructType.fromDDL(target), columns)


def test_list_partition_routes_unlisted_values_to_default_partition_unchanged(spark):
    expected = [(1, "P1"), (32, "P32"), (33, "P0"), (0, "P0"), (None, "P0")]
    source_df = frame(spark, [row[:1] for row in expected], "part_num int")
    assert to_multiset(list_partition(source_df)) == to_multiset(expected)


def test_ordered_listagg_is_sorted_and_complete_across_buckets(spark, tiny_lanes):
    values = [f"C{i * 37 % 500}" for i in range(500)] + ["", "é", "C1"]
    data = [("wide", value) for value in (*values, None, "SKIP")] + [("bare", "SKIP")]
    aggregated_df = ordered_listagg(
        frame(spark, data, "t string, c string"), ["t"], "c", "|", ["SKIP"]
    )
    assert to_multiset(aggregated_df) == to_multiset(
        [("wide", "|".join(sorted(values)), 503), ("bare", None, 0)]
    )
