"""Slice plans: small, serializable rules that assign exactly one ``part_num`` to every row."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from sliceload.functions.names import DEFAULT_PARTITION, PART_NUM
from sliceload.functions.sql import quoted
from sliceload.operators.search import CutPoint, with_cut_rank

# Sentinel: pass as both bounds of a range to select rows whose first key column is null.
NO_KEY = (None,)


@dataclass(frozen=True)
class RangePlan:
    """Range partitioning by key; slice ``i + 2`` starts at ``cuts[i]``.

    Ranges are contiguous and the first and last are unbounded, so rows that arrive after planning
    still map to a slice. Rows whose first key column is null go to the default partition if
    ``has_default`` is set, and otherwise to the last slice. A plan is ``scattered`` if the source
    is not clustered by the key, so that every input partition contains rows from most slices.
    """

    key: tuple[str, ...]
    cuts: tuple[CutPoint, ...]
    weights: tuple[int, ...]
    has_default: bool = True
    scattered: bool = False

    @property
    def planned(self) -> dict[int, int | None]:
        """The planned weight of each slice, keyed by slice number."""
        return dict(enumerate(self.weights, start=1))

    @property
    def keyless_part(self) -> int:
        return DEFAULT_PARTITION if self.has_default else len(self.weights)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the ``part_num`` column without a join or shuffle."""
        part_expr = expr(
            f"IF(isnull({quoted(self.key[0])}), {self.keyless_part}, _rank + 1)"
        )
        ranked_df = with_cut_rank(rows, self.key, self.cuts, "_rank")
        return ranked_df.withColumn(PART_NUM, part_expr).drop("_rank")

    def restrict(self, rows: DataFrame, part_nums: Collection[int]) -> DataFrame:
        """Filter to the given slices, using simple comparisons that allow predicate pushdown."""
        key = _CompositeKey(rows, self.key)
        leading_col = col(quoted(self.key[0]))
        conditions = [leading_col.isNull()] if self.keyless_part in part_nums else []
        for first, last in _consecutive_ranges(set(part_nums) & self.planned.keys()):
            in_range = leading_col.isNotNull()
            if first > 1:
                in_range &= key.after(self.cuts[first - 2], inclusive=True)
            if last < len(self.weights):
                in_range &= key.before(self.cuts[last - 1], inclusive=False)
            conditions.append(in_range)
        return rows.where(_any_of(conditions))


@dataclass(frozen=True)
class ComputedPlan:
    """Partitioning by an expression, such as a hash or a month number.

    Slices are numbered 1 to ``n``, plus 0 if ``has_default`` is set. The expression is Spark SQL,
    or the source database's SQL dialect if ``native`` is set.
    """

    expression: str
    n: int
    has_default: bool = True
    scattered: bool = False
    native: bool = False

    @property
    def planned(self) -> dict[int, int | None]:
        return dict.fromkeys(range(1, self.n + 1))

    def assign(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(PART_NUM, expr(self.expression).cast("int"))

    def restrict(self, rows: DataFrame, part_nums: Collection[int]) -> DataFrame:
        return rows.where(expr(self.expression).isin(list(part_nums)))


SlicePlan = RangePlan | ComputedPlan


def list_partitions(plan: SlicePlan) -> list[int]:
    """Return every partition number that the plan can assign."""
    return [DEFAULT_PARTITION] * plan.has_default + list(plan.planned)


def plan_to_record(plan: SlicePlan) -> dict[str, Any]:
    """Convert the plan to a JSON-serializable dict."""
    return asdict(plan)


def plan_from_record(record: dict[str, Any]) -> SlicePlan:
    if "expression" in record:
        return ComputedPlan(**record)
    fields = {
        "key": record["key"],
        "cuts": map(tuple, record["cuts"]),
        "weights": record["weights"],
    }
    return RangePlan(
        **record | {name: tuple(values) for name, values in fields.items()}
    )


def range_scan(
    rows: DataFrame,
    key: Sequence[str],
    lo: Sequence | None,
    hi: Sequence | None,
    inclusive: bool = True,
) -> DataFrame:
    """Return the rows whose key is between ``lo`` and ``hi`` in lexicographic order.

    A bound of None leaves that end unbounded. Rows whose first key column is null never match a
    range; pass ``NO_KEY`` as both bounds to select them.
    """
    composite_key = _CompositeKey(rows, key)
    leading_col = col(quoted(key[0]))
    if lo is NO_KEY and hi is NO_KEY:
        return rows.where(leading_col.isNull())
    if None in (*(lo or ()), *(hi or ())):
        raise ValueError("the bounds of a range cannot be null")
    in_range = leading_col.isNotNull()
    if lo is not None:
        in_range &= composite_key.after(lo, inclusive)
    if hi is not None:
        in_range &= composite_key.before(hi, inclusive)
    return rows.where(in_range)


class _CompositeKey:
    """Builds predicates that compare a composite key with literals, ordering nulls last.

    The comparison is expanded per column because Spark does not push struct comparisons down to
    Parquet or JDBC.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        self._fields = rows.select(*map(quoted, key)).schema.fields

    def before(self, bound: Sequence, inclusive: bool) -> Column:
        return self._compare(bound, inclusive, after=False)

    def after(self, bound: Sequence, inclusive: bool) -> Column:
        return self._compare(bound, inclusive, after=True)

    def _compare(self, bound: Sequence, inclusive: bool, after: bool) -> Column:
        condition = lit(inclusive)
        for field, value in reversed(list(zip(self._fields, bound, strict=True))):
            column = col(quoted(field.name))
            if value is None:
                strict_cmp = lit(False) if after else column.isNotNull()
                equal = column.isNull()
            else:
                literal = lit(str(value)).cast(field.dataType)
                strict_cmp = (
                    (column > literal) | column.isNull() if after else column < literal
                )
                equal = column == literal
            condition = strict_cmp | (equal & condition)
        return condition


def _consecutive_ranges(numbers: set[int]) -> list[tuple[int, int]]:
    """Return the inclusive ``(start, end)`` of each run of consecutive numbers."""
    starts = sorted(n for n in numbers if n - 1 not in numbers)
    ends = sorted(n for n in numbers if n + 1 not in numbers)
    return list(zip(starts, ends, strict=True))


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced OR tree, which stays shallow for hundreds of them."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])
