"""General-purpose expression builders."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def first_match(cases: Iterable[tuple[Any, Column]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the label of the first matching (label, condition) pair."""
    (label, condition), *remaining_cases = cases
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def sum_or_zero(value: ColumnLike, where: ColumnLike | None = None) -> Column:
    """Sum `value` over the rows matching `where`, returning 0 instead of null."""
    if where is not None:
        value = F.when(as_column(where), as_column(value))
    return or_zero(F.sum(value))


def or_zero(value: ColumnLike) -> Column:
    return F.coalesce(value, F.lit(0))


def or_false(condition: ColumnLike) -> Column:
    return F.coalesce(condition, F.lit(False))


def explode_records(records: Iterable[dict[str, Any]]) -> Column:
    """Generate one output row per record. Record values may be columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))
