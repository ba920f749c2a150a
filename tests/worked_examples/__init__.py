"""Small synthetic input tables with hand-calculated expected query results."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ExpectedResult:
    """Expected `rows` of a query after applying the optional `where` filter and `columns` projection."""

    rows: list[tuple]
    where: str = "true"
    columns: tuple[str, ...] = ("*",)
