"""Period and threshold settings for the assortment review."""

from dataclasses import dataclass, replace
from datetime import date
from typing import NewType

from pyspark.sql import Column

from tallyhouse.errors import SettingsError
from tallyhouse.functions.columns import ColumnLike
from tallyhouse.functions.dates import as_date
from tallyhouse.operators.retail.lines import PRODUCT_CODE_PATTERN

PREVIOUS = "previous"
MAIN = "main"
HOLDOUT = "holdout"

NamedConditions = NewType("NamedConditions", tuple[tuple[str, str], ...])
"""Pairs of (name, Spark SQL predicate)."""

_CLEANING_FIELDS = (
    "previous",
    "main",
    "holdout",
    "decision_date",
    "product_pattern",
    "exclusions",
    "added_rules",
)


def month_start_after(day: date, months: int) -> date:
    """Add `months` months to `day` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar months, each represented by its first day."""

    first_month: date
    last_month: date

    def __post_init__(self) -> None:
        if self.first_month.day != 1 or self.last_month.day != 1:
            raise SettingsError("a month is named by its first day")
        if self.last_month < self.first_month:
            raise SettingsError("a period cannot end before it starts")

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse `yyyy-MM:yyyy-MM`, or `yyyy-MM` for a single month."""
        first, _, last = text.partition(":")
        return cls(
            date.fromisoformat(f"{first}-01"), date.fromisoformat(f"{last or first}-01")
        )

    def __str__(self) -> str:
        return f"{self.first_month:%Y-%m}:{self.last_month:%Y-%m}"

    def __len__(self) -> int:
        first, last = self.first_month, self.last_month
        return (last.year - first.year) * 12 + last.month - first.month + 1

    @property
    def months(self) -> list[date]:
        return [
            month_start_after(self.first_month, offset) for offset in range(len(self))
        ]

    @property
    def end(self) -> date:
        """The exclusive end date, i.e. the first day after the period."""
        return month_start_after(self.last_month, 1)

    def final(self, months: int) -> "Period":
        return Period(month_start_after(self.end, -months), self.last_month)

    def preceding(self) -> "Period":
        return Period(
            month_start_after(self.first_month, -len(self)),
            month_start_after(self.first_month, -1),
        )

    def contains(self, timestamp: ColumnLike) -> Column:
        day = as_date(timestamp)
        return (day >= self.first_month) & (day < self.end)


@dataclass(frozen=True)
class ShopSettings:
    """Settings for evaluating items on `main`, comparing with `previous` and validating against `holdout`.

    Attributes:
        decision_date: Cancellations on or after this date were unknown when the recommendations were made.
        exclusions: (invoice, item) pairs manually confirmed not to be sales.
        product_pattern: Regular expression that matches an entire uppercase product code.
        added_rules: Named SQL predicates on line columns that a sale must satisfy in addition to the
            built-in rules, applied in order. A predicate that evaluates to null fails.
        double_load: Inclusive date range known to have been loaded twice.
        abc_bounds: Maximum cumulative revenue share for classes A and B.
        xyz_bounds: Maximum coefficient of variation of monthly units for classes X and Y.
        new_months: An item is new if it was first sold within this many trailing months.
        silent_months: An item is discontinued if it has no sales in this many trailing months.
        min_launch_months: Minimum months of history needed to assess a new item's demand stability.
        seasonal_corr, seasonal_min_orders: Minimum year-over-year correlation and minimum orders
            in each year for an item to be seasonal.
        weak_max_orders, weak_max_buyers: Limits for an underperforming CZ item. None disables the buyer limit.
        dependence_share: Revenue share at which an item is considered dependent on a single customer.
        min_joint_orders, min_confidence, min_joint_buyers: Thresholds for a stable item pair.
        family_prefix: Length of the code prefix that identifies the product family.
    """

    previous: Period = Period.parse("2009-12:2010-11")
    main: Period = Period.parse("2010-12:2011-11")
    holdout: Period = Period.parse("2011-12")
    decision_date: date = date(2011, 12, 1)
    exclusions: tuple[tuple[str, str], ...] = (("900001", "20417"),)
    product_pattern: str = PRODUCT_CODE_PATTERN
    added_rules: NamedConditions = NamedConditions(())
    double_load: tuple[date, date] = (date(2010, 12, 1), date(2010, 12, 9))
    abc_bounds: tuple[float, float] = (0.80, 0.95)
    xyz_bounds: tuple[float, float] = (0.5, 1.0)
    new_months: int = 6
    silent_months: int = 6
    min_launch_months: int = 3
    seasonal_corr: float = 0.6
    seasonal_min_orders: int = 6
    weak_max_orders: int = 12
    weak_max_buyers: int | None = 10
    dependence_share: float = 0.5
    min_joint_orders: int = 5
    min_confidence: float = 0.5
    min_joint_buyers: int = 3
    family_prefix: int = 5

    def __post_init__(self) -> None:
        if len(self.previous) != len(self.main):
            raise SettingsError("the previous and the main period must be equally long")
        if (
            self.previous.end > self.main.first_month
            or self.main.end > self.holdout.first_month
        ):
            raise SettingsError(
                "the previous, main and holdout periods must follow each other"
            )
        if not all(
            0 <= lower <= upper for lower, upper in (self.abc_bounds, self.xyz_bounds)
        ):
            raise SettingsError("class bounds must be in rising order and not negative")
        if self.seasonal_corr <= 0:
            raise SettingsError("seasonal_corr must be positive")

    @property
    def periods(self) -> dict[str, Period]:
        return {PREVIOUS: self.previous, MAIN: self.main, HOLDOUT: self.holdout}

    @property
    def cleaning(self) -> dict[str, str]:
        """The settings that control sales cleaning, serialized as strings."""
        return {name: str(getattr(self, name)) for name in _CLEANING_FIELDS}

    @property
    def new_from(self) -> date:
        """The cutoff month for new items: those first sold in or after it."""
        return month_start_after(self.main.end, -self.new_months)

    @property
    def stopped_by(self) -> date:
        """The cutoff month for discontinued items: those last sold in or before it."""
        return month_start_after(self.main.last_month, -self.silent_months)

    def one_period_earlier(self) -> "ShopSettings":
        """Return settings that apply the same rules as of the end of the previous period."""
        return replace(
            self,
            previous=self.previous.preceding(),
            main=self.previous,
            holdout=self.main,
            decision_date=self.previous.end,
        )
