"""Reporting periods and service line filtering."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import literal, is_in
from tallyhouse.sources.registry import SERVICE_LINES

FIRST_TRADING_DAY = date(2020, 1, 1)

CUSTOM_RANGE = "Custom Range"


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"A period cannot end on {self.end}, before its start on {self.start}"
            )

    @property
    def previous(self) -> Period:
        """The immediately preceding period of equal length, or the preceding two days for a one-day period."""
        end = self.start - timedelta(days=1)
        return Period(end - max(self.end - self.start, timedelta(days=1)), end)

    @property
    def with_previous(self) -> Period:
        """The date range covering both this period and the previous one."""
        return Period(self.previous.start, self.end)

    def covers(self, date_col: str) -> str:
        """Return a SQL predicate that checks whether ``date_col`` falls within the period."""
        return f"{date_col} BETWEEN {literal(self.start)} AND {literal(self.end)}"


def year_to_date(today: date) -> Period:
    """Return the period from January 1 to ``today``, the default for reports."""
    return Period(today.replace(month=1, day=1), today)


def past_year_onwards(today: date) -> Period:
    """Return an open-ended period covering at least the trailing twelve months and all future dates."""
    return Period(today - timedelta(days=366), date.max - timedelta(days=1))


def comparison_span(periods: Collection[Period]) -> Period:
    """Return the date range covering all ``periods`` and their previous periods."""
    return Period(
        min(period.previous.start for period in periods),
        max(period.end for period in periods),
    )


def last_quarter_end(today: date) -> Period:
    """Return a one-day period for the last day of the previous quarter."""
    quarter_end = today.replace(
        month=(today.month - 1) // 3 * 3 + 1, day=1
    ) - timedelta(days=1)
    return Period(quarter_end, quarter_end)


def standard_periods(today: date) -> dict[str, Period]:
    """Return the preset reporting periods, keyed by display name."""
    return {
        "Month to Date": Period(today.replace(day=1), today),
        "Last 30 Days": Period(today - timedelta(days=30), today),
        "Last 90 Days": Period(today - timedelta(days=90), today),
        "This Year": year_to_date(today),
        "Last 12 Months": Period(today - timedelta(days=365), today),
        "All Time": Period(min(FIRST_TRADING_DAY, today), today),
    }


def filter_service_lines(sales: DataFrame, service_lines: Collection[str]) -> DataFrame:
    """Filter sales to the given service lines. An empty collection applies no filter."""
    if unknown := set(service_lines).difference(SERVICE_LINES):
        raise ValueError(f"Unknown service lines: {sorted(unknown)}")
    return (
        sales.filter(is_in("service_line", service_lines)) if service_lines else sales
    )
