"""Monetary sums and ratios. Sums use decimal arithmetic, so they do not depend on row order."""

TOTAL_TYPE = "decimal(28,2)"


def total(amount: str, where: str | None = None) -> str:
    """Sum ``amount`` over rows matching ``where``, returning 0 if there are no non-null values."""
    sum_expr = f"sum({amount}) FILTER (WHERE {where})" if where else f"sum({amount})"
    return cast_to_total(f"coalesce({sum_expr}, 0)")


def cast_to_total(amount: str) -> str:
    """Cast ``amount`` to the decimal type used for all totals."""
    return f"CAST({amount} AS {TOTAL_TYPE})"


def to_millions(amount: str) -> str:
    """Convert ``amount`` to millions for charts."""
    return f"CAST({amount} AS DOUBLE) / 1e6"


def from_minor_units(amount: str) -> str:
    """Convert ``amount`` from minor to major currency units, returning null on overflow."""
    return f"try_cast(try_cast({amount} AS BIGINT) * 0.01 AS DECIMAL(18,2))"


def ratio(numerator: str, denominator: str, otherwise: str = "0") -> str:
    """Return the unrounded ratio, or ``otherwise`` if ``denominator`` is not positive."""
    return f"IF({denominator} > 0, CAST({numerator} AS DOUBLE) / CAST({denominator} AS DOUBLE), {otherwise})"


def percent(numerator: str, denominator: str) -> str:
    """Return the unrounded percentage, or 0 if ``denominator`` is not positive."""
    return ratio(f"100 * ({numerator})", denominator)


def percent_change(current: str, previous: str) -> str:
    """Return the unrounded percentage change, or null if ``previous`` is not positive."""
    return ratio(f"100 * ({current} - {previous})", previous, otherwise="NULL")


def rounded_quotient(
    numerator: str, denominator: str, *, times: int, digits: int, precision: int = 18
) -> str:
    """Return ``times * numerator / denominator`` rounded half away from zero, or null if ``denominator`` is 0.

    Decimal division rounds to six places, so double rounding would turn 12.3449996 into 12.35. To avoid
    this, the quotient is truncated exactly to ``digits + 1`` places and then rounded once.
    The calculation uses integer cents when they fit in a long, which is much faster than decimal arithmetic.
    """
    scale_factor = 10 ** (digits + 1)
    numerator, denominator = (
        cast_to_total(numerator),
        f"nullif({cast_to_total(denominator)}, 0)",
    )
    cents = [
        f"try_cast({amount} * 100 AS BIGINT)" for amount in (numerator, denominator)
    ]
    long_quotient = f"try_multiply({cents[0]}, {times * scale_factor}) div {cents[1]}"
    scaled = f"({numerator} * {times * scale_factor})"
    decimal_quotient = (
        f"CAST(({scaled} - {scaled} % {denominator}) / {denominator} AS DECIMAL(32,0))"
    )
    truncated = f"coalesce({long_quotient}, {decimal_quotient}) * {1 / scale_factor:.{digits + 1}f}"
    return f"try_cast({truncated} AS DECIMAL({precision},{digits}))"


def rounded_percent(
    numerator: str, denominator: str, digits: int = 1, precision: int = 18
) -> str:
    """Return the rounded percentage, or null if ``denominator`` is 0."""
    return rounded_quotient(
        numerator, denominator, times=100, digits=digits, precision=precision
    )


def rounded_margin(
    profit: str, revenue: str, digits: int = 1, precision: int = 18
) -> str:
    """Return the profit margin as a rounded percentage, or 0 if ``revenue`` is not positive."""
    return (
        f"IF({revenue} > 0, {rounded_percent(profit, revenue, digits, precision)}, 0)"
    )


def percent_of_total(amount: str) -> str:
    """Return each row's rounded percentage of the grand total, using a denominator of 1 if the total is 0.

    The window moves all rows to a single partition, so use this only for fixed-size summaries.
    """
    return rounded_percent(amount, f"coalesce(nullif(sum({amount}) OVER (), 0), 1)")
