"""Built-in column expressions for the report, the delta and the checks.

Everything here is a JVM-side expression that stays inside whole-stage code generation;
no Python runs per row.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from martforge.schemas import STATUSES

#: Share of the amount spent that the platform earns, as an exact decimal (not a double).
PLATFORM_RATE = Decimal("0.1")


def date_diff_days(end: str | Column, start: str | Column) -> Column:
    """Whole calendar days from ``start`` to ``end``; negative kept, NULL if either is NULL."""
    return F.datediff(F.col(end) if isinstance(end, str) else end,
                      F.col(start) if isinstance(start, str) else start)


def order_duration() -> Column:
    """Days from creation to completion of an order fact."""
    return date_diff_days("order_completion_date", "order_created_date")


def report_period(created: str | Column = "order_created_date") -> Column:
    """Reporting month of a creation date as ``yyyy-MM`` (NULL date gives NULL)."""
    return F.date_format(F.col(created) if isinstance(created, str) else created, "yyyy-MM")


def status_flag(status: str, col: str = "order_status") -> Column:
    """1 when the status equals ``status`` exactly (case and spaces matter), else 0; NULL gives 0."""
    return F.when(F.col(col) == F.lit(status), 1).otherwise(0)


def not_done_flag(col: str = "order_status") -> Column:
    """1 for any non-NULL status other than exactly ``done``; NULL gives 0."""
    return F.when(F.col(col) != F.lit("done"), 1).otherwise(0)


def status_flag_columns(col: str = "order_status") -> dict[str, Column]:
    """The five 0/1 indicators the report sums, keyed by indicator name."""
    names = {s: "is_" + s.replace(" ", "_") for s in STATUSES}
    out = {names[s]: status_flag(s, col) for s in STATUSES}
    out["is_not_done"] = not_done_flag(col)
    return out


def greatest_stamp(*cols: str | Column) -> Column:
    """Latest of several timestamps, NULLs ignored (NULL only when all are NULL)."""
    return F.greatest(*[F.col(c) if isinstance(c, str) else c for c in cols])


def any_newer(cols: list[str], bound: datetime | str | Column) -> Column:
    """True when any of ``cols`` is strictly after ``bound``: the OR of the comparisons."""
    b = bound if isinstance(bound, Column) else F.lit(bound).cast("timestamp_ntz")
    return reduce(lambda x, y: x | y, [F.col(c) > b for c in cols])


def decimal_multiply(value: str | Column, rate: Decimal) -> Column:
    """Exact product of a decimal column and a decimal rate (a float rate would give a double)."""
    return (F.col(value) if isinstance(value, str) else value) * F.lit(rate)


def platform_fee(spend: Column) -> Column:
    """Ten percent of a monthly spend, rounded once, half away from zero, to a whole number."""
    return F.round(decimal_multiply(spend, PLATFORM_RATE), 0).cast("bigint")


def comparable_text(col: str | Column) -> Column:
    """Text in lower case without white space, Unicode's included, at either end."""
    return F.regexp_replace(F.lower(col), r"(?U)^\s+|\s+\z", "")


def load_stamp(ts: datetime) -> Column:
    """The run's load stamp as a constant, fixed once per run so every row of it agrees."""
    return F.lit(ts).cast("timestamp_ntz")


def exact_mean_2dp(total: Column, count: Column) -> Column:
    """``total / count`` rounded half away from zero to 2 places, computed exactly.

    ``total`` is a 2-decimal amount. The quotient is formed in whole cents with integer
    arithmetic, so no intermediate rounding can move a value across a half-cent.
    """
    cents = (total * F.lit(100)).cast("decimal(30,0)")
    n = count.cast("decimal(20,0)")
    numerator = F.abs(cents) * 2 + n
    denominator = n * 2
    # numerator minus its remainder divides exactly, so the quotient is an exact integer
    magnitude = (numerator - F.pmod(numerator, denominator)) / denominator
    sign = F.when(cents < 0, -1).otherwise(1)
    return (magnitude * sign / F.lit(100)).cast("decimal(38,2)")


def coalesce_default(col: str | Column, default) -> Column:
    """The value, or ``default`` where it is NULL."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(default))
