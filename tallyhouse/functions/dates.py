"""Date expressions over `timestamp_ntz` values, independent of the session time zone."""

import re
from calendar import monthrange
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    expr,
    extract,
    lit,
    make_dt_interval,
    second,
    sequence,
    transform,
    trunc,
    weekday,
    when,
)

# More ranges would barely improve data skipping and make the generated code too large to compile.
_MAX_DAY_RANGES = 4


def parse_day(day: str | date) -> date:
    """Parse a valid date in strict YYYY-MM-DD format (ASCII digits), or raise ValueError."""
    text = str(day)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"expected a day written YYYY-MM-DD, got {day!r}")
    return date.fromisoformat(text)


def local_time(moment: datetime) -> Column:
    """Return a `timestamp_ntz` literal; `F.lit` would read `moment` in the system time zone."""
    return expr(f"timestamp_ntz '{moment.isoformat()}'")


def duration(delta: timedelta) -> Column:
    return make_dt_interval(days=lit(delta.days), secs=lit(delta.seconds))


def descending_time_key(moment: str) -> Column:
    """Return a sort key that puts the latest timestamp first when sorted ascending."""
    return local_time(datetime(1970, 1, 1)) - col(moment)


def day_of(moment: str) -> Column:
    return expr(f"cast({moment} as date)")


def month_start(moment: str) -> Column:
    return trunc(day_of(moment), "month")


def quarter_start(moment: str) -> Column:
    return trunc(day_of(moment), "quarter")


def year_month(moment: str) -> Column:
    """Return the month as a YYYYMM integer, such as 201012."""
    return expr(f"year({moment}) * 100 + month({moment})")


def month_index(day: str) -> Column:
    """Return an index that increases by one each month, including across year boundaries."""
    return expr(f"year({day}) * 12 + month({day})")


def year_month_of(day: date) -> int:
    """Return the `year_month` value (YYYYMM) of a Python date."""
    return day.year * 100 + day.month


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from `start` to `end`, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def days_of_month(month: int) -> list[date]:
    """Return all dates in a YYYYMM month."""
    year, month_num = divmod(month, 100)
    return date_range(
        date(year, month_num, 1), date(year, month_num, monthrange(year, month_num)[1])
    )


def year_months_in_range(start: date, end: date) -> set[int]:
    """Return the YYYYMM months of all dates from `start` to `end`, inclusive."""
    return set(map(year_month_of, date_range(start, end)))


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, where Monday is 1 and Sunday is 7."""
    return weekday(day) + 1


def truncate_to_seconds(moment: str) -> Column:
    """Drop fractional seconds; `date_trunc` would convert through the session time zone."""
    seconds = extract(lit("second"), col(moment))
    truncated = col(moment) - make_dt_interval(secs=seconds % 1)
    return when(seconds == second(moment), col(moment)).otherwise(truncated)


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per day from `start` to `end`, or no rows if `end` is earlier or null."""
    span = datediff(end, start)
    offsets = when(span >= 0, sequence(lit(0), span))
    return explode(transform(offsets, lambda offset: date_add(start, offset)))


def is_on_days(moment: str, days: Iterable[date]) -> Column:
    """Check whether a date or timestamp falls on one of `days`.

    The IN list cannot be pushed down to the scan, so a few covering range predicates are added.
    """
    days = sorted(set(days))
    if not days:
        return lit(False)
    indices_by_gap = sorted(range(1, len(days)), key=lambda i: days[i - 1] - days[i])
    boundaries = [0, *sorted(indices_by_gap[: _MAX_DAY_RANGES - 1]), len(days)]
    range_predicate = " or ".join(
        f"({moment} >= date '{days[start]}' and {moment} < date '{days[end - 1]}' + 1)"
        for start, end in pairwise(boundaries)
    )
    date_literals = ", ".join(f"date '{day}'" for day in days)
    return expr(f"({range_predicate}) and cast({moment} as date) in ({date_literals})")
