"""Day keys (``yyyyMMdd`` integers), calendar periods and epoch instants.

All expressions are built-in and independent of the session time zone: the
reporting zone is a fixed UTC offset applied arithmetically.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def zone_offset_seconds(zone: str) -> int:
    """Seconds east of UTC for a fixed offset written ``+08:00``, ``GMT-05:30`` or ``UTC``."""
    m = re.fullmatch(r"(?:GMT|UTC)?\s*([+-])(\d{1,2}):?(\d{2})?", zone.strip())
    if zone.strip() in ("GMT", "UTC", "Z"):
        return 0
    if not m:
        raise ValueError(f"not a fixed UTC offset: {zone!r}")
    sign = -1 if m.group(1) == "-" else 1
    hours, minutes = int(m.group(2)), int(m.group(3) or 0)
    if hours > 18 or minutes > 59:
        raise ValueError(f"offset out of range: {zone!r}")
    return sign * (hours * 3600 + minutes * 60)


def filing_key(year="year", month="month", day="day") -> Column:
    """Day key of a filing directory ``year=Y/month=M/day=D``."""
    return (F.col(year) * 10000 + F.col(month) * 100 + F.col(day)).cast("int")


def filing_date(year="year", month="month", day="day") -> Column:
    """Calendar date of a filing directory; NULL if the parts are not a real date."""
    return F.try_make_timestamp_ntz(F.col(year), F.col(month), F.col(day),
                                    F.lit(0), F.lit(0), F.lit(0)).cast("date")


def key_to_date(key: Column | str) -> Column:
    """``yyyyMMdd`` integer to a date; NULL for keys that are not calendar dates."""
    k = F.col(key) if isinstance(key, str) else key
    return F.try_make_timestamp_ntz(
        F.floor(k / 10000), F.floor(k / 100) % 100, k % 100,
        F.lit(0), F.lit(0), F.lit(0)).cast("date")


def date_to_key(d: Column | str) -> Column:
    """Date to its ``yyyyMMdd`` integer key."""
    c = F.col(d) if isinstance(d, str) else d
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def add_days_key(key: Column | str, n: Column | int) -> Column:
    """Day key ``n`` calendar days after ``key`` (negative ``n`` goes back)."""
    return date_to_key(F.date_add(key_to_date(key), n if isinstance(n, Column) else F.lit(n)))


def week_start_key(key: Column | str) -> Column:
    """Key of the Monday starting the Monday-to-Sunday week that holds ``key``."""
    return date_to_key(F.trunc(key_to_date(key), "week"))


def month_start_key(key: Column | str) -> Column:
    """Key of the first day of the month that holds ``key``."""
    return date_to_key(F.trunc(key_to_date(key), "month"))


def epoch_ms_to_local_date(ts_ms: Column | str, zone: str) -> Column:
    """Calendar date of an epoch-millisecond instant in a fixed-offset zone."""
    c = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    off = zone_offset_seconds(zone) * 1000
    return F.date_add(F.lit(date(1970, 1, 1)), F.floor((c + off) / MS_PER_DAY).cast("int"))


def epoch_ms_to_wall_seconds(ts_ms: Column | str, zone: str) -> Column:
    """Wall-clock time (``timestamp_ntz``) of an epoch-ms instant in a fixed zone,
    truncated to whole seconds."""
    c = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    off = zone_offset_seconds(zone)
    return F.timestamp_add("SECOND", F.floor(c / 1000) + off,
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def day_start_ms(d: Column, zone: str) -> Column:
    """Epoch ms of 00:00:00.000 of date ``d`` in a fixed-offset zone."""
    return (F.unix_date(d).cast("long") * 86400 - zone_offset_seconds(zone)) * 1000


def day_end_ms(d: Column, zone: str) -> Column:
    """Epoch ms of 23:59:59.999 of date ``d`` in a fixed-offset zone."""
    return day_start_ms(d, zone) + MS_PER_DAY - 1


def parse_day_key(text: str | int | None) -> date:
    """Validate a day key written ``yyyyMMdd`` (driver-side request checking)."""
    s = None if text is None else str(text)
    if s is None or not re.fullmatch(r"\d{8}", s):
        raise ValueError(f"day key must be yyyyMMdd digits: {text!r}")
    return date(int(s[:4]), int(s[4:6]), int(s[6:]))


def day_key(d: date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def days_between(a: date, b: date) -> list[date]:
    """Inclusive list of calendar days from ``a`` to ``b``."""
    return [a + timedelta(days=i) for i in range((b - a).days + 1)]


def filing_range_predicate(first: date, last: date,
                           year="year", month="month", day="day") -> Column:
    """Predicate selecting filing directories whose day lies in ``[first, last]``.

    Written month by month as plain comparisons on the directory columns, so it
    prunes ``year=/month=/day=`` partitions and, on unpartitioned files, is pushed
    down to the Parquet reader.  Day numbers that do not exist in a month
    (``day=31`` in April) are never selected.
    """
    if last < first:
        return F.lit(False)
    terms = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        nxt = date(y + (m == 12), m % 12 + 1, 1)
        month_last = (nxt - timedelta(days=1)).day
        lo = first.day if (y, m) == (first.year, first.month) else 1
        hi = last.day if (y, m) == (last.year, last.month) else month_last
        terms.append((F.col(year) == y) & (F.col(month) == m) & F.col(day).between(lo, hi))
        y, m = nxt.year, nxt.month
    pred = terms[0]
    for t in terms[1:]:
        pred = pred | t
    return pred


def day_runs(days: Iterable[date]) -> list[tuple[date, date]]:
    """The runs of consecutive days that ``days`` consist of, as (first, last)."""
    runs: list[tuple[date, date]] = []
    for d in sorted(set(days)):
        if runs and d == runs[-1][1] + timedelta(days=1):
            runs[-1] = runs[-1][0], d
        else:
            runs.append((d, d))
    return runs


def filing_days_predicate(days: Iterable[date], year="year", month="month", day="day") -> Column:
    """Predicate selecting the filing directories of an arbitrary set of days,
    written as one range term per run of consecutive days."""
    terms = [filing_range_predicate(a, b, year, month, day) for a, b in day_runs(days)]
    return reduce(or_, terms) if terms else F.lit(False)


def week_monday(d: date) -> date:
    return d - timedelta(days=d.weekday())


def month_first(d: date) -> date:
    return d.replace(day=1)


def month_last(d: date) -> date:
    nxt = date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return nxt - timedelta(days=1)
