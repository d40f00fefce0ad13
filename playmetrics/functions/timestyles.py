"""Detect, parse and render the date/time text styles found in device logs.

A string is a date when it matches one of the styles below in full (year of
exactly four digits, other fields of one or two digits, no surrounding text) and
names a real calendar instant with hours 0-23.  Fields a style lacks default to
day 1 and 00:00:00.  Everything is built from regular expressions and
``try_make_timestamp_ntz``, so parsing stays inside whole-stage code generation
and never depends on the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Style name, separator after the year, number of fields, output pattern.
STYLES = tuple(
    (name + suffix, separator, fields, pattern)
    for separator, suffix, patterns in (
        ("-", "", ("yyyy-MM", "yyyy-MM-dd", "yyyy-MM-dd HH:mm", "yyyy-MM-dd HH:mm:ss")),
        ("/", "_EN", ("yyyy/MM", "yyyy/MM/dd", "yyyy/MM/dd HH:mm", "yyyy/MM/dd HH:mm:ss")),
        ("年", "_CN", ("yyyy年MM月", "yyyy年MM月dd日", "yyyy年MM月dd日 HH:mm", "yyyy年MM月dd日 HH:mm:ss")))
    for name, fields, pattern in zip(
        ("YYYY_MM", "YYYY_MM_DD", "YYYY_MM_DD_HH_MM", "YYYY_MM_DD_HH_MM_SS"), (2, 3, 5, 6), patterns,
        strict=True))

_TIME = r"(?: \d{1,2}:\d{1,2}(?::\d{1,2})?)?"
#: Any of the styles, from the first to the last character.
_LAYOUT = (rf"\A\d{{4}}(?:-\d{{1,2}}(?:-\d{{1,2}}{_TIME})?|/\d{{1,2}}(?:/\d{{1,2}}{_TIME})?"
           rf"|年\d{{1,2}}月(?:\d{{1,2}}日{_TIME})?)\z")

STYLE_NAMES = tuple(s[0] for s in STYLES)
STYLE_PATTERNS = {name: pattern for name, _, _, pattern in STYLES}
NOT_A_DATE = "NONE"

# Rendering styles for instants: ISO-like, slash, Chinese and Chinese month.
DISPLAY_PATTERNS = {
    "iso": "yyyy-MM-dd HH:mm:ss",
    "en": "yyyy/MM/dd HH:mm",
    "cn": "yyyy年MM月dd日 HH:mm:ss",
    "month_cn": "yyyy年MM月",
}


def _fields(text: Column) -> Column:
    """The numbers in a string, in order."""
    return F.regexp_extract_all(text, F.lit(r"(\d+)"))


def _shape(text: Column) -> Column:
    """Style name of a string that has one of the layouts."""
    names = F.create_map(*[F.lit(v) for name, separator, n, _ in STYLES for v in (f"{separator}{n}", name)])
    return F.try_element_at(names, F.concat(F.substring(text, 5, 1), F.size(_fields(text)).cast("string")))


def parse_styled(text: Column | str) -> Column:
    """Timestamp (without time zone) of a styled date string, NULL if not a date."""
    c = F.col(text) if isinstance(text, str) else text
    part = [F.get(_fields(c), i).try_cast("int") for i in range(6)]
    year, month = part[0], part[1]
    day = F.coalesce(part[2], F.lit(1))
    hour, minute, second = (F.coalesce(p, F.lit(0)) for p in part[3:])
    ok = c.rlike(_LAYOUT) & (year >= 1) & (hour < 24) & (minute < 60) & (second < 60)
    return F.when(ok, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def detect_style(text: Column | str) -> Column:
    """Style name of a date string, ``NONE`` for non-NULL non-dates, NULL for NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(parse_styled(c).isNotNull(), _shape(c))
            .otherwise(F.lit(NOT_A_DATE)))


def with_parsed(df, column: str, ts: str = "_ts", style: str = "_style"):
    """Add the parsed timestamp and the style name of a text column, each computed
    once per row (later expressions refer to these columns instead of re-parsing)."""
    c = F.col(column)
    parsed = df.withColumn(ts, parse_styled(c))
    return parsed.withColumn(style, F.when(c.isNull(), F.lit(None).cast("string"))
                             .when(F.col(ts).isNotNull(), _shape(c))
                             .otherwise(F.lit(NOT_A_DATE)))


#: Where each field stands in a timestamp written as text: first character, length.
_PLACES = {"yyyy": (1, 4), "MM": (6, 2), "dd": (9, 2), "HH": (12, 2), "mm": (15, 2), "ss": (18, 2)}


def render(ts: Column, pattern: str) -> Column:
    """Text of a timestamp without time zone.  (``date_format`` would move it through the session's
    zone, where its hour may not exist.)"""
    text = ts.cast("string")
    return F.concat(*[F.substring(text, *_PLACES[p]) if p in _PLACES else F.lit(p)
                      for p in re.split("(yyyy|MM|dd|HH|mm|ss)", pattern) if p])


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one timestamp without time zone to another, on a clock that is never changed."""
    clock = [F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t) for t in (start, end)]
    return F.datediff(end, start).cast("long") * 86400 + clock[1] - clock[0]


def render_in_style(ts: Column, style: Column) -> Column:
    """Render a timestamp in the zero-padded pattern of the named style."""
    expr = None
    for name, _, _, pattern in STYLES:
        cond = style == name
        val = render(ts, pattern)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def has_seconds(style: Column) -> Column:
    return style.endswith("_SS") | style.endswith("_SS_EN") | style.endswith("_SS_CN")


def gmt_offset_seconds(zone: Column | str) -> Column:
    """Seconds east of UTC for zones written ``GMT+hh:mm`` / ``GMT-hh:mm``; NULL otherwise."""
    c = F.col(zone) if isinstance(zone, str) else zone
    rx = r"\AGMT([+-])(\d{1,2}):(\d{2})\z"
    sign = F.when(F.regexp_extract(c, rx, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    h = F.regexp_extract(c, rx, 2).cast("int")
    m = F.regexp_extract(c, rx, 3).cast("int")
    return F.when(c.rlike(rx) & (h <= 18) & (m < 60), sign * (h * 3600 + m * 60))
