"""Date and time expressions: day-first parsing, calendar parts, seasons, shifts and cycles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST = "dd/MM/yyyy"
DAY_FIRST_TIME = "dd/MM/yyyy HH:mm:ss"
INTEGER_TEXT = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_first_date(c: Column | str) -> Column:
    """``dd/MM/yyyy`` text to a date; impossible dates (``31/02/2021``) and prose give null."""
    return F.try_to_date(_col(c), DAY_FIRST)


DAY_FIRST_TIME_PATTERN = r"^([0-9]{2}/[0-9]{2}/[0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def day_first_timestamp(c: Column | str) -> Column:
    """``dd/MM/yyyy HH:mm:ss`` text to a timestamp without time zone, null when it does not parse.

    Built from its parts rather than through a session-zone timestamp, so a
    wall-clock time inside a daylight-saving gap of the session zone is kept.
    """
    x = _col(c)
    part = [F.regexp_extract(x, DAY_FIRST_TIME_PATTERN, i) for i in range(1, 5)]
    day = F.try_to_date(F.when(x.rlike(DAY_FIRST_TIME_PATTERN), part[0]), DAY_FIRST)
    h, m, sec = (p.try_cast("int") for p in part[1:])
    ok = day.isNotNull() & h.between(0, 23) & m.between(0, 59) & sec.between(0, 59)
    return F.when(ok, F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), h, m, sec))


def clock_parts(c: Column | str) -> tuple[Column, Column]:
    """Hour and minute of ``HH:mm`` text, split once at the first ``:``.

    Each part must be integer text, else it is null; text without ``:`` gives
    null for both.
    """
    x = _col(c)
    has_colon = F.contains(x, F.lit(":"))
    head = F.substring_index(x, ":", 1)
    tail = F.get(F.split(x, ":", 2), 1)
    hour = F.when(has_colon & head.rlike(INTEGER_TEXT), head.try_cast("int"))
    minute = F.when(has_colon & tail.rlike(INTEGER_TEXT), tail.try_cast("int"))
    return hour, minute


def leading_hour(c: Column | str) -> Column:
    """The integer before the first ``:`` of a clock text, without range checks."""
    head = F.substring_index(_col(c), ":", 1)
    return F.when(F.contains(_col(c), F.lit(":")) & head.rlike(INTEGER_TEXT), head.try_cast("int"))


def timestamp_at(day: Column, hour: Column, minute: Column) -> Column:
    """Day at hour:minute as ``timestamp_ntz``; null unless all parts exist and the clock is valid."""
    # Each part stands here as few times as can be: conditions and filters parse it anew for each.
    clock = F.make_dt_interval(F.lit(0), hour, minute)
    return F.when(hour.between(0, 23) & minute.between(0, 59), day.cast("timestamp_ntz") + clock)


def season(month: Column) -> Column:
    """Southern-hemisphere season code: December to February 1, then 2, 3, 4."""
    return F.floor((month % 12) / 3).cast("int") + 1


def shift(hour: Column) -> Column:
    """Shift of the day: hours 0-7 give 0, 8-15 give 1, any other hour 2; a null hour stays null."""
    return F.when(hour.isNull(), F.lit(None).cast("int")).when((hour >= 0) & (hour < 8), 0).when(
        (hour >= 8) & (hour < 16), 1).otherwise(2)


def quarter_index(month: Column) -> Column:
    """Zero-based quarter ``(month - 1) div 3``."""
    return F.floor((month - 1) / 3).cast("int")


def weekday_mon0(day: Column) -> Column:
    """Weekday with Monday 0 to Sunday 6."""
    return F.weekday(day)


def cyclic(x: Column, period: int) -> tuple[Column, Column]:
    """Sine and cosine of ``2π·x/period``."""
    angle = x.cast("double") / F.lit(float(period)) * F.lit(2 * math.pi)
    return F.sin(angle), F.cos(angle)


# Season names of the scoring service and their codes.
SEASON_CODES = {"SUMMER": 1, "AUTUMN": 2, "WINTER": 3, "SPRING": 4}
# Shift names of the scoring service and their codes.
SHIFT_CODES = {"DAWN": 0, "MORNING": 1, "NIGHT": 2}


def code_map(mapping: dict[str, int]) -> Column:
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])


def label_map(mapping: dict[str, int]) -> Column:
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(v), F.lit(k))])
