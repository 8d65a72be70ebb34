"""SQL expressions for calendar parts of a wall-clock timestamp, their cyclic encodings and the day-off flag."""

from collections.abc import Iterable
from datetime import date, datetime
from typing import NamedTuple

from wattloom.functions.sql import is_in, literal

CALENDAR_PARTS = ("year", "month", "day", "weekday", "hour", "lunarday")

# Timestamp of a reference third-quarter moon, and the mean length of a lunar month in days.
LUNAR_EPOCH = datetime(2023, 2, 13, 18)
LUNAR_MONTH_DAYS = 29.53059


class _CalendarCycle(NamedTuple):
    """The SQL expression for a calendar part, with the start value and length of its cycle."""

    value: str
    start: int
    length: str | int


def _second_of_day(timestamp: str) -> str:
    return (
        f"(hour({timestamp}) * 3600 + minute({timestamp}) * 60 + second({timestamp}))"
    )


def lunar_day(timestamp: str) -> str:
    """Return the days since the latest third-quarter moon, at one-second resolution. Never negative."""
    epoch = literal(LUNAR_EPOCH)
    days = f"datediff(CAST({timestamp} AS date), CAST({epoch} AS date))"
    seconds = (
        f"({days} * 86400L + {_second_of_day(timestamp)} - {_second_of_day(epoch)})"
    )
    return f"pmod({seconds} / 86400D, {literal(LUNAR_MONTH_DAYS)})"


def _get_cycle(timestamp: str, part: str) -> _CalendarCycle:
    match part:
        case "year":
            return _CalendarCycle(f"year({timestamp})", 2021, 100)
        case "month":
            return _CalendarCycle(f"month({timestamp})", 1, 12)
        case "day":
            return _CalendarCycle(f"day({timestamp})", 1, f"day(last_day({timestamp}))")
        case "weekday":
            return _CalendarCycle(f"weekday({timestamp})", 0, 7)
        case "hour":
            return _CalendarCycle(f"hour({timestamp})", 0, 24)
        case "lunarday":
            return _CalendarCycle(lunar_day(timestamp), 0, literal(LUNAR_MONTH_DAYS))
    raise ValueError(f"unknown calendar part {part!r}")


def date_parts(timestamp: str, parts: Iterable[str]) -> dict[str, str]:
    """Map each requested part to its expression: year, month, day, weekday (Monday is 0), hour or lunarday."""
    return {part: _get_cycle(timestamp, part).value for part in parts}


def cyclic_encodings(timestamp: str, parts: Iterable[str]) -> dict[str, str]:
    """Return ``cos_<part>`` and ``sin_<part>`` encodings, which make the end of each cycle adjacent to its start."""
    encodings = {}
    for part in parts:
        value, start, length = _get_cycle(timestamp, part)
        angle = f"2 * pi() * ({value} - {start}) / {length}"
        encodings |= {f"{func}_{part}": f"{func}({angle})" for func in ("cos", "sin")}
    return encodings


def is_day_off(timestamp: str, holidays: Iterable[date]) -> str:
    """Check whether the timestamp falls on a weekend or one of the holidays. False for a null timestamp."""
    return f"coalesce(weekday({timestamp}) >= 5 OR {is_in(f'CAST({timestamp} AS date)', holidays)}, false)"
