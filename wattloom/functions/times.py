"""Wall-clock arithmetic on ``timestamp_ntz``.

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts the hour skipped by a
DST transition. These expressions avoid that conversion, so every day has 24 hours in any session time zone.
"""

_HOUR = "INTERVAL '1' HOUR"


def start_of_day(timestamp: str) -> str:
    """Truncate a timestamp to midnight."""
    return f"CAST(CAST({timestamp} AS date) AS timestamp_ntz)"


def add_hours(timestamp: str, hours: str | int) -> str:
    """Add a whole number of hours to a timestamp."""
    return f"({timestamp} + {_HOUR} * ({hours}))"


def start_of_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return add_hours(start_of_day(timestamp), f"hour({timestamp})")


def is_on_the_hour(timestamp: str) -> str:
    """Check whether the minutes, seconds and fractional seconds are all zero."""
    return f"({timestamp} = {start_of_hour(timestamp)})"


def hours_between(start: str, end: str) -> str:
    """Return the number of whole hours from ``start`` to ``end``, truncating any partial hour."""
    return f"CAST(({end} - {start}) div {_HOUR} AS int)"
