"""Helpers for quoting identifiers, escaping literals and building SQL expression strings."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from numbers import Integral, Real


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> str:
    """Quote column names and join them with commas."""
    return ", ".join(quote(name) for name in names)


def literal(value: object) -> str:
    """Format a Python value as a SQL literal. Floats become doubles and datetimes become ``timestamp_ntz``."""
    match value:
        case None:
            return "NULL"
        case bool() | Integral():
            return str(value)
        case Real():
            return f"double('{float(value)!r}')"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    raise TypeError(f"no SQL literal for {value!r}")


def array(elements: Iterable[object]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(str(element) for element in elements)})"


def is_in(expression: str, values: Iterable[object]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``values`` is empty."""
    literals = ", ".join(literal(value) for value in values)
    return f"({expression} IN ({literals}))" if literals else "false"


def first_matching_name(conditions: Mapping[str, str]) -> str:
    """Build a ``CASE`` expression that returns the name of the first true condition, or null if none match."""
    return f"CASE {' '.join(f'WHEN {condition} THEN {literal(name)}' for name, condition in conditions.items())} END"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Format each entry as ``expression AS name``."""
    return [
        f"{expression} AS {quote(name)}" for name, expression in expressions.items()
    ]


def window_clause(
    partition_keys: Iterable[str], order_by: str | None = None, frame: str = ""
) -> str:
    """Build an ``OVER`` clause. ``partition_keys`` must not be empty, as that would shuffle all rows to one task."""
    partition_by = quote_all(partition_keys)
    if not partition_by:
        raise ValueError("a window needs at least one key")
    order_clause = f" ORDER BY {quote(order_by)}" if order_by else ""
    return f"OVER (PARTITION BY {partition_by}{order_clause} {frame})"
