"""Quoting helpers for building SQL fragments."""

from collections.abc import Iterable


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals for use in ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def identifier(column: str) -> str:
    """Quote a column name so that it can safely contain dots, spaces or keywords."""
    return "`" + column.replace("`", "``") + "`"
