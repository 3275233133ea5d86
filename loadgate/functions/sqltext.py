"""Helpers for building Spark SQL expressions with safely escaped identifiers and literals."""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column or table name, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(value: str, choices: Iterable[int | str]) -> str:
    """Build an ``IN`` predicate for ``value``, or ``false`` if ``choices`` is empty."""
    in_list = ", ".join(
        literal(item) if isinstance(item, str) else str(item) for item in choices
    )
    return f"{value} IN ({in_list})" if in_list else "false"


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches a Java regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def count_occurrences(text: str, character: str) -> str:
    """Count the occurrences of an ASCII character in ``text``."""
    return f"(octet_length({text}) - octet_length(replace({text}, {literal(character)}, '')))"


def is_finite(number: str) -> str:
    """Check that a float is neither infinite nor NaN, which Spark sorts above infinity."""
    return f"(abs({number}) < double('Infinity'))"


def join_sorted_names(names: str) -> str:
    """Deduplicate, sort and join an array of names with commas; null if the array is empty."""
    return f"if(size({names}) > 0, array_join(sort_array(array_distinct({names})), ', '), NULL)"


def join_names_where(conditions: dict[str, str]) -> str:
    """Build a comma-separated list of the names whose condition is true; null if there are none."""
    name_exprs = ", ".join(
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"nullif(concat_ws(', ', {name_exprs}), '')"
