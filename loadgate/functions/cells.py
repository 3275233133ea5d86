"""SQL expressions that split delimited text into records and cells, and clean the cells."""

import re

from loadgate.functions.sqltext import literal, is_in

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# The separators that an upload can declare, by name. The first is the default.
SEPARATORS = {"comma": ",", "tab": "\t", "semicolon": ";", "pipe": "|"}

# All quantifiers are possessive: Java recurses on greedy groups, so long cells overflow the stack.
QUOTED_TEXT = r'(?:[^"]++|"")*+'

# A quote opens a cell only at the start of a line or after a separator, so a stray quote, as in
# 5" nail, is treated as a literal. Any supported separator counts, which keeps records intact
# even when the upload declares the wrong one.
OPENING_QUOTE = rf'(?<![^\n{"".join(SEPARATORS.values())}])"'

_RECORD = rf'(?:[^"\r\n]++|{OPENING_QUOTE}{QUOTED_TEXT}"|"|\r(?!\n))++'


def clean(cell: str) -> str:
    """Trim spaces from a cell, returning null if the result is empty or the string NULL."""
    return f"CASE WHEN trim({cell}) NOT IN ('', 'NULL') THEN trim({cell}) END"


def strip_bom(text: str) -> str:
    """Remove the leading byte-order mark, if present."""
    return (
        f"if(startswith({text}, {literal(BYTE_ORDER_MARK)}), substr({text}, 2), {text})"
    )


def resolve_separator_name(separator_name: str) -> str:
    """Return the declared separator name if it is supported, falling back to comma."""
    return f"if({is_in(separator_name, SEPARATORS)}, {separator_name}, 'comma')"


def split_records(text: str) -> str:
    """Split text into non-empty records on LF or CRLF, except inside quoted cells.

    An unclosed quote is treated as a literal, so it doesn't consume the following records.
    """
    return (
        f"if(contains({text}, '\"') OR contains({text}, '\\r'), "
        f"regexp_extract_all({text}, {literal(_RECORD)}, 0), "
        f"array_remove(split({text}, '\\n'), ''))"
    )


def split_cells(record: str, separator_name: str) -> str:
    """Split a record into unquoted cells. Empty cells, including trailing ones, are empty strings.

    Quotes that don't enclose a whole cell are treated as literals.
    """
    branches = " ".join(
        f"WHEN {literal(name)} THEN {_split_on_separator(record, separator)}"
        for name, separator in SEPARATORS.items()
        if name != "comma"
    )
    return (
        f"CASE {separator_name} {branches} ELSE {_split_on_separator(record, ',')} END"
    )


def _split_on_separator(record: str, separator: str) -> str:
    sep_pattern = re.escape(separator)
    # Only quoted cells are captured with their separator, which distinguishes them from unquoted
    # ones. The empty second group matches only in that case, so no extra separator is consumed.
    cell_pattern = (
        rf'("{QUOTED_TEXT}"{sep_pattern}()|[^{sep_pattern}]*+)(?:\2|{sep_pattern})'
    )
    cells = f"regexp_extract_all(concat({record}, {literal(separator)}), {literal(cell_pattern)}, 1)"
    unquoted = """replace(substr(cell, 2, length(cell) - 3), '""', '"')"""
    return (
        f"CASE WHEN NOT contains({record}, '\"') THEN split({record}, {literal(sep_pattern)}) ELSE "
        f"transform({cells}, cell -> if(endswith(cell, {literal(separator)}), {unquoted}, cell)) END"
    )


def extract_unquoted_text(record: str) -> str:
    """Return the text outside quotes, i.e. the characters preceded by an even number of quotes."""
    quoted_pattern = literal('"[^"]*+"?')
    return f"if(contains({record}, '\"'), regexp_replace({record}, {quoted_pattern}, ''), {record})"
