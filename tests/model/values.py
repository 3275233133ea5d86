"""Reference parsers for cell values and geometries. Each returns None for invalid input."""

import csv
import math
import re
import uuid
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import lru_cache

import numpy as np

csv.field_size_limit(2**30)

NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
SEPARATORS = {"comma": ",", "tab": "\t", "semicolon": ";", "pipe": "|"}


def clean(cell):
    cell = (cell or "").strip(" ")
    return None if cell in ("", "NULL") else cell


def split(line, separator_name):
    # Mask carriage returns, which the csv module would treat as line terminators.
    reader = csv.reader(
        [line.replace("\r", "\0")], delimiter=SEPARATORS.get(separator_name, ",")
    )
    return [cell.replace("\0", "\r") for cell in next(reader)]


def integer(text):
    if re.fullmatch(r"[+-]?\d+", text, re.ASCII) and -(2**31) <= int(text) < 2**31:
        return int(text)
    return None


def real(text):
    if re.fullmatch("nan|[+-]?(inf|infinity)", text, re.ASCII | re.IGNORECASE):
        return float(text)
    match = NUMBER_PATTERN.fullmatch(text)
    if not match:
        return None
    with np.errstate(over="ignore"):
        value = float(np.float32(float(text)))
    return None if math.isinf(value) or (value == 0 and match[1].strip("0.")) else value


def boolean(text):
    token = text.lower() if text.isascii() else text
    if token in ("1", "on") or "true".startswith(token) or "yes".startswith(token):
        return True
    if (
        token in ("0", "of", "off")
        or "false".startswith(token)
        or "no".startswith(token)
    ):
        return False
    return None


def day(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.A)
            else None
        )
    except ValueError:
        return None


def _parse_time_since_midnight(text):
    match = re.fullmatch(r"(\d\d?):(\d\d)(?::(\d\d)(?:\.(\d{1,6}))?)?", text, re.ASCII)
    if not match:
        return None
    hours, minutes, seconds = (int(part or 0) for part in match.groups()[:3])
    micros = int((match[4] or "").ljust(6, "0"))
    elapsed = timedelta(
        hours=hours, minutes=minutes, seconds=seconds, microseconds=micros
    )
    return (
        elapsed
        if minutes < 60 and seconds < 60 and elapsed <= timedelta(days=1)
        else None
    )


def time(text):
    elapsed = _parse_time_since_midnight(text)
    if elapsed is None or elapsed.days:
        return elapsed and "24:00:00"
    formatted = (datetime.min + elapsed).time().isoformat()
    return formatted.rstrip("0") if elapsed.microseconds else formatted


def timestamp(text):
    match = re.fullmatch(
        r"(.{10})(?:[ T]([\d:.]+)(?:Z|[+-]\d\d(?::\d\d)?)?)?", text, re.ASCII
    )
    if not match or day(match[1]) is None:
        return None
    elapsed = _parse_time_since_midnight(match[2] or "0:00")
    return None if elapsed is None else datetime.fromisoformat(match[1]) + elapsed


def canonical_uuid(text):
    without_braces = text[1:-1] if text[0] + text[-1] == "{}" else text
    groups = without_braces.split("-")
    digits = "".join(groups)
    if re.fullmatch("[0-9a-fA-F]{32}", digits) and all(
        g and len(g) % 4 == 0 for g in groups
    ):
        return str(uuid.UUID(digits))
    return None


def fee(text):
    if not NUMBER_PATTERN.fullmatch(text) or abs(float(text)) > 1e9:
        return None
    amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**8 else None


@dataclass(frozen=True)
class Shape:
    """A geometry stored as nested tuples: members contain rings, and rings contain vertices."""

    kind: str
    members: tuple
    tag: str = field(compare=False)

    @property
    def vertices(self):
        return [vertex for member in self.members for ring in member for vertex in ring]

    @property
    def dimensions(self):
        return len(self.members[0][0][0]) if self.members else 2 + len(self.tag)


def _parse_nested_coordinates(tokens):
    """Pop and parse one vertex (a tuple) or parenthesized list from the reversed token list."""
    if tokens[-1] != "(":
        coordinates = []
        while tokens[-1] not in "(),":
            if not NUMBER_PATTERN.fullmatch(tokens[-1]):
                raise ValueError("no number")
            coordinates.append(float(tokens.pop()))
        return tuple(coordinates)
    tokens.pop()
    items = [_parse_nested_coordinates(tokens)]
    while (delimiter := tokens.pop()) == ",":
        items.append(_parse_nested_coordinates(tokens))
    if delimiter != ")":
        raise ValueError("no closing bracket")
    return items


def _path(vertices, min_vertices, max_vertices=math.inf):
    if not isinstance(vertices, list) or not all(
        isinstance(vertex, tuple) for vertex in vertices
    ):
        raise ValueError("wrong nesting")
    if not min_vertices <= len(vertices) <= max_vertices or (
        min_vertices == 4 and vertices[0][:2] != vertices[-1][:2]
    ):
        raise ValueError("wrong vertices")
    return tuple(vertices)


def _build_geometry_member(geometry_type, coordinates):
    if geometry_type == "POINT":
        return (
            _path(
                [coordinates] if isinstance(coordinates, tuple) else coordinates, 1, 1
            ),
        )
    if geometry_type == "LINESTRING":
        return (_path(coordinates, 2),)
    return tuple(_path(ring, 4) for ring in coordinates or [None])


@lru_cache(maxsize=20_000)
def shape(text):
    wkt_pattern = (
        r"\s*(MULTI)?(POINT|LINESTRING|POLYGON)\s*(ZM|Z|M|)\s*(EMPTY|\(.*\))\s*"
    )
    match = (
        re.fullmatch(wkt_pattern, text.upper(), re.DOTALL | re.ASCII)
        if text.isascii()
        else None
    )
    if not match:
        return None
    multi_prefix, geometry_type, dimension_tag, body = match.groups("")
    if body == "EMPTY":
        return Shape(multi_prefix + geometry_type, (), dimension_tag)
    tokens = re.findall(r"[(),]|[^\s(),]+", body)[::-1]
    try:
        items = _parse_nested_coordinates(tokens)
        members = tuple(
            _build_geometry_member(geometry_type, item)
            for item in (items if multi_prefix else [items])
        )
    except (ValueError, IndexError):
        return None
    geometry = Shape(multi_prefix + geometry_type, members, dimension_tag)
    vertex_dims = {len(vertex) for vertex in geometry.vertices}
    allowed_dims = {2 + len(dimension_tag)} if dimension_tag else {2, 3, 4}
    return (
        geometry
        if not tokens and len(vertex_dims) == 1 and vertex_dims <= allowed_dims
        else None
    )


PARSERS = {
    "integer": integer,
    "real": real,
    "boolean": boolean,
    "date": day,
    "time": time,
    "timestamp": timestamp,
    "uuid": canonical_uuid,
    "wkt": shape,
}


def parse(cell, parser):
    return None if cell is None else parser(cell)


def fits(cell, type_name):
    return not cell or PARSERS.get(type_name, str)(cell) is not None


def point(row):
    x = parse(row["longitude"], real)
    y = parse(row["latitude"], real)
    return None if x is None or y is None else (x, y)


def same(left, right):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return all(map(same, left, right))
    return left == right or (left != left and right != right)


def listed(items):
    return ", ".join(items) if items else None
