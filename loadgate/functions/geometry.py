"""SQL expressions that validate well-known text (WKT) and extract geometry properties.

A parameter named ``text`` accepts any string. One named ``wkt`` must be well-formed WKT or null.
"""

from loadgate.functions.sqltext import literal, matches, count_occurrences

# A decimal number with an optional exponent, in ASCII digits.
NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

DIMENSION_TAG = r"\s*+(?:ZM|Z|M)?+"
VERTEX_PATTERN = r"\s*+[^\s(),][^(),]*+"

_GEOMETRY_TYPE = "(?:MULTI)?(?:POINT|LINESTRING|POLYGON)"
_TOKEN = r"[^\s(),]++"
_RING_SEPARATOR = literal(r"\)\s*+,")
_POLYGON_SEPARATOR = literal(r"\)\s*+\)\s*+,")


def list_pattern(item: str, at_least: int = 1) -> str:
    """Build a regex for a parenthesized list. It is possessive to avoid a Java stack overflow."""
    return rf"\s*+\({item}(?:,{item}){{{at_least - 1},}}+\)\s*+"


def _uniform_vertices_pattern(num_dims: int) -> str:
    return (
        rf"(?:[\s(),]*+{NUMBER}(?:\s++{NUMBER}){{{num_dims - 1}}}\s*+(?=[,)]))++[\s)]*+"
    )


_POINT = rf"\s*+\({VERTEX_PATTERN}\)\s*+"
_LINE = list_pattern(VERTEX_PATTERN, at_least=2)
_POLYGON = list_pattern(list_pattern(VERTEX_PATTERN, at_least=4))

# Vertex nesting pattern for each geometry type.
BODY_PATTERNS = {
    "POINT": _POINT,
    "LINESTRING": _LINE,
    "POLYGON": _POLYGON,
    "MULTIPOINT": list_pattern(f"(?:{_POINT}|{VERTEX_PATTERN})"),
    "MULTILINESTRING": list_pattern(_LINE),
    "MULTIPOLYGON": list_pattern(_POLYGON),
}

_STRUCTURE_PATTERN = "|".join(
    f"{name}{DIMENSION_TAG}{body}" for name, body in BODY_PATTERNS.items()
)
_COORDINATES_PATTERN = f"{_uniform_vertices_pattern(2)}|[ZM]?{_uniform_vertices_pattern(3)}|(?:ZM)?{_uniform_vertices_pattern(4)}"
_WKT_PATTERN = rf"(?i)\s*+(?:{_GEOMETRY_TYPE}{DIMENSION_TAG}\s*+EMPTY\s*+|(?=(?:{_STRUCTURE_PATTERN})\z){_GEOMETRY_TYPE}\s*+(?:{_COORDINATES_PATTERN}))"


def _extract_numbers(text: str, pattern: str = f"({NUMBER})") -> str:
    return (
        f"try_cast(regexp_extract_all({text}, {literal(pattern)}, 1) AS ARRAY<DOUBLE>)"
    )


def are_rings_closed(text: str) -> str:
    """Check whether every ring starts and ends at the same x and y, compared numerically."""
    x = rf"\s*+({_TOKEN})"
    y = rf"\s*+{_TOKEN}\s++({_TOKEN})"
    return " AND ".join(
        _extract_numbers(text, rf"\({axis}")
        + " = "
        + _extract_numbers(text, rf",{axis}[^(),]*+\)")
        for axis in (x, y)
    )


def is_well_formed(text: str) -> str:
    """Check for a WKT point, linestring, polygon or MULTI variant. Self-intersection is allowed."""
    polygon_pattern = literal(r"(?i)\A\s*+(?:MULTI)?POLYGON")
    is_closed = f"if({text} RLIKE {polygon_pattern}, {are_rings_closed(text)}, true)"
    return f"({matches(text, _WKT_PATTERN)} AND {is_closed})"


def valid_wkt_or_null(text: str) -> str:
    """Return the text if it is well-formed WKT, otherwise null."""
    return f"CASE WHEN {is_well_formed(text)} THEN {text} END"


def kind(wkt: str) -> str:
    """Return the geometry type in uppercase, without its dimension tag."""
    return f"upper(regexp_extract({wkt}, {literal('(?i)' + _GEOMETRY_TYPE)}, 0))"


def tag(wkt: str) -> str:
    """Return the dimension tag: Z, M, ZM or the empty string."""
    pattern = literal(rf"(?i){_GEOMETRY_TYPE}\s*+(ZM|Z|M|)")
    return f"upper(regexp_extract({wkt}, {pattern}, 1))"


def is_empty(wkt: str) -> str:
    return f"(NOT contains({wkt}, '('))"


def first_vertex(wkt: str) -> str:
    """Return the first vertex as a coordinate array, which is empty for an EMPTY geometry."""
    return extract_coordinates(f"substring_index({wkt}, ',', 1)")


def extract_coordinates(text: str) -> str:
    """Return all coordinates of a geometry or WKT fragment as a flat array, in order."""
    return _extract_numbers(text)


def dimensions(wkt: str) -> str:
    """Return the number of coordinates per vertex, inferred from the tag for an EMPTY geometry."""
    return (
        f"if({is_empty(wkt)}, 2 + length({tag(wkt)}), array_size({first_vertex(wkt)}))"
    )


def vertex_count(wkt: str) -> str:
    """Count the vertices, including those that close a ring."""
    return _count_parts(wkt, count_occurrences(wkt, ","))


def ring_count(wkt: str) -> str:
    """Count the rings in a polygon or multipolygon."""
    return _count_parts(wkt, f"regexp_count({wkt}, {_RING_SEPARATOR})")


def polygon_count(wkt: str) -> str:
    """Count the polygons in a polygon or multipolygon."""
    return _count_parts(wkt, f"regexp_count({wkt}, {_POLYGON_SEPARATOR})")


def _count_parts(wkt: str, separator_count: str) -> str:
    return f"bigint(if({is_empty(wkt)}, 0, {separator_count} + 1))"


def members(wkt: str, geometry_type: str) -> str:
    """Split a MULTI geometry into member fragments. Other types yield a single-element array."""
    return (
        f"CASE {geometry_type} WHEN 'MULTIPOLYGON' THEN split({wkt}, {_POLYGON_SEPARATOR}) "
        f"WHEN 'MULTILINESTRING' THEN split({wkt}, {_RING_SEPARATOR}) "
        f"WHEN 'MULTIPOINT' THEN split({wkt}, ',') ELSE array({wkt}) END"
    )


def split_rings(member: str) -> str:
    """Split a polygon into ring fragments. A point or linestring yields a single-element array."""
    return f"split({member}, {_RING_SEPARATOR})"


def planar_length(coords: str, stride: str) -> str:
    """Return a line's planar length from a flat coordinate array, ``stride`` values per vertex."""
    return (
        f"if(size({coords}) = 0, 0d, aggregate("
        f"sequence({stride}, size({coords}) - {stride}, {stride}), 0d, (total, i) -> total + hypot("
        f"{coords}[i] - {coords}[i - {stride}], {coords}[i + 1] - {coords}[i + 1 - {stride}])))"
    )


def canonicalize(text: str) -> str:
    """Normalize WKT to a struct of geometry type, nesting and coordinates; null if malformed."""
    vertex_pattern = f"if({kind(text)} = 'MULTIPOINT', '[^,]++', '[^(),]++')"
    return (
        f"CASE WHEN {is_well_formed(text)} THEN named_struct('kind', {kind(text)}, "
        f"'nesting', regexp_replace({text}, {vertex_pattern}, ''), 'numbers', {extract_coordinates(text)}) END"
    )


def is_same_geometry(left: str, right: str) -> str:
    """Check whether two strings match after ``canonicalize``. Identical strings skip parsing."""
    return (
        f"if({left} <=> {right}, true, {canonicalize(left)} <=> {canonicalize(right)})"
    )


def check_conformance(geometry_type: str, num_dims: str, expected_type: str) -> str:
    """Return a geometry's conformance status for a 2D layer. Types are never promoted to MULTI."""
    return (
        f"CASE WHEN {geometry_type} <> {expected_type} THEN 'wrong_kind' "
        f"WHEN {num_dims} = 2 THEN 'ok' "
        f"WHEN {geometry_type} IS NULL THEN 'no_geometry' ELSE 'wrong_dimensions' END"
    )


def wkt_to_point(wkt: str) -> str:
    """Return the first vertex as a struct of x and y, or null for an EMPTY geometry."""
    vertex = first_vertex(wkt)
    return f"if(NOT {is_empty(wkt)}, named_struct('x', {vertex}[0], 'y', {vertex}[1]), NULL)"
