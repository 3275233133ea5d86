"""Recursive descent parser for well-known text (WKT) with curves, surfaces and collections."""

import re
from itertools import pairwise

CURVE_TYPES = ("LINESTRING", "CIRCULARSTRING", "COMPOUNDCURVE")
# Allowed member types per geometry type. A member without a keyword defaults to the first type.
MEMBER_TYPES = {
    "COMPOUNDCURVE": CURVE_TYPES[:2],
    "MULTICURVE": CURVE_TYPES,
    "CURVEPOLYGON": CURVE_TYPES,
    "MULTISURFACE": ("POLYGON", "CURVEPOLYGON"),
    "POLYGON": ("LINESTRING",),
    "TRIANGLE": ("LINESTRING",),
    "MULTIPOINT": ("POINT",),
    "MULTILINESTRING": ("LINESTRING",),
    "MULTIPOLYGON": ("POLYGON",),
    "POLYHEDRALSURFACE": ("POLYGON",),
    "TIN": ("TRIANGLE",),
}
GEOMETRY_TYPES = ("POINT", *CURVE_TYPES[:2], *MEMBER_TYPES, "GEOMETRYCOLLECTION")
WKT_PREFIX_PATTERN = re.compile(
    rf"\s*(?:({'|'.join(GEOMETRY_TYPES)})\s*(ZM|Z|M)?)?\s*(\(|EMPTY)?"
)


def is_geometry(text):
    dimensions = set()
    try:
        _, remainder = _read(
            re.sub(r"^SRID=[0-9]+;", "", text.upper()), None, dimensions
        )
    except ValueError:
        return False
    return not remainder.strip() and len(dimensions) <= 1 and dimensions <= {2, 3, 4}


def _require(condition):
    if not condition:
        raise ValueError


def _read(text, parent_type, dimensions):
    """Parse the geometry at the start of `text` and return its vertices and the remaining text."""
    keyword, dimension_tag, opening_token = (
        match := WKT_PREFIX_PATTERN.match(text)
    ).groups()
    text = text[match.end() :]
    allowed_types = MEMBER_TYPES.get(parent_type)
    dimensions.update([2 + len(dimension_tag)] if dimension_tag else [])
    _require(opening_token and (keyword or allowed_types))
    if allowed_types:
        _require(
            opening_token == "("
            and (not keyword or keyword in allowed_types and len(allowed_types) > 1)
        )
    if opening_token == "EMPTY":
        return [], text

    geometry_type = keyword or allowed_types[0]
    parts = []
    delimiter = ","
    while delimiter == ",":
        if (
            geometry_type in GEOMETRY_TYPES[:3]
            or geometry_type == "MULTIPOINT"
            and not text.lstrip().startswith("(")
        ):
            vertex = re.match(r"[-+.E0-9\s]*", text)[0]
            part, text = [tuple(map(float, vertex.split()))], text[len(vertex) :]
            dimensions.add(len(part[0]))
        else:
            is_linestring = WKT_PREFIX_PATTERN.match(text)[1] in (None, "LINESTRING")
            part, text = _read(text, geometry_type, dimensions)
            if geometry_type in ("POLYGON", "TRIANGLE", "CURVEPOLYGON"):
                _require(part[0][:2] == part[-1][:2] and len(part) >= 3 + is_linestring)
        parts.append(part)
        delimiter = text.lstrip()[:1]
        text = text.lstrip()[1:]

    vertices = [vertex for part in parts for vertex in part]
    vertex_count_checks = {
        "POINT": len(parts) == 1,
        "LINESTRING": len(parts) > 1,
        "CIRCULARSTRING": len(parts) > 1 and len(parts) % 2,
        "TRIANGLE": len(vertices) == 4,
    }
    _require(delimiter == ")" and vertex_count_checks.get(geometry_type, True))
    _require(
        geometry_type != "COMPOUNDCURVE"
        or all(a[-1][:2] == b[0][:2] for a, b in pairwise(parts))
    )
    return vertices, text
