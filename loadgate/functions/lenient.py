"""Lenient parsers for the date, time and geometry formats that spatial SQL databases accept.

Each parser normalizes a cleaned cell to its canonical form, or returns null if it is unparseable.
They show editors which rejected cells differ only in format, and ``make_lenient_format`` allows
those cells to be loaded. Values relative to the current time, such as ``today``, are not supported.
"""

from functools import partial

from loadgate.functions import formats, geometry
from loadgate.functions.geometry import (
    NUMBER,
    DIMENSION_TAG,
    VERTEX_PATTERN,
    list_pattern,
)
from loadgate.functions.sqltext import literal, matches

_MONTHS = "january february march april may june july august september october november december"
_SHORT_MONTHS = [name[:3] for name in _MONTHS.split()]
_MONTH = f"({'|'.join([*_MONTHS.split(), 'sept', *_SHORT_MONTHS])})"
_WEEKDAY = (
    r"(?:(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?[\s,]++)?"
)
_DATE_SEPARATOR = r"[\s,./-]*+"
_YEAR = "([0-9]{4}|[0-9]{2})"
_ONE_OR_TWO_DIGITS = "([0-9]{1,2}+)"

# Time zone suffix, matched but ignored: a common abbreviation, a UTC offset or a region name.
_TIMEZONE = r"z|zulu|utc|gmt|[ecmp][sd]t|[wce]es?t|bst|[+-][0-9]{1,2}(?::?[0-9]{2})?|[a-z]++/[a-z_]++"
_TIME_SUFFIX = rf"\s*+([ap]m)?(?:\s*+(?:{_TIMEZONE}))?"
_TIME_PATTERN = rf"t?{_ONE_OR_TWO_DIGITS}:{_ONE_OR_TWO_DIGITS}(?::{_ONE_OR_TWO_DIGITS}(\.[0-9]*+)?)?{_TIME_SUFFIX}"
_COMPACT_TIME_PATTERN = (
    r"t?([0-9]{2})([0-9]{2})(?:([0-9]{2})(\.[0-9]*+)?)?" + _TIME_SUFFIX
)
# Time part of a timestamp. A compact time needs a T prefix or seconds to tell it from a year.
_TRAILING_TIME = rf"(?i)(?:[\s,]++|(?<=[0-9])(?=t))((?=t|[0-9]{{6}}){_COMPACT_TIME_PATTERN}|{_TIME_PATTERN})\z"


def _extract_group(cell: str, pattern: str, group_index: int) -> str:
    anchored = rf"(?i)\A(?:{pattern})\z"
    return f"regexp_extract({cell}, {literal(anchored)}, {group_index})"


def _parse_first_match(cell: str, parsers: dict[str, str]) -> str:
    cases = (
        f"WHEN {matches(cell, '(?i)' + pattern)} THEN {expr}"
        for pattern, expr in parsers.items()
    )
    return f"CASE {' '.join(cases)} END"


def _bind_variable(value: str, name: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body`` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_date(cell: str, day_first: bool) -> str:
    def build_date_expr(pattern: str, field_order: str) -> str:
        year, month, day = (
            _extract_group(cell, pattern, field_order.index(field) + 1)
            for field in "ymd"
        )
        if _MONTH in pattern:
            month_names = ", ".join(map(literal, _SHORT_MONTHS))
            month = f"array_position(array({month_names}), lower(left({month}, 3)))"
        century = f"CASE WHEN length({year}) = 4 THEN '' WHEN {year} < '70' THEN '20' ELSE '19' END"
        date_string = (
            f"concat({century}, nullif({year}, '0000'), '-', {month}, '-', {day})"
        )
        return f"try_cast({date_string} AS DATE)"

    field_orders = {
        rf"([0-9]{{4}})[\s./-]{_ONE_OR_TWO_DIGITS}[\s./-]{_ONE_OR_TWO_DIGITS}": "ymd",
        f"{_YEAR}([0-9]{{2}})([0-9]{{2}})": "ymd",
        rf"{_ONE_OR_TWO_DIGITS}[\s./-]{_ONE_OR_TWO_DIGITS}[\s./-]{_YEAR}": (
            "dmy" if day_first else "mdy"
        ),
        f"{_WEEKDAY}{_MONTH}{_DATE_SEPARATOR}{_ONE_OR_TWO_DIGITS}(?![0-9]){_DATE_SEPARATOR}{_YEAR}": "mdy",
        f"{_WEEKDAY}{_ONE_OR_TWO_DIGITS}{_DATE_SEPARATOR}{_MONTH}{_DATE_SEPARATOR}{_YEAR}": "dmy",
        f"([0-9]{{4}}){_DATE_SEPARATOR}{_MONTH}{_DATE_SEPARATOR}{_ONE_OR_TWO_DIGITS}": "ymd",
    }
    parsers = {
        pattern: build_date_expr(pattern, order)
        for pattern, order in field_orders.items()
    }
    year_start = f"try_cast(left({cell}, 4) AS DATE)"
    ordinal_date = f"date_add({year_start}, int(right({cell}, 3)) - 1)"
    parsers[r"(?!0000)[0-9]{4}[.-][0-9]{3}"] = (
        f"if(trunc({ordinal_date}, 'year') = {year_start}, {ordinal_date}, NULL)"
    )
    # Julian day 2440588 is 1 January 1970.
    parsers["j[2-4][0-9]{6}"] = f"date_from_unix_date(int(substr({cell}, 2)) - 2440588)"
    parsers["epoch"] = "date_from_unix_date(0)"
    return _parse_first_match(cell, parsers)


def _parse_time_micros(cell: str) -> str:
    """Parse a time to the nearest microsecond since midnight. Leap seconds roll over."""

    def build_micros_expr(pattern: str) -> str:
        hour, minute, second, fraction, am_pm = (
            _extract_group(cell, pattern, n) for n in range(1, 6)
        )
        hours = (
            f"CASE WHEN {am_pm} = '' THEN int({hour}) "
            f"WHEN int({hour}) <= 12 THEN int({hour}) % 12 + if(lower({am_pm}) = 'pm', 12, 0) END"
        )
        seconds = f"double(concat('0', {second}, {fraction}))"
        micros = (
            f"bigint(round((({hours}) * 3600 + int({minute}) * 60 + {seconds}) * 1e6))"
        )
        return f"CASE WHEN int({minute}) < 60 AND {seconds} <= 60 THEN {micros} END"

    parsers = {
        pattern: build_micros_expr(pattern)
        for pattern in (_TIME_PATTERN, _COMPACT_TIME_PATTERN)
    } | {"allballs": "0L"}
    return _bind_variable(
        _parse_first_match(cell, parsers),
        "total",
        "if(total <= 86400000000, total, NULL)",
    )


def _add_microseconds(date_expr: str, microseconds: str) -> str:
    return f"string(CAST({date_expr} AS TIMESTAMP_NTZ) + {microseconds} * INTERVAL '0.000001' SECOND)"


def time(cell: str) -> str:
    """Normalize a time, also accepting AM/PM, single-digit fields, ``040506`` and a time zone."""
    time_string = f"substr({_add_microseconds('date_from_unix_date(0)', 'micros')}, 12)"
    lenient_expr = _bind_variable(
        _parse_time_micros(cell),
        "micros",
        f"if(micros = 86400000000, '24:00:00', {time_string})",
    )
    return f"coalesce({formats.TIME.value(cell)}, {lenient_expr})"


def _parse_date_and_time(cell: str, day_first: bool) -> tuple[str, str]:
    pattern = literal(_TRAILING_TIME)
    date_expr = _bind_variable(
        f"regexp_replace({cell}, {pattern}, '')", "day", _parse_date("day", day_first)
    )
    micros = f"if(clock = '', 0, {_parse_time_micros('clock')})"
    return date_expr, _bind_variable(
        f"regexp_extract({cell}, {pattern}, 1)", "clock", micros
    )


def date(cell: str, day_first: bool = False) -> str:
    """Normalize a date.

    Also accepts month names, ``20240307``, ``3/7/24``, ordinal dates and a trailing time.
    """
    date_expr, micros = _parse_date_and_time(cell, day_first)
    return f"string(coalesce({formats.DATE.value(cell)}, if({micros} IS NULL, NULL, {date_expr})))"


def timestamp(cell: str, day_first: bool = False) -> str:
    """Normalize a timestamp: any supported date, optionally followed by any supported time."""
    lenient_expr = _add_microseconds(*_parse_date_and_time(cell, day_first))
    return f"coalesce(string({formats.TIMESTAMP.value(cell)}), {lenient_expr})"


def _geometry_pattern(geometry_type: str, body: str) -> str:
    return rf"\s*+{geometry_type}{DIMENSION_TAG}{body}"


def _nested_parens_pattern(depth: int) -> str:
    return (
        r"\([^()]*+\)"
        if depth == 1
        else rf"\((?:[^()]++|{_nested_parens_pattern(depth - 1)})*+\)"
    )


_LINE_KEYWORD = f"(?:{_geometry_pattern('LINESTRING', '')})?"
_LINE = _LINE_KEYWORD + geometry.BODY_PATTERNS["LINESTRING"]
_RING = _LINE_KEYWORD + list_pattern(VERTEX_PATTERN, 4)
_LINEAR_POLYGON = (
    f"(?:{_geometry_pattern('POLYGON', '')})?{geometry.BODY_PATTERNS['POLYGON']}"
)
_CIRCULAR_STRING = _geometry_pattern(
    "CIRCULARSTRING",
    rf"\s*+\({VERTEX_PATTERN}(?:,{VERTEX_PATTERN},{VERTEX_PATTERN})++\)\s*+",
)
_COMPOUND_CURVE = _geometry_pattern(
    "COMPOUNDCURVE", list_pattern(f"(?:{_LINE}|{_CIRCULAR_STRING})")
)
_CURVE_POLYGON = _geometry_pattern(
    "CURVEPOLYGON", list_pattern(f"(?:{_RING}|{_CIRCULAR_STRING}|{_COMPOUND_CURVE})")
)
_EMPTY = _geometry_pattern(
    "(?:CIRCULARSTRING|(?:COMPOUND|MULTI)CURVE|CURVEPOLYGON|(?:MULTI|POLYHEDRAL)SURFACE"
    "|TRIANGLE|TIN)",
    r"\s*+EMPTY\s*+",
)
_CURVES = "|".join(
    [
        _EMPTY,
        _CIRCULAR_STRING,
        _COMPOUND_CURVE,
        _CURVE_POLYGON,
        _geometry_pattern(
            "MULTICURVE",
            list_pattern(f"(?:{_LINE}|{_CIRCULAR_STRING}|{_COMPOUND_CURVE})"),
        ),
        _geometry_pattern(
            "MULTISURFACE", list_pattern(f"(?:{_LINEAR_POLYGON}|{_CURVE_POLYGON})")
        ),
    ]
)
_TRIANGLE = rf"\s*+\(\s*+\({VERTEX_PATTERN}(?:,{VERTEX_PATTERN}){{3}}\)\s*+\)\s*+"
_POLYHEDRAL_SURFACES = "|".join(
    [
        _geometry_pattern("TRIANGLE", _TRIANGLE),
        _geometry_pattern("TIN", list_pattern(_TRIANGLE)),
        _geometry_pattern("POLYHEDRALSURFACE", geometry.BODY_PATTERNS["MULTIPOLYGON"]),
    ]
)
# All vertices must have the same number of coordinates, consistent with any dimension tags.
_UNIFORM_DIMENSIONS = "|".join(
    rf"(?:[\s(),]++|{NUMBER}(?:\s++{NUMBER}){{{extra_coords}}}\s*+(?=[,)])"
    rf"|EMPTY|[A-Z]++(?<!{conflicting_tags})(?={DIMENSION_TAG}\s*+(?:\(|EMPTY)))*+"
    for extra_coords, conflicting_tags in ((1, "[ZM]"), (2, "ZM"), (3, "Z|[^Z]M"))
)
_MEMBER = literal(
    rf"(?i)\b(?!GEOMETRYCOLLECTION|Z|M\b)[A-Z]++{DIMENSION_TAG}\s*+(?:EMPTY|{_nested_parens_pattern(4)})"
)
_MEMBER_PLACEHOLDER = r"\s*+#\s*+"
_COLLECTION = literal(
    "(?i)"
    + _geometry_pattern(
        "GEOMETRYCOLLECTION", rf"(?:\s*+EMPTY|{list_pattern(_MEMBER_PLACEHOLDER)})"
    )
)


def _all_matches_satisfy(text: str, pattern: str, name: str, predicate: str) -> str:
    return f"forall(regexp_extract_all({text}, {literal('(?i)' + pattern)}), {name} -> {predicate})"


def _vertices_equal(text: str, left_pattern: str, right_pattern: str) -> str:
    """Check whether two vertices have equal x and y. Each pattern marks its vertex with ``{}``."""
    xy_pattern = rf"\s*+({NUMBER})\s++({NUMBER})[^(),]*+"

    def extract_coord(pattern: str, axis: int) -> str:
        coord = f"regexp_extract({text}, {literal(pattern.format(xy_pattern))}, {axis})"
        return f"try_cast({coord} AS DOUBLE)"

    return " AND ".join(
        f"{extract_coord(left_pattern, axis)} = {extract_coord(right_pattern, axis)}"
        for axis in (1, 2)
    )


def _are_curves_connected(text: str) -> str:
    """Check whether compound curve segments are contiguous and curve polygon rings are closed."""
    endpoints_match = _vertices_equal("joint", r"\A,{}", r"\({}\z")
    segments_connected = _all_matches_satisfy(
        "curve", r"(,[^(),]++\)\s*+,[^(),]*+\([^(),]++)", "joint", endpoints_match
    )
    is_closed = _vertices_equal("ring", r"\({}", r",{}[\s)]++\z")
    rings_closed = _all_matches_satisfy(
        "substr(area, 2)", f"({_nested_parens_pattern(2)})", "ring", is_closed
    )
    curves_connected = _all_matches_satisfy(
        text,
        rf"COMPOUNDCURVE{DIMENSION_TAG}\s*+({_nested_parens_pattern(2)})",
        "curve",
        segments_connected,
    )
    return f"{curves_connected} AND " + _all_matches_satisfy(
        text,
        rf"CURVEPOLYGON{DIMENSION_TAG}\s*+({_nested_parens_pattern(3)})",
        "area",
        rings_closed,
    )


def wkt(cell: str) -> str:
    """Validate WKT, also accepting curves, surfaces and nested collections.

    An ``SRID=n;`` prefix is accepted and stripped.
    """
    is_valid_member = (
        f"{geometry.is_well_formed('member')} OR {matches('member', '(?i)' + _CURVES)} "
        f"OR {matches('member', '(?i)' + _POLYHEDRAL_SURFACES)} AND {geometry.are_rings_closed('member')}"
    )
    # Replace members with placeholders, then collapse collections level by level until one is left.
    collapsed = (
        "aggregate(sequence(0, regexp_count(body, '(?i)COLLECTION')), "
        f"regexp_replace(body, {_MEMBER}, '#'), "
        f"(rest, level) -> regexp_replace(rest, {_COLLECTION}, '#'))"
    )
    is_valid = (
        f"{matches('body', '(?i)' + _UNIFORM_DIMENSIONS)} AND {matches(collapsed, _MEMBER_PLACEHOLDER)} "
        f"AND forall(regexp_extract_all(body, {_MEMBER}, 0), member -> {is_valid_member}) "
        f"AND {_are_curves_connected('body')}"
    )
    body = f"regexp_replace({cell}, '(?i)^SRID=[0-9]+;', '')"
    lenient_expr = _bind_variable(body, "body", f"CASE WHEN {is_valid} THEN body END")
    return f"coalesce({geometry.valid_wkt_or_null(cell)}, {lenient_expr})"


LENIENT_PARSERS = {"date": date, "time": time, "timestamp": timestamp, "wkt": wkt}


def make_lenient_format(type_name: str, **options: bool) -> formats.Format:
    """Build a format for ``Layer.formats`` that loads values using the lenient parser."""
    normalize = partial(LENIENT_PARSERS[type_name], **options)
    sql_type = {"date": "DATE", "timestamp": "TIMESTAMP_NTZ"}.get(type_name, "STRING")
    return formats.Format(
        lambda cell: f"({normalize(cell)} IS NOT NULL)",
        lambda cell: f"try_cast({normalize(cell)} AS {sql_type})",
    )
