"""Accepted string formats for each data type, and their conversion to typed values.

Validation and loading share the same ``Format``, so any value that validates also loads. Spark's
built-in casts are unsuitable for both: they accept ``2.5f`` and ``2024-03-07 late``, and reject
``on`` and ``24:00``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
    YearMonthIntervalType,
)

from loadgate.functions import geometry
from loadgate.functions.geometry import NUMBER
from loadgate.functions.sqltext import literal, matches

# Accepted boolean strings: 1, 0, and the unambiguous prefixes of true, yes, on, false, no, off.
_TRUE = "(?i:1|t|tr|tru|true|y|ye|yes|on)"
_FALSE = "(?i:0|f|fa|fal|fals|false|n|no|of|off)"

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = (
    r"(?:(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,6})?)?"
    r"|24:00(?::00(?:\.0{1,6})?)?)"
)
_TIMEZONE_PATTERN = "(?:Z|[+-][0-9]{2}(?::[0-9]{2})?)"
_UUID = r"\p{XDigit}{4}(?:-?\p{XDigit}{4}){7}"
_STRICT_UUID = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"

# Floats that need no range check: short plain decimals, zeros, NaN and the infinities.
_ALWAYS_IN_RANGE = (
    r"[+-]?[0-9]{1,30}+(?:\.[0-9]{0,30}+)?"
    r"|[+-]?(?:0++\.?0*+|\.0++)(?:[eE][+-]?[0-9]++)?"
    r"|(?i:nan|[+-]?inf(?:inity)?)"
)


@dataclass(frozen=True)
class Format:
    """A type's validator and converter. Both build SQL from a non-null string expression."""

    accepts: Callable[[str], str]
    convert: Callable[[str], str]

    def fits(self, cell: str) -> str:
        """Check whether a cleaned cell is null or valid for this type. The result is never null."""
        return f"coalesce({cell} IS NULL OR {self.accepts(cell)}, false)"

    def value(self, cell: str) -> str:
        """Return the converted value to load, or null if the cell is null or invalid."""
        return f"CASE WHEN {self.accepts(cell)} THEN {self.convert(cell)} END"


def _make_try_cast(sql_type: str) -> Callable[[str], str]:
    return lambda cell: f"try_cast({cell} AS {sql_type})"


def _make_pattern_format(pattern: str, cast: Callable[[str], str]) -> Format:
    return Format(
        lambda cell: f"({matches(cell, pattern)} AND {cast(cell)} IS NOT NULL)", cast
    )


def _make_cast_format(pattern: str, sql_type: str) -> Format:
    return _make_pattern_format(pattern, _make_try_cast(sql_type))


def _make_float_format(sql_type: str) -> Format:
    cast = _make_try_cast(sql_type)

    def accepts(cell: str) -> str:
        in_range = f"abs({cast(cell)}) NOT IN (0, double('Infinity'))"
        return f"({matches(cell, _ALWAYS_IN_RANGE)} OR {matches(cell, NUMBER)} AND {in_range})"

    return Format(accepts, cast)


def _make_decimal_format(sql_type: str) -> Format:
    def convert(cell: str) -> str:
        # Flush tiny values to zero: rounding 1e-999999999 digit by digit stalls a task for hours.
        return f"try_cast(if(abs(try_cast({cell} AS DOUBLE)) < 1e-40, '0', {cell}) AS {sql_type})"

    return _make_pattern_format(NUMBER, convert)


def _normalize_time(cell: str) -> str:
    return (
        f"concat(lpad(substring_index({cell}, ':', 2), 5, '0'), ':', "
        f"lpad(regexp_extract({cell}, ':..:(..)', 1), 2, '0'), "
        f"regexp_extract({cell}, '[.][0-9]*[1-9]', 0))"
    )


def _extract_date(cell: str) -> str:
    return f"try_cast(substr({cell}, 1, 10) AS DATE)"


def _is_timestamp(cell: str) -> str:
    matches_pattern = matches(
        cell, f"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}{_TIMEZONE_PATTERN}?)?"
    )
    return f"({matches_pattern} AND {_extract_date(cell)} IS NOT NULL)"


def _parse_timestamp(cell: str) -> str:
    return (
        f"if(substr({cell}, 12, 2) = '24', CAST(date_add({_extract_date(cell)}, 1) AS TIMESTAMP_NTZ), "
        f"try_cast(regexp_extract({cell}, '.{{10}}(?:.[0-9:.]+)?', 0) AS TIMESTAMP_NTZ))"
    )


def _normalize_uuid(cell: str) -> str:
    digits = f"translate({cell}, 'ABCDEF{{-}}', 'abcdef')"
    return (
        f"regexp_replace({digits}, '(.{{8}})(.{{4}})(.{{4}})(.{{4}})', '$1-$2-$3-$4-')"
    )


TEXT = Format(lambda cell: "true", lambda cell: cell)
INTEGER = _make_cast_format("[+-]?[0-9]++", "INT")
REAL = _make_float_format("FLOAT")
BOOLEAN = Format(
    lambda cell: matches(cell, f"{_TRUE}|{_FALSE}"), lambda cell: matches(cell, _TRUE)
)
DATE = _make_cast_format(_DATE_PATTERN, "DATE")
TIME = Format(lambda cell: matches(cell, _TIME_PATTERN), _normalize_time)
TIMESTAMP = Format(_is_timestamp, _parse_timestamp)
UUID = Format(lambda cell: matches(cell, rf"{_UUID}|\{{{_UUID}\}}"), _normalize_uuid)
WKT = Format(geometry.is_well_formed, lambda cell: cell)

# The type names that rules can use.
FORMATS = {
    "integer": INTEGER,
    "real": REAL,
    "boolean": BOOLEAN,
    "date": DATE,
    "time": TIME,
    "timestamp": TIMESTAMP,
    "uuid": UUID,
    "wkt": WKT,
    "text": TEXT,
}


def get_format(type_name: str) -> Format:
    """Return the format for a type name. Unknown names default to text, which accepts anything."""
    return FORMATS.get(type_name, TEXT)


def get_column_format(data_type: DataType) -> Format | None:
    """Return the format for a column type, or None if the type can't be loaded from text."""
    sql_type = data_type.simpleString()
    match data_type:
        case StringType():
            return TEXT
        case IntegralType():
            return _make_cast_format("[+-]?[0-9]++", sql_type)
        case FloatType() | DoubleType():
            return _make_float_format(sql_type)
        case DecimalType():
            return _make_decimal_format(sql_type)
        case BooleanType():
            return BOOLEAN
        case DateType():
            return DATE
        case TimestampNTZType():
            return TIMESTAMP
        case TimestampType():
            return _make_cast_format(
                f"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}{_TIMEZONE_PATTERN}?)?", sql_type
            )
        case DayTimeIntervalType() | YearMonthIntervalType():
            return _make_cast_format(".*", sql_type)
    return None


def is_strict_uuid(cell: str) -> str:
    """Check whether a cell is a UUID in exact 8-4-4-4-12 form; false for null."""
    return f"coalesce({matches(cell, _STRICT_UUID)}, false)"


def lonlat_point(longitude: str, latitude: str, exact: bool = False) -> str:
    """Return a struct of x and y, or null unless both cells are valid reals.

    Unless ``exact``, they are rounded to 4-byte floats, which can move a point by about a metre.
    """
    cast = _make_try_cast("DOUBLE") if exact else REAL.convert
    return (
        f"CASE WHEN {REAL.accepts(longitude)} AND {REAL.accepts(latitude)} "
        f"THEN named_struct('x', double({cast(longitude)}), 'y', double({cast(latitude)})) END"
    )


def is_type(text: str, type_name: str) -> str:
    """Build the type check used by the ``is_type`` SQL function. Nulls and empty strings pass."""
    return f"coalesce({text} = '' OR {get_format(type_name).accepts(text)}, {text} IS NULL)"


def register_is_type(spark: SparkSession) -> None:
    """Register ``is_type(cell, type_name)`` as a temporary SQL function in the session."""
    branches = " ".join(
        f"WHEN {literal(name)} THEN {is_type('cell', name)}" for name in FORMATS
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION is_type(cell STRING, type_name STRING) "
        f"RETURNS BOOLEAN RETURN CASE type_name {branches} ELSE true END"
    )
