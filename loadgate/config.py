"""Configuration for target layers, load destinations and validation rules."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame

from loadgate.functions.conditions import convert_quoted_identifiers
from loadgate.functions.formats import Format

DEFAULT_SCHEMA = "public"
MODES = ("insert", "update", "upsert")
# Listed in rule evaluation order.
CRITERIA_TYPES = ("not_null", "format", "valid")
# Input columns used to build the geometry, by geometry source.
GEOMETRY_COLUMNS = {"none": (), "lonlat": ("longitude", "latitude"), "wkt": ("wkt",)}
# Join key between an upload and its destination.
SCOPE_COLUMNS = ("table_schema", "table_name", "repository", "project")

# Configuration is compiled into query plans and broadcast, so its size is checked when it is read.
MAX_CONFIGURATION_ROWS = 100_000

# A table identifier: (schema, name).
Table = tuple[str, str]


def table_key(schema: str, name: str) -> str:
    """Return the key used by warehouses and rules: ``schema.name``, or ``name`` in ``public``."""
    return name if schema == DEFAULT_SCHEMA else f"{schema}.{name}"


@dataclass(frozen=True)
class Layer:
    """Target table metadata that the Parquet schema doesn't capture.

    A geometry column is either a struct of x and y or well-known text. ``formats`` defines how
    to parse cells when the column type isn't enough, such as a string column of times of day.
    ``defaults`` holds SQL expressions for the columns that an inserted row doesn't supply.
    Longitudes and latitudes are parsed as 4-byte floats, or as doubles with ``exact_lonlat``.
    """

    name: str
    primary_key: str
    geometry_kind: str | None = None
    geometry_column: str = "geom"
    srid: int = 4326
    exact_lonlat: bool = False
    formats: Mapping[str, Format] = field(default_factory=dict, hash=False)
    defaults: Mapping[str, str] = field(default_factory=dict, hash=False)
    schema: str = DEFAULT_SCHEMA

    @property
    def table(self) -> Table:
        return self.schema, self.name

    @property
    def key(self) -> str:
        return table_key(*self.table)


@dataclass(frozen=True)
class Destination:
    """Load settings for one target table in one scope."""

    destination_id: int
    table_schema: str
    table_name: str
    repository: str
    project: str
    import_type: str
    target_fields: tuple[str, ...]
    geometry_source: str
    unique_id_field: str
    duplicate_check_fields: tuple[str, ...]

    @property
    def is_legal(self) -> bool:
        return self.import_type in MODES and self.geometry_source in GEOMETRY_COLUMNS

    @property
    def table(self) -> Table:
        return self.table_schema, self.table_name

    @property
    def geometry_columns(self) -> tuple[str, ...]:
        return GEOMETRY_COLUMNS[self.geometry_source]

    @property
    def kept_columns(self) -> tuple[str, ...]:
        """The only columns that are staged and visible to rules."""
        return _distinct_non_null(
            (*self.target_fields, self.unique_id_field, *self.geometry_columns)
        )

    @property
    def adds_rows(self) -> bool:
        return self.import_type != "update"

    @property
    def overwrites_rows(self) -> bool:
        return self.import_type != "insert"

    @property
    def match_key(self) -> tuple[str, ...]:
        """The join key used to match uploaded rows to existing rows."""
        return (
            self.duplicate_check_fields if self.adds_rows else (self.unique_id_field,)
        )

    @property
    def matches_one_row(self) -> bool:
        """Whether a unique business key guarantees at most one match per uploaded row."""
        return set(self.duplicate_check_fields) <= set(self.match_key)

    def written_columns(self, layer: Layer) -> tuple[str, ...]:
        """Return the target columns that are populated from the upload."""
        geometry = (layer.geometry_column,) if self.geometry_columns else ()
        return _distinct_non_null((*self.target_fields, *geometry))

    def overwritten_columns(self, layer: Layer) -> tuple[str, ...]:
        """Return the columns that can be updated in an existing row."""
        if not self.overwrites_rows:
            return ()
        return tuple(
            name for name in self.written_columns(layer) if name not in self.match_key
        )


@dataclass(frozen=True)
class Rule:
    """A Spark SQL predicate over a cleaned row ``o``. The row fails only if the predicate is false.

    With a ``join_table``, it must hold for the row paired with every row ``t`` of that table.
    With ``quoted_names``, double quotes delimit identifiers, as in standard SQL, not strings.
    """

    rule_id: int
    rule_condition: str
    rule_code: str = ""
    rule_label: str = ""
    rule_description: str | None = None
    criteria_type: str = "valid"
    join_table: str | None = None
    table_schema: str = DEFAULT_SCHEMA
    table_name: str = ""
    repository: str | None = None
    project: str | None = None
    quoted_names: bool | None = False

    @property
    def spark_condition(self) -> str:
        return (
            convert_quoted_identifiers(self.rule_condition)
            if self.quoted_names
            else self.rule_condition
        )

    @property
    def table(self) -> Table:
        return self.table_schema, self.table_name

    @property
    def shown_label(self) -> str:
        return self.rule_description or self.rule_label

    def applies_to(self, destination: Destination) -> bool:
        return (
            self.criteria_type in CRITERIA_TYPES
            and self.table == destination.table
            and self.repository in (None, destination.repository)
            and self.project in (None, destination.project)
        )


class Configuration:
    """The active destinations, keyed by id, and all validation rules.

    If several valid destinations share a table and scope, the one with the lowest id is active.
    """

    def __init__(self, destinations: Iterable[Destination], rules: Iterable[Rule] = ()):
        active_by_scope: dict[tuple, Destination] = {}
        for destination in sorted(destinations, key=lambda item: item.destination_id):
            if destination.is_legal:
                scope = tuple(getattr(destination, name) for name in SCOPE_COLUMNS)
                active_by_scope.setdefault(scope, destination)
        self.destinations = {
            item.destination_id: item for item in active_by_scope.values()
        }
        self.rules = sorted(rules, key=lambda rule: rule.rule_id)

    def rules_for(self, destination: Destination) -> list[Rule]:
        """Return the rules that apply to a destination, in evaluation order."""
        rules = (rule for rule in self.rules if rule.applies_to(destination))
        return sorted(rules, key=lambda rule: CRITERIA_TYPES.index(rule.criteria_type))


def read_destinations(df: DataFrame) -> list[Destination]:
    """Collect a destinations table, dropping nulls and duplicates from its array columns."""
    array_columns = ("target_fields", "duplicate_check_fields")
    return [
        Destination(
            **row | {name: _distinct_non_null(row[name]) for name in array_columns}
        )
        for row in _collect_records(df, Destination)
    ]


def read_rules(df: DataFrame) -> list[Rule]:
    """Collect a rules table. Columns that have a default in ``Rule`` are optional."""
    return [Rule(**row) for row in _collect_records(df, Rule)]


def _collect_records(df: DataFrame, record_type: type) -> list[dict]:
    columns = [item.name for item in fields(record_type) if item.name in df.columns]
    rows = df.selectExpr(*columns).limit(MAX_CONFIGURATION_ROWS + 1).collect()
    if len(rows) > MAX_CONFIGURATION_ROWS:
        raise ValueError(
            f"A configuration table may hold at most {MAX_CONFIGURATION_ROWS} rows."
        )
    return [row.asDict() for row in rows]


def _distinct_non_null(names: Iterable[str | None]) -> tuple[str, ...]:
    return tuple(dict.fromkeys(name for name in names if name is not None))
