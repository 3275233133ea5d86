"""Type casting and value comparison for the target table of a load.

Incoming rows hold their typed values in the ``sent`` struct, whose fields are named after the
target's columns. This prevents name collisions between target columns and metadata columns.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loadgate.config import Destination, Layer
from loadgate.functions import formats, geometry, lineage
from loadgate.functions.sqltext import literal, quoted
from loadgate.operators.staging import Staged, cell_column, is_routed_to


def with_lineage_column(df: DataFrame) -> DataFrame:
    """Add a null lineage column unless the DataFrame already has one."""
    if lineage.COLUMN in df.columns:
        return df
    return df.selectExpr("*", f"string(NULL) AS {lineage.COLUMN}")


def sent(name: str) -> str:
    """Return a SQL reference to an incoming row's typed value for a column."""
    return f"sent.{quoted(name)}"


def struct_of(fields: Mapping[str, str]) -> str:
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"


class Target:
    """A target layer and its existing rows, including a lineage column."""

    def __init__(self, layer: Layer, rows: DataFrame):
        self.layer = layer
        self.rows = with_lineage_column(rows)
        self.types = {field.name: field.dataType for field in self.rows.schema}
        self.primary_key = quoted(layer.primary_key)

    def format_of(self, name: str) -> formats.Format | None:
        """Return a column's input format, or None if the column is missing or unsupported."""
        if name not in self.types:
            return None
        return self.layer.formats.get(name) or formats.get_column_format(
            self.types[name]
        )

    def suits(self, destination: Destination) -> bool:
        """Return whether the table has every column the destination needs, with supported types."""
        required_fields = {
            *destination.target_fields,
            *destination.duplicate_check_fields,
        }
        written_columns = set(destination.overwritten_columns(self.layer))
        if destination.adds_rows:
            written_columns.update(destination.target_fields)
        return (
            bool(destination.duplicate_check_fields)
            and all(
                self.format_of(name)
                for name in required_fields.union(destination.match_key)
            )
            and (self._has_geometry or not destination.geometry_columns)
            and written_columns.isdisjoint({self.layer.primary_key, lineage.COLUMN})
        )

    def same(self, name: str, left: str, right: str) -> str:
        """Build a null-safe equality predicate for two values of a column. NaN equals NaN."""
        if self._is_wkt(name):
            return geometry.is_same_geometry(left, right)
        return f"({left} <=> {right})"

    def comparable(self, name: str, value: str) -> str:
        """Normalize a column value into a grouping key consistent with ``same``."""
        return geometry.canonicalize(value) if self._is_wkt(name) else value

    def cast(self, staged: Staged, *passthrough: str) -> DataFrame:
        """Cast staged rows to the target's column types.

        Returns the ``passthrough`` columns, the typed values in ``sent`` and a ``fit`` flag that
        is true if all values are valid. Cells that fail to cast become null. Unparseable geometry
        also becomes null but is not an error; a geometry of the wrong type or with a third
        dimension is an error.
        """
        destinations = staged.destinations
        column_names = dict.fromkeys(
            name
            for dest in destinations
            for name in (*dest.target_fields, *dest.match_key)
        )
        values, cast_exprs, errors = {}, [], []
        for i, name in enumerate(column_names):
            is_staged = any(name in dest.kept_columns for dest in destinations)
            cell = cell_column(name) if is_staged else "string(NULL)"
            cast_exprs.append(f"{self.format_of(name).value(cell)} AS _value_{i}")
            values[name] = f"_value_{i}"
            is_written = is_routed_to(
                dest for dest in destinations if name in dest.target_fields
            )
            errors.append(f"{is_written} AND {cell} IS NOT NULL AND _value_{i} IS NULL")

        geom_cases = []
        for source, build_exprs in (
            ("lonlat", self._from_lonlat),
            ("wkt", self._from_wkt),
        ):
            if matching_dests := [
                dest for dest in destinations if dest.geometry_source == source
            ]:
                cast_expr, value, error = build_exprs()
                cast_exprs.append(cast_expr)
                geom_cases.append(f"WHEN {is_routed_to(matching_dests)} THEN {value}")
                errors.append(f"{is_routed_to(matching_dests)} AND {error}")
        if geom_cases:
            column = self.layer.geometry_column
            values[column] = (
                f"CASE {' '.join(geom_cases)} ELSE {values.get(column, 'NULL')} END"
            )

        return staged.rows.selectExpr("*", *cast_exprs).selectExpr(
            *passthrough,
            f"{struct_of(values)} AS sent",
            f"NOT ({' OR '.join(errors)}) AS fit",
        )

    @property
    def _has_geometry(self) -> bool:
        return (
            self.layer.geometry_kind is not None
            and self.layer.geometry_column in self.types
        )

    @property
    def _stores_points(self) -> bool:
        return isinstance(self.types[self.layer.geometry_column], StructType)

    def _is_wkt(self, name: str) -> bool:
        return (
            name == self.layer.geometry_column
            and self._has_geometry
            and not self._stores_points
        )

    def _from_lonlat(self) -> tuple[str, str, str]:
        lonlat_columns = cell_column("longitude"), cell_column("latitude")
        point = formats.lonlat_point(*lonlat_columns, exact=self.layer.exact_lonlat)
        wkt = "concat('POINT(', string(_point.x), ' ', string(_point.y), ')')"
        error = "false" if self.layer.geometry_kind == "POINT" else "_point IS NOT NULL"
        return f"{point} AS _point", "_point" if self._stores_points else wkt, error

    def _from_wkt(self) -> tuple[str, str, str]:
        kind_and_dims = geometry.kind("_shape"), geometry.dimensions("_shape")
        conformance = geometry.check_conformance(
            *kind_and_dims, literal(self.layer.geometry_kind)
        )
        return (
            f"{geometry.valid_wkt_or_null(cell_column('wkt'))} AS _shape",
            geometry.wkt_to_point("_shape") if self._stores_points else "_shape",
            f"{conformance} IN ('wrong_kind', 'wrong_dimensions')",
        )
