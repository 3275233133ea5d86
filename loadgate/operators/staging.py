"""Stage rows from multiple uploads into a single table of cleaned string columns.

Staged rows have ``upload_id``, ``row_no``, ``destination_id``, ``row_id`` and the union of their
destinations' ``kept_columns``; see ``cell_column`` for naming. Columns that a row's own
destination doesn't keep are null.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.config import Configuration, Destination
from loadgate.functions.cells import clean
from loadgate.functions.sqltext import literal, is_in, quoted
from loadgate.operators.routing import import_modes, with_destination
from loadgate.operators.structure import (
    HEADER_CHECK_ATTRIBUTES,
    HEADER_PROBLEM,
    MISSING_COLUMNS,
)
from loadgate.sources.delimited import data_rows, index_chunks
from loadgate.sources.workspace import Workspace

ROW_KEY = ("upload_id", "row_no")


@dataclass(frozen=True)
class Staged:
    """Staged rows and the destinations they are routed to."""

    rows: DataFrame
    destinations: Sequence[Destination]

    def only(self, destinations: Sequence[Destination]) -> "Staged":
        return Staged(self.rows.filter(is_routed_to(destinations)), destinations)


def cell_column(name: str) -> str:
    """Return the staged column name for a header name.

    Unlike Spark column names, header names are case-sensitive and may contain any character, so
    unsafe names are hex-encoded.
    """
    return (
        f"cell_{name}"
        if re.fullmatch("[a-z0-9_]+", name)
        else f"hex_{name.encode().hex()}"
    )


def is_routed_to(destinations: Iterable[Destination]) -> str:
    """Return a SQL predicate matching rows routed to any of the given destinations."""
    return is_in("destination_id", (dest.destination_id for dest in destinations))


def cell_names(df: DataFrame) -> list[str]:
    """Return the data column names of already parsed uploads, excluding the row key."""
    return [name for name in df.columns if name not in ROW_KEY]


def clean_cells(df: DataFrame) -> DataFrame:
    """Clean every cell of parsed uploads, preserving the column names."""
    cleaned = (f"{clean(quoted(name))} AS {quoted(name)}" for name in cell_names(df))
    return df.selectExpr(*ROW_KEY, *cleaned)


def with_row_id(
    rows: DataFrame, uploads: DataFrame, config: Configuration
) -> DataFrame:
    """Add the import mode, ID field and ``row_id`` to cleaned rows, dropping unrouted rows."""
    id_fields = {dest.unique_id_field for dest in config.destinations.values()}
    id_exprs = (
        f"if(unique_id_field = {literal(name)}, {quoted(name)}, NULL)"
        for name in cell_names(rows)
        if name in id_fields
    )
    row_id = f"coalesce({', '.join([*id_exprs, 'string(NULL)'])}) AS row_id"
    return rows.join(import_modes(uploads, config), "upload_id").selectExpr("*", row_id)


def stage_all_cells(df: DataFrame) -> DataFrame:
    """Clean every cell of parsed uploads and rename the columns to their staged names."""
    cleaned = (
        f"{clean(quoted(name))} AS {cell_column(name)}" for name in cell_names(df)
    )
    return df.selectExpr(*ROW_KEY, *cleaned)


def stage_table(
    df: DataFrame, uploads: DataFrame, config: Configuration, workspace: Workspace
) -> tuple[DataFrame, Staged]:
    """Stage uploads that are already parsed into columns, dropping those without a destination.

    Returns the uploads (``upload_id``, ``destination_id``, ``data_rows``) and their staged rows.
    """
    row_counts = df.groupBy("upload_id").agg(F.expr("count(*) AS data_rows"))
    routes = (
        with_destination(uploads, config).select("upload_id", "destination_id").dropna()
    )
    routes = workspace.save(routes.join(row_counts, "upload_id"), "routes")
    routed = df.join(routes.drop("data_rows"), "upload_id")
    destinations = _destinations_in(routes, config)
    source_columns = set(cell_names(df))

    def build_cell_expr(name: str) -> str:
        if name not in source_columns:
            return "string(NULL)"
        column_destinations = [
            dest for dest in destinations if name in dest.kept_columns
        ]
        return f"if({is_routed_to(column_destinations)}, {quoted(name)}, NULL)"

    cell_exprs = {
        name: build_cell_expr(name) for name in _kept_column_names(destinations)
    }
    return routes, Staged(
        _select_staged(routed, cell_exprs, destinations), destinations
    )


def stage_files(
    chunks: DataFrame,
    uploads: DataFrame,
    config: Configuration,
    workspace: Workspace,
    refusal: str = "NULL",
) -> tuple[DataFrame, Staged]:
    """Stage every file whose header is valid for its destination, mapping columns by name.

    Returns the uploads and their staged rows. The uploads gain ``destination_id``, ``data_rows``,
    ``missing_columns`` and a ``status`` holding the rejection reason, or null if staged.
    ``refusal`` is a SQL expression for a caller-defined rejection reason, which takes precedence.
    ``is_ragged`` flags rows whose column count differs from the header's.
    """
    status = (
        f"coalesce({refusal}, if(destination_id IS NULL, 'no_destination', NULL), "
        f"if(is_ambiguous, 'ambiguous_parts', {HEADER_PROBLEM}), "
        "if(data_rows = 0 OR size(array_distinct(header)) < size(header), 'bad_shape', NULL))"
    )
    routed = with_destination(uploads, config, HEADER_CHECK_ATTRIBUTES)
    status_columns = {
        "status": F.expr(status),
        "missing_columns": F.expr(MISSING_COLUMNS),
    }
    index = workspace.save(
        index_chunks(chunks, routed).withColumns(status_columns), "index"
    )
    valid_index = index.filter("status IS NULL")
    destinations = _destinations_in(valid_index, config)

    column_names = _kept_column_names(destinations)
    positions = ", ".join(
        f"if(array_contains(kept_columns, {name}), int(array_position(header, {name})) - 1, -1)"
        for name in map(literal, column_names)
    )
    mapped = valid_index.selectExpr(
        "*", f"array({positions}) AS slots", "size(header) AS width"
    )
    rows = _select_staged(
        data_rows(chunks, mapped, "destination_id", "slots", "width"),
        {name: f"get(cells, slots[{i}])" for i, name in enumerate(column_names)},
        destinations,
        "size(cells) <> width AS is_ragged",
    )
    added_columns = ("destination_id", "data_rows", *status_columns)
    files = index.filter("is_first").select(*uploads.columns, *added_columns)
    rows = workspace.save_by(rows, "staged", "destination_id", len(destinations))
    return files, Staged(rows, destinations)


def _destinations_in(rows: DataFrame, config: Configuration) -> list[Destination]:
    ids = sorted(row[0] for row in rows.select("destination_id").distinct().collect())
    return [config.destinations[destination_id] for destination_id in ids]


def _kept_column_names(destinations: Sequence[Destination]) -> list[str]:
    return sorted({name for dest in destinations for name in dest.kept_columns})


def _select_staged(
    rows: DataFrame,
    cell_exprs: dict[str, str],
    destinations: Sequence[Destination],
    *extra: str,
) -> DataFrame:
    id_cases = " ".join(
        f"WHEN {dest.destination_id} THEN {cell_column(dest.unique_id_field)}"
        for dest in destinations
    )
    row_id = f"CASE destination_id {id_cases} END" if id_cases else "string(NULL)"
    cleaned = (
        f"{clean(expr)} AS {cell_column(name)}" for name, expr in cell_exprs.items()
    )
    return rows.selectExpr(*ROW_KEY, "destination_id", *cleaned, *extra).selectExpr(
        "*", f"{row_id} AS row_id"
    )
