"""Type validation and profiling for columns of cleaned cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadgate.functions import formats, lenient
from loadgate.functions.sqltext import literal, join_names_where, quoted
from loadgate.operators.joins import join_aggregates
from loadgate.operators.staging import ROW_KEY, cell_names
from loadgate.operators.target import Target
from loadgate.sources.tables import local_table


def check_column(df: DataFrame, column: str, type_name: str) -> DataFrame:
    """Return each row's ``cell``, its validity for the type (``fits``) and its ``parsed`` value."""
    return (
        df.selectExpr(*ROW_KEY, f"{quoted(column)} AS cell")
        .selectExpr("*", f"{formats.FORMATS[type_name].value('cell')} AS parsed")
        .selectExpr(
            *ROW_KEY, "cell", "cell IS NULL OR parsed IS NOT NULL AS fits", "parsed"
        )
    )


def parse_leniently(cells: DataFrame, type_names: Sequence[str]) -> DataFrame:
    """Validate each ``cell`` against its ``type_name`` with both strict and lenient parsing.

    Types not in ``type_names`` accept any cell. ``respelled`` is the normalized form of a cell
    that only the lenient parser accepts.
    """
    strict_cases = lenient_cases = ""
    for name in type_names:
        strict_cases += (
            f" WHEN {literal(name)} THEN {formats.FORMATS[name].fits('cell')}"
        )
        lenient_cases += (
            f" WHEN {literal(name)} THEN {lenient.LENIENT_PARSERS[name]('cell')}"
        )
    is_valid = "fits_strictly OR respelled IS NOT NULL AS fits"
    return (
        cells.selectExpr(
            "*", f"CASE type_name {strict_cases} ELSE true END AS fits_strictly"
        )
        .selectExpr(
            "*",
            f"if(fits_strictly, NULL, CASE type_name {lenient_cases} END) AS respelled",
        )
        .selectExpr("* EXCEPT (respelled)", is_valid, "respelled")
    )


def type_profile(df: DataFrame, type_names: Sequence[str]) -> DataFrame:
    """Count the null, valid and invalid cells for each column and type name."""
    columns = cell_names(df)
    stack_args = ", ".join(f"{literal(name)}, {quoted(name)}" for name in columns)
    cells = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, cell)", "1 AS weight"
    )
    # Add a zero-weight row per column, so that every column is reported even for an empty table.
    placeholders = local_table(
        df.sparkSession,
        ((name, None, 0) for name in columns),
        "column_name STRING, cell STRING, weight INT",
    )
    conditions = (formats.get_format(name).accepts("cell") for name in type_names)
    valid_counts = (
        f"count_if(cell IS NOT NULL AND {condition})" for condition in conditions
    )
    counts_by_type = ", ".join(
        map("{}, {}".format, map(literal, type_names), valid_counts)
    )
    return (
        cells.union(placeholders)
        .groupBy("column_name")
        .agg(
            expr("sum(weight) - count(cell) AS null_cells"),
            expr("count(cell) AS filled"),
            expr(f"map({counts_by_type}) AS by_type"),
        )
        .selectExpr("*", "explode(by_type) AS (type_name, fitting)")
        .withColumn("unfit", expr("filled - fitting"))
        .select("column_name", "type_name", "null_cells", "fitting", "unfit")
    )


def cast_cells(df: DataFrame, target: Target) -> DataFrame:
    """Cast cells to the target's types. Failures become null and are listed in ``unfit_columns``."""
    columns = cell_names(df)
    typed = df.selectExpr(
        *ROW_KEY,
        *(
            f"{target.format_of(name).value(quoted(name))} AS {quoted(name)}"
            for name in columns
        ),
        *(
            f"{quoted(name)} IS NOT NULL AS _filled_{i}"
            for i, name in enumerate(sorted(columns))
        ),
    )
    cast_failed = {
        name: f"_filled_{i} AND {quoted(name)} IS NULL"
        for i, name in enumerate(sorted(columns))
    }
    return typed.selectExpr(
        *ROW_KEY,
        *map(quoted, columns),
        f"{join_names_where(cast_failed)} AS unfit_columns",
    )


def with_upload_blocked(df: DataFrame, is_invalid: str) -> DataFrame:
    """Add ``upload_blocked``, which is true if any row in the same upload is invalid."""
    upload_status = df.groupBy("upload_id").agg(
        expr(f"bool_or({is_invalid}) AS upload_blocked")
    )
    flagged = join_aggregates(df, upload_status.filter("upload_blocked"), ["upload_id"])
    return flagged.fillna({"upload_blocked": False})
