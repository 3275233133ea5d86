"""Jobs that validate column types in uploaded inspections and preview the values to be loaded."""

from pyspark.sql import DataFrame, SparkSession

from loadgate.functions import formats, lenient
from loadgate.functions.cells import clean
from loadgate.jobs.register import INSPECTIONS, Register
from loadgate.operators import profiles
from loadgate.operators.joins import union_all
from loadgate.operators.staging import ROW_KEY
from loadgate.sources.workspace import Workspace

# Type names used by format rules. "money" has no validator, so every value passes.
PROFILED_TYPES = (*formats.FORMATS, "money")

# (table, column, type) for each column that supports lenient parsing.
LENIENT_COLUMNS = (
    ("staged_inspections", "inspected_on", "date"),
    ("staged_inspections", "start_time", "time"),
    ("staged_inspections", "recorded_at", "timestamp"),
    ("staged_shapes", "wkt", "wkt"),
)


def check_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Validate girths as 32-bit integers."""
    return _check(spark, folder, "girth_cm", "integer")


def check_real(spark: SparkSession, folder: str) -> DataFrame:
    """Validate crown widths as 32-bit floats, rejecting overflow and underflow."""
    return _check(spark, folder, "crown_m", "real")


def check_boolean(spark: SparkSession, folder: str) -> DataFrame:
    """Validate hazard flags as booleans."""
    return _check(spark, folder, "is_hazard", "boolean")


def check_date(spark: SparkSession, folder: str) -> DataFrame:
    """Validate inspection dates as calendar dates."""
    return _check(spark, folder, "inspected_on", "date")


def check_time(spark: SparkSession, folder: str) -> DataFrame:
    """Validate start times as times of day, up to and including 24:00:00."""
    return _check(spark, folder, "start_time", "time")


def check_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Validate recording times as local timestamps; a time zone is accepted but ignored."""
    return _check(spark, folder, "recorded_at", "timestamp")


def check_uuid(spark: SparkSession, folder: str) -> DataFrame:
    """Validate inspection ids as UUIDs in any format and flag those in strict 8-4-4-4-12 form."""
    checked_df = _check(spark, folder, "inspection_uuid", "uuid")
    return checked_df.selectExpr(
        "*", f"{formats.is_strict_uuid('cell')} AS strict_form"
    )


def column_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column against every type, to help choose format rules and column types."""
    staged_df = Register(spark, folder).clean("staged_inspections")
    return profiles.type_profile(staged_df, PROFILED_TYPES)


def cast_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Cast uploaded inspections to the target schema and report cells that would abort a load."""
    register = Register(spark, folder)
    typed_df = profiles.cast_cells(
        register.clean("staged_inspections"), register.target(INSPECTIONS)
    )
    with Workspace(spark) as workspace:
        typed_df = workspace.save(typed_df, "cast")
        return workspace.keep(
            profiles.with_upload_blocked(typed_df, "unfit_columns IS NOT NULL")
        )


def check_lenient_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Compare strict and lenient parsing for every date, time, timestamp and geometry cell.

    ``respelled`` holds the normalized value of cells that only the lenient parser accepts.
    """
    register = Register(spark, folder)

    def check_column(table: str, column: str, type_name: str) -> DataFrame:
        label_exprs = f"'{column}' AS column_name", f"'{type_name}' AS type_name"
        cells_df = register.clean(table).selectExpr(
            *ROW_KEY, *label_exprs, f"{column} AS cell"
        )
        return profiles.parse_leniently(cells_df, [type_name]).drop("cell")

    return union_all([check_column(*column_spec) for column_spec in LENIENT_COLUMNS])


def check_loose_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Parse free-form dates, times and geometries and return their canonical form."""
    cells_df = Register(spark, folder).tables["loose_cells"]
    cells_df = cells_df.selectExpr(
        "cell_id", "type_name", f"{clean('cell_text')} AS cell"
    )
    return profiles.parse_leniently(cells_df, list(lenient.LENIENT_PARSERS))


def _check(spark: SparkSession, folder: str, column: str, type_name: str) -> DataFrame:
    staged_df = Register(spark, folder).clean("staged_inspections")
    return profiles.check_column(staged_df, column, type_name)
