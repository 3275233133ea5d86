"""Jobs that read, audit and stage raw uploaded files."""

from pyspark.sql import DataFrame, SparkSession

from loadgate.jobs.register import TREE_COLUMNS, TREES, Register
from loadgate.operators import structure
from loadgate.operators.staging import ROW_KEY, Staged, cell_column, stage_files
from loadgate.sources.delimited import data_rows, index_chunks
from loadgate.sources.workspace import Workspace, write_table


def read_delimited_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each file's data rows into arrays of string cells, numbered in file order."""
    register = Register(spark, folder)
    with Workspace(spark) as workspace:
        chunks, uploads = register.open_files(register.file_uploads(), workspace)
        parsed_df = data_rows(chunks, index_chunks(chunks, uploads))
        return workspace.keep(
            parsed_df.selectExpr(*ROW_KEY, "size(cells) AS cell_count", "cells")
        )


def header_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each file's header against its destination, listing missing and extra columns."""
    register = Register(spark, folder)
    return structure.audit_headers(register.uploads, register.lines, register.routes)


def row_shape_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report files with no data rows, or with rows whose field count differs from the header."""
    register = Register(spark, folder)
    with Workspace(spark) as workspace:
        return workspace.keep(
            structure.audit_row_shapes(register.uploads, register.lines, workspace)
        )


def detect_separator(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each file's actual separator, to diagnose rejections caused by a misdeclared one."""
    register = Register(spark, folder)
    return structure.detect_separators(register.uploads, register.lines)


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find files that were re-uploaded unchanged and do not need to be validated again."""
    register = Register(spark, folder)
    with Workspace(spark) as workspace:
        return workspace.keep(
            structure.find_duplicate_files(register.uploads, register.lines, workspace)
        )


def stage_tree_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stage all well-formed tree files into one table, even if their headers differ.

    Cells are normalized and limited to the columns that each destination imports.
    """
    register = Register(spark, folder)
    with Workspace(spark) as workspace:
        files = register.open_files(register.file_uploads(TREES), workspace)
        _, staged = stage_files(*files, register.routes, workspace)
        ragged_uploads_df = (
            staged.rows.filter("is_ragged").select("upload_id").distinct()
        )
        valid_df = _select_tree_cells(staged).join(
            ragged_uploads_df, "upload_id", "anti"
        )
        return write_table(valid_df, f"{register.output(output)}/staged_tree_files")


def normalize_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Trim every cell of the uploaded trees and convert blanks and the string NULL to null."""
    return Register(spark, folder).clean("staged_trees")


def project_import_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Project uploaded trees onto their destination's import columns, used by rules and loads."""
    register = Register(spark, folder)
    with Workspace(spark) as workspace:
        _, staged = register.stage("staged_trees", register.routes, workspace)
        return workspace.keep(_select_tree_cells(staged, "destination_id", "row_id"))


def _select_tree_cells(staged: Staged, *leading_columns: str) -> DataFrame:
    staged_columns = set(staged.rows.columns)
    cell_exprs = (
        f"{cell_column(name) if cell_column(name) in staged_columns else 'string(NULL)'} AS {name}"
        for name in TREE_COLUMNS
    )
    return staged.rows.selectExpr(*ROW_KEY, *leading_columns, *cell_exprs)
