"""Handle a single request to check or import a file, and write a JSON report."""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadgate.functions.sqltext import literal
from loadgate.operators.reports import list_rules, rule_outcomes
from loadgate.plans.check import check_uploads
from loadgate.plans.importer import Importer
from loadgate.plans.queue import OUTCOMES_TABLE, REFUSED_ROWS_TABLE, RULE_FAILURES_TABLE
from loadgate.plans.table_merge import REFUSED_ROW_SCHEMA
from loadgate.sources.delimited import list_upload_parts, read_files
from loadgate.sources.tables import local_table
from loadgate.sources.workspace import Workspace

# User-facing message for each status.
MESSAGES = {
    "not_csv": "The name of the file doesn't end in .csv.",
    "no_destination": "This table cannot be loaded in this scope.",
    "ambiguous_parts": "The folder must hold name.csv, name.1.csv and so on, and nothing else.",
    "no_header": "The file is empty.",
    "no_id_column": "The header lacks the column that identifies rows. Is the separator right?",
    "no_geometry_columns": "The header lacks a column that the geometry is built from.",
    "missing_fields": "The header lacks one of the fields to load.",
    "bad_shape": "The file has no rows, repeats a header name, or has rows of another width.",
    "repeated_ids": "Several rows have the same id.",
    "violations": "Some rows break the rules; see the reports.",
    "checked": "No check found a fault in the file. Nothing was loaded.",
    "no_login": "An import needs a login.",
    "bad_target": "The table is missing, lacks a column, or already repeats its business key.",
    "duplicates": "Some rows are already in the table, so none was loaded.",
    "missing_ids": "Some ids are not in the table, so no row was changed.",
    "merge_failed": "A value doesn't suit its column, or a key is repeated, so nothing was loaded.",
    "imported": "The file was loaded.",
}

SKIPPED_NOTE = " Some rules could not be applied; see the skipped rules."

_UPLOAD_SCHEMA = (
    "upload_id BIGINT, submitted_at TIMESTAMP_NTZ, user_login STRING, table_schema STRING, "
    "table_name STRING, repository STRING, project STRING, file_name STRING, "
    "separator_name STRING, check_or_import STRING"
)


@dataclass(frozen=True)
class Request:
    """A request for a file or a directory of part files. Any action except import only validates."""

    path: str
    table_name: str
    repository: str
    project: str
    action: str | None = "check"
    user_login: str | None = None
    separator_name: str | None = "comma"
    table_schema: str | None = None
    file_name: str | None = None


def handle_request(request: Request, importer: Importer, report_dir: str) -> DataFrame:
    """Process a request and write its outcome to a new directory as a single JSON record.

    The record lists the failed rules by criteria type, and the ``skipped`` rules. The ids of all
    invalid rows are written to the ``rows`` subdirectory as JSON Lines, without being collected
    to the driver. Returns the outcome, read back from the report.
    """
    spark = importer.warehouse.spark
    action = "import" if request.action == "import" else "check"
    upload_id = uuid.uuid4().int >> 65
    first_part = next(iter(list_upload_parts(spark, request.path)), request.path)
    upload = (
        upload_id,
        datetime.now(UTC).replace(tzinfo=None),
        request.user_login,
        request.table_schema,
        request.table_name,
        request.repository,
        request.project,
        first_part if request.file_name is None else request.file_name,
        request.separator_name,
        action,
    )
    uploads = local_table(spark, [upload], _UPLOAD_SCHEMA)

    with Workspace(spark) as workspace:
        chunks = read_files(request.path, workspace, upload_id)
        if action == "import":
            tables = importer.run(chunks, uploads)
            outcome, failures, rejected_rows = (
                tables[name].filter(f"upload_id = {upload_id}")
                for name in (OUTCOMES_TABLE, RULE_FAILURES_TABLE, REFUSED_ROWS_TABLE)
            )
            outcome = outcome.selectExpr("*", "inserted + updated AS nb")
        else:
            rule_book = importer.book.with_targets(importer.warehouse.snapshot())
            checked = check_uploads(
                chunks, uploads, importer.config, rule_book, workspace
            )
            failures, rejected_rows = checked.failures, local_table(
                spark, [], REFUSED_ROW_SCHEMA
            )
            outcome = checked.files.replace("ok", "checked", "status").selectExpr(
                "*", "0L AS nb"
            )
        rule_results = rule_outcomes(
            outcome.filter("failing_rows IS NOT NULL"), failures, importer.config
        )
        response = _build_response(action, outcome, rule_results, rejected_rows)
        invalid_rows = failures.unionByName(rejected_rows, allowMissingColumns=True)
        response.write.json(report_dir, ignoreNullFields=False)
        invalid_rows.drop("upload_id", "pairs").write.json(f"{report_dir}/rows")
    return spark.read.schema(response.schema).json(report_dir)


def _build_response(
    action: str, outcome: DataFrame, rule_results: DataFrame, rejected_rows: DataFrame
) -> DataFrame:
    counts = rejected_rows.groupBy("upload_id").agg(expr("count(*) AS refused_count"))
    messages = ", ".join(
        f"{literal(status)}, {literal(text)}" for status, text in MESSAGES.items()
    )
    skipped_note = f"if(size(skipped_rules) > 0, {literal(SKIPPED_NOTE)}, '')"
    summary = outcome.join(counts, "upload_id", "left").selectExpr(
        "upload_id",
        f"{literal(action)} AS action",
        "status",
        "int(failing_rows IS NOT NULL) AS status_check",
        "int(status = 'imported') AS status_import",
        "if(status = 'imported', nb, NULL) AS nb",
        f"concat(map({messages})[status], {skipped_note}) AS message",
        "missing_columns",
        "coalesce(refused_count, 0) AS refused_count",
    )
    return list_rules(summary, rule_results)
