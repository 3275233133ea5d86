"""Dry-run validation: run every file check that needs no write access to a table.

A file's ``status`` is the first of these that applies: not_csv, no_destination, ambiguous_parts,
no_header, no_id_column, no_geometry_columns, missing_fields, bad_shape, repeated_ids, violations.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadgate.config import Configuration
from loadgate.operators.reports import invalid_rules, with_skipped_rules
from loadgate.operators.rules import Findings, RuleBook
from loadgate.operators.staging import Staged, stage_files
from loadgate.session import run_in_parallel
from loadgate.sources.workspace import Workspace

_NOT_CSV = r"if(file_name RLIKE '(?i)[.]csv\\z', NULL, 'not_csv')"


@dataclass(frozen=True)
class CheckResult:
    """The uploads with their ``status`` and ``data_rows``, and the rule failures.

    Uploads that reached rule evaluation also have ``failing_rows`` and ``skipped_rules``.
    Both DataFrames are valid only for the lifetime of the workspace.
    """

    files: DataFrame
    failures: DataFrame


def check_uploads(
    pieces: DataFrame,
    uploads: DataFrame,
    config: Configuration,
    rules: RuleBook,
    work: Workspace,
) -> CheckResult:
    """Validate files against their destinations and rules. Files that pass get status ``ok``."""
    files, staged = screen_files(pieces, uploads, config, work)
    files, checks = run_in_parallel(
        work.spark,
        lambda: work.save(files, "screened"),
        lambda: rules.checks(config, staged.destinations),
    )
    findings = rules.evaluate(filter_screened_rows(files, staged), checks, work)
    return apply_findings(
        files, findings, invalid_rules(config, checks), work, otherwise="'ok'"
    )


def filter_screened_rows(files: DataFrame, staged: Staged) -> DataFrame:
    """Return the staged rows, excluding files rejected during screening."""
    rejected = files.filter("status IN ('bad_shape', 'repeated_ids')").select(
        "upload_id"
    )
    return staged.rows.join(rejected, "upload_id", "anti")


def screen_files(
    pieces: DataFrame, uploads: DataFrame, config: Configuration, work: Workspace
) -> tuple[DataFrame, Staged]:
    """Stage files and run the checks that precede the rules. Valid files have a null status."""
    files, staged = stage_files(pieces, uploads, config, work, refusal=_NOT_CSV)
    file_errors = (
        staged.rows.groupBy("upload_id", "row_id")
        .agg(expr("bool_or(is_ragged) AS is_ragged"), expr("count(row_id) AS copies"))
        .filter("is_ragged OR copies > 1")
        .groupBy("upload_id")
        .agg(expr("if(bool_or(is_ragged), 'bad_shape', 'repeated_ids') AS fault"))
    )
    is_well_formed = "status IS NULL AND fault IS DISTINCT FROM 'bad_shape'"
    screened = files.join(file_errors, "upload_id", "left").withColumns(
        {
            "status": expr("coalesce(status, fault)"),
            "data_rows": expr(f"if({is_well_formed}, data_rows, NULL)"),
        }
    )
    return screened.drop("fault"), staged


def apply_findings(
    files: DataFrame,
    findings: Findings,
    invalid_rule_keys: Iterable[tuple[int, int]],
    work: Workspace,
    otherwise: str,
) -> CheckResult:
    """Set each null status to ``violations`` if the file has failing rows, else ``otherwise``."""
    failures = findings.failures
    files = with_skipped_rules(files, invalid_rule_keys, findings)
    counts = failures.groupBy("upload_id").agg(
        expr("count(DISTINCT row_no) AS failing_rows")
    )
    results = files.join(counts, "upload_id", "left").withColumns(
        {
            "status": expr(
                f"coalesce(status, if(failing_rows > 0, 'violations', {otherwise}))"
            ),
            "failing_rows": expr("if(status IS NULL, coalesce(failing_rows, 0), NULL)"),
            "skipped_rules": expr("if(status IS NULL, skipped_rules, NULL)"),
        }
    )
    results = work.save(results, "judged")
    failed_uploads = results.filter("status = 'violations'").select("upload_id")
    return CheckResult(results, failures.join(failed_uploads, "upload_id", "semi"))
