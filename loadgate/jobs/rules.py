"""Jobs that apply validation rules to staged uploads, which arrive already parsed into cells."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadgate.config import Rule, read_rules
from loadgate.functions.sqltext import matches
from loadgate.functions.user import SqlFunction
from loadgate.jobs.register import STAGED_TABLES, TREES, Register
from loadgate.operators import reports
from loadgate.operators.checks import Check
from loadgate.operators.joins import join_aggregates, union_all
from loadgate.operators.quarantine import quarantine_rows
from loadgate.operators.rules import Findings, RuleBook
from loadgate.operators.staging import (
    ROW_KEY,
    Staged,
    cell_column,
    cell_names,
    stage_all_cells,
)
from loadgate.session import parallel_map
from loadgate.sources.workspace import Workspace

TREE_EXISTS_CONDITION = "o.tree_code IS NULL OR EXISTS (SELECT 1 FROM trees s WHERE s.tree_code = o.tree_code)"

# A tree code is T, nine digits, and a check digit (their sum modulo 10).
CHECK_DIGIT = SqlFunction(
    parameters="code STRING",
    returns="STRING",
    body=f"CASE WHEN {matches('code', 'T[0-9]{10}')} "
    f"THEN string(({' + '.join(f'int(substr(code, {i}, 1))' for i in range(2, 11))}) % 10) END",
)
VALID_CHECK_DIGIT_CONDITION = "check_digit(tree_code) = right(tree_code, 1)"

SAMPLE_FRACTION = 0.1


def violation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report violation counts and failing row ids per upload and failed rule.

    Long id lists are split across multiple rows, numbered by ``piece``.
    """
    register = Register(spark, folder)
    with Workspace(spark) as workspace:
        _, _, findings = _check_all_tables(register, workspace)
        return workspace.keep(
            reports.violation_report(
                findings.failures, register.config.rules, workspace
            )
        )


def skipped_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rules that could not be evaluated for each upload, with the reason."""
    register = Register(spark, folder)
    with Workspace(spark) as workspace:
        uploads, checks, findings = _check_all_tables(register, workspace)
        invalid_rules = reports.invalid_rules(register.config, checks)
        return workspace.keep(
            reports.with_skipped_rules(uploads, invalid_rules, findings)
            .selectExpr("upload_id", "inline(skipped_rules)")
            .join(reports.rule_texts(spark, register.config.rules), "rule_id")
            .select("upload_id", "rule_id", "rule_code", "reason")
        )


def rule_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return uploaded trees that violate a not-null rule."""
    return _get_failures_by_type(Register(spark, folder), "staged_trees", "not_null")


def rule_format(spark: SparkSession, folder: str) -> DataFrame:
    """Return uploaded inspections with values that don't match the type a format rule requires."""
    return _get_failures_by_type(
        Register(spark, folder), "staged_inspections", "format"
    )


def rule_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Return uploaded trees that violate a business rule (range, list, pattern, lookup or join)."""
    return _get_failures_by_type(Register(spark, folder), "staged_trees", "valid")


def rule_join_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pair of uploaded tree and ``genera`` lookup row that fails a join rule."""
    register = Register(spark, folder)
    output_exprs = (
        "rule_id",
        "row_id",
        "partner.genus AS listed_genus",
        "partner.max_height",
    )
    with Workspace(spark) as workspace:
        pairs = _failures(
            register,
            "staged_trees",
            workspace,
            lambda rule: rule.join_table == "genera",
            "genera",
        )
        return workspace.keep(pairs.selectExpr(*ROW_KEY, *output_exprs))


def rule_lookup(
    spark: SparkSession, folder: str, condition: str = TREE_EXISTS_CONDITION
) -> DataFrame:
    """Return uploaded inspections that reference unknown trees, with the row count per code."""
    register = Register(spark, folder)
    inspections = register.tables["staged_inspections"]
    with Workspace(spark) as workspace:
        unmatched_df = _find_failing_tree_codes(
            register.book, inspections, condition, workspace
        )
        counts = unmatched_df.groupBy("tree_code").agg(
            expr("count(*) AS rows_with_code")
        )
        return workspace.keep(
            join_aggregates(unmatched_df, counts, ["tree_code"], "inner")
        )


def rule_user_function(
    spark: SparkSession, folder: str, condition: str = VALID_CHECK_DIGIT_CONDITION
) -> DataFrame:
    """Return uploaded trees whose code fails a rule that calls the ``check_digit`` SQL UDF."""
    register = Register(spark, folder)
    rule_book = RuleBook(spark, functions={"check_digit": CHECK_DIGIT})
    with Workspace(spark) as workspace:
        failures = _find_failing_tree_codes(
            rule_book, register.tables["staged_trees"], condition, workspace
        )
        return workspace.keep(
            failures.selectExpr("*", "check_digit(tree_code) AS expected_digit")
        )


def rule_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run every tree rule on all uploaded trees to show which rules imports would skip."""
    register = Register(spark, folder)
    all_rules = read_rules(register.tables["field_rules"])
    tree_rules = [
        rule for rule in all_rules if rule.table == (TREES.schema, TREES.name)
    ]
    trees = register.tables["staged_trees"]
    staged_df = stage_all_cells(trees).selectExpr("*", "string(NULL) AS row_id")
    return register.book.try_out(staged_df, tree_rules, cell_names(trees))


def quarantine_bad_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Split uploaded trees into accepted and quarantined rows. Returns each row's ``verdict``."""
    register = Register(spark, folder)
    accepted_df, quarantined_df = quarantine_rows(
        register.tables["staged_trees"],
        register.uploads,
        register.config,
        register.book,
        f"{register.output(output)}/sorted_rows",
    )
    return accepted_df.union(quarantined_df).select(*ROW_KEY, "verdict", "failed_codes")


def rule_failure_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly evaluation and failure counts for each rule."""
    register = Register(spark, folder)
    with Workspace(spark) as workspace:
        counts = reports.failure_counts(*_check_all_tables(register, workspace))
        return workspace.keep(
            reports.weekly_trend(counts, register.uploads, register.config.rules)
        )


def sampled_rule_check(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each rule's failure rate from a 10% sample of the uploaded trees."""
    register = Register(spark, folder)
    config, rule_book = register.config, register.book
    with Workspace(spark) as workspace:
        _, staged = register.stage("staged_trees", config, workspace)
        checks = rule_book.checks(config, staged.destinations)
        failure_rates = reports.sampled_failure_shares(
            staged.rows, checks, rule_book, workspace, SAMPLE_FRACTION
        )
        return workspace.keep(failure_rates)


def _check_all_tables(
    register: Register, workspace: Workspace
) -> tuple[DataFrame, list[Check], Findings]:
    """Validate all staged tables. Returns the uploads with staged rows, checks and findings."""
    spark = register.spark
    config = register.config
    rule_book = register.book
    results = parallel_map(
        spark, lambda name: register.stage(name, config, workspace), STAGED_TABLES
    )
    routes, tables = zip(*results, strict=True)
    checks = rule_book.checks(
        config, {dest for staged in tables for dest in staged.destinations}
    )

    def evaluate(staged: Staged) -> Findings:
        applicable_checks = [
            check for check in checks if check.is_for(staged.destinations)
        ]
        return rule_book.evaluate(staged.rows, applicable_checks, workspace)

    total_rows = expr("sum(data_rows) AS data_rows")
    uploads = union_all(routes).groupBy("upload_id", "destination_id").agg(total_rows)
    return uploads, checks, Findings.merge(parallel_map(spark, evaluate, tables))


def _failures(
    register: Register,
    table: str,
    workspace: Workspace,
    rule_filter: Callable[[Rule], bool] = lambda rule: True,
    join_table: str | None = None,
) -> DataFrame:
    _, staged = register.stage(table, register.config, workspace)
    checks = register.book.checks(register.config, staged.destinations, rule_filter)
    return register.book.evaluate(staged.rows, checks, workspace, join_table).failures


def _get_failures_by_type(
    register: Register, table: str, criteria_type: str
) -> DataFrame:
    rule_metadata = reports.rule_texts(register.spark, register.config.rules)
    with Workspace(register.spark) as workspace:
        failures = _failures(
            register, table, workspace, lambda rule: rule.criteria_type == criteria_type
        )
        enriched_df = failures.join(rule_metadata, "rule_id")
        return workspace.keep(
            enriched_df.select(*ROW_KEY, "rule_id", "rule_code", "row_id")
        )


def _find_failing_tree_codes(
    rule_book: RuleBook, df: DataFrame, condition: str, workspace: Workspace
) -> DataFrame:
    """Return the row key and tree code of every row that fails ``condition``."""
    staged_df = stage_all_cells(df).selectExpr(
        "*", f"{cell_column('tree_code')} AS row_id"
    )
    check = rule_book.bind(Rule(0, condition), cell_names(df))
    return rule_book.evaluate(staged_df, [check], workspace).failures.selectExpr(
        *ROW_KEY, "row_id AS tree_code"
    )
