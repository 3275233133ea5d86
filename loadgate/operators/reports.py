"""Build reports from rule findings for upload submitters and rule authors."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from loadgate.config import CRITERIA_TYPES, Configuration, Rule
from loadgate.functions import conditions
from loadgate.operators.checks import Check
from loadgate.operators.ordering import collect_sorted_chunks, concat_chunks
from loadgate.operators.rules import Findings, RuleBook
from loadgate.session import parallel_map
from loadgate.sources.tables import local_table
from loadgate.sources.workspace import Workspace

# The Monday of the week in which an upload was submitted.
WEEK_START = "trunc(date(submitted_at), 'week') AS week_start"

SKIPPED_RULES_TYPE = "ARRAY<STRUCT<rule_id BIGINT, reason STRING>>"
RULE_DETAILS = (
    "criteria_type",
    "rule_code",
    "rule_label",
    "rule_description",
    "rule_condition",
)

_UPLOAD_RULE_KEY = ["upload_id", "rule_id"]
_BINDING_SCHEMA = "destination_id BIGINT, rule_id BIGINT"


def rule_texts(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Return a lookup table of each rule's display fields.

    It is safe to broadcast because the configuration's size is validated.
    """
    rows = (
        (rule.rule_id, rule.criteria_type, rule.rule_code, rule.shown_label)
        for rule in rules
    )
    schema = (
        "rule_id BIGINT, criteria_type STRING, rule_code STRING, shown_label STRING"
    )
    return broadcast(local_table(spark, rows, schema))


def rule_details(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Return a lookup table of each rule's text fields as configured, broadcast like ``rule_texts``."""
    rows = (
        [getattr(rule, name) for name in ("rule_id", *RULE_DETAILS)] for rule in rules
    )
    schema = ", ".join(["rule_id BIGINT", *(f"{name} STRING" for name in RULE_DETAILS)])
    return broadcast(local_table(spark, rows, schema))


def violation_counts(failures: DataFrame) -> DataFrame:
    """Count failing rows (``nb_rows``) and reported ids (``nb_lines``) per upload and failed rule.

    For a rule with a join table, an id is reported once for each failing pair of joined rows.
    """
    return failures.groupBy(*_UPLOAD_RULE_KEY).agg(
        expr("count(*) AS nb_rows"),
        expr("sum(if(row_id IS NULL, 0, pairs)) AS nb_lines"),
    )


def violation_report(
    failures: DataFrame, rules: Iterable[Rule], workspace: Workspace
) -> DataFrame:
    """Return ``violation_counts`` with all sorted ids in ``ids_text``, one row per chunk (``piece``)."""
    row_ids = failures.selectExpr(
        *_UPLOAD_RULE_KEY, "explode(array_repeat(row_id, int(pairs))) AS row_id"
    )
    return (
        violation_counts(failures)
        .join(
            collect_sorted_chunks(row_ids, _UPLOAD_RULE_KEY, "row_id", workspace),
            _UPLOAD_RULE_KEY,
            "left",
        )
        .join(rule_texts(workspace.spark, rules), "rule_id")
        .selectExpr(
            *_UPLOAD_RULE_KEY,
            "criteria_type",
            "rule_code",
            "shown_label",
            "nb_rows",
            "nb_lines",
            "coalesce(piece, 0) AS piece",
            "items_text AS ids_text",
        )
    )


def summarize_ids(
    invalid_rows: DataFrame, uploads: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add the count (``id_count``) and sorted list (``ids_text``) of each upload's invalid row ids."""
    counts = invalid_rows.groupBy("upload_id").agg(expr("count(row_id) AS id_count"))
    id_lists = concat_chunks(
        collect_sorted_chunks(invalid_rows, ["upload_id"], "row_id", workspace),
        "items_text",
    )
    summaries = counts.join(
        id_lists.withColumnRenamed("items_text", "ids_text"), "upload_id"
    )
    return uploads.join(summaries, "upload_id", "left").fillna({"id_count": 0})


def rule_coverage(
    uploads: DataFrame, checks: Sequence[Check], skipped: DataFrame
) -> DataFrame:
    """Return one row per upload and ``rule_id`` that was evaluated on it without errors.

    ``uploads`` must have a ``destination_id`` column.
    """
    pairs = (
        (dest_id, check.rule.rule_id)
        for check in checks
        for dest_id in check.destination_ids
    )
    bindings = local_table(uploads.sparkSession, pairs, _BINDING_SCHEMA)
    return uploads.join(broadcast(bindings), "destination_id").join(
        skipped, _UPLOAD_RULE_KEY, "anti"
    )


def _configured_bindings(config: Configuration) -> set[tuple[int, int]]:
    return {
        (destination_id, rule.rule_id)
        for destination_id, destination in config.destinations.items()
        for rule in config.rules_for(destination)
    }


def invalid_rules(
    config: Configuration, checks: Sequence[Check]
) -> set[tuple[int, int]]:
    """Return the configured ``(destination_id, rule_id)`` pairs that have no bound check."""
    bound = {
        (dest_id, check.rule.rule_id)
        for check in checks
        for dest_id in check.destination_ids
    }
    return _configured_bindings(config) - bound


def with_skipped_rules(
    uploads: DataFrame, invalid_bindings: Iterable[tuple[int, int]], findings: Findings
) -> DataFrame:
    """Add ``skipped_rules``, the rules that were not enforced on each upload.

    The ``reason`` is ``invalid`` if the rule is invalid for the destination, or ``raises`` if it
    raised an error. ``uploads`` must have a ``destination_id`` column.
    """
    entries = defaultdict(list)
    for destination_id, rule_id in sorted(invalid_bindings):
        entries[destination_id].append(f"({rule_id}L, 'invalid')")
    cases = " ".join(
        f"WHEN {key} THEN array({', '.join(structs)})"
        for key, structs in entries.items()
    )
    skipped_expr = (
        f"CASE destination_id {cases} ELSE array() END" if cases else "array()"
    )
    skipped_expr = f"CAST({skipped_expr} AS {SKIPPED_RULES_TYPE})"
    if findings.any_skipped:
        rule_errors = expr(
            "collect_list(struct(rule_id, 'raises' AS reason)) AS _raising"
        )
        rule_errors = findings.skipped.groupBy("upload_id").agg(rule_errors)
        uploads = uploads.join(rule_errors, "upload_id", "left")
        skipped_expr = (
            f"sort_array(concat({skipped_expr}, coalesce(_raising, array())))"
        )
    return uploads.selectExpr("*", f"{skipped_expr} AS skipped_rules").drop("_raising")


def rule_outcomes(
    uploads: DataFrame, failures: DataFrame, config: Configuration
) -> DataFrame:
    """Return the details and ``outcome`` of each rule for uploads from ``with_skipped_rules``.

    The outcome is invalid, raises, failed or passed. ``nb_rows`` counts failing rows, and is null
    if the rule was skipped.
    """
    spark = uploads.sparkSession
    reason = (
        "get(filter(skipped_rules, skipped -> skipped.rule_id = rule_id), 0).reason"
    )
    count_exprs = (
        f"nvl2({reason}, NULL, coalesce({c}, 0)) AS {c}"
        for c in ("nb_rows", "nb_lines")
    )
    bindings = broadcast(
        local_table(spark, _configured_bindings(config), _BINDING_SCHEMA)
    )
    return (
        uploads.join(bindings, "destination_id")
        .join(violation_counts(failures), _UPLOAD_RULE_KEY, "left")
        .join(rule_details(spark, config.rules), "rule_id")
        .selectExpr(
            *_UPLOAD_RULE_KEY,
            *RULE_DETAILS,
            f"coalesce({reason}, if(nb_rows > 0, 'failed', 'passed')) AS outcome",
            *count_exprs,
        )
    )


def list_rules(uploads: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add each upload's ``rule_outcomes`` as arrays: failures by criteria type, and ``skipped``."""
    entry = f"struct({', '.join(outcomes.drop('upload_id', 'criteria_type').columns)})"
    filters = {
        name: f"outcome = 'failed' AND criteria_type = '{name}'"
        for name in CRITERIA_TYPES
    }
    filters["skipped"] = "outcome IN ('invalid', 'raises')"
    rule_lists = outcomes.groupBy("upload_id").agg(
        *(
            expr(f"collect_list({entry}) FILTER (WHERE {filters[name]}) AS {name}")
            for name in filters
        )
    )
    sorted_cols = {
        name: expr(f"sort_array(coalesce({name}, array()))") for name in filters
    }
    return uploads.join(rule_lists, "upload_id", "left").withColumns(sorted_cols)


def failure_counts(
    uploads: DataFrame, checks: Sequence[Check], findings: Findings
) -> DataFrame:
    """Return one row per staged upload and evaluated rule, with its ``rows_failed`` count."""
    failed = findings.failures.groupBy(*_UPLOAD_RULE_KEY).agg(
        expr("count(*) AS rows_failed")
    )
    counts = rule_coverage(uploads, checks, findings.skipped).join(
        failed, _UPLOAD_RULE_KEY, "left"
    )
    return counts.fillna({"rows_failed": 0})


def weekly_trend(
    counts: DataFrame, uploads: DataFrame, rules: Iterable[Rule]
) -> DataFrame:
    """Aggregate ``failure_counts`` by week and rule."""
    return (
        counts.join(uploads.selectExpr("upload_id", WEEK_START), "upload_id")
        .join(rule_texts(counts.sparkSession, rules), "rule_id")
        .groupBy("week_start", "rule_id", "rule_code")
        .agg(
            expr("count(*) AS uploads_checked"),
            expr("count_if(rows_failed > 0) AS uploads_failed"),
            expr("sum(data_rows) AS rows_checked"),
            expr("sum(rows_failed) AS rows_failed"),
        )
        .selectExpr("*", "rows_failed / rows_checked AS failure_rate")
    )


def sampled_failure_shares(
    df: DataFrame,
    checks: Sequence[Check],
    book: RuleBook,
    workspace: Workspace,
    fraction: float,
    exact_coverage: bool = True,
) -> DataFrame:
    """Return each rule's covered and sampled row counts, and its failure rate in the sample.

    Rows are sampled by a hash of upload id and row number, so the sample does not depend on the
    storage layout. A rule that raises on any row of an upload doesn't cover that upload. To detect
    this reliably, ``exact_coverage`` also runs the rules that could raise on the unsampled rows.
    """
    is_sampled = (
        f"shiftrightunsigned(xxhash64(upload_id, row_no), 11) < {int(fraction * 2**53)}"
    )
    full_scan_checks = [
        check
        for check in checks
        if exact_coverage
        and not (check.is_row_local and conditions.cannot_raise(check.condition))
    ]
    runs = [
        (df, full_scan_checks),
        (df.filter(is_sampled), [c for c in checks if c not in full_scan_checks]),
    ]
    findings = Findings.merge(
        parallel_map(workspace.spark, lambda run: book.evaluate(*run, workspace), runs)
    )
    failures = findings.failures.filter(is_sampled)
    row_counts = df.groupBy("upload_id", "destination_id").agg(
        expr("count(*) AS covered"), expr(f"count_if({is_sampled}) AS drawn")
    )
    return (
        rule_coverage(row_counts, checks, findings.skipped)
        .groupBy("rule_id")
        .agg(expr("sum(covered) AS rows_covered"), expr("sum(drawn) AS rows_sampled"))
        .join(failures.groupBy("rule_id").count(), "rule_id", "left")
        .selectExpr(
            "*", "try_divide(coalesce(count, 0), rows_sampled) AS failing_share"
        )
        .drop("count")
    )
