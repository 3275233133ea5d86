"""Quarantine invalid rows so that a few of them do not block a large upload."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadgate.config import Configuration, Rule
from loadgate.functions.cells import clean
from loadgate.functions.sqltext import quoted
from loadgate.operators.joins import join_aggregates
from loadgate.operators.reports import rule_texts
from loadgate.operators.routing import with_destination
from loadgate.operators.rules import RuleBook
from loadgate.operators.staging import ROW_KEY, cell_names, stage_table
from loadgate.sources.workspace import Workspace


def quarantine_rows(
    df: DataFrame, uploads: DataFrame, config: Configuration, book: RuleBook, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write the given uploads' rows to the ``shelf=accepted`` or ``shelf=quarantine`` partition.

    Every row gets a ``verdict`` (no_destination, repeated_id, violation or accepted) and the
    ``failed_codes`` of the rules it failed. Accepted rows are cleaned; quarantined rows keep their
    raw values. A single job writes both partitions, so every row ends up in exactly one.

    Returns the accepted and quarantined rows, read back from ``path``.
    """
    spark = df.sparkSession
    routes = with_destination(uploads, config).select("upload_id", "destination_id")
    verdict_expr = (
        "if(destination_id IS NULL, 'no_destination', coalesce(verdict, 'accepted'))"
    )
    cell_exprs = (
        f"if(verdict = 'accepted', {clean(name)}, {name}) AS {name}"
        for name in map(quoted, cell_names(df))
    )
    with Workspace(spark) as workspace:
        _, staged = stage_table(df, uploads, config, workspace)
        findings = book.evaluate(
            staged.rows, book.checks(config, staged.destinations), workspace
        )
        classified = (
            df.join(routes, "upload_id")
            .join(
                _find_rejected_rows(staged.rows, findings.failures, config.rules),
                list(ROW_KEY),
                "left",
            )
            .withColumn("verdict", expr(verdict_expr))
            .selectExpr(*ROW_KEY, *cell_exprs, "verdict", "failed_codes")
            .selectExpr(
                "*", "if(verdict = 'accepted', 'accepted', 'quarantine') AS shelf"
            )
        )
        classified.write.partitionBy("shelf").parquet(path)
    written = spark.read.schema(classified.schema).parquet(path)
    return (
        written.filter("shelf = 'accepted'").drop("shelf"),
        written.filter("shelf = 'quarantine'").drop("shelf"),
    )


def _find_rejected_rows(
    df: DataFrame, failures: DataFrame, rules: Iterable[Rule]
) -> DataFrame:
    """Return the key, ``verdict`` and ``failed_codes`` of each rejected staged row."""
    row_ids = df.filter("row_id IS NOT NULL").select(*ROW_KEY, "row_id")
    duplicate_ids = row_ids.groupBy("upload_id", "row_id").count().filter("count > 1")
    duplicates = join_aggregates(
        row_ids, duplicate_ids, ["upload_id", "row_id"], "semi"
    ).select(*ROW_KEY)
    violations = failures.join(rule_texts(df.sparkSession, rules), "rule_id")
    return (
        violations.select(*ROW_KEY, "rule_id", "rule_code")
        .unionByName(duplicates, allowMissingColumns=True)
        .groupBy(*ROW_KEY)
        .agg(
            expr(
                "if(count(rule_id) < count(*), 'repeated_id', 'violation') AS verdict"
            ),
            expr(
                "listagg(rule_code, ', ') WITHIN GROUP (ORDER BY rule_id) AS failed_codes"
            ),
        )
    )
