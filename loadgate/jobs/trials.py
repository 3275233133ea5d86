"""Dry-run trial rules on real files alongside the active rules."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from loadgate.catalog import Catalog
from loadgate.config import Configuration, read_rules
from loadgate.jobs.register import CATALOG, RULE_TABLES, Register
from loadgate.operators import reports
from loadgate.plans.check import screen_files, filter_screened_rows
from loadgate.session import run_in_parallel
from loadgate.sources.tables import local_table
from loadgate.sources.workspace import Workspace, write_table

# The register's tables, plus a country lookup table available to trial rules.
TRIAL_CATALOG = Catalog(
    CATALOG.layers,
    (*CATALOG.lookups, "atlas.nation"),
    {"atlas.nation": "nation.parquet"},
)


def file_rule_outcomes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    catalog: Catalog = TRIAL_CATALOG,
) -> DataFrame:
    """Report whether each active or trial rule passed, failed or was skipped for each file.

    The ``uploads`` output has one JSON line per file that passed screening, listing its failed
    and skipped rules. ``failing_rows`` has one row per failure, with its row id.
    """
    register = Register(spark, folder, catalog)
    output_dir = register.output(output)
    # Rule ids are only unique within a table, so assign surrogate ids for evaluation.
    table_rules = [
        (table, rule)
        for table in RULE_TABLES
        for rule in read_rules(register.tables[table])
    ]
    config = Configuration(
        register.routes.destinations.values(),
        (replace(rule, rule_id=index) for index, (_, rule) in enumerate(table_rules)),
    )
    id_mapping = (
        (index, table, rule.rule_id) for index, (table, rule) in enumerate(table_rules)
    )
    id_mapping = local_table(
        spark, id_mapping, "number BIGINT, rule_table STRING, rule_id BIGINT"
    )

    def restore_rule_ids(df: DataFrame) -> DataFrame:
        joined_df = df.withColumnRenamed("rule_id", "number").join(
            broadcast(id_mapping), "number"
        )
        return joined_df.select(
            "upload_id", "rule_table", *df.drop("upload_id").columns
        )

    with Workspace(spark) as workspace:
        chunks, uploads = register.open_files(register.file_uploads(), workspace)
        files, staged = screen_files(chunks, uploads, config, workspace)
        files, checks = run_in_parallel(
            spark,
            lambda: workspace.save(files, "screened"),
            lambda: register.book.checks(config, staged.destinations),
        )
        findings = register.book.evaluate(
            filter_screened_rows(files, staged), checks, workspace
        )
        valid_files = files.filter("status IS NULL")
        evaluated_files = reports.with_skipped_rules(
            valid_files, reports.invalid_rules(config, checks), findings
        )
        outcomes = restore_rule_ids(
            reports.rule_outcomes(evaluated_files, findings.failures, config)
        )
        outcomes = write_table(outcomes, f"{output_dir}/outcomes")
        summaries = reports.list_rules(
            valid_files.select("upload_id", "file_name", "data_rows"), outcomes
        )
        run_in_parallel(
            spark,
            lambda: summaries.write.json(
                f"{output_dir}/uploads", ignoreNullFields=False
            ),
            lambda: restore_rule_ids(findings.failures).write.parquet(
                f"{output_dir}/failing_rows"
            ),
        )
    return outcomes.drop("criteria_type", "nb_lines")
