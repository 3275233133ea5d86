"""Jobs that add, populate and audit lineage metadata, and use it to roll back imports."""

from pyspark.sql import DataFrame, SparkSession

from loadgate.config import Layer
from loadgate.functions import lineage
from loadgate.jobs.register import INSPECTIONS, LAYERS, TREE_KEY, TREES, Register
from loadgate.operators import provenance
from loadgate.operators.joins import join_aggregates, union_all
from loadgate.operators.merge import delete_batches
from loadgate.operators.routing import UPLOAD_ORDER
from loadgate.operators.staging import ROW_KEY
from loadgate.operators.target import with_lineage_column
from loadgate.session import parallel_map
from loadgate.sources.warehouse import Transaction
from loadgate.sources.workspace import Workspace

# Series suffix in the batch names of the register's own rows, e.g. temp_17_target.
REGISTER_SERIES = "target"


def add_lineage_column(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all layers, adding the lineage column where it is missing, and return their rows."""
    register = Register(spark, folder)
    targets = register.targets

    def migrate_tables(transaction: Transaction) -> None:
        parallel_map(
            spark,
            lambda name: transaction.replace(name, with_lineage_column(targets[name])),
            targets,
        )

    migrated_tables = register.warehouse(output).change(migrate_tables)

    def build_layer_report(layer: Layer) -> DataFrame:
        return provenance.with_lineage(migrated_tables[layer.name]).selectExpr(
            f"'{layer.name}' AS table_name",
            f"{layer.primary_key} AS stored_id",
            f"{lineage.COLUMN not in targets[layer.name].columns} AS column_added",
            "lineage.import_temp_table AS batch_name",
        )

    return union_all([build_layer_report(layer) for layer in LAYERS])


def stamp_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the lineage metadata for each tree uploaded by a logged-in user."""
    register = Register(spark, folder)
    user_uploads_df = register.uploads.filter("user_login <> ''").select(
        *UPLOAD_ORDER, "user_login"
    )
    stored_keys_df = register.targets[TREES.name].select(*TREE_KEY).dropna().distinct()
    key_lookup_df = stored_keys_df.selectExpr("*", "true AS known")
    action_expr = f"if(known, {lineage.UPDATED!r}, {lineage.INSERTED!r})"
    return (
        join_aggregates(register.clean("staged_trees"), key_lookup_df, TREE_KEY)
        .join(user_uploads_df, "upload_id")
        .selectExpr(*ROW_KEY, f"{lineage.stamp(REGISTER_SERIES, action_expr)} AS stamp")
        .selectExpr(*ROW_KEY, "stamp.*", f"to_json(stamp) AS {lineage.COLUMN}")
        .withColumnRenamed("action", "import_action")
    )


def lineage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the source batches of stored trees and inspections, with user and import time."""
    targets = Register(spark, folder).targets
    audit_dfs = [
        provenance.audit_batches(targets[name]).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in (TREES.name, INSPECTIONS.name)
    ]
    return union_all(audit_dfs)


def undo_imports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Roll back each user's latest tree import and return the remaining trees."""

    def delete_latest_batches(transaction: Transaction) -> None:
        with Workspace(spark) as workspace:
            batches_df = workspace.save(
                provenance.latest_batches(transaction[TREES.name]), "batches"
            )
            delete_batches(transaction, TREES.name, batches_df)

    remaining_df = (
        Register(spark, folder)
        .warehouse(output, TREES)
        .change(delete_latest_batches)[TREES.name]
    )
    return provenance.with_lineage(remaining_df).selectExpr(
        "tree_id", "tree_code", "genus", "lineage.import_temp_table AS batch_name"
    )


def tree_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each uploaded tree, with its source upload and validity period."""
    register = Register(spark, folder)
    staged_df = register.clean("staged_trees").join(
        register.uploads.select(*UPLOAD_ORDER), "upload_id"
    )
    with Workspace(spark) as workspace:
        return workspace.keep(
            provenance.version_history(
                staged_df, TREE_KEY, ["height", "leaf_type"], workspace
            )
        )
