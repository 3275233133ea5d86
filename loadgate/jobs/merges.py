"""Bulk merges and merge previews for the full backlog of staged uploads, without validation."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loadgate.functions import formats, lineage
from loadgate.jobs.register import INSPECTIONS, TREE_KEY, TREES, Register
from loadgate.operators import merge, previews
from loadgate.operators.merge import Changes
from loadgate.operators.profiles import cast_cells
from loadgate.operators.routing import UPLOAD_ORDER
from loadgate.operators.staging import ROW_KEY, cell_names
from loadgate.operators.target import Target, struct_of
from loadgate.session import parallel_map
from loadgate.sources.tables import local_table
from loadgate.sources.warehouse import Snapshot, Transaction, Warehouse
from loadgate.sources.workspace import Workspace, write_table

# Non-key tree columns, mapped to their SQL expressions over an uploaded row.
TREE_VALUES = {
    "geom": formats.lonlat_point("longitude", "latitude"),
    "height": "height",
    "leaf_type": "leaf_type",
}


def merge_insert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Insert uploaded trees with new keys, skipping key conflicts. Returns all trees."""
    register = Register(spark, folder)
    warehouse = register.warehouse(output, TREES)
    return register.trees_after(
        _merge_backlog(register, warehouse, merge.insert, TREE_KEY)
    )


def merge_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest uploaded values for each tree. Returns all trees."""
    register = Register(spark, folder)
    warehouse = register.warehouse(output, TREES)
    return register.trees_after(
        _merge_backlog(register, warehouse, merge.upsert, TREE_KEY)
    )


def merge_update(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update existing trees matched on tree code alone, without inserting. Returns all trees."""
    register = Register(spark, folder)
    warehouse = register.warehouse(output, TREES)
    snapshot = _merge_backlog(register, warehouse, merge.update, ["tree_code"])
    return register.trees_after(snapshot).withColumnRenamed("stored_id", "tree_id")


def reimport_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run an upsert twice to simulate a retry. The second pass inserts only rows with null keys."""
    register = Register(spark, folder)
    warehouse = register.warehouse(output, TREES)
    pass_counts = []
    with Workspace(spark) as workspace:
        latest = workspace.save(
            merge.get_latest_rows(_get_backlog(register, TREE_KEY), TREE_KEY), "latest"
        )
        for pass_no in (1, 2):
            transaction = warehouse.begin()
            target = Target(TREES, transaction[TREES.name])
            changes = merge.upsert_latest(
                target, latest, TREE_KEY, transaction.series, workspace
            )
            merge.write_changes(transaction, TREES, changes)
            merged_df = transaction.commit()[TREES.name]
            matched_df = merge.join_stored_rows(latest, target.rows, TREE_KEY)
            inserted, updated, matched, rows_after = parallel_map(
                spark,
                lambda df: df.count(),
                [changes.added, changes.rewritten, matched_df, merged_df],
            )
            pass_counts.append(
                (pass_no, inserted, updated, matched - updated, rows_after)
            )
    schema = "pass_no INT, inserted BIGINT, updated BIGINT, unchanged BIGINT, rows_after BIGINT"
    return local_table(spark, pass_counts, schema)


def insert_then_undo(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Insert the backlog, then use lineage to roll back the check-only uploads."""
    register = Register(spark, folder)
    warehouse = register.warehouse(output, TREES)
    series = _merge_backlog(register, warehouse, merge.insert, TREE_KEY).series
    check_uploads = register.uploads.filter("check_or_import IS DISTINCT FROM 'import'")
    batches = check_uploads.selectExpr(lineage.batch_name("upload_id", series))
    snapshot = warehouse.change(
        lambda txn: merge.delete_batches(txn, TREES.name, batches)
    )
    return register.trees_after(snapshot).select(
        "stored_id", "tree_code", "genus", "upload_id"
    )


def changed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Preview an upsert: list the differing fields for each uploaded row and matching tree."""
    register = Register(spark, folder)
    source_df = _get_uploaded_trees(register, TREE_KEY)
    diff_df = previews.compare_fields(
        source_df, register.target(TREES), TREE_KEY, list(TREE_VALUES)
    )
    return diff_df.withColumnRenamed("stored_id", "tree_id")


def affected_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count the rows that each inspection upload would insert, update or leave unchanged.

    The primary keys of the rows that would change are written to ``changed_keys``.
    """
    register = Register(spark, folder)
    target = register.target(INSPECTIONS)
    source_df = register.clean("staged_inspections")
    batch = cast_cells(source_df, target).selectExpr(
        *ROW_KEY,
        f"struct({', '.join(cell_names(source_df))}) AS sent",
        "unfit_columns IS NULL AS fit",
    )
    output_dir = register.output(output)
    with Workspace(spark) as workspace:
        counts, changed_keys = previews.count_effects(
            batch, target, ["inspection_uuid"], workspace
        )
        changed_keys.write.parquet(f"{output_dir}/changed_keys")
        return write_table(
            counts.selectExpr("*", "inserted + updated AS nb"), f"{output_dir}/counts"
        )


def _get_uploaded_trees(register: Register, key: Sequence[str]) -> DataFrame:
    field_exprs = {name: name for name in key} | TREE_VALUES
    return register.clean("staged_trees").selectExpr(
        *ROW_KEY, f"{struct_of(field_exprs)} AS sent"
    )


def _get_backlog(register: Register, key: Sequence[str]) -> DataFrame:
    upload_metadata = register.uploads.select(*UPLOAD_ORDER, "user_login")
    return _get_uploaded_trees(register, key).join(upload_metadata, "upload_id")


def _merge_backlog(
    register: Register,
    warehouse: Warehouse,
    merge_fn: Callable[..., Changes],
    key: Sequence[str],
) -> Snapshot:
    def apply_merge(transaction: Transaction) -> None:
        target = Target(TREES, transaction[TREES.name])
        with Workspace(register.spark) as workspace:
            changes = merge_fn(
                target, _get_backlog(register, key), key, transaction.series, workspace
            )
            merge.write_changes(transaction, TREES, changes)

    return warehouse.change(apply_merge)
