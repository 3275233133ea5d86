"""Jobs that validate row ids and business keys, deduplicate rows and assign primary keys."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from loadgate.config import read_destinations
from loadgate.functions.sqltext import quoted
from loadgate.jobs.register import LAYERS, TREE_KEY, TREES, Register
from loadgate.operators import keys
from loadgate.operators.joins import union_all
from loadgate.operators.merge import with_surrogate_keys
from loadgate.operators.reports import summarize_ids
from loadgate.operators.routing import SOURCE_ORDER, UPLOAD_ORDER, import_modes
from loadgate.operators.staging import ROW_KEY, with_row_id
from loadgate.sources.tables import local_table
from loadgate.sources.workspace import Workspace

_IS_INSERT = "import_type = 'insert'"
_UPDATES_BY_CODE = "import_type = 'update' AND unique_id_field = 'tree_code'"
_DUPLICATE_KEYS_SCHEMA = (
    "destination_id BIGINT, first_id BIGINT, last_id BIGINT, table_name STRING, key_text STRING, "
    "stored_rows BIGINT"
)


def unique_id_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that row ids are unique within each tree upload and report the most duplicated id."""
    return keys.id_uniqueness(_get_trees_with_row_id(Register(spark, folder)))


def target_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate business keys in target tables, which block a destination's imports."""
    register = Register(spark, folder)
    layers = {(layer.schema, layer.name): layer for layer in LAYERS}
    destinations_by_key = defaultdict(list)
    for destination in read_destinations(register.tables["destinations"]):
        if destination.table in layers and destination.duplicate_check_fields:
            destinations_by_key[
                layers[destination.table], destination.duplicate_check_fields
            ].append(f"{destination.destination_id}L")

    result_dfs = [local_table(spark, [], _DUPLICATE_KEYS_SCHEMA)]
    for (layer, key_columns), destination_ids in destinations_by_key.items():
        target = register.target(layer)
        if all(isinstance(target.types.get(name), StringType) for name in key_columns):
            duplicates_df = keys.repeated_keys(
                target.rows, [*map(quoted, key_columns)], target.primary_key
            )
            destination_expr = (
                f"explode(array({', '.join(destination_ids)})) AS destination_id"
            )
            result_dfs.append(
                duplicates_df.selectExpr(
                    "*", destination_expr, f"'{layer.name}' AS table_name"
                )
            )
    return union_all(result_dfs)


def existing_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows in insert uploads whose genus and code already exist in the target table."""
    register = Register(spark, folder)
    duplicates_df = _find_existing_duplicates(
        register, _get_trees_with_row_id(register)
    )
    return duplicates_df.selectExpr(
        *ROW_KEY, "row_id", "stored_rows", "stored_id AS tree_id"
    )


def missing_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows in update uploads whose tree code is missing from the target table."""
    register = Register(spark, folder)
    return _find_unmatched_updates(register, _get_trees_with_row_id(register))


def id_summary(spark: SparkSession, folder: str) -> DataFrame:
    """List and count each upload's duplicate or missing ids for the import cancellation message."""
    register = Register(spark, folder)
    staged_df = _get_trees_with_row_id(register)
    duplicates_df = (
        _find_existing_duplicates(register, staged_df)
        .select("upload_id", "row_id")
        .distinct()
    )
    invalid_ids_df = duplicates_df.union(
        _find_unmatched_updates(register, staged_df).select("upload_id", "row_id")
    )
    uploads_df = (
        import_modes(register.uploads, register.routes)
        .filter(f"{_IS_INSERT} OR {_UPDATES_BY_CODE}")
        .join(
            register.tables["staged_trees"].select("upload_id").distinct(), "upload_id"
        )
        .selectExpr(
            "upload_id", f"if({_IS_INSERT}, 'duplicates', 'missing') AS check_name"
        )
    )
    with Workspace(spark) as workspace:
        return workspace.keep(
            summarize_ids(
                workspace.save(invalid_ids_df, "offenders"), uploads_df, workspace
            )
        )


def first_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate each upload by business key, keeping the first row as an insert does."""
    staged_df = (
        Register(spark, folder)
        .clean("staged_trees")
        .select(*ROW_KEY, *TREE_KEY, "height")
    )
    return keys.deduplicate_by_key(staged_df, ["upload_id", *TREE_KEY], ["row_no"])


def assign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the next consecutive surrogate keys to new uploaded trees, in source order."""
    register = Register(spark, folder)
    target = register.target(TREES)
    staged_df = register.clean("staged_trees").select(*ROW_KEY, *TREE_KEY)
    timestamped_df = staged_df.join(register.uploads.select(*UPLOAD_ORDER), "upload_id")
    unmatched_df = keys.anti_join_stored(
        timestamped_df, TREE_KEY, target.rows, TREE_KEY
    )
    new_trees_df = keys.deduplicate_by_key(unmatched_df, TREE_KEY, SOURCE_ORDER).select(
        *SOURCE_ORDER
    )
    with Workspace(spark) as workspace:
        keyed_df = with_surrogate_keys(new_trees_df, target, workspace)
        return workspace.keep(keyed_df.selectExpr(*ROW_KEY, "new_key AS tree_id"))


def _get_trees_with_row_id(register: Register) -> DataFrame:
    return with_row_id(
        register.clean("staged_trees"), register.uploads, register.routes
    )


def _find_existing_duplicates(register: Register, staged_df: DataFrame) -> DataFrame:
    trees_df = register.targets[TREES.name]
    inserts_df = staged_df.filter(_IS_INSERT)
    return keys.find_stored_duplicates(
        inserts_df, TREE_KEY, trees_df, TREE_KEY, TREES.primary_key
    )


def _find_unmatched_updates(register: Register, staged_df: DataFrame) -> DataFrame:
    updates_df = staged_df.filter(f"{_UPDATES_BY_CODE} AND tree_code IS NOT NULL")
    updates_df = updates_df.selectExpr(*ROW_KEY, "tree_code AS row_id")
    return keys.anti_join_stored(
        updates_df, ["row_id"], register.targets[TREES.name], ["tree_code"]
    )
