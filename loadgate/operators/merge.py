"""Insert, upsert or update a batch, write the changes, and delete loaded batches.

A batch holds its source values in the ``sent`` struct, plus ``submitted_at``, ``upload_id``,
``row_no`` and ``user_login`` for ordering and lineage. A merge only computes the changes;
``write_changes`` then applies them, rewriting as few stored files as possible.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from operator import methodcaller

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from loadgate.config import Layer
from loadgate.functions import lineage
from loadgate.functions.sqltext import quoted
from loadgate.operators.joins import join_on, join_aggregates, union_all
from loadgate.operators.keys import (
    is_non_null_key,
    anti_join_stored,
    deduplicate_by_key,
)
from loadgate.operators.keysets import IntegerSet
from loadgate.operators.ordering import number_rows
from loadgate.operators.routing import SOURCE_ORDER
from loadgate.operators.staging import ROW_KEY
from loadgate.operators.target import Target, sent, struct_of, with_lineage_column
from loadgate.session import run_in_parallel
from loadgate.sources.tables import estimated_bytes, local_table
from loadgate.sources.warehouse import Transaction
from loadgate.sources.workspace import Workspace

# Tables smaller than this are joined directly to the rewritten keys instead of using a bitmap.
PLAIN_REWRITE_BYTES = 8 * 1024 * 1024


class UnfitCell(ValueError):
    """Raised during a write when a cell can't be cast to its column's type."""


@dataclass(frozen=True)
class Changes:
    """Full target rows: those to insert, and the new state of stored or inserted ones.

    ``log`` records each individual write with its ``old`` and ``new`` row, excluding lineage.
    """

    added: DataFrame | None = None
    rewritten: DataFrame | None = None
    log: DataFrame | None = None


def get_rows_to_insert(
    batch: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the first row for each key that is not already stored."""
    source_key = [sent(name) for name in key]
    unmatched = anti_join_stored(
        batch, source_key, stored, [quoted(name) for name in key]
    )
    return deduplicate_by_key(unmatched, source_key, SOURCE_ORDER).drop("skipped_rows")


def with_surrogate_keys(
    df: DataFrame, target: Target, work: Workspace, order: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Add ``new_key``, a gapless sequence that continues from the highest stored primary key."""
    (numbered, _), max_key = run_in_parallel(
        work.spark,
        lambda: number_rows(df, order, "new_key", work),
        lambda: target.rows.selectExpr(f"max({target.primary_key})").first()[0] or 0,
    )
    key_type = target.types[target.layer.primary_key].simpleString()
    return numbered.withColumn(
        "new_key", expr(f"CAST(new_key + {max_key} AS {key_type})")
    )


def inserted_row_expr(
    target: Target, values: Mapping[str, str], series: str | None = None
) -> str:
    """Build the full struct to insert for a row with a ``new_key``; ``series`` adds lineage."""
    column_exprs = {
        **target.layer.defaults,
        **values,
        target.layer.primary_key: "new_key",
    }
    if series is not None:
        column_exprs[lineage.COLUMN] = (
            f"to_json({lineage.stamp(series, repr(lineage.INSERTED))})"
        )
    return struct_of(
        {
            name: f"CAST({column_exprs.get(name, 'NULL')} AS {data_type.simpleString()})"
            for name, data_type in target.types.items()
        }
    )


def updated_row_expr(target: Target, values: Mapping[str, str], series: str) -> str:
    """Build a copy of the ``stored`` struct with ``values`` applied and its lineage refreshed."""
    lineage_expr = f"to_json({lineage.stamp(series, repr(lineage.UPDATED))})"
    stored_values = {name: stored_value(name) for name in target.types}
    return struct_of(stored_values | dict(values) | {lineage.COLUMN: lineage_expr})


def change_log_row_expr(target: Target, value: Callable[[str], str]) -> str:
    """Build a change log struct of all target columns except lineage."""
    return struct_of(
        {name: value(name) for name in target.types if name != lineage.COLUMN}
    )


def stored_value(name: str) -> str:
    """Reference a field of the ``stored`` struct added by ``join_stored_rows``."""
    return f"stored.{quoted(name)}"


def join_stored_rows(
    batch: DataFrame, stored: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the batch to the stored rows on a non-null key, adding each match as ``stored``.

    A ``left`` join also keeps unmatched batch rows.
    """
    right = stored.filter(is_non_null_key([*map(quoted, key)])).selectExpr(
        "struct(*) AS stored"
    )
    return join_on(batch, [*map(sent, key)], right, [*map(stored_value, key)], how)


def insert(
    target: Target, batch: DataFrame, key: Sequence[str], series: str, work: Workspace
) -> Changes:
    """Insert the first row for each new key, and every row whose key contains a null."""
    return Changes(
        added=_build_inserts(
            target, get_rows_to_insert(batch, target.rows, key), series, work
        )
    )


def update(
    target: Target, batch: DataFrame, key: Sequence[str], series: str, work: Workspace
) -> Changes:
    """Update stored rows from the latest batch row with the same key, if any value differs."""
    changed = join_stored_rows(get_latest_rows(batch, key), target.rows, key).filter(
        _differs(target, batch)
    )
    return Changes(
        rewritten=work.save(_build_updates(target, changed, series), "rewritten")
    )


def upsert(
    target: Target, batch: DataFrame, key: Sequence[str], series: str, work: Workspace
) -> Changes:
    """Like ``update``, but also insert the latest rows that have no match."""
    return upsert_latest(target, get_latest_rows(batch, key), key, series, work)


def upsert_latest(
    target: Target, latest: DataFrame, key: Sequence[str], series: str, work: Workspace
) -> Changes:
    """Upsert a batch that is already deduplicated to at most one row per non-null key."""
    joined = join_stored_rows(latest, target.rows, key, "left")
    writes = work.save(
        joined.filter(f"stored IS NULL OR {_differs(target, latest)}"), "writes"
    )
    inserts = _build_inserts(
        target, writes.filter("stored IS NULL").drop("stored"), series, work
    )
    return Changes(
        inserts, _build_updates(target, writes.filter("stored IS NOT NULL"), series)
    )


def get_latest_rows(batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the last row per key in source order, and every row whose key contains a null."""
    return deduplicate_by_key(batch, [*map(sent, key)], SOURCE_ORDER, last=True).drop(
        "skipped_rows"
    )


def _source_values(batch: DataFrame) -> dict[str, str]:
    return {name: sent(name) for name in batch.schema["sent"].dataType.names}


def _build_inserts(
    target: Target, df: DataFrame, series: str, work: Workspace
) -> DataFrame:
    row_expr = inserted_row_expr(target, _source_values(df), series)
    return (
        with_surrogate_keys(df, target, work)
        .selectExpr(f"{row_expr} AS row")
        .select("row.*")
    )


def _differs(target: Target, batch: DataFrame) -> str:
    equalities = (
        target.same(name, stored_value(name), new)
        for name, new in _source_values(batch).items()
    )
    return f"NOT ({' AND '.join(equalities)})"


def _build_updates(target: Target, matched: DataFrame, series: str) -> DataFrame:
    row_expr = updated_row_expr(target, _source_values(matched), series)
    return matched.selectExpr(f"{row_expr} AS row").select("row.*")


def write_changes(transaction: Transaction, layer: Layer, changes: Changes) -> None:
    """Append the inserted rows and rewrite only the files that contain an updated row."""
    inserts = [] if changes.added is None else [changes.added]
    if changes.rewritten is None:
        if inserts:
            transaction.append(layer.key, changes.added)
        return
    table = transaction[layer.key]
    key = quoted(layer.primary_key)
    rewritten_keys = changes.rewritten.selectExpr(f"{key} AS _rewritten")
    has_integer_key = isinstance(rewritten_keys.schema[0].dataType, IntegralType)
    with Workspace(transaction.spark) as work:
        if has_integer_key and estimated_bytes(table) >= PLAIN_REWRITE_BYTES:
            key_bitmap = IntegerSet(changes.rewritten, key, work)
            filter_affected, filter_unaffected = key_bitmap.members, key_bitmap.others
        else:
            is_rewritten = expr(f"{key} = _rewritten")
            filter_affected = methodcaller("join", rewritten_keys, is_rewritten, "semi")
            filter_unaffected = methodcaller(
                "join", rewritten_keys, is_rewritten, "anti"
            )

        def apply_changes(stored: DataFrame) -> DataFrame:
            unaffected = filter_unaffected(
                union_all([with_lineage_column(stored), *inserts])
            )
            return unaffected.unionByName(changes.rewritten)

        transaction.rewrite(layer.key, filter_affected, apply_changes)


def append_cast_rows(
    transaction: Transaction, layer: Layer, df: DataFrame, work: Workspace
) -> None:
    """Append the output of ``cast_cells`` with surrogate keys, but no deduplication or lineage.

    The first invalid cell aborts the write with ``UnfitCell``, and no rows are appended.
    """
    target = Target(layer, transaction[layer.key])
    message = "concat('Row ', row_no, ' of upload ', upload_id, ' is unfit in ', unfit_columns)"
    values = {name: quoted(name) for name in df.columns}
    row_expr = f"if(unfit_columns IS NULL, {inserted_row_expr(target, values)}, raise_error({message}))"
    keyed = with_surrogate_keys(df, target, work, ROW_KEY).selectExpr(
        f"{row_expr} AS row"
    )
    try:
        transaction.append(layer.key, keyed.select("row.*"))
    except PySparkException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise UnfitCell(error.getMessageParameters()["errorMessage"]) from error


def delete_batches(
    transaction: Transaction,
    table: str,
    batch_names: DataFrame | Sequence[str],
    keep_updated: bool = False,
) -> None:
    """Delete rows whose lineage references any of ``batch_names`` (a list or one-column DataFrame).

    Rows that a batch only updated are also deleted, unless ``keep_updated`` is set.
    """
    if not isinstance(batch_names, DataFrame):
        batch_names = local_table(
            transaction.spark, zip(batch_names), "batch_name STRING"
        )
    batches_to_delete = (
        batch_names.toDF("_batch").filter("_batch IS NOT NULL").distinct()
    )
    batch_expr = "_lineage.import_temp_table"
    if keep_updated:
        batch_expr = f"if(_lineage.action = {lineage.UPDATED!r}, NULL, {batch_expr})"

    def join_batches(df: DataFrame, how: str) -> DataFrame:
        parsed = with_lineage_column(df).selectExpr(
            "*", f"{lineage.parse()} AS _lineage"
        )
        keyed = parsed.selectExpr("*", f"{batch_expr} AS _batch").drop("_lineage")
        return join_aggregates(keyed, batches_to_delete, ["_batch"], how).drop("_batch")

    transaction.rewrite(
        table, lambda df: join_batches(df, "semi"), lambda df: join_batches(df, "anti")
    )
