"""Dry-run an upsert to preview its effect on the stored rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadgate.functions.sqltext import join_names_where, quoted
from loadgate.operators.joins import join_aggregates
from loadgate.operators.keys import exact_key, is_non_null_key
from loadgate.operators.merge import stored_value, join_stored_rows
from loadgate.operators.staging import ROW_KEY
from loadgate.operators.target import Target, sent, struct_of
from loadgate.sources.workspace import Workspace


def compare_fields(
    batch: DataFrame, target: Target, key: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Compare each batch row with each matching stored row and report which fields differ.

    ``changed_between_values`` ignores changes to or from null, as a plain ``<>`` would.
    """
    differs = {
        name: f"NOT {target.same(name, stored_value(name), sent(name))}"
        for name in fields
    }
    differs_non_null = (
        f"{stored_value(name)} IS NOT NULL AND {sent(name)} IS NOT NULL AND {condition}"
        for name, condition in differs.items()
    )
    return join_stored_rows(batch, target.rows, key).selectExpr(
        *ROW_KEY,
        f"{stored_value(target.layer.primary_key)} AS stored_id",
        f"{' OR '.join(differs.values())} AS changed",
        f"{join_names_where(differs)} AS changed_fields",
        f"{' OR '.join(differs_non_null)} AS changed_between_values",
    )


def count_effects(
    batch: DataFrame, target: Target, key: Sequence[str], work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Classify each row of a batch without geometry independently against the stored rows.

    Returns the ``unfit``, ``inserted``, ``updated`` and ``unchanged`` counts per upload, and the
    primary keys that each upload would change. Stored rows are aggregated to their min and max
    values per key: a batch row differs from at least one of them unless it equals both bounds.
    """
    columns = batch.schema["sent"].dataType.names
    values = struct_of({name: quoted(name) for name in columns})
    stored_key = [*map(quoted, key)]
    source_key = exact_key([*map(sent, key)])
    bounds = (
        target.rows.filter(is_non_null_key(stored_key))
        .groupBy(expr(f"{exact_key(stored_key)} AS _exact"))
        .agg(expr(f"min({values}) AS least"), expr(f"max({values}) AS greatest"))
    )
    effect_expr = (
        "CASE WHEN NOT fit THEN 'unfit' WHEN least IS NULL THEN 'inserted' "
        "WHEN sent = least AND sent = greatest THEN 'unchanged' ELSE 'updated' END"
    )
    effects = (
        join_aggregates(
            batch.selectExpr("*", f"{source_key} AS _exact"), bounds, ["_exact"]
        )
        .selectExpr("upload_id", "sent", f"{effect_expr} AS effect")
        .withColumn("sent", expr("if(effect = 'updated', sent, NULL)"))
    )
    effects = work.save(effects, "effects")
    effect_types = ("unfit", "inserted", "updated", "unchanged")
    counts = effects.groupBy("upload_id").agg(
        *(expr(f"count_if(effect = '{effect}') AS {effect}") for effect in effect_types)
    )

    # Aggregate the batch the same way, so that duplicate keys don't cause a many-to-many join.
    writes = (
        effects.filter("effect = 'updated'")
        .groupBy("upload_id", expr(source_key))
        .agg(expr("min(sent) AS sent"), expr("max(sent) AS other"))
        .select("upload_id", "sent", "other")
    )
    stored = struct_of({name: stored_value(name) for name in columns})
    changed = join_stored_rows(writes, target.rows, key).filter(
        f"sent <> other OR sent <> {stored}"
    )
    return counts, changed.select("upload_id", stored_value(target.layer.primary_key))
