"""Lineage audits and version history for stored rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadgate.functions import lineage
from loadgate.operators.ordering import GroupOrder, compute_over_ordered_groups
from loadgate.operators.routing import SOURCE_ORDER
from loadgate.operators.target import with_lineage_column
from loadgate.sources.workspace import Workspace


def with_lineage(df: DataFrame) -> DataFrame:
    """Parse a stored table's lineage JSON into a ``lineage`` struct column."""
    return with_lineage_column(df).selectExpr("*", f"{lineage.parse()} AS lineage")


def _distinct_lineages(df: DataFrame) -> DataFrame:
    # A batch has only one or two distinct lineage strings, so aggregate first to parse less JSON.
    counts = (
        with_lineage_column(df).groupBy(lineage.COLUMN).agg(expr("count(*) AS copies"))
    )
    return with_lineage(counts).select("lineage.*", "copies")


def audit_batches(df: DataFrame) -> DataFrame:
    """Summarize the rows last written by each batch: counts by action, login and import time.

    Rows without a batch name are grouped under the empty string.
    """
    return (
        _distinct_lineages(df)
        .groupBy(expr("coalesce(import_temp_table, '') AS batch_name"))
        .agg(
            expr("sum(copies) AS stored_rows"),
            expr(f"sum(if(action = {lineage.INSERTED!r}, copies, 0)) AS inserted"),
            expr(f"sum(if(action = {lineage.UPDATED!r}, copies, 0)) AS updated"),
            expr("count(DISTINCT import_login) AS logins"),
            expr("min(import_login) AS import_login"),
            expr("max(import_time) AS import_time"),
        )
    )


def latest_batches(df: DataFrame) -> DataFrame:
    """Return the ``batch_name`` of each login's latest import, breaking ties by greatest name."""
    is_complete = "concat(import_login, import_time, import_temp_table) IS NOT NULL"
    latest = f"max(if({is_complete}, struct(import_time, import_temp_table), NULL))"
    return (
        _distinct_lineages(df)
        .groupBy("import_login")
        .agg(expr(f"{latest}.import_temp_table AS batch_name"))
        .select("batch_name")
        .dropna()
    )


def version_history(
    df: DataFrame,
    key_cols: Sequence[str],
    tracked_cols: Sequence[str],
    workspace: Workspace,
) -> DataFrame:
    """Build an SCD Type 2 history of ``tracked_cols`` for each key.

    Consecutive rows in source order with equal tracked values collapse into one version.
    """
    values = f"struct({', '.join(tracked_cols)})"

    def build_versions(group: DataFrame, order: GroupOrder) -> DataFrame:
        lagged = order.look_back(
            group, totals={"rows_before": "1"}, latest={"previous": values}
        )
        flagged = lagged.selectExpr("*", f"NOT (previous <=> {values}) AS opens").drop(
            "previous"
        )
        numbered = order.look_back(flagged, totals={"versions_before": "int(opens)"})
        with_next_version = order.reversed().look_back(
            numbered,
            totals={"rows_after": "1"},
            latest={"next": "if(opens, struct(submitted_at, rows_before), NULL)"},
        )
        return with_next_version.filter("opens").selectExpr(
            *key_cols,
            "versions_before + 1 AS version_no",
            *tracked_cols,
            "upload_id",
            "submitted_at AS valid_from",
            "next.submitted_at AS valid_to",
            "coalesce(next.rows_before - rows_before, rows_after + 1) AS rows_seen",
        )

    keyed = df.dropna(subset=list(key_cols)).select(
        *key_cols, *tracked_cols, *SOURCE_ORDER
    )
    return compute_over_ordered_groups(
        keyed, key_cols, SOURCE_ORDER, build_versions, workspace
    )
