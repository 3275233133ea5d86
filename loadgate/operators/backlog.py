"""Plan backlog processing: group uploads that share keys and schedule them in parallel waves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from loadgate.operators.graphs import chain_depths, connected_components
from loadgate.operators.joins import join_aggregates
from loadgate.operators.ordering import (
    GroupOrder,
    compute_over_ordered_groups,
    number_rows,
)
from loadgate.operators.routing import UPLOAD_ORDER
from loadgate.sources.workspace import Workspace


def overlap_groups(
    df: DataFrame, key: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Group uploads that are transitively connected by shared non-null keys.

    Each upload is linked only to the lowest upload id for each of its keys, rather than pairwise.
    """
    upload_keys_df = df.dropna(subset=list(key)).select("upload_id", *key).distinct()
    id_ranges_df = upload_keys_df.groupBy(*key).agg(
        expr("min(upload_id) AS other"), expr("max(upload_id) AS highest")
    )
    links = join_aggregates(
        upload_keys_df, id_ranges_df.filter("other < highest"), key, "inner"
    )
    labels_df = connected_components(
        links.selectExpr("upload_id AS node", "other"), workspace
    )
    members_df = (
        df.groupBy("upload_id")
        .count()
        .join(labels_df.withColumnRenamed("node", "upload_id"), "upload_id", "left")
        .withColumn("label", coalesce("label", "upload_id"))
    )
    groups_df = members_df.groupBy("label").agg(
        expr("min(upload_id) AS group_id"),
        expr("count(*) AS group_uploads"),
        expr("sum(count) AS group_rows"),
    )
    return join_aggregates(members_df, groups_df, ["label"], "inner").drop(
        "label", "count"
    )


def schedule_waves(
    df: DataFrame, uploads_df: DataFrame, key: str, workspace: Workspace
) -> DataFrame:
    """Assign each upload the earliest ``wave`` after all earlier uploads that share a key with it.

    Uploads with duplicate keys are excluded. Each upload is linked only to its immediate
    predecessor on each key; its other dependencies follow transitively.
    """
    key_counts_df = workspace.save(
        df.groupBy("upload_id", key).agg(expr(f"count({key}) AS copies")), "held"
    )
    valid_uploads_df = (
        key_counts_df.groupBy("upload_id")
        .agg(expr("max(copies) AS most"))
        .filter("most <= 1")
    )
    queue_df = uploads_df.select(*UPLOAD_ORDER).join(
        valid_uploads_df, "upload_id", "semi"
    )
    queue_df, queue_length = number_rows(queue_df, UPLOAD_ORDER, "position", workspace)

    def find_predecessors(group_df: DataFrame, order: GroupOrder) -> DataFrame:
        linked_df = order.look_back(group_df, latest={"earlier": "position"})
        return linked_df.filter("earlier IS NOT NULL").select("position", "earlier")

    key_positions_df = (
        key_counts_df.filter("copies = 1")
        .join(queue_df, "upload_id")
        .select(key, "position")
    )
    links = compute_over_ordered_groups(
        key_positions_df,
        [key],
        ["position"],
        find_predecessors,
        workspace,
        queue_length,
    ).distinct()
    waves_df = queue_df.join(chain_depths(links, workspace), "position", "left")
    waves_df = waves_df.selectExpr("upload_id", "coalesce(depth, 1) AS wave")
    wave_sizes_df = waves_df.groupBy("wave").agg(expr("count(*) AS wave_uploads"))
    return join_aggregates(waves_df, wave_sizes_df, ["wave"], "inner")
