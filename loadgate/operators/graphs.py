"""Graph algorithms for uploads that share keys: conflicts, dependency depth, connected components.

Keys are first reduced to links (edges) between uploads. A dependency chain can be as long as the
queue, so traversing one link per Spark job would be too slow. Instead, a single task resolves all
chains within one block of the queue. Each block is processed exactly once, as soon as the results
it needs from earlier blocks are available.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from loadgate.operators.joins import join_aggregates, union_all
from loadgate.operators.ordering import GroupOrder, slice_of
from loadgate.sources.filesystem import FileSystem
from loadgate.sources.workspace import Workspace

# Approximate maximum number of links between uploads that one task processes.
TASK_LINKS = 1_000_000


def _assign_blocks(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Partition the queue into blocks of about ``TASK_LINKS`` links, keyed by their first position.

    Only the last upload in a block can push it over that size.
    """
    link_counts_df = links.groupBy("position").count()
    link_counts_df = link_counts_df.selectExpr(
        "*", "true AS queue", f"{slice_of('position')} AS slice"
    )
    running_totals_df = GroupOrder(["queue"], ["position"], "slice").look_back(
        link_counts_df, {"before": "count"}
    )
    block_expr = f"min(position) OVER (PARTITION BY before DIV {TASK_LINKS}) AS block"
    return workspace.save(
        join_aggregates(
            links, running_totals_df.selectExpr("position", block_expr), ["position"]
        ),
        "blocks",
    )


class _BlockStore:
    """Stores rows partitioned by ``block``, so that a read scans only the requested blocks."""

    def __init__(self, df: DataFrame, workspace: Workspace):
        self._work, self._schema = workspace, df.schema
        self._folders: dict[int, list[str]] = defaultdict(list)
        self.add(df)

    def add(self, df: DataFrame) -> None:
        folder = self._work.folder("by-block")
        partitioned_df = df.repartition("block").withColumn("hole", col("block"))
        partitioned_df.write.partitionBy("hole").parquet(folder)
        for name in FileSystem(self._work.spark, folder).names(folder):
            if name.startswith("hole="):
                self._folders[int(name.removeprefix("hole="))].append(
                    f"{folder}/{name}"
                )

    def read(self, blocks: Sequence[int]) -> DataFrame:
        folders = (folder for block in blocks for folder in self._folders[block])
        return self._work.spark.read.schema(self._schema).parquet(*folders)


def _schedule_blocks(df: DataFrame) -> Iterator[list[int]]:
    """Yield batches of blocks that can run in parallel. ``before`` is a row's upstream block."""
    dependencies = dict(df.groupBy("block").max("before").collect())
    while dependencies:
        first_pending = min(dependencies)
        yield (
            ready := [
                block
                for block in dependencies
                if (dependencies[block] or 0) < first_pending
            ]
        )
        for block in ready:
            del dependencies[block]


def find_claim_losers(
    claims_df: DataFrame, max_rows: int, workspace: Workspace
) -> DataFrame:
    """Resolve claim conflicts in queue order and return the ``position`` of each losing upload.

    ``claims_df`` has at most ``max_rows`` rows, each with a ``claim`` and a 1-based ``position``.
    An upload wins all its claims unless an earlier winner holds one of them, in which case it wins
    none and does not block later uploads.
    """

    def resolve_conflicts(block: pa.Table) -> pa.Table:
        conflicts_by_position = defaultdict(list)
        for conflict_id, positions in enumerate(block["rivals"].to_pylist()):
            for position in positions:
                conflicts_by_position[position].append(conflict_id)
        resolved, losers = set(), []
        for position in sorted(conflicts_by_position):
            if resolved.isdisjoint(conflicts_by_position[position]):
                resolved.update(conflicts_by_position[position])
            else:
                losers.append(position)
        return pa.table({"position": pa.array(losers, pa.int64())})

    def find_losers(conflicts_df: DataFrame) -> DataFrame:
        # Deduplicate conflicts between the same uploads, so a huge file sent twice is one row.
        distinct_df = (
            conflicts_df.filter("size(rivals) > 1").select("block", "rivals").distinct()
        )
        losers_df = distinct_df.groupBy("block").applyInArrow(
            resolve_conflicts, "position BIGINT"
        )
        return workspace.save(losers_df, "losers")

    positions_expr = expr("sort_array(collect_set(position)) AS rivals")
    if max_rows <= TASK_LINKS:
        return find_losers(
            claims_df.groupBy("claim").agg(positions_expr, expr("1L AS block"))
        )

    shared_flags_df = claims_df.groupBy("claim").agg(
        expr("min(position) < max(position) AS is_shared")
    )
    shared_claims_df = join_aggregates(
        claims_df, shared_flags_df.filter("is_shared"), ["claim"], "semi"
    )
    shared_claims_df = workspace.save(
        shared_claims_df.select("claim", "position").distinct(), "contested"
    )
    window = "OVER (PARTITION BY claim ORDER BY block)"
    neighbour_exprs = f"lag(block) {window} AS before", f"lead(block) {window} AS after"
    conflicts_df = (
        _assign_blocks(shared_claims_df, workspace)
        .groupBy("claim", "block")
        .agg(positions_expr)
    )
    conflicts_df = workspace.save(
        conflicts_df.selectExpr("*", *neighbour_exprs), "contests"
    )
    conflict_store = _BlockStore(conflicts_df, workspace)
    claimed_store = _BlockStore(
        conflicts_df.selectExpr("claim", "block", "true AS is_taken").limit(0),
        workspace,
    )
    loser_dfs = [shared_claims_df.select("position").limit(0)]
    for blocks in _schedule_blocks(conflicts_df):
        # A claim won in an earlier block is represented by sentinel position 0, which always wins.
        batch_df = conflict_store.read(blocks).join(
            claimed_store.read(blocks), ["claim", "block"], "left"
        )
        batch_df = batch_df.withColumn(
            "rivals", expr("if(is_taken, array_prepend(rivals, 0), rivals)")
        )
        loser_dfs.append(find_losers(batch_df))
        outgoing_df = batch_df.filter("after IS NOT NULL").withColumn(
            "position", explode("rivals")
        )
        winners_df = outgoing_df.join(loser_dfs[-1], "position", "anti")
        claimed_store.add(
            winners_df.selectExpr(
                "claim", "after AS block", "true AS is_taken"
            ).distinct()
        )
    return union_all(loser_dfs)


def chain_depths(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute the ``depth`` of each ``position`` that has dependencies.

    The depth is the number of uploads in its longest dependency chain. Each row of ``links`` has a
    ``position`` and an ``earlier`` position that it depends on.
    """

    def compute_partition_depths(batches):
        # Links arrive sorted by position, so a predecessor's depth is final when it is read.
        def build_batch():
            columns = [
                pa.array(column, pa.int64()) for column in (depths, depths.values())
            ]
            return pa.record_batch(columns, names=["position", "depth"])

        current_block, depths = None, {}
        for batch in batches:
            for block, position, earlier, min_depth in zip(
                *(c.to_pylist() for c in batch.columns)
            ):
                if block != current_block:
                    yield build_batch()
                    current_block, depths = block, {}
                candidate_depth = min_depth or depths.get(earlier, 1) + 1
                depths[position] = max(depths.get(position, 1), candidate_depth)
        yield build_batch()

    def compute_depths(block_links: DataFrame) -> DataFrame:
        sorted_df = block_links.repartition("block").sortWithinPartitions("position")
        return workspace.save(
            sorted_df.mapInArrow(
                compute_partition_depths, "position BIGINT, depth BIGINT"
            ),
            "depths",
        )

    links = workspace.save(links, "links")
    intra_block_exprs = ("position", "earlier", "bigint(NULL) AS floor")
    if links.count() <= TASK_LINKS:
        return compute_depths(links.selectExpr("1L AS block", *intra_block_exprs))

    links = _assign_blocks(links, workspace)
    block_lookup_df = links.selectExpr(
        "position AS earlier", "block AS home"
    ).distinct()
    links = join_aggregates(links, block_lookup_df, ["earlier"]).selectExpr(
        "*", "nullif(home, block) AS before"
    )
    links = workspace.save(links, "links")
    link_store = _BlockStore(
        links.filter("before IS NULL").selectExpr("block", *intra_block_exprs),
        workspace,
    )
    cross_block_links = links.filter("before IS NOT NULL")
    cross_block_links = cross_block_links.selectExpr(
        "before AS block", "earlier", "position", "block AS after"
    )
    cross_block_links = _BlockStore(cross_block_links, workspace)
    depth_dfs = []
    for blocks in _schedule_blocks(links):
        depth_dfs.append(compute_depths(link_store.read(blocks)))
        outgoing_df = cross_block_links.read(blocks).join(
            depth_dfs[-1].toDF("earlier", "depth"), "earlier"
        )
        by_successor = outgoing_df.groupBy(expr("after AS block"), "position")
        link_store.add(
            by_successor.agg(
                expr("bigint(NULL) AS earlier"), expr("max(depth) + 1 AS floor")
            )
        )
    return union_all(depth_dfs)


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Assign each linked ``node`` a ``label`` that identifies its connected component.

    ``links`` has ``node`` and ``other`` columns. In each iteration, every task runs union-find on
    its partition of the links, and each node is then contracted into its root. Roots are chosen by
    a reseeded hash, so any graph shrinks by a constant factor per iteration on average
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """

    def run_union_find(batches):
        parents = {}

        def find(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parents[parent]
            return node

        for batch in batches:
            rank, node, other_rank, other = (
                column.to_pylist() for column in batch.columns
            )
            for pair in zip(zip(rank, node), zip(other_rank, other)):
                low_root, high_root = sorted(map(find, pair))
                parents[high_root] = low_root
        if parents:
            columns = zip(*((member[1], *find(member)) for member in list(parents)))
            arrays = [pa.array(column, pa.int64()) for column in columns]
            yield pa.record_batch(arrays, names=["node", "rank", "other"])

    labels_df = None
    links = workspace.save(links.filter("node <> other").distinct(), "links")
    for seed in count():
        num_partitions = max(1, math.ceil(links.count() / TASK_LINKS))
        ranked_df = links.selectExpr(
            f"xxhash64(node, {seed}) AS rank",
            "node",
            f"xxhash64(other, {seed}) AS other_rank",
            "other",
        )
        partitioned_df = (
            ranked_df.repartition(num_partitions, "node", "other")
            if num_partitions > 1
            else ranked_df.coalesce(1)
        )
        roots_df = partitioned_df.mapInArrow(
            run_union_find, "node BIGINT, rank BIGINT, other BIGINT"
        )
        roots_df = workspace.save(roots_df, "stars")
        if num_partitions == 1:
            return _propagate_labels(
                labels_df, roots_df.selectExpr("node", "other AS label")
            )
        min_root = expr("min_by(other, struct(rank, other)) AS label")
        updates_df = workspace.save(roots_df.groupBy("node").agg(min_root), "moves")
        labels_df = workspace.save(_propagate_labels(labels_df, updates_df), "labels")
        contracted_df = roots_df.join(updates_df, "node").selectExpr(
            "other AS node", "label AS other"
        )
        contracted_df = contracted_df.join(updates_df, "node").selectExpr(
            "label AS node", "other"
        )
        links = workspace.save(
            contracted_df.filter("node <> other").distinct(), "links"
        )


def _propagate_labels(labels_df: DataFrame | None, updates_df: DataFrame) -> DataFrame:
    if labels_df is None:
        return updates_df
    mapping_df = updates_df.selectExpr("node AS label", "label AS onward")
    joined_df = labels_df.join(mapping_df, "label", "left")
    return joined_df.selectExpr("node", "coalesce(onward, label) AS label")
