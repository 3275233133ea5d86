"""Split an import queue into passes wherever an upload needs earlier writes to be materialized.

A single pass can track inserted rows and updated values. It cannot track key updates, inserts under
two different match keys, or a rule that reads a changing table other than through a plain subquery.
Most configurations have none of these and need only one pass.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.config import Destination, Layer
from loadgate.functions import conditions, lineage
from loadgate.operators.checks import Check
from loadgate.operators.rules import RuleBook

# Maps each destination ID to the destinations whose imports it cannot follow in the same pass.
Barriers = Mapping[int, Sequence[int]]


def find_barriers(
    layer_destinations: Mapping[Layer, Sequence[Destination]],
    checks: Sequence[Check],
    rules: RuleBook,
) -> Barriers:
    """Find the dependencies between the layers' destinations that require separate passes.

    A rule can track inserts into a table only if that table's layer precedes the rule's own.
    """
    barriers = defaultdict(list)
    visited_tables = set()
    for layer, destinations in layer_destinations.items():
        visited_tables.add(layer.table)
        dependent_checks = [check for check in checks if layer.key in check.tables]
        untraceable = [
            check
            for check in dependent_checks
            if check.rule.table in visited_tables
            or rules.dated(check, [layer.key]) is None
        ]
        for upstream in destinations:
            downstream_ids = {
                dest.destination_id
                for dest in destinations
                if _affects_matches(upstream, dest, layer)
            }
            for check in dependent_checks:
                if (
                    upstream.adds_rows and check in untraceable
                ) or _reads_overwritten_columns(check, upstream, layer):
                    downstream_ids.update(check.destination_ids)
            for destination_id in downstream_ids:
                barriers[destination_id].append(upstream.destination_id)
    return barriers


def split_into_passes(
    files: DataFrame, may_write: str, barriers: Barriers
) -> Iterator[DataFrame]:
    """Yield the largest batches of consecutive files, by ``position``, that contain no barrier."""
    while True:
        first_writes = dict(
            files.filter(may_write).groupBy("destination_id").min("position").collect()
        )
        barrier_predicates = [
            f"destination_id = {downstream_id} AND position > {min(positions)}"
            for downstream_id, upstream_ids in barriers.items()
            if (
                positions := [
                    first_writes[dest_id]
                    for dest_id in upstream_ids
                    if dest_id in first_writes
                ]
            )
        ]
        boundary = (
            files.filter(" OR ".join(barrier_predicates) or "false")
            .agg(F.min("position"))
            .first()[0]
        )
        if boundary is None:
            yield files
            return
        yield files.filter(f"position < {boundary}")
        files = files.filter(f"position >= {boundary}")


def preserves_uniqueness(
    key: Sequence[str], destinations: Sequence[Destination], layer: Layer
) -> bool:
    """Return whether these destinations' imports can neither create nor resolve duplicate keys."""
    return all(
        set(key).isdisjoint(dest.overwritten_columns(layer))
        and (
            not dest.adds_rows
            or set(dest.match_key) <= set(key) & set(dest.target_fields)
        )
        for dest in destinations
    )


def _affects_matches(
    upstream: Destination, downstream: Destination, layer: Layer
) -> bool:
    """Return whether an ``upstream`` import can change which rows ``downstream`` matches."""
    key_columns = {*downstream.match_key, *downstream.duplicate_check_fields}
    if not key_columns.isdisjoint(upstream.overwritten_columns(layer)):
        return True
    omits_key_columns = not set(upstream.match_key) <= set(upstream.target_fields)
    inserts_with_different_key = (
        downstream.adds_rows and downstream.match_key != upstream.match_key
    )
    return upstream.adds_rows and (omits_key_columns or inserts_with_different_key)


def _reads_overwritten_columns(
    check: Check, destination: Destination, layer: Layer
) -> bool:
    """Return whether a rule may read a column the destination overwrites, including lineage."""
    overwritten = destination.overwritten_columns(layer)
    columns = [*overwritten, lineage.COLUMN] if overwritten else []
    return bool(conditions.find_referenced_columns(check.rule.spark_condition, columns))
