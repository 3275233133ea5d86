"""Detect changes across repeated writes to the same rows, and compute the rows' final state.

A *write* is an uploaded row with ``upload_id``, ``position``, ``destination_id`` and ``sent``. It
overwrites its destination's columns in each matching row if any of them differs. Either way, those
columns hold its values afterwards. A write therefore only needs to be compared with the previous
write to each column, which a window function finds without replaying the writes.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from loadgate.config import Destination
from loadgate.functions.conditions import SINCE_COLUMN
from loadgate.functions.sqltext import quoted
from loadgate.operators import ordering
from loadgate.operators.joins import join_aggregates, union_all
from loadgate.operators.keys import Key, exact_key, is_non_null_key
from loadgate.operators.merge import (
    change_log_row_expr,
    updated_row_expr,
    stored_value,
    join_stored_rows,
)
from loadgate.operators.ordering import GroupOrder, compute_over_ordered_groups
from loadgate.operators.staging import is_routed_to
from loadgate.operators.target import Target, sent
from loadgate.sources.workspace import Workspace

# A key value with more rows than this is a hot key; its rows are not joined to each of its writes.
CROWD_ROWS = 32


def count_changes_in_isolation(
    target: Target, destination: Destination, writes: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return ``upload_id`` and the rows ``updated`` by each write to ``destination`` in isolation.

    For upserts, which must not have duplicate keys, each unmatched write counts as ``inserted``.
    """
    key = destination.match_key
    columns = destination.overwritten_columns(target.layer)
    if destination.matches_one_row:
        is_equal = " AND ".join(
            target.same(name, stored_value(name), sent(name)) for name in columns
        )
        is_new = f"{stored_value(key[0])} IS NULL"
        joined = join_stored_rows(
            writes, stored, key, "left" if destination.adds_rows else "inner"
        )
        return joined.filter(f"{is_new} OR NOT ({is_equal})").selectExpr(
            "upload_id",
            f"if({is_new}, 1L, 0L) AS inserted",
            f"if({is_new}, 0L, 1L) AS updated",
        )

    # Avoid join fan-out: count rows with the write's key, minus those that already have its values.
    def build_projection(value) -> tuple[str, str]:
        fields = (
            f"{target.comparable(c, value(c))} AS c{i}" for i, c in enumerate(columns)
        )
        return (
            f"{exact_key([*map(value, key)])} AS id",
            f"struct({', '.join(fields)}) AS state",
        )

    state_counts = (
        stored.selectExpr(*build_projection(quoted))
        .dropna(subset="id")
        .groupBy("id", "state")
        .count()
    )
    totals = state_counts.groupBy("id").agg(expr("sum(count) AS total"))
    matched = join_aggregates(
        writes.selectExpr("upload_id", *build_projection(sent)), totals, ["id"], "inner"
    )
    compared = join_aggregates(matched, state_counts, ["id", "state"])
    return compared.selectExpr("upload_id", "total - coalesce(count, 0) AS updated")


class Overwrites:
    """Computes the effect of applying writes sequentially in ``position`` order."""

    def __init__(
        self,
        target: Target,
        destinations: Sequence[Destination],
        series: str,
        queue_length: int,
        work: Workspace,
    ):
        self._target = target
        self._destinations = destinations
        self._queue_length = queue_length
        self._work = work
        self._row_key = f"{stored_value(target.layer.primary_key)} AS row_key"
        destinations_by_column = defaultdict(list)
        for destination in destinations:
            for name in destination.overwritten_columns(target.layer):
                destinations_by_column[name].append(destination)

        self._writes_column = [
            is_routed_to(group) for group in destinations_by_column.values()
        ]
        self._priors, before, after = {}, {}, {}
        differs, differs_from_prior = [], []
        for i, (name, writes_column) in enumerate(
            zip(destinations_by_column, self._writes_column)
        ):
            prior, new = f"_prior_{i}", sent(name)
            # Wrap the value in an array to distinguish writing null from not writing.
            self._priors[prior] = f"if({writes_column}, array({new}), NULL)"
            before[name] = f"if({prior} IS NULL, {stored_value(name)}, {prior}[0])"
            after[name] = f"if({writes_column}, {new}, {before[name]})"
            differs.append(
                f"{writes_column} AND NOT {target.same(name, before[name], new)}"
            )
            repeats_prior = (
                f"{prior} IS NULL OR {target.same(name, f'{prior}[0]', new)}"
            )
            differs_from_prior.append(f"{writes_column} AND NOT ({repeats_prior})")
        self._differs = " OR ".join(differs)
        self._differs_from_prior = " OR ".join(differs_from_prior)
        self._row_after = updated_row_expr(target, after, series)
        self._old_and_new = [
            f"{change_log_row_expr(target, lambda name: values.get(name, stored_value(name)))} AS {alias}"
            for alias, values in (("old", before), ("new", after))
        ]

    def changes(
        self,
        writes: Mapping[Key, DataFrame],
        existing: DataFrame,
        log_changes: bool = False,
    ) -> DataFrame:
        """Return the ``upload_id`` and number of rows ``updated`` for writes that change data.

        The last change to each row carries its final state in ``row``. ``writes`` is keyed by
        match key, and ``existing`` rows have the position at which they were inserted. With
        ``log_changes``, every change to a row includes its ``old`` and ``new`` state.
        """
        results, regular_rows = [], existing
        non_unique_keys = {
            dest.match_key for dest in self._destinations if not dest.matches_one_row
        }
        for key in () if log_changes else non_unique_keys:
            hot_key_rows = self._crowds(key, writes, existing)
            if hot_key_rows is not None:
                results.append(self._crowd_changes(key, writes[key], hot_key_rows))
                regular_rows = regular_rows.join(
                    hot_key_rows, self._target.layer.primary_key, "anti"
                )
        log_exprs = self._old_and_new if log_changes else []

        def detect_changes(pairs: DataFrame, order: GroupOrder) -> DataFrame:
            return self._finish(
                order.look_back(pairs, latest=self._priors), order, *log_exprs
            )

        pairs = union_all(
            [join_stored_rows(df, regular_rows, key) for key, df in writes.items()]
        )
        pairs = pairs.filter(f"stored.{SINCE_COLUMN} < position").selectExpr(
            "*", self._row_key
        )
        max_writes = self._most_writes_to_a_row(writes)
        results.append(
            compute_over_ordered_groups(
                pairs, ["row_key"], ["position"], detect_changes, self._work, max_writes
            )
        )
        return self._work.save(union_all(results), "changes")

    def _most_writes_to_a_row(self, writes: Mapping[Key, DataFrame]) -> int:
        """Return an upper bound on writes per row, to avoid running the join just to detect skew.

        A row has one value per match key, and all writes with that value hash to the same bucket.
        """
        # Each upload writes to a given row at most once.
        if self._queue_length <= ordering.SLICE_ROWS:
            return self._queue_length
        buckets = []
        for i, (key, df) in enumerate(writes.items()):
            key_cols = [*map(sent, key)]
            bucket = (
                f"pmod(xxhash64({', '.join(key_cols)}), {self._queue_length}) AS bucket"
            )
            buckets.append(
                df.filter(is_non_null_key(key_cols)).selectExpr(f"{i} AS key", bucket)
            )
        max_counts = (
            union_all(buckets)
            .groupBy("key", "bucket")
            .count()
            .groupBy("key")
            .max("count")
        )
        return sum(count for _, count in max_counts.collect())

    def _finish(
        self, pairs: DataFrame, order: GroupOrder, *log_exprs: str
    ) -> DataFrame:
        changed = order.reversed().look_back(
            pairs.filter(self._differs), totals={"later": "1"}
        )
        final_row = f"if(later = 0, {self._row_after}, NULL) AS row"
        return changed.selectExpr("upload_id", "1L AS updated", final_row, *log_exprs)

    def _crowds(
        self, key: Key, writes: Mapping[Key, DataFrame], existing: DataFrame
    ) -> DataFrame | None:
        """Return the rows with a hot key that are not overwritten through any other match key."""
        key_cols = [*map(quoted, key)]
        keyed = existing.filter(is_non_null_key(key_cols)).selectExpr(
            "*", f"{exact_key(key_cols)} AS _id"
        )
        hot_keys = keyed.groupBy("_id").count().filter(f"count > {CROWD_ROWS}")
        if hot_keys.isEmpty():
            return None
        hot_key_rows = join_aggregates(keyed, hot_keys, ["_id"], "semi")
        for other_key in set(writes) - {key}:
            source_id = f"{exact_key([*map(sent, other_key)])} AS _id"
            other_writes = writes[other_key].selectExpr(source_id, "position").dropna()
            last_writes = other_writes.groupBy("_id").agg(
                F.max("position").alias("_last")
            )
            hot_key_rows = hot_key_rows.withColumn(
                "_id", expr(exact_key([*map(quoted, other_key)]))
            )
            hot_key_rows = join_aggregates(hot_key_rows, last_writes, ["_id"]).filter(
                f"coalesce(_last, 0) <= {SINCE_COLUMN}"
            )
            hot_key_rows = hot_key_rows.drop("_last")
        return self._work.save(hot_key_rows.drop("_id"), "crowds")

    def _crowd_changes(
        self, key: Key, writes: DataFrame, hot_key_rows: DataFrame
    ) -> DataFrame:
        """Compute changes for hot keys per key value instead of per row.

        A write *covers* the rows in which each of its columns has been written before. These rows
        all hold the same values, so it changes either none or all of them (a *bulk update*). A row
        only needs to be joined to the first write to each column after its insertion, and to each
        destination's last bulk update.
        """
        id_expr = f"{exact_key([*map(quoted, key)])} AS id"
        keyed_rows = hot_key_rows.selectExpr(
            id_expr, f"{SINCE_COLUMN} AS since", "struct(*) AS stored"
        )
        history = self._work.save(self._history(key, writes, keyed_rows), "history")
        inserts = history.filter("born > 0")
        writes = history.filter("born IS NULL")
        bulk_updates = writes.filter(f"covered > 0 AND ({self._differs_from_prior})")
        last_bulk_updates = bulk_updates.groupBy("id", "destination_id").agg(
            F.max("position").alias("position"), F.max("covered").alias("covered")
        )

        def explode_slots(conditions: Sequence[str]) -> str:
            slot_exprs = (
                f"if({condition}, array({i}, coalesce(_prior_at_{i}, 0)), NULL)"
                for i, condition in enumerate(conditions)
            )
            return f"explode(array_compact(array({', '.join(slot_exprs)}))) AS slot"

        insert_slots = inserts.selectExpr(
            "id", "position AS since", explode_slots(["true"] * len(self._priors))
        )
        write_slots = writes.selectExpr(
            "id", "position", explode_slots(self._writes_column)
        )
        first_writes = (
            insert_slots.join(write_slots, ["id", "slot"])
            .select("id", "since", "position")
            .distinct()
        )
        last_writes = inserts.selectExpr("id", "position AS since", "alive")
        last_writes = join_aggregates(
            last_writes, last_bulk_updates, ["id"], "inner"
        ).filter("alive < covered")
        writes_to_join = first_writes.union(
            last_writes.select(first_writes.columns)
        ).join(writes, ["id", "position"])
        visible_priors = {
            prior: expr(f"if(_prior_at_{i} > since, {prior}, NULL)")
            for i, prior in enumerate(self._priors)
        }
        pairs = join_aggregates(
            keyed_rows,
            writes_to_join.withColumns(visible_priors),
            ["id", "since"],
            "inner",
        )
        pairs = pairs.selectExpr("*", self._row_key)
        row_changes = self._finish(pairs, GroupOrder(["row_key"], ["position"]))
        earlier_bulk_updates = bulk_updates.join(
            last_bulk_updates, ["id", "position"], "anti"
        )
        return row_changes.union(
            earlier_bulk_updates.selectExpr("upload_id", "covered", "NULL")
        )

    def _history(self, key: Key, writes: DataFrame, keyed_rows: DataFrame) -> DataFrame:
        """Return each hot key's write and insert events, with the state preceding each event.

        That state is the existing row count (``alive``) and the last write to each column.
        ``born`` counts the rows an insert adds, and ``covered`` counts the rows a write covers,
        which are always the earliest inserted.
        """

        def add_running_state(events: DataFrame, order: GroupOrder) -> DataFrame:
            latest = dict(self._priors)
            coverage_bounds = ["alive"]
            for i, writes_column in enumerate(self._writes_column):
                latest[f"_prior_at_{i}"] = f"if({writes_column}, position, NULL)"
                latest[f"_prior_alive_{i}"] = f"if({writes_column}, alive, NULL)"
                coverage_bounds.append(
                    f"if({writes_column}, coalesce(_prior_alive_{i}, 0), NULL)"
                )
            counted = order.look_back(events, totals={"alive": "born"})
            covered = f"least({', '.join(coverage_bounds)}) AS covered"
            return order.look_back(counted, latest=latest).selectExpr("*", covered)

        inserts = keyed_rows.groupBy("id", expr("since AS position")).agg(
            expr("count(*) AS born")
        )
        keyed_writes = writes.selectExpr("*", f"{exact_key([*map(sent, key)])} AS id")
        keyed_writes = join_aggregates(
            keyed_writes, keyed_rows.select("id").distinct(), ["id"], "semi"
        )
        events = keyed_writes.unionByName(inserts, allowMissingColumns=True)
        events = events.selectExpr("*", "2 * position + nvl2(born, 1, 0) AS turn")
        max_events = 2 * self._queue_length + 1
        return compute_over_ordered_groups(
            events, ["id"], ["turn"], add_running_state, self._work, max_events
        )
