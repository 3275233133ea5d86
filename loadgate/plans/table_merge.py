"""Merge a batch of validated uploads into one table, with the same result as sequential merges.

There is no per-upload loop. As long as no key changes, upload order matters in only three ways,
each computed with a join, an aggregation or a window over the whole queue:

1. An insert is rejected if one of its keys exists in the target or an earlier imported upload.
2. A row is visible from the position of the first imported upload that contains its key.
3. A write counts as an update if it differs from the previous write or, if none, the existing row.

Each upload has a 1-based ``position`` in the queue. Stored rows are visible from position 0.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadgate.config import Destination
from loadgate.functions import formats, lineage
from loadgate.functions.conditions import SINCE_COLUMN
from loadgate.functions.sqltext import quoted
from loadgate.operators import keys
from loadgate.operators.graphs import find_claim_losers
from loadgate.operators.joins import join_on, join_aggregates, union_all
from loadgate.operators.keys import Key, exact_key, is_non_null_key, normalized_key
from loadgate.operators.keysets import apply_bloom_filter
from loadgate.operators.merge import (
    Changes,
    inserted_row_expr,
    change_log_row_expr,
    with_surrogate_keys,
)
from loadgate.operators.overwrites import Overwrites, count_changes_in_isolation
from loadgate.operators.routing import SOURCE_ORDER
from loadgate.operators.staging import Staged, cell_column, is_routed_to
from loadgate.operators.target import Target, sent
from loadgate.session import run_in_parallel
from loadgate.sources.tables import estimated_bytes, local_table
from loadgate.sources.workspace import Workspace

# Reasons a merge can reject an upload, highest priority first.
PROBLEMS = ("bad_target", "duplicates", "missing_ids", "merge_failed")
REFUSED_ROW_SCHEMA = "upload_id BIGINT, row_no BIGINT, row_id STRING, problem STRING"

# At or above this ratio of target rows to batch rows, the target is pre-filtered on the batch's keys
# in one scan, to avoid shuffling rows that no upload references.
NARROWING_RATIO = 0.25
# A target whose files are smaller than this is joined directly, without a count or pre-filter.
NARROWING_BYTES = 8 * 1024 * 1024

_ROW_ID_COLUMNS = ("upload_id", "row_no", "row_id")


@dataclass(frozen=True)
class MergeResult:
    """The result of merging a batch of uploads.

    ``outcomes`` has a ``problem`` and the ``inserted`` and ``updated`` counts for each upload
    that was rejected or changed rows. ``refused_rows`` lists the duplicate or missing ids.
    If the merge can insert, ``grown`` holds the stored and inserted rows, each with the queue
    position from which it is visible.
    """

    outcomes: DataFrame
    refused_rows: DataFrame
    changes: Changes
    grown: DataFrame | None = None


class TableMerge:
    """The merge of staged rows that also have ``position``, ``submitted_at`` and ``user_login``.

    Their destinations must suit the target. Call one of the two public methods, once.
    """

    def __init__(self, target: Target, staged: Staged, workspace: Workspace):
        self._target = target
        self._destinations = staged.destinations
        self._work = workspace
        passthrough_columns = [
            *SOURCE_ORDER,
            "position",
            "user_login",
            "destination_id",
            "row_id",
        ]
        typed = target.cast(staged, *passthrough_columns, *self._raw_keys().values())
        self._rows = workspace.save_by(
            typed, "typed", "destination_id", len(self._destinations)
        )
        self._cancelled, stored = run_in_parallel(
            workspace.spark, self._failing_uploads, self._narrowed_target
        )
        self._stored = _with_initial_since(stored)
        self._refused = [local_table(workspace.spark, [], REFUSED_ROW_SCHEMA)]

    def each_alone(self) -> MergeResult:
        """Evaluate each upload against the stored rows only. Changes are counted but not built."""
        for key, group in self._by_key("insert").items():
            self._refuse(
                self._claims(key, group, []).filter("held < position"), "duplicates"
            )
        self._refuse_unknown_ids(self._stored)
        counts, updaters = [], self._overwriters()
        # Destinations that also update get their insert counts from the change detection join.
        insert_only = [
            dest
            for dest in self._destinations
            if dest.adds_rows and dest not in updaters
        ]
        for key, group in _group_by_key(insert_only).items():
            key_exprs = [*map(sent, key)]
            dedup_key = (
                exact_key(key_exprs),
                f"if({is_non_null_key(key_exprs)}, NULL, row_no)",
            )
            new_keys = (
                self._unknown_rows(key, group)
                .selectExpr("upload_id", *dedup_key)
                .distinct()
            )
            counts.append(new_keys.selectExpr("upload_id", "1L AS inserted"))
        update_groups = defaultdict(list)
        for dest in updaters:
            columns = frozenset(dest.overwritten_columns(self._target.layer))
            update_groups[
                dest.import_type, dest.match_key, dest.matches_one_row, columns
            ].append(dest)
        for group in update_groups.values():
            writes = self._surviving(group)
            counts.append(
                count_changes_in_isolation(self._target, group[0], writes, self._stored)
            )
        return MergeResult(self._tally(counts), union_all(self._refused), Changes())

    def in_order(
        self, series: str, queue_length: int, logs_changes: bool = False
    ) -> MergeResult:
        """Merge the uploads so that each sees earlier changes. All must belong to the same pass."""
        existing, counts, log = self._stored, [], []
        inserted = updated = grown = None
        # Within a pass, all uploads that insert rows use the same merge key.
        for key, group in self._by_key("insert", "upsert").items():
            self._refuse_duplicates_in_order(key)
            new_rows = self._births(key, group, series)
            counts.append(new_rows.selectExpr("upload_id", "1L AS inserted"))
            inserted = new_rows.select("row.*")
            versioned = new_rows.selectExpr("row.*", f"position AS {SINCE_COLUMN}")
            existing = existing.union(self._matchable(versioned))
            grown = _with_initial_since(self._target.rows).union(versioned)
            self._cancel_spoiled_updates(grown, key)
            if logs_changes:
                new_expr = change_log_row_expr(
                    self._target, lambda name: f"row.{quoted(name)}"
                )
                log.append(
                    _to_change_log(
                        new_rows,
                        lineage.INSERTED,
                        f"if(false, {new_expr}, NULL)",
                        new_expr,
                    )
                )
        self._refuse_unknown_ids(existing)
        if updaters := self._overwriters():
            writes = {
                key: self._surviving(group)
                for key, group in _group_by_key(updaters).items()
            }
            overwrites = Overwrites(
                self._target, updaters, series, queue_length, self._work
            )
            changes = overwrites.changes(writes, existing, logs_changes)
            if logs_changes:
                log.append(_to_change_log(changes, lineage.UPDATED, "old", "new"))
            counts.append(changes.select("upload_id", "updated"))
            updated = changes.filter("row IS NOT NULL").select("row.*")
        change_set = Changes(inserted, updated, union_all(log) if log else None)
        return MergeResult(
            self._tally(counts), union_all(self._refused), change_set, grown
        )

    @cached_property
    def _size(self) -> int:
        return self._rows.count()

    def _by_key(self, *modes: str) -> dict[Key, list[Destination]]:
        return _group_by_key(
            [dest for dest in self._destinations if dest.import_type in modes]
        )

    def _overwriters(self) -> list[Destination]:
        return [
            dest
            for dest in self._destinations
            if dest.overwritten_columns(self._target.layer)
        ]

    def _surviving(self, group: Sequence[Destination]) -> DataFrame:
        return self._rows.filter(is_routed_to(group)).join(
            self._cancelled, "upload_id", "anti"
        )

    def _cancel(self, rows: DataFrame, reason: str) -> None:
        uploads = rows.selectExpr("upload_id", f"'{reason}'").distinct()
        self._cancelled = self._cancelled.union(uploads)

    def _refuse(self, rows: DataFrame, reason: str) -> None:
        rejected_rows = self._work.save(
            rows.selectExpr(*_ROW_ID_COLUMNS, f"'{reason}' AS problem"), reason
        )
        self._refused.append(rejected_rows)
        self._cancel(rejected_rows, reason)

    def _is_text(self, column: str) -> bool:
        return self._target.format_of(column) is formats.TEXT

    def _raw_keys(self) -> dict[str, str]:
        """Return the raw columns of non-text insert keys, to tell failed casts from empty values."""
        return {
            name: cell_column(name)
            for key, group in self._by_key("insert").items()
            for name in key
            if not self._is_text(name)
            and any(name in dest.kept_columns for dest in group)
        }

    def _key_text(self, name: str) -> str:
        """Return the string expression for a source key column, as used in the duplicate check."""
        return f"coalesce(string({sent(name)}), {self._raw_keys().get(name, 'NULL')})"

    def _matchable(self, rows: DataFrame) -> DataFrame:
        """Drop the lineage column unless it is in a merge key. Writes replace it and logs omit it."""
        is_key = any(lineage.COLUMN in dest.match_key for dest in self._destinations)
        return rows if is_key else rows.drop(lineage.COLUMN)

    def _narrowed_target(self) -> DataFrame:
        """Return the target rows, Bloom-filtered on the batch's keys if the table is large."""
        stored = self._matchable(self._target.rows)
        target_bytes = estimated_bytes(self._target.rows)
        if target_bytes < NARROWING_BYTES:
            return stored
        # Count the target only if the file sizes don't already meet the ratio.
        is_small = target_bytes < NARROWING_RATIO * estimated_bytes(self._rows)
        if is_small and self._size * NARROWING_RATIO > stored.count():
            return stored

        def hash_key(key: Key, column_expr: Callable[[str], str]) -> str:
            # Keys that are equal after normalization must hash the same, as must 0.0 and -0.0.
            string_exprs = (
                f"coalesce(string({column_expr(name)}), '')" for name in key
            )
            key_exprs = (f"if({expr} = '-0.0', '0.0', {expr})" for expr in string_exprs)
            return f"xxhash64({', '.join(key_exprs)})"

        groups = _group_by_key(self._destinations)
        when_clauses = (
            f"WHEN {is_routed_to(groups[key])} THEN {hash_key(key, self._key_text)}"
            for key in groups
        )
        source_hashes = self._rows.selectExpr(
            f"CASE {' '.join(when_clauses)} END AS hash"
        )
        hash_exprs = [hash_key(key, quoted) for key in groups]
        candidates = apply_bloom_filter(
            stored, hash_exprs, source_hashes, self._size, self._work
        )
        return self._work.save(candidates, "narrowed")

    def _failing_uploads(self) -> DataFrame:
        """Return uploads with a value that is invalid for its column, and upserts with duplicate keys."""
        failing = [self._rows.filter("NOT fit").select("upload_id")]
        for key, group in self._by_key("upsert").items():
            # Ids are already known to be unique, as is any key that includes the id as a text column.
            text_columns = list(filter(self._is_text, key))
            needs_check = is_routed_to(
                dest for dest in group if dest.unique_id_field not in text_columns
            )
            key_exprs = [*map(sent, key)]
            keyed = self._rows.filter(f"{needs_check} AND {is_non_null_key(key_exprs)}")
            key_counts = keyed.groupBy(
                "upload_id", F.expr(exact_key(key_exprs))
            ).count()
            failing.append(key_counts.filter("count > 1").select("upload_id"))
        uploads = (
            union_all(failing).distinct().selectExpr("*", "'merge_failed' AS problem")
        )
        return self._work.save(uploads, "failing")

    def _claims(
        self, key: Key, inserts: list[Destination], upserts: list[Destination]
    ) -> DataFrame:
        """Return insert rows with their normalized key as ``claim``.

        ``held`` is the earliest position at which that key appears in the target or an upsert.
        """
        key_expr = f"{normalized_key([*map(self._key_text, key)])} AS claim"
        existing_keys = self._stored.selectExpr(
            f"{normalized_key([*map(quoted, key)])} AS claim", SINCE_COLUMN
        )
        existing_keys = existing_keys.union(
            self._surviving(upserts).selectExpr(key_expr, "position")
        )
        insert_keys = self._rows.filter(is_routed_to(inserts)).selectExpr(
            *_ROW_ID_COLUMNS, "position", key_expr
        )
        return _with_earliest(insert_keys, existing_keys, "claim", SINCE_COLUMN, "held")

    def _refuse_duplicates_in_order(self, key: Key) -> None:
        """Reject inserts with a key that already exists as of their queue position."""
        inserts = self._by_key("insert").get(key)
        upserts = self._by_key("upsert").get(key, [])
        if not inserts:
            return
        insert_keys = self._work.save(self._claims(key, inserts, upserts), "claims")
        rejected_uploads = (
            insert_keys.filter("held < position").select("upload_id").distinct()
        )
        rejected_uploads = rejected_uploads.union(self._cancelled.select("upload_id"))
        candidates = insert_keys.join(rejected_uploads, "upload_id", "anti")
        rejected_positions = find_claim_losers(candidates, self._size, self._work)
        accepted_keys = candidates.join(rejected_positions, "position", "anti")
        resolved_keys = _with_earliest(
            insert_keys, accepted_keys, "claim", "position", "won"
        )
        self._refuse(resolved_keys.filter("least(held, won) < position"), "duplicates")

    def _unknown_rows(self, key: Key, group: Sequence[Destination]) -> DataFrame:
        rows = self._surviving(group)
        stored_key = [*map(quoted, key)]
        return keys.anti_join_stored(
            rows, [*map(sent, key)], self._stored, stored_key, is_unique=True
        )

    def _births(self, key: Key, group: Sequence[Destination], series: str) -> DataFrame:
        """Build the full ``row`` to insert for each new key's first record and each null-key record."""
        layer = self._target.layer
        values = {}
        for name in {name for dest in group for name in dest.written_columns(layer)}:
            writes_column = is_routed_to(
                dest for dest in group if name in dest.written_columns(layer)
            )
            values[name] = (
                f"if({writes_column}, {sent(name)}, {layer.defaults.get(name, 'NULL')})"
            )
        columns = *SOURCE_ORDER, "position", "user_login", "destination_id", "sent"
        unmatched = self._unknown_rows(key, group).select(*columns)
        deduplicated = keys.deduplicate_by_key(
            unmatched, [*map(sent, key)], SOURCE_ORDER
        ).select(*columns)
        return with_surrogate_keys(deduplicated, self._target, self._work).selectExpr(
            "upload_id",
            "position",
            f"{inserted_row_expr(self._target, values, series)} AS row",
        )

    def _cancel_spoiled_updates(self, grown: DataFrame, insert_key: Key) -> None:
        """Reject updates queued after inserted rows have made their business key non-unique."""
        for dest in self._destinations:
            if dest.adds_rows or set(insert_key) <= set(dest.duplicate_check_fields):
                continue
            key_exprs = [*map(quoted, dest.duplicate_check_fields)]
            keyed = grown.filter(is_non_null_key(key_exprs)).selectExpr(
                f"{exact_key(key_exprs)} AS key", SINCE_COLUMN
            )
            key_counts = keyed.groupBy("key", SINCE_COLUMN).count()
            first_seen = key_counts.groupBy("key").agg(
                F.min(SINCE_COLUMN).alias("eldest")
            )
            duplicates = join_aggregates(key_counts, first_seen, ["key"]).filter(
                f"count > 1 OR {SINCE_COLUMN} > eldest"
            )
            first_duplicate_position = duplicates.agg(F.min(SINCE_COLUMN)).first()[0]
            if first_duplicate_position is not None:
                later_updates = self._rows.filter(
                    f"{is_routed_to([dest])} AND position > {first_duplicate_position}"
                )
                self._cancel(later_updates, "bad_target")

    def _refuse_unknown_ids(self, existing: DataFrame) -> None:
        """Reject updates with an id that doesn't exist as of their queue position."""
        for (name,), group in self._by_key("update").items():
            target_ids = existing.selectExpr(
                f"{quoted(name)} AS id", SINCE_COLUMN
            ).filter("id IS NOT NULL")
            source_ids = self._rows.filter(
                f"{is_routed_to(group)} AND row_id IS NOT NULL"
            )
            source_ids = source_ids.selectExpr(
                *_ROW_ID_COLUMNS, "position", f"{sent(name)} AS id"
            )
            joined = _with_earliest(source_ids, target_ids, "id", SINCE_COLUMN, "held")
            self._refuse(
                joined.filter("held IS NULL OR held > position"), "missing_ids"
            )

    def _tally(self, counts: Sequence[DataFrame]) -> DataFrame:
        events = self._cancelled.selectExpr("*", "0L AS inserted", "0L AS updated")
        for rows in counts:
            events = events.unionByName(rows, allowMissingColumns=True)
        priority_cases = " ".join(
            f"WHEN bool_or(problem = '{name}') THEN '{name}'" for name in PROBLEMS
        )
        return events.groupBy("upload_id").agg(
            F.expr(f"CASE {priority_cases} END AS problem"),
            F.expr("sum(inserted) AS inserted"),
            F.expr("sum(updated) AS updated"),
        )


def _group_by_key(destinations: Sequence[Destination]) -> dict[Key, list[Destination]]:
    groups = defaultdict(list)
    for destination in destinations:
        groups[destination.match_key].append(destination)
    return dict(groups)


def _with_earliest(
    rows: DataFrame, lookup: DataFrame, key: str, position_column: str, name: str
) -> DataFrame:
    """Add column ``name``: the minimum ``position_column`` in ``lookup`` for each key, or null."""
    earliest = lookup.groupBy(col(key).alias("_holder")).agg(
        F.min(position_column).alias(name)
    )
    return join_on(rows, [key], earliest, ["_holder"], "left").drop("_holder")


def _to_change_log(
    writes: DataFrame, action: str, old_expr: str, new_expr: str
) -> DataFrame:
    columns = f"{action!r} AS import_action", f"{old_expr} AS old", f"{new_expr} AS new"
    return writes.selectExpr("upload_id", *columns)


def _with_initial_since(stored: DataFrame) -> DataFrame:
    return stored.selectExpr("*", f"0L AS {SINCE_COLUMN}")
