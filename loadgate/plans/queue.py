"""Validate a queue of uploaded files and optionally merge them into their target tables.

An upload that passes the dry-run checks gets the first of these statuses that applies: checked
(no import requested), no_login, bad_target, duplicates, missing_ids, merge_failed. Otherwise it
is imported.

The number of Spark jobs doesn't depend on the number of uploads: the whole queue is processed in
one pass, with its tables in parallel, unless ``passes`` finds that it must be split.
"""

from collections import ChainMap, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadgate.config import Configuration, Destination, Layer, Table, table_key
from loadgate.functions import lineage
from loadgate.functions.sqltext import quoted
from loadgate.operators.checks import Check
from loadgate.operators.joins import union_all
from loadgate.operators.keys import repeated_keys
from loadgate.operators.merge import Changes, write_changes
from loadgate.operators.ordering import number_rows
from loadgate.operators.reports import SKIPPED_RULES_TYPE, invalid_rules
from loadgate.operators.routing import UPLOAD_ORDER
from loadgate.operators.rules import Findings, RuleBook
from loadgate.operators.staging import Staged, is_routed_to
from loadgate.operators.target import Target
from loadgate.plans import passes
from loadgate.plans.check import apply_findings
from loadgate.plans.table_merge import REFUSED_ROW_SCHEMA, TableMerge
from loadgate.session import Result, parallel_map, run_in_parallel
from loadgate.sources.tables import local_table
from loadgate.sources.warehouse import Snapshot, Transaction
from loadgate.sources.workspace import Workspace

# Warehouse audit tables that record the outcome of each upload.
OUTCOMES_TABLE = "import_outcomes"
RULE_FAILURES_TABLE = "import_rule_failures"
REFUSED_ROWS_TABLE = "import_refused_rows"

_REQUEST_COLUMNS = (
    "upload_id",
    "submitted_at",
    "user_login",
    "table_schema",
    "table_name",
)
_FINDING_COLUMNS = (
    "destination_id",
    "missing_columns",
    "data_rows",
    "failing_rows",
    "skipped_rules",
)
_UPLOAD_COLUMNS = (*_REQUEST_COLUMNS, *_FINDING_COLUMNS)
_NOT_ALLOWED = (
    "CASE WHEN check_or_import IS DISTINCT FROM 'import' THEN 'checked' "
    "WHEN coalesce(user_login, '') = '' THEN 'no_login' END"
)


def change_log_table_name(layer: Layer) -> str:
    """Return a layer's change log name. Columns: ``upload_id``, ``import_action``, ``old``, ``new``."""
    return f"import_changes.{layer.key}"


@dataclass(frozen=True)
class Settled:
    """Processing results for a set of uploads, valid for the lifetime of the workspace.

    ``outcomes`` has one row per upload, with its ``status`` and row counts. For rejected uploads,
    ``failures`` holds the rule failures and ``refused_rows`` the duplicate or missing ids.
    """

    outcomes: DataFrame
    failures: DataFrame
    refused_rows: DataFrame

    @staticmethod
    def union(results: Sequence["Settled"]) -> "Settled":
        return Settled(
            union_all([result.outcomes for result in results]),
            union_all([result.failures for result in results]),
            union_all([result.refused_rows for result in results]),
        )


@dataclass(frozen=True)
class _TablePass:
    """One table's result for a pass: upload outcomes, pending changes and their destinations."""

    settled: Settled
    writers: Sequence[Destination] = ()
    changes: Changes = field(default_factory=Changes)
    grown: DataFrame | None = None


class ImportQueue:
    """Processes the output of ``screen_files``. Single use: call one public method, once."""

    def __init__(
        self,
        files: DataFrame,
        staged: Staged,
        config: Configuration,
        layers: Sequence[Layer],
        rule_book: RuleBook,
        tables: Mapping[str, DataFrame],
        workspace: Workspace,
    ):
        self._spark = workspace.spark
        self._work = workspace
        self._tables = tables
        self._layers = {layer.table: layer for layer in layers if layer.key in tables}
        self._book = rule_book.with_targets(tables)
        self._files, self._staged = files, staged
        self._checks = self._book.checks(config, self._staged.destinations)
        self._invalid = invalid_rules(config, self._checks)
        self._logs_changes = False
        self._series: str | None = None
        self._length = 0
        self._fixed_findings: Findings | None = None
        self._moving_checks: list[Check] = []
        self._notes: dict[str, dict] = defaultdict(dict)

    def judge_alone(self) -> Settled:
        """Evaluate each upload in isolation, without modifying any table."""
        files = self._files.selectExpr("*", "1L AS position")
        files = self._start(lambda: self._work.save(files, "screened"))
        results = self._one_pass(files.filter("status IS NULL"), self._staged)
        return Settled.union(
            [self._unsound(files), *(result.settled for result in results.values())]
        )

    def import_in_order(self, logs_changes: bool = False) -> None:
        """Import the uploads as if run sequentially. ``tables`` must be a ``Transaction``.

        Upload outcomes and, if requested, the change log are written in the same transaction.
        """
        transaction: Transaction = self._tables
        self._series, self._logs_changes = transaction.series, logs_changes
        by_table = _group_by_table(self._staged.destinations)
        writers = {
            layer: list(filter(self._target(table).suits, by_table[table]))
            for table, layer in self._layers.items()
            if table in by_table
        }
        mutable_tables = {layer.key for layer in writers}
        self._moving_checks = [
            check for check in self._checks if mutable_tables.intersection(check.tables)
        ]
        assign_positions = partial(
            number_rows, self._files, UPLOAD_ORDER, "position", self._work
        )
        files, self._length = self._start(assign_positions)

        valid_files = files.filter("status IS NULL")
        pending_results = [self._unsound(files)]
        barriers = passes.find_barriers(writers, self._moving_checks, self._book)
        if not barriers:
            self._write(self._one_pass(valid_files, self._staged), pending_results)
            return
        may_write = f"{_NOT_ALLOWED} IS NULL"
        for pass_files in passes.split_into_passes(valid_files, may_write, barriers):
            has_writes = dict(
                pass_files.groupBy("destination_id")
                .agg(expr(f"max({may_write})"))
                .collect()
            )
            destinations = [
                dest
                for dest in self._staged.destinations
                if dest.destination_id in has_writes
            ]
            idle = [
                dest for dest in destinations if not has_writes[dest.destination_id]
            ]
            rows = self._staged.rows.join(
                pass_files.select("upload_id"), "upload_id", "semi"
            )
            self._write(
                self._one_pass(pass_files, Staged(rows, destinations), idle),
                pending_results,
            )
            pending_results = []

    def _start(self, assign_positions: Callable[[], Result]) -> Result:
        """Assign queue positions while running the order-independent checks in parallel."""
        static_checks = [
            check for check in self._checks if check not in self._moving_checks
        ]
        groups = _group_by_table(self._staged.destinations).values()
        positioned, self._fixed_findings, *_ = run_in_parallel(
            self._spark,
            assign_positions,
            partial(self._book.evaluate, self._staged.rows, static_checks, self._work),
            *(partial(self._usable, group) for group in groups),
        )
        return positioned

    def _one_pass(
        self, files: DataFrame, staged: Staged, idle: Sequence[Destination] = ()
    ) -> dict[Table, _TablePass]:
        """Process valid files. A table waits only for the upstream layers that its rules read."""
        pending = _group_by_table(staged.destinations)
        results = {}
        while pending:
            ready = [table for table in pending if not self._waits(table, pending)]
            grown = {
                table_key(*table): result.grown for table, result in results.items()
            }
            grown = {key: rows for key, rows in grown.items() if rows is not None}
            process_table = partial(self._one_table, files, idle=idle, grown=grown)
            table_batches = [staged.only(pending.pop(table)) for table in ready]
            results.update(
                zip(
                    ready,
                    parallel_map(self._spark, process_table, table_batches),
                    strict=True,
                )
            )
        return results

    def _waits(self, table: Table, pending: Mapping[Table, object]) -> bool:
        order = [*self._layers, table]
        upstream = {
            table_key(*other)
            for other in order[: order.index(table)]
            if other in pending
        }
        table_checks = (
            check for check in self._moving_checks if check.rule.table == table
        )
        return any(upstream.intersection(check.tables) for check in table_checks)

    def _one_table(
        self,
        files: DataFrame,
        staged: Staged,
        idle: Sequence[Destination],
        grown: Mapping[str, DataFrame],
    ) -> _TablePass:
        files = files.filter(is_routed_to(staged.destinations))
        writable = self._usable(
            [dest for dest in staged.destinations if dest not in idle]
        )
        dynamic_findings = self._moving_findings(files, staged, grown)
        findings = Findings.merge([self._fixed_findings, *dynamic_findings])
        status_expr = f"coalesce({_NOT_ALLOWED}, if({is_routed_to(writable)}, NULL, 'bad_target'))"
        checked = apply_findings(
            files, findings, self._invalid, self._work, otherwise=status_expr
        )
        if not writable:
            return _TablePass(self._unmerged(checked.files, checked.failures))

        valid_files = checked.files.filter("status IS NULL")
        upload_metadata = valid_files.select(*UPLOAD_ORDER, "position", "user_login")
        source = Staged(
            staged.only(writable).rows.join(upload_metadata, "upload_id"), writable
        )
        merge = TableMerge(self._target(writable[0].table), source, self._work)
        if self._series:
            merged = merge.in_order(self._series, self._length, self._logs_changes)
        else:
            merged = merge.each_alone()
        outcomes = checked.files.join(merged.outcomes, "upload_id", "left").selectExpr(
            *_UPLOAD_COLUMNS,
            "coalesce(status, problem, 'imported') AS status",
            "coalesce(inserted, 0) AS inserted",
            "coalesce(updated, 0) AS updated",
        )
        result = Settled(outcomes, checked.failures, merged.refused_rows)
        return _TablePass(result, writable, merged.changes, merged.grown)

    def _moving_findings(
        self, files: DataFrame, staged: Staged, grown: Mapping[str, DataFrame]
    ) -> list[Findings]:
        """Evaluate the rules that read a changing table, as of each upload's queue position."""

        def evaluate(check: Check) -> Findings:
            # Inserts that a check cannot filter by position were already deferred to a later pass.
            versioned_tables = {
                name: rows
                for name, rows in grown.items()
                if self._book.dated(check, [name])
            }
            check = self._book.dated(check, versioned_tables)
            rows = staged.rows
            if check.growing:
                rows = rows.join(files.select("upload_id", "position"), "upload_id")
            rule_book = self._book.with_targets(
                ChainMap(versioned_tables, self._tables)
            )
            return rule_book.evaluate(rows, [check], self._work)

        table_checks = [
            check for check in self._moving_checks if check.is_for(staged.destinations)
        ]
        return parallel_map(self._spark, evaluate, table_checks)

    def _usable(self, destinations: Sequence[Destination]) -> list[Destination]:
        """Return the destinations compatible with the target whose business key is unique in it."""
        if not destinations or destinations[0].table not in self._layers:
            return []
        target = self._target(destinations[0].table)
        compatible = list(filter(target.suits, destinations))
        properties = self._notes_on(target.layer)

        def check_uniqueness(key: tuple[str, ...]) -> None:
            if _uniqueness_property_name(key) not in properties:
                duplicates = repeated_keys(
                    target.rows, [*map(quoted, key)], target.primary_key
                )
                properties[_uniqueness_property_name(key)] = duplicates.isEmpty()

        keys = {dest.duplicate_check_fields for dest in compatible}
        parallel_map(self._spark, check_uniqueness, keys)
        return [
            dest
            for dest in compatible
            if properties[_uniqueness_property_name(dest.duplicate_check_fields)]
        ]

    def _write(
        self, results: Mapping[Table, _TablePass], pending_results: list[Settled]
    ) -> None:
        transaction: Transaction = self._tables
        combined = Settled.union(
            [*pending_results, *(result.settled for result in results.values())]
        )
        outcomes = combined.outcomes.selectExpr(
            "*",
            f"{lineage.batch_name('upload_id', transaction.series)} AS batch_name",
            f"{transaction.version + 1} AS version",
        )
        run_in_parallel(
            self._spark,
            *(
                partial(self._write_table, result)
                for result in results.values()
                if result.writers
            ),
            partial(transaction.append, OUTCOMES_TABLE, outcomes),
            partial(transaction.append, RULE_FAILURES_TABLE, combined.failures),
            partial(transaction.append, REFUSED_ROWS_TABLE, combined.refused_rows),
        )

    def _write_table(self, result: _TablePass) -> None:
        """Write a table, keeping still-valid uniqueness properties to save later runs a shuffle."""
        layer = self._layers[result.writers[0].table]
        old_properties = self._notes_on(layer)
        write_changes(self._tables, layer, result.changes)
        if result.changes.log is not None:
            self._tables.append(change_log_table_name(layer), result.changes.log)
        for key in {dest.duplicate_check_fields for dest in self._staged.destinations}:
            if _uniqueness_property_name(
                key
            ) in old_properties and passes.preserves_uniqueness(
                key, result.writers, layer
            ):
                self._notes_on(layer)[_uniqueness_property_name(key)] = old_properties[
                    _uniqueness_property_name(key)
                ]

    def _notes_on(self, layer: Layer) -> dict:
        is_snapshot = isinstance(self._tables, Snapshot)
        return self._tables.notes(layer.key) if is_snapshot else self._notes[layer.key]

    def _target(self, table: Table) -> Target:
        layer = self._layers[table]
        return Target(layer, self._tables[layer.key])

    def _unsound(self, files: DataFrame) -> Settled:
        rejected_files = files.filter("status IS NOT NULL").selectExpr(
            "*",
            "bigint(NULL) AS failing_rows",
            f"CAST(NULL AS {SKIPPED_RULES_TYPE}) AS skipped_rules",
        )
        return self._unmerged(rejected_files, self._fixed_findings.failures.limit(0))

    def _unmerged(self, files: DataFrame, failures: DataFrame) -> Settled:
        outcomes = files.selectExpr(
            *_UPLOAD_COLUMNS, "status", "0L AS inserted", "0L AS updated"
        )
        return Settled(
            outcomes, failures, local_table(self._spark, [], REFUSED_ROW_SCHEMA)
        )


def _group_by_table(
    destinations: Sequence[Destination],
) -> dict[Table, list[Destination]]:
    groups = defaultdict(list)
    for destination in destinations:
        groups[destination.table].append(destination)
    return dict(groups)


def _uniqueness_property_name(key: Sequence[str]) -> str:
    """Return the name of the table property that records whether a key is unique."""
    return f"unique {', '.join(map(quoted, key))}"
