"""Import files into warehouse tables with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loadgate.config import Configuration, Layer
from loadgate.operators.reports import SKIPPED_RULES_TYPE
from loadgate.operators.rules import RuleBook
from loadgate.plans.check import screen_files
from loadgate.plans.queue import OUTCOMES_TABLE, ImportQueue
from loadgate.sources.tables import local_table
from loadgate.sources.warehouse import Snapshot, Transaction, Warehouse
from loadgate.sources.workspace import Workspace

_OUTCOME_SCHEMA = (
    "upload_id BIGINT, submitted_at TIMESTAMP_NTZ, user_login STRING, table_schema STRING, "
    "table_name STRING, destination_id BIGINT, missing_columns STRING, data_rows BIGINT, "
    f"failing_rows BIGINT, skipped_rules {SKIPPED_RULES_TYPE}, status STRING, inserted BIGINT, "
    "updated BIGINT, batch_name STRING, version INT"
)


def recorded_outcomes(tables: Snapshot) -> DataFrame:
    """Return each processed upload's outcome and the warehouse ``version`` that committed it."""
    return (
        tables[OUTCOMES_TABLE]
        if OUTCOMES_TABLE in tables
        else local_table(tables.spark, [], _OUTCOME_SCHEMA)
    )


@dataclass(frozen=True)
class Importer:
    """Imports each upload into a warehouse atomically and exactly once.

    An upload's outcome is committed together with its rows, and uploads with a recorded outcome are
    skipped. Runs are therefore idempotent: safe to retry after a crash or to execute concurrently.

    Order ``layers`` so that each table precedes the tables whose rules read it; they can then be
    processed in a single pass. With ``logs_changes``, every write is also committed to the change
    log table named by ``change_log_table_name``.
    """

    warehouse: Warehouse
    config: Configuration
    layers: Sequence[Layer]
    book: RuleBook
    logs_changes: bool = False

    def run(
        self,
        chunks: DataFrame,
        uploads: DataFrame,
        also: Callable[[Transaction], None] = lambda transaction: None,
    ) -> Snapshot:
        """Import the uploads in submission order.

        Writes made by the ``also`` callback are part of the same commit. If another writer commits
        first, the uploads are revalidated against the new snapshot without being restaged.
        """
        with Workspace(self.warehouse.spark) as workspace:
            write_uploads = self._writer(chunks, uploads, workspace)

            def apply_changes(transaction: Transaction) -> None:
                write_uploads(transaction)
                also(transaction)

            return self.warehouse.change(apply_changes)

    def write(
        self, transaction: Transaction, chunks: DataFrame, uploads: DataFrame
    ) -> None:
        """Import like ``run`` without committing. Readers see no changes until the commit."""
        with Workspace(transaction.spark) as workspace:
            self._writer(chunks, uploads, workspace)(transaction)

    def _writer(
        self, chunks: DataFrame, uploads: DataFrame, workspace: Workspace
    ) -> Callable[[Transaction], None]:
        """Return a function that imports the uploads with no recorded outcome in a transaction."""
        files, staged = uploads, None

        def write_uploads(transaction: Transaction) -> None:
            nonlocal files, staged
            pending = files
            if OUTCOMES_TABLE in transaction:
                pending = files.join(transaction[OUTCOMES_TABLE], "upload_id", "anti")
                if pending.isEmpty():
                    return
            if staged is None:
                files, staged = screen_files(chunks, pending, self.config, workspace)
                pending = files
            queue = ImportQueue(
                pending,
                staged,
                self.config,
                self.layers,
                self.book,
                transaction,
                workspace,
            )
            queue.import_in_order(self.logs_changes)

        return write_uploads
