"""A persisted streaming aggregate, updated exactly once per micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from loadgate.operators.joins import join_aggregates
from loadgate.sources.tables import local_table
from loadgate.sources.warehouse import Transaction, Warehouse
from loadgate.sources.workspace import Workspace


class IncrementalTable:
    """A warehouse table that has one row per ``key`` after every micro-batch.

    The ``fold`` aggregate expressions combine a batch's rows with the existing rows. Only files
    that contain one of the batch's keys are rewritten. The batch ID is committed in the same
    transaction, which makes replaying a batch idempotent.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        key: Sequence[str],
        fold: Sequence[str],
    ):
        self._warehouse = warehouse
        self._name = name
        self._schema = schema
        self._key = key
        self._fold = fold

    def read(self) -> DataFrame:
        """Return the table as of the last committed micro-batch."""
        snapshot = self._warehouse.snapshot()
        if self._name not in snapshot:
            return local_table(self._warehouse.spark, [], self._schema)
        return snapshot[self._name]

    def fold(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*self._key).agg(*map(expr, self._fold))

    def merge(self, transaction: Transaction, updates_df: DataFrame) -> None:
        """Merge updates into the table. They are read twice, so they should be cheap to compute."""
        if self._name not in transaction:
            transaction.replace(self._name, self.fold(updates_df))
            return
        transaction.rewrite(
            self._name,
            lambda target_df: join_aggregates(
                target_df, updates_df.select(*self._key), self._key, "semi"
            ),
            lambda target_df: self.fold(target_df.unionByName(updates_df)),
        )

    def once(self, batch_id: int, apply_changes: Callable[[Transaction], None]) -> None:
        """Commit a micro-batch's changes, unless that batch has already been committed."""

        def apply_if_new(transaction: Transaction) -> None:
            if batch_id > transaction.marks.get(self._name, -1):
                apply_changes(transaction)
                transaction.marks[self._name] = batch_id

        self._warehouse.change(apply_if_new)

    def add(self, partials_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. It is materialized even on replay, so that its state is saved."""
        with Workspace(self._warehouse.spark) as workspace:
            updates_df = workspace.save(partials_df, "step")
            self.once(batch_id, lambda transaction: self.merge(transaction, updates_df))

    def writer(
        self,
        stream_df: DataFrame,
        on_batch: Callable[[DataFrame, int], None] | None = None,
    ) -> DataStreamWriter:
        """Build a writer that passes batches to ``on_batch`` or ``add``, checkpointed in the warehouse."""
        checkpoint_path = f"{self._warehouse.root}/progress/{self._name}"
        writer = stream_df.writeStream.option("checkpointLocation", checkpoint_path)
        return writer.foreachBatch(on_batch or self.add)
