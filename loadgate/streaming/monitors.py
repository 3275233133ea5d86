"""Streaming checks on rows and requests that may arrive out of order.

Late data is never dropped, so these streams have no watermarks, and results don't depend on
micro-batch boundaries. Each monitor has a ``writer`` to start, and ``read`` returns its current
result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import DataStreamWriter

from loadgate.config import Configuration
from loadgate.operators.reports import rule_texts
from loadgate.operators.routing import SOURCE_ORDER, UPLOAD_ORDER
from loadgate.operators.rules import Findings, RuleBook
from loadgate.operators.staging import ROW_KEY, clean_cells, stage_table
from loadgate.session import apply_default_settings
from loadgate.sources.warehouse import Transaction, Warehouse
from loadgate.sources.workspace import Workspace
from loadgate.streaming.running import IncrementalTable

# Without a watermark the state is unbounded, so store it in RocksDB instead of on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class RuleCounts:
    """Tracks the failing row count and the first failing row per upload and rule.

    A rule that raises in any micro-batch is skipped for that whole upload: its counts are deleted
    and it is recorded in the ``rule_skips`` table. Pass a rule book that uses ``keeping_lists``,
    so that its ``IN`` lookup tables are read once instead of in every micro-batch.
    """

    _COUNTS, _SKIPS, _KEY = "rule_counts", "rule_skips", ["upload_id", "rule_id"]

    def __init__(
        self, warehouse: Warehouse, config: Configuration, rule_book: RuleBook
    ):
        self._spark = warehouse.spark
        self._config = config
        self._book = rule_book
        self._table = IncrementalTable(
            warehouse,
            self._COUNTS,
            "upload_id BIGINT, rule_id BIGINT, nb_rows BIGINT, first_row_no BIGINT",
            key=self._KEY,
            fold=["sum(nb_rows) AS nb_rows", "min(first_row_no) AS first_row_no"],
        )

    def writer(self, stream_df: DataFrame, uploads: DataFrame) -> DataStreamWriter:
        """Build a writer that validates a stream of parsed upload rows.

        Rules may contain subqueries, so each micro-batch is evaluated as a batch query.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Workspace(self._spark) as ws:
                _, staged = stage_table(
                    ws.save(batch_df, "step"), uploads, self._config, ws
                )
                checks = self._book.checks(self._config, staged.destinations)
                findings = self._book.evaluate(staged.rows, checks, ws)
                self._table.once(
                    batch_id, lambda transaction: self._take_in(transaction, findings)
                )

        return self._table.writer(stream_df, process_batch)

    def _take_in(self, transaction: Transaction, findings: Findings) -> None:
        if findings.any_skipped:
            existing_skips = transaction.get(self._SKIPS, findings.skipped.limit(0))
            new_skips = transaction.append(
                self._SKIPS, findings.skipped.subtract(existing_skips)
            )
            if self._COUNTS in transaction:
                transaction.rewrite(
                    self._COUNTS,
                    lambda counts: counts.join(new_skips, self._KEY, "semi"),
                    lambda counts: counts.join(new_skips, self._KEY, "anti"),
                )
        failed = findings.failures.selectExpr(
            *self._KEY, "1L AS nb_rows", "row_no AS first_row_no"
        )
        updates = self._table.fold(failed)
        if self._SKIPS in transaction:
            updates = updates.join(transaction[self._SKIPS], self._KEY, "anti")
        self._table.merge(transaction, updates)

    def read(self) -> DataFrame:
        joined = self._table.read().join(
            rule_texts(self._spark, self._config.rules), "rule_id"
        )
        return joined.select(*self._KEY, "rule_code", "nb_rows", "first_row_no")


class DuplicateIds:
    """Tracks duplicate IDs within each upload, regardless of how far apart the rows arrive."""

    def __init__(self, warehouse: Warehouse, id_column: str):
        self._key = ["upload_id", id_column]
        # The stream emits running totals, which never decrease, so the maximum is the latest.
        self._table = IncrementalTable(
            warehouse,
            "repeated_ids",
            f"upload_id BIGINT, {id_column} STRING, "
            "copies BIGINT, first_row_no BIGINT, last_row_no BIGINT",
            key=self._key,
            fold=[
                "max(copies) AS copies",
                "min(first_row_no) AS first_row_no",
                "max(last_row_no) AS last_row_no",
            ],
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        apply_default_settings(stream_df.sparkSession, _ROCKSDB_STATE_SETTINGS)
        totals = (
            clean_cells(stream_df)
            .dropna(subset=self._key)
            .groupBy(*self._key)
            .agg(
                expr("count(*) AS copies"),
                expr("min(row_no) AS first_row_no"),
                expr("max(row_no) AS last_row_no"),
            )
        )
        return self._table.writer(totals.filter("copies > 1")).outputMode("update")

    def read(self) -> DataFrame:
        return self._table.read()


class LatestValues:
    """Tracks the latest row per key in source order.

    Late rows are counted but never overwrite newer ones.
    """

    def __init__(
        self, warehouse: Warehouse, key: Sequence[str], value_columns: Sequence[str]
    ):
        self._key = list(key)
        self._values = value_columns
        string_ddl = ", ".join(f"{col} STRING" for col in (*key, *value_columns))
        latest = f"max(struct({', '.join((*SOURCE_ORDER, *value_columns))}))"
        columns = (*value_columns, *ROW_KEY, "submitted_at")
        self._table = IncrementalTable(
            warehouse,
            "latest_values",
            f"{string_ddl}, upload_id BIGINT, row_no BIGINT, "
            "submitted_at TIMESTAMP_NTZ, rows_seen BIGINT",
            key=key,
            fold=[
                *(f"{latest}.{col} AS {col}" for col in columns),
                "sum(rows_seen) AS rows_seen",
            ],
        )

    def writer(self, stream_df: DataFrame, uploads: DataFrame) -> DataStreamWriter:
        """Build a writer that upserts the latest row per key.

        The join runs inside ``foreachBatch`` rather than in the streaming query, so that Spark
        can split the skewed partition of a very large upload.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            joined = batch_df.join(uploads.select(*UPLOAD_ORDER), "upload_id")
            self._table.add(
                self._table.fold(joined.selectExpr("*", "1L AS rows_seen")), batch_id
            )

        keyed = clean_cells(stream_df).dropna(subset=self._key)
        return self._table.writer(
            keyed.select(*ROW_KEY, *self._key, *self._values), process_batch
        )

    def read(self) -> DataFrame:
        return self._table.read()


class UploadSessions:
    """Sessionizes each login's requests using an inactivity gap of ``gap_minutes``.

    The stream counts requests in tumbling windows as long as the gap, so all requests in a window
    belong to the same session. This spreads a hot login over many state keys and leaves at most
    one row per login and window to merge into sessions.
    """

    def __init__(self, warehouse: Warehouse, gap_minutes: int = 30):
        self._gap = f"{gap_minutes} minutes"
        self._table = IncrementalTable(
            warehouse,
            "upload_slots",
            "user_login STRING, slot TIMESTAMP_NTZ, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, "
            "checks BIGINT, imports BIGINT",
            key=["user_login", "slot"],
            fold=[
                "min(first_at) AS first_at",
                "max(last_at) AS last_at",
                "max(checks) AS checks",
                "max(imports) AS imports",
            ],
        )

    def writer(self, uploads: DataFrame) -> DataStreamWriter:
        apply_default_settings(uploads.sparkSession, _ROCKSDB_STATE_SETTINGS)
        windowed_counts = (
            uploads.filter("user_login <> ''")
            .groupBy(
                "user_login", window("submitted_at", self._gap).start.alias("slot")
            )
            .agg(
                expr("min(submitted_at) AS first_at"),
                expr("max(submitted_at) AS last_at"),
                expr("count_if(check_or_import IS DISTINCT FROM 'import') AS checks"),
                expr("count_if(check_or_import = 'import') AS imports"),
            )
        )
        return self._table.writer(windowed_counts).outputMode("update")

    def read(self) -> DataFrame:
        login_window = "OVER (PARTITION BY user_login ORDER BY slot)"
        within_gap = f"first_at <= lag(last_at) {login_window} + INTERVAL {self._gap}"
        return (
            self._table.read()
            .selectExpr("*", f"if({within_gap}, 0, 1) AS opens")
            .selectExpr("*", f"sum(opens) {login_window} AS session")
            .groupBy("user_login", "session")
            .agg(
                expr("min(first_at) AS first_at"),
                expr("max(last_at) AS last_at"),
                expr("sum(checks) AS checks"),
                expr("sum(imports) AS imports"),
            )
            .drop("session")
        )
