"""Import files as they arrive in a directory, without dropping any."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from loadgate.plans.importer import Importer, recorded_outcomes
from loadgate.sources.delimited import (
    list_files,
    parse_file_name,
    read_whole_files,
    read_files,
)
from loadgate.sources.tables import local_table
from loadgate.sources.warehouse import Snapshot, Transaction
from loadgate.sources.workspace import Workspace

# Warehouse tables that track processed files, and pending files with the reason they are waiting.
TAKEN_FILES_TABLE = "inbox_taken_files"
WAITING_FILES_TABLE = "inbox_waiting_files"

# By default, the file source ignores files more than a week older than the newest it has seen.
NO_AGE_LIMIT_OPTIONS = {"maxFileAge": "1000000d"}
POLL_INTERVAL = "30 seconds"

_log = logging.getLogger(__name__)


def waiting_files(snapshot: Snapshot) -> DataFrame:
    """Return the ``path``, ``upload_id`` and ``reason`` of each received but unprocessed file.

    The reasons no_request and incomplete may resolve on their own. The reasons bad_name and
    too_late (the upload was finalized without this file) require manual intervention.
    """
    if WAITING_FILES_TABLE in snapshot:
        return snapshot[WAITING_FILES_TABLE]
    return local_table(
        snapshot.spark, [], "path STRING, upload_id BIGINT, reason STRING"
    )


def import_stream(
    importer: Importer,
    read_uploads: Callable[[], DataFrame],
    inbox: str,
    on_commit: Callable[[Snapshot], None] | None = None,
) -> DataStreamWriter:
    """Build a stream writer that validates each new file under ``inbox`` and merges or rejects it.

    Files follow the naming convention of ``read_files`` and may be of any age and size. Each
    micro-batch calls ``read_uploads`` to get the request log. A file stays pending until its
    request is logged and its upload is complete, meaning that the first part has arrived and, if
    the log has a ``parts`` column, that many files are present. Pending files are rechecked in
    every micro-batch, even if no new files have arrived.

    Each micro-batch imports all complete uploads in upload order, commits once and then calls
    ``on_commit``, for example to refresh a map. Replaying a micro-batch is idempotent.
    """
    warehouse = importer.warehouse
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(spark) as ws:
            current = warehouse.snapshot()
            uploads = read_uploads()
            paths = ws.save(batch_df.dropna(), "arrivals")
            files = ws.save(
                _classify_unread_files(spark, paths, inbox, uploads, current), "inbox"
            )
            ready = files.filter("reason IS NULL")
            pending = files.filter("reason IS NOT NULL")
            ready_paths = [path for (path,) in ready.select("path").collect()]
            if not ready_paths and pending.subtract(waiting_files(current)).isEmpty():
                return

            def track_files(transaction: Transaction) -> None:
                transaction.append(TAKEN_FILES_TABLE, ready.select("path", "upload_id"))
                if count := transaction.replace(WAITING_FILES_TABLE, pending).count():
                    _log.warning(
                        "%d files have not been imported; see %s.",
                        count,
                        WAITING_FILES_TABLE,
                    )

            if ready_paths:
                to_import = uploads.join(ready, "upload_id", "semi")
                snapshot = importer.run(
                    read_files(ready_paths, ws), to_import, also=track_files
                )
            else:
                snapshot = warehouse.change(track_files)
        if on_commit:
            on_commit(snapshot)

    new_files = read_whole_files(
        spark.readStream.options(**NO_AGE_LIMIT_OPTIONS), inbox
    ).select("path")
    heartbeat = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return (
        new_files.union(heartbeat.selectExpr("string(NULL)"))
        .writeStream.option("checkpointLocation", f"{warehouse.root}/progress/arrivals")
        .trigger(processingTime=POLL_INTERVAL)
        .foreachBatch(process_batch)
    )


def _classify_unread_files(
    spark: SparkSession,
    new_files: DataFrame,
    inbox: str,
    uploads: DataFrame,
    snapshot: Snapshot,
) -> DataFrame:
    """Return each unprocessed file with the ``reason`` it is pending, or null if it is ready."""
    # The stream emits no row for an empty file, but its upload still needs an outcome.
    paths = new_files.union(waiting_files(snapshot).select("path")).union(
        list_files(spark, inbox)
    )
    if TAKEN_FILES_TABLE in snapshot:
        paths = paths.join(snapshot[TAKEN_FILES_TABLE], "path", "anti")
    files = paths.distinct().selectExpr(
        "path", *parse_file_name("substring_index(path, '/', -1)")
    )

    expected_parts = "coalesce(parts, 1)" if "parts" in uploads.columns else "1"
    requests = uploads.selectExpr("upload_id", f"{expected_parts} AS promised")
    finalized = recorded_outcomes(snapshot).selectExpr(
        "upload_id", "true AS is_settled"
    )
    window = "OVER (PARTITION BY upload_id)"
    reason_expr = f"""CASE
        WHEN upload_id IS NULL THEN 'bad_name'
        WHEN is_settled THEN 'too_late'
        WHEN promised IS NULL THEN 'no_request'
        WHEN min(part) {window} > 0 OR count(*) {window} < promised THEN 'incomplete' END"""
    joined = files.join(requests, "upload_id", "left").join(
        finalized, "upload_id", "left"
    )
    return joined.select("path", "upload_id", expr(reason_expr).alias("reason"))
