"""Replay stored data into a stream one delivery at a time, as when catching up on a backlog.

A delivery is a directory that is moved into the watched inbox with a single rename, so that it
becomes visible to the stream atomically.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from loadgate.operators.ordering import number_rows
from loadgate.operators.routing import UPLOAD_ORDER
from loadgate.session import preferring
from loadgate.sources.archive import restore_files
from loadgate.sources.delimited import SMALL_FILE_SETTINGS
from loadgate.sources.filesystem import FileSystem
from loadgate.sources.workspace import Workspace
from loadgate.streaming.inbox import NO_AGE_LIMIT_OPTIONS

NUM_DELIVERIES = 3


class Deliveries:
    """Stages numbered deliveries in an outbox and moves them to ``inbox``."""

    def __init__(self, workspace: Workspace, num_deliveries: int = NUM_DELIVERIES):
        self.inbox = workspace.folder("inbox")
        self._outbox = workspace.folder("outbox")
        self._work = workspace
        self._count = num_deliveries
        self._files = FileSystem(workspace.spark, self.inbox)
        self._files.make_folder(self.inbox)

    def pack_rows(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Hash-partition rows into deliveries and return a stream that reads them on arrival."""
        delivery_expr = (
            f"pmod(xxhash64({', '.join(key_columns)}), {self._count}) AS delivery"
        )
        df.selectExpr("*", delivery_expr).write.partitionBy("delivery").parquet(
            self._outbox
        )
        reader = self._work.spark.readStream.schema(df.schema).options(
            **NO_AGE_LIMIT_OPTIONS
        )
        return reader.parquet(self.inbox, recursiveFileLookup=True)

    def pack_files(self, uploads: DataFrame, lines: DataFrame) -> None:
        """Restore archived files, splitting the uploads evenly into deliveries in upload order."""
        numbered, num_uploads = number_rows(
            uploads, UPLOAD_ORDER, "position", self._work
        )
        delivery_expr = (
            f"(position - 1) * {self._count} DIV {max(num_uploads, 1)} AS delivery"
        )
        restore_files(
            numbered.selectExpr("*", delivery_expr), lines, self._outbox, "delivery"
        )

    def __iter__(self) -> Iterator[int]:
        """Move the deliveries to the inbox one at a time, yielding each delivery's number."""
        names = (
            name for name in self._files.names(self._outbox) if name[0] not in "._"
        )
        for number, name in sorted(
            (int(name.rpartition("=")[2]), name) for name in names
        ):
            if not self._files.rename(
                f"{self._outbox}/{name}", f"{self.inbox}/{number}"
            ):
                raise OSError(f"Delivery {number} could not be moved to {self.inbox}.")
            yield number


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Run a streaming query from its checkpoint until all available data is processed."""
    # A streaming query keeps the session configuration that it was started with.
    with preferring(SparkSession.active(), SMALL_FILE_SETTINGS):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
