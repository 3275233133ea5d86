"""Intermediate tables, materialized on shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from loadgate.session import is_local, apply_default_settings
from loadgate.sources.filesystem import FileSystem

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Maximum number of partition directories per table. Each task writes one file to each of them.
MAX_FOLDERS = 16
# Total buffer size across a task's open files, equal to Parquet's default for a single file.
ROW_GROUP_BYTES = 128 * 1024 * 1024


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadgate-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def write_table(
    rows: DataFrame, path: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write rows to a new Parquet directory and return a DataFrame that reads them back."""
    rows.write.parquet(path)
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(path)


class Workspace:
    """A scratch directory for one run. As a context manager, it deletes the directory on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._root = new_checkpoint_path(spark, "work")

    def folder(self, label: str) -> str:
        """Return a unique path inside the workspace."""
        return f"{self._root}/{label}-{uuid.uuid4().hex[:12]}"

    def save(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize rows to truncate their lineage and give later joins accurate size stats."""
        return write_table(rows, self.folder(label), self.spark)

    def save_by(
        self, rows: DataFrame, label: str, column: str, cardinality: int
    ) -> DataFrame:
        """Like ``save``, but partition by ``column`` to enable partition pruning.

        ``cardinality`` is an upper bound on the column's distinct values. If it is too high, the
        output is left unpartitioned to avoid small files.
        """
        if not 1 < cardinality <= MAX_FOLDERS:
            return self.save(rows, label)
        # Concurrent writers avoid a sort in each task. The setting is not restored, because a write
        # in another thread may rely on it.
        apply_default_settings(
            rows.sparkSession, {_MAX_WRITERS_KEY: str(MAX_FOLDERS + 1)}
        )
        path = self.folder(label)
        writer = rows.write.option("parquet.block.size", ROW_GROUP_BYTES // cardinality)
        writer.partitionBy(column).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path).select(rows.columns)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write a result outside the workspace so that it stays readable after the run ends."""
        return write_table(rows, new_checkpoint_path(self.spark, "result"), self.spark)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        FileSystem(self.spark, self._root).remove(self._root)
