"""Parquet tables with atomic commits.

Plain Parquet has no MERGE, and overwriting a directory breaks concurrent readers. Data is therefore
only written to new directories, and a versioned manifest lists the paths that make up each table.
A transaction, which may span multiple tables, takes effect when its manifest is renamed into place.
This requires a file system with atomic renames, such as HDFS, ABFS or a POSIX file system.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from posixpath import dirname
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadgate.sources.filesystem import FileSystem
from loadgate.sources.workspace import write_table

_MANIFEST = "manifest.json"


class WriteConflictError(RuntimeError):
    """A concurrent writer committed first. None of this transaction's changes are visible."""


class Warehouse:
    """A directory of tables and all their committed versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualify(root)

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return a snapshot of the given version, or of the latest version by default."""
        return Snapshot(self, *self._manifest(version))

    def begin(self) -> "Transaction":
        return Transaction(self, *self._manifest(None))

    def change(self, operation: Callable[["Transaction"], object]) -> "Snapshot":
        """Run ``operation`` in a transaction, commit any changes and return the resulting snapshot.

        On a write conflict, ``operation`` is retried against the latest version. Every conflict
        means that another writer has committed, so at least one writer always makes progress.
        """
        while True:
            with suppress(WriteConflictError), self.begin() as transaction:
                operation(transaction)
                return transaction.commit() if transaction.has_changes else transaction

    def read(self, name: str) -> DataFrame:
        return self.snapshot()[name]

    def version_folder(self, version: int) -> str:
        return f"{self.root}/versions/{version:012d}"

    def _manifest(self, version: int | None) -> tuple[int, dict]:
        if version is None:
            version = max(
                map(int, self.files.names(f"{self.root}/versions")), default=0
            )
        if version == 0:
            return 0, {"series": uuid.uuid4().hex[:12], "tables": {}, "marks": {}}
        text = self.files.read_text(f"{self.version_folder(version)}/{_MANIFEST}")
        return version, json.loads(text)


class Snapshot(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames at one warehouse version."""

    def __init__(self, warehouse: Warehouse, version: int, manifest: dict):
        self.spark = warehouse.spark
        self.version = version
        self._warehouse = warehouse
        self._manifest = manifest
        self._tables = manifest["tables"]

    @property
    def series(self) -> str:
        """The warehouse's unique ID, used to make its batch names unique."""
        return self._manifest["series"]

    @property
    def marks(self) -> dict[str, int]:
        """Progress markers that writers commit atomically with their data."""
        return self._manifest["marks"]

    def notes(self, name: str) -> dict:
        """Return cached metadata about a table's rows. Any write to the table clears it."""
        return self._tables[name]["notes"]

    def paths(self, name: str) -> list[str]:
        """Return the files and directories that make up a table."""
        return list(self._tables[name]["paths"]) if name in self else []

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self.paths(name))

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(list(self._tables))

    def __len__(self) -> int:
        return len(self._tables)

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        return self.spark.read.schema(schema).parquet(*paths)


class Transaction(Snapshot):
    """A set of changes visible only to their writer until ``commit``.

    Each write sets the table's schema. Columns missing from existing files are read as null.
    As a context manager, a transaction rolls back on error by deleting the directories it wrote.
    """

    def __init__(self, warehouse: Warehouse, version: int, manifest: dict):
        super().__init__(warehouse, version, manifest)
        self.has_changes = False
        self._private_folders: list[str] = []

    def __enter__(self) -> "Transaction":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is not None:
            for directory in self._private_folders:
                self._warehouse.files.remove(directory)

    def adopt(self, name: str, path: str) -> None:
        """Register existing Parquet data as a table. The source files are never modified.

        Unpartitioned data is referenced in place; partitioned data is copied.
        """
        path = FileSystem(self.spark, path).qualify(path)
        df = self.spark.read.parquet(path)
        if any("/" in _unescape_uri(file)[len(path) + 1 :] for file in df.inputFiles()):
            self.replace(name, df)
        else:
            self._record(name, df.schema, [path])

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self._write(name, df, kept=[])

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` without modifying existing files and return the written rows."""
        return self._write(name, df, kept=self.paths(name))

    def rewrite(
        self,
        name: str,
        row_filter: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite only the files that contain rows matched by ``row_filter`` (copy-on-write).

        ``transform`` receives all rows of those files and returns their replacements.
        """
        df = self[name]
        touched = files = set(map(_unescape_uri, df.inputFiles()))
        if len(files) > 1:
            matched = row_filter(df.selectExpr("*", "_metadata.file_path AS _file"))
            touched = {
                _unescape_uri(r[0])
                for r in matched.select("_file").distinct().collect()
            }
        # In the manifest, replace each directory that has a rewritten file with its other files.
        touched_dirs = set(map(dirname, touched)).intersection(self.paths(name))
        retained = set(self.paths(name)) - touched_dirs
        retained |= {file for file in files if dirname(file) in touched_dirs}
        self._write(
            name,
            transform(self._read(name, sorted(touched))),
            sorted(retained - touched),
        )

    def commit(self) -> Snapshot:
        """Commit atomically, or raise ``WriteConflictError`` if another writer committed first."""
        warehouse = self._warehouse
        fs = self._warehouse.files
        writer_id = uuid.uuid4().hex
        tmp_dir = f"{warehouse.root}/drafts/{writer_id}"
        fs.write_text(
            f"{tmp_dir}/{_MANIFEST}", json.dumps(self._manifest | {"writer": writer_id})
        )
        fs.make_folder(f"{warehouse.root}/versions")
        # From here on readers may see the data, so only a write conflict may trigger its cleanup.
        data_dirs, self._private_folders = self._private_folders, []
        # Renaming a file can overwrite the target, but renaming a directory never overwrites a
        # non-empty one. The manifest found there afterwards identifies the successful writer.
        version_dir = warehouse.version_folder(self.version + 1)
        if not fs.exists(version_dir):
            fs.rename(tmp_dir, version_dir)
        committed = warehouse.snapshot(self.version + 1)
        if committed._manifest["writer"] != writer_id:
            self._private_folders = [*data_dirs, tmp_dir]
            raise WriteConflictError(
                f"Version {committed.version} of {warehouse.root} is taken."
            )
        return committed

    def _write(self, name: str, df: DataFrame, kept: list[str]) -> DataFrame:
        data_dir = f"{self._warehouse.root}/tables/{name}/{uuid.uuid4().hex}"
        self._private_folders.append(data_dir)
        written_df = write_table(df, data_dir, self.spark)
        self._record(name, written_df.schema, [*kept, data_dir])
        return written_df

    def _record(self, name: str, schema: StructType, paths: list[str]) -> None:
        self._tables[name] = {"schema": schema.jsonValue(), "paths": paths, "notes": {}}
        self.has_changes = True


def _unescape_uri(uri: str) -> str:
    """Decode a file URI to the unescaped form used by manifests and Spark readers."""
    parts = urlsplit(uri)
    host = f"//{parts.netloc}" if parts.netloc else ""
    return f"{parts.scheme}:{host}{unquote(parts.path)}"
