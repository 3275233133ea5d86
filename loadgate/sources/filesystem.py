"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._package = spark._jvm.org.apache.hadoop.fs
        self._path = self._package.Path
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def names(self, path: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path(path))
        )

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> bool:
        return self._fs.rename(self._path(source), self._path(target))

    def copy(self, source: str, target_fs: "FileSystem", target: str) -> None:
        """Copy a file to a new path, which may be on another file system."""
        copy_args = self._fs, self._path(source), target_fs._fs, self._path(target)
        self._package.FileUtil.copy(*copy_args, False, False, self._fs.getConf())

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file; an existing one is never overwritten."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
