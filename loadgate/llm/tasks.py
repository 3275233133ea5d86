"""Helpers for running this package's NumPy code in Spark tasks on size-limited batches of text."""

import io
import os
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from loadgate.llm.documents import sanitized_text
from loadgate.session import apply_default_settings
from loadgate.sources.filesystem import FileSystem
from loadgate.sources.workspace import new_checkpoint_path

# Approximate limit on the text processed at once. A longer text gets its own slice.
SLICE_BYTES = 1 << 20
# Keep Arrow batches small: each is copied several times off-heap on its way to a worker.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4000000"}

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library so tasks can import it on executors that don't have it installed."""
    apply_default_settings(spark, SMALL_BATCH_SETTINGS)
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{new_checkpoint_path(spark, package_dir.name)}.zip"
        filesystem = FileSystem(spark, path)
        filesystem.write_bytes(path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(filesystem.qualify(path))
        _shipped_contexts.add(spark.sparkContext)


def slice_by_bytes(
    values: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices that split a string or binary array into chunks of about ``target_bytes``."""
    ends = np.cumsum(pc.binary_length(values).to_numpy() + 1, dtype=np.int64)
    start = 0
    while start < len(values):
        offset = ends[start - 1] if start else 0
        stop = max(
            start + 1, int(np.searchsorted(ends, offset + target_bytes, "right"))
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` of ``text``."""
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], target_bytes):
            yield batch[chunk]
    # Workers are reused across tasks and would otherwise retain the memory of their largest batch.
    pa.default_memory_pool().release_unused()


def map_texts(
    spark: SparkSession, func: Callable[[pa.Array], list], return_type: str
) -> Column:
    """Apply ``func`` to text batches as an Arrow UDF, giving one ``return_type`` value per text."""
    ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(texts[chunk]), arrow_type) for chunk in slice_by_bytes(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return apply(sanitized_text())


def unpack(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and value offsets of a string or binary array."""
    large_binary = values.cast(pa.large_binary())
    _, offset_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``values`` between consecutive offsets."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offset_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - lengths_to_offsets(lengths)[run_idx]


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop doesn't escape the local paths that it qualifies, so they aren't parsed as URIs.
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), os.path.normpath(uri.removeprefix("file:"))
    return fs.FileSystem.from_uri(uri)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for reading from within a task."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file from within a task, and rename it to ``uri`` once complete."""
    filesystem, path = _resolve_uri(uri)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.attempt-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, path)
