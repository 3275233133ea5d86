"""Restore uploads from an archive table (one row per line) to a directory of delimited files."""

import re
import uuid
from functools import cache
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from loadgate.functions.cells import strip_bom
from loadgate.operators.joins import join_aggregates
from loadgate.sources.filesystem import FileSystem

# Longer files are split into part files, so that no single task has to write a whole one.
PART_LINES = 50_000


def file_uploads(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the uploads that have archived lines, each with its ``first_line_no``."""
    first_lines = lines.groupBy("upload_id").agg(
        F.min("line_no").alias("first_line_no")
    )
    return uploads.join(first_lines, "upload_id")


def join_lines_with_uploads(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Join lines to the output of ``file_uploads``, removing any leading BOM and empty lines."""
    text_expr = f"if(line_no = first_line_no, {strip_bom('line_text')}, line_text)"
    joined = join_aggregates(lines, uploads, ["upload_id"], "inner")
    return joined.withColumn("line_text", expr(text_expr)).filter("line_text <> ''")


def restore_files(
    uploads: DataFrame,
    lines: DataFrame,
    output_dir: str,
    partition_column: str | None = None,
) -> None:
    """Write the uploads from ``file_uploads`` to files named as ``read_files`` expects.

    ``partition_column`` is a column of ``uploads`` whose value is each file's subdirectory.
    """
    columns = [
        "upload_id",
        "first_line_no",
        f"string({partition_column or 'NULL'}) AS subfolder",
    ]
    part_index = f"line_no DIV {PART_LINES} - first_line_no DIV {PART_LINES}"
    file_name = f"concat_ws('.', upload_id, nullif({part_index}, 0), 'csv')"
    # Readers treat CRLF as one line terminator, so preserving a trailing CR takes a second one.
    line_end = r"if(endswith(line_text, '\r'), '\r\n', '\n')"
    filesystem = FileSystem(lines.sparkSession, output_dir)
    filesystem.make_folder(output_dir)
    (
        join_aggregates(lines, uploads.selectExpr(*columns), ["upload_id"], "inner")
        .selectExpr(
            f"concat_ws('/', subfolder, {file_name}) AS path",
            "line_no",
            f"binary(concat(line_text, {line_end})) AS content",
        )
        .repartition("path")
        .sortWithinPartitions("path", "line_no")
        .select("path", "content")
        .mapInArrow(_make_file_writer(filesystem.qualify(output_dir)), "path STRING")
        .write.format("noop")
        .mode("append")
        .save()
    )


def _make_file_writer(output_dir: str):
    """Return a ``mapInArrow`` function that writes consecutive rows with one ``path`` to a file.

    The closure is serialized by value, so executors don't need this package installed.
    """
    location = re.sub("^s3a:", "s3:", output_dir.removeprefix("file:"))

    def write_files(batches):
        def iter_chunks():
            for batch in batches:
                paths = pc.run_end_encode(batch["path"])
                content = batch["content"]
                lines = pa.ListArray.from_arrays(
                    [0, *paths.run_ends.to_pylist()], content
                )
                joined_lines = pc.binary_join(lines, pa.scalar(b"", content.type))
                yield from zip(paths.values.to_pylist(), joined_lines.to_pylist())

        filesystem, root = fs.FileSystem.from_uri(location)
        ensure_dir = cache(filesystem.create_dir)
        for path, chunks in groupby(iter_chunks(), key=lambda chunk: chunk[0]):
            parent = f"{root}/{path}".rpartition("/")[0]
            ensure_dir(parent)
            # Readers skip hidden files, so a failed or retried task never exposes a partial file.
            temp_path = f"{parent}/.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                for _, content in chunks:
                    stream.write(content)
            filesystem.move(temp_path, f"{root}/{path}")
        return iter(())

    return write_files
