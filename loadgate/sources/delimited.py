"""Read a directory of delimited files, each with its own header and delimiter, in one job.

Spark's CSV source requires a single schema and delimiter per read, hides ragged rows and cannot
split a file with multiline cells. The files are therefore read as text and parsed with SQL
expressions.

An upload's file is named ``<upload_id>.csv``. A large upload may continue in ``<upload_id>.1.csv``,
``<upload_id>.2.csv`` and so on, which start on a record boundary and don't repeat the header.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader

from loadgate.functions import cells
from loadgate.functions.sqltext import literal, matches
from loadgate.session import preferring
from loadgate.sources.filesystem import FileSystem
from loadgate.sources.workspace import Workspace

# Files up to this size are read whole. Larger files are read in parallel as input splits.
WHOLE_FILE_BYTES = 32 * 1024 * 1024
# Number of lines per chunk of a large file.
PIECE_LINES = 10_000
# Spark's default open cost is 4 MB per file. That limits a task to 32 tiny files and skews most of
# the rows into a few tasks.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "1024"}

_FILE_NAME = literal(r"\A(-?[0-9]+)(?:\.([0-9]+))?\.csv\z")

# Matches a line that starts outside quotes and ends inside a quoted cell.
_UNCLOSED_QUOTE_PATTERN = (
    rf'(?:[^"]++|{cells.OPENING_QUOTE}{cells.QUOTED_TEXT}"|(?!{cells.OPENING_QUOTE})")*+'
    rf'"{cells.QUOTED_TEXT}'
)


def parse_file_name(file_name: str) -> tuple[str, str]:
    """Return SQL expressions that extract ``upload_id`` and ``part`` from a file name."""
    upload_id, part = (
        f"try_cast(regexp_extract({file_name}, {_FILE_NAME}, {n}) AS BIGINT)"
        for n in (1, 2)
    )
    return f"{upload_id} AS upload_id", f"coalesce({part}, 0) AS part"


def read_files(
    path: str | Sequence[str], workspace: Workspace, upload_id: int | None = None
) -> DataFrame:
    """Read files and directories as chunks: ``upload_id``, the sort key ``piece`` and ``records``.

    Paths are literal, not globs. If ``upload_id`` is given, ``path`` is that upload's file (with
    any name) or a directory of its parts; see ``list_upload_parts``. The chunks are materialized
    so that each file is opened only once, as there may be millions of small files.
    """
    spark = workspace.spark
    key_exprs = parse_file_name("_metadata.file_name")
    if upload_id is not None:
        path, part_expr = _readable_parts(path, workspace)
        key_exprs = f"{upload_id}L AS upload_id", f"{part_expr} AS part"
    # Include the path hash so that two files with the same part number get distinct chunk keys.
    key_exprs = *key_exprs, "xxhash64(_metadata.file_path) AS file"
    # The size filter prunes files before they are opened, so each is scanned by only one reader.
    is_large = f"_metadata.file_size > {WHOLE_FILE_BYTES}"
    files = read_whole_files(spark.read, path)
    chunks = _whole_files_to_chunks(files.filter(f"NOT {is_large}"), key_exprs)
    if not files.filter(is_large).isEmpty():
        lines = spark.read.text(
            _escape_glob(path), lineSep="\n", recursiveFileLookup=True
        )
        chunks = chunks.unionByName(
            _split_into_chunks(lines.filter(is_large), key_exprs, workspace)
        )
    with preferring(spark, SMALL_FILE_SETTINGS):
        return workspace.save(chunks, "pieces")


def list_upload_parts(spark: SparkSession, path: str) -> dict[str, int]:
    """Map each file of an upload to its part number, starting with the first part.

    A directory must contain one base file such as ``census.csv``, and otherwise only numbered
    parts such as ``census.1.csv``. Hidden files are ignored unless they end in .csv. Any other
    file also counts as part 0, which makes the upload ambiguous.
    """
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        raise FileNotFoundError(path)
    if not fs.is_folder(path):
        return {path: 0}
    names = [
        name for name in fs.names(path) if name[0] not in "._" or name.endswith(".csv")
    ]
    stem, _, extension = min(names, key=len, default="").rpartition(".")
    part_pattern = re.compile(rf"{re.escape(stem)}\.([0-9]+)\.{re.escape(extension)}")
    parsed = {name: part_pattern.fullmatch(name) for name in sorted(names, key=len)}
    return {
        f"{path}/{name}": int(match[1]) if match else 0
        for name, match in parsed.items()
    }


def _readable_parts(path: str, workspace: Workspace) -> tuple[list[str], str]:
    """Return an upload's file paths and a SQL expression for their part numbers.

    Files that Spark would skip because of their names are first copied to the workspace.
    """
    source_fs = FileSystem(workspace.spark, path)
    paths = []
    entries = []
    for file, part in list_upload_parts(workspace.spark, path).items():
        name = file.rpartition("/")[2]
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*(?<!_)", name):
            copy_path = workspace.folder("copy")
            source_fs.copy(file, FileSystem(workspace.spark, copy_path), copy_path)
            file = copy_path
            name = copy_path.rpartition("/")[2]
        paths.append(file)
        entries.append(f"{literal(name)}, {part}L")
    return paths, f"map({', '.join(entries)})[_metadata.file_name]" if entries else "0L"


def _escape_glob(path: str | Sequence[str]) -> str | list[str]:
    """Escape glob metacharacters in one or more paths."""
    if isinstance(path, str):
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
    return list(map(_escape_glob, path))


def read_whole_files(
    reader: DataFrameReader | DataStreamReader, path: str | Sequence[str]
) -> DataFrame:
    """Read one row per non-empty file. ``binaryFile`` opens files much faster than ``text``."""
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    return reader.load(
        _escape_glob(path), "binaryFile", schema, recursiveFileLookup=True
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of every file, including empty ones, without opening any.

    Paths have the same format as in ``read_whole_files``.
    """
    jvm = spark._jvm
    files = read_whole_files(spark.read, folder)
    uri_seq = jvm.scala.Predef.genericWrapArray(files._jdf.inputFiles()).toSeq()
    uris = spark._jsparkSession.createDataset(
        uri_seq, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    path_expr = "regexp_replace(url_decode(replace(value, '+', '%2B')), '^([a-z]+):///', '$1:/')"
    return DataFrame(uris.toDF(), spark).selectExpr(f"{path_expr} AS path")


def _whole_files_to_chunks(files: DataFrame, key_exprs: Sequence[str]) -> DataFrame:
    text_expr = f"if(part = 0, {cells.strip_bom('raw')}, raw) AS text"
    raw_df = files.selectExpr(*key_exprs, "string(content) AS raw")
    return _texts_to_chunks(
        raw_df.selectExpr("upload_id", "array(part, file) AS piece", text_expr)
    )


def _texts_to_chunks(df: DataFrame) -> DataFrame:
    chunks = df.selectExpr(
        "upload_id", "piece", f"{cells.split_records('text')} AS records"
    )
    return chunks.selectExpr(
        "*", "size(records) AS record_count", "get(records, 0) AS opening"
    )


def index_chunks(chunks: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return one row per chunk of each upload, or a single row for an upload without chunks.

    Adds the file's ``header`` (null if it has no records) and ``data_rows`` count, and the chunk's
    ``records_before`` offset. ``is_first`` is true for exactly one row per upload.
    ``is_ambiguous`` flags uploads in which two files have the same part number.
    """
    window_prefix = (
        "PARTITION BY upload_id ORDER BY piece ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    window = f"{window_prefix} UNBOUNDED FOLLOWING"
    previous_chunk = "lag(piece) OVER (PARTITION BY upload_id ORDER BY piece) AS before"
    chunk_stats = chunks.selectExpr("*", previous_chunk).selectExpr(
        "upload_id",
        "piece",
        f"bool_or(piece[0] = before[0] AND piece[1] <> before[1]) OVER ({window}) AS is_ambiguous",
        f"first(opening, true) OVER ({window}) AS header",
        f"sum(record_count) OVER ({window}) - 1 AS data_rows",
        f"sum(record_count) OVER ({window_prefix} 1 PRECEDING) AS records_before",
    )
    return uploads.join(chunk_stats, "upload_id", "left").withColumns(
        {
            "header": expr(cells.split_cells("header", "separator_name")),
            "data_rows": expr("greatest(data_rows, 0)"),
            "is_first": expr("records_before IS NULL"),
            "records_before": expr("coalesce(records_before, 0)"),
        }
    )


def data_rows(
    chunks: DataFrame, chunk_index: DataFrame, *index_columns: str
) -> DataFrame:
    """Explode chunks into data rows: ``upload_id``, ``row_no``, ``cells`` and ``index_columns``."""
    return (
        chunks.join(chunk_index, ["upload_id", "piece"])
        .selectExpr(
            "upload_id",
            "records_before",
            "separator_name",
            *index_columns,
            "posexplode_outer(records) AS (place, record)",
        )
        .filter("records_before + place > 0")
        .selectExpr(
            "upload_id",
            "records_before + place AS row_no",
            f"{cells.split_cells('record', 'separator_name')} AS cells",
            *index_columns,
        )
    )


def _split_into_chunks(
    df: DataFrame, key_exprs: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Regroup the lines of split files into chunks aligned to record boundaries.

    A task cannot know whether its split starts inside a quoted cell, so each run of consecutive
    lines is first evaluated for both initial quote states. Chaining the runs' end states then
    resolves the actual state. Lines that continue a record from an earlier run are reassigned to
    that run. No record extends past the line with the file's last unescaped quote, because a cell
    that is still open there never closes.
    """
    file_key = ["upload_id", "part", "file"]
    opens_quote = matches("value", _UNCLOSED_QUOTE_PATTERN)
    stays_open = matches("concat('\"', value)", _UNCLOSED_QUOTE_PATTERN)
    lines = df.selectExpr(
        *key_exprs,
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS line",
        "value",
        f"contains(value, '\"') AND {opens_quote} AS if_closed",
        f"NOT contains(value, '\"') OR {stays_open} AS if_open",
        f"contains(value, '\"') AND NOT {matches('value', cells.QUOTED_TEXT)} AS has_lone_quote",
    ).selectExpr("*", f"array(split_start, line DIV {PIECE_LINES}) AS run")
    lines = workspace.save(lines, "lines")
    run_states = (
        _propagate_quote_state(lines.drop("value"), [*file_key, "run"], "line")
        .groupBy(*file_key, "run")
        .agg(
            expr("max_by(if_closed, line) AS if_closed"),
            expr("max_by(if_open, line) AS if_open"),
            expr("min(if(if_open, NULL, line)) AS closing_line"),
            expr("max(if(has_lone_quote, line, NULL)) AS quote_line"),
            expr("max(line) AS last_line"),
        )
    )
    run_window = f"OVER (PARTITION BY {', '.join(file_key)} ORDER BY run)"
    last_quote_run = (
        f"max(nvl2(quote_line, run, NULL)) OVER (PARTITION BY {', '.join(file_key)})"
    )
    continuation_end = (
        f"coalesce(closing_line, if(run < {last_quote_run}, last_line, quote_line))"
    )
    boundaries = (
        _propagate_quote_state(run_states, file_key, "run")
        .selectExpr("*", f"lag(if_closed, 1, false) {run_window} AS starts_open")
        .selectExpr(
            "*",
            "lag(if(NOT starts_open OR closing_line < last_line, run, NULL)) IGNORE NULLS "
            f"{run_window} AS opened_in",
            f"{continuation_end} AS handed_back",
        )
        .filter("starts_open")
        .select(*file_key, "run", "opened_in", "handed_back")
    )
    chunk_key = (
        "concat(array(part, file), if(line <= handed_back, opened_in, run)) AS piece"
    )
    text_expr = r"listagg(concat(value, '\n')) WITHIN GROUP (ORDER BY split_start, line) AS text"
    joined = lines.join(boundaries, [*file_key, "run"], "left")
    return _texts_to_chunks(
        joined.groupBy("upload_id", expr(chunk_key)).agg(expr(text_expr))
    )


def _propagate_quote_state(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """Accumulate the per-row transitions ``if_closed`` and ``if_open`` within each group.

    The two columns indicate whether a quoted cell is open after a row, given the state before it.
    Each transition preserves, toggles or forces the state. The cumulative state is therefore the
    last forced state (or the initial state if there is none) with all later toggles applied.
    """
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    forced_state = (
        f"last(if(if_closed = if_open, if_open <> flipped, NULL), true) {window}"
    )
    return (
        df.selectExpr(
            "*", f"count_if(if_closed AND NOT if_open) {window} % 2 = 1 AS flipped"
        )
        .selectExpr("*", f"{forced_state} AS forced")
        .withColumns(
            {
                "if_closed": expr("coalesce(forced, false) <> flipped"),
                "if_open": expr("coalesce(forced, true) <> flipped"),
            }
        )
        .drop("flipped", "forced")
    )
