"""Jobs that replay the register's backlog as a stream, restarting it for each input batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from loadgate.jobs.register import CENSUS_SCOPES, TREE_KEY, TREES, Register
from loadgate.operators.staging import ROW_KEY
from loadgate.sources.workspace import Workspace
from loadgate.streaming import monitors
from loadgate.streaming.deliveries import Deliveries, run_until_caught_up
from loadgate.streaming.inbox import import_stream


def stream_import_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge or reject census files as they arrive. Returns the inserted or updated trees."""
    register = Register(spark, folder)
    importer = register.importer(output, TREES)
    with Workspace(spark) as workspace:
        uploads = workspace.save(
            register.file_uploads(TREES, *CENSUS_SCOPES), "uploads"
        )
        deliveries = Deliveries(workspace)
        deliveries.pack_files(uploads, register.lines)
        for _ in deliveries:
            run_until_caught_up(
                import_stream(importer, lambda: uploads, deliveries.inbox)
            )
    trees = register.trees_after(importer.warehouse.snapshot())
    return trees.filter("upload_id IS NOT NULL").drop("planted_year")


def stream_rule_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate a stream of inspections, maintaining failure counts per upload and rule."""
    register = Register(spark, folder)
    inspections = register.tables["staged_inspections"]
    with Workspace(spark) as workspace:
        rule_book = register.book.keeping_lists(workspace)
        monitor = monitors.RuleCounts(
            register.warehouse(output), register.config, rule_book
        )
        _replay_as_stream(
            inspections, ROW_KEY, lambda df: monitor.writer(df, register.uploads)
        )
    return monitor.read()


def stream_repeated_ids(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Detect duplicate tree codes within an upload, even across micro-batches."""
    register = Register(spark, folder)
    monitor = monitors.DuplicateIds(register.warehouse(output), "tree_code")
    _replay_as_stream(register.tables["staged_trees"], ROW_KEY, monitor.writer)
    return monitor.read()


def stream_latest_per_key(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track the latest values per tree. Late-arriving uploads never overwrite newer ones."""
    register = Register(spark, folder)
    monitor = monitors.LatestValues(
        register.warehouse(output), TREE_KEY, ["height", "leaf_type"]
    )
    trees = register.tables["staged_trees"]
    _replay_as_stream(trees, ROW_KEY, lambda df: monitor.writer(df, register.uploads))
    return monitor.read()


def stream_upload_sessions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sessionize each user's requests, reporting the checks and imports in each session."""
    register = Register(spark, folder)
    monitor = monitors.UploadSessions(register.warehouse(output))
    _replay_as_stream(register.uploads, ["upload_id"], monitor.writer)
    return monitor.read()


def _replay_as_stream(
    df: DataFrame,
    key: Sequence[str],
    build_writer: Callable[[DataFrame], DataStreamWriter],
) -> None:
    with Workspace(df.sparkSession) as workspace:
        deliveries = Deliveries(workspace)
        stream = deliveries.pack_rows(df, key)
        for _ in deliveries:
            run_until_caught_up(build_writer(stream))
