"""Rehearsals of what goes wrong: failed writes, crashes, replays and racing writers.

Each imports real uploads under that stress, and sets the recorded outcomes beside what the final
table holds. Run them on a new file system before trusting it with a warehouse.
"""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from loadgate.config import Layer
from loadgate.jobs.register import CENSUS_SCOPES, INSPECTIONS, TREE_KEY, TREES, Register
from loadgate.operators.joins import union_all
from loadgate.operators.keys import repeated_keys
from loadgate.operators.merge import UnfitCell, append_cast_rows
from loadgate.operators.profiles import cast_cells
from loadgate.plans.importer import recorded_outcomes
from loadgate.session import parallel_map
from loadgate.sources.archive import restore_files
from loadgate.sources.delimited import read_files
from loadgate.sources.warehouse import Snapshot
from loadgate.sources.workspace import Workspace
from loadgate.streaming.deliveries import Deliveries, run_until_caught_up
from loadgate.streaming.inbox import import_stream

CRASH_TIME = "2025-05-01 00:00:00"


class PlannedStop(RuntimeError):
    """The failure with which a rehearsal stops a stream."""


def write_target_atomic(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the inspections, try to append all uploaded ones, then append those that fit.

    One unfit cell fails the first append in the middle of its write. Each attempt is followed by
    a fresh look at the table, which shows that a failed one leaves no trace.
    """
    register = Register(spark, folder)
    warehouse = register.warehouse(output)
    name = INSPECTIONS.name

    def look(attempt: int, committed: bool) -> DataFrame:
        return warehouse.read(name).selectExpr(
            f"{attempt} AS attempt",
            f"{committed} AS committed",
            "count(*) AS visible_rows",
            f"count(DISTINCT {INSPECTIONS.primary_key}) AS distinct_ids",
            "coalesce(sum(girth_cm), 0) AS girth_total",
        )

    def try_append(rows: DataFrame, work: Workspace) -> bool:
        try:
            warehouse.change(
                lambda tables: append_cast_rows(tables, INSPECTIONS, rows, work)
            )
        except UnfitCell:
            return False
        return True

    warehouse.change(lambda tables: tables.replace(name, register.targets[name]))
    looks = [look(0, True)]
    with Workspace(spark) as work:
        cast = cast_cells(
            register.clean("staged_inspections"), register.target(INSPECTIONS)
        )
        cast = work.save(cast, "cast")
        looks.append(look(1, try_append(cast, work)))
        looks.append(look(2, try_append(cast.filter("unfit_columns IS NULL"), work)))
    return union_all(looks)


def import_resume_after_stop(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    crash_time: str = CRASH_TIME,
) -> DataFrame:
    """Stop a run of inserts between writing and committing, then give a second run all files."""
    register = Register(spark, folder)
    results = register.output(output)
    with Workspace(spark) as work:
        uploads = work.save(register.file_uploads(TREES, "town/planting"), "uploads")
        inbox = work.folder("files")
        restore_files(uploads, register.lines, inbox)

        first_run = register.importer(results, TREES)
        pieces = read_files(inbox, work)
        early = uploads.filter(f"submitted_at < TIMESTAMP_NTZ '{crash_time}'")
        committed = first_run.run(pieces, early)
        first_run.write(first_run.warehouse.begin(), pieces, uploads)

        # The first run has stopped with its last rows written, but not committed. The second
        # knows of it only what the warehouse says.
        second_run = Register(spark, folder).importer(results, TREES)
        tables = second_run.run(read_files(inbox, work), uploads)
    return _get_outcomes_with_counts(register, tables, TREES).selectExpr(
        "upload_id",
        f"if(version <= {committed.version}, 1, 2) AS run_no",
        "status",
        "inserted",
        "rows_in_table",
    )


def stream_import_restart(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stop a stream of inspections after a step is written but before its progress is saved."""
    register = Register(spark, folder)
    importer = register.importer(output, INSPECTIONS)

    def stop(tables: Snapshot) -> None:
        raise PlannedStop(f"Stopping after version {tables.version}.")

    with Workspace(spark) as work:
        uploads = work.save(
            register.file_uploads(INSPECTIONS, "town/health"), "uploads"
        )
        deliveries = Deliveries(work)
        deliveries.pack_files(uploads, register.lines)
        for delivery in deliveries:
            if delivery == 0:
                try:
                    run_until_caught_up(
                        import_stream(importer, lambda: uploads, deliveries.inbox, stop)
                    )
                except StreamingQueryException as error:
                    if PlannedStop.__name__ not in str(error):
                        raise
            run_until_caught_up(
                import_stream(importer, lambda: uploads, deliveries.inbox)
            )
    return _get_outcomes_with_counts(
        register, importer.warehouse.snapshot(), INSPECTIONS
    ).select("upload_id", "status", "inserted", "updated", "rows_in_table")


def concurrent_imports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Let the town and the county upsert their census files into the trees at the same time.

    Who commits first is left to chance; the other is then judged again against that result. Each
    upload comes with the ``commit_no`` that settled it, its counts, and the number and a checksum
    of the final trees that it wrote last, which show that the outcome is that of this serial order.
    The last columns count the final table's rows, primary keys and repeated business keys.
    """
    register = Register(spark, folder)
    importer = register.importer(output, TREES)

    def import_scope(scope: str) -> None:
        with Workspace(spark) as work:
            importer.run(
                *register.open_files(register.file_uploads(TREES, scope), work)
            )

    parallel_map(spark, import_scope, CENSUS_SCOPES)
    tables = importer.warehouse.snapshot()
    trees = tables[TREES.name]
    rows, ids = trees.selectExpr("count(*)", "count(DISTINCT tree_id)").first()
    repeats = repeated_keys(trees, TREE_KEY, TREES.primary_key).count()
    totals = (
        f"{rows}L AS table_rows",
        f"{ids}L AS distinct_ids",
        f"{repeats}L AS repeated_keys",
    )
    first_commit = recorded_outcomes(tables).agg(F.min("version")).first()[0] or 0
    values = "concat_ws('|', genus, tree_code, leaf_type, height)"
    checksum = f"sum(crc32({values})) AS values_checksum"
    return _get_outcomes_with_counts(register, tables, TREES, checksum).selectExpr(
        "upload_id",
        "user_login",
        f"version - {first_commit} + 1 AS commit_no",
        "status",
        "inserted",
        "updated",
        "rows_in_table",
        "values_checksum",
        *totals,
    )


def _get_outcomes_with_counts(
    register: Register, tables: Snapshot, layer: Layer, *totals: str
) -> DataFrame:
    written = register.with_last_write(tables, layer).groupBy("upload_id")
    counts = written.agg(*map(expr, ["count(*) AS rows_in_table", *totals]))
    return (
        recorded_outcomes(tables)
        .join(counts, "upload_id", "left")
        .fillna(0, counts.columns)
    )
