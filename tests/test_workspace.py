"""Test that intermediate tables are partitioned so each step scans only the rows it needs."""

import pytest

from loadgate.jobs.register import Register
from loadgate.operators.staging import stage_files
from loadgate.sources.tables import local_table
from loadgate.sources.workspace import MAX_FOLDERS
from tests.helpers import collect_sorted_rows


def count_scanned_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_destination_filter_prunes_staged_partitions(spark, data_dir, work):
    register = Register(spark, f"{data_dir}/sf0.01")
    files = register.open_files(register.file_uploads(), work)
    _, staged = stage_files(*files, register.routes, work)
    assert len(staged.destinations) > 1
    for destination in staged.destinations:
        destination_df = staged.only([destination]).rows
        assert count_scanned_rows(destination_df) == destination_df.count() > 0


@pytest.mark.parametrize(
    "rows", [[], [(None, "a"), (-1, None), (2**62, ""), (2**62, "")]]
)
def test_partitioned_save_preserves_rows_and_schema(spark, work, rows):
    df = local_table(spark, rows, "destination_id BIGINT, cell STRING")
    saved_df = work.save_by(df, "rows", "destination_id", 3)
    assert saved_df.dtypes == df.dtypes and collect_sorted_rows(saved_df) == rows


@pytest.mark.parametrize(
    ("values", "files"), [(MAX_FOLDERS, MAX_FOLDERS), (MAX_FOLDERS + 1, 1)]
)
def test_task_writes_a_bounded_number_of_files(spark, work, values, files):
    df = spark.range(100, numPartitions=1).selectExpr("id", f"id % {values} AS kind")
    saved_df = work.save_by(df, "rows", "kind", values)
    assert len(saved_df.inputFiles()) == files and collect_sorted_rows(
        saved_df
    ) == collect_sorted_rows(df)
