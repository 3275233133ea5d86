"""Test that commits are atomic and never modify files of earlier versions or external tables."""

from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest

from loadgate.operators.merge import delete_batches
from loadgate.session import parallel_map
from loadgate.sources.tables import local_table
from loadgate.sources.warehouse import Warehouse, WriteConflictError
from loadgate.sources.workspace import Workspace, new_checkpoint_path
from tests.helpers import collect_sorted_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create a warehouse with a table of IDs 0 to 29, backed by three external Parquet files."""
    spark.range(30, numPartitions=3).write.parquet(str(tmp_path / "my 100% source"))
    warehouse = Warehouse(spark, str(tmp_path / "ware house"))
    txn = warehouse.begin()
    txn.adopt("numbers", str(tmp_path / "my 100% source"))
    txn.commit()
    return warehouse


def test_changes_become_visible_atomically_on_commit(spark, warehouse):
    txn = warehouse.begin()
    txn.append("numbers", spark.range(30, 32).selectExpr("id", "'new' AS label"))
    txn.replace("log", spark.range(1))
    assert (txn["numbers"].count(), warehouse.read("numbers").count()) == (32, 30)
    assert list(warehouse.snapshot()) == ["numbers"]
    txn.commit()
    assert sorted(warehouse.snapshot()) == ["log", "numbers"]
    assert collect_sorted_rows(warehouse.read("numbers"))[-3:] == [
        (29, None),
        (30, "new"),
        (31, "new"),
    ]
    assert warehouse.snapshot(1)["numbers"].count() == 30


def test_write_conflict_is_retried_without_leaving_orphan_files(
    spark, warehouse, tmp_path
):
    row_counts = []

    def append_next_id(txn):
        row_counts.append(txn["numbers"].count())
        if len(row_counts) == 1:
            warehouse.change(
                lambda concurrent_txn: concurrent_txn.append(
                    "numbers", spark.range(30, 31)
                )
            )
        txn.append("numbers", spark.range(row_counts[-1], row_counts[-1] + 1))

    assert collect_sorted_rows(warehouse.change(append_next_id)["numbers"]) == list(
        zip(range(32))
    )
    assert row_counts == [30, 31]
    assert len(list(tmp_path.glob("ware house/tables/numbers/*"))) == 2


def test_rewrite_preserves_unaffected_files(warehouse):
    txn = warehouse.begin()
    original_files = set(txn["numbers"].inputFiles())
    for id_to_delete in (4, 5, 99):
        txn.rewrite(
            "numbers",
            lambda df, id_to_delete=id_to_delete: df.filter(f"id = {id_to_delete}"),
            lambda df, id_to_delete=id_to_delete: df.filter(f"id <> {id_to_delete}"),
        )
    committed_df = txn.commit()["numbers"]
    assert collect_sorted_rows(committed_df) == [
        (number,) for number in range(30) if number not in (4, 5)
    ]
    assert len(original_files & set(committed_df.inputFiles())) == 2
    assert warehouse.snapshot(1)["numbers"].count() == 30


def test_partitioned_source_preserves_partition_column(spark, warehouse, tmp_path):
    source_df = spark.range(4).selectExpr("id", "int(id DIV 2) AS half")
    source_df.write.partitionBy("half").parquet(str(tmp_path / "halves"))
    txn = warehouse.begin()
    txn.adopt("halves", str(tmp_path / "halves"))
    txn.rewrite(
        "halves", lambda df: df.filter("id = 0"), lambda df: df.filter("id > 0")
    )
    assert collect_sorted_rows(txn["halves"]) == [(1, 0), (2, 1), (3, 1)]


def test_exactly_one_concurrent_commit_succeeds(warehouse):
    txns = [warehouse.begin() for _ in range(6)]
    barrier = Barrier(len(txns))

    def try_commit(writer_id):
        txns[writer_id].marks["winner"] = writer_id
        barrier.wait()
        try:
            return txns[writer_id].commit().marks["winner"]
        except WriteConflictError:
            return None

    committed_writers = set(parallel_map(warehouse.spark, try_commit, range(6))) - {
        None
    }
    assert committed_writers == {warehouse.snapshot().marks["winner"]}
    assert warehouse.snapshot().version == 2


@pytest.mark.parametrize(
    ("keep_updated", "left"), [(False, [3, 4, 5]), (True, [2, 3, 4, 5])]
)
def test_delete_batches(spark, warehouse, keep_updated, left):
    # The lineage metadata is synthetic.
    lineage_values = [
        '{"import_temp_table": "%s", "action": "%s"}' % pair
        for pair in zip("aab", "IUI")
    ]
    rows = enumerate([*lineage_values, None, "a"], start=1)
    txn = warehouse.begin()
    txn.replace("trees", local_table(spark, rows, "id INT, import_metadata STRING"))
    for _ in range(2):
        delete_batches(txn, "trees", ["a", "a", "unknown", None], keep_updated)
    assert collect_sorted_rows(txn.commit()["trees"], "id") == list(zip(left))


def test_workspace_removes_only_its_own_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    with Workspace(spark) as work:
        work.save(spark.range(1), "one")
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_cluster_requires_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_checkpoint_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "work"
        )
