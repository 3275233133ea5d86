"""Test the side outputs that jobs write in addition to the DataFrames they return."""

import re
from pathlib import Path

import pytest

from loadgate.jobs import backlog, merges, rules
from loadgate.jobs.register import TREE_KEY, TREES, Register
from loadgate.operators.sketches import KeyScreen
from loadgate.sources.archive import restore_files
from loadgate.sources.warehouse import Warehouse
from tests.awkward import write_register
from tests.helpers import collect_sorted_rows
from tests.model import jobs as expected
from tests.model.compare import assert_same_rows
from tests.model.register import Model, has_changes


@pytest.fixture(scope="module")
def model(tmp_path_factory):
    folder = tmp_path_factory.mktemp("register")
    write_register(folder, seed=2)
    return Model(str(folder))


def test_quarantined_rows_stay_raw_and_accepted_rows_are_cleaned(
    spark, model, tmp_path
):
    rules.quarantine_bad_rows(spark, model.folder, str(tmp_path))
    results_by_key = {row[:2]: row[2:] for row in expected.quarantine_bad_rows(model)}
    for partition, read_table in (
        ("accepted", model.staged),
        ("quarantine", model.read),
    ):
        source_rows = [tuple(row.values()) for row in read_table("staged_trees")]
        rows = [
            row + results_by_key[row[:2]]
            for row in source_rows
            if row[:2] in results_by_key
        ]
        expected_rows = [
            row for row in rows if (row[-2] == "accepted") == (partition == "accepted")
        ]
        actual_df = spark.read.parquet(f"{tmp_path}/sorted_rows/shelf={partition}")
        assert_same_rows(actual_df.collect(), expected_rows)


def test_affected_rows_writes_changed_keys(spark, model, tmp_path):
    merges.affected_rows(spark, model.folder, str(tmp_path))
    stored_by_uuid = model.stored["inspections"].index(["inspection_uuid"])
    changed_keys = {
        (row["upload_id"], match["inspection_id"])
        for row, incoming, invalid in expected.parse_inspections(model)
        for match in stored_by_uuid.get((incoming["inspection_uuid"],), [])
        if not invalid and has_changes(match, incoming)
    }
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/changed_keys"))
        == sorted(changed_keys)
        != []
    )


def test_key_screen_can_be_reloaded(spark, model, tmp_path):
    original_df = backlog.approx_duplicate_screen(spark, model.folder, str(tmp_path))
    staged_df = Register(spark, model.folder).clean("staged_trees")
    reloaded_df = KeyScreen(spark, f"{tmp_path}/key_screen").screen(staged_df, TREE_KEY)
    assert collect_sorted_rows(
        reloaded_df, *original_df.columns
    ) == collect_sorted_rows(original_df)
    assert not any(file.endswith("/trees.parquet") for file in reloaded_df.inputFiles())


def test_readme_example(spark, data_dir, tmp_path):
    register = Register(spark, f"{data_dir}/sf0.001")
    uploads = register.file_uploads(TREES, "town/census")
    restore_files(uploads, register.lines, str(tmp_path / "inbox"))
    register.targets[TREES.name].write.parquet(str(tmp_path / "trees.parquet"))
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    namespace = {"spark": spark, "root": tmp_path, "uploads": uploads}
    exec(re.search("```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert (
        namespace["tables"][TREES.name].count() > register.targets[TREES.name].count()
    )
