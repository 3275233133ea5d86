"""Test that streaming results are up to date after each micro-batch and replays are idempotent."""

from datetime import datetime, timedelta

import pytest

from loadgate.config import Configuration, Destination, Rule
from loadgate.operators.rules import RuleBook
from loadgate.sources.tables import local_table
from loadgate.sources.warehouse import Warehouse
from loadgate.streaming import monitors
from loadgate.streaming.deliveries import run_until_caught_up
from tests.helpers import collect_sorted_rows

ROWS = "upload_id BIGINT, row_no BIGINT, code STRING, height STRING"
NOON = datetime(2025, 3, 1, 12)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def uploads(spark):
    rows = [
        (n, NOON - timedelta(days=n), None, "trees", "town", "census") for n in (1, 2)
    ]
    scope_schema = (
        "table_schema STRING, table_name STRING, repository STRING, project STRING"
    )
    return local_table(
        spark, rows, f"upload_id BIGINT, submitted_at TIMESTAMP_NTZ, {scope_schema}"
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that runs a micro-batch, deletes its checkpoint commit and replays it."""

    def run_and_replay(make_writer, rows, schema=ROWS):
        input_dir = str(tmp_path / "inbox")
        local_table(spark, rows, schema).write.parquet(input_dir, mode="append")
        stream = spark.readStream.schema(schema).parquet(input_dir)
        run_until_caught_up(make_writer(stream))
        last_commit = max(tmp_path.glob("warehouse/progress/*/commits/[0-9]"))
        for file in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
            file.unlink()
        run_until_caught_up(make_writer(stream))

    return run_and_replay


def test_detects_duplicate_ids_across_micro_batches(warehouse, deliver):
    monitor = monitors.DuplicateIds(warehouse, "code")
    deliver(monitor.writer, [(1, 5, "a", None), (1, 6, None, None), (1, 7, "", None)])
    assert collect_sorted_rows(monitor.read()) == []
    deliver(monitor.writer, [(1, 2, " a", None), (2, 1, "a", None)])
    assert collect_sorted_rows(monitor.read()) == [(1, "a", 2, 2, 5)]


def test_late_upload_does_not_overwrite_newer_values(warehouse, uploads, deliver):
    monitor = monitors.LatestValues(warehouse, ["code"], ["height"])
    for rows in ([(1, 1, "a", None)], [(2, 9, "a", "3"), (3, 1, "a", "unlisted")]):
        deliver(lambda stream: monitor.writer(stream, uploads), rows)
        assert warehouse.read("latest_values").count() == 1
    assert collect_sorted_rows(monitor.read(), "height", "upload_id", "rows_seen") == [
        (None, 1, 2)
    ]


def test_rule_error_retracts_earlier_counts_for_upload(
    spark, warehouse, uploads, deliver
):
    scope = "public", "trees", "town", "census"
    destination = Destination(
        1, *scope, "update", ("height",), "none", "code", ("code",)
    )
    config = Configuration(
        [destination], [Rule(1, "int(height) < 9", table_name="trees")]
    )
    monitor = monitors.RuleCounts(warehouse, config, RuleBook(spark))
    deliver(
        lambda stream: monitor.writer(stream, uploads),
        [(1, 4, "a", "10"), (2, 4, "a", "10")],
    )
    assert collect_sorted_rows(
        monitor.read(), "upload_id", "nb_rows", "first_row_no"
    ) == [(1, 1, 4), (2, 1, 4)]
    deliver(
        lambda stream: monitor.writer(stream, uploads),
        [(1, 3, "b", "11"), (2, 3, "b", "tall")],
    )
    assert collect_sorted_rows(
        monitor.read(), "upload_id", "nb_rows", "first_row_no"
    ) == [(1, 2, 3)]
    deliver(
        lambda stream: monitor.writer(stream, uploads),
        [(1, 9, "c", "12"), (2, 9, "c", "12")],
    )
    assert collect_sorted_rows(warehouse.read("rule_counts")) == [(1, 1, 3, 3)]


def test_late_request_merges_two_sessions(warehouse, deliver):
    monitor = monitors.UploadSessions(warehouse)
    schema = "user_login STRING, submitted_at TIMESTAMP_NTZ, check_or_import STRING"
    midpoint = NOON + timedelta(minutes=30)
    end_time = NOON + timedelta(hours=1)
    # The login is synthetic.
    deliver(monitor.writer, [("ana", NOON, None), ("ana", end_time, "import")], schema)
    assert monitor.read().count() == 2
    deliver(
        monitor.writer, [("ana", midpoint, "check"), ("", midpoint, "check")], schema
    )
    assert collect_sorted_rows(monitor.read()) == [("ana", NOON, end_time, 2, 1)]
