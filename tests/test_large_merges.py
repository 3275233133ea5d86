"""Test that large merges avoid unnecessary scans and shuffles. Posts and logins are synthetic."""

import re
from dataclasses import replace

import pytest

from loadgate.config import Destination, Layer
from loadgate.functions.formats import UUID
from loadgate.operators import keysets, merge, ordering
from loadgate.operators.joins import join_on
from loadgate.operators.staging import Staged
from loadgate.operators.target import Target
from loadgate.plans import table_merge
from loadgate.sources import warehouse, workspace
from loadgate.sources.tables import local_table
from tests.helpers import get_final_plan, collect_sorted_rows

POSTS_LAYER = Layer("posts", "post_id")
LOAD_SETTINGS = ("code", "state"), "none", "code", ("code",)
UPSERT_DESTINATION = Destination(
    1, "public", "posts", "town", "survey", "upsert", *LOAD_SETTINGS
)


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(merge, "PLAIN_REWRITE_BYTES", 0)
    monkeypatch.setattr(table_merge, "NARROWING_BYTES", 0)


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame written under each label or table name."""
    written_dfs = {}
    original_write = workspace.write_table

    def record_write(df, path, spark):
        parent, name = path.split("/")[-2:]
        written_dfs[name.rpartition("-")[0] or parent] = df
        return original_write(df, path, spark)

    for module in (warehouse, workspace):
        monkeypatch.setattr(module, "write_table", record_write)
    return written_dfs


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def posts(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id AS post_id",
        "concat('P', id) AS code",
        "'old' AS state",
        "'{}' AS import_metadata",
    )


def merge_single_upload(
    target_df, codes, work, destination=UPSERT_DESTINATION, layer=POSTS_LAYER
):
    """Merge one single-row upload per code, using the upload's position as the new state."""
    uploads_df = local_table(
        work.spark, enumerate(codes, 1), "upload_id BIGINT, cell_code STRING"
    )
    staged_df = uploads_df.selectExpr(
        "*",
        "string(upload_id) AS cell_state",
        "cell_code AS row_id",
        "1L AS row_no",
        "1L AS destination_id",
        "upload_id AS position",
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' AS submitted_at",
        "'ana' AS user_login",
    )
    merger = table_merge.TableMerge(
        Target(layer, target_df), Staged(staged_df, [destination]), work
    )
    return merger.in_order("series", len(codes), logs_changes=True)


@pytest.mark.parametrize("words", [100, 0])
def test_rewrite_avoids_shuffle_when_keys_fit_in_broadcast(
    spark, tmp_path, monkeypatch, written, words
):
    monkeypatch.setattr(keysets, "BROADCAST_WORDS", words)
    changed_keys = [-(2**63), -64, -1, 0, 63, 2**63 - 1]
    unchanged_keys = [None, -65, -63, 1, 1, 64, 2**32]

    def make_df(keys, state):
        schema = "post_id BIGINT, state STRING, import_metadata STRING"
        return local_table(spark, [(key, state, None) for key in keys], schema)

    txn = warehouse.Warehouse(spark, str(tmp_path)).begin()
    txn.replace("posts", make_df(changed_keys + unchanged_keys, "old"))
    merge.write_changes(
        txn, POSTS_LAYER, merge.Changes(rewritten=make_df(changed_keys, "new"))
    )
    assert collect_sorted_rows(txn["posts"]) == collect_sorted_rows(
        make_df(changed_keys, "new").union(make_df(unchanged_keys, "old"))
    )
    assert ("Exchange hashpartitioning" in get_executed_plan(written["posts"])) == (
        words == 0
    )


@pytest.mark.parametrize("different", [40, 1])
def test_large_backlog_checks_for_hot_groups_only_when_keys_are_skewed(
    spark, work, monkeypatch, written, different
):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 10)
    merged = merge_single_upload(
        posts(spark, 50), [f"P{n % different}" for n in range(40)], work
    )
    latest_states = {n % different: str(n + 1) for n in range(40)}
    assert collect_sorted_rows(merged.changes.rewritten, "post_id", "state") == sorted(
        latest_states.items()
    )
    assert ("hot-groups" in written) == (different == 1)


@pytest.mark.parametrize(("words", "most_rows"), [(100, 130), (1, 300)])
def test_large_batch_prefilter_keeps_matches_with_few_false_positives(
    spark, work, monkeypatch, written, words, most_rows
):
    monkeypatch.setattr(keysets, "BROADCAST_WORDS", words)
    merged = merge_single_upload(
        posts(spark, 300), [f"P{n}" for n in range(0, 300, 3)], work
    )
    assert collect_sorted_rows(merged.changes.rewritten, "post_id") == [
        (n,) for n in range(0, 300, 3)
    ]
    assert written["narrowed"].count() <= most_rows


def test_target_larger_than_batch_is_scanned_once(spark, work):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    target_df = posts(spark, 5000)
    destination = replace(UPSERT_DESTINATION, import_type="update")
    merged = merge_single_upload(
        target_df.mapInArrow(count_rows, target_df.schema),
        ["P7", None, "P7"],
        work,
        destination,
    )
    assert collect_sorted_rows(merged.changes.rewritten, "post_id", "state") == [
        (7, "3")
    ]
    assert rows_read.value == 5000


def test_prefilter_keeps_duplicate_of_malformed_key(spark, work):
    destination = replace(UPSERT_DESTINATION, import_type="insert")
    layer = replace(POSTS_LAYER, formats={"code": UUID})
    merged = merge_single_upload(posts(spark, 50), ["P7"], work, destination, layer)
    assert collect_sorted_rows(merged.outcomes, "problem") == [("duplicates",)]


def test_prefilter_treats_signed_zeros_as_same_key(spark, work):
    target_df = posts(spark, 1).selectExpr("* EXCEPT (code)", "double('-0.0') AS code")
    assert collect_sorted_rows(
        merge_single_upload(target_df, ["0"], work).changes.rewritten, "post_id"
    ) == [(0,)]


def get_shuffled_columns(df, capsys):
    """Return the input column names of each shuffle in the query plan."""
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    return [re.findall(r"(\w+)#\d+", columns) for columns in exchange_inputs]


def test_join_does_not_shuffle_copy_or_hash_of_join_key(spark, capsys):
    batch_df = posts(spark, 5).selectExpr("struct(code, state) AS sent")
    matched_df = merge.join_stored_rows(batch_df, posts(spark, 9), ["code", "state"])
    assert get_shuffled_columns(matched_df, capsys) == [["sent"], ["stored"]]
    assert collect_sorted_rows(matched_df, "stored.post_id") == [(n,) for n in range(5)]


def test_join_on_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(20_000, numPartitions=8).selectExpr(
        "id", "if(id % 50 = 0, id, 1) AS key"
    )
    counts_df = skewed_df.groupBy("key").count().toDF("other", "count")
    assert "skew=true" in get_final_plan(
        join_on(skewed_df, ["key"], counts_df, ["other"], "left")
    )


def test_change_log_is_built_without_old_lineage_or_row_ids(spark, work, written):
    merged = merge_single_upload(posts(spark, 50), ["P1", "new", "P1", "new"], work)
    assert collect_sorted_rows(
        merged.changes.log, "upload_id", "new.post_id", "old.state", "new.state"
    ) == [
        (1, 1, "old", "1"),
        (2, 50, None, "2"),
        (3, 1, "1", "3"),
        (4, 50, "2", "4"),
    ]
    assert "import_metadata#" not in get_executed_plan(written["changes"])
    assert "row_id" not in written["new_key"].columns
