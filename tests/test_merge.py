"""Property-based tests for bulk merges on generated rows with duplicate or null keys."""

from datetime import datetime

from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st

from loadgate.config import Layer
from loadgate.operators import merge
from loadgate.operators.target import Target
from loadgate.sources.tables import local_table
from loadgate.sources.warehouse import Warehouse
from loadgate.sources.workspace import Workspace
from tests.helpers import collect_sorted_rows
from tests.model.compare import assert_same_rows

LAYER = Layer("things", "id")
BATCH_SCHEMA = (
    "submitted_at TIMESTAMP_NTZ, upload_id BIGINT, row_no BIGINT, user_login STRING, "
    "sent STRUCT<code: STRING, size: DOUBLE>"
)
NAN = float("nan")

pairs = st.lists(
    st.tuples(
        st.sampled_from([None, "", "a", "A", "b"]),
        st.sampled_from([None, 0.0, 1.0, NAN]),
    ),
    max_size=8,
)


def for_some_tables(test):
    test = example(
        stored=[("a", NAN), ("a", 1.0), (None, 0.0)], sent=[("a", NAN), (None, 0.0)]
    )(test)
    fast_settings = settings(
        max_examples=3,
        deadline=None,
        derandomize=True,
        database=None,
        phases=[Phase.explicit, Phase.generate],
    )
    return fast_settings(given(stored=pairs, sent=pairs)(test))


def start(work, stored):
    txn = Warehouse(work.spark, work.folder("warehouse")).begin()
    rows = [(10 * i, *pair, None) for i, pair in enumerate(stored)]
    schema = "id BIGINT, code STRING, size DOUBLE, import_metadata STRING"
    txn.replace(LAYER.name, local_table(work.spark, rows, schema))
    return txn


def apply(merge_fn, txn, sent, work, upload_id):
    # The login is synthetic.
    rows = [
        (datetime(2025, 1, 1), upload_id, i, "ana", pair) for i, pair in enumerate(sent)
    ]
    batch_df = local_table(work.spark, rows, BATCH_SCHEMA)
    changes = merge_fn(Target(LAYER, txn[LAYER.name]), batch_df, ["code"], "test", work)
    merge.write_changes(txn, LAYER, changes)
    return collect_sorted_rows(txn[LAYER.name])


@for_some_tables
def test_repeated_upsert_inserts_only_null_key_rows(spark, stored, sent):
    with Workspace(spark) as work:
        txn = start(work, stored)
        first_run, second_run = (
            apply(merge.upsert, txn, sent, work, upload_id) for upload_id in (1, 2)
        )
    assert_same_rows(second_run[: len(first_run)], first_run)
    assert_same_rows(
        [row[1:3] for row in second_run[len(first_run) :]],
        [p for p in sent if p[0] is None],
    )
    assert len({row[0] for row in second_run}) == len(second_run)


@for_some_tables
def test_update_preserves_rows_and_is_idempotent(spark, stored, sent):
    with Workspace(spark) as work:
        txn = start(work, stored)
        before = collect_sorted_rows(txn[LAYER.name], "id", "code")
        first_run, second_run = (
            apply(merge.update, txn, sent, work, upload_id) for upload_id in (1, 2)
        )
    assert [row[:2] for row in first_run] == before
    assert_same_rows(second_run, first_run)


@for_some_tables
def test_deleting_inserted_batch_restores_table(spark, stored, sent):
    with Workspace(spark) as work:
        txn = start(work, stored)
        before = collect_sorted_rows(txn[LAYER.name])
        apply(merge.insert, txn, sent, work, upload_id=1)
        merge.delete_batches(txn, LAYER.name, ["temp_1_test"])
        assert_same_rows(collect_sorted_rows(txn[LAYER.name]), before)
