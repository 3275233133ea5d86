"""Test evaluating each upload independently against a target table. All test data is synthetic."""

from dataclasses import replace

import pytest

from loadgate.config import Destination, Layer
from loadgate.operators.staging import Staged
from loadgate.operators.target import Target
from loadgate.plans.table_merge import TableMerge
from loadgate.sources.tables import local_table
from tests.helpers import collect_sorted_rows

LOAD_SETTINGS = ("code", "state"), "none", "line", ("code",)
TOWN_DESTINATION = Destination(
    1, "public", "posts", "town", "survey", "upsert", *LOAD_SETTINGS
)
COUNTY_DESTINATION = replace(TOWN_DESTINATION, destination_id=2, repository="county")
CODES_ONLY_DESTINATION = replace(
    TOWN_DESTINATION, destination_id=3, project="codes", target_fields=("code",)
)
INSERT_DESTINATION = replace(
    TOWN_DESTINATION, destination_id=4, project="new", import_type="insert"
)
STORED_ROWS = [(1, "A", "old"), (2, "B", None), (3, None, "old"), (4, "C", "old")]


@pytest.fixture
def judge(spark, work):
    """Return a function that computes outcomes for (destination, [(code, state), ...]) uploads."""
    target_df = local_table(
        spark, STORED_ROWS, "post_id BIGINT, code STRING, state STRING"
    )
    target = Target(Layer("posts", "post_id"), work.save(target_df, "posts"))

    def compute_outcomes(*uploads):
        rows = (
            (upload_id, row_no, destination.destination_id, *cells)
            for upload_id, (destination, upload_rows) in enumerate(uploads, 1)
            for row_no, cells in enumerate(upload_rows, 1)
        )
        metadata_schema = "upload_id BIGINT, row_no BIGINT, destination_id BIGINT"
        rows = local_table(
            spark, rows, f"{metadata_schema}, cell_code STRING, cell_state STRING"
        )
        rows = rows.selectExpr(
            "*",
            "string(row_no) AS row_id",
            "1L AS position",
            "TIMESTAMP_NTZ '2025-01-01 00:00:00' AS submitted_at",
            "'ana' AS user_login",
        )
        destinations = list(dict.fromkeys(destination for destination, _ in uploads))
        return (
            TableMerge(target, Staged(rows, destinations), work).each_alone().outcomes
        )

    return compute_outcomes


def test_counts_with_null_and_duplicate_keys(judge):
    outcomes_df = judge(
        (
            TOWN_DESTINATION,
            [
                ("A", None),
                ("B", None),
                ("C", "old"),
                ("D", None),
                (None, None),
                (None, None),
            ],
        ),
        (COUNTY_DESTINATION, [("A", "new"), ("B", "new"), ("D", "new"), (None, "old")]),
        (COUNTY_DESTINATION, [("D", "new"), ("D", "new")]),
        (TOWN_DESTINATION, [("A", "old")]),
        (CODES_ONLY_DESTINATION, [("A", None), ("D", None), (None, None)]),
        (INSERT_DESTINATION, [("D", "new"), ("D", "newer"), ("E", None)]),
    )
    assert collect_sorted_rows(
        outcomes_df, "upload_id", "problem", "nvl(inserted, 0)", "nvl(updated, 0)"
    ) == [
        (1, None, 3, 1),
        (2, None, 2, 2),
        (3, "merge_failed", 0, 0),
        (5, None, 2, 0),
        (6, None, 2, 0),
    ]


def test_upserts_with_same_columns_scan_target_once(judge):
    outcomes_df = judge(
        (TOWN_DESTINATION, [("A", "new")]), (COUNTY_DESTINATION, [("D", "new")])
    )
    plan = outcomes_df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet [code") == 1
