"""Test that row numbers, running aggregates and graph results do not depend on partitioning."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from loadgate.operators import graphs, ordering
from loadgate.sources.tables import local_table
from tests.helpers import collect_sorted_rows


@pytest.fixture(autouse=True)
def many_partitions(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_row_numbers_are_consecutive_across_partitions(spark, work):
    values = random.Random(1).sample(range(-(10**12), 10**12), 500)
    df = local_table(spark, zip(values), "value BIGINT").repartition(5)
    numbered_df, row_count = ordering.number_rows(df, ["value"], "number", work)
    assert row_count == 500
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_rows(numbered_df, "number", "value") == list(
        enumerate(sorted(values), start=1)
    )


@pytest.mark.parametrize("slice_rows", [20, 10_000])
@pytest.mark.parametrize("descending", [False, True])
def test_look_back_aggregates_preceding_rows(
    spark, work, monkeypatch, slice_rows, descending
):
    monkeypatch.setattr(ordering, "SLICE_ROWS", slice_rows)
    rng = random.Random(2)
    keys = rng.choices(["hot", None, "cold"], [30, 10, 1], k=400)
    rows = [
        (key, position, rng.choice([position, *[None] * 60]))
        for position, key in enumerate(keys)
    ]
    expected = []
    for key, position, _ in rows:
        preceding_rows = rows[:position] if not descending else rows[:position:-1]
        values = [
            value
            for other_key, _, value in preceding_rows
            if other_key == key and value is not None
        ]
        expected.append((position, sum(values), values[-1] if values else None))

    def aggregate_preceding(group, order):
        order = order.reversed() if descending else order
        return order.look_back(
            group, totals={"total": "mark"}, latest={"latest": "mark"}
        )

    df = local_table(spark, rows, "key STRING, place INT, mark INT").repartition(3)
    result_df = ordering.compute_over_ordered_groups(
        df, ["key"], ["place"], aggregate_preceding, work
    )
    assert collect_sorted_rows(result_df, "place", "total", "latest") == expected


def test_long_list_is_sorted_by_code_point(spark, work, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 10)
    items = [
        *map(str, range(300)),
        *["7"] * 100,
        "😀",
        "\N{FULLWIDTH DIGIT NINE}",
        "a",
        "B",
        "1, 2",
    ]
    rows = [(1, item) for item in items] + [(1, None), (2, "x"), (3, None)]
    df = local_table(spark, rows, "key INT, item STRING").repartition(3)
    result_df = ordering.concat_chunks(
        ordering.collect_sorted_chunks(df, ["key"], "item", work), "items_text"
    )
    assert collect_sorted_rows(result_df) == [(1, ", ".join(sorted(items))), (2, "x")]


@pytest.mark.parametrize("task_links", [30, 1000])
def test_rejected_claims_do_not_block_later_claims(
    spark, work, monkeypatch, task_links
):
    monkeypatch.setattr(graphs, "TASK_LINKS", task_links)
    rng = random.Random(3)
    claims = {
        position: {position, position + 1, -rng.randrange(150)}
        for position in range(1, 61)
    }
    claimed_keys, rejected_positions = set(), []
    for position, requested_keys in claims.items():
        if claimed_keys & requested_keys:
            rejected_positions.append((position,))
        else:
            claimed_keys |= requested_keys
    rows = [(claim, position) for position in claims for claim in claims[position]]
    claims_df = local_table(spark, rows * 2, "claim BIGINT, position BIGINT")
    assert (
        collect_sorted_rows(
            graphs.find_claim_losers(claims_df, claims_df.count(), work)
        )
        == rejected_positions
    )


@pytest.mark.parametrize("task_links", [200, 1000])
def test_chain_depths(spark, work, monkeypatch, task_links):
    monkeypatch.setattr(graphs, "TASK_LINKS", task_links)
    rng = random.Random(4)
    edges = {
        (n, max(1, n - rng.randint(1, 9))) for n in rng.choices(range(2, 400), k=900)
    }
    depths = {}
    for position, predecessor in sorted(edges):
        depths[position] = max(depths.get(position, 1), depths.get(predecessor, 1) + 1)
    edges_df = local_table(spark, edges, "position BIGINT, earlier BIGINT")
    assert collect_sorted_rows(graphs.chain_depths(edges_df, work)) == sorted(
        depths.items()
    )


def test_each_block_result_is_written_once(spark, work, monkeypatch):
    monkeypatch.setattr(graphs, "TASK_LINKS", 20)
    rows_written, original_save = Counter(), work.save

    def save_and_count(df, label):
        rows_written[label] += (saved_df := original_save(df, label)).count()
        return saved_df

    work.save = save_and_count
    chain_df = spark.range(2, 42).selectExpr("id AS position", "id - 1 AS earlier")
    assert graphs.chain_depths(chain_df, work).count() == rows_written["depths"] == 40
    claims_df = chain_df.selectExpr(
        "position", "explode(array(position, earlier)) AS claim"
    )
    assert (
        graphs.find_claim_losers(claims_df, 80, work).count()
        == rows_written["losers"]
        == 20
    )


@pytest.mark.parametrize("task_links", [150, 10_000])
def test_connected_components_handles_path_and_star_graphs(
    spark, work, monkeypatch, task_links
):
    monkeypatch.setattr(graphs, "TASK_LINKS", task_links)
    nodes = random.Random(5).sample(range(-5000, 5000), 702)
    components = nodes[:500], nodes[500:700], nodes[700:]
    edges = [
        *pairwise(components[0]),
        *((node, components[1][0]) for node in components[1]),
        components[2],
    ]
    nodes_by_label = {}
    edges_df = local_table(spark, edges, "node BIGINT, other BIGINT")
    for node, label in collect_sorted_rows(graphs.connected_components(edges_df, work)):
        nodes_by_label.setdefault(label, []).append(node)
    assert sorted(nodes_by_label.values()) == sorted(map(sorted, components))
