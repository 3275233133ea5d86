"""Test seeded alignment against brute-force alignment of every item with every document."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadgate.llm import decontamination, jobs
from loadgate.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    local_alignment,
    score_upper_bound,
)
from loadgate.sources.tables import local_table
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
)

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def compute_reference_score(item, passage):
    row, best_score = [0] * (len(passage) + 1), 0
    for item_token in item:
        prev_row, row = row, [0]
        for j, passage_token in enumerate(passage):
            diagonal_score = prev_row[j] + (
                MATCH if item_token == passage_token else MISMATCH
            )
            row.append(max(0, diagonal_score, prev_row[j + 1] + GAP, row[j] + GAP))
        best_score = max(best_score, *row)
    return best_score


def benchmark(spark, items):
    return local_table(spark, items, "item_id BIGINT, text STRING")


@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_reference_score(item, passage):
    score, first, last = local_alignment(np.array(item), np.array(passage))
    assert (
        score
        == compute_reference_score(item, passage)
        == compute_reference_score(item, passage[first : last + 1])
    )


@given(SEQUENCES, SEQUENCES)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    assert compute_reference_score(item, passage) <= score_upper_bound(
        np.array(item), np.array(passage)
    )


def test_leaks_are_independent_of_batch_size(monkeypatch):
    rng = random.Random(11)
    items = [f"which of the following {generate_text(rng, 25)}" for _ in range(30)]
    texts = pa.array(
        [f"{generate_text(rng, 9)} {edited(rng, item, 3)}" for item in items]
    )
    index = decontamination._BenchmarkIndex(
        pa.table({"item_id": range(30), "text": items}), LeakSearchConfig()
    )
    baseline = index.leaks(texts)
    monkeypatch.setattr(decontamination, "BATCH_PAIRS", 7)
    assert index.leaks(texts) == baseline and set(baseline) == {
        (n, n) for n in range(30)
    }


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_leaks_in_edited_copies_match_brute_force(
    spark, work, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(8)
    items = [generate_text(rng, rng.randint(15, 45)) for _ in range(8)]
    texts = [generate_text(rng, 60) for _ in range(30)]
    for n in range(40):
        tokens = edited(rng, items[n % 8], n % 5).split()
        tokens.insert(rng.randrange(len(tokens)), "inserted")
        del tokens[rng.randrange(len(tokens))]
        texts.append(
            f"{generate_text(rng, 20)} {' '.join(tokens)} {generate_text(rng, 20)}"
        )
    expected = [
        (n, item_id, score)
        for n, text in enumerate(texts)
        for item_id, item in enumerate(map(str.split, items))
        if (score := compute_reference_score(item, text.split()))
        >= LeakSearchConfig().needed_score(len(item))
    ]
    leaks_df = find_leaks(
        documents(spark, texts), benchmark(spark, enumerate(items)), work
    )
    assert len(expected) >= 38
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "score") == expected


def test_detects_frequent_item_but_not_its_boilerplate_alone(spark, work):
    rng = random.Random(9)
    boilerplate = "which of the following is true"
    item = f"{boilerplate} {generate_text(rng, 20)}"
    texts = [
        f"{generate_text(rng, 9)} {item if n % 3 else boilerplate}" for n in range(300)
    ]
    leaks_df = find_leaks(documents(spark, texts), benchmark(spark, [(1, item)]), work)
    assert collect_sorted_rows(leaks_df, "doc_id") == [
        (n,) for n in range(300) if n % 3
    ]


@pytest.mark.parametrize("kind", ["edited", "half", "one seed"])
def test_detects_heavily_duplicated_partial_copies(spark, work, kind):
    rng = random.Random(10)
    item = generate_text(rng, 40).split()
    # Synthetic corruptions of the item, each of which preserves fewer than half of its seeds.
    corrupted_tokens = {
        "edited": ["other" if n % 5 == 4 else word for n, word in enumerate(item)],
        "half": item[:20],
        "one seed": [
            "other" if n and n % 3 == 0 else word for n, word in enumerate(item)
        ],
    }[kind]
    passage = " ".join(corrupted_tokens)
    texts = [passage] * 1000 + [
        f"{generate_text(rng, 9)} {passage} x{n}" for n in range(1000)
    ]
    docs_df = documents(spark, texts + [generate_text(rng, 60) for _ in range(200)])
    leaks_df = find_leaks(docs_df, benchmark(spark, [(1, " ".join(item))]), work)
    actual = collect_sorted_rows(leaks_df, "doc_id", "score")
    assert len(actual) == len(texts)
    assert actual == [
        (n, compute_reference_score(item, text.split())) for n, text in enumerate(texts)
    ]


def test_handles_edge_case_rows_and_items(spark, work):
    item = "How many moons has the fifth planet from the sun"
    variant = "HOW many moons,\nhas the fifth planet from the Sun"
    contaminated_rows = [(None, variant), (1005, f"😀 {LONG_TEXT} {variant}?")]
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + contaminated_rows)
    )
    items_df = benchmark(
        spark, [(1, item), (1, item), (2, None), (None, ""), (3, "one id with")]
    )
    leaks_df = find_leaks(docs_df, items_df, work)
    actual = collect_sorted_rows(leaks_df, "doc_id", "similarity", "start", "end")
    assert [
        (dict(contaminated_rows)[n][i:j], similarity) for n, similarity, i, j in actual
    ] == [(variant, 1)] * 2
    expected_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    assert collect_sorted_rows(
        drop_contaminated(docs_df, leaks_df)
    ) == collect_sorted_rows(expected_df)
    assert find_leaks(docs_df.limit(0), items_df, work).isEmpty()
    assert find_leaks(docs_df, items_df.limit(0), work).isEmpty()


def test_job_flags_documents_containing_benchmark_items(spark, data_dir):
    input_dir = f"{data_dir}/sf0.01"
    tables = jobs.load_corpus(spark, input_dir)
    items = [item for (item,) in collect_sorted_rows(tables["benchmark"], "text")]
    texts = collect_sorted_rows(tables["documents"], "doc_id", "text")
    exact_match_ids = {
        doc_id for doc_id, text in texts if any(item in text for item in items)
    }
    flags = dict(
        collect_sorted_rows(
            jobs.benchmark_leaks(spark, input_dir), "doc_id", "contaminated"
        )
    )
    assert len(flags) == len(texts) and all(flags[doc_id] for doc_id in exact_match_ids)
    assert 0 < sum(flags.values()) <= 1.2 * len(exact_match_ids)
