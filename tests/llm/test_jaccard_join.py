"""Test the chosen-path similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadgate.llm import chosen_path, jaccard_join, jobs
from loadgate.llm.chosen_path import RecallEstimator
from loadgate.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_similar_documents,
)
from loadgate.llm.shingles import near_consensus
from loadgate.llm.tasks import lengths_to_offsets
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
)

TINY_LIMITS = {
    "loadgate.llm.chosen_path.BUCKET_SETS": 4,
    "loadgate.llm.chosen_path.USUAL_DEPTH": 4,
    "loadgate.llm.documents.BROADCAST_ROWS": 0,
    "loadgate.llm.jaccard_join.BLOCK_SETS": 16,
}


def get_shingles(text, n):
    tokens = text.lower().split()
    return {tuple(tokens[i : i + n]) for i in range(max(1, len(tokens) - n + 1))}


def brute_force_jaccard_join(texts, threshold=0.8, n=5):
    """Compare all pairs and return each text's index, cluster ID and link count."""
    shingle_sets = [get_shingles(text, n) for text in texts]
    cluster_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) / (
            len(left) + len(right) - overlap
        ) >= threshold:
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if label == max_id else label for label in cluster_ids
            ]
    return list(zip(range(len(texts)), cluster_ids, link_counts))


@pytest.fixture(scope="module")
def texts():
    rng, corpus = random.Random(10), []
    for n in range(60):
        original = generate_text(rng, rng.randint(60, 250))
        corpus += [original, edited(rng, original, n % 8)]
    template = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 80)
    edit_chain = [generate_text(rng, 200)]
    corpus += [edited(rng, template, rng.randint(0, 4)) for _ in range(150)]
    corpus += [
        f"{shared_prefix} {generate_text(rng, rng.randint(5, 90))}" for _ in range(60)
    ]
    for _ in range(25):
        edit_chain.append(edited(rng, edit_chain[-1], 3))
    corpus += [*edit_chain, "too short", "short too"]
    # These two share 8 of 10 shingles, which is exactly the similarity threshold.
    corpus += [" ".join("abcdefghijklm"), " ".join("BCDEFGHIJKLMN")]
    return rng.sample(corpus, len(corpus))


@pytest.mark.parametrize("limits", [{}, TINY_LIMITS], ids=["usual", "tiny"])
def test_clusters_and_link_counts_match_brute_force(
    spark, work, monkeypatch, texts, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(name, limit)
    docs_df = documents(spark, texts)
    expected = brute_force_jaccard_join(texts)
    assert (
        collect_sorted_rows(
            cluster_similar_documents(docs_df, work), "doc_id", "class_id", "n_links"
        )
        == expected
    )
    representatives = [(n,) for n, label, _ in expected if n == label]
    assert (
        collect_sorted_rows(drop_near_duplicates(docs_df), "doc_id") == representatives
    )


def test_custom_threshold_and_shingle_size(spark, work, texts):
    clusters_df = cluster_similar_documents(
        documents(spark, texts[:150]), work, SimilarityConfig(0.6, 3)
    )
    assert collect_sorted_rows(
        clusters_df, "doc_id", "class_id", "n_links"
    ) == brute_force_jaccard_join(texts[:150], 0.6, 3)


def test_large_cluster_does_not_materialize_all_pairs(spark, work):
    rng = random.Random(11)
    original = generate_text(rng, 200)
    near_duplicates = [edited(rng, original, 1) for _ in range(1200)]
    assert len(near_duplicates) > max(chosen_path.BUCKET_SETS, jaccard_join.BLOCK_SETS)
    saved_dfs, original_save = [], work.save
    work.save = lambda *args: saved_dfs.append(original_save(*args)) or saved_dfs[-1]
    clusters_df = cluster_similar_documents(documents(spark, near_duplicates), work)
    assert set(collect_sorted_rows(clusters_df, "class_id", "n_links")) == {
        (0, len(near_duplicates) - 1)
    }
    assert max(df.count() for df in saved_dfs) < 100 * len(near_duplicates)


@pytest.fixture
def saved_rows(work):
    """Track the number of rows that the workspace saves, by label."""
    row_counts, original_save = Counter(), work.save

    def save_and_count(df, label):
        row_counts[label] += (saved_df := original_save(df, label)).count()
        return saved_df

    work.save = save_and_count
    return row_counts


def test_clustering_near_duplicates_uses_one_tile_per_block(
    spark, work, monkeypatch, saved_rows
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 10)
    rng = random.Random(20)
    original = generate_text(rng, 200)
    near_duplicates_df = documents(
        spark, [edited(rng, original, 1) for _ in range(200)]
    )
    assert set(
        collect_sorted_rows(
            cluster_similar_documents(near_duplicates_df, work, count_links=False),
            "class_id",
        )
    ) == {(0,)}
    assert saved_rows["compared"] < 3 * 200


def test_counting_links_in_large_cluster_uses_tiles_only_for_outliers(
    spark, work, monkeypatch, saved_rows
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 10)
    rng = random.Random(21)
    original = generate_text(rng, 200)
    near_duplicates = [edited(rng, original, 1 + n % 2) for n in range(300)]
    near_duplicates += [
        *near_duplicates[:20],
        *(edited(rng, original, 3) for _ in range(5)),
    ]
    clusters_df = cluster_similar_documents(documents(spark, near_duplicates), work)
    assert collect_sorted_rows(
        clusters_df, "doc_id", "class_id", "n_links"
    ) == brute_force_jaccard_join(near_duplicates)
    assert 0 < saved_rows["compared"] < 2 * len(near_duplicates)


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 44), max_size=7), st.booleans()), min_size=1
    ),
    st.sampled_from([0.5, 0.8, 0.9, 1.0]),
)
def test_sets_near_any_consensus_are_pairwise_similar(changes, threshold):
    sets = [set(range(30)) ^ change for change, _ in changes]
    flattened = np.array(
        [item for shingles in sets for item in sorted(shingles)], np.uint64
    )
    is_voter = np.array([votes for _, votes in changes])
    is_near = near_consensus(
        flattened, lengths_to_offsets([*map(len, sets)]), is_voter, threshold
    )
    for left, right in combinations(
        (shingles for shingles, near in zip(sets, is_near) if near), 2
    ):
        assert len(left & right) / len(left | right) >= threshold


def test_deeper_runs_need_more_repetitions():
    estimator = RecallEstimator(0.8, 0.99)
    planned_runs = estimator.runs_needed(4)
    estimator.add(planned_runs, 16)
    assert estimator.reached < 0.99
    estimator.add(estimator.runs_needed(16), 16)
    assert estimator.reached >= 0.99 and estimator.runs_needed(16) == 0


def test_handles_edge_case_rows(spark):
    near_duplicates = [
        (7, edited(random.Random(12), LONG_TEXT, 50)),
        (None, "One id with one text"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + near_duplicates)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [None, -(2**63), 7, 1001, 1004, 1005, 1005, 1006]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "key") == [
        (doc_id, "mine") for doc_id in expected_ids
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, data_dir):
    input_dir = f"{data_dir}/sf0.01"
    texts = [
        text
        for _, text in collect_sorted_rows(
            jobs.load_corpus(spark, input_dir)["documents"], "doc_id", "text"
        )
    ]
    assert collect_sorted_rows(
        jobs.near_duplicate_classes(spark, input_dir)
    ) == brute_force_jaccard_join(texts)
