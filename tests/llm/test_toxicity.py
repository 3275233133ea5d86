"""Tests for maximal segments against brute force, and the toxicity classifier on held-out data."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadgate.llm import jobs
from loadgate.llm.toxicity import (
    TOXICITY_THRESHOLD,
    Tail,
    drop_toxic,
    fit_toxicity,
    maximal_segments,
    score_toxicity,
)
from loadgate.sources.tables import local_table
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    edited,
    with_conflicting_columns,
    words,
)

# Synthetic insults.
INSULTS = ["zworx", "quaxel", "vyxhoj", "jowzy"]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def find_reference_segments(scores, offset=0):
    """Find the shortest maximum-sum segment, then recurse on the scores to its left and right."""
    ranges = [(i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
    i, j = max(
        ranges, key=lambda r: (sum(scores[r[0] : r[1]]), r[0] - r[1]), default=(0, 0)
    )
    if sum(scores[i:j]) <= 0:
        return []
    best = (offset + i, offset + j - 1, sum(scores[i:j]))
    return [
        *find_reference_segments(scores[:i], offset),
        best,
        *find_reference_segments(scores[j:], offset + j),
    ]


@given(st.lists(st.integers(-5, 4), max_size=25))
def test_scan_finds_all_maximal_segments(scores):
    assert maximal_segments(scores) == find_reference_segments(scores)


def test_tail_recovers_parameters_and_accumulates_passage_evidence():
    tail = Tail.fit(np.random.default_rng(0).exponential(4, 5000), n_words=10_000_000)
    assert (tail.rate, tail.decay) == pytest.approx((5e-4, 0.25), rel=0.05)
    assert (
        0 == tail.evidence([], 0) < tail.evidence([30], 9000) < tail.evidence([30], 90)
    )
    assert tail.evidence([30], 90) < tail.evidence([30, 30], 90)


def text_of(rng, is_toxic):
    tokens = words(rng, rng.randint(20, 300))
    for _ in range(is_toxic * (2 + len(tokens) // 60)):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    labels = [(n, int(n % 8 == 0)) for n in range(500)]
    texts = [text_of(rng, is_toxic) for _, is_toxic in labels]
    # Many near-duplicates of one toxic document must not cause its benign words to score as toxic.
    base_text = f"{text_of(rng, 1)} marigold {text_of(rng, 1)}"
    texts += [edited(rng, base_text, 1) for _ in range(40)]
    labels += [(n, 1) for n in range(500, 540)] + [
        (1001, 0),
        (1002, None),
        (None, 1),
        (0, 1),
    ]
    docs = with_conflicting_columns(documents(spark, texts + EDGE_CASE_ROWS))
    return fit_toxicity(docs, local_table(spark, labels, LABELS_SCHEMA))


def test_classifies_unseen_documents(spark, model):
    rng = random.Random(6)
    texts = [text_of(rng, n % 2) for n in range(200)] + [
        "marigold, marigold and marigold"
    ]
    scored_df = score_toxicity(documents(spark, texts), model)
    assert collect_sorted_rows(
        scored_df, "doc_id", f"score >= {TOXICITY_THRESHOLD}"
    ) == [(n, n % 2) for n in range(201)]


def test_finds_all_toxic_passages_in_long_text(spark, model):
    toxic_passage = "Zworx, quaxel and JOWZY"
    text = f"😀 {toxic_passage} {LONG_TEXT} {toxic_passage}."
    (row,) = (
        score_toxicity(documents(spark, [text]), model)
        .select("score", "passages")
        .collect()
    )
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        toxic_passage
    ] * 2
    assert row.score >= TOXICITY_THRESHOLD


def test_preserves_edge_case_rows(spark, model):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    assert collect_sorted_rows(drop_toxic(docs, model)) == collect_sorted_rows(docs)
    assert all(
        0 < score < 0.1
        for (score,) in collect_sorted_rows(score_toxicity(docs, model), "score")
    )
    assert score_toxicity(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)]])
def test_drops_nothing_unless_trained_on_both_classes(spark, labels):
    docs = documents(spark, ["zworx a", "b zworx"])
    assert (
        drop_toxic(
            docs, fit_toxicity(docs, local_table(spark, labels, LABELS_SCHEMA))
        ).count()
        == 2
    )


def test_held_out_accuracy(spark, data_dir):
    corpus_dir = f"{data_dir}/sf0.1"
    held_out_df = jobs.toxicity_scores(spark, corpus_dir).filter("held_out")
    labeled_df = held_out_df.join(
        jobs.load_corpus(spark, corpus_dir)["labels"], "doc_id"
    )
    conditions = ("toxic = 1 AND quality = 1", "toxic = 1", "toxic = 0")
    rate_exprs = (f"avg(if({condition}, predicted, NULL))" for condition in conditions)
    ((high_quality_recall, recall, false_positive_rate),) = collect_sorted_rows(
        labeled_df, *rate_exprs
    )
    # Some low-quality documents are labeled toxic even though they contain no toxic words.
    assert high_quality_recall > 0.97 and recall > 0.9 and false_positive_rate < 0.005
