"""Tests for importance weights on held-out text and Gumbel top-k sampling probabilities."""

import math
import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, struct

from loadgate.llm import jobs
from loadgate.llm.quality import (
    fit_log_ratios,
    gumbel_top_k,
    importance_weights,
    ngram_counts,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
    words,
)


def test_log_weight_sums_over_all_unigrams_and_bigrams(spark):
    log_ratios = np.random.default_rng(0).normal(size=97)
    for text, n_words in (("One, two!? one", 5), (LONG_TEXT, 200_000)):
        docs = documents(spark, [text])
        counts = ngram_counts(docs, len(log_ratios))
        ((n_ngrams, log_weight),) = collect_sorted_rows(
            importance_weights(docs, log_ratios), "n_ngrams", "log_weight"
        )
        assert n_ngrams == counts.sum() == 2 * n_words - 1
        assert log_weight == pytest.approx(counts @ log_ratios)


def test_sampling_excludes_unseen_low_quality_text(spark, work):
    rng = random.Random(14)
    # Synthetic low-quality documents: symbol-heavy text, navigation menus and one repeated word.
    low_quality_texts = [
        text
        for _ in range(15)
        for text in ("$$$ ".join(words(rng, 80)), " | ".join(words(rng, 80)))
    ] + [f"{word} " * 80 for word in words(rng, 15)]
    fluent_texts = [
        " ".join(word for word, _ in groupby(words(rng, 80))) for _ in range(400)
    ]
    raw_df = documents(spark, fluent_texts[:200] + low_quality_texts)
    target_df = documents(spark, fluent_texts[200:])
    ranked_df = gumbel_top_k(
        importance_weights(raw_df, fit_log_ratios(target_df, raw_df)), 200, work
    )
    assert collect_sorted_rows(ranked_df.filter("selected"), "doc_id") == [
        (n,) for n in range(200)
    ]


def test_samples_rows_in_proportion_to_weights(spark, work):
    weights = spark.range(60_000).select(
        struct("id").alias("key"), (col("id") % 2 * math.log(3)).alias("log_weight")
    )
    ranked_df = gumbel_top_k(weights, 1200, work)
    selected_ids = collect_sorted_rows(ranked_df.filter("selected"), "key.id")
    assert len(selected_ids) == 1200
    assert np.mean(np.array(selected_ids) % 2) == pytest.approx(0.75, abs=0.04)
    priorities = [
        priority for _, priority in collect_sorted_rows(ranked_df, "rank", "priority")
    ]
    assert priorities == sorted(priorities, reverse=True)
    for seed in (0, 1):
        resampled_df = gumbel_top_k(weights.repartition(5), 1200, work, seed).filter(
            "selected"
        )
        assert (collect_sorted_rows(resampled_df, "key.id") == selected_ids) == (
            seed == 0
        )


def test_edge_case_rows_and_empty_tables(spark, work):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    assert fit_log_ratios(docs.limit(0), docs) == pytest.approx(0)
    weights = importance_weights(
        docs, fit_log_ratios(docs.filter("doc_id = 1005"), docs)
    )
    assert (
        collect_sorted_rows(
            weights.filter("doc_id IN (1001, 1002, 1003)"), "log_weight"
        )
        == [(0.0,)] * 3
    )
    ranks = collect_sorted_rows(gumbel_top_k(weights, 5, work), "rank", "selected")
    assert ranks == [(n, n <= 5) for n in range(1, len(EDGE_CASE_ROWS) + 1)]
    empty_weights = importance_weights(
        docs.limit(0), fit_log_ratios(docs.limit(0), docs.limit(0))
    )
    assert gumbel_top_k(empty_weights, 5, work).isEmpty()


def test_held_out_accuracy(spark, data_dir):
    corpus_dir = f"{data_dir}/sf0.1"
    held_out_df = jobs.quality_sample(spark, corpus_dir).filter(jobs.is_held_out())
    by_quality = held_out_df.join(
        jobs.load_corpus(spark, corpus_dir)["labels"], "doc_id"
    ).groupBy("quality")
    selection_rates = dict(by_quality.agg(expr("avg(int(selected))")).collect())
    assert selection_rates[1] > 0.98 and selection_rates[0] < 0.15
