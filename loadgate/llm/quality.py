"""Select text similar to a trusted target sample, using importance resampling.

The target and raw text are each modelled as a bag of hashed unigrams and bigrams. A document's
weight is its likelihood ratio under the two models (Xie, Santurkar, Ma and Liang, "Data selection
for language models via importance resampling", 2023). Taking the top ``k`` by log weight plus
Gumbel noise gives a weighted sample without replacement (Kool, van Hoof and Welling, 2019).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, ln, shiftrightunsigned, xxhash64

from loadgate.llm.documents import row_key, select_texts
from loadgate.llm.tasks import map_texts, ship_library, split_batches
from loadgate.llm.words import SplitMode, split_words
from loadgate.operators.ordering import number_rows
from loadgate.sources.workspace import Workspace

# Pseudo-count that smooths each bucket's ratio toward 1, so that a small target sample doesn't
# penalise every word it happens to lack.
PRIOR_NGRAMS = 10


def _hash_ngram_features(
    texts: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and row index of each unigram and bigram of words and symbol runs.

    All repeated-word bigrams share one bucket, since each is too rare to learn individually.
    """
    words = split_words(texts, SplitMode.WITH_SYMBOLS)
    bigrams, starts = words.ngrams(2)
    bigrams[words.hashes[starts] == words.hashes[starts + 1]] = 0
    row_idx = np.repeat(np.arange(len(texts)), words.counts)
    bucket_ids = (np.concatenate([words.hashes, bigrams]) >> 32) * np.uint64(
        n_buckets
    ) >> 32
    return bucket_ids.view(np.int64), np.concatenate([row_idx, row_idx[starts]])


def ngram_counts(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Count n-gram occurrences per hash bucket across all documents."""
    ship_library(docs.sparkSession)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in split_batches(batches):
            counts += np.bincount(
                _hash_ngram_features(batch["text"], n_buckets)[0], minlength=n_buckets
            )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_ngrams, "bucket BIGINT, n BIGINT")
    )
    totals = partial.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, n_buckets: int = 1 << 16
) -> np.ndarray:
    """Estimate the log ratio of target to raw probability for each bucket.

    Both tables are scanned in full. An empty target yields all zeros, and hence a uniform sample.
    """
    target_counts = ngram_counts(target, n_buckets)
    raw_counts = ngram_counts(raw, n_buckets)
    raw_model = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    ratios = (target_counts + PRIOR_NGRAMS) / (
        target_counts.sum() * raw_model + PRIOR_NGRAMS
    )
    target_model = raw_model * ratios / (raw_model @ ratios)
    return np.log(target_model / raw_model)


def importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``n_ngrams`` and ``log_weight`` (0 if no words)."""
    broadcast = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def score_texts(texts: pa.Array) -> list[tuple[int, float]]:
        bucket_ids, row_idx = _hash_ngram_features(texts, len(broadcast.value))
        log_weights = np.bincount(row_idx, broadcast.value[bucket_ids], len(texts))
        return list(
            zip(
                np.bincount(row_idx, minlength=len(texts)).tolist(),
                log_weights.tolist(),
            )
        )

    weight = map_texts(
        docs.sparkSession, score_texts, "STRUCT<n_ngrams BIGINT, log_weight DOUBLE>"
    )
    weighted = docs.select(row_key().alias("key"), weight.alias("weight"))
    return weighted.select("key", "key.doc_id", "weight.*")


def gumbel_top_k(
    weights: DataFrame, k: int, workspace: Workspace, seed: int = 0
) -> DataFrame:
    """Add a Gumbel-perturbed ``priority``, a one-based ``rank`` and a ``selected`` flag.

    Exactly ``k`` rows are selected, or all if there are fewer. The noise is derived from a hash of
    the seed and row key, so it is deterministic across task retries. Duplicate rows tie and get
    consecutive ranks. Ranking is range-partitioned, so ``k`` may be as large as the table.
    """
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "key"), 12) + 0.5) / float(
        1 << 52
    )
    perturbed = weights.withColumn("priority", col("log_weight") - ln(-ln(uniform)))
    perturbed = workspace.save(perturbed.drop("rank", "selected"), "priorities")
    perturbed = perturbed.withColumn("_loss", -col("priority"))
    ranked, _ = number_rows(perturbed, ["_loss", "key"], "rank", workspace)
    return ranked.drop("_loss").withColumn("selected", col("rank") <= k)
