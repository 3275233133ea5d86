"""Find toxic passages as maximal-scoring segments of word log-odds, and score documents by them.

* Log-odds compare the toxic and clean word distributions under a Dirichlet prior based on the
  pooled frequencies (Monroe, Colaresi and Quinn, "Fightin' words", 2008).
* All maximal-scoring segments of a text are found in linear time (Ruzzo and Tompa, 1999).
* Segment scores in clean text have an extreme-value tail. This gives each passage an E-value (the
  expected number of such passages in clean text of the same length) and combines passages into a
  sum statistic (Karlin and Altschul, 1993), which logistic regression maps to a probability.

The tail distribution and the logistic regression are fitted on out-of-fold scores.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_or,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    ln,
    nullif,
    pmod,
    sequence,
    try_divide,
    xxhash64,
)

from loadgate.llm.documents import (
    sample_labelled_documents,
    long_array,
    unique_column_name,
)
from loadgate.llm.logistic import fit_logistic, sigmoid
from loadgate.llm.tasks import map_texts, ship_library, split_batches
from loadgate.llm.words import HashSet, SplitMode, Words, mix64, split_words
from loadgate.sources.workspace import Workspace

FOLDS = 4
# Each word is also counted under its stem, a prefix of this length shared by rarer inflections.
STEM_LETTERS = 4
# Dirichlet prior pseudo-counts: a constant per term, plus a fraction of the term's pooled count.
FLAT_PRIOR, POOLED_PRIOR = 0.5, 0.001
# Thresholds for adding a term to the lexicon: log-odds, toxic document frequency, and a
# likelihood-ratio (G-squared) statistic that only a few in 100,000 neutral terms reach.
MIN_LOG_ODDS = 3.0
MIN_DOCUMENTS = 2
MIN_G_SQUARED = 16.0
# Near-duplicates and spam repeat the same bigram, which adds no information. A term's toxic count
# is therefore capped at this many occurrences per distinct preceding word.
USES_PER_CONTEXT = 1.3
# Report a passage only if at most this many that score as high are expected in equally long clean text.
MAX_E_VALUE = 0.05
TOXICITY_THRESHOLD = 0.7


class Passage(NamedTuple):
    start: int
    end: int
    log_odds: float


def maximal_segments(scores: Sequence[float]) -> list[tuple[int, int, float]]:
    """Return the first index, last index and sum of each maximal-scoring segment in linear time."""
    # Each entry holds the first and last index, the cumulative sum before and after the segment,
    # and the index of the nearest earlier entry that starts from a lower cumulative sum.
    stack: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for index, score in enumerate(scores):
        first, low, total = index, total, total + score
        if score <= 0:
            continue
        candidate = len(stack) - 1
        while True:
            while candidate >= 0 and stack[candidate][2] >= low:
                candidate = stack[candidate][4]
            if candidate < 0 or stack[candidate][3] >= total:
                break
            first, _, low, _, predecessor = stack[candidate]
            del stack[candidate:]
            candidate = predecessor
        stack.append((first, index, low, total, candidate))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


def _terms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Split texts into words, and return them with the hash of each word's stem."""
    stems = split_words(texts, SplitMode.LETTERS_AND_DIGITS, STEM_LETTERS)
    return split_words(texts, SplitMode.LETTERS_AND_DIGITS), mix64(stems.hashes)


class Lexicon:
    """Maps toxic terms to their log-odds. All other words share one slightly negative score."""

    def __init__(self, terms: pa.Table):
        hashes = terms["term"].to_numpy().view(np.uint64)
        self._terms = HashSet(hashes)
        self._log_odds = terms["log_odds"].to_numpy()[np.argsort(hashes)]
        # Words and stems each cover the whole text, so use the larger of their two excess rates.
        excess_rates = np.bincount(
            terms["is_stem"].to_numpy(), terms["excess"].to_numpy(), 2
        )
        self._neutral = math.log1p(-min(excess_rates.max(), 0.5))

    def passages(self, words: Words, stems: np.ndarray) -> list[list[Passage]]:
        """Return the maximal-scoring passages of each text."""
        scores = np.zeros(len(stems))
        for hashes in (words.hashes, stems):
            word_idx, term_idx = self._terms.find(hashes)
            scores[word_idx] = np.maximum(scores[word_idx], self._log_odds[term_idx])
        all_hits = np.flatnonzero(scores)
        hit_offsets = np.searchsorted(all_hits, words.bounds)
        passages_by_text = [[] for _ in words.counts]
        for text_idx in np.flatnonzero(np.diff(hit_offsets)):
            # Collapse each run of neutral words between two hits into a single step.
            hits = all_hits[hit_offsets[text_idx] : hit_offsets[text_idx + 1]]
            step_scores = np.empty(2 * len(hits) - 1)
            step_scores[::2], step_scores[1::2] = (
                scores[hits],
                (np.diff(hits) - 1) * self._neutral,
            )
            passages_by_text[text_idx] = [
                Passage(*words.span(text_idx, hits[first // 2], hits[last // 2]), total)
                for first, last, total in maximal_segments(step_scores.tolist())
            ]
        return passages_by_text


@dataclass(frozen=True)
class Tail:
    """Tail model: ``n`` clean words average ``rate * n * exp(-decay * s)`` segments above ``s``."""

    rate: float
    decay: float

    @classmethod
    def fit(cls, scores: np.ndarray, n_words: int) -> "Tail":
        """Fit by maximum likelihood, with one pseudo-segment of decay 1 (as for exact log-odds)."""
        return cls(
            (len(scores) + 1) / (n_words + 1), (len(scores) + 1) / (scores.sum() + 1)
        )

    def e_value(self, score: float, n_words: int) -> float:
        return self.rate * n_words * math.exp(-self.decay * score)

    def evidence(self, scores: Sequence[float], n_words: int) -> float:
        """Return the negative log-probability of the top k scores in clean text, for the best k."""
        best = total = 0.0
        for k, score in enumerate(sorted(scores, reverse=True), start=1):
            total += self.decay * score - math.log(self.rate * n_words)
            if total <= k * (k - 1):
                # The tail approximation for a sum is only valid far above its mean.
                break
            correction = (k - 1) * math.log(total) - math.lgamma(k + 1) - math.lgamma(k)
            best = max(best, total - correction)
        return best


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    tail: Tail
    intercept: float
    slope: float

    def judge(self, texts: pa.Array) -> list[tuple[float, list[tuple]]]:
        """Return each text's toxicity probability and its statistically significant passages."""
        words, stems = _terms(texts)
        evidence, significant = [], []
        for passages, n_words in zip(
            self.lexicon.passages(words, stems), words.counts.tolist()
        ):
            evidence.append(self.tail.evidence([p.log_odds for p in passages], n_words))
            with_e_values = [
                (*p, self.tail.e_value(p.log_odds, n_words)) for p in passages
            ]
            significant.append([p for p in with_e_values if p[-1] <= MAX_E_VALUE])
        scores = sigmoid(self.intercept + self.slope * np.array(evidence))
        return list(zip(scores.tolist(), significant))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labelled ids are used, and the lexicon is limited to roughly the
    ``max_terms`` most significant terms. Unless both classes have examples, the lexicon is empty
    and no document is classified as toxic.
    """
    spark = docs.sparkSession
    ship_library(spark)
    # Assign folds by text hash so that exact duplicates can't leak across folds.
    fold = pmod(xxhash64("text"), lit(FOLDS)).alias("fold")
    examples = sample_labelled_documents(docs, labels, "toxic", max_examples).select(
        "text", "label", fold
    )
    with Workspace(spark) as workspace:
        terms = _select_lexicon_terms(
            workspace.save(_term_counts(examples), "term-counts")
        )
        terms = terms.orderBy(desc("g_squared"), "term", "left_out")
        terms = terms.limit(max_terms * (FOLDS + 1)).toArrow()
    *fold_lexicons, full_lexicon = (
        Lexicon(terms.filter(terms["left_out"].to_numpy() == fold))
        for fold in range(FOLDS + 1)
    )

    scored = _score_out_of_fold(examples, fold_lexicons).toArrow()
    is_toxic = scored["label"].to_numpy() == 1
    n_words = scored["n_words"].to_numpy()
    scores = scored["scores"].to_pylist()
    clean_scores = [
        s
        for doc_scores, toxic in zip(scores, is_toxic)
        if not toxic
        for s in doc_scores
    ]
    tail = Tail.fit(np.sort(clean_scores), int(n_words[~is_toxic].sum()))
    evidence = np.array(
        [tail.evidence(*pair) for pair in zip(scores, n_words.tolist())]
    )
    # The evidence already approximates a log-likelihood ratio, so initialize the slope to 1.
    init_coefs = np.array([-4.0, 1.0])
    if is_toxic.all():
        return ToxicityModel(full_lexicon, tail, *init_coefs)
    features = np.column_stack([np.ones(len(evidence)), evidence])
    return ToxicityModel(
        full_lexicon, tail, *fit_logistic(features, is_toxic, init_coefs).round(9)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each row's toxicity ``score`` from 0 to 1, and its significant ``passages``.

    A passage has ``start`` and ``end`` code point offsets, its ``log_odds`` and its ``e_value``.
    Only the text column is read. Empty or null text scores the same as text with no toxic words.
    """
    temp_col = unique_column_name(docs, "judged")
    scored_df = docs.withColumn(temp_col, _toxicity_column(docs.sparkSession, model))
    return scored_df.withColumns(
        {key: col(temp_col)[key] for key in ("score", "passages")}
    ).drop(temp_col)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, unchanged."""
    return docs.filter(_toxicity_column(docs.sparkSession, model)["score"] < threshold)


def _toxicity_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    passage_type = "STRUCT<start INT, end INT, log_odds DOUBLE, e_value DOUBLE>"
    return_type = f"STRUCT<score DOUBLE, passages ARRAY<{passage_type}>>"
    return map_texts(
        spark, lambda texts: broadcast_model.value.judge(texts), return_type
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial term and document counts and a preceding-word bitmap by term, fold and label."""
    for batch in split_batches(batches, 4 << 20):
        groups = batch["fold"].to_numpy() * 2 + batch["label"].to_numpy()
        for group in np.unique(groups).tolist():
            words, stems = _terms(batch["text"].filter(groups == group))
            text_idx = np.repeat(np.arange(len(words.counts)), words.counts)
            context_bits = np.uint64(1) << (np.roll(words.hashes, 1) >> 58)
            context_bits[words.bounds[:-1][words.counts > 0]] = 1
            for is_stem, hashes in ((False, words.hashes), (True, stems)):
                terms, term_idx = np.unique(hashes, return_inverse=True)
                contexts = np.zeros(len(terms), np.uint64)
                np.bitwise_or.at(contexts, term_idx, context_bits)
                term_text_pairs = np.sort(term_idx << 32 | text_idx)
                term_text_pairs = term_text_pairs[
                    np.diff(term_text_pairs, prepend=-1) > 0
                ]
                yield pa.record_batch(
                    {
                        "term": terms.view(np.int64),
                        "is_stem": np.full(len(terms), is_stem),
                        "fold": np.full(len(terms), group // 2, np.int8),
                        "toxic": np.full(len(terms), group % 2 == 1),
                        "uses": np.bincount(term_idx, minlength=len(terms)),
                        "docs": np.bincount(
                            term_text_pairs >> 32, minlength=len(terms)
                        ),
                        "contexts": contexts.view(np.int64),
                    }
                )


def _term_counts(examples: DataFrame) -> DataFrame:
    schema = (
        "term BIGINT, is_stem BOOLEAN, fold TINYINT, toxic BOOLEAN, "
        "uses BIGINT, docs BIGINT, contexts BIGINT"
    )
    partial_df = examples.mapInArrow(_count_terms, schema)
    return partial_df.groupBy("term", "is_stem", "fold", "toxic").agg(
        F.sum("uses").alias("uses"),
        F.sum("docs").alias("docs"),
        bit_or("contexts").alias("contexts"),
    )


def _select_lexicon_terms(counts_df: DataFrame) -> DataFrame:
    """Select lexicon terms for each held-out fold ``left_out``, where ``FOLDS`` holds out none."""
    word_counts = np.zeros((2, FOLDS + 1), np.int64)
    for toxic, fold, n in (
        counts_df.filter("is_stem").groupBy("toxic", "fold").sum("uses").collect()
    ):
        word_counts[int(toxic), fold] = n
    clean_words, toxic_words = (
        nullif(long_array(row.sum() - row)[col("left_out")], lit(0))
        for row in word_counts
    )

    left_out = explode(array_remove(sequence(lit(0), lit(FOLDS)), col("fold")))
    exploded_df = counts_df.repartition("term").withColumn("left_out", left_out)
    totals_df = exploded_df.groupBy("term", "is_stem", "left_out").agg(
        expr("sum(if(toxic, docs, 0)) AS docs"),
        expr("sum(if(toxic, uses, 0)) AS uses"),
        expr("bit_count(bit_or(if(toxic, contexts, 0))) AS contexts"),
        expr("sum(if(toxic, 0, uses)) AS in_clean"),
    )
    # Estimate the number of distinct contexts from the bitmap using linear counting.
    toxic_count = least("uses", USES_PER_CONTEXT * expr("-64 * ln(1 - contexts / 64)"))
    clean_count = col("in_clean")
    pooled_count = toxic_count + clean_count
    total_words = toxic_words + clean_words
    prior = (FLAT_PRIOR + POOLED_PRIOR * pooled_count) / total_words
    toxic_rate = toxic_count / toxic_words
    clean_rate = clean_count / clean_words
    g_squared = 2 * sum(
        coalesce(observed * ln(try_divide(rate * total_words, pooled_count)), lit(0))
        for observed, rate in ((toxic_count, toxic_rate), (clean_count, clean_rate))
    )
    scored_df = totals_df.filter(col("docs") >= MIN_DOCUMENTS).select(
        "term",
        "is_stem",
        "left_out",
        ln((toxic_rate + prior) / (clean_rate + prior)).alias("log_odds"),
        (toxic_rate - clean_rate).alias("excess"),
        g_squared.alias("g_squared"),
    )
    return scored_df.filter(
        f"log_odds >= {MIN_LOG_ODDS} AND g_squared >= {MIN_G_SQUARED}"
    )


def _score_out_of_fold(examples: DataFrame, lexicons: Sequence[Lexicon]) -> DataFrame:
    """Compute each example's ``n_words`` and segment ``scores`` using its out-of-fold lexicon."""
    broadcast_lexicons = examples.sparkSession.sparkContext.broadcast(lexicons)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for fold, lexicon in enumerate(broadcast_lexicons.value):
                held_out = batch.filter(batch["fold"].to_numpy() == fold)
                words, stems = _terms(held_out["text"])
                scores = [
                    [p.log_odds for p in passages]
                    for passages in lexicon.passages(words, stems)
                ]
                columns = [
                    held_out["label"],
                    words.counts,
                    pa.array(scores, pa.list_(pa.float64())),
                ]
                yield pa.record_batch(columns, names=["label", "n_words", "scores"])

    return examples.mapInArrow(
        score_batches, "label INT, n_words BIGINT, scores ARRAY<DOUBLE>"
    )
