"""Detect personal data (PII) without labelled examples, using weak supervision.

Pattern, gazetteer and context labelers vote on every candidate span in the corpus. Their accuracies
are estimated from their agreement by expectation-maximisation (Dawid and Skene, 1979). The
resulting soft labels train a span classifier that also uses shape and context features, so it
generalises beyond the labelers (Ratner et al., "Data programming", 2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, xxhash64

from loadgate.llm.documents import select_texts
from loadgate.llm.labelers import (
    FEATURE_BUCKETS,
    ENTITY_TYPES,
    LABELERS,
    N_FEATURES,
    Candidate,
    find_candidates,
    features,
    votes,
)
from loadgate.llm.logistic import logit, sigmoid
from loadgate.llm.tasks import map_texts, ship_library, split_batches
from loadgate.sources.workspace import Workspace

PATTERN_ENTITY_TYPES = tuple(entity.name for entity in ENTITY_TYPES if entity.certain)

# Prior probability that a candidate is personal data when all labelers abstain.
CLASS_PRIOR = 0.3
# Prior accuracy of each labeler, and its strength as a pseudo-count of spans.
PRIOR_ACCURACY, PRIOR_SPANS = 0.85, 20
# Fraction of votes masked during training, so the classifier learns to predict without them.
VOTE_DROPOUT = 0.25


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from vote pattern counts.

    A single vote says nothing about a labeler's accuracy, so only spans with several are used.
    """
    has_multiple_votes = np.count_nonzero(patterns, axis=1) > 1
    patterns = patterns[has_multiple_votes]
    counts = counts[has_multiple_votes]
    accuracies = np.full(patterns.shape[1], PRIOR_ACCURACY)
    for _ in range(500):
        posterior = sigmoid(patterns @ logit(accuracies))[:, None]
        n_correct = counts @ (
            (patterns > 0) * posterior + (patterns < 0) * (1 - posterior)
        )
        updated = (n_correct + PRIOR_ACCURACY * PRIOR_SPANS) / (
            counts @ (patterns != 0) + PRIOR_SPANS
        )
        accuracies, previous = updated.clip(0.5, 0.99), accuracies
        if np.abs(accuracies - previous).max() < 1e-9:
            break
    return accuracies


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression over a span's labeler votes and hashed features."""

    accuracies: np.ndarray
    vote_weights: np.ndarray
    feature_weights: np.ndarray

    @classmethod
    def train(
        cls,
        accuracies: np.ndarray,
        vote_matrix: np.ndarray,
        feature_ids: np.ndarray,
        weights: np.ndarray,
    ) -> "SpanClassifier":
        """Fit the classifier to the soft labels implied by the votes.

        Vote weights start at, and are regularised toward, the log-odds of the labeler accuracies.
        """
        prior = logit(accuracies)
        targets = sigmoid(logit(CLASS_PRIOR) + vote_matrix @ prior)
        masked_votes = vote_matrix * (
            np.random.default_rng(0).random(vote_matrix.shape) >= VOTE_DROPOUT
        )
        model = cls(accuracies, prior.copy(), np.zeros(FEATURE_BUCKETS))
        active_ids, inverse = np.unique(feature_ids.ravel(), return_inverse=True)
        # An upper bound on each weight's curvature gives a safe step size without a line search.
        curvature = weights * (N_FEATURES + np.abs(masked_votes).sum(axis=1)) / 4
        vote_curvature = curvature @ np.abs(masked_votes) + 1
        feature_curvature = (
            np.bincount(inverse, curvature.repeat(N_FEATURES), len(active_ids)) + 1
        )
        for _ in range(300):
            errors = weights * (model.chances(masked_votes, feature_ids) - targets)
            model.vote_weights[:] -= (
                errors @ masked_votes + model.vote_weights - prior
            ) / vote_curvature
            gradient = np.bincount(inverse, errors.repeat(N_FEATURES), len(active_ids))
            model.feature_weights[active_ids] -= (
                gradient + model.feature_weights[active_ids]
            ) / feature_curvature
        return model

    def chances(self, vote_matrix: np.ndarray, feature_ids: np.ndarray) -> np.ndarray:
        scores = vote_matrix @ self.vote_weights + self.feature_weights[
            feature_ids
        ].sum(axis=1)
        return sigmoid(logit(CLASS_PRIOR) + scores)

    def spans(self, texts: pa.Array) -> list[list[tuple]]:
        spans_by_row = [[] for _ in range(len(texts))]
        for row_idx, pairs in groupby(find_candidates(texts), itemgetter(0)):
            spans = [span for _, span in pairs]
            vote_matrix = np.array(list(map(votes, spans)))
            feature_ids = np.array(list(map(features, spans)))
            spans_by_row[row_idx] = _select_spans(
                spans, self.chances(vote_matrix, feature_ids).tolist()
            )
        return spans_by_row


def _select_spans(spans: list[Candidate], probs: list[float]) -> list[tuple]:
    """Select all spans of a ``certain`` type, then greedily add non-overlapping spans.

    The additional spans are taken in descending order of probability, down to 0.5.
    """
    covered = np.zeros(max(span.end for span in spans), bool)
    accepted = []
    for i in sorted(
        range(len(spans)), key=lambda i: (not spans[i].kind.certain, -probs[i])
    ):
        entity, start, end = spans[i][:3]
        if entity.certain or probs[i] >= 0.5 and not covered[start:end].any():
            covered[start:end] = True
            accepted.append(i)
    return [(spans[i].kind.name, *spans[i][1:3], probs[i]) for i in sorted(accepted)]


def fit_span_classifier(
    docs: DataFrame, examples_per_pattern: int = 200
) -> SpanClassifier:
    """Fit a span classifier on unlabelled text. With no candidates, votes keep their prior weights.

    Labeler accuracies are estimated from the votes on all spans. The classifier is fitted on at
    most ``examples_per_pattern`` distinct spans per entity type and vote pattern, sampled by hash.
    Sample weights balance the patterns so that boilerplate doesn't dominate rare cases.
    """
    ship_library(docs.sparkSession)
    schema = "kind STRING, votes ARRAY<BIGINT>, features ARRAY<BIGINT>"
    candidates = (
        select_texts(docs).select("text").mapInArrow(_vote_on_candidates, schema)
    )
    sample_window = Window.partitionBy("kind", "votes").orderBy(xxhash64("features"))
    with Workspace(docs.sparkSession) as workspace:
        counts = workspace.save(
            candidates.groupBy("kind", "votes", "features").count(), "votes"
        )
        totals = (
            counts.groupBy("votes")
            .agg(F.sum("count").alias("n"))
            .orderBy("votes")
            .toArrow()
        )
        sample = counts.withColumn("place", row_number().over(sample_window))
        sample = sample.filter(col("place") <= examples_per_pattern)
        sample = sample.withColumn(
            "peers", count("*").over(Window.partitionBy("kind", "votes"))
        )
        sample = sample.orderBy("kind", "votes", "place").toArrow()

    patterns = _lists_to_matrix(totals["votes"], len(LABELERS))
    return SpanClassifier.train(
        estimate_accuracies(patterns, totals["n"].to_numpy()),
        _lists_to_matrix(sample["votes"], len(LABELERS)),
        _lists_to_matrix(sample["features"], N_FEATURES),
        np.minimum(1, PRIOR_SPANS / sample["peers"].to_numpy()),
    )


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add a ``personal_data`` column of detected spans with the classifier's ``probability``.

    Spans follow ``ENTITY_TYPES`` order, then start offset, and can be masked with ``spans.redact``.
    Valid matches of ``PATTERN_ENTITY_TYPES`` are always included, regardless of their probability.
    Empty or null text yields no spans.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(classifier)
    return_type = "ARRAY<STRUCT<kind STRING, start INT, end INT, probability DOUBLE>>"
    spans = map_texts(
        docs.sparkSession, lambda texts: broadcast.value.spans(texts), return_type
    )
    return docs.withColumn("personal_data", spans)


def _vote_on_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rows = [
            {"kind": span.kind.name, "votes": votes(span), "features": features(span)}
            for _, span in find_candidates(batch["text"])
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _lists_to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)
