"""Tests for PII pattern spans against reference regexes, and weak supervision against ground truth.

All names, addresses and numbers are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from loadgate.llm import jobs
from loadgate.llm.labelers import find_candidates
from loadgate.llm.personal_data import (
    estimate_accuracies,
    find_personal_data,
    fit_span_classifier,
)
from loadgate.llm.spans import redact
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    "a",
    "_",
    "@",
    "a@b.c",
    ".",
    "1.2",
    "256",
    "007",
    "+1",
    " ",
    "-",
    "(",
    "4111",
    "1111",
]

PII_EXAMPLES = [
    ("name", "Dear {}, thanks", "Maria Schmidt"),
    ("name", "signed {} today", "Zorvath Quillon"),
    ("spelled_email", "write to {} now", "jo.ann [at] example [dot] org"),
    ("local_phone", "call {} now", "(202) 555-0143"),
    ("national_id", "SSN: {}", "219-09-9999"),
    ("iban", "pay to {} soon", "DE89 3704 0044 0532 0130 00"),
    ("birth_date", "born on {} in town", "1984-03-07"),
    ("address", "lives at {} now", "12 Larkspur Lane"),
    ("account", "passport no. {}", "740213958"),
    ("ipv6", "client {} left", "2001:db8:85a3::8a2e:370:7334"),
]
NON_PII_EXAMPLES = [
    "Central Park opens at nine",
    "published 2021-04-05",
    "order 58203945 has left",
    "invoice 202-555-0188",
    "Buy Buy Buy Buy now",
    "the number 4111111111111112 is no card",
    "Quarterly Results are in",
]


def extract_digits(value):
    return [int(character) for character in value if character in "0123456789"]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([*FRAGMENTS, "😀"]), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    spans = [span for _, span in find_candidates(pa.array([text])) if span.kind.certain]
    assert [
        (span.kind.name, span.start, span.end) for span in spans
    ] == find_reference_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "1.", "a.", "+1", "a@", "A"])
def test_long_runs_do_not_cause_excessive_backtracking(unit):
    text = f"{unit * 300_000} x dot y, me@example.org 9"
    assert "me@example.org" in [
        span.value for _, span in find_candidates(pa.array([text]))
    ]


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    labels = rng.choice([-1, 1], (20_000, 1))
    votes = labels * np.where(rng.random((20_000, 4)) < true_accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    estimates = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert estimates == pytest.approx(true_accuracies, abs=0.02)


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(7)
    sentences = [
        template.format(value) for _, template, value in PII_EXAMPLES[::2]
    ] + NON_PII_EXAMPLES[::2]
    texts = [
        f"{generate_text(rng, 9)} {sentence} {generate_text(rng, 9)}"
        for sentence in sentences * 20
    ]
    return fit_span_classifier(
        with_conflicting_columns(documents(spark, texts + EDGE_CASE_ROWS))
    )


def test_classifier_detects_pii_without_false_positives(spark, classifier):
    texts = [
        template.format(value) for _, template, value in PII_EXAMPLES
    ] + NON_PII_EXAMPLES
    pii_df = find_personal_data(documents(spark, texts), classifier)
    spans = [
        [(span.kind, texts[n][span.start : span.end]) for span in spans]
        for n, spans in collect_sorted_rows(pii_df, "doc_id", "personal_data")
    ]
    assert spans == [[(kind, value)] for kind, _, value in PII_EXAMPLES] + [[]] * len(
        NON_PII_EXAMPLES
    )


def test_redacts_end_of_long_text_and_preserves_edge_case_rows(spark, classifier):
    docs = with_conflicting_columns(
        documents(spark, [f"{LONG_TEXT} me@example.org", *EDGE_CASE_ROWS])
    )
    pii_df = find_personal_data(docs, classifier)
    redacted_df = pii_df.withColumn(
        "masked", redact(col("text"), col("personal_data"), "#")
    )
    assert pii_df.count() == len(EDGE_CASE_ROWS) + 1
    assert collect_sorted_rows(redacted_df.filter("NOT masked <=> text"), "masked") == [
        (f"{LONG_TEXT} #",)
    ]


def test_empty_table(spark):
    docs = documents(spark, [])
    assert find_personal_data(docs, fit_span_classifier(docs)).isEmpty()


def test_job_reports_pattern_spans(spark, data_dir):
    corpus_dir, expected = f"{data_dir}/sf0.01", []
    for doc_id, text in collect_sorted_rows(
        jobs.load_corpus(spark, corpus_dir)["documents"], "doc_id", "text"
    ):
        spans = find_reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert (
        collect_sorted_rows(jobs.personal_data_spans(spark, corpus_dir).drop("spans"))
        == expected
    )
