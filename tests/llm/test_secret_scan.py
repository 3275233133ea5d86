"""Tests for secret scanning against reference regexes and brute-force window entropy.

All credentials are synthetic.
"""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from loadgate.llm import jobs
from loadgate.llm.secret_scan import (
    ALLOW_LIST,
    MASK,
    WINDOW,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.helpers import get_final_plan, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)

FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "to\u212aen",
        "=",
        ": ",
        " = ",
        '"',
        "'",
        " ",
    ],
    *[
        "AKIA",
        "Q7ZP2M",
        "0f3a9c1e",
        "0f3a9c1e5b7d2468",
        "short",
        "😀",
        "\n",
        "\ufeff",
        "secret=",
    ],
]
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
NON_SECRET_EXAMPLES = [
    "Donaudampfschifffahrtsgesellschaftskapitaen",
    "findAllCustomersByPostalCode2024",
    "docs/guides/how-to-pick-a-quiz-v2",
    "MAX_BUFFER_SIZE_IN_KILOBYTES",
    "3f2a9c1e-5b7d-4e68-a0c4-91d8e7b6f253",
    "sha256-Zq8Lm3Xv9Rt2Kp7Wn4Yb6Hd1Jc5",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "31415926535897932384626433",
    "a1a1a1a1a1a1a1a1a1a1a1a1",
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def run_secret_scan(spark, texts, *allow_list):
    rows = collect_sorted_rows(
        scan_secrets(documents(spark, texts), *allow_list), "doc_id", "secrets"
    )
    return [list(map(tuple, spans)) for _, spans in rows]


def test_detects_and_redacts_pattern_spans(spark):
    rng = random.Random(15)
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(1000)]
    texts += ["AKIA" + "Q" * 11, "AKIA" + "Q" * 12, "f" * 31, "f" * 32]
    spans_per_doc = run_secret_scan(spark, texts)
    assert {span[0] for spans in spans_per_doc for span in spans} == {
        *PATTERNS,
        "entropy",
    }
    redacted_rows = collect_sorted_rows(redact_secrets(documents(spark, texts)))
    for text, spans, (_, redacted_text) in zip(
        texts, spans_per_doc, redacted_rows, strict=True
    ):
        assert [span for span in spans if span[0] != "entropy"] == find_reference_spans(
            text
        )
        secret_offsets = {
            offset for _, start, end in spans for offset in range(start, end)
        }
        marked_text = "".join(
            "\0" if offset in secret_offsets else c for offset, c in enumerate(text)
        )
        assert redacted_text == re.sub("\0+", MASK, marked_text)


def test_max_window_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(
            n / WINDOW * math.log2(n / WINDOW) for n in Counter(window).values()
        )

    rng = random.Random(16)
    alphabet = string.ascii_lowercase
    texts = [
        "".join(rng.choices(alphabet[: 1 + n % 26], k=WINDOW - 1 + n))
        for n in range(80)
    ]
    entropy_df = documents(spark, texts).withColumn(
        "peak", max_window_entropy(col("text"), alphabet)
    )
    for text, (_, max_entropy) in zip(
        texts, collect_sorted_rows(entropy_df, "doc_id", "peak")
    ):
        windows = [text[i : i + WINDOW] for i in range(len(text) - WINDOW + 1)]
        assert max_entropy == pytest.approx(max(map(entropy, windows), default=None))


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits,
    ],
)
def test_detects_random_keys_for_each_alphabet(spark, alphabet):
    rng = random.Random(17)
    keys = ("".join(rng.choices(alphabet, k=32)) for _ in range(200))
    spans_per_doc = run_secret_scan(spark, [f"use {key} now" for key in keys])
    assert spans_per_doc.count([("entropy", 4, 36)]) >= 190


def test_allow_list_suppresses_only_entropy_matches(spark):
    assert run_secret_scan(spark, NON_SECRET_EXAMPLES) == [[]] * len(
        NON_SECRET_EXAMPLES
    )
    assert run_secret_scan(spark, NON_SECRET_EXAMPLES[5:6], []) == [
        [("entropy", 0, 34)]
    ]
    key = "pub_Zq8Lm3Xv9Rt2Kp7Wn4Yb"
    spans_per_doc = run_secret_scan(
        spark, [key, f"token={key}"], [*ALLOW_LIST, "^pub_"]
    )
    assert spans_per_doc == [[], [("assign", 0, 30)]]


def test_redacts_long_texts_with_many_or_very_long_secrets(spark):
    rng = random.Random(18)
    many_secrets = "é ".join(f"{rng.getrandbits(128):032x}" for _ in range(5000))
    long_secret = "".join(rng.choices(string.ascii_letters + string.digits, k=100_000))
    docs = documents(spark, [many_secrets, f"{LONG_TEXT} {long_secret}"]).withColumn(
        "n_chars", lit(-1)
    )
    expected = ["é ".join([MASK] * 5000), f"{LONG_TEXT} {MASK}"]
    assert collect_sorted_rows(redact_secrets(docs)) == [
        (n, text, len(text)) for n, text in enumerate(expected)
    ]


def test_preserves_edge_case_rows_without_udfs_or_shuffles(spark, work):
    docs = work.save(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), "docs")
    assert collect_sorted_rows(redact_secrets(docs)) == collect_sorted_rows(docs)
    assert scan_secrets(docs.limit(0)).isEmpty()
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_final_plan(redact_secrets(docs))
    )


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
        collect_sorted_rows(jobs.secret_spans(spark, corpus_dir).drop("spans"))
        == expected
    )
