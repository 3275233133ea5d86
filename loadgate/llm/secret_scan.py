"""Detect credentials by pattern matching for known formats and by entropy for unknown ones.

Uses only built-in row-level expressions, so there is no shuffle and no Python on the executors.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    concat,
    exists,
    expr,
    get,
    instr,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from loadgate.llm.documents import unique_column_name, sanitized_text
from loadgate.llm.spans import let, find_match_spans, redact

WINDOW = 20
MASK = "[SECRET]"

# Known formats: assignments to credential-like names, cloud access keys, and long hex strings.
ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 8
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
HEX_STRING_PATTERN = "[0-9a-f]{32,}"
PATTERN_KINDS = ("assign", "access", "hex")

CANDIDATE_PATTERN = f"[A-Za-z0-9+/_-]{{{WINDOW},}}+={{0,2}}"

# Known false positives, which are ignored regardless of their entropy.
ALLOW_LIST = (
    # Camel-case identifiers
    r"^(?:(?:[A-Z]{1,5}+[a-z]{2,}+|[a-z]{3,}+|As|At|By|Id|In|Is|Of|On|To)[0-9]*+[_/+-]?+)++"
    r"[A-Z]{0,5}+=*$",
    # Plain words and numbers, slugs, paths and constants
    r"^(?:(?:[A-Z]?[a-z]++|[A-Z]++)?+[0-9]*+(?:[_/+=-]|$))++$",
    # UUIDs
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Integrity hashes of published files
    r"^sha(?:1|256|384|512)-",
    # Placeholders and sequential characters
    r"(?i:example|sample|dummy|placeholder|abcdefgh|01234567|12345678)",
)


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet, its regex character class, and the entropy threshold for flagging a window.

    Thresholds are slightly below the mean entropy of ``WINDOW`` random characters from the class.
    """

    alphabet: str
    pattern: str
    min_bits: float


CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, "[0-9A-Fa-f]", 3.1),
    CharacterClass(string.digits + string.ascii_uppercase, "[0-9A-Z]", 3.6),
    CharacterClass(string.digits + string.ascii_lowercase, "[0-9a-z]", 3.6),
    CharacterClass(
        string.digits + string.ascii_letters + "+/_-", "[0-9A-Za-z+/_-]", 3.8
    ),
)


def max_window_entropy(run: Column, alphabet: str) -> Column:
    """Return the maximum Shannon entropy, in bits, over sliding windows of ``WINDOW`` characters.

    Returns null if the input is shorter than ``WINDOW``. Entropy is derived from the sum of
    ``n * log2(n)`` over a window's character counts. The sum is updated incrementally, since each
    step changes only the counts of the incoming and outgoing characters.
    """
    terms = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 2))]
    deltas = expr(
        f"array({', '.join(f'{b - a!r}D' for a, b in zip(terms, terms[1:]))})"
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def compute_max_entropy(symbols: Column) -> Column:
        def update_state(acc: Column, i: Column) -> Column:
            incoming = symbols[i]
            outgoing = get(symbols, i - WINDOW)
            decrement = when(i >= WINDOW, deltas[acc.counts[outgoing] - 1]).otherwise(
                0.0
            )
            change = when(incoming == outgoing, 0.0).otherwise(
                deltas[acc.counts[incoming]] - decrement
            )
            counts = transform(
                acc.counts,
                lambda n, k: n
                + (k == incoming).cast("int")
                - k.eqNullSafe(outgoing).cast("int"),
            )
            total = acc.total + change
            return make_state(
                counts, total, when(i >= WINDOW - 1, least(acc.lowest, total))
            )

        initial = make_state(
            array_repeat(lit(0), len(alphabet)), lit(0.0), expr("double(NULL)")
        )
        final = aggregate(transform(symbols, lambda _, i: i), initial, update_state)
        return math.log2(WINDOW) - final.lowest / WINDOW

    characters = regexp_extract_all(run, lit("."), 0)
    return let(
        transform(characters, lambda c: instr(lit(alphabet), c) - 1),
        compute_max_entropy,
    )


def _has_high_entropy(candidate: Column) -> Column:
    """Check whether any run of a character class has a window meeting its entropy threshold."""

    def meets_threshold(charset: CharacterClass) -> Column:
        runs = regexp_extract_all(candidate, lit(f"{charset.pattern}{{{WINDOW},}}"), 0)
        return exists(
            runs,
            lambda run: max_window_entropy(run, charset.alphabet) >= charset.min_bits,
        )

    return reduce(or_, map(meets_threshold, CHARACTER_CLASSES))


def secret_spans(text: Column, allow_list: Sequence[str] = ALLOW_LIST) -> Column:
    """Return the secret spans in non-null text, ordered by start offset and then by kind.

    Each span's kind is one of ``PATTERN_KINDS`` or ``entropy``. Matches are leftmost and do not
    overlap within a kind. ``allow_list`` holds Java regexes and only suppresses ``entropy`` spans.
    """

    def is_long_value(match: Column) -> Column:
        return (
            F.length(regexp_extract(match.value, ASSIGNMENT_PATTERN, 1))
            >= MIN_ASSIGNED_LENGTH
        )

    def is_likely_secret(match: Column) -> Column:
        is_allowed = reduce(or_, map(match.value.rlike, allow_list), lit(False))
        return ~is_allowed & _has_high_entropy(match.value)

    def tag_spans(spans: Column, rank: int, kind: str) -> Column:
        return transform(
            spans,
            lambda m: struct(
                m.start.alias("start"),
                lit(rank),
                m.end.alias("end"),
                lit(kind).alias("kind"),
            ),
        )

    def scan_text(full_text: Column) -> Column:
        by_kind = {
            "assign": F.filter(
                find_match_spans(full_text, ASSIGNMENT_PATTERN), is_long_value
            ),
            "access": find_match_spans(full_text, ACCESS_KEY_PATTERN),
            "hex": find_match_spans(full_text, HEX_STRING_PATTERN),
            "entropy": F.filter(
                find_match_spans(full_text, CANDIDATE_PATTERN), is_likely_secret
            ),
        }
        tagged = [
            tag_spans(spans, rank, kind)
            for rank, (kind, spans) in enumerate(by_kind.items())
        ]
        return transform(
            sort_array(concat(*tagged)),
            lambda span: struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )

    return let(text, scan_text)


def scan_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Add a ``secrets`` column computed by ``secret_spans``. Empty or null text yields no spans."""
    return docs.withColumn("secrets", secret_spans(sanitized_text(), allow_list))


def redact_secrets(
    docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Replace all secrets with ``MASK`` and update the ``n_chars`` column if present.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged.
    """
    spans_col = unique_column_name(docs, "secrets")
    has_secrets = size(spans_col) > 0
    masked = when(
        has_secrets, redact(sanitized_text(), col(spans_col), MASK)
    ).otherwise(col("text"))
    docs = docs.withColumn(
        spans_col, secret_spans(sanitized_text(), allow_list)
    ).withColumn("text", masked)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        docs = docs.withColumn(
            "n_chars", when(has_secrets, length).otherwise(col("n_chars"))
        )
    return docs.drop(spans_col)
