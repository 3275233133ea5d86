"""Synthetic text generators, and edge-case rows that every operator must handle."""

import random
from itertools import accumulate

from pyspark.sql.functions import lit

from loadgate.sources.tables import local_table

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouéü"]
_rng = random.Random(0)
VOCABULARY = list(
    dict.fromkeys(
        "".join(_rng.choices(_SYLLABLES, k=1 + n // 40 % 4)) for n in range(6000)
    )
)
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

# Names that operators use for output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key _key node score passages judged found host rule secrets personal_data term word exact "
    "piece ids offset rank count label size group odd.name"
).split()


def words(rng, num_words):
    return rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words)


def generate_text(rng, num_words):
    return " ".join(words(rng, num_words))


def edited(rng, text, num_edits):
    """Return the text with ``num_edits`` words replaced by unique random tokens."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{rng.getrandbits(40)}"
    return " ".join(tokens)


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` rows, or from texts with their index as the ID."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    return local_table(spark, rows, "doc_id BIGINT, text STRING").repartition(
        num_partitions
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


LONG_TEXT = generate_text(random.Random(1), 200_000)
EDGE_CASE_ROWS = [
    (1001, None),
    (1002, ""),
    (1003, " \n\t"),
    (None, "a document without an id"),
    (None, None),
    (1004, "a row that is repeated, id and all"),
    (1004, "a row that is repeated, id and all"),
    (1005, "one id with one text"),
    (1005, "one id with quite another text"),
    (-(2**63), "😀 ünï\u00a0code \x00 \ufeff 中文"),
    (2**63 - 1, LONG_TEXT),
    (1006, "z" * 150_000),
]
