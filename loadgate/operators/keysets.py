"""Filter a large table by key without shuffling it.

The lookup keys are packed into 64-bit words, which can be small enough to broadcast even when the
keys themselves are not.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from loadgate.sources.workspace import Workspace

# Maximum number of words to broadcast.
BROADCAST_WORDS = 2_000_000
# Eight hashes per word at three bits per hash give a false positive rate of about 4%.
HASHES_PER_WORD = 8
BITS_PER_HASH = 3


class IntegerSet:
    """An exact bitmap of the non-null values in an integer column.

    Sequential keys share words. If the keys are too numerous or too sparse to broadcast, the
    bitmap is joined without a broadcast hint.
    """

    def __init__(self, df: DataFrame, column: str, work: Workspace):
        self._word = expr(f"shiftright(bigint({column}), 6)")
        bit = f"shiftleft(1L, int(bigint({column}) & 63))"
        self._is_member = f"coalesce((_bits & {bit}) <> 0, false)"
        words = df.groupBy(self._word.alias("_word")).agg(
            expr(f"bit_or({bit}) AS _bits")
        )
        words = work.save(words, "key-words")
        self._words = broadcast(words) if words.count() <= BROADCAST_WORDS else words

    def members(self, df: DataFrame) -> DataFrame:
        """Return the rows whose value in the column of the same name is in the set."""
        return self._where(df, self._is_member)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``members`` excludes."""
        return self._where(df, f"NOT {self._is_member}")

    def _where(self, df: DataFrame, condition: str) -> DataFrame:
        joined = df.join(self._words, self._word == col("_word"), "left")
        return joined.filter(condition).drop("_word", "_bits")


def apply_bloom_filter(
    df: DataFrame,
    hash_exprs: Sequence[str],
    lookup: DataFrame,
    max_hashes: int,
    work: Workspace,
) -> DataFrame:
    """Return the rows for which any of the 64-bit ``hash_exprs`` might be in ``lookup``.

    ``lookup`` has a single ``hash`` column and at most ``max_hashes`` rows. The Bloom filter's size
    is capped, so false positives increase once it is full, but there are no false negatives.
    """
    num_words = min(max_hashes // HASHES_PER_WORD + 1, BROADCAST_WORDS)

    def word_index(hash_expr: str) -> str:
        return f"shiftrightunsigned({hash_expr}, {6 * BITS_PER_HASH}) % {num_words}"

    def bit_mask(hash_expr: str) -> str:
        offsets = (
            f"int(shiftright({hash_expr}, {6 * i}) & 63)" for i in range(BITS_PER_HASH)
        )
        return f"({' | '.join(f'shiftleft(1L, {offset})' for offset in offsets)})"

    words = lookup.groupBy(expr(f"{word_index('hash')} AS word"))
    words = work.save(
        words.agg(expr(f"bit_or({bit_mask('hash')}) AS bits")), "hash-words"
    )
    conditions, temp_cols = [], []
    for i, hash_expr in enumerate(hash_exprs):
        hash_col = f"_hash_{i}"
        word_col = f"_word_{i}"
        bits_col = f"_bits_{i}"
        bloom_filter = broadcast(words.toDF(word_col, bits_col))
        df = df.selectExpr("*", f"{hash_expr} AS {hash_col}")
        df = df.join(bloom_filter, expr(f"{word_index(hash_col)} = {word_col}"), "left")
        conditions.append(f"({bit_mask(hash_col)} & ~coalesce({bits_col}, 0L)) = 0")
        temp_cols += hash_col, word_col, bits_col
    return df.filter(" OR ".join(conditions)).drop(*temp_cols)
