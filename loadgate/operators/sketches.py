"""Mergeable sketches that provide cheap estimates for sizing merges and tuning rules."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.functions.sqltext import literal
from loadgate.operators.keys import normalized_key

# 2^14 registers give a standard error of 0.8 %.
HLL_PRECISION = 14
# A quantile's rank error is at most the number of values divided by this.
QUANTILE_ACCURACY = 2_000
# A frequent value's count error is at most about 3.5 / TRACKED_VALUES of the total count.
TRACKED_VALUES = 2_048
# Three keys per 64-bit word and seven bits per key give a false positive rate of about 0.2 %.
KEYS_PER_WORD = 3
BITS_PER_KEY = 7


def distinct_by_period(df: DataFrame, period_col: str, value_expr: str) -> DataFrame:
    """Estimate distinct counts per calendar period with HyperLogLog.

    Returns the exact non-null count (``total``), the approximate distinct count (``different``)
    and the approximate cumulative distinct count (``so_far``).
    """
    sketches = df.groupBy(period_col).agg(
        F.expr(f"count({value_expr}) AS total"),
        F.expr(f"hll_sketch_agg({value_expr}, {HLL_PRECISION}) AS sketch"),
    )
    # This window is unpartitioned, but it processes only one sketch per period.
    running_sketch = (
        f"hll_union_agg(sketch) OVER (ORDER BY {period_col} ROWS UNBOUNDED PRECEDING)"
    )
    return sketches.selectExpr(
        period_col,
        "total",
        "hll_sketch_estimate(sketch) AS different",
        f"hll_sketch_estimate({running_sketch}) AS so_far",
    )


def quantiles_by_group(
    df: DataFrame, group_col: str, value_expr: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the exact non-null count (``total``) and the named approximate quantiles per group."""
    probabilities = ", ".join(map(str, quantiles.values()))
    stats = df.groupBy(group_col).agg(
        F.expr(f"count({value_expr}) AS total"),
        F.expr(
            f"percentile_approx({value_expr}, array({probabilities}), {QUANTILE_ACCURACY}) AS found"
        ),
    )
    quantile_exprs = (f"found[{i}] AS {name}" for i, name in enumerate(quantiles))
    return stats.filter("total > 0").selectExpr(group_col, "total", *quantile_exprs)


def frequent_values(
    df: DataFrame, columns: Mapping[str, str], min_support: float
) -> DataFrame:
    """Find values that make up about ``min_support`` or more of each expression's non-null results."""
    stack_args = ", ".join(f"{literal(name)}, {expr}" for name, expr in columns.items())
    top_k_expr = (
        f"approx_top_k(value, {math.ceil(2 / min_support)}, {TRACKED_VALUES}) AS top"
    )
    return (
        df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (column_name, value)")
        .filter("value IS NOT NULL")
        .groupBy("column_name")
        .agg(F.expr("count(*) AS total"), F.expr(top_k_expr))
        .selectExpr("column_name", "total", "inline(top) AS (value, cell_count)")
        .filter(f"cell_count >= {min_support} * total")
        .drop("total")
    )


class KeyScreen:
    """A blocked Bloom filter over stored keys, with a few bytes per key and no false negatives.

    It is stored as a table of 64-bit words, with all bits of a key in one word. It can therefore
    be built by an aggregation and probed by a join, without fitting in one machine's memory.
    """

    def __init__(self, spark: SparkSession, path: str):
        """Load the Bloom filter that ``build`` wrote to ``path``."""
        self._table = spark.read.parquet(path)
        self._words = self._table.schema["word"].metadata["words"]

    @classmethod
    def build(cls, df: DataFrame, key_cols: Sequence[str], path: str) -> "KeyScreen":
        num_words = df.count() // KEYS_PER_WORD + 1
        bitmap = (
            _with_bloom_bits(df, key_cols, num_words)
            .groupBy("word")
            .agg(F.expr("bit_or(mask) AS bits"))
        )
        bitmap.withMetadata("word", {"words": num_words}).write.parquet(path)
        return cls(df.sparkSession, path)

    def screen(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Add a ``maybe_stored`` flag. False means the row's key is definitely not stored."""
        return (
            _with_bloom_bits(df, key_cols, self._words)
            .join(self._table, "word", "left")
            .withColumn("maybe_stored", F.expr("coalesce(bits & mask = mask, false)"))
            .drop("word", "mask", "bits")
        )


def _with_bloom_bits(
    df: DataFrame, key_cols: Sequence[str], num_words: int
) -> DataFrame:
    bits = (
        f"shiftleft(1L, int(shiftright(_picks, {6 * i}) & 63))"
        for i in range(BITS_PER_KEY)
    )
    return (
        df.selectExpr("*", f"xxhash64({normalized_key(key_cols)}) AS _hash")
        .selectExpr("*", "xxhash64(_hash) AS _picks")
        .selectExpr(
            "*", f"pmod(_hash, {num_words}) AS word", f"{' | '.join(bits)} AS mask"
        )
        .drop("_hash", "_picks")
    )
