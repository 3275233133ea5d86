"""DataFrame helpers shared by several operators. None of them runs Python on executors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
)

# Maximum row count for broadcasting a table of a few numeric columns. Larger ones use a shuffle join.
BROADCAST_ROWS = 500_000


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and the sanitized ``text``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )


def row_key() -> Column:
    """Return a join key that distinguishes documents even if their ids are null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(sanitized_text()).alias("text_hash"),
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table of at most ``BROADCAST_ROWS`` rows."""
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep (``semi``) or drop (``anti``) the rows whose ``row_key`` is in ``keys``.

    ``keys`` must be a materialized table with a ``key`` column.
    """
    key_col = unique_column_name(docs, "key")
    join_keys = broadcast_if_small(keys.select(col("key").alias(key_col)))
    return docs.join(join_keys, row_key() == col(key_col), how)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it doesn't collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` (0 or 1) for up to ``max_ids`` labelled ids.

    Ids are sampled by hash. Null labels are ignored, and conflicting labels resolve to 1.
    """
    valid_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_ids)
    return select_texts(docs).join(broadcast(sampled_labels), "doc_id")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_range_bounds(docs: DataFrame, n_partitions: int) -> list[int]:
    """Return the highest id in each of up to ``n_partitions`` roughly equal range partitions."""
    ids = docs.select(col("doc_id").cast("long").alias("doc_id")).dropna()
    partitioned = ids.repartitionByRange(n_partitions, "doc_id").withColumn(
        "part", spark_partition_id()
    )
    return sorted(
        max_id for _, max_id in partitioned.groupBy("part").max("doc_id").collect()
    )


def long_array(numbers: list[int]) -> Column:
    """Build an ``ARRAY<BIGINT>`` literal in a single call, regardless of its length."""
    return expr(
        f"CAST(array({', '.join(f'{number}L' for number in numbers)}) AS ARRAY<BIGINT>)"
    )


def range_partition_id(upper_bounds: list[int]) -> Column:
    """Find the zero-based partition of ``doc_id`` by binary search. Null ids go to the last one."""
    steps = long_array(
        [1 << bit for bit in reversed(range(len(upper_bounds).bit_length()))]
    )

    def advance(index: Column, step: Column) -> Column:
        next_index = (index + step).cast("int")
        exceeds_bound = try_element_at(long_array(upper_bounds), next_index) < col(
            "doc_id"
        )
        return when(exceeds_bound, next_index).otherwise(index)

    partition_id = aggregate(steps, lit(0), advance)
    return when(col("doc_id").isNull(), max(len(upper_bounds) - 1, 0)).otherwise(
        partition_id
    )
