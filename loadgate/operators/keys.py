"""Checks on row ids and business keys, within uploads and against a stored table.

Keys are given as lists of SQL expressions. The lookup side is always reduced to one row per key
first, so duplicate keys cause neither join fan-out nor task skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadgate.functions.sqltext import quoted
from loadgate.operators.joins import join_on, join_aggregates

# The names of the columns that make up a key.
Key = tuple[str, ...]


def is_non_null_key(key: Sequence[str]) -> str:
    """Build a predicate for keys with no null part. Only such keys match or conflict in a merge."""
    return f"({' AND '.join(f'{part} IS NOT NULL' for part in key)})"


def exact_key(key: Sequence[str]) -> str:
    """Build a single key expression that is null, and so never matches, if any part is null."""
    fields = ", ".join(f"'part_{i}', {part}" for i, part in enumerate(key))
    return (
        key[0]
        if len(key) == 1
        else f"if({is_non_null_key(key)}, named_struct({fields}), NULL)"
    )


def normalized_key(key: Sequence[str]) -> str:
    """Build the key for duplicate checks: parts cast to strings, with nulls as empty strings."""
    fields = (f"'part_{i}', coalesce(string({part}), '')" for i, part in enumerate(key))
    return f"named_struct({', '.join(fields)})"


def id_uniqueness(df: DataFrame) -> DataFrame:
    """Return each upload's row, id and distinct id counts, and its most duplicated id."""
    id_counts_df = df.groupBy("upload_id", "row_id").agg(expr("count(*) AS copies"))
    top_duplicate = "min(if(row_id IS NOT NULL AND copies > 1, struct(-copies AS rank, row_id), NULL))"
    return (
        id_counts_df.groupBy("upload_id")
        .agg(
            expr("sum(copies) AS data_rows"),
            expr("sum(if(row_id IS NULL, 0, copies)) AS ids"),
            expr("count(row_id) AS distinct_ids"),
            expr(f"{top_duplicate} AS worst"),
        )
        .selectExpr(
            "upload_id",
            "if(ids = distinct_ids, 'ok', 'error') AS status",
            "data_rows",
            "ids",
            "distinct_ids",
            "worst.row_id AS worst_id",
            "-worst.rank AS worst_count",
        )
    )


def repeated_keys(
    stored_df: DataFrame, key: Sequence[str], primary_key: str
) -> DataFrame:
    """Return the duplicate non-null keys in a stored table, with their row count and id range."""
    part_cols = [f"part_{i}" for i in range(len(key))]
    return (
        stored_df.filter(is_non_null_key(key))
        .selectExpr(f"{primary_key} AS id", *map("{} AS {}".format, key, part_cols))
        .groupBy(*part_cols)
        .agg(
            *map(
                expr,
                (
                    "min(id) AS first_id",
                    "max(id) AS last_id",
                    "count(*) AS stored_rows",
                ),
            )
        )
        .filter("stored_rows > 1")
        .selectExpr(
            "first_id",
            "last_id",
            f"concat_ws(', ', {', '.join(f'string({part})' for part in part_cols)}) AS key_text",
            "stored_rows",
        )
    )


def find_stored_duplicates(
    df: DataFrame,
    row_key: Sequence[str],
    stored_df: DataFrame,
    stored_key: Sequence[str],
    primary_key: str,
) -> DataFrame:
    """Return rows whose normalized key is stored, with ``stored_rows`` and lowest ``stored_id``."""
    stored_keys_df = stored_df.groupBy(
        expr(f"{normalized_key(stored_key)} AS _loose")
    ).agg(expr("count(*) AS stored_rows"), expr(f"min({primary_key}) AS stored_id"))
    keyed_df = df.selectExpr("*", f"{normalized_key(row_key)} AS _loose")
    return join_aggregates(keyed_df, stored_keys_df, ["_loose"], "inner").drop("_loose")


def anti_join_stored(
    df: DataFrame,
    row_key: Sequence[str],
    stored_df: DataFrame,
    stored_key: Sequence[str],
    is_unique: bool = False,
) -> DataFrame:
    """Return rows with no exact key match in the stored table, including any with a null key part.

    Set ``is_unique`` if the stored key is known to be unique, to skip the deduplication shuffle.
    """
    key_cols = [f"_held_{i}" for i in range(len(stored_key))]
    stored_keys_df = (
        stored_df.filter(is_non_null_key(stored_key))
        .selectExpr(*stored_key)
        .toDF(*key_cols)
    )
    return join_on(
        df,
        row_key,
        stored_keys_df if is_unique else stored_keys_df.distinct(),
        key_cols,
        "anti",
    )


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], last: bool = False
) -> DataFrame:
    """Keep the first or last row per key, counting the dropped duplicates in ``skipped_rows``.

    ``order_by`` must be unique across all rows. Rows with a null key part are never deduplicated.
    This uses an aggregation rather than a window, so each map task reduces a hot key to one row.
    """
    sort_key = f"struct({', '.join(order_by)})"
    group_exprs = [*key, f"if({is_non_null_key(key)}, NULL, {sort_key})"]
    row_struct = f"struct({', '.join(map(quoted, df.columns))})"
    # Aggregating a struct requires a sort-based aggregation; a leading hash makes that sort cheap.
    group_exprs.insert(0, f"xxhash64({', '.join(group_exprs)})")
    return (
        df.groupBy(
            *(expr(f"{part} AS _group_{i}") for i, part in enumerate(group_exprs))
        )
        .agg(
            expr(f"{'max_by' if last else 'min_by'}({row_struct}, {sort_key}) AS _row"),
            expr("count(*) - 1 AS skipped_rows"),
        )
        .select("_row.*", "skipped_rows")
    )
