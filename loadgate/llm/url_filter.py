"""Allow or block URLs by a list of host and path rules, which may have millions of entries.

The rules are indexed as sorted arrays of 64-bit digests in Arrow files. Each executor fetches the
files once and its workers memory-map them, so pages are never shuffled and the index stays off-heap.
"""

import math
import string
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    left,
    lit,
    min_by,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from loadgate.llm.documents import long_array, unique_column_name
from loadgate.llm.spans import let
from loadgate.llm.tasks import create_file, expand_run_lengths, ship_library
from loadgate.operators.joins import join_aggregates
from loadgate.sources.filesystem import FileSystem
from loadgate.sources.workspace import Workspace, new_checkpoint_path

# Rules per index shard, and the maximum to copy to every executor. Larger lists use a join instead.
SHARD_RULES = 2_000_000
MAPPED_RULES = 100_000_000


def digest(key: Column) -> Column:
    return xxhash64(key)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path after the first ``://``. Both are empty if there is no ``://``."""
    url_text = coalesce(url.cast("string"), lit(""))
    host, path = (
        regexp_extract(url_text, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return _lower_ascii(host), path


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    workspace: Workspace,
    default: str = "allow",
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` of each row's ``url``.

    ``rules_df`` has ``host``, ``path`` and ``verdict`` columns; any verdict but ``allow`` blocks.
    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule takes precedence, with ties broken by the longer host. A rule listed with both
    verdicts blocks, one without a host is ignored, and one without a path matches every path. If
    no rule matches, as for a null or malformed URL, ``rule`` is null and the verdict is
    ``default``.
    """
    keyed_rules_df = workspace.save(_aggregate_rules_by_key(rules_df), "url-rules")
    rule_count, host_depths, path_lengths = keyed_rules_df.agg(
        count("*"), collect_set("depth"), collect_set("path_length")
    ).first()
    host, path = host_and_path(col("url"))
    parsed_df = pages_df.withColumns({"host": host, "path": path})
    keys = _candidate_keys(host_depths, path_lengths)
    match_col = unique_column_name(pages_df, "found")
    if rule_count <= MAPPED_RULES:
        probe = _make_index_probe(_write_index(keyed_rules_df, rule_count))
        # Spark cannot always plan a Python UDF whose arguments contain nested lambdas. Exploding
        # a single-element array evaluates them in a separate plan node.
        candidates_df = parsed_df.withColumn(
            match_col, explode(array(let(keys, _with_digests)))
        )
        matched_df = candidates_df.withColumn(
            match_col, probe(f"{match_col}.keys", f"{match_col}.digests")
        )
    else:
        matched_df = join_aggregates(
            parsed_df,
            _join_rules(parsed_df, keys, keyed_rules_df, match_col),
            ["host", "path"],
        )
    is_blocked = col(f"{match_col}.blocks")
    verdict = when(is_blocked, "block").when(~is_blocked, "allow").otherwise(default)
    return matched_df.withColumns(
        {"rule": col(f"{match_col}.key"), "verdict": verdict}
    ).drop(match_col)


def _aggregate_rules_by_key(rules_df: DataFrame) -> DataFrame:
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    keyed_df = rules_df.filter("host <> ''").select(
        concat(_lower_ascii(col("host")), path).alias("key"),
        size(split("host", r"\.")).alias("depth"),
        F.length(path).alias("path_length"),
        expr("NOT verdict <=> 'allow' AS blocks"),
    )
    return keyed_df.groupBy("key", "depth", "path_length").agg(
        F.max("blocks").alias("blocks")
    )


def _candidate_keys(host_depths: list[int], path_lengths: list[int]) -> Column:
    """Build the keys of all rules that could match a row, highest precedence first.

    Only the host label counts and path lengths that occur in the rules are considered.
    """
    hosts = transform(
        long_array(host_depths),
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    paths = transform(long_array(path_lengths), lambda length: left("path", length))

    def build_candidate(host: Column, path: Column) -> Column:
        key = concat(host, path)
        return struct(F.length(key), F.length(host), key.alias("key"))

    candidates = transform(
        hosts, lambda host: transform(paths, lambda path: build_candidate(host, path))
    )
    return array_distinct(sort_array(flatten(candidates), asc=False)["key"])


def _with_digests(keys: Column) -> Column:
    return struct(keys.alias("keys"), transform(keys, digest).alias("digests"))


def _write_index(rules_df: DataFrame, rule_count: int) -> list[str]:
    """Hash-partition the rules into sorted index files and distribute them to the executors.

    The files are stored outside any workspace because executors that start later still fetch them.
    """
    spark = rules_df.sparkSession
    ship_library(spark)
    index_dir = new_checkpoint_path(spark, "url-index")
    index_dir, prefix = (
        FileSystem(spark, index_dir).qualify(index_dir),
        uuid.uuid4().hex,
    )
    num_shards = max(1, math.ceil(rule_count / SHARD_RULES))

    def write_shard(shard: tuple, rules: pa.Table) -> pa.Table:
        name = f"{prefix}-{shard[0].as_py()}.arrow"
        table = (
            rules.select(["digest", "key", "blocks"]).sort_by("digest").combine_chunks()
        )
        with create_file(f"{index_dir}/{name}") as file, pa.ipc.new_file(
            file, table.schema
        ) as writer:
            writer.write_table(table)
        return pa.table({"shard": [shard[0].as_py()], "name": [name]})

    hashed_df = rules_df.withColumn("digest", digest(col("key")))
    by_shard = hashed_df.withColumn("shard", pmod("digest", lit(num_shards))).groupBy(
        "shard"
    )
    file_names = dict(
        by_shard.applyInArrow(write_shard, "shard BIGINT, name STRING").collect()
    )
    for name in file_names.values():
        spark.sparkContext.addFile(f"{index_dir}/{name}")
    return [file_names.get(shard) for shard in range(num_shards)]


def _make_index_probe(file_names: list[str]):
    @arrow_udf("key STRING, blocks BOOLEAN")
    def probe(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        shards = {
            shard: pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(0)
            for shard, name in enumerate(file_names)
            if name
        }
        for key_lists, digest_lists in batches:
            keys = key_lists.flatten()
            digests = digest_lists.flatten().to_numpy()
            is_match, is_blocked = np.zeros((2, len(keys)), bool)
            for shard, rules in shards.items():
                key_indices = np.flatnonzero(digests % len(file_names) == shard)
                shard_hits, rule_indices = _search(
                    rules, digests[key_indices], keys.take(key_indices)
                )
                (
                    is_match[key_indices[shard_hits]],
                    is_blocked[key_indices[shard_hits]],
                ) = True, rules["blocks"].take(rule_indices)
            hits = np.flatnonzero(is_match)
            key_to_row, _ = expand_run_lengths(key_lists.value_lengths().to_numpy())
            matched_rows, first_hits = np.unique(key_to_row[hits], return_index=True)
            best_matches = np.full(len(key_lists), -1)
            best_matches[matched_rows] = hits[first_hits]
            candidates = pa.StructArray.from_arrays(
                [keys, pa.array(is_blocked)], ["key", "blocks"]
            )
            yield candidates.take(pa.array(best_matches, mask=best_matches < 0))

    return probe


def _search(
    rules: pa.RecordBatch, digests: np.ndarray, keys: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the indices of matching keys and rules, comparing keys to resolve hash collisions."""
    rule_digests = rules["digest"].to_numpy()
    lower_bounds = np.searchsorted(rule_digests, digests, "left")
    key_indices, offsets = expand_run_lengths(
        np.searchsorted(rule_digests, digests, "right") - lower_bounds
    )
    rule_indices = lower_bounds[key_indices] + offsets
    is_match = np.asarray(
        pc.equal(rules["key"].take(rule_indices), keys.take(key_indices)), bool
    )
    return key_indices[is_match], rule_indices[is_match]


def _join_rules(
    parsed_df: DataFrame, keys: Column, rules_df: DataFrame, output_col: str
) -> DataFrame:
    urls_df = parsed_df.select("host", "path").distinct()
    matches_df = urls_df.select("*", posexplode(keys).alias("rank", "key")).join(
        rules_df, "key"
    )
    best_match = min_by(struct("key", "blocks"), "rank")
    return matches_df.groupBy("host", "path").agg(best_match.alias(output_col))
