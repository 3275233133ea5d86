"""Predefined jobs that each run one operator over a corpus directory with default settings.

The directory contains ``documents``, ``pages``, ``benchmark`` and ``labels`` as ``<name>.parquet``.
Jobs report on every row and return checksums and counts instead of token ids and sensitive text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    crc32,
    lit,
    sha2,
    size,
    struct,
)

from loadgate.llm import personal_data, secret_scan
from loadgate.llm.decontamination import find_leaks
from loadgate.llm.documents import sample_labelled_documents, row_key
from loadgate.llm.jaccard_join import cluster_similar_documents
from loadgate.llm.packing import tokenize_and_split, pack_pieces
from loadgate.llm.quality import fit_log_ratios, gumbel_top_k, importance_weights
from loadgate.llm.spans import listed
from loadgate.llm.token_files import read_token_files, write_token_files
from loadgate.llm.tokens import DocumentEncoder
from loadgate.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from loadgate.llm.url_filter import classify_urls
from loadgate.sources.tables import ParquetTables, local_table
from loadgate.sources.workspace import Workspace, new_checkpoint_path

# URL filter rules applied to pages, as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# DuckDB SQL equivalent of ``url_verdicts``.
URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parsed p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

# Maximum number of labelled documents sampled as the high-quality target set.
MAX_TARGET_DOCUMENTS = 100_000


def load_corpus(spark: SparkSession, corpus_dir: str) -> ParquetTables:
    return ParquetTables(
        spark, corpus_dir, ("documents", "pages", "benchmark", "labels")
    )


def is_held_out() -> Column:
    """Flag the third of documents whose labels are held out of training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(tables: ParquetTables) -> ToxicityModel:
    return fit_toxicity(tables["documents"], tables["labels"].filter(~is_held_out()))


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page by URL and report the rule that applied."""
    rules = local_table(spark, URL_RULES, "host STRING, path STRING, verdict STRING")
    with Workspace(spark) as workspace:
        classified = classify_urls(
            load_corpus(spark, corpus_dir)["pages"], rules, workspace
        )
        return workspace.keep(
            classified.select("page_id", "host", "path", "rule", "verdict")
        )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document for toxicity and count its significant toxic passages."""
    tables = load_corpus(spark, corpus_dir)
    return score_toxicity(tables["documents"], train_toxicity_model(tables)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    docs = load_corpus(spark, corpus_dir)["documents"]
    pieces = tokenize_and_split(docs, DocumentEncoder(spark))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), docs.count()
    )


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count and locate the personal data in each document."""
    docs = load_corpus(spark, corpus_dir)["documents"]
    annotated = personal_data.find_personal_data(
        docs, personal_data.fit_span_classifier(docs)
    )
    return _build_span_report(
        annotated, "personal_data", personal_data.PATTERN_ENTITY_TYPES
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and locate its best match."""
    tables = load_corpus(spark, corpus_dir)
    best_match = F.max(struct("similarity", "item_id", "start", "end")).alias("best")
    with Workspace(spark) as workspace:
        leaks = find_leaks(tables["documents"], tables["benchmark"], workspace)
        leak_stats = (
            leaks.distinct().groupBy("key").agg(count("*").alias("n_items"), best_match)
        )
        joined = (
            tables["documents"]
            .select(row_key().alias("key"))
            .join(leak_stats, "key", "left")
        )
        summary_exprs = (
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
        )
        return workspace.keep(joined.selectExpr("key.doc_id", *summary_exprs, "best.*"))


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    with Workspace(spark) as workspace:
        clusters = cluster_similar_documents(
            load_corpus(spark, corpus_dir)["documents"], workspace
        )
        return workspace.keep(clusters.select("doc_id", "class_id", "n_links"))


def token_file_index(
    spark: SparkSession, corpus_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to ``output`` as token files, then read them back to build an index."""
    output = output or new_checkpoint_path(spark, "tokens")
    write_token_files(
        load_corpus(spark, corpus_dir)["documents"], output, DocumentEncoder(spark)
    )
    return (
        read_token_files(spark, output)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def quality_sample(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Select documents by importance resampling, with those labelled high quality as the target.

    The sampling fraction equals the fraction of training labels that are high quality.
    """
    tables = load_corpus(spark, corpus_dir)
    docs = tables["documents"]
    labels = tables["labels"].filter(~is_held_out())
    sample_fraction = labels.agg(coalesce(avg("quality"), lit(1.0))).first()[0]
    target = sample_labelled_documents(
        docs, labels.filter("quality = 1"), "quality", MAX_TARGET_DOCUMENTS
    )
    weights = importance_weights(docs, fit_log_ratios(target, docs))
    with Workspace(spark) as workspace:
        ranked = gumbel_top_k(weights, round(sample_fraction * docs.count()), workspace)
        return workspace.keep(ranked.drop("key"))


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count and locate the secrets in each document."""
    annotated = secret_scan.scan_secrets(load_corpus(spark, corpus_dir)["documents"])
    return _build_span_report(annotated, "secrets", secret_scan.PATTERN_KINDS)


def _build_span_report(
    docs: DataFrame, spans_col: str, pattern_kinds: Sequence[str]
) -> DataFrame:
    """Return per-kind counts and a digest of pattern-matched spans, plus the list of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span.kind.isin(*kinds))

    return docs.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(listed(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        listed(col(spans_col)).alias("spans"),
    )
