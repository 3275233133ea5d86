"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the input schema.
Null and empty texts, null ids, duplicate rows and extra columns are passed through, and empty
input yields empty output. ``sf_dir`` contains the training and reference tables that stages use.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from loadgate.llm.decontamination import drop_contaminated, find_leaks
from loadgate.llm.jaccard_join import drop_near_duplicates
from loadgate.llm.jobs import load_corpus, train_toxicity_model
from loadgate.llm.packing import tokenize_and_split, pack_pieces
from loadgate.llm.secret_scan import redact_secrets
from loadgate.llm.tokens import DocumentEncoder
from loadgate.llm.toxicity import drop_toxic
from loadgate.sources.workspace import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Keep empty texts."""
    return drop_toxic(docs, train_toxicity_model(load_corpus(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    with Workspace(spark) as workspace:
        leaks = workspace.keep(
            find_leaks(docs, load_corpus(spark, sf_dir)["benchmark"], workspace)
        )
    return drop_contaminated(docs, leaks)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a mask. No documents are dropped, and null texts stay null."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token ``ids``, their checksum and its sequence position."""
    pieces = tokenize_and_split(docs, DocumentEncoder(spark)).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pack_pieces(pieces, docs.count())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    docs = load_corpus(spark, sf_dir)["documents"]
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for name, stage in cleaning_stages:
            docs = workspace.save(stage(spark, docs, sf_dir), name)
        return workspace.keep(final_stage(spark, docs, sf_dir))
