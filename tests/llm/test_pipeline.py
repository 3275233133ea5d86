"""Tests that each pipeline stage handles its injected test cases and retains the other documents."""

import random
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql.functions import length

from corpus_pipeline import STAGES, run
from loadgate.llm.secret_scan import MASK
from loadgate.sources.tables import local_table
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
)


def write_corpus(spark, corpus_dir, rows, labels, benchmark_texts):
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", length("text")
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    local_table(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    benchmark_df = local_table(
        spark, enumerate(benchmark_texts), "item_id BIGINT, text STRING"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def inject_first_attempt_failure(docs):
    """Return the same rows, but fail each task's first attempt after it emits one batch."""

    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("This task is lost.")

    renamed_df = docs.toDF(*(f"_{i}" for i in range(len(docs.columns))))
    return renamed_df.mapInArrow(fail_on_first_attempt, renamed_df.schema).toDF(
        *docs.columns
    )


def test_stages_handle_injected_cases_despite_task_failures(spark, work, tmp_path):
    rng = random.Random(19)
    texts = [generate_text(rng, 150) for _ in range(300)]
    toxic_ids = set(range(0, 300, 10))
    benchmark_text = generate_text(rng, 30)
    # The insult and the password are synthetic.
    for n in toxic_ids:
        texts[n] = " zworx ".join(generate_text(rng, 30) for _ in range(5))
    texts[2], texts[3] = texts[1], edited(rng, texts[1], 1)
    texts[4] += f" {edited(rng, benchmark_text, 3)}"
    texts[5] += " password=correct-horse"
    labels = [(n, int(n in toxic_ids)) for n in range(300)]
    docs = write_corpus(
        spark, tmp_path, texts + EDGE_CASE_ROWS, labels, [benchmark_text]
    )

    expected_ids, (*filters, (_, pack)) = set(range(300)), STAGES
    for (name, stage), dropped_ids in zip(
        filters, [toxic_ids, {2, 3}, {4}, set()], strict=True
    ):
        input_df, docs = docs, work.save(
            stage(spark, inject_first_attempt_failure(docs), str(tmp_path)), name
        )
        expected_ids -= dropped_ids
        assert docs.dtypes == input_df.dtypes
        assert {
            n
            for (n,) in collect_sorted_rows(
                docs.filter("doc_id BETWEEN 0 AND 299"), "doc_id"
            )
        } == expected_ids
    redacted_text = texts[5].replace("password=correct-horse", MASK)
    assert collect_sorted_rows(docs.filter("doc_id = 5"), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]
    pieces = pack(spark, inject_first_attempt_failure(docs), str(tmp_path))
    assert collect_sorted_rows(
        pieces.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_work_dirs = set(checkpoint_dir.glob("work-*"))
    assert collect_sorted_rows(run(spark, str(tmp_path))) == collect_sorted_rows(pieces)
    assert set(checkpoint_dir.glob("work-*")) == existing_work_dirs


def test_empty_tables(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert run(spark, str(tmp_path)).isEmpty()
