"""Test I-Match fingerprints against term sets computed in plain Python."""

import math
import random
import re
from collections import Counter
from itertools import combinations
from statistics import mean

import pytest
import xxhash
from pyspark.sql.functions import avg, col, lit, xxhash64

from loadgate.llm.fingerprints import (
    MIN_TERMS,
    i_match,
    build_idf_lexicon,
    lexicon_subsets,
    estimate_jaccard,
)
from tests.helpers import get_final_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(13)
    originals = [generate_text(rng, rng.randint(80, 600)) for _ in range(200)]
    return originals + [
        edited(rng, text, len(text.split()) // 4) for text in originals[:40]
    ]


@pytest.fixture(scope="module")
def term_sets(texts):
    """Return each text's lexicon terms, hashed to match Spark's ``xxhash64``."""
    doc_terms = [set(re.findall(r"\w+", text)) for text in texts]
    doc_freqs = Counter(term for terms in doc_terms for term in terms)
    lexicon_terms = {
        term
        for term, n in doc_freqs.items()
        if n > 1 and 3 <= math.log(len(texts) / n) <= 9
    }
    return [
        {xxhash.xxh64_intdigest(term.encode(), 42) for term in terms & lexicon_terms}
        for terms in doc_terms
    ]


@pytest.fixture
def lexicon(spark, work, texts):
    return work.save(build_idf_lexicon(documents(spark, texts)), "lexicon")


@pytest.mark.parametrize("broadcast_rows", [0, 100_000])
def test_signatures_match_iff_terms_match(
    spark, monkeypatch, texts, term_sets, lexicon, broadcast_rows
):
    monkeypatch.setattr("loadgate.llm.documents.BROADCAST_ROWS", broadcast_rows)
    assert {
        term % 2**64 for (term,) in collect_sorted_rows(lexicon, "term")
    } == set().union(*term_sets)
    assert min(map(len, term_sets)) >= MIN_TERMS
    fingerprints_df = i_match(documents(spark, texts), lexicon)
    signatures = [
        fingerprint.split("-")
        for _, fingerprint in collect_sorted_rows(fingerprints_df)
    ]
    subsets = [(0, 0), *lexicon_subsets(0)]
    for i, j in [*combinations(range(12), 2), *((n, 200 + n) for n in range(40))]:
        differing_terms = term_sets[i] ^ term_sets[j]
        expected = [
            all(term & mask != value for term in differing_terms)
            for mask, value in subsets
        ]
        assert list(map(str.__eq__, signatures[i], signatures[j])) == expected
    assert not re.search("Python|Arrow|Pandas", get_final_plan(fingerprints_df))


def test_estimate_approximates_exact_jaccard_similarity(
    spark, texts, term_sets, lexicon
):
    fingerprints_df = i_match(documents(spark, texts), lexicon)
    near_duplicates_df = fingerprints_df.selectExpr(
        "doc_id - 200 AS doc_id", "fingerprint AS twin"
    )
    estimate_df = fingerprints_df.join(near_duplicates_df, "doc_id").select(
        avg(estimate_jaccard(col("fingerprint"), col("twin")))
    )
    exact_scores = [len(a & b) / len(a | b) for a, b in zip(term_sets, term_sets[200:])]
    assert estimate_df.first()[0] == pytest.approx(
        sum(exact_scores) / len(exact_scores), abs=0.07
    )


def test_fingerprint_ignores_order_case_stop_words_and_typos(spark, texts, lexicon):
    reordered = ", ".join(sorted(texts[0].upper().split()))
    variants = [texts[0], f"{VOCABULARY[0]} {reordered} qqqzzz"]
    assert (
        len(
            set(
                collect_sorted_rows(
                    i_match(documents(spark, variants), lexicon), "fingerprint"
                )
            )
        )
        == 1
    )


def compute_similarity_to_next(fingerprints_df):
    next_df = fingerprints_df.selectExpr("doc_id - 1 AS doc_id", "fingerprint AS next")
    similarity = estimate_jaccard(col("fingerprint"), col("next")).alias("near")
    return [
        similarity
        for _, similarity in collect_sorted_rows(
            fingerprints_df.join(next_df, "doc_id").select("doc_id", similarity)
        )
    ]


@pytest.mark.parametrize("edits, least", [(1, 0.9), (20, 0.5)])
def test_near_duplicates_covering_a_third_of_corpus_stay_similar(
    spark, work, edits, least
):
    rng = random.Random(14)
    original = generate_text(rng, 300)
    near_duplicates = []
    # Generate synthetic near-duplicates by substituting mid-frequency words.
    for _ in range(300):
        tokens = original.split()
        for index in rng.sample(range(len(tokens)), edits):
            tokens[index] = rng.choice(VOCABULARY[1000:])
        near_duplicates.append(" ".join(tokens))
    docs_df = documents(
        spark, near_duplicates + [generate_text(rng, 300) for _ in range(600)]
    )
    lexicon = work.save(build_idf_lexicon(docs_df), "lexicon")
    similarities = compute_similarity_to_next(i_match(docs_df, lexicon))
    assert mean(similarities[:299]) > least and mean(similarities[299:]) < 0.05
    variants_df = documents(spark, [original, f"{VOCABULARY[0]} {original} qqqzzz"])
    assert compute_similarity_to_next(i_match(variants_df, lexicon)) == [1]
    assert lexicon.where(col("term") == xxhash64(lit(VOCABULARY[0]))).isEmpty()


def test_texts_with_few_lexicon_terms_fall_back_to_own_terms(spark, lexicon):
    terms = [f"unknown{n}" for n in range(80)]
    variants = [terms[:40], reversed(terms[:40]), terms[1:41], terms[41:]]
    fingerprints_df = i_match(documents(spark, map(" ".join, variants)), lexicon)
    reordered, one_term_changed, unrelated = compute_similarity_to_next(fingerprints_df)
    assert reordered == 1 and 0.8 < one_term_changed < 1 and unrelated == 0


@pytest.mark.parametrize("broadcast_rows", [0, 100_000])
def test_including_stop_words_in_lexicon_preserves_fingerprints(
    spark, work, monkeypatch, texts, lexicon, broadcast_rows
):
    monkeypatch.setattr("loadgate.llm.documents.BROADCAST_ROWS", broadcast_rows)
    extended_lexicon = work.save(
        build_idf_lexicon(documents(spark, texts), with_stop_words=True), "listed"
    )
    assert collect_sorted_rows(
        extended_lexicon.where("NOT is_stop").drop("is_stop")
    ) == collect_sorted_rows(lexicon)
    only_stop_words = " ".join(VOCABULARY[:9])
    docs_df = documents(
        spark, [*texts[:20], only_stop_words, f"qqqzzz {texts[0]}", *EDGE_CASE_ROWS]
    )
    assert collect_sorted_rows(
        i_match(docs_df, extended_lexicon)
    ) == collect_sorted_rows(i_match(docs_df, lexicon))
    assert i_match(docs_df.limit(0), extended_lexicon.limit(0)).isEmpty()


def test_aggregates_only_rare_terms(spark, work, settings, texts):
    settings({"spark.sql.adaptive.enabled": "false"})
    docs_df = documents(spark, texts)
    fingerprints_df = i_match(
        docs_df, work.save(build_idf_lexicon(docs_df, with_stop_words=True), "lexicon")
    )
    fingerprints_df.collect()
    plan_node = fingerprints_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Filter":
        plan_node = plan_node.children().head()
    doc_freqs = Counter(term for text in texts for term in set(text.split()))
    num_rare = sum(count == 1 for count in doc_freqs.values())
    assert (
        num_rare
        <= plan_node.metrics().apply("numOutputRows").value()
        <= num_rare + len(texts)
    )


def test_handles_edge_case_rows(spark, work):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    lexicon = work.save(build_idf_lexicon(docs_df), "lexicon")
    fingerprints_df = i_match(docs_df, lexicon)
    actual = collect_sorted_rows(fingerprints_df, "doc_id", "term", "fingerprint")
    assert len(actual) == len(set(EDGE_CASE_ROWS)) and {row[1] for row in actual} == {
        "mine"
    }
    assert len({row[2] for row in actual}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
    fingerprint = col("fingerprint")
    assert set(
        collect_sorted_rows(
            fingerprints_df.select(
                estimate_jaccard(fingerprint, fingerprint).alias("near")
            )
        )
    ) == {(1.0,)}
    assert i_match(docs_df.limit(0), build_idf_lexicon(docs_df.limit(0))).isEmpty()
