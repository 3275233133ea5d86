"""I-Match fingerprints with randomised lexicons, in built-in expressions only.

The lexicon is the terms of middling frequency. A document's signature is the hash of its sorted,
distinct lexicon terms (Chowdhury, Frieder, Grossman and McCabe, 2002), so word order, stop words
and rare typos don't change it. Further signatures use random subsets of the lexicon, and survive
the edits that miss their subset (Kołcz, Chowdhury and Alspector, 2004). The subsets hold a half,
a quarter, an eighth of it and so on, so that some survive in documents of any length.
"""

import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    first,
    get,
    inline,
    least,
    lit,
    ln,
    lower,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from loadgate.functions.sqltext import quoted
from loadgate.llm.documents import (
    broadcast_if_small,
    long_array,
    unique_column_name,
    sanitized_text,
)
from loadgate.llm.spans import let

# There are this many subsets of each size, and the smallest hold 2 ** -LEVELS of the lexicon.
SUBSETS_PER_LEVEL, LEVELS = 6, 12
# Fewer lexicon terms don't identify a document; such a one is known by all of its own terms.
MIN_TERMS = 4
# Copies are recognised by this many of their three-word runs, of which a quarter must be shared.
SKETCH_SIZE = 16


def _words() -> Column:
    """The runs of letters and digits of the text, in lower case."""
    return regexp_extract_all(lower(sanitized_text()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _terms(words: Column) -> Column:
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def _bottom_k_sketch(words: Column) -> Column:
    """The lowest hashes of three-word runs, in order. Near copies have most of them in common."""
    hashes = transform(
        words, lambda word, at: xxhash64(word, get(words, at + 1), get(words, at + 2))
    )
    return F.slice(array_distinct(sort_array(hashes)), 1, SKETCH_SIZE)


def _duplicate_group_id(split: DataFrame, min_rows: float) -> Column:
    """A number that over ``min_rows`` exact or near copies of some ``words`` share, else null.

    The driver gets at most ``SKETCH_RUNS`` hashes for every ``min_rows`` rows.
    """
    sketch = _bottom_k_sketch(col("words"))
    counted = split.select(explode(sketch).alias("run")).groupBy("run").count()
    common = [run for run, _ in counted.filter(col("count") > min_rows).collect()]

    def group(own: Column) -> Column:
        shared = F.filter(own, lambda run: run.isin(common))
        return let(shared, lambda runs: when(4 * size(runs) >= size(own), get(runs, 0)))

    return let(sketch, group) if common else lit(None).cast("long")


def build_idf_lexicon(
    docs: DataFrame,
    min_idf: float = 3.0,
    max_idf: float = 9.0,
    with_stop_words: bool = False,
) -> DataFrame:
    """The ``term`` hash and ``idf``, ln(rows / rows with the term), of the terms within the band.

    Copies don't make stop words: a term below ``min_idf`` is rated again, with each large group of
    exact or near copies as one row. Large is over two rows, and over a tenth of the rows that a
    term may be in. A term of one row only is never in the lexicon. However large the corpus, it has
    at most ``exp(max_idf)`` times the terms of an average row.

    ``with_stop_words`` also lists the terms below the band, marked by ``is_stop``, which saves
    ``i_match`` most of its memory. They are at most ``exp(min_idf)`` times an average row's terms.
    """
    n_docs = docs.count()
    split = docs.select(_words().alias("words"))
    group = _duplicate_group_id(split, max(n_docs * math.exp(-min_idf) / 10, 2)).alias(
        "group"
    )
    # Every row also gets a null term, whose counts are those of the whole corpus.
    own = array_append(_terms(col("words")), lit(None).cast("long")).alias("terms")
    terms = split.select(group, own).select("group", explode("terms").alias("term"))
    once = when(col("group").isNull(), col("count")).otherwise(1)
    by_group = terms.groupBy("term", "group").count()
    counts = F.sum("count").alias("rows"), F.sum(once).alias("groups")
    counted = by_group.groupBy("term").agg(*counts).filter("rows > 1")
    total = counted.agg(F.max("groups").alias("n_groups"))
    by_rows = ln(lit(n_docs) / col("rows"))
    by_groups = expr("ln(n_groups / groups)")
    idf = when(by_rows >= min_idf, by_rows).otherwise(least(by_groups, lit(max_idf)))
    # A plain filter on the null term would be pushed down, and the texts then be counted twice.
    idf = when(col("term").isNotNull(), idf)
    rated = counted.crossJoin(broadcast(total)).select("term", idf.alias("idf"))
    if with_stop_words:
        return rated.filter(col("idf") <= max_idf).withColumn(
            "is_stop", col("idf") < min_idf
        )
    return rated.filter(col("idf").between(min_idf, max_idf))


def lexicon_subsets(seed: int) -> list[tuple[int, int]]:
    """Each subset as a mask and a value: it holds the terms whose hash has these bits."""
    draw, subsets = random.Random(seed), []
    for level in range(1, LEVELS + 1):
        for _ in range(SUBSETS_PER_LEVEL):
            mask = sum(1 << bit for bit in draw.sample(range(63), level))
            subsets.append((mask, mask & draw.getrandbits(63)))
    return subsets


def i_match(docs: DataFrame, lexicon: DataFrame, seed: int = 0) -> DataFrame:
    """Replace ``text`` by its ``fingerprint``: hex signatures joined by hyphens.

    The first signature covers the whole saved ``lexicon``; that of a subset without terms of the
    document is empty. A text with too few lexicon terms is signed by all of its terms, and one
    without any term by its characters. Equal texts have equal fingerprints, and null is the empty
    text. The other columns label the rows, so pass few; rows that are equal in all columns give one
    row. Terms are not shuffled if the rows are already partitioned by one of those columns.

    Gathering terms by text sorts a row for each of them. So it is the terms outside the lexicon
    that are gathered, and taken away. They are few if the lexicon comes ``with_stop_words``.
    """
    labels = [*map(quoted, docs.drop("text", "fingerprint").columns)]
    names = ("exact", "own", "word", "term", "rare", "terms")
    exact, own, word, term, rare, terms = (
        unique_column_name(docs, name) for name in names
    )
    band, stop_words = _split_stop_words(lexicon)
    hashed = docs.withColumns(
        {exact: xxhash64(sanitized_text()), own: _terms(_words())}
    )
    # A text's first row also carries all of its terms, and is there even if it has none.
    rows = inline(arrays_zip(array_except(own, stop_words), array(own))).alias(
        word, own
    )
    words = hashed.select(*labels, exact, rows)
    known = broadcast_if_small(band.select(col("term").alias(term)))
    found = words.join(known, coalesce(word, exact) == col(term), "left")
    found = found.filter(col(term).isNull() | col(own).isNotNull())
    gathered = found.groupBy(*labels, exact).agg(
        collect_set(when(col(term).isNull(), col(word))).alias(rare),
        first(own, ignorenulls=True).alias(own),
    )
    gathered = gathered.withColumn(terms, array_except(own, concat(stop_words, rare)))
    kept = when(size(terms) >= MIN_TERMS, col(terms)).when(size(own) > 0, col(own))
    kept = sort_array(kept.otherwise(array(exact)))
    return gathered.select(
        *labels, let(kept, lambda t: _compute_signatures(t, seed)).alias("fingerprint")
    )


def _split_stop_words(lexicon: DataFrame) -> tuple[DataFrame, Column]:
    """A lexicon's terms within the band, and the stop words that it lists as a constant array."""
    if "is_stop" not in lexicon.columns:
        return lexicon, long_array([])
    listed = lexicon.filter("is_stop").select("term").collect()
    return lexicon.filter("NOT is_stop"), long_array([row.term for row in listed])


def _compute_signatures(terms: Column, seed: int) -> Column:
    def signature(mask: Column, value: Column) -> Column:
        return let(
            F.filter(terms, lambda term: term.bitwiseAND(mask) == value),
            lambda own: when(
                size(own) > 0, F.hex(shiftrightunsigned(xxhash64(own), 32))
            ).otherwise(""),
        )

    masks, values = map(long_array, zip(*lexicon_subsets(seed)))
    return concat_ws("-", F.hex(xxhash64(terms)), zip_with(masks, values, signature))


def estimate_jaccard(one: Column, other: Column) -> Column:
    """From two fingerprints, an estimate of the Jaccard similarity of their lexicon terms.

    The levels at which either has terms grow with the log of their union's size, and the levels at
    which they differ with the log of their difference's. Equal fingerprints give 1.
    """

    def estimate(pairs: Column) -> Column:
        def reach(signatures: Column) -> Column:
            return 1 - F.pow(2, -size(signatures) / SUBSETS_PER_LEVEL)

        return reach(F.filter(pairs, lambda is_equal: is_equal)) / reach(pairs)

    compared = zip_with(
        F.split(one, "-"),
        F.split(other, "-"),
        lambda a, b: when((a != "") | (b != ""), a == b),
    )
    return let(array_compact(compared), estimate)
