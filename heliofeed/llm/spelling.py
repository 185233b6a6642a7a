"""Group spelling variants by linking rare words to frequent words at edit distance 1.

Candidate pairs come from the pivotal prefix filter of Deng, Li and Feng, "A Pivotal Prefix Based
Filtering Algorithm for String Similarity Search" (2014). A word's *prefix* is its three rarest
bigrams, and its *pivots* are two non-overlapping bigrams from that prefix. One edit changes at most
one pivot. So for two words one edit apart, the word whose prefix ends with the rarer bigram has a
pivot in the other's prefix, at the same position or shifted by the difference in length.

There are few distinct bigrams, so their posting lists would grow with the vocabulary. One edit also
leaves two of a word's three equal segments unchanged, so those segments are added to the join key.
Posting lists that are still long are salted to spread them across tasks.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from heapq import nsmallest
from operator import xor
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.llm.frames import private_name, store, with_computed_columns
from heliofeed.operators.grouping import join_lookup

# ASCII letters and the Latin-1 range U+00C0 to U+00FF.
LATIN_LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
GRAM_SIZE = 2
NUM_PIVOTS = 2
PREFIX_LENGTH = GRAM_SIZE * (NUM_PIVOTS - 1) + 1
# Only this many top bigrams get a weight; the rest tie as rarest. Ordering does not affect recall.
WEIGHED_GRAMS = 1 << 16

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Binary search for the first mismatch, then check that the suffixes match after one edit there.
# Spark's levenshtein takes quadratic time on long words, even with a threshold.
_WITHIN_ONE_EDIT_SQL = """aggregate(
    sequence(length(bin(length(word))) - 1, 0), 0,
    (n, bit) -> IF(left(word, n + (1 << bit)) = left(other, n + (1 << bit)), n + (1 << bit), n),
    n -> substring(word, n + IF(length(word) < length(other), 1, 2))
        = substring(other, n + IF(length(other) < length(word), 1, 2)))"""


class PositionalGram(NamedTuple):
    """A bigram and its position in a word. Instances sort from rarest to most frequent."""

    weight: int
    text: str
    position: int


def explode_words(
    docs: DataFrame,
    *,
    text_column: str = "text",
    letter_pattern: str = LATIN_LETTER_PATTERN,
    min_length: int = 1,
) -> DataFrame:
    """Explode texts into one row per word, with A-Z lowercased.

    A word is a maximal run of at least ``min_length`` characters matching ``letter_pattern``. The
    ``word`` column replaces the text column and any existing column of that name. Null and empty
    texts produce no rows, and duplicate rows are not deduplicated.
    """
    match_column = private_name("run")
    matches = F.regexp_extract_all(
        text_column, F.lit(f"{letter_pattern}{{{min_length},}}"), 0
    )
    is_ascii = F.octet_length(match_column) == F.length(match_column)
    lowercased = F.when(is_ascii, F.lower(match_column)).otherwise(
        F.translate(match_column, _UPPER, _UPPER.lower())
    )
    exploded = docs.withColumn(match_column, F.explode(matches)).drop(text_column)
    return exploded.withColumn("word", lowercased).drop(match_column)


def group_variants(
    occurrences: DataFrame,
    *,
    word_column: str = "word",
    min_length: int = 6,
    min_count: int = 5,
    ratio: float = 5,
    list_size: int = 256,
) -> DataFrame:
    """Map each word to the more frequent spelling it is a variant of, if any.

    Returns one row per ``word`` with at least ``min_length`` code points and ``n >= min_count``
    occurrences. ``n_near`` counts how many of these words differ from it by one inserted, deleted
    or substituted code point. The most frequent such neighbour (lexicographically smallest on ties)
    is the word's ``form`` if its count satisfies ``form_n >= ratio * n``; otherwise both columns
    are null. ``root`` is the last word in the chain of ``form`` links.

    Null words and other columns are ignored. Words may be any length, and empty input returns no
    rows. ``list_size`` is passed to :func:`find_one_edit_pairs`.
    """
    if min_length < PREFIX_LENGTH + GRAM_SIZE - 1 or ratio <= 1:
        raise ValueError(
            f"min_length must be {PREFIX_LENGTH + GRAM_SIZE - 1} or more, and ratio above 1"
        )
    # A standalone length predicate would be pushed down, causing every word to be computed twice.
    vocabulary = store(
        occurrences.groupBy(F.col(word_column).alias("word"))
        .agg(F.count("*").alias("n"))
        .filter(f"IF(n >= {min_count}, length(word), 0) >= {min_length}")
    )
    symmetric_pairs = find_one_edit_pairs(vocabulary, list_size).selectExpr(
        "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
    )
    neighbours = symmetric_pairs.groupBy("word").agg(
        F.expr("count(*) AS n_near"),
        F.expr("max(other_n) AS best_n"),
        F.expr("min(struct(-other_n, other)).other AS best"),
    )
    is_variant = F.col("best_n") >= ratio * F.col("n")
    words = store(
        vocabulary.join(neighbours, "word", "left").select(
            "word",
            F.when(is_variant, F.col("best")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_variant, F.col("best_n")).alias("form_n"),
        )
    )
    return words.join(_resolve_roots(words), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(vocabulary: DataFrame, list_size: int = 256) -> DataFrame:
    """Return distinct word pairs at edit distance 1 as ``word``, ``n``, ``other``, ``other_n``.

    ``vocabulary`` must have a count ``n`` for each distinct ``word`` of at least four code points.
    Long pivot posting lists are salted into buckets of about ``list_size`` rows, and probes are
    replicated to every bucket.
    """
    words = store(_with_grams(vocabulary))
    pivots = _explode_join_keys(
        words.selectExpr("*", "explode(pivots) AS gram").selectExpr(
            "*", "length(word) AS size", "gram.position", "0 AS longer", "0 AS later"
        )
    )
    # Probe every length and pivot position that a word one edit away can have.
    shifts_sql = "stack(5, 0, 0, 1, 0, 1, 1, -1, 0, -1, -1) AS (longer, later)"
    probes = _explode_join_keys(
        words.selectExpr("*", "explode(prefix) AS gram")
        .selectExpr("*", shifts_sql)
        .selectExpr(
            "*", "length(word) + longer AS size", "gram.position + later AS position"
        )
        .filter(f"position BETWEEN 0 AND size - {GRAM_SIZE}")
    ).toDF("list", "other", "other_n", "other_last", "other_parities")

    n_buckets = F.expr(f"CAST(ceil(count(*) / {list_size}) AS int) AS parts")
    skewed_keys = store(pivots.groupBy("list").agg(n_buckets).filter("parts > 1"))
    pivots = join_lookup(pivots, skewed_keys, "list", "word", "left").selectExpr(
        "* EXCEPT (parts)", "pmod(hash(word), coalesce(parts, 1)) AS part"
    )
    probes = join_lookup(probes, skewed_keys, "list", "other", "left").selectExpr(
        "* EXCEPT (parts)", "explode(sequence(0, coalesce(parts, 1) - 1)) AS part"
    )
    pair_sql = "struct(word, n), struct(other AS word, other_n AS n)"
    return (
        pivots.join(probes.hint("merge"), ["list", "part"])
        .filter("last <= other_last AND bit_count(parities ^ other_parities) <= 2")
        .filter(f"word != other AND {_WITHIN_ONE_EDIT_SQL}")
        .selectExpr(f"least({pair_sql}) AS low", f"greatest({pair_sql}) AS high")
        .selectExpr("low.*", "high.word AS other", "high.n AS other_n")
        .distinct()
    )


def select_gram_prefix(word: str, weights: Mapping[str, int]) -> list[PositionalGram]:
    """Return the word's ``PREFIX_LENGTH`` rarest bigrams, rarest first."""
    bigrams = (word[i : i + GRAM_SIZE] for i in range(len(word) - GRAM_SIZE + 1))
    rarest = nsmallest(
        PREFIX_LENGTH,
        ((weights.get(gram, 0), gram, i) for i, gram in enumerate(bigrams)),
    )
    return list(map(PositionalGram._make, rarest))


def choose_pivots(
    prefix: Sequence[PositionalGram], n_pivots: int = NUM_PIVOTS
) -> tuple[PositionalGram, ...]:
    """Select ``n_pivots`` non-overlapping grams of minimum total weight by dynamic programming.

    Each iteration adds one gram, keeping the minimum-weight selection that ends at each gram.
    """
    best = [(gram.weight, (gram,)) for gram in prefix]
    for _ in range(n_pivots - 1):
        previous, best = best, []
        for gram in prefix:
            non_overlapping = [
                entry
                for entry in previous
                if entry[1][-1].position + GRAM_SIZE <= gram.position
            ]
            if non_overlapping:
                weight, selected = min(non_overlapping)
                best.append((weight + gram.weight, (*selected, gram)))
    return min(best)[1]


def _with_grams(vocabulary: DataFrame) -> DataFrame:
    """Add each word's ``prefix``, ``pivots``, ``last`` (last prefix gram's weight) and ``parities``.

    ``parities`` is a bitmask of letters with an odd count. One edit flips at most two bits.
    """
    grams = F.regexp_extract_all("word", F.lit(f"(?s)(?=(.{{{GRAM_SIZE}}}))"), 1)
    gram_counts = (
        vocabulary.select(F.explode(grams).alias("gram")).groupBy("gram").count()
    )
    weights = dict(
        gram_counts.orderBy(F.desc("count"), "gram").limit(WEIGHED_GRAMS).collect()
    )

    def compute_gram_columns(batch: pa.Array) -> list:
        words = [word.decode(errors="replace") for word in batch.to_pylist()]
        prefixes = [select_gram_prefix(word, weights) for word in words]
        return [
            prefixes,
            [choose_pivots(prefix) for prefix in prefixes],
            [prefix[-1].weight for prefix in prefixes],
            [reduce(xor, (1 << ord(letter) % 63 for letter in word)) for word in words],
        ]

    gram_array_type = "array<struct<weight: long, text: string, position: int>>"
    schema = (
        f"prefix {gram_array_type}, pivots {gram_array_type}, last long, parities long"
    )
    return with_computed_columns(
        vocabulary.select("word", "n"), F.col("word"), compute_gram_columns, schema
    )


def _explode_join_keys(grams: DataFrame) -> DataFrame:
    """Emit one join key per gram for each third of the pivot's word that could contain the edit.

    A pivot before that segment keeps its position; one after it shifts by the length difference.
    """
    segment_bounds_sql = ", ".join(
        f"size * {n} DIV 3, size * {n + 1} DIV 3" for n in range(3)
    )
    unchanged_segments_sql = "left(word, start), right(word, size - stop)"
    return (
        grams.selectExpr("*", f"stack(3, {segment_bounds_sql}) AS (start, stop)")
        .filter(
            f"IF(position + {GRAM_SIZE} <= start, later = 0, position < stop OR later = longer)"
        )
        .selectExpr(
            f"xxhash64(gram.text, position, size, start, {unchanged_segments_sql}) AS list",
            *("word", "n", "last", "parities"),
        )
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word with a non-null ``form`` by pointer jumping.

    Counts grow geometrically along a chain of forms, so chains are short and acyclic.
    """
    ancestors = words.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = ancestors.toDF("root", "further")
        joined = store(
            join_lookup(ancestors, next_hops, "root", spread_by="word", how="left")
        )
        if joined.filter("further IS NOT NULL").isEmpty():
            return ancestors
        ancestors = joined.selectExpr("word", "coalesce(further, root) AS root")
