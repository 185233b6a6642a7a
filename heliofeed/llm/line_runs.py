"""Deduplicate repeated runs of lines using a suffix array. Pure Spark SQL.

Every line is replaced by an ID. A line that occurs only once cannot be part of a repeat, so it just
splits its document into segments. The segments' suffixes are sorted by prefix doubling (Manber and
Myers, 1993): each step ranks a suffix by its own rank and that of the suffix ``h`` lines later.
Adjacent suffixes in that order give the longest common prefix (LCP) array, whose intervals are the
repeated runs. All members of an interval except the earliest are duplicates, and overlapping
duplicates are merged into maximal runs.

Doubling stops once tied suffixes are identical or share a prefix longer than needed for removal.
Sorting them further could not change the result, however long the run. Runs below the length
threshold are treated as boilerplate if their interval spans many documents.

Lines and ranks are counted before they are joined so that skewed join keys can be salted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliofeed.llm.frames import private_name, store
from heliofeed.llm.joins import salted_join
from heliofeed.operators.grouping import with_group_aggregates
from heliofeed.operators.numbering import range_partition_and_sort, with_sequential_ids
from heliofeed.session import pin

# A word contains a letter or digit and ends at whitespace. Each ideograph counts as one word.
_WORD_PATTERN = r"\p{IsIdeographic}|[\p{L}\p{N}][^\s\p{Z}\p{IsIdeographic}]*"


def remove_repeated_runs(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_chars: int = 50,
    min_docs: int = 5,
    min_words: int = 3,
) -> DataFrame:
    """Remove every run of whole lines that occurred earlier and is either long or frequent.

    A long run has at least ``min_chars`` characters. A frequent run, however short, appears in at
    least ``min_docs`` documents and has a line of at least ``min_words`` words. Blank lines and
    lines such as "Thank you", which unrelated texts share by chance, are therefore removed only as
    part of such runs.

    Lines are split on line feeds and compared exactly; each terminator counts as one character.
    Occurrences are ordered by id, then by position in the text, so the first occurrence of every
    line is kept. The text column is rewritten, and ``removed_runs`` lists the zero-based
    ``first_line`` and ``n_lines`` of each maximal removed run.

    Null texts stay null, and a text with all lines removed becomes empty. Null ids sort last. Texts
    that share an id are ordered by their hash. Rows with the same id and text are treated as one
    document and all get the same result.
    """
    text = F.col(text_column)
    doc_key = F.struct(
        F.col(id_column).isNull().alias("has_no_id"),
        F.col(id_column).alias("id"),
        F.xxhash64(text).alias("text_hash"),
    )
    texts = docs.select(doc_key.alias("doc"), text.alias("text"))
    suffixes = _sort_by_prefix_doubling(_build_suffixes(texts, min_chars, min_words))
    long_repeats = _find_long_repeats(suffixes.filter("is_long"))
    runs = _merge_overlapping_runs(
        long_repeats.unionByName(_find_frequent_repeats(suffixes, min_docs))
    )

    key_column = private_name("doc")
    runs_column = private_name("runs")
    joined = docs.withColumn(key_column, doc_key).join(
        runs.toDF(key_column, runs_column), key_column, "left"
    )
    empty_runs = F.array().cast(runs.schema["runs"].dataType)
    return joined.withColumns(
        {
            text_column: F.when(F.isnull(runs_column), text).otherwise(
                _remove_runs(text, F.col(runs_column))
            ),
            "removed_runs": F.coalesce(runs_column, empty_runs),
        }
    ).drop(key_column, runs_column)


def _segment_window() -> Window:
    return Window.partitionBy("doc", "segment").orderBy("at")


def _build_suffixes(texts: DataFrame, min_chars: int, min_words: int) -> DataFrame:
    """Return one row per occurrence of a repeated line, with the line ID as its initial ``rank``.

    ``span`` counts the lines in the segment that start within ``min_chars`` of this one, and
    ``is_long`` is true if the segment continues for at least that many characters. ``to_phrase``
    counts those lines up to and including the first phrase, if there is one. A phrase is a line
    shorter than ``min_chars`` with at least ``min_words`` words.
    """
    exploded = texts.selectExpr("doc", r"posexplode(split(text, '\n')) AS (at, line)")
    hash_exprs = "xxhash64(line) AS a", "xxhash64(1, line) AS b"
    is_phrase = (F.col("chars") < min_chars) & (
        F.regexp_count("line", F.lit(_WORD_PATTERN)) >= min_words
    )
    lines = store(
        exploded.withColumn("chars", F.length("line") + 1)
        .withColumn("is_phrase", is_phrase)
        .selectExpr("doc", "at", "chars", "is_phrase", *hash_exprs)
    )
    repeated_lines = lines.groupBy("a", "b").count().filter("count > 1")
    line_ids = pin(
        repeated_lines.selectExpr("*", "monotonically_increasing_id() + 1 AS line")
    )
    doc_window = Window.partitionBy("doc").orderBy("at")
    lookahead_window = (
        Window.partitionBy("doc", "segment")
        .orderBy("offset")
        .rangeBetween(0, min_chars - 1)
    )
    next_phrase_index = F.min(F.when(F.col("is_phrase"), F.col("at"))).over(
        lookahead_window
    )
    return pin(
        salted_join(lines, line_ids, ["a", "b"], "count", "doc")
        .select("doc", "at", "chars", "is_phrase", "line")
        .distinct()
        .withColumn("segment", F.col("at") - F.row_number().over(doc_window))
        .withColumn("offset", F.sum("chars").over(doc_window) - F.col("chars"))
        .select(
            *("doc", "segment", "at", "line", F.col("line").alias("rank")),
            F.count("*").over(lookahead_window).cast("int").alias("span"),
            (F.sum("chars").over(lookahead_window) >= min_chars).alias("is_long"),
            (next_phrase_index - F.col("at") + 1).alias("to_phrase"),
        )
    )


def _sort_by_prefix_doubling(suffixes: DataFrame) -> DataFrame:
    """Return suffixes that may start a repeat, with sort ``rank`` and compared prefix ``head``."""
    max_span = suffixes.agg(F.max("span")).first()[0] or 0
    prefix_length = 1
    while prefix_length <= max_span:
        rank_pairs = pin(
            suffixes.withColumn(
                "next", F.lead("rank", prefix_length, 0).over(_segment_window())
            )
        )
        sorted_pairs = range_partition_and_sort(
            rank_pairs.groupBy("rank", "next").count(), "rank", "next"
        )
        new_ranks = pin(
            sorted_pairs.withColumn("doubled", F.monotonically_increasing_id() + 1)
        )
        suffixes = salted_join(rank_pairs, new_ranks, ["rank", "next"], "count", "doc")
        suffixes = suffixes.drop("rank", "next", "count").withColumnRenamed(
            "doubled", "rank"
        )
        prefix_length *= 2
    prefix = F.collect_list("line").over(
        _segment_window().rowsBetween(0, prefix_length - 1)
    )
    return pin(
        suffixes.withColumn("head", prefix)
        .filter("is_long OR to_phrase IS NOT NULL")
        .selectExpr(
            "struct(doc, at) AS place", "rank", "head", "span", "is_long", "to_phrase"
        )
    )


def _find_long_repeats(suffixes: DataFrame) -> DataFrame:
    """Return the position and line count of each duplicate run that meets the length threshold."""
    rank_groups = suffixes.groupBy("rank").agg(
        F.min("place").alias("first"),
        F.first("head").alias("head"),
        F.first("span").alias("span"),
        F.count("*").alias("count"),
    )
    suffix_array = with_sequential_ids(
        range_partition_and_sort(rank_groups, "rank"), "slot"
    )
    predecessors = suffix_array.selectExpr(
        "slot + 1 AS slot", "struct(rank, first, head) AS previous"
    )
    mismatch_expr = (
        "concat(zip_with(head, previous.head, (x, y) -> NOT x <=> y), array(true))"
    )
    interval_members = pin(
        suffix_array.join(predecessors, "slot")
        .withColumn(
            "lcp", F.expr(f"CAST(array_position({mismatch_expr}, true) - 1 AS int)")
        )
        .filter("lcp >= span")
        .withColumn("depth", F.explode(F.sequence("span", "lcp")))
        .selectExpr(
            "slice(head, 1, depth) AS prefix",
            "inline(array(struct(rank, first), struct(previous.rank, previous.first)))",
        )
    )
    # Each LCP interval is keyed by the prefix that its members share.
    longest_matches = (
        with_group_aggregates(
            interval_members, "prefix", "rank", F.min("first").alias("earliest")
        )
        .filter("earliest < first")
        .groupBy("rank")
        .agg(F.max(F.size("prefix")).alias("depth"))
    )
    matches_by_rank = pin(
        suffix_array.select("rank", "first", "count").join(
            longest_matches, "rank", "left"
        )
    )
    return (
        salted_join(suffixes, matches_by_rank, "rank", "count", "place")
        .selectExpr("place.*", "IF(place > first, size(head), depth) AS n_lines")
        .filter("n_lines IS NOT NULL")
    )


def _find_frequent_repeats(suffixes: DataFrame, min_docs: int) -> DataFrame:
    """Return duplicates of short runs that contain a phrase and occur in ``min_docs`` or more docs."""
    interval_members = (
        suffixes.withColumn("short_span", F.expr("IF(is_long, span - 1, span)"))
        .filter("to_phrase <= short_span")
        .withColumn("depth", F.explode(F.sequence("to_phrase", "short_span")))
        .selectExpr("place", "slice(head, 1, depth) AS prefix")
    )
    aggregates = F.min("place").alias("earliest"), F.count_distinct("place.doc").alias(
        "holders"
    )
    return (
        with_group_aggregates(interval_members, "prefix", "place", *aggregates)
        .filter((F.col("holders") >= min_docs) & (F.col("place") > F.col("earliest")))
        .selectExpr("place.*", "size(prefix) AS n_lines")
    )


def _merge_overlapping_runs(repeats: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent repeats into a sorted ``runs`` array per document."""
    doc_window = Window.partitionBy("doc").orderBy("at")
    previous_max_end = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repeats.withColumn("stop", F.expr("at + n_lines"))
        .withColumn("opens", F.coalesce(F.col("at") > previous_max_end, F.lit(True)))
        .withColumn(
            "first_line", F.max(F.when(F.col("opens"), F.col("at"))).over(doc_window)
        )
        .groupBy("doc", "first_line")
        .agg(F.expr("max(stop) - first_line AS n_lines"))
        .groupBy("doc")
        .agg(F.expr("sort_array(collect_list(struct(first_line, n_lines))) AS runs"))
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    """Return the text with the lines covered by ``runs`` removed."""

    def get_remaining_lines(lines: Column) -> Column:
        starts = F.array_prepend(
            F.transform(runs, lambda run: run.first_line + run.n_lines), 0
        )
        ends = F.array_append(runs.first_line, F.size(lines))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    # Bind the lines as a lambda argument so the text is split once rather than once per run.
    return F.array_join(
        F.transform(F.array(F.split(text, "\n")), get_remaining_lines)[0], "\n"
    )
