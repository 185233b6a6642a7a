"""Entry points that run each corpus operator on a full table with its production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeed.llm.decontamination import find_contamination
from heliofeed.llm.language import identify_languages, train_language_model
from heliofeed.llm.licence_templates import UNKNOWN_FAMILY
from heliofeed.llm.licences import scan_licences, train_licence_model
from heliofeed.llm.line_runs import remove_repeated_runs
from heliofeed.llm.minhash import group_near_duplicates
from heliofeed.llm.mixing import plan_mix, word_count
from heliofeed.llm.neighbours import build_index, find_nearest_neighbours
from heliofeed.llm.prefix_trie import build_trie
from heliofeed.llm.secret_scan import EXAMPLE, DEFAULT_SECRET_RULES, LIVE, scan_secrets
from heliofeed.llm.spelling import group_variants, explode_words
from heliofeed.llm.tables import read_corpus_table, is_in_fold
from heliofeed.llm.tokens import count_tokens
from heliofeed.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIN_WORD_LENGTH = 6


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families, the most likely one, and all findings."""
    docs = read_corpus_table(spark, data_dir, "documents")
    findings = scan_licences(docs, train_licence_model(spark))
    findings_by_doc = findings.groupBy(F.col("doc_id").alias("found_in")).agg(
        F.expr("max(IF(confirmed, struct(probability, family), NULL)) AS best"),
        F.expr("sort_array(collect_set(IF(confirmed, family, NULL))) AS licences"),
        F.sort_array(F.collect_list(F.struct(*findings.columns[1:]))).alias("findings"),
    )
    doc_ids = docs.select("doc_id")
    return doc_ids.join(findings_by_doc, F.expr("doc_id <=> found_in"), "left").select(
        "doc_id",
        F.coalesce("best.family", F.lit(UNKNOWN_FAMILY)).alias("licence"),
        "best.probability",
        *(F.coalesce(name, F.array()).alias(name) for name in ("licences", "findings")),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and the items hit."""
    docs = read_corpus_table(spark, data_dir, "documents")
    contamination = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(hit_words) AS long) AS n_hit",
        "CAST(size(item_ids) AS long) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the classifier on two thirds of the labels, holding out the rest for evaluation."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_in_fold(3, 1)
    )
    return train_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", is_in_fold(3, 1).alias("held_out"), "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines, returning each cleaned text and its removed runs."""
    cleaned = remove_repeated_runs(read_corpus_table(spark, data_dir, "documents"))
    n_removed = F.expr("aggregate(removed_runs.n_lines, 0L, (total, n) -> total + n)")
    return cleaned.select(
        "doc_id", "text", n_removed.alias("n_removed_lines"), "removed_runs"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix of 1.5 times the corpus size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return plan_mix(doc_sizes, MIX_WEIGHTS, total_share=MIX_SHARE).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by cosine similarity."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 50 = 0")
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language mix, training on 75% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_in_fold(4, 2).alias("held_out")
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "languages")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), TOKENIZER_FILE
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its members, branches and words saved."""
    return build_trie(read_corpus_table(spark, data_dir, "conversations")).nodes


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the documents to the much more frequent spelling it is a variant of."""
    docs = read_corpus_table(spark, data_dir, "documents")
    occurrences = explode_words(docs, min_length=MIN_WORD_LENGTH)
    return group_variants(occurrences, min_length=MIN_WORD_LENGTH)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts of live secrets and copied examples.

    Each document is treated as a repository owned by its source. Spans are formatted as
    ``kind:start:end`` and sorted by start, then kind. ``base_sha256`` hashes the spans matched by
    non-tentative rules. Every row gets the spans of its own text, even with a null or duplicate id.
    """
    row_key = F.struct("doc_id", "source", F.xxhash64("text"))
    docs = read_corpus_table(spark, data_dir, "documents").withColumn("row", row_key)
    findings = scan_secrets(
        docs, id_column="row", repo_column="doc_id", owner_column="source"
    )
    base_kinds = [rule.name for rule in DEFAULT_SECRET_RULES if not rule.tentative]
    rule_order = F.array_position(
        F.lit([rule.name for rule in DEFAULT_SECRET_RULES]), F.col("kind")
    )
    span = F.struct(
        "start", rule_order, F.concat_ws(":", "kind", "start", "end").alias("text")
    )
    count_conditions = {
        **{f"n_{name}": F.col("kind") == name for name in base_kinds},
        **{f"n_{verdict}": F.col("verdict") == verdict for verdict in (LIVE, EXAMPLE)},
    }
    span_exprs = {"base": F.when(F.col("kind").isin(base_kinds), span), "spans": span}
    findings_by_doc = findings.groupBy(F.col("doc_id").alias("row")).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        *(
            F.array_join(F.sort_array(F.collect_list(span_expr))["text"], ",").alias(
                name
            )
            for name, span_expr in span_exprs.items()
        ),
    )
    return (
        docs.select("doc_id", "row")
        .join(findings_by_doc, "row", "left")
        .fillna({**dict.fromkeys(count_conditions, 0), **dict.fromkeys(span_exprs, "")})
        .select(
            "doc_id",
            *(f"n_{name}" for name in base_kinds),
            F.sha2("base", 256).alias("base_sha256"),
            *("spans", f"n_{LIVE}", f"n_{EXAMPLE}"),
        )
    )
