"""Detect licence statements with a paragraph classifier. The scan is pure Spark SQL.

Logistic regression on binary word unigram and bigram features gives every paragraph a probability
for each licence family and for ``unknown``. The probabilities are calibrated with a temperature and
an offset for the unknown class, both fitted on held-out examples. A prediction is confirmed if the
paragraph contains most of the n-grams of one of that family's templates and all of that template's
proper names. The unknown class is trained on hard negatives, negated declarations and declarations
of other licences.

Each sentence is also classified separately, so a paragraph can declare several families. Lines that
break mid-sentence are classified both individually and joined, so a notice is detected regardless
of how it was wrapped.
"""

import json
import random
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliofeed.llm.licence_templates import (
    DECLARATION_TEMPLATES,
    NEGATIONS,
    GENERIC_WORDS,
    HARD_NEGATIVES,
    OTHER_LICENCE_NAMES,
    UNKNOWN_FAMILY,
    build_standard_templates,
)
from heliofeed.llm.logistic import fit_logistic, minimise, softmax
from heliofeed.session import create_local_df

Example = tuple[str, str]

# Words too common to be informative. They are removed before n-grams are built.
STOP_WORDS = (
    "a",
    "and",
    "are",
    "as",
    "be",
    "by",
    "for",
    "in",
    "is",
    "it",
    "of",
    "or",
    "that",
)
STOP_WORDS += ("the", "this", "to", "with")
_NUM_AUGMENTATIONS = 12
_HOLDOUT_INTERVAL = 4
# A line that ends a sentence or has no words is not joined with the next line.
_TERMINATED_LINE_PATTERN = r"(?:^|[.!?])[^\p{L}\p{N}.!?]*+\z"
_SENTENCE_END_PATTERN = r"[.!?]\s+(?=\p{Lu})"
_CAPITALISED_WORD_PATTERN = re.compile(r"(?!^)\b[A-Z][A-Za-z0-9]*")


@dataclass(frozen=True)
class LicenceModel:
    """Calibrated weights by n-gram and class, with each class's templates as vocabulary indices."""

    families: list[str]
    vocabulary: list[str]
    weights: np.ndarray
    biases: np.ndarray
    templates: list[list[dict]]


def extract_word_ngrams(paragraph: Column) -> Column:
    """Return the lower-case word unigrams and bigrams of a paragraph, excluding stop words."""
    words = F.filter(
        F.split(F.lower(paragraph), r"[^a-z0-9\p{L}]+"),
        lambda word: ~word.isin("", *STOP_WORDS),
    )

    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        bigrams = F.zip_with(
            words,
            next_words,
            lambda word, next_word: F.concat(word, F.lit(" "), next_word),
        )
        return F.concat(words, F.slice(bigrams, 1, F.size(next_words)))

    return F.transform(F.array(words), append_bigrams)[0]


def train_licence_model(
    spark: SparkSession,
    templates: Sequence[Example] | None = None,
    labelled: Sequence[Example] = (),
    *,
    penalty: float = 0.3,
    seed: int = 0,
) -> LicenceModel:
    """Train the classifier on augmented templates, hard negatives and ``labelled`` examples.

    ``templates`` and ``labelled`` are lists of ``(family, paragraph)``; a labelled paragraph's
    family may be ``unknown``. The features are the n-grams of the templates, of negated declarations
    and of the names of other licences. Every fourth example is held out for calibration.
    """
    templates = list(templates or build_standard_templates())
    negated_declarations = [
        f"{negation} {declaration.format('')}"
        for negation in NEGATIONS
        for declaration in DECLARATION_TEMPLATES
    ]
    base_examples = templates + [
        (UNKNOWN_FAMILY, text) for text in (*negated_declarations, *OTHER_LICENCE_NAMES)
    ]
    examples = (
        base_examples
        + _augment_templates(templates, random.Random(seed))
        + list(labelled)
    )
    texts = create_local_df(
        spark, [(text,) for _, text in examples], {"text": "string"}
    )
    ngram_sets = [
        set(row[0] or ())
        for row in texts.select(extract_word_ngrams(F.col("text"))).collect()
    ]
    vocabulary = sorted(set().union(*ngram_sets[: len(base_examples)]))
    ngram_to_id = {ngram: i for i, ngram in enumerate(vocabulary)}
    ids_by_example = [
        sorted(ngram_to_id[ngram] for ngram in ngrams if ngram in ngram_to_id)
        for ngrams in ngram_sets
    ]
    features = np.zeros((len(examples), len(vocabulary)), np.float32)
    for row, feature_ids in zip(features, ids_by_example):
        row[feature_ids] = 1

    families = [
        UNKNOWN_FAMILY,
        *sorted({family for family, _ in examples} - {UNKNOWN_FAMILY}),
    ]
    labels = np.array([families.index(family) for family, _ in examples])
    is_holdout = np.arange(len(examples)) % _HOLDOUT_INTERVAL == 0
    is_holdout[: len(base_examples)] = False
    weights, biases = fit_logistic(
        features[~is_holdout], labels[~is_holdout], len(families), penalty
    )
    scale, offset = _fit_calibration(
        features[is_holdout] @ weights + biases, labels[is_holdout]
    )
    templates_by_family = [[] for _ in families]
    for (family, text), ngram_ids in zip(templates, ids_by_example):
        name_ids = sorted(
            ngram_to_id[name]
            for name in _extract_proper_names(text) & ngram_to_id.keys()
        )
        templates_by_family[families.index(family)].append(
            {"text": text, "grams": ngram_ids, "names": name_ids}
        )
    biases = scale * biases + offset * (np.arange(len(families)) == 0)
    return LicenceModel(
        families, vocabulary, scale * weights, biases, templates_by_family
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    separator: str = "\n",
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return one row per paragraph and licence family predicted for it or one of its sentences.

    Columns: the id, ``paragraph`` (zero-based, split on the regex ``separator``), ``family``, its
    ``probability``, the nearest ``template``, ``similarity`` (the fraction of that template's
    n-grams matched) and ``confirmed``. Ties go to ``unknown``, then to the first family by name.

    Paragraphs that break mid-sentence are also joined with their continuations. If the joined text
    confirms a family with a better match than any of its parts, the finding is reported under the
    first part's index, and the parts keep only their confirmed findings for other families.

    Null and empty texts produce no rows, nor do paragraphs with no n-gram in the model's vocabulary.
    Findings from duplicate rows are deduplicated. A null id is reported as null. Other columns are
    ignored. Only the vocabulary indices of matched n-grams are shuffled, not the text.
    """
    schema = {"feature": "int", "gram": "string"}
    vocabulary = create_local_df(
        docs.sparkSession, list(enumerate(model.vocabulary)), schema
    )
    passages = docs.select(
        F.col(id_column).alias("id"),
        F.inline(_group_into_passages(F.split(text_column, separator))),
    ).selectExpr("*", "size(lines) AS n_lines", "xxhash64(first, lines) AS passage")
    candidate_texts = F.expr(
        "IF(n_lines > 1, array_append(lines, array_join(lines, ' ')), lines)"
    )
    paragraphs = passages.select(
        "*", F.posexplode(candidate_texts).alias("at", "words")
    ).selectExpr(
        "id",
        "passage",
        "at = n_lines AS is_joined",
        "first + at % n_lines AS paragraph",
        "words",
    )
    matched_features = (
        paragraphs.select(
            "*",
            F.posexplode(F.split("words", _SENTENCE_END_PATTERN)).alias(
                "at", "sentence"
            ),
        )
        .withColumn("gram", F.explode(extract_word_ngrams(F.col("sentence"))))
        .join(F.broadcast(vocabulary), "gram")
        .groupBy("id", "passage", "paragraph", "is_joined", "at")
        .agg(F.sort_array(F.collect_set("feature")).alias("features"))
        .groupBy("id", "passage", "paragraph", "is_joined")
        .agg(F.collect_set("features").alias("sets"))
        .withColumn("whole", F.expr("sort_array(array_distinct(flatten(sets)))"))
        .withColumn("features", F.expr("explode(array_union(sets, array(whole)))"))
    )
    weights = _nested_literal(model.weights.round(4).tolist(), "array<array<double>>")
    scores = F.aggregate(
        "features",
        _nested_literal(model.biases.tolist(), "array<double>"),
        lambda acc, feature: F.zip_with(acc, weights[feature], lambda x, y: x + y),
    )
    template_array_type = (
        "array<struct<text: string, grams: array<int>, names: array<int>>>"
    )
    templates = _nested_literal(model.templates, f"array<{template_array_type}>")

    def match_template(template: Column) -> Column:
        num_matched = F.size(F.array_intersect(template.grams, "features"))
        similarity = F.try_divide(num_matched, F.size(template.grams)).alias(
            "similarity"
        )
        has_all_names = F.size(F.array_except(template.names, "features")) == 0
        # A single-sentence template must match within one sentence, not across several.
        is_valid_scope = F.expr("array_contains(sets, features)") | template.text.rlike(
            _SENTENCE_END_PATTERN
        )
        confirmed = (
            has_all_names & is_valid_scope & (similarity >= min_similarity)
        ).eqNullSafe(True)
        ranking_fields = (
            confirmed.alias("confirmed"),
            similarity,
            num_matched.alias("found"),
        )
        return F.struct(*ranking_fields, template.text.alias("template"))

    findings = (
        matched_features.withColumn("scores", F.explode(F.array(scores)))
        .withColumn("top", F.array_max("scores"))
        .withColumn("class", F.expr("CAST(array_position(scores, top) - 1 AS int)"))
        .filter("class > 0")
        .withColumn(
            "nearest",
            F.array_max(F.transform(templates[F.col("class")], match_template)),
        )
        .select(
            *("id", "passage", "paragraph", "is_joined", "nearest"),
            F.lit(model.families)[F.col("class")].alias("family"),
            F.expr(
                "1 / aggregate(scores, 0D, (sum, x) -> sum + exp(x - top)) AS probability"
            ),
            "nearest.confirmed",
        )
    )
    return _select_best_findings(findings).select(
        F.col("id").alias(id_column),
        *(
            "paragraph",
            "family",
            "probability",
            "nearest.template",
            "nearest.similarity",
        ),
        "confirmed",
    )


def _group_into_passages(lines: Column) -> Column:
    """Group continuation ``lines`` into passages, each with the index of its ``first`` line."""

    def group_lines(lines: Column) -> Column:
        def get_end_index(line: Column, index: Column) -> Column:
            return F.when(
                line.rlike(_TERMINATED_LINE_PATTERN) | (index == F.size(lines) - 1),
                index + 1,
            )

        def build_passage(start: Column, end: Column) -> Column:
            passage_lines = F.slice(lines, start + 1, end - start)
            return F.struct(start.alias("first"), passage_lines.alias("lines"))

        def split_at(end_indices: Column) -> Column:
            return F.zip_with(
                F.slice(F.array_prepend(end_indices, 0), 1, F.size(end_indices)),
                end_indices,
                build_passage,
            )

        end_indices = F.filter(
            F.transform(lines, get_end_index), lambda index: index.isNotNull()
        )
        return F.transform(F.array(end_indices), split_at)[0]

    # Bind the lines and end indices as lambda arguments so they are evaluated once per text.
    return F.transform(F.array(lines), group_lines)[0]


def _select_best_findings(findings: DataFrame) -> DataFrame:
    """Keep the best finding per paragraph and family, using the joined passage if it ranks higher."""
    passage_window = Window.partitionBy("id", "passage")
    family_window = Window.partitionBy("id", "passage", "family")
    joined_is_better = (
        "is_joined AND confirmed AND (best_line IS NULL OR fit > best_line)"
    )
    return (
        findings.repartition("id", "passage")
        .groupBy("id", "passage", "paragraph", "is_joined", "family")
        .agg(F.expr("max(struct(nearest, probability, confirmed)) AS best"))
        .select("*", "best.*")
        .withColumn("fit", F.struct("confirmed", "nearest.similarity", "nearest.found"))
        .withColumn(
            "best_line", F.max(F.expr("IF(is_joined, NULL, fit)")).over(family_window)
        )
        .withColumn(
            "whole",
            F.collect_set(F.when(F.expr(joined_is_better), F.col("family"))).over(
                passage_window
            ),
        )
        .withColumn("is_whole", F.expr("array_contains(whole, family)"))
        .filter(
            "IF(is_joined, is_whole, size(whole) = 0 OR confirmed AND NOT is_whole)"
        )
    )


def _extract_proper_names(template: str) -> set[str]:
    """Return the lower-cased proper names that identify a template's licence."""
    return set(map(str.lower, _CAPITALISED_WORD_PATTERN.findall(template))) - {
        *GENERIC_WORDS,
        *STOP_WORDS,
    }


def _nested_literal(value: list, data_type: str) -> Column:
    """Build a nested literal from JSON, which the optimiser parses only once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _augment_templates(templates: list[Example], rng: random.Random) -> list[Example]:
    """Generate template variants with word dropout and added context, plus negative examples."""
    word_pool = sorted({word for _, text in templates for word in text.split()})

    def sample_noise(max_words: int) -> str:
        return " - x - ".join(
            rng.sample(word_pool, min(rng.randint(0, max_words), len(word_pool)))
        )

    def perturb(text: str) -> str:
        words = text.split()
        drop_index = rng.randrange(max(len(words), 1))
        if len(words) > 7 and not _extract_proper_names(f" {words[drop_index]}"):
            del words[drop_index]
        context = rng.choice(HARD_NEGATIVES) if rng.random() < 0.2 else sample_noise(2)
        return f"{context}. {' '.join(words)}."

    examples = [
        (family, perturb(text))
        for family, text in templates
        for _ in range(_NUM_AUGMENTATIONS)
    ]
    examples += [(UNKNOWN_FAMILY, sample_noise(4)) for _ in range(len(examples) // 2)]
    examples += [
        (UNKNOWN_FAMILY, f"{sample_noise(1)}. {text}")
        for text in HARD_NEGATIVES * _NUM_AUGMENTATIONS
    ]
    for _, text in templates:
        if names := _extract_proper_names(text):
            masked_text = re.sub(rf"(?i)\b({'|'.join(sorted(names))})\b", "x", text)
            examples += [(UNKNOWN_FAMILY, perturb(masked_text)) for _ in range(2)]
        if text.startswith(
            tuple(declaration.format("") for declaration in DECLARATION_TEMPLATES)
        ):
            examples += [
                (UNKNOWN_FAMILY, f"{sample_noise(1)} {negation} {text}")
                for negation in NEGATIONS
            ]
    examples += [
        (UNKNOWN_FAMILY, declaration.format(name))
        for name in OTHER_LICENCE_NAMES
        for declaration in DECLARATION_TEMPLATES
    ]
    rng.shuffle(examples)
    return examples


def _fit_calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the score scale and unknown-class offset that minimise regularised log loss."""
    one_hot = np.eye(scores.shape[1])[labels]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        calibrated = scores * (1 + params[0])
        calibrated[:, 0] += params[1]
        probs = softmax(calibrated)
        gradient = np.array(
            [((probs - one_hot) * scores).sum(), (probs - one_hot)[:, 0].sum()]
        )
        return (
            -np.log(probs[one_hot > 0] + 1e-300).sum() + params @ params / 2,
            gradient + params,
        )

    params = minimise(loss_and_gradient, np.zeros(2))
    return 1 + params[0], params[1]
