"""Finding credentials in texts, and telling leaked ones from examples by who holds them.

A key from a tutorial turns up under many owners, while a leaked one stays with its own, in however
many of that owner's repositories. Patterns propose candidates, their hashes are counted by distinct
repositories and owners over the whole corpus, and each finding gets the verdict on its hash.

Everything is SQL. A candidate is hashed in the task that reads it, so no secret is shuffled,
stored or returned.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliofeed.llm.frames import store
from heliofeed.operators.grouping import salted_join

# Widely copied; not like a real credential; held by a few owners; held by a single owner.
EXAMPLE = "example"
INERT = "inert"
SHARED = "shared"
LIVE = "live"
# Words and runs by which authors mark a value as a stand-in.
PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|xxxxx|12345678"
)


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose matches end with the secret, which is their ``group``.

    Matches are leftmost and do not overlap. Those with a secret of fewer than ``min_length``
    characters are dropped. A ``tentative`` kind is too vague to be trusted alone: it is reported
    only outside the spans of other kinds, and only if ownership shows it to be live.
    """

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1
    tentative: bool = False


# A value assigned to a telling name, a cloud access key id, a long hexadecimal number, and any long
# token that mixes digits with both cases.
DEFAULT_SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
    SecretRule(
        "opaque",
        r"(?<![\w-])(?=[\w-]{20})(?=[\w-]*?[0-9])(?=[\w-]*?[a-z])(?=[\w-]*?[A-Z])[\w-]+",
        tentative=True,
    ),
)


@dataclass(frozen=True)
class ScanPolicy:
    """When a value counts as a copied example, and when it looks like a real credential.

    An example has ``example_owners`` owners, or several owners and ``example_repos`` repositories.
    A real credential has ``min_entropy`` bits per character, a letter, and no placeholder's mark.
    """

    example_owners: int = 3
    example_repos: int = 10
    min_entropy: float = 2.75


def scan_secrets(
    docs: DataFrame,
    policy: ScanPolicy = ScanPolicy(),
    kinds: Sequence[SecretRule] = DEFAULT_SECRET_RULES,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    repo_column: str = "repo",
    owner_column: str = "owner",
) -> DataFrame:
    """A row per finding: ``doc_id``, ``repo``, ``owner``, ``kind``, ``start`` and ``end``.

    Offsets count code points of the whole text from 0, and the end is exclusive. The secret's
    SHA-256 follows as ``fingerprint``, with its ``entropy`` and what :func:`ownership` says of it.

    Null and empty texts have no findings, and neither has an empty table. Repeated rows give theirs
    once, while different texts under one id, null included, are each scanned. Findings of different
    kinds may overlap. Other columns are ignored.
    """
    named = {
        "doc_id": id_column,
        "repo": repo_column,
        "owner": owner_column,
        "text": text_column,
    }
    texts = docs.select(*(F.col(column).alias(name) for name, column in named.items()))
    candidates = store(_extract_candidates(texts, kinds))
    judged = salted_join(
        candidates,
        classify_by_ownership(candidates, policy),
        "fingerprint",
        spread_by="doc_id, start",
    )
    return judged.filter(f"NOT tentative OR verdict = '{LIVE}'").select(
        *("doc_id", "repo", "owner", "kind", "start", "end", "fingerprint", "entropy"),
        *("n_repos", "n_owners", "verdict"),
    )


def classify_by_ownership(candidates: DataFrame, policy: ScanPolicy) -> DataFrame:
    """Per ``fingerprint``, its distinct ``n_repos`` and ``n_owners``, and the ``verdict``.

    A repository is known by its owner and name together, and null is one owner or name like any
    other. Counting goes in steps, each of which is reduced before its shuffle, so a value that
    most repositories hold is no burden on one task.
    """
    holders = candidates.select(
        "fingerprint", "entropy", "is_stand_in", "owner", "repo"
    ).distinct()
    counted = (
        holders.groupBy("fingerprint", "entropy", "is_stand_in", "owner")
        .count()
        .groupBy("fingerprint", "entropy", "is_stand_in")
        .agg(F.expr("sum(count) AS n_repos"), F.expr("count(*) AS n_owners"))
    )
    verdict = f"""CASE
        WHEN n_owners >= {policy.example_owners} THEN '{EXAMPLE}'
        WHEN n_owners > 1 AND n_repos >= {policy.example_repos} THEN '{EXAMPLE}'
        WHEN is_stand_in OR entropy < {policy.min_entropy} THEN '{INERT}'
        WHEN n_owners > 1 THEN '{SHARED}'
        ELSE '{LIVE}' END AS verdict"""
    return counted.selectExpr("fingerprint", "n_repos", "n_owners", verdict)


def _extract_candidates(texts: DataFrame, kinds: Sequence[SecretRule]) -> DataFrame:
    """Every secret with its span. Ends are running sums, so many matches cost linear time."""
    in_text = Window.partitionBy("row", "kind").orderBy("number")
    covered = F.expr("max(IF(tentative, 0, end))").over(
        Window.partitionBy("row").orderBy("start")
    )
    return (
        _find_matches(texts, kinds)
        .distinct()
        .repartition("row")
        .withColumn("end", F.sum("advance").over(in_text))
        .withColumn("start", F.col("end") - F.col("size"))
        .filter("size >= min_length")
        .withColumn("covered", covered)
        .filter("NOT tentative OR covered < end")
        .select(
            *(
                "row.doc_id",
                "row.repo",
                "row.owner",
                "kind",
                "tentative",
                "start",
                "end",
            ),
            *("fingerprint", "entropy", "is_stand_in"),
        )
    )


def _find_matches(texts: DataFrame, kinds: Sequence[SecretRule]) -> DataFrame:
    """Each kind's matches by ``number``, with the ``advance`` from the end of the one before."""
    rules = [
        F.struct(*(F.lit(v).alias(name) for name, v in vars(kind).items()))
        for kind in kinds
    ]
    present = [
        F.when(F.col("text").rlike(kind.pattern), rule)
        for kind, rule in zip(kinds, rules)
    ]
    parts = """CAST(arrays_zip(
        split(text, rule.pattern),
        regexp_extract_all(text, rule.pattern, 0),
        regexp_extract_all(text, rule.pattern, rule.group)
    ) AS array<struct<gap: string, whole: string, secret: string>>)"""
    secret = F.col("part.secret")
    return (
        texts.select("*", F.explode(F.array(*present)).alias("rule"))
        .filter("rule IS NOT NULL")
        .withColumn(
            "row", F.expr("struct(doc_id, repo, owner, xxhash64(text) AS content)")
        )
        .selectExpr("row", "rule", f"posexplode({parts}) AS (number, part)")
        .filter("part.whole IS NOT NULL")
        .select(
            *("row", "number", "rule.tentative", "rule.min_length"),
            F.col("rule.name").alias("kind"),
            F.expr("length(part.gap) + length(part.whole) AS advance"),
            F.length(secret).alias("size"),
            F.sha2(secret, 256).alias("fingerprint"),
            _entropy(secret).alias("entropy"),
            (secret.rlike(PLACEHOLDER_PATTERN) | ~secret.rlike("[A-Za-z]")).alias(
                "is_stand_in"
            ),
        )
    )


def _entropy(value: Column) -> Column:
    """The Shannon entropy of the value's characters, in bits per character."""
    shares = F.transform(
        F.array_distinct(F.split(value, "")),
        lambda char: 1 - F.length(F.replace(value, char)) / F.length(value),
    )
    return F.aggregate(
        shares, F.lit(0.0), lambda bits, share: bits - share * F.log2(share)
    )
