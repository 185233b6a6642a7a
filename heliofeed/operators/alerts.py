"""Threshold alerts, status notifications and email rendering.

Alerts are informational only: rows that trigger one are still loaded.
"""

import json
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliofeed.functions.records import exceeds
from heliofeed.functions.text import sql_text
from heliofeed.schemas import MEASURES
from heliofeed.settings import DECIMAL_PATTERN, AlertRule

# Notification templates. Mail filters depend on this exact wording.
SUCCESS_SUBJECT = "[OK] ETL finished successfully"
FAILURE_SUBJECT = "[ERROR] ETL"
STATUS_BODY = "DAG finished with status: %s"
ALERT_BODY = "%s of %s exceeded for %d record(s)"
MESSAGE_TEMPLATE = "Subject: %s\n\n%s"

BREACHES_TYPE = "map<string, bigint>"

# Distinct thresholds are embedded in the query as literals, so their number is capped.
MAX_THRESHOLDS = 100_000


def breaks(rule: AlertRule) -> Column:
    """Return whether the row's value is strictly greater than the rule's threshold."""
    return exceeds(rule.column, rule.limit, rule.precision)


def count_breaches(rules: Sequence[AlertRule]) -> Column:
    """Return the aggregate ``breaches``, a map from rule name to breach count."""
    map_args = [
        arg for rule in rules for arg in (F.lit(rule.name), F.count_if(breaks(rule)))
    ]
    return F.create_map(*map_args).cast(BREACHES_TYPE).alias("breaches")


def rule_attribute_sql(rules: Sequence[AlertRule], attribute: str) -> str:
    """Return SQL that looks up an attribute of the rule named in the ``rule`` column."""
    pairs = (
        f"{sql_text(rule.name)}, {sql_text(getattr(rule, attribute))}" for rule in rules
    )
    return f"CAST(map({', '.join(pairs)}) AS map<string, string>)[rule]"


def build_alerts(
    counts_df: DataFrame, keys: Sequence[str], rules: Sequence[AlertRule]
) -> DataFrame:
    """Build one alert per row of ``counts_df`` and rule with a positive count in ``breaches``."""
    breaches_df = counts_df.selectExpr(*keys, "explode(breaches) AS (rule, n)").filter(
        "n > 0"
    )
    return with_alert_notice(breaches_df, rules).select(
        *keys, "rule", "threshold", "n", "subject", "body"
    )


def with_alert_notice(breaches_df: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Add ``threshold``, ``subject`` and ``body`` to rows with a ``rule`` and a count ``n``."""
    label, threshold, subject = (
        rule_attribute_sql(rules, name) for name in ("label", "limit", "subject")
    )
    return breaches_df.selectExpr(
        "*",
        f"{threshold} AS threshold",
        f"{subject} AS subject",
        f"format_string('{ALERT_BODY}', {label}, {threshold}, n) AS body",
    )


def evaluate_batch_alerts(batches: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Evaluate all rules against every batch in a single pass."""
    counts_df = batches.groupBy("process_date").agg(count_breaches(rules))
    return build_alerts(counts_df, ["process_date"], rules)


def find_breaching_rows(df: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Return each row once per rule it breaches, with the ``observed`` value and its ``excess``."""
    checks = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.col(rule.column).alias("observed"),
            F.expr(
                f"{rule.column} - CAST('{rule.limit}' AS {rule.precision}) AS excess"
            ),
            breaks(rule).alias("broken"),
        )
        for rule in rules
    ]
    candidates = df.filter(reduce(or_, map(breaks, rules)))
    return (
        candidates.select("*", F.inline(F.array(*checks)))
        .filter("broken")
        .drop("broken")
    )


def validate_rules(rules: DataFrame) -> DataFrame:
    """Add ``problem``, the validation error of each user-defined rule, or null if it is valid."""
    known_fields = ", ".join(map(sql_text, MEASURES))
    error_sql = rf"""CASE
        WHEN field_name IS NULL OR field_name NOT IN ({known_fields}) THEN 'unknown_field'
        WHEN limit_text IS NULL THEN 'no_limit'
        WHEN NOT trim(limit_text) RLIKE r'\A{DECIMAL_PATTERN}\z' THEN 'limit_is_no_number' END"""
    return rules.withColumn("problem", F.expr(error_sql))


def evaluate_configured_alerts(stored_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Evaluate all valid rules in a rules table against every stored batch.

    Values and thresholds are compared as 32-bit floats, the precision of the feed. A binary search
    buckets each value by its field's thresholds, and cumulative sums over the buckets give the
    breach counts, so the cost per row is logarithmic in the number of rules.
    """
    valid_rules = validate_rules(rules).filter("problem IS NULL")
    valid_rules = valid_rules.withColumn(
        "bound", F.expr("try_cast(limit_text AS float)")
    )
    threshold_rows = (
        valid_rules.select("field_name", "bound")
        .distinct()
        .limit(MAX_THRESHOLDS + 1)
        .collect()
    )
    if len(threshold_rows) > MAX_THRESHOLDS:
        raise ValueError(f"the rules set more than {MAX_THRESHOLDS} different limits")
    thresholds = {
        name: sorted(bound for field, bound in threshold_rows if field == name)
        for name in MEASURES
    }
    buckets = [
        F.struct(
            F.lit(name).alias("field_name"),
            count_exceeded_thresholds(name, bounds).alias("exceeded"),
        )
        for name, bounds in thresholds.items()
    ]
    desc_window = Window.partitionBy("process_date", "field_name").orderBy(
        F.desc("exceeded")
    )
    threshold_map = F.create_map(
        *(
            c
            for name in MEASURES
            for c in (F.lit(name), _float_array_literal(thresholds[name]))
        )
    )
    counts = (
        stored_df.select("process_date", F.inline(F.array(*buckets)))
        .filter("exceeded > 0")
        .groupBy("process_date", "field_name", "exceeded")
        .count()
        .withColumn("n", F.sum("count").over(desc_window))
        .withColumn("below", F.lead("exceeded", default=0).over(desc_window))
        .withColumn("place", F.expr("explode(sequence(below, exceeded - 1))"))
        .withColumn("bound", threshold_map[F.col("field_name")][F.col("place")])
    )
    return counts.join(valid_rules, ["field_name", "bound"]).selectExpr(
        "process_date",
        "rule_name",
        "n",
        "subject",
        f"format_string('{ALERT_BODY}', coalesce(label, rule_name), limit_text, n) AS body",
    )


def count_exceeded_thresholds(column: str, thresholds: Sequence[float]) -> Column:
    """Count the sorted thresholds that the column's 32-bit value exceeds; 0 for null and NaN."""
    value = F.col(column).cast("float")
    bounds = _float_array_literal(thresholds)
    strides = [1 << power for power in reversed(range(len(thresholds).bit_length()))]
    exceeded_count = F.aggregate(
        F.lit(strides).cast("array<int>"),
        F.lit(0),
        lambda acc, stride: F.when(
            value > F.get(bounds, acc + stride - 1), acc + stride
        ).otherwise(acc),
    )
    return F.when(F.isnan(value), 0).otherwise(exceeded_count)


def _float_array_literal(values: Sequence[float]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<float>")


def with_status_notice(outcomes: DataFrame) -> DataFrame:
    """Add ``status``, ``subject`` and ``body``. A run has succeeded if its ``cause`` is null."""
    subject = f"IF(cause IS NULL, '{SUCCESS_SUBJECT}', '{FAILURE_SUBJECT}')"
    return outcomes.selectExpr(
        "*",
        "IF(cause IS NULL, 'OK', 'ERROR') AS status",
        f"{subject} AS subject",
        f"format_string('{STATUS_BODY}', {subject}) AS body",
    )


def render_messages(notifications: DataFrame, sender: str, recipient: str) -> DataFrame:
    """Add the sender and recipient, and render ``subject`` and ``body`` as an email ``message``."""
    return notifications.withColumns(
        {
            "sender": F.lit(sender),
            "recipient": F.lit(recipient),
            "message": F.format_string(MESSAGE_TEMPLATE, "subject", "body"),
        }
    ).drop("body")
