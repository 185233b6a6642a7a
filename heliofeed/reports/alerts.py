"""Audit the weekly alerts against the full archive for false negatives and false positives.

Thresholds are checked on the cleaned batch, which has one analysis per event time string. A breach
is therefore missed if its record is filtered out, and a single typo is enough to raise an alert.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.functions.records import (
    has_ejection_id,
    is_complete,
    is_missing_sql,
    is_valid,
)
from heliofeed.operators.alerts import find_breaching_rows, count_breaches
from heliofeed.operators.ejections import EJECTION_KEY, deduplicate_analyses
from heliofeed.operators.grouping import salted_join
from heliofeed.operators.selection import most_accurate, build_selection_conditions
from heliofeed.settings import WEEKLY_SELECTION, AlertRule, Selection

# Reasons a record can be dropped before it reaches the table, in load step order.
_DROP_REASONS = ("not_requested", "invalid", "incomplete", "not_stored")


def find_missed_alerts(
    analyses: DataFrame,
    stored: DataFrame,
    rules: Sequence[AlertRule],
    selection: Selection = WEEKLY_SELECTION,
) -> DataFrame:
    """Find (ejection, rule) pairs breached by a most-accurate analysis but by no stored row.

    ``reason`` is the drop reason of the breaching analysis that passed the most load steps.
    ``not_stored`` means it was loadable, but arrived late, was never requested by a run or was
    deduplicated against another analysis with the same event minute.
    """
    join_keys = [EJECTION_KEY, "rule"]
    is_requested = reduce(and_, build_selection_conditions(selection).values())
    steps_passed = (
        F.when(is_requested & is_valid() & is_complete(), 3)
        .when(is_requested & is_valid(), 2)
        .when(is_requested, 1)
        .otherwise(0)
    )
    breaches = (
        find_breaching_rows(most_accurate(analyses).filter(has_ejection_id()), rules)
        .withColumn("passed", steps_passed)
        .groupBy(*join_keys)
        .agg(
            F.expr("min(uploaded_at) AS first_at"),
            F.expr("max(observed) AS peak"),
            F.expr(f"array{_DROP_REASONS}[max(passed)] AS reason"),
        )
    )
    return breaches.join(
        find_breaching_rows(stored, rules).select(*join_keys).distinct(),
        join_keys,
        "left_anti",
    )


def corroborate_alerts(
    analyses: DataFrame, stored: DataFrame, rules: Sequence[AlertRule]
) -> DataFrame:
    """For each stored row and breached rule, count the ejection's ``analyses`` that report the
    measure, flagged most accurate or not, and those that exceed the threshold (``agreeing``).

    A breach with fewer than two analyses is ``unchecked``. Otherwise it is ``confirmed`` if more
    than half agree, and ``disputed`` if not.
    """
    measure_columns = dict.fromkeys(rule.column for rule in rules)
    count_map_args = [
        arg
        for rule in rules
        for arg in (
            F.lit(rule.name),
            F.expr(f"count_if(NOT {is_missing_sql(rule.column)})"),
        )
    ]
    counts_by_ejection = (
        deduplicate_analyses(
            analyses.filter(has_ejection_id()), EJECTION_KEY, *measure_columns
        )
        .groupBy(EJECTION_KEY)
        .agg(F.create_map(*count_map_args).alias("measured"), count_breaches(rules))
    )
    verdict_sql = """CASE
        WHEN analyses < 2 THEN 'unchecked'
        WHEN 2 * agreeing > analyses THEN 'confirmed'
        ELSE 'disputed' END"""
    breaches = find_breaching_rows(
        stored.select("id", "process_date", EJECTION_KEY, *measure_columns), rules
    )
    return (
        salted_join(
            breaches, counts_by_ejection, EJECTION_KEY, spread_by="id", how="left"
        )
        .selectExpr(
            "id",
            "rule",
            "process_date",
            EJECTION_KEY,
            "observed",
            "coalesce(measured[rule], 0) AS analyses",
            "coalesce(breaches[rule], 0) AS agreeing",
        )
        .withColumn("verdict", F.expr(verdict_sql))
    )
