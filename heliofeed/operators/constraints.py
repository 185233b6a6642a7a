"""Table constraints, checked before a write because Parquet tables do not enforce any."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliofeed.schemas import (
    COLUMN_RENAMES,
    REQUIRED_FIELDS,
    TEXT_FIELDS,
    MAX_TEXT_LENGTH,
)


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of the target table. Nothing has been written."""


@dataclass(frozen=True)
class Constraints:
    """Columns that must be non-null, at most ``limit`` characters or bytes long, or unique."""

    not_null: tuple[str, ...] = ()
    max_chars: tuple[str, ...] = ()
    max_bytes: tuple[str, ...] = ()
    primary_key: tuple[str, ...] = ()
    limit: int = MAX_TEXT_LENGTH

    def counters(self) -> list[tuple[str, str, str]]:
        """Return each constraint's rule, column and the SQL aggregate that counts violations."""
        aggregates = {
            "not_null": "count_if({0} IS NULL)",
            "max_chars": f"count_if(length({{0}}) > {self.limit})",
            "max_bytes": f"count_if(octet_length({{0}}) > {self.limit})",
            "primary_key": "count(*) - count(DISTINCT {0})",
        }
        return [
            (rule, column, aggregate.format(column))
            for rule, aggregate in aggregates.items()
            for column in getattr(self, rule)
        ]


STORED_TEXT_COLUMNS = tuple(COLUMN_RENAMES.get(name, name) for name in TEXT_FIELDS)
STORED_CONSTRAINTS = Constraints(
    not_null=tuple(COLUMN_RENAMES.get(name, name) for name in REQUIRED_FIELDS),
    max_chars=STORED_TEXT_COLUMNS,
    primary_key=("id",),
)


def count_violations(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Return one row per constraint with its violation count, computed in a single scan."""
    counters_sql = ", ".join(
        f"struct('{rule}' AS rule, '{column}' AS column_name, {aggregate} AS violations)"
        for rule, column, aggregate in constraints.counters()
    )
    return df.selectExpr(f"array({counters_sql}) AS counters").selectExpr(
        "inline(counters)"
    )


def enforce_constraints(
    df: DataFrame,
    constraints: Constraints,
    *group_cols: Column,
    total: Column | None = None,
) -> list[tuple]:
    """Raise :class:`ConstraintError` if any row violates a constraint.

    The same scan aggregates by ``group_cols``, which should have low cardinality. The result holds
    each group's key values followed by its ``total``, which defaults to the row count. Primary key
    uniqueness is checked within each group.
    """
    counters = constraints.counters()
    violations_sql = f"array({', '.join(aggregate for _, _, aggregate in counters)})"
    total = F.count("*") if total is None else total
    group_rows = df.groupBy(*group_cols).agg(total, F.expr(violations_sql)).collect()
    violation_counts = map(sum, zip(*(row[-1] for row in group_rows)))
    errors = [
        f"{n} row(s) break {rule}({name})"
        for (rule, name, _), n in zip(counters, violation_counts)
        if n
    ]
    if errors:
        raise ConstraintError("; ".join(errors))
    return [tuple(row[:-1]) for row in group_rows]
