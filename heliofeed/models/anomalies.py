"""Rank analyses that pass the fixed alert rules by how anomalous their combined values are.

Normal analyses are modelled by a small Bayesian network over binned values: nonparametric
distributions of speed, of width and class given speed, and of direction. The anomaly score is an
analysis's surprisal (negative log probability) minus the mean surprisal.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.functions.records import is_finite
from heliofeed.operators.alerts import breaks
from heliofeed.operators.ejections import EJECTION_KEY, deduplicate_analyses
from heliofeed.operators.numbering import range_partition_and_sort, with_sequential_ids
from heliofeed.schemas import MEASURES, SPEED_CLASSES
from heliofeed.session import pin
from heliofeed.settings import AlertRule

# Smoothing: the fraction of a bin's count added to adjacent bins, and every bin's pseudocount.
NEIGHBOUR_BIN_WEIGHT = 0.1
MIN_SUPPORT = 0.01


class _Factor(NamedTuple):
    """A variable split into ``bins`` from ``low`` to ``high``. Out-of-range values are invalid."""

    name: str
    value: str
    low: float
    high: float
    bins: int
    given: str = "0L"

    @property
    def bin(self) -> str:
        """SQL for the value's bin; 0 and ``bins + 1`` are the underflow and overflow bins."""
        return f"width_bucket({self.value}, {self.low}D, {self.high}D, {self.bins})"

    @property
    def cell(self) -> str:
        """SQL for the cell id, encoded as the conditioning bin times 100 plus the value's bin."""
        return f"{self.given} * 100 + {self.bin}"


_SPEED_FACTOR = _Factor("speed", "log2(greatest(speed, 1))", 6, 13, 28)
_SPEED_CLASS_SQL = f"nullif(array_position(array{SPEED_CLASSES}, upper(trim(type))), 0)"
_FACTORS = (
    _SPEED_FACTOR,
    _Factor("width_for_speed", "halfAngle", 0.001, 90.001, 18, given=_SPEED_FACTOR.bin),
    _Factor("class_for_speed", _SPEED_CLASS_SQL, 0.5, 5.5, 5, given=_SPEED_FACTOR.bin),
    _Factor("latitude", "latitude", -90, 90.001, 18),
    _Factor("longitude", "longitude", -180, 180.001, 12),
)


def rank_anomalies(analyses: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Rank analyses that have four finite measures and violate no rule. Adds the anomaly
    ``score``, the top contributing factor (``oddest``) and the rank (``place``, 1 = most anomalous).

    An unknown class contributes nothing to the score.
    """
    valid_analyses = deduplicate_analyses(
        analyses.filter(is_finite(*MEASURES)), EJECTION_KEY, "type", *MEASURES
    )
    binned = pin(
        valid_analyses.selectExpr(
            "*", *(f"{f.cell} AS {f.name}_cell" for f in _FACTORS)
        )
    )
    # The bins are fixed, so the model has at most a thousand rows regardless of input size.
    model = pin(_fit_cell_scores(binned))
    for rule in rules:
        binned = binned.filter(~breaks(rule))
    for name, *_ in _FACTORS:
        lookup = model.filter(f"factor = '{name}'")
        lookup = lookup.selectExpr(f"cell AS {name}_cell", f"excess AS of_{name}")
        binned = binned.join(F.broadcast(lookup), f"{name}_cell", "left").fillna(
            0, f"of_{name}"
        )
    factor_scores_sql = ", ".join(
        f"struct(of_{name} AS excess, '{name}' AS factor)" for name, *_ in _FACTORS
    )
    scored = binned.selectExpr(
        "analysis_id",
        EJECTION_KEY,
        "type",
        *MEASURES,
        " + ".join(f"of_{name}" for name, *_ in _FACTORS) + " AS score",
        f"array_max(array({factor_scores_sql})).factor AS oddest",
    )
    return with_sequential_ids(
        range_partition_and_sort(scored, F.desc("score"), F.asc("analysis_id")), "place"
    )


def _fit_cell_scores(binned: DataFrame) -> DataFrame:
    """Compute ``excess``, the surprisal minus the factor's mean, for each factor and ``cell``.

    Rows are deduplicated by ejection and cell combination so that a repeatedly analysed ejection
    does not dominate the distribution. Out-of-range values are not counted. A row's support is the
    leave-one-out count of its bin plus the counts of nearby bins, decayed by distance.
    """
    ejection_id = f"coalesce(nullif({EJECTION_KEY}, ''), string(analysis_id))"
    cell_structs = ", ".join(
        f"struct('{f.name}' AS factor, {f.name}_cell AS cell, {f.bins} AS bins)"
        for f in _FACTORS
    )
    condition_window = "OVER (PARTITION BY factor, cell div 100)"
    support = f"""aggregate(around, -1D,
        (sum, other) -> sum + other.normal * pow({NEIGHBOUR_BIN_WEIGHT}, abs(other.cell - cell)))"""
    surprisal = f"ln((total + 1) / (IF(normal > 0, {support}, 0) + {MIN_SUPPORT}))"
    factor_window = "OVER (PARTITION BY factor)"
    mean_surprisal = f"try_divide(sum(normal * surprise) {factor_window}, sum(normal) {factor_window})"
    return (
        binned.selectExpr(ejection_id, *(f"{f.name}_cell" for f in _FACTORS))
        .distinct()
        .selectExpr(f"inline(array({cell_structs}))")
        .filter("cell IS NOT NULL")
        .groupBy("factor", "cell")
        .agg(F.expr("count_if(cell % 100 BETWEEN 1 AND bins) AS normal"))
        .withColumn("total", F.expr(f"sum(normal) {condition_window}"))
        .withColumn(
            "around", F.expr(f"collect_list(struct(cell, normal)) {condition_window}")
        )
        .selectExpr("factor", "cell", "normal", f"{surprisal} AS surprise")
        .selectExpr(
            "factor",
            "cell",
            f"round(surprise - coalesce({mean_surprisal}, 0), 9) AS excess",
        )
    )
