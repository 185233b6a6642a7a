"""Estimate each catalog's systematic speed bias by least squares with two-way fixed effects.

The model is ``log speed = ejection effect + catalog effect``. Given the catalog effects, the
optimal ejection effects are simple means, so demeaning within each ejection eliminates them. The
remaining system is solved with the conjugate gradient method. Each iteration works on one cell per
ejection and catalog, and catalogs are never joined pairwise.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.functions.text import sql_text
from heliofeed.operators.components import find_component_roots
from heliofeed.operators.ejections import EJECTION_KEY
from heliofeed.operators.grouping import join_lookup, with_group_aggregates
from heliofeed.reports.catalogs import aggregate_speeds_by_catalog
from heliofeed.session import pin

# The solver fails after this many iterations, plus one per catalog, without a smaller residual.
MAX_STALLED_ITERATIONS = 20


def estimate_speed_factors(
    analyses: DataFrame, anchor: str, tolerance: float = 1e-4
) -> DataFrame:
    """Return each catalog's ``analyses`` count and ``speed_factor`` relative to the anchor catalog.

    Each factor's relative error is below ``tolerance``. The factor is null if no chain of shared
    ejections connects the catalog to the anchor. Raises ``ArithmeticError`` if the solver stalls.
    """
    cells = pin(aggregate_speeds_by_catalog(analyses))
    ejection_aggs = F.expr("sum(analyses) AS in_ejection"), F.expr(
        "min(catalog) AS first_catalog"
    )
    shared_cells = pin(
        with_group_aggregates(cells, EJECTION_KEY, "catalog", *ejection_aggs).filter(
            "analyses < in_ejection"
        )
    )
    effects = _solve_catalog_effects(
        shared_cells, _find_connected_catalogs(shared_cells, anchor), tolerance
    )
    factor_sql = f"IF(catalog = {sql_text(anchor)}, 1D, exp(effect)) AS speed_factor"
    catalog_counts = cells.groupBy("catalog").agg(F.expr("sum(analyses) AS analyses"))
    return catalog_counts.join(effects, "catalog", "left").selectExpr(
        "catalog", "analyses", factor_sql
    )


def _find_connected_catalogs(cells: DataFrame, anchor: str) -> DataFrame:
    """Return the other catalogs connected to the anchor through a chain of shared ejections."""
    # The anchor sorts before every other name, so it is the root of its connected component.
    edges = cells.selectExpr(
        *(
            f"struct({name} != {sql_text(anchor)} AS is_other, {name} AS name) AS {name}"
            for name in ("catalog", "first_catalog")
        )
    )
    roots = find_component_roots(edges, "catalog", "first_catalog")
    return roots.filter(F.col("parent.name") == anchor).selectExpr(
        "node.name AS catalog"
    )


def _sum_deviations(cells: DataFrame, value_sql: str) -> DataFrame:
    """Sum each catalog's ``deviation`` from the ejection means, weighted by analysis count."""
    ejection_mean = F.expr(f"sum(analyses * {value_sql}) / sum(analyses) AS mean")
    return (
        with_group_aggregates(cells, EJECTION_KEY, "catalog", ejection_mean)
        .groupBy("catalog")
        .agg(
            F.expr(f"sum(analyses * ({value_sql} - mean)) AS deviation"),
            F.expr("sum(analyses * (1 - analyses / in_ejection)) AS degree"),
        )
    )


def _solve_catalog_effects(
    cells: DataFrame, catalogs: DataFrame, tolerance: float
) -> DataFrame:
    """Solve for each catalog's ``effect`` with the Jacobi-preconditioned conjugate gradient method.

    The solver state has one row per catalog. The effective resistance between any catalog and the
    anchor is at most twice the number of catalogs. That times the residual's L1 norm bounds the
    error of every effect.
    """
    state = pin(
        _sum_deviations(cells, "mean_log")
        .join(catalogs, "catalog")
        .selectExpr(
            "catalog",
            "degree",
            "0D AS effect",
            "deviation AS residual",
            "deviation / degree AS direction",
        )
    )
    n_catalogs = state.count()
    sq_norm, l1_norm = _residual_norms(state)
    best_l1_norm, best_iteration = l1_norm, 0
    for iteration in count(1):
        if 2 * n_catalogs * l1_norm <= tolerance:
            return state.select("catalog", "effect")
        directions = state.select("catalog", "direction")
        with_direction = join_lookup(
            cells, directions, "catalog", EJECTION_KEY, "left", lookup_rows=n_catalogs
        )
        matvec = _sum_deviations(with_direction, "coalesce(direction, 0)").select(
            "catalog", "deviation"
        )
        state = pin(state.join(matvec, "catalog"))
        curvature = state.selectExpr("sum(direction * deviation)").first()[0]
        if (
            not curvature > 0
            or iteration - best_iteration > n_catalogs + MAX_STALLED_ITERATIONS
        ):
            raise ArithmeticError(
                f"the fit stalled with a residual of {best_l1_norm:g}"
            )
        step_size = sq_norm / curvature
        state = state.withColumns(
            {
                "effect": F.col("effect") + step_size * F.col("direction"),
                "residual": F.col("residual") - step_size * F.col("deviation"),
            }
        ).drop("deviation")
        prev_sq_norm, (sq_norm, l1_norm) = sq_norm, _residual_norms(state)
        if l1_norm < best_l1_norm:
            best_l1_norm, best_iteration = l1_norm, iteration
        next_direction = F.expr("residual / degree") + sq_norm / prev_sq_norm * F.col(
            "direction"
        )
        state = state.withColumn("direction", next_direction)


def _residual_norms(state: DataFrame) -> tuple[float, float]:
    norms = state.selectExpr(
        "sum(residual * residual / degree)", "sum(abs(residual))"
    ).first()
    return norms[0] or 0.0, norms[1] or 0.0
