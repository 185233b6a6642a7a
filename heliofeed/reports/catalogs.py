"""Reports that compare catalogs, the teams and programs that produce analyses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliofeed.functions.records import exceeds, has_ejection_id, is_finite
from heliofeed.operators.ejections import EJECTION_KEY, deduplicate_analyses
from heliofeed.operators.grouping import salted_join, split_hot_keys, aggregate_by_key
from heliofeed.session import disable_partition_coalescing, pin, get_shuffle_partitions

# An ejection in at most this many catalogs produces too few pairs to skew the self-join.
CATALOG_SKEW_THRESHOLD = 32


def fit_speed_width_regression(
    analyses: DataFrame, max_speed: float, max_half_angle: float
) -> DataFrame:
    """Fit a least-squares regression of half-angle on log speed per catalog, and count the analyses
    that exceed both thresholds. Statistics that are undefined due to zero variance are null.
    """
    valid_analyses = analyses.filter(is_finite("speed", "halfAngle")).filter(
        "speed > 0"
    )
    points = deduplicate_analyses(
        valid_analyses, "catalog", "speed", "halfAngle"
    ).selectExpr("*", "ln(double(speed)) AS x", "double(halfAngle) AS y")
    slope_sql = "IF(min(x) < max(x), covar_pop(x, y) / var_pop(x), NULL)"
    stddev_product_sql = "sqrt(var_pop(x) * var_pop(y))"
    exceeds_both = exceeds("speed", max_speed) & exceeds("halfAngle", max_half_angle)
    return points.groupBy("catalog").agg(
        F.expr("count(*) AS n"),
        F.expr(f"{slope_sql} AS slope"),
        F.expr(f"avg(y) - {slope_sql} * avg(x) AS intercept"),
        F.expr(
            f"IF(min(x) < max(x) AND min(y) < max(y), covar_pop(x, y) / {stddev_product_sql}, NULL)"
        ).alias("correlation"),
        F.count_if(exceeds_both).alias("both_above"),
    )


def aggregate_speeds_by_catalog(analyses: DataFrame, gather: bool = False) -> DataFrame:
    """Return the ``analyses`` count, ``mean_speed`` and ``mean_log`` per ejection and catalog.

    ``gather`` uses a single shuffle on the ejection key; only set it for input without hot keys.
    """
    valid_analyses = analyses.filter(has_ejection_id() & is_finite("speed")).filter(
        "catalog IS NOT NULL AND speed > 0"
    )
    return aggregate_by_key(
        deduplicate_analyses(
            valid_analyses,
            EJECTION_KEY,
            "catalog",
            "double(speed) AS speed",
            gather=gather,
        ),
        [EJECTION_KEY, "catalog"],
        {
            "analyses": F.count("*"),
            "mean_speed": F.avg("speed"),
            "mean_log": F.avg(F.ln("speed")),
        },
        sorted_by="speed" if gather else None,
    )


def build_catalog_pairs(analyses: DataFrame) -> DataFrame:
    """Return one row per ejection and catalog pair, with the two mean speeds as ``a`` and ``b``.

    For ejections in many catalogs, the self-join is salted by the first catalog to reduce skew.
    """
    non_hot_rows, hot_rows = split_hot_keys(analyses, EJECTION_KEY)
    with disable_partition_coalescing(analyses.sparkSession):
        speeds = pin(
            _filter_multi_catalog_ejections(
                aggregate_speeds_by_catalog(non_hot_rows, gather=True)
            ).union(
                _filter_multi_catalog_ejections(aggregate_speeds_by_catalog(hot_rows))
            )
        )
    is_skewed = F.col("catalogs") > CATALOG_SKEW_THRESHOLD
    num_partitions = get_shuffle_partitions(analyses.sparkSession)
    # Each join task sorts both sides, so keep the full partition count even though rows are narrow.
    left, right = (
        side.repartition(num_partitions, EJECTION_KEY)
        for side in _split_join_sides(speeds.filter(~is_skewed))
    )
    skewed_pairs = salted_join(
        *_split_join_sides(speeds.filter(is_skewed)), EJECTION_KEY, "catalog_a"
    )
    return (
        left.join(right, EJECTION_KEY)
        .unionByName(skewed_pairs)
        .filter("catalog_a < catalog_b")
    )


def _filter_multi_catalog_ejections(speeds: DataFrame) -> DataFrame:
    """Keep ejections in multiple catalogs, adding a ``catalogs`` count and row number ``place``."""
    ordered_window = Window.partitionBy(EJECTION_KEY).orderBy("catalog")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "place": F.row_number().over(ordered_window),
        "catalogs": F.count("*").over(full_window),
    }
    ranked = speeds.select(EJECTION_KEY, "catalog", "mean_speed").withColumns(
        window_columns
    )
    return ranked.filter("catalogs > 1")


def _split_join_sides(speeds: DataFrame) -> list[DataFrame]:
    """Return the self-join sides: left omits each ejection's last catalog, right its first."""
    return [
        speeds.filter(condition).selectExpr(
            EJECTION_KEY, f"catalog AS catalog_{side}", f"mean_speed AS {side}"
        )
        for side, condition in (("a", "place < catalogs"), ("b", "place > 1"))
    ]


def compute_catalog_agreement(analyses: DataFrame) -> DataFrame:
    """Compare the speeds of each pair of catalogs on the ejections that both have analysed.

    Analyses are aggregated to one speed per ejection and catalog before pairing, so an ejection
    contributes at most once to each output row, regardless of how many analyses it has.
    """
    return (
        build_catalog_pairs(analyses)
        .groupBy("catalog_a", "catalog_b")
        .agg(
            F.expr("count(*) AS shared_ejections"),
            F.expr("avg(abs(a - b)) AS mean_abs_diff"),
            F.expr("exp(avg(ln(a / b))) AS speed_ratio"),
        )
    )
