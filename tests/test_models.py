"""Test the models against brute-force references, held-out analyses and degenerate inputs."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from heliofeed.models import anomalies, baseline, bias, forecast, supervised
from heliofeed.queries import models as queries
from heliofeed.queries.standard import RULES
from heliofeed.reports.catalogs import build_catalog_pairs
from heliofeed.schemas import MEASURES, SPEED_CLASSES
from heliofeed.sources import tables
from tests import rows
from tests.compare import assert_same_rows, run_sql

CUTOFF = pd.Timestamp(queries.TRAINING_CUTOFF)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def archive(data_dir: str) -> pd.DataFrame:
    """Load the analyses, deduplicated by ``analysis_id``, with a parsed ``event_time`` column."""
    pdf = run_sql(
        "SELECT DISTINCT ON (analysis_id) * FROM ejection_analyses", data_dir
    ).to_pandas()
    has_valid_format = pdf.time21_5.str.fullmatch(
        r"[0-9]{4}(-[0-9]{1,2}){2}T[0-9]{1,2}:[0-9]{1,2}Z", na=False
    )
    pdf["event_time"] = pd.to_datetime(
        pdf.time21_5.where(has_valid_format), format="%Y-%m-%dT%H:%MZ", errors="coerce"
    )
    return pdf.astype(dict.fromkeys(MEASURES, "float64"))


def filter_valid_speeds(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf[np.isfinite(pdf.speed) & (pdf.speed > 0)]


def clip(speeds: np.ndarray) -> np.ndarray:
    while not (is_inlier := np.abs(speeds - speeds.mean()) <= 3 * speeds.std()).all():
        speeds = speeds[is_inlier]
    return speeds


@pytest.mark.parametrize("tail_length", [baseline.TAIL_LENGTH, 3])
def test_sigma_clipping_matches_iterative_reference(
    spark, data_dir, monkeypatch, tail_length
):
    monkeypatch.setattr(baseline, "TAIL_LENGTH", tail_length)
    pdf = archive(data_dir).dropna(subset="event_time")
    pdf = pdf[np.isfinite(pdf.speed)]
    expected = []
    for month, speeds in pdf.groupby(pdf.event_time.dt.strftime("%Y-%m")).speed:
        inliers = clip(speeds.to_numpy())
        expected.append(
            (
                month,
                len(speeds),
                len(inliers),
                inliers.mean(),
                inliers.std(),
                inliers.mean() + 3 * inliers.std(),
            )
        )
    assert_same_rows(
        queries.clipped_speed_baseline(spark, data_dir).collect(), expected
    )


def test_sigma_clipping_edge_cases(spark):
    speeds_by_month = {
        "2024-01": [0.0] * 9 + [10.0],
        "2024-02": [500.5],
        "2024-03": [1000.0] * 30 + [3e38],
        "2024-04": [0.0] * 40 + [8.0**power for power in range(12)],
    }
    speeds = [
        (month, speed) for month, group in speeds_by_month.items() for speed in group
    ]
    analyses = (
        rows.make_analysis(n, time21_5=f"{m}-01T00:00Z", speed=s)
        for n, (m, s) in enumerate(speeds)
    )
    result_df = baseline.compute_clipped_baseline(rows.analyses(spark, *analyses))
    assert rows.values(result_df, "kept", "mean_speed", "stddev_speed") == [
        (1, 500.5, 0.0),
        (10, 1.0, 3.0),
        (30, 1000.0, 0.0),
        (40, 0.0, 0.0),
    ]


def test_bias_matches_full_least_squares_fit(spark, awkward_dir):
    pdf = filter_valid_speeds(archive(awkward_dir)).dropna(
        subset=["associatedCMEID", "catalog"]
    )
    pdf = pdf[pdf.associatedCMEID != ""]
    catalogs = pd.get_dummies(pdf.catalog).drop(columns="MAIN_DESK")
    design_matrix = np.hstack([catalogs, pd.get_dummies(pdf.associatedCMEID)]).astype(
        float
    )
    effects = dict(
        zip(catalogs, np.linalg.lstsq(design_matrix, np.log(pdf.speed), rcond=None)[0])
    )
    expected = [
        (name, n, float(np.exp(effects.get(name, 0))))
        for name, n in pdf.catalog.value_counts().items()
    ]
    analyses = tables.analyses(spark, awkward_dir)
    assert_same_rows(
        bias.estimate_speed_factors(analyses, "MAIN_DESK", tolerance=1e-9).collect(),
        expected,
    )
    factors = queries.catalog_bias_fit(spark, awkward_dir).drop("analyses").collect()
    assert dict(factors) == pytest.approx(
        {name: f for name, _, f in expected}, rel=1e-4
    )


def test_bias_is_transitive_and_null_for_disconnected_catalogs(spark):
    measurements = [
        ("1", "A", 100),
        ("1", "B", 200),
        ("2", "B", 300),
        ("2", "C", 900),
        ("3", "D", 5),
        ("3", "E", 6),
    ]
    analyses = (
        rows.make_analysis(n, associatedCMEID=e, catalog=c, speed=s)
        for n, (e, c, s) in enumerate(measurements)
    )
    factors = bias.estimate_speed_factors(
        rows.analyses(spark, *analyses), anchor="B"
    ).drop("analyses")
    assert_same_rows(
        factors.collect(),
        [("A", 0.5), ("B", 1.0), ("C", 3.0), ("D", None), ("E", None)],
    )


def test_bias_solver_raises_when_convergence_stalls(spark):
    records = (
        rows.make_analysis(n, catalog=name, speed=100.0 + n)
        for n, name in enumerate("AB")
    )
    with pytest.raises(ArithmeticError, match="stalled"):
        bias.estimate_speed_factors(
            rows.analyses(spark, *records), anchor="A", tolerance=-1
        )


def test_ejection_in_thousands_of_catalogs_does_not_skew_partitions(
    spark, many_partitions, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    records = (
        rows.make_analysis(n, catalog=f"c{n}", speed=100.0 + n) for n in range(2000)
    )
    analyses = rows.analyses(spark, *records)
    pair_counts = build_catalog_pairs(analyses).groupBy(F.spark_partition_id()).count()
    partition_sizes = rows.values(pair_counts, "count")
    assert (
        sum(partition_sizes) == 2000 * 1999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 2
    )
    factors = dict(
        bias.estimate_speed_factors(analyses, anchor="c0").drop("analyses").collect()
    )
    assert factors == pytest.approx(
        {f"c{n}": 1 + n / 100 for n in range(2000)}, rel=1e-4
    )


def test_classifier_beats_majority_class_baseline(spark, sample_dir):
    pdf = archive(sample_dir)
    pdf = pdf[np.isfinite(pdf[list(MEASURES)]).all(axis=1)]
    majority_class = pdf[pdf.uploaded_at < CUTOFF].type.mode()[0]
    predictions = queries.type_classifier(spark, sample_dir).toPandas()
    assert sorted(predictions.analysis_id) == sorted(
        pdf[pdf.uploaded_at >= CUTOFF].analysis_id
    )
    assert predictions.predicted_type.isin(SPEED_CLASSES).all()
    labelled = predictions[predictions.given_type.isin(SPEED_CLASSES)]
    error_count = (labelled.given_type != labelled.predicted_type).sum()
    assert (
        len(labelled) >= 300
        and error_count <= 0.25 * (labelled.given_type != majority_class).sum()
    )


def test_half_angle_imputation_beats_median_baseline(spark, sample_dir):
    pdf = filter_valid_speeds(archive(sample_dir))
    valid_pdf = pdf[(pdf.halfAngle > 0) & (pdf.halfAngle <= 90)]
    median = valid_pdf[valid_pdf.uploaded_at < CUTOFF].halfAngle.median()
    estimates = queries.half_angle_imputation(spark, sample_dir).toPandas()
    imputed = estimates[estimates.role == "fill"]
    holdout = estimates[estimates.role == "check"]
    assert sorted(imputed.analysis_id) == sorted(pdf[pdf.halfAngle.isna()].analysis_id)
    assert sorted(holdout.analysis_id) == sorted(
        valid_pdf[valid_pdf.uploaded_at >= CUTOFF].analysis_id
    )
    assert (
        estimates.estimate.between(0, 90).all()
        and imputed.given_half_angle.isna().all()
    )
    mae = (holdout.estimate - holdout.given_half_angle).abs().mean()
    assert mae <= 0.8 * (median - holdout.given_half_angle).abs().mean()


def test_flag_scores_meet_auc_threshold(spark, sample_dir):
    pdf = archive(sample_dir)
    scores = queries.accuracy_flag_scoring(spark, sample_dir).toPandas()
    assert sorted(scores.analysis_id) == sorted(
        pdf[pdf.uploaded_at >= CUTOFF].analysis_id
    )
    assert scores.score.between(0, 1).all()
    labelled = scores.dropna()
    flagged = labelled.given_flag.astype(bool)
    u_statistic = (
        labelled.score.rank()[flagged].sum() - flagged.sum() * (flagged.sum() + 1) / 2
    )
    assert u_statistic / (flagged.sum() * (~flagged).sum()) >= 0.72


def test_flag_scoring_works_after_session_uses_observation(spark, sample_dir):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    scores = [
        row.score for row in queries.accuracy_flag_scoring(spark, sample_dir).collect()
    ]
    assert 0 < min(scores) < max(scores) < 1


@pytest.mark.parametrize(
    "model, label, scrambled, result",
    [
        (supervised.classify_speed, "type", "'ER'", "predicted_type"),
        (
            supervised.impute_half_angles,
            "halfAngle",
            "IF(halfAngle > 0 AND halfAngle <= 90, float(5), halfAngle)",
            "estimate",
        ),
        (
            supervised.score_accuracy_flags,
            "isMostAccurate",
            "NOT isMostAccurate",
            "score",
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, model, label, scrambled, result
):
    analyses = tables.analyses(spark, awkward_dir)
    is_holdout = f"uploaded_at >= TIMESTAMP_NTZ '{queries.TRAINING_CUTOFF}'"
    altered_df = analyses.withColumn(
        label, F.expr(f"IF({is_holdout}, {scrambled}, {label})")
    )
    expected_df, actual_df = (
        model(df, queries.TRAINING_CUTOFF).select("analysis_id", result)
        for df in (analyses, altered_df)
    )
    assert (
        expected_df.count() > 100
        and expected_df.dropna().count() == expected_df.count()
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize("training_rows", [0, 1])
@pytest.mark.parametrize(
    "model",
    [
        supervised.classify_speed,
        supervised.impute_half_angles,
        supervised.score_accuracy_flags,
    ],
)
def test_model_predicts_with_zero_or_one_training_rows(spark, model, training_rows):
    training_data = [rows.make_analysis(n) for n in range(training_rows)]
    analyses = rows.analyses(
        spark, *training_data, rows.make_analysis(9, uploaded_at=datetime(2026, 1, 1))
    )
    (prediction,) = model(analyses, queries.TRAINING_CUTOFF).collect()
    assert prediction.analysis_id == 9 and prediction[-1] is not None


def test_clusters_have_lower_inertia_than_speed_quartiles(spark, sample_dir):
    pdf = filter_valid_speeds(archive(sample_dir))
    pdf = pdf[pdf.isMostAccurate.eq(True) & (pdf.halfAngle > 0) & (pdf.halfAngle <= 90)]
    clusters = queries.ejection_clusters(spark, sample_dir).toPandas()
    clusters = clusters.sort_values(["speed", "analysis_id"])
    assert sorted(clusters.analysis_id) == sorted(pdf.analysis_id)
    mean_speeds = clusters.groupby("family").speed.mean()
    assert (
        list(mean_speeds.index) == [1, 2, 3, 4] and mean_speeds.is_monotonic_increasing
    )
    assert clusters.groupby(["speed", "halfAngle"]).family.nunique().max() == 1
    points = pd.DataFrame({"x": np.log(clusters.speed), "y": clusters.halfAngle})
    points = (points - points.mean()) / points.std()

    def inertia(labels: np.ndarray) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert inertia(clusters.family.to_numpy()) <= 0.8 * inertia(
        np.arange(len(clusters)) * 4 // len(clusters)
    )


def test_all_four_clusters_are_used_despite_extreme_outliers(spark, tmp_path):
    rng = random.Random(0)
    inliers = [(rng.uniform(600, 601), rng.uniform(40, 40.01)) for _ in range(400)]
    points = [*inliers, (1e38, 90.0), (1e-38, 1e-6)]
    analyses = [
        rows.make_analysis(n, speed=s, halfAngle=h) for n, (s, h) in enumerate(points)
    ]
    data_dir = rows.write_tables(tmp_path, ejection_analyses=analyses)
    clusters = queries.ejection_clusters(spark, data_dir)
    labels = [label for _, label in rows.values(clusters, "analysis_id", "family")]
    assert set(labels[:400]) == {2, 3} and labels[400:] == [4, 1]


def test_identical_points_form_single_cluster(spark, tmp_path):
    data_dir = rows.write_tables(
        tmp_path, ejection_analyses=[rows.make_analysis(1), rows.make_analysis(2)]
    )
    assert rows.values(queries.ejection_clusters(spark, data_dir), "family") == [1, 1]


def test_forecast_beats_expanding_mean_baseline(spark, sample_dir):
    pdf = archive(sample_dir)
    with_cme_id = pdf[pdf.associatedCMEID.fillna("") != ""]
    first_seen = with_cme_id.groupby("associatedCMEID").event_time.min().dropna()
    mondays = pd.date_range(queries.SERIES_START, queries.LAST_FORECAST, freq="7D")
    weeks = first_seen.dt.to_period("W").dt.start_time
    weekly_counts = weeks.value_counts().reindex(mondays, fill_value=0)
    forecasts = (
        queries.weekly_count_forecast(spark, sample_dir)
        .toPandas()
        .sort_values("week_start")
    )
    assert list(forecasts.actual) == list(weekly_counts[-52:])
    assert list(forecasts.baseline) == pytest.approx(
        list(weekly_counts.expanding().mean().shift()[-52:])
    )
    mae = (forecasts.forecast - forecasts.actual).abs().mean()
    assert mae <= 0.75 * (forecasts.baseline - forecasts.actual).abs().mean()


def test_weekly_count_affects_only_later_forecasts(spark):
    def run_forecast(counts: list[int]) -> list[float]:
        weeks = [
            {"week_start": str(date(2024, 1, 1) + timedelta(weeks=n)), "actual": c}
            for n, c in enumerate(counts)
        ]
        series = rows.make_df(
            spark, {"week_start": "string", "actual": "bigint"}, weeks
        )
        return [
            value
            for _, value in rows.values(
                forecast.forecast_weeks(series), "week_start", "forecast"
            )
        ]

    counts = random.Random(1).choices(range(50), k=30)
    before = run_forecast(counts)
    after = run_forecast([*counts[:20], 900, *counts[21:]])
    assert before[:21] == after[:21] and before[21] != after[21] and min(before) >= 0


def test_injected_anomalies_rank_near_top_with_expected_cause(spark, sample_dir):
    injected = {
        "latitude": rows.make_analysis(-1, latitude=-999.0, halfAngle=35.0),
        "width_for_speed": rows.make_analysis(
            -2, speed=1400.0, type="O", halfAngle=2.0
        ),
        "class_for_speed": rows.make_analysis(
            -3, speed=300.0, type="ER", halfAngle=20.0
        ),
    }
    analyses = tables.analyses(spark, sample_dir).union(
        rows.analyses(spark, *injected.values())
    )
    ranked = anomalies.rank_anomalies(analyses, RULES).toPandas()
    ranked = ranked.sort_values("place").set_index("analysis_id")
    assert list(ranked.place) == list(range(1, len(ranked) + 1))
    assert ranked.score.is_monotonic_decreasing
    assert ranked.speed.max() <= 1500 and ranked.halfAngle.max() <= 50
    for cause, analysis in injected.items():
        row = ranked.loc[analysis["analysis_id"]]
        assert row.oddest == cause and row.place <= 0.03 * len(ranked)
