"""Supervised models trained on analyses uploaded before a cutoff and applied to later ones.

Features are computed per row, using feature hashing instead of fitted vocabularies. This prevents
data leakage from later analyses, and unseen catalogs or words need no special handling.
"""

from datetime import date

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliofeed.functions.records import is_finite
from heliofeed.operators.ejections import deduplicate_analyses
from heliofeed.schemas import MEASURES, SPEED_CLASSES
from heliofeed.session import pin

MAX_HALF_ANGLE = 90
SEED = 7


def classify_speed(analyses: DataFrame, cutoff: date) -> DataFrame:
    """Predict each post-cutoff analysis's speed class from its measures with a decision tree."""
    classes_sql = f"array{SPEED_CLASSES}"
    finite_df = deduplicate_analyses(
        analyses.filter(is_finite(*MEASURES)),
        _is_after_cutoff_sql(cutoff),
        "type",
        *MEASURES,
    )
    df = VectorAssembler(inputCols=list(MEASURES), outputCol="features").transform(
        pin(finite_df)
    )
    train_df = df.filter(f"NOT is_later AND type IN {SPEED_CLASSES}").withColumn(
        "label", F.expr(f"double(array_position({classes_sql}, type) - 1)")
    )
    test_df = df.filter("is_later")
    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", F.lit(0))
    else:
        tree = DecisionTreeClassifier(maxDepth=5, maxBins=256, seed=SEED)
        predictions = tree.fit(train_df).transform(test_df)
    return predictions.selectExpr(
        "analysis_id",
        "type AS given_type",
        f"{classes_sql}[int(prediction)] AS predicted_type",
    )


def impute_half_angles(analyses: DataFrame, cutoff: date) -> DataFrame:
    """Impute missing half-angles (role ``fill``), and predict them for post-cutoff analyses that
    have a plausible value (role ``check``) so that the error can be measured.

    The regression is piecewise linear in log speed. Speed is clipped so that data entry errors
    cannot produce extreme estimates.
    """
    role_sql = f"""CASE
        WHEN halfAngle IS NULL OR isnan(halfAngle) THEN 'fill'
        WHEN halfAngle > 0 AND halfAngle <= {MAX_HALF_ANGLE} THEN IF(is_later, 'check', 'train')
        END"""
    valid_df = analyses.filter(is_finite("speed")).filter("speed > 0")
    valid_df = valid_df.selectExpr("*", _is_after_cutoff_sql(cutoff))
    df = pin(
        deduplicate_analyses(
            valid_df, f"{role_sql} AS role", "type", "catalog", *MEASURES
        ).filter("role IS NOT NULL")
    )
    feature_exprs = {
        f"above_{knot}": f"greatest(ln(least(speed, 4000) / {knot}), 0D)"
        for knot in (100, 500, 1000, 2000)
    }
    feature_exprs["off_equator"] = "IF(abs(latitude) <= 90, abs(latitude) / 90, 0.2D)"
    feature_exprs["off_meridian"] = (
        "IF(abs(longitude) <= 180, abs(longitude) / 180, 0.4D)"
    )
    hasher = FeatureHasher(
        inputCols=[*feature_exprs, "type", "catalog"],
        outputCol="features",
        numFeatures=256,
    )
    df = hasher.transform(
        df.withColumns({name: F.expr(sql) for name, sql in feature_exprs.items()})
    )
    train_df = df.filter("role = 'train'").withColumn(
        "label", F.expr("double(halfAngle)")
    )
    inference_df = df.filter("role != 'train'")
    if train_df.isEmpty():
        predictions = inference_df.withColumn("prediction", F.lit(MAX_HALF_ANGLE / 2))
    else:
        predictions = (
            LinearRegression(solver="normal", regParam=0.01)
            .fit(train_df)
            .transform(inference_df)
        )
    return predictions.selectExpr(
        "analysis_id",
        "role",
        "IF(role = 'check', halfAngle, NULL) AS given_half_angle",
        f"least(greatest(prediction, 0), {MAX_HALF_ANGLE}) AS estimate",
    )


def score_accuracy_flags(analyses: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that each post-cutoff analysis is flagged most accurate, using
    logistic regression on its full note's tokens, its catalog and class, and log-binned measures.
    """
    note_tokens = r"regexp_extract_all(lower(coalesce(note, '')), r'\p{L}+', 0)"
    field_tokens = [
        f"'{name}=' || coalesce({name}, '?')" for name in ("catalog", "type")
    ]
    field_tokens += [
        f"'{name}=' || coalesce(string(floor(2 * ln(1 + abs(nanvl({name}, NULL))))), '?')"
        for name in MEASURES
    ]
    terms_df = analyses.selectExpr(
        "analysis_id",
        "isMostAccurate",
        _is_after_cutoff_sql(cutoff),
        f"concat({note_tokens}, array({', '.join(field_tokens)})) AS terms",
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=4096, binary=True
    )
    df = pin(
        hashing_tf.transform(terms_df).drop("terms").dropDuplicates(["analysis_id"])
    )
    train_df = df.filter("NOT is_later AND isMostAccurate IS NOT NULL").withColumn(
        "label", F.expr("double(isMostAccurate)")
    )
    test_df = df.filter("is_later")
    positive_rate = train_df.selectExpr("coalesce(avg(label), -1)").collect()[0][0]
    if 0 < positive_rate < 1:
        regression = LogisticRegression(
            maxIter=15, regParam=0.002, standardization=False
        )
        scored_df = test_df.withColumn(
            "score", _predict_probability(regression.fit(train_df))
        )
    else:
        scored_df = test_df.withColumn(
            "score", F.lit(positive_rate if positive_rate >= 0 else 0.5)
        )
    return scored_df.selectExpr("analysis_id", "isMostAccurate AS given_flag", "score")


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Return the positive-class probability for sparse binary ``features``.

    This avoids ``model.transform``, which sends the training summary, and with it the session, to
    the tasks. The session cannot be serialised once any of its queries has used an ``Observation``.
    """
    weights = F.lit(model.coefficients.toArray())
    active_indices = F.unwrap_udt("features")["indices"]
    logit = (
        F.aggregate(active_indices, F.lit(0.0), lambda acc, i: acc + weights[i])
        + model.intercept
    )
    return 1 / (1 + F.exp(-logit))


def _is_after_cutoff_sql(cutoff: date) -> str:
    return f"uploaded_at >= TIMESTAMP_NTZ '{cutoff}' AS is_later"
