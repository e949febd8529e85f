"""Member scoring: scale, assign the nearest centroid, predict, clip and round.

The model is a plain parameter object, so scoring is a single projection over
the member table: no shuffle, no Python worker, whole-stage codegen. Scaled
values feed only the clustering; the predictor sees the raw features plus the
cluster number as a sixth input.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Feature columns of a member profile, in model order.
FEATURES = (
    "niveau_experience",
    "disponibilite_hebdo",
    "cout_horaire",
    "charge_affectee",
    "competence_moyenne",
)


@dataclass(frozen=True)
class ScoreModel:
    """Affine scaler, k centroids in scaled space and a linear predictor."""

    centers: tuple[float, ...]
    scales: tuple[float, ...]
    centroids: tuple[tuple[float, ...], ...]
    weights: tuple[float, ...]
    intercept: float
    cluster_weight: float
    features: tuple[str, ...] = field(default=FEATURES)


# Stand-in parameters, used until a fitted model is supplied (see
# ``fit_score_model``). All values are exact in binary, so results do not
# depend on evaluation order.
STANDIN_MODEL = ScoreModel(
    centers=(10.0, 32.0, 52.0, 50.0, 48.0),
    scales=(8.0, 8.0, 32.0, 32.0, 32.0),
    centroids=((-1.0, 0.0, -1.0, 0.0, -1.0), (0.0, 0.0, 0.0, 0.0, 0.0), (1.0, 0.0, 1.0, 0.0, 1.0)),
    weights=(2.0, 0.5, -0.25, -0.25, 0.75),
    intercept=8.0,
    cluster_weight=4.0,
)


def _raw(f: str | Column) -> Column:
    return F.col(f) if isinstance(f, str) else f


def _x(f: str | Column) -> Column:
    return _raw(f).cast("double")


def scaled_columns(model: ScoreModel) -> list[Column]:
    """z_i = (x_i - c_i) / s_i; a null feature gives null, NaN stays NaN."""
    return [
        (_x(f) - F.lit(c)) / F.lit(s)
        for f, c, s in zip(model.features, model.centers, model.scales)
    ]


def features_valid(model: ScoreModel) -> Column:
    cond = F.lit(True)
    for f in model.features:
        cond = cond & _raw(f).isNotNull() & ~F.isnan(_x(f))
    return cond


def cluster_column(model: ScoreModel) -> Column:
    """Index of the nearest centroid by squared distance; lowest index wins ties."""
    z = scaled_columns(model)
    candidates = []
    for k, centroid in enumerate(model.centroids):
        dist = None
        for zi, ci in zip(z, centroid):
            term = (zi - F.lit(ci)) * (zi - F.lit(ci))
            dist = term if dist is None else dist + term
        candidates.append(F.struct(dist.alias("d"), F.lit(k).cast("bigint").alias("k")))
    nearest = F.array_min(F.array(*candidates)).getField("k")
    return F.when(features_valid(model), nearest)


def prediction_column(model: ScoreModel, cluster: Column) -> Column:
    """intercept + sum(w_i * x_i) + w_c * cluster on raw features."""
    pred = F.lit(model.intercept)
    for f, w in zip(model.features, model.weights):
        pred = pred + F.lit(w) * _x(f)
    pred = pred + F.lit(model.cluster_weight) * cluster.cast("double")
    return F.when(features_valid(model), pred)


def clip_score(prediction: Column) -> Column:
    """Clip to 0..100 and round half to even; null stays null.

    ``greatest``/``least`` skip nulls, so the null guard is explicit.
    """
    clipped = F.bround(F.least(F.greatest(prediction, F.lit(0.0)), F.lit(100.0)), 0).cast("bigint")
    return F.when(prediction.isNotNull(), clipped)


def scale_features(members: DataFrame, model: ScoreModel = STANDIN_MODEL) -> DataFrame:
    z = scaled_columns(model)
    return members.select("ressource_id", *[zi.alias(f"z{i + 1}") for i, zi in enumerate(z)])


def assign_cluster(members: DataFrame, model: ScoreModel = STANDIN_MODEL) -> DataFrame:
    return members.select("ressource_id", cluster_column(model).alias("cluster"))


def predict_score(members: DataFrame, model: ScoreModel = STANDIN_MODEL) -> DataFrame:
    with_cluster = members.withColumn("cluster", cluster_column(model))
    return with_cluster.select(
        "ressource_id", "cluster", prediction_column(model, F.col("cluster")).alias("prediction")
    )


def score_members(members: DataFrame, model: ScoreModel = STANDIN_MODEL) -> DataFrame:
    """Members plus cluster, prediction and new_score (null when a feature is null or NaN)."""
    out = members.withColumn("cluster", cluster_column(model))
    out = out.withColumn("prediction", prediction_column(model, F.col("cluster")))
    return out.withColumn("new_score", clip_score(F.col("prediction")))


def score_expression(model: ScoreModel, features: dict[str, Column]) -> Column:
    """Score of one row's features given as Columns (for request validation)."""
    renamed = ScoreModel(
        centers=model.centers, scales=model.scales, centroids=model.centroids,
        weights=model.weights, intercept=model.intercept, cluster_weight=model.cluster_weight,
        features=tuple(features[f] for f in model.features),
    )
    return clip_score(prediction_column(renamed, cluster_column(renamed)))
