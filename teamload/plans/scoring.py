"""Member scoring jobs: apply a given model, or learn one from assessed ratings."""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamload.operators import scoring as sc
from teamload.sources.catalog import TableSet
from teamload.sources.tables import load_tables, new_folder, scan_table, write_table


def scale_features_job(spark: SparkSession, tables_dir: str, model: sc.ScoreModel = sc.STANDIN_MODEL) -> DataFrame:
    """Members' five features standardised."""
    return sc.scale_features(scan_table(spark, tables_dir, "ressource_profiles"), model)


def assign_cluster_job(spark: SparkSession, tables_dir: str, model: sc.ScoreModel = sc.STANDIN_MODEL) -> DataFrame:
    """Nearest centroid in standardised space."""
    return sc.assign_cluster(scan_table(spark, tables_dir, "ressource_profiles"), model)


def predict_score_job(spark: SparkSession, tables_dir: str, model: sc.ScoreModel = sc.STANDIN_MODEL) -> DataFrame:
    """Raw linear prediction from features and cluster."""
    return sc.predict_score(scan_table(spark, tables_dir, "ressource_profiles"), model)


def score_members_job(
    spark: SparkSession, tables_dir: str, model: sc.ScoreModel = sc.STANDIN_MODEL, out_dir: str | None = None
) -> DataFrame:
    """Score every member and write ressource_profiles with the new score.

    A member whose features are incomplete keeps the stored score.
    """
    current = TableSet.open(spark, tables_dir)
    members = current.read(spark, "ressource_profiles")
    scored = sc.score_members(members, model)
    new_score = F.coalesce(F.col("new_score"), F.col("score")).alias("score")
    out_dir = out_dir or new_folder(spark, "score_members")
    write_table(scored.select(*[new_score if c == "score" else F.col(c) for c in members.columns]),
                out_dir, "ressource_profiles")
    current.updated(out_dir, ["ressource_profiles"]).save(spark, out_dir)
    return scored.select("ressource_id", "cluster", "prediction", F.col("new_score").alias("score"))


def _sql_model(model: sc.ScoreModel) -> str:
    """DuckDB expressions of scaled values, cluster and prediction for a model."""
    z = [f"(({f})::DOUBLE - {c}) / {s}" for f, c, s in zip(model.features, model.centers, model.scales)]
    dists = []
    for centroid in model.centroids:
        dists.append(" + ".join(f"(({zi}) - {ci}) * (({zi}) - {ci})" for zi, ci in zip(z, centroid)))
    valid = " AND ".join(f"{f} IS NOT NULL AND NOT isnan({f}::DOUBLE)" for f in model.features)
    cluster = (
        f"CASE WHEN {valid} THEN CASE WHEN ({dists[0]}) <= ({dists[1]}) AND ({dists[0]}) <= ({dists[2]}) THEN 0 "
        f"WHEN ({dists[1]}) <= ({dists[2]}) THEN 1 ELSE 2 END END"
    )
    pred = f"{model.intercept} + " + " + ".join(f"({w}) * ({f})::DOUBLE" for f, w in zip(model.features, model.weights))
    return z, cluster, pred, valid


def scoring_sql(model: sc.ScoreModel, output: str) -> str:
    """Reference SQL of scale_features / assign_cluster / predict_score / score_members."""
    z, cluster, pred, valid = _sql_model(model)
    base = f"SELECT ressource_id, {', '.join(f'{zi} AS z{i + 1}' for i, zi in enumerate(z))}, ({cluster})::BIGINT AS cluster, " \
           f"* FROM ressource_profiles"
    if output == "scale":
        return f"SELECT ressource_id, {', '.join(f'{zi} AS z{i + 1}' for i, zi in enumerate(z))} FROM ressource_profiles"
    if output == "cluster":
        return f"SELECT ressource_id, ({cluster})::BIGINT AS cluster FROM ressource_profiles"
    full = f"SELECT ressource_id, cluster, CASE WHEN {valid} THEN {pred} + {model.cluster_weight} * cluster END AS prediction " \
           f"FROM ({base}) b"
    if output == "predict":
        return full
    return f"SELECT ressource_id, cluster, prediction, CASE WHEN prediction IS NOT NULL THEN round_even(least(greatest(prediction, 0), 100), 0)::BIGINT END AS score FROM ({full}) f"


def fit_score_model(
    labels: DataFrame, members: DataFrame, k: int = 3, seed: int = 42
) -> sc.ScoreModel:
    """Learn scaler, k centroids and a linear predictor from rated members.

    Training rows are every non-null rating joined to a member whose five
    features are present. The scaler centres and divides by the sample
    standard deviation; k-means runs on the scaled features; the regression
    sees the raw features plus the cluster number, as scoring does. All three
    fits are distributed MLlib estimators; only the fitted parameters (a few
    dozen numbers) come back to the driver.
    """
    valid = sc.features_valid(sc.STANDIN_MODEL)
    feats = members.filter(valid).select("ressource_id", *[F.col(f).cast("double").alias(f) for f in sc.FEATURES])
    train = labels.filter(F.col("rating").isNotNull()).select("ressource_id", "rating").join(feats, "ressource_id")
    prep = Pipeline(stages=[
        VectorAssembler(inputCols=list(sc.FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True),
        KMeans(featuresCol="scaled", predictionCol="cluster", k=k, seed=seed),
    ]).fit(train)
    scaler_model, kmeans_model = prep.stages[1], prep.stages[2]
    clustered = prep.transform(train).withColumn("cluster_f", F.col("cluster").cast("double"))
    reg_in = VectorAssembler(inputCols=[*sc.FEATURES, "cluster_f"], outputCol="reg").transform(clustered)
    # Every rating counts; Huber loss keeps a few wild ones from pulling the line.
    lr = LinearRegression(
        featuresCol="reg", labelCol="rating", loss="huber", solver="l-bfgs", regParam=0.0
    ).fit(reg_in)
    coef = [float(c) for c in lr.coefficients]
    stds = [float(s) if float(s) > 0 else 1.0 for s in scaler_model.std]
    return sc.ScoreModel(
        centers=tuple(float(m) for m in scaler_model.mean),
        scales=tuple(stds),
        centroids=tuple(tuple(float(v) for v in c) for c in kmeans_model.clusterCenters()),
        weights=tuple(coef[:5]),
        intercept=float(lr.intercept),
        cluster_weight=coef[5],
    )


def model_to_json(model: sc.ScoreModel) -> str:
    """Model parameters as JSON text."""
    return json.dumps({
        "features": list(model.features), "centers": list(model.centers), "scales": list(model.scales),
        "centroids": [list(c) for c in model.centroids], "weights": list(model.weights),
        "intercept": model.intercept, "cluster_weight": model.cluster_weight,
    })


def model_from_json(text: str) -> sc.ScoreModel:
    """Model parameters from JSON text."""
    d = json.loads(text)
    return sc.ScoreModel(
        centers=tuple(d["centers"]), scales=tuple(d["scales"]),
        centroids=tuple(tuple(c) for c in d["centroids"]), weights=tuple(d["weights"]),
        intercept=d["intercept"], cluster_weight=d["cluster_weight"], features=tuple(d["features"]),
    )


def fit_score_model_job(
    spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """Fit the scoring model, write its parameters, and score every member with it."""
    t = load_tables(spark, tables_dir, "score_labels", "ressource_profiles")
    model = fit_score_model(t["score_labels"], t["ressource_profiles"], k, seed)
    out_dir = out_dir or new_folder(spark, "fit_score_model")
    params = spark.createDataFrame([(model_to_json(model),)], "model string")
    params.coalesce(1).write.mode("errorifexists").json(f"{out_dir}/score_model")
    scored = sc.score_members(t["ressource_profiles"], model).filter(F.col("new_score").isNotNull())
    return scored.select("ressource_id", "cluster", F.col("new_score").alias("score"))
