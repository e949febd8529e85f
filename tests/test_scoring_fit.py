"""The learned scoring model: held-in accuracy, cluster range and determinism."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from teamload.plans.scoring import fit_score_model_job, model_from_json
from teamload.sources.tables import scan_table


def test_fit_quality_and_determinism(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    out_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/fit"
    scored = fit_score_model_job(spark, d, out_dir=out_dir)
    rows = sorted(scored.collect())
    assert {r.cluster for r in rows} <= {0, 1, 2}
    assert all(0 <= r.score <= 100 for r in rows)

    labels = scan_table(spark, d, "score_labels").filter(F.col("rating").isNotNull())
    joined = labels.join(scored, "ressource_id")
    mean = labels.agg(F.avg("rating")).first()[0]
    mae, baseline = joined.agg(
        F.avg(F.abs(F.col("score") - F.col("rating"))), F.avg(F.abs(F.lit(mean) - F.col("rating")))
    ).first()
    assert mae <= 6 and mae < baseline

    again = sorted(fit_score_model_job(spark, d, out_dir=out_dir + "-again").collect())
    assert again == rows

    part = next(f for f in os.listdir(f"{out_dir}/score_model") if f.endswith(".json"))
    with open(f"{out_dir}/score_model/{part}") as fh:
        model = model_from_json(json.loads(fh.readline())["model"])
    assert len(model.centroids) == 3 and len(model.weights) == 5


def test_held_out_accuracy(spark, data_dir):
    from teamload.operators.scoring import score_members
    from teamload.plans.scoring import fit_score_model

    d = f"{data_dir}/sf0.1"
    labels = scan_table(spark, d, "score_labels").filter(F.col("rating").isNotNull())
    members = scan_table(spark, d, "ressource_profiles")
    train, held_out = labels.randomSplit([0.7, 0.3], seed=11)
    model = fit_score_model(train, members)
    scored = score_members(members, model).filter(F.col("new_score").isNotNull())
    joined = held_out.join(scored.select("ressource_id", "new_score"), "ressource_id")
    mean = train.agg(F.avg("rating")).first()[0]
    mae, baseline = joined.agg(
        F.avg(F.abs(F.col("new_score") - F.col("rating"))), F.avg(F.abs(F.lit(mean) - F.col("rating")))
    ).first()
    assert mae <= 6 and mae < baseline
