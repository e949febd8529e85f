"""Physical plans: no cartesian or nested-loop joins, no Python outside the admission fold."""

import contextlib
import io
from collections import Counter

import pytest
from pyspark.sql import functions as F

from teamload.operators import validation
from teamload.plans import admission
from test_against_sql import CASES

FORBIDDEN_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(CASES))
def test_plan_shape(spark, data_dir, name):
    job, _ = CASES[name]
    text = plan_text(job(spark, f"{data_dir}/sf0.001"))
    assert not any(j in text for j in FORBIDDEN_JOINS), name
    assert not any(p in text for p in PYTHON_NODES), name


def test_fold_is_the_only_python(spark, data_dir):
    text = plan_text(admission.admit_in_order_job(spark, f"{data_dir}/sf0.001", "2025-07-01"))
    assert "MapInPandas" in text
    assert not any(j in text for j in FORBIDDEN_JOINS)
    assert "BatchEvalPython" not in text


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    from teamload.plans.workload import lead_workload_job

    text = plan_text(lead_workload_job(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(role), EqualTo(role,CHEF)]" in text
    assert "ReadSchema: struct<id:bigint,role:string,company_id:bigint>" in text


def test_requests_without_target_are_spread(spark):
    requests = spark.range(400).selectExpr("id AS seq", "'create_project' AS kind", "CAST(NULL AS long) AS target_id",
                                           *[f"CAST(NULL AS string) AS {f}" for f in validation.DEFAULTED_FIELDS])
    users = spark.createDataFrame([(1, "CHEF")], "id long, role string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = validation.apply_defaults(requests, users).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(rows) == 400 and {r.difficulty for r in rows} == {"medium"}
    assert max(Counter(r.task for r in rows).values()) < 200
