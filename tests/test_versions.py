"""Chained batches over table versions: ids are never reused, sources stay untouched."""

import tempfile

from pyspark.sql import functions as F
from teamload.sources.catalog import TableSet
from teamload.sources.tables import scan_table


def test_refresh_portfolio_is_idempotent(spark, data_dir):
    from teamload.plans.workload import refresh_portfolio_job

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = sorted(refresh_portfolio_job(spark, f"{data_dir}/sf0.01", "2025-07-01", f"{root}/a").collect())
    second = sorted(refresh_portfolio_job(spark, f"{root}/a", "2025-07-01", f"{root}/b").collect())
    assert first == second
    leads_a = sorted(TableSet.open(spark, f"{root}/a").read(spark, "chef_profiles").collect())
    leads_b = sorted(TableSet.open(spark, f"{root}/b").read(spark, "chef_profiles").collect())
    assert leads_a == leads_b


def test_cascade_keeps_id_counters(spark, data_dir):
    from teamload.plans.integrity import cascade_delete_job

    source = f"{data_dir}/sf0.001"
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    users = scan_table(spark, source, "users")
    top_user = users.orderBy(F.col("id").desc()).first()
    company = spark.createDataFrame([(top_user.company_id,)], "id long")
    cascade_delete_job(spark, source, company, f"{root}/after")
    after = TableSet.open(spark, f"{root}/after")
    assert after.read(spark, "users").filter(F.col("id") == top_user.id).count() == 0
    assert after.last_ids(spark)["users"] == top_user.id
