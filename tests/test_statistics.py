"""Statistics kept from changes against a full count."""

import tempfile

import pytest
from pyspark.sql import functions as F

from sqlcheck import rows_of
from teamload.operators.reports import company_statistics
from teamload.operators.tallies import COUNTED, changed_tallies
from teamload.plans.statistics import count_companies
from teamload.sources.catalog import TableSet
from teamload.sources.tables import read_requests


def full_count(spark, folder):
    t = TableSet.open(spark, folder).load(spark, "companies", "users", "projects", "chef_profiles")
    return sorted(rows_of(company_statistics(*t.values())), key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_first_count(spark, data_dir, scale):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = f"{data_dir}/{scale}"
    assert sorted(rows_of(count_companies(spark, folder, out)), key=str) == full_count(spark, folder)


def test_a_user_who_moves_takes_their_workload_along(spark, data_dir):
    t = TableSet.open(spark, f"{data_dir}/sf0.001").load(spark, *COUNTED)
    lead = t["chef_profiles"].join(t["users"], F.col("chef_id") == t["users"].id).filter("charge_affectee > 0").select("chef_id", "company_id").first()
    moved = t["users"].withColumn("company_id", F.when(F.col("id") == lead.chef_id, -1).otherwise(F.col("company_id")))
    none = spark.createDataFrame([], "id long")
    touched = {"users": spark.createDataFrame([(lead.chef_id,)], "id long"), "projects": none, "chef_profiles": none}
    changes = changed_tallies(t, t | {"users": moved}, touched).collect()
    assert {(r.company_id, r.item, r.n) for r in changes} == {(c, i, n) for c, n in ((lead.company_id, -1), (-1, 1)) for i in ("leads", "load")}
