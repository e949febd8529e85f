"""Tables split by company, and put together again."""

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same, duck
from teamload.plans.tenants import EXPORT_TENANTS_SQL, export_tenants_job, read_tenants
from teamload.sources.schemas import SOURCE_TABLES
from teamload.sources.tables import new_folder, scan_table, table_path


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_row_is_exported_once(spark, data_dir, scale):
    folder, out = f"{data_dir}/{scale}", new_folder(spark, "tenants_test")
    assert_same(export_tenants_job(spark, folder, out), duck(folder), EXPORT_TENANTS_SQL)
    for name in SOURCE_TABLES:
        stored = scan_table(spark, folder, name).drop("password")
        alone = spark.read.schema(stored.schema).parquet(table_path(f"{out}/unassigned", name))
        both = read_tenants(spark, out, name).select(*stored.columns).union(alone)
        assert both.exceptAll(stored).isEmpty() and stored.exceptAll(both).isEmpty()


def test_a_company_has_one_folder_for_all_tables(spark, data_dir):
    folder, out = f"{data_dir}/sf0.001", new_folder(spark, "tenants_test")
    export_tenants_job(spark, folder, out)
    stored = spark.read.parquet(f"{out}/tenants")
    assert {r.table for r in stored.select("table").distinct().collect()} == set(SOURCE_TABLES)
    # A company's range may end in the next task's.
    files = stored.select(F.input_file_name()).distinct().count()
    assert files < stored.select("tenant").distinct().count() + int(spark.conf.get("spark.sql.shuffle.partitions"))
