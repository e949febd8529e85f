"""Splitting the stored tables by company."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from teamload.operators.tenants import rows_by_company
from teamload.sources.catalog import TableSet
from teamload.sources.schemas import SOURCE_TABLES
from teamload.sources.tables import new_folder, table_path


#: One column for each table, null in the rows of the others; ids also stand beside them.
EXPORTED = StructType(
    [StructField("id", LongType())]
    + [StructField(name, StructType([f for f in table.fields if f.name != "password"])) for name, table in SOURCE_TABLES.items()]
    + [StructField("tenant", LongType()), StructField("table", StringType())]
)


def read_tenants(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One exported table with the rows of all companies; a filter on ``tenant`` reads only its folder."""
    rows = spark.read.schema(EXPORTED).parquet(f"{out_dir}/tenants")
    return rows.filter(F.col("table") == name).select(f"{name}.*", "tenant")


def export_tenants_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every company's rows of all ten tables into a folder of its own.

    ``<out_dir>/tenants/tenant=<company>`` holds one company's rows, each in the column named after
    its table, and ``<out_dir>/unassigned/<table>.parquet`` the rows that belong to none. Rows are dealt
    by ranges of company, table and id: a small company is one file, a large one several tasks' work.
    Returns (table, id, company_id) of every row, read back.
    """
    out_dir = out_dir or new_folder(spark, "export_tenants")
    # Owners are looked up once, for the companies' rows and for those that belong to none.
    labelled, parts = new_folder(spark, "tenant_rows"), []
    for name, rows in rows_by_company(TableSet.open(spark, tables_dir).load(spark, *SOURCE_TABLES)).items():
        parts.append(rows.select("id", F.struct(*EXPORTED[name].dataType.names).alias(name), "tenant", F.lit(name).alias("table")))
    reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).write.partitionBy("table").parquet(labelled)
    rows = spark.read.schema(EXPORTED).parquet(labelled)
    owned = rows.filter("tenant is not null").repartitionByRange("tenant", "table", "id").sortWithinPartitions("tenant", "table", "id")
    owned.write.partitionBy("tenant").parquet(f"{out_dir}/tenants")
    parts = [spark.read.schema(EXPORTED).parquet(f"{out_dir}/tenants").select("table", "id", F.col("tenant").alias("company_id"))]
    for name in SOURCE_TABLES:
        rows.filter((F.col("table") == name) & F.col("tenant").isNull()).select(f"{name}.*").write.parquet(table_path(f"{out_dir}/unassigned", name))
        alone = spark.read.schema("id long").parquet(table_path(f"{out_dir}/unassigned", name))
        parts.append(alone.select(F.lit(name).alias("table"), "id", F.lit(None).cast("long").alias("company_id")))
    return reduce(DataFrame.union, parts)


EXPORT_TENANTS_SQL = """
WITH u AS (SELECT u.id, c.id AS company FROM users u LEFT JOIN companies c ON c.id = u.company_id),
p AS (SELECT p.id, c.id AS company FROM projects p LEFT JOIN companies c ON c.id = p.company_id),
t AS (SELECT t.id, p.company FROM tasks t LEFT JOIN p ON p.id = t.project_id)
SELECT 'companies' AS "table", id, id AS company_id FROM companies
UNION ALL SELECT 'users', * FROM u
UNION ALL SELECT 'projects', * FROM p
UNION ALL SELECT 'tasks', * FROM t
UNION ALL SELECT 'chef_profiles', x.id, u.company FROM chef_profiles x LEFT JOIN u ON u.id = x.chef_id
UNION ALL SELECT 'ressource_profiles', x.id, u.company FROM ressource_profiles x LEFT JOIN u ON u.id = x.ressource_id
UNION ALL SELECT 'task_comments', x.id, t.company FROM task_comments x LEFT JOIN t ON t.id = x.task_id
UNION ALL SELECT 'task_attachments', x.id, t.company FROM task_attachments x LEFT JOIN t ON t.id = x.task_id
UNION ALL SELECT 'notifications', x.id, u.company FROM notifications x LEFT JOIN u ON u.id = x.user_id
UNION ALL SELECT 'activity_log', x.id, u.company FROM activity_log x LEFT JOIN u ON u.id = x.user_id
"""
