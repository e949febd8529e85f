"""Integrity jobs: typed ingest with quarantine, orphan listing, audits, cascades."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamload.functions.parsing import parse_date
from teamload.operators import integrity as ig
from teamload.operators.validation import DATE_COLUMNS, violations
from teamload.sources.catalog import COUNTERS, TableSet, write_counters
from teamload.sources.schemas import SOURCE_TABLES
from teamload.sources.tables import load_tables, new_folder, table_path, write_table


def source_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The ten source tables of a tables folder, under their fixed schemas."""
    return load_tables(spark, tables_dir, *SOURCE_TABLES)


def typed_table(name: str, df: DataFrame) -> DataFrame:
    """Date text parsed into DateType (null when unparseable), password dropped."""
    for col, _ in DATE_COLUMNS.get(name, ()):
        df = df.withColumn(col, parse_date(col))
    return df.drop("password") if name == "users" else df


def ingest_source_tables(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the ten source tables under fixed schemas, check every rule, split and write.

    Each table is checked in one pass: rows breaking nothing go to the typed
    table, rows breaking at least one rule go to ``<table>_quarantine`` only,
    with their text as stored and their sorted violations. The source is scanned twice rather than staged,
    since a projection is cheaper than writing a copy. Returns every quarantined row as (table, id,
    violations), read back from what was written.
    """
    out_dir = out_dir or new_folder(spark, "ingest")

    def ingest_one(item: tuple[str, DataFrame]) -> None:
        name, df = item
        checked = df.withColumn("violations", violations(name))
        clean = checked.filter(F.size("violations") == 0).drop("violations")
        write_table(typed_table(name, clean), out_dir, name)
        # quarantined rows keep their text as sent, or the value that broke a rule would be lost
        write_table(checked.filter(F.size("violations") > 0).drop("password"), out_dir, f"{name}_quarantine")

    # the ten tables are independent jobs, submitted side by side
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(ingest_one, source_tables(spark, tables_dir).items()))
    parts = [
        spark.read.parquet(table_path(out_dir, f"{name}_quarantine")).select(
            F.lit(name).alias("table"), "id", "violations"
        )
        for name in SOURCE_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def _duck_rule_list(table: str) -> str:
    from teamload.operators.validation import ENUMS, NOT_NULL, RANGES
    from teamload.plans.workload import duck_date

    items = [f"CASE WHEN {c} IS NULL THEN '{c}:null' END" for c in NOT_NULL.get(table, ())]
    for c, values in ENUMS.get(table, {}).items():
        vals = ", ".join(f"'{v}'" for v in values)
        items.append(f"CASE WHEN {c} IS NOT NULL AND {c} NOT IN ({vals}) THEN '{c}:enum' END")
    for c, (low, high) in RANGES.get(table, {}).items():
        conds = [f"isnan({c}::DOUBLE)"]
        if low is not None:
            conds.append(f"{c} < {low}")
        if high is not None:
            conds.append(f"{c} > {high}")
        items.append(f"CASE WHEN {c} IS NOT NULL AND ({' OR '.join(conds)}) THEN '{c}:range' END")
    for c, required in DATE_COLUMNS.get(table, ()):
        cond = f"{duck_date(c)} IS NULL" if required else f"{c} IS NOT NULL AND {duck_date(c)} IS NULL"
        items.append(f"CASE WHEN {cond} THEN '{c}:date' END")
    if not items:
        return "[]::VARCHAR[]"
    return f"list_sort(list_filter([{', '.join(items)}], lambda x: x IS NOT NULL))"


def _duck_violations() -> str:
    parts = [
        f"SELECT '{name}' AS \"table\", id, {_duck_rule_list(name)} AS violations FROM {name}"
        for name in SOURCE_TABLES
    ]
    return " UNION ALL ".join(parts)


INGEST_SOURCE_TABLES_SQL = f"SELECT * FROM ({_duck_violations()}) v WHERE len(violations) > 0"


def find_orphans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose foreign key points at no parent."""
    return ig.find_orphans(source_tables(spark, tables_dir))


def _duck_orphans() -> str:
    parts = [
        f"SELECT '{child}' AS \"table\", '{col}' AS \"column\", id, {col} AS missing_id FROM {child} c "
        f"WHERE {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{col})"
        for child, col, parent in ig.FOREIGN_KEYS
    ]
    return " UNION ALL ".join(parts)


FIND_ORPHANS_SQL = _duck_orphans()


def audit_integrity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breaking rows per table and rule, dangling keys included."""
    return ig.audit_integrity(source_tables(spark, tables_dir))


AUDIT_INTEGRITY_SQL = f"""
WITH b AS (
  SELECT "table", id, unnest(violations) AS rule FROM ({_duck_violations()}) v
  UNION ALL
  SELECT "table", id, "column" || ':orphan' FROM ({_duck_orphans()}) o),
c AS (SELECT "table", rule, count(DISTINCT id)::BIGINT AS rows FROM b GROUP BY ALL),
t AS ({" UNION ALL ".join(f"SELECT '{n}' AS \"table\", count(*)::BIGINT AS total_rows FROM {n}" for n in SOURCE_TABLES)})
SELECT c."table", c.rule, c.rows, t.total_rows FROM c JOIN t ON t."table" = c."table"
"""


def cascade_delete_job(
    spark: SparkSession, tables_dir: str, company_ids: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Delete the given companies and everything hanging off them; write every table.

    ``company_ids`` holds an ``id`` column. Each level's removed ids are
    written and read back before the next level joins them, so no stage
    re-derives the levels above it. Returns (table, id) of every removed row.
    """
    out_dir = out_dir or new_folder(spark, "cascade_delete")
    current = TableSet.open(spark, tables_dir)
    tables = current.load(spark, *SOURCE_TABLES)
    # ids of removed rows must stay used: keep the counters as they stood before
    last_ids = current.last_ids(spark)

    def materialize(name: str, ids: DataFrame) -> DataFrame:
        write_table(ids, out_dir, f"_removed_{name}")
        return spark.read.parquet(table_path(out_dir, f"_removed_{name}"))

    flagged = ig.cascade_flags(tables, company_ids, materialize)
    removed_users = spark.read.parquet(table_path(out_dir, "_removed_users"))
    def write_kept(item: tuple[str, DataFrame]) -> None:
        name, df = item
        kept = df.filter(~F.col("_removed")).drop("_removed")
        if name == "tasks":
            kept = ig.null_removed_assignees(kept, removed_users)
        write_table(kept, out_dir, name)

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write_kept, flagged.items()))
    write_counters(spark, out_dir, last_ids)
    current.updated(out_dir, [*SOURCE_TABLES, COUNTERS]).save(spark, out_dir)
    parts = [
        spark.read.parquet(table_path(out_dir, f"_removed_{name}")).select(F.lit(name).alias("table"), "id")
        for name in ig.CASCADE_ORDER
    ]
    return reduce(DataFrame.unionByName, parts)


def cascade_delete_sql(company_filter: str) -> str:
    """Reference SQL of the removed rows for companies matching ``company_filter`` (on c.id)."""
    return f"""
WITH rc AS (SELECT id FROM companies c WHERE {company_filter}),
ru AS (SELECT id FROM users WHERE company_id IN (SELECT id FROM rc)),
rp AS (SELECT id FROM projects WHERE company_id IN (SELECT id FROM rc) OR chef_id IN (SELECT id FROM ru)),
rt AS (SELECT id FROM tasks WHERE project_id IN (SELECT id FROM rp))
SELECT 'companies' AS "table", id FROM rc
UNION ALL SELECT 'users', id FROM ru
UNION ALL SELECT 'chef_profiles', id FROM chef_profiles WHERE chef_id IN (SELECT id FROM ru)
UNION ALL SELECT 'ressource_profiles', id FROM ressource_profiles
  WHERE ressource_id IN (SELECT id FROM ru) OR chef_id IN (SELECT id FROM ru)
UNION ALL SELECT 'projects', id FROM rp
UNION ALL SELECT 'tasks', id FROM rt
UNION ALL SELECT 'task_comments', id FROM task_comments
  WHERE task_id IN (SELECT id FROM rt) OR user_id IN (SELECT id FROM ru)
UNION ALL SELECT 'task_attachments', id FROM task_attachments
  WHERE task_id IN (SELECT id FROM rt) OR uploaded_by IN (SELECT id FROM ru)
UNION ALL SELECT 'notifications', id FROM notifications WHERE user_id IN (SELECT id FROM ru)
UNION ALL SELECT 'activity_log', id FROM activity_log WHERE user_id IN (SELECT id FROM ru)
"""
