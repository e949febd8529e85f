"""Jobs for weekly planning, cost reports and the daily messages about projects."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamload.operators import planning
from teamload.operators.ordering import with_positions
from teamload.plans.workload import advance_status_sql, duck_date
from teamload.sources.catalog import TableSet
from teamload.sources.tables import load_tables, new_folder, table_path, write_table


def weekly_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours each team must work per calendar week, against its weekly hours."""
    t = load_tables(spark, tables_dir, "users", "ressource_profiles", "projects")
    return planning.weekly_load(t["users"], t["ressource_profiles"], t["projects"])


WEEKLY_LOAD_SQL = f"""
WITH p AS (
  SELECT id, chef_id, estimated_hours AS h, {duck_date('start_date')} AS s, {duck_date('end_date')} AS e
  FROM projects WHERE status IN ('planned', 'active')),
d AS (
  SELECT id, chef_id, h / ((e - s) + 1) AS per_day, unnest(generate_series(s, e, INTERVAL 1 DAY))::DATE AS day
  FROM p WHERE e >= s),
w AS (
  SELECT chef_id, date_trunc('week', day)::DATE AS week, count(DISTINCT id) AS projects, sum(per_day) AS hours
  FROM d GROUP BY ALL),
c AS (SELECT chef_id, sum(coalesce(disponibilite_hebdo, 0))::BIGINT AS cap FROM ressource_profiles GROUP BY chef_id)
SELECT w.chef_id, w.week, u.company_id, w.projects, w.hours, coalesce(cap, 0) AS capacity,
       w.hours / nullif(coalesce(cap, 0), 0) * 100 AS load
FROM w JOIN users u ON u.id = w.chef_id AND u.role = 'CHEF' LEFT JOIN c ON c.chef_id = w.chef_id
"""


def labour_costs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cost of finished tasks per company."""
    t = load_tables(spark, tables_dir, "tasks", "projects", "ressource_profiles")
    return planning.labour_costs(t["tasks"], t["projects"], t["ressource_profiles"])


LABOUR_COSTS_SQL = """
WITH price AS (SELECT ressource_id, arg_min(cout_horaire, id) AS price FROM ressource_profiles GROUP BY ressource_id),
t AS (
  SELECT p.company_id, date_trunc('month', left(completed_at, 10)::DATE)::DATE AS month,
         coalesce(t.actual_hours, 0) AS hours, price.price, price.ressource_id AS member
  FROM tasks t JOIN projects p ON p.id = t.project_id LEFT JOIN price ON price.ressource_id = t.ressource_id
  WHERE completed_at IS NOT NULL)
SELECT company_id, month, count(*) AS tasks, sum(hours) AS hours, coalesce(sum(hours * price), 0) AS cost,
       coalesce(sum(hours) FILTER (WHERE member IS NULL), 0) AS unpriced_hours
FROM t GROUP BY company_id, month
"""

TITLES = {"status_change": "Project status changed", "deadline_near": "Project ends soon"}


def notify_users_job(
    spark: SparkSession, tables_dir: str, as_of: date | str, days: int = 7, out_dir: str | None = None
) -> DataFrame:
    """Add the day's messages about projects to the notifications, and return them.

    Writes the new notifications as a layer over the stored ones, which stay as they are,
    and a manifest of the table set. New ids follow the largest stored one.
    """
    current = TableSet.open(spark, tables_dir)
    t = current.load(spark, "projects", "tasks", "users", "notifications")
    out_dir = out_dir or new_folder(spark, "notify_users")
    write_table(planning.due_messages(t["projects"], t["tasks"], t["users"], as_of, days), out_dir, "_messages")
    messages = spark.read.parquet(table_path(out_dir, "_messages"))
    last_id = t["notifications"].agg(F.max("id")).head()[0] or 0
    numbered = with_positions(messages, [], [F.col("type"), F.col("project_id"), F.col("user_id")])
    title = F.create_map(*[F.lit(x) for pair in TITLES.items() for x in pair])[F.col("type")]
    text = F.format_string("Project %d is %s, %d days remaining.", "project_id", "status", "days_remaining")
    new = numbered.select(
        (F.col("position") + last_id).alias("id"), "user_id", title.alias("title"), text.alias("message"), "type",
        F.lit(False).alias("is_read"), F.lit(str(as_of)).cast(t["notifications"].schema["created_at"].dataType).alias("created_at"))
    current.with_layer(spark, out_dir, "notifications", new, new).save(spark, out_dir)
    return messages


def notify_users_sql(as_of: str, days: int = 7) -> str:
    """Reference SQL of the messages of one day."""
    return f"""
WITH adv AS ({advance_status_sql(as_of)}),
p AS (
  SELECT p.id, p.chef_id, p.status AS stored, adv.status, adv.days_remaining FROM projects p JOIN adv USING (id)
  WHERE {duck_date('p.start_date')} IS NOT NULL AND {duck_date('p.end_date')} IS NOT NULL),
ev AS (
  SELECT 'status_change' AS type, * FROM p WHERE status IS DISTINCT FROM stored
  UNION ALL SELECT 'deadline_near', * FROM p WHERE status = 'active' AND days_remaining <= {days}),
who AS (
  SELECT id AS project_id, chef_id AS user_id FROM projects
  UNION SELECT project_id, ressource_id FROM tasks WHERE status IS DISTINCT FROM 'done')
SELECT ev.type, ev.id AS project_id, who.user_id, ev.status, ev.days_remaining
FROM ev JOIN who ON who.project_id = ev.id WHERE who.user_id IN (SELECT id FROM users)
"""
