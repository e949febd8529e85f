"""Workload jobs over a tables folder: capacity, demand, workload, refreshes.

Each job takes a SparkSession and the folder holding the stored tables and
returns a DataFrame; jobs that persist tables write new versions next to a
run folder and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamload.functions.numeric import advance_status
from teamload.functions.parsing import parse_date
from teamload.operators import workload as wl
from teamload.operators.scoring import STANDIN_MODEL, score_members
from teamload.sources.catalog import TableSet
from teamload.sources.tables import load_tables, new_folder, scan_table, write_table

# Strict date parse in DuckDB, used by the SQL that states each job's result.
# Written out per column because a single SELECT must stay self-contained.
_DUCK_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE END"


def duck_date(column: str) -> str:
    """DuckDB expression parsing a date column as strictly as parse_date."""
    return _DUCK_DATE.format(c=column)


def open_projects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects whose stored status is planned or active."""
    projects = scan_table(spark, tables_dir, "projects")
    return wl.open_projects(projects).select("id", "chef_id", "company_id", "status", "estimated_hours")


OPEN_PROJECTS_SQL = """
SELECT id, chef_id, company_id, status, estimated_hours FROM projects
WHERE status IN ('planned', 'active')
"""


def team_capacity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team size and summed weekly hours per lead with members."""
    return wl.team_capacity(scan_table(spark, tables_dir, "ressource_profiles"))


TEAM_CAPACITY_SQL = """
SELECT chef_id, count(*)::BIGINT AS team_size,
       coalesce(sum(coalesce(disponibilite_hebdo, 0)), 0)::BIGINT AS weekly_capacity
FROM ressource_profiles GROUP BY chef_id
"""


def open_demand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours, date envelope and unparseable-date flag of each lead's planned and active projects."""
    return wl.open_demand(scan_table(spark, tables_dir, "projects"))


OPEN_DEMAND_SQL = f"""
WITH p AS (
  SELECT chef_id, estimated_hours, {duck_date('start_date')} AS s, {duck_date('end_date')} AS e
  FROM projects WHERE status IN ('planned', 'active'))
SELECT chef_id, count(*)::BIGINT AS projects, sum(estimated_hours)::BIGINT AS hours,
       min(s) AS first_start, max(e) AS last_end, bool_or(s IS NULL OR e IS NULL) AS bad_dates
FROM p GROUP BY chef_id
"""


def lead_workload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workload percentage of every team lead (the flagship report)."""
    t = load_tables(spark, tables_dir, "users", "ressource_profiles", "projects")
    return wl.lead_workload(t["users"], t["ressource_profiles"], t["projects"])


# Lead figures in DuckDB: capacity and demand per lead, then the ratio.
_DUCK_LEAD_FIGURES = f"""
cap AS (SELECT chef_id, count(*) AS team_size, sum(coalesce(disponibilite_hebdo, 0))::BIGINT AS w
        FROM ressource_profiles GROUP BY chef_id),
op AS (SELECT chef_id, estimated_hours, {duck_date('start_date')} AS s, {duck_date('end_date')} AS e
       FROM projects WHERE status IN ('planned', 'active')),
dem AS (SELECT chef_id, sum(estimated_hours)::BIGINT AS h, min(s) AS fs, max(e) AS le,
               bool_or(s IS NULL OR e IS NULL) AS bad FROM op GROUP BY chef_id),
fig AS (
  SELECT u.id AS chef_id, u.company_id, cap.team_size, cap.w, dem.h, dem.bad,
         (dem.le - dem.fs) + 1 AS days,
         (cap.team_size IS NOT NULL AND cap.w <> 0 AND dem.h IS NOT NULL AND NOT dem.bad
          AND (dem.le - dem.fs) + 1 > 0) AS loaded
  FROM users u LEFT JOIN cap ON cap.chef_id = u.id LEFT JOIN dem ON dem.chef_id = u.id
  WHERE u.role = 'CHEF'),
ratio AS (
  SELECT *, CASE WHEN loaded THEN h::DOUBLE / (w::DOUBLE * (days::DOUBLE / 7.0)) * 100.0 END AS ratio
  FROM fig)
"""

LEAD_WORKLOAD_SQL = f"""
WITH {_DUCK_LEAD_FIGURES}
SELECT chef_id, company_id,
       CASE WHEN loaded THEN printf('%.2f', least(ratio, 100.0))::DOUBLE ELSE 0.0 END AS charge
FROM ratio
"""


def overload_watchlist_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads whose open projects exceed capacity before the cap, with ratio and excess hours."""
    t = load_tables(spark, tables_dir, "users", "ressource_profiles", "projects")
    return wl.overload_watchlist(t["users"], t["ressource_profiles"], t["projects"])


OVERLOAD_WATCHLIST_SQL = f"""
WITH {_DUCK_LEAD_FIGURES}
SELECT chef_id, company_id, printf('%.2f', ratio)::DOUBLE AS ratio,
       printf('%.2f', h::DOUBLE - w::DOUBLE * (days::DOUBLE / 7.0))::DOUBLE AS excess_hours
FROM ratio WHERE loaded AND ratio > 100
"""


def workload_outlook_job(spark: SparkSession, tables_dir: str, dates: list[str]) -> DataFrame:
    """Workload of every lead on a series of dates, to see when teams fill up or fall idle."""
    t = load_tables(spark, tables_dir, "users", "ressource_profiles", "projects")
    return wl.workload_outlook(t["users"], t["ressource_profiles"], t["projects"], dates)


def project_effort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated hours of every project beside the hours its tasks planned and took."""
    t = load_tables(spark, tables_dir, "projects", "tasks")
    return wl.project_effort(t["projects"], t["tasks"])


def workload_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of lead workload per company."""
    return wl.workload_percentiles(lead_workload_job(spark, tables_dir))


def advanced_projects(projects: DataFrame, as_of: date | str) -> DataFrame:
    """Projects with status and days_remaining moved forward to ``as_of``."""
    d = F.to_date(F.lit(str(as_of)))
    status, days = advance_status(
        F.col("status"), parse_date("start_date"), parse_date("end_date"), d, F.col("days_remaining")
    )
    return projects.withColumns({"status": status, "days_remaining": days})


def advance_status_job(spark: SparkSession, tables_dir: str, as_of: date | str) -> DataFrame:
    """Status and countdown of every project moved forward to a date, never backward."""
    return advanced_projects(scan_table(spark, tables_dir, "projects"), as_of).select(
        "id", "status", "days_remaining"
    )


def advance_status_sql(as_of: str) -> str:
    """Reference SQL of advance_status and refresh_portfolio at a given date."""
    return f"""
WITH p AS (SELECT id, status, days_remaining, {duck_date('start_date')} AS s,
                  {duck_date('end_date')} AS e, DATE '{as_of}' AS d FROM projects),
n AS (SELECT *, CASE WHEN s IS NULL OR e IS NULL THEN status
                     WHEN status = 'planned' THEN CASE WHEN d < s THEN 'planned' WHEN d <= e THEN 'active' ELSE 'finished' END
                     WHEN status = 'active' AND d > e THEN 'finished' ELSE status END AS ns FROM p)
SELECT id, ns AS status,
       CASE WHEN s IS NULL OR e IS NULL THEN days_remaining
            WHEN ns = 'planned' THEN greatest(s - d, 0)
            WHEN ns = 'active' THEN greatest(e - d, 0) ELSE 0 END::BIGINT AS days_remaining
FROM n
"""


def refreshed_lead_profiles(
    chef_profiles: DataFrame, users: DataFrame, members: DataFrame, projects: DataFrame,
    touched: DataFrame | None = None,
) -> DataFrame:
    """Lead profiles with charge_affectee recomputed for touched CHEF users.

    ``touched`` holds ``chef_id`` values; None touches every lead. Profiles of
    other leads, and of chef_ids that are not CHEF users, keep their stored
    value. The recomputation is restricted to touched leads with a semi join
    before the aggregates, so refreshing a handful of leads does not pay for
    the whole portfolio beyond one scan.
    """
    leads = wl.chef_users(users)
    if touched is not None:
        leads = leads.join(touched.select("chef_id").distinct(), "chef_id", "left_semi")
        members = members.join(touched.select("chef_id").distinct(), "chef_id", "left_semi")
        projects = projects.join(touched.select("chef_id").distinct(), "chef_id", "left_semi")
    fig = wl.lead_figures(leads, members, projects)
    fresh = fig.select("chef_id", wl.workload_charge(F.col("ratio"), F.col("loaded")).alias("fresh_charge"))
    merged = F.coalesce(F.col("fresh_charge"), F.col("charge_affectee")).alias("charge_affectee")
    return chef_profiles.join(fresh, "chef_id", "left").select(
        *[merged if c == "charge_affectee" else F.col(c) for c in chef_profiles.columns]
    )


def refresh_workload_job(
    spark: SparkSession, tables_dir: str, touched: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Recompute stored workload of the touched leads only and write chef_profiles.

    ``tables_dir`` may be a plain tables folder or a version folder; the
    output folder holds the new lead profiles and a manifest of the full set.
    """
    current = TableSet.open(spark, tables_dir)
    t = current.load(spark, "chef_profiles", "users", "ressource_profiles", "projects")
    fresh = refreshed_lead_profiles(
        t["chef_profiles"], t["users"], t["ressource_profiles"], t["projects"], touched
    )
    out_dir = out_dir or new_folder(spark, "refresh_workload")
    write_table(fresh, out_dir, "chef_profiles")
    current.updated(out_dir, ["chef_profiles"]).save(spark, out_dir)
    return scan_table(spark, out_dir, "chef_profiles").select("id", "chef_id", "charge_affectee")


def refresh_portfolio_job(
    spark: SparkSession, tables_dir: str, as_of: date | str, out_dir: str | None = None
) -> DataFrame:
    """Advance every project to ``as_of``, then recompute every lead's stored workload.

    Writes ``projects`` and ``chef_profiles`` to a new folder, with a manifest
    of the full table set, and returns the advanced projects' (id, status,
    days_remaining) read back. Idempotent for a fixed ``as_of``: refreshing
    the refreshed set changes nothing.
    """
    current = TableSet.open(spark, tables_dir)
    t = current.load(spark, "projects", "users", "ressource_profiles", "chef_profiles")
    out_dir = out_dir or new_folder(spark, "refresh_portfolio")
    write_table(advanced_projects(t["projects"], as_of), out_dir, "projects")
    advanced = scan_table(spark, out_dir, "projects")
    fresh = refreshed_lead_profiles(t["chef_profiles"], t["users"], t["ressource_profiles"], advanced)
    write_table(fresh, out_dir, "chef_profiles")
    current.updated(out_dir, ["projects", "chef_profiles"]).save(spark, out_dir)
    return advanced.select("id", "status", "days_remaining")


def stale_values_report(
    projects: DataFrame, users: DataFrame, members: DataFrame, chef_profiles: DataFrame,
    as_of: date | str, model=STANDIN_MODEL,
) -> DataFrame:
    """How many stored derived values differ from their recomputation on ``as_of``.

    (field, checked, stale) for status, days_remaining, charge_affectee and
    score; a null on exactly one side counts as different.
    """
    adv = advanced_projects(projects, as_of).select(
        "id", F.col("status").alias("new_status"), F.col("days_remaining").alias("new_days")
    )
    p = projects.select("id", "status", "days_remaining").join(adv, "id")
    proj = p.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(~F.col("status").eqNullSafe(F.col("new_status"))).alias("stale_status"),
        F.count_if(~F.col("days_remaining").eqNullSafe(F.col("new_days"))).alias("stale_days"),
    )
    fresh = wl.lead_workload(users, members, advanced_projects(projects, as_of))
    lead = chef_profiles.join(fresh, "chef_id").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(~F.col("charge_affectee").eqNullSafe(F.col("charge"))).alias("stale"),
    )
    scored = score_members(members, model).filter(F.col("new_score").isNotNull())
    mem = scored.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(~F.col("score").eqNullSafe(F.col("new_score"))).alias("stale"),
    )
    return (
        proj.select(F.lit("status").alias("field"), "checked", F.col("stale_status").alias("stale"))
        .unionByName(proj.select(F.lit("days_remaining").alias("field"), "checked", F.col("stale_days").alias("stale")))
        .unionByName(lead.select(F.lit("charge_affectee").alias("field"), "checked", "stale"))
        .unionByName(mem.select(F.lit("score").alias("field"), "checked", "stale"))
    )


def stale_values_report_job(spark: SparkSession, tables_dir: str, as_of: date | str) -> DataFrame:
    """How many stored status, countdown, workload and score values are out of date."""
    t = load_tables(spark, tables_dir, "projects", "users", "ressource_profiles", "chef_profiles")
    return stale_values_report(t["projects"], t["users"], t["ressource_profiles"], t["chef_profiles"], as_of)


def stale_values_sql(as_of: str) -> str:
    """Reference SQL of stale_values_report at ``as_of`` with the stand-in scoring model."""
    from teamload.operators.scoring import STANDIN_MODEL
    from teamload.plans.scoring import scoring_sql

    advanced = advance_status_sql(as_of)
    lead_sql = LEAD_WORKLOAD_SQL.replace("FROM projects WHERE status", "FROM adv WHERE status")
    return f"""
WITH adv0 AS ({advanced}),
adv AS (SELECT p.* REPLACE (a.status AS status, a.days_remaining AS days_remaining)
        FROM projects p JOIN adv0 a USING (id)),
lw AS ({lead_sql}),
sc AS ({scoring_sql(STANDIN_MODEL, "score")})
SELECT 'status' AS field, count(*)::BIGINT AS checked,
       count(*) FILTER (WHERE p.status IS DISTINCT FROM a.status)::BIGINT AS stale
FROM projects p JOIN adv0 a USING (id)
UNION ALL
SELECT 'days_remaining', count(*), count(*) FILTER (WHERE p.days_remaining IS DISTINCT FROM a.days_remaining)
FROM projects p JOIN adv0 a USING (id)
UNION ALL
SELECT 'charge_affectee', count(*), count(*) FILTER (WHERE cp.charge_affectee IS DISTINCT FROM lw.charge)
FROM chef_profiles cp JOIN lw ON lw.chef_id = cp.chef_id
UNION ALL
SELECT 'score', count(*), count(*) FILTER (WHERE m.score IS DISTINCT FROM sc.score)
FROM ressource_profiles m JOIN sc ON sc.ressource_id = m.ressource_id WHERE sc.score IS NOT NULL
"""
