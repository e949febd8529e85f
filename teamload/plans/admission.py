"""Admission jobs: what-if verdicts, arrival-order verdicts and edit capacity tests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from teamload.operators import admission as ad
from teamload.operators.free_leads import free_leads
from teamload.plans.workload import duck_date
from teamload.sources.tables import load_tables, read_requests


def _proposals(spark: SparkSession, tables_dir: str, *more: str):
    t = load_tables(spark, tables_dir, "users", "ressource_profiles", "projects")
    props = ad.project_proposals(read_requests(spark, tables_dir, "create_project"), t["users"], *more)
    return props, t


def check_admission_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What-if capacity verdict of each proposed project on its own."""
    props, t = _proposals(spark, tables_dir)
    return ad.check_admission(props, t["ressource_profiles"], t["projects"])


def admit_in_order_job(spark: SparkSession, tables_dir: str, as_of: date | str) -> DataFrame:
    """Capacity verdicts in arrival order, accepted proposals counting against later ones."""
    props, t = _proposals(spark, tables_dir)
    return ad.admit_in_order(props, t["ressource_profiles"], t["projects"], as_of)


def find_free_leads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each proposed project that its lead can't take, the lead of the company with most room for it."""
    props, t = _proposals(spark, tables_dir, "actor_company_id")
    return free_leads(props, t["users"], t["ressource_profiles"], t["projects"])


def check_edit_capacity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-week capacity test of each change of a project's hours."""
    t = load_tables(spark, tables_dir, "projects", "ressource_profiles")
    return ad.check_edit_capacity(read_requests(spark, tables_dir, "update_project"), t["projects"], t["ressource_profiles"])


_DUCK_INT = "CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({c}) AS BIGINT) END"

DUCK_PROPOSALS = f"""
props AS (
  SELECT * FROM (
    SELECT DISTINCT seq, {_DUCK_INT.format(c='chef_id')} AS chef_id, {_DUCK_INT.format(c='estimated_hours')} AS hours,
           {duck_date('start_date')} AS s, {duck_date('end_date')} AS e
    FROM change_requests WHERE kind = 'create_project') r
  WHERE hours > 0 AND chef_id IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL AND e > s
    AND chef_id IN (SELECT id FROM users WHERE role = 'CHEF')),
cap AS (SELECT chef_id, count(*) AS team_size, sum(coalesce(disponibilite_hebdo, 0))::BIGINT AS w
        FROM ressource_profiles GROUP BY chef_id),
op AS (SELECT chef_id, estimated_hours, {duck_date('start_date')} AS ps, {duck_date('end_date')} AS pe
       FROM projects WHERE status IN ('planned', 'active')),
dem AS (SELECT chef_id, sum(estimated_hours)::BIGINT AS h0, min(ps) AS fs, max(pe) AS le,
               bool_or(ps IS NULL OR pe IS NULL) AS bad0 FROM op GROUP BY chef_id)
"""

CHECK_ADMISSION_SQL = f"""
WITH {DUCK_PROPOSALS},
j AS (
  SELECT p.*, cap.team_size, cap.w, coalesce(dem.h0, 0) AS h0, coalesce(dem.bad0, false) AS bad0,
         (greatest(coalesce(dem.le, p.e), p.e) - least(coalesce(dem.fs, p.s), p.s)) + 1 AS days
  FROM props p LEFT JOIN cap USING (chef_id) LEFT JOIN dem USING (chef_id)),
f AS (
  SELECT *, CASE WHEN team_size IS NOT NULL AND w <> 0
                 THEN (h0 + hours)::DOUBLE / (w::DOUBLE * (days::DOUBLE / 7.0)) * 100.0 END AS ratio,
         team_size IS NOT NULL AND w <> 0 AND NOT bad0 AS tested
  FROM j)
SELECT seq, chef_id,
       CASE WHEN team_size IS NULL THEN 'no_team' WHEN w = 0 THEN 'no_capacity' WHEN bad0 THEN 'accepted'
            WHEN ratio > 100 THEN 'overloaded' ELSE 'accepted' END AS verdict,
       CASE WHEN tested THEN printf('%.2f', ratio)::DOUBLE END AS future_charge,
       CASE WHEN tested THEN printf('%.2f', w::DOUBLE * (days::DOUBLE / 7.0) - h0::DOUBLE)::DOUBLE END AS available_hours,
       CASE WHEN tested THEN w END AS weekly_capacity
FROM f
"""

FIND_FREE_LEADS_SQL = f"""
WITH verdicts AS ({CHECK_ADMISSION_SQL}),
{DUCK_PROPOSALS},
refused AS (
  SELECT p.*, r.actor_company_id FROM props p JOIN verdicts v USING (seq)
  JOIN (SELECT DISTINCT seq, actor_company_id FROM change_requests) r USING (seq) WHERE v.verdict <> 'accepted'),
leads AS (
  SELECT u.id, u.company_id, cap.w, coalesce(dem.h0, 0) AS h0, dem.fs, dem.le
  FROM users u JOIN cap ON cap.chef_id = u.id LEFT JOIN dem ON dem.chef_id = u.id
  WHERE u.role = 'CHEF' AND cap.w > 0 AND NOT coalesce(dem.bad0, false)),
f AS (
  SELECT r.seq, l.id, (l.h0 + r.hours)::DOUBLE / (l.w::DOUBLE * (((greatest(coalesce(l.le, r.e), r.e)
         - least(coalesce(l.fs, r.s), r.s)) + 1)::DOUBLE / 7.0)) * 100.0 AS ratio
  FROM refused r JOIN leads l ON l.company_id = r.actor_company_id AND l.id <> r.chef_id),
best AS (
  SELECT seq, count(*) AS candidates, min({{'ratio': ratio, 'id': id}}) AS b FROM f WHERE ratio <= 100 GROUP BY seq)
SELECT r.seq, r.chef_id, coalesce(b.candidates, 0) AS candidates, b.b.id AS best_chef_id,
       CASE WHEN b.seq IS NOT NULL THEN printf('%.2f', b.b.ratio)::DOUBLE END AS best_charge
FROM refused r LEFT JOIN best b USING (seq)
"""

CHECK_EDIT_CAPACITY_SQL = f"""
WITH e AS (
  SELECT DISTINCT seq, target_id, actor_company_id, {_DUCK_INT.format(c='estimated_hours')} AS new_hours
  FROM change_requests WHERE kind = 'update_project'),
j AS (
  SELECT e.seq, p.id AS project_id, e.new_hours, p.estimated_hours AS old_hours, p.status, p.chef_id
  FROM e JOIN projects p ON p.id = e.target_id AND p.company_id = e.actor_company_id
  WHERE e.new_hours IS NOT NULL),
a AS (SELECT chef_id, sum(estimated_hours) AS act FROM projects WHERE status = 'active' GROUP BY chef_id),
c AS (SELECT chef_id, 4 * sum(coalesce(disponibilite_hebdo, 0)) AS w4 FROM ressource_profiles GROUP BY chef_id),
f AS (
  SELECT j.*, coalesce(c.w4, 0) AS w4,
         (coalesce(a.act, 0) - CASE WHEN j.status = 'active' THEN j.old_hours ELSE 0 END + j.new_hours)::DOUBLE
           / nullif(coalesce(c.w4, 0), 0)::DOUBLE * 100.0 AS ratio,
         j.new_hours = j.old_hours OR coalesce(c.w4, 0) = 0 AS unchecked
  FROM j LEFT JOIN a USING (chef_id) LEFT JOIN c USING (chef_id))
SELECT seq, project_id,
       CASE WHEN unchecked THEN 'unchecked' WHEN ratio > 100 THEN 'overloaded' ELSE 'accepted' END AS verdict,
       CASE WHEN NOT unchecked THEN round_even(ratio, 0)::BIGINT END AS future_charge
FROM f
"""
