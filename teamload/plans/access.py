"""Permission and lookup jobs over the change-request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from teamload.operators import access as ac
from teamload.sources.tables import load_tables, read_requests, scan_table


def lookup_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target of each user or project request, and whether it is in the caller's company."""
    t = load_tables(spark, tables_dir, "users", "projects")
    return ac.lookup_by_key(read_requests(spark, tables_dir), t["users"], t["projects"])


_DUCK_REQUESTS = "(SELECT DISTINCT * FROM change_requests)"

LOOKUP_BY_KEY_SQL = f"""
WITH r AS (SELECT * FROM {_DUCK_REQUESTS} WHERE kind IN ('update_user', 'delete_user', 'update_project', 'delete_project')),
t AS (SELECT 'user' AS ty, id, company_id FROM users UNION ALL SELECT 'project', id, company_id FROM projects)
SELECT r.seq, r.kind, r.target_id, coalesce(t.company_id = r.actor_company_id, false) AS found,
       t.company_id AS target_company_id
FROM r LEFT JOIN t ON t.id = r.target_id
  AND t.ty = CASE WHEN r.kind IN ('update_user', 'delete_user') THEN 'user' ELSE 'project' END
"""


def authorize_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Permission outcome of every request under the role rules."""
    t = load_tables(spark, tables_dir, "users", "ressource_profiles", "projects")
    return ac.authorize_changes(read_requests(spark, tables_dir), t["users"], t["ressource_profiles"], t["projects"])


AUTHORIZE_CHANGES_SQL = f"""
WITH r AS (SELECT * FROM {_DUCK_REQUESTS}),
j AS (
  SELECT r.*,
         EXISTS (SELECT 1 FROM users u WHERE u.id = r.target_id AND u.company_id = r.actor_company_id) AS user_found,
         EXISTS (SELECT 1 FROM projects p WHERE p.id = r.target_id AND p.company_id = r.actor_company_id) AS project_found,
         EXISTS (SELECT 1 FROM ressource_profiles m WHERE m.ressource_id = r.target_id AND m.chef_id = r.actor_id) AS in_team
  FROM r)
SELECT seq, kind,
  CASE WHEN kind = 'register' THEN NULL
       WHEN kind IN ('add_lead', 'create_project') THEN CASE WHEN actor_role IS DISTINCT FROM 'RH' THEN 'denied' END
       WHEN kind = 'add_member' THEN CASE WHEN actor_role = 'RESSOURCE' THEN 'denied' END
       WHEN kind IN ('update_user', 'delete_user') THEN
         CASE WHEN NOT user_found THEN 'not_found'
              WHEN actor_role = 'RESSOURCE' THEN 'denied'
              WHEN actor_role = 'CHEF' AND NOT in_team THEN 'denied'
              WHEN kind = 'delete_user' AND actor_role = 'RH' AND target_id = actor_id THEN 'denied' END
       WHEN kind IN ('update_project', 'delete_project') THEN
         CASE WHEN actor_role IS DISTINCT FROM 'RH' THEN 'denied' WHEN NOT project_found THEN 'not_found' END
  END AS reason
FROM j
"""


def lead_in_company_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the lead a request names belongs to the caller's company."""
    return ac.lead_in_company(read_requests(spark, tables_dir), scan_table(spark, tables_dir, "users"))


LEAD_IN_COMPANY_SQL = f"""
WITH r AS (SELECT seq, actor_company_id, trim(chef_id, ' \t\n\r') AS c FROM {_DUCK_REQUESTS}
           WHERE kind IN ('add_member', 'create_project')),
v AS (SELECT seq, actor_company_id, TRY_CAST(c AS BIGINT) AS chef_id FROM r
      WHERE regexp_full_match(c, '[+-]?[0-9]+'))
SELECT seq, chef_id,
       EXISTS (SELECT 1 FROM users u WHERE u.id = v.chef_id AND u.role = 'CHEF'
               AND u.company_id = v.actor_company_id) AS matched
FROM v WHERE chef_id IS NOT NULL
"""


def member_of_lead_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a lead's request targets a member of their own team."""
    return ac.member_of_lead(read_requests(spark, tables_dir), scan_table(spark, tables_dir, "ressource_profiles"))


MEMBER_OF_LEAD_SQL = f"""
SELECT r.seq, r.target_id,
       EXISTS (SELECT 1 FROM ressource_profiles m WHERE m.ressource_id = r.target_id AND m.chef_id = r.actor_id) AS matched
FROM {_DUCK_REQUESTS} r WHERE kind IN ('update_user', 'delete_user') AND actor_role = 'CHEF'
"""
