"""Report jobs over a tables folder: rosters, project lists, profiles, statistics.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views
named like the tables; the tests compare the job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from teamload.operators import reports as rp
from teamload.plans.workload import duck_date
from teamload.sources.tables import load_tables, read_requests, scan_table


def tenant_scope_job(spark: SparkSession, tables_dir: str, company_id: int, role: str | None = None) -> DataFrame:
    """One company's users, optionally of one role, without credentials."""
    return rp.tenant_scope(scan_table(spark, tables_dir, "users"), company_id, role)


def tenant_scope_sql(company_id: int, role: str | None) -> str:
    """DuckDB SQL of tenant_scope for a company and optional role."""
    role_cond = "" if role is None else f" AND role = '{role}'"
    return f"""
SELECT id, first_name, last_name, email, role, company_id, profile_img, created_at
FROM users WHERE company_id = {company_id}{role_cond}
"""


def public_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users without the credential column."""
    return rp.public_columns(scan_table(spark, tables_dir, "users"))


PUBLIC_COLUMNS_SQL = """
SELECT id, first_name, last_name, email, role, company_id, profile_img, created_at FROM users
"""


def visible_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(actor, project) pairs an HR user or lead may list."""
    t = load_tables(spark, tables_dir, "users", "projects")
    return rp.visible_rows(t["users"], t["projects"])


VISIBLE_ROWS_SQL = """
SELECT u.id AS actor_id, p.id AS project_id FROM users u JOIN projects p ON p.company_id = u.company_id
WHERE u.role = 'RH'
UNION ALL
SELECT u.id, p.id FROM users u JOIN projects p ON p.chef_id = u.id WHERE u.role = 'CHEF'
"""


def user_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat profile per user: company name and the figures of the role's profile."""
    t = load_tables(spark, tables_dir, "users", "companies", "chef_profiles", "ressource_profiles")
    return rp.user_profiles(t["users"], t["companies"], t["chef_profiles"], t["ressource_profiles"])


USER_PROFILES_SQL = """
SELECT u.id, u.role, u.company_id, c.name AS company_name,
       CASE WHEN u.role = 'CHEF' THEN cp.chef_id IS NOT NULL
            WHEN u.role = 'RESSOURCE' THEN rp.ressource_id IS NOT NULL ELSE false END AS has_profile,
       CASE WHEN u.role = 'CHEF' THEN cp.disponibilite_hebdo
            WHEN u.role = 'RESSOURCE' THEN rp.disponibilite_hebdo END AS weekly_hours,
       CASE WHEN u.role = 'CHEF' THEN cp.charge_affectee
            WHEN u.role = 'RESSOURCE' THEN rp.charge_affectee::DOUBLE END AS charge,
       CASE WHEN u.role = 'CHEF' THEN cp.score WHEN u.role = 'RESSOURCE' THEN rp.score END AS score,
       CASE WHEN u.role = 'RESSOURCE' THEN rp.chef_id END AS lead_id
FROM users u JOIN companies c ON c.id = u.company_id
LEFT JOIN chef_profiles cp ON cp.chef_id = u.id AND u.role = 'CHEF'
LEFT JOIN ressource_profiles rp ON rp.ressource_id = u.id AND u.role = 'RESSOURCE'
"""


def own_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's profile with the role's figures nested."""
    t = load_tables(spark, tables_dir, "users", "companies", "chef_profiles", "ressource_profiles")
    return rp.own_profile(t["users"], t["companies"], t["chef_profiles"], t["ressource_profiles"])


OWN_PROFILE_SQL = """
SELECT u.id, u.first_name, u.last_name, u.email, u.role, u.company_id, c.name AS company_name, u.profile_img,
       CASE WHEN cp.chef_id IS NOT NULL THEN {'charge_affectee': cp.charge_affectee, 'score': cp.score,
            'disponibilite_hebdo': cp.disponibilite_hebdo} END AS lead_profile,
       CASE WHEN rp.ressource_id IS NOT NULL THEN {'chef_id': rp.chef_id, 'niveau_experience': rp.niveau_experience,
            'disponibilite_hebdo': rp.disponibilite_hebdo, 'cout_horaire': rp.cout_horaire,
            'charge_affectee': rp.charge_affectee, 'competence_moyenne': rp.competence_moyenne,
            'score': rp.score} END AS member_profile
FROM users u JOIN companies c ON c.id = u.company_id
LEFT JOIN chef_profiles cp ON cp.chef_id = u.id AND u.role = 'CHEF'
LEFT JOIN ressource_profiles rp ON rp.ressource_id = u.id AND u.role = 'RESSOURCE'
"""


def company_roster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lead with profile and members, leads without a team kept."""
    t = load_tables(spark, tables_dir, "users", "chef_profiles", "ressource_profiles")
    return rp.company_roster(t["users"], t["chef_profiles"], t["ressource_profiles"])


def nested_roster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lead with the team's members in one array, large teams in numbered blocks."""
    return rp.nested_roster(company_roster_job(spark, tables_dir))


COMPANY_ROSTER_SQL = """
SELECT l.company_id, l.id AS chef_id, l.first_name AS chef_first_name, l.last_name AS chef_last_name,
       l.email AS chef_email, l.profile_img AS chef_profile_img, cp.charge_affectee AS chef_charge,
       cp.disponibilite_hebdo AS chef_disponibilite, cp.score AS chef_score,
       mu.id AS ressource_id, mu.first_name AS ressource_first_name, mu.last_name AS ressource_last_name,
       mu.email AS ressource_email, mu.profile_img AS ressource_profile_img,
       m.niveau_experience, m.disponibilite_hebdo, m.cout_horaire, m.charge_affectee, m.competence_moyenne,
       m.score AS ressource_score
FROM users l LEFT JOIN chef_profiles cp ON cp.chef_id = l.id
LEFT JOIN ressource_profiles m ON m.chef_id = l.id
LEFT JOIN users mu ON mu.id = m.ressource_id
WHERE l.role = 'CHEF'
"""


def team_roster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lead's members with user fields and profile numbers."""
    t = load_tables(spark, tables_dir, "users", "ressource_profiles")
    return rp.team_roster(t["users"], t["ressource_profiles"])


TEAM_ROSTER_SQL = """
SELECT m.chef_id, u.id, u.first_name, u.last_name, u.email, u.profile_img, m.niveau_experience,
       m.disponibilite_hebdo, m.cout_horaire, m.charge_affectee, m.competence_moyenne, m.score
FROM ressource_profiles m JOIN users u ON u.id = m.ressource_id
"""


def projects_with_lead_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects with their lead's names and image."""
    t = load_tables(spark, tables_dir, "projects", "users")
    return rp.projects_with_lead(t["projects"], t["users"])


PROJECTS_WITH_LEAD_SQL = """
SELECT p.*, u.first_name AS chef_first_name, u.last_name AS chef_last_name, u.profile_img AS chef_profile_img
FROM projects p JOIN users u ON u.id = p.chef_id
"""

_DUCK_RANK = "CASE status WHEN 'active' THEN 1 WHEN 'planned' THEN 2 WHEN 'finished' THEN 3 ELSE 0 END"


def order_projects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display position of each project within its company."""
    return rp.order_projects(scan_table(spark, tables_dir, "projects"))


ORDER_PROJECTS_SQL = f"""
SELECT company_id, id AS project_id,
       row_number() OVER (PARTITION BY company_id ORDER BY {_DUCK_RANK}, {duck_date('start_date')} DESC NULLS LAST,
                          id)::BIGINT AS position
FROM projects
"""


def project_listing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role-scoped ordered project list with lead names."""
    t = load_tables(spark, tables_dir, "projects", "users")
    return rp.project_listing(t["projects"], t["users"])


PROJECT_LISTING_SQL = f"""
WITH shown AS (
  SELECT p.id, p.company_id, p.chef_id, p.status, p.start_date, u.first_name AS chef_first_name,
         u.last_name AS chef_last_name, u.profile_img AS chef_profile_img
  FROM projects p JOIN users u ON u.id = p.chef_id),
vis AS (
  SELECT a.id AS actor_id, s.* FROM users a JOIN shown s ON s.company_id = a.company_id WHERE a.role = 'RH'
  UNION ALL
  SELECT a.id AS actor_id, s.* FROM users a JOIN shown s ON s.chef_id = a.id WHERE a.role = 'CHEF')
SELECT actor_id, id AS project_id, status, start_date, chef_first_name, chef_last_name, chef_profile_img,
       row_number() OVER (PARTITION BY actor_id ORDER BY {_DUCK_RANK}, {duck_date('start_date')} DESC NULLS LAST,
                          id)::BIGINT AS position
FROM vis
"""


def project_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per actor: visible projects in total and by status."""
    t = load_tables(spark, tables_dir, "users", "projects")
    return rp.project_summary(t["users"], t["projects"])


PROJECT_SUMMARY_SQL = """
WITH shown AS (SELECT p.* FROM projects p WHERE p.chef_id IN (SELECT id FROM users)),
vis AS (
  SELECT a.id AS actor_id, s.status FROM users a JOIN shown s ON s.company_id = a.company_id WHERE a.role = 'RH'
  UNION ALL
  SELECT a.id, s.status FROM users a JOIN shown s ON s.chef_id = a.id WHERE a.role = 'CHEF'),
c AS (SELECT actor_id, count(*) AS total, count(*) FILTER (WHERE status = 'active') AS active,
             count(*) FILTER (WHERE status = 'planned') AS planned,
             count(*) FILTER (WHERE status = 'finished') AS finished FROM vis GROUP BY actor_id)
SELECT a.id AS actor_id, coalesce(c.total, 0)::BIGINT AS total, coalesce(c.active, 0)::BIGINT AS active,
       coalesce(c.planned, 0)::BIGINT AS planned, coalesce(c.finished, 0)::BIGINT AS finished
FROM users a LEFT JOIN c ON c.actor_id = a.id WHERE a.role IN ('RH', 'CHEF')
"""


def headcount_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads and members per company."""
    t = load_tables(spark, tables_dir, "companies", "users")
    return rp.headcount(t["companies"], t["users"])


HEADCOUNT_SQL = """
SELECT c.id AS company_id,
       (SELECT count(*) FROM users u WHERE u.company_id = c.id AND u.role = 'CHEF')::BIGINT AS chefs,
       (SELECT count(*) FROM users u WHERE u.company_id = c.id AND u.role = 'RESSOURCE')::BIGINT AS resources
FROM companies c
"""


def status_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects per company and stored status."""
    return rp.status_counts(scan_table(spark, tables_dir, "projects"))


STATUS_COUNTS_SQL = """
SELECT company_id, status, count(*)::BIGINT AS count FROM projects GROUP BY company_id, status
"""


def average_workload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stored lead workload per company."""
    t = load_tables(spark, tables_dir, "companies", "users", "chef_profiles")
    return rp.average_workload(t["companies"], t["users"], t["chef_profiles"])


AVERAGE_WORKLOAD_SQL = """
WITH a AS (SELECT u.company_id, sum(cp.charge_affectee::DECIMAL(28, 8))::DOUBLE / count(cp.charge_affectee) AS m
           FROM chef_profiles cp JOIN users u ON u.id = cp.chef_id GROUP BY u.company_id)
SELECT c.id AS company_id, coalesce(printf('%.2f', a.m)::DOUBLE, 0.0) AS average_charge
FROM companies c LEFT JOIN a ON a.company_id = c.id
"""


def status_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's project counts per status as a map."""
    t = load_tables(spark, tables_dir, "companies", "projects")
    return rp.status_map(t["companies"], t["projects"])


_DUCK_STATUS_MAP = """
sc AS (SELECT company_id, coalesce(status, 'null') AS k, count(*)::BIGINT AS v FROM projects GROUP BY ALL),
sm AS (SELECT company_id, map_from_entries(list(struct_pack(k := k, v := v) ORDER BY k)) AS m
       FROM sc GROUP BY company_id)
"""

STATUS_MAP_SQL = f"""
WITH {_DUCK_STATUS_MAP}
SELECT c.id AS company_id, coalesce(sm.m, MAP {{}}::MAP(VARCHAR, BIGINT)) AS statuses
FROM companies c LEFT JOIN sm ON sm.company_id = c.id
"""


def company_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount, projects per status and average workload per company."""
    t = load_tables(spark, tables_dir, "companies", "users", "projects", "chef_profiles")
    return rp.company_statistics(t["companies"], t["users"], t["projects"], t["chef_profiles"])


COMPANY_STATISTICS_SQL = f"""
WITH {_DUCK_STATUS_MAP},
a AS (SELECT u.company_id, sum(cp.charge_affectee::DECIMAL(28, 8))::DOUBLE / count(cp.charge_affectee) AS m
      FROM chef_profiles cp JOIN users u ON u.id = cp.chef_id GROUP BY u.company_id)
SELECT c.id AS company_id,
       (SELECT count(*) FROM users u WHERE u.company_id = c.id AND u.role = 'CHEF')::BIGINT AS chefs,
       (SELECT count(*) FROM users u WHERE u.company_id = c.id AND u.role = 'RESSOURCE')::BIGINT AS resources,
       coalesce(sm.m, MAP {{}}::MAP(VARCHAR, BIGINT)) AS projects,
       coalesce(printf('%.2f', a.m)::DOUBLE, 0.0) AS average_charge
FROM companies c LEFT JOIN sm ON sm.company_id = c.id LEFT JOIN a ON a.company_id = c.id
"""


def order_roster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of each roster line within its company."""
    t = load_tables(spark, tables_dir, "users", "ressource_profiles")
    return rp.order_roster(t["users"], t["ressource_profiles"])


ORDER_ROSTER_SQL = """
WITH r AS (SELECT l.company_id, l.id AS chef_id, m.ressource_id AS member_id
           FROM users l LEFT JOIN ressource_profiles m ON m.chef_id = l.id WHERE l.role = 'CHEF')
SELECT company_id, chef_id, member_id,
       row_number() OVER (PARTITION BY company_id ORDER BY chef_id, member_id NULLS FIRST)::BIGINT AS position
FROM r
"""


def project_detail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-project lookups, taking every update_project request as a lookup."""
    t = load_tables(spark, tables_dir, "projects", "users")
    lookups = read_requests(spark, tables_dir, "update_project").select(
        "seq", "actor_id", "actor_role", "actor_company_id", "target_id"
    )
    return rp.project_detail(lookups, t["projects"], t["users"])


PROJECT_DETAIL_SQL = """
WITH r AS (SELECT DISTINCT seq, actor_id, actor_role, actor_company_id, target_id
           FROM change_requests WHERE kind = 'update_project'),
s AS (SELECT p.id, p.company_id, p.name, p.status, p.estimated_hours, p.chef_id, u.first_name, u.last_name, u.email
      FROM projects p JOIN users u ON u.id = p.chef_id),
j AS (SELECT r.*, s.*, CASE WHEN s.id IS NULL THEN 'not_found'
                            WHEN r.actor_role = 'CHEF' AND s.chef_id <> r.actor_id THEN 'denied' END AS reason
      FROM r LEFT JOIN s ON s.id = r.target_id AND s.company_id = r.actor_company_id)
SELECT seq, reason, target_id AS project_id,
       CASE WHEN reason IS NULL THEN name END AS name, CASE WHEN reason IS NULL THEN status END AS status,
       CASE WHEN reason IS NULL THEN estimated_hours END AS estimated_hours,
       CASE WHEN reason IS NULL THEN chef_id END AS chef_id,
       CASE WHEN reason IS NULL THEN first_name END AS chef_first_name,
       CASE WHEN reason IS NULL THEN last_name END AS chef_last_name,
       CASE WHEN reason IS NULL THEN email END AS chef_email
FROM j
"""


def login_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user behind each submitted email, exact match."""
    users = scan_table(spark, tables_dir, "users")
    return rp.login_lookup(read_requests(spark, tables_dir).select("email"), users)


LOGIN_LOOKUP_SQL = """
WITH e AS (SELECT DISTINCT email FROM change_requests WHERE email IS NOT NULL)
SELECT e.email, u.id AS user_id, u.role, u.company_id, u.id IS NOT NULL AS found
FROM e LEFT JOIN users u ON u.email = e.email
"""
