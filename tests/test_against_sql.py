"""Each job against its reference SQL, at sf0.01 and on the odd tables."""

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same, duck
from teamload.operators.scoring import STANDIN_MODEL
from teamload.plans import access, integrity, reports, requests, scoring, workload
from teamload.sources.tables import scan_table

AS_OF = "2025-07-01"

CASES = {
    "open_projects": (workload.open_projects_job, workload.OPEN_PROJECTS_SQL),
    "team_capacity": (workload.team_capacity_job, workload.TEAM_CAPACITY_SQL),
    "open_demand": (workload.open_demand_job, workload.OPEN_DEMAND_SQL),
    "lead_workload": (workload.lead_workload_job, workload.LEAD_WORKLOAD_SQL),
    "overload_watchlist": (workload.overload_watchlist_job, workload.OVERLOAD_WATCHLIST_SQL),
    "advance_status": (lambda s, d: workload.advance_status_job(s, d, AS_OF), workload.advance_status_sql(AS_OF)),
    "refresh_portfolio": (lambda s, d: workload.refresh_portfolio_job(s, d, AS_OF), workload.advance_status_sql(AS_OF)),
    "tenant_scope": (lambda s, d: reports.tenant_scope_job(s, d, 1, "CHEF"), reports.tenant_scope_sql(1, "CHEF")),
    "tenant_scope_all": (lambda s, d: reports.tenant_scope_job(s, d, 1), reports.tenant_scope_sql(1, None)),
    "public_columns": (reports.public_columns_job, reports.PUBLIC_COLUMNS_SQL),
    "visible_rows": (reports.visible_rows_job, reports.VISIBLE_ROWS_SQL),
    "user_profiles": (reports.user_profiles_job, reports.USER_PROFILES_SQL),
    "own_profile": (reports.own_profile_job, reports.OWN_PROFILE_SQL),
    "company_roster": (reports.company_roster_job, reports.COMPANY_ROSTER_SQL),
    "team_roster": (reports.team_roster_job, reports.TEAM_ROSTER_SQL),
    "projects_with_lead": (reports.projects_with_lead_job, reports.PROJECTS_WITH_LEAD_SQL),
    "order_projects": (reports.order_projects_job, reports.ORDER_PROJECTS_SQL),
    "project_listing": (reports.project_listing_job, reports.PROJECT_LISTING_SQL),
    "project_summary": (reports.project_summary_job, reports.PROJECT_SUMMARY_SQL),
    "headcount": (reports.headcount_job, reports.HEADCOUNT_SQL),
    "status_counts": (reports.status_counts_job, reports.STATUS_COUNTS_SQL),
    "average_workload": (reports.average_workload_job, reports.AVERAGE_WORKLOAD_SQL),
    "status_map": (reports.status_map_job, reports.STATUS_MAP_SQL),
    "company_statistics": (reports.company_statistics_job, reports.COMPANY_STATISTICS_SQL),
    "order_roster": (reports.order_roster_job, reports.ORDER_ROSTER_SQL),
    "project_detail": (reports.project_detail_job, reports.PROJECT_DETAIL_SQL),
    "login_lookup": (reports.login_lookup_job, reports.LOGIN_LOOKUP_SQL),
    "lookup_by_key": (access.lookup_by_key_job, access.LOOKUP_BY_KEY_SQL),
    "authorize_changes": (access.authorize_changes_job, access.AUTHORIZE_CHANGES_SQL),
    "lead_in_company": (access.lead_in_company_job, access.LEAD_IN_COMPANY_SQL),
    "member_of_lead": (access.member_of_lead_job, access.MEMBER_OF_LEAD_SQL),
    "parse_date": (requests.parse_date_job, requests.PARSE_DATE_SQL),
    "parse_number": (requests.parse_number_job, requests.PARSE_NUMBER_SQL),
    "date_spans": (requests.date_spans_job, requests.DATE_SPANS_SQL),
    "initial_status": (lambda s, d: requests.initial_status_job(s, d, AS_OF), requests.initial_status_sql(AS_OF)),
    "round_percent": (requests.round_percent_job, requests.ROUND_PERCENT_SQL),
    "file_extension": (requests.file_extension_job, requests.FILE_EXTENSION_SQL),
    "dedupe_requests": (requests.dedupe_requests_job, requests.DEDUPE_REQUESTS_SQL),
    "read_requests": (lambda s, d: requests.read_requests_job(s, d, "create_project"),
                      requests.read_requests_sql("create_project")),
    "check_image": (requests.check_image_job, requests.CHECK_IMAGE_SQL),
    "require_fields": (requests.require_fields_job, requests.REQUIRE_FIELDS_SQL),
    "apply_defaults": (requests.apply_defaults_job, requests.APPLY_DEFAULTS_SQL),
    "check_date_order": (requests.check_date_order_job, requests.CHECK_DATE_ORDER_SQL),
    "check_unique": (requests.check_unique_job, requests.CHECK_UNIQUE_SQL),
    "check_constraints": (lambda s, d: requests.check_constraints_job(s, d, "ressource_profiles"),
                          requests.CHECK_CONSTRAINTS_MEMBERS_SQL),
    "scan_table": (lambda s, d: requests.scan_table_job(s, d, "projects"), requests.SCAN_PROJECTS_SQL),
    "write_table": (lambda s, d: requests.write_table_job(s, d, "projects"), requests.SCAN_PROJECTS_SQL),
    "scale_features": (scoring.scale_features_job, scoring.scoring_sql(STANDIN_MODEL, "scale")),
    "assign_cluster": (scoring.assign_cluster_job, scoring.scoring_sql(STANDIN_MODEL, "cluster")),
    "predict_score": (scoring.predict_score_job, scoring.scoring_sql(STANDIN_MODEL, "predict")),
    "score_members": (scoring.score_members_job, scoring.scoring_sql(STANDIN_MODEL, "score")),
    "ingest_source_tables": (integrity.ingest_source_tables, integrity.INGEST_SOURCE_TABLES_SQL),
    "find_orphans": (integrity.find_orphans_job, integrity.FIND_ORPHANS_SQL),
    "audit_integrity": (integrity.audit_integrity_job, integrity.AUDIT_INTEGRITY_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_dir):
    d = f"{data_dir}/{request.param}"
    return d, duck(d)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, scale, name):
    tables_dir, con = scale
    job, sql = CASES[name]
    assert_same(job(spark, tables_dir), con, sql)


def test_refresh_workload_touched_only(spark, scale):
    tables_dir, con = scale
    touched = scan_table(spark, tables_dir, "chef_profiles").filter(F.col("chef_id") % 3 == 0).select("chef_id")
    got = workload.refresh_workload_job(spark, tables_dir, touched)
    sql = f"""
    WITH lw AS ({workload.LEAD_WORKLOAD_SQL})
    SELECT cp.id, cp.chef_id,
           CASE WHEN cp.chef_id % 3 = 0 AND lw.chef_id IS NOT NULL THEN lw.charge ELSE cp.charge_affectee END
             AS charge_affectee
    FROM chef_profiles cp LEFT JOIN lw ON lw.chef_id = cp.chef_id"""
    assert_same(got, con, sql)


def test_refresh_every_lead_equals_lead_workload(spark, scale):
    tables_dir, _ = scale
    touched = scan_table(spark, tables_dir, "chef_profiles").select("chef_id")
    got = workload.refresh_workload_job(spark, tables_dir, touched)
    lw = workload.lead_workload_job(spark, tables_dir)
    diff = got.join(lw, "chef_id").filter(~F.col("charge_affectee").eqNullSafe(F.col("charge")))
    assert diff.count() == 0


def test_cascade_delete(spark, scale):
    tables_dir, con = scale
    ids = scan_table(spark, tables_dir, "companies").filter(F.col("id") % 5 == 0).select("id")
    assert_same(integrity.cascade_delete_job(spark, tables_dir, ids), con, integrity.cascade_delete_sql("c.id % 5 = 0"))
