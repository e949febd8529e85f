"""Run one job over a tables folder from the command line.

    python -m teamload lead_workload /data/tables
    python -m teamload refresh_portfolio /data/tables --as-of 2025-07-01
    python -m teamload company_statistics /data/tables --out /data/reports/statistics

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to that (new) folder.
"""

from __future__ import annotations

import argparse
from datetime import date

from teamload.plans import access, admission, integrity, maintenance, reports, requests, scoring, workload
from teamload.session import build_session
from teamload.sources import exports

# Jobs taking (spark, tables_dir).
JOBS = {
    "lead_workload": workload.lead_workload_job,
    "team_capacity": workload.team_capacity_job,
    "open_demand": workload.open_demand_job,
    "open_projects": workload.open_projects_job,
    "overload_watchlist": workload.overload_watchlist_job,
    "workload_percentiles": workload.workload_percentiles_job,
    "project_effort": workload.project_effort_job,
    "company_statistics": reports.company_statistics_job,
    "company_roster": reports.company_roster_job,
    "nested_roster": reports.nested_roster_job,
    "team_roster": reports.team_roster_job,
    "project_listing": reports.project_listing_job,
    "project_summary": reports.project_summary_job,
    "own_profile": reports.own_profile_job,
    "order_projects": reports.order_projects_job,
    "order_roster": reports.order_roster_job,
    "authorize_changes": access.authorize_changes_job,
    "check_admission": admission.check_admission_job,
    "check_edit_capacity": admission.check_edit_capacity_job,
    "find_orphans": integrity.find_orphans_job,
    "audit_integrity": integrity.audit_integrity_job,
    "ingest_source_tables": integrity.ingest_source_tables,
    "score_members": scoring.score_members_job,
    "fit_score_model": scoring.fit_score_model_job,
    "check_unique": requests.check_unique_job,
    "require_fields": requests.require_fields_job,
    "register_companies": maintenance.register_companies_job,
    "add_leads": maintenance.add_leads_job,
    "add_members": maintenance.add_members_job,
    "update_users": maintenance.update_users_job,
    "delete_users": maintenance.delete_users_job,
    "update_projects": maintenance.update_projects_job,
    "delete_projects": maintenance.delete_projects_job,
    "export_reports": exports.export_reports,
    "image_manifest": exports.image_manifest_job,
    "audit_images": exports.audit_images_job,
}

# Jobs taking (spark, tables_dir, as_of).
DATED_JOBS = {
    "advance_status": workload.advance_status_job,
    "refresh_portfolio": workload.refresh_portfolio_job,
    "stale_values_report": workload.stale_values_report_job,
    "initial_status": requests.initial_status_job,
    "admit_in_order": admission.admit_in_order_job,
    "create_projects": maintenance.create_projects_job,
    "request_outcomes": maintenance.request_outcomes,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="teamload", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*JOBS, *DATED_JOBS]))
    parser.add_argument("tables_dir")
    parser.add_argument("--as-of", default=date.today().isoformat(), help="business date (default: today)")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master (default: from the environment)")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.job in DATED_JOBS:
        result = DATED_JOBS[args.job](spark, args.tables_dir, args.as_of)
    else:
        result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
