"""Approximate aggregates stay within their stated bounds of the exact answer."""

import math

from sqlcheck import duck
from teamload.plans import requests, workload


def test_active_requesters_within_bound(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        d = f"{data_dir}/{scale}"
        exact = {
            (c, m): n for c, m, n in duck(d).sql("""
                SELECT actor_company_id, date_trunc('month', sent_at AT TIME ZONE 'UTC')::DATE, count(DISTINCT actor_id)
                FROM change_requests WHERE actor_company_id IS NOT NULL AND actor_id IS NOT NULL GROUP BY ALL""").fetchall()
        }
        got = {(r.company_id, r.month): r.actors for r in requests.approx_active_requesters_job(spark, d).collect()}
        assert set(got) == set(exact)
        for key, n in exact.items():
            if n < 20:
                assert got[key] == n
            else:
                assert abs(got[key] - n) <= 0.05 * n


def test_workload_percentiles_rank_bound(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    values = {}
    for r in workload.lead_workload_job(spark, d).collect():
        values.setdefault(r.company_id, []).append(r.charge)
    got = {r.company_id: r for r in workload.workload_percentiles_job(spark, d).collect()}
    assert set(got) == set(values)
    for company, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[company].leads == n
        for q, v in ((0.5, got[company].p50), (0.9, got[company].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_small_caller_counts_are_exact(spark):
    log = spark.range(3000 * 19).selectExpr("id % 3000 AS actor_company_id", "id AS actor_id", "timestamp '2025-03-04' AS sent_at")
    assert requests.approx_active_requesters(log).filter("actors != 19").count() == 0
