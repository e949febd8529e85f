"""Arrival-order admission against a plain sequential loop, and worked cases."""

from datetime import date

from pyspark.sql import functions as F

from sqlcheck import duck
from teamload.operators.admission import admit_in_order, check_admission, project_proposals
from teamload.plans.admission import DUCK_PROPOSALS, admit_in_order_job
from test_worked_cases import MEMBERS, PROJECTS, USERS

AS_OF = "2025-07-01"


def brute_force(con, as_of):
    """Sequential fold over every proposal in seq order, straight from DuckDB rows."""
    rows = con.sql(f"""
        WITH {DUCK_PROPOSALS}
        SELECT p.seq, p.chef_id, p.hours, p.s, p.e, cap.team_size, cap.w,
               coalesce(dem.h0, 0) AS h0, dem.fs, dem.le, coalesce(dem.bad0, false) AS bad0
        FROM props p LEFT JOIN cap USING (chef_id) LEFT JOIN dem USING (chef_id) ORDER BY p.seq""").fetchall()
    state, out = {}, {}
    for seq, chef, hours, s, e, size, w, h0, fs, le, bad0 in rows:
        if size is None:
            out[seq] = ("no_team", None)
            continue
        if w == 0:
            out[seq] = ("no_capacity", None)
            continue
        h, lo, hi, bad = state.get(chef, (h0, fs, le, bad0))
        nlo = s if lo is None else min(lo, s)
        nhi = e if hi is None else max(hi, e)
        if bad:
            verdict, charge = "accepted", None
        else:
            ratio = ((h + hours) / (w * (((nhi - nlo).days + 1) / 7.0))) * 100
            verdict, charge = ("overloaded" if ratio > 100 else "accepted"), round(ratio, 2)
        if verdict == "accepted" and e >= as_of:
            h, lo, hi = h + hours, nlo, nhi
        state[chef] = (h, lo, hi, bad)
        out[seq] = (verdict, charge)
    return out


def test_admit_in_order_matches_loop(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        d = f"{data_dir}/{scale}"
        want = brute_force(duck(d), date.fromisoformat(AS_OF))
        got = {r.seq: (r.verdict, r.future_charge) for r in admit_in_order_job(spark, d, AS_OF).collect()}
        assert got == want


def test_admit_in_order_independent_of_partitioning(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    a = admit_in_order_job(spark, d, AS_OF).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        b = admit_in_order_job(spark, d, AS_OF).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sorted(a) == sorted(b)


def _requests(spark, items):
    # made-up create_project requests for a base team, sent by HR of company 1
    rows = [(i + 1, "create_project", "1", str(h), s, e) for i, (h, s, e) in enumerate(items)]
    return spark.createDataFrame(rows, "seq long, kind string, chef_id string, estimated_hours string, "
                                       "start_date string, end_date string")


def _base(spark):
    users = spark.createDataFrame([(1, "a", "b", "l@x", "h", "CHEF", 1, None, None)], USERS)
    members = spark.createDataFrame(
        [(1, 11, 1, 1, 40, 1.0, 0, 50.0, 50), (2, 12, 1, 1, 30, 1.0, 0, 50.0, 50)], MEMBERS)
    projects = spark.createDataFrame(
        [(1, "p", None, None, 200, "2024-01-01", "2024-01-28", 27, 0, "active", 1, 1, None)], PROJECTS)
    return users, members, projects


def test_worked_admission_cases(spark):
    users, members, projects = _base(spark)
    reqs = _requests(spark, [(50, "2024-01-08", "2024-01-28"), (50, "2024-01-08", "2024-01-28"),
                             (30, "2024-01-08", "2024-01-28")])
    props = project_proposals(reqs, users)
    alone = {r.seq: r.verdict for r in check_admission(props, members, projects).collect()}
    assert alone == {1: "accepted", 2: "accepted", 3: "accepted"}
    ordered = {r.seq: (r.verdict, r.future_charge)
               for r in admit_in_order(props, members, projects, date(2024, 1, 10)).collect()}
    assert ordered[1][0] == "accepted"
    assert ordered[2] == ("overloaded", 107.14)
    assert ordered[3][0] == "accepted"


def test_overload_figures(spark):
    users, members, projects = _base(spark)
    props = project_proposals(_requests(spark, [(81, "2024-01-08", "2024-01-28"), (80, "2024-01-08", "2024-01-28")]),
                              users)
    got = {r.seq: r for r in check_admission(props, members, projects).collect()}
    assert (got[1].verdict, got[1].future_charge, got[1].available_hours, got[1].weekly_capacity) == \
        ("overloaded", 100.36, 80.0, 70)
    assert (got[2].verdict, got[2].future_charge) == ("accepted", 100.0)
